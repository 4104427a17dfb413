"""A small synthetic viewing history with hand-computed expected outputs, as of 1 March 2021."""

from datetime import date

AS_OF = date(2021, 3, 1)


def _rows(columns: str, text: str) -> list[dict]:
    lines = (map(str.strip, line.split("|")) for line in text.strip().splitlines())
    return [
        {name: cell or None for name, cell in zip(columns.split(), line)}
        for line in lines
    ]


def _parse_log(columns: str, text: str) -> list[dict]:
    return [
        row | {"entry_id": n, "viewer_id": 7}
        for n, row in enumerate(_rows(columns, text), 1)
    ]


INPUTS = {
    "film_log": _parse_log(
        "watch_date film_name rating cinema first_watch imdb",
        """
        2021-01-05 | Harbour        | 5 | Yes | Yes | tt01
        2021-02-05 | Harbour Lights | 4 |     |     | tt01
        2021-01-06 | Quote          | 2 | No  | yes | tt02
        2021-01-07 | Unknown        | 3 |     | Yes | tt99
        2021-01-08 | No id          | 1 |     |     |
        """,
    ),
    "series_log": _parse_log(
        "show_name season start_date end_date imdb latest_episode",
        """
        Long Road | 2 | 2021-01-01 | 2021-01-03 | tt10      |
        Nights    | 1 | 2021-02-19 |            | tt11      | 2
        Exempt    | 1 | 2021-01-10 | 2021-01-11 | tt0397150 |
        Running   | 2 | 2021-01-15 | 2021-01-16 | tt12      |
        Loose     | 1 | 2021-01-20 | 2021-01-24 | tt13      |
        One       | 1 | 2021-02-01 | 2021-02-01 | tt14      |
        Long Road | 9 | 2021-02-02 | 2021-02-03 | tt10      |
        Long Road | 8 | 2021-02-04 |            | tt10      | 3
        Loose     |   | 2021-02-05 | 2021-02-06 | tt13      |
        """,
    ),
    "title_basics": _rows(
        "tconst title_type primary_title start_year end_year runtime_minutes genres",
        r"""
        tt01      | movie        | Harbour Lights | 1999 | \N   | 120 | Drama,Crime
        tt02      | movie        | "Open Quote    | 2020 | NA   | \N  | \N
        tt10      | tvSeries     | Long Road      | 2010 | 2015 | 45  | Drama
        tt11      | tvMiniSeries | Four Nights    | 2019 | 2019 | 125 | History
        tt0397150 | tvMiniSeries | Exempt Mini    | 2004 | 2004 | 25  | Comedy
        tt12      | tvSeries     | Still Running  | 2016 | \N   | 30  | Comedy
        tt13      | tvSeries     | Loose Ends     | 2000 | 2004 | 50  | Mystery
        tt14      | tvSeries     | One Season     | 2018 | \N   | 22  | Family
        """,
    ),
    "title_episodes": _rows(
        "tconst parent_tconst season_number episode_number",
        r"""
        tt1011 | tt10      | 1  | 1
        tt1021 | tt10      | 2  | 1
        tt1022 | tt10      | 2  | 2
        tt1023 | tt10      | 2  | 3
        tt1024 | tt10      | 2  | 4
        tt1025 | tt10      | 2  | 5
        tt1031 | tt10      | 3  | 1
        tt1111 | tt11      | 1  | 1
        tt1112 | tt11      | 1  | 2
        tt1113 | tt11      | 1  | 3
        tt1114 | tt11      | 1  | 4
        tt1511 | tt0397150 | 1  | 1
        tt1512 | tt0397150 | 1  | 2
        tt1211 | tt12      | 1  | 1
        tt1221 | tt12      | 2  | 1
        tt1310 | tt13      | 1  | 0
        tt1311 | tt13      | 1  | 1
        tt1312 | tt13      | 1  | 2
        tt1399 | tt13      | \N | \N
        tt1411 | tt14      | 1  | 1
        tt1412 | tt14      | 1  | 2
        """,
    ),
    "title_ratings": _rows(
        "tconst average_rating",
        "tt01 | 7.5 \n tt10 | 9.0 \n tt1021 | 8.1 \n tt1111 | 6.4",
    ),
    "title_crew": _rows(
        "tconst directors writers",
        r"""
        tt01   | nm1,nm2 | nm2
        tt02   | \N      | nm9
        tt10   | nm1     | \N
        tt1021 | nm2     | nm1,nm3
        tt1113 | nm1     | nm1
        """,
    ),
    "title_principals": _rows(
        "tconst nconst category",
        """
        tt01   | nm3 | actor
        tt01   | nm4 | actress
        tt01   | nm1 | director
        tt1021 | nm3 | actor
        tt1021 | nm3 | actor
        tt1021 | nm4 | self
        """,
    ),
    "name_basics": _rows(
        "nconst primary_name", "nm1|One \n nm2|Two \n nm3|Three \n nm4|Four"
    ),
}

FILM_VIEWINGS = _rows(
    "watch_date name my_rating cinema_flag first_watch_flag release_year runtime imdb_rating "
    "imdb_id",
    """
    2021-01-05 | Harbour Lights | 5.0 | true  | true  | 1999 | 120 | 7.5 | tt01
    2021-02-05 | Harbour Lights | 4.0 | false | false | 1999 | 120 | 7.5 | tt01
    2021-01-06 | "Open Quote    | 2.0 |       |       | 2020 |     |     | tt02
    2021-01-07 |                | 3.0 | false | true  |      |     |     | tt99
    2021-01-08 |                | 1.0 | false | false |      |     |     |
    """,
)

EPISODE_VIEWINGS = _rows(
    "watch_date name release_year runtime imdb_rating season episode_number imdb_id entry_id",
    """
    2021-01-01 | Long Road     | 2012 | 45 | 8.1 | 2 | 1 | tt1021 | 1
    2021-01-01 | Long Road     | 2012 | 45 |     | 2 | 2 | tt1022 | 1
    2021-01-02 | Long Road     | 2012 | 45 |     | 2 | 3 | tt1023 | 1
    2021-01-03 | Long Road     | 2012 | 45 |     | 2 | 4 | tt1024 | 1
    2021-01-03 | Long Road     | 2012 | 45 |     | 2 | 5 | tt1025 | 1
    2021-02-19 | Four Nights   | 2019 | 62 | 6.4 | 1 | 1 | tt1111 | 2
    2021-03-01 | Four Nights   | 2019 | 62 |     | 1 | 2 | tt1112 | 2
    2021-01-10 | Exempt Mini   | 2004 | 25 |     | 1 | 1 | tt1511 | 3
    2021-01-11 | Exempt Mini   | 2004 | 25 |     | 1 | 2 | tt1512 | 3
               | Still Running | 2021 | 30 |     | 2 | 1 | tt1221 | 4
    2021-01-16 | Loose Ends    |      | 50 |     | 1 | 0 | tt1310 | 5
    2021-01-20 | Loose Ends    |      | 50 |     | 1 | 1 | tt1311 | 5
    2021-01-24 | Loose Ends    |      | 50 |     | 1 | 2 | tt1312 | 5
    2021-02-01 | One Season    | 2018 | 22 |     | 1 | 1 | tt1411 | 6
    2021-02-01 | One Season    | 2018 | 22 |     | 1 | 2 | tt1412 | 6
               | Long Road     | 2030 | 45 |     | 9 |   | tt10   | 7
               | Loose Ends    |      | 50 |     |   |   | tt1399 | 9
    """,
)

CREDITS = _rows(
    "crew_type imdb_id crew_id crew_name count",
    """
    Director | tt01   | nm1 | One   | 2
    Director | tt01   | nm2 | Two   | 2
    Director | tt02   |     |       | 1
    Director | tt10   | nm1 | One   | 1
    Director | tt1021 | nm2 | Two   | 1
    Writer   | tt01   | nm2 | Two   | 2
    Writer   | tt02   | nm9 |       | 1
    Writer   | tt10   |     |       | 1
    Writer   | tt1021 | nm1 | One   | 1
    Writer   | tt1021 | nm3 | Three | 1
    Cast     | tt01   | nm3 | Three | 2
    Cast     | tt01   | nm4 | Four  | 2
    Cast     | tt1021 | nm3 | Three | 2
    """,
)
