"""Build input tables for tests, as Parquet or as the text files that the job reads.

All names, IDs and malformed values here are synthetic.
"""

import csv
import gzip
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelbook import schemas
from reelbook.schemas import Layout

TABLE_SCHEMAS = (
    *schemas.JOB_INPUTS,
    schemas.SERIES_EDITS,
    schemas.TITLE_DUMP_LINES,
    schemas.RATING_SNAPSHOTS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(ddl: str, rows: list) -> pa.Table:
    fields = [column.split() for column in ddl.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def frame(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(_to_arrow_table(ddl, list(rows)), ddl)


def write_parquet(path: Path, schema: Layout, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema.ddl, rows), path)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for schema in TABLE_SCHEMAS:
        write_parquet(
            data_dir / f"{schema.name}.parquet", schema, tables.get(schema.name, [])
        )
    return str(data_dir)


def write_text_file(path: Path, schema: Layout, rows: list[dict], without=()) -> None:
    """Write a CSV sheet export or gzipped TSV dump, with reversed columns and an extra column."""
    fields = [field for field in reversed(schema.fields) if field.name not in without]
    lines = [[*(field.file_header for field in fields), "Notes"]]
    for row in rows:
        values = (row.get(field.name) for field in fields)
        lines.append(
            [*("" if value is None else str(value) for value in values), "none"]
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    if schema in schemas.SHEETS:
        with path.open("w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(lines)
    else:
        path.write_bytes(
            gzip.compress("".join("\t".join(line) + "\n" for line in lines).encode())
        )


def write_input_files(
    input_dir: Path, tables: dict[str, list[dict]], without=()
) -> str:
    """Write the eight job input files under their download names and return the directory."""
    for schema in schemas.JOB_INPUTS:
        write_text_file(
            input_dir / schema.download_name, schema, tables[schema.name], without
        )
    return str(input_dir)


_NULL_VALUES = ["\\N", "NA", "", " ", None]
_TITLE_NAMES = [
    "Harbour Lights",
    "Harbour Nights",
    "harbour, lights!",
    "The Long Road",
    '"Open Quote',
    "Back\\slash ",
    " Été à Noël",
    "ΟΔΥΣΣΕΑΣ Ο ΜΕΓΑΣ",
    "Ночной Дозор",
    "𠮷野の桜𠮷野",
    "Up",
    "?!",
]
_LOGGED_NAMES = [
    *_TITLE_NAMES,
    "HARBOUR LIGHTS 🍿",
    "Harbor Light",
    "Long Road\nwith subtitles",
    "Οδυσσεας ο Μεγας",
    "𠮷野の梅𠮷野",
    "tlr",
    "u",
    "NA",
    "  ",
    "lights " * 260,
    None,
]
_INT_LIMITS = [2**31 - 1, -(2**31)]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate small, low-cardinality tables with many ties, duplicates, nulls and extremes."""
    rng = random.Random(seed)

    def sample_value(typical, edge_cases, edge_case_rate=0.2):
        return rng.choice(
            list(edge_cases if rng.random() < edge_case_rate else typical)
        )

    films = [f"tt{n}" for n in (*range(9999990, 10000012), "0000042")]
    shows = ["tt0397150", "tt300000011", *(f"tt200000{n}" for n in range(8))]
    episodes = [f"tt4{n:07d}" for n in range(150)]
    people = [f"nm{n}" for n in range(1, 15)]
    viewers = [10**10 + n for n in (1, 1, 1, 2, 3, 5, 8, 13)]
    dates = [date(2023, 12, 20) + timedelta(n) for n in range(50)] + [
        date(2024, 8, 1)
    ] * 8
    edge_dates = [
        None,
        None,
        date(1, 1, 2),
        date(1582, 10, 10),
        date(2034, 5, 5),
        date(9999, 12, 30),
    ]
    dirty_numbers = [
        *_NULL_VALUES,
        "90 min",
        "2.7",
        " 3 ",
        "+2",
        "-5",
        "0",
        "1e1",
        "99999999999",
    ]
    dirty_numbers += map(str, _INT_LIMITS)
    dirty_ratings = [
        *_NULL_VALUES,
        "7,5",
        "NaN",
        "1e999",
        " 6.50 ",
        "11",
        "0",
        "7d",
        ".8e1",
    ]

    def make_title(title_id, title_types):
        return {
            "tconst": title_id,
            "title_type": sample_value(title_types, [*_NULL_VALUES, "TVSERIES"], 0.1),
            "primary_title": sample_value(_TITLE_NAMES, _NULL_VALUES, 0.1),
            "original_title": "x",
            "is_adult": "0",
            "start_year": sample_value(["1999", "2010", "2019", "2024"], dirty_numbers),
            "end_year": sample_value(["2019", "2022", "\\N"], dirty_numbers),
            "runtime_minutes": sample_value(["25", "45", "125"], dirty_numbers),
            "genres": sample_value(
                ["Drama", "Drama,Crime", "Comedy"],
                [*_NULL_VALUES, ",", "a,,a, a", "Unknown"],
            ),
        }

    def make_rating(title_id):
        return {
            "tconst": title_id,
            "average_rating": sample_value(["6.5", "8.0", "4.1"], dirty_ratings),
        }

    def random_person_ids():
        ids = ",".join(rng.choices(people, k=rng.randint(1, 3)))
        return sample_value(
            [ids],
            [*_NULL_VALUES, f"{ids},", f",{ids},,", f" {ids}, nm1 ", ",", "nm99"],
            0.3,
        )

    def random_logged_id(title_ids):
        title_id = rng.choice(title_ids)
        malformed_ids = [
            None,
            "",
            f" {title_id} ",
            title_id.upper(),
            title_id[2:],
            f"x/12/{title_id}/",
        ]
        return sample_value(
            [title_id],
            [*malformed_ids, "tt1", rng.choice(films + shows + episodes[:3])],
        )

    def random_timestamp():
        return datetime(2024, 3, 30, 23) + timedelta(
            days=rng.choice([0, 0, 1, 6, 7, 20]),
            minutes=15 * rng.randrange(16),
            microseconds=sample_value([0], [1]),
        )

    def random_companions():
        return rng.choice(
            [None, "", "Ann", " ann & BO,Ann", "Zoë, zoe,,&", "Jo Ann\t", "ΝΙΚΟΣ"]
        )

    def make_season_fields():
        start = sample_value(dates, edge_dates, 0.1)
        end = min(start or dates[0], date(2040, 1, 1)) + timedelta(
            rng.choice([-1, 0, 1, 2, 5, 10])
        )
        return {
            "viewer_id": rng.choice(viewers),
            "show_name": rng.choice(_LOGGED_NAMES),
            "season": sample_value([1, 2, 3], [None, None, 0, 9, *_INT_LIMITS]),
            "start_date": start,
            "end_date": sample_value([end], [None], 0.4),
            "imdb": random_logged_id(shows),
            "watched_with": random_companions(),
            "latest_episode": sample_value([None], [0, 1, 2, 3, 99, -1], 0.35),
        }

    basics = [
        make_title(title_id, ["movie", "movie", "short"]) for title_id in films[1:]
    ]
    basics += [
        make_title(title_id, ["tvSeries", "tvMiniSeries"]) for title_id in shows[:-1]
    ]
    basics += [make_title(title_id, ["tvEpisode"]) for title_id in episodes[2:]]
    basics.append(make_title("tt5000000", ["tvSeries"]))
    items = films + shows + episodes

    edits = []
    for i in range(160):
        edit_kind = sample_value(["update", "insert"], ["delete", "delete", "DELETE"])
        edited_at = datetime(2025, 1, 1) + timedelta(
            days=7 * rng.randrange(9), seconds=rng.choice([0, 0, 1])
        )
        edits.append(
            (
                {"viewer_id": viewers[0]}
                if edit_kind == "delete"
                else make_season_fields()
            )
            | {
                "edit_id": 10**10 + i,
                "entry_id": sample_value(
                    range(10**10 + 120, 10**10 + 200), [10**10], 0.3
                ),
                "edit_kind": edit_kind,
                "edited_at": edited_at,
                "received_at": edited_at + timedelta(rng.randrange(40)),
            }
        )

    def to_tsv_line(row):
        return "\t".join(row[name] or "" for name in schemas.TITLE_BASICS.columns)

    lines = [
        "tconst\ttitleType",
        None,
        "",
        " ",
        "\t" * 8,
        to_tsv_line(make_title("tt12x", ["movie"])),
    ]
    lines += [
        to_tsv_line(make_title(title_id, ["movie"]))
        for title_id in (films[0], films[0], shows[-1])
    ]
    for row in basics:
        updated_line = to_tsv_line(
            make_title(row["tconst"], ["tvMiniSeries", row["title_type"]])
        )
        variants = [
            [],
            [updated_line],
            [to_tsv_line(row) + "\t"],
            [row["tconst"], updated_line],
            [updated_line, to_tsv_line(row)],
        ]
        lines += sample_value([[to_tsv_line(row)]], variants, 0.5)

    snapshots = [
        make_rating(title_id) | {"dump_date": dump_date}
        for title_id in films
        for dump_date in dates[:50:7]
        if rng.random() < 0.8
    ]
    flags = [None, "Yes", "Yes", " Yes ", "", "No", "yes"]
    return {
        "film_log": [
            {
                "entry_id": 10**10 + 3 * i,
                "viewer_id": rng.choice(viewers),
                "watch_date": sample_value(dates, edge_dates, 0.1),
                "film_name": rng.choice(_LOGGED_NAMES),
                "rating": sample_value(
                    [1.0, 2.5, 4.0, 5.0], [None, 0.0, 45.0, float("nan")]
                ),
                "cinema": rng.choice(flags),
                "first_watch": rng.choice(flags),
                "imdb": random_logged_id(films + [films[1]] * 10),
                "watched_with": random_companions(),
                "logged_at": random_timestamp(),
            }
            for i in range(400)
        ],
        "series_log": [
            make_season_fields()
            | {"entry_id": 10**10 + i, "logged_at": random_timestamp()}
            for i in range(180)
        ],
        "series_edits": edits + rng.choices(edits, k=30),
        "title_basics": basics,
        "title_episodes": [
            {
                "tconst": episode_id,
                "parent_tconst": sample_value(
                    shows, [*_NULL_VALUES, f" {shows[2]}", episodes[0]], 0.08
                ),
                "season_number": sample_value("123", dirty_numbers, 0.08),
                "episode_number": sample_value("12345", dirty_numbers, 0.12),
            }
            for episode_id in episodes
        ],
        "title_ratings": [make_rating(item) for item in rng.sample(items, 160)],
        "title_crew": [
            {
                "tconst": item,
                "directors": random_person_ids(),
                "writers": random_person_ids(),
            }
            for item in rng.sample(items, 160)
        ],
        "title_principals": [
            {
                "tconst": rng.choice(items),
                "nconst": sample_value(people, [*_NULL_VALUES, " nm1", "nm99"], 0.1),
                "category": sample_value(
                    ["actor", "actress"], [" actor", "Actor", "self", None]
                ),
                "character_names": '["Nobody',
            }
            for _ in range(400)
        ],
        "name_basics": [
            {
                "nconst": person,
                "primary_name": sample_value([' Pat "Doe ', "Zoë  Roe"], _NULL_VALUES),
            }
            for person in people[1:]
        ],
        "title_dump_lines": [
            {"line_no": 2 * n, "raw_line": text} for n, text in enumerate(lines)
        ],
        "rating_snapshots": snapshots + rng.choices(snapshots, k=20),
    }
