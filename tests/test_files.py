"""Tests for reading sheet exports and dump files. Malformed values are synthetic."""

import gzip
from datetime import date

import pytest

from reelbook import schemas
from reelbook.dataset import CATALOG_TABLES
from reelbook.definitions import definition
from reelbook.plans.ingest import load_dump
from reelbook.sources.files import (
    SheetStyle,
    read_dump,
    read_lines,
    read_sheet,
    count_unparseable_cells,
)
from reelbook.sources.headers import Header, InputError, group_files_by_header
from reelbook.sources.store import StoredTable
from tests.comparison import assert_matches_sql, assert_rows
from tests.tables import write_text_file

SERIES_HEADER = "entry_id,viewer_id,Show,Season,Start Date,End Date,IMDb,Latest Episode"


@pytest.mark.parametrize("part", CATALOG_TABLES)
def test_dumps_load_into_typed_tables(spark, awkward, awkward_dir, tmp_path, part):
    schema, _ = CATALOG_TABLES[part]
    write_text_file(tmp_path / "dump.tsv.gz", schema, awkward[schema.name])
    table = StoredTable(spark, f"{tmp_path}/table")
    df = load_dump(spark, part, f"{tmp_path}/dump.tsv.gz", table)
    assert_matches_sql(df, awkward_dir, definition(f"typed_{part}"))


def test_read_sheet_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "ann [1] 50%.csv").write_bytes(
        f'\ufeff{SERIES_HEADER}\r\n1,7,"a, ""b""\nc\\",2.0,2021-01-05,,tt1,\r\n'.encode()
    )
    (tmp_path / "bo+jo.csv").write_text(
        '"IMDb",Mood,Latest Episode,End Date,Start Date,Season,Show,viewer_id,entry_id\n'
        "tt2,glum,three,soon,2021-02-30, 3 ,NA,8,2\n"
    )
    df = read_sheet(spark, str(tmp_path), schemas.SERIES_LOG)
    assert_rows(
        df.drop("watched_with", "logged_at"),
        [
            (1, 7, 'a, "b"\nc\\', 2, date(2021, 1, 5), None, "tt1", None),
            (2, 8, "NA", 3, None, None, "tt2", None),
        ],
    )


@pytest.mark.parametrize(
    ("row_end", "cell_end"), [("\n", "\r"), ("\r\n", "\n"), ("\r\n", "\r")]
)
def test_read_sheet_preserves_line_breaks_in_cells(spark, tmp_path, row_end, cell_end):
    names = ["a\nb", "a\r\nb", "a\rb", f"a{cell_end}", None]
    header = "entry_id,viewer_id,Season,Start Date,End Date,IMDb,Latest Episode,Show"
    lines = [
        f"{n},7,,,,,," + (f'"{name}"' if name else "") for n, name in enumerate(names)
    ]
    lines += ["5,7,,,,,,plain", "", ""]
    (tmp_path / "log.csv").write_bytes(row_end.join([header, *lines]).encode())
    df = read_sheet(spark, str(tmp_path), schemas.SERIES_LOG).select(
        "entry_id", "show_name"
    )
    assert_rows(df, list(enumerate([*names, "plain"])))


def test_read_sheet_raises_if_any_file_lacks_required_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(SERIES_HEADER + "\n")
    (tmp_path / "b.csv").write_text(SERIES_HEADER.replace("Season", "Year") + "\n")
    with pytest.raises(InputError, match=r"b\.csv lacks .* Season"):
        read_sheet(spark, str(tmp_path), schemas.SERIES_LOG)


@pytest.mark.parametrize("name", ["", "absent"])
def test_read_dump_raises_without_input_files(spark, tmp_path, name):
    with pytest.raises(InputError):
        read_dump(spark, f"{tmp_path}/{name}", schemas.NAME_BASICS)


def test_read_dump_keeps_rows_with_unbalanced_quotes_or_missing_fields(spark, tmp_path):
    text = 'nconst\tprimaryName\tbirthYear\nnm1\t"Open\t1950\nnm2\n\nnm3\t#\\"\t1970\n'
    (tmp_path / "a.tsv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "b.tsv").write_text("primaryName\tnconst\nPlain\tnm4\n")
    df = read_dump(spark, str(tmp_path), schemas.NAME_BASICS)
    quoted_rows = [("nm1", '"Open', "1950"), ("nm3", '#\\"', "1970")]
    short_rows = [("nm2", None, None), ("nm4", "Plain", None)]
    assert_rows(
        df.select("nconst", "primary_name", "birth_year"), quoted_rows + short_rows
    )


def test_uncompressed_dump_is_read_in_multiple_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    people = [(f"nm{n}", f"Person {n}") for n in range(300)]
    lines = ["nconst\tprimaryName", *map("\t".join, people)]
    (tmp_path / "names.tsv").write_text("\n".join(lines))
    df = read_dump(spark, str(tmp_path), schemas.NAME_BASICS).select(
        "nconst", "primary_name"
    )
    assert df.rdd.getNumPartitions() > 1
    assert_rows(df, people)
    assert_rows(read_lines(spark, str(tmp_path)), list(enumerate(lines, 1)))


@pytest.mark.parametrize(
    "extra_headers", ["a.b,`c`", "Notes,notes", ",", '"Two\nlines",b']
)
def test_read_sheet_ignores_extra_columns_with_unusual_names(
    spark, tmp_path, extra_headers
):
    (tmp_path / "log.csv").write_text(
        f"{extra_headers},{SERIES_HEADER}\nx,y,1,7,Show,,,,,3\n"
    )
    df = read_sheet(spark, str(tmp_path), schemas.SERIES_LOG)
    assert_rows(df.select("entry_id", "show_name", "latest_episode"), [(1, "Show", 3)])


def test_headers_are_read_without_decompressing_entire_files(spark, tmp_path):
    body = f"1,{'x' * 1000}\n" * 10_000
    # Deliberately truncated so that reading either gzip file to EOF would fail.
    truncated_gzip = gzip.compress(f'a,"b\nc"\r\n{body}'.encode(), 1)[:-1000]
    for name in ("1.csv.gz", "2.csv.gz"):
        (tmp_path / name).write_bytes(truncated_gzip)
    (tmp_path / "empty.csv").touch()
    shared_header = Header(("a", "b\nc"), True)
    assert group_files_by_header(spark, str(tmp_path)) == {
        shared_header: [str(tmp_path)]
    }

    (tmp_path / "3.csv").write_text("z")
    groups = group_files_by_header(spark, str(tmp_path))
    assert {header: len(paths) for header, paths in groups.items()} == {
        shared_header: 2,
        (("z",), False): 1,
    }


@pytest.mark.parametrize("date_format", [None, "dd/MM/yyyy"])
def test_partial_dates_and_suffixed_numbers_are_null_and_counted(
    spark, tmp_path, date_format
):
    cells = [
        "2024,4d",
        "2024-03,2f",
        "31/12/2024,0x1p2",
        "2024-12-30, 4.5",
        "30/02/2024,",
        " ,1e0",
    ]
    lines = [
        "Date,Rating,Name,Cinema,First Watch,IMDb",
        *(f"{pair},,,," for pair in cells),
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    read_args = (spark, str(tmp_path), schemas.FILM_LOG, SheetStyle(7, date_format))

    rows = read_sheet(*read_args).orderBy("entry_id").collect()

    expected_dates = [
        None,
        None,
        date_format and date(2024, 12, 31),
        date(2024, 12, 30),
        None,
        None,
    ]
    assert [row.watch_date for row in rows] == expected_dates
    assert [row.rating for row in rows] == [None, None, None, 4.5, None, 1.0]
    assert count_unparseable_cells(*read_args) == {
        "Date": 3 if date_format else 4,
        "Rating": 3,
    }
