"""End-to-end CLI tests, from downloaded input files to stored results."""

import csv
from pathlib import Path

from reelbook.cli import available_queries, main
from reelbook.schemas import SERIES_EDITS
from reelbook.sources.store import StoredTable
from reelbook.streaming.runner import StreamOutput
from tests import worked_example
from tests.tables import write_input_files, write_parquet


def read_csv_rows(directory: str) -> list[dict]:
    files = Path(directory).glob("*.csv")
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(available_queries())
    assert all(line.endswith(".") for line in lines)


def test_job_outputs_are_printed_exported_and_listed_when_stale(
    spark, tmp_path, capsys
):
    input_dir = write_input_files(tmp_path / "in", worked_example.INPUTS)
    assert (
        main(
            [
                "job",
                input_dir,
                f"{tmp_path}/out",
                "--as-of",
                "2021-03-01",
                "--format",
                "csv",
            ]
        )
        == 0
    )
    output_dirs = dict(
        line.split(": ") for line in capsys.readouterr().out.splitlines()[-3:]
    )
    row_counts = {
        name: len(read_csv_rows(directory)) for name, directory in output_dirs.items()
    }
    assert row_counts == {"name_audit": 14, "watchlist": 22, "crewlist": 19}

    export_args = ["export", f"{tmp_path}/out", f"{tmp_path}/fixed", "--format", "csv"]
    assert (main(export_args), main(export_args)) == (0, 1)
    assert {
        name: len(read_csv_rows(f"{tmp_path}/fixed/{name}")) for name in row_counts
    } == row_counts

    StoredTable(spark, f"{tmp_path}/out/watchlist").compact()
    assert main(["unused", f"{tmp_path}/out"]) == 0
    assert capsys.readouterr().out.split() == [output_dirs["watchlist"]]


def test_job_reports_missing_file(spark, tmp_path, capsys):
    assert main(["job", str(tmp_path), f"{tmp_path}/out"]) == 1
    assert "Films.csv" in capsys.readouterr().err


def test_query_reports_missing_table(spark, tmp_path, capsys):
    assert main(["query", "binge_pace", str(tmp_path)]) == 1
    assert "series_log.parquet" in capsys.readouterr().err


def test_imported_files_can_be_queried_with_custom_settings(spark, tmp_path, capsys):
    input_dir = write_input_files(tmp_path / "in", worked_example.INPUTS)
    assert main(["import", input_dir, f"{tmp_path}/data"]) == 0
    for name in ("expand_series", "watchlist_sheet"):
        query_args = [
            "query",
            name,
            f"{tmp_path}/data",
            f"{tmp_path}/out",
            "--format",
            "csv",
        ]
        assert main([*query_args, "--as-of", "2021-04-01", "--exempt", "tt11"]) == 0
        rows = {
            row["imdb_episode_id"]: row
            for row in read_csv_rows(capsys.readouterr().out.strip())
        }
        assert (rows["tt1112"]["watch_date"], rows["tt1112"]["runtime"]) == (
            "2021-04-01",
            "125",
        )


def test_query_rejects_unsupported_option(spark, tmp_path, capsys):
    assert (
        main(["query", "series_lengths", str(tmp_path), "--as-of", "2021-04-01"]) == 1
    )
    assert "--as-of" in capsys.readouterr().err


def test_stream_processes_available_data_and_stops(
    spark, awkward, awkward_dir, tmp_path, configure
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    configure({provider_key: spark.conf.get(provider_key)})
    edits = awkward["series_edits"]
    write_parquet(tmp_path / "inbox/series_edits/1.parquet", SERIES_EDITS, edits)
    stream_args = [
        "stream",
        "season_progress",
        f"{tmp_path}/inbox",
        awkward_dir,
        f"{tmp_path}/out",
    ]
    assert main(stream_args) == 0
    progress = StreamOutput(f"{tmp_path}/out").read(spark)
    assert progress.count() == len({edit["entry_id"] for edit in edits})
