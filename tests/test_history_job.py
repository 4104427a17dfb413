"""End-to-end tests for the history job, including failure recovery and reruns."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from reelbook.dataset import Dataset
from reelbook.definitions import definition
from reelbook.plans import history_job
from reelbook.plans.history_job import (
    HistoryRun,
    read_history,
    run_history_job,
    summarise_outputs,
)
from reelbook.schemas import FILM_LOG
from reelbook.settings import LOG_CUTOFF_SETTINGS
from reelbook.sources.files import SheetStyle
from reelbook.sources.headers import InputError
from reelbook.sources.store import StoredTable
from tests import worked_example
from tests.comparison import assert_matches_sql, assert_rows
from tests.tables import write_input_files, write_parquet, write_tables


def assert_cells(df, expected: list[dict]) -> None:
    string_df = df.select([F.col(name).cast("string") for name in expected[0]])
    assert_rows(string_df, [row.values() for row in expected])


def assert_worked_example(history) -> None:
    assert_cells(
        history.watchlist.filter("type = 'Film'"), worked_example.FILM_VIEWINGS
    )
    assert_cells(
        history.watchlist.filter("type = 'Series'"), worked_example.EPISODE_VIEWINGS
    )
    credits = history.crewlist.groupBy(
        "crew_type", "imdb_id", "crew_id", "crew_name"
    ).count()
    assert_cells(credits, worked_example.CREDITS)


def get_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_single_viewer_sheets_produce_worked_example(spark, tmp_path):
    inputs = write_input_files(
        tmp_path / "in", worked_example.INPUTS, ("entry_id", "viewer_id")
    )
    options = SheetStyle(viewer_id=7)
    history = run_history_job(
        spark,
        inputs,
        f"{tmp_path}/out",
        as_of=worked_example.AS_OF,
        file_format="csv",
        style=options,
    )
    assert_worked_example(history)
    audit = {row.name: row.primary_title for row in history.name_audit.collect()}
    assert (audit["Nights"], audit["Unknown"]) == ("Four Nights", None)
    urls = dict(history.watchlist.select("imdb_id", "imdb_title_url").collect())
    assert (urls["tt1021"], urls[None]) == ("https://www.imdb.com/title/tt10", None)


def test_edge_case_files_match_reference_sql(spark, awkward, awkward_dir, tmp_path):
    inputs = write_input_files(tmp_path / "in", awkward)
    history = run_history_job(
        spark, inputs, f"{tmp_path}/out", **vars(LOG_CUTOFF_SETTINGS)
    )
    for name in history_job.STEPS:
        assert_matches_sql(getattr(history, name), awkward_dir, definition(name))
    assert_matches_sql(
        summarise_outputs(history), awkward_dir, definition("output_summary")
    )

    mtimes = get_file_mtimes(tmp_path / "out")
    run_history_job(spark, inputs, f"{tmp_path}/out", **vars(LOG_CUTOFF_SETTINGS))
    assert get_file_mtimes(tmp_path / "out") == mtimes


def test_missing_column_fails_job_before_writing(spark, tmp_path):
    inputs = write_input_files(
        tmp_path / "in", worked_example.INPUTS, without=["primary_name"]
    )
    with pytest.raises(InputError, match="primaryName"):
        run_history_job(spark, inputs, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_missing_file_fails_job_before_writing(spark, tmp_path):
    with pytest.raises(InputError, match="Films.csv"):
        run_history_job(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_failed_run_resumes_with_original_as_of_date_and_watchlist(
    spark, tmp_path, monkeypatch
):
    data = Dataset.from_files(
        spark, write_input_files(tmp_path / "in", worked_example.INPUTS)
    )
    output = f"{tmp_path}/out"

    def failing_crewlist(watchlist, catalog):
        return watchlist.filter(
            F.assert_true(F.col("type") == "Film", "disk full").isNull()
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(history_job, "build_crewlist", failing_crewlist)
        HistoryRun(data, output, as_of=worked_example.AS_OF).run()
    with pytest.raises(FileNotFoundError):
        read_history(spark, output)

    resumed_run = HistoryRun(data, output)
    assert (resumed_run.settings.as_of, resumed_run.pending_steps) == (
        worked_example.AS_OF,
        ["crewlist"],
    )
    resumed_run.run()
    assert StoredTable(spark, f"{output}/watchlist").version == 1
    assert_worked_example(read_history(spark, output))
    assert HistoryRun(data, output).settings.as_of == date.today()


def test_readers_see_previous_run_until_new_run_completes(spark, awkward, tmp_path):
    data = Dataset.from_parquet(spark, write_tables(tmp_path / "data", awkward))
    output = f"{tmp_path}/out"

    def count_film_entries() -> list[int]:
        history = read_history(spark, output)
        tables = (history.watchlist, history.crewlist)
        return [
            len(set(df.filter("type = 'Film'").select("entry_id").collect()))
            for df in tables
        ]

    HistoryRun(data, output, as_of=LOG_CUTOFF_SETTINGS.as_of).run()
    initial_counts = count_film_entries()
    assert min(initial_counts) > 0

    write_parquet(tmp_path / "data/film_log.parquet", FILM_LOG, [])
    HistoryRun(data, output, as_of=LOG_CUTOFF_SETTINGS.as_of).run(through="watchlist")
    assert count_film_entries() == initial_counts
    HistoryRun(data, output).run()
    assert count_film_entries() == [0, 0]
