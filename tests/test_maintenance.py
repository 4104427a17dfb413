"""Tests for the tables written by maintenance jobs, including reruns and out-of-order input."""

import random
import shutil
from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from reelbook import schemas
from reelbook.dataset import Dataset
from reelbook.definitions import definition, build_standalone_sql
from reelbook.maintenance import queries, ratings, refresh, season_log, title_dump
from reelbook.plans.history_job import HistoryRun, read_history
from reelbook.plans.queries import watchlist
from reelbook.settings import EDIT_CUTOFF_SETTINGS, LOG_CUTOFF_SETTINGS, Settings
from reelbook.sources.headers import InputError
from reelbook.sources.store import StoredTable
from tests.brute_force import select
from tests.comparison import assert_matches_sql, assert_rows
from tests.tables import frame


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset.from_parquet(spark, awkward_dir)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: StoredTable(spark, f"{tmp_path}/{name}")


@pytest.fixture
def assert_defined(awkward_dir):
    return lambda df, name: assert_matches_sql(df, awkward_dir, definition(name))


def test_valid_lines_are_stored_and_corrupt_lines_quarantined(
    spark, awkward_dir, tmp_path, stored
):
    queries.parse_title_dump(spark, awkward_dir, str(tmp_path))
    valid_sql = (
        "SELECT * EXCLUDE (line_no, status) FROM parse_title_dump WHERE status = 'ok'"
    )
    corrupt_sql = """
        SELECT line_no, raw_line, status FROM parse_title_dump JOIN title_dump_lines USING (line_no)
        WHERE status IN ('field_count', 'bad_id')
    """
    assert_rows(
        stored("newer_titles").read(),
        select(awkward_dir, "parse_title_dump", valid_sql),
    )
    quarantined_df = stored("quarantined_lines").read()
    assert_rows(quarantined_df, select(awkward_dir, "parse_title_dump", corrupt_sql))


def test_merge_dump_is_idempotent(
    spark, awkward_dir, tmp_path, data, stored, assert_defined
):
    first_merge = queries.merge_title_dump(spark, awkward_dir, str(tmp_path))
    assert first_merge.select("outcome").distinct().count() == 5
    second_merge = title_dump.merge_dump(
        stored("titles"), data.raw(schemas.TITLE_DUMP_LINES)
    )
    assert {row.outcome for row in second_merge.collect()} == {"unchanged", "held"}
    assert_defined(stored("titles").read(), "merged_titles")


def test_newer_dump_propagates_to_watchlist(
    spark, awkward_dir, tmp_path, stored, assert_defined
):
    assert (
        queries.refresh_watchlist_titles(spark, awkward_dir, str(tmp_path)).count() > 0
    )
    assert (
        queries.refresh_watchlist_titles(spark, awkward_dir, str(tmp_path)).count() == 0
    )
    assert_defined(stored("watchlist").read(), "retitled_watchlist")


def test_advance_as_of_updates_rows_and_table_property(
    spark, awkward_dir, tmp_path, stored, assert_defined
):
    for as_of in (date(2025, 1, 20), date(2025, 3, 1)):
        settings = Settings(as_of, EDIT_CUTOFF_SETTINGS.exempt_ids)
        assert (
            queries.advance_as_of(spark, awkward_dir, str(tmp_path), settings).count()
            > 0
        )
    assert_defined(stored("watchlist").read(), "later_watchlist")
    assert stored("watchlist").properties["as_of"] == "2025-03-01"


def test_log_and_watchlist_are_independent_of_edit_order(
    spark, awkward, awkward_dir, tmp_path, data, stored, assert_defined
):
    edits = random.Random(4).sample(
        awkward["series_edits"], len(awkward["series_edits"])
    )
    season_log.initialise_log(stored("log"), data.raw(schemas.SERIES_LOG))
    watchlist(spark, awkward_dir, str(tmp_path), EDIT_CUTOFF_SETTINGS)
    for rows in (edits[:90], edits[90:], edits[:90]):
        batch_df = frame(spark, schemas.SERIES_EDITS.ddl, rows)
        season_log.merge_edits(stored("log"), batch_df)
        edited_df = season_log.get_edited_rows(stored("log"), batch_df)
        refresh.refresh_edited_viewings(stored("watchlist"), edited_df, data.catalog())
    assert_defined(
        season_log.get_active_entries(stored("log").read()), "apply_series_edits"
    )
    assert_defined(stored("watchlist").read(), "refresh_watchlist_edits")


@pytest.mark.parametrize(
    "first_offer", ["received_at < '2025-02-10'", "received_at > '2025-02-10'"]
)
def test_merge_pending_edits_applies_new_and_late_arriving_edits(
    data, stored, assert_defined, first_offer
):
    edits = data.raw(schemas.SERIES_EDITS)
    season_log.initialise_log(stored("log"), data.raw(schemas.SERIES_LOG))
    season_log.merge_pending_edits(stored("log"), edits.filter(first_offer), batches=1)
    season_log.merge_pending_edits(stored("log"), edits, batches=2)
    assert_defined(
        season_log.get_active_entries(stored("log").read()), "apply_series_edits"
    )


def test_crewlist_refresh_is_idempotent(
    spark, awkward_dir, tmp_path, data, stored, assert_defined
):
    assert queries.refresh_crewlist_edits(spark, awkward_dir, str(tmp_path)).count() > 0
    edited_df = season_log.get_latest_edits(data.raw(schemas.SERIES_EDITS))
    assert (
        refresh.refresh_edited_credits(
            stored("crewlist"), edited_df, data.catalog()
        ).count()
        == 0
    )
    assert_defined(stored("crewlist").read(), "edited_crewlist")


@pytest.fixture(scope="module")
def job_output(spark, awkward_dir, tmp_path_factory):
    output = tmp_path_factory.mktemp("history")
    HistoryRun(
        Dataset.from_parquet(spark, awkward_dir),
        str(output),
        **vars(LOG_CUTOFF_SETTINGS),
    ).run()
    return output


def full_rebuild_sql(name: str) -> str:
    substitutions = "log_date = edit_date, season_log = apply_series_edits, typed_titles = merged_titles"
    return build_standalone_sql(
        f"-- uses: {name}\n-- swaps: {substitutions}\nSELECT * FROM {name}"
    )


REFRESH_QUERIES = (
    "refresh_watchlist_titles",
    "refresh_watchlist_edits",
    "advance_as_of",
)


@pytest.mark.parametrize("order", list(permutations(REFRESH_QUERIES)), ids="-".join)
def test_refreshes_in_any_order_match_full_rebuild(
    spark, awkward_dir, job_output, tmp_path, order
):
    output = str(shutil.copytree(job_output, tmp_path / "out"))
    for name in order:
        getattr(queries, name)(spark, awkward_dir, output)
    history = read_history(spark, output)
    assert history.settings == EDIT_CUTOFF_SETTINGS
    assert_matches_sql(history.watchlist, awkward_dir, full_rebuild_sql("watchlist"))


def test_crewlist_refresh_includes_previously_merged_changes(
    spark, awkward_dir, job_output, tmp_path
):
    output = str(shutil.copytree(job_output, tmp_path / "out"))
    for name in ("merge_title_dump", "apply_series_edits", "refresh_crewlist_edits"):
        getattr(queries, name)(spark, awkward_dir, output)
    StoredTable(spark, f"{output}/crewlist").compact()
    assert_matches_sql(
        read_history(spark, output).crewlist, awkward_dir, full_rebuild_sql("crewlist")
    )


def test_refresh_rejects_mismatched_settings(spark, awkward_dir, job_output):
    with pytest.raises(InputError, match="2024-12-31"):
        queries.refresh_watchlist_edits(
            spark, awkward_dir, str(job_output), EDIT_CUTOFF_SETTINGS
        )


def test_rating_history_is_independent_of_batching(data, stored, assert_defined):
    snapshots = data.raw(schemas.RATING_SNAPSHOTS)
    assert_defined(ratings.build_rating_periods(snapshots), "rating_history")
    for cutoff in (date(2023, 12, 20), date(2024, 1, 12), date(2024, 1, 12), date.max):
        ratings.merge_new_snapshots(
            stored("history"), snapshots.filter(F.col("dump_date") <= cutoff)
        )
    assert_defined(stored("history").read(), "rating_history")


def test_snapshot_older_than_stored_history_is_rejected(data, stored):
    snapshots = data.raw(schemas.RATING_SNAPSHOTS)
    ratings.merge_new_snapshots(
        stored("history"), snapshots.filter("dump_date > '2024-01-01'")
    )
    with pytest.raises(ValueError, match="2023-12-20"):
        ratings.merge_new_snapshots(stored("history"), snapshots)
