"""Check that incremental refreshes select affected rows without shuffling the whole table."""

import pytest

from reelbook.maintenance import queries
from reelbook.operators.skew import filter_by_keys
from tests.comparison import assert_rows
from tests.scaling.shuffles import count_shuffles_with_columns, get_shuffle_columns
from tests.tables import frame


@pytest.mark.parametrize("max_broadcast_rows", [0, 10])
def test_filter_by_keys_returns_same_rows_with_and_without_broadcast(
    spark, max_broadcast_rows
):
    df = frame(
        spark, "note string, key int", [("a", 1), ("a", 1), ("b", 2), ("c", None)]
    )
    keys = frame(spark, "key int", [(1,), (1,), (None,)])
    assert_rows(filter_by_keys(df, keys, max_broadcast_rows), [("a", 1), ("a", 1)])


def test_crewlist_refresh_shuffles_only_edited_credit_counts(
    spark, small_dir, shuffles
):
    report_shuffles = get_shuffle_columns(
        queries.refresh_crewlist_edits(spark, small_dir)
    )
    assert count_shuffles_with_columns(report_shuffles, "entry_id", "crew_type") == 1


def test_title_refresh_filters_logs_and_watchlist_with_broadcast_semi_joins(
    spark, small_dir, shuffles, written_plans
):
    queries.refresh_watchlist_titles(spark, small_dir)
    semi_joins = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "LeftSemi" in line
    ]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)
