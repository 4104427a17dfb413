"""Check that joining credits avoids unnecessary shuffles and scans at any scale."""

from reelbook.dataset import Dataset
from reelbook.definitions import definition
from reelbook.operators.credits import join_credits
from reelbook.settings import LOG_CUTOFF_SETTINGS
from reelbook.sources.scratch import stage
from tests.comparison import get_physical_plan
from tests.scaling.shuffles import count_shuffles_with_columns, get_shuffle_columns


def test_crewlist_avoids_shuffling_full_viewings_and_broadcasting_credits(
    spark, small_dir, shuffles
):
    crewlist = Dataset.from_parquet(spark, small_dir).crewlist(LOG_CUTOFF_SETTINGS)
    shuffles |= get_shuffle_columns(crewlist)
    assert "Broadcast" not in get_physical_plan(crewlist)
    assert count_shuffles_with_columns(shuffles, "entry_id") == 2
    assert not count_shuffles_with_columns(shuffles, "entry_id", "runtime")


def test_staged_viewings_and_credits_are_each_shuffled_once(spark, shuffles):
    viewings = stage(
        spark.range(30_000).selectExpr("id AS entry_id", "string(id % 99) imdb_id")
    )
    credits = spark.range(198).selectExpr(
        "string(id % 99) AS imdb_id", "string(id) AS crew_id"
    )
    joined_df = join_credits(viewings, credits, max_broadcast_rows=0)
    shuffle_columns = sorted(map(sorted, get_shuffle_columns(joined_df).values()))
    assert shuffle_columns == [
        ["_key", "_lane", "crew_id"],
        ["_key", "_lane", "entry_id"],
    ]
    assert (joined_df.columns, joined_df.count()) == (
        ["entry_id", "imdb_id", "crew_id"],
        60_000,
    )


def test_writer_credits_do_not_shuffle_director_columns(spark, small_dir, shuffles):
    Dataset.from_parquet(spark, small_dir).crewlist(LOG_CUTOFF_SETTINGS, ["Writer"])
    shuffle_columns = set().union(*shuffles.values())
    assert shuffle_columns & {"writers", "writer_ids"}
    assert not shuffle_columns & {"directors", "director_ids"}
