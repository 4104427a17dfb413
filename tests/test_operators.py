"""Test the generic operators against plain Python results and under data skew."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from reelbook.dataset import Dataset
from reelbook.operators.catalog import prune_catalog
from reelbook.operators.credits import join_credits
from reelbook.operators.logs import all_entries
from reelbook.operators.ordering import number_rows, add_group_sequence
from reelbook.operators.skew import (
    fan_out_join,
    replicate_rows,
    skew_safe_join,
    join_stream_lookup,
    top_n_per_group,
)
from reelbook.operators.viewings import build_watchlist, get_watched_episodes
from reelbook.reports.queries import director_cast_pairs
from reelbook.settings import LOG_CUTOFF_SETTINGS
from tests.comparison import assert_rows, largest_task_share, get_physical_plan
from tests.tables import frame

# Lower Spark's thresholds so that a few megabytes get the same query plan as terabytes would.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SPARK_SKEW_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
}


@pytest.fixture
def executed_plan(capsys):
    def get_executed_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize(
    ("how", "null_safe", "expected"),
    [
        ("inner", [], [(1, "a", "x"), (1, "a", "y")]),
        ("inner", ["k"], [(1, "a", "x"), (1, "a", "y"), (None, "c", "z")]),
        ("left", [], [(1, "a", "x"), (1, "a", "y"), (2, "b", None), (None, "c", None)]),
        ("left_semi", [], [(1, "a")]),
        ("left_anti", [], [(2, "b"), (None, "c")]),
    ],
)
def test_skew_safe_join_types(spark, how, null_safe, expected):
    left = frame(spark, "k int, l string", [(1, "a"), (2, "b"), (None, "c")])
    right = frame(spark, "k int, r string", [(1, "x"), (1, "y"), (None, "z")])
    assert_rows(skew_safe_join(left, right, "k", how, null_safe), expected)


@pytest.mark.parametrize("max_broadcast_rows", [1, 2])
def test_broadcast_and_salted_lookups_match(spark, max_broadcast_rows):
    rows = [([1, 1, 2, 3, None][n % 5], n) for n in range(100)]
    lookup = {1: "x", 2: "y"}
    left = frame(spark, "k int, n int", rows)
    right = frame(spark, "k int, r string", lookup.items())
    joined = join_stream_lookup(left, right, "k", "n", max_broadcast_rows)
    assert_rows(joined, [(key, n, lookup.get(key)) for key, n in rows])


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        skew_safe_join(frame(spark, "id int", [(1,)]), spark.range(2), "id")


def test_skew_safe_join_splits_hot_key_unlike_plain_join(
    spark, configure, executed_plan
):
    configure(LARGE_SCALE_CONFIG)
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS title", "xxhash64(id) AS viewer"
    )
    counts = df.groupBy("title").count()

    def get_plan(joined) -> str:
        return executed_plan(
            joined.groupBy("title").agg(F.max(F.col("viewer") % F.col("count")))
        )

    assert "skew=true" not in get_plan(df.join(counts, "title"))
    assert "skew=true" in get_plan(skew_safe_join(df, counts, "title"))


def test_episode_and_credit_joins_balance_hot_keys_at_default_skew_settings(
    spark, configure
):
    configure(SPARK_SKEW_DEFAULTS)
    entries = spark.range(900_000).selectExpr(
        "id AS entry_id",
        "id AS viewer_id",
        "string(if(id % 3 = 0, 0, id % 500)) AS imdb_title_id",
        "1 AS season",
        "int(NULL) AS latest_episode",
    )
    episodes = spark.range(5000).selectExpr(
        "string(id) AS imdb_episode_id",
        "string(id % 500) AS imdb_title_id",
        "1 AS imdb_season",
        "int(id / 500) AS imdb_episode_number",
    )
    films, credits = (
        df.withColumnRenamed("imdb_title_id", "imdb_id") for df in (entries, episodes)
    )
    for joined in (
        get_watched_episodes(entries, episodes),
        join_credits(films, credits, 100),
    ):
        assert joined.count() == 9_000_000 and largest_task_share(joined) < 0.25


def test_fan_out_join_balances_many_to_many_hot_key_using_sizes(spark, configure):
    configure(SPARK_SKEW_DEFAULTS)
    cast = spark.range(3100).selectExpr("greatest(id, 2999) AS item", "id AS person")
    sizes = cast.groupBy("item").agg((F.count("*") ** 2).alias("work"))
    pairs = fan_out_join(
        cast, cast.toDF("item", "other"), ["item"], "person", sizes=sizes
    )
    assert pairs.count() == 9_000_100 and largest_task_share(pairs) < 0.25


def test_director_cast_pairs_scans_watchlist_once(spark, small_dir, written_plans):
    final_plan = get_physical_plan(director_cast_pairs(spark, small_dir))
    assert (
        sum(
            "watch_date#" in plan or "imdb#" in plan
            for plan in [*written_plans, final_plan]
        )
        == 1
    )


def test_credits_are_filtered_to_watched_items_before_explode(
    spark, small_dir, written_plans
):
    Dataset.from_parquet(spark, small_dir).crewlist(LOG_CUTOFF_SETTINGS, ["Director"])
    [credits_plan] = written_plans
    assert "LeftSemi" in credits_plan.rpartition("Generate")[2]


def test_replicate_rows_numbers_copies_consecutively_across_arrays(spark):
    copies = replicate_rows(spark.range(1), F.lit(25_000), "copy")
    assert sorted(row.copy for row in copies.collect()) == list(range(1, 25_001))


def test_top_n_applies_partial_limit_before_shuffle(spark, executed_plan):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS side", "id")
    top_df = top_n_per_group(df, ["side"], [F.desc("id")], 2)
    assert_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "Partial" in executed_plan(top_df).partition("Exchange")[2]


def test_excluded_catalog_tables_are_not_read(spark, small_dir):
    watchlist = Dataset.from_parquet(spark, small_dir).watchlist(
        LOG_CUTOFF_SETTINGS, "episodes"
    )
    tables = {path.rpartition("/")[2] for path in watchlist.inputFiles()}
    assert tables == {
        "film_log.parquet",
        "series_log.parquet",
        "title_episodes.parquet",
    }


def test_pruned_catalog_produces_same_watchlist(spark, awkward_dir):
    dataset = Dataset.from_parquet(spark, awkward_dir)
    logs = [
        log.filter("entry_id % 20 = 0") for log in (dataset.films(), dataset.series())
    ]
    catalog = dataset.catalog()
    pruned = prune_catalog(catalog, all_entries(*logs), max_broadcast_rows=100)
    assert pruned.titles.count() < 30 < catalog.titles.count()
    assert (
        prune_catalog(catalog, logs[0], 100).ratings.count() < catalog.ratings.count()
    )
    expected = build_watchlist(*logs, catalog, LOG_CUTOFF_SETTINGS).collect()
    assert_rows(build_watchlist(*logs, pruned, LOG_CUTOFF_SETTINGS), expected)
    assert prune_catalog(catalog, all_entries(*logs), max_broadcast_rows=1) is catalog


def test_watchlist_shuffles_each_log_once_and_never_viewings(
    spark, small_dir, configure, capsys
):
    configure(LARGE_SCALE_CONFIG)
    Dataset.from_parquet(spark, small_dir).watchlist(LOG_CUTOFF_SETTINGS).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    log_shuffles = [columns for columns in shuffle_inputs if "entry_id" in columns]
    assert len(log_shuffles) == 2
    assert not any(
        "episode_number" in columns or "genres" in columns for columns in log_shuffles
    )
    assert not any(
        unused in plan for unused in ("film_name", "watched_with", "original_title")
    )


def test_rows_are_numbered_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = random.Random(1).sample(range(-(2**61), 2**61), 500)
    numbered = number_rows(
        frame(spark, "id bigint", zip(ids)), [F.desc("id")], "number"
    )
    assert_rows(
        numbered, [(id_, n) for n, id_ in enumerate(sorted(ids, reverse=True), 1)]
    )


@pytest.mark.parametrize("large_group_rows", [1, 20, 10**6])
def test_group_sequence_is_independent_of_large_group_threshold(
    spark, configure, large_group_rows
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [
        (rng.choice([0, 1, rng.randrange(40)]), n, rng.choice([None, "a"]))
        for n in range(200)
    ]
    expected = []
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group_rows = list(group_rows)
        for position, (row, previous) in enumerate(
            zip(group_rows, [None, *group_rows]), 1
        ):
            expected.append(
                (*row, position, group_rows[0][1], *(previous or [None] * 3)[1:])
            )
    df = frame(spark, "g int, n int, note string", rows)
    result = add_group_sequence(df, ["g"], ["n"], ["note"], large_group_rows)
    assert_rows(
        result.select(*df.columns, "position", "first.n", "previous.*"), expected
    )


def test_all_large_groups_use_distributed_sort(spark, monkeypatch):
    sorted_row_counts = []

    def spy_number_rows(df, order, name):
        sorted_row_counts.append(df.count())
        return number_rows(df, order, name)

    monkeypatch.setattr("reelbook.operators.ordering.number_rows", spy_number_rows)
    input_df = spark.range(1500 * 4 + 1).selectExpr("id DIV 4 AS g", "id AS n")
    result = add_group_sequence(input_df, ["g"], ["n"], large_group_rows=4)
    assert sorted_row_counts == [1500 * 4]
    assert_rows(
        result.select("n", "position"), [(n, n % 4 + 1) for n in range(1500 * 4 + 1)]
    )
