"""Check that reports repartition into bounded-size tasks before expanding and aggregating rows."""

from math import ceil

from reelbook.definitions import definition
from reelbook.reports import queries
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.scaling.shuffles import count_shuffles_with_columns, get_shuffle_columns


def test_top_people_does_not_shuffle_at_viewer_title_person_grain(
    spark, small_dir, shuffles
):
    result = queries.top_people(spark, small_dir)
    shuffles |= get_shuffle_columns(result)
    for person_column in ("crew_id", "credit"):
        assert not count_shuffles_with_columns(
            shuffles, "viewer_id", "imdb_title_id", person_column
        )
    assert_matches_sql(result, small_dir, definition("top_people"))


def test_rating_gap_partition_count_scales_with_input_size(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr("reelbook.operators.skew._ROWS_PER_TASK", (50, 50))
    num_partitions = ceil(
        spark.read.parquet(f"{small_dir}/film_log.parquet").count() / 50
    )
    result = queries.rating_gap(spark, small_dir)
    assert (
        f", {num_partitions}), REPARTITION_BY_NUM"
        in get_physical_plan(result).partition("partial_max_by")[2]
    )
    assert_matches_sql(result, small_dir, definition("rating_gap"))


def test_coverage_partition_count_scales_with_input_size(spark, small_dir, monkeypatch):
    monkeypatch.setattr("reelbook.operators.skew._ROWS_PER_TASK", (50, 50))
    num_partitions = ceil(
        spark.read.parquet(f"{small_dir}/film_log.parquet").count() / 50
    )
    result = queries.director_filmography_coverage(spark, small_dir)
    assert f", {num_partitions}), REPARTITION_BY_NUM" in get_physical_plan(result)
    assert_matches_sql(result, small_dir, definition("director_filmography_coverage"))
