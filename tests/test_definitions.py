"""Check that queries exactly match their reference SQL definitions and handle empty input."""

import pytest

from reelbook.cli import available_queries
from reelbook.dataset import CATALOG_TABLES, Dataset
from reelbook.definitions import definition
from reelbook.operators.logs import add_watched_season_id
from reelbook.sources.scratch import stage
from tests.comparison import assert_matches_sql
from tests.tables import write_tables

QUERIES = available_queries()
SQL_NAME_OVERRIDES = {
    "watchlist_sheet": "watchlist",
    "crewlist_sheet": "crewlist",
    "resume_viewing_history": "rows_per_viewer",
}
# Not expressible in SQL; other test modules validate these against brute force or held-out data.
QUERIES_WITHOUT_SQL = {
    "audit_sample",
    "approx_title_reach",
    "approx_person_reach",
    "approx_watch_time_quantiles",
    "collaboration_components",
    "degrees_of_separation",
    "people_pagerank",
    "similar_viewers",
    "film_communities",
    "debiased_film_scores",
    "predict_film_ratings",
    "recommend_films",
    "viewer_taste_clusters",
    "predict_season_dropout",
    "impute_film_runtimes",
    "detect_wrong_title_ids",
}
# Exact (non-approximate) queries whose plans depend on a statistic computed from the data.
SIZE_AWARE_QUERIES = [
    "apply_series_edits",
    "rating_history",
    "rewatch_history",
    "co_watched_films",
]


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("part", CATALOG_TABLES)
def test_catalog_table_matches_sql_definition(spark, data_dir, part):
    dataset = Dataset.from_parquet(spark, data_dir)
    assert_matches_sql(dataset.part(part), data_dir, definition(f"typed_{part}"))
    omitted_df = getattr(dataset.catalog(*(CATALOG_TABLES.keys() - {part})), part)
    assert omitted_df.dtypes == dataset.part(part).dtypes


def test_clean_logs_match_sql_definitions(spark, data_dir):
    dataset = Dataset.from_parquet(spark, data_dir)
    assert_matches_sql(dataset.films(), data_dir, definition("clean_films"))
    assert_matches_sql(
        add_watched_season_id(dataset.series()), data_dir, definition("clean_series")
    )


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL) + SIZE_AWARE_QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path, {})).collect() == []


def test_plan_check_detects_nested_loop_join_in_staged_table(spark):
    with pytest.raises(AssertionError, match="NestedLoop"):
        stage(spark.range(2).crossJoin(spark.range(2).toDF("other")))
