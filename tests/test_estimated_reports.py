"""Check that sketch-based reports stay within their stated error bounds of the exact results."""

import pytest

from reelbook.reports import queries, reach, watch_time
from tests.brute_force import select


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_viewers_are_close(result, exact_rows: list[tuple]) -> None:
    """Assert that the last column (estimated viewers) is within tolerance and the rest are exact."""
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    rows = result.collect()
    assert sorted(row[:-1] for row in rows) == sorted(exact_counts)
    errors = [
        (abs(row.viewers - exact_counts[row[:-1]]), exact_counts[row[:-1]])
        for row in rows
    ]
    assert all(error <= max(0.15 * exact, 3) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 1) for error, exact in errors) >= 0.99 * len(
        errors
    )


def assert_quantiles_are_close(result, minutes_by_month: dict) -> None:
    rows = result.collect()
    assert sorted(row.watch_month for row in rows) == sorted(minutes_by_month)
    for row in rows:
        minutes = minutes_by_month[row.watch_month]
        assert row.viewers == len(minutes)
        for name, q in watch_time.WATCH_TIME_QUANTILES.items():
            assert row[name] in minutes
            assert sum(m < row[name] for m in minutes) <= (q + 0.005) * len(minutes)
            assert sum(m <= row[name] for m in minutes) >= (q - 0.005) * len(minutes)


def test_title_reach(spark, data_dir):
    sql = """
        SELECT type, imdb_title_id, period, count(*), count(DISTINCT viewer_id)
        FROM viewings_by_period WHERE imdb_title_id IS NOT NULL AND watch_date IS NOT NULL
        GROUP BY ALL
    """
    exact_rows = select(data_dir, "viewings_by_period", sql)
    assert_viewers_are_close(queries.approx_title_reach(spark, data_dir), exact_rows)


def test_person_reach(spark, data_dir):
    sql = """
        SELECT crew_id, coalesce(crew_type, 'All'), count(*), count(DISTINCT viewer_id)
        FROM crewlist WHERE crew_id <> '' GROUP BY crew_id, ROLLUP (crew_type)
    """
    exact_rows = select(data_dir, "crewlist", sql)
    assert_viewers_are_close(queries.approx_person_reach(spark, data_dir), exact_rows)


def test_watch_time_quantiles(spark, data_dir):
    sql = """
        SELECT month, list(minutes) FROM (
            SELECT viewer_id, date_trunc('month', watch_date)::DATE AS month,
                coalesce(sum(runtime), 0) AS minutes
            FROM watchlist WHERE watch_date IS NOT NULL GROUP BY ALL
        ) GROUP BY month
    """
    minutes_by_month = dict(select(data_dir, "watchlist", sql))
    assert_quantiles_are_close(
        queries.approx_watch_time_quantiles(spark, data_dir), minutes_by_month
    )


def test_sketch_size_is_bounded_for_large_audience(spark):
    viewings = spark.range(600_000).selectExpr(
        "'Film' AS type",
        "'tt1' AS imdb_title_id",
        "make_date(2024, 1 + id DIV 300000, 9) AS watch_date",
        "id % 400000 AS viewer_id",
    )
    sketches = reach.monthly_audiences(viewings)
    assert all(len(row.audience) < 17_000 for row in sketches.collect())
    exact_rows = [
        ("Film", "tt1", period, 300_000, 300_000) for period in ("2024-01", "2024-02")
    ]
    exact_rows += [
        ("Film", "tt1", period, 600_000, 400_000) for period in ("2024", "all")
    ]
    assert_viewers_are_close(reach.estimate_title_reach(sketches), exact_rows)
