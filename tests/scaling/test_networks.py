"""Check that iterative graph jobs shuffle edges when pre-partitioning, not on every iteration."""

import pytest
from pyspark.sql import functions as F

from reelbook.graph import communities, solver
from reelbook.graph.links import Links
from reelbook.sources.scratch import stage
from tests.comparison import largest_task_share
from tests.scaling.shuffles import count_shuffles_with_columns

# Each of the two edge partitionings needs one shuffle, shown in both the initial and final plans.
LAYOUT_SHUFFLES = 4


@pytest.fixture
def system(spark):
    edges = spark.range(50_000).selectExpr(
        "id % 9973 AS node", "id DIV 5 AS hub", "0.1D AS weight", "5 AS hub_size"
    )
    nodes = spark.range(9973).selectExpr(
        "id AS node",
        "6D AS diagonal",
        "0D AS value",
        "sin(id * id) AS residual",
        "1e-3 allowance",
    )
    return stage(nodes), stage(edges)


def test_solver_iterations_do_not_shuffle_edges(system, shuffles):
    solver.solve(*system)
    assert 0 < count_shuffles_with_columns(shuffles, "node", "hub") <= LAYOUT_SHUFFLES


def test_hot_key_edges_are_joined_across_multiple_tasks(spark):
    edges = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 0, id % 100) AS hub", "id AS node"
    )
    values = spark.range(100).selectExpr("id AS hub", "id + 1 AS value")
    with Links(edges, "hub", lane_links=1000) as edges_by_hub:
        joined_df = edges_by_hub.carry(values)
        assert (
            joined_df.count()
            == joined_df.filter(F.col("value") == F.col("hub") + 1).count()
        )
        assert joined_df.count() == 200_000
        assert largest_task_share(joined_df.filter("hub = 0")) < 0.75


def test_solver_stops_iterating_after_convergence(spark, written_plans):
    edges = spark.range(1).selectExpr(
        "id AS node", "id AS hub", "1D AS weight", "1 AS hub_size"
    )
    nodes = edges.selectExpr(
        "node", "3D diagonal", "0D value", "4D residual", "1e-9 allowance"
    )
    assert solver.solve(stage(nodes), stage(edges)).first().value == pytest.approx(2)
    assert sum("curvature" in plan for plan in written_plans) == 1


def test_community_detection_iterations_do_not_shuffle_edges(spark, shuffles):
    viewings = spark.range(48_000).selectExpr(
        "id % 12000 viewer_id", "id DIV 12000 AS film"
    )
    viewings = stage(
        viewings.selectExpr(
            "viewer_id", "concat(viewer_id % 3, '-', film) AS imdb_title_id"
        )
    )
    titles = stage(
        viewings.selectExpr("imdb_title_id", "'Name' AS imdb_name").distinct()
    )
    result = communities.audience_communities(viewings, titles).collect()
    assert [(row.community_films, row.loyalty) for row in result] == [(4, 1.0)] * 12
    # Before pre-partitioning, the edges are joined with the degrees of both endpoints.
    assert (
        count_shuffles_with_columns(shuffles, "viewer_id", "imdb_title_id")
        <= 2 + LAYOUT_SHUFFLES
    )
