"""Conjugate gradient solver for linear systems on a bipartite graph.

Each *node* has one unknown, and nodes are connected only through *hubs*: people through works, or
films through viewers. The equation for each node is

    diagonal * value - sum over its hubs of (weight * sum of the hub's values) = target

Each iteration aggregates values by hub and then by node, so its cost scales with the number of
links rather than the number of node pairs that share a hub. The links are partitioned once by node
and once by hub, so an iteration shuffles only values and partial sums. The conjugate gradient
method needs about the square root of the number of iterations that fixed-point iteration would.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.graph.links import Links
from reelbook.operators.ordering import LARGE_GROUP_ROWS
from reelbook.sources.scratch import Staged

MAX_ITERATIONS = 1000
_NOT_CONVERGED = "abs(residual) > allowance"


def _sum_neighbour_directions(
    state: DataFrame, links_by_node: Links, links_by_hub: Links
) -> DataFrame:
    """For each node, compute the weighted sum of ``direction`` over the nodes of all its hubs."""
    node_messages = links_by_node.carry(state.select("node", "direction"))
    hub_messages = links_by_hub.carry(
        node_messages.groupBy("hub").agg(F.sum("direction").alias("hub_sum"))
    )
    return hub_messages.groupBy("node").agg(
        F.expr("sum(weight * hub_sum)").alias("inflow")
    )


def _apply_system_matrix(
    state: DataFrame, links_by_node: Links, links_by_hub: Links
) -> Staged:
    """Add ``image``, the system matrix times ``direction``, and compute the inner products."""
    image = F.expr("diagonal * direction - inflow")
    with_inflow = _sum_neighbour_directions(state, links_by_node, links_by_hub).join(
        state.drop("image"), "node"
    )
    return Staged(
        with_inflow.withColumn("image", image).drop("inflow"),
        unsettled=F.count_if(F.expr(_NOT_CONVERGED)),
        curvature=F.expr("sum(direction * image)"),
        residual_norm=F.expr("sum(residual * residual / diagonal)"),
        mixed=F.expr("sum(residual * image / diagonal)"),
        image_norm=F.expr("sum(image * image / diagonal)"),
    )


def _conjugate_gradient_step(current: Staged) -> DataFrame:
    """Take the optimal step along the search direction, then update the residual and direction."""
    metrics = current.measures
    alpha = metrics["residual_norm"] / metrics["curvature"]
    # Derive the next residual norm from this iteration's inner products to avoid an extra pass.
    next_norm = (
        metrics["residual_norm"]
        - 2 * alpha * metrics["mixed"]
        + alpha**2 * metrics["image_norm"]
    )
    beta = max(next_norm, 0.0) / metrics["residual_norm"]
    direction = F.col("direction")
    residual = F.col("residual") - alpha * F.col("image")
    return current.rows.withColumns(
        {
            "value": F.col("value") + alpha * direction,
            "residual": residual,
            "direction": residual / F.col("diagonal") + beta * direction,
        }
    )


def solve(
    nodes: DataFrame, links: DataFrame, large_hub_size: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Update each node's ``value`` until its residual is within its tolerance, ``allowance``.

    ``nodes`` has ``node``, ``diagonal``, ``allowance``, an initial ``value`` and its ``residual``
    (the target minus the left-hand side); other columns are passed through. ``links`` has ``node``,
    ``hub`` and the hub's ``weight``. Both should be staged, every node must have a link, and the
    system must be positive definite. Hubs and nodes with more than ``large_hub_size`` links are
    salted and aggregated across tasks.
    """
    with (
        Links(links.select("node", "hub"), "node", large_hub_size) as links_by_node,
        Links(
            links.select("node", "hub", "weight"), "hub", large_hub_size
        ) as links_by_hub,
    ):
        state = nodes.withColumn("direction", F.expr("residual / diagonal"))
        current = _apply_system_matrix(state, links_by_node, links_by_hub)
        if not current.measures["unsettled"]:
            return current.rows.select(nodes.columns)
        for _ in range(MAX_ITERATIONS):
            state = _conjugate_gradient_step(current)
            if state.filter(_NOT_CONVERGED).isEmpty():
                return state.select(nodes.columns)
            with current:
                current = _apply_system_matrix(state, links_by_node, links_by_hub)
    raise RuntimeError(f"no convergence in {MAX_ITERATIONS} passes")
