"""Connected components by randomised contraction.

Each step merges every node into its leader: the node with the lowest hash among itself and its
neighbours. This removes a constant fraction of the nodes regardless of topology, so even a long
chain takes a logarithmic number of steps, each on a smaller graph than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.operators.skew import skew_safe_join
from reelbook.sources.scratch import Staged, stage

# Reseed the hash after this many steps. A large cluster inherits the lowest nearby hash, so keeping
# the seed fixed for a few steps lets it absorb nearly all its neighbours at once.
_STEPS_PER_DRAW = 4
# Truncate the lineage after this many joins when resolving the merge history.
_JOINS_PER_PLAN = 6


def node_priority(node_col: str, step: int = 0) -> Column:
    """Return the hash used for leader selection, where lower values take priority."""
    return F.xxhash64(node_col, F.lit(step // _STEPS_PER_DRAW))


def _normalise_edges(edges: DataFrame) -> Staged:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return Staged(
        ordered.filter(F.col("a") != F.col("b")).distinct(), edges=F.count("*")
    )


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    a_is_lower = node_priority("a", step) < node_priority("b", step)
    lower_end = F.when(a_is_lower, F.col("a")).otherwise(F.col("b")).alias("lower_end")
    return (
        edges.select(F.explode(F.array("a", "b")).alias("node"), lower_end)
        .groupBy("node")
        .agg(F.min_by("lower_end", node_priority("lower_end", step)).alias("leader"))
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    leaders = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined = skew_safe_join(df, leaders, column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def label_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label shared by all nodes connected through ``edges`` (``a``, ``b``)."""
    leader_maps: list[DataFrame] = []
    graph = _normalise_edges(edges)
    while graph.measures["edges"]:
        leaders = stage(_choose_leaders(graph.rows, len(leader_maps)))
        leader_maps.append(leaders)
        with graph:
            graph = _normalise_edges(
                _replace_with_leaders(
                    _replace_with_leaders(graph.rows, "a", leaders), "b", leaders
                )
            )

    labelled = df.withColumn("component", F.col(node_col))
    if not leader_maps:
        return labelled
    final_leaders = leader_maps.pop()
    for num_joins, earlier_leaders in enumerate(reversed(leader_maps), start=1):
        final_leaders = _replace_with_leaders(earlier_leaders, "leader", final_leaders)
        if num_joins % _JOINS_PER_PLAN == 0:
            final_leaders = stage(final_leaders)
    return _replace_with_leaders(labelled, "component", final_leaders)
