"""Collaboration graph of people credited on the same film or series.

All algorithms run on the bipartite person-work edges. Person-person pairs are never materialised,
so the cost of a daily show with thousands of guests is linear in its number of credits.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelbook.graph.components import label_components, node_priority
from reelbook.graph.solver import solve
from reelbook.operators.catalog import Catalog
from reelbook.operators.credits import get_work_credits
from reelbook.operators.skew import skew_safe_join
from reelbook.sources.scratch import Staged, frees_scratch, create_scratch_folder, stage

# Target number of edges per salt bucket (the ``lane`` column) for a single person or work.
LINKS_PER_SALT_BUCKET = 100_000
_NODE_COLUMNS = ("crew_id", "work_id")


def build_credit_links(catalog: Catalog) -> DataFrame:
    """Return distinct (``crew_id``, ``work_id``) edges, staged for reuse."""
    return stage(get_work_credits(catalog).select("crew_id", "work_id").distinct())


@frees_scratch
def networks(links: DataFrame) -> DataFrame:
    """Return each person's connected component: its smallest id and its people and work counts."""
    anchors = stage(
        links.groupBy("work_id").agg(
            F.min_by("crew_id", node_priority("crew_id")).alias("anchor")
        )
    )
    anchored_links = skew_safe_join(links, anchors, "work_id", "left")
    star_edges = anchored_links.select(
        F.col("crew_id").alias("a"), F.col("anchor").alias("b")
    )
    # Attribute each work only to its anchor person, so it is counted once in its component.
    work_count = F.count_if(F.col("crew_id") == F.col("anchor")).alias("anchored")
    people = stage(
        label_components(
            anchored_links.groupBy("crew_id").agg(work_count), "crew_id", star_edges
        )
    )
    component_stats = people.groupBy("component").agg(
        F.min("crew_id").alias("component_id"),
        F.count("*").alias("people"),
        F.sum("anchored").alias("works"),
    )
    return skew_safe_join(people, component_stats, "component", "left").drop(
        "component", "anchored"
    )


def _partition_links(links: DataFrame, node_col: str) -> DataFrame:
    """Partition edges by ``node_col`` and salt, and persist them to avoid a shuffle per level."""
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64(*_NODE_COLUMNS), F.col(f"{node_col}_lanes"))
    return (
        links.withColumn("lane", salt)
        .repartition(num_partitions, node_col, "lane")
        .persist()
    )


def _expand_frontier(
    links: DataFrame, frontier: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return the frontier's neighbours, each with the smallest ``via_id`` that reaches it."""
    salts = F.explode(F.sequence(F.lit(0), F.col(f"{src_col}_lanes") - 1)).alias("lane")
    return (
        links.join(
            frontier.select(src_col, salts, "via_id").hint("shuffle_hash"),
            [src_col, "lane"],
        )
        .groupBy(dst_col, f"{dst_col}_lanes")
        .agg(F.min("via_id").alias("via_id"))
    )


def _breadth_first_search(links: DataFrame, source: DataFrame) -> DataFrame:
    """Return all people reachable from ``source``, writing each BFS level as a table partition."""
    spark, level = links.sparkSession, source
    scratch_dir = create_scratch_folder(spark, "levels")
    by_person, by_work = (
        _partition_links(links, node_col) for node_col in _NODE_COLUMNS
    )

    def read_levels(*levels: int) -> DataFrame:
        paths = [scratch_dir.child(f"hops={hops}") for hops in levels if hops >= 0]
        return spark.read.schema(source.schema).parquet(*paths)

    try:
        for hops in count():
            observation, path = Observation(), scratch_dir.child(f"hops={hops}")
            level.observe(observation, F.count("*").alias("people")).write.parquet(path)
            if not observation.get["people"]:
                return spark.read.parquet(scratch_dir.path)
            frontier = read_levels(hops).withColumn("via_id", F.col("crew_id"))
            neighbours = _expand_frontier(
                by_work,
                _expand_frontier(by_person, frontier, *_NODE_COLUMNS),
                *reversed(_NODE_COLUMNS),
            )
            # The graph is undirected, so any visited neighbour is in one of the last two levels.
            level = neighbours.join(read_levels(hops - 1, hops), "crew_id", "left_anti")
    finally:
        by_person.unpersist()
        by_work.unpersist()


def compute_degrees_of_separation(
    links: DataFrame, lane_links: int = LINKS_PER_SALT_BUCKET
) -> DataFrame:
    """Compute each person's shortest-path distance (``hops``) from the person with the most works.

    ``via_id`` is the smallest predecessor id on a shortest path. Search depth is unlimited, and
    unreachable people have null ``hops`` and ``via_id``.
    """
    people, works = (
        links.groupBy(node_col)
        .count()
        .withColumn(f"{node_col}_lanes", F.ceil(F.col("count") / lane_links))
        for node_col in _NODE_COLUMNS
    )
    people = Staged(
        people, source=F.min_by("crew_id", F.struct(-F.col("count"), "crew_id"))
    )
    all_people = people.rows.drop("count")
    source_id = F.lit(people.measures["source"]).cast("string")
    source = all_people.filter(F.col("crew_id") == source_id)
    links_with_salt_counts = skew_safe_join(links, all_people, "crew_id")
    with Staged(
        skew_safe_join(links_with_salt_counts, works.drop("count"), "work_id")
    ) as staged:
        visited = _breadth_first_search(
            staged.rows, source.withColumn("via_id", F.lit(None).cast("string"))
        )
    return all_people.join(visited, "crew_id", "left").select(
        "crew_id", source_id.alias("source_id"), "hops", "via_id"
    )


@frees_scratch
def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each person's PageRank on the person-work graph, within a relative ``tolerance``.

    Scores are scaled to average 1 across people and works. Substituting the work equations into
    the person equations gives a linear system in score per edge. Its inverse is non-negative, so
    residuals within ``tolerance`` of the right-hand side guarantee the same bound for every score.
    """
    links = links.select(F.col("crew_id").alias("node"), F.col("work_id").alias("hub"))
    hub_sizes = links.groupBy("hub").agg(F.count("*").alias("hub_size"))
    edges = stage(skew_safe_join(links, hub_sizes, "hub", "left"))
    rhs = (1 - damping) * (1 + damping * F.sum(1 / F.col("hub_size")))
    initial_state = edges.groupBy("node").agg(
        F.count("*").alias("diagonal"),
        F.lit(0.0).alias("value"),
        rhs.alias("residual"),
        (tolerance * rhs).alias("allowance"),
    )
    solution = solve(
        stage(initial_state), edges.withColumn("weight", damping**2 / F.col("hub_size"))
    )
    return solution.select(
        F.col("node").alias("crew_id"),
        F.col("diagonal").alias("works"),
        (F.col("diagonal") * F.col("value")).alias("score"),
    )
