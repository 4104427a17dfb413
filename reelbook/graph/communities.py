"""Detect communities of films with shared audiences by maximising bipartite modularity.

Each film starts in its own community. Viewers and films are then alternately reassigned to the
community where their edge count most exceeds the count expected for its size (Barber 2007).
Between iterations, communities are merged if that increases modularity (Liu and Murata 2010).
Labels propagate only along viewer-film edges, so the data determines the number of communities.
The size penalty stops a blockbuster from absorbing everything. Film pairs are never materialised.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.graph.links import Links
from reelbook.operators.ordering import number_rows
from reelbook.operators.skew import skew_safe_join
from reelbook.sources.scratch import Staged, frees_scratch


def _count_community_links(
    links: Links, assignments: DataFrame, neighbour_col: str, node_col: str
) -> DataFrame:
    """Count each node's links to each community in its neighbours' ``assignments``, as ``inside``."""
    sizes = assignments.groupBy("community").agg(F.sum("links").alias("size"))
    neighbour_labels = skew_safe_join(
        assignments.select(neighbour_col, "community"), sizes, "community"
    )
    return (
        links.carry(neighbour_labels)
        .groupBy(
            node_col, F.col(f"{node_col}_links").alias("links"), "community", "size"
        )
        .agg(F.count("*").alias("inside"))
    )


def _modularity_gain_struct(total_links: int) -> Column:
    gain = F.col("inside") - F.col("links") * (F.col("size") / total_links)
    return F.struct(gain.alias("gain"), "community")


def _reassign_viewers(
    links_by_film: Links, films: DataFrame, total_links: int
) -> Staged:
    """Assign each viewer to the ``community`` with the highest modularity gain."""
    counts = _count_community_links(links_by_film, films, "imdb_title_id", "viewer_id")
    best = F.max(_modularity_gain_struct(total_links))
    return Staged(
        counts.groupBy("viewer_id", "links").agg(best["community"].alias("community"))
    )


def _reassign_films(
    links_by_viewer: Links, viewers: DataFrame, total_links: int
) -> Staged:
    """Assign each film to its best ``community``, with one row per viewer community (``audience``).

    The viewer counts (``inside``) also give the edge weights between communities, which avoids
    another scan of the links.
    """
    audiences = (
        _count_community_links(links_by_viewer, viewers, "viewer_id", "imdb_title_id")
        .repartition("imdb_title_id")
        .withColumn(
            "best",
            F.max(_modularity_gain_struct(total_links)).over(
                Window.partitionBy("imdb_title_id")
            ),
        )
        .select(
            "imdb_title_id",
            "links",
            "best.community",
            F.col("community").alias("audience"),
            "inside",
            F.when(
                F.col("community") == F.col("best.community"), F.col("best.gain")
            ).alias("gain"),
        )
    )
    return Staged(audiences, modularity=F.sum("gain") / total_links)


def _find_community_merges(audiences: DataFrame, total_links: int) -> Staged:
    """Find communities whose best merge ``partner`` is larger, breaking size ties by id."""
    endpoints = F.expr("stack(2, audience, inside, community, 0L)").alias(
        "community", "as_viewer"
    )
    size_expr = (
        "struct(double(sum(inside)) AS ends, double(sum(as_viewer)) AS viewers) AS own"
    )
    sizes = (
        audiences.select(endpoints, "inside")
        .groupBy("community")
        .agg(F.expr(size_expr))
    )
    # The merge gain is symmetric, so join each pair once and then emit both directions.
    pair_cols = ("community", "audience")
    community_edges = (
        audiences.filter("community != audience")
        .groupBy(
            F.least(*pair_cols).alias("community"),
            F.greatest(*pair_cols).alias("partner"),
        )
        .agg(F.sum("inside").alias("ties"))
    )
    both_directions = F.expr(
        "stack(2, community, own, partner, other, partner, other, community, own)"
    )
    degree_product = F.expr(
        "own.viewers * (other.ends - other.viewers) + other.viewers * (own.ends - own.viewers)"
    )
    # Normalise by both sizes, or the largest community would be the best partner for all others.
    gain = (F.col("ties") - degree_product / total_links) / F.expr(
        "sqrt(own.ends * other.ends)"
    )
    with Staged(sizes) as staged_sizes:
        pairs = skew_safe_join(community_edges, staged_sizes.rows, "community")
        merges = (
            skew_safe_join(pairs, staged_sizes.rows.toDF("partner", "other"), "partner")
            .withColumn("gain", gain)
            .filter("gain > 0")
            .select(
                both_directions.alias("community", "own", "partner", "other"), "gain"
            )
            .groupBy("community", "own")
            .agg(F.max(F.struct("gain", "other.ends", "partner")).alias("best"))
            .filter(
                "best.ends > own.ends OR best.ends = own.ends AND best.partner > community"
            )
        )
        return Staged(merges.select("community", "best.partner"), count=F.count("*"))


def _apply_community_merges(films: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel films with their community's merge partner, following chains for up to two hops."""
    for _ in range(2):
        films = skew_safe_join(films, merges, "community", "left")
        films = films.withColumn("community", F.coalesce("partner", "community")).drop(
            "partner"
        )
    return films


def _assign_film_communities(
    seen: DataFrame, total_links: int, min_gain: float
) -> DataFrame:
    assignments = seen.groupBy("imdb_title_id").agg(F.count("*").alias("links"))
    # Number communities in hash order so that tie-breaking is not biased by the title id.
    assignments = number_rows(
        assignments, [F.xxhash64("imdb_title_id"), "imdb_title_id"], "community"
    )
    modularity, stale_tables = 0.0, []
    with (
        Links(seen.drop("imdb_title_id_links"), "imdb_title_id") as links_by_film,
        Links(seen.drop("viewer_id_links"), "viewer_id") as links_by_viewer,
    ):
        while True:
            with _reassign_viewers(links_by_film, assignments, total_links) as viewers:
                audiences = _reassign_films(links_by_viewer, viewers.rows, total_links)
            films = audiences.rows.filter("audience = community")
            merges = _find_community_merges(audiences.rows, total_links)
            for table in stale_tables:
                table.discard()
            prev_modularity, modularity = (
                modularity,
                audiences.measures["modularity"] or 0.0,
            )
            if not merges.measures["count"] and modularity - prev_modularity < min_gain:
                return films
            assignments, stale_tables = _apply_community_merges(films, merges.rows), [
                audiences,
                merges,
            ]


@frees_scratch
def audience_communities(
    seen: DataFrame, titles: DataFrame, min_gain: float = 0.002
) -> DataFrame:
    """Return one row per watched film with its community, identified by its most watched film.

    ``loyalty`` is the fraction of the film's ``viewers`` assigned to the same community.
    Iteration stops when no merges remain and modularity improves by less than ``min_gain``.
    """
    with_degrees = seen
    for node_col in ("viewer_id", "imdb_title_id"):
        degrees = seen.groupBy(node_col).agg(F.count("*").alias(f"{node_col}_links"))
        with_degrees = skew_safe_join(with_degrees, degrees, node_col)
    with Staged(with_degrees, count=F.count("*")) as links:
        films = _assign_film_communities(
            links.rows, links.measures["count"] or 1, min_gain
        )

    communities = films.groupBy("community").agg(
        F.min_by("imdb_title_id", F.struct(-F.col("links"), "imdb_title_id")).alias(
            "community_id"
        ),
        F.count("*").alias("community_films"),
    )
    return (
        skew_safe_join(films, communities, "community")
        .join(titles, "imdb_title_id")
        .select(
            "imdb_title_id",
            F.col("imdb_name").alias("name"),
            "community_id",
            "community_films",
            F.col("links").alias("viewers"),
            (F.col("inside") / F.col("links")).alias("loyalty"),
        )
    )
