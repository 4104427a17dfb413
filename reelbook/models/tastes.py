"""Cluster viewers by the genres they watch, and recommend films that are popular per cluster."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.cells import filled_pieces
from reelbook.functions.measures import total
from reelbook.models.fitting import build_sparse_vectors
from reelbook.operators.catalog import filter_in_catalog
from reelbook.operators.ordering import number_rows
from reelbook.operators.skew import (
    replicate_rows,
    skew_safe_join,
    repartition_by_workload,
    top_n_per_group,
)
from reelbook.sources.scratch import Staged, frees_scratch, stage

# Half-life of the exponential decay applied to a viewing's recommendation weight.
HALF_LIFE_DAYS = 150
# Weight of a film's global popularity, relative to 1 for its popularity in the viewer's cluster.
GLOBAL_POPULARITY_WEIGHT = 0.3
# Effectively unlimited: k-means always converges, but Spark requires an iteration limit.
_KMEANS_MAX_ITER = 2**31 - 1


def build_genre_profiles(
    entries: DataFrame, titles: DataFrame, min_titles: int = 1
) -> DataFrame:
    """Compute each genre's ``share`` of a viewer's distinct ``titles`` that have any genre."""
    title_genres = titles.select(
        "imdb_title_id", filled_pieces("genres").alias("genres")
    )
    watched_titles = entries.select("viewer_id", "imdb_title_id").distinct()
    counts = (
        skew_safe_join(watched_titles, title_genres, "imdb_title_id")
        .select("viewer_id", F.posexplode("genres").alias("position", "genre"))
        .groupBy("viewer_id", "genre")
        .agg(
            F.count("*").alias("with_genre"),
            F.count_if(F.col("position") == 0).alias("leading"),
        )
        .withColumn("titles", F.sum("leading").over(Window.partitionBy("viewer_id")))
    )
    share = (F.col("with_genre") / F.col("titles")).alias("share")
    return counts.filter(F.col("titles") >= min_titles).select(
        "viewer_id", "titles", "genre", share
    )


def assign_clusters(
    profiles: DataFrame, groups: int, attempts: int = 1, tolerance: float = 5e-3
) -> DataFrame:
    """Assign each profiled viewer a ``cluster_id`` using the lowest-cost seeded k-means run.

    Each run uses all genres as features and stops when no centroid moves more than ``tolerance``.
    """
    num_rows = profiles.count()
    if groups == 1 or not num_rows:
        return profiles.select("viewer_id", F.lit(0).alias("cluster_id")).distinct()
    features = profiles.withColumnsRenamed({"genre": "feature", "share": "value"})
    # k-means initialisation depends on row order, so partition and sort deterministically.
    vectors = (
        repartition_by_workload(
            build_sparse_vectors(features, "viewer_id"), "viewer_id", work=num_rows
        )
        .sortWithinPartitions("viewer_id")
        .persist()
    )
    try:
        kmeans = KMeans(
            k=groups,
            maxIter=_KMEANS_MAX_ITER,
            tol=tolerance,
            predictionCol="cluster_id",
        )
        models = [kmeans.setSeed(seed).fit(vectors) for seed in range(attempts)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return stage(best_model.transform(vectors).select("viewer_id", "cluster_id"))
    finally:
        vectors.unpersist()


@frees_scratch
def taste_clusters(
    entries: DataFrame, titles: DataFrame, groups: int = 8, min_titles: int = 10
) -> DataFrame:
    """Return each viewer's cluster and the distance from their genre profile to its centroid."""
    profiles = stage(build_genre_profiles(entries, titles, min_titles))
    assignments = assign_clusters(profiles, groups, attempts=3, tolerance=1e-4)
    clustered_profiles = profiles.join(assignments, "viewer_id")
    share, centroid = F.col("share"), F.col("centre")
    centroids = (
        clustered_profiles.groupBy("cluster_id", "genre")
        .agg(F.sum(share).alias("summed"))
        .join(assignments.groupBy("cluster_id").count(), "cluster_id")
        .withColumn("centre", F.col("summed") / F.col("count"))
        .withColumn(
            "squared_length", F.sum(centroid**2).over(Window.partitionBy("cluster_id"))
        )
    )
    # Profiles are sparse: start from the centroid's squared norm and adjust for non-zero genres.
    squared_distance = F.first("squared_length") + F.sum(
        (share - centroid) ** 2 - centroid**2
    )
    return (
        skew_safe_join(clustered_profiles, centroids, ["cluster_id", "genre"])
        .groupBy("viewer_id", "titles", "cluster_id")
        .agg(F.sqrt(F.greatest(squared_distance, F.lit(0.0))).alias("distance"))
    )


def _rank_films_by_cluster(watched: DataFrame, groups: int) -> DataFrame:
    """Rank all ``watched`` films from 1 per cluster by their share of recency-weighted viewings."""
    weight = F.col("weight")
    weight_cols = [f"weight_{cluster_id}" for cluster_id in range(groups)]
    cluster_weights = [
        total(F.when(F.col("cluster_id") == cluster_id, weight)).alias(name)
        for cluster_id, name in enumerate(weight_cols)
    ]
    films = Staged(
        watched.groupBy("imdb_title_id").agg(
            F.sum(weight).alias("weight"), *cluster_weights
        ),
        films=F.count("*"),
        **{name: F.sum(name) for name in ("weight", *weight_cols)},
    )

    def share(name: str) -> Column:
        return F.col(name) / (films.measures[name] or 1)

    scores = F.array(
        *(
            share(name) + GLOBAL_POPULARITY_WEIGHT * share("weight")
            for name in weight_cols
        )
    )
    scored = films.rows.select(
        "imdb_title_id", F.posexplode(scores).alias("cluster_id", "score")
    )
    ranked = number_rows(
        scored, ["cluster_id", F.desc("score"), "imdb_title_id"], "rank"
    )
    rank_offset = F.col("cluster_id").cast("long") * films.measures["films"]
    return ranked.withColumn("rank", F.col("rank") - rank_offset)


@frees_scratch
def recommendations(
    films: DataFrame,
    titles: DataFrame,
    cutoff: date,
    places: int = 10,
    groups: int = 12,
) -> DataFrame:
    """Recommend to each viewer the unseen films their cluster watched most before ``cutoff``.

    A viewer who has watched n films only needs the cluster's top n + ``places`` as candidates,
    so the cost scales with the size of the log rather than with viewers times films.
    """
    age_days = F.datediff(F.lit(cutoff), F.max("watch_date"))
    # Integer weights make the sums order-independent, so ties are stable between runs.
    weight = F.ceil(2**16 * F.pow(0.5, age_days / HALF_LIFE_DAYS)).alias("weight")
    training = filter_in_catalog(films.filter(F.col("watch_date") < cutoff), titles)
    watched = stage(training.groupBy("viewer_id", "imdb_title_id").agg(weight))

    assignments = assign_clusters(stage(build_genre_profiles(watched, titles)), groups)
    # Viewers who only watched films without a genre go into an extra cluster.
    viewers = (
        watched.groupBy("viewer_id").count().join(assignments, "viewer_id", "left")
    )
    num_candidates = F.col("count") + places
    viewers = Staged(
        viewers.fillna({"cluster_id": groups}), deepest=F.max(num_candidates)
    )
    rankings = _rank_films_by_cluster(
        skew_safe_join(watched, viewers.rows, "viewer_id"), groups + 1
    )

    candidate_ranks = replicate_rows(viewers.rows, num_candidates, "rank")
    top_films = rankings.filter(F.col("rank") <= (viewers.measures["deepest"] or 0))
    candidates = skew_safe_join(candidate_ranks, top_films, ["cluster_id", "rank"])
    # Force a sort-merge join: viewings compress so well that Spark would broadcast millions.
    unseen = candidates.join(
        watched.hint("merge"), ["viewer_id", "imdb_title_id"], "left_anti"
    )
    return top_n_per_group(unseen, ["viewer_id"], ["rank"], places).select(
        "viewer_id", "place", "imdb_title_id", "score"
    )
