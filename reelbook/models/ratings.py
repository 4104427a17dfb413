"""Models trained on viewer ratings: debiased film scores and per-viewer rating predictions."""

from datetime import date
from statistics import mean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.measures import (
    VIEWER_RATING_SCALE,
    valid_public_rating,
    valid_rating,
)
from reelbook.graph.solver import solve
from reelbook.models.fitting import (
    add_group_offsets,
    clamp,
    fit_linear_score,
    with_missing_indicator,
)
from reelbook.operators.catalog import Catalog, filter_in_catalog
from reelbook.operators.skew import skew_safe_join
from reelbook.sources.scratch import Staged, frees_scratch, stage

# Grouping keys for the rating offsets, applied in order, and the number of ratings at which a
# group's offset is shrunk to half its mean residual.
_RATING_GROUP_SHRINKAGE = {
    ("viewer_id",): 4,
    ("imdb_title_id",): 8,
    ("viewer_id", "first_genre"): 8,
}


@frees_scratch
def debiased_scores(
    films: DataFrame, titles: DataFrame, penalty: float = 5.0, max_error: float = 5e-4
) -> DataFrame:
    """Score each film, correcting for viewer bias and small sample sizes.

    A viewer's mean rating of a film is modelled as the global mean plus a viewer offset and a film
    offset, fitted by least squares with an L2 ``penalty``. The optimal viewer offsets follow from
    the film offsets, so only the latter are solved for. A film's ``dominance_margin`` is how far
    its diagonal exceeds the off-diagonal terms of its equation; residuals within ``max_error``
    times that margin guarantee that every score is accurate to within ``max_error``.
    """
    mean_ratings = (
        filter_in_catalog(films.filter(valid_rating().isNotNull()), titles)
        .groupBy(F.col("imdb_title_id").alias("node"), F.col("viewer_id").alias("hub"))
        .agg(F.avg("my_rating").alias("rating"))
    )
    with Staged(mean_ratings, overall=F.avg("rating")) as observations:
        global_mean = observations.measures["overall"] or 0.0
        deviation = F.col("rating") - global_mean
        weight = F.col("weight")
        viewer_stats = observations.rows.groupBy("hub").agg(
            (1 / (F.count("*") + penalty)).alias("weight"),
            F.sum(deviation).alias("leniency"),
        )
        edges = stage(skew_safe_join(observations.rows, viewer_stats, "hub", "left"))

    dominance_margin = penalty * (1 + F.sum(weight))
    equations = edges.groupBy("node").agg(
        F.count("*").alias("raters"),
        F.avg("rating").alias("mean_rating"),
        (F.count("*") + penalty).alias("diagonal"),
        F.lit(0.0).alias("value"),
        F.sum(deviation - weight * F.col("leniency")).alias("residual"),
        (max_error * dominance_margin).alias("allowance"),
    )
    return solve(stage(equations), edges).select(
        F.col("node").alias("imdb_title_id"),
        "raters",
        "mean_rating",
        (global_mean + F.col("value")).alias("score"),
    )


@frees_scratch
def predict_ratings(films: DataFrame, catalog: Catalog, cutoff: date) -> DataFrame:
    """Predict the valid ratings of catalogue films watched on or after ``cutoff``.

    A regression on the public rating and the cinema and rewatch flags is trained on earlier
    viewings, then adjusted with per-viewer, per-film and per-viewer-genre offsets.
    """
    title_attrs = catalog.titles.join(
        catalog.ratings, F.col("imdb_title_id") == F.col("imdb_id"), "left"
    )
    rated_films = films.filter(
        valid_rating().isNotNull() & F.col("watch_date").isNotNull()
    )
    df = stage(
        skew_safe_join(rated_films, title_attrs, "imdb_title_id").select(
            "entry_id",
            "viewer_id",
            "imdb_title_id",
            "my_rating",
            "cinema_flag",
            "first_watch_flag",
            valid_public_rating().alias("public"),
            F.substring_index("genres", ",", 1).alias("first_genre"),
            (F.col("watch_date") < cutoff).alias("training"),
        )
    )
    rating = F.col("my_rating")
    features = [
        *with_missing_indicator(F.col("public")),
        F.col("cinema_flag"),
        ~F.col("first_watch_flag"),
    ]
    score = fit_linear_score(
        df.filter("training"), rating, features, float(mean(VIEWER_RATING_SCALE))
    )
    df = df.withColumn("score", score)
    df = add_group_offsets(
        df, _RATING_GROUP_SHRINKAGE, rating - F.col("score"), F.lit(1)
    )
    predicted = clamp(F.col("score"), *VIEWER_RATING_SCALE).alias("predicted_rating")
    return df.filter(~F.col("training")).select(
        "entry_id", "viewer_id", "imdb_title_id", "my_rating", predicted
    )
