"""Predict, when a viewer starts a season, the probability that they will not finish it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.estimates import MINISERIES
from reelbook.functions.measures import valid_public_rating
from reelbook.models.fitting import (
    add_group_offsets,
    clamp,
    fit_linear_score,
    with_missing_indicator,
)
from reelbook.operators.catalog import Catalog
from reelbook.operators.skew import skew_safe_join
from reelbook.sources.scratch import frees_scratch, stage

# Grouping keys for the log-odds offsets, applied in order, and the prior precision of each.
_DROPOUT_GROUP_SHRINKAGE = {("imdb_title_id",): 10.0, ("viewer_id",): 2.5}
_MAX_LOG_ODDS = 10.0


def _join_catalog_attributes(entries: DataFrame, catalog: Catalog) -> DataFrame:
    ratings = catalog.ratings.withColumn("imdb_rating", valid_public_rating())
    shows = catalog.titles.join(
        ratings, F.col("imdb_title_id") == F.col("imdb_id"), "left"
    ).select("imdb_title_id", "title_type", F.col("imdb_rating").alias("series_rating"))
    seasons = (
        catalog.episodes.join(
            ratings, F.col("imdb_episode_id") == F.col("imdb_id"), "left"
        )
        .groupBy("imdb_title_id", F.col("imdb_season").alias("season"))
        .agg(
            F.count("*").alias("episodes"), F.avg("imdb_rating").alias("season_rating")
        )
    )
    entries = skew_safe_join(entries, shows, "imdb_title_id", "left")
    return skew_safe_join(entries, seasons, ["imdb_title_id", "season"], "left")


@frees_scratch
def predict_dropout(
    series: DataFrame, catalog: Catalog, first_day: date, last_day: date
) -> DataFrame:
    """Predict the dropout ``probability`` of seasons started from ``first_day`` to ``last_day``.

    A logistic regression on the season's rating, length and position in its series is trained on
    earlier entries, then adjusted with per-series and per-viewer offsets. Predictions use only what
    is known at the start of an entry; the ``unfinished`` label is returned for evaluation.
    """
    entries = series.filter(F.col("start_date") <= last_day).select(
        "entry_id",
        "viewer_id",
        "imdb_title_id",
        "season",
        F.col("end_date").isNull().alias("unfinished"),
        (F.col("start_date") < first_day).alias("training"),
    )
    df = stage(_join_catalog_attributes(entries, catalog))
    features = [
        *with_missing_indicator(F.coalesce("series_rating", "season_rating")),
        F.col("season_rating") - F.col("series_rating"),
        *with_missing_indicator(F.log("episodes")),
        F.col("season") == 1,
        F.col("title_type") == MINISERIES,
    ]
    unfinished = F.col("unfinished")
    log_odds = fit_linear_score(
        df.filter("training"), unfinished, features, 0.0, logistic=True
    )
    df = df.withColumn("score", clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))

    probability = 1 / (1 + F.exp(-F.col("score")))
    residual = unfinished.cast("double") - probability
    hessian = probability * (1 - probability)
    df = add_group_offsets(df, _DROPOUT_GROUP_SHRINKAGE, residual, hessian)
    return df.filter(~F.col("training")).select(
        "entry_id", "viewer_id", "unfinished", probability.alias("probability")
    )
