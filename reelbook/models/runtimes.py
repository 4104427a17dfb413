"""Impute runtimes missing from the catalogue so that those films count towards watch time."""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.cells import filled_pieces
from reelbook.models.fitting import add_linear_estimate, clamp, build_sparse_vectors
from reelbook.operators.catalog import TELEVISION_TYPES
from reelbook.sources.scratch import frees_scratch, stage

# Films whose id ends in one of these digits are held out of training to measure the error.
HOLDOUT_DIGITS = ("0", "5")

_FILM_YEAR_RANGE = (1890, 2100)
_FEATURE_LENGTH_MINUTES = 90
_VALID_RUNTIME_RANGE = (1, 100_000)


@frees_scratch
def estimate_runtimes(titles: DataFrame) -> DataFrame:
    """Predict ``estimated_runtime`` for films without a positive runtime and for the holdout set.

    Type, genres and year affect runtime multiplicatively, so the regression target is log minutes.
    """
    has_runtime = F.coalesce(F.col("runtime") > 0, F.lit(False))
    is_holdout = has_runtime & F.right("imdb_title_id", F.lit(1)).isin(*HOLDOUT_DIGITS)
    year = clamp(F.col("title_start_year"), *_FILM_YEAR_RANGE).cast("double")

    def make_feature(name: Column, value: Column) -> Column:
        return F.struct(name.alias("feature"), value.alias("value"))

    # Genres never contain a comma, so the other feature names include one to avoid collisions.
    features = F.concat(
        F.transform(
            filled_pieces("genres"), lambda genre: make_feature(genre, F.lit(1.0))
        ),
        F.array(
            make_feature(F.concat(F.lit("type,"), "title_type"), F.lit(1.0)),
            make_feature(
                F.nvl2(year, F.lit("year,"), F.lit("year,none")),
                F.coalesce(year, F.lit(1.0)),
            ),
        ),
    )
    feature_values = titles.filter(~F.col("title_type").isin(*TELEVISION_TYPES)).select(
        "imdb_title_id", "runtime", F.inline(features)
    )
    films = stage(build_sparse_vectors(feature_values, "imdb_title_id", "runtime"))
    training = films.filter(has_runtime & ~is_holdout).withColumn(
        "label", F.log("runtime")
    )
    to_predict = films.filter(~has_runtime | is_holdout).withColumn(
        "held_out", is_holdout
    )
    predictions = add_linear_estimate(
        to_predict, training, log(_FEATURE_LENGTH_MINUTES)
    )
    return predictions.select(
        "imdb_title_id",
        "held_out",
        "runtime",
        clamp(F.exp("estimate"), *_VALID_RUNTIME_RANGE).alias("estimated_runtime"),
    )
