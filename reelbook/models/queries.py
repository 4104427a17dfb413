"""Models, each exposed as a query over a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelbook.dataset import WATCHLIST_TABLES, Dataset
from reelbook.models import dropout, ratings, runtimes, tastes, wrong_ids

# Film models are trained on viewings before this date and can be evaluated on the rest.
FILM_CUTOFF = date(2024, 7, 1)
# Dropout is predicted for seasons started in this range, which leaves viewers time to finish them.
DROPOUT_DATE_RANGE = (date(2024, 1, 1), date(2024, 9, 30))


def debiased_film_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score films from viewer ratings, correcting for viewer bias and small sample sizes."""
    data = Dataset.from_parquet(spark, data_dir)
    return ratings.debiased_scores(data.films(), data.part("titles"))


def predict_film_ratings(
    spark: SparkSession, data_dir: str, cutoff: date = FILM_CUTOFF
) -> DataFrame:
    """Predict the rating of each viewing on or after ``cutoff``, training on earlier viewings."""
    data = Dataset.from_parquet(spark, data_dir)
    return ratings.predict_ratings(
        data.films(), data.catalog("titles", "ratings"), cutoff
    )


def recommend_films(
    spark: SparkSession, data_dir: str, cutoff: date = FILM_CUTOFF
) -> DataFrame:
    """Recommend ten unseen films per viewer, training on all viewings before ``cutoff``."""
    data = Dataset.from_parquet(spark, data_dir)
    return tastes.recommendations(data.films(), data.part("titles"), cutoff)


def viewer_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign viewers with ten or more titles to eight clusters by the genres they watch."""
    data = Dataset.from_parquet(spark, data_dir)
    return tastes.taste_clusters(data.entries(), data.part("titles"))


def predict_season_dropout(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[date, date] = DROPOUT_DATE_RANGE,
) -> DataFrame:
    """Predict the dropout probability of each season started within ``date_range``."""
    data = Dataset.from_parquet(spark, data_dir)
    return dropout.predict_dropout(
        data.series(), data.catalog(*WATCHLIST_TABLES), *date_range
    )


def impute_film_runtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate runtimes for films that lack one, and for a holdout set used for evaluation."""
    return runtimes.estimate_runtimes(
        Dataset.from_parquet(spark, data_dir).part("titles")
    )


def detect_wrong_title_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entries by the likelihood that their valid-looking id belongs to another title."""
    data = Dataset.from_parquet(spark, data_dir)
    return wrong_ids.rank_wrong_ids(data.entries(), data.catalog("titles", "episodes"))
