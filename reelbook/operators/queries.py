"""Intermediate Watchlist and Crewlist steps, as queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.dataset import Dataset
from reelbook.operators import credits, viewings
from reelbook.operators.catalog import prune_catalog
from reelbook.schemas import CAST, DIRECTOR, WRITER
from reelbook.settings import LOG_CUTOFF_SETTINGS, Settings


def enrich_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich film viewings with the catalogue's name, year, runtime, genres and public rating."""
    dataset = Dataset.from_parquet(spark, data_dir)
    catalog = prune_catalog(dataset.catalog("titles", "ratings"), dataset.films())
    return viewings.enrich_films(dataset.films(), catalog)


def series_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of seasons in each logged series."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return viewings.series_lengths(dataset.series(), dataset.part("episodes"))


def watched_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes watched so far for each season entry."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return viewings.get_watched_episodes(dataset.series(), dataset.part("episodes"))


def expand_series(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return every episode viewing with an estimated watch date, release year and runtime."""
    dataset = Dataset.from_parquet(spark, data_dir)
    catalog = dataset.catalog("titles", "episodes", "ratings")
    return viewings.expand_series(dataset.series(settings.as_of), catalog, settings)


def work_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's filmography, with episode credits rolled up to their series."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return credits.work_credits(dataset.catalog("episodes", "crew", "cast", "names"))


def director_credits(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return one row per viewing and director."""
    return Dataset.from_parquet(spark, data_dir).crewlist(settings, [DIRECTOR])


def writer_credits(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return one row per viewing and writer."""
    return Dataset.from_parquet(spark, data_dir).crewlist(settings, [WRITER])


def cast_credits(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return one row per viewing and acting credit."""
    return Dataset.from_parquet(spark, data_dir).crewlist(settings, [CAST])
