"""Validate the episode estimates against the catalogue's episode-level metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.estimates import MINISERIES
from reelbook.operators.catalog import Catalog
from reelbook.operators.viewings import (
    PROGRESS_KEY,
    estimate_season_attributes,
    join_on_progress,
)
from reelbook.settings import Settings


def _join_episode_metadata(catalog: Catalog) -> DataFrame:
    episode_metadata = catalog.titles.select(
        F.col("imdb_title_id").alias("imdb_episode_id"),
        F.col("title_start_year").alias("own_year"),
        F.when(F.col("runtime") > 0, F.col("runtime")).alias("own_runtime"),
    )
    return catalog.episodes.join(episode_metadata, "imdb_episode_id", "left")


def classify_miniseries_runtimes(catalog: Catalog) -> DataFrame:
    """Classify each miniseries' listed runtime as per-episode or total, whichever is closer.

    Titles flagged ``per_episode`` belong in ``exempt_ids``. A miniseries is only checked if it has
    a listed runtime, at least two episodes, and at least one episode with its own runtime.
    """
    runtime_stats = (
        _join_episode_metadata(catalog)
        .groupBy("imdb_title_id")
        .agg(
            F.count("*").alias("episodes"),
            F.count("own_runtime").alias("timed"),
            F.sum("own_runtime").alias("minutes"),
        )
        .filter((F.col("episodes") >= 2) & (F.col("timed") > 0))
    )
    miniseries = catalog.titles.filter(F.col("title_type") == MINISERIES).dropna(
        subset="runtime"
    )

    # runtime < (mean + mean * episodes) / 2, cross-multiplied to avoid rounding errors on ties.
    runtime_count, runtime_sum = (
        F.col(name).cast("decimal(19, 0)") for name in ("timed", "minutes")
    )
    is_per_episode = runtime_count * F.col("runtime") * 2 < runtime_sum * (
        F.col("episodes") + 1
    )
    return miniseries.join(runtime_stats, "imdb_title_id").select(
        "imdb_title_id",
        F.col("runtime").alias("listed_runtime"),
        "episodes",
        F.try_divide("minutes", "timed").alias("mean_episode_runtime"),
        is_per_episode.alias("per_episode"),
    )


def compute_release_year_errors(
    series: DataFrame, catalog: Catalog, settings: Settings
) -> DataFrame:
    """Compare each watched season's estimated year to its earliest episode year; count viewings."""
    season_keys = ["imdb_title_id", "season"]
    estimates = estimate_season_attributes(series, catalog, settings)
    watched_seasons = (
        join_on_progress(series.groupBy(*PROGRESS_KEY).count(), estimates)
        .filter(F.col("season").isNotNull() & (F.col("episodes_seen") > 0))
        .groupBy(season_keys)
        .agg(
            F.min("release_year").alias("estimated_year"),
            F.sum(F.col("count") * F.col("episodes_seen")).alias("viewings"),
        )
    )
    listed_years = (
        _join_episode_metadata(catalog)
        .groupBy("imdb_title_id", F.col("imdb_season").alias("season"))
        .agg(F.min("own_year").alias("listed_year"))
    )
    error = F.col("estimated_year").cast("long") - F.col("listed_year")
    return watched_seasons.join(listed_years, season_keys, "left").select(
        *season_keys,
        "estimated_year",
        "listed_year",
        error.alias("error_years"),
        "viewings"
    )
