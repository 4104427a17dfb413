"""Build the Watchlist from cleaned log entries: one row per film or episode watched.

The catalogue data for a season entry depends only on its *progress key*: the series, the season
and the latest episode watched. Episode rows are therefore precomputed once per distinct key, so
each log needs a single join and the resulting viewings are never shuffled.

Optional ``item_rows``, such as credits, are precomputed in the same way. This is equivalent to an
inner join with the viewings on ``imdb_id``, but the join is pushed down to the catalogue side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.estimates import (
    episode_runtime,
    estimate_release_year,
    estimate_watch_date,
)
from reelbook.functions.measures import strict_max
from reelbook.operators.catalog import Catalog
from reelbook.operators.skew import DEFAULT_FAN_OUT, fan_out_join, skew_safe_join
from reelbook.schemas import WATCHLIST_COLUMNS
from reelbook.settings import Settings

# Append a title id to this prefix to get its IMDb URL.
TITLE_URL_PREFIX = "https://www.imdb.com/title/"

PROGRESS_KEY = ("imdb_title_id", "season", "latest_episode")

_FILM_ONLY_COLUMNS = {
    "my_rating": "double",
    "cinema_flag": "boolean",
    "first_watch_flag": "boolean",
}
_SERIES_ONLY_COLUMNS = {
    "season": "int",
    "episode_number": "int",
    "imdb_episode_id": "string",
}


def _item_columns(item_rows: DataFrame | None) -> list[str]:
    return [] if item_rows is None else item_rows.drop("imdb_id").columns


def _item_id() -> Column:
    return F.coalesce("imdb_episode_id", "imdb_title_id")


def enrich_films(
    films: DataFrame, catalog: Catalog, item_rows: DataFrame | None = None
) -> DataFrame:
    """Enrich film entries with the catalogue's name, year, runtime, genres and IMDb rating.

    Unmatched ids get nulls. The logged name is only a shorthand, so it is never used as a fallback.
    """
    ratings = catalog.ratings.withColumnRenamed("imdb_id", "imdb_title_id")
    title_metadata = catalog.titles.join(ratings, "imdb_title_id", "full")
    if item_rows is None:
        enriched = skew_safe_join(films, title_metadata, "imdb_title_id", "left")
    else:
        film_lookup = (
            item_rows.withColumnRenamed("imdb_id", "imdb_title_id")
            .join(
                films.select("imdb_title_id").distinct(), "imdb_title_id", "left_semi"
            )
            .join(title_metadata, "imdb_title_id", "left")
        )
        enriched = fan_out_join(films, film_lookup, ["imdb_title_id"], "entry_id")
    return enriched.select(
        "type",
        "watch_date",
        F.col("imdb_name").alias("name"),
        *_FILM_ONLY_COLUMNS,
        F.col("title_start_year").alias("release_year"),
        "runtime",
        "genres",
        "imdb_rating",
        "imdb_title_id",
        "viewer_id",
        "entry_id",
        *_item_columns(item_rows),
    )


def _count_seasons(episodes: DataFrame) -> DataFrame:
    return episodes.groupBy("imdb_title_id").agg(
        strict_max("imdb_season").alias("series_length")
    )


def series_lengths(series: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return the highest season of each logged series, or null if any episode's season is null."""
    logged_title_ids = series.select("imdb_title_id").distinct()
    return _count_seasons(episodes).join(logged_title_ids, "imdb_title_id", "left_semi")


def join_watched_episodes(entries: DataFrame, episodes: DataFrame) -> DataFrame:
    """Join rows with the ``PROGRESS_KEY`` columns to the episodes watched up to that point.

    The join is null-safe on season. A season missing from the catalogue keeps one row with null
    episode columns, unless ``latest_episode`` is set, in which case the row is filtered out.
    """
    episodes = episodes.withColumnsRenamed(
        {"imdb_season": "season", "imdb_episode_number": "episode_number"}
    )
    joined = skew_safe_join(
        entries, episodes, ["imdb_title_id", "season"], "left", ["season"]
    )
    latest_episode = F.col("latest_episode")
    return joined.filter(
        latest_episode.isNull() | (F.col("episode_number") <= latest_episode)
    )


def season_progress(series: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute ``episodes_seen`` and the highest episode number per progress key that yields rows."""
    watched_episodes = join_watched_episodes(
        series.select(*PROGRESS_KEY).distinct(), episodes
    )
    return watched_episodes.groupBy(*PROGRESS_KEY).agg(
        F.count("imdb_episode_id").alias("episodes_seen"),
        strict_max("episode_number").alias("season_length"),
    )


def join_on_progress(entries: DataFrame, progress: DataFrame) -> DataFrame:
    """Inner join entries to ``progress``, which has one row per progress key (null-safe)."""
    return skew_safe_join(entries, progress, PROGRESS_KEY, null_safe=PROGRESS_KEY)


def _expand_to_episodes(
    series: DataFrame, episode_lookup: DataFrame, fan_out: int = DEFAULT_FAN_OUT
) -> DataFrame:
    """Join each entry to all episode rows for its progress key, salting hot keys."""
    return fan_out_join(
        series,
        episode_lookup,
        PROGRESS_KEY,
        "entry_id",
        null_safe=PROGRESS_KEY,
        fan_out=fan_out,
    )


def get_watched_item_ids(
    films: DataFrame, series: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Return every Watchlist ``imdb_id`` without expanding entries. May contain duplicates."""
    watched_episodes = join_watched_episodes(
        series.select(*PROGRESS_KEY).distinct(), episodes
    )
    series_item_ids = watched_episodes.select(_item_id().alias("imdb_id"))
    return series_item_ids.union(films.select("imdb_title_id"))


def estimate_season_attributes(
    series: DataFrame, catalog: Catalog, settings: Settings
) -> DataFrame:
    """Extend ``season_progress`` with name, genres, estimated release year and episode runtime."""
    title_id = F.col("imdb_title_id")
    title_metadata = catalog.titles.join(
        _count_seasons(catalog.episodes), "imdb_title_id", "left"
    )
    progress = season_progress(series, catalog.episodes)
    release_year = estimate_release_year(
        F.col("title_start_year"),
        F.col("title_end_year"),
        F.col("season"),
        F.col("series_length"),
        settings.as_of,
    )
    runtime = episode_runtime(
        title_id,
        F.col("title_type"),
        F.col("runtime"),
        F.col("season_length"),
        settings.exempt_ids,
    )
    return skew_safe_join(progress, title_metadata, "imdb_title_id", "left").select(
        *progress.columns,
        "imdb_name",
        "genres",
        release_year.alias("release_year"),
        runtime.alias("runtime"),
    )


def get_watched_episodes(series: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return one row per season entry and watched episode, with the highest episode reached."""
    episode_lookup = join_watched_episodes(season_progress(series, episodes), episodes)
    return _expand_to_episodes(series, episode_lookup).select(
        "entry_id",
        "viewer_id",
        "imdb_title_id",
        "season",
        "imdb_episode_id",
        "episode_number",
        "season_length",
    )


def expand_series(
    series: DataFrame,
    catalog: Catalog,
    settings: Settings,
    item_rows: DataFrame | None = None,
) -> DataFrame:
    """Return one row per watched episode, with its rating and estimated date, year and runtime."""
    ratings = catalog.ratings.withColumnRenamed("imdb_id", "imdb_episode_id")
    rated_episodes = catalog.episodes.join(ratings, "imdb_episode_id", "left")
    episode_lookup = join_watched_episodes(
        estimate_season_attributes(series, catalog, settings), rated_episodes
    )
    fan_out = DEFAULT_FAN_OUT
    if item_rows is not None:
        episode_lookup = episode_lookup.withColumn("imdb_id", _item_id()).join(
            item_rows, "imdb_id"
        )
        fan_out *= DEFAULT_FAN_OUT
    watch_date = estimate_watch_date(
        F.col("start_date"),
        F.col("watch_duration_days"),
        F.col("episode_number"),
        F.col("season_length"),
    )
    return _expand_to_episodes(series, episode_lookup, fan_out).select(
        "type",
        watch_date.alias("watch_date"),
        F.col("imdb_name").alias("name"),
        "release_year",
        "runtime",
        "genres",
        "imdb_rating",
        "season",
        "episode_number",
        "imdb_title_id",
        "imdb_episode_id",
        "viewer_id",
        "entry_id",
        *_item_columns(item_rows),
    )


def _conform_to_watchlist(
    viewings: DataFrame, missing_column_types: dict[str, str]
) -> DataFrame:
    derived_columns = {
        "imdb_title_url": F.concat(F.lit(TITLE_URL_PREFIX), "imdb_title_id"),
        "imdb_id": _item_id(),
    }
    null_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in missing_column_types.items()
    }
    extra_columns = viewings.drop(*WATCHLIST_COLUMNS).columns
    return (
        viewings.withColumns(null_columns)
        .withColumns(derived_columns)
        .select(*WATCHLIST_COLUMNS, *extra_columns)
    )


def film_viewings(
    films: DataFrame, catalog: Catalog, item_rows: DataFrame | None = None
) -> DataFrame:
    """Build the Watchlist rows for cleaned film entries."""
    return _conform_to_watchlist(
        enrich_films(films, catalog, item_rows), _SERIES_ONLY_COLUMNS
    )


def episode_viewings(
    series: DataFrame,
    catalog: Catalog,
    settings: Settings,
    item_rows: DataFrame | None = None,
) -> DataFrame:
    """Build the Watchlist rows for cleaned season entries."""
    return _conform_to_watchlist(
        expand_series(series, catalog, settings, item_rows), _FILM_ONLY_COLUMNS
    )


def build_watchlist(
    films: DataFrame,
    series: DataFrame,
    catalog: Catalog,
    settings: Settings,
    item_rows: DataFrame | None = None,
) -> DataFrame:
    """Union all film and episode viewings, keeping rewatches and duplicate entries.

    ``imdb_title_id`` identifies the film or parent series; ``imdb_id`` identifies the episode where
    there is one. Entries are processed independently, so any subset of a log can be recomputed.
    """
    episodes = episode_viewings(series, catalog, settings, item_rows)
    return film_viewings(films, catalog, item_rows).unionByName(episodes)
