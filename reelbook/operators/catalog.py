"""Cast and project the six raw catalogue tables. Malformed values never cause a row to drop."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.cells import (
    decimal_number,
    dump_text,
    truncated_number,
    verbatim_text,
    whole_number,
)
from reelbook.functions.estimates import MINISERIES
from reelbook.operators.skew import MAX_BROADCAST_ROWS, skew_safe_join
from reelbook.sources.scratch import stage

# Catalogue values for acting credit categories and television title types.
ACTING_CATEGORIES = ("actor", "actress")
SERIES_TYPES = ("tvSeries", MINISERIES)
TELEVISION_TYPES = (*SERIES_TYPES, "tvEpisode")


@dataclass(frozen=True)
class Catalog:
    """The six typed catalogue tables. All except ``cast`` are unique on their first column."""

    titles: DataFrame
    episodes: DataFrame
    ratings: DataFrame
    crew: DataFrame
    cast: DataFrame
    names: DataFrame


def typed_titles(title_basics: DataFrame, *keep: str) -> DataFrame:
    """Return one row per title, with any ``keep`` columns first. Text is not trimmed."""
    return title_basics.select(
        *keep,
        F.col("tconst").alias("imdb_title_id"),
        verbatim_text("primary_title").alias("imdb_name"),
        whole_number("start_year").alias("title_start_year"),
        whole_number("end_year").alias("title_end_year"),
        whole_number("runtime_minutes").alias("runtime"),
        verbatim_text("genres").alias("genres"),
        verbatim_text("title_type").alias("title_type"),
    )


def typed_episodes(title_episodes: DataFrame) -> DataFrame:
    """Return one row per episode, with its series id, season and episode number."""
    return title_episodes.select(
        F.col("tconst").alias("imdb_episode_id"),
        dump_text("parent_tconst").alias("imdb_title_id"),
        truncated_number("season_number").alias("imdb_season"),
        truncated_number("episode_number").alias("imdb_episode_number"),
    )


def typed_ratings(title_ratings: DataFrame, *keep: str) -> DataFrame:
    """Return one row per rated film, series or episode, with any ``keep`` columns first."""
    return title_ratings.select(
        *keep,
        F.col("tconst").alias("imdb_id"),
        decimal_number("average_rating").alias("imdb_rating"),
    )


def typed_crew(title_crew: DataFrame) -> DataFrame:
    """Return one row per title, leaving director and writer ids as comma-separated strings."""
    return title_crew.select(
        F.col("tconst").alias("imdb_id"),
        dump_text("directors").alias("director_ids"),
        dump_text("writers").alias("writer_ids"),
    )


def typed_cast(title_principals: DataFrame) -> DataFrame:
    """Return one row per acting credit, keeping duplicates."""
    acting_credits = title_principals.filter(
        F.trim("category").isin(*ACTING_CATEGORIES)
    )
    return acting_credits.select(
        F.col("tconst").alias("imdb_id"), dump_text("nconst").alias("cast_id")
    )


def typed_names(name_basics: DataFrame) -> DataFrame:
    """Return one row per person."""
    return name_basics.select(
        F.col("nconst").alias("crew_id"), dump_text("primary_name").alias("crew_name")
    )


def prune_catalog(
    catalog: Catalog,
    entries: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    stage_ids: bool = False,
) -> Catalog:
    """Filter the catalogue's titles, episodes and ratings to those referenced by ``entries``.

    Broadcast semi-joins avoid shuffling a large catalogue for a few entries. Both sides are counted
    first: the catalogue is returned unchanged if it is small or there are too many ids to
    broadcast. With ``stage_ids``, large logs are read once instead of for every count and join.
    """
    if catalog.titles.count() <= max_broadcast_rows:
        return catalog
    title_ids = entries.select("imdb_title_id").distinct()
    title_ids = stage(title_ids) if stage_ids else title_ids
    if title_ids.count() > max_broadcast_rows:
        return catalog
    titles, episodes = (
        table.join(F.broadcast(title_ids), "imdb_title_id", "left_semi")
        for table in (catalog.titles, catalog.episodes)
    )
    ratings = catalog.ratings
    item_ids = title_ids.toDF("imdb_id").union(episodes.select("imdb_episode_id"))
    if item_ids.count() <= max_broadcast_rows:
        ratings = ratings.join(F.broadcast(item_ids), "imdb_id", "left_semi")
    return replace(catalog, titles=titles, episodes=episodes, ratings=ratings)


def filter_in_catalog(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the rows whose ``imdb_title_id`` exists in ``titles``."""
    return skew_safe_join(
        df, titles.select("imdb_title_id"), "imdb_title_id", "left_semi"
    )


def filter_not_in_catalog(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the rows whose ``imdb_title_id`` is null or missing from ``titles``."""
    return skew_safe_join(
        df, titles.select("imdb_title_id"), "imdb_title_id", "left_anti"
    )
