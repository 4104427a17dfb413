"""Normalise the manually entered film and series logs. No row is dropped, validated or repaired."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.cells import sheet_text, yes_flag
from reelbook.operators.ordering import number_rows
from reelbook.schemas import FILM, SERIES


def clean_films(film_log: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Trim text and parse boolean flags in film entries, appending any raw ``passthrough_cols``."""
    return film_log.select(
        F.lit(FILM).alias("type"),
        "watch_date",
        sheet_text("film_name").alias("name"),
        F.col("rating").alias("my_rating"),
        yes_flag("cinema").alias("cinema_flag"),
        yes_flag("first_watch").alias("first_watch_flag"),
        sheet_text("imdb").alias("imdb_title_id"),
        "viewer_id",
        "entry_id",
        *passthrough_cols,
    )


def clean_series(series_log: DataFrame, as_of: date) -> DataFrame:
    """Clean season entries and add the watch duration in days, up to ``as_of`` if unfinished."""
    effective_end_date = F.coalesce("end_date", F.lit(as_of))
    return series_log.select(
        F.lit(SERIES).alias("type"),
        "start_date",
        "end_date",
        F.datediff(effective_end_date, "start_date").alias("watch_duration_days"),
        sheet_text("show_name").alias("name"),
        "season",
        "latest_episode",
        sheet_text("imdb").alias("imdb_title_id"),
        "viewer_id",
        "entry_id",
    )


def add_watched_season_id(series: DataFrame) -> DataFrame:
    """Add ``watched_season_id``, a 1-based row number over cleaned season entries in log order.

    This is a separate step because it requires a global sort and the outputs do not need it.
    """
    first_col, *other_cols = series.columns
    numbered = number_rows(series, ["entry_id"], "watched_season_id")
    return numbered.select(first_col, "watched_season_id", *other_cols)


def all_entries(films: DataFrame, series: DataFrame) -> DataFrame:
    """Union the cleaned film and series entries, filling missing columns with null."""
    return films.unionByName(series, allowMissingColumns=True)
