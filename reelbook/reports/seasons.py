"""Series reports: concurrent seasons, viewing pace, progress, retention and rating trends.

These reports use season entries and their progress without exploding entries into episodes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.measures import PUBLIC_RATING_SCALE, total
from reelbook.operators.catalog import filter_in_catalog
from reelbook.operators.ordering import number_rows
from reelbook.operators.skew import skew_safe_join
from reelbook.operators.viewings import (
    PROGRESS_KEY,
    join_watched_episodes,
    season_progress,
    join_on_progress,
)

BINGE_EPISODES_PER_DAY = 3


def compute_season_overlaps(series: DataFrame) -> DataFrame:
    """Return each viewer's peak concurrent seasons and days with 1+ and 2+ seasons in progress.

    Uses a sweep line: start (+1) and end (-1) events are summed per day and accumulated in date
    order. This avoids both a self-join and exploding each entry into days.
    """
    start_day = F.unix_date("start_date")
    duration = F.col("watch_duration_days")
    events = F.stack(F.lit(2), start_day, F.lit(1), start_day + duration + 1, F.lit(-1))
    day_window = Window.partitionBy("viewer_id").orderBy("day")
    intervals = (
        series.filter(duration >= 0)
        .select("viewer_id", events.alias("day", "change"))
        .groupBy("viewer_id", "day")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
        .withColumn("under_way", F.sum("net").over(day_window))
        .withColumn("days", F.lead("day").over(day_window) - F.col("day"))
    )
    active_seasons = F.col("under_way")
    days = F.col("days")
    return intervals.groupBy("viewer_id").agg(
        F.sum("started").alias("entries"),
        F.max(active_seasons).alias("peak_seasons"),
        F.date_from_unix_date(F.min_by("day", F.struct(-active_seasons, "day"))).alias(
            "peak_date"
        ),
        total(F.when(active_seasons >= 1, days)).alias("covered_days"),
        total(F.when(active_seasons >= 2, days)).alias("overlap_days"),
    )


def compute_pace_quantiles(series: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return exact quantiles of episodes per day for each series, over finished season entries."""
    finished = series.filter(
        F.col("end_date").isNotNull() & (F.col("watch_duration_days") >= 0)
    )
    progress = season_progress(finished, episodes).filter(F.col("episodes_seen") > 0)
    entry_counts = finished.groupBy(*PROGRESS_KEY, "watch_duration_days").count()
    pace = F.col("episodes_seen") / (F.col("watch_duration_days") + 1)
    frequency = F.col("count")
    # The percentile buffer holds one counter per distinct pace, regardless of the entry count.
    quantiles = F.percentile(pace, [0.5, 0.9], frequency)
    return (
        join_on_progress(entry_counts, progress)
        .groupBy("imdb_title_id")
        .agg(
            F.sum(frequency).alias("entries"),
            quantiles[0].alias("median_pace"),
            quantiles[1].alias("p90_pace"),
            total(F.when(pace >= BINGE_EPISODES_PER_DAY, frequency)).alias(
                "binge_entries"
            ),
        )
    )


def find_next_episodes(series: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return the furthest episode watched, next episode and remaining count per viewer and series.

    Only started series are included. Numbered episodes get a consecutive index (``slot``) in
    season and episode order. The furthest episode has the highest watched index, the next episode
    is at that index + 1, and the remaining count is the difference from the series' last index.
    """
    position_cols = ["imdb_title_id", "imdb_season", "imdb_episode_number"]
    episode_index = F.col("slot")
    indexed_episodes = number_rows(
        episodes.dropna(subset=position_cols),
        [*position_cols, "imdb_episode_id"],
        "slot",
    )
    max_index_by_progress = (
        join_watched_episodes(series.select(*PROGRESS_KEY).distinct(), indexed_episodes)
        .filter(episode_index.isNotNull())
        .groupBy(*PROGRESS_KEY)
        .agg(F.max(episode_index).alias("slot"))
    )
    max_index_by_viewer = (
        join_on_progress(series, max_index_by_progress)
        .groupBy("viewer_id", "imdb_title_id")
        .agg(F.max(episode_index).alias("slot"))
    )

    max_index_by_title = indexed_episodes.groupBy("imdb_title_id").agg(
        F.max(episode_index).alias("final_slot")
    )
    next_episodes = indexed_episodes.select(
        "imdb_title_id",
        (episode_index - 1).alias("slot"),
        F.col("imdb_episode_id").alias("next_episode_id"),
        F.col("imdb_season").alias("next_season"),
        F.col("imdb_episode_number").alias("next_episode"),
    )
    episode_lookup = indexed_episodes.join(
        next_episodes, ["imdb_title_id", "slot"], "left"
    )
    episode_lookup = skew_safe_join(episode_lookup, max_index_by_title, "imdb_title_id")
    return skew_safe_join(
        max_index_by_viewer, episode_lookup, ["imdb_title_id", "slot"]
    ).select(
        "viewer_id",
        "imdb_title_id",
        F.col("imdb_season").alias("last_season"),
        F.col("imdb_episode_number").alias("last_episode"),
        "next_episode_id",
        "next_season",
        "next_episode",
        (F.col("final_slot") - episode_index).alias("remaining"),
    )


def retention(series: DataFrame, titles: DataFrame) -> DataFrame:
    """Count the viewers who started each season, finished it, and also logged the next season.

    To avoid a self-join, each entry emits two rows: one for its own season and one that flags the
    previous season as continued.
    """
    season = F.col("season")
    is_finished = F.col("end_date").isNotNull()
    is_own_season = F.col("own")
    season_rows = F.stack(
        F.lit(2), season, F.lit(True), F.try_subtract(season, F.lit(1)), F.lit(False)
    )
    season_counts = (
        series.dropna(subset=["imdb_title_id", "season"])
        .select(
            "imdb_title_id", "viewer_id", "end_date", season_rows.alias("season", "own")
        )
        .groupBy("imdb_title_id", "season", "viewer_id")
        .agg(
            F.bool_or(is_own_season).alias("began"),
            F.bool_or(is_own_season & is_finished).alias("finished"),
            F.bool_or(~is_own_season).alias("continued"),
        )
        .filter("began")
        .groupBy("imdb_title_id", "season")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if("finished").alias("finishers"),
            F.count_if("continued").alias("continuers"),
        )
    )
    retention_rate = F.try_divide("continuers", "viewers")
    return filter_in_catalog(season_counts, titles).withColumn(
        "retention", retention_rate
    )


def compute_rating_trends(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each season's mean public rating, best episode, linear trend and prior-season mean."""
    rating = F.col("imdb_rating")
    episode_number = F.col("imdb_episode_number")
    rated_episodes = episodes.dropna().join(
        ratings.filter(rating.between(*PUBLIC_RATING_SCALE)),
        F.col("imdb_episode_id") == F.col("imdb_id"),
    )
    slope = F.when(
        F.min(episode_number) < F.max(episode_number),
        F.regr_slope(rating, episode_number),
    )
    best_episode = F.min(F.struct(-rating, episode_number, "imdb_episode_id"))
    season_stats = rated_episodes.groupBy(
        "imdb_title_id", F.col("imdb_season").alias("season")
    ).agg(
        F.count("*").alias("episodes"),
        F.avg(rating).alias("mean_rating"),
        best_episode["imdb_episode_id"].alias("best_episode_id"),
        (F.avg(rating) + slope * (F.min(episode_number) - F.avg(episode_number))).alias(
            "trend_start"
        ),
        (F.avg(rating) + slope * (F.max(episode_number) - F.avg(episode_number))).alias(
            "trend_end"
        ),
    )
    season_window = Window.partitionBy("imdb_title_id").orderBy("season")
    return season_stats.withColumn(
        "previous_mean", F.lag("mean_rating").over(season_window)
    )
