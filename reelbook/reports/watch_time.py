"""Watch time reports: yearly summaries, rollups, quantiles, daily totals and streaks.

Viewings are pre-aggregated by date before any window function is applied, so window partition size
is bounded by the number of calendar days, even for the most active viewer.
"""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.measures import (
    period_labels,
    pooled_mean_rating,
    rating_subtotals,
    total,
)
from reelbook.schemas import FILM, SERIES

# A bitmap with one bit per day of the year fits in six 64-bit words.
_DAY_BITMAP_COLUMNS = [f"days_{word}" for word in range(6)]

WATCH_TIME_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def build_yearly_reviews(watchlist: DataFrame) -> DataFrame:
    """Return yearly totals, cinema visits, mean rating and top title by minutes for each viewer.

    All metrics roll up from one row per viewer, year and title. Each row stores its watch days as
    a bitmap, so the exact number of active days needs no second pass over the viewings.
    """
    day_of_year = F.dayofyear("watch_date")
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), day_of_year % 64)
    day_bitmap_aggs = [
        F.bit_or(
            F.when(F.shiftright(day_of_year, 6) == word_index, day_bit).otherwise(0)
        ).alias(name)
        for word_index, name in enumerate(_DAY_BITMAP_COLUMNS)
    ]
    title_totals = (
        watchlist.dropna(subset="watch_date")
        .groupBy("viewer_id", F.year("watch_date").alias("watch_year"), "imdb_title_id")
        .agg(
            F.count_if(F.col("type") == FILM).alias("films"),
            F.count_if(F.col("type") == SERIES).alias("episodes"),
            total("runtime").alias("title_minutes"),
            F.count_if("cinema_flag").alias("in_cinema"),
            F.count_if("first_watch_flag").alias("first_time"),
            *rating_subtotals(),
            *day_bitmap_aggs,
        )
    )
    has_title_id = F.col("imdb_title_id").isNotNull()
    title_sort_key = F.when(
        has_title_id, F.struct(-F.col("title_minutes"), "imdb_title_id")
    )
    active_days = reduce(
        add, (F.bit_count(F.bit_or(name)) for name in _DAY_BITMAP_COLUMNS)
    )
    return title_totals.groupBy("viewer_id", "watch_year").agg(
        F.sum("films").alias("film_viewings"),
        F.sum("episodes").alias("episode_viewings"),
        F.count_if(has_title_id & (F.col("episodes") > 0)).alias("distinct_series"),
        F.sum("title_minutes").alias("minutes"),
        active_days.cast("long").alias("active_days"),
        F.sum("in_cinema").alias("cinema_visits"),
        F.sum("first_time").alias("first_watches"),
        pooled_mean_rating().alias("mean_rating"),
        F.min(title_sort_key)["imdb_title_id"].alias("top_title_id"),
    )


def _aggregate_viewer_months(watchlist: DataFrame, *extra_group_cols: str) -> DataFrame:
    month = F.trunc("watch_date", "month").alias("watch_month")
    return watchlist.groupBy("viewer_id", month, *extra_group_cols).agg(
        F.count("*").alias("viewings"),
        total("runtime").alias("minutes"),
        F.count_if(F.col("runtime").isNull()).alias("untimed"),
    )


def compute_period_totals(watchlist: DataFrame) -> DataFrame:
    """Roll up viewings, exact distinct viewers and minutes by month, year and overall.

    Totals are reported per type and for ``All`` types. A viewer is counted only in their first
    active month of a period, i.e. when they have no previous active month in that period. This
    makes the distinct viewer count additive, like the other measures.
    """
    month = F.col("watch_month")
    month_window = Window.partitionBy("viewer_id", "type").orderBy(month)
    viewings, minutes, missing_runtimes = (
        F.sum(name).alias(name) for name in ("viewings", "minutes", "untimed")
    )
    already_counted = F.col("previous").isNotNull() & F.array_contains(
        period_labels(F.col("previous.watch_month")), F.col("period")
    )
    return (
        _aggregate_viewer_months(watchlist, "type")
        .withColumn("type", F.explode(F.array("type", F.lit("All"))))
        .withColumn("previous", F.lag(F.struct(month)).over(month_window))
        .groupBy("type", month, "previous")
        .agg(F.count("*").alias("active"), viewings, minutes, missing_runtimes)
        .withColumn("period", F.explode(period_labels(month)))
        .withColumn("newcomers", F.when(~already_counted, F.col("active")))
        .groupBy("period", "type")
        .agg(viewings, total("newcomers").alias("viewers"), minutes, missing_runtimes)
    )


def compute_monthly_quantiles(
    watchlist: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Return approximate quantiles of minutes per viewer for each month.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        "minutes", list(WATCH_TIME_QUANTILES.values()), accuracy
    )
    return (
        _aggregate_viewer_months(watchlist.dropna(subset="watch_date"))
        .groupBy("watch_month")
        .agg(
            F.count("*").alias("viewers"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(WATCH_TIME_QUANTILES)
            ),
        )
    )


def _aggregate_viewer_days(watchlist: DataFrame) -> DataFrame:
    return (
        watchlist.dropna(subset="watch_date")
        .groupBy("viewer_id", "watch_date")
        .agg(F.count("*").alias("viewings"), total("runtime").alias("minutes"))
        .withColumn("day", F.unix_date("watch_date"))
    )


def compute_daily_minutes(watchlist: DataFrame) -> DataFrame:
    """Return each viewer's minutes per active day, with rolling 7-day and year-to-date totals."""
    rolling_7d_window = (
        Window.partitionBy("viewer_id").orderBy("day").rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("viewer_id", F.year("watch_date")).orderBy("day")
    return _aggregate_viewer_days(watchlist).select(
        "viewer_id",
        "watch_date",
        "minutes",
        F.sum("minutes").over(rolling_7d_window).alias("minutes_7d"),
        F.sum("minutes").over(ytd_window).alias("minutes_year_to_date"),
    )


def find_streaks(watchlist: DataFrame) -> DataFrame:
    """Return each viewer's streaks of two or more consecutive active days (gaps and islands).

    ``is_longest`` flags the viewer's longest streak, with ties broken by earliest start date.
    """
    viewer_window = Window.partitionBy("viewer_id")
    streak_id = F.col("day") - F.row_number().over(viewer_window.orderBy("day"))
    longest_first_window = viewer_window.orderBy(F.desc("streak_days"), "first_day")
    return (
        _aggregate_viewer_days(watchlist)
        .withColumn("streak", streak_id)
        .groupBy("viewer_id", "streak")
        .agg(
            F.min("watch_date").alias("first_day"),
            F.max("watch_date").alias("last_day"),
            F.count("*").cast("int").alias("streak_days"),
            F.sum("viewings").alias("viewings"),
            F.sum("minutes").alias("minutes"),
        )
        .filter(F.col("streak_days") >= 2)
        .withColumn("is_longest", F.row_number().over(longest_first_window) == 1)
        .drop("streak")
    )
