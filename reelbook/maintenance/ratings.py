"""Public rating history (SCD Type 2), built from successive snapshots of the ratings dump.

Rows are deduplicated first, so grouping by title yields at most one row per snapshot.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.operators.catalog import typed_ratings
from reelbook.operators.skew import skew_safe_join
from reelbook.sources.store import StoredTable


def filter_valid_snapshots(rating_snapshots: DataFrame) -> DataFrame:
    """Return one row per title and snapshot, dropping rows without a parseable rating."""
    return (
        typed_ratings(rating_snapshots, "dump_date")
        .dropna(subset="imdb_rating")
        .distinct()
    )


def _snapshots_to_periods(rating_snapshots: DataFrame) -> DataFrame:
    return filter_valid_snapshots(rating_snapshots).select(
        "imdb_id",
        F.col("dump_date").alias("valid_from"),
        "imdb_rating",
        F.lit(1).cast("long").alias("snapshots"),
    )


def _merge_consecutive_periods(periods: DataFrame) -> DataFrame:
    """Merge a title's consecutive periods of equal rating, closing each at the next one's start."""
    date_window = Window.partitionBy("imdb_id").orderBy("valid_from")
    title_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = periods.select(
        "*",
        F.lag("imdb_rating").over(date_window).alias("previous_rating"),
        (F.sum("snapshots").over(date_window) - F.col("snapshots")).alias("earlier"),
        F.sum("snapshots").over(title_window).alias("all"),
    ).filter(~F.col("imdb_rating").eqNullSafe(F.col("previous_rating")))
    snapshot_count = F.coalesce(F.lead("earlier").over(date_window), "all") - F.col(
        "earlier"
    )
    return period_starts.select(
        "imdb_id",
        "valid_from",
        F.lead("valid_from").over(date_window).alias("valid_to"),
        "imdb_rating",
        snapshot_count.alias("snapshots"),
    )


def build_rating_periods(rating_snapshots: DataFrame) -> DataFrame:
    """Build each rating's validity period; ``valid_to`` is exclusive and null for the latest."""
    return _merge_consecutive_periods(_snapshots_to_periods(rating_snapshots))


def merge_new_snapshots(history: StoredTable, rating_snapshots: DataFrame) -> None:
    """Merge snapshots that have not been processed yet into the stored history.

    Only open periods are read, and each is extended or closed. A new snapshot older than the latest
    processed one is rejected, as it would require splitting periods whose snapshots were not kept.
    """
    processed_dates = {
        date.fromisoformat(day) for day in history.properties.get("dump_dates", [])
    }
    incoming_dates = {
        row.dump_date
        for row in rating_snapshots.select("dump_date").distinct().collect()
    }
    new_dates = sorted(incoming_dates - processed_dates)
    if history.exists and not new_dates:
        return
    if processed_dates and new_dates[0] < max(processed_dates):
        raise ValueError(
            f"the download of {new_dates[0]} is older than the history; build it anew"
        )

    periods = _snapshots_to_periods(
        rating_snapshots.filter(F.col("dump_date").isin(new_dates))
    )
    if history.exists:
        open_periods = history.read().filter(F.col("valid_to").isNull())
        periods = periods.unionByName(open_periods.drop("valid_to"))
    dump_dates = sorted(day.isoformat() for day in processed_dates | incoming_dates)
    history.upsert(
        _merge_consecutive_periods(periods),
        ["imdb_id", "valid_from"],
        dump_dates=dump_dates,
    )


def join_ratings_as_of_watch_date(
    films: DataFrame, rating_snapshots: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Join each film entry to the latest rating as of its watch date and to the current rating."""
    snapshot = F.struct("dump_date", F.col("imdb_rating").alias("rating_then"))
    timelines = (
        filter_valid_snapshots(rating_snapshots)
        .groupBy("imdb_id")
        .agg(F.collect_list(snapshot).alias("timeline"))
        .join(ratings, "imdb_id", "full")
        .withColumnsRenamed({"imdb_id": "imdb_title_id", "imdb_rating": "rating_now"})
    )
    prior_snapshots = F.filter("timeline", lambda x: x.dump_date <= F.col("watch_date"))
    return (
        skew_safe_join(films, timelines, "imdb_title_id", "left")
        .withColumn("then", F.array_max(prior_snapshots))
        .select("entry_id", "imdb_title_id", "watch_date", "then.*", "rating_now")
    )
