"""Compute running totals, a weekly chart and logging sessions from the stream of film entries."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbook.functions.estimates import integer_divide
from reelbook.functions.measures import total, valid_rating
from reelbook.operators.catalog import filter_in_catalog
from reelbook.operators.logs import clean_films
from reelbook.operators.skew import (
    skew_safe_join,
    repartition_by_workload,
    join_stream_lookup,
    top_n_per_group,
)
from reelbook.sources.scratch import Staged
from reelbook.streaming.runner import StreamOutput
from reelbook.streaming.state import PartitionedTable, collect_partition_ids

CHART_DAYS = 7
CHART_TOP_N = 5
SESSION_GAP_MINUTES = 30


def start_viewer_totals(
    film_log: DataFrame, titles: DataFrame, output: StreamOutput
) -> StreamingQuery:
    """Maintain film totals per viewer and calendar year, including arbitrarily late entries.

    Streaming aggregations do not support distinct counts, and a set of films per viewer would be
    unbounded. Instead, deduplicated (viewer, year, film) rows are unioned in and counted.
    """
    group_keys = ["viewer_id", "watch_year"]
    dated_df = clean_films(film_log).dropna(subset="watch_date")
    dated_df = dated_df.withColumn("watch_year", F.year("watch_date"))
    runtimes_df = titles.select("imdb_title_id", "runtime")
    viewings_df = join_stream_lookup(
        dated_df, runtimes_df, "imdb_title_id", "entry_id"
    ).select(*group_keys, "entry_id", "runtime", "cinema_flag", "my_rating")
    distinct_films_df = (
        dated_df.select(*group_keys, "imdb_title_id").dropna().dropDuplicates()
    )
    totals_df = (
        viewings_df.unionByName(distinct_films_df, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            F.count("entry_id").alias("viewings"),
            F.count("imdb_title_id").alias("films"),
            total("runtime").alias("minutes"),
            F.count_if("cinema_flag").alias("cinema_visits"),
            F.avg(valid_rating()).alias("mean_rating"),
        )
    )
    return output.start_upserts(totals_df, group_keys)


def start_trending_chart(
    film_log: DataFrame, titles: DataFrame, output: StreamOutput
) -> StreamingQuery:
    """Maintain the most logged catalogue films for each one-week window, sliding daily.

    Each micro-batch appends its counts per day and film to a state table, which is a seventh the
    size of per-window counts. Only the windows that contain one of the batch's days are recomputed.
    """
    title_names_df = titles.select("imdb_title_id", F.col("imdb_name").alias("name"))
    day, max_offset = F.col("day"), CHART_DAYS - 1
    window_start = F.explode(F.sequence(day - max_offset, day)).alias("window_start")

    def compute_charts(
        counts_table: PartitionedTable, new_counts_df: DataFrame
    ) -> DataFrame:
        days_df = new_counts_df.select(day).distinct()
        # Safe to broadcast: at most one row per calendar day.
        affected_windows_df = F.broadcast(days_df.select(window_start).distinct())
        daily_df = counts_table.read(
            collect_partition_ids(
                days_df, output.periods(day - max_offset, day + max_offset)
            )
        )
        # Each film has one row per day and batch. Repartition by film so the weekly aggregation
        # runs in small tasks.
        weekly_df = (
            repartition_by_workload(
                daily_df, "imdb_title_id", work=CHART_DAYS * daily_df.count()
            )
            .select("*", window_start)
            .join(affected_windows_df, "window_start")
            .groupBy("window_start", "imdb_title_id")
            .agg(F.sum("count").alias("entries"))
        )
        top_df = top_n_per_group(
            weekly_df,
            ["window_start"],
            [F.desc("entries"), "imdb_title_id"],
            CHART_TOP_N,
        )
        enriched_df = skew_safe_join(top_df, title_names_df, "imdb_title_id", "left")
        return enriched_df.select(
            "window_start", "place", "imdb_title_id", "name", "entries"
        )

    def process_batch(
        chart_table: PartitionedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        with Staged(
            filter_in_catalog(batch_df.groupBy(day, "imdb_title_id").count(), titles)
        ) as new_counts:
            counts_table = output.extend_ledger(
                "daily_counts", new_counts.rows, output.period(day), batch_id
            )
            partition_expr = output.period(F.col("window_start"))
            chart_table.upsert(
                compute_charts(counts_table, new_counts.rows),
                ["window_start"],
                partition_expr,
                batch_id=batch_id,
            )

    logged_day = F.col("logged_at").cast("date").alias("day")
    events_df = clean_films(film_log, "logged_at").select(logged_day, "imdb_title_id")
    return output.start(events_df, output.partitioned, process_batch)


def _build_partial_sessions(entries_df: DataFrame) -> DataFrame:
    """Pre-aggregate entries by viewer and time slot. A slot is too short to hold a session gap."""
    logged_at = F.col("logged_at")
    logged_day = F.col("logged_at").cast("date")
    slot = integer_divide(
        F.hour(logged_at) * 60 + F.minute(logged_at), F.lit(SESSION_GAP_MINUTES)
    )
    return (
        entries_df.groupBy("viewer_id", logged_day.alias("day"), slot.alias("slot"))
        .agg(
            F.min(logged_at).alias("session_start"),
            F.max(logged_at).alias("session_end"),
            F.count("*").alias("entries"),
            F.count_if(F.datediff(logged_day, "watch_date") > 1).alias("backfilled"),
        )
        .drop("day", "slot")
    )


def _merge_sessions(partials_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each viewer's partial sessions that overlap or are at most ``gap`` apart."""
    viewer_window = Window.partitionBy("viewer_id").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        viewer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials_df.withColumn(
            "after_gap", F.col("session_start") > previous_max_end + gap
        )
        .withColumn("session", F.count_if("after_gap").over(viewer_window))
        .groupBy("viewer_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("entries").alias("entries"),
            F.sum("backfilled").alias("backfilled"),
        )
        .drop("session")
    )


def start_logging_sessions(film_log: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Sessionize each viewer's entries, counting those logged more than a day after the viewing.

    The output table doubles as the state. Stored sessions near a viewer's new entries are merged
    with them and replaced, so a late entry can bridge two sessions.
    Sessions are partitioned by end date. The longest session so far bounds how long after a new
    entry its session can end, and therefore which partitions must be read.
    """
    gap = timedelta(minutes=SESSION_GAP_MINUTES)
    start = F.col("session_start")
    end = F.col("session_end")

    def read_nearby_sessions(
        sessions_table: PartitionedTable, partials_df: DataFrame, longest_days: int
    ) -> DataFrame:
        if not sessions_table.exists:
            return partials_df.limit(0)
        end_periods = output.periods(start - gap, end + gap + timedelta(longest_days))
        bounds_df = partials_df.groupBy("viewer_id").agg(
            (F.min(start) - gap).alias("since"), (F.max(end) + gap).alias("until")
        )
        overlap_condition = "session_end >= since AND session_start <= until"
        stored_df = sessions_table.read(collect_partition_ids(partials_df, end_periods))
        return skew_safe_join(
            stored_df, bounds_df, "viewer_id", "left_semi", also=overlap_condition
        )

    def process_batch(
        sessions_table: PartitionedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        longest_days = sessions_table.properties.get("longest_days", 0)
        longest_days_expr = F.greatest(
            F.max(F.datediff(end, start)), F.lit(longest_days)
        )
        with (
            Staged(_build_partial_sessions(batch_df)) as partials,
            Staged(
                read_nearby_sessions(sessions_table, partials.rows, longest_days)
            ) as existing,
        ):
            merged_df = _merge_sessions(existing.rows.unionByName(partials.rows), gap)
            with Staged(merged_df, longest_days=longest_days_expr) as updated:
                key = ["viewer_id", "session_start"]
                properties = {"batch_id": batch_id, **updated.measures}
                sessions_table.replace_groups(
                    existing.rows, updated.rows, key, output.period(end), **properties
                )

    events_df = film_log.select("viewer_id", "logged_at", "watch_date")
    return output.start(events_df, output.partitioned, process_batch)
