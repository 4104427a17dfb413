"""Track season progress and stalls from an edit stream with late and duplicate events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbook.maintenance.season_log import edit_order, is_deletion
from reelbook.operators.skew import skew_safe_join
from reelbook.sources.scratch import Staged
from reelbook.streaming.runner import StreamOutput
from reelbook.streaming.state import PartitionedTable, collect_partition_ids

STALL_THRESHOLD = timedelta(days=14)


def start_season_progress(edits: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Maintain each edited entry's state from its latest edit, deduplicating by ``edit_id``."""
    status = (
        F.when(is_deletion(), "deleted")
        .when(F.col("end_date").isNotNull(), "finished")
        .otherwise("watching")
    )
    state = F.struct("viewer_id", status.alias("status"), "season", "latest_episode")
    progress_df = (
        edits.dropDuplicates(["edit_id"])
        .groupBy("entry_id")
        .agg(
            F.max_by(state, edit_order()).alias("state"),
            F.count("*").alias("edits"),
            F.min("edited_at").alias("first_edited_at"),
            F.max("edited_at").alias("last_edited_at"),
        )
        .select("entry_id", "state.*", "edits", "first_edited_at", "last_edited_at")
    )
    return output.start_upserts(progress_df, ["entry_id"])


def _aggregate_daily_edits(df: DataFrame) -> DataFrame:
    """Return the first edit's timestamp and the full last edit for each entry and day.

    Only a day's last edit can start a stall, and only its first can end one. Duplicate events
    affect neither, and each entry has at most one row per day regardless of its edit count.
    """
    return df.groupBy("entry_id", "day").agg(
        F.min("first_at").alias("first_at"), F.max("last").alias("last")
    )


def _detect_stalls(daily_edits_df: DataFrame, max_event_time: Column) -> DataFrame:
    next_edited_at = F.lead("first_at").over(
        Window.partitionBy("entry_id").orderBy("day")
    )
    inactive_until = F.coalesce("next_edited_at", max_event_time)
    return (
        daily_edits_df.select(
            "entry_id", "last.*", next_edited_at.alias("next_edited_at")
        )
        .filter(
            F.col("is_open") & (inactive_until > F.col("edited_at") + STALL_THRESHOLD)
        )
        .select(
            "edit_id",
            "entry_id",
            "viewer_id",
            "latest_episode",
            "edited_at",
            "next_edited_at",
        )
    )


def _timestamp_literal(value: str | None) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def start_stalled_seasons(edits: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Maintain the edits after which an unfinished season was inactive for over two weeks.

    Inactivity is measured against the maximum event time seen, not processing time. Each
    micro-batch recomputes the entries it edits, retracting stalls invalidated by late edits, and
    the entries that have timed out. To support these two lookups, edit history is bucketed by
    entry, and open edits are partitioned by day.
    """
    bucket = output.bucket("entry_id")
    day = F.col("day")

    def track_timeouts(
        daily_edits_df: DataFrame, batch_id: int, time_bounds: list[Column]
    ) -> DataFrame:
        open_df = daily_edits_df.filter("last.is_open").select("entry_id", day)
        open_days_table = output.extend_ledger(
            "open_days", open_df, output.period(day), batch_id
        )
        cutoff_days = [(bound - STALL_THRESHOLD).cast("date") for bound in time_bounds]
        partition_ids = collect_partition_ids(
            daily_edits_df.sparkSession.range(1), output.periods(*cutoff_days)
        )
        return (
            open_days_table.read(partition_ids)
            .filter(day.between(*cutoff_days))
            .select("entry_id")
        )

    def process_batch(
        stalls_table: PartitionedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        previous_max_time = _timestamp_literal(stalls_table.properties.get("clock"))
        max_time_expr = F.greatest(F.max("last.edited_at"), previous_max_time).cast(
            "string"
        )
        with Staged(
            _aggregate_daily_edits(batch_df), clock=max_time_expr
        ) as daily_edits:
            history_table = output.extend_ledger(
                "edit_days", daily_edits.rows, bucket, batch_id
            )
            current_max_time = _timestamp_literal(daily_edits.measures["clock"])
            timed_out_df = track_timeouts(
                daily_edits.rows, batch_id, [previous_max_time, current_max_time]
            )
            with Staged(
                timed_out_df.union(daily_edits.rows.select("entry_id")).distinct()
            ) as affected:
                history_df = history_table.read(
                    collect_partition_ids(affected.rows, bucket)
                )
                history_df = skew_safe_join(
                    history_df, affected.rows, "entry_id", "left_semi"
                )
                stalls_df = _detect_stalls(
                    _aggregate_daily_edits(history_df), current_max_time
                )
                properties = {"batch_id": batch_id, **daily_edits.measures}
                stalls_table.replace_groups(
                    affected.rows, stalls_df, ["entry_id"], bucket, **properties
                )

    is_open = (~is_deletion() & F.col("end_date").isNull()).alias("is_open")
    events_df = edits.select(
        "entry_id",
        F.col("edited_at").cast("date").alias("day"),
        F.col("edited_at").alias("first_at"),
        F.struct("edited_at", "edit_id", "viewer_id", "latest_episode", is_open).alias(
            "last"
        ),
    )
    return output.start(events_df, output.partitioned, process_batch)
