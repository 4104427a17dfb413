"""Merge late, duplicate and out-of-order edits into the season log.

The stored log tracks the last edit applied to each entry and keeps deleted entries as tombstones.
An edit is applied only if it is newer than the last one, so the result is independent of ordering
and batching, and replaying a batch is idempotent.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.schemas import SERIES_LOG
from reelbook.sources.store import StoredTable

_SHEET_COLUMNS = [
    name for name in SERIES_LOG.columns if name not in ("entry_id", "logged_at")
]


def edit_order() -> Column:
    """Return the sort key for an entry's edits: edit time, with edit id as the tiebreaker."""
    return F.struct("edited_at", "edit_id")


def is_deletion() -> Column:
    """Return whether an edit deletes its entry. All other edit kinds carry the full row."""
    return F.col("edit_kind") == "delete"


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each entry, in the stored log's schema."""
    log_row = F.struct(
        edit_order().alias("last_edit"), is_deletion().alias("deleted"), *_SHEET_COLUMNS
    )
    return (
        edits.groupBy("entry_id")
        .agg(F.max_by(log_row, edit_order()).alias("newest"))
        .select(
            "entry_id",
            "newest.*",
            F.col("newest.last_edit.edited_at").alias("logged_at"),
        )
    )


def get_active_entries(df: DataFrame) -> DataFrame:
    """Drop tombstones from stored rows or latest edits and select the season log columns."""
    return df.filter(~F.col("deleted")).select(SERIES_LOG.columns)


def initialise_log(log: StoredTable, series_log: DataFrame) -> None:
    """Initialise the stored log from an unedited season log."""
    null_edit = F.lit(None).cast("struct<edited_at: timestamp_ntz, edit_id: bigint>")
    log.replace(
        series_log.withColumns({"last_edit": null_edit, "deleted": F.lit(False)})
    )


def merge_edits(log: StoredTable, edits: DataFrame) -> None:
    """Merge one batch of inserts, updates and deletes, writing only the entries that change."""
    applied_edits = (
        log.read().select("entry_id", F.col("last_edit").alias("applied")).dropna()
    )
    newer_edits = (
        get_latest_edits(edits)
        .join(applied_edits, "entry_id", "left")
        .filter(F.col("applied").isNull() | (F.col("last_edit") > F.col("applied")))
    )
    log.upsert(newer_edits.drop("applied"), ["entry_id"])


def get_edited_rows(log: StoredTable, edits: DataFrame) -> DataFrame:
    """Return the stored rows, including tombstones, for the entries in a merged batch of edits."""
    return log.read().join(edits.select("entry_id").distinct(), "entry_id", "left_semi")


def iter_arrival_batches(edits: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split edits into batches covering equal-width ranges of received dates."""
    received_day = F.unix_date(F.col("received_at").cast("date"))
    first_day, last_day = edits.agg(F.min(received_day), F.max(received_day)).first()
    if first_day == last_day:
        yield edits
        return
    batch_days = (last_day - first_day) // batches + 1
    for start in range(first_day, last_day + 1, batch_days):
        yield edits.filter(
            F.coalesce(received_day, F.lit(last_day)).between(
                start, start + batch_days - 1
            )
        )


def merge_pending_edits(log: StoredTable, edits: DataFrame, batches: int = 3) -> None:
    """Merge all given edits in arrival order.

    Edits that were already applied are no-ops, so the full set can be replayed after an
    interruption or to backfill edits with an old received date.
    """
    for batch in iter_arrival_batches(edits, batches):
        merge_edits(log, batch)
