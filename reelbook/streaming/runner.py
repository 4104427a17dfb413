"""Run streaming queries that write micro-batches to a stored table exactly once.

Viewers log films months after seeing them, so no job here sets a watermark and late rows are never
dropped. State therefore grows with the number of keys; use the RocksDB state store on a cluster.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbook.schemas import Layout
from reelbook.sources.folders import Journal
from reelbook.sources.store import StoredTable
from reelbook.streaming.state import PartitionedTable

Table = StoredTable | PartitionedTable


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: Layout,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files from a directory as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(schema.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def _is_batch_committed(table: Table, batch_id: int) -> bool:
    """Check whether a micro-batch is already committed, as Spark replays it after a failure."""
    last_id = table.properties.get("batch_id", -1)
    if last_id > batch_id:
        raise RuntimeError(
            f"batch {batch_id} comes after stored batch {last_id}: checkpoint lost?"
        )
    return last_id == batch_id


@dataclass(frozen=True)
class StreamOutput:
    """Output directory of a streaming job, holding its result, auxiliary tables and checkpoint.

    With a trigger ``interval`` such as ``"1 minute"`` the job runs continuously. Without one, it
    processes the available data and stops, and the next run resumes from the checkpoint. Spark
    fixes ``state_partitions`` on the first run; it defaults to the number of shuffle partitions.

    Time-partitioned tables have one partition per ``days_per_partition`` days, and tables
    partitioned by id have ``buckets`` hash buckets. A micro-batch reads and rewrites only the
    affected partitions, so use finer partitioning for larger data. Both settings are also fixed
    on the first run.
    """

    path: str
    interval: str | None = None
    state_partitions: int | None = None
    days_per_partition: int = 32
    buckets: int = 16

    def table(self, spark: SparkSession) -> StoredTable:
        """Return the result table of an append-only job."""
        return StoredTable(spark, f"{self.path}/result")

    def partitioned(
        self, spark: SparkSession, name: str = "result"
    ) -> PartitionedTable:
        """Return the result table of a job that updates rows, or one of its auxiliary tables."""
        return PartitionedTable(spark, f"{self.path}/{name}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the job's result as of the last committed micro-batch."""
        return self.table(spark).read()

    def period(self, time_col: Column) -> Column:
        """Return the partition id for a date or timestamp."""
        return F.floor(F.unix_date(time_col.cast("date")) / self.days_per_partition)

    def periods(self, start: Column, end: Column) -> Column:
        """Explode an inclusive time range into one row per partition id."""
        return F.explode(F.sequence(self.period(start), self.period(end)))

    def bucket(self, *key_cols: str) -> Column:
        """Return the hash bucket for the key columns."""
        return F.pmod(F.xxhash64(*key_cols), F.lit(self.buckets))

    def extend_ledger(
        self, name: str, batch_df: DataFrame, partition_expr: Column, batch_id: int
    ) -> PartitionedTable:
        """Idempotently append a micro-batch to an auxiliary table and return the table."""
        aux_table = self.partitioned(batch_df.sparkSession, name)
        if not _is_batch_committed(aux_table, batch_id):
            aux_table.append(batch_df, partition_expr, batch_id=batch_id)
        return aux_table

    def start_upserts(
        self, agg_df: DataFrame, key_cols: Sequence[str]
    ) -> StreamingQuery:
        """Start a query that upserts a streaming aggregate's changed rows into the result table."""

        def upsert_batch(
            target: PartitionedTable, updates_df: DataFrame, batch_id: int
        ) -> None:
            target.upsert(
                updates_df, key_cols, self.bucket(*key_cols), batch_id=batch_id
            )

        # A streaming query copies the session config when it starts.
        conf = agg_df.sparkSession.conf
        conf_key = "spark.sql.shuffle.partitions"
        shuffle_partitions = conf.get(conf_key)
        conf.set(conf_key, self.state_partitions or shuffle_partitions)
        try:
            return self.start(agg_df, self.partitioned, upsert_batch, "update")
        finally:
            conf.set(conf_key, shuffle_partitions)

    def start(
        self,
        stream_df: DataFrame,
        open_target: Callable[[SparkSession], Table],
        write_batch: Callable[[Table, DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(target, batch_df, batch_id)`` per new micro-batch.

        ``write_batch`` must commit ``batch_id`` as a table property atomically with the rows.
        """
        self._fix_layout(stream_df.sparkSession)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            target = open_target(batch_df.sparkSession)
            if _is_batch_committed(target, batch_id):
                # Spark commits its state store only if the batch is evaluated.
                batch_df.write.save(format="noop", mode="append")
            else:
                write_batch(target, batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _fix_layout(self, spark: SparkSession) -> None:
        journal = Journal(spark, f"{self.path}/_layout")
        layout = {
            "days_per_partition": self.days_per_partition,
            "buckets": self.buckets,
        }
        if not journal.last_number():
            journal.write(1, layout)
        elif journal.read(1) != layout:
            raise ValueError(
                f"{self.path} was started with {journal.read(1)}, not {layout}"
            )
