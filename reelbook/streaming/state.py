"""Merge micro-batches into a partitioned table, rewriting only the affected partitions.

Merges are copy-on-write: affected partitions are read, combined with the batch by an anti-join and
a union, and rewritten. Their files therefore hold only current rows, so a read is a plain scan.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from reelbook.operators.skew import skew_safe_join
from reelbook.sources.scratch import Staged
from reelbook.sources.store import StoredTable


class PartitionedTable:
    """A ``StoredTable`` that is read and updated by partition id.

    ``part`` computes a row's partition id from its columns and must be the same for every write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = StoredTable(spark, path)

    @property
    def exists(self) -> bool:
        return self._table.exists

    @property
    def properties(self) -> dict:
        return self._table.properties

    def folders(self, partition_ids: Iterable[int] | None = None) -> list[str]:
        """Return the active data directories, optionally limited to the given partitions."""
        return self._table.folders(partition_ids)

    def read(self, partition_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        if partition_ids is None:
            return self._table.read()
        return self._spark.read.load(
            self.folders(partition_ids), "parquet", self._table.schema
        )

    def append(self, rows: DataFrame, part: Column, **properties) -> None:
        """Append rows, partitioned by ``part``."""
        with Staged(rows) as staged:
            self._merge(None, staged.rows, [], part, properties)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], part: Column, **properties
    ) -> None:
        """Insert rows, replacing existing rows with the same partition and ``key``."""
        with Staged(rows) as staged:
            self._merge(staged.rows, staged.rows, key, part, properties)

    def replace_groups(
        self,
        deletes_df: DataFrame,
        rows: DataFrame,
        key: Sequence[str],
        part: Column,
        **properties
    ) -> None:
        """Delete existing rows that match ``deletes_df`` on ``key``, then insert ``rows``."""
        with Staged(rows) as staged:
            self._merge(deletes_df, staged.rows, key, part, properties)

    def _merge(
        self,
        deletes_df: DataFrame | None,
        rows: DataFrame,
        key: Sequence[str],
        part: Column,
        properties: dict,
    ) -> None:
        changes_df = (
            rows
            if deletes_df is None
            else rows.unionByName(deletes_df, allowMissingColumns=True)
        )
        affected_partitions = (
            collect_partition_ids(changes_df, part) if self.exists else []
        )
        if affected_partitions:
            existing_df = self.read(affected_partitions).withColumn("_part", part)
            if deletes_df is not None:
                keys_df = deletes_df.select(part.alias("_part"), *key)
                existing_df = skew_safe_join(
                    existing_df, keys_df, keys_df.columns, "left_anti"
                )
            rows = existing_df.drop("_part").unionByName(rows)
        self._table.replace_partitions(affected_partitions, rows, part, **properties)


def collect_partition_ids(rows: DataFrame, part: Column) -> list[int]:
    """Collect the distinct partition ids, bounded by the number of buckets or calendar days."""
    return [row[0] for row in rows.select(part).distinct().collect()]
