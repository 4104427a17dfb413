"""Cached, pre-partitioned edges that iterative jobs can join against without reshuffling them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.operators.ordering import LARGE_GROUP_ROWS
from reelbook.operators.skew import repartition_by_workload
from reelbook.sources.scratch import Staged


class Links:
    """Bipartite graph edges, partitioned by ``key_col`` and cached until the context exits.

    Hot keys with more than ``lane_links`` edges are salted into buckets (``_lane``) of about that
    size. There is at most one hot key per ``lane_links`` edges, so these keys are broadcast.
    """

    def __init__(
        self, links: DataFrame, key_col: str, lane_links: int = LARGE_GROUP_ROWS
    ):
        self._side, self._size = key_col, links.count()
        salt_counts = links.groupBy(key_col).agg(
            F.ceil(F.count("*") / lane_links).alias("_lanes")
        )
        self._large = Staged(salt_counts.filter("_lanes > 1"), keys=F.count("*"))
        self._keys = [key_col, "_lane"] if self._large.measures["keys"] else [key_col]
        self._rows = self._dealt(
            links, F.pmod(F.xxhash64(*links.columns), "_lanes")
        ).persist()
        # Spark only uses a cache's partitioning once the cache is materialised.
        self._rows.count()

    def carry(self, values: DataFrame) -> DataFrame:
        """Join the edges to ``values`` on the key column, shuffling only ``values``."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
        salted_values = self._dealt(values, all_salts).hint("shuffle_hash")
        return self._rows.join(salted_values, self._keys).drop("_lane")

    def _dealt(self, df: DataFrame, salt: Column) -> DataFrame:
        if "_lane" in self._keys:
            df = df.join(F.broadcast(self._large.rows), self._side, "left")
            df = df.fillna({"_lanes": 1}).withColumn("_lane", salt).drop("_lanes")
        return repartition_by_workload(df, *self._keys, work=self._size)

    def __enter__(self) -> "Links":
        return self

    def __exit__(self, *exc_info) -> None:
        self._rows.unpersist()
        self._large.discard()
