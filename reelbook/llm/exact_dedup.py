"""Exact deduplication using a minimal perfect hash index of previously seen digests.

The distinct SHA-256 digests of a corpus are hash-partitioned into shards of bounded size. Each
shard is a minimal perfect hash table whose slots store the full digest, the surviving row's locator
and the size of its duplicate group. A document is a duplicate only if all 32 bytes in its slot
match its own digest. Documents not found in the history are deduplicated against each other using
a separate index.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm.arrays import strings_to_bytes
from reelbook.llm.documents import identity, filter_by_identity, staged, text_or_empty
from reelbook.llm.perfect_hash import PerfectHash, build_perfect_hash
from reelbook.operators.skew import skew_safe_join

# Approximate limit on the digests per shard, and on the rows that a task looks up at once.
ROWS_PER_SHARD = 50_000
_SALT_BUCKET_FACTOR = 1.5

_SURVIVOR_COLUMNS = ("keep_id", "keep_row", "group_size")
_SURVIVOR_SCHEMA = ", ".join(f"{name} long" for name in _SURVIVOR_COLUMNS)
_SLOT_TYPE = f"struct<digest binary, {_SURVIVOR_SCHEMA}>"
_SHARD_SCHEMA = f"shard int, bits binary, widths array<long>, slots array<{_SLOT_TYPE}>"


@dataclass(frozen=True)
class DigestIndex:
    """Index of the distinct texts in a corpus. ``shards`` has one row per non-empty shard."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_rows: int = ROWS_PER_SHARD) -> "DigestIndex":
        """Build an index of a corpus to deduplicate later documents against."""
        with staged(_compute_digests(docs), rows=F.count("*")) as digests:
            return _build_digest_index(
                _group_by_digest(digests.rows), digests.measures["rows"], shard_rows
            )

    def extended(
        self, docs: DataFrame, shard_rows: int = ROWS_PER_SHARD
    ) -> "DigestIndex":
        """Return a new index with ``docs`` merged in. Already indexed texts keep their survivor."""
        survivor = F.struct("is_known", "keep_id", "keep_row")
        existing = self.shards.select(F.inline("slots"), F.lit(True).alias("is_known"))
        with staged(_compute_digests(docs), rows=F.count("*")) as digests:
            groups = (
                existing.unionByName(
                    _group_by_digest(digests.rows).withColumn("is_known", F.lit(False))
                )
                .groupBy("digest")
                .agg(
                    F.max(survivor).alias("winner"),
                    F.sum("group_size").alias("group_size"),
                )
                .select("digest", "winner.keep_id", "winner.keep_row", "group_size")
            )
            return _build_digest_index(
                groups, existing.count() + digests.measures["rows"], shard_rows
            )

    def save(self, path: str) -> None:
        """Write the index to a new Parquet directory."""
        self.shards.withColumn("shard_count", F.lit(self.shard_count)).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        shards = spark.read.parquet(path)
        return cls(
            shards.drop("shard_count"), shards.agg(F.max("shard_count")).first()[0] or 1
        )


def mark_exact_duplicates(
    docs: DataFrame,
    history: DigestIndex | None = None,
    shard_rows: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Map each document to the surviving row among all rows with identical text.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the text's
    SHA-256 ``digest`` and the row's ``identity``. A text found in ``history`` is never kept, and
    gets the survivor and group size recorded there. Otherwise the largest ``doc_id`` is kept.

    Null text is treated as empty, and a null id has the lowest priority. Exactly one row per group
    is kept even if the surviving row is duplicated. Other columns are ignored, and empty input
    produces an empty result.
    """
    digests = staged(_compute_digests(docs), rows=F.count("*"))
    if history is None:
        return _mark_duplicate_digests(
            digests.rows, digests.measures["rows"], shard_rows
        )

    is_new = F.col("group_size").isNull()
    with digests:
        lookup_results = staged(
            _look_up(digests.rows, history, shard_rows), new=F.count_if(is_new)
        )
    duplicates = _select_dedup_results(
        lookup_results.rows.filter(~is_new), kept=F.lit(False)
    )
    unmatched = lookup_results.rows.filter(is_new).drop(*_SURVIVOR_COLUMNS)
    return duplicates.unionByName(
        _mark_duplicate_digests(unmatched, lookup_results.measures["new"], shard_rows)
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DigestIndex | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_exact_duplicates`` keeps, with all their columns."""
    return filter_by_identity(docs, mark_exact_duplicates(docs, history).filter("kept"))


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Compute digests and row ids. Stage the result before use: the ids depend on partitioning."""
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    return docs.select(identity(), digest, F.monotonically_increasing_id().alias("row"))


def _mark_duplicate_digests(
    digests: DataFrame, row_count: int, shard_rows: int
) -> DataFrame:
    lookup_results = _look_up(
        digests,
        _build_digest_index(_group_by_digest(digests), row_count, shard_rows),
        shard_rows,
    )
    return _select_dedup_results(lookup_results, kept=F.col("row") == F.col("keep_row"))


def _select_dedup_results(lookup_results: DataFrame, kept: Column) -> DataFrame:
    return lookup_results.select(
        "identity.doc_id",
        "keep_id",
        "group_size",
        kept.alias("kept"),
        "digest",
        "identity",
    )


def _shard_id(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shard_count)).cast("int")


def _group_by_digest(digests: DataFrame) -> DataFrame:
    locator = F.struct(
        F.col("identity.doc_id").alias("keep_id"), F.col("row").alias("keep_row")
    )
    return (
        digests.groupBy("digest")
        .agg(F.max(locator).alias("winner"), F.count("*").alias("group_size"))
        .select("digest", "winner.*", "group_size")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _build_digest_index(
    groups: DataFrame, max_digests: int, shard_rows: int
) -> DigestIndex:
    shard_count = max(_get_shuffle_partitions(groups), ceil(max_digests / shard_rows))
    by_shard = groups.withColumn("shard", _shard_id(shard_count)).groupBy("shard")
    return DigestIndex(
        staged(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)).rows, shard_count
    )


def _look_up(digests: DataFrame, index: DigestIndex, shard_rows: int) -> DataFrame:
    """Add the survivor columns, which are null for digests not found in the index.

    A large duplicate group causes skew because all its rows map to one shard. Such a shard is
    replicated across enough salt buckets (``lanes``) to keep each near a task's even share of the
    rows, and the rows are salted across those buckets.
    """
    rows_per_bucket = min(
        shard_rows,
        1 + _SALT_BUCKET_FACTOR * digests.count() / _get_shuffle_partitions(digests),
    )
    probes = digests.withColumn("shard", _shard_id(index.shard_count))
    salt_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("lanes")
    )
    salt_counts = staged(salt_counts).rows
    probes = skew_safe_join(probes, salt_counts, "shard").select(
        F.col("shard").alias("probed_shard"),
        F.pmod(F.xxhash64("row"), F.col("lanes")).alias("lane"),
        *digests.columns,
    )
    salt_values = F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1))
    shards = index.shards.join(salt_counts, "shard").withColumn("lane", salt_values)
    return (
        probes.groupBy("probed_shard", "lane")
        .cogroup(shards.groupBy("shard", "lane"))
        .applyInArrow(
            _probe_shard, f"{digests.schema.toNullable().toDDL()}, {_SURVIVOR_SCHEMA}"
        )
    )


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    data, _ = strings_to_bytes(digests)
    return data.view("<u8").reshape(-1, 4)


def _build_shard(groups: pa.Table) -> pa.Table:
    entries = groups.drop_columns("shard").to_struct_array().combine_chunks()
    digests = _digests_to_uint64(entries.field("digest"))
    perfect_hash = build_perfect_hash(digests)
    slots = entries.take(np.argsort(perfect_hash.slots(digests)))
    return pa.table(
        {
            "shard": groups["shard"][:1],
            "bits": [np.packbits(perfect_hash.bits).tobytes()],
            "widths": [perfect_hash.widths],
            "slots": pa.ListArray.from_arrays([0, len(slots)], slots),
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    survivor_cols = [pa.nulls(len(probes), pa.int64())] * len(_SURVIVOR_COLUMNS)
    if len(shard) and len(probes):
        bits = np.unpackbits(np.frombuffer(shard["bits"][0].as_py(), np.uint8)).view(
            bool
        )
        digests = _digests_to_uint64(probes["digest"].combine_chunks())
        slots = shard["slots"][0].values
        slot_indices = PerfectHash(bits, shard["widths"][0].as_py()).slots(digests)
        is_mismatch = (
            _digests_to_uint64(slots.field("digest"))[slot_indices] != digests
        ).any(axis=1)
        _, *survivor_cols = slots.take(
            pa.array(slot_indices, mask=is_mismatch)
        ).flatten()
    probes = probes.drop_columns(["probed_shard", "lane"])
    return pa.table(
        [*probes.columns, *survivor_cols], [*probes.column_names, *_SURVIVOR_COLUMNS]
    )
