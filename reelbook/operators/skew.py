"""Join, top-N and partitioning helpers that preserve parallelism under data skew."""

import json
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# About 150 MB as a broadcast hash table, assuming each row holds an id and a number.
MAX_BROADCAST_ROWS = 2_000_000
_NUM_SALTS = 16

# (min, max): below this range task overhead dominates; above it hash tables exceed the CPU cache.
_ROWS_PER_TASK = (20_000, 1_000_000)
_MAX_TASKS = 100_000
_COPIES_PER_ARRAY = 10_000
# Approximate number of episodes per season, and of credits per item.
DEFAULT_FAN_OUT = 10
_MAX_HOT_KEYS = 1000


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    null_safe: Sequence[str] = (),
    also: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join whose skewed partitions AQE can split.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from the join's own shuffle and no downstream step relies on that partitioning. An aggregation
    or another join on the same key, upstream or downstream, silently puts a hot key's rows back
    into one task. Adding a temporary hash of the key to the join condition prevents both cases.
    Spark still broadcasts a side that it finds to be small. Only inner joins can also be split on
    the right side, so pass the larger DataFrame as ``left``.

    Only the ``null_safe`` columns use null-safe equality. ``also`` is an additional SQL join
    condition. Each join key appears once in the result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(f"join keys {keys} must have the same types on both sides")

    key_hash = F.expr(f"hash({', '.join(keys)})")
    left = left.withColumn("_hash", key_hash)
    right = right.withColumn("_right_hash", key_hash)
    condition = f"_hash = _right_hash AND ({also or 'true'})"
    for key in keys:
        right = right.withColumnRenamed(key, f"_right_{key}")
        condition += f" AND {key} {'<=>' if key in null_safe else '='} _right_{key}"
    joined = left.join(right, F.expr(condition), how)
    return joined.drop("_hash", "_right_hash", *(f"_right_{key}" for key in keys))


def filter_by_keys(
    df: DataFrame, keys: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Semi-join a large table to ``keys``, which should already be staged.

    Spark estimates the size of ``keys`` from its source files, so it can shuffle the whole table
    for only a few keys. Instead, count the keys and broadcast them if they are within the limit.
    """
    if keys.count() <= max_broadcast_rows:
        return df.join(F.broadcast(keys), keys.columns, "left_semi").select(df.columns)
    return skew_safe_join(df, keys, keys.columns, "left_semi")


def compute_tasks_and_salts(sizes: DataFrame, on: Sequence[str]) -> tuple[int, Column]:
    """Return the task count for the total ``work`` in ``sizes`` and a per-key salt count column.

    Each key gets enough salts to limit each to a quarter of a task's workload, so most get one.
    """
    key_hash = F.xxhash64(*on)
    totals = sizes.rollup(key_hash.alias("key")).agg(F.sum("work").alias("work"))
    # The rollup's grand total sorts first. Any key beyond the limit holds under 0.1% of it.
    top_keys = totals.orderBy(F.desc("work"), "key").take(1 + _MAX_HOT_KEYS)
    total_work = max([1, *(row.work for row in top_keys)])
    num_tasks = _estimate_num_tasks(sizes.sparkSession, total_work)
    hot_keys = {
        row.key: n
        for row in top_keys[1:]
        if (n := ceil(4 * num_tasks * row.work / total_work)) > 1
    }
    salts_by_key = F.from_json(F.lit(json.dumps(hot_keys)), "map<string, int>")
    return num_tasks, F.coalesce(salts_by_key[key_hash.cast("string")], F.lit(1))


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_id_col: str,
    null_safe: Sequence[str] = (),
    sizes: DataFrame | None = None,
    fan_out: int = DEFAULT_FAN_OUT,
) -> DataFrame:
    """Run a high-fan-out inner join, detecting and salting its hot keys first.

    AQE detects skew from input bytes, so it misses keys with small input but large output. Here
    the task count is based on the estimated output rows. A key that exceeds a quarter of a task's
    workload gets enough salts to bring each under that limit: its left rows are salted by
    ``row_id_col`` and its right rows are replicated per salt. Each left row is assumed to produce
    ``fan_out`` rows, unless ``sizes`` provides output row counts per key in a ``work`` column.
    """
    key_hash = F.xxhash64(*on)
    sizes = left.withColumn("work", F.lit(fan_out)) if sizes is None else sizes
    num_tasks, num_salts = compute_tasks_and_salts(sizes, on)
    # If the key types differed even in nullability, Spark would cast one side and reshuffle it.
    key_type = StructType([StructField(key, left.schema[key].dataType) for key in on])
    salted_key = F.struct(*on, "_salt").cast(key_type.add("_salt", "integer"))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        # Nulls inside a struct compare as equal, so drop them for keys that are not null-safe.
        for key in set(on) - set(null_safe):
            df = df.dropna(subset=key)
        join_keys = {"_lane": F.hash(key_hash, "_salt"), "_key": salted_key}
        salted = df.withColumn("_salt", salt).withColumns(join_keys)
        return salted.drop("_salt", *on).repartition(num_tasks, *join_keys)

    output_cols = [*left.columns, *right.drop(*on).columns]
    left = salt_and_repartition(left, F.pmod(F.hash(row_id_col), num_salts))
    right = salt_and_repartition(right, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    unpacked_keys = {key: F.col("_key")[key] for key in on}
    return (
        left.join(right, ["_lane", "_key"])
        .withColumns(unpacked_keys)
        .select(output_cols)
    )


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Replicate each row ``num_copies`` times, numbering the copies from 1 in ``index_col``.

    ``num_copies`` must be positive. Rows are exploded in chunks to avoid building a huge array.
    Spark estimates the result to be as small as ``df`` and would collect it on the driver for a
    broadcast, so the result carries a sort-merge join hint.
    """
    chunk_starts = F.sequence(F.lit(1), num_copies, F.lit(_COPIES_PER_ARRAY))
    indices = F.sequence(
        index_col, F.least(F.col(index_col) + _COPIES_PER_ARRAY - 1, num_copies)
    )
    replicated = df.withColumn(index_col, F.explode(chunk_starts)).withColumn(
        index_col, F.explode(indices)
    )
    return replicated.hint("merge")


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has under half that many partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def join_stream_lookup(
    stream: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id_col: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow lookup table to a stateful stream, where AQE is disabled.

    The table is counted and broadcast if it is small enough. Otherwise it is replicated once per
    salt, and the stream's rows are salted by ``row_id_col``.
    """
    if lookup.count() <= max_broadcast_rows:
        return stream.join(F.broadcast(lookup), key, "left")
    salted = stream.withColumn("_salt", F.pmod(F.hash(row_id_col), _NUM_SALTS))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``place``.

    Spark pushes a row number limit of up to 1000 below the shuffle, so a task receives at most
    ``limit`` rows per group from each upstream task, regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def repartition_by_workload(
    df: DataFrame, *keys: Column | str, work: float
) -> DataFrame:
    """Hash-partition by ``keys``, with enough partitions for the next step's ``work`` in rows.

    AQE sizes partitions by input bytes, which yields too few when the next step multiplies rows
    or iterates over them many times.
    """
    return df.repartition(_estimate_num_tasks(df.sparkSession, work), *keys)


def _estimate_num_tasks(spark: SparkSession, work: float) -> int:
    min_rows, max_rows = _ROWS_PER_TASK
    num_tasks = max(
        1, min(spark.sparkContext.defaultParallelism, work / min_rows), work / max_rows
    )
    return min(ceil(num_tasks), _MAX_TASKS)
