"""Compute row numbers and lags without moving a whole table or large group to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.operators.skew import skew_safe_join
from reelbook.sources.scratch import stage

# Groups with roughly this many rows or more use a distributed sort.
LARGE_GROUP_ROWS = 200_000
_SAMPLED_ROWS_PER_LARGE_GROUP = 20


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by ``order_by``, which must have no ties.

    Each range partition is sorted and numbered independently, then staged so that task retries
    cannot change it. One offset per partition then accounts for the rows in preceding partitions.
    """
    partitioned = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    cumulative_rows = 0
    for partition_id, min_id, row_count in stats:
        offsets[partition_id] = cumulative_rows + 1 - min_id
        cumulative_rows += row_count
    row_number = F.expr(f"{output_col} + array({', '.join(map(str, offsets))})[_range]")
    return partitioned.withColumn(output_col, row_number).drop("_range")


def add_group_sequence(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add each row's ``position`` in its group, along with the ``first`` and ``previous`` rows.

    ``first`` and ``previous`` are structs of the ``order_by`` and ``carry`` columns. ``group_by``
    columns must be non-null and ``order_by`` must have no ties. Small groups use a single window.
    Large groups, detected by sampling, use a distributed sort regardless of how many there are.
    The sample only selects the strategy; both produce the same rows.
    """
    hashed = df.withColumn("_group", F.xxhash64(*group_by))
    fraction = min(1.0, _SAMPLED_ROWS_PER_LARGE_GROUP / large_group_rows)
    sampled = hashed.select("_group").sample(fraction, seed=0).groupBy("_group").count()
    hot_keys = stage(
        sampled.filter(F.col("count") >= fraction * large_group_rows).select("_group")
    )

    row_struct = F.struct(*order_by, *carry)
    if hot_keys.isEmpty():
        return _sequence_by_window(df, group_by, order_by, row_struct)
    small_groups = skew_safe_join(hashed, hot_keys, "_group", "left_anti").drop(
        "_group"
    )
    large_groups = skew_safe_join(hashed, hot_keys, "_group", "left_semi").drop(
        "_group"
    )
    return _sequence_by_window(
        small_groups, group_by, order_by, row_struct
    ).unionByName(_sequence_distributed(large_groups, group_by, order_by, row_struct))


def _sequence_by_window(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], row_struct: Column
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.select(
        "*",
        F.row_number().over(window).cast("long").alias("position"),
        F.first(row_struct).over(window).alias("first"),
        F.lag(row_struct).over(window).alias("previous"),
    )


def _sequence_distributed(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], row_struct: Column
) -> DataFrame:
    row_number = F.col("_slot")
    numbered = number_rows(df, [*group_by, *order_by], "_slot")
    first_rows = numbered.groupBy(*group_by).agg(
        F.min(row_number).alias("_first_slot"),
        F.min_by(row_struct, row_number).alias("first"),
    )
    lagged = numbered.select(
        *group_by, (row_number + 1).alias("_slot"), row_struct.alias("previous")
    )
    return (
        skew_safe_join(numbered, first_rows, group_by)
        .join(lagged, [*group_by, "_slot"], "left")
        .withColumn("position", row_number - F.col("_first_slot") + 1)
        .drop("_slot", "_first_slot")
    )
