"""Check that replicated rows are never collected to the driver for a broadcast."""

from pyspark.sql import functions as F

from reelbook.operators.skew import replicate_rows, skew_safe_join
from tests.comparison import get_physical_plan


def test_heavily_replicated_small_table_is_not_broadcast(spark):
    ranks = replicate_rows(spark.range(10), F.lit(10**7).cast("long"), "rank")
    chart = spark.range(10**8).toDF("rank")
    assert "Broadcast" not in get_physical_plan(skew_safe_join(ranks, chart, "rank"))
