"""SparkSession setup tuned for these jobs. Results do not depend on this configuration."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Seasons fan out into episodes and episodes into credits, so even small partitions are
    # expensive. Lower the AQE thresholds to coalesce less and split skewed partitions earlier.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Iterative jobs and micro-batches repeat their query plans, so keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("reelbook").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, func: Callable, items: Collection) -> dict:
    """Run ``func(item)`` in one thread per item and return the results keyed by item.

    Intended for small collections. Gzip files are not splittable and are read by a single task, so
    processing the inputs sequentially would leave most of the cluster idle.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
