"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives lost executors and tells the optimiser its true size, which
an estimate made above a join does not. Scratch folders last until they are discarded, or until the
application ends.
"""

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelbook.sources.folders import TemporaryFolder
from reelbook.sources.store import StoredTable

_staged_folders: ContextVar[list[TemporaryFolder]] = ContextVar("staged_folders")


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the SQL warehouse in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root or spark.conf.get("spark.sql.warehouse.dir")


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty temporary folder that all executors can access."""
    return TemporaryFolder(spark, _get_scratch_root(spark), f"reelbook-{label}")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise the path of a new scratch folder."""
    return output_dir or create_scratch_folder(spark, "output").path


def get_output_table(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    file_format: str | None = None,
    repetitive: bool = False,
) -> StoredTable:
    """Return the named table under ``output_dir``, or a new one in scratch space if it is unset."""
    path = f"{resolve_output_dir(spark, output_dir)}/{name}"
    return StoredTable(spark, path, file_format, repetitive=repetitive)


class Staged:
    """A DataFrame materialized to scratch space, with metrics observed during the write."""

    def __init__(self, df: DataFrame, **metrics: Column):
        spark = df.sparkSession
        self._folder = create_scratch_folder(spark, "stage")
        _staged_folders.get([]).append(self._folder)
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *(m.alias(name) for name, m in metrics.items())
            )
        df.write.mode("append").parquet(self._folder.path)
        self.rows: DataFrame = spark.read.schema(df.schema).parquet(self._folder.path)
        self.measures: dict = observation.get if metrics else {}

    def discard(self) -> None:
        """Delete the staged files. ``rows`` must not be read afterwards."""
        self._folder.remove()

    def __enter__(self) -> "Staged":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to scratch space and return a scan of the result."""
    return Staged(df).rows


def frees_scratch(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to delete the tables it staged, except those its result reads from."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        folders: list[TemporaryFolder] = []
        token = _staged_folders.set(folders)
        try:
            result = step(*args, **kwargs)
        finally:
            _staged_folders.reset(token)
        referenced_folders = {file.split("/")[-2] for file in result.inputFiles()}
        for folder in folders:
            if folder.path.rpartition("/")[2] in referenced_folders:
                _staged_folders.get([]).append(folder)
            else:
                folder.remove()
        return result

    return wrapper
