"""Convert downloaded files to Parquet once, so downstream jobs get splittable, prunable inputs."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.dataset import CATALOG_TABLES, Dataset, parquet_path
from reelbook.schemas import JOB_INPUTS, Layout
from reelbook.session import run_concurrently
from reelbook.sources.files import SheetStyle, read_dump
from reelbook.sources.store import StoredTable


def load_dump(
    spark: SparkSession, table_name: str, dump_path: str, table: StoredTable
) -> DataFrame:
    """Overwrite a stored catalogue table, such as ``titles``, with the contents of a dump."""
    schema, parse = CATALOG_TABLES[table_name]
    return table.replace(parse(read_dump(spark, dump_path, schema)))


def import_files(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    sheet_options: SheetStyle = SheetStyle(),
) -> None:
    """Copy the eight input files to raw Parquet tables in a new data directory for the queries."""
    dataset = Dataset.from_files(spark, input_dir, sheet_options)

    def write_raw_table(schema: Layout) -> None:
        dataset.raw(schema).write.parquet(parquet_path(data_dir, schema))

    run_concurrently(spark, write_raw_table, JOB_INPUTS)
