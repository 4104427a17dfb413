"""Build and write the outputs from a directory of Parquet tables.

Each query writes its tables to ``output_dir``, or to scratch space if none is given, and returns a
DataFrame read back from them.
"""

from pyspark.sql import DataFrame, SparkSession

from reelbook.dataset import Dataset
from reelbook.plans.history_job import HistoryRun, read_history, rows_per_viewer
from reelbook.settings import LOG_CUTOFF_SETTINGS, Settings
from reelbook.sources.scratch import frees_scratch, resolve_output_dir, get_output_table


def watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = LOG_CUTOFF_SETTINGS,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the Watchlist: one row per film or episode viewing, with catalogue metadata."""
    watchlist_df = Dataset.from_parquet(spark, data_dir).watchlist(settings)
    table = get_output_table(spark, output_dir, "watchlist", file_format)
    return table.replace(watchlist_df, **settings.to_record())


@frees_scratch
def crewlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = LOG_CUTOFF_SETTINGS,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the Crewlist: the directors, writers and cast credited for each viewing."""
    crewlist_df = Dataset.from_parquet(spark, data_dir).crewlist(settings)
    table = get_output_table(
        spark, output_dir, "crewlist", file_format, repetitive=True
    )
    return table.replace(crewlist_df, **settings.to_record())


def watchlist_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = LOG_CUTOFF_SETTINGS,
) -> DataFrame:
    """Write the Watchlist as gzipped CSV files with headers, each sized to fit a spreadsheet."""
    return watchlist(spark, data_dir, output_dir, settings, "csv.gz")


def crewlist_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = LOG_CUTOFF_SETTINGS,
) -> DataFrame:
    """Write the Crewlist as CSV files with headers, gzipped because its rows are very repetitive."""
    return crewlist(spark, data_dir, output_dir, settings, "csv.gz")


@frees_scratch
def resume_viewing_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = LOG_CUTOFF_SETTINGS,
) -> DataFrame:
    """Run the job through the Watchlist step, resume it, and return row counts per viewer."""
    dataset = Dataset.from_parquet(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    HistoryRun(dataset, output_dir, settings.exempt_ids, settings.as_of).run(
        through="watchlist"
    )
    HistoryRun(dataset, output_dir, settings.exempt_ids, settings.as_of).run()
    return rows_per_viewer(read_history(spark, output_dir))
