"""Data quality queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.dataset import Dataset
from reelbook.quality import entries, estimates, integrity, names
from reelbook.settings import LOG_CUTOFF_SETTINGS, Settings
from reelbook.sources.scratch import get_output_table


def name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged name and corresponding catalogue title for each entry in both logs."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return names.audit_names(dataset.entries(), dataset.part("titles"))


def audit_film_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the name audit on the film log only."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return names.audit_names(dataset.films(), dataset.part("titles"))


def audit_series_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the name audit on the season log only."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return names.audit_names(dataset.series(), dataset.part("titles"))


def name_mismatch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name audit with a score and verdict, so only suspect entries need review."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return names.score_names(dataset.entries(), dataset.part("titles"))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of up to 100 audited entries per log type and verdict."""
    return names.sample_audit(name_mismatch_scores(spark, data_dir), seed=seed)


def validate_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = LOG_CUTOFF_SETTINGS,
) -> DataFrame:
    """Validate both logs and write rule violations to the ``log_findings`` table for correction."""
    dataset = Dataset.from_parquet(spark, data_dir)
    catalog = dataset.catalog("titles", "episodes")
    violations = entries.find_rule_violations(
        dataset.films(), dataset.series(), catalog, settings.as_of
    )
    return get_output_table(spark, output_dir, "log_findings").replace(violations)


def duplicate_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate log entries, which are double-counted in the Watchlist and Crewlist."""
    return entries.find_duplicate_entries(
        Dataset.from_parquet(spark, data_dir).entries()
    )


def rewatch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence viewings per viewer and film, marking inconsistent first-watch flags."""
    return entries.sequence_rewatches(Dataset.from_parquet(spark, data_dir).films())


def catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys and invalid episode lists in the catalogue dumps."""
    return integrity.find_integrity_violations(
        Dataset.from_parquet(spark, data_dir).catalog()
    )


def miniseries_runtime_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag miniseries that list a per-episode runtime and so belong in ``exempt_ids``."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return estimates.classify_miniseries_runtimes(dataset.catalog("titles", "episodes"))


def release_year_error(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Compare each watched season's interpolated release year with its earliest episode year."""
    dataset = Dataset.from_parquet(spark, data_dir)
    catalog = dataset.catalog("titles", "episodes")
    return estimates.compute_release_year_errors(dataset.series(), catalog, settings)
