"""Maintenance jobs, each exposed as a query over a directory of Parquet tables.

Each job updates a table under ``output_dir`` (or in scratch space). A missing table is first
initialised to its pre-change state with the given ``settings``. An existing table keeps its stored
settings, and only ``advance_as_of`` changes its as-of date. The jobs may run in any order.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook import schemas
from reelbook.dataset import CREDIT_TABLES, WATCHLIST_TABLES, Dataset
from reelbook.maintenance import ratings, refresh, season_log, title_dump
from reelbook.maintenance.inputs import LOG_VERSION, TITLES_VERSION, MaintainedInputs
from reelbook.settings import EDIT_CUTOFF_SETTINGS, LOG_CUTOFF_SETTINGS, Settings
from reelbook.sources.headers import InputError
from reelbook.sources.scratch import (
    Staged,
    frees_scratch,
    resolve_output_dir,
    get_output_table,
    stage,
)
from reelbook.sources.store import StoredTable


def _load_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> MaintainedInputs:
    return MaintainedInputs(
        Dataset.from_parquet(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def _get_stored_table(
    inputs: MaintainedInputs, name: str, required: Settings | None, default: Settings
) -> StoredTable:
    """Get or create the Watchlist or Crewlist, validating any ``required`` settings."""
    table = inputs.table(name)
    settings = required or default
    if not table.exists:
        build = inputs.data.watchlist if name == "watchlist" else inputs.data.crewlist
        table.replace(build(settings), **settings.to_record())
    stored_settings = Settings.from_record(table.properties).to_record()
    if required and required.to_record() != stored_settings:
        raise InputError(
            f"the stored {name} has the settings {stored_settings}, not {required.to_record()}"
        )
    return table


def parse_title_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every line of a newer titles dump, writing corrupt lines to a quarantine table."""
    lines = Dataset.from_parquet(spark, data_dir).raw(schemas.TITLE_DUMP_LINES)
    titles = get_output_table(spark, output_dir, "newer_titles")
    quarantine = get_output_table(spark, output_dir, "quarantined_lines")
    return title_dump.store_dump(lines, titles, quarantine)


def merge_title_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a newer dump into the stored titles and return each title's merge outcome."""
    return _load_inputs(spark, data_dir, output_dir).merge_dump()


@frees_scratch
def refresh_watchlist_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Apply a newer titles dump to the stored Watchlist and return the changed viewings."""
    inputs = _load_inputs(spark, data_dir, output_dir)
    watchlist = _get_stored_table(inputs, "watchlist", settings, LOG_CUTOFF_SETTINGS)
    inputs.merge_dump()
    titles = inputs.table("titles")
    catalog = replace(inputs.data.catalog(*WATCHLIST_TABLES), titles=titles.read())
    changed_ids = inputs.titles_changed_since(watchlist, catalog.titles)
    logs = inputs.data.raw(schemas.FILM_LOG), inputs.series_log_of(watchlist)
    input_versions = {TITLES_VERSION: titles.version}
    return refresh.refresh_titles(
        watchlist, changed_ids, *logs, catalog, **input_versions
    )


def apply_series_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all edits into the stored season log in batches and return its active entries."""
    log = _load_inputs(spark, data_dir, output_dir).merge_edits(batches=3)
    return season_log.get_active_entries(log.read())


def refresh_watchlist_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Recompute the edited season entries in the stored Watchlist and return the full table."""
    inputs = _load_inputs(spark, data_dir, output_dir)
    watchlist = _get_stored_table(inputs, "watchlist", settings, EDIT_CUTOFF_SETTINGS)
    log = inputs.merge_edits(batches=1)
    catalog = inputs.catalog_of(watchlist, *WATCHLIST_TABLES)
    with Staged(inputs.edited_since(watchlist, log)) as edited_entries:
        input_versions = {LOG_VERSION: log.version}
        refresh.refresh_edited_viewings(
            watchlist, edited_entries.rows, catalog, **input_versions
        )
    return watchlist.read()


@frees_scratch
def refresh_crewlist_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Recompute the edited season entries in the stored Crewlist and return changed credit counts.

    If a newer dump was merged into the titles in the same directory, it is applied first.
    """
    inputs = _load_inputs(spark, data_dir, output_dir)
    crewlist = _get_stored_table(inputs, "crewlist", settings, LOG_CUTOFF_SETTINGS)
    titles = inputs.table("titles")
    catalog = inputs.catalog_of(crewlist, "titles", "episodes", *CREDIT_TABLES)
    if titles.version != crewlist.properties.get(TITLES_VERSION, 0):
        catalog = replace(catalog, titles=titles.read())
        changed_ids = inputs.titles_changed_since(crewlist, catalog.titles)
        logs = inputs.data.raw(schemas.FILM_LOG), inputs.series_log_of(crewlist)
        input_versions = {TITLES_VERSION: titles.version}
        refresh.refresh_credited_titles(
            crewlist, changed_ids, *logs, catalog, **input_versions
        )
    log = inputs.merge_edits(batches=1)
    edited_entries = stage(inputs.edited_since(crewlist, log))
    return refresh.refresh_edited_credits(
        crewlist, edited_entries, catalog, **{LOG_VERSION: log.version}
    )


def advance_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = EDIT_CUTOFF_SETTINGS,
    first_as_of: date = LOG_CUTOFF_SETTINGS.as_of,
) -> DataFrame:
    """Advance the stored Watchlist's as-of date and return changed watch dates and release years.

    The new date is ``settings.as_of``. A missing Watchlist is first built as of ``first_as_of``.
    """
    inputs = _load_inputs(spark, data_dir, output_dir)
    watchlist = _get_stored_table(
        inputs, "watchlist", None, replace(settings, as_of=first_as_of)
    )
    catalog = inputs.catalog_of(watchlist, *WATCHLIST_TABLES)
    return refresh.update_as_of_date(
        watchlist, settings.as_of, inputs.series_log_of(watchlist), catalog
    )


def rating_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validity periods of public ratings, merging the latest dump incrementally."""
    snapshots = Dataset.from_parquet(spark, data_dir).raw(schemas.RATING_SNAPSHOTS)
    history = get_output_table(spark, output_dir, "rating_history")
    latest_date = snapshots.agg(F.max("dump_date")).first()[0]
    ratings.merge_new_snapshots(
        history, snapshots.filter(F.col("dump_date") < latest_date)
    )
    ratings.merge_new_snapshots(
        history, snapshots.filter(F.col("dump_date") == latest_date)
    )
    return history.read()


def rating_at_watch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film viewing with its public rating as of the watch date and its current one."""
    data = Dataset.from_parquet(spark, data_dir)
    snapshots = data.raw(schemas.RATING_SNAPSHOTS)
    return ratings.join_ratings_as_of_watch_date(
        data.films(), snapshots, data.part("ratings")
    )
