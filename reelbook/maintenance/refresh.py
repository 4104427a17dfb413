"""Incrementally refresh a stored Watchlist or Crewlist by recomputing only the affected entries.

Refreshes use the settings stored with the table. Each one commits its rows and any additional
``properties`` atomically, so a failure leaves the old rows readable, and reruns are idempotent.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.maintenance.season_log import get_active_entries
from reelbook.operators.catalog import Catalog, filter_in_catalog, prune_catalog
from reelbook.operators.credits import build_crewlist, filter_watched_credits
from reelbook.operators.logs import clean_films, clean_series
from reelbook.operators.skew import filter_by_keys
from reelbook.operators.viewings import build_watchlist, episode_viewings
from reelbook.schemas import SERIES, WATCHLIST_COLUMNS
from reelbook.settings import Settings
from reelbook.sources.scratch import Staged, stage
from reelbook.sources.store import StoredTable

VIEWING_KEY = ("type", "entry_id", "imdb_id")


def _select_season_keys(edited_entries: DataFrame) -> DataFrame:
    """Select entry keys, which include the type because ids are only unique within each log."""
    return edited_entries.select(F.lit(SERIES).alias("type"), "entry_id")


def _build_edited_viewings(
    table: StoredTable, edited_entries: DataFrame, catalog: Catalog
) -> DataFrame:
    settings = Settings.from_record(table.properties)
    series = clean_series(get_active_entries(edited_entries), settings.as_of)
    return episode_viewings(series, prune_catalog(catalog, series), settings)


def refresh_edited_viewings(
    watchlist: StoredTable, edited_entries: DataFrame, catalog: Catalog, **properties
) -> None:
    """Replace all Watchlist rows of each edited season entry.

    ``edited_entries`` holds their current state, from ``get_latest_edits`` or ``get_edited_rows``.
    """
    viewings = _build_edited_viewings(watchlist, edited_entries, catalog)
    watchlist.replace_groups(
        _select_season_keys(edited_entries), viewings, **properties
    )


def refresh_edited_credits(
    crewlist: StoredTable, edited_entries: DataFrame, catalog: Catalog, **properties
) -> DataFrame:
    """Replace all Crewlist rows of each edited season entry, including duplicates.

    Returns the old and new row counts for each viewing and role where they differ.
    """
    keys = _select_season_keys(edited_entries)
    old = filter_by_keys(
        crewlist.read().filter(F.col("type") == SERIES),
        edited_entries.select("entry_id"),
    )
    with Staged(_build_edited_viewings(crewlist, edited_entries, catalog)) as viewings:
        credits = build_crewlist(
            viewings.rows, filter_watched_credits(catalog, viewings.rows)
        )
        new = crewlist.replace_groups(keys, credits, **properties)
    is_new = F.col("is_new")
    return (
        old.withColumn("is_new", F.lit(False))
        .unionByName(new.withColumn("is_new", F.lit(True)))
        .groupBy("entry_id", "viewer_id", "imdb_id", "crew_type")
        .agg(
            F.count_if(~is_new).alias("old_rows"), F.count_if(is_new).alias("new_rows")
        )
        .filter(F.col("old_rows") != F.col("new_rows"))
    )


def _upsert_changed_viewings(
    watchlist: StoredTable,
    old: DataFrame,
    new: DataFrame,
    compare_cols: Sequence[str],
    **properties,
) -> DataFrame:
    """Upsert the ``new`` viewings whose ``compare_cols`` changed and return old and new values."""
    # Force a sort-merge join: stored viewings compress so well that Spark would broadcast millions.
    old_values = old.select(*VIEWING_KEY, F.struct(*compare_cols).alias("old")).hint(
        "merge"
    )
    changed = new.join(old_values, list(VIEWING_KEY)).filter(
        ~F.struct(*compare_cols).eqNullSafe(F.col("old"))
    )
    changed = stage(changed)
    watchlist.upsert(changed.select(*WATCHLIST_COLUMNS), VIEWING_KEY, **properties)
    diff_cols = [
        column
        for name in compare_cols
        for column in (
            F.col(f"old.{name}").alias(f"old_{name}"),
            F.col(name).alias(f"new_{name}"),
        )
    ]
    return changed.select(*VIEWING_KEY, "viewer_id", *diff_cols)


def _build_title_viewings(
    table: StoredTable,
    ids: DataFrame,
    film_log: DataFrame,
    series_log: DataFrame,
    catalog: Catalog,
) -> DataFrame:
    settings = Settings.from_record(table.properties)
    ids = ids.select("imdb_title_id")
    films = filter_by_keys(clean_films(film_log), ids)
    series = filter_by_keys(clean_series(series_log, settings.as_of), ids)
    return build_watchlist(films, series, prune_catalog(catalog, ids), settings)


def refresh_titles(
    watchlist: StoredTable,
    changed_ids: DataFrame,
    film_log: DataFrame,
    series_log: DataFrame,
    catalog: Catalog,
    **properties,
) -> DataFrame:
    """Recompute the viewings of the titles in ``changed_ids`` from the updated catalogue.

    Returns the viewings whose name, release year, runtime or genres changed.
    """
    compare_cols = ["name", "release_year", "runtime", "genres"]
    # Staging reveals the number of ids, so a small set filters the large tables without a shuffle.
    with Staged(changed_ids) as ids:
        new = _build_title_viewings(watchlist, ids.rows, film_log, series_log, catalog)
        old = filter_by_keys(watchlist.read(), ids.rows.select("imdb_title_id"))
        return _upsert_changed_viewings(watchlist, old, new, compare_cols, **properties)


def refresh_credited_titles(
    crewlist: StoredTable,
    changed_ids: DataFrame,
    film_log: DataFrame,
    series_log: DataFrame,
    catalog: Catalog,
    **properties,
) -> None:
    """Replace all Crewlist rows of the titles in ``changed_ids`` using the updated catalogue."""
    with (
        Staged(changed_ids) as ids,
        Staged(
            _build_title_viewings(crewlist, ids.rows, film_log, series_log, catalog)
        ) as viewings,
    ):
        credits = build_crewlist(
            viewings.rows, filter_watched_credits(catalog, viewings.rows)
        )
        crewlist.replace_groups(ids.rows, credits, **properties)


def update_as_of_date(
    watchlist: StoredTable, as_of: date, series_log: DataFrame, catalog: Catalog
) -> DataFrame:
    """Re-estimate values that depend on the as-of date and commit the new date with the rows.

    This covers the watch dates of unfinished seasons and, if the year changes, the release years of
    series without an end year. Returns the viewings that changed.
    """
    old_settings = Settings.from_record(watchlist.properties)
    new_settings = replace(old_settings, as_of=as_of)
    series = clean_series(series_log, as_of)
    affected = series.filter(F.col("end_date").isNull())
    if as_of.year != old_settings.as_of.year:
        ongoing_titles = catalog.titles.filter(F.col("title_end_year").isNull())
        finished_seasons = series.filter(F.col("end_date").isNotNull())
        affected = affected.unionByName(
            filter_in_catalog(finished_seasons, ongoing_titles)
        )
    old = watchlist.read().filter(F.col("type") == SERIES)
    new = episode_viewings(affected, catalog, new_settings)
    changed = _upsert_changed_viewings(
        watchlist, old, new, ["watch_date", "release_year"], **new_settings.to_record()
    )
    return changed.drop("type")
