"""Versioned input tables that maintenance jobs update, stored alongside their derived outputs.

The merged titles and the edited season log are stored in the output directory. Each output records
the version of each input it reflects; version 0 is the original source table. A refresh diffs two
versions of one input and reads the other at the version recorded by the output, so refreshes can
run in any order and resume after an interruption.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from reelbook import schemas
from reelbook.dataset import Dataset
from reelbook.maintenance import season_log, title_dump
from reelbook.operators.catalog import Catalog
from reelbook.sources.store import StoredTable

TITLES_VERSION = "titles_version"
LOG_VERSION = "season_log_version"


@dataclass(frozen=True)
class MaintainedInputs:
    """The source tables and their updated versions in ``output_dir``."""

    data: Dataset
    output_dir: str

    def table(self, name: str, version: int | None = None) -> StoredTable:
        path = f"{self.output_dir}/{name}"
        repetitive = name in ("watchlist", "crewlist")
        return StoredTable(
            self.data.spark, path, version=version, repetitive=repetitive
        )

    def merge_dump(self) -> DataFrame:
        """Merge the newer dump into the stored titles and return each title's merge outcome."""
        titles = self.table("titles")
        if not titles.exists:
            titles.replace(self.data.part("titles"))
        return title_dump.merge_dump(titles, self.data.raw(schemas.TITLE_DUMP_LINES))

    def merge_edits(self, batches: int) -> StoredTable:
        """Merge all edits into the stored season log and return it."""
        log = self.table("season_log")
        if not log.exists:
            season_log.initialise_log(log, self.data.raw(schemas.SERIES_LOG))
        season_log.merge_pending_edits(
            log, self.data.raw(schemas.SERIES_EDITS), batches
        )
        return log

    def catalog_of(self, output: StoredTable, *table_names: str) -> Catalog:
        """Load the given catalogue tables, with titles at the version recorded by ``output``."""
        catalog = self.data.catalog(*table_names)
        version = output.properties.get(TITLES_VERSION)
        return (
            replace(catalog, titles=self.table("titles", version).read())
            if version
            else catalog
        )

    def series_log_of(self, output: StoredTable) -> DataFrame:
        """Return the season log at the version recorded by ``output``."""
        if version := output.properties.get(LOG_VERSION):
            return season_log.get_active_entries(
                self.table("season_log", version).read()
            )
        return self.data.raw(schemas.SERIES_LOG)

    def titles_changed_since(self, output: StoredTable, titles: DataFrame) -> DataFrame:
        """Return the ids inserted, updated or deleted in ``titles`` since ``output``'s version."""
        both_versions = titles.unionByName(self.catalog_of(output, "titles").titles)
        symmetric_diff = (
            both_versions.groupBy(titles.columns).count().filter("count = 1")
        )
        return symmetric_diff.select("imdb_title_id").distinct()

    def edited_since(self, output: StoredTable, log: StoredTable) -> DataFrame:
        """Return log rows, including tombstones, with an edit not yet applied to ``output``."""
        edited_rows = log.read().dropna(subset="last_edit")
        if version := output.properties.get(LOG_VERSION):
            applied_rows = self.table("season_log", version).read()
            return edited_rows.join(
                applied_rows, ["entry_id", "last_edit"], "left_anti"
            )
        return edited_rows
