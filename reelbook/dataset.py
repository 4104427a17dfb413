"""Access to the raw and cleaned input tables of a viewing history."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from reelbook import schemas
from reelbook.operators import catalog, logs
from reelbook.operators.catalog import Catalog, prune_catalog
from reelbook.operators.credits import ROLES, build_crewlist, filter_watched_credits
from reelbook.operators.viewings import build_watchlist, get_watched_item_ids
from reelbook.schemas import Layout
from reelbook.session import run_concurrently
from reelbook.settings import LOG_CUTOFF_SETTINGS, Settings
from reelbook.sources.files import (
    SheetStyle,
    fingerprint_files,
    locate_input,
    read_input,
)
from reelbook.sources.scratch import stage

# Maps each catalogue table to its source dump schema and the function that casts its columns.
CATALOG_TABLES = {
    "titles": (schemas.TITLE_BASICS, catalog.typed_titles),
    "episodes": (schemas.TITLE_EPISODES, catalog.typed_episodes),
    "ratings": (schemas.TITLE_RATINGS, catalog.typed_ratings),
    "crew": (schemas.TITLE_CREW, catalog.typed_crew),
    "cast": (schemas.TITLE_PRINCIPALS, catalog.typed_cast),
    "names": (schemas.NAME_BASICS, catalog.typed_names),
}
WATCHLIST_TABLES = ("titles", "episodes", "ratings")
CREDIT_TABLES = ("crew", "cast", "names")


def parquet_path(data_dir: str, schema: Layout) -> str:
    """Return a table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{schema.name}.parquet"


@dataclass(frozen=True)
class Dataset:
    """Lazy access to the logs and the catalogue.

    ``raw`` returns a table before any cleaning. ``fingerprint`` returns a value that changes
    whenever the logs or dumps change, so a restarted job can check that its inputs are the same.
    """

    spark: SparkSession
    raw: Callable[[Layout], DataFrame]
    fingerprint: Callable[[], str]

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Dataset":
        """Load from a directory of ``<table>.parquet`` paths. Unused tables may be missing."""

        def read(schema: Layout) -> DataFrame:
            return spark.read.schema(schema.ddl).parquet(parquet_path(data_dir, schema))

        paths = [parquet_path(data_dir, schema) for schema in schemas.JOB_INPUTS]
        return cls(spark, read, lambda: fingerprint_files(spark, paths))

    @classmethod
    def from_files(
        cls, spark: SparkSession, input_dir: str, options: SheetStyle = SheetStyle()
    ) -> "Dataset":
        """Load the two sheet exports and six dumps from a directory, validating them eagerly."""
        paths = {
            schema: locate_input(spark, input_dir, schema)
            for schema in schemas.JOB_INPUTS
        }
        tables = run_concurrently(
            spark,
            lambda schema: read_input(spark, paths[schema], schema, options),
            paths,
        )
        files = list(paths.values())
        return cls(
            spark,
            tables.__getitem__,
            lambda: f"{fingerprint_files(spark, files)} {options}",
        )

    def staged(self, *table_schemas: Layout) -> "Dataset":
        """Return a copy that stages all the given tables as Parquet when any is first read."""

        @cache
        def stage_tables() -> dict[Layout, DataFrame]:
            return run_concurrently(
                self.spark, lambda schema: stage(self.raw(schema)), table_schemas
            )

        def read(schema: Layout) -> DataFrame:
            return (
                stage_tables()[schema] if schema in table_schemas else self.raw(schema)
            )

        return replace(self, raw=read)

    def films(self) -> DataFrame:
        """Return the cleaned film log entries."""
        return logs.clean_films(self.raw(schemas.FILM_LOG))

    def series(self, as_of: date = LOG_CUTOFF_SETTINGS.as_of) -> DataFrame:
        """Return the cleaned season entries from the series log."""
        return logs.clean_series(self.raw(schemas.SERIES_LOG), as_of)

    def entries(self) -> DataFrame:
        """Return the cleaned entries from both logs."""
        return logs.all_entries(self.films(), self.series())

    def part(self, name: str) -> DataFrame:
        """Return a typed catalogue table by its key in ``CATALOG_TABLES``."""
        schema, cast_columns = CATALOG_TABLES[name]
        return cast_columns(self.raw(schema))

    def catalog(self, *table_names: str) -> Catalog:
        """Return the catalogue, loading only the named tables if any are given.

        Omitted tables are empty, so Spark optimises their joins out of the plan. For example, a
        report that doesn't need ratings avoids both scanning and shuffling them.
        """
        tables = {name: self.part(name) for name in table_names or CATALOG_TABLES}
        empty_tables = {
            name: self._empty_part(name)
            for name in CATALOG_TABLES
            if name not in tables
        }
        return Catalog(**tables, **empty_tables)

    def watchlist(self, settings: Settings, *table_names: str) -> DataFrame:
        """Build the Watchlist. Given ``table_names``, other catalogue tables' columns are null."""
        return self._viewings(settings, table_names or WATCHLIST_TABLES)

    def crewlist(self, settings: Settings, roles: Sequence[str] = ROLES) -> DataFrame:
        """Build the Crewlist for the given ``roles``, reading only the dumps they require."""
        table_names = {"cast" if role == schemas.CAST else "crew" for role in roles}
        item_ids = get_watched_item_ids(
            self.films(), self.series(), self.part("episodes")
        )
        build_viewings = partial(self._viewings, settings, ("titles", "episodes"))
        return build_crewlist(
            build_viewings,
            filter_watched_credits(self.catalog("names", *table_names), item_ids),
            roles,
        )

    def _viewings(
        self,
        settings: Settings,
        table_names: Sequence[str],
        item_rows: DataFrame | None = None,
    ) -> DataFrame:
        pruned_catalog = prune_catalog(
            self.catalog(*table_names), self.entries(), stage_ids=True
        )
        series = self.series(settings.as_of)
        return build_watchlist(
            self.films(), series, pruned_catalog, settings, item_rows
        )

    def _empty_part(self, name: str) -> DataFrame:
        null_struct = f"CAST(NULL AS struct<{schemas.CATALOG_SCHEMAS[name]}>)"
        return self.spark.sql(
            f"SELECT part.* FROM (SELECT {null_struct} AS part) LIMIT 0"
        )
