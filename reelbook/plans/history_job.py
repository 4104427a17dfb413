"""The viewing history job, which builds the output tables from the logs and the catalogue.

A run writes three tables to its output directory: the name audit, the Watchlist, and the Crewlist
derived from the stored Watchlist. After each write, it records the table version and the run
settings in a journal. An interrupted run therefore resumes from its last completed step with its
original ``as_of``, and readers only see tables from a single finished run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook import schemas
from reelbook.dataset import CREDIT_TABLES, Dataset
from reelbook.functions.measures import total
from reelbook.operators.credits import ROLES, build_crewlist, filter_watched_credits
from reelbook.quality.names import audit_names
from reelbook.schemas import CAST, DIRECTOR, FILM, SERIES, WRITER
from reelbook.settings import PER_EPISODE_MINISERIES, Settings
from reelbook.sources.files import SheetStyle
from reelbook.sources.folders import Journal
from reelbook.sources.store import StoredTable

STEPS = ("name_audit", "watchlist", "crewlist")

# These inputs are scanned more than once, so they are parsed once and staged as Parquet.
_REUSED_INPUTS = (
    *schemas.SHEETS,
    schemas.TITLE_BASICS,
    schemas.TITLE_EPISODES,
    schemas.TITLE_RATINGS,
)


@dataclass(frozen=True)
class History:
    """The output tables of a finished run and the settings used to build them."""

    name_audit: DataFrame
    watchlist: DataFrame
    crewlist: DataFrame
    settings: Settings


def _journal(spark: SparkSession, output_dir: str) -> Journal:
    return Journal(spark, f"{output_dir}/_runs")


def _is_finished(record: dict) -> bool:
    return all(step in record["versions"] for step in STEPS)


class HistoryRun:
    """A resumable job run that writes to ``output_dir``.

    Resumes the last run if the inputs and parameters match, and starts a new one otherwise. If
    ``as_of`` is omitted, an unfinished run keeps its original date and any other run uses today.
    """

    def __init__(
        self,
        dataset: Dataset,
        output_dir: str,
        exempt_ids: Sequence[str] = PER_EPISODE_MINISERIES,
        as_of: date | None = None,
        file_format: str = "parquet",
    ):
        self._data = dataset
        self._output_dir = output_dir
        self._journal = _journal(dataset.spark, output_dir)
        self._number = self._journal.last_number()

        run_config = Settings(as_of or date.today(), tuple(exempt_ids)).to_record()
        run_config |= {"format": file_format, "inputs": dataset.fingerprint()}
        last_record = self._journal.read(self._number) if self._number else None
        if last_record and self._continues(
            last_record, run_config, date_given=as_of is not None
        ):
            self._record = last_record
        else:
            self._note(run_config | {"versions": {}})

    @staticmethod
    def _continues(last: dict, run_config: dict, date_given: bool) -> bool:
        changed_keys = {key for key, value in run_config.items() if last[key] != value}
        if not date_given and not _is_finished(last):
            changed_keys.discard("as_of")
        return not changed_keys

    @property
    def settings(self) -> Settings:
        return Settings.from_record(self._record)

    @property
    def pending_steps(self) -> list[str]:
        return [step for step in STEPS if step not in self._record["versions"]]

    def run(self, through: str = STEPS[-1]) -> None:
        """Write the table for each pending step, up to and including ``through``."""
        steps = [
            step
            for step in self.pending_steps
            if STEPS.index(step) <= STEPS.index(through)
        ]
        for step in steps:
            table = self._table(step)
            table.replace(self._rows(step), **self.settings.to_record())
            versions = self._record["versions"] | {step: table.version}
            self._note(self._record | {"versions": versions})

    def _table(self, step: str) -> StoredTable:
        path = f"{self._output_dir}/{step}"
        version = self._record["versions"].get(step)
        return StoredTable(
            self._data.spark, path, self._record["format"], version, repetitive=True
        )

    def _rows(self, step: str) -> DataFrame:
        dataset = self._data
        if step == "name_audit":
            return audit_names(dataset.entries(), dataset.part("titles"))
        if step == "watchlist":
            return dataset.watchlist(self.settings)
        watchlist = self._table("watchlist").read()
        catalog = filter_watched_credits(dataset.catalog(*CREDIT_TABLES), watchlist)
        return build_crewlist(watchlist, catalog)

    def _note(self, record: dict) -> None:
        self._journal.write(self._number + 1, record)
        self._number, self._record = self._number + 1, record


def get_finished_tables(spark: SparkSession, output_dir: str) -> dict[str, StoredTable]:
    """Return the tables of the last finished run, including any subsequent refreshes."""
    journal = _journal(spark, output_dir)
    for record_number in range(journal.last_number(), 0, -1):
        record = journal.read(record_number)
        if _is_finished(record):
            return {
                step: StoredTable(
                    spark, f"{output_dir}/{step}", version=version
                ).as_updated()
                for step, version in record["versions"].items()
            }
    raise FileNotFoundError(f"no finished run in {output_dir}")


def read_history(spark: SparkSession, output_dir: str) -> History:
    """Read the tables from ``get_finished_tables``, ignoring in-progress and interrupted runs."""
    tables = get_finished_tables(spark, output_dir)
    settings = Settings.from_record(tables["watchlist"].properties)
    return History(
        **{step: table.read() for step, table in tables.items()}, settings=settings
    )


def run_history_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    exempt_ids: Sequence[str] = PER_EPISODE_MINISERIES,
    as_of: date | None = None,
    file_format: str = "parquet",
    style: SheetStyle = SheetStyle(),
) -> History:
    """Run or resume the job on the two sheet exports and six dumps in ``input_dir``.

    ``as_of`` defaults to today. Raises ``InputError`` before writing anything if a file or a
    required column is missing.
    """
    dataset = Dataset.from_files(spark, input_dir, style).staged(*_REUSED_INPUTS)
    HistoryRun(dataset, output_dir, exempt_ids, as_of, file_format).run()
    return read_history(spark, output_dir)


def summarise_outputs(history: History) -> DataFrame:
    """Aggregate rows, viewers, items and minutes for each output by type and role.

    Each group is assigned a bit, so one bitmask per viewer records all the groups they appear in.
    """
    columns = ("type", "viewer_id", "imdb_id", "runtime")
    viewings = history.watchlist.select(
        F.lit("Watchlist").alias("output_name"),
        F.lit("All").alias("crew_type"),
        *columns,
    )
    credits = history.crewlist.select(
        F.lit("Crewlist").alias("output_name"), "crew_type", *columns
    )
    combined = viewings.unionByName(credits)
    group_keys = ["output_name", "type", "crew_type"]
    groups_by_bit = {
        1 << i: group
        for i, group in enumerate(product((FILM, SERIES), ("All", *ROLES)))
    }
    group_bit = F.coalesce(
        *(
            F.when((F.col("type") == log_type) & (F.col("crew_type") == role), bit)
            for bit, (log_type, role) in groups_by_bit.items()
        )
    )
    viewer_counts = (
        combined.groupBy("viewer_id")
        .agg(F.bit_or(group_bit).alias("bits"))
        .withColumn("bit", F.explode(F.lit(list(groups_by_bit))))
        .filter("bits & bit != 0")
        .groupBy("bit")
        .agg(F.count("viewer_id").alias("viewers"))
    )
    return (
        combined.groupBy(*group_keys, "imdb_id")
        .agg(F.count("*").alias("row_count"), total("runtime").alias("minutes"))
        .groupBy(group_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("imdb_id").alias("items"),
            F.sum("minutes").alias("minutes"),
        )
        .join(F.broadcast(viewer_counts), group_bit == F.col("bit"))
        .select(*group_keys, "row_count", "viewers", "items", "minutes")
    )


def rows_per_viewer(history: History) -> DataFrame:
    """Count each viewer's Watchlist rows by type and Crewlist rows by role."""
    combined = history.watchlist.select(
        "viewer_id", F.col("type").alias("kind")
    ).unionByName(
        history.crewlist.select("viewer_id", F.col("crew_type").alias("kind"))
    )
    count_exprs = [
        F.count_if(F.col("kind") == kind).alias(f"{kind.lower()}_rows")
        for kind in (FILM, SERIES, DIRECTOR, WRITER, CAST)
    ]
    return combined.groupBy("viewer_id").agg(*count_exprs)
