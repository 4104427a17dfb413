"""Command-line interface: ``python -m reelbook {job,import,query,stream,export,unused,list}``."""

import argparse
import inspect
import posixpath
import sys
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelbook import schemas
from reelbook.dataset import WATCHLIST_TABLES, Dataset
from reelbook.plans.history_job import (
    STEPS,
    get_finished_tables,
    read_history,
    run_history_job,
    summarise_outputs,
)
from reelbook.plans.ingest import import_files
from reelbook.session import build_session
from reelbook.settings import LOG_CUTOFF_SETTINGS, Settings
from reelbook.sources.files import SheetStyle, locate_input, count_unparseable_cells
from reelbook.sources.headers import InputError
from reelbook.sources.store import FORMATS, StoredTable, export
from reelbook.streaming import edits, films
from reelbook.streaming.runner import StreamOutput, read_file_stream
from reelbook.streaming.watchlist import start_watchlist

_QUERY_PACKAGES = (
    "plans",
    "operators",
    "quality",
    "maintenance",
    "reports",
    "graph",
    "models",
)
_STREAMS = (
    "watchlist",
    "viewer_totals",
    "trending_films",
    "logging_sessions",
    "season_progress",
    "stalled_seasons",
)
_PATH_ERRORS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"reelbook.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _resolve_settings(args: argparse.Namespace, default: Settings) -> Settings:
    exempt_ids = default.exempt_ids if args.exempt is None else tuple(args.exempt)
    return Settings(args.as_of or default.as_of, exempt_ids)


def _report_unreadable_cells(
    spark: SparkSession, input_dir: str, options: SheetStyle
) -> None:
    for schema in schemas.SHEETS:
        path = locate_input(spark, input_dir, schema)
        for header, count in count_unparseable_cells(
            spark, path, schema, options
        ).items():
            print(
                f"reelbook: {path}: {count} cell(s) under {header} read as null",
                file=sys.stderr,
            )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = SheetStyle(args.viewer_id, args.date_format)
    _report_unreadable_cells(spark, args.input_dir, options)
    exempt_ids = _resolve_settings(args, Settings()).exempt_ids
    history = run_history_job(
        spark,
        args.input_dir,
        args.output_dir,
        exempt_ids,
        args.as_of,
        args.format,
        options,
    )
    summarise_outputs(history).orderBy("output_name", "type", "crew_type").show()
    for step in STEPS:
        print(
            f"{step}:",
            *StoredTable(spark, posixpath.join(args.output_dir, step)).folders(),
        )


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    options = SheetStyle(args.viewer_id, args.date_format)
    _report_unreadable_cells(spark, args.input_dir, options)
    import_files(spark, args.input_dir, args.data_dir, options)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    history = read_history(spark, args.output_dir)
    for step in STEPS:
        export(
            getattr(history, step), posixpath.join(args.export_dir, step), args.format
        )


def _run_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    for step, table in get_finished_tables(spark, args.output_dir).items():
        latest_table = StoredTable(spark, posixpath.join(args.output_dir, step))
        for folder in sorted(set(table.unused_folders()) - set(latest_table.folders())):
            print(folder)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = available_queries()[args.name]
    parameters = inspect.signature(query).parameters
    kwargs = {}
    if args.as_of or args.exempt is not None:
        if "settings" not in parameters:
            raise InputError(f"{args.name} depends on neither --as-of nor --exempt")
        kwargs["settings"] = _resolve_settings(
            args, parameters["settings"].default or LOG_CUTOFF_SETTINGS
        )
    if "output_dir" in parameters:
        kwargs["output_dir"] = args.output_dir
    result = query(spark, args.data_dir, **kwargs)
    if not args.output_dir:
        result.show()
        return
    table = StoredTable(
        spark, posixpath.join(args.output_dir, "results", args.name), args.format
    )
    table.replace(result)
    print(*table.folders())


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    data = Dataset.from_parquet(spark, args.data_dir)
    output = StreamOutput(
        args.output_dir,
        args.interval,
        args.state_partitions,
        args.days_per_partition,
        args.buckets,
    )

    def read_stream(schema: schemas.Layout) -> DataFrame:
        return read_file_stream(
            spark, f"{args.inbox_dir}/{schema.name}", schema, args.files_per_batch
        )

    match args.name:
        case "watchlist":
            logs = read_stream(schemas.FILM_LOG), read_stream(schemas.SERIES_LOG)
            settings = _resolve_settings(args, Settings())
            query = start_watchlist(
                *logs, data.catalog(*WATCHLIST_TABLES), settings, output
            )
        case "viewer_totals":
            query = films.start_viewer_totals(
                read_stream(schemas.FILM_LOG), data.part("titles"), output
            )
        case "trending_films":
            titles = data.part("titles")
            query = films.start_trending_chart(
                read_stream(schemas.FILM_LOG), titles, output
            )
        case "logging_sessions":
            query = films.start_logging_sessions(read_stream(schemas.FILM_LOG), output)
        case "season_progress":
            query = edits.start_season_progress(
                read_stream(schemas.SERIES_EDITS), output
            )
        case "stalled_seasons":
            query = edits.start_stalled_seasons(
                read_stream(schemas.SERIES_EDITS), output
            )
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    estimate_args = argparse.ArgumentParser(add_help=False)
    estimate_args.add_argument(
        "--as-of", type=date.fromisoformat, help="closes unfinished seasons"
    )
    estimate_args.add_argument(
        "--exempt",
        nargs="*",
        metavar="ID",
        help="miniseries whose listed runtime is already per episode",
    )
    storage_args = argparse.ArgumentParser(add_help=False)
    storage_args.add_argument("--format", choices=FORMATS, default="parquet")
    sheet_args = argparse.ArgumentParser(add_help=False)
    sheet_args.add_argument(
        "input_dir", help="folder with the two sheet exports and the six dumps"
    )
    sheet_args.add_argument(
        "--viewer-id", type=int, help="owner of sheets that have no id columns"
    )
    sheet_args.add_argument(
        "--date-format", help="such as dd/MM/yyyy; ISO dates are always read"
    )

    parser = argparse.ArgumentParser(
        prog="reelbook", description="Viewing histories on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    job_cmd = subparsers.add_parser(
        "job",
        parents=[sheet_args, estimate_args, storage_args],
        help="store the Watchlist and the Crewlist",
    )
    job_cmd.add_argument("output_dir")
    job_cmd.set_defaults(run=_run_job)

    import_cmd = subparsers.add_parser(
        "import", parents=[sheet_args], help="turn the files into Parquet"
    )
    import_cmd.add_argument("data_dir")
    import_cmd.set_defaults(run=_run_import)

    query_cmd = subparsers.add_parser(
        "query", parents=[estimate_args, storage_args], help="run one query"
    )
    query_cmd.add_argument("name", choices=available_queries(), metavar="name")
    query_cmd.add_argument("data_dir", help="folder of Parquet tables")
    query_cmd.add_argument(
        "output_dir", nargs="?", help="without it, the first rows are shown"
    )
    query_cmd.set_defaults(run=_run_query)

    stream_cmd = subparsers.add_parser(
        "stream", parents=[estimate_args], help="run one streaming job"
    )
    stream_cmd.add_argument("name", choices=_STREAMS)
    stream_cmd.add_argument(
        "inbox_dir", help="Parquet files arrive in a folder per table under it"
    )
    stream_cmd.add_argument(
        "data_dir", help="folder of Parquet tables with the catalogue"
    )
    stream_cmd.add_argument("output_dir")
    stream_cmd.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    stream_cmd.add_argument(
        "--state-partitions", type=int, help="fixed at the job's first start"
    )
    stream_cmd.add_argument(
        "--days-per-partition", type=int, default=StreamOutput.days_per_partition
    )
    stream_cmd.add_argument("--buckets", type=int, default=StreamOutput.buckets)
    stream_cmd.set_defaults(run=_run_stream)

    export_cmd = subparsers.add_parser(
        "export", parents=[storage_args], help="copy the outputs to fixed paths"
    )
    export_cmd.add_argument("output_dir", help="where the job stored them")
    export_cmd.add_argument("export_dir", help="gets a new, plain folder for each")
    export_cmd.set_defaults(run=_run_export)

    unused_cmd = subparsers.add_parser(
        "unused", help="list the outputs' folders that are out of date"
    )
    unused_cmd.add_argument("output_dir", help="where the job stored them")
    unused_cmd.set_defaults(run=_run_unused)
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in available_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (InputError, FileNotFoundError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _PATH_ERRORS
        ):
            raise
        print(f"reelbook: {error}", file=sys.stderr)
        return 1
    return 0
