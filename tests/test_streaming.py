"""Test that streaming jobs match plain Python despite out-of-order input, restarts and a crash."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial
from statistics import mean

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelbook.dataset import Dataset
from reelbook.definitions import definition
from reelbook.schemas import FILM_LOG, SERIES_EDITS, SERIES_LOG
from reelbook.settings import LOG_CUTOFF_SETTINGS
from reelbook.sources.folders import Journal
from reelbook.sources.store import StoredTable
from reelbook.streaming import edits, films
from reelbook.streaming.runner import StreamOutput, read_file_stream
from reelbook.streaming.state import PartitionedTable
from reelbook.streaming.watchlist import start_watchlist
from tests.brute_force import select
from tests.comparison import assert_matches_sql, assert_rows
from tests.tables import frame, write_parquet


@pytest.fixture
def run_stream(spark, awkward, tmp_path, monkeypatch, configure):
    """Run a job on three out-of-order batches, crashing after the second batch's first commit."""
    # The synthetic logs span a DST transition in this time zone, which must not affect results.
    configure({"spark.sql.session.timeZone": "Europe/London"})
    commit = Journal.write

    def commit_and_crash(journal, number, record):
        commit(journal, number, record)
        raise OSError("power cut")

    def run(start_query, *schemas):
        output = StreamOutput(f"{tmp_path}/job")

        def write_batch(batch: int) -> None:
            for schema in schemas:
                rows = random.Random(5).sample(
                    awkward[schema.name], len(awkward[schema.name])
                )
                write_parquet(
                    tmp_path / schema.name / f"{batch}.parquet", schema, rows[batch::3]
                )

        def process_available() -> None:
            streams = [
                read_file_stream(spark, f"{tmp_path}/{schema.name}", schema, 1)
                for schema in schemas
            ]
            start_query(*streams, output=output).awaitTermination()

        write_batch(0)
        process_available()
        write_batch(1)
        with monkeypatch.context() as patch:
            patch.setattr(Journal, "write", commit_and_crash)
            with pytest.raises(StreamingQueryException, match="power cut"):
                process_available()
        write_batch(2)
        process_available()
        return output.read(spark)

    return run


@pytest.fixture
def data(spark, awkward_dir) -> Dataset:
    return Dataset.from_parquet(spark, awkward_dir)


@pytest.fixture
def edits_by_entry(awkward) -> dict[int, list[dict]]:
    deduped = {
        edit["edit_id"]: defaultdict(type(None), edit)
        for edit in awkward["series_edits"]
    }
    histories = defaultdict(list)
    for edit in sorted(
        deduped.values(), key=lambda edit: (edit["edited_at"], edit["edit_id"])
    ):
        histories[edit["entry_id"]].append(edit)
    return histories


def test_watchlist(run_stream, data, awkward_dir):
    start_query = partial(
        start_watchlist, catalog=data.catalog(), settings=LOG_CUTOFF_SETTINGS
    )
    result = run_stream(start_query, FILM_LOG, SERIES_LOG)
    assert_matches_sql(result, awkward_dir, definition("watchlist"))


def test_job_fails_when_output_is_ahead_of_checkpoint(spark, awkward, tmp_path):
    output = StreamOutput(f"{tmp_path}/job")
    output.table(spark).replace(spark.range(1), batch_id=5)
    write_parquet(tmp_path / "inbox/1.parquet", FILM_LOG, awkward["film_log"])
    entries = read_file_stream(spark, f"{tmp_path}/inbox", FILM_LOG)
    with pytest.raises(StreamingQueryException, match="checkpoint lost"):
        films.start_logging_sessions(entries, output).awaitTermination()


def test_viewer_totals(run_stream, data, awkward_dir):
    sql = """
        SELECT viewer_id, year(watch_date), imdb_title_id, runtime, cinema_flag, my_rating
        FROM enrich_films WHERE watch_date IS NOT NULL
    """
    rows_by_viewer_year = defaultdict(list)
    for row in select(awkward_dir, "enrich_films", sql):
        rows_by_viewer_year[row[:2]].append(row[2:])
    expected = []
    for key, rows in rows_by_viewer_year.items():
        ids, runtimes, cinema, ratings = (
            list(filter(None, values)) for values in zip(*rows)
        )
        valid_ratings = [rating for rating in ratings if 1 <= rating <= 5]
        avg_rating = mean(valid_ratings) if valid_ratings else None
        expected.append(
            (*key, len(rows), len(set(ids)), sum(runtimes), len(cinema), avg_rating)
        )
    start_query = partial(films.start_viewer_totals, titles=data.part("titles"))
    assert_rows(run_stream(start_query, FILM_LOG), expected)


def test_trending_chart(run_stream, data, awkward, awkward_dir):
    sql = "SELECT imdb_title_id, imdb_name FROM typed_titles"
    names = dict(select(awkward_dir, "typed_titles", sql))
    counts_by_window = defaultdict(Counter)
    for entry in awkward["film_log"]:
        if (film_id := (entry["imdb"] or "").strip(" ")) in names:
            for days_back in range(7):
                counts_by_window[entry["logged_at"].date() - timedelta(days_back)][
                    film_id
                ] += 1
    expected = [
        (window_start, rank, film_id, names[film_id], counts[film_id])
        for window_start, counts in counts_by_window.items()
        for rank, film_id in enumerate(
            sorted(counts, key=lambda f: (-counts[f], f))[:5], 1
        )
    ]
    start_query = partial(films.start_trending_chart, titles=data.part("titles"))
    assert_rows(run_stream(start_query, FILM_LOG), expected)


def test_logging_sessions(run_stream, awkward):
    sessions = []
    for entry in sorted(
        awkward["film_log"], key=lambda e: (e["viewer_id"], e["logged_at"])
    ):
        viewer = entry["viewer_id"]
        logged_at = entry["logged_at"]
        watch_date = entry["watch_date"]
        same_viewer = sessions and sessions[-1][0] == viewer
        if not same_viewer or logged_at - sessions[-1][2] > timedelta(minutes=30):
            sessions.append([viewer, logged_at, logged_at, 0, 0])
        _, _, _, entry_count, backfill_count = sessions[-1]
        is_backfill = (
            watch_date is not None and (logged_at.date() - watch_date).days > 1
        )
        sessions[-1][2:] = logged_at, entry_count + 1, backfill_count + is_backfill
    assert_rows(run_stream(films.start_logging_sessions, FILM_LOG), sessions)


def test_season_progress(run_stream, edits_by_entry):
    expected = []
    for entry_id, history in edits_by_entry.items():
        latest = history[-1]
        status = "finished" if latest["end_date"] else "watching"
        status = "deleted" if latest["edit_kind"] == "delete" else status
        state = (
            latest["viewer_id"],
            status,
            latest["season"],
            latest["latest_episode"],
        )
        time_range = (history[0]["edited_at"], latest["edited_at"])
        expected.append((entry_id, *state, len(history), *time_range))
    assert_rows(run_stream(edits.start_season_progress, SERIES_EDITS), expected)


def test_stalled_seasons(run_stream, edits_by_entry):
    max_event_time = max(
        history[-1]["edited_at"] for history in edits_by_entry.values()
    )
    output_columns = ("edit_id", "entry_id", "viewer_id", "latest_episode", "edited_at")
    expected = [
        (*(edit[name] for name in output_columns), next_at)
        for history in edits_by_entry.values()
        for edit, next_at in zip(
            history, [*(later["edited_at"] for later in history[1:]), None]
        )
        if edit["edit_kind"] != "delete" and edit["end_date"] is None
        if (next_at or max_event_time) - edit["edited_at"] > timedelta(days=14)
    ]
    assert {row[-1] is None for row in expected} == {True, False}
    assert_rows(run_stream(edits.start_stalled_seasons, SERIES_EDITS), expected)


@pytest.mark.parametrize("job", ["sessions", "chart", "stalls"])
def test_incremental_batch_reads_and_writes_few_partitions(
    spark, tmp_path, monkeypatch, job
):
    titles = frame(spark, "imdb_title_id string, imdb_name string", [("tt1", "Film")])
    schema, start_query = {
        "sessions": (FILM_LOG, films.start_logging_sessions),
        "chart": (FILM_LOG, partial(films.start_trending_chart, titles=titles)),
        "stalls": (SERIES_EDITS, edits.start_stalled_seasons),
    }[job]
    times = [datetime(2022, 1, 1) + timedelta(5 * n) for n in range(151)]
    rows = [
        dict.fromkeys(("entry_id", "edit_id", "viewer_id"), n)
        | {"logged_at": time, "edited_at": time, "imdb": "tt1", "edit_kind": "insert"}
        for n, time in enumerate(times)
    ]

    def ingest(file_name: str, batch_rows: list[dict]) -> set:
        write_parquet(tmp_path / "inbox" / file_name, schema, batch_rows)
        stream = read_file_stream(spark, f"{tmp_path}/inbox", schema)
        start_query(stream, output=StreamOutput(f"{tmp_path}/job")).awaitTermination()
        return set(tmp_path.rglob("part=*"))

    existing = ingest("1.parquet", rows[:-1])
    scanned = []
    get_folders = PartitionedTable.folders
    monkeypatch.setattr(
        PartitionedTable,
        "folders",
        lambda *args: scanned.extend(paths := get_folders(*args)) or paths,
    )
    written = ingest("2.parquet", rows[-1:]) - existing
    assert 0 < len(scanned) < len(existing) / 6 and 0 < len(written) < len(existing) / 6


def test_only_affected_partitions_are_rewritten(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path))
    partition_expr = F.col("key") % 2
    make_df = partial(frame, spark, "key int, value string")
    table.upsert(
        make_df([(0, "a"), (1, "b"), (2, "c"), (4, "d")]), ["key"], partition_expr
    )
    unaffected_folders = table.folders([1])
    table.upsert(make_df([(0, "new")]), ["key"], partition_expr, mark=1)
    table.replace_groups(make_df([(2, None)]), make_df([]), ["key"], partition_expr)

    reopened = PartitionedTable(spark, str(tmp_path))
    assert_rows(reopened.read(), [(0, "new"), (1, "b"), (4, "d")])
    assert (len(reopened.folders([0])), reopened.folders([1])) == (
        1,
        unaffected_folders,
    )
    assert reopened.properties == {"mark": 1} and reopened.read([9]).count() == 0


def test_partitions_store_current_rows_as_plain_parquet(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path))
    partition_expr = F.col("key") % 3
    make_df = partial(frame, spark, "key int, value string")
    table.append(make_df([]), partition_expr)
    table.append(
        make_df([(0, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]), partition_expr
    )
    table.append(make_df([(None, "f")]), partition_expr)
    table.upsert(make_df([(0, "new")]), ["key"], partition_expr)
    table.replace_groups(make_df([(1, None)]), make_df([]), ["key"], partition_expr)
    table.upsert(make_df([]), ["key"], partition_expr)

    expected = [(0, "new"), (2, "c"), (3, "d"), (None, "e"), (None, "f")]
    stored = StoredTable(spark, str(tmp_path))
    parquet_df = spark.read.parquet(*table.folders())
    assert parquet_df.columns == ["key", "value"] and len(table.folders()) == 3
    assert_rows(parquet_df, expected)
    assert_rows(stored.read(), expected)
    assert not any(
        path.startswith(tuple(stored.unused_folders())) for path in table.folders()
    )
