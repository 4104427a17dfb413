"""Test stored tables: lossless round trips, atomic commits and incremental writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelbook.sources.folders import ConcurrentWriteError, Journal
from reelbook.sources.scratch import Staged, frees_scratch, stage
from reelbook.sources.store import FORMATS, MAX_PENDING_UPDATES, StoredTable
from tests.comparison import assert_rows
from tests.tables import frame


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(spark, "key int, value string", rows)


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_rows_and_schema(spark, tmp_path, file_format):
    # Synthetic edge-case strings that CSV round trips tend to corrupt.
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
    ]
    texts += ["NA", "\\N", "null", "#x", "🍿", "\ta"]
    rows = [(text, date(1, 1, 1), 0.1 + 0.2, True, text) for text in texts]
    rows += [
        (None, None, None, None, None),
        ("x", date(1582, 10, 10), float("nan"), False, ""),
    ]
    input_df = frame(
        spark, "a string, day date, number double, flag boolean, z string", rows
    )
    StoredTable(spark, str(tmp_path), file_format).replace(input_df)
    stored_df = StoredTable(spark, str(tmp_path)).read()
    assert stored_df.dtypes == input_df.dtypes
    assert_rows(stored_df, rows)


@pytest.mark.parametrize("file_format", FORMATS)
def test_changes_apply_in_order(spark, tmp_path, pairs, file_format):
    table = StoredTable(spark, str(tmp_path), file_format)
    v1_df = table.replace(
        pairs((1, "a"), (1, "a"), (2, "b"), (3, "c")), mark=1, kept=True
    )
    table.replace_groups(
        pairs((1, ""), (3, "")).select("key"), pairs((1, "x"), (1, "y")), mark=2
    )
    table.upsert(pairs((2, "z")), ["key"])
    table.append(pairs((1, "again"), (3, "back")))

    reopened = StoredTable(spark, str(tmp_path))
    assert_rows(
        reopened.read(), [(1, "x"), (1, "y"), (2, "z"), (1, "again"), (3, "back")]
    )
    assert reopened.properties == {"mark": 2, "kept": True}
    assert (
        v1_df.count()
        == StoredTable(spark, str(tmp_path), version=1).read().count()
        == 4
    )


def test_updates_are_compacted_without_deleting_old_folders(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    changes = [(n % 3, str(n)) for n in range(MAX_PENDING_UPDATES + 2)]
    for change in changes:
        table.upsert(pairs(change), ["key"], last=change[1])
    assert_rows(table.read(), dict(changes).items())
    assert (len(table.folders()), len(table.unused_folders())) == (1, len(changes))
    assert table.properties == {"last": changes[-1][1]}


def test_appends_use_tiered_compaction(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr("reelbook.sources.store.APPENDS_PER_MERGE", 2)
    table = StoredTable(spark, str(tmp_path))
    table.replace(pairs((0, "old"), (1, "kept")))
    table.upsert(pairs((0, "new")), ["key"])
    for n in range(5):
        table.append(pairs((n, "added")))
    assert_rows(
        table.read(), [(0, "new"), (1, "kept"), *((n, "added") for n in range(5))]
    )
    assert len(table.folders()) == 4


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    table.replace(pairs((1, "a")))
    bad_df = pairs((1, "b"), (2, "c")).filter(
        F.assert_true(F.col("key") == 1, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(bad_df)
    with pytest.raises(Exception, match="disk full"):
        table.replace_groups(bad_df.select("key"), pairs((1, "b")))
    assert_rows(StoredTable(spark, str(tmp_path)).read(), [(1, "a")])


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path, pairs):
    slow_writer = StoredTable(spark, str(tmp_path))
    fast_writer = StoredTable(spark, str(tmp_path))
    fast_writer.replace(pairs((1, "fast")))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.replace(pairs((1, "slow")))
    assert_rows(StoredTable(spark, str(tmp_path)).read(), [(1, "fast")])


def test_rejects_schema_mismatch(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs((1, "a")))
    with pytest.raises(ValueError, match="takes"):
        table.append(pairs((2, "b")).withColumn("key", F.col("key").cast("long")))


def test_journal_finds_latest_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for number in range(10):
        assert journal.last_number() == number
        journal.write(number + 1, {"note": "é"})
    assert journal.read(3) == {"note": "é"}


def test_staged_files_stay_in_checkpoint_dir_until_cleanup(spark):
    with Staged(spark.range(5), total=F.sum("id")) as staged:
        root = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        file = Path(staged.rows.inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(root.removeprefix("file:"))
        assert staged.measures == {"total": 10}
    assert not file.exists()


def test_frees_scratch_deletes_intermediate_tables_not_read_by_result(spark):
    input_df, staged_dfs = stage(spark.range(3)), []

    @frees_scratch
    def duplicate_rows(df):
        staged_dfs.append(stage(df.union(df)))
        return staged_dfs[-1]

    result = frees_scratch(lambda: duplicate_rows(duplicate_rows(input_df)))()

    files = [
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (input_df, *staged_dfs)
    ]
    assert [file.exists() for file in files] == [True, False, True]
    assert result.count() == 12
