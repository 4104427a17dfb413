"""Check that CSV tables are compressed to save space and split into files for fast reads."""

import gzip

from reelbook.plans import queries
from reelbook.sources.store import StoredTable


def test_crewlist_sheet_has_high_compression_ratio(spark, small_dir, tmp_path):
    stored_df = queries.crewlist_sheet(spark, small_dir, str(tmp_path))
    compressed = [file.read_bytes() for file in tmp_path.rglob("part-*")]
    texts = [gzip.decompress(content).decode() for content in compressed]
    assert all(text.startswith(",".join(stored_df.columns)) for text in texts)
    assert 5 * sum(map(len, compressed)) < sum(map(len, texts))


def test_watchlist_sheet_is_compressed(spark, small_dir):
    files = queries.watchlist_sheet(spark, small_dir).inputFiles()
    assert files and all(file.endswith(".csv.gz") for file in files)


def test_large_partition_is_split_into_multiple_csv_files(spark, tmp_path):
    stored_df = StoredTable(spark, str(tmp_path), "csv").replace(
        spark.range(0, 500_001, 1, 1)
    )
    assert (len(stored_df.inputFiles()), stored_df.count()) == (2, 500_001)
