"""Suffix-array deduplication using a radix sort truncated at the window length.

Suffixes are sorted only by their first ``window`` bytes, so groups of equal suffixes are exactly
the repeated windows. Shuffling one row per suffix would inflate the corpus a hundredfold, so it is
staged in blocks, which exchange packed binary payloads (``parcels``) with hash buckets:

1. Blocks send their anchors (see ``find_anchor_runs``) to the buckets, which return those that
   occur more than once. A suffix with any other anchor is unique and needs no sorting.
2. Each block sorts its remaining suffixes, deduplicates them locally, and sends one per group to
   its anchor's bucket. Adjacent suffixes are sent together as one text fragment. To avoid skew,
   suffixes with a hot anchor are spread over all buckets by the hash of their whole window.
3. Each bucket sorts its suffixes and reports those that also occur in an earlier document.

Hashes are used only for partitioning. Windows are always compared by their bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import (
    SPANS_TYPE,
    lengths_to_bounds,
    split_batches_by_size,
    strings_to_bytes,
    find_marked_runs,
    concat_ranges,
    run_bounds,
    run_start_mask,
    sliding_min,
    spans_from_bounds,
    bytes_to_strings,
)
from reelbook.llm.documents import doc_id, staged, text_or_empty
from reelbook.llm.suffixes import (
    find_anchor_runs,
    find_first_equal_suffixes,
    hash_windows,
)

# Target text size of a block, and the approximate maximum number of suffixes per bucket.
BLOCK_BYTES = 2 << 20
# An anchor is hot when its run count exceeds the block size divided by this value.
_BYTES_PER_HOT_ANCHOR_RUN = 500

_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("runs", "<u4")])
_FRAGMENT_DTYPE = np.dtype([("owner", "<i8"), ("start", "<i4"), ("suffixes", "<i4")])
_RUN_DTYPE = np.dtype([("start", "<i4"), ("suffixes", "<i4")])
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the UTF-8 text length ``n_bytes``, the maximal
    ``removed`` byte spans, and the ``kept`` bytes, which may be cut in the middle of a character.
    Windows are matched against the original input and never cross document boundaries.

    A null text is treated as empty, and a null id as the largest id. Repeats within a text, or
    between rows with the same id, do not count as duplicates. Other columns are ignored, and empty
    input gives an empty result. Task memory grows only with the longest text.
    """
    if window < 1:
        raise ValueError("window must be positive")
    blocks_df = docs.select(doc_id(), text_or_empty()).mapInArrow(
        partial(_pack_blocks, limit=block_bytes),
        "ids array<long>, bounds array<long>, text binary",
    )
    staged_blocks = staged(
        blocks_df.withColumn("block", F.monotonically_increasing_id()),
        size=F.sum(F.element_at("bounds", -1)),
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        num_partitions, ceil((staged_blocks.measures["size"] or 0) / block_bytes)
    )
    sorter = _SuffixSort(window, num_buckets, block_bytes // _BYTES_PER_HOT_ANCHOR_RUN)

    anchor_schema = "block long, bucket long, anchors binary"
    # Stage the few shared anchors so the full anchor shuffle is released before the sort starts.
    shared_anchors_df = staged(
        staged_blocks.rows.mapInArrow(sorter.list_anchors, anchor_schema)
        .groupBy("bucket")
        .applyInArrow(_find_shared_anchors, anchor_schema)
        .filter("length(anchors) > 0")
    ).rows
    # Wrap bound methods in lambdas: Spark would count ``self`` and also pass the grouping key.
    duplicates_df = (
        staged_blocks.rows.groupBy("block")
        .cogroup(shared_anchors_df.groupBy("block"))
        .applyInArrow(
            lambda block, parcels: sorter.send_fragments(block, parcels),
            "block long, bucket long, fragments binary, text binary, settled binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda parcels: sorter.judge(parcels),
            "block long, runs binary, settled binary",
        )
    )
    return (
        staged_blocks.rows.groupBy("block")
        .cogroup(duplicates_df.groupBy("block"))
        .applyInArrow(
            lambda block, parcels: sorter.cut(block, parcels),
            f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
        )
    )


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Pack texts into compressed blocks, sorted by id so the first of equal suffixes is kept."""
    for batch in split_batches_by_size(batches, limit=limit):
        sorted_batch = batch.sort_by("doc_id")
        data, bounds = strings_to_bytes(sorted_batch["text"])
        ids = pa.ListArray.from_arrays([0, len(batch)], sorted_batch["doc_id"])
        yield pa.record_batch(
            {"ids": ids, "bounds": [bounds], "text": [zstandard.compress(data)]}
        )


def _unpack_block(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(zstandard.decompress(block["text"][0].as_py()), np.uint8)
    return data, block["bounds"][0].values.to_numpy()


def _serialise_records(
    dtype: np.dtype, bounds: np.ndarray, *fields: np.ndarray
) -> pa.Array:
    """Serialise the fields as records, with one binary payload per range in ``bounds``."""
    return bytes_to_strings(
        np.rec.fromarrays(fields, dtype).view(np.uint8), bounds * dtype.itemsize
    )


def _deserialise_records(
    dtype: np.dtype, parcels: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all payloads and the bounds of each payload."""
    data, bounds = strings_to_bytes(parcels.combine_chunks())
    return data.view(dtype), bounds // dtype.itemsize


def _find_shared_anchors(parcels: pa.Table) -> pa.Table:
    """Return each block's anchors that have multiple runs in the corpus, with their run counts."""
    anchors, bounds = _deserialise_records(_ANCHOR_DTYPE, parcels["anchors"])
    _, inverse = np.unique(anchors["tag"], return_inverse=True)
    run_counts = np.minimum(
        np.bincount(inverse, anchors["runs"]), np.iinfo(np.uint32).max
    )[inverse]
    shared_idx = np.flatnonzero(run_counts > 1)
    payloads = _serialise_records(
        _ANCHOR_DTYPE,
        shared_idx.searchsorted(bounds),
        anchors["tag"][shared_idx],
        run_counts[shared_idx],
    )
    return parcels.drop_columns("anchors").append_column("anchors", payloads)


@dataclass(frozen=True)
class _SuffixSort:
    """Executor-side steps of the suffix sort, each applied to one block or one bucket."""

    window: int
    buckets: int
    crowding_runs: int

    def _runs(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find anchor runs, keyed by bucket and 32-bit tag. Collisions only cost extra sorting."""
        starts, lengths, anchors = find_anchor_runs(data, bounds, self.window)
        return starts, lengths, (anchors % (self.buckets << 32)).astype(np.int64)

    def list_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each block's distinct anchors and their run counts, partitioned by bucket."""
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            anchors, run_counts = np.unique(
                self._runs(*_unpack_block(block))[2], return_counts=True
            )
            bounds = run_bounds(anchors >> 32)
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(bounds) - 1),
                    "bucket": anchors[bounds[:-1]] >> 32,
                    "anchors": _serialise_records(
                        _ANCHOR_DTYPE, bounds, anchors, run_counts
                    ),
                }
            )

    def send_fragments(self, block: pa.Table, parcels: pa.Table) -> pa.Table:
        """Deduplicate a block's candidate suffixes and send the first of each to its bucket."""
        data, bounds = _unpack_block(block)
        suffixes, bucket_ids = self._contested(data, bounds, parcels)
        ids = block["ids"][0].values.fill_null(_MAX_DOC_ID).to_numpy()
        doc_ids = np.repeat(ids, np.diff(suffixes.searchsorted(bounds)))

        # Resolve duplicates within the block: -1 if an earlier document has the window, otherwise
        # the distance back to its first occurrence under the same id, whose result it inherits.
        first_idx = find_first_equal_suffixes(data, suffixes, self.window)
        local_matches = np.zeros(len(data), np.int32)
        local_matches[suffixes] = np.where(
            doc_ids[first_idx] < doc_ids, -1, suffixes - suffixes[first_idx]
        )
        is_first = local_matches[suffixes] == 0
        suffixes = suffixes[is_first]
        bucket_ids = bucket_ids[is_first]
        doc_ids = doc_ids[is_first]
        bucket_ids[bucket_ids < 0] = (
            hash_windows(data, suffixes[bucket_ids < 0], self.window) % self.buckets
        )

        payloads = self._fragments(data, suffixes, bucket_ids, doc_ids)
        # Attach the local matches to the first payload; its bucket passes them back unchanged.
        match_payloads = [
            zstandard.compress(local_matches, 1),
            *[None] * len(payloads),
        ][: len(payloads)]
        payloads = payloads.append_column(
            "settled", pa.array(match_payloads, pa.binary())
        )
        return payloads.add_column(
            0, "block", pa.repeat(block["block"][0], len(payloads))
        )

    def _fragments(
        self,
        data: np.ndarray,
        suffixes: np.ndarray,
        bucket_ids: np.ndarray,
        doc_ids: np.ndarray,
    ) -> pa.Table:
        """Build one payload per bucket, merging each run of adjacent suffixes into one fragment."""
        is_run_start = run_start_mask(
            suffixes - np.arange(len(suffixes))
        ) | run_start_mask(doc_ids)
        run_starts = np.flatnonzero(is_run_start | run_start_mask(bucket_ids))
        order = np.argsort(bucket_ids[run_starts], kind="stable")
        run_starts, counts = (
            run_starts[order],
            np.diff(run_starts, append=len(suffixes))[order],
        )
        bucket_bounds = run_bounds(bucket_ids[run_starts])
        lengths = counts + self.window - 1
        text = data[concat_ranges(suffixes[run_starts], lengths)]
        text_ranges = pairwise(lengths_to_bounds(lengths)[bucket_bounds])
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.table(
            {
                "bucket": bucket_ids[run_starts[bucket_bounds[:-1]]],
                "fragments": _serialise_records(
                    _FRAGMENT_DTYPE,
                    bucket_bounds,
                    doc_ids[run_starts],
                    suffixes[run_starts],
                    counts,
                ),
                "text": pa.array(
                    [compress(text[start:end]) for start, end in text_ranges],
                    pa.binary(),
                ),
            }
        )

    def _contested(
        self, data: np.ndarray, bounds: np.ndarray, parcels: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes with a shared anchor and their buckets (-1 for a hot anchor)."""
        starts, lengths, anchors = self._runs(data, bounds)
        records, bucket_bounds = _deserialise_records(_ANCHOR_DTYPE, parcels["anchors"])
        shared_anchors = (
            np.repeat(parcels["bucket"].to_numpy() << 32, np.diff(bucket_bounds))
            | records["tag"]
        )
        distinct_anchors, inverse = np.unique(anchors, return_inverse=True)
        run_counts = np.zeros(len(distinct_anchors), np.uint32)
        run_counts[distinct_anchors.searchsorted(shared_anchors)] = records["runs"]
        lengths = lengths * (run_counts[inverse] > 1)
        bucket_ids = np.where(
            run_counts[inverse] > self.crowding_runs, -1, anchors >> 32
        )
        return concat_ranges(starts, lengths), np.repeat(bucket_ids, lengths)

    def judge(self, parcels: pa.Table) -> pa.Table:
        """Return each block's runs of suffixes that also occur in an earlier document."""
        fragments, block_bounds = _deserialise_records(
            _FRAGMENT_DTYPE, parcels["fragments"]
        )
        texts = map(
            zstandard.ZstdDecompressor().decompress, parcels["text"].to_pylist()
        )
        data = np.frombuffer(b"".join(texts), np.uint8)
        counts = fragments["suffixes"]
        doc_order = np.argsort(fragments["owner"])
        suffixes = concat_ranges(
            lengths_to_bounds(counts + self.window - 1)[doc_order], counts[doc_order]
        )
        doc_ids = np.repeat(fragments["owner"][doc_order], counts[doc_order])
        has_earlier_match = (
            doc_ids[find_first_equal_suffixes(data, suffixes, self.window)] < doc_ids
        )

        is_duplicate = np.zeros(len(suffixes), bool)
        bounds = lengths_to_bounds(counts)
        is_duplicate[concat_ranges(bounds[doc_order], counts[doc_order])] = (
            has_earlier_match
        )
        starts, ends = find_marked_runs(is_duplicate, bounds)
        fragment_idx = bounds.searchsorted(starts, "right") - 1
        block_offsets = fragments["start"][fragment_idx] + starts - bounds[fragment_idx]
        runs = _serialise_records(
            _RUN_DTYPE,
            fragment_idx.searchsorted(block_bounds),
            block_offsets,
            ends - starts,
        )
        return pa.table(
            {"block": parcels["block"], "runs": runs, "settled": parcels["settled"]}
        )

    def cut(self, block: pa.Table, parcels: pa.Table) -> pa.Table:
        """Unpack a block into documents and remove the duplicate windows."""
        data, bounds = _unpack_block(block)
        runs, _ = _deserialise_records(_RUN_DTYPE, parcels["runs"])
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[concat_ranges(runs["start"], runs["suffixes"])] = True
        for match_payload in parcels["settled"].drop_null().to_pylist():
            local_matches = np.frombuffer(zstandard.decompress(match_payload), np.int32)
            same_id_repeats = np.flatnonzero(local_matches > 0)
            is_duplicate[same_id_repeats] = is_duplicate[
                same_id_repeats - local_matches[same_id_repeats]
            ]
            is_duplicate |= local_matches < 0

        keep_mask = sliding_min(
            np.append(np.ones(self.window - 1, bool), ~is_duplicate), self.window
        )
        starts, ends = find_marked_runs(~keep_mask, bounds)
        span_bounds = starts.searchsorted(bounds)
        doc_starts = np.repeat(bounds[:-1], np.diff(span_bounds))
        return pa.table(
            {
                "doc_id": block["ids"][0].values,
                "n_bytes": np.diff(bounds),
                "removed": spans_from_bounds(
                    starts - doc_starts, ends - doc_starts, span_bounds
                ),
                "kept": bytes_to_strings(
                    data[keep_mask],
                    bounds - lengths_to_bounds(ends - starts)[span_bounds],
                ),
            }
        )
