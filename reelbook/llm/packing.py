"""Pack tokenised documents into training sequences by solving a cutting-stock problem.

A document is split only if it is longer than a sequence, and each full-length piece becomes its own
sequence. The remaining pieces are aggregated into a length histogram, whose size is independent of
the corpus, and ``solve_cutting_stock`` turns that into packing patterns. The pieces of each length
are then ranked globally, and a piece's rank alone determines its pattern and sequence.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.llm.arrays import (
    lengths_to_bounds,
    split_batches_by_size,
    concat_ranges,
    bytes_to_strings,
)
from reelbook.llm.cutting_stock import Pattern, solve_cutting_stock
from reelbook.llm.documents import doc_id, session_setting, staged, text_or_empty
from reelbook.llm.tokens import Encoder, Vocabulary
from reelbook.operators.ordering import number_rows

_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    length_classes: int = 512,
) -> DataFrame:
    """Tokenise documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length``, its
    ``ids`` as little-endian unsigned 32-bit integers, ``doc_tokens`` (including the EOS token),
    ``sequence_id`` (contiguous from 0) and its ``offset`` in that sequence. For planning, lengths
    are rounded up into ``length_classes`` buckets, wasting half a bucket per piece on average.

    A null or empty text yields only the EOS token. Every row is packed, including duplicate rows
    and rows with a null id. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1 or length_classes < 1:
        raise ValueError("capacity and length_classes must be positive")
    num_buckets = min(capacity, length_classes)
    encoder = vocabulary.worker_encoder(docs.sparkSession)
    tokenize = partial(
        _tokenize_into_pieces,
        encoder=encoder,
        end_id=vocabulary.end_id,
        capacity=capacity,
    )
    divisor = gcd(num_buckets, capacity)
    size_class = F.ceil(
        F.col("length") * (num_buckets // divisor) / (capacity // divisor)
    )
    # The default codec compresses token ids poorly, and they make up most of the staged data.
    with session_setting(
        docs.sparkSession, "spark.sql.parquet.compression.codec", "zstd"
    ):
        pieces = staged(
            docs.select(doc_id(), text_or_empty())
            .mapInArrow(tokenize, _PIECE_SCHEMA)
            .withColumns({"piece": F.monotonically_increasing_id(), "size": size_class})
        ).rows

    histogram = dict(pieces.groupBy("size").count().collect())
    sort_columns = ["size", "doc_id", "doc_tokens", "start", "piece"]
    ranked = number_rows(pieces.select(*sort_columns, "length"), sort_columns, "rank")
    assign = partial(
        _assign_sequences,
        places=_build_placement_table(solve_cutting_stock(histogram, num_buckets)),
    )
    longest_first = Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    placements = (
        ranked.select("piece", "length", "rank")
        .mapInArrow(assign, "piece long, length long, rank long, sequence_id long")
        .withColumn("offset", F.sum("length").over(longest_first) - F.col("length"))
        .select("piece", "sequence_id", "offset")
    )
    return pieces.join(placements, "piece").drop("piece", "size")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``ids``, and the pieces' ``doc_ids`` and ``offsets`` for
    building an attention mask. The ids are padded to ``capacity`` unless the token count is a
    power of two, in which case the sequence can be batched as is.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    n_tokens = F.col("n_tokens")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    padded = F.rpad(
        token_ids,
        padded_length * _ID_BYTES,
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            padded.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        ids, bounds = encoder().encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "ids": bytes_to_strings(ids, lengths_to_bounds(lengths) * _ID_BYTES),
                "doc_tokens": doc_lengths[doc_indices],
            }
        )


def _build_placement_table(pattern_counts: Counter[Pattern]) -> np.ndarray:
    """Return (first rank, first sequence id, pieces per sequence) for each size in each pattern."""
    by_size_class = defaultdict(list)
    next_sequence_id = 0
    for pattern, count in sorted(pattern_counts.items()):
        for size, per_sequence in Counter(pattern).items():
            by_size_class[size].append(
                (count * per_sequence, next_sequence_id, per_sequence)
            )
        next_sequence_id += count
    rows = [row for size in sorted(by_size_class) for row in by_size_class[size]]
    placements = np.array(rows, np.int64).reshape(-1, 3)
    placements[:, 0] = 1 + lengths_to_bounds(placements[:, 0])[:-1]
    return placements


def _assign_sequences(
    batches: Iterable[pa.RecordBatch], places: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranks = batch["rank"].to_numpy()
        first_rank, first_sequence, per_sequence = places[
            places[:, 0].searchsorted(ranks, "right") - 1
        ].T
        sequence_ids = first_sequence + (ranks - first_rank) // per_sequence
        yield batch.append_column("sequence_id", pa.array(sequence_ids))
