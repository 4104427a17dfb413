"""Format conversations with a compiled chat template and parse the output for auditing."""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import SPANS_TYPE, spans_from_rows
from reelbook.llm.chat_markup import ESCAPER, TEMPLATE, parse_turns
from reelbook.llm.documents import staged, text_or_empty
from reelbook.llm.templates import Template
from reelbook.operators.ordering import number_rows
from reelbook.operators.skew import skew_safe_join

TURNS_PER_PART = 1000
_ROWS_PER_BATCH = 1000


def format_conversations(
    turns: DataFrame, template: Template = TEMPLATE, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Render each conversation from its rows (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, the formatted ``text`` and its ``loss_spans`` in code points.
    Conversations with more than ``part_turns`` turns are sorted across tasks and split into parts,
    numbered from 0, which concatenate to the full text.

    Null roles and texts are treated as empty, null turns sort last, and rows with a null id form
    one conversation. Rows with the same turn are all kept, ordered by role and text. Other columns
    are ignored, and empty input produces an empty result.
    """
    message = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("content"),
    )
    messages = turns.select(F.col("conv_id").cast("long"), message.alias("message"))
    return (
        _assign_parts(messages, part_turns)
        .groupBy("conv_id", "part", "total")
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
        .mapInArrow(
            partial(_render_batches, template=template, part_turns=part_turns),
            f"conv_id long, part long, text string, loss_spans {SPANS_TYPE}",
        )
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse conversations in the default markup and compute checksums to compare with the source.

    Returns one row per conversation with ``n_turns``, ``turns_sha256`` (over each role and text,
    newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped text under the loss
    mask) and ``formatted_chars``. Each conversation is hashed incrementally, one part at a time.
    """
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            _audit_batches,
            "conv_id long, n_turns long, turns_sha256 string, "
            "loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )


def _assign_parts(messages: DataFrame, part_turns: int) -> DataFrame:
    """Add each message's ``part`` and, for multi-part conversations, the ``total`` turn count."""
    join_on_conv_id = partial(skew_safe_join, on="conv_id", null_safe=["conv_id"])
    single_part_cols = {
        "part": F.lit(0).cast("long"),
        "total": F.lit(None).cast("long"),
    }
    turn_counts = messages.groupBy("conv_id").agg(F.count("*").alias("total"))
    long_convs = staged(
        turn_counts.filter(F.col("total") > part_turns), conversations=F.count("*")
    )
    if not long_convs.measures["conversations"]:
        return messages.withColumns(single_part_cols)

    numbered = number_rows(
        join_on_conv_id(messages, long_convs.rows), ["conv_id", "message"], "place"
    )
    start_offsets = numbered.groupBy("conv_id").agg(F.min("place").alias("first"))
    return (
        join_on_conv_id(numbered, start_offsets)
        .withColumn("part", F.expr(f"(place - first) div {part_turns}"))
        .drop("place", "first")
        .unionByName(
            join_on_conv_id(messages, long_convs.rows, how="left_anti").withColumns(
                single_part_cols
            )
        )
    )


def _render_batches(
    batches: Iterable[pa.RecordBatch], template: Template, part_turns: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            parts = batch.slice(start, _ROWS_PER_BATCH)
            rendered = [
                template.render(row["messages"], row["part"] * part_turns, row["total"])
                for row in parts.to_pylist()
            ]
            texts, spans = zip(*rendered)
            columns = [
                parts["conv_id"],
                parts["part"],
                pa.array(texts),
                spans_from_rows(spans),
            ]
            yield pa.record_batch(
                columns, names=["conv_id", "part", "text", "loss_spans"]
            )


def _audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    audits = (
        (conv_id, _compute_conversation_digests(group))
        for conv_id, group in groupby(parts, lambda part: part["conv_id"])
    )
    while chunk := dict(islice(audits, _ROWS_PER_BATCH)):
        digests = pa.RecordBatch.from_pylist(list(chunk.values()))
        yield digests.add_column(0, "conv_id", pa.array(list(chunk), pa.int64()))


def _compute_conversation_digests(parts: Iterable[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = ESCAPER.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
