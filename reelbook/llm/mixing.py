"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source's target is first filled with complete epochs. The remainder uses weighted sampling
without replacement: every document gets an exponential key divided by its quality weight, and
documents are selected in key order until their cumulative size reaches the remaining budget.

To avoid sorting an entire source, its keys are bucketed into narrow slices and the slice sizes are
prefix-summed. Only the cutoff slice, in which the budget runs out, is sorted row by row.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.llm.documents import (
    WORD_PATTERN,
    pack_row_struct,
    doc_id,
    staged,
    text_or_empty,
)
from reelbook.operators.ordering import number_rows
from reelbook.operators.skew import skew_safe_join
from reelbook.sources.scratch import frees_scratch

_QUALITY_RANGE = (1e-9, 1e9)
_UNIFORM_STEPS = 2**52


@dataclass(frozen=True)
class MixConfig:
    """The mix targets ``volume`` times the corpus word count, with at most ``max_epochs`` per source."""

    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    sources = docs.select("source").distinct()
    numbered_sources = number_rows(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("place") - 1) % len(weight_cycle)
    ]
    return numbered_sources.select("source", weight.alias("weight"))


@frees_scratch
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    recipe: MixConfig = MixConfig(),
    quality: Column | None = None,
    carry: Sequence[str] | None = ("doc_id",),
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    ``weights`` has ``source`` and ``weight`` columns. ``quality`` is an expression over ``docs``;
    doubling a document's quality makes it twice as likely to be sampled next. Returns one row per
    input row: ``row`` (the ``carry`` columns, or all columns if None), ``size`` in words,
    ``source_size``, the source's ``target`` in words, and ``copies``. Each source is within half a
    document of its target, and sampling is deterministic given the seed, ids and texts.

    Null text has zero words. A null source is treated like any other source. Sources with no
    positive weight or no words contribute nothing. Documents with null, NaN or non-positive quality
    are sampled last. Duplicate rows are counted separately, and empty input produces an empty
    result.
    """
    sized_docs = docs.select(
        pack_row_struct(docs, carry),
        "source",
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        _log_sampling_key(
            F.lit(1.0) if quality is None else quality, recipe.seed
        ).alias("key"),
    )
    # Full rows are re-read for sampling, which is cheaper than staging a copy of the corpus.
    staged_keys = staged(
        sized_docs if carry else sized_docs.drop("row"),
        rows=F.count("*"),
        words=F.sum("size"),
    )
    # The log of a key has density at most 1/e for any quality weights, so rows per slice and
    # slices per source both grow only with the square root of the corpus size.
    key_slice = F.floor(F.col("key") * sqrt(staged_keys.measures["rows"])).alias(
        "slice"
    )
    slices = staged(
        staged_keys.rows.groupBy("source", key_slice).agg(F.sum("size").alias("words"))
    ).rows
    budget = recipe.volume * (staged_keys.measures["words"] or 0)
    cutoffs = staged(
        _find_cutoff_slices(
            slices, _allocate_source_budgets(slices, weights, budget, recipe.max_epochs)
        )
    ).rows
    sliced_docs = (staged_keys.rows if carry else sized_docs).select("*", key_slice)
    return _compute_copy_counts(
        skew_safe_join(sliced_docs, cutoffs, "source", null_safe=["source"])
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    recipe: MixConfig = MixConfig(),
    quality: Column | None = None,
) -> DataFrame:
    """Return the mix, with each row of ``docs`` replicated as many times as ``plan_mix`` specifies."""
    plan = plan_mix(docs, weights, recipe, quality, carry=None)
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _log_sampling_key(quality: Column, seed: int) -> Column:
    uniform_int = F.pmod(
        F.xxhash64(F.lit(seed), doc_id(), text_or_empty()), F.lit(_UNIFORM_STEPS)
    )
    exponential = -F.log((uniform_int + 0.5) / _UNIFORM_STEPS)
    min_quality, max_quality = map(F.lit, _QUALITY_RANGE)
    weight = F.least(
        F.greatest(F.nanvl(quality.cast("double"), min_quality), min_quality),
        max_quality,
    )
    return F.log(exponential / weight)


def _allocate_source_budgets(
    slices: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    valid_weights = weights.filter((weight > 0) & ~F.isnan(weight))
    sources = staged(
        slices.select("source", "words")
        .unionByName(
            valid_weights.select("source", weight.cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(F.sum("words").alias("source_size"), F.max(weight).alias("weight"))
        .fillna(0, ["source_size", "weight"])
    ).rows

    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= capacity
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity, weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_capped_count = capped_count


def _find_cutoff_slices(slices: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's full epoch count, cutoff slice, and remaining word budget for that slice."""
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = targets.withColumn("epochs", epochs.cast("int"))
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")
    ) - F.col("words")
    remaining_words = (
        F.col("target") - F.col("epochs") * F.col("source_size") - F.col("before")
    )
    return (
        skew_safe_join(
            slices.withColumn("before", preceding_words),
            targets,
            "source",
            null_safe=["source"],
        )
        .filter((remaining_words > 0) | (F.col("before") == 0))
        .groupBy("source", "source_size", "target", "epochs")
        .agg(F.max("slice").alias("last_slice"), F.min(remaining_words).alias("left"))
    )


def _compute_copy_counts(df: DataFrame) -> DataFrame:
    in_cutoff_slice = F.col("slice") == F.col("last_slice")
    key_window = Window.partitionBy("source").orderBy(
        "key", F.hash(F.col("row").cast("string"))
    )
    cumulative_size = F.sum("size").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    non_cutoff_rows = df.filter(~in_cutoff_slice).withColumn(
        "drawn", F.col("slice") < F.col("last_slice")
    )
    cutoff_rows = df.filter(in_cutoff_slice).withColumn(
        "drawn", cumulative_size - F.col("size") / 2 < F.col("left")
    )
    copies = (F.col("epochs") + F.col("drawn").cast("int")).alias("copies")
    return non_cutoff_rows.unionByName(cutoff_rows).select(
        "row", "size", "source_size", "target", copies
    )
