"""Queries that apply each corpus operator to a whole table, replacing large outputs with digests."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm import recipe
from reelbook.llm.exact_dedup import mark_exact_duplicates
from reelbook.llm.line_dedup import remove_repeated_units
from reelbook.llm.minhash import SimilarityConfig
from reelbook.llm.mixing import assign_cyclic_weights, plan_mix
from reelbook.llm.near_dedup import mark_near_copies
from reelbook.llm.packing import pack_documents
from reelbook.llm.quality_classifier import score_quality
from reelbook.llm.quality_rules import evaluate_quality
from reelbook.llm.suffix_dedup import remove_repeated_windows
from reelbook.llm.toxicity import score_toxicity

PREDICTION_THRESHOLD = 0.7


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _removal_counts() -> list[Column]:
    total = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return [total.alias("n_removed"), F.size("removed").cast("long").alias("n_spans")]


def _score_with_holdout(
    spark: SparkSession,
    data_dir: str,
    scorer: Callable,
    label_col: str,
    folds: int,
    held_fold: int,
) -> DataFrame:
    """Score all documents with a model trained on every fold except ``held_fold``."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % folds == held_fold
    train_labels = _table(spark, data_dir, "labels").filter(~is_held_out)
    scored = scorer(
        _table(spark, data_dir),
        train_labels.select("doc_id", F.col(label_col).alias("label")),
    )
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= PREDICTION_THRESHOLD).cast("int").alias("predicted"),
        *scored.drop("doc_id", "score").columns,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document by the weighted source mix."""
    docs = _table(spark, data_dir)
    weights = assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_mix(docs, weights, recipe.MIX, recipe.sampling_quality()).select(
        "row.doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    marked = mark_exact_duplicates(_table(spark, data_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without previously seen lines and passages, plus the removed spans."""
    cleaned = remove_repeated_units(_table(spark, data_dir))
    return cleaned.select("doc_id", "text", *_removal_counts(), "removed")


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and the result's digest."""
    cleaned = remove_repeated_windows(_table(spark, data_dir), window=50)
    kept_sha256 = F.sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", *_removal_counts(), kept_sha256)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, holding out a quarter of the labels."""
    return _score_with_holdout(
        spark, data_dir, score_quality, "quality", folds=4, held_fold=2
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels."""
    return _score_with_holdout(
        spark, data_dir, score_toxicity, "toxic", folds=3, held_fold=1
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rule-based quality filter."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(_table(spark, data_dir))
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each piece of each tokenised document."""
    vocabulary = recipe.vocabulary(tokenizer_dir)
    pieces = pack_documents(
        _table(spark, data_dir), vocabulary, recipe.MAX_SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 0.85 similarity on three-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return mark_near_copies(_table(spark, data_dir), config).drop("identity")
