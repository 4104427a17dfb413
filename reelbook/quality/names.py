"""Compare logged names with catalogue titles to detect errors in manually entered ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.text import trigram_containment, match_key
from reelbook.operators.skew import skew_safe_join, top_n_per_group
from reelbook.sources.scratch import stage

CLOSE_MATCH_THRESHOLD = 0.5

_AUDIT_COLUMNS = (
    "type",
    "entry_id",
    "viewer_id",
    "imdb_title_id",
    "name",
    "primary_title",
)


def join_titles_with_match_keys(
    entries: DataFrame, titles: DataFrame, how: str = "left"
) -> DataFrame:
    """Join entries to titles, adding ``primary_title``, ``title_key`` and ``name_key``.

    Most names match the title exactly, so they reuse ``title_key`` instead of recomputing it.
    """
    titles = titles.withColumnRenamed("imdb_name", "primary_title")
    titles = titles.withColumn("title_key", match_key(F.col("primary_title")))
    name = F.col("name")
    name_key = F.when(name == F.col("primary_title"), F.col("title_key")).otherwise(
        match_key(name)
    )
    return skew_safe_join(entries, titles, "imdb_title_id", how).withColumn(
        "name_key", name_key
    )


def audit_names(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each cleaned entry's logged name and the catalogue title for its id, if any."""
    title_lookup = titles.select(
        "imdb_title_id", F.col("imdb_name").alias("primary_title")
    )
    return skew_safe_join(entries, title_lookup, "imdb_title_id", "left").select(
        *_AUDIT_COLUMNS
    )


def score_names(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the name audit with a trigram containment ``score`` and a ``verdict``.

    The score measures how much of the logged name the title contains. The verdict is ``same``,
    ``close``, ``suspect``, or ``unchecked`` if either side has no alphanumeric characters. Case,
    whitespace and punctuation are ignored.
    """
    name_key = F.col("name_key")
    title_key = F.col("title_key")
    score = F.col("score")
    verdict = (
        F.when(score.isNull(), "unchecked")
        .when(name_key == title_key, "same")
        .when(score >= CLOSE_MATCH_THRESHOLD, "close")
        .otherwise("suspect")
    )
    return (
        join_titles_with_match_keys(entries, titles)
        .withColumn("score", trigram_containment(name_key, title_key))
        .select(*_AUDIT_COLUMNS, score, verdict.alias("verdict"))
    )


def sample_audit(scores: DataFrame, sample_size: int = 100, seed: int = 0) -> DataFrame:
    """Return a sample of scored entries stratified by log type and verdict, with group sizes.

    Takes up to ``sample_size`` entries with the lowest seeded hash from each group, so sampling is
    uniform within a group and independent of row order.
    """
    group_keys = ["type", "verdict"]
    output_columns = [
        "type",
        "entry_id",
        "imdb_title_id",
        "name",
        "primary_title",
        "verdict",
    ]
    scores = stage(scores.select(output_columns))
    hashed = scores.withColumn("ticket", F.xxhash64(F.lit(seed), "type", "entry_id"))
    sampled = top_n_per_group(hashed, group_keys, ["ticket", "entry_id"], sample_size)
    group_sizes = scores.groupBy(group_keys).agg(F.count("*").alias("group_size"))
    return sampled.join(group_sizes, group_keys).select(*output_columns, "group_size")
