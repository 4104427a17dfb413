"""DataFrame helpers shared by the operators: tokenisation, document keys and staging."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.sources.scratch import Staged

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def identity() -> Column:
    """Return a non-null document join key that distinguishes different texts with the same id."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "identity"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` reuses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def pack_row_struct(docs: DataFrame, columns: Sequence[str] | None) -> Column:
    """Pack ``columns`` (all if None) into a ``row`` struct to avoid column name collisions."""
    quoted_cols = (
        ["*"]
        if columns is None
        else [docs[f"`{name.replace('`', '``')}`"] for name in columns]
    )
    return F.struct(*quoted_cols).alias("row")


def filter_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the rows whose ``identity`` is in ``identities``, deduplicated by id and text."""
    tiebreaker = F.col("row").dropFields("text").cast("string")
    keys_to_keep = identities.select("identity", F.lit(True).alias("listed"))
    # A single aggregation both joins and deduplicates, so the texts are shuffled only once.
    return (
        docs.select(identity(), pack_row_struct(docs, None))
        .unionByName(keys_to_keep, allowMissingColumns=True)
        .groupBy("identity")
        .agg(F.min_by("row", tiebreaker).alias("row"), F.max("listed").alias("listed"))
        .filter("listed")
        .select("row.*")
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def staged(df: DataFrame, **measures: Column) -> Staged:
    """Materialise a DataFrame in shared scratch storage and clean up its shuffle files."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return Staged(df, **measures)


def resolve_binary_labels(labels: DataFrame) -> DataFrame:
    """Return the majority-vote ``label`` per ``doc_id``. Nulls are dropped and ties are true."""
    votes = labels.select(
        doc_id(), (F.col("label").cast("double") > 0).cast("int").alias("vote")
    )
    return votes.dropna().groupBy("doc_id").agg((F.avg("vote") >= 0.5).alias("label"))
