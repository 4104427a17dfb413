"""Find viewers with similar viewing histories using locality-sensitive hashing (LSH).

Viewers with identical film sets are deduplicated into one *list* and always match each other. In
each *band*, films are hashed into a few bins, and a list's signature is its minimum hash per bin.
Lists become a candidate pair only if a whole signature matches, which requires several distinct
shared films. Blockbusters can still produce oversized buckets; these are split by prefix filtering,
which requires lists to also share one of their rarer films, as every true pair does. Each candidate
pair is then verified with its exact Jaccard similarity.
"""

from math import ceil, comb, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.measures import total
from reelbook.operators.ordering import add_group_sequence
from reelbook.operators.skew import (
    fan_out_join,
    skew_safe_join,
    repartition_by_workload,
)
from reelbook.sources.scratch import Staged, frees_scratch, stage

MIN_FILMS = 10
MIN_JACCARD = 0.5
MAX_BUCKET_SIZE = 100

_FILMS_PER_CHUNK = 1000


def band_count(signature_films: int, miss_rate: float) -> int:
    """Return the bands needed to miss the smallest, least similar pair at most at ``miss_rate``."""
    min_overlap = ceil(2 * MIN_FILMS * MIN_JACCARD / (1 + MIN_JACCARD))
    collision_prob = comb(min_overlap, signature_films) / comb(
        int(min_overlap / MIN_JACCARD), signature_films
    )
    return ceil(log(miss_rate) / log(1 - collision_prob))


def _group_identical_film_lists(seen: DataFrame) -> DataFrame:
    """Give viewers with enough ``films`` a ``list_id``: the lowest viewer id with the same set."""
    # The size and a 128-bit hash identify a film set without collecting it.
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "imdb_title_id")) for seed in (1, 2)]
    fingerprints = (
        seen.groupBy("viewer_id")
        .agg(F.count("*").alias("films"), F.array(*digest).alias("digest"))
        .filter(F.col("films") >= MIN_FILMS)
    )
    lists = fingerprints.groupBy("films", "digest").agg(
        F.min("viewer_id").alias("list_id")
    )
    return skew_safe_join(fingerprints, lists, ["films", "digest"]).drop("digest")


def _compute_signatures(
    list_films: DataFrame, num_rows: int, signature_films: int, num_bands: int
) -> DataFrame:
    film_hash = F.col("film_hash")
    min_hashes = [
        F.min(F.when(F.pmod(film_hash, signature_films) == bin_index, film_hash))
        for bin_index in range(signature_films)
    ]
    # Partition by list, salting long ones, so the minima are pre-aggregated before the shuffle.
    salt = F.pmod("film", F.ceil(F.col("films") / _FILMS_PER_CHUNK))
    hashed = list_films.withColumn("film", F.xxhash64("imdb_title_id"))
    return (
        repartition_by_workload(hashed, "list_id", salt, work=num_rows * num_bands)
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .withColumn("film_hash", F.xxhash64("film", "band"))
        .groupBy("list_id", "films", "band")
        .agg(F.xxhash64("band", *min_hashes).alias("signature"))
        .drop("band")
    )


def _select_prefix_films(list_films: DataFrame) -> DataFrame:
    """Select each list's prefix: just over half of its films, rarest first.

    A true pair's rarest shared film is always in both prefixes.
    """
    audience_sizes = list_films.groupBy("imdb_title_id").agg(
        F.count("*").alias("audience")
    )
    ranked = add_group_sequence(
        stage(skew_safe_join(list_films, audience_sizes, "imdb_title_id", "left")),
        ["list_id"],
        ["audience", "imdb_title_id"],
    )
    prefixes = ranked.filter(
        F.col("position") <= (1 - MIN_JACCARD) * F.col("films") + 1
    )
    return prefixes.select("list_id", "imdb_title_id")


def _split_large_buckets(
    signatures: DataFrame, list_films: DataFrame, crowd_size: int
) -> DataFrame:
    """Drop singleton buckets and split those larger than ``crowd_size`` by prefix film."""
    bucket_sizes = Staged(
        signatures.groupBy("signature").count().filter("count > 1"), most=F.max("count")
    )
    shared_signatures = skew_safe_join(signatures, bucket_sizes.rows, "signature")
    if (bucket_sizes.measures["most"] or 0) <= crowd_size:
        return shared_signatures.select(signatures.columns)
    large_buckets = shared_signatures.filter(F.col("count") > crowd_size)
    large_bucket_films = skew_safe_join(
        list_films, large_buckets.select("list_id").distinct(), "list_id"
    )
    sub_buckets = skew_safe_join(
        _select_prefix_films(large_bucket_films), large_buckets, "list_id"
    )
    sub_buckets = sub_buckets.withColumn(
        "signature", F.xxhash64("signature", "imdb_title_id")
    )
    small_buckets = shared_signatures.filter(F.col("count") <= crowd_size)
    return small_buckets.select(signatures.columns).union(
        sub_buckets.select(signatures.columns)
    )


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return pairs of lists that share a signature and are close enough in size to match."""
    other_signatures = signatures.withColumnsRenamed(
        {"list_id": "other_list_id", "films": "other_films"}
    )
    size_cols = ("films", "other_films")
    pair_counts = signatures.groupBy("signature").agg((F.count("*") ** 2).alias("work"))
    return (
        fan_out_join(
            signatures, other_signatures, ["signature"], "list_id", sizes=pair_counts
        )
        .filter(F.col("list_id") < F.col("other_list_id"))
        .filter(F.least(*size_cols) >= MIN_JACCARD * F.greatest(*size_cols))
        .drop("signature")
        .distinct()
    )


def _verify_candidate_pairs(candidates: DataFrame, list_films: DataFrame) -> DataFrame:
    left_films = list_films.select("list_id", "imdb_title_id")
    right_films = left_films.withColumnRenamed("list_id", "other_list_id")
    candidate_films = skew_safe_join(candidates, left_films, "list_id")
    overlap = F.col("shared_films")
    jaccard = overlap / (F.col("films") + F.col("other_films") - overlap)
    return (
        skew_safe_join(candidate_films, right_films, right_films.columns)
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("shared_films"))
        .select("list_id", "other_list_id", overlap, jaccard.alias("jaccard"))
        .filter(F.col("jaccard") >= MIN_JACCARD)
    )


def _expand_to_viewer_pairs(list_pairs: DataFrame, viewers: DataFrame) -> DataFrame:
    list_viewers = viewers.select("list_id", "viewer_id")
    pairs = skew_safe_join(
        skew_safe_join(list_pairs, list_viewers, "list_id"),
        list_viewers.toDF("other_list_id", "other_id"),
        "other_list_id",
        also="list_id != other_list_id OR viewer_id < other_id",
    )
    return pairs.select(
        F.least("viewer_id", "other_id").alias("viewer_id"),
        F.greatest("viewer_id", "other_id").alias("other_viewer_id"),
        "shared_films",
        "jaccard",
    )


@frees_scratch
def similar_pairs(
    seen: DataFrame,
    miss_rate: float = 0.005,
    crowd_size: int = MAX_BUCKET_SIZE,
    signature_films: int = 3,
) -> DataFrame:
    """Return pairs of viewers with ten or more films each and a Jaccard similarity of at least 0.5.

    ``seen`` is the output of ``seen_films``. All returned values are exact. A pair at the threshold
    is missed with a probability of about ``miss_rate``, and more similar pairs far less often.
    ``crowd_size`` is the bucket size above which buckets are split; it does not affect the result.
    Raising ``signature_films`` gives fewer false candidates but needs more bands for the same
    miss rate.
    """
    viewers = Staged(_group_identical_film_lists(seen), films=total("films"))
    distinct_lists = viewers.rows.filter(F.col("viewer_id") == F.col("list_id"))
    list_films = skew_safe_join(seen, distinct_lists, "viewer_id")

    num_bands = band_count(signature_films, miss_rate)
    with Staged(
        _compute_signatures(
            list_films, viewers.measures["films"], signature_films, num_bands
        )
    ) as signatures:
        shared_signatures = stage(
            _split_large_buckets(signatures.rows, list_films, crowd_size)
        )
    verified_pairs = _verify_candidate_pairs(
        _find_candidate_pairs(shared_signatures), list_films
    )
    self_pairs = distinct_lists.select(
        "list_id",
        F.col("list_id").alias("other_list_id"),
        F.col("films").alias("shared_films"),
        F.lit(1.0).alias("jaccard"),
    )
    return _expand_to_viewer_pairs(verified_pairs.unionByName(self_pairs), viewers.rows)
