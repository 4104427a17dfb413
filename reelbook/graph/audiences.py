"""Exact item-item similarity between films by audience overlap, without sampling viewers.

Co-occurrences are generated from each viewer's history, so only films that share a viewer are
paired. The cost is quadratic in the number of films per viewer, which is mitigated in three ways:

* Each film is paired only with more popular films. Blockbusters therefore generate almost no pairs,
  and each film's counts are aggregated within one task, so the many pairs with a single shared
  viewer are filtered out before any shuffle.
* Each viewer's films are split into tiles of bounded size, so no row holds an unbounded history.
* Heavy viewers, however many, are not expanded into pairs for counting. Each film stores them in a
  bitset, and their overlap is the popcount of two bitsets' intersection. Pairs that share only
  heavy viewers are searched only where an exact bound shows they could enter the film's top N.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.estimates import integer_divide
from reelbook.functions.measures import total
from reelbook.operators.catalog import filter_in_catalog
from reelbook.operators.ordering import number_rows
from reelbook.operators.skew import (
    fan_out_join,
    skew_safe_join,
    repartition_by_workload,
    top_n_per_group,
)
from reelbook.sources.scratch import frees_scratch, stage

MIN_SHARED_VIEWERS = 2
FILMS_PER_TILE = 256
HEAVY_VIEWER_MIN_FILMS = 2048

# A first pass over a 1-in-N sample of films tightens the pruning threshold for the remaining films.
_SAMPLING_STRIDE = 16
# Bitset comparisons are unrolled for codegen up to this many words; larger bitsets use a loop.
_MAX_UNROLLED_WORDS = 16
_PAIR_COLUMNS = ("film", "other", "other_title_id", "other_audience")


def seen_films(films: DataFrame, titles: DataFrame) -> DataFrame:
    """Return distinct pairs of ``viewer_id`` and catalogue film, staged for reuse."""
    return stage(
        filter_in_catalog(films, titles).select("viewer_id", "imdb_title_id").distinct()
    )


def _prefix_other_columns(films: DataFrame) -> DataFrame:
    renames = {"film": "other", "imdb_title_id": "other_title_id"}
    return films.toDF(*(renames.get(name, f"other_{name}") for name in films.columns))


def _similarity_order() -> list[Column]:
    """Return sort keys that rank neighbours by ``shared_viewers^2 / other_audience``, then by id.

    Floating-point rounding could split true ties or create false ones. Long division to 62
    fractional bits orders the ratios exactly for audiences below 2^31.
    """
    remainder = F.col("shared_viewers") * F.col("shared_viewers")
    divisor = F.col("other_audience")
    sort_keys = []
    for _ in range(3):
        sort_keys.append(integer_divide(remainder, divisor).desc())
        remainder = F.shiftleft(remainder % divisor, 31)
    return [*sort_keys, F.col("other_title_id")]


def _build_cooccurrence_tiles(viewings: DataFrame, tile_films: int) -> DataFrame:
    """For each viewer, ``film`` and tile, collect the viewer's more popular films as ``others``."""
    num_tiles = F.ceil(F.col("films") / tile_films)
    tiles = viewings.groupBy(
        "viewer_id", F.pmod(F.xxhash64("film"), num_tiles).alias("tile")
    ).agg(F.collect_list("film").alias("members"))
    replicated = viewings.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    others = F.filter("members", lambda other: other > F.col("film")).alias("others")
    return replicated.join(tiles, ["viewer_id", "tile"], "left").select("film", others)


def _encode_films(
    seen: DataFrame, heavy_viewers: DataFrame, num_words: int
) -> DataFrame:
    """Compute each film's ``audience`` size, ``heavy`` viewer count and their bitset, ``bits``.

    The ``film`` key packs the audience rank with a low bit that is set if it has heavy viewers.
    """
    bitmask = F.expr("shiftleft(1L, int((number - 1) % 64))")
    nonzero_words = F.collect_list(
        F.when(F.col("word").isNotNull(), F.struct("word", "bits"))
    )
    audiences = (
        skew_safe_join(
            seen, heavy_viewers.select("viewer_id", "number"), "viewer_id", "left"
        )
        .groupBy("imdb_title_id", F.expr("(number - 1) div 64").alias("word"))
        .agg(F.count("*").alias("audience"), F.bit_or(bitmask).alias("bits"))
        .groupBy("imdb_title_id")
        .agg(
            F.sum("audience").alias("audience"),
            total(F.bit_count("bits")).alias("heavy"),
            F.map_from_entries(nonzero_words).alias("bits"),
        )
        .filter(F.col("audience") >= MIN_SHARED_VIEWERS)
    )
    film_key = (2 * F.col("rank") + (F.col("heavy") > 0).cast("long")).alias("film")
    bits = F.expr(
        f"transform(array_repeat(0L, {num_words}), (none, word) -> nvl(bits[word], none))"
    )
    ranked = number_rows(audiences, ["audience", "imdb_title_id"], "rank")
    return stage(
        ranked.select(
            film_key, "imdb_title_id", "audience", "heavy", bits.alias("bits")
        )
    )


def _count_shared_heavy_viewers(num_words: int) -> Column:
    if num_words > _MAX_UNROLLED_WORDS:
        popcounts = (
            "zip_with(bits, other_bits, (own, others) -> bit_count(own & others))"
        )
        return F.expr(f"aggregate({popcounts}, 0L, (so_far, more) -> so_far + more)")
    popcounts = [
        f"bit_count(bits[{word}] & other_bits[{word}])" for word in range(num_words)
    ]
    return F.expr(" + ".join(["0L", *popcounts]))


def _count_light_viewer_pairs(
    seen: DataFrame, films: DataFrame, viewers: DataFrame, tile_films: int
) -> DataFrame:
    """Return candidate film pairs in both directions, with their shared ``light`` viewer count."""
    estimated_pairs = viewers.agg(total(F.col("films") ** 2 / 2)).first()[0]
    viewings = skew_safe_join(
        seen, films.select("imdb_title_id", "film"), "imdb_title_id"
    )
    tiles = _build_cooccurrence_tiles(
        skew_safe_join(viewings, viewers, "viewer_id"), tile_films
    )
    symmetric_pairs = F.stack(F.lit(2), "film", "other", "other", "film").alias(
        "film", "other"
    )
    return (
        repartition_by_workload(
            tiles.filter(F.size("others") > 0), "film", work=estimated_pairs
        )
        .withColumn("other", F.explode("others"))
        .groupBy("film", "other")
        .agg(F.count("*").alias("light"))
        .filter((F.col("light") >= MIN_SHARED_VIEWERS) | F.expr("film & other & 1 = 1"))
        .select(symmetric_pairs, "light")
    )


def _add_heavy_viewer_pairs(
    top_n: DataFrame,
    films: DataFrame,
    candidates: DataFrame,
    num_words: int,
    places: int,
) -> DataFrame:
    """Update ``top_n`` with the ``candidates`` that qualify on shared heavy viewers alone.

    A full top-N list sets a threshold (``bar``) on ``shared_viewers^2 / other_audience``, and hence
    a minimum overlap. Prefix filtering then applies: a film that needs n shared viewers can skip
    its n - 1 most active viewers without missing a match.
    """
    score = F.col("shared_viewers") * F.col("shared_viewers") / F.col("other_audience")
    thresholds = top_n.filter(F.col("place") == places).select(
        "film", (score * (1 - 1e-9)).alias("bar")
    )
    min_overlap = F.greatest(F.ceil("bar"), F.lit(MIN_SHARED_VIEWERS))
    viewers_by_activity = F.expr(
        f"filter(sequence(0, {64 * num_words - 1}), n -> bit_get(bits[int(n div 64)], n % 64) = 1)"
    )
    prefix = F.slice(
        viewers_by_activity, 1, (F.col("heavy") - min_overlap + 1).cast("int")
    )
    probes = (
        films.join(thresholds, "film", "left")
        .fillna({"bar": 0.0})
        .filter(F.col("heavy") >= min_overlap)
    )
    probes = probes.select("film", "bits", "bar", F.explode(prefix).alias("viewer"))
    postings = _prefix_other_columns(
        candidates.withColumn("viewer", F.explode(viewers_by_activity))
    )
    postings = postings.withColumnRenamed("other_viewer", "viewer")
    posting_counts = postings.groupBy("viewer").agg(F.count("*").alias("work"))
    join_sizes = skew_safe_join(probes, posting_counts, "viewer")
    matches = (
        fan_out_join(probes, postings, ["viewer"], "film", sizes=join_sizes)
        .withColumn("shared_viewers", _count_shared_heavy_viewers(num_words))
        .filter(
            (score >= F.col("bar")) & (F.col("shared_viewers") >= MIN_SHARED_VIEWERS)
        )
        .filter(F.col("film") != F.col("other"))
    )
    # Deduplicate by max count, since pairs already in the top N also include their light viewers.
    merged = matches.unionByName(top_n, allowMissingColumns=True).groupBy(
        *_PAIR_COLUMNS
    )
    return _select_top_neighbours(
        merged.agg(F.max("shared_viewers").alias("shared_viewers")), places
    )


def _select_top_neighbours(pairs: DataFrame, places: int) -> DataFrame:
    overlap = F.col("shared_viewers")
    neighbours = pairs.select(*_PAIR_COLUMNS, overlap).filter(
        overlap >= MIN_SHARED_VIEWERS
    )
    return top_n_per_group(neighbours, ["film"], _similarity_order(), places)


@frees_scratch
def nearest_audiences(
    seen: DataFrame,
    places: int = 10,
    tile_films: int = FILMS_PER_TILE,
    heavy_viewer_films: int = HEAVY_VIEWER_MIN_FILMS,
) -> DataFrame:
    """Return each film's top ``places`` neighbours by cosine similarity of their audiences.

    Neighbours must share at least two viewers. ``seen`` is the output of ``seen_films``.
    ``tile_films`` and ``heavy_viewer_films`` tune performance and do not affect the result.
    """
    viewers = stage(seen.groupBy("viewer_id").agg(F.count("*").alias("films")))
    is_heavy = F.col("films") >= heavy_viewer_films
    heavy_viewers = number_rows(
        viewers.filter(is_heavy), ["films", "viewer_id"], "number"
    )
    num_words = ceil(heavy_viewers.count() / 64)
    films = _encode_films(seen, heavy_viewers, num_words)

    pairs = _count_light_viewer_pairs(
        seen, films, viewers.filter(~is_heavy), tile_films
    )
    pairs = skew_safe_join(
        skew_safe_join(pairs, _prefix_other_columns(films), "other"), films, "film"
    )
    top_n = _select_top_neighbours(
        pairs.withColumn(
            "shared_viewers", F.col("light") + _count_shared_heavy_viewers(num_words)
        ),
        places,
    )
    if num_words:
        # Among films with identical bitsets, only those with the smallest audiences can reach the
        # top N. Keep one extra, since one of them may be the film itself.
        eligible = films.filter(F.col("heavy") >= MIN_SHARED_VIEWERS)
        candidates = stage(
            top_n_per_group(eligible, ["bits"], ["film"], places + 1).drop("place")
        )
        in_sample = F.hash("film") % _SAMPLING_STRIDE == 0
        for predicate in (in_sample, ~in_sample):
            top_n = _add_heavy_viewer_pairs(
                stage(top_n), films, candidates.filter(predicate), num_words, places
            )

    similarity = F.col("shared_viewers") / F.sqrt(
        F.col("audience") * F.col("other_audience")
    )
    return skew_safe_join(top_n, films, "film").select(
        "imdb_title_id",
        "place",
        "other_title_id",
        "shared_viewers",
        similarity.alias("similarity"),
    )
