"""Detect entries whose id exists in the catalogue but refers to the wrong title.

There are no labels, so the model uses negative sampling: a *decoy* pairs a logged name with the id
of another entry. Decoys give the feature distribution for wrong ids, and comparing it with that of
the real entries gives each entry's error probability (target-decoy estimation, Elias and Gygi
2007). Names are compared once per distinct name-id pair, and the features have 80 combinations,
so the cost of fitting is independent of the log size.
"""

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.text import trigram_containment, initials
from reelbook.operators.catalog import SERIES_TYPES, TELEVISION_TYPES, Catalog
from reelbook.operators.ordering import number_rows
from reelbook.operators.skew import replicate_rows, skew_safe_join
from reelbook.quality.ids import titles_by_key
from reelbook.quality.names import CLOSE_MATCH_THRESHOLD, join_titles_with_match_keys
from reelbook.schemas import FILM
from reelbook.sources.scratch import frees_scratch, stage

# Name features are correlated and modelled jointly; context features are treated as independent.
NAME_FEATURES = ("name_fit", "other_viewers")
CONTEXT_FEATURES = ("before_release", "wrong_kind")

_FEATURES = (*NAME_FEATURES, *CONTEXT_FEATURES)
_NAME_ID_KEY = ("type", "name", "imdb_title_id")
# A correct entry's name almost never matches a different title exactly.
_KNOWN_MISMATCH = "other_title"
_PROBABILITY_BOUNDS = (1e-4, 0.99)


def _build_pairs_with_negatives(
    entries: DataFrame, entries_per_decoy: int
) -> DataFrame:
    """Return the distinct name-id pairs, plus decoys weighted to match their ``entries`` count."""
    pairs = stage(
        entries.groupBy(*_NAME_ID_KEY).agg(
            F.count("*").alias("entries"),
            F.count_distinct("viewer_id").alias("viewers"),
        )
    )
    ids = entries.select("type", "entry_id", F.col("imdb_title_id").alias("donated_id"))
    id_pool = number_rows(ids, ids.columns, "lot").select("lot", "donated_id")
    num_decoys = F.ceil(F.col("entries") / entries_per_decoy)
    decoys = (
        replicate_rows(pairs, num_decoys, "copy")
        .withColumn(
            "lot",
            1 + F.pmod(F.xxhash64(*_NAME_ID_KEY, "copy"), max(1, id_pool.count())),
        )
        .join(id_pool, "lot")
        .filter(F.col("donated_id") != F.col("imdb_title_id"))
        .select(
            "type",
            "name",
            F.col("donated_id").alias("imdb_title_id"),
            (F.col("entries") / num_decoys).alias("entries"),
            F.lit(0).alias("viewers"),
        )
    )
    return pairs.unionByName(decoys).withColumn("is_decoy", F.col("viewers") == 0)


def _add_name_similarity(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Inner-join pairs to their catalogue title and score the name's similarity to that title."""
    name_key = F.col("name_key")
    is_acronym = F.length(name_key).between(2, 9) & (
        name_key == initials(F.col("primary_title"))
    )
    score = F.when(is_acronym, 1.0).otherwise(
        trigram_containment(name_key, F.col("title_key"))
    )
    return join_titles_with_match_keys(pairs, titles, "inner").withColumn(
        "name_score", score
    )


def _add_name_usage(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Add each pair's viewer count, and its name's most common id and exact catalogue match."""
    name_cols = ["type", "name_key"]
    votes = (
        pairs.filter(~F.col("is_decoy") & (F.col("name_key") != ""))
        .groupBy(*name_cols, "imdb_title_id")
        .agg(F.sum("viewers").alias("votes"))
    )
    name_stats = votes.groupBy(name_cols).agg(
        F.sum("votes").alias("all_votes"),
        F.min_by("imdb_title_id", F.struct(-F.col("votes"), "imdb_title_id")).alias(
            "usual_id"
        ),
    )
    title_lookup = titles_by_key(titles).select(
        "type", F.col("known").alias("name_key"), F.col("first_id").alias("named_id")
    )
    pairs = skew_safe_join(pairs, votes, [*name_cols, "imdb_title_id"], "left")
    return skew_safe_join(
        pairs, name_stats.join(title_lookup, name_cols, "left"), name_cols, "left"
    )


def _build_name_features(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    pairs = stage(_add_name_similarity(pairs, titles))
    score = F.col("name_score")
    name_fit = (
        F.when(score.isNull(), "unchecked")
        .when(F.col("name_key") == F.col("title_key"), "same")
        .when((score < 1) & F.col("named_id").isNotNull(), _KNOWN_MISMATCH)
        .when(score >= CLOSE_MATCH_THRESHOLD, "close")
        .otherwise("unlike")
    )
    own_vote = (~F.col("is_decoy")).cast("int")
    agreement = F.try_divide(
        F.coalesce("votes", F.lit(0)) - own_vote, F.col("all_votes") - 1
    )
    other_viewers = (
        F.when(agreement.isNull(), "silent")
        .when(agreement >= 0.5, "agree")
        .when(agreement >= 0.1, "divided")
        .otherwise("disagree")
    )
    likely_id = F.coalesce(
        *(F.nullif(col, "imdb_title_id") for col in ("usual_id", "named_id"))
    )
    return _add_name_usage(pairs, titles).select(
        *pairs.drop("name_key", "title_key").columns,
        name_fit.alias("name_fit"),
        other_viewers.alias("other_viewers"),
        likely_id.alias("likely_title_id"),
    )


def _name_based_prior(pairs: DataFrame) -> Column:
    """Estimate the fraction of entries with a wrong id for each combination of name features."""
    real_counts, decoy_counts = Counter(), Counter()
    feature_counts = pairs.groupBy("is_decoy", *NAME_FEATURES).sum("entries").collect()
    for is_decoy, name_fit, other_viewers, count in sorted(feature_counts):
        (decoy_counts if is_decoy else real_counts)[name_fit, other_viewers] = count
    real_mismatches, decoy_mismatches = (
        1
        + sum(
            count
            for (name_fit, _), count in counts.items()
            if name_fit == _KNOWN_MISMATCH
        )
        for counts in (real_counts, decoy_counts)
    )
    min_prob, max_prob = _PROBABILITY_BOUNDS
    prior = F.when(F.col("name_fit") == _KNOWN_MISMATCH, max_prob)
    for (name_fit, other_viewers), count in real_counts.items():
        expected_wrong = (
            decoy_counts[name_fit, other_viewers] * real_mismatches / decoy_mismatches
        )
        condition = (F.col("name_fit") == name_fit) & (
            F.col("other_viewers") == other_viewers
        )
        prior = prior.when(
            condition, min(max_prob, max(min_prob, expected_wrong / count))
        )
    return prior


def _add_context_features(
    entries: DataFrame, pairs: DataFrame, episodes: DataFrame
) -> DataFrame:
    last_seasons = episodes.groupBy("imdb_title_id").agg(
        F.max("imdb_season").alias("last_season")
    )
    pairs = skew_safe_join(pairs, last_seasons, "imdb_title_id", "left")
    title_type = F.col("title_type")
    wrong_kind = F.when(
        F.col("type") == FILM, title_type.isin(*TELEVISION_TYPES)
    ).otherwise(
        ~title_type.isin(*SERIES_TYPES) | (F.col("season") > F.col("last_season"))
    )
    before_release = F.year(F.coalesce("watch_date", "start_date")) < F.col(
        "title_start_year"
    )
    return (
        skew_safe_join(entries, pairs, _NAME_ID_KEY, null_safe=["name"])
        .withColumns({"before_release": before_release, "wrong_kind": wrong_kind})
        .fillna(False, CONTEXT_FEATURES)
    )


def _build_score_lookup(entries: DataFrame) -> Column:
    """Build a column that looks up an entry's ``probability`` and ``place`` by its four features.

    The name-based prior (``chance``) is updated with each context feature's likelihood ratio.
    """
    counts = sorted(
        entries.groupBy(*_FEATURES, "chance").agg(F.count("*").alias("size")).collect()
    )
    odds = {row: row.chance / (1 - row.chance) for row in counts}
    for feature in CONTEXT_FEATURES:
        wrong = Counter({False: 1, True: 1})
        correct = Counter({False: 1, True: 1})
        for row in counts:
            wrong[row[feature]] += row.size * row.chance
            correct[row[feature]] += row.size * (1 - row.chance)
        for row in counts:
            odds[row] *= (wrong[row[feature]] / wrong.total()) / (
                correct[row[feature]] / correct.total()
            )
    scores = {
        " ".join(str(row[feature]).lower() for feature in _FEATURES): {
            "probability": odds[row] / (1 + odds[row]),
            "place": 1 + sum(other.size for other in counts if odds[other] > odds[row]),
        }
        for row in counts
    }
    lookup_schema = "map<string, struct<probability: double, place: bigint>>"
    return F.from_json(F.lit(json.dumps(scores)), lookup_schema)[
        F.concat_ws(" ", *_FEATURES)
    ]


@frees_scratch
def rank_wrong_ids(
    entries: DataFrame, catalog: Catalog, entries_per_decoy: int = 100
) -> DataFrame:
    """Rank every entry that has a catalogue id by the ``probability`` that the id is wrong.

    ``place`` is 1 plus the number of entries with a higher probability, so ties share a rank.
    The features are returned to explain the score: how well the name matches the title, whether
    other viewers who logged that name chose the same id, whether the viewing predates the release,
    and whether the title type is inconsistent. ``likely_title_id`` is set when the id is probably
    wrong and the name suggests a different one.

    Each name-id pair gets one decoy per ``entries_per_decoy`` entries, rounded up. Decoy ids are
    sampled from the whole log.
    """
    pairs = _build_pairs_with_negatives(entries, entries_per_decoy)
    pairs = stage(_build_name_features(pairs, catalog.titles.drop("genres", "runtime")))
    real_pairs = pairs.filter(~F.col("is_decoy")).withColumn(
        "chance", _name_based_prior(pairs)
    )
    features = _add_context_features(entries, real_pairs, catalog.episodes)
    probability = F.col("verdict.probability")
    return features.withColumn("verdict", _build_score_lookup(features)).select(
        "verdict.place",
        "type",
        "entry_id",
        "viewer_id",
        "imdb_title_id",
        "name",
        "primary_title",
        probability,
        F.when(probability > 0.5, F.col("likely_title_id")).alias("likely_title_id"),
        "name_score",
        *_FEATURES,
    )
