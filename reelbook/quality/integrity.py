"""Referential integrity checks across the six dumps.

Violations silently cause missing names, years or episodes in the outputs.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.operators.catalog import SERIES_TYPES, Catalog
from reelbook.operators.credits import get_person_credits


def _count_by_subject(
    df: DataFrame, violation_type: str, subject_column: str, weight: str | None = None
) -> DataFrame:
    """Count rows, or sum the ``weight`` column, per non-null value of ``subject_column``."""
    row_count = F.sum(weight) if weight else F.count("*")
    counts = df.groupBy(F.col(subject_column).alias("subject_id")).agg(
        row_count.alias("row_count")
    )
    return counts.dropna(subset="subject_id").select(
        F.lit(violation_type).alias("problem"), "*"
    )


def _find_orphans(
    reference_counts: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    return reference_counts.join(
        parent_df.select(key), F.col("subject_id") == F.col(key), "left_anti"
    )


def find_integrity_violations(catalog: Catalog) -> DataFrame:
    """Return one row per ``problem`` and ``subject_id``, with the number of offending rows.

    The ``unknown_`` problems are foreign keys with no matching title or name. ``unnumbered``,
    ``shared_number`` and ``no_episodes`` are errors in a series' episode list. References are
    aggregated before the lookup, so a frequently credited id is a single row in the join.
    """
    episodes = catalog.episodes
    credited_ids = catalog.crew.select("imdb_id").unionByName(
        catalog.cast.select("imdb_id")
    )
    title_references = reduce(
        DataFrame.unionByName,
        [
            _count_by_subject(episodes, "unknown_episode", "imdb_episode_id"),
            _count_by_subject(episodes, "unknown_parent", "imdb_title_id"),
            _count_by_subject(catalog.ratings, "unknown_rated", "imdb_id"),
            _count_by_subject(credited_ids, "unknown_credited", "imdb_id"),
        ],
    )
    person_references = _count_by_subject(
        get_person_credits(catalog), "unknown_person", "crew_id"
    )

    is_numbered = (
        F.col("imdb_season").isNotNull() & F.col("imdb_episode_number").isNotNull()
    )
    duplicate_episode_numbers = (
        episodes.filter(is_numbered)
        .groupBy("imdb_title_id", "imdb_season", "imdb_episode_number")
        .count()
        .filter(F.col("count") > 1)
    )
    series_without_episodes = catalog.titles.filter(
        F.col("title_type").isin(*SERIES_TYPES)
    ).join(episodes.select("imdb_title_id").distinct(), "imdb_title_id", "left_anti")
    return reduce(
        DataFrame.unionByName,
        [
            _find_orphans(title_references, catalog.titles, "imdb_title_id"),
            _find_orphans(person_references, catalog.names, "crew_id"),
            _count_by_subject(
                episodes.filter(~is_numbered), "unnumbered", "imdb_title_id"
            ),
            _count_by_subject(
                duplicate_episode_numbers,
                "shared_number",
                "imdb_title_id",
                weight="count",
            ),
            _count_by_subject(series_without_episodes, "no_episodes", "imdb_title_id"),
        ],
    )
