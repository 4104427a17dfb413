"""Fuzzy matching of manually entered names against catalogue titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(text: Column) -> Column:
    """Lowercase the text and strip non-alphanumeric characters, preserving accented letters."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")


def initials(text: Column) -> Column:
    """Build an acronym match key from the first character of each word."""
    return match_key(F.regexp_replace(text, r"([\p{L}\p{N}])\S*", "$1"))


def _trigrams(key: Column) -> Column:
    return F.regexp_extract_all(key, F.lit("(?=(...))."), 1)


def trigram_containment(key: Column, other_key: Column) -> Column:
    """Return the fraction of distinct trigrams in ``key`` that also occur in ``other_key``.

    A substring of the full title scores 1. Keys shorter than three characters use substring
    matching only. Returns null if either key is null or empty.
    """
    key_trigrams = _trigrams(key)
    shared_count = F.size(F.array_intersect(key_trigrams, _trigrams(other_key)))
    score = (
        F.when(F.contains(other_key, key), 1.0)
        .when(F.length(key) < 3, 0.0)
        .otherwise(F.try_divide(shared_count, F.size(F.array_distinct(key_trigrams))))
    )
    return F.when((key != "") & (other_key != ""), score)
