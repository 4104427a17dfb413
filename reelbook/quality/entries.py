"""Validate log entries against their schema, the catalogue and each other."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.measures import VIEWER_RATING_SCALE
from reelbook.operators.catalog import SERIES_TYPES, TELEVISION_TYPES, Catalog
from reelbook.operators.ordering import add_group_sequence
from reelbook.operators.skew import skew_safe_join


def _build_id_rules() -> dict[str, Column]:
    title_id = F.col("imdb_title_id")
    return {
        "missing_id": title_id.isNull(),
        "unknown_id": title_id.isNotNull() & F.col("title_known").isNull(),
    }


def _build_film_rules(as_of: date) -> dict[str, Column]:
    return _build_id_rules() | {
        "missing_date": F.col("watch_date").isNull(),
        "future_date": F.col("watch_date") > as_of,
        "rating_range": ~F.col("my_rating").between(*VIEWER_RATING_SCALE),
        "bad_flag": F.col("cinema_flag").isNull() | F.col("first_watch_flag").isNull(),
        "wrong_type": F.col("title_type").isin(*TELEVISION_TYPES),
    }


def _build_series_rules(as_of: date) -> dict[str, Column]:
    start = F.col("start_date")
    end = F.col("end_date")
    season = F.col("season")
    is_unmatched_season = season.isNotNull() & F.col("season_known").isNull()
    return _build_id_rules() | {
        "missing_date": start.isNull(),
        "future_date": F.greatest(start, end) > as_of,
        "wrong_type": ~F.col("title_type").isin(*SERIES_TYPES),
        "end_before_start": end < start,
        "missing_season": season.isNull(),
        "unknown_season": F.col("title_known") & is_unmatched_season,
        "progress_conflict": end.isNull() == F.col("latest_episode").isNull(),
    }


def _evaluate_rules(entries: DataFrame, rules: dict[str, Column]) -> DataFrame:
    rule_results = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    violations = entries.withColumn("rule_name", F.explode(rule_results)).dropna(
        subset="rule_name"
    )
    return violations.select("type", "entry_id", "viewer_id", "rule_name")


def find_rule_violations(
    films: DataFrame, series: DataFrame, catalog: Catalog, as_of: date
) -> DataFrame:
    """Return one row per cleaned entry and violated rule. A rule that evaluates to null passes."""
    titles = catalog.titles.select(
        "imdb_title_id", "title_type", F.lit(True).alias("title_known")
    )
    seasons = catalog.episodes.select(
        "imdb_title_id",
        F.col("imdb_season").alias("season"),
        F.lit(True).alias("season_known"),
    ).distinct()
    films = skew_safe_join(films, titles, "imdb_title_id", "left")
    series = skew_safe_join(series, titles, "imdb_title_id", "left")
    series = skew_safe_join(series, seasons, ["imdb_title_id", "season"], "left")
    return _evaluate_rules(films, _build_film_rules(as_of)).unionByName(
        _evaluate_rules(series, _build_series_rules(as_of))
    )


def find_duplicate_entries(entries: DataFrame) -> DataFrame:
    """Return entries with the same viewer, title, day and season as an earlier entry.

    ``entries`` contains both logs. ``kept_entry_id`` is the first entry in each duplicate group and
    is included in ``copies``. Entries without a title id or date are never treated as duplicates.
    """
    dedup_keys = ["type", "viewer_id", "imdb_title_id", "day", "season"]
    dated_entries = entries.withColumn("day", F.coalesce("watch_date", "start_date"))
    dated_entries = dated_entries.dropna(subset=["imdb_title_id", "day"])
    duplicate_groups = (
        dated_entries.groupBy(dedup_keys)
        .agg(F.min("entry_id").alias("kept_entry_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        skew_safe_join(
            dated_entries, duplicate_groups, dedup_keys, null_safe=["season"]
        )
        .filter(F.col("entry_id") != F.col("kept_entry_id"))
        .select(
            "type", "entry_id", "viewer_id", "imdb_title_id", "kept_entry_id", "copies"
        )
    )


def sequence_rewatches(films: DataFrame) -> DataFrame:
    """Number dated viewings per viewer and film, adding the previous rating and the gap in days.

    ``first_watch_conflict`` is true if an entry is flagged as a first watch but the viewer logged
    the same film on an earlier day.
    """
    dated_films = films.dropna(subset=["imdb_title_id", "watch_date"]).drop("name")
    sequenced = add_group_sequence(
        dated_films,
        ["viewer_id", "imdb_title_id"],
        ["watch_date", "entry_id"],
        carry=["my_rating"],
    )
    has_conflict = F.col("first_watch_flag") & (
        F.col("first.watch_date") < F.col("watch_date")
    )
    return sequenced.select(
        "entry_id",
        "viewer_id",
        "imdb_title_id",
        "watch_date",
        F.col("position").alias("viewing_number"),
        F.datediff("watch_date", "previous.watch_date").alias("days_since_previous"),
        F.col("previous.my_rating").alias("previous_rating"),
        F.coalesce(has_conflict, F.lit(False)).alias("first_watch_conflict"),
    )
