"""Approximate distinct viewer counts using mergeable, bounded-size HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.measures import period_labels
from reelbook.operators.catalog import Catalog
from reelbook.operators.credits import get_person_credits
from reelbook.operators.skew import skew_safe_join

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _build_viewer_sketches(viewings: DataFrame, *group_cols: Column | str) -> DataFrame:
    return viewings.groupBy(*group_cols).agg(
        F.count("*").alias("viewings"),
        F.hll_sketch_agg("viewer_id", HLL_LG_CONFIG_K).alias("audience"),
    )


def _estimate_distinct_viewers() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("viewers")


def monthly_audiences(watchlist: DataFrame) -> DataFrame:
    """Return the viewing count and an HLL sketch of viewers per type, title and month."""
    valid_viewings = watchlist.dropna(subset=["imdb_title_id", "watch_date"])
    return _build_viewer_sketches(
        valid_viewings,
        "type",
        "imdb_title_id",
        F.trunc("watch_date", "month").alias("month"),
    )


def estimate_title_reach(monthly_sketches: DataFrame) -> DataFrame:
    """Return viewings and estimated distinct viewers per title by month, year and overall."""
    return (
        monthly_sketches.withColumn("period", F.explode(period_labels(F.col("month"))))
        .groupBy("type", "imdb_title_id", "period")
        .agg(F.sum("viewings").alias("viewings"), _estimate_distinct_viewers())
    )


def estimate_person_reach(watchlist: DataFrame, catalog: Catalog) -> DataFrame:
    """Return Crewlist row counts and estimated viewers per person, by role and for ``All`` roles.

    One sketch is built per film or episode and the sketches are merged per person, which avoids
    the fan-out of joining individual viewings to credits.
    """
    return (
        skew_safe_join(
            get_person_credits(catalog),
            _build_viewer_sketches(watchlist, "imdb_id"),
            "imdb_id",
        )
        .groupBy("crew_id", "crew_type")
        .agg(
            F.sum("viewings").alias("viewings"),
            F.hll_union_agg("audience").alias("audience"),
        )
        .withColumn("crew_type", F.explode(F.array("crew_type", F.lit("All"))))
        .groupBy("crew_id", "crew_type")
        .agg(F.sum("viewings").alias("credit_rows"), _estimate_distinct_viewers())
    )
