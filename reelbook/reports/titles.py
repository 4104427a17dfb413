"""Title rankings and ratings aggregated across all viewers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.measures import valid_rating
from reelbook.operators.catalog import filter_in_catalog
from reelbook.operators.skew import skew_safe_join, top_n_per_group
from reelbook.sources.scratch import stage


def build_monthly_chart(
    watchlist: DataFrame, titles: DataFrame, places: int = 10
) -> DataFrame:
    """Return each month's top catalog films and series by viewers, with previous-month ranks.

    The previous rank can be far outside the top N. To avoid ranking a whole month in one task, it
    is computed only for the top titles, by counting the titles that ranked at or above each one.
    """
    group_cols = ["chart_month", "type"]
    monthly_counts = (
        watchlist.dropna(subset="watch_date")
        .groupBy(
            F.trunc("watch_date", "month").alias("chart_month"), "type", "imdb_title_id"
        )
        .agg(
            F.count_distinct("viewer_id").alias("viewers"),
            F.count("*").alias("viewings"),
        )
    )
    title_names = titles.select("imdb_title_id", F.col("imdb_name").alias("name"))
    sort_key = F.struct(-F.col("viewers"), -F.col("viewings"), "imdb_title_id")
    candidates = stage(skew_safe_join(monthly_counts, title_names, "imdb_title_id"))
    candidates = candidates.withColumn("standing", sort_key)
    top_titles = top_n_per_group(candidates, group_cols, ["standing"], places)

    join_keys = [*group_cols, "imdb_title_id"]
    previous_month = candidates.withColumn(
        "chart_month", F.add_months("chart_month", 1)
    )
    # Safe to broadcast: both broadcast inputs have at most ``places`` rows per type and month.
    previous_sort_keys = previous_month.join(
        F.broadcast(top_titles.select(join_keys)), join_keys, "left_semi"
    ).select(*join_keys, F.col("standing").alias("own_standing"))
    previous_ranks = (
        previous_month.select(*group_cols, "standing")
        .join(F.broadcast(previous_sort_keys), group_cols)
        .filter(F.col("standing") <= F.col("own_standing"))
        .groupBy(join_keys)
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return top_titles.join(previous_ranks, join_keys, "left").select(
        *group_cols,
        "place",
        "imdb_title_id",
        "name",
        "viewers",
        "viewings",
        "previous_place"
    )


def compute_ratings_by_context(films: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each film's mean rating for cinema vs. home and first watch vs. rewatch."""
    rating = F.col("my_rating")
    in_cinema = F.col("cinema_flag")
    is_first_watch = F.col("first_watch_flag")
    rating_stats = (
        films.filter(valid_rating().isNotNull())
        .groupBy("imdb_title_id")
        .agg(
            F.count("*").alias("ratings"),
            F.avg(rating).alias("mean_rating"),
            F.count_if(in_cinema).alias("cinema_ratings"),
            F.avg(F.when(in_cinema, rating)).alias("cinema_mean"),
            F.avg(F.when(~in_cinema, rating)).alias("home_mean"),
            F.count_if(is_first_watch).alias("first_ratings"),
            F.avg(F.when(is_first_watch, rating)).alias("first_mean"),
            F.avg(F.when(~is_first_watch, rating)).alias("rewatch_mean"),
        )
    )
    return filter_in_catalog(rating_stats, titles)
