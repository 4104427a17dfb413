"""Viewer preference reports: genres, release decades, rating gaps and companions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.cells import filled_pieces
from reelbook.functions.measures import (
    PUBLIC_RATING_SCALE,
    pooled_mean_rating,
    rating_subtotals,
    total,
    valid_rating,
)
from reelbook.operators.skew import (
    skew_safe_join,
    repartition_by_workload,
    compute_tasks_and_salts,
)
from reelbook.schemas import FILM, SERIES

UNKNOWN_GENRE = "Unknown"

# A correlation this close to zero is floating-point noise.
_CORRELATION_EPSILON = 1e-9


def compute_genre_shares(watchlist: DataFrame) -> DataFrame:
    """Return each viewer's viewings, minutes, share of viewings and mean rating per genre.

    A viewing counts fully under each of its genres, so shares may add up to more than 1.
    """
    genre_list_totals = watchlist.groupBy("viewer_id", "genres").agg(
        F.count("*").alias("viewings"),
        total("runtime").alias("minutes"),
        *rating_subtotals(),
    )
    parsed_genres = F.col("listed")
    genres = F.when(F.size(parsed_genres) > 0, parsed_genres).otherwise(
        F.array(F.lit(UNKNOWN_GENRE))
    )
    # Append a null genre so the same aggregation also produces the viewer's total.
    genres_with_total = F.array_append(genres, F.lit(None).cast("string"))
    total_viewings = F.max("viewings").over(Window.partitionBy("viewer_id"))
    return (
        genre_list_totals.withColumn("listed", filled_pieces("genres"))
        .withColumn("genre", F.explode(genres_with_total))
        .groupBy("viewer_id", "genre")
        .agg(
            F.sum("viewings").alias("viewings"),
            F.sum("minutes").alias("minutes"),
            pooled_mean_rating().alias("mean_rating"),
        )
        .withColumn("share", F.col("viewings") / total_viewings)
        .dropna(subset="genre")
        .select("viewer_id", "genre", "viewings", "minutes", "share", "mean_rating")
    )


def compute_decade_mix(watchlist: DataFrame) -> DataFrame:
    """Return watch time and median years since release per viewer and release decade.

    Age at viewing has low cardinality, so the exact median is computed from pre-aggregated counts
    per age instead of individual viewings.
    """
    release_year = F.col("release_year").cast("long")
    decade = (
        (release_year - F.pmod(release_year, 10))
        .try_cast("int")
        .alias("release_decade")
    )
    age = (F.year("watch_date") - release_year).alias("age")
    age_totals = (
        watchlist.dropna(subset="release_year")
        .groupBy("viewer_id", decade, age)
        .agg(
            F.count("*").alias("viewings"),
            total(F.when(F.col("type") == FILM, F.col("runtime"))).alias(
                "film_minutes"
            ),
            total(F.when(F.col("type") == SERIES, F.col("runtime"))).alias(
                "series_minutes"
            ),
        )
    )
    return age_totals.groupBy("viewer_id", "release_decade").agg(
        *(
            F.sum(name).alias(name)
            for name in ("viewings", "film_minutes", "series_minutes")
        ),
        F.percentile("age", 0.5, F.col("viewings")).alias("median_age"),
    )


def compute_rating_gaps(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare each viewer's latest film ratings, doubled to a 10-point scale, with public ratings.

    Entries are first counted and repartitioned to bound the number of rows each task sorts. They
    are repartitioned by salted viewer key before the final aggregation; otherwise every task would
    hold aggregation buffers for all viewers.
    """
    public_ratings = ratings.filter(
        F.col("imdb_rating").between(*PUBLIC_RATING_SCALE)
    ).select(
        F.col("imdb_id").alias("imdb_title_id"), F.col("imdb_rating").alias("public")
    )
    viewer_rating = F.col("own")
    public_rating = F.col("public")
    both_have_variance = (F.min(viewer_rating) < F.max(viewer_rating)) & (
        F.min(public_rating) < F.max(public_rating)
    )
    pearson = F.try_divide(
        F.covar_pop(viewer_rating, public_rating),
        F.stddev_pop(viewer_rating) * F.stddev_pop(public_rating),
    )
    correlation = F.when(F.abs(pearson) <= _CORRELATION_EPSILON, 0.0).otherwise(pearson)
    key_cols = ("viewer_id", "imdb_title_id")
    num_entries = films.count()
    latest_ratings = (
        repartition_by_workload(
            films.filter(valid_rating().isNotNull()), *key_cols, work=num_entries
        )
        .groupBy(*key_cols)
        .agg(
            (2 * F.max_by("my_rating", F.struct("watch_date", "entry_id"))).alias("own")
        )
    )
    joined_ratings = skew_safe_join(latest_ratings, public_ratings, "imdb_title_id")
    num_partitions, num_salts = compute_tasks_and_salts(
        films.withColumn("work", F.lit(1)), ["viewer_id"]
    )
    return (
        joined_ratings.repartition(
            num_partitions, "viewer_id", F.pmod(F.xxhash64("imdb_title_id"), num_salts)
        )
        .groupBy("viewer_id")
        .agg(
            F.count("*").alias("films"),
            F.avg(viewer_rating).alias("mean_own"),
            F.avg(public_rating).alias("mean_public"),
            F.avg(F.abs(viewer_rating - public_rating)).alias("mean_abs_gap"),
            F.count_if(viewer_rating > public_rating).alias("above"),
            F.count_if(viewer_rating < public_rating).alias("below"),
            F.when(both_have_variance, correlation).alias("correlation"),
        )
    )


def compute_companion_stats(film_log: DataFrame, series_log: DataFrame) -> DataFrame:
    """Return entry counts, mean film rating and latest date per viewer and companion.

    Companion names come from the raw logs and are delimited by commas or ``&``. Matching is
    case-insensitive but accent-sensitive.
    """
    film_entries = film_log.select(
        "viewer_id",
        "watched_with",
        F.lit(True).alias("is_film"),
        F.col("watch_date").alias("day"),
        "rating",
    )
    season_entries = series_log.select(
        "viewer_id",
        "watched_with",
        F.lit(False).alias("is_film"),
        F.col("start_date").alias("day"),
    )
    trimmed_names = F.regexp_extract_all(
        F.lower("watched_with"), F.lit("[^,& ]([^,&]*[^,& ])?"), 0
    )
    return (
        film_entries.unionByName(season_entries, allowMissingColumns=True)
        .withColumn("companion", F.explode(F.array_distinct(trimmed_names)))
        .groupBy("viewer_id", "companion")
        .agg(
            F.count_if("is_film").alias("film_entries"),
            F.count_if(~F.col("is_film")).alias("season_entries"),
            F.avg(valid_rating("rating")).alias("mean_rating"),
            F.max("day").alias("last_date"),
        )
    )
