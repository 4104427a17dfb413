"""Reports on the directors, writers and cast of watched titles.

These reports join viewings to credits directly instead of reading the Crewlist, so credits are
deduplicated on the small side of the join and names are looked up only for the final rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.cells import filled_pieces
from reelbook.functions.measures import pooled_mean_rating, rating_subtotals, total
from reelbook.operators.catalog import Catalog
from reelbook.operators.credits import (
    ROLES,
    filter_watched_credits,
    get_person_credits,
    join_credits,
    add_crew_names,
)
from reelbook.operators.ordering import number_rows
from reelbook.operators.skew import (
    DEFAULT_FAN_OUT,
    fan_out_join,
    skew_safe_join,
    repartition_by_workload,
    compute_tasks_and_salts,
    top_n_per_group,
)
from reelbook.schemas import CAST, DIRECTOR
from reelbook.sources.scratch import Staged, stage

_PAIR_KEY = ("director_id", "cast_id")
# Items with more credits than this are split across multiple arrays.
_CREDITS_PER_LIST = 1000


def _build_credit_lists(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Collect each item's distinct ``credits`` as integers that encode ``person`` and role."""
    role_index = F.array_position(F.lit(list(ROLES)), F.col("crew_type")) - 1
    credit_rank = F.dense_rank().over(Window.partitionBy("imdb_id").orderBy("credit"))
    return (
        skew_safe_join(credits, people, "crew_id", "left")
        .select("imdb_id", (F.col("person") * len(ROLES) + role_index).alias("credit"))
        .withColumn("list", F.ceil(credit_rank / _CREDITS_PER_LIST))
        .groupBy("imdb_id", "list")
        .agg(F.collect_set("credit").alias("credits"))
        .drop("list")
    )


def _explode_credits_by_viewer(
    watchlist: DataFrame, credit_lists: DataFrame
) -> DataFrame:
    """Return one row per viewing and ``credit``, partitioned by viewer and salt (``lane``).

    Credit arrays are exploded after the shuffle to reduce shuffle size. For skewed viewers with too
    much data for one task, they are exploded before the shuffle and salted by credit instead.
    """
    viewing_columns = ("viewer_id", "imdb_title_id", "runtime", "my_rating")
    viewings = stage(watchlist.select(*viewing_columns, "imdb_id", "entry_id"))
    num_partitions, num_salts = compute_tasks_and_salts(
        viewings.withColumn("work", F.lit(DEFAULT_FAN_OUT)), ["viewer_id"]
    )
    exploded_credit = F.col("single")
    credits = F.col("credits")
    return (
        join_credits(viewings, credit_lists, listed_in="credits")
        .withColumn("lanes", num_salts)
        .withColumn("single", F.explode_outer(F.when(F.col("lanes") > 1, credits)))
        .select(
            *viewing_columns,
            F.pmod(F.xxhash64(exploded_credit), "lanes").alias("lane"),
            F.when(exploded_credit.isNull(), credits)
            .otherwise(F.array(exploded_credit))
            .alias("credits"),
        )
        .repartition(num_partitions, "viewer_id", "lane")
        .select(*viewing_columns, "lane", F.explode(credits).alias("credit"))
    )


def rank_most_watched_people(
    watchlist: DataFrame, catalog: Catalog, places: int = 10
) -> DataFrame:
    """Rank each viewer's top directors, writers and cast members by minutes, then by viewings.

    The ``person`` surrogate key is assigned in ``crew_id`` order, so it breaks ties the same way.
    """
    credits = get_person_credits(catalog)
    people = number_rows(credits.select("crew_id").distinct(), ["crew_id"], "person")
    group_keys = ["viewer_id", "lane", "credit"]
    totals = (
        _explode_credits_by_viewer(watchlist, _build_credit_lists(credits, people))
        .groupBy(*group_keys, "imdb_title_id")
        .agg(
            F.count("*").alias("viewings"),
            total("runtime").alias("minutes"),
            *rating_subtotals(),
        )
        .groupBy(group_keys)
        .agg(
            F.sum("viewings").alias("viewings"),
            F.count("imdb_title_id").alias("titles"),
            F.sum("minutes").alias("minutes"),
            pooled_mean_rating().alias("mean_rating"),
        )
        .withColumn("role", (F.col("credit") % len(ROLES)).cast("int"))
        .withColumn("person", F.expr(f"credit div {len(ROLES)}"))
    )
    sort_order = [F.desc("minutes"), F.desc("viewings"), "person"]
    ranked = top_n_per_group(totals, ["viewer_id", "role"], sort_order, places)
    return skew_safe_join(
        ranked, add_crew_names(people, catalog.names), "person", "left"
    ).select(
        "viewer_id",
        F.lit(list(ROLES))[F.col("role")].alias("crew_type"),
        "place",
        "crew_id",
        "crew_name",
        "viewings",
        "titles",
        "minutes",
        "mean_rating",
    )


def _filter_recurring_credits(
    credits: DataFrame, crew_type: str, id_column: str
) -> DataFrame:
    """Return the ``crew_type`` credits of people with at least two credits in that role."""
    role_credits = credits.filter(F.col("crew_type") == crew_type)
    role_credits = role_credits.select("imdb_id", F.col("crew_id").alias(id_column))
    recurring_people = (
        role_credits.groupBy(id_column).count().filter(F.col("count") >= 2)
    )
    return skew_safe_join(role_credits, recurring_people, id_column, "left_semi")


def _find_shared_items(credits: DataFrame) -> DataFrame:
    """Return one row per director-cast pair and shared item, for pairs with two or more ``items``."""
    directors = _filter_recurring_credits(credits, DIRECTOR, "director_id")
    cast = _filter_recurring_credits(credits, CAST, "cast_id")
    is_director = F.col("crew_type") == DIRECTOR
    pair_count = F.count_if(is_director) * F.count_if(~is_director)
    join_sizes = credits.groupBy("imdb_id").agg(pair_count.alias("work"))
    pairs = fan_out_join(cast, directors, ["imdb_id"], "cast_id", sizes=join_sizes)
    with Staged(pairs.filter(F.col("director_id") != F.col("cast_id"))) as staged_pairs:
        item_counts = staged_pairs.rows.groupBy(*_PAIR_KEY).agg(
            F.count("*").alias("items")
        )
        return stage(
            skew_safe_join(
                staged_pairs.rows, item_counts.filter(F.col("items") >= 2), _PAIR_KEY
            )
        )


def find_director_cast_pairs(watchlist: DataFrame, catalog: Catalog) -> DataFrame:
    """Find directors and cast members who share at least two watched films or episodes.

    The Watchlist is scanned once and aggregated to one row per item and viewer. Pairs are generated
    from the catalogue, and only recurring pairs are then joined to viewers.
    """
    viewer_items = stage(
        watchlist.groupBy("imdb_id", "imdb_title_id", "viewer_id").count()
    )
    item_stats = stage(
        viewer_items.groupBy("imdb_id", "imdb_title_id").agg(
            F.sum("count").alias("viewings"), F.count("*").alias("work")
        )
    )
    credits = get_person_credits(filter_watched_credits(catalog, item_stats))
    with Staged(
        credits.filter(F.col("crew_type").isin(DIRECTOR, CAST)).distinct()
    ) as staged_credits:
        shared_items = _find_shared_items(staged_credits.rows)

    shared_item_stats = skew_safe_join(shared_items, item_stats, "imdb_id")
    pair_totals = shared_item_stats.groupBy(*_PAIR_KEY, "items").agg(
        F.count_distinct("imdb_title_id").alias("titles"),
        F.sum("viewings").alias("viewings"),
    )
    viewer_counts = (
        fan_out_join(
            viewer_items,
            shared_items,
            ["imdb_id"],
            "viewer_id",
            sizes=shared_item_stats,
        )
        .groupBy(*_PAIR_KEY)
        .agg(F.count_distinct("viewer_id").alias("viewers"))
    )
    return pair_totals.join(viewer_counts, list(_PAIR_KEY))


def compute_filmography_coverage(films: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the share of movies watched and the top-rated unwatched one per viewer and director.

    Only pairs with at least two watched movies are included. Each director's movies get consecutive
    row numbers (``slot``) by descending rating. The top-rated unwatched movie is the first gap in
    the viewer's watched slots, which avoids joining viewers to entire filmographies.
    """
    movies = catalog.titles.filter(F.col("title_type") == "movie")
    director_movies = (
        catalog.crew.join(movies, F.col("imdb_id") == F.col("imdb_title_id"))
        .join(catalog.ratings, "imdb_id", "left")
        .withColumn("director_id", F.explode(filled_pieces("director_ids")))
        .select("director_id", "imdb_title_id", "imdb_rating")
    )
    sort_order = ["director_id", F.desc_nulls_last("imdb_rating"), "imdb_title_id"]
    ranked_movies = number_rows(director_movies, sort_order, "slot").drop("imdb_rating")
    director_stats = ranked_movies.groupBy("director_id").agg(
        F.min("slot").alias("first_slot"), F.count("*").alias("films")
    )

    eligible_movies = skew_safe_join(
        ranked_movies, director_stats.filter(F.col("films") >= 2), "director_id"
    )
    group_keys = ["viewer_id", "director_id"]
    entry_count = films.count()
    viewer_titles = films.select("viewer_id", "imdb_title_id")
    watched = repartition_by_workload(
        viewer_titles, *viewer_titles.columns, work=entry_count
    ).distinct()
    first_slot = F.col("first_slot")
    watched_offset = (
        F.dense_rank().over(Window.partitionBy(*group_keys).orderBy("slot")) - 1
    )
    progress = (
        repartition_by_workload(
            skew_safe_join(watched, eligible_movies, "imdb_title_id"),
            *group_keys,
            work=entry_count,
        )
        .withColumn("in_run", F.col("slot") == first_slot + watched_offset)
        .groupBy(*group_keys, "films", first_slot)
        .agg(
            F.count("*").alias("seen"),
            (first_slot + F.count_if("in_run")).alias("slot"),
        )
        .filter(F.col("seen") >= 2)
    )
    return skew_safe_join(
        progress, ranked_movies, ["director_id", "slot"], "left"
    ).select(
        "viewer_id",
        "director_id",
        "seen",
        "films",
        (F.col("seen") / F.col("films")).alias("coverage"),
        F.col("imdb_title_id").alias("next_title_id"),
    )
