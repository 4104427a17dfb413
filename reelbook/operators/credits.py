"""Build director, writer and cast credits per catalogue item, viewing, and film or series."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.cells import list_pieces
from reelbook.functions.measures import total
from reelbook.operators.catalog import Catalog
from reelbook.operators.skew import DEFAULT_FAN_OUT, fan_out_join, skew_safe_join
from reelbook.schemas import CAST, CREWLIST_COLUMNS, DIRECTOR, WRITER
from reelbook.sources.scratch import Staged, stage

ROLES = (DIRECTOR, WRITER, CAST)
# This many credits, including crew names, take about 100 MB as a broadcast hash table.
MAX_BROADCAST_CREDITS = 500_000


def get_item_credits(catalog: Catalog, roles: Sequence[str] = ROLES) -> DataFrame:
    """Return one row (``imdb_id``, ``crew_type``, ``crew_id``) per credit in ``roles``.

    Duplicates are kept. A null director or writer list produces one row with a null ``crew_id``,
    meaning that the role was filled by an unknown person.
    """
    # Use a literal for unrequested roles so their columns are pruned from upstream scans and joins.
    directors = "director_ids" if DIRECTOR in roles else F.lit("")
    writers = "writer_ids" if WRITER in roles else F.lit("")
    ids_by_role = F.stack(F.lit(2), F.lit(DIRECTOR), directors, F.lit(WRITER), writers)
    crew = catalog.crew.select("imdb_id", ids_by_role.alias("crew_type", "ids")).select(
        "imdb_id", "crew_type", F.explode_outer(list_pieces("ids")).alias("crew_id")
    )
    cast = catalog.cast.select(
        "imdb_id", F.lit(CAST).alias("crew_type"), F.col("cast_id").alias("crew_id")
    )
    return crew.unionByName(cast).filter(F.col("crew_type").isin(*roles))


def get_person_credits(catalog: Catalog) -> DataFrame:
    """Return the ``get_item_credits`` rows whose ``crew_id`` is neither null nor empty."""
    return get_item_credits(catalog).filter(F.col("crew_id") != "")


def add_crew_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``crew_name`` by joining on ``crew_id``; unmatched ids get null."""
    return skew_safe_join(df, names, "crew_id", "left")


def filter_watched_credits(catalog: Catalog, watchlist: DataFrame) -> Catalog:
    """Filter the catalogue's crew and cast tables to watched items.

    This costs one scan of ``imdb_id`` from a stored Watchlist or ``get_watched_item_ids``, but
    avoids exploding credits and joining crew names for unwatched items.
    """
    watched_ids = watchlist.select("imdb_id").distinct()
    return replace(
        catalog,
        crew=skew_safe_join(catalog.crew, watched_ids, "imdb_id", "left_semi"),
        cast=skew_safe_join(catalog.cast, watched_ids, "imdb_id", "left_semi"),
    )


def join_credits(
    watchlist: DataFrame,
    credits: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_CREDITS,
    listed_in: str | None = None,
) -> DataFrame:
    """Join viewings to their credits on ``imdb_id``.

    The credits are counted and, if small enough, broadcast to avoid shuffling the viewings.
    Otherwise a shuffle join with salted hot keys is used. Each row counts as one credit, unless
    ``listed_in`` names an array column of credits.
    """
    credits_per_row, fan_out = (
        (F.size(listed_in), 1) if listed_in else (F.lit(1), DEFAULT_FAN_OUT)
    )
    staged_credits = Staged(credits, credits=total(credits_per_row))
    if staged_credits.measures["credits"] <= max_broadcast_rows:
        return watchlist.join(F.broadcast(staged_credits.rows), "imdb_id")
    return fan_out_join(
        watchlist, staged_credits.rows, ["imdb_id"], "entry_id", fan_out=fan_out
    )


def build_crewlist(
    watchlist: DataFrame | Callable[[DataFrame], DataFrame],
    catalog: Catalog,
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Return one row per viewing and credit of the watched item, keeping duplicates of either.

    Episodes have their own credits and do not inherit those of the series. The three roles are
    unioned and joined to crew names on the catalogue side, so the viewings need only one join.
    Filter the catalogue with ``filter_watched_credits`` first.

    If the Watchlist has not been built yet, prefer passing a function that builds it from its
    ``item_rows`` (see ``build_watchlist``). This joins the credits without shuffling any viewings.
    """
    credits = add_crew_names(get_item_credits(catalog, roles), catalog.names)
    joined = (
        watchlist(stage(credits))
        if callable(watchlist)
        else join_credits(watchlist, credits)
    )
    return joined.select(*CREWLIST_COLUMNS)


def get_work_credits(catalog: Catalog) -> DataFrame:
    """Return person credits with a ``work_id``: the series id for episodes, else the item id."""
    parents = catalog.episodes.select(
        F.col("imdb_episode_id").alias("imdb_id"), "imdb_title_id"
    )
    return skew_safe_join(
        get_person_credits(catalog), parents, "imdb_id", "left"
    ).select(
        F.coalesce("imdb_title_id", "imdb_id").alias("work_id"),
        "crew_id",
        "crew_type",
        "imdb_id",
    )


def work_credits(catalog: Catalog) -> DataFrame:
    """Build filmographies: one row per work, person and role, counting the credited ``items``."""
    filmography = (
        get_work_credits(catalog)
        .groupBy("work_id", "crew_id", "crew_type")
        .agg(F.count_distinct("imdb_id").alias("items"))
    )
    with_names = add_crew_names(filmography, catalog.names)
    return with_names.select("work_id", "crew_id", "crew_type", "crew_name", "items")
