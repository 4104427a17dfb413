"""Incrementally append to the Watchlist from streams of film and season entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelbook.operators.catalog import Catalog, prune_catalog
from reelbook.operators.logs import all_entries, clean_films, clean_series
from reelbook.operators.viewings import build_watchlist
from reelbook.schemas import FILM, SERIES
from reelbook.settings import Settings
from reelbook.sources.store import StoredTable
from reelbook.streaming.runner import StreamOutput


def start_watchlist(
    film_log: DataFrame,
    series_log: DataFrame,
    catalog: Catalog,
    settings: Settings,
    output: StreamOutput,
) -> StreamingQuery:
    """Start a query that appends each entry's viewings. Entries are independent, so it is stateless.

    ``settings`` apply only to a new Watchlist. A restart reuses the settings stored with the
    existing table, so that all its rows are estimated consistently.
    """
    result_table = output.table(film_log.sparkSession)
    if result_table.exists:
        settings = Settings.from_record(result_table.properties)

    def append_batch(
        watchlist: StoredTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        films_df, series_df = (
            batch_df.filter(F.col("type") == kind) for kind in (FILM, SERIES)
        )
        viewings_df = build_watchlist(
            films_df, series_df, prune_catalog(catalog, batch_df), settings
        )
        watchlist.append(viewings_df, batch_id=batch_id, **settings.to_record())

    entries_df = all_entries(
        clean_films(film_log), clean_series(series_log, settings.as_of)
    )
    return output.start(entries_df, output.table, append_batch)
