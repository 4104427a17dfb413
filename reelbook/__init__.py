"""Film and television viewing histories on Spark.

Joins manually maintained viewing logs to catalogue dumps to build two tables: the Watchlist, with
one row per film or episode watched, and the Crewlist, with the cast and crew for each viewing. The
other packages provide data quality checks, table maintenance, streaming and analytics.
"""

from reelbook.dataset import Dataset
from reelbook.operators.catalog import Catalog
from reelbook.settings import Settings
from reelbook.sources.store import StoredTable

__all__ = ["Catalog", "Dataset", "Settings", "StoredTable"]
