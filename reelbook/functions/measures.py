"""Aggregate expressions and period labels shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEWER_RATING_SCALE = (1, 5)
PUBLIC_RATING_SCALE = (1, 10)


def strict_max(column: str) -> Column:
    """Return the group maximum, or null if any value is null, as the true maximum is unknown."""
    return F.when(F.count(column) == F.count("*"), F.max(column))


def total(values: Column | str) -> Column:
    """Sum the values, treating nulls as 0. An all-null group returns 0."""
    return F.coalesce(F.sum(values), F.lit(0))


def valid_rating(column: str = "my_rating") -> Column:
    """Return the viewer's rating, or null if it is out of range."""
    return F.when(F.col(column).between(*VIEWER_RATING_SCALE), F.col(column))


def valid_public_rating() -> Column:
    """Return the public rating, or null if it is out of range."""
    return F.when(
        F.col("imdb_rating").between(*PUBLIC_RATING_SCALE), F.col("imdb_rating")
    )


def rating_subtotals() -> list[Column]:
    """Return partial aggregates ``rating_sum`` and ``rating_count`` for ``pooled_mean_rating``."""
    rating = valid_rating()
    return [F.sum(rating).alias("rating_sum"), F.count(rating).alias("rating_count")]


def pooled_mean_rating() -> Column:
    """Compute the mean valid rating across groups pre-aggregated with ``rating_subtotals``."""
    return F.try_divide(F.sum("rating_sum"), F.sum("rating_count"))


def period_labels(date_col: Column) -> Column:
    """Return a date's rollup labels: ``all``, then its year and month, or ``undated`` if null."""
    year = F.date_format(date_col, "yyyy")
    month = F.date_format(date_col, "yyyy-MM")
    labels = F.array(F.lit("all"), year, month)
    return F.when(date_col.isNotNull(), labels).otherwise(
        F.array(F.lit("all"), F.lit("undated"))
    )
