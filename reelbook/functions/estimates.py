"""Estimate episode-level values from season-level log entries.

Division uses exact half-even rounding. A null operand, division by zero or overflow returns null.
Results are not clamped: episode 0 falls before the start date, and seasons beyond the last known
one are extrapolated.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINISERIES = "tvMiniSeries"

_EPOCH = date(1970, 1, 1)
_EPOCH_DAY_RANGE = ((date.min - _EPOCH).days, (date.max - _EPOCH).days)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Round ``dividend / divisor`` to the nearest integer, with ties to even."""
    dividend = dividend.cast("long")
    divisor = divisor.cast("long")
    quotient = integer_divide(dividend, divisor)
    rounds_away_from_zero = 2 * F.abs(dividend % divisor) + quotient.bitwiseAND(
        1
    ) > F.abs(divisor)
    sign = F.when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return F.when(
        divisor != 0, quotient + F.when(rounds_away_from_zero, sign).otherwise(0)
    )


def estimate_watch_date(
    start_date: Column,
    duration_days: Column,
    episode_number: Column,
    season_length: Column,
) -> Column:
    """Estimate an episode's watch date by linear interpolation across the season."""
    # This runs for every episode row, so the generated code must stay small. Doubles are precise
    # enough to distinguish ties from near-ties for any offset within the supported date range.
    offset_days = F.rint(
        F.try_divide((episode_number - 1.0) * duration_days, season_length - 1.0)
    )
    epoch_day = F.unix_date(start_date) + offset_days
    return F.date_from_unix_date(
        F.when(epoch_day.between(*_EPOCH_DAY_RANGE), epoch_day).cast("int")
    )


def estimate_release_year(
    start_year: Column,
    end_year: Column,
    season: Column,
    series_length: Column,
    as_of: date,
) -> Column:
    """Interpolate a season's release year between the series' start and its end or ``as_of``."""
    years_on_air = F.coalesce(end_year, F.lit(as_of.year)).cast("long") - start_year
    numerator = F.try_multiply(season.cast("long") - 1, years_on_air)
    offset_years = divide_half_even(numerator, series_length.cast("long") - 1)
    interpolated = F.try_add(start_year, offset_years)
    within_one_year = (start_year == end_year) | (series_length == 1)
    return F.when(within_one_year, start_year).otherwise(interpolated.try_cast("int"))


def episode_runtime(
    title_id: Column,
    title_type: Column,
    listed_runtime: Column,
    season_length: Column,
    exempt_ids: Sequence[str],
) -> Column:
    """Return minutes per episode. The catalogue lists total runtime for non-exempt miniseries."""
    is_total_runtime = (title_type == MINISERIES) & ~title_id.isin(list(exempt_ids))
    per_episode_runtime = divide_half_even(listed_runtime, season_length).try_cast(
        "int"
    )
    return F.when(is_total_runtime, per_episode_runtime).otherwise(listed_runtime)
