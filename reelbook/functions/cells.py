"""Parse raw text cells into typed values. Malformed input returns null instead of raising.

Each function takes the name of a string column. Most query plans call these dozens of times, so
they are written as single SQL expressions to minimise Python-to-JVM round trips.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers used in the catalogue dumps.
_MISSING_TOKENS = r"('', 'NA', r'\N', ' ')"

_INTEGER_PATTERN = r"r'\A *[+-]?[0-9]+ *\z'"
_DECIMAL_PATTERN = r"r'\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z'"


def sheet_text(cell: str) -> Column:
    """Trim a manually entered cell, returning null if it is blank."""
    return F.expr(f"CASE WHEN trim({cell}) != '' THEN trim({cell}) END")


def verbatim_text(cell: str) -> Column:
    """Return a dump cell unchanged, or null if it is a null marker."""
    return F.expr(f"CASE WHEN {cell} NOT IN {_MISSING_TOKENS} THEN {cell} END")


def dump_text(cell: str) -> Column:
    """Trim a dump cell, returning null if the trimmed value is a null marker."""
    return verbatim_text(f"trim({cell})")


def whole_number(cell: str) -> Column:
    """Parse an optionally signed int, returning null for ``22.5``, ``90 min`` or on overflow."""
    return F.expr(
        f"CASE WHEN {cell} RLIKE {_INTEGER_PATTERN} THEN try_cast({cell} AS int) END"
    )


def decimal_number(cell: str) -> Column:
    """Parse decimal notation as a finite double; null for ``7,5``, ``NaN`` or ``1e999``."""
    number = f"try_cast({cell} AS double)"
    is_finite = f"abs({number}) < double('inf')"
    return F.expr(
        f"CASE WHEN {cell} RLIKE {_DECIMAL_PATTERN} AND {is_finite} THEN {number} END"
    )


def truncated_number(cell: str) -> Column:
    """Parse a decimal and truncate toward zero (``2.7`` becomes 2); null on int overflow."""
    return decimal_number(cell).try_cast("int")


def yes_flag(cell: str) -> Column:
    """Parse ``Yes`` as true, a blank cell as false and any other text as null (unknown)."""
    return F.expr(
        f"CASE coalesce(trim({cell}), '') WHEN 'Yes' THEN true WHEN '' THEN false END"
    )


def list_pieces(cell: str) -> Column:
    """Split a comma-separated list without trimming its items, ignoring one trailing comma."""
    return F.expr(rf"split(regexp_replace({cell}, r',\z', ''), ',')")


def filled_pieces(cell: str) -> Column:
    """Split a comma-separated list into distinct non-empty items; null becomes an empty array."""
    return F.expr(f"array_distinct(array_remove(split(coalesce({cell}, ''), ','), ''))")
