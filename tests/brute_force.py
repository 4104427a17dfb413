"""Brute-force reference implementations shared by several test modules."""

from collections import defaultdict
from collections.abc import Iterable

from reelbook.definitions import build_standalone_sql
from tests.comparison import connect_duckdb


def select(data_dir: str, dependencies: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the definitions named in ``dependencies``."""
    return (
        connect_duckdb(data_dir)
        .sql(build_standalone_sql(f"-- uses: {dependencies}\n{sql}"))
        .fetchall()
    )


def group_into_sets(pairs: Iterable[tuple]) -> dict[object, set]:
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return dict(groups)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]
