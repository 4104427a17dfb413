"""Helpers for inspecting a plan's shuffles when no table is small enough to broadcast."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
_EXCHANGE_PATTERN = r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*plan_id=(\d+)"


def get_shuffle_columns(df: DataFrame) -> dict[str, set[str]]:
    """Return the input columns of each shuffle exchange, keyed by its plan ID."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchanges = re.findall(_EXCHANGE_PATTERN, plan.getvalue())
    return {
        plan_id: set(re.findall(r"(\w+)#", columns)) for columns, plan_id in exchanges
    }


def count_shuffles_with_columns(shuffles: dict[str, set[str]], *columns: str) -> int:
    """Count the shuffles that include all the given columns."""
    return sum(
        shuffle_columns.issuperset(columns) for shuffle_columns in shuffles.values()
    )
