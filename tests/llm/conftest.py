import re

import pytest
from pyspark.cloudpickle import Pickler

from tests.comparison import CROSS_JOINS


@pytest.fixture
def slow_nodes() -> tuple[str, ...]:
    """Forbid only cross joins, since most corpus operators process Arrow batches in Python."""
    return CROSS_JOINS


@pytest.fixture(autouse=True)
def executors_without_the_library(monkeypatch):
    """Fail any test whose tasks would import a library module that is not shipped to executors."""
    original_reducer = Pickler.reducer_override

    def checked_reducer(pickler, obj):
        assert not re.match(
            r"reelbook(?!\.llm)", str(getattr(obj, "__module__", ""))
        ), obj
        return original_reducer(pickler, obj)

    monkeypatch.setattr(Pickler, "reducer_override", checked_reducer)
