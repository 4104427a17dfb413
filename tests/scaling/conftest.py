import pytest
from pyspark.sql import DataFrameWriter

from tests.scaling.shuffles import NO_BROADCAST_CONFIG, get_shuffle_columns


@pytest.fixture
def shuffles(monkeypatch, configure, written_plans) -> dict[str, set[str]]:
    """Disable automatic broadcast joins and record the shuffles of every DataFrame written."""
    configure(NO_BROADCAST_CONFIG)
    recorded_shuffles = {}
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df) -> None:
        recorded_shuffles.update(get_shuffle_columns(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return recorded_shuffles
