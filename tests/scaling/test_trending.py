"""Check that the trending chart sums each film's daily counts by week without another shuffle."""

from reelbook.dataset import Dataset
from reelbook.schemas import FILM_LOG
from reelbook.streaming.films import start_trending_chart
from reelbook.streaming.runner import StreamOutput, read_file_stream
from tests.scaling.shuffles import count_shuffles_with_columns


def test_daily_counts_are_repartitioned_before_weekly_aggregation(
    spark, small_dir, tmp_path, shuffles
):
    dataset = Dataset.from_parquet(spark, small_dir)
    output = StreamOutput(f"{tmp_path}/job")
    dataset.raw(FILM_LOG).write.parquet(f"{tmp_path}/inbox")
    stream_df = read_file_stream(spark, f"{tmp_path}/inbox", FILM_LOG)
    start_trending_chart(stream_df, dataset.part("titles"), output).awaitTermination()
    assert count_shuffles_with_columns(shuffles, "window_start", "entries")
    assert not count_shuffles_with_columns(
        shuffles, "window_start", "imdb_title_id", "sum"
    )
