"""Report entry points. Each runs a query over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from reelbook import schemas
from reelbook.dataset import CREDIT_TABLES, Dataset
from reelbook.reports import people, reach, seasons, tastes, titles, watch_time
from reelbook.settings import LOG_CUTOFF_SETTINGS, Settings
from reelbook.sources.scratch import get_output_table


def _load_unrated_watchlist(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the Watchlist without public ratings, which the Watchlist reports do not need."""
    return Dataset.from_parquet(spark, data_dir).watchlist(
        settings, "titles", "episodes"
    )


def year_in_review(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return yearly totals, cinema visits, mean rating and top title by minutes for each viewer."""
    return watch_time.build_yearly_reviews(
        _load_unrated_watchlist(spark, data_dir, settings)
    )


def watch_time_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Roll up viewings, viewers and minutes by month, year and type, including a grand total."""
    return watch_time.compute_period_totals(
        _load_unrated_watchlist(spark, data_dir, settings)
    )


def daily_watch_time(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return each viewer's daily minutes, with rolling 7-day and year-to-date totals."""
    return watch_time.compute_daily_minutes(
        _load_unrated_watchlist(spark, data_dir, settings)
    )


def viewing_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return each viewer's streaks of consecutive active days."""
    return watch_time.find_streaks(_load_unrated_watchlist(spark, data_dir, settings))


def approx_watch_time_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return the approximate p50, p90 and p99 of minutes per viewer for each month."""
    return watch_time.compute_monthly_quantiles(
        _load_unrated_watchlist(spark, data_dir, settings)
    )


def genre_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return each viewer's viewings, minutes and mean rating by genre."""
    return tastes.compute_genre_shares(
        _load_unrated_watchlist(spark, data_dir, settings)
    )


def release_decade_mix(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return each viewer's film and series watch time by release decade."""
    return tastes.compute_decade_mix(_load_unrated_watchlist(spark, data_dir, settings))


def rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each viewer's film ratings with the public ratings."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return tastes.compute_rating_gaps(dataset.films(), dataset.part("ratings"))


def companion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return film and season entry counts and the mean film rating per viewer and companion."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return tastes.compute_companion_stats(
        dataset.raw(schemas.FILM_LOG), dataset.raw(schemas.SERIES_LOG)
    )


def monthly_title_chart(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return each month's top 10 films and top 10 series by viewers, with previous-month ranks."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return titles.build_monthly_chart(
        dataset.watchlist(settings, "episodes"), dataset.part("titles")
    )


def cinema_rewatch_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's mean rating for cinema vs. home and first watch vs. rewatch."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return titles.compute_ratings_by_context(dataset.films(), dataset.part("titles"))


def concurrent_seasons(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return each viewer's peak concurrent seasons and number of days with a season in progress."""
    return seasons.compute_season_overlaps(
        Dataset.from_parquet(spark, data_dir).series(settings.as_of)
    )


def binge_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of episodes watched per day for each series."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return seasons.compute_pace_quantiles(dataset.series(), dataset.part("episodes"))


def next_episode_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the furthest episode watched, next episode and remaining count per viewer and series."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return seasons.find_next_episodes(dataset.series(), dataset.part("episodes"))


def season_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewers who started each season, finished it and continued to the next."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return seasons.retention(dataset.series(), dataset.part("titles"))


def season_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trends in public episode ratings within each season and between seasons."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return seasons.compute_rating_trends(
        dataset.part("episodes"), dataset.part("ratings")
    )


def top_people(
    spark: SparkSession, data_dir: str, settings: Settings = LOG_CUTOFF_SETTINGS
) -> DataFrame:
    """Return each viewer's 10 most watched directors, writers and cast members."""
    catalog = Dataset.from_parquet(spark, data_dir).catalog(*CREDIT_TABLES)
    return people.rank_most_watched_people(
        _load_unrated_watchlist(spark, data_dir, settings), catalog
    )


def director_cast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the director and cast member pairs that repeatedly co-occur in watched titles."""
    dataset = Dataset.from_parquet(spark, data_dir)
    viewings = dataset.watchlist(LOG_CUTOFF_SETTINGS, "episodes")
    return people.find_director_cast_pairs(viewings, dataset.catalog("crew", "cast"))


def director_filmography_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filmography coverage and the top-rated unwatched film per viewer and director."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return people.compute_filmography_coverage(
        dataset.films(), dataset.catalog("titles", "ratings", "crew")
    )


def approx_title_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = LOG_CUTOFF_SETTINGS,
) -> DataFrame:
    """Write monthly sketches and estimate distinct viewers per title by month, year and overall."""
    viewings = Dataset.from_parquet(spark, data_dir).watchlist(settings, "episodes")
    sketch_table = get_output_table(spark, output_dir, "monthly_audiences")
    return reach.estimate_title_reach(
        sketch_table.replace(reach.monthly_audiences(viewings))
    )


def approx_person_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct viewers of each credited person's work."""
    dataset = Dataset.from_parquet(spark, data_dir)
    viewings = dataset.watchlist(LOG_CUTOFF_SETTINGS, "episodes")
    return reach.estimate_person_reach(viewings, dataset.catalog("crew", "cast"))
