"""Graph analytics queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.dataset import Dataset
from reelbook.graph import audiences, collaborations, communities, households


def _load_credit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Dataset.from_parquet(spark, data_dir).catalog("episodes", "crew", "cast")
    return collaborations.build_credit_links(catalog)


def _load_seen_films(dataset: Dataset) -> DataFrame:
    return audiences.seen_films(dataset.films(), dataset.part("titles"))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all credited people into connected components linked by shared films and series."""
    return collaborations.networks(_load_credit_links(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's distance, in shared works, from the most prolific person."""
    return collaborations.compute_degrees_of_separation(
        _load_credit_links(spark, data_dir)
    )


def people_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each director, writer and cast member in the credits graph."""
    return collaborations.pagerank(_load_credit_links(spark, data_dir))


def co_watched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film, return the ten films with the most similar audiences."""
    return audiences.nearest_audiences(
        _load_seen_films(Dataset.from_parquet(spark, data_dir))
    )


def similar_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of viewers with similar viewing histories, such as members of one household."""
    return households.similar_pairs(
        _load_seen_films(Dataset.from_parquet(spark, data_dir))
    )


def film_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster watched films into communities with shared audiences."""
    dataset = Dataset.from_parquet(spark, data_dir)
    return communities.audience_communities(
        _load_seen_films(dataset), dataset.part("titles")
    )
