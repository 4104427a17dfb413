"""Tests for model accuracy on held-out data, data leakage and edge-case handling."""

import random
from bisect import bisect_left
from collections import Counter
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelbook.dataset import Dataset
from reelbook.models import dropout, queries, ratings, runtimes, tastes, wrong_ids
from reelbook.models.queries import DROPOUT_DATE_RANGE, FILM_CUTOFF
from tests.brute_force import select, group_into_sets
from tests.comparison import assert_rows
from tests.tables import write_tables

KNOWN_FILMS_SQL = "clean_films SEMI JOIN typed_titles USING (imdb_title_id)"


def select_known_films(data_dir: str, columns: str, condition: str) -> list[tuple]:
    sql = f"SELECT {columns} FROM {KNOWN_FILMS_SQL} WHERE {condition}"
    return select(data_dir, "clean_films, typed_titles", sql)


@pytest.fixture
def data(spark, medium_dir) -> Dataset:
    return Dataset.from_parquet(spark, medium_dir)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_debiased_scores_match_least_squares_solution(spark, data_dir):
    viewers, films, observed = zip(
        *select_known_films(
            data_dir,
            "viewer_id, imdb_title_id, avg(my_rating)",
            "my_rating BETWEEN 1 AND 5 GROUP BY ALL",
        )
    )
    _, viewer_idx = np.unique(viewers, return_inverse=True)
    film_ids, film_idx = np.unique(films, return_inverse=True)
    deviation = np.array(observed) - mean(observed)
    film_bias = np.zeros(len(film_ids))
    for _ in range(2000):
        viewer_bias = np.bincount(viewer_idx, deviation - film_bias[film_idx]) / (
            np.bincount(viewer_idx) + 5
        )
        film_bias = np.bincount(film_idx, deviation - viewer_bias[viewer_idx]) / (
            np.bincount(film_idx) + 5
        )

    rows = sorted(queries.debiased_film_scores(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(zip(film_ids, np.bincount(film_idx)))
    means = np.bincount(film_idx, observed) / np.bincount(film_idx)
    assert [row.mean_rating for row in rows] == pytest.approx(means)
    assert [row.score for row in rows] == pytest.approx(
        mean(observed) + film_bias, abs=5e-4
    )


def rating_error_ratio(spark, data_dir: str) -> float:
    rated = select_known_films(
        data_dir,
        "entry_id, my_rating, watch_date",
        "my_rating BETWEEN 1 AND 5 AND watch_date IS NOT NULL",
    )
    train_mean = mean(rating for _, rating, day in rated if day < FILM_CUTOFF)
    rows = queries.predict_film_ratings(spark, data_dir).collect()
    held_out = sorted(
        (entry, rating) for entry, rating, day in rated if day >= FILM_CUTOFF
    )
    assert sorted((row.entry_id, row.my_rating) for row in rows) == held_out
    assert all(1 <= row.predicted_rating <= 5 for row in rows)
    mse = mean((row.predicted_rating - row.my_rating) ** 2 for row in rows)
    return (mse / mean((train_mean - row.my_rating) ** 2 for row in rows)) ** 0.5


def recommendation_lift(spark, data_dir: str) -> float:
    viewings = select_known_films(
        data_dir, "viewer_id, imdb_title_id, watch_date", "watch_date NOT NULL"
    )
    seen = group_into_sets(
        (viewer, film) for viewer, film, day in viewings if day < FILM_CUTOFF
    )
    held_out = {(viewer, film) for viewer, film, day in viewings if day >= FILM_CUTOFF}
    viewer_counts = Counter(film for films in seen.values() for film in films)
    popular = sorted(viewer_counts, key=lambda film: (-viewer_counts[film], film))

    rows = queries.recommend_films(spark, data_dir).collect()
    recs_by_viewer = group_into_sets((row.viewer_id, row[1:]) for row in rows)
    assert recs_by_viewer.keys() <= seen.keys() and len(rows) == len(set(rows))
    baseline_hits = 0
    for viewer, films in seen.items():
        baseline = [film for film in popular[: len(films) + 10] if film not in films][
            :10
        ]
        baseline_hits += sum((viewer, film) in held_out for film in baseline)
        recs = sorted(recs_by_viewer.get(viewer, []))
        assert [rank for rank, _, _ in recs] == list(range(1, len(baseline) + 1))
        assert len(
            {film for _, film, _ in recs if film in viewer_counts} - films
        ) == len(recs)
        assert all(a[2] >= b[2] for a, b in zip(recs, recs[1:]))
    hits = sum((row.viewer_id, row.imdb_title_id) in held_out for row in rows)
    return hits / max(1, baseline_hits)


def unexplained_taste(spark, data_dir: str) -> float:
    sql = """
        SELECT DISTINCT viewer_id, imdb_title_id, genres
        FROM all_entries JOIN typed_titles USING (imdb_title_id) WHERE trim(genres, ',') <> ''
    """
    watched = select(data_dir, "all_entries, typed_titles", sql)
    title_counts = Counter(viewer for viewer, _, _ in watched)
    genre_counts = Counter(
        (v, genre) for v, _, genres in watched for genre in set(genres.split(","))
    )
    genres = sorted({genre for _, genre in genre_counts} - {""})

    rows = sorted(queries.viewer_taste_clusters(spark, data_dir).collect())
    assert [row[:2] for row in rows] == sorted(
        item for item in title_counts.items() if item[1] >= 10
    )
    profiles = np.array(
        [[genre_counts[row.viewer_id, g] / row.titles for g in genres] for row in rows]
    )
    cluster_ids, labels = np.unique(
        [row.cluster_id for row in rows], return_inverse=True
    )
    assert set(cluster_ids) <= set(range(8)) and (
        len(rows) < 400 or len(cluster_ids) == 8
    )
    centroids = np.array(
        [profiles[labels == n].mean(axis=0) for n in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-7)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    return np.sum(assigned_distances**2) / np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def dropout_auc(spark, data_dir: str) -> float:
    sql = """
        SELECT entry_id, viewer_id, end_date IS NULL FROM clean_series
        WHERE start_date BETWEEN '2024-01-01' AND '2024-09-30'
    """
    rows = queries.predict_season_dropout(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        select(data_dir, "clean_series", sql)
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    positive_scores = np.array([row.probability for row in rows if row.unfinished])
    negative_scores = np.array([row.probability for row in rows if not row.unfinished])
    return (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2


def runtime_error_ratio(spark, data_dir: str) -> float:
    sql = """
        SELECT imdb_title_id, title_type, runtime FROM typed_titles
        WHERE title_type NOT IN ('tvSeries', 'tvMiniSeries', 'tvEpisode')
    """
    films = {
        film: attributes for film, *attributes in select(data_dir, "typed_titles", sql)
    }
    labelled_ids = {film for film, (_, runtime) in films.items() if (runtime or 0) > 0}
    train_ids = {film for film in labelled_ids if film[-1] not in "05"}

    rows = queries.impute_film_runtimes(spark, data_dir).collect()
    expected = [
        (film, film in labelled_ids, films[film][1])
        for film in films.keys() - train_ids
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 < row.estimated_runtime < float("inf") for row in rows)

    def get_median_runtime(title_type: str) -> float:
        type_runtimes = [
            films[film][1] for film in train_ids if films[film][0] == title_type
        ]
        return median(type_runtimes or [films[film][1] for film in train_ids])

    held_out = [row for row in rows if row.held_out]
    baseline_error = sum(
        abs(get_median_runtime(films[row.imdb_title_id][0]) - row.runtime)
        for row in held_out
    )
    return sum(abs(row.estimated_runtime - row.runtime) for row in held_out) / max(
        1, baseline_error
    )


# Accepted (min, max) per metric. Each function also validates the structure of the model's output.
METRIC_BOUNDS = {
    rating_error_ratio: (0, 0.88),
    recommendation_lift: (1.05, float("inf")),
    unexplained_taste: (0, 0.6),
    dropout_auc: (0.62, 1),
    runtime_error_ratio: (0, 0.9),
}


@pytest.mark.parametrize("measure", METRIC_BOUNDS, ids=lambda metric: metric.__name__)
def test_models_outperform_baselines(spark, medium_dir, measure):
    lower_bound, upper_bound = METRIC_BOUNDS[measure]
    assert lower_bound <= measure(spark, medium_dir) <= upper_bound


@pytest.mark.parametrize("measure", METRIC_BOUNDS, ids=lambda metric: metric.__name__)
def test_model_outputs_are_valid_on_edge_case_data(spark, awkward_dir, measure):
    assert np.isfinite(measure(spark, awkward_dir))


def test_taste_clustering_uses_all_300_genres(spark, tmp_path):
    rng = random.Random(10)
    # All viewers share the 292 most common genres, so only the eight rarest separate the clusters.
    titles = [{"tconst": "tt0", "genres": ",".join(f"Common {n}" for n in range(292))}]
    titles += [{"tconst": f"tt{n}", "genres": f"Rare {n % 8}"} for n in range(8, 168)]
    watched = [
        (viewer, film)
        for viewer in range(160)
        for film in [0, *rng.sample(range(8 + viewer % 8, 168, 8), rng.randint(10, 20))]
    ]
    film_log = [
        {"entry_id": n, "viewer_id": v, "imdb": f"tt{f}"}
        for n, (v, f) in enumerate(watched)
    ]
    data_dir = write_tables(tmp_path, {"title_basics": titles, "film_log": film_log})
    assert unexplained_taste(spark, data_dir) < 0.3


def test_runtime_estimate_uses_rare_title_type_despite_many_genres(spark, tmp_path):
    films = [("movie", 100)] * 1000 + [("short", 10)] * 5
    titles = [
        {"tconst": f"tt{n}", "title_type": title_type, "runtime_minutes": f"{minutes}"}
        | {"genres": f"Genre {n % 101}"}
        for n, (title_type, minutes) in enumerate(films)
    ]
    estimates = queries.impute_film_runtimes(
        spark, write_tables(tmp_path, {"title_basics": titles})
    )
    rows = estimates.collect()
    assert {row.runtime for row in rows} == {10, 100}
    assert all(
        row.estimated_runtime == pytest.approx(row.runtime, rel=0.05) for row in rows
    )


def test_held_out_ratings_do_not_leak_into_predictions(data):
    rating = F.col("my_rating")
    is_held_out = F.col("watch_date") >= FILM_CUTOFF
    flipped_df = data.films().withColumn(
        "my_rating", F.when(is_held_out, 6 - rating).otherwise(rating)
    )
    original_result, modified_result = (
        ratings.predict_ratings(films, data.catalog(), FILM_CUTOFF).drop("my_rating")
        for films in (data.films(), flipped_df)
    )
    assert_rows(original_result, modified_result.collect())


def test_held_out_viewings_do_not_leak_into_recommendations(data):
    train_df = (
        data.films().filter(F.col("watch_date") < FILM_CUTOFF).repartition(3, "name")
    )
    original_result, modified_result = (
        tastes.recommendations(films, data.part("titles"), FILM_CUTOFF)
        for films in (data.films(), train_df)
    )
    assert_rows(original_result, modified_result.collect())


def test_held_out_outcomes_do_not_leak_into_dropout_probabilities(data):
    is_train = F.col("start_date") < DROPOUT_DATE_RANGE[0]
    outcome_cols = ("end_date", "latest_episode", "watch_duration_days")
    masked_df = data.series().withColumns(
        {name: F.when(is_train, F.col(name)) for name in outcome_cols}
    )
    original_result, modified_result = (
        dropout.predict_dropout(series, data.catalog(), *DROPOUT_DATE_RANGE).drop(
            "unfinished"
        )
        for series in (data.series(), masked_df)
    )
    assert_rows(original_result, modified_result.collect())


def test_held_out_runtimes_do_not_leak_into_estimates(data):
    scale_factor = F.when(F.col("imdb_title_id").rlike("[05]$"), 3).otherwise(1)
    scaled_df = data.part("titles").withColumn(
        "runtime", F.col("runtime") * scale_factor
    )
    original_result, modified_result = (
        runtimes.estimate_runtimes(titles).drop("runtime")
        for titles in (data.part("titles"), scaled_df)
    )
    assert_rows(original_result, modified_result.collect())


@pytest.mark.parametrize("training_rows", [0, 1, 3])
def test_predictions_with_little_or_no_training_data(spark, tmp_path, training_rows):
    days = [
        DROPOUT_DATE_RANGE[1],
        *[DROPOUT_DATE_RANGE[0].replace(year=2020)] * training_rows,
    ]
    entries = [
        {"entry_id": n, "viewer_id": 1, "imdb": f"tt{n}"} for n in range(len(days))
    ]
    tables = {
        "film_log": [
            entry | {"watch_date": day, "rating": 1.0 + entry["entry_id"]}
            for entry, day in zip(entries, days)
        ],
        "series_log": [
            entry | {"start_date": day} for entry, day in zip(entries, days)
        ],
        "title_basics": [
            {"tconst": f"tt{n}", "title_type": "movie", "runtime_minutes": f"9{n}"}
            for n in range(len(days))
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert (
        1 <= queries.predict_film_ratings(spark, data_dir).first().predicted_rating <= 5
    )
    assert 0 <= queries.predict_season_dropout(spark, data_dir).first().probability <= 1
    assert (
        80
        <= queries.impute_film_runtimes(spark, data_dir).first().estimated_runtime
        <= 100
    )


def test_corrupted_title_ids_rank_highest(data):
    # Inject errors: assign the most logged film's ID to 1% of film entries.
    top_film_id = (
        data.films()
        .groupBy("imdb_title_id")
        .count()
        .orderBy(F.desc("count"))
        .first()[0]
    )
    title_id = F.col("imdb_title_id")
    should_corrupt = (
        (F.col("type") == "Film")
        & (F.col("entry_id") % 100 == 0)
        & (title_id != top_film_id)
    )
    true_ids = dict(
        data.entries().filter(should_corrupt).select("entry_id", title_id).collect()
    )
    corrupted_id = F.when(should_corrupt, top_film_id).otherwise(title_id)
    entries = data.entries().withColumn("imdb_title_id", corrupted_id)

    rows = sorted(wrong_ids.rank_wrong_ids(entries, data.catalog()).collect())
    negated_probs = [-row.probability for row in rows]
    assert all(
        row.place == 1 + bisect_left(negated_probs, -row.probability) for row in rows
    )
    assert all(a.probability >= b.probability for a, b in zip(rows, rows[1:]))
    corrupted_rows = [
        row for row in rows if row.type == "Film" and row.entry_id in true_ids
    ]
    assert mean(row.probability > 0.5 for row in corrupted_rows) > 0.9
    assert (
        mean(row.likely_title_id == true_ids[row.entry_id] for row in corrupted_rows)
        > 0.75
    )
    assert mean(row.probability > 0.5 for row in rows) < 0.06
