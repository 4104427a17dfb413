"""Compare the graph algorithms with Python reference implementations on small graphs
containing high-degree nodes, long paths and isolated nodes."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import ceil, sqrt

import numpy as np
import pytest

from reelbook.graph import audiences, collaborations, communities, households, queries
from reelbook.graph.components import label_components
from reelbook.graph.solver import solve
from reelbook.sources.scratch import stage
from tests.brute_force import select, group_into_sets
from tests.comparison import assert_rows, get_physical_plan
from tests.tables import frame


@pytest.fixture(scope="module")
def credits() -> set[tuple[str, str]]:
    rng = random.Random(6)
    edges = {(f"nm{rng.randrange(60)}", f"tt{rng.randrange(40)}") for _ in range(110)}
    edges |= {(f"nm{n}", "tt-daily-show") for n in range(50, 120)}
    edges |= {("nm7", f"tt-solo-{n}") for n in range(12)}
    edges |= {
        (f"nm{119 + n + offset}", f"tt-chain-{n}")
        for n in range(4)
        for offset in (0, 1)
    }
    return edges | {("nm900", "nm901"), ("nm901", "tt-duet"), ("nm1000", "tt-duet")}


@pytest.fixture
def links(spark, credits):
    return stage(frame(spark, "crew_id string, work_id string", credits))


def stage_seen_table(spark, pairs):
    return stage(frame(spark, "viewer_id bigint, imdb_title_id string", pairs))


def breadth_first_search(source: str, credits) -> dict[str, tuple[int, str | None]]:
    works = group_into_sets(credits)
    casts = group_into_sets((work, person) for person, work in credits)
    visited, frontier = {source: (0, None)}, [source]
    while frontier:
        next_level = {}
        for person in sorted(frontier):
            for neighbour in (
                set().union(*(casts[work] for work in works[person])) - visited.keys()
            ):
                next_level.setdefault(neighbour, (visited[person][0] + 1, person))
        visited |= next_level
        frontier = list(next_level)
    return visited


def expected_networks(credits) -> list[tuple]:
    works, rows = group_into_sets(credits), {}
    for person in works:
        if person not in rows:
            members = breadth_first_search(person, credits)
            component = (
                min(members),
                len(members),
                len(set().union(*map(works.get, members))),
            )
            rows |= {member: (member, *component) for member in members}
    return list(rows.values())


def expected_separation(credits) -> list[tuple]:
    works = group_into_sets(credits)
    source = min(works, key=lambda person: (-len(works[person]), person))
    visited = breadth_first_search(source, credits)
    return [(person, source, *visited.get(person, (None, None))) for person in works]


def assert_pagerank(result, credits) -> None:
    people, person_idx = np.unique([edge[0] for edge in credits], return_inverse=True)
    _, work_idx = np.unique([edge[1] for edge in credits], return_inverse=True)
    person_degrees = np.bincount(person_idx)
    work_degrees = np.bincount(work_idx)
    scores = np.ones(len(people))
    for _ in range(200):
        work_scores = 0.15 + 0.85 * np.bincount(
            work_idx, (scores / person_degrees)[person_idx]
        )
        scores = 0.15 + 0.85 * np.bincount(
            person_idx, (work_scores / work_degrees)[work_idx]
        )
    rows = sorted(result.collect())
    assert [row[:2] for row in rows] == list(zip(people, person_degrees))
    assert [row.score for row in rows] == pytest.approx(scores, rel=5e-4)


def test_connected_components(links, credits):
    assert_rows(collaborations.networks(links), expected_networks(credits))


def test_degrees_of_separation_with_salted_hubs_scans_levels_once(links, credits):
    result = collaborations.compute_degrees_of_separation(links, lane_links=5)
    assert_rows(result, expected_separation(credits))
    assert get_physical_plan(result).count("FileScan") == 2


def test_pagerank(links, credits):
    assert_pagerank(collaborations.pagerank(links), credits)


@pytest.mark.parametrize("large_hub_size", [1, 3])
def test_solver_aggregates_large_hubs_across_tasks(spark, large_hub_size):
    hubs = {0: (0.2, [0, 1, 2, 3]), 1: (0.4, [0, 1]), 2: (0.5, [3])}
    matrix = 3.0 * np.eye(4)
    rhs = [1.0, -2.0, 0.0, 5.0]
    for weight, members in hubs.values():
        matrix[np.ix_(members, members)] -= weight
    edges = [
        (n, hub, weight, len(node_ids))
        for hub, (weight, node_ids) in hubs.items()
        for n in node_ids
    ]
    edges = frame(spark, "node int, hub int, weight double, hub_size int", edges)
    nodes = frame(spark, "node int, residual double", enumerate(rhs))
    nodes = nodes.selectExpr("*", "3D AS diagonal", "0D AS value", "1e-9 AS allowance")
    solution = solve(nodes, edges, large_hub_size).select("node", "value")
    assert_rows(solution, list(enumerate(np.linalg.solve(matrix, rhs))))


def test_collaboration_queries_on_edge_case_data(spark, awkward_dir):
    sql = "SELECT DISTINCT crew_id, work_id FROM work_credits"
    credits = select(awkward_dir, "work_credits", sql)
    assert_rows(
        queries.collaboration_components(spark, awkward_dir), expected_networks(credits)
    )
    assert_rows(
        queries.degrees_of_separation(spark, awkward_dir), expected_separation(credits)
    )
    assert_pagerank(queries.people_pagerank(spark, awkward_dir), credits)


def test_long_disjoint_paths_form_one_component_each(spark):
    nodes = spark.range(0, 600, 1, 1)
    edges = nodes.filter("id NOT IN (399, 599)").selectExpr("id AS a", "id + 1 AS b")
    labelled = label_components(nodes, "id", edges).select("component", "id").collect()
    assert sorted(group_into_sets(labelled).values(), key=min) == [
        {*range(400)},
        {*range(400, 600)},
    ]


@pytest.mark.parametrize(
    ("tile_films", "heavy_viewer_films", "keen_viewers"),
    [(256, 2048, 4), (3, 30, 4), (4, 1, 4), (256, 30, 64), (256, 30, 1100)],
)
def test_nearest_audiences_is_independent_of_partitioning(
    spark, tile_films, heavy_viewer_films, keen_viewers
):
    rng = random.Random(7)
    seen = {(rng.randrange(40), f"tt{int(rng.expovariate(0.06))}") for _ in range(260)}
    for i in range(keen_viewers):
        seen |= {(100 + i, f"tt{film}") for film in rng.sample(range(70), 50)}
    viewers = group_into_sets((film, viewer) for viewer, film in seen)
    expected = []
    for film, audience in viewers.items():
        overlaps = {
            other: len(audience & viewers[other]) for other in viewers.keys() - {film}
        }
        candidates = [
            (-Fraction(n * n, len(viewers[o])), o, n)
            for o, n in overlaps.items()
            if n >= 2
        ]
        expected += [
            (film, rank, other, n, n / sqrt(len(audience) * len(viewers[other])))
            for rank, (_, other, n) in enumerate(sorted(candidates)[:3], 1)
        ]
    result = audiences.nearest_audiences(
        stage_seen_table(spark, seen), 3, tile_films, heavy_viewer_films
    )
    assert_rows(result, expected)


def assert_similar_pairs(result, seen) -> None:
    films = {
        viewer: watched
        for viewer, watched in group_into_sets(seen).items()
        if len(watched) >= 10
    }
    true_pairs = set()
    for a, b in combinations(sorted(films), 2):
        intersection = len(films[a] & films[b])
        if 2 * intersection >= (union := len(films[a]) + len(films[b]) - intersection):
            true_pairs.add((a, b, intersection, intersection / union))
    actual = result.collect()
    assert actual and len(actual) == len(set(actual)) and set(actual) <= true_pairs
    false_negatives = true_pairs - set(actual)
    assert len(false_negatives) <= ceil(0.05 * len(true_pairs))
    assert all(jaccard < 1 for *_, jaccard in false_negatives)


@pytest.mark.parametrize("signature_films", [3, 4])
def test_similar_viewers_at_jaccard_threshold(spark, signature_films):
    seen = {(viewer, "tt-blockbuster") for viewer in range(600)}
    for pair_id in range(300):
        seen |= {(2 * pair_id, f"tt{pair_id}-{n}") for n in range(9)}
        seen |= {(2 * pair_id + 1, f"tt{pair_id}-{n}") for n in range(3, 13)}
    seen |= {
        (duplicate_id, film)
        for viewer, film in seen
        if viewer == 1
        for duplicate_id in (-1, 700, 701)
    }
    seen |= {(viewer, f"tt-few-{n}") for viewer in (800, 801) for n in range(9)}
    result = households.similar_pairs(
        stage_seen_table(spark, seen), signature_films=signature_films
    )
    assert_similar_pairs(result, seen)


def test_splitting_large_signature_buckets_preserves_all_pairs(spark):
    rng = random.Random(9)
    seen = {
        (viewer, f"tt{int(rng.expovariate(0.1))}")
        for viewer in range(150)
        for _ in range(20)
    }
    unsplit_df, split_df = (
        households.similar_pairs(stage_seen_table(spark, seen), crowd_size=size)
        for size in (1000, 3)
    )
    assert_similar_pairs(split_df, seen)
    assert_rows(split_df, unsplit_df.collect())


def test_similar_viewers_on_medium_dataset(spark, medium_dir):
    seen = select(medium_dir, "seen_films", "SELECT * FROM seen_films")
    assert_similar_pairs(queries.similar_viewers(spark, medium_dir), seen)


@pytest.mark.parametrize("groups", [3, 60])
def test_communities_match_audience_groups_regardless_of_genre(spark, groups):
    rng = random.Random(8)
    viewers = range(40 * groups)
    seen = {
        (v, f"tt{v % groups:02}-{film}")
        for v in viewers
        for film in rng.sample(range(15), 9)
    }
    titles = [
        (film, "Name", f"Genre {film[-1]}") for film in {film for _, film in seen}
    ]
    titles = frame(
        spark, "imdb_title_id string, imdb_name string, genres string", titles
    )
    rows = communities.audience_communities(
        stage_seen_table(spark, seen), titles
    ).collect()
    actual = group_into_sets((row.community_id, row.imdb_title_id) for row in rows)
    expected = group_into_sets((film[:4], film) for _, film in seen)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


def test_communities_have_high_viewer_loyalty_on_medium_dataset(spark, medium_dir):
    seen = select(medium_dir, "seen_films", "SELECT * FROM seen_films")
    rows = queries.film_communities(spark, medium_dir).collect()
    assert sorted((row.imdb_title_id, row.viewers) for row in rows) == sorted(
        Counter(film for _, film in seen).items()
    )
    sizes = Counter(row.community_id for row in rows)
    assert all(row.community_films == sizes[row.community_id] for row in rows)
    assert max(sizes.values()) < 0.3 * len(rows)
    assert sum(row.loyalty * row.viewers for row in rows) > 0.5 * len(seen)
