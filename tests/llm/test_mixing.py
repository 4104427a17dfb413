import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelbook.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, table, words_of

SCHEMA = "doc_id long, text string, source string"


def allocate_budget(sizes: dict, weights: dict, budget: float, cap: float) -> dict:
    targets, remaining = {}, dict(weights)
    while remaining:
        scale = (budget - sum(targets.values())) / sum(remaining.values())
        capped = [
            name
            for name, weight in remaining.items()
            if scale * weight > cap * sizes[name]
        ]
        if not capped:
            return targets | {
                name: scale * weight for name, weight in remaining.items()
            }
        for name in capped:
            targets[name] = cap * sizes[name]
            del remaining[name]
    return targets


def test_sampled_sizes_are_within_half_a_document_of_capped_targets(spark):
    rng = random.Random(1)
    names = ["Z", "a", "hot", "src10", "src2", "wordless", "é", None]
    sources = rng.choices(names, [1, 3, 12, 2, 4, 0, 5, 2], k=1500)
    rows = [(i, "w " * rng.randint(1, 40), source) for i, source in enumerate(sources)]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [(-1, None, "wordless")]
    rows += [(7, "the same row again", "hot")] * 700
    docs_df = table(spark, rows, SCHEMA)

    plan = plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        MixConfig(1.5, 2),
        carry=None,
    ).collect()

    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        assert row.size == len(words_of(row.row.text))
        sizes[row.row.source] += row.size
        sampled_sizes[row.row.source] += row.size * row.copies
    targets = allocate_budget(
        sizes, dict(zip(names, [5, 2, 1] * 3)), 1.5 * sizes.total(), 2
    )
    assert len(plan) == len(rows)
    assert all(abs(sampled_sizes[name] - targets[name]) <= 20 for name in names)
    for row in plan:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.row.source], targets[row.row.source])
        )
        assert row.copies <= 2 and row.copies - row.target // max(
            row.source_size, 1
        ) in (0, 1)


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs_df = table(spark, [(i, "two words", "web") for i in range(3000)], SCHEMA)
    weights_df = spark.createDataFrame(
        [("web", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    quality = F.expr("CASE doc_id % 3 WHEN 0 THEN 4 WHEN 1 THEN 1 END")

    mixed_df = mix_sources(docs_df, weights_df, MixConfig(volume=0.1), quality)
    repartitioned_df = mix_sources(
        docs_df.repartition(5), weights_df, MixConfig(volume=0.1), quality
    )

    sampled_rows = sorted(mixed_df.collect())
    tier_counts = Counter(row.doc_id % 3 for row in sampled_rows)
    assert mixed_df.columns == docs_df.columns and sampled_rows == sorted(
        repartitioned_df.collect()
    )
    assert (
        tier_counts.total() == 300
        and tier_counts[2] == 0
        and 2.5 < tier_counts[0] / tier_counts[1] < 5
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [], SCHEMA)
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).collect() == []
