"""Test the audits that cannot be expressed in SQL: ID suggestions and sampling."""

from collections import Counter

import pytest

from reelbook.quality import queries
from reelbook.quality.names import sample_audit
from tests.brute_force import select


def normalize_name(text: str) -> str:
    return "".join(filter(str.isalnum, text.lower()))


def expected_log_type(title_type: str | None) -> str | None:
    if title_type in ("tvSeries", "tvMiniSeries"):
        return "Series"
    return None if title_type in (None, "tvEpisode") else "Film"


def test_audit_sample_is_stratified_and_deterministic(spark, medium_dir):
    scores = queries.name_mismatch_scores(spark, medium_dir)
    sample = queries.audit_sample(spark, medium_dir).collect()
    population = scores.select(sample[0].__fields__[:-1]).collect()
    assert {row[:-1] for row in sample} <= set(population)

    for group, size in Counter((row.type, row.verdict) for row in population).items():
        group_sample = [row for row in sample if (row.type, row.verdict) == group]
        assert len(group_sample) == len(set(group_sample)) == min(size, 100)
        assert {row.group_size for row in group_sample} == {size}
        if size >= 1000:
            ids = sorted(
                row.entry_id for row in population if (row.type, row.verdict) == group
            )
            assert (
                28 <= sum(row.entry_id < ids[size // 2] for row in group_sample) <= 72
            )

    assert set(sample_audit(scores.repartition(5, "name")).collect()) == set(sample)
    assert set(sample_audit(scores, seed=1).collect()) != set(sample)
