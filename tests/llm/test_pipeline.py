import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, random_prose, table

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(rows: list[tuple]) -> list:
        table(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path)).collect()

    return run_pipeline


def test_packed_output_reflects_every_pipeline_stage(run_on):
    rng = random.Random(17)
    clean_texts = [random_prose(rng, 150) for _ in range(40)]
    rows = [(i, text, None) for i, text in enumerate(clean_texts)]
    rows += [
        rows[5],
        (100, clean_texts[0], None),
        (None, clean_texts[0], None),
        (101, f"{clean_texts[1]} More.", None),
    ]
    # Synthetic low-quality documents that the quality filter must reject.
    rows += [
        (200 + i, text, "junk")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "$$$ | " * 40])
    ]

    copies_per_doc = Counter(chunk.doc_id for chunk in run_on(rows) if chunk.start == 0)

    assert copies_per_doc.keys() == {100, *range(1, 40)}
    assert Counter(copies_per_doc.values()) == {1: 20, 2: 20}


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.filter_quality, [1, 1, None, 2]),
        (corpus_pipeline.remove_copies, [1, 2, 4]),
        (corpus_pipeline.remove_near_copies, [1, 2, 3, 4]),
    ],
)
def test_filter_stages_keep_or_drop_edge_case_rows_without_modifying_them(
    spark, stage, expected
):
    rng = random.Random(18)
    duplicate_text = random_prose(rng, 150)
    long_text = random_prose(rng, 60_000)
    rows = [
        (1, duplicate_text, "web"),
        (1, duplicate_text, "web"),
        (None, duplicate_text, None),
    ]
    docs_df = table(
        spark, rows + [(2, long_text, None), (3, None, "web"), (4, "", None)], SCHEMA
    )

    filtered_df = stage(spark, docs_df, "")

    assert filtered_df.dtypes == docs_df.dtypes
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert Counter(filtered_df.collect()) == Counter(
        rows_by_id[doc_id] for doc_id in expected
    )


def test_empty_corpus_returns_no_rows(run_on):
    assert run_on([]) == []
