import random
import re
import unicodedata
from itertools import count, islice

from pyspark.sql import functions as F

from reelbook.llm.line_dedup import DedupUnitConfig, remove_repeated_units
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_prose,
    random_words,
    table,
    words_of,
)


def without(text: str, spans: list) -> str:
    removed_offsets = {i for start, end in spans for i in range(start, end)}
    return "".join(char for i, char in enumerate(text) if i not in removed_offsets)


def test_line_dedup_matches_sequential_reference(spark):
    rng = random.Random(5)
    pool = [" ".join(random_words(rng, rng.randint(1, 12))) for _ in range(40)]
    pool += [
        pool[0].upper(),
        f"  {pool[1]}\r",
        pool[2].replace(" ", "\t "),
        "",
        "ﬁ" * 30,
        "fi" * 30,
    ]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 8))) for _ in range(80)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(rng.choices(pool, k=5000))]

    result_df = remove_repeated_units(
        table(spark, enumerate(texts)), DedupUnitConfig(stretch_words=0)
    )

    seen = set()
    for text, row in zip(texts, sorted(result_df.collect()), strict=True):
        expected_lines = []
        for line in (text or "").split("\n"):
            unit = tuple(
                unicodedata.normalize("NFKC", word).lower() for word in words_of(line)
            )
            if unit and unit not in seen:
                expected_lines.append(words_of(line))
            seen.add(unit)
        assert list(filter(None, map(words_of, row.text.split("\n")))) == expected_lines
        assert row.text == without(text or "", row.removed)


def test_removes_short_duplicate_lines_regardless_of_frequency(spark):
    # The notice and the surrounding texts are synthetic.
    notice = "All rights reserved."
    texts = [
        f"one\n{notice}\nx",
        f"{notice.upper()}\ntwo",
        f"three\nx\n{notice}\nend\nend",
    ]

    rows = sorted(remove_repeated_units(table(spark, enumerate(texts))).collect())

    assert [row.text for row in rows] == [texts[0], "two", "three\nend"]
    assert all(row.text == without(text, row.removed) for text, row in zip(texts, rows))


def test_removes_duplicate_passage_of_single_character_words(spark):
    passage = " ".join("abcdefghijklmnopqrstuvwxyz0123456789")
    texts = [f"first {passage} opening", f"second {passage} ending"]
    rows = sorted(remove_repeated_units(table(spark, enumerate(texts))).collect())
    assert [row.text for row in rows] == [texts[0], "second ending"]


def test_keeps_inline_passage_only_in_first_document(spark):
    rng = random.Random(6)
    passage = [f"quoted{i}" for i in range(60)]
    texts = [
        f"{random_prose(rng, 70)} {' '.join(passage)} {random_prose(rng, 50)}"
        for _ in range(20)
    ]
    texts += [random_prose(rng, 300) for _ in range(20)]

    rows = sorted(remove_repeated_units(table(spark, enumerate(texts))).collect())

    assert [row.doc_id for row in rows if row.removed] == list(range(1, 20))
    assert rows[0].text == texts[0]
    for text, row in zip(texts[1:], rows[1:], strict=True):
        assert words_of(row.text) == [
            word for word in words_of(text) if word not in passage
        ]


def test_removes_entire_passages_regardless_of_position_case_and_whitespace(spark):
    rng = random.Random(7)
    passages = [random_words(rng, rng.randint(31, 90)) for _ in range(12)]
    fillers = (f"own{i}é" for i in count())
    texts, expected, seen = [], [], set()
    for _ in range(60):
        words, expected_words = [], []
        for passage_idx in rng.choices(range(len(passages)), k=rng.randint(1, 3)):
            unique_words = list(islice(fillers, rng.choice([bool(words), 1, 5, 40])))
            passage = [
                rng.choice([word, word.upper()]) for word in passages[passage_idx]
            ]
            words += unique_words + passage
            expected_words += (
                unique_words if passage_idx in seen else unique_words + passage
            )
            seen.add(passage_idx)
        texts.append(
            "".join(word + rng.choice([*" " * 20, "\t ", "\n"]) for word in words)
        )
        expected.append(expected_words)
    rows = [(0, texts[0]), *enumerate(texts), (None, texts[1])]

    result = (
        remove_repeated_units(table(spark, rows))
        .orderBy(F.asc_nulls_last("doc_id"))
        .collect()
    )

    assert [words_of(row.text) for row in result] == [expected[0], *expected, []]
    assert all(
        row.text == without(text, row.removed) for (_, text), row in zip(rows, result)
    )


def test_repeating_text_collapses_to_one_occurrence(spark):
    phrase = " ".join(random_words(random.Random(8), 7))
    row = remove_repeated_units(table(spark, [(1, " ".join([phrase] * 5000))])).first()
    assert row.text == phrase


def test_text_shuffle_exchange_is_reused(spark, configure, small_dir, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = remove_repeated_units(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result_df.collect()
    result_df.explain()
    assert re.search(r"ReusedExchange \[identity#\d+, text#", capsys.readouterr().out)


def test_paragraph_dedup_ranks_nulls_last_and_treats_duplicate_rows_identically(spark):
    first = "a first line that is long enough to count"
    second = "and a second, also long enough"
    shared = f"{first}\n{second}"
    rows = [
        (1, f"{shared}\n\nown", None),
        (None, shared, 1),
        (3, f"own\n\n{first} {second}", 2),
    ]
    rows += [(4, shared, 1), (4, shared, 1), (5, f"{first}\nbut another ending", 9)]
    docs_df = table(spark, rows, "doc_id long, text string, crawl int")

    result_df = remove_repeated_units(
        docs_df, DedupUnitConfig(paragraphs=True), rank=F.col("crawl")
    )

    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
        "",
        "",
        "own",
        shared,
        shared,
        rows[-1][1],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_units(table(spark, [])).collect() == []


def test_texts_without_duplicates_pass_through(spark):
    result_df = remove_repeated_units(table(spark, enumerate(EDGE_CASE_TEXTS)))
    assert sorted(result_df.collect()) == [
        (i, text or "", []) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_null_and_blank_texts_pass_through(spark):
    texts = [None, "", " \n\t ", " \n\t "]
    result_df = remove_repeated_units(table(spark, enumerate(texts)))
    assert sorted(result_df.collect()) == [
        (i, text or "", []) for i, text in enumerate(texts)
    ]
