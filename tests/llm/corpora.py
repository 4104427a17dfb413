"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Extra columns whose names collide with the operators' intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "row",
    "identity",
    "size",
    "key",
    "digest",
    "kept",
    "rank",
    "block",
    "label",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "é ß 漢字 🙂 x\x0by\x1cz",
    "\x00 nul\r\nend\n",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    words = random_words(rng, num_words)
    sentences = []
    while words:
        length = rng.randint(6, 18)
        sentences.append(
            " ".join(words[-length:]).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        del words[-length:]
    return "".join(sentences).strip()


def mutate_words(rng: random.Random, words: list[str], num_changes: int) -> list[str]:
    mutated = list(words)
    for i in rng.sample(range(len(words)), num_changes):
        mutated[i] = random_words(rng, 1)[0]
    return mutated


def table(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from the rows and add the colliding columns."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))
