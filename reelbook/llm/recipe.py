"""Corpus preparation settings shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelbook.llm.documents import text_or_empty
from reelbook.llm.mixing import MixConfig
from reelbook.llm.quality_rules import SYMBOL_PATTERN
from reelbook.llm.tokens import Vocabulary

SOURCE_WEIGHTS = (5, 2, 1)
MIX = MixConfig(volume=1.5, max_epochs=2)

MAX_SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def sampling_quality() -> Column:
    """Return a sampling weight: 1 for plain prose, 0.5 at one markup symbol per 100 characters."""
    text = text_or_empty()
    return 1 / (
        1
        + 100
        * F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long")
        / (F.length(text) + 1)
    )


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer from ``tokenizer_dir``, or the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(os.path.join(directory, TOKENIZER_FILE), EOS_TOKEN_ID)
