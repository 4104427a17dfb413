"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the input schema, including extra columns with any name.
Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm import recipe
from reelbook.llm.documents import staged
from reelbook.llm.exact_dedup import drop_exact_duplicates
from reelbook.llm.minhash import SimilarityConfig
from reelbook.llm.mixing import assign_cyclic_weights, mix_sources
from reelbook.llm.near_dedup import drop_near_copies
from reelbook.llm.packing import assemble_sequences, pack_documents
from reelbook.llm.quality_rules import drop_low_quality
from reelbook.session import build_session
from reelbook.sources.scratch import frees_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules.

    Null and empty texts are dropped. The rules only check the text, so duplicate rows are either
    all kept or all dropped.
    """
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id.

    Null text is treated as empty, non-null ids take precedence over null ids, and duplicate rows
    collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Texts with no words never match, non-null ids take precedence over null ids, and duplicate rows
    collapse to one. Distinct texts that tie for the smallest id are all kept.
    """
    return drop_near_copies(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; a document sampled twice yields two rows.

    The null source is assigned its weight last, null text counts as zero words, and duplicate rows
    are counted separately.
    """
    weights = assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, recipe.MIX, recipe.sampling_quality())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack each row, returning its chunks with token ids, checksums and positions.

    Null or empty text yields only the end-of-text token, null document ids are preserved, and
    duplicate rows are packed separately.
    """
    chunks = pack_documents(docs, recipe.vocabulary(), recipe.MAX_SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


@frees_scratch
def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run the stages and return the final output, cleaning up intermediate scratch data."""
    if not stages:
        return spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, (_, last_stage) = stages
    return staged(
        last_stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir)
    ).rows


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline, materialising each stage's output as Parquet for the next to read."""
    return _run_stages(spark, sf_dir, STAGES)


def main() -> None:
    """Write the padded training sequences of a corpus to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    chunks = run(build_session(), args.data_dir)
    assemble_sequences(chunks, recipe.MAX_SEQUENCE_TOKENS).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
