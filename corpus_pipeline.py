"""Corpus pipeline: quality filtering, toxicity filtering, near-duplicate removal and packing.

Each stage takes the Spark session, the previous stage's output and the corpus directory. The
classifiers are trained on the labels in that directory, so whether a document passes a filter
doesn't depend on the other documents in the stage's input.

All stages treat null text as an empty string, never truncate text, and return an empty result for
empty input. The first three stages return the retained rows unchanged, regardless of schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packhouse.llm import corpus, packing
from packhouse.llm.jobs import PACKING_TOKENIZER, SEQUENCE_TOKENS
from packhouse.llm.simhash import drop_near_duplicates
from packhouse.sources.scratch import scratch_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Duplicate rows are kept or dropped together."""
    return corpus.quality_model(spark, sf_dir).drop_poor(docs, corpus.QUALITY_THRESHOLD)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Duplicate rows are kept or dropped together."""
    return corpus.toxicity_model(spark, sf_dir).drop_toxic(
        docs, corpus.TOXICITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Rows with null ids are kept."""
    return drop_near_duplicates(docs, max_distance=4, shingle_words=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Extra columns are ignored."""
    return packing.build_manifest(docs, PACKING_TOKENIZER, SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = corpus.read_partitioned_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
