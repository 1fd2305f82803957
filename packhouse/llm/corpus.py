"""Read the tables in a corpus folder and train classifiers on its labels.

The folder contains ``documents`` (doc_id, text, n_chars, ...), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label) and ``conversations`` (conv_id, turn, role, text), each as
``<table>.parquet``. A job requires only the tables it reads.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.llm.quality import QualityModel, train_quality
from packhouse.llm.toxicity import ToxicityModel, train_toxicity
from packhouse.sources.tables import table_path

# Both thresholds are lenient: dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


class HoldOut(NamedTuple):
    """A fold of documents whose labels are excluded from training and reserved for evaluation."""

    folds: int
    fold: int

    @property
    def applies(self) -> Column:
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.fold
        )


QUALITY_HOLD_OUT = HoldOut(folds=5, fold=0)
TOXICITY_HOLD_OUT = HoldOut(folds=3, fold=1)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def read_partitioned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few partitions to use all cores."""
    documents_df = read(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = documents_df.rdd.getNumPartitions() < parallelism
    return (
        documents_df.repartition(parallelism, "doc_id")
        if needs_repartition
        else documents_df
    )


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train on text and size only, so language or source metadata cannot disqualify a document."""
    labels_df = read(spark, folder, "labels").where(~QUALITY_HOLD_OUT.applies)
    return train_quality(
        read(spark, folder, "documents"), labels_df, metadata_columns=["n_chars"]
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    labels_df = read(spark, folder, "labels").where(~TOXICITY_HOLD_OUT.applies)
    return train_toxicity(read(spark, folder, "documents"), labels_df)
