"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage gets the documents that the stage before it left, and its result is a written table, so
a later failure never repeats an earlier stage. All stages but the last return the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.llm import outliers, packing, quality, simhash, substrings
from fitserve.llm.queries import WORD_VOCABULARY, vocabulary
from fitserve.plans.outputs import write_table
from fitserve.session import new_run_dir
from fitserve.sources.tables import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return outliers.drop_outliers(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, reach=3)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; a document of which nothing stays keeps its row."""
    kept = substrings.remove_repeats(docs, window=20)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return packing.pack_documents(docs, vocabulary(WORD_VOCABULARY), capacity=4096, end_id=1)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`; the result is the last stage's table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_run_dir(spark, name.replace(" ", "-")))
    return docs
