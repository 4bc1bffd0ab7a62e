"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame; ``run`` writes every result as Parquet below the session's
shared work folder and hands it to the next step, so a failure repeats one step
at most.  All steps but the last return the columns of ``documents``.

Every step accepts nulls in any column, empty tables and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm import exact_dedup, jobs, quality_rules, simhash_dedup
from feedweave.session import new_work_dir
from feedweave.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    scored = jobs.score_quality(docs, read_table(spark, sf_dir, "labels"), name="__score")
    return scored.where(F.col("__score") >= jobs.GOOD_FROM_SCORE).drop("__score")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return quality_rules.drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    return simhash_dedup.keep_one_per_component(docs, shingle_words=4, radius=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1,024 tokens."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; returns the last result."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
