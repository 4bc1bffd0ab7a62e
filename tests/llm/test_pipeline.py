"""The corpus pipeline and its jobs on small tables with odd rows.  The added texts are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedweave.llm import jobs


@pytest.fixture()
def tables(spark, tmp_path):
    """The smallest tables plus odd rows: nulls, an empty text, a repeated row, copies and an extra column."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    story = " ".join(f"word{i % 90} and{i}." for i in range(120))
    odd = [(900_001, None), (900_002, ""), (900_003, story), (900_003, story), (900_004, story), (None, story + " end"), (900_005, " " * 900_000)]
    odd = spark.createDataFrame([(i, t, None, None, None) for i, t in odd], docs.schema)
    docs.unionByName(odd).withColumn("score", F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_keep_rows_and_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables).checkpoint()
        assert sorted(kept.columns) == sorted(docs.columns), name
        assert kept.exceptAll(docs).count() == 0 and 0 < kept.count() < docs.count() + 1, name
        assert stage(spark, docs.limit(0), tables).count() == 0, name
        docs = kept
    assert docs.where("text is not null").groupBy("text").count().where("count > 1").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_every_document_has_a_row_in_each_report(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for job in (jobs.quality_verdicts, jobs.exact_copies, jobs.document_token_counts, jobs.piece_ids, jobs.without_repeated_passages):
        ids = job(spark, tables).select("doc_id")
        assert ids.exceptAll(docs.select("doc_id")).count() == docs.select("doc_id").exceptAll(ids).count() == 0, job.__name__
