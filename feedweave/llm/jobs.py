"""Jobs ``job(spark, tables_dir)`` that prepare the corpus in a table folder.

Each applies one operator with production settings to a whole table and
derives the columns that its report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm import (exact_dedup, html_extraction, language_model, packing,
                           piece_encoding, quality_classifier, quality_rules,
                           repeated_passages, simhash_dedup, token_counts, url_filters, vocabulary)
from feedweave.session import checkpointed
from feedweave.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


# Labelled rows whose id falls into this one of five folds are never trained on.
QUALITY_FOLDS = 5
GOOD_FROM_SCORE = 0.3


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    measured = checkpointed(docs.select("doc_id", quality_rules.measures(F.col("text")).alias("m")))
    good = quality_rules.good_labels(read_table(spark, tables_dir, "labels"))
    cutoffs = quality_rules.choose_cutoffs(measured.join(good, "doc_id"))
    m = F.col("m")
    return measured.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
                           "m.n_repeat_words", quality_rules.fails_base(m).alias("base_failed"),
                           quality_rules.passes(m, cutoffs).alias("kept"))


def score_quality(docs: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """``docs`` plus the quality score ``name`` of a model that never saw the held-out fold."""
    model = quality_classifier.train(docs, labels.where(id_fold(F.col("doc_id"), QUALITY_FOLDS) != 0))
    return docs.withColumn(name, quality_classifier.quality_score(F.col("text"), model))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether its fold was held out."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    scored = score_quality(docs, read_table(spark, tables_dir, "labels"), name="score")
    return scored.select(
        "doc_id", F.coalesce(id_fold(F.col("doc_id"), QUALITY_FOLDS) == 0, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= GOOD_FROM_SCORE).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return (simhash_dedup.near_duplicates(docs, shingle_words=4, radius=4)
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a unigram and a recurrent
    model, learned without one fold of seven."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = F.coalesce(id_fold(F.col("doc_id"), 7) == 2, F.lit(False))
    return (language_model.score_documents(docs, in_training=~held_out)
            .withColumn("held_out", held_out)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    return (html_extraction.extract_text(pages)
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as ids of a 32,000-piece vocabulary, and whether they give the text back."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    pieces = piece_encoding.piece_table(spark, vocabulary.default_path(PIECE_VOCABULARY))
    decoded = piece_encoding.decode(piece_encoding.encode(docs, pieces), pieces, name="decoded")
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), F.col("ids").alias("piece_ids"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("comes_back"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url"])
    return (url_filters.judge_urls(pages, url_filters.rule_table(spark, URL_RULES))
            .select("page_id", "host", "path", "rule", "verdict"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return (token_counts.count_tokens(docs, vocabulary.default_path(BYTE_VOCABULARY), limit=512)
            .select("doc_id", "n_bytes", "n_tokens", "over_limit"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Sequences of 1,024 tokens from ``docs``: one row per piece with its
    place and a checksum of its token ids."""
    pieces = packing.cut_into_pieces(docs, vocabulary.default_path(BYTE_VOCABULARY), capacity=1024)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(checked, capacity=1024)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur elsewhere."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return (repeated_passages.remove_repeated(docs, length=400)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
