"""Exact de-duplication of texts.

Two texts are equal when they are identical character for character; null
counts as the empty text.  Of equal texts the row with the largest id stays (a
null id ranks last).

Copies are often concentrated: one text may make up a third of all rows.  The
frequent digests are found first with a Misra-Gries summary, which keeps a
bounded number of counters; their exact counts and winners are then computed
and broadcast, so rows of frequent texts are settled where they are read.  All
other digests belong to small groups and take an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweave.session import checkpointed

# Share of all rows from which on a text is settled without a shuffle.  The
# summary and the broadcast winners hold at most 1 / FREQUENT_SHARE entries.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _keep_id(row_id: Column) -> Column:
    return F.max(row_id).alias("keep_id")


def frequent_digests(digests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Exact ``keep_id`` and ``group_size`` of every digest that holds at least
    ``share`` of the rows of ``digests(row_id, digest)``.

    The summary may name digests that are not frequent, never miss one that
    is; counting the named ones exactly verifies them.  At most
    ``1 / share`` rows.
    """
    named = (digests.stat.freqItems(["digest"], share)
             .select(F.explode("digest_freqItems").alias("digest")))
    return (digests.join(F.broadcast(named), "digest", "left_semi")
            .groupBy("digest")
            .agg(_keep_id(F.col("row_id")), F.count(F.lit(1)).alias("group_size")))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.

    Rows that repeat both id and text are copies of one document and carry the
    same verdict.  Null ids: ``keep_id`` is null only when a whole group has no
    id; such a group counts as kept.  An empty table gives an empty result.
    """
    digests = checkpointed(docs.select(F.col(id_col).alias("row_id"),
                                       text_digest(F.col(text_col)).alias("digest")))
    frequent = checkpointed(frequent_digests(digests))
    settled = digests.join(F.broadcast(frequent), "digest")
    rest = digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    groups = rest.groupBy("digest").agg(_keep_id(F.col("row_id")),
                                        F.count(F.lit(1)).alias("group_size"))
    return (settled.unionByName(rest.join(groups, "digest"))
            .select(F.col("row_id").alias(id_col), "keep_id", "group_size",
                    F.col("row_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, all columns unchanged.

    Rows of frequent texts other than the winner's id are removed where they
    are read.  The rest is ranked per digest with a limit of one, which Spark
    applies before the shuffle as well as after it.  Rows that repeat both id
    and text are reduced to one of them.
    """
    digest, keep, rank = "__text_digest", "__keep_id", "__copy_rank"
    frequent = checkpointed(frequent_digests(docs.select(
        F.col(id_col).alias("row_id"), text_digest(F.col(text_col)).alias("digest"))))
    winners = frequent.select(F.col("digest").alias(digest), F.col("keep_id").alias(keep))
    newest_first = Window.partitionBy(digest).orderBy(F.col(id_col).desc_nulls_last())
    return (docs.withColumn(digest, text_digest(F.col(text_col)))
            .join(F.broadcast(winners), digest, "left")
            .where(F.col(keep).isNull() | F.col(id_col).eqNullSafe(F.col(keep)))
            .withColumn(rank, F.row_number().over(newest_first))
            .where(F.col(rank) == 1)
            .select(*docs.columns))
