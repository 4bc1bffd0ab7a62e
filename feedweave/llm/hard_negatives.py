"""Hard negatives for contrastive training: for an anchor and one of its nearest
rows of the same label, rows of other labels that score a little lower.

Vectors become whole numbers, so scores are exact and the same on every run.  Anchors
are a stated share of the rows; they are scored against all rows in blocks whose size is
bounded.  Every task passes on only what can still matter for an anchor (its
best positives, then the best rows in each positive's range of scores).  These pairs are
sorted by (anchor, descending score, id) within partitions, and one pass in that order
opens a positive's range and gives out its negatives, without holding an anchor's rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Anchors that are scored in one pass over the rows, and scores held at once.
ANCHORS_AT_ONCE = 8192
BLOCK_SCORES = 1 << 22
PAIR_DDL = "anchor_id long, other_id long, score long"


def usable_rows(items: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``(id, label, v)``: one row per id, with whole-number components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = (items.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                         F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & F.forall("v", finite))
            .withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double"))))
    if rows.groupBy("id").count().where("count > 1").isEmpty():
        return rows
    return rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.*")


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    filled = np.zeros((len(sizes), sizes.max(initial=0)))
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return filled


class Best:
    """The ``k`` best rows for every anchor and range of scores, ties by smaller id."""

    def __init__(self, ranges: tuple[int, int], k: int):
        self.k = k
        self.score = np.full((*ranges, k), np.iinfo(np.int64).min)
        self.id = np.full((*ranges, k), np.iinfo(np.int64).max)

    def add(self, anchors: slice, place: int, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows with ascending ``ids``."""
        # One number orders by score, then by place among the ids.
        keys = np.where(fits, scores * len(ids) - np.arange(len(ids)), np.iinfo(np.int64).min)
        if len(ids) > self.k:
            top = np.argpartition(keys, len(ids) - self.k, axis=1)[:, -self.k:]
        else:
            top = np.broadcast_to(np.arange(len(ids)), keys.shape)
        taken = np.take_along_axis(fits, top, 1)
        score = np.where(taken, np.take_along_axis(scores, top, 1), np.iinfo(np.int64).min)
        score = np.concatenate([self.score[anchors, place], score], 1)
        id_ = np.concatenate([self.id[anchors, place], np.where(taken, ids[top], np.iinfo(np.int64).max)], 1)
        order = np.lexsort((id_, -score.astype(np.float64)), axis=-1)[:, :self.k]
        self.score[anchors, place] = np.take_along_axis(score, order, 1)
        self.id[anchors, place] = np.take_along_axis(id_, order, 1)


def best_pairs(anchors, same_label: bool, k: int):
    """A function for ``mapInArrow`` from ``(id, label, v)`` to the task's best pairs.
    ``anchors`` is a broadcast ``(ids, labels, vectors, lowest, highest)``; the last two
    hold each anchor's ranges of scores."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, vectors, lowest, highest = anchors.value
        best = Best(lowest.shape, k)
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            order = np.argsort(ids)
            ids, labels, rows = ids[order], labels[order], matrix(batch.column(2))[order]
            shared = min(rows.shape[1], vectors.shape[1])
            step = max(1, BLOCK_SCORES // max(1, len(ids)))
            for first in range(0, len(anchor_ids), step):
                some = slice(first, first + step)
                scores = (vectors[some, :shared] @ rows[:, :shared].T).astype(np.int64)
                fits = (anchor_labels[some, None] == labels) == same_label
                fits &= anchor_ids[some, None] != ids
                for place in range(lowest.shape[1]):
                    within = (scores >= lowest[some, place, None]) & (scores <= highest[some, place, None])
                    best.add(some, place, scores, fits & within, ids)
        found = best.id != np.iinfo(np.int64).max
        pairs = np.stack([np.broadcast_to(anchor_ids[:, None, None], found.shape)[found], best.id[found], best.score[found]])
        pairs = np.unique(pairs, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["anchor_id", "other_id", "score"])

    return find


def in_order(pairs: DataFrame) -> DataFrame:
    """Pairs by anchor, each anchor's best first and positives before others of equal score."""
    keys = ["anchor_id", F.desc("score"), F.desc("positive"), "other_id"]
    return pairs.repartition("anchor_id").sortWithinPartitions(*keys)


def give_negatives(low: int, high: int, k: int):
    """A function for ``mapInArrow`` over ordered pairs: every positive opens a
    range of scores, and the first ``k`` negatives that reach it are its own."""

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for anchor, pairs in groupby(rows, key=itemgetter(0)):
            opened = []  # [positive, its score, negatives so far]
            for _, other, score, positive in pairs:
                if positive:
                    opened.append([other, score, 0])
                    continue
                for window in opened:
                    if window[2] < k and low * window[1] <= 100 * score <= high * window[1]:
                        window[2] += 1
                        found.append((anchor, window[0], window[2], other, window[1], score))
            if len(found) >= 10_000:
                yield record(found)
                found = []
        if found:
            yield record(found)

    def record(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)],
                                          ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return give


def mine_negatives(items: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``is_anchor`` is a condition on the column ``id``.  An anchor's positives are its
    ``positives`` best rows of the same label; a positive's negatives are the
    ``negatives`` best rows of other labels that score ``low`` to ``high`` percent of it.
    Higher scores come first, ties by smaller id.  A score is the inner product of the
    components times ``scale``, rounded down; it must stay below 2^53 / 10,000.

    Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part.  Missing components of shorter vectors count as zero.  Of rows with one id, the one with
    the smallest label (then vector) counts.  An empty table gives no rows.
    """
    context = items.sparkSession.sparkContext
    rows = usable_rows(items, id_col, vector_col, label_col, scale)
    chosen = rows.where(is_anchor)
    parts = max(1, -(-chosen.count() // ANCHORS_AT_ONCE))
    result = None
    for part in range(parts):
        # About ANCHORS_AT_ONCE rows, whatever the size of the table.
        table = chosen.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        vectors = matrix(table["v"].combine_chunks())
        anywhere = np.full((len(ids), 1), np.iinfo(np.int64).max)
        everywhere = context.broadcast((ids, labels, vectors, -anywhere, anywhere))
        near = rows.mapInArrow(best_pairs(everywhere, True, positives), PAIR_DDL)
        nearest = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "other_id")))
        firsts = (near.groupBy("anchor_id").agg(F.slice(nearest, 1, positives).alias("p"))
                  .select("anchor_id", F.inline("p")).select("anchor_id", "other_id", (-F.col("s")).alias("score")).toArrow())
        place = {anchor: i for i, anchor in enumerate(ids.tolist())}
        lowest, highest = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
        used = [0] * len(ids)
        for anchor, score in zip(firsts["anchor_id"].to_pylist(), firsts["score"].to_pylist()):
            row = place[anchor]
            lowest[row, used[row]], highest[row, used[row]] = -(-low * score // 100), high * score // 100
            used[row] += 1
        ranges = context.broadcast((ids, labels, vectors, lowest, highest))
        others = rows.mapInArrow(best_pairs(ranges, False, negatives), PAIR_DDL).withColumn("positive", F.lit(False))
        opened = items.sparkSession.createDataFrame(firsts).withColumn("positive", F.lit(True))
        found = in_order(others.unionByName(opened)).mapInArrow(
            give_negatives(low, high, negatives),
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
        result = found if result is None else result.unionByName(found)
    return result
