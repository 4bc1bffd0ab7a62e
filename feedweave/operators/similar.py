"""Posts that the same members like."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.session import checkpointed

# A member's posts are paired in rows of this many at a time, and a task counts about this many pairs at once.
POSTS_PER_ROW = 256
PAIRS_AT_ONCE = 1 << 22
# Up to this many members with more posts than that are compared without listing their pairs.
ACTIVE_MEMBERS, ACTIVE_POSTS = 8, 2_000


def post_fans(ratings: DataFrame, min_rating: float = 1.0) -> DataFrame:
    """Distinct ``(user_id, post_id)`` with a rating of at least ``min_rating``."""
    return ratings.where(F.col("rating") >= min_rating).select("user_id", "post_id").distinct()


def _count_pairs(posts_per_row: int):
    """From ``(posts, first)`` to the number of times each pair of posts met: posts
    ``first`` to ``first + posts_per_row`` of each list are paired with those after them."""

    def count(left: list[np.ndarray], right: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.stack([np.concatenate(left), np.concatenate(right)])
        pairs = pairs[:, np.lexsort(pairs[::-1])]
        first = np.flatnonzero(np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)))
        times = np.diff(np.append(first, pairs.shape[1]))
        return pa.RecordBatch.from_arrays([pa.array(pairs[0, first]), pa.array(pairs[1, first]), pa.array(times)], ["a", "b", "fans"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right, size = [], [], 0
        for batch in batches:
            for posts, first in zip(batch.column(0), batch.column(1).to_pylist()):
                posts = posts.values.to_numpy()
                paired = np.arange(first, min(first + posts_per_row, len(posts)))
                i, j = np.nonzero(np.arange(len(posts)) > paired[:, None])
                left.append(posts[first + i])
                right.append(posts[j])
                size += len(i)
                if size >= PAIRS_AT_ONCE:
                    yield count(left, right)
                    left, right, size = [], [], 0
        if size:
            yield count(left, right)

    return pair


def _nearest_by_active(sizes: DataFrame, k: int) -> DataFrame:
    """``(a, b, fans)`` with 0 ``fans``: pairs of posts that share active members, all that can be among a
    post's ``k`` most similar unless the two share another member, too.

    ``sizes(post_id, n, active)`` has a bit in ``active`` for each active fan.  Among posts that
    share equally many active members with a post and no other, those with fewest fans are most similar to it, ties by smaller
    id; so ``k`` of them, and one for the post itself, are enough.
    """
    def first(rows: DataFrame, *groups: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*groups).orderBy("n", "post_id"))
        return rows.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")

    liked = sizes.where("active <> 0")
    fewest = first(liked, "active")
    groups = liked.select(F.col("active").alias("of")).distinct()
    shared = F.bit_count(F.col("of").bitwiseAND(F.col("active")))
    near = first(fewest.crossJoin(F.broadcast(groups)).withColumn("shared", shared).where("shared > 0"), "of", "shared")
    pairs = (liked.select(F.col("post_id").alias("p"), F.col("active").alias("of"))
             .join(F.broadcast(near.select("of", F.col("post_id").alias("q"))), "of").where("p <> q"))
    return pairs.select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"), F.lit(0).cast("long").alias("fans"))


def similar_posts(fans: DataFrame, k: int = 9) -> DataFrame:
    """``(post_id, rank, similar_post_id, common_fans, similarity)``: the ``k`` posts that share most
    fans with each post, relative to the fans of either; ties by smaller id.

    ``fans`` has distinct (user_id, post_id).  A member's pairs of posts grow with the square of their
    number.  The few most active members like a share of all posts, so their pairs aren't listed: they are
    counted for the pairs that others share, and for those that can be among the ``k`` best without
    others.  The lists of all other members are cut into rows that any task can pair.  Pairs
    are counted within tasks and only the counts are shuffled, at most one per task portion and pair.
    """
    fans = checkpointed(fans)
    most = (fans.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > ACTIVE_POSTS)
            .orderBy(F.desc("n"), "user_id").limit(ACTIVE_MEMBERS).collect())
    active = [r["user_id"] for r in most]
    bit = F.lit(0).cast("long")
    for i, user in enumerate(active):
        bit = F.when(F.col("user_id") == user, F.lit(1 << i).cast("long")).otherwise(bit)
    sizes = fans.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"), F.sum(bit).alias("active"))
    lists = (fans.where(~F.col("user_id").isin(active)).groupBy("user_id")
             .agg(F.sort_array(F.collect_set("post_id")).alias("posts")).where(F.size("posts") > 1))
    rows = (lists.select("posts", F.explode(F.sequence(F.lit(0), F.size("posts") - 1, F.lit(POSTS_PER_ROW))).alias("first"))
            .repartition(F.xxhash64("posts", "first")))
    met = rows.mapInArrow(_count_pairs(POSTS_PER_ROW), "a long, b long, fans long")
    if active:
        sizes = checkpointed(sizes)
        met = met.unionByName(_nearest_by_active(sizes, k))
    common = met.groupBy("a", "b").agg(F.sum("fans").alias("fans"))
    both_active = F.bit_count(F.col("active_a").bitwiseAND(F.col("active_b")))
    side = lambda name: sizes.select(F.col("post_id").alias(name), F.col("n").alias(f"fans_{name}"), F.col("active").alias(f"active_{name}"))
    scored = (common.join(side("a"), "a").join(side("b"), "b").withColumn("common_fans", F.col("fans") + both_active)
              .withColumn("similarity", F.col("common_fans") / (F.col("fans_a") + F.col("fans_b") - F.col("common_fans"))))
    both = F.explode(F.array(F.struct(F.col("a").alias("post_id"), F.col("b").alias("similar_post_id")),
                             F.struct(F.col("b").alias("post_id"), F.col("a").alias("similar_post_id"))))
    ranked = Window.partitionBy("post_id").orderBy(F.desc("similarity"), "similar_post_id")
    return (scored.select(both.alias("p"), "common_fans", "similarity").select("p.*", "common_fans", "similarity")
            .withColumn("rank", F.row_number().over(ranked).cast("int")).where(F.col("rank") <= k)
            .select("post_id", "rank", "similar_post_id", "common_fans", "similarity"))
