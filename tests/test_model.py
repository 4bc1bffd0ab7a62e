"""Id indexing and the pair-based implicit ALS: laws, repeatability, the
objective, and the solved vectors against normal equations built from rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedweave.operators import model
from feedweave.operators.ratings import interaction_ratings


def test_index_order_frequency_then_text(spark):
    # Made-up rating rows: user ids repeated by frequency.
    ids = [7, 7, 7, 2, 2, 10, 10, 9]
    ratings = spark.createDataFrame([(i, 100 + n) for n, i in enumerate(ids)], "user_id bigint, post_id bigint")
    idx = model.index_ids(ratings).where("kind = 'user'").orderBy("idx")
    assert [(r.id, r.idx) for r in idx.collect()] == [(7, 0), (10, 1), (2, 2), (9, 3)]


def test_positions_are_dense_across_partitions(spark):
    from feedweave.operators.positions import with_positions
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    pos = with_positions(df, [F.col("k").desc()], "p", partitions=13)
    rows = pos.collect()
    assert sorted(r.p for r in rows) == list(range(5000))
    assert all(r.p == 4999 - r.k for r in rows)


def _rows():
    # Made-up ratings with repeats, zero ratings and several ratings per pair.
    rows = [(u, p, float((u * p) % 3)) for u in range(12) for p in range(15) if (u + p) % 4 == 0]
    return rows + [(0, 0, 1.0), (0, 0, 2.0), (1, 3, 0.1)]
