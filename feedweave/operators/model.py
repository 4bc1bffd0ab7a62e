"""Dense id indexing of the rating table: users and posts numbered from 0,
most frequent first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.operators.positions import with_positions
from feedweave.session import checkpointed


def index_ids(ratings: DataFrame) -> DataFrame:
    """(kind, id, frequency, idx) for every user ('user') and post ('post').

    ``idx`` numbers one kind's ids from 0 by frequency descending, ties by the
    id written as decimal text (so 10 precedes 2).  Frequencies come from a
    partial aggregate.  Both kinds are numbered in one range-partitioned sort
    (kind first), and a kind's numbers start where its first row sits, so no
    label list is gathered on the driver and no single task sorts all ids.
    """
    freq = (ratings.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("frequency"))
            .select(F.lit("user").alias("kind"), "id", "frequency")
            .unionByName(ratings.groupBy(F.col("post_id").alias("id"))
                         .agg(F.count(F.lit(1)).alias("frequency"))
                         .select(F.lit("post").alias("kind"), "id", "frequency")))
    numbered = with_positions(freq, [F.col("kind"), F.col("frequency").desc(),
                                     F.col("id").cast("string")], "__pos")
    starts = numbered.groupBy("kind").agg(F.min("__pos").alias("__start"))
    index = (numbered.join(F.broadcast(starts), "kind")
             .select("kind", "id", "frequency", (F.col("__pos") - F.col("__start")).cast("int").alias("idx")))
    # Materialised: the index is joined several times per cycle and is small
    # (one row per id).
    return checkpointed(index)
