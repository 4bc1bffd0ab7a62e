"""The recommender's training data as a table that grows day by day.

Each day adds its own sums per member and post, and the numbers of ids that no
earlier day has.  Nothing stored is ever rewritten, so a cycle reads only the new
day's events, and the sums over all days are exactly those of the full history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.operators.positions import with_positions
from feedweave.sources.committed import CommittedTable

KINDS = {"user": "user_id", "post": "post_id"}
EPOCH = dt.date(1970, 1, 1)


class TrainingTable:
    """Sums per member and post, and lasting numbers from 0 for both, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.sums = CommittedTable(spark, f"{root}/sums")
        self.numbers = CommittedTable(spark, f"{root}/numbers")

    def add_day(self, day: dt.date, ratings: DataFrame) -> bool:
        """Add the rating rows of ``day``; False if the table holds that day.  Days are added oldest first.

        New ids take the next free numbers, smaller ids first.  They are committed last, and readers see a day only
        then; a day that was interrupted is finished by adding it again.
        """
        batch = (day - EPOCH).days
        if batch in self.numbers.batches():
            return False
        rating = F.col("rating").cast("decimal(20,6)")
        sums = ratings.groupBy("user_id", "post_id").agg(
            F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("rating") > 0, True)).alias("rated_events"),
            F.sum(rating).alias("total_rating"))
        self.sums.write(sums, batch)
        return self._number_new_ids(batch, self.sums.newest())

    def _number_new_ids(self, batch: int, ids: DataFrame) -> bool:
        new = ids.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).unionByName(
            ids.select(F.lit("post").alias("kind"), F.col("post_id").alias("id"))).distinct()
        held, used = self.numbers.all(), dict.fromkeys(KINDS, 0)
        if held is not None:
            used = self.numbers.record()["used"]
            new = new.join(held.select("kind", "id"), ["kind", "id"], "left_anti")
        placed = with_positions(new, [F.col("kind"), F.col("id")])
        added = {r["kind"]: r for r in placed.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("first")).collect()}
        offset = F.lit(0)
        for kind, row in added.items():
            offset = F.when(F.col("kind") == kind, F.lit(used[kind] - row["first"])).otherwise(offset)
        numbered = placed.select("kind", "id", (F.col("position") + offset).cast("long").alias("number"))
        return self.numbers.write(numbered, batch, used={k: n + (added[k]["n"] if k in added else 0) for k, n in used.items()})

    def pairs(self) -> DataFrame:
        """One row per (user_id, post_id): both numbers and the sums over all days."""
        complete = self.sums.all(before=self.numbers.batches()[-1] + 1)
        totals = complete.groupBy("user_id", "post_id").agg(
            F.sum("events").alias("events"), F.sum("rated_events").alias("rated_events"), F.sum("total_rating").alias("total_rating"))
        numbers = self.numbers.all()
        for kind, column in KINDS.items():
            totals = totals.join(numbers.where(F.col("kind") == kind)
                                 .select(F.col("id").alias(column), F.col("number").alias(f"{kind}_number")), column)
        return totals.select("user_id", "post_id", "user_number", "post_number", "events", "rated_events",
                             F.col("total_rating").cast("double").alias("total_rating"))


def training_sums(pairs: DataFrame, alpha: float = 1.0) -> DataFrame:
    """The table's pairs as the solver takes them (``factorize.train_on_sums``).  Ratings are never negative."""
    weight = F.lit(alpha) * F.col("total_rating")
    return pairs.select("user_id", "post_id", weight.alias("a"),
                        (F.col("rated_events").cast("double") + weight).alias("b"), F.col("rated_events").alias("npos"))
