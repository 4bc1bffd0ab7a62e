"""The most popular posts for members without recommendations of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def popular_feed(members: DataFrame, ratings: DataFrame, tags_by_post: DataFrame, n: int = 9) -> DataFrame:
    """``(user_id, slot, post_id, popularity, tag_match)``: ``n`` posts for each of
    ``members(user_id, tags)``, first those that share a tag with the member, then the others,
    both by total rating, ties by smaller post id.

    Only the ``n`` most popular posts of each tag and of all posts are needed: a member with
    fewer than ``n`` matching posts has all of them in the lists of their tags, and among
    the ``n`` most popular posts at least as many don't match as are still missing.  So a
    member meets short lists, never the whole catalog.
    """
    totals = ratings.groupBy("post_id").agg(F.sum(F.col("rating").cast("decimal(20,6)")).alias("total"))
    # Sorts ascending from the most popular post on.
    posts = totals.select("post_id", F.struct((-F.col("total")).alias("less"), "post_id").alias("post"))
    best = [row["post"] for row in posts.orderBy("post").limit(n).collect()]
    tagged = (posts.join(tags_by_post, "post_id")
              .select("post", F.explode(F.array_distinct(F.array_compact("tags"))).alias("tag")))
    place = F.row_number().over(Window.partitionBy("tag").orderBy("post"))
    by_tag = tagged.withColumn("place", place).where(F.col("place") <= n).groupBy("tag").agg(F.collect_list("post").alias("posts"))
    interests = members.select("user_id", F.explode(F.array_distinct(F.array_compact("tags"))).alias("tag"))
    matching = (interests.join(by_tag, "tag").groupBy("user_id")
                .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("posts")))).alias("matching")))
    kind = posts.schema["post"].dataType.simpleString()
    overall = F.array(*[F.struct(F.lit(p["less"]).alias("less"), F.lit(p["post_id"]).alias("post_id")) for p in best]).cast(f"array<{kind}>")
    found = F.coalesce("matching", F.array().cast(f"array<{kind}>"))

    def card(matches: bool):
        return lambda p: F.struct(p["post_id"].alias("post_id"), (-p["less"]).cast("double").alias("popularity"), F.lit(matches).alias("tag_match"))

    cards = F.concat(F.transform(found, card(True)), F.transform(F.array_except(overall, found), card(False)))
    return (members.select("user_id").join(matching, "user_id", "left")
            .select("user_id", F.posexplode(F.slice(cards, 1, n)).alias("slot", "card")).select("user_id", "slot", "card.*"))
