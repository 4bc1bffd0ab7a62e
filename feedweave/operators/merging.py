"""Members with several account documents: which documents belong together, and
rows of other tables moved to the id that survives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.operators.components import connected_components
from feedweave.operators.skew import split_hot_join
from feedweave.session import checkpointed


def surviving_ids(accounts: DataFrame) -> DataFrame:
    """``(user_id, member_id)`` for every id that gives way to a smaller id of the same member.

    Documents with the same id or exactly the same name are one member's, however long the
    chain.  An id is linked with the smallest id on each of its names, so a name on very many
    documents costs one link per id, and only ids that share a name enter the graph.
    """
    named = accounts.where("user_id is not null and username is not null").select("user_id", "username").distinct()
    first = named.groupBy("username").agg(F.min("user_id").alias("b"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    links = split_hot_join(named, first, "username").select(F.col("user_id").alias("a"), "b")
    return (connected_components(links).where(F.col("node") != F.col("component"))
            .select(F.col("node").alias("user_id"), F.col("component").alias("member_id")).distinct())


def merge_duplicate_accounts(accounts: DataFrame, survivors: DataFrame) -> DataFrame:
    """Each account document with its ``member_id``, the member's smallest id, and the
    number of the member's ``documents``.

    ``survivors`` is the result of ``surviving_ids`` for the same accounts.  Documents of a
    name that has no id anywhere form a member without an id; a document with neither
    id nor name stands alone.
    """
    by_name = (accounts.where("username is not null and user_id is not null").groupBy("username")
               .agg(F.min("user_id").alias("__named")))
    known = split_hot_join(accounts.select("account_id", "user_id", "username"), by_name, "username", "left")
    anchored = known.withColumn("__anchor", F.coalesce("user_id", "__named")).drop("__named")
    moved = survivors.select(F.col("user_id").alias("__anchor"), "member_id")
    member = F.coalesce("member_id", "__anchor")
    who = F.coalesce(F.concat(F.lit("id "), member.cast("string")), F.concat(F.lit("name "), F.col("username")),
                     F.concat(F.lit("document "), F.col("account_id")))
    owned = checkpointed(split_hot_join(anchored, moved, "__anchor", "left")
                         .select("account_id", "user_id", "username", member.alias("member_id"), who.alias("__who")))
    sizes = owned.groupBy("__who").agg(F.count(F.lit(1)).alias("documents"))
    return split_hot_join(owned, sizes, "__who", "left").select("account_id", "user_id", "username", "member_id", "documents")


def move_to_survivors(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """``rows`` with each ``user_id`` that gave way replaced by the surviving one.  Other
    ids, nulls and all other columns stay, and no row is dropped or merged."""
    joined = split_hot_join(rows, survivors.select("user_id", F.col("member_id").alias("__member")), "user_id", "left")
    return joined.select(*[F.coalesce("__member", "user_id").alias(c) if c == "user_id" else F.col(c) for c in rows.columns])
