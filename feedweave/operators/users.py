"""The member table: id pool, name checks, id allocation and bulk sign-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.functions.hashing import seeded_md5
from feedweave.operators.positions import with_positions
from feedweave.operators.ratings import registered_user_ids


def used_user_ids(accounts: DataFrame) -> DataFrame:
    """Distinct ids in use."""
    return registered_user_ids(accounts)


def free_user_ids(accounts: DataFrame, lo: int = 1, hi: int = 1000) -> DataFrame:
    """Ids in the pool ``lo..hi`` (inclusive) that no account uses."""
    spark = accounts.sparkSession
    pool = spark.range(lo, hi + 1).select(F.col("id").alias("user_id"))
    return pool.join(used_user_ids(accounts), "user_id", "left_anti")


def new_usernames(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests whose name is free, the earliest request winning a repeated name.

    Names compare exactly (case, spaces and Unicode form matter); the empty
    string is an ordinary name.
    """
    taken = accounts.select("username").where(F.col("username").isNotNull()).distinct()
    earliest = requests.groupBy("username").agg(F.min("request_id").alias("request_id"))
    return (earliest.join(taken, "username", "left_anti")
            .select("request_id", "username"))


def allocate_user_ids(accepted: DataFrame, free: DataFrame, seed: int = 42) -> DataFrame:
    """Give the k-th accepted request (by request_id) the k-th free id, free ids
    being ordered by the MD5 of ``'seed:id'`` then id; null once ids run out.

    Requests and ids are numbered in parallel and meet on their number, so
    neither side has a size limit.
    """
    numbered_ids = with_positions(free.select("user_id"),
                                  [seeded_md5(F.lit(seed), F.col("user_id")), F.col("user_id")], "__k")
    return (with_positions(accepted.select("request_id", "username"), [F.col("request_id")], "__k")
            .join(numbered_ids, "__k", "left")
            .select("request_id", "username", F.col("user_id").cast("bigint")))


def register_users(requests: DataFrame, accounts: DataFrame, lo: int = 1, hi: int = 1000,
                   seed: int = 42) -> DataFrame:
    """Outcome of every sign-up request: ``created`` with its new id,
    ``name_taken`` (the name exists, or an earlier request has it) or
    ``pool_exhausted``.  Names are checked before ids are allocated."""
    accepted = new_usernames(requests, accounts)
    allocated = allocate_user_ids(accepted, free_user_ids(accounts, lo, hi), seed)
    outcome = (F.when(F.col("__accepted").isNull(), "name_taken")
               .when(F.col("user_id").isNull(), "pool_exhausted")
               .otherwise("created"))
    decided = (requests.select("request_id", "username")
               .join(allocated.select("request_id", "user_id", F.lit(True).alias("__accepted")),
                     "request_id", "left"))
    return decided.select("request_id", "username", outcome.alias("outcome"),
                          F.col("user_id").cast("bigint"))


def created_accounts(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """New member documents for created requests: id, name, sign-up time and
    request, no tags and no password (credentials are never stored by this job)."""
    times = requests.select("request_id", F.col("requested_at").alias("created_at"))
    return (outcomes.where(F.col("outcome") == "created").join(times, "request_id")
            .select("user_id", "username", F.lit(None).cast("array<string>").alias("tags"), "created_at", "request_id"))


def duplicate_account_report(accounts: DataFrame) -> DataFrame:
    """Ids and names on more than one account document, with the number of
    documents and the smallest account id among them."""
    def dupes(kind: str, col) -> DataFrame:
        return (accounts.where(col.isNotNull()).groupBy(col.alias("value"))
                .agg(F.count(F.lit(1)).alias("documents"), F.min("account_id").alias("first_account"))
                .where(F.col("documents") > 1)
                .select(F.lit(kind).alias("kind"), "value", "documents", "first_account"))
    return dupes("user_id", F.col("user_id").cast("string")).unionByName(
        dupes("username", F.col("username")))
