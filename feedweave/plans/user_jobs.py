"""Member-table jobs: id pool, name checks, allocation, bulk sign-up, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.functions.time import day_of
from feedweave.operators import merging, users
from feedweave.session import checkpointed, new_work_dir
from feedweave.sources.tables import read_table

POOL_LO = 1
POOL_HI = 1000
SEED = 42


def free_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the pool that no account uses."""
    return users.free_user_ids(read_table(spark, tables_dir, "accounts", ["user_id"]), POOL_LO, POOL_HI)


def new_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up requests with a free name, earliest request per name."""
    return users.new_usernames(read_table(spark, tables_dir, "signup_requests"),
                               read_table(spark, tables_dir, "accounts", ["username"]))


def allocate_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random free id for each accepted request, repeatable from the seed."""
    accounts = read_table(spark, tables_dir, "accounts", ["user_id", "username"])
    accepted = users.new_usernames(read_table(spark, tables_dir, "signup_requests"), accounts)
    return users.allocate_user_ids(accepted, users.free_user_ids(accounts, POOL_LO, POOL_HI), SEED)


def sign_up(spark: SparkSession, requests: DataFrame, members_path: str, lo: int = POOL_LO,
            hi: int = POOL_HI, seed: int = SEED) -> DataFrame:
    """Decide every request against the member table at ``members_path`` and
    append the created members to it, so that the next batch sees them.
    Returns the outcomes.  One batch runs at a time."""
    path = f"{new_work_dir(spark, 'sign-up')}/outcomes"
    members = spark.read.parquet(members_path).select("user_id", "username")
    users.register_users(requests, members, lo, hi, seed).write.parquet(path)
    outcomes = spark.read.parquet(path)
    users.created_accounts(outcomes, requests).write.mode("append").parquet(members_path)
    return outcomes


def _member_table(spark: SparkSession, tables_dir: str) -> str:
    """A copy of the stored accounts that sign-ups can be appended to."""
    path = f"{new_work_dir(spark, 'members')}/members"
    (read_table(spark, tables_dir, "accounts", ["user_id", "username", "tags", "created_at"])
     .withColumn("request_id", F.lit(None).cast("bigint")).write.parquet(path))
    return path


def register_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk sign-up: every request's outcome.  Created members join the others
    in a member table in the work folder."""
    return sign_up(spark, read_table(spark, tables_dir, "signup_requests"), _member_table(spark, tables_dir))


def daily_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member table after signing up each UTC day's requests in turn."""
    requests = read_table(spark, tables_dir, "signup_requests").withColumn("day", day_of("requested_at"))
    members = _member_table(spark, tables_dir)
    for row in requests.select("day").distinct().orderBy("day").collect():  # one row a day
        sign_up(spark, requests.where(F.col("day") == row["day"]).drop("day"), members)
    return spark.read.parquet(members).select("user_id", "username", "created_at", "request_id")


def duplicate_account_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids and names that appear on more than one account document."""
    return users.duplicate_account_report(
        read_table(spark, tables_dir, "accounts", ["account_id", "user_id", "username"]))


def merge_duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the documents that racing sign-ups left for one member.

    The event log and the stored recommendations are written anew in the work folder, with
    the surviving id in place of each id that gave way.  Returns every
    account document with its member.
    """
    accounts = read_table(spark, tables_dir, "accounts", ["account_id", "user_id", "username"])
    survivors = checkpointed(merging.surviving_ids(accounts))
    work = new_work_dir(spark, "merged-accounts")
    for name in ("post_events", "user_recommendations"):
        merging.move_to_survivors(read_table(spark, tables_dir, name), survivors).write.parquet(f"{work}/{name}.parquet")
    merging.merge_duplicate_accounts(accounts, survivors).write.parquet(f"{work}/accounts.parquet")
    return read_table(spark, work, "accounts")


FREE_POOL_IDS_SQL = """
SELECT r.id AS user_id FROM range(1, 1001) AS r(id)
WHERE r.id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
"""

FREE_NAME_REQUESTS_SQL = """
SELECT min(request_id) AS request_id, username FROM signup_requests
WHERE username NOT IN (SELECT username FROM accounts WHERE username IS NOT NULL)
GROUP BY username
"""

_ALLOCATION_SQL = """
WITH accepted AS (
  SELECT min(request_id) AS request_id, username FROM signup_requests
  WHERE username NOT IN (SELECT username FROM accounts WHERE username IS NOT NULL)
  GROUP BY username
), free AS (
  SELECT r.id AS user_id, row_number() OVER (ORDER BY md5('42:' || CAST(r.id AS VARCHAR)), r.id) AS k
  FROM range(1, 1001) AS r(id)
  WHERE r.id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY request_id) AS k FROM accepted
), allocated AS (
  SELECT n.request_id, n.username, CAST(f.user_id AS BIGINT) AS user_id
  FROM numbered n LEFT JOIN free f USING (k)
)
"""

ALLOCATED_IDS_SQL = _ALLOCATION_SQL + "SELECT request_id, username, user_id FROM allocated"

SIGN_UP_OUTCOMES_SQL = _ALLOCATION_SQL + """
SELECT r.request_id, r.username,
       CASE WHEN a.request_id IS NULL THEN 'name_taken'
            WHEN a.user_id IS NULL THEN 'pool_exhausted' ELSE 'created' END AS outcome,
       a.user_id
FROM signup_requests r LEFT JOIN allocated a USING (request_id)
"""

DUPLICATE_ACCOUNTS_SQL = """
SELECT 'user_id' AS kind, CAST(user_id AS VARCHAR) AS value, count(*) AS documents,
       min(account_id) AS first_account
FROM accounts WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'username', username, count(*), min(account_id)
FROM accounts WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1
"""

# Follows shared names from id to id until no new id turns up.
MERGED_ACCOUNTS_SQL = """
WITH RECURSIVE reach AS (
  SELECT DISTINCT user_id AS id, user_id AS seen FROM accounts WHERE user_id IS NOT NULL
  UNION
  SELECT r.id, b.user_id FROM reach r JOIN accounts a ON a.user_id = r.seen
  JOIN accounts b ON b.username = a.username WHERE b.user_id IS NOT NULL
), members AS (
  SELECT id, min(seen) AS member_id FROM reach GROUP BY id
), owned AS (
  SELECT a.*, m.member_id FROM (
    SELECT account_id, user_id, username,
           coalesce(user_id, min(user_id) OVER (PARTITION BY username)) AS anchor FROM accounts) a
  LEFT JOIN members m ON m.id = a.anchor
)
SELECT account_id, user_id, username, member_id,
       count(*) OVER (PARTITION BY member_id, CASE WHEN member_id IS NULL THEN coalesce('n' || username, 'd' || account_id) END) AS documents
FROM owned
"""
