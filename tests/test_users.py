"""Sign-up rules on small hand-built member tables."""

import tempfile

from pyspark.sql import functions as F

from feedweave.operators import users
from feedweave.plans import user_jobs


def test_register_names_first_then_pool(spark):
    # Made-up members and applicants: ids 1..3 taken, one free id (4) in pool 1..4.
    accounts = spark.createDataFrame([(1, "taken"), (2, "x"), (3, "y")], "user_id bigint, username string")
    requests = spark.createDataFrame([(10, "taken"), (11, "a"), (12, "a"), (13, "b"), (14, "Taken")],
                                     "request_id bigint, username string")
    out = {r.request_id: (r.outcome, r.user_id)
           for r in users.register_users(requests, accounts, 1, 4, 42).collect()}
    assert out[10] == ("name_taken", None) and out[12] == ("name_taken", None)
    assert out[11] == ("created", 4)
    assert out[13] == ("pool_exhausted", None) and out[14] == ("pool_exhausted", None)


def test_allocation_is_distinct_and_repeatable(spark):
    accounts = spark.createDataFrame([(i, f"u{i}") for i in range(1, 50, 3)], "user_id bigint, username string")
    requests = spark.createDataFrame([(i, f"n{i % 40}") for i in range(100)], "request_id bigint, username string")
    accepted = users.new_usernames(requests, accounts)
    assert accepted.count() == 40
    free = users.free_user_ids(accounts, 1, 60)
    a = users.allocate_user_ids(accepted, free, 42)
    ids = [r.user_id for r in a.collect() if r.user_id is not None]
    assert len(ids) == len(set(ids)) == 40
    assert set(ids) <= {r.user_id for r in free.collect()}
    b = users.allocate_user_ids(accepted.repartition(5), free, 42)
    assert a.exceptAll(b).count() == 0


def test_empty_string_is_a_name_and_case_matters(spark):
    accounts = spark.createDataFrame([(1, "Fern_owl1")], "user_id bigint, username string")
    requests = spark.createDataFrame([(1, ""), (2, ""), (3, "fern_owl1"), (4, "Fern_owl1"), (5, " Fern_owl1")],
                                     "request_id bigint, username string")
    kept = sorted(r.request_id for r in users.new_usernames(requests, accounts).collect())
    assert kept == [1, 3, 5]


def test_duplicate_report(spark):
    accounts = spark.createDataFrame(
        [("b", 1, "x"), ("a", 1, "y"), ("c", 2, "y"), ("d", None, "z"), ("e", None, "z ")],
        "account_id string, user_id bigint, username string")
    got = {(r.kind, r.value): (r.documents, r.first_account)
           for r in users.duplicate_account_report(accounts).collect()}
    assert got == {("user_id", "1"): (2, "a"), ("username", "y"): (2, "a")}


def test_next_batch_sees_created_members(spark):
    # Made-up members and applicants; "b" applies again in the second batch.
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/members"
    spark.createDataFrame([(1, "a", None, None, None)], "user_id long, username string, tags array<string>, "
                          "created_at timestamp, request_id long").write.parquet(path)
    batches = [[(1, "a"), (2, "b"), (3, "c")], [(4, "b"), (5, "d"), (6, "e")]]
    outcomes = {}
    for batch in batches:
        requests = spark.createDataFrame(batch, "request_id long, username string").withColumn(
            "requested_at", F.timestamp_seconds("request_id"))
        outcomes |= {r.request_id: r.outcome for r in user_jobs.sign_up(spark, requests, path, lo=1, hi=4).collect()}
    assert outcomes == {1: "name_taken", 2: "created", 3: "created", 4: "name_taken", 5: "created", 6: "pool_exhausted"}
    members = spark.read.parquet(path).orderBy("request_id").collect()
    assert [(r.username, r.request_id, r.tags) for r in members] == [("a", None, None), ("b", 2, None), ("c", 3, None),
                                                                   ("d", 5, None)]
    assert sorted(r.user_id for r in members) == [1, 2, 3, 4]


def test_daily_sign_ups_equal_one_by_one(spark, sf0001):
    accounts = spark.read.parquet(f"{sf0001}/accounts.parquet").collect()
    names, used = {r.username for r in accounts}, {r.user_id for r in accounts}
    free = spark.range(1, 1001).selectExpr("id", "md5('42:' || id) as h").orderBy("h", "id").collect()
    ids = iter([r.id for r in free if r.id not in used])
    expected = {}
    for r in spark.read.parquet(f"{sf0001}/signup_requests.parquet").orderBy("request_id").collect():
        if r.username not in names and (new := next(ids, None)) is not None:
            names.add(r.username)
            expected[r.request_id] = (new, r.username, r.requested_at)
    table = user_jobs.daily_signups(spark, sf0001).collect()
    assert len(table) == len(accounts) + len(expected)
    assert {r.request_id: (r.user_id, r.username, r.created_at) for r in table if r.request_id} == expected
