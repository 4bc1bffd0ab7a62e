"""Cleaning and rating rules on hand-made dirty rows."""

from pyspark.sql import functions as F

from feedweave.operators.ratings import clean_event_ids, interaction_ratings, registered_events


def test_text_ids_follow_cast_rules(spark):
    # Made-up log rows with ids stored as text, as an untyped store may hold them.
    rows = [("1", None), ("1", "x"), ("1", "7.9"), ("1", "-1"), ("1", " 7 "), ("1", "0"), ("1", "-2"),
            ("y", "5"), (None, "6")]
    df = spark.createDataFrame(rows, "user_id string, post_id string").withColumn("action", F.lit("like"))
    got = sorted((r.user_id, r.post_id) for r in clean_event_ids(df).collect())
    assert got == [(1, -2), (1, 0), (1, 7)]


def test_numeric_fraction_id_truncates(spark):
    df = spark.createDataFrame([(1, 7.9, "view"), (1, -1.0, "view")], "user_id bigint, post_id double, action string")
    assert [r.post_id for r in clean_event_ids(df).collect()] == [7]


def test_rating_cases(spark):
    members = spark.createDataFrame([(1,), (1,), (None,)], "user_id bigint")
    rows = [(1, 5, "\t LIKE\n"), (1, 5, "poke"), (1, 5, None), (1, 6, " Share"), (1, 7, "comment"),
            (1, 8, "view"), (2, 5, "like"), (None, 5, "like"), (1, -1, "like")]
    events = spark.createDataFrame(rows, "user_id bigint, post_id bigint, action string")
    got = sorted((r.post_id, r.action, r.rating) for r in interaction_ratings(events, members).collect())
    assert got == [(5, "like", 1.0), (5, "none", 0.0), (5, "poke", 0.0), (6, "share", 2.0),
                   (7, "comment", 1.5), (8, "view", 0.1)]


def test_missing_action_column_reads_as_view(spark):
    members = spark.createDataFrame([(1,)], "user_id bigint")
    events = spark.createDataFrame([(1, 5), (1, 6)], "user_id bigint, post_id bigint")
    assert {r.rating for r in interaction_ratings(events, members).collect()} == {0.1}


def test_two_account_documents_do_not_multiply(spark):
    members = spark.createDataFrame([(1,), (1,)], "user_id bigint")
    events = spark.createDataFrame([(1, 5), (1, 5), (None, 5)], "user_id bigint, post_id bigint")
    assert registered_events(events, members).count() == 2
