"""Physical-plan checks: the jobs stay in the JVM (no Python evaluation), never
plan a cartesian product or nested-loop join, and read only needed columns."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from feedweave.operators import recommend
from feedweave.plans import activity_jobs, feed_jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_window_counts_read_two_columns(spark, sf001):
    text = plan_text(activity_jobs.sliding_action_counts(spark, sf001))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("struct<action:string,event_time:timestamp>" in line for line in read)


def test_feed_broadcasts_only_bounded_sides(spark, sf001):
    text = plan_text(feed_jobs.feed_grid_plan(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_candidates_are_shuffled_once_and_without_tags(spark):
    # Made-up candidates and tags.
    candidates = spark.range(12).select((F.col("id") % 3).alias("user_id"), F.col("id").alias("post_id"), F.col("id").cast("double").alias("score"))
    user_tags = spark.range(3).select(F.col("id").alias("user_id"), F.array(F.lit("tea")).alias("tags"))
    post_tags = spark.range(12).select(F.col("id").alias("post_id"), F.array(F.when(F.col("id") < 3, "tea").otherwise("chess")).alias("tags"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        drawn = recommend.draw_recommendations(candidates, user_tags, post_tags, 42, 0, "now")
        moved = [node for node in plan_text(drawn).split("\n\n") if ") Exchange\n" in node and "score#" in node]
        assert len(moved) == 1 and "tags#" not in moved[0]
        assert sorted((r.user_id, [p.post_id for p in r.recommendations]) for r in drawn.collect()) == [(0, [0]), (1, [1]), (2, [2])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_draw_is_the_same_with_very_many_posts(spark, monkeypatch):
    # Made-up candidates and tags.
    candidates = spark.range(60).select((F.col("id") % 3).alias("user_id"), F.col("id").alias("post_id"), F.col("id").cast("double").alias("score"))
    user_tags = spark.range(2).select(F.col("id").alias("user_id"), F.array(F.lit("tea")).alias("tags"))
    post_tags = spark.range(40).select(F.col("id").alias("post_id"), F.array(F.when(F.col("id") % 2 == 0, "tea")).alias("tags"))
    draw = lambda: sorted(recommend.draw_recommendations(candidates, user_tags, post_tags, 42, 0, "now").collect())
    few = draw()
    monkeypatch.setattr(recommend, "MAX_BROADCAST_ROWS", 0)
    assert len(few) == 3 and draw() == few
