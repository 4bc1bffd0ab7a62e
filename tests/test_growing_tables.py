"""Tables written in batches: the commit records, the live activity view, the
repeating recommendation cycle, the training table and folded-in members."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from feedweave.functions.text import normalize_action
from feedweave.operators import similar
from feedweave.operators.activity import activity_columns, order_windows
from feedweave.operators.ingest import parse_event_payloads
from feedweave.operators.training_table import TrainingTable
from feedweave.plans import model_jobs, stream_jobs
from feedweave.schemas import PAYLOAD_FIELDS

DRAIN = {"availableNow": True}


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_live_view_equals_batch_counts(spark, sf0001):
    view = stream_jobs.live_activity_view(spark, sf0001)
    events = parse_event_payloads(spark.read.parquet(f"{sf0001}/topic_messages.parquet"))
    rows = sorted(spark_rows(view))
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and [r[1] for r in rows] == sorted(r[1] for r in rows)
    assert sum(sum(r[3:]) for r in rows) == 2 * events.count()
    shares = events.where(normalize_action("action") == "share").count()
    assert sum(r[6] for r in rows) == 2 * shares
    assert sorted(spark_rows(order_windows(activity_columns(events)))) == rows


def envelopes(spark, bodies, first_offset):
    """Topic records with made-up bodies."""
    rows = [(None, b.encode(), "t", 0, first_offset + i, dt.datetime(2025, 3, 1), 0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int").coalesce(1)


def test_interactions_equal_distinct_payloads(spark, sf0001):
    parsed = parse_event_payloads(spark.read.parquet(f"{sf0001}/topic_messages.parquet")).select(*PAYLOAD_FIELDS)
    known = F.col("user_id").isNotNull() & F.col("post_id").isNotNull() & F.col("timestamp").isNotNull()
    expected = parsed.where(known).distinct().unionByName(parsed.where(~known))
    assert sorted(map(str, spark_rows(stream_jobs.store_interactions_once(spark, sf0001)))) == sorted(map(str, spark_rows(expected)))


def test_training_table_keeps_its_numbers(spark, work):
    table = TrainingTable(spark, f"{work}/t")
    day = lambda rows: spark.createDataFrame(rows, "user_id long, post_id long, rating double")
    assert table.add_day(dt.date(2025, 3, 1), day([(5, 1, 0.1), (5, 1, 1.0), (9, 2, 0.0)]))
    before = {r.user_id: r.user_number for r in table.pairs().collect()}
    assert table.add_day(dt.date(2025, 3, 2), day([(1, 2, 2.0), (5, 1, 0.1), (1, 0, 1.5)]))
    assert not table.add_day(dt.date(2025, 3, 2), day([(77, 77, 1.0)]))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in table.pairs().collect()}
    assert before == {5: 0, 9: 1}
    assert got == {(5, 1): (0, 0, 3, 3, 1.2), (9, 2): (1, 1, 1, 0, 0.0), (1, 2): (2, 1, 1, 1, 2.0), (1, 0): (2, 2, 1, 1, 1.5)}


def test_members_between_runs(spark, sf0001):
    lists = {}
    for r in model_jobs.recommend_between_runs(spark, sf0001).collect():
        lists.setdefault(r.user_id, []).append((r["rank"], -r.score, r.post_id))
    assert lists
    for ranked in map(sorted, lists.values()):
        assert [rank for rank, _, _ in ranked] == list(range(1, len(ranked) + 1))
        assert [r[1:] for r in ranked] == sorted(r[1:] for r in ranked)


def test_active_members_are_paired_in_rows(spark, monkeypatch):
    monkeypatch.setattr(similar, "POSTS_PER_ROW", 7)
    # One made-up member likes every post; the others like two each.
    fans = spark.createDataFrame([(0, p) for p in range(40)] + [(u, p) for u in range(1, 40) for p in (u, u // 2)], "user_id long, post_id long").distinct()
    liked = {}
    for r in fans.collect():
        liked.setdefault(r.post_id, set()).add(r.user_id)
    expected = {}
    for p in liked:
        near = sorted((-len(liked[p] & liked[q]) / len(liked[p] | liked[q]), q) for q in liked if q != p and liked[p] & liked[q])
        expected[p] = [q for _, q in near[:9]]
    got = {}
    for r in sorted(similar.similar_posts(fans).collect()):
        got.setdefault(r.post_id, []).append(r.similar_post_id)
    assert got == expected


def test_pairs_of_very_active_members_are_not_listed(spark, monkeypatch):
    monkeypatch.setattr(similar, "ACTIVE_POSTS", 30)
    monkeypatch.setattr(similar, "ACTIVE_MEMBERS", 3)
    # Made-up likes: four members like a large part of the posts, the others a few.
    liked = {p: {u for u in range(4) if (p * 7 + u * 3) % (u + 2) or p % 11 == u} | {4 + (p * p + j * 5) % 60 for j in range(p % 4)} for p in range(90)}
    fans = spark.createDataFrame([(u, p) for p in liked for u in liked[p]], "user_id long, post_id long")
    expected = {}
    for p in liked:
        near = sorted((-len(liked[p] & liked[q]) / len(liked[p] | liked[q]), q) for q in liked if q != p and liked[p] & liked[q])
        expected |= {(p, i + 1): (q, len(liked[p] & liked[q]), -s) for i, (s, q) in enumerate(near[:9])}
    paired, count = [], similar._nearest_by_active
    monkeypatch.setattr(similar, "_nearest_by_active", lambda *args: paired.append(count(*args)) or paired[-1])
    assert {(r[0], r[1]): tuple(r[2:]) for r in similar.similar_posts(fans).collect()} == expected
    # With one active member, every post brings at most ten others.
    monkeypatch.setattr(similar, "ACTIVE_MEMBERS", 1)
    similar.similar_posts(fans)
    assert paired[-1].count() <= 10 * len(liked)


def test_days_are_added_without_reading_all_events_again(spark, work, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(u, u % 3, 1.0, 86400 * d) for d in range(3) for u in range(5)]
    ratings = spark.createDataFrame(rows, "user_id long, post_id long, rating double, at long")
    ratings = ratings.mapInArrow(counted, ratings.schema).select("user_id", "post_id", "rating", F.timestamp_seconds("at").alias("event_time"))
    monkeypatch.setattr(model_jobs, "_timed_ratings", lambda *args: ratings)
    assert model_jobs.grow_training_table(spark, work).agg(F.sum("events")).first()[0] == len(rows)
    assert read.value == len(rows)
