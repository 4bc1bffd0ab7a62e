"""Streaming jobs on small hand-made topic deliveries, one file per batch."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedweave.operators.activity import sliding_action_counts
from feedweave.operators.ingest import parse_event_payloads
from feedweave.plans import stream_jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DRAIN = {"availableNow": True}


def deliver(spark, topic_dir, batches, start_offset=0):
    """Write one envelope file per batch of record times (seconds after T0),
    with increasing modification times so a one-file-per-trigger stream reads
    them in order.  Bodies are made up for the test."""
    offset = start_offset
    for secs in batches:
        rows = []
        for s in secs:
            body = f'{{"user_id":1,"post_id":2,"action":"like","timestamp":"{s}"}}'.encode()
            rows.append((None, body, "t", 0, offset, T0 + dt.timedelta(seconds=s), 0))
            offset += 1
        df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                         "offset bigint, timestamp timestamp, timestampType int")
        df.coalesce(1).write.mode("append").parquet(topic_dir)
    files = sorted((os.path.getmtime(os.path.join(topic_dir, f)), f) for f in os.listdir(topic_dir)
                   if f.endswith(".parquet"))
    base = 1_700_000_000
    for i, (_, f) in enumerate(files):
        os.utime(os.path.join(topic_dir, f), (base + i * 10, base + i * 10))
    return offset


def snapshot_by_batch(spark, path):
    rows = spark.read.parquet(path).collect()
    out = {}
    for r in rows:
        start = int((r.window_start - dt.datetime(2024, 1, 1)).total_seconds())
        out.setdefault(r.batch_id, {})[start] = r["count"]
    return out


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# Jobs over a topic table, by the number of rows they return for the three records below.
TOPIC_JOBS = {
    "ingest_event_log": 3,
    "ingest_service": 5,
    "latest_window_snapshot": 5,
    "live_activity_view": 5,
    "preview_stream_batches": 3,
    "store_interactions_once": 3,
    "stream_action_counts": 5,
    "stream_tumbling_counts_append": 1,
    "stream_clean_ratings": 3,
}


@pytest.mark.parametrize("job", TOPIC_JOBS)
def test_topic_table_may_be_a_folder_of_files(spark, work, job):
    deliver(spark, f"{work}/topic_messages.parquet", [[1, 7], [400]])
    spark.createDataFrame([(1,)], "user_id bigint").write.parquet(f"{work}/accounts.parquet")
    assert getattr(stream_jobs, job)(spark, work).count() == TOPIC_JOBS[job]
