"""Streaming jobs over the interaction topic, run to completion.

Offline the topic is a folder of envelope Parquet files; these jobs follow the
``topic_messages`` table of a tables folder as that topic, drain it with an
``availableNow`` trigger and return what the sinks hold afterwards.  With a
Kafka source the same job definitions run as a service with a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweave.operators.activity import activity_columns, order_windows, sliding_action_counts
from feedweave.operators.ingest import parse_event_payloads
from feedweave.operators.skew import hot_keys
from feedweave.schemas import PAYLOAD_FIELDS
from feedweave.session import new_work_dir
from feedweave.sources.committed import CommittedTable
from feedweave.sources.tables import read_table, table_path
from feedweave.sources.topic import read_event_stream
from feedweave.streaming import ingest as streams
from feedweave.streaming.settled import start_settled_counts

DRAIN = {"availableNow": True}


def _topic_stream(spark: SparkSession, tables_dir: str, options: dict | None = None) -> DataFrame:
    """The ``topic_messages`` table of ``tables_dir`` as a stream of records."""
    # The braces make the path a pattern, which the stream reader takes for one file as well as for a folder of files.
    return read_event_stream(spark, "parquet", table_path(tables_dir, "{topic_messages}"), options)


def ingest_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the event log (every record, bad ones included)
    and read the log back."""
    work = new_work_dir(spark, "ingest")
    events = parse_event_payloads(_topic_stream(spark, tables_dir))
    q = streams.start_event_log(events, f"{work}/event_log", f"{work}/checkpoints/event_log", DRAIN)
    streams.await_all([q])
    return streams.read_event_log(spark, f"{work}/event_log")


def _drained_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "window-counts")
    counts = sliding_action_counts(parse_event_payloads(_topic_stream(spark, tables_dir)))
    q = streams.start_window_snapshots(counts, f"{work}/snapshots", f"{work}/checkpoints/counts", DRAIN)
    streams.await_all([q])
    return streams.read_latest_snapshot(spark, f"{work}/snapshots")


def stream_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final complete table of the stateful 10 s / 5 s action counts."""
    return _drained_snapshot(spark, tables_dir).drop("batch_id")


def latest_window_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current (highest batch id) stored snapshot of the window counts."""
    snap = _drained_snapshot(spark, tables_dir)
    return snap.select("batch_id", "window_start", "window_end", "action", "count")


def drain_watermarked_counts(spark: SparkSession, topic_dir: str, work: str) -> None:
    """Count what has arrived in ``topic_dir`` since the last call with the same
    ``work`` folder: bounded state, 10 s watermark, later records dropped."""
    events = parse_event_payloads(read_event_stream(spark, "parquet", topic_dir))
    q = streams.start_watermarked_counts(events, f"{work}/updates", f"{work}/checkpoints/counts", trigger=DRAIN)
    streams.await_all([q])


def read_watermarked_counts(spark: SparkSession, work: str) -> DataFrame:
    """Current count per (window, action) of ``drain_watermarked_counts``."""
    return streams.read_latest_updates(spark, f"{work}/updates").select(
        "window_start", "window_end", "action", "count")


def drain_settled_counts(spark: SparkSession, topic_dir: str, work: str) -> None:
    """Count what has arrived in ``topic_dir`` since the last call with the same ``work`` folder: one-minute
    windows, each reported when it closes and again when late records change it."""
    events = parse_event_payloads(read_event_stream(spark, "parquet", topic_dir))
    streams.await_all([start_settled_counts(events, f"{work}/counts", f"{work}/checkpoints/settled", trigger=DRAIN)])


def stream_tumbling_counts_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute tumbling counts emitted once each window closes under a
    two-minute watermark."""
    work = new_work_dir(spark, "tumbling-counts")
    events = parse_event_payloads(_topic_stream(spark, tables_dir))
    q = streams.start_tumbling_counts(events, f"{work}/counts", f"{work}/checkpoints/counts",
                                      trigger=DRAIN)
    streams.await_all([q])
    return spark.read.parquet(f"{work}/counts")


def stream_clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated members' events appended as records arrive, read back."""
    work = new_work_dir(spark, "stream-ratings")
    events = parse_event_payloads(_topic_stream(spark, tables_dir))
    accounts = read_table(spark, tables_dir, "accounts", ["user_id"])
    # Members sending a large share of the backlog: a seeded 1% sample of the
    # raw records is parsed (not the whole backlog) and counted.
    sample = (read_table(spark, tables_dir, "topic_messages", ["value", "partition", "offset", "timestamp"])
              .sample(fraction=0.01, seed=17))
    hot = hot_keys(parse_event_payloads(sample), "user_id", fraction=1.0)
    q = streams.start_clean_ratings(events, accounts, f"{work}/ratings", f"{work}/checkpoints/ratings",
                                    trigger=DRAIN, hot_users=hot)
    streams.await_all([q])
    return spark.read.parquet(f"{work}/ratings")


def ingest_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ingest queries from one stream definition; returns the last count
    snapshot once both have drained the topic."""
    work = new_work_dir(spark, "ingest-service")
    events = parse_event_payloads(_topic_stream(spark, tables_dir))
    streams.run_ingest_service(events, f"{work}/out", f"{work}/checkpoints", trigger=DRAIN)
    return streams.read_latest_snapshot(spark, f"{work}/out/window_counts").drop("batch_id")


JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def live_activity_view(spark: SparkSession, tables_dir: str, fmt: str = "json") -> DataFrame:
    """Publish the activity view for a page that reads documents: windows in display order with
    one column per action.  Parsed events and the view are written as ``fmt``; every batch
    replaces the view whole.  Returns the published view."""
    work = new_work_dir(spark, "live-view")
    events = parse_event_payloads(_topic_stream(spark, tables_dir))
    log = CommittedTable(spark, f"{work}/events", fmt, JSON_TIMES)
    view = CommittedTable(spark, f"{work}/view", fmt, JSON_TIMES)
    streams.await_all([
        streams.start_committed(events, log, f"{work}/checkpoints/events", trigger=DRAIN),
        streams.start_committed(activity_columns(events), view, f"{work}/checkpoints/view", "complete", order_windows, DRAIN)])
    return view.newest()


def store_interactions_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into an event log that holds each interaction once; returns its payload fields."""
    work = new_work_dir(spark, "interactions")
    events = parse_event_payloads(_topic_stream(spark, tables_dir))
    streams.await_all([streams.start_interactions_once(events, f"{work}/event_log", f"{work}/checkpoints/event_log", DRAIN)])
    return spark.read.parquet(f"{work}/event_log").select(*PAYLOAD_FIELDS)


def preview_stream_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print each ingest batch's id and leading rows; return the kept previews."""
    work = new_work_dir(spark, "preview")
    events = parse_event_payloads(_topic_stream(spark, tables_dir))
    q = streams.start_preview(events, f"{work}/preview", f"{work}/checkpoints/preview", 20, DRAIN)
    streams.await_all([q])
    return spark.read.parquet(f"{work}/preview")
