"""Batch jobs over topic records and the stored event log: decoding, parsing,
lineage, compaction, catalog labels, defect audit and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.functions.time import day_of
from feedweave.operators import ingest
from feedweave.session import new_work_dir
from feedweave.sources.tables import read_table
from feedweave.sources.topic import publish_events, read_topic

REPLAY_TOPIC = "feed-replay"


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records as text bodies with partition, offset and record time."""
    return ingest.decode_messages(read_table(spark, tables_dir, "topic_messages"))


def parse_event_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch backfill: every topic record in the flat event-log shape."""
    return ingest.parse_event_payloads(read_table(spark, tables_dir, "topic_messages"))


def event_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition, offset, user, post, action and record time of each stored row."""
    return ingest.event_lineage(read_table(spark, tables_dir, "post_events"))


def dedupe_replayed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the event log to one row per source record, written to a new
    folder (never over the log being read) and read back.

    The compacted log is stored by UTC day (``event_date=...`` folders), so
    reports over a time range read only their days.  Rows are range-partitioned
    by event time once, which serves both the compaction and the write: each
    task covers a stretch of time and writes about one file instead of one per
    day.
    """
    by_time = (read_table(spark, tables_dir, "post_events")
               .repartitionByRange("event_time", "source_partition", "source_offset"))
    compacted = ingest.dedupe_replayed_events(by_time)
    out = new_work_dir(spark, "event-log-compacted")
    # No fixed partition count: adaptive execution merges small ranges, so
    # file sizes follow the data.
    (compacted.withColumn("event_date", day_of("event_time"))
     .write.partitionBy("event_date").parquet(out))
    return spark.read.parquet(out).drop("event_date")


def enrich_from_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events labelled with the topic owning their post id range."""
    events = read_table(spark, tables_dir, "post_events", ["source_partition", "source_offset", "post_id"])
    return ingest.enrich_from_catalog(events, read_table(spark, tables_dir, "post_topics"))


def invalid_message_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defective records per (partition, defect).  The defective records
    themselves are written to a quarantine table first; the counts are taken
    from it."""
    messages = read_table(spark, tables_dir, "topic_messages", ["value", "partition", "offset"])
    quarantine = new_work_dir(spark, "quarantine")
    ingest.defective_records(messages).write.parquet(quarantine)
    return ingest.invalid_message_audit(spark.read.parquet(quarantine))


def encode_event_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events back as compact JSON message bodies."""
    return ingest.encode_event_json(read_table(spark, tables_dir, "post_events"))


def replay_events_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stored event as an unkeyed message (offline: envelope
    Parquet) and read the published envelopes back."""
    bodies = ingest.encode_event_json(read_table(spark, tables_dir, "post_events"))
    target = new_work_dir(spark, "replay-topic")
    publish_events(bodies, REPLAY_TOPIC, fmt="parquet", path=target)
    published = read_topic(spark, fmt="parquet", path=target)
    return published.select(F.col("value").cast("string").alias("value"), "topic")


DECODED_BODIES_SQL = """
SELECT decode(value) AS body, partition, "offset", "timestamp" AS record_time
FROM topic_messages
"""

EVENT_LINEAGE_SQL = """
SELECT source_partition, source_offset, user_id, post_id, action, event_time FROM post_events
"""

ONE_ROW_PER_SOURCE_RECORD_SQL = """
SELECT DISTINCT ON (source_partition, source_offset)
       user_id, post_id, post_name, action, tags, "timestamp", source_partition, source_offset, event_time
FROM post_events
"""

CATALOG_LABELS_SQL = """
SELECT e.source_partition, e.source_offset, e.post_id, t.post_name AS catalog_name,
       CASE WHEN t.topic_index IS NULL THEN NULL
            WHEN t.tags IS NULL OR len(t.tags) = 0 THEN ['general'] ELSE t.tags END AS catalog_tags
FROM post_events e
LEFT JOIN post_topics t ON t.topic_index = floor((e.post_id - 1) / 20)
WHERE e.post_id IS NOT NULL
"""
