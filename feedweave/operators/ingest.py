"""From topic records to the typed event log, and back to message bodies.

Decoding, parsing, lineage and encoding are row-wise projections (no shuffle)
and work unchanged on batch and streaming DataFrames; compaction and the
defect audit aggregate by record position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.functions.payload import decode_body, encode_payload, parse_payload
from feedweave.operators.catalog import catalog_side
from feedweave.schemas import EVENT_LOG_COLUMNS, PAYLOAD_FIELDS


def decode_messages(messages: DataFrame) -> DataFrame:
    """(body, partition, offset, record_time): the message bytes as UTF-8 text
    with where and when the record arrived.  Bytes are kept as sent."""
    return messages.select(decode_body("value").alias("body"), "partition", "offset",
                           F.col("timestamp").cast("timestamp").alias("record_time"))


def parse_event_payloads(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """The flat event-log shape, one row per record, malformed records kept.

    Ids are parsed as 32-bit integers (as producers send them) and widened to
    BIGINT.  The record time becomes ``event_time``; the payload's own
    ``timestamp`` text is carried but never parsed.  ``keep_value`` also
    carries the raw message bytes (for audits and quarantine).
    """
    raw = [F.col("value")] if keep_value else []
    parsed = messages.select(*raw, parse_payload(decode_body("value")).alias("p"), "partition", "offset",
                             F.col("timestamp").cast("timestamp").alias("record_time"))
    return parsed.select(
        *raw,
        F.col("p.user_id").cast("bigint").alias("user_id"),
        F.col("p.post_id").cast("bigint").alias("post_id"),
        F.col("p.post_name").alias("post_name"),
        F.col("p.action").alias("action"),
        F.col("p.tags").alias("tags"),
        F.col("p.timestamp").alias("timestamp"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("record_time").alias("event_time"),
    )


def event_lineage(events: DataFrame) -> DataFrame:
    """Where each stored event came from: partition, offset, user, post, action
    and record time, copied unchanged."""
    return events.select("source_partition", "source_offset", "user_id", "post_id",
                         "action", "event_time")


def dedupe_replayed_events(events: DataFrame) -> DataFrame:
    """One row per source record (partition, offset).

    At-least-once delivery can store a record more than once; such copies are
    equal in every column, so any copy may stay.  Different offsets with equal
    payloads are separate records and all stay.  The record time is part of the
    key, so a log already laid out by time is compacted without a shuffle.
    """
    key = ["event_time", "source_partition", "source_offset"]
    return events.dropDuplicates(key).select(*EVENT_LOG_COLUMNS)


def enrich_from_catalog(events: DataFrame, catalog: DataFrame, block: int = 20,
                        default_tags: tuple[str, ...] = ("general",)) -> DataFrame:
    """Label events with the topic owning their post id range.

    Topic ``i`` owns posts ``block*i + 1`` to ``block*i + block``; posts at or
    below 0 and beyond the catalog have no owner (null name and tags).  A topic
    without tags is labelled ``default_tags``.  The owner's
    number follows from the post id, so the range lookup becomes an equi-join.
    """
    fallback = F.array(*[F.lit(t) for t in default_tags])
    topics = catalog.select(
        F.col("topic_index").cast("bigint").alias("__owner"),
        F.col("post_name").alias("catalog_name"),
        F.when(F.col("tags").isNull() | (F.size("tags") == 0), fallback)
         .otherwise(F.col("tags")).alias("catalog_tags"))
    owned = events.where(F.col("post_id").isNotNull()).select(
        "source_partition", "source_offset", "post_id",
        F.floor((F.col("post_id") - 1) / F.lit(block)).cast("bigint").alias("__owner"))
    return (owned.join(catalog_side(topics, catalog.count()), "__owner", "left")
            .select("source_partition", "source_offset", "post_id", "catalog_name", "catalog_tags"))


def classify_defects(parsed_with_value: DataFrame) -> DataFrame:
    """Add ``defect``: the first problem that keeps a record from giving a
    usable (user, post, action), or null for a usable record.

    Expects the parsed event columns plus ``value`` (the raw bytes).
    """
    all_null = F.lit(True)
    for f in PAYLOAD_FIELDS:
        all_null = all_null & F.col(f).isNull()
    defect = (F.when(F.col("value").isNull(), "null_body")
              .when(all_null, "unparsable")
              .when(F.col("user_id").isNull(), "no_user")
              .when(F.col("post_id").isNull(), "no_post")
              .when(F.col("action").isNull(), "no_action"))
    return parsed_with_value.withColumn("defect", defect)


def defective_records(messages: DataFrame) -> DataFrame:
    """Quarantine rows: every record with a defect, with its partition, offset
    and raw bytes, so it can be inspected or replayed after a fix."""
    parsed = parse_event_payloads(messages.select("value", "partition", "offset",
                                                  F.lit(None).cast("timestamp").alias("timestamp")),
                                  keep_value=True).drop("event_time")
    return classify_defects(parsed).where(F.col("defect").isNotNull())


def invalid_message_audit(defects: DataFrame) -> DataFrame:
    """Per (partition, defect): number of records and the smallest offset."""
    return (defects.groupBy(F.col("source_partition").alias("partition"), "defect")
            .agg(F.count(F.lit(1)).alias("records"), F.min("source_offset").alias("first_offset")))


def encode_event_json(events: DataFrame) -> DataFrame:
    """Compact JSON message body per stored row, with its source position."""
    return events.select("source_partition", "source_offset", encode_payload().alias("value"))
