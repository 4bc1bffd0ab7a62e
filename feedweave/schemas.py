"""Explicit schemas for every dataset the jobs read or write."""

from pyspark.sql import types as T

# JSON body of one interaction message, as producers send it (32-bit ids).
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("post_id", T.IntegerType()),
    T.StructField("post_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("timestamp", T.StringType()),
])

PAYLOAD_FIELDS = ["user_id", "post_id", "post_name", "action", "tags", "timestamp"]

# Record of the interaction topic, as a topic reader delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Stored interaction log: the payload plus where and when the record arrived.
EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("post_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("timestamp", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
])

EVENT_LOG_COLUMNS = [f.name for f in EVENT_LOG_SCHEMA.fields]

# Event order used wherever "first" or "latest" stored event matters.
EVENT_ORDER = ["event_time", "source_partition", "source_offset"]

PICK_TYPE = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

RECOMMENDATION_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("recommendations", T.ArrayType(PICK_TYPE)),
    T.StructField("timestamp", T.StringType()),
])
