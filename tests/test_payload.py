"""Parse and encode rules, checked against a plain-Python rendering of the
rules over every topic record, and on hand-made odd bodies."""

import json
import os

import pytest
from pyspark.sql import functions as F

from feedweave.operators.ingest import encode_event_json, parse_event_payloads
from feedweave.schemas import ENVELOPE_SCHEMA, PAYLOAD_FIELDS


class Raw(str):
    """A JSON number kept as the text it was sent as."""


def _int32(v):
    if isinstance(v, Raw) and v.lstrip("-").isdigit():
        n = int(v)
        return n if -2**31 <= n < 2**31 else None
    return None


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (str, Raw)):
        return str(v)
    if v is None:
        return None
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def python_parse(body: bytes | None):
    """The parse rules, one record at a time."""
    empty = {f: None for f in PAYLOAD_FIELDS}
    if body is None:
        return empty
    try:
        obj = json.loads(body.decode("utf-8"), parse_int=Raw, parse_float=Raw)
    except (ValueError, UnicodeDecodeError):
        return empty
    if not isinstance(obj, dict):
        return empty
    tags = obj.get("tags")
    return {
        "user_id": _int32(obj.get("user_id")),
        "post_id": _int32(obj.get("post_id")),
        "post_name": _text(obj.get("post_name")),
        "action": _text(obj.get("action")),
        "tags": [_text(t) for t in tags] if isinstance(tags, list) else None,
        "timestamp": _text(obj.get("timestamp")),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_plain_python_rules(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "topic_messages.parquet")
    messages = spark.read.parquet(path)
    got = {(r.source_partition, r.source_offset): r.asDict()
           for r in parse_event_payloads(messages).collect()}
    raw = messages.select("partition", "offset", "value").collect()
    assert len(got) == len(raw)
    bad = []
    for r in raw:
        want = python_parse(r.value)
        have = got[(r.partition, r.offset)]
        for f in PAYLOAD_FIELDS:
            if have[f] != want[f]:
                bad.append((r.partition, r.offset, f, have[f], want[f]))
    assert not bad, bad[:5]


# Made-up message bodies covering each parse rule.
ODD_BODIES = [
    (b'{"user_id":1,"post_id":2,"post_name":"x","action":"like","tags":["a"],"timestamp":"t"}',
     (1, 2, "x", "like", ["a"], "t")),
    (b"nope", (None,) * 6),
    (b"", (None,) * 6),
    (None, (None,) * 6),
    (b'[{"user_id":1}]', (None,) * 6),
    (b'{"user_id":1,"post_id":2', (None,) * 6),
    (b'{"user_id":1} trailing', (None,) * 6),
    (b'{"user_id":1}{"user_id":2}', (None,) * 6),
    (b'{"user_id":1},{"user_id":2}', (None,) * 6),
    (b"{'user_id':1}", (None,) * 6),
    (b'{"user_id":1}]', (None,) * 6),
    (b'{"user_id":1}] junk', (None,) * 6),
    (b'{"user_id":1},0],[1', (None,) * 6),
    (b'{"user_id":"1","action":"like"}', (None, None, None, "like", None, None)),
    (b'{"user_id":1.5,"post_id":3000000000}', (None,) * 6),
    (b'{"tags":"solo","post_name":12}', (None, None, "12", None, None, None)),
    (b'{"User_Id":5,"post_id":4,"extra":1}', (None, 4, None, None, None, None)),
    (b'{"post_name":"caf\xc3\xa9 ","action":" LIKE\\t"}', (None, None, "café ", " LIKE\t", None, None)),
    (b'{"action":null,"tags":[]}', (None, None, None, None, [], None)),
]


def test_parse_odd_bodies(spark):
    rows = [(b, 0, i) for i, (b, _) in enumerate(ODD_BODIES)]
    df = spark.createDataFrame(rows, "value binary, partition int, offset bigint").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), "partition",
        "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    assert df.schema.fieldNames() == ENVELOPE_SCHEMA.fieldNames()
    parsed = {r.source_offset: tuple(r[f] for f in PAYLOAD_FIELDS)
              for r in parse_event_payloads(df).collect()}
    for i, (_, want) in enumerate(ODD_BODIES):
        assert parsed[i] == want, (ODD_BODIES[i][0], parsed[i])


def test_encode_round_trips_through_parse(spark, sf001):
    events = spark.read.parquet(os.path.join(sf001, "post_events.parquet"))
    encoded = encode_event_json(events)
    envelopes = encoded.select(F.lit(None).cast("binary").alias("key"),
                               F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
                               F.col("source_partition").alias("partition"),
                               F.col("source_offset").alias("offset"),
                               F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    back = parse_event_payloads(envelopes).select(*PAYLOAD_FIELDS)
    original = events.select(*PAYLOAD_FIELDS)
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_encode_layout(spark):
    # Made-up rows: one full, one all-null, one with non-ASCII text and a quote.
    rows = [(1, 2, "a", "like", ["x", "y"], "t", 0, 1),
            (None, None, None, None, None, None, 0, 2),
            (3, None, 'café "q"', None, [], None, 0, 3)]
    df = spark.createDataFrame(rows, "user_id bigint, post_id bigint, post_name string, action string, "
                                     "tags array<string>, timestamp string, source_partition int, "
                                     "source_offset bigint")
    got = {r.source_offset: r.value for r in encode_event_json(df).collect()}
    assert got[1] == '{"user_id":1,"post_id":2,"post_name":"a","action":"like","tags":["x","y"],"timestamp":"t"}'
    assert got[2] == "{}"
    assert got[3] == '{"user_id":3,"post_name":"café \\"q\\"","tags":[]}'
