"""Session boundaries on hand-made event times (minutes after midnight)."""

import datetime as dt

from pyspark.sql import functions as F

from feedweave.operators.activity import member_sessions

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def sessions(spark, minutes_by_user):
    """Sessions of made-up events given as minutes after midnight per member."""
    rows = [(u, DAY + dt.timedelta(minutes=m)) for u, ms in minutes_by_user.items() for m in ms]
    df = spark.createDataFrame(rows, "user_id bigint, event_time timestamp")
    out = member_sessions(df, 1800).orderBy("user_id", "session_start").collect()
    base = dt.datetime(2025, 3, 1)
    return [(r.user_id, (r.session_start - base).total_seconds() / 60, r.events) for r in out]


def test_boundaries(spark):
    got = sessions(spark, {
        1: [0, 30],                       # exactly a gap apart: two sessions
        2: [0, 29.9, 59.8, 89.7, 119.6],  # a chain across buckets: one session
        3: [10, 10, 10, 50],              # repeated times stay together; 40 min later a new one
        4: [25, 35],                      # across a bucket edge, 10 min apart: one session
    })
    assert got == [(1, 0, 1), (1, 30, 1), (2, 0, 5), (3, 10, 3), (3, 50, 1), (4, 25, 2)]


def test_hot_member_many_events(spark):
    # One member with an event every minute for two days, then a pause, then one more.
    minutes = list(range(0, 2 * 24 * 60)) + [2 * 24 * 60 + 45]
    got = sessions(spark, {17: minutes})
    assert got == [(17, 0, 2 * 24 * 60), (17, 2 * 24 * 60 + 45, 1)]
