"""Window counts that are reported once when a window closes, and corrected when late
records arrive.

A watermarked aggregate either waits as long as the latest record may take, or drops
late records.  Here each (window, action) keeps its own count and timer: the count is reported soon
after the window's end and again, with a higher revision, by every batch that
brings late records for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ROWS = "start_ms long, action string, count long, revision int"


def _counter(size_ms: int, settle_ms: int, late_ms: int):
    """Keeps ``(count, revision)`` of a window's action; revision 0 was not reported yet.

    The watermark runs ``late_ms`` behind the newest record, so a timer for ``settle_ms`` after the
    window's end in record time is set that much earlier.  Once the watermark reaches the end, no more
    records of the window can arrive and the state is removed.
    """
    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start, action = key
        end = int(start) + size_ms
        closes = end + settle_ms - late_ms
        total, revision = state.get if state.exists else (0, 0)
        fresh = 0 if state.hasTimedOut else sum(len(b) for b in batches)
        total += fresh
        now = state.getCurrentWatermarkMs()
        closed = now >= closes
        if closed and (fresh or not revision):
            revision += 1
            yield pd.DataFrame({"start_ms": [int(start)], "action": [action], "count": [total], "revision": [revision]})
        if closed and now >= end:
            state.remove()
        else:
            state.update((total, revision))
            state.setTimeoutTimestamp(end if closed else closes)
    return count


def start_settled_counts(events: DataFrame, path: str, checkpoint: str, size_seconds: int = 60, settle_seconds: int = 120,
                         late_seconds: int = 3 * 86_400, trigger: dict | None = None) -> StreamingQuery:
    """Append the counts per window and action, as stored, to ``path``.

    A window of ``size_seconds`` is reported when records ``settle_seconds`` past its end have arrived.  Records up
    to ``late_seconds`` behind the newest one correct it (this must be more than ``settle_seconds`` and the
    window's size); later ones are dropped.
    """
    if late_seconds <= settle_seconds + size_seconds:
        raise ValueError("late_seconds must exceed settle_seconds and size_seconds together")
    size_ms = size_seconds * 1000
    time = F.unix_millis("event_time")
    keyed = (events.withWatermark("event_time", f"{late_seconds} seconds")
             .select("event_time", (time - F.pmod(time, F.lit(size_ms))).alias("start_ms"), "action"))
    counts = keyed.groupBy("start_ms", "action").applyInPandasWithState(
        _counter(size_ms, settle_seconds * 1000, late_seconds * 1000), ROWS, "count long, revision int",
        "append", GroupStateTimeout.EventTimeTimeout)
    ends = F.timestamp_millis(F.col("start_ms") + size_ms)
    writer = (counts.select(F.timestamp_millis("start_ms").alias("window_start"), ends.alias("window_end"), "action", "count", "revision")
              .writeStream.outputMode("append").option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).format("parquet").option("path", path).start()


def read_settled_counts(spark: SparkSession, path: str) -> DataFrame:
    """The newest revision of every reported window and action."""
    return (spark.read.parquet(path).groupBy("window_start", "window_end", "action")
            .agg(F.max_by("count", "revision").alias("count"), F.max("revision").alias("revision")))
