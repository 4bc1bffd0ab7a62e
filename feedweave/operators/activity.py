"""Activity over the event log: window counts, recency and hourly/daily tops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.functions.text import iso_utc_text, normalize_action
from feedweave.functions.time import day_of, hour_start
from feedweave.operators.positions import with_positions
from feedweave.schemas import EVENT_ORDER


def sliding_action_counts(events: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                          time_col: str = "event_time", action_col: str = "action") -> DataFrame:
    """Rows per (window, action) in epoch-aligned, half-open sliding windows.

    Each row falls in ``size / slide`` windows.  ``action`` is grouped exactly as
    stored (case, spaces and null kept distinct).  Counting is a partial
    aggregate, so the shuffle carries one row per (window, action, task).
    Works on streaming DataFrames too.
    """
    counts = (events.groupBy(F.window(time_col, size, slide).alias("w"), F.col(action_col))
              .agg(F.count(F.lit(1)).alias("count")))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         F.col(action_col).alias("action"), "count")


def activity_columns(events: DataFrame, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Records per sliding window, one column per action: ``views``, ``likes``, ``comments``,
    ``shares`` and ``others`` (unknown, empty and missing actions).  Actions are normalised.
    Works on streaming DataFrames too, with one state row per window."""
    action = normalize_action("action")
    named = {"views": "view", "likes": "like", "comments": "comment", "shares": "share"}
    counts = [F.count(F.when(action == a, True)).alias(c) for c, a in named.items()]
    others = F.count(F.when(~action.isin(*named.values()), True)).alias("others")
    return (events.groupBy(F.window("event_time", size, slide).alias("w")).agg(*counts, others)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *named, "others"))


def order_windows(windows: DataFrame) -> DataFrame:
    """Windows in display order, numbered from 1 by start as ``position``."""
    placed = with_positions(windows, [F.col("window_start")])
    return placed.select((F.col("position") + 1).alias("position"), *windows.columns)


def recent_events(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently received events, rank 1 newest.

    Receipt order is (event_time, partition, offset); repeated stored rows are
    distinct rows.  Spark plans this as a distributed top-k, so only ``n`` rows
    per task travel.
    """
    order = [F.col(c).desc() for c in EVENT_ORDER]
    top = events.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "user_id", "post_id", "post_name", "action", "event_time",
                         "source_partition", "source_offset")


def hourly_active_users(events: DataFrame) -> DataFrame:
    """Distinct users with at least one event per UTC hour.

    Computed exactly in two partial aggregations: distinct (hour, user) pairs
    first, then a count per hour, so no task ever holds an hour's user set and
    the result is exact for every hour.
    """
    pairs = (events.where(F.col("user_id").isNotNull())
             .select(hour_start("event_time").alias("hour_start"), "user_id")
             .distinct())
    return pairs.groupBy("hour_start").agg(F.count(F.lit(1)).alias("active_users"))


def top_posts_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` posts with the most stored events.

    Counts per (day, post) are exact: the partial aggregate shrinks every task's
    rows to one per (day, post) before the shuffle, and the number of such
    groups is bounded by days x posts.  Ranks break ties by smaller post id and
    Spark limits each day to ``k`` rows before the final sort.
    """
    counts = (events.where(F.col("post_id").isNotNull())
              .groupBy(day_of("event_time").alias("day"), "post_id")
              .agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("day").orderBy(F.col("events").desc(), F.col("post_id"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "post_id", "events"))


def trending_posts_hourly(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC hour, the ``k`` posts with the highest total rating.

    Ratings are summed as exact decimals, so ties and ranks do not depend on the
    order in which partial sums meet.  Ties go to the smaller post id.
    """
    totals = (ratings.groupBy(hour_start("event_time").alias("hour_start"), "post_id")
              .agg(F.sum(F.col("rating").cast("decimal(20,6)")).alias("__total"),
                   F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("hour_start").orderBy(F.col("__total").desc(), F.col("post_id"))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("hour_start", "rank", "post_id",
                    F.col("__total").cast("double").alias("total_rating"), "events"))


def user_activity_quantiles(ratings: DataFrame, percentages=(0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Per action, quantiles of rows per user among users with that action.

    ``percentile_approx`` returns values that occur in the data with a rank
    error of at most ``1/accuracy`` of the user count, using a mergeable sketch
    per task instead of sorting every user's count.
    """
    per_user = ratings.groupBy("action", "user_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", list(percentages), accuracy)
    out = per_user.groupBy("action").agg(F.count(F.lit(1)).alias("users"), q.alias("__q"))
    names = ["p" + str(round(p * 100)) for p in percentages]
    return out.select("action", "users",
                      *[F.col("__q")[i].cast("bigint").alias(nm) for i, nm in enumerate(names)])


def iso_event_times(events: DataFrame) -> DataFrame:
    """Each row's record time as UTC ISO-8601 text with six fraction digits."""
    return events.select("source_partition", "source_offset",
                         iso_utc_text("event_time").alias("event_time_text"))


def late_records(messages: DataFrame) -> DataFrame:
    """Per (partition, UTC hour): records whose time is earlier than the
    record just before them in the same partition, and the largest gap.

    Offsets rise by one per record, so "the record before" is found with an
    equi-join on (partition, offset + 1) instead of a window over a whole
    partition, which would put a partition's full history in one task.
    """
    cur = messages.select("partition", "offset", F.col("timestamp").alias("t"))
    prev = messages.select("partition", (F.col("offset") + 1).alias("offset"),
                           F.col("timestamp").alias("prev_t"))
    late = (cur.join(prev, ["partition", "offset"]).where(F.col("t") < F.col("prev_t"))
            .withColumn("__gap", (F.unix_micros("prev_t") - F.unix_micros("t")) / 1e6))
    return (late.groupBy("partition", hour_start("t").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("late_records"), F.max("__gap").alias("max_late_seconds"),
                 F.min("offset").alias("first_offset")))


def action_mix_per_post(events: DataFrame, actions=("view", "like", "comment", "share")) -> DataFrame:
    """Per post: stored events by normalised action, other actions, and the
    share of events that are more than a view.  A pivot over fixed values is a
    single partial aggregation."""
    named = (events.where(F.col("post_id").isNotNull())
             .select("post_id", normalize_action("action").alias("__a")))
    bucket = F.when(F.col("__a").isin(*actions), F.col("__a")).otherwise(F.lit("other"))
    mix = named.withColumn("__b", bucket).groupBy("post_id").pivot("__b", [*actions, "other"]).count()
    counts = [F.coalesce(F.col(a), F.lit(0)).cast("bigint").alias(a) for a in [*actions, "other"]]
    mix = mix.select("post_id", *counts)
    total = sum((F.col(a) for a in [*actions, "other"]), F.lit(0))
    engaged = sum((F.col(a) for a in actions if a != "view"), F.lit(0))
    return mix.select("post_id", *[*actions, "other"], total.cast("bigint").alias("events"),
                      (engaged / total).alias("engaged_share"))


def member_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per member: maximal runs of events less than ``gap_seconds``
    apart (a silence of ``gap_seconds`` or more starts a new session).

    Computed without ordering a member's events in one task:
      1. events are reduced to one row per (member, time bucket of length
         gap) with first and last time and the count: a partial aggregate, so
         a very active member costs one row per bucket;
      2. two events in one bucket are less than a gap apart, so only a
         bucket's first event can start a session: it does when the previous
         bucket is empty or ended a gap or more earlier (an equi-join with the
         previous bucket);
      3. each bucket takes the latest session start at or before it, a window
         over a member's buckets, whose number is bounded by the time span
         divided by the gap, not by the number of events.
    """
    gap_us = int(gap_seconds) * 1_000_000
    us = F.unix_micros("event_time")
    buckets = (events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
               .groupBy("user_id", F.floor(us / gap_us).alias("bucket"))
               .agg(F.min(us).alias("first_us"), F.max(us).alias("last_us"),
                    F.count(F.lit(1)).alias("events")))
    prev = buckets.select("user_id", (F.col("bucket") + 1).alias("bucket"), F.col("last_us").alias("prev_us"))
    flagged = buckets.join(prev, ["user_id", "bucket"], "left").withColumn(
        "__start", F.when(F.col("prev_us").isNull() | (F.col("first_us") - F.col("prev_us") >= gap_us),
                          F.col("first_us")))
    upto = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    tagged = flagged.withColumn("session_us", F.max("__start").over(upto))
    sessions = (tagged.groupBy("user_id", "session_us")
                .agg(F.max("last_us").alias("end_us"), F.sum("events").alias("events")))
    return sessions.select(
        "user_id", F.timestamp_micros("session_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"), F.col("events").cast("bigint"),
        ((F.col("end_us") - F.col("session_us")) / 1e6).alias("duration_seconds"))
