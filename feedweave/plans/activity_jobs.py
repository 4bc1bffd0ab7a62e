"""Activity reports over the stored event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweave.operators import activity
from feedweave.operators.ratings import interaction_ratings
from feedweave.sources.tables import read_table

EVENT_COLUMNS = ["user_id", "post_id", "post_name", "action", "tags", "timestamp",
                 "source_partition", "source_offset", "event_time"]


def sliding_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events per action in 10-second windows sliding by 5 seconds."""
    events = read_table(spark, tables_dir, "post_events", ["event_time", "action"])
    return activity.sliding_action_counts(events, "10 seconds", "5 seconds")


def sliding_action_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events per action in 1-hour windows sliding by 30 minutes."""
    events = read_table(spark, tables_dir, "post_events", ["event_time", "action"])
    return activity.sliding_action_counts(events, "1 hour", "30 minutes")


def recent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most recently received stored events."""
    return activity.recent_events(read_table(spark, tables_dir, "post_events"), 20)


def hourly_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active users per UTC hour (computed exactly; see the operator)."""
    events = read_table(spark, tables_dir, "post_events", ["event_time", "user_id"])
    return activity.hourly_active_users(events)


def approx_top_posts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the 10 posts with the most stored events."""
    events = read_table(spark, tables_dir, "post_events", ["event_time", "post_id"])
    return activity.top_posts_daily(events, 10)


def trending_posts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour, the five posts with the highest total rating from members."""
    events = read_table(spark, tables_dir, "post_events", ["user_id", "post_id", "action", "event_time"])
    accounts = read_table(spark, tables_dir, "accounts", ["user_id"])
    rated = interaction_ratings(events, accounts, keep=("event_time",))
    return activity.trending_posts_hourly(rated, 5)


def approx_user_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of rated rows per member, per action."""
    events = read_table(spark, tables_dir, "post_events", ["user_id", "post_id", "action"])
    accounts = read_table(spark, tables_dir, "accounts", ["user_id"])
    return activity.user_activity_quantiles(interaction_ratings(events, accounts))


def iso_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record times as UTC ISO-8601 text with six fraction digits."""
    events = read_table(spark, tables_dir, "post_events",
                        ["source_partition", "source_offset", "event_time"])
    return activity.iso_event_times(events)


# Windows of `size` seconds sliding by `slide`: each row falls in the windows
# starting at (floor(t / slide) - i) * slide for i in 0 .. size/slide - 1.
ACTION_COUNTS_10S_SLIDING_5S_SQL = """
WITH keyed AS (
  SELECT action, epoch_us(event_time) // 5000000 AS k FROM post_events
)
SELECT make_timestamp((k - i) * 5000000) AS window_start,
       make_timestamp((k - i) * 5000000 + 10000000) AS window_end,
       action, count(*) AS count
FROM keyed CROSS JOIN (VALUES (0), (1)) AS shifts(i)
GROUP BY ALL
"""

ACTION_COUNTS_1H_SLIDING_30M_SQL = """
WITH keyed AS (
  SELECT action, epoch_us(event_time) // 1800000000 AS k FROM post_events
)
SELECT make_timestamp((k - i) * 1800000000) AS window_start,
       make_timestamp((k - i) * 1800000000 + 3600000000) AS window_end,
       action, count(*) AS count
FROM keyed CROSS JOIN (VALUES (0), (1)) AS shifts(i)
GROUP BY ALL
"""

RECENT_20_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, source_partition DESC, source_offset DESC) AS INTEGER) AS rank,
       user_id, post_id, post_name, action, event_time, source_partition, source_offset
FROM post_events
ORDER BY event_time DESC, source_partition DESC, source_offset DESC
LIMIT 20
"""

DISTINCT_USERS_PER_HOUR_SQL = """
SELECT make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start,
       count(DISTINCT user_id) AS active_users
FROM post_events WHERE user_id IS NOT NULL
GROUP BY 1
"""

TOP_10_POSTS_PER_DAY_SQL = """
WITH counts AS (
  SELECT CAST(make_timestamp(epoch_us(event_time) // 86400000000 * 86400000000) AS DATE) AS day,
         post_id, count(*) AS events
  FROM post_events WHERE post_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY events DESC, post_id) AS INTEGER) AS rank
  FROM counts
)
SELECT day, rank, post_id, events FROM ranked WHERE rank <= 10
"""

# Member-rated rows (the interaction-rating rules) shared by the SQL below.
RATED_ROWS_SQL = r"""
rated AS (
  SELECT e.user_id, e.post_id, e.event_time,
         lower(regexp_replace(coalesce(e.action, 'none'),
               '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS action
  FROM post_events e
  WHERE e.user_id IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
    AND e.post_id IS NOT NULL AND e.post_id <> -1
), rated_rows AS (
  SELECT *, CASE action WHEN 'view' THEN 0.1 WHEN 'like' THEN 1.0 WHEN 'comment' THEN 1.5
                        WHEN 'share' THEN 2.0 ELSE 0.0 END AS rating
  FROM rated
)
"""

TOP_5_RATED_POSTS_PER_HOUR_SQL = "WITH " + RATED_ROWS_SQL + """
, totals AS (
  SELECT make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start, post_id,
         sum(CAST(rating AS DECIMAL(20, 6))) AS total, count(*) AS events
  FROM rated_rows GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY total DESC, post_id) AS INTEGER) AS rank
  FROM totals
)
SELECT hour_start, rank, post_id, CAST(total AS DOUBLE) AS total_rating, events
FROM ranked WHERE rank <= 5
"""

ISO_RECORD_TIMES_SQL = """
SELECT source_partition, source_offset,
       strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%dT%H:%M:%S.%fZ') AS event_time_text
FROM post_events
"""


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition and hour, records that arrived with a time earlier
    than the record before them, and by how much."""
    messages = read_table(spark, tables_dir, "topic_messages", ["partition", "offset", "timestamp"])
    return activity.late_records(messages)


def action_mix_per_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post, stored events by normalised action and the engaged share."""
    events = read_table(spark, tables_dir, "post_events", ["post_id", "action"])
    return activity.action_mix_per_post(events)


LATE_RECORDS_SQL = """
WITH pairs AS (
  SELECT c.partition, c."offset", c."timestamp" AS t, p."timestamp" AS prev_t
  FROM topic_messages c JOIN topic_messages p ON p.partition = c.partition AND p."offset" + 1 = c."offset"
  WHERE c."timestamp" < p."timestamp"
)
SELECT partition, make_timestamp(epoch_us(t) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS late_records, max((epoch_us(prev_t) - epoch_us(t)) / 1e6) AS max_late_seconds,
       min("offset") AS first_offset
FROM pairs GROUP BY 1, 2
"""

ACTION_MIX_SQL = r"""
WITH named AS (
  SELECT post_id, lower(regexp_replace(coalesce(action, 'none'),
         '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS a
  FROM post_events WHERE post_id IS NOT NULL
)
SELECT post_id, count(*) FILTER (a = 'view') AS view, count(*) FILTER (a = 'like') AS "like",
       count(*) FILTER (a = 'comment') AS comment, count(*) FILTER (a = 'share') AS share,
       count(*) FILTER (a NOT IN ('view', 'like', 'comment', 'share')) AS other, count(*) AS events,
       count(*) FILTER (a IN ('like', 'comment', 'share')) / count(*) AS engaged_share
FROM named GROUP BY post_id
"""


def member_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, sessions of stored events separated by 30 minutes of silence."""
    events = read_table(spark, tables_dir, "post_events", ["user_id", "event_time"])
    return activity.member_sessions(events, 1800)


MEMBER_SESSIONS_30M_SQL = """
WITH ordered AS (
  SELECT user_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) >= 1800000000
              THEN 1 ELSE 0 END AS starts
  FROM post_events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ordered
)
SELECT user_id, make_timestamp(min(epoch_us(event_time))) AS session_start,
       make_timestamp(max(epoch_us(event_time))) AS session_end, count(*) AS events,
       (max(epoch_us(event_time)) - min(epoch_us(event_time))) / 1e6 AS duration_seconds
FROM numbered GROUP BY user_id, session
"""
