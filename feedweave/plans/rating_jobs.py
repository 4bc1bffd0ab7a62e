"""Jobs that turn the event log into member-only, cleaned, rated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweave.operators import ratings
from feedweave.sources.tables import read_table


def registered_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct member ids with an account document."""
    return ratings.registered_user_ids(read_table(spark, tables_dir, "accounts", ["user_id"]))


def registered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events of members, rows unchanged."""
    return ratings.registered_events(read_table(spark, tables_dir, "post_events"),
                                     read_table(spark, tables_dir, "accounts", ["user_id"]))


def clean_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members' events with a usable post id, as (user, post, raw action)."""
    events = read_table(spark, tables_dir, "post_events", ["user_id", "post_id", "action"])
    accounts = read_table(spark, tables_dir, "accounts", ["user_id"])
    return ratings.clean_event_ids(ratings.registered_events(events, accounts)).select(
        "user_id", "post_id", "action")


def normalize_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row's action, trimmed and lower-cased (null as 'none')."""
    events = read_table(spark, tables_dir, "post_events", ["source_partition", "source_offset", "action"])
    return ratings.normalize_actions(events)


def interaction_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The implicit-feedback rating table."""
    events = read_table(spark, tables_dir, "post_events", ["user_id", "post_id", "action"])
    return ratings.interaction_ratings(events, read_table(spark, tables_dir, "accounts", ["user_id"]))


def cold_start_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members without a usable interaction and how many rows they stored."""
    return ratings.cold_start_users(read_table(spark, tables_dir, "accounts", ["user_id"]),
                                    read_table(spark, tables_dir, "post_events", ["user_id", "post_id"]))


MEMBER_IDS_SQL = "SELECT DISTINCT user_id FROM accounts WHERE user_id IS NOT NULL"

MEMBER_EVENTS_SQL = """
SELECT * FROM post_events
WHERE user_id IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
"""

MEMBER_EVENTS_WITH_POST_SQL = """
SELECT user_id, post_id, action FROM post_events
WHERE user_id IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
  AND post_id IS NOT NULL AND post_id <> -1
"""

NORMALIZED_ACTIONS_SQL = r"""
SELECT source_partition, source_offset, action,
       lower(regexp_replace(coalesce(action, 'none'),
             '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS action_norm
FROM post_events
"""

INTERACTION_RATINGS_SQL = r"""
WITH kept AS (
  SELECT user_id, post_id,
         lower(regexp_replace(coalesce(action, 'none'),
               '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS action
  FROM post_events
  WHERE user_id IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
    AND post_id IS NOT NULL AND post_id <> -1
)
SELECT user_id, post_id, action,
       CASE action WHEN 'view' THEN 0.1 WHEN 'like' THEN 1.0 WHEN 'comment' THEN 1.5
                   WHEN 'share' THEN 2.0 ELSE 0.0 END AS rating
FROM kept
"""

COLD_START_MEMBERS_SQL = """
WITH members AS (SELECT DISTINCT user_id FROM accounts WHERE user_id IS NOT NULL)
SELECT m.user_id,
       (SELECT count(*) FROM post_events e WHERE e.user_id = m.user_id) AS stored_events
FROM members m
WHERE NOT EXISTS (SELECT 1 FROM post_events e
                  WHERE e.user_id = m.user_id AND e.post_id IS NOT NULL AND e.post_id <> -1)
"""
