"""Feed jobs: newest lists, picks, labels, the default feed and the page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.operators import feed, recommend
from feedweave.operators.popular import popular_feed as popular_posts
from feedweave.operators.ratings import interaction_ratings, registered_user_ids
from feedweave.plans.rating_jobs import INTERACTION_RATINGS_SQL
from feedweave.session import new_work_dir
from feedweave.sources.tables import read_table

FIRST_EVENT_COLUMNS = ["user_id", "post_id", "post_name", "tags", "event_time",
                       "source_partition", "source_offset"]


def _latest(spark, tables_dir):
    return feed.latest_recommendation(read_table(spark, tables_dir, "user_recommendations"))


def _members(spark, tables_dir):
    return registered_user_ids(read_table(spark, tables_dir, "accounts", ["user_id"]))


def _firsts_for(spark, tables_dir, slots: DataFrame) -> DataFrame:
    # Only (user, post) pairs that are feed picks need their first event, so the
    # log is semi-joined to the picks before the per-pair aggregation.
    events = read_table(spark, tables_dir, "post_events", FIRST_EVENT_COLUMNS)
    wanted = slots.select("user_id", "post_id").distinct()
    return feed.first_interactions(events.join(wanted, ["user_id", "post_id"], "left_semi"))


def latest_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's newest stored recommendation document."""
    return _latest(spark, tables_dir).select("user_id", "doc_id", "tags", "recommendations", "timestamp")


def recent_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most recently created recommendation documents."""
    return feed.recent_recommendations(read_table(spark, tables_dir, "user_recommendations"), 10)


def feed_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First nine picks of each user's newest non-empty list."""
    return feed.feed_slots(_latest(spark, tables_dir), 9)


def first_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first stored event on each post."""
    return feed.first_interactions(read_table(spark, tables_dir, "post_events", FIRST_EVENT_COLUMNS))


def fallback_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog fallback title and its tags for every post id in the log."""
    posts = (read_table(spark, tables_dir, "post_events", ["post_id"])
             .where(F.col("post_id").isNotNull()).distinct())
    return feed.fallback_title(posts, read_table(spark, tables_dir, "post_topics"))


def title_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags derived from each catalog title."""
    return feed.title_tags(read_table(spark, tables_dir, "post_topics"))


def attach_own_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed picks labelled from the user's own first event or the catalog."""
    slots = feed.feed_slots(_latest(spark, tables_dir), 9)
    return feed.attach_own_event(slots, _firsts_for(spark, tables_dir, slots),
                                 read_table(spark, tables_dir, "post_topics"))


def default_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed default feed for members without a usable list."""
    return feed.default_feed(_members(spark, tables_dir), _latest(spark, tables_dir),
                             read_table(spark, tables_dir, "post_topics"))


def _assembled(spark, tables_dir):
    members = _members(spark, tables_dir)
    latest = _latest(spark, tables_dir)
    slots = feed.feed_slots(latest.join(members, "user_id", "left_semi"), 9)
    return feed.assemble_feeds(members, latest, _firsts_for(spark, tables_dir, slots),
                               read_table(spark, tables_dir, "post_topics"))


def assemble_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member's feed: personal picks or the default feed."""
    return _assembled(spark, tables_dir)


def feed_grid_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3-by-3 page of every member, as a lazy plan (nothing written)."""
    return feed.feed_grid(_members(spark, tables_dir), _assembled(spark, tables_dir))


def feed_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed job: every member's page, written as the feed table the
    page reads, and returned from that table.

    The table is range-partitioned and sorted by member, so every file covers
    a disjoint id range and reading one member's page is a pushed-down filter
    that skips all other files by their min/max statistics.
    """
    out = new_work_dir(spark, "feed")
    pages = feed_grid_plan(spark, tables_dir)
    (pages.repartitionByRange("user_id").sortWithinPartitions("user_id", "slot")
     .write.parquet(out))
    return spark.read.parquet(out)


def member_page(spark: SparkSession, feed_table: str, user_id: int) -> DataFrame:
    """One member's nine cards from a written feed table, in page order."""
    page = spark.read.parquet(feed_table).where(F.col("user_id") == F.lit(user_id))
    # At most nine rows: sort them in one partition instead of a range shuffle.
    return page.coalesce(1).sortWithinPartitions("slot")


def popular_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most popular posts, those of their interests first, for every member
    without a usable list."""
    accounts = read_table(spark, tables_dir, "accounts", ["user_id", "tags"])
    events = read_table(spark, tables_dir, "post_events")
    interests = recommend.user_interest_tags(accounts)
    members = interests.join(feed.without_picks(interests, _latest(spark, tables_dir)), "user_id", "left_semi")
    return popular_posts(members, interaction_ratings(events, accounts), recommend.post_tags(events))


NEWEST_DOCUMENT_SQL = """
SELECT user_id, arg_max_null(doc_id, ("timestamp", doc_id)) AS doc_id,
       arg_max_null(tags, ("timestamp", doc_id)) AS tags,
       arg_max_null(recommendations, ("timestamp", doc_id)) AS recommendations,
       max("timestamp") AS "timestamp"
FROM user_recommendations GROUP BY user_id
"""

TEN_NEWEST_DOCUMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY doc_id DESC) AS INTEGER) AS rank, doc_id, user_id, "timestamp"
FROM user_recommendations ORDER BY doc_id DESC LIMIT 10
"""

_NEWEST_SQL = """
newest AS (
  SELECT user_id, arg_max_null(recommendations, ("timestamp", doc_id)) AS recommendations
  FROM user_recommendations GROUP BY user_id
), slots AS (
  SELECT user_id, CAST(s.i - 1 AS INTEGER) AS slot, recommendations[s.i].post_id AS post_id,
         recommendations[s.i].score AS score
  FROM newest, LATERAL (SELECT unnest(range(1, least(len(recommendations), 9) + 1)) AS i) s
  WHERE len(recommendations) > 0
)"""

FIRST_NINE_PICKS_SQL = "WITH " + _NEWEST_SQL + " SELECT user_id, slot, post_id, score FROM slots"

FIRST_EVENT_PER_USER_POST_SQL = """
SELECT user_id, post_id,
       arg_min_null(post_name, (event_time, source_partition, source_offset)) AS post_name,
       arg_min_null(tags, (event_time, source_partition, source_offset)) AS tags
FROM post_events WHERE user_id IS NOT NULL AND post_id IS NOT NULL
GROUP BY user_id, post_id
"""

_TITLE_WORDS = r"list_transform(list_filter(regexp_split_to_array({t}, '[\t\n\x{{0B}}\f\r\x{{85}}\p{{Z}}]+'), lambda w: length(w) > 3), lambda w: lower(w))"

TITLE_DERIVED_TAGS_SQL = ("SELECT topic_index, " + _TITLE_WORDS.format(t="post_name")
                          + " AS derived_tags FROM post_topics")

_CATALOG_SQL = """
catalog AS (
  SELECT row_number() OVER (ORDER BY topic_index) - 1 AS pos, post_name AS title,
         """ + _TITLE_WORDS.format(t="post_name") + """ AS title_tags,
         count(*) OVER () AS n
  FROM post_topics
)"""

FALLBACK_TITLES_SQL = "WITH " + _CATALOG_SQL + """
SELECT p.post_id, c.title, c.title_tags
FROM (SELECT DISTINCT post_id FROM post_events WHERE post_id IS NOT NULL) p
JOIN catalog c ON c.pos = ((p.post_id % c.n) + c.n) % c.n
"""

_LABELLED_SQL = "WITH " + _NEWEST_SQL + "," + _CATALOG_SQL + """,
firsts AS (
  SELECT user_id, post_id,
         arg_min_null(post_name, (event_time, source_partition, source_offset)) AS post_name,
         arg_min_null(tags, (event_time, source_partition, source_offset)) AS tags
  FROM post_events WHERE user_id IS NOT NULL AND post_id IS NOT NULL GROUP BY user_id, post_id
), labelled AS (
  SELECT s.user_id, s.slot, s.post_id,
         CASE WHEN f.user_id IS NOT NULL THEN coalesce(f.post_name, 'Post ' || CAST(s.post_id AS VARCHAR))
              ELSE c.title END AS post_name,
         CASE WHEN f.user_id IS NOT NULL THEN coalesce(f.tags, []::VARCHAR[]) ELSE c.title_tags END AS tags,
         s.score, f.user_id IS NOT NULL AS own_event
  FROM slots s
  LEFT JOIN firsts f ON f.user_id = s.user_id AND f.post_id = s.post_id
  LEFT JOIN catalog c ON c.pos = ((s.post_id % c.n) + c.n) % c.n
), members AS (
  SELECT DISTINCT user_id FROM accounts WHERE user_id IS NOT NULL
), defaults AS (
  SELECT m.user_id, CAST(d.i AS INTEGER) AS slot, CAST(d.i AS BIGINT) AS post_id, c.title AS post_name,
         c.title_tags AS tags, CAST(NULL AS DOUBLE) AS score
  FROM members m CROSS JOIN range(9) AS d(i)
  JOIN catalog c ON c.pos = d.i % c.n
  WHERE m.user_id NOT IN (SELECT user_id FROM slots)
), assembled AS (
  SELECT l.user_id, l.slot, l.post_id, l.post_name, l.tags, l.score
  FROM labelled l WHERE l.user_id IN (SELECT user_id FROM members)
  UNION ALL
  SELECT * FROM defaults
)
"""

LABELLED_PICKS_SQL = _LABELLED_SQL + "SELECT * FROM labelled"

DEFAULT_FEED_ROWS_SQL = _LABELLED_SQL + "SELECT * FROM defaults"

MEMBER_FEEDS_SQL = _LABELLED_SQL + "SELECT * FROM assembled"

FEED_PAGES_SQL = _LABELLED_SQL + """
SELECT m.user_id, CAST(g.i AS INTEGER) AS slot, CAST(g.i // 3 AS INTEGER) AS grid_row,
       CAST(g.i % 3 AS INTEGER) AS grid_col, a.post_id,
       CASE WHEN a.user_id IS NULL THEN 'Empty' ELSE a.post_name END AS post_name,
       CASE WHEN a.user_id IS NULL THEN []::VARCHAR[] ELSE a.tags END AS tags, a.score
FROM members m CROSS JOIN range(9) AS g(i)
LEFT JOIN assembled a ON a.user_id = m.user_id AND a.slot = g.i
"""

# Ranks every post for every member.
POPULAR_FEED_SQL = "WITH ratings AS (" + INTERACTION_RATINGS_SQL + """), popularity AS (
  SELECT post_id, sum(CAST(rating AS DECIMAL(20, 6))) AS total FROM ratings GROUP BY post_id
), post_tags AS (
  SELECT post_id, arg_min_null(tags, (event_time, source_partition, source_offset)) AS tags
  FROM post_events WHERE post_id IS NOT NULL GROUP BY post_id
), members AS (
  SELECT user_id, min(tags) AS tags FROM accounts
  WHERE user_id IS NOT NULL AND user_id NOT IN (
    SELECT user_id FROM (SELECT user_id, arg_max_null(recommendations, ("timestamp", doc_id)) AS picks
                         FROM user_recommendations GROUP BY user_id) WHERE len(picks) > 0 AND user_id IS NOT NULL)
  GROUP BY user_id
), ranked AS (
  SELECT m.user_id, p.post_id, p.total,
         coalesce(len(list_filter(list_intersect(m.tags, t.tags), lambda x: x IS NOT NULL)) > 0, false) AS tag_match
  FROM members m CROSS JOIN popularity p LEFT JOIN post_tags t ON t.post_id = p.post_id
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY tag_match DESC, total DESC, post_id) - 1 AS INTEGER) AS slot,
       post_id, CAST(total AS DOUBLE) AS popularity, tag_match
FROM ranked QUALIFY slot < 9
"""
