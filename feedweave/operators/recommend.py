"""Candidate filtering, sampling, packing and the upsert of recommendation
documents.  Candidate lists are bounded (k per user), so per-user windows here
hold at most k rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.functions.hashing import seeded_md5
from feedweave.operators.ratings import registered_user_ids
from feedweave.operators.skew import MAX_BROADCAST_ROWS, split_hot_join
from feedweave.schemas import EVENT_ORDER
from feedweave.session import checkpointed

def empty_tags():
    """An empty tag list."""
    return F.array().cast("array<string>")


def _event_order() -> "F.Column":
    return F.struct(*[F.col(c) for c in EVENT_ORDER])


def user_interest_tags(accounts: DataFrame) -> DataFrame:
    """One tag list per registered member.

    A member with several documents takes the smallest non-null list (element
    by element by code point, a proper prefix first); all-null gives an empty
    list.  Tags are kept as stored.  ``min`` is a partial aggregate, so the
    result never multiplies rows and needs no per-user sort.
    """
    members = registered_user_ids(accounts)
    tags = (accounts.where(F.col("user_id").isNotNull() & F.col("tags").isNotNull())
            .groupBy("user_id").agg(F.min("tags").alias("tags")))
    return (members.join(tags, "user_id", "left")
            .select("user_id", F.coalesce("tags", empty_tags()).alias("tags")))


def post_tags(events: DataFrame) -> DataFrame:
    """Each post's tags from its first stored event over all users.

    First means smallest (event_time, partition, offset); a null list there is
    read as empty even if later events carry tags.  ``min_by`` aggregates
    partially, so a very popular post costs one row per task in the shuffle.
    """
    firsts = (events.where(F.col("post_id").isNotNull()).groupBy("post_id")
              .agg(F.min_by(F.struct(F.col("tags").alias("tags")), _event_order()).alias("__first")))
    return firsts.select("post_id", F.coalesce(F.col("__first.tags"), empty_tags()).alias("tags"))


def unnest_candidates(candidates: DataFrame) -> DataFrame:
    """Model output lists to rows: (user_id, rank, post_id, score as DOUBLE)."""
    exploded = candidates.select("user_id", F.posexplode("candidates").alias("__pos", "__c"))
    return exploded.select("user_id", (F.col("__pos") + 1).cast("int").alias("rank"),
                           F.col("__c.post_id").cast("bigint").alias("post_id"),
                           F.col("__c.score").cast("double").alias("score"))


def attach_user_tags(candidates: DataFrame, user_tags: DataFrame) -> DataFrame:
    """Add ``user_tags``: the member's interest tags, or an empty list."""
    joined = candidates.join(user_tags.withColumnRenamed("tags", "user_tags"), "user_id", "left")
    return joined.select(*candidates.columns, F.coalesce("user_tags", empty_tags()).alias("user_tags"))


def attach_post_tags(candidates: DataFrame, tags_by_post: DataFrame, hot: list | None = None) -> DataFrame:
    """Add ``post_tags``: the post's tags, or an empty list without an event.

    A popular post sits in many users' candidate lists, so its rows are
    spread instead of gathering in one shuffle partition (hot posts found from a
    sample unless given as ``hot``).
    """
    joined = split_hot_join(candidates, tags_by_post.withColumnRenamed("tags", "post_tags"),
                            "post_id", "left", hot)
    return joined.select(*candidates.columns, F.coalesce("post_tags", empty_tags()).alias("post_tags"))


def tag_matches(candidates: DataFrame) -> DataFrame:
    """Add ``tag_match``: user and post share a tag (exact, case-sensitive).
    Empty lists give false, never null."""
    return candidates.withColumn(
        "tag_match", F.coalesce(F.arrays_overlap("user_tags", "post_tags"), F.lit(False)))


def keep_matches_or_all(candidates: DataFrame) -> DataFrame:
    """Keep a user's matching candidates, or all of them when none match
    (no top-up: two matches keep two).  ``fallback`` marks users who kept all."""
    any_match = F.max(F.col("tag_match").cast("int")).over(Window.partitionBy("user_id")) == 1
    marked = candidates.withColumn("fallback", ~any_match)
    return marked.where(F.col("tag_match") | F.col("fallback"))


def sample_per_user(kept: DataFrame, seed: int = 42, run_id: int = 0, n: int = 9) -> DataFrame:
    """Draw ``min(n, kept)`` candidates per user uniformly without replacement.

    Rows are ordered by the MD5 of ``seed:run_id:user_id:post_id`` (then post
    id) and the first ``n`` are kept as slots 0.., so the draw is repeatable and
    independent of partitioning.  The picks are random, not the best-scored.
    """
    key = seeded_md5(F.lit(seed), F.lit(run_id), F.col("user_id"), F.col("post_id"))
    w = Window.partitionBy("user_id").orderBy(key, F.col("post_id"))
    return (kept.withColumn("slot", (F.row_number().over(w) - 1).cast("int"))
            .where(F.col("slot") < n))


def pack_recommendations(picks: DataFrame, user_tags: DataFrame, run_stamp: str) -> DataFrame:
    """One document per user: the user's tags, the picks as (post_id, score) in
    slot order and the cycle's run stamp."""
    lists = (picks.groupBy("user_id")
             .agg(F.array_sort(F.collect_list(F.struct("slot", "post_id", "score"))).alias("__l")))
    packed = lists.select("user_id", F.transform(
        "__l", lambda p: F.struct(p["post_id"].alias("post_id"), p["score"].alias("score"))
    ).alias("recommendations"))
    return (packed.join(user_tags, "user_id", "left")
            .select("user_id", F.coalesce("tags", empty_tags()).alias("tags"), "recommendations",
                    F.lit(run_stamp).alias("timestamp")))


def upsert_recommendations(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into stored documents by user.

    For an updated user the stored document with the smallest doc_id takes the
    new tags, list and stamp and keeps its doc_id; the user's other documents
    and users without an update stay as they are; new users are inserted with a
    null doc_id.  Applying the same updates twice gives the same table.
    """
    # Inserted documents have no doc_id yet, so presence needs a flag of its own.
    targets = stored.groupBy("user_id").agg(F.min("doc_id").alias("__target"), F.lit(True).alias("__stored"))
    upd = updates.select("user_id", F.col("tags").alias("__tags"),
                         F.col("recommendations").alias("__recs"),
                         F.col("timestamp").alias("__ts"))
    routed = upd.join(targets, "user_id", "left")
    replaced = stored.join(routed.where("__stored"), "user_id", "left")
    hit = F.col("__stored").isNotNull() & F.col("doc_id").eqNullSafe(F.col("__target"))
    merged = replaced.select(
        "doc_id", "user_id",
        F.when(hit, F.col("__tags")).otherwise(F.col("tags")).alias("tags"),
        F.when(hit, F.col("__recs")).otherwise(F.col("recommendations")).alias("recommendations"),
        F.when(hit, F.col("__ts")).otherwise(F.col("timestamp")).alias("timestamp"))
    inserted = routed.where(F.col("__stored").isNull()).select(
        F.lit(None).cast("string").alias("doc_id"), "user_id", F.col("__tags").alias("tags"),
        F.col("__recs").alias("recommendations"), F.col("__ts").alias("timestamp"))
    return merged.unionByName(inserted)


def replace_documents(table: DataFrame, updates: DataFrame) -> DataFrame:
    """The next version of a recommendation table with one row per user: updated users take the new tags, list
    and stamp, new ones are added, the others stay.  ``created_run`` is the stamp
    of the run that added a user and is never changed later."""
    new = updates.select("user_id", F.struct("tags", "recommendations", "timestamp").alias("__new"))
    known = table.withColumn("__known", F.lit(True))
    value = lambda c: F.when(F.col("__new").isNotNull(), F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c)
    created = F.when(F.col("__known"), F.col("created_run")).otherwise(F.col("__new.timestamp"))
    return (known.join(new, "user_id", "full")
            .select("user_id", value("tags"), value("recommendations"), value("timestamp"), created.alias("created_run")))


def refresh_counts(accounts: DataFrame, events: DataFrame, updates: DataFrame) -> DataFrame:
    """The cycle's log line: account documents with an id, their users' stored
    events before cleaning, and users updated.  Three aggregates are combined
    by a union and one grouped pivot, so no join is needed."""
    from feedweave.operators.ratings import registered_events
    parts = [
        accounts.where(F.col("user_id").isNotNull()).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("users_loaded").alias("metric"), "n"),
        registered_events(events, accounts).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("events_loaded").alias("metric"), "n"),
        updates.agg(F.count(F.lit(1)).alias("n")).select(F.lit("users_updated").alias("metric"), "n"),
    ]
    long = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return long.agg(*[F.sum(F.when(F.col("metric") == m, F.col("n"))).cast("bigint").alias(m)
                      for m in ("users_loaded", "events_loaded", "users_updated")])


def draw_recommendations(candidates: DataFrame, user_tags: DataFrame, tags_by_post: DataFrame,
                         seed: int, run_id: int, run_stamp: str, n: int = 9,
                         hot_posts: list | None = None) -> DataFrame:
    """Candidates (user_id, post_id, score) to one packed document per user:
    tag filter with fallback, then ``min(n, kept)`` random picks.

    The candidates are gathered by user once, as bare ids and scores, and posts' tags are brought to
    them there.  The tags of very many posts are joined first instead."""
    # A fixed number of partitions: the bare candidates are small, but grow once tags are added.
    parts = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if tags_by_post.count() <= MAX_BROADCAST_ROWS:
        gathered = candidates.repartition(parts, "user_id")
        tagged = attach_post_tags(attach_user_tags(gathered, user_tags), F.broadcast(tags_by_post), hot=[])
    else:
        # Stored, since finding the popular posts reads them too.
        labelled = attach_post_tags(checkpointed(candidates), tags_by_post, hot_posts)
        tagged = attach_user_tags(labelled.repartition(parts, "user_id"), user_tags)
    kept = keep_matches_or_all(tag_matches(tagged))
    return pack_recommendations(sample_per_user(kept, seed, run_id, n), user_tags, run_stamp)
