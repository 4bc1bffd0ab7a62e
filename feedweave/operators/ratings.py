"""From the event log to the implicit-feedback rating table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedweave.functions.rating import action_rating
from feedweave.functions.text import normalize_action
from feedweave.operators.skew import split_hot_join


def registered_user_ids(accounts: DataFrame) -> DataFrame:
    """Distinct member ids of account documents; documents without an id are
    skipped (an id that is not a number counts as missing)."""
    uid = F.col("user_id")
    if not isinstance(accounts.schema["user_id"].dataType, T.LongType):
        uid = uid.try_cast("bigint")
    return accounts.select(uid.alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def registered_events(events: DataFrame, accounts: DataFrame, hot: list | None = None) -> DataFrame:
    """Events whose user has an account, rows unchanged.

    A left semi join: a member with two account documents never multiplies
    rows, and events with a null user drop out.  Members holding a large share
    of all events are found from a sample (or passed as ``hot``) and their rows
    spread, so they never gather in one shuffle partition.  Spark may broadcast
    the id set once it has measured it.
    """
    joined = split_hot_join(events, registered_user_ids(accounts), "user_id", "left_semi", hot)
    return joined.select(*events.columns)


def _as_id(df: DataFrame, name: str):
    """An id column as BIGINT: numbers are truncated, text is trimmed first,
    and anything that is not a whole number becomes null."""
    col = F.col(name)
    kind = df.schema[name].dataType
    if isinstance(kind, T.LongType):
        return col
    if isinstance(kind, T.StringType):
        return F.regexp_replace(col, r"(?U)^\s+|\s+$", "").try_cast("bigint")
    return col.try_cast("bigint")


def clean_event_ids(events: DataFrame) -> DataFrame:
    """(user_id, post_id, action) of rows with a usable post id.

    A null post id or the placeholder -1 drops the row; 0, other negative ids
    and ids beyond the catalog stay.  Text ids are read with ``try_cast`` so a
    non-numeric id counts as missing instead of failing the job.
    """
    pid = _as_id(events, "post_id")
    uid = _as_id(events, "user_id")
    extra = [c for c in events.columns if c not in ("user_id", "post_id")]
    out = events.select(uid.alias("user_id"), pid.alias("post_id"), *extra)
    return out.where(F.col("post_id").isNotNull() & (F.col("post_id") != -1)
                     & F.col("user_id").isNotNull())


def normalize_actions(events: DataFrame, null_action: str = "none") -> DataFrame:
    """Add ``action_norm``: trimmed (Unicode white space), lower-cased action,
    ``null_action`` for a null one."""
    return events.withColumn("action_norm", normalize_action("action", null_action))


def interaction_ratings(events: DataFrame, accounts: DataFrame,
                        weights: dict[str, float] | None = None,
                        keep: tuple[str, ...] = (), missing_action: str = "view") -> DataFrame:
    """One rated row per clean event of a registered user.

    Repeated rows and repeated (user, post) pairs are not merged and zero
    ratings stay: each stored event is one observation for the model.
    ``keep`` carries extra event columns (for example ``event_time``).  A log
    without an ``action`` column at all is read as all views; a null action in
    a row is the action ``none``.
    """
    if "action" not in events.columns:
        events = events.withColumn("action", F.lit(missing_action))
    rows = clean_event_ids(registered_events(events, accounts))
    action = normalize_action("action")
    return rows.select("user_id", "post_id", action.alias("action"),
                       action_rating(action, weights).alias("rating"), *keep)


def cold_start_users(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Registered members without a usable interaction, with how many stored
    rows of any kind they have.  They cannot be trained and get the default
    feed."""
    usable = F.coalesce((F.col("post_id") != -1).cast("int"), F.lit(0))
    stored = (events.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("stored_events"), F.max(usable).alias("__usable")))
    return (registered_user_ids(accounts).join(stored, "user_id", "left")
            .where(F.coalesce("__usable", F.lit(0)) == 0)
            .select("user_id", F.coalesce("stored_events", F.lit(0)).cast("bigint").alias("stored_events")))
