"""Jobs around the implicit ALS model: id indexing, training, candidates,
pair scoring and the per-iteration objective."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.functions.time import day_of
from feedweave.operators import factorize, model, similar
from feedweave.operators.ratings import interaction_ratings
from feedweave.operators.training_table import TrainingTable
from feedweave.plans.rating_jobs import INTERACTION_RATINGS_SQL
from feedweave.session import checkpointed, new_work_dir
from feedweave.sources.tables import read_table

SEED = 42
RANK = 10
ITERATIONS = 5
REG = 0.01
LAST_TRAINING = dt.datetime(2025, 3, 22, tzinfo=dt.timezone.utc)


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, "post_events", ["user_id", "post_id", "action"])
    return interaction_ratings(events, read_table(spark, tables_dir, "accounts", ["user_id"]))


def _fit(spark: SparkSession, tables_dir: str, track_loss: bool = False):
    return factorize.train_pairs(_ratings(spark, tables_dir), SEED, RANK, ITERATIONS, REG,
                                 track_loss=track_loss)


def index_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense user and post indices of the rating table, most frequent first."""
    return model.index_ids(_ratings(spark, tables_dir))


def train_implicit_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the model and return its factors: (kind, id, features)."""
    fitted = _fit(spark, tables_dir)
    users = fitted.users.select(F.lit("user").alias("kind"), "id", F.col("f").alias("features"))
    posts = fitted.posts.select(F.lit("post").alias("kind"), "id", F.col("f").alias("features"))
    return users.unionByName(posts)


def als_top_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best-scored posts per trained member."""
    return factorize.top_k(_fit(spark, tables_dir), 50)


def score_user_post_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores of every (user, post) pair seen in the log whose user and
    post were both trained."""
    pairs = (read_table(spark, tables_dir, "post_events", ["user_id", "post_id"])
             .where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull()).distinct())
    return factorize.score_pairs(pairs, _fit(spark, tables_dir))


def als_training_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The implicit objective after each alternating iteration (one fit; the
    objective is evaluated without enumerating all (user, post) pairs)."""
    fitted = _fit(spark, tables_dir, track_loss=True)
    rows = [(i + 1, l["data_loss"], l["reg_loss"], l["loss"]) for i, l in enumerate(fitted.losses)]
    return spark.createDataFrame(rows, "iteration int, data_loss double, reg_loss double, loss double")


def similar_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each post, the nine posts most liked by the same members."""
    return similar.similar_posts(similar.post_fans(_ratings(spark, tables_dir)))


def _timed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, "post_events", ["user_id", "post_id", "action", "event_time"])
    return interaction_ratings(events, read_table(spark, tables_dir, "accounts", ["user_id"]), keep=("event_time",))


def grow_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the stored events to a new training table, one UTC day after the other."""
    ratings = _timed_ratings(spark, tables_dir)
    # Rated once and stored by day, so that each day reads its own rows alone.
    path = f"{new_work_dir(spark, 'ratings-by-day')}/ratings"
    ratings.withColumn("day", day_of("event_time")).where("day is not null").write.partitionBy("day").parquet(path)
    stored = spark.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in ratings.schema)}, day date").parquet(path)
    table = TrainingTable(spark, new_work_dir(spark, "training-table"))
    for row in stored.select("day").distinct().orderBy("day").collect():  # one row per calendar day
        table.add_day(row["day"], stored.where(F.col("day") == row["day"]).drop("day"))
    return table.pairs()


def recommend_between_runs(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = LAST_TRAINING, k: int = 50) -> DataFrame:
    """Recommendations for members active since the last training, from its stored post factors.

    The model is trained on the ratings before ``cutoff`` and its post factors are stored.  Members with a later positive rating
    of a post it knows get new factors from all their ratings of known posts; nothing is trained again.
    """
    ratings = _timed_ratings(spark, tables_dir)
    at = F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
    before = ratings.where(F.col("event_time") < at)
    path = f"{new_work_dir(spark, 'post-factors')}/posts"
    factorize.train_pairs(before, SEED, RANK, ITERATIONS, REG).posts.write.parquet(path)
    posts = spark.read.parquet(path)
    known = ratings.join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
    late = (F.col("event_time") >= at) & (F.col("rating") > 0)
    active = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows_used"), F.count(F.when(late, True)).alias("late")).where("late > 0")
    folded = checkpointed(factorize.fold_in(factorize.rating_pairs(known.join(active, "user_id", "left_semi")), posts, RANK, REG))
    top = factorize.top_k(factorize.PairModel(folded, posts, []), k)
    trained = before.select("user_id", F.lit(True).alias("trained")).distinct()
    members = active.join(trained, "user_id", "left")
    return top.join(members, "user_id").select("user_id", "rank", "post_id", "score",
                                               F.coalesce("trained", F.lit(False)).alias("in_model"), "rows_used")


# Same rating rules as the interaction-rating table; indices by frequency
# descending, ties by the id as text.
ID_INDEX_SQL = r"""
WITH rated AS (
  SELECT user_id, post_id FROM post_events
  WHERE user_id IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
    AND post_id IS NOT NULL AND post_id <> -1
), freq AS (
  SELECT 'user' AS kind, user_id AS id, count(*) AS frequency FROM rated GROUP BY user_id
  UNION ALL
  SELECT 'post' AS kind, post_id AS id, count(*) AS frequency FROM rated GROUP BY post_id
)
SELECT kind, id, frequency,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY frequency DESC, CAST(id AS VARCHAR)) - 1 AS INTEGER) AS idx
FROM freq
"""

# Posts by the share of common fans among the fans of either.
SIMILAR_POSTS_SQL = "WITH ratings AS (" + INTERACTION_RATINGS_SQL + """), fans AS (
  SELECT DISTINCT user_id, post_id FROM ratings WHERE rating >= 1.0
), sizes AS (
  SELECT post_id, count(*) AS n FROM fans GROUP BY post_id
), common AS (
  SELECT a.post_id, b.post_id AS similar_post_id, count(*) AS common_fans
  FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.post_id <> b.post_id GROUP BY ALL
), scored AS (
  SELECT c.*, c.common_fans / (x.n + y.n - c.common_fans) AS similarity
  FROM common c JOIN sizes x ON x.post_id = c.post_id JOIN sizes y ON y.post_id = c.similar_post_id
)
SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, similar_post_id) AS INTEGER) AS rank,
       similar_post_id, common_fans, similarity
FROM scored QUALIFY rank <= 9
"""

# Sums per member and post; ids are numbered by the day they first appear on, then by size.
TRAINING_TABLE_SQL = r"""
WITH kept AS (
  SELECT user_id, post_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
         lower(regexp_replace(coalesce(action, 'none'),
               '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS action
  FROM post_events
  WHERE user_id IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL) AND post_id IS NOT NULL AND post_id <> -1
), rated AS (
  SELECT *, CASE action WHEN 'view' THEN 0.1 WHEN 'like' THEN 1.0 WHEN 'comment' THEN 1.5 WHEN 'share' THEN 2.0 ELSE 0.0 END AS rating
  FROM kept
), users AS (
  SELECT user_id, row_number() OVER (ORDER BY min(day), user_id) - 1 AS user_number FROM rated GROUP BY user_id
), posts AS (
  SELECT post_id, row_number() OVER (ORDER BY min(day), post_id) - 1 AS post_number FROM rated GROUP BY post_id
)
SELECT user_id, post_id, user_number, post_number, count(*) AS events, count(*) FILTER (rating > 0) AS rated_events,
       CAST(sum(rating) AS DOUBLE) AS total_rating
FROM rated JOIN users USING (user_id) JOIN posts USING (post_id) GROUP BY ALL
"""
