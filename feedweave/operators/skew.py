"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_share: float | None = None, fraction: float = 0.01,
             seed: int = 17) -> list:
    """Keys holding at least ``min_share`` of a seeded row sample: by default an
    average shuffle partition's share, or 1% if that is less.

    At most ``1 / min_share`` keys can reach that share, so the list is
    bounded and safe to bring to the driver.  The sample reads only the key
    column.
    """
    min_share = min_share or min(0.01, 1 / _shuffle_partitions(df))
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return []
    limit = int(1 / min_share) + 1
    rows = (counts.where(F.col("n") >= F.lit(min_share * total))
            .orderBy(F.col("n").desc()).limit(limit).collect())
    return [r[key] for r in rows]


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_salt(df: DataFrame, salts: int) -> Column:
    """A number below ``salts`` from the row's own values: a task that runs again,
    perhaps over rows in another order, sends every row to the same place.  Where rows carry
    their source record's position that alone is hashed, so no other column has to be read."""
    position = [c for c in ("source_partition", "source_offset") if c in df.columns]
    return F.pmod(F.xxhash64(*(position or df.columns)), F.lit(salts)).cast("int")


def split_hot_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                   hot: list | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of hot keys spread over all
    shuffle partitions.  Each side is read once.

    Rows of ``big`` whose key is hot (or null, which matches nothing) get a
    salt, and the few rows of ``small`` with a hot key are repeated for
    every salt.  A row meets each of its matches exactly once whatever its salt
    is, so the result equals the plain join for inner, left, left-semi and
    left-anti joins.
    """
    if hot is None:
        hot = hot_keys(big, key)
    if not hot:
        return big.join(small, key, how)
    salts = _shuffle_partitions(big)
    is_hot = F.col(key).isin(hot)
    spread = F.when(F.coalesce(is_hot, F.lit(True)), row_salt(big, salts)).otherwise(0)
    every = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return (big.withColumn("__salt", spread)
            .join(small.withColumn("__salt", F.explode(every)), [key, "__salt"], how).drop("__salt"))


# Largest number of rows of a small side (counted first) that is broadcast.
MAX_BROADCAST_ROWS = 2_000_000
