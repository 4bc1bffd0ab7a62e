"""Dense 0-based positions in a global order without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.session import checkpointed


def with_positions(df: DataFrame, order: list, name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's 0-based position in the order ``order``.

    ``order`` must be a strict total order.  Rows are range-partitioned and
    sorted within partitions; each row's index inside its partition plus the
    number of rows in all earlier partitions gives its position.  The per
    partition counts are one row per partition, so only that tiny table is
    broadcast.  The sorted rows are checkpointed so the numbering is fixed even
    if an executor is lost and a task is re-run.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    ranked = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("__part", part)
              .withColumn("__local", F.monotonically_increasing_id()
                          - F.shiftleft(part.cast("long"), 33)))
    ranked = checkpointed(ranked)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (ranked.groupBy("__part").count()
             .withColumn("__base", F.coalesce(F.sum("count").over(before), F.lit(0)))
             .select("__part", "__base"))
    return (ranked.join(F.broadcast(bases), "__part")
            .withColumn(name, F.col("__base") + F.col("__local"))
            .drop("__part", "__local", "__base"))
