"""Run folders: tables without in-place update are rewritten whole, one folder
per run, and readers take the newest complete one.

A run is complete once its folder holds the ``_SUCCESS`` marker that a finished
write leaves.  This assumes one writer per root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_run(df: DataFrame, root: str, run_id: int) -> str:
    """Write ``df`` as run ``run_id`` below ``root``; returns the folder."""
    path = f"{root.rstrip('/')}/run={int(run_id)}"
    df.write.mode("errorifexists").parquet(path)
    return path


def complete_runs(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the runs below ``root`` whose write finished, ascending."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/run=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in found)


def read_latest_run(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete run below ``root``; runs still being written, or
    left by a failed job, are ignored."""
    runs = complete_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no complete run below {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/run={runs[-1]}")
