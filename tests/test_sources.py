"""Offline topic publishing, run folders and batch previews."""

import tempfile

from pyspark.sql import functions as F

from feedweave.sources.runs import read_latest_run, write_run


def test_readers_take_the_newest_run(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/docs"
    write_run(spark.createDataFrame([(1, "old")], "user_id bigint, v string"), root, 1)
    write_run(spark.createDataFrame([(1, "new"), (2, "new")], "user_id bigint, v string"), root, 2)
    assert sorted(r.v for r in read_latest_run(spark, root).collect()) == ["new", "new"]
