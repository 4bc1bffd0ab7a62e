"""The command-line runner finds every job and runs one."""

import tempfile

from feedweave.__main__ import main


def test_runs_a_job_and_writes_it(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    assert main(["sliding_action_counts", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
