"""Run one job from the command line.

    spark-submit --py-files feedweave.zip feedweave/__main__.py JOB TABLES_DIR [--out PATH] [--show N]
    python -m feedweave feed_grid /data/tables --show 9

JOB is the name of a job in ``feedweave.plans`` (for example
``sliding_action_counts``, ``refresh_recommendations``, ``feed_grid``).  With
``--out`` the result is written there as Parquet; with ``--show`` its first rows
are printed.  The session comes from ``spark-submit`` (or a local one).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feedweave.plans import (activity_jobs, feed_jobs, ingest_jobs, model_jobs, outcome_jobs,
                             rating_jobs, recommend_jobs, stream_jobs, user_jobs)
from feedweave.session import build_session

MODULES = [activity_jobs, ingest_jobs, rating_jobs, model_jobs, recommend_jobs, feed_jobs,
           user_jobs, stream_jobs, outcome_jobs]


def available_jobs() -> dict:
    """Public functions of the plan modules that take (spark, tables_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="feedweave", description="Run one feedweave job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder with one <name>.parquet per table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = build_session()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
