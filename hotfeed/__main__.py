"""Command line: run a job over a folder of tables and write its result.

    python -m hotfeed list
    python -m hotfeed run JOB FOLDER OUT [--format parquet|json|csv]
    python -m hotfeed ingest SOURCE BASE [--trigger-ms 2000] [--tap]

``run`` writes the job's result to OUT (overwriting it).  ``ingest`` starts
the continuous ingest job on a folder of topic files (new files are picked
up as they arrive) and keeps its quarantine and result table under BASE.
Use the session's own settings: submit with ``spark-submit -m hotfeed`` on
a cluster, where ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from hotfeed.plans import (approx, breakout, core, graph, hotlist, learn, lexicon, log_health, raters, ratings, relabel, reports,
                           results, similarity, topics)
from hotfeed.streaming import delays, dropouts
from hotfeed.streaming import jobs as streaming

MODULES = (core, log_health, reports, hotlist, topics, results, lexicon, relabel, ratings, raters, learn, breakout, approx, similarity,
           graph, streaming, dropouts, delays)


def available_jobs() -> dict:
    """Public functions of the plan modules that take (spark, folder)."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out[name.removesuffix("_job")] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="hotfeed")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("out")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    ing = sub.add_parser("ingest")
    ing.add_argument("source")
    ing.add_argument("base")
    ing.add_argument("--trigger-ms", type=int, default=2000)
    ing.add_argument("--tap", action="store_true")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.cmd == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    spark = SparkSession.builder.getOrCreate()
    if args.cmd == "run":
        if args.job not in jobs:
            print(f"unknown job {args.job}; see 'list'", file=sys.stderr)
            return 2
        jobs[args.job](spark, args.folder).write.mode("overwrite").format(args.format).save(args.out)
        return 0
    _, queries = streaming.start_ingest(spark, args.source, args.base, now_ms=None, tap=args.tap,
                                        available_now=False, interval=f"{args.trigger_ms} milliseconds")
    for q in queries:
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
