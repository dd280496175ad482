"""Run one job from the command line and write or show its result.

    python -m digestline plans.touchpoint_jobs.build_prompts /data/contact-centre --out /data/out/prompts
    python -m digestline plans.feedback_jobs.lookup_feedback /data/contact-centre --show 20
    python -m digestline plans.ingest.incremental_ingest_activities /data/cc --param since_path=/runs/x/next_since

Jobs are named by module and function under ``digestline``; ``--param
name=value`` passes keyword parameters (integers are converted). On a
cluster, submit this module with spark-submit; the session comes from it.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m digestline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under digestline, e.g. plans.ingest.ingest_activities")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter name=value")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"digestline.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = (
        SparkSession.builder.appName(f"digestline {args.job}")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=80)


if __name__ == "__main__":
    main()
