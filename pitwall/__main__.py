"""Run one job from the command line and write its result as Parquet.

    python -m pitwall collect_results /data/racing /data/out/collected
    python -m pitwall --list

The session comes from the environment (spark-submit or SparkSession defaults);
jobs that stage or publish need ``spark.checkpoint.dir`` on shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pitwall import jobs


def available() -> dict:
    names = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
            names[name] = fn
    return names


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pitwall", description="Run a pitwall job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the job's result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs_by_name = available()
    if args.list or not args.job:
        for name, fn in sorted(jobs_by_name.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in jobs_by_name or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output folder")
    spark = SparkSession.builder.appName(f"pitwall-{args.job}").getOrCreate()
    jobs_by_name[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
