"""Command line: run one job over a table folder and show or write its result.

    python -m txsentry screen_strict /data/bank --param time_range=6m --out /tmp/strict --format tsv
    python -m txsentry screen_prior_inflow /data/bank --param max_c=0 --show 20
    python -m txsentry --list

Parameters are ``name=value``; values are read as int, then float, then an ISO time
(``2025-01-01T00:00:00``), ``none``, or text. Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from txsentry import jobs


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def _value(text: str):
    if text.lower() == "none":
        return None
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m txsentry", description="Run a txsentry job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("location", nargs="?", help="folder holding the tables")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "tsv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        for name in _job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if not args.job or not args.location:
        parser.error("job and location are required")
    if args.job not in _job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from txsentry.session import configure, local_session

    spark = local_session(cores=args.master[6:-1]) if args.master and args.master.startswith("local[") \
        else SparkSession.builder.getOrCreate()
    configure(spark)
    params = dict(p.split("=", 1) for p in args.param)
    df = getattr(jobs, args.job)(spark, args.location, **{k: _value(v) for k, v in params.items()})
    if not args.out:
        df.show(args.show, truncate=False)
        return 0
    writer = df.write.mode("overwrite")
    if args.format == "parquet":
        writer.parquet(args.out)
    elif args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.out)
    else:
        sep = "\t" if args.format == "tsv" else ","
        writer.option("header", "true").option("sep", sep).option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
