"""Run one job from the command line.

    python -m casecurve JOB DATA_DIR [--out PATH] [--show N] [--param NAME=VALUE ...]

With ``--out`` the result is written as Parquet to a new folder; otherwise the
first N rows are printed. Parameters are passed to the job as text (dates as
``YYYY-MM-DD``; whole numbers are converted).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from casecurve.jobs import JOBS


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="casecurve", description="Run a casecurve job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"casecurve {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
