"""Run one job from the command line.

    python -m tidewise <job> <data_folder> [--out <folder>] [--show N]
    spark-submit --py-files tidewise.zip tidewise/cli.py <job> <data_folder> [--out <folder>]

With ``--out`` the job's rows are written there as Parquet (overwrite);
otherwise the first rows are printed.  Job names are those of the functions
in ``tidewise.plans``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidewise.plans import (analysis, bookings, daily, documents, evaluation, export, features,
                            ingest, monitoring, quality, retraining, survival, untyped)

MODULES = (quality, features, survival, evaluation, ingest, export, bookings, daily, documents,
           analysis, monitoring, retraining, untyped)


def jobs() -> dict:
    """Every public ``(spark, data_folder)`` job of the plans modules, by function name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="tidewise", description="Run one tidewise job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"tidewise-{args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    result = known[args.job](spark, args.data_folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
