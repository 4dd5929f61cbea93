"""Run one job over a data folder from the command line.

    python -m clickscope plans.reports.category_top10_report /data/shop --out /reports/top10 \\
        --set start_date=2026-03-01 --set end_date=2026-03-07

``JOB`` names a function taking ``(spark, data_dir, **params)`` inside the
package (``<module path>.<function>``). The result is written as parquet
to ``--out`` (replacing what is there), or its first rows are printed.
With spark-submit, ship the package with ``--py-files`` and run this file.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickscope", description="Run one clickscope job over a data folder.")
    parser.add_argument("job", help="job function, e.g. plans.reports.category_top10_report")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here as parquet (replacing it)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"clickscope.{module_name}"), func_name)
    params = dict(item.split("=", 1) for item in args.set)
    spark = SparkSession.builder.appName(f"clickscope {args.job}").getOrCreate()
    df = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
