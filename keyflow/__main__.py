"""Run a job from the command line.

    python -m keyflow <module>.<job> <data_dir> [--out PATH] [--show N]

``<module>.<job>`` names a function of ``keyflow.plans`` taking
``(spark, data_dir)``, for example ``bank.bank_balance`` or
``words.word_count``. The result is written as Parquet to ``--out`` or
shown on the console.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m keyflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in keyflow.plans, e.g. bank.bank_balance")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder; an existing one is an error)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"keyflow.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"keyflow {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
