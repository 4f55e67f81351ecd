"""Run one job over a folder of tables and show its result.

    python -m quarry sales.top_customers /data/tables
    python -m quarry weather.yearly_extremes /data/tables --rows 50 --master "local[8]"

The job is ``<module>.<name>`` where ``quarry.plans.<module>`` defines
``<name>_job(spark, folder)``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from quarry.session import checkpoint_root


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<name>, e.g. sales.top_customers")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)

    module_name, _, name = args.job.partition(".")
    module = importlib.import_module(f"quarry.plans.{module_name}")
    job = getattr(module, f"{name}_job", None)
    if job is None:
        parser.error(f"quarry.plans.{module_name} has no {name}_job")
    builder = SparkSession.builder.appName(f"quarry {args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    job(spark, args.folder).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
