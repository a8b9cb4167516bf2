"""Run one job from the command line.

    python -m tavola couriers.speed_fixed_job /data/raw            # print 20 rows
    python -m tavola loyalty.points_job /data/raw --out /data/points   # write Parquet

The job name is ``<module>.<function>`` from ``tavola.plans`` or
``tavola.streaming.jobs`` (as ``streaming.<function>``); the function takes
a session and the folder holding the raw tables.
"""

from __future__ import annotations

import argparse
import importlib

from tavola.session import configure, local_session


def resolve(name: str):
    module, _, function = name.rpartition(".")
    package = "tavola.streaming.jobs" if module == "streaming" else f"tavola.plans.{module}"
    return getattr(importlib.import_module(package), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tavola", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. loyalty.total_spend_job")
    parser.add_argument("root", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--cores", type=int, default=0, help="run locally on this many cores")
    args = parser.parse_args(argv)
    if args.cores:
        spark = local_session(cores=args.cores)
    else:
        from pyspark.sql import SparkSession
        spark = configure(SparkSession.builder.getOrCreate())
    result = resolve(args.job)(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
