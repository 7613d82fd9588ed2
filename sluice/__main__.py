"""Run one named job or report over a folder of source tables and write its result as Parquet.

    python -m sluice <job> <tables_dir> <output_dir> [--master URL]

Jobs write their intermediate tables under ``spark.checkpoint.dir``; set it to shared storage
when running on a cluster (for example with ``--conf`` in ``spark-submit``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sluice.jobs import JOBS


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit or local[*])")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"sluice-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    JOBS[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    spark.stop()


if __name__ == "__main__":
    main()
