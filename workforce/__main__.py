"""Command line: ``python -m workforce <command>`` (or ``spark-submit`` this module).

Commands:

* ``report INPUT OUTPUT [--format parquet|avro] [--rankings]``: run the
  employee reporting job on the snapshot at INPUT, writing the report tables
  and the journal under OUTPUT.
* ``generate ROWS OUTPUT [--seed N]``: write ROWS synthetic employees to OUTPUT.

The Spark session is taken from the environment (``getOrCreate``), so master,
memory and other settings come from ``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="workforce")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run the employee reporting job")
    rep.add_argument("input")
    rep.add_argument("output")
    rep.add_argument("--format", default="parquet", choices=["parquet", "avro"])
    rep.add_argument("--rankings", action="store_true", help="also write salary_rankings")
    gen = sub.add_parser("generate", help="write synthetic employees")
    gen.add_argument("rows", type=int)
    gen.add_argument("output")
    gen.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"workforce-{args.command}").getOrCreate()
    if args.command == "report":
        from workforce.plans.pipeline import run_reports

        paths = run_reports(spark, args.input, args.output, args.format, include_rankings=args.rankings)
        for name, path in paths.items():
            print(f"{name}\t{path}")
    else:
        from workforce.sources.generate import write_employees

        print(write_employees(spark, args.rows, args.output, args.seed).count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
