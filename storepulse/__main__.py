"""Command-line entry for the whole jobs.

    python -m storepulse store-rfm --input LANDING_FOLDER --output OUT
    python -m storepulse store-rfm-files --features F.csv --sales S.csv --stores ST.csv --output OUT
    python -m storepulse customer-rfm --orders ORDERS_PARQUET --output OUT
    python -m storepulse explore --input LANDING_FOLDER --output OUT_FOLDER
    python -m storepulse report NAME --tables TABLES_FOLDER --output OUT

``report`` runs any named job of :mod:`storepulse.plans.retail` over a
folder of Parquet tables and writes its rows as Parquet. Spark settings come
from ``spark-submit`` or the environment, as for any PySpark application.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from storepulse.plans import landing, retail
from storepulse.sources.parquet import write_parquet


def _report_names() -> list[str]:
    return sorted(
        n
        for n, f in inspect.getmembers(retail, inspect.isfunction)
        if f.__module__ == retail.__name__
        and not n.startswith("_")
        and list(inspect.signature(f).parameters) == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storepulse", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("store-rfm", help="landed CSV folder to store RFM Parquet")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("store-rfm-files", help="three CSV files to store RFM Parquet")
    for name in ("features", "sales", "stores", "output"):
        p.add_argument(f"--{name}", required=True)
    p = sub.add_parser("customer-rfm", help="order table to customer RFM Parquet")
    p.add_argument("--orders", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("explore", help="wide table, profile and grouped reports from landed CSV files")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p = sub.add_parser("report", help="a named job over a folder of Parquet tables")
    p.add_argument("name", choices=_report_names())
    p.add_argument("--tables", required=True)
    p.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"storepulse-{args.command}").getOrCreate()
    if args.command == "store-rfm":
        landing.store_rfm_job(spark, args.input, args.output)
    elif args.command == "store-rfm-files":
        landing.store_rfm_from_files(spark, args.features, args.sales, args.stores, args.output)
    elif args.command == "customer-rfm":
        landing.customer_rfm_job(spark, args.orders, args.output)
    elif args.command == "explore":
        landing.exploration_job(spark, args.input, args.output)
    else:
        write_parquet(getattr(retail, args.name)(spark, args.tables), args.output, [args.tables])
    return 0


if __name__ == "__main__":
    sys.exit(main())
