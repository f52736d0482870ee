"""Run the whole warehouse over a staging folder: ``python -m shoplake STAGING_DIR [options]``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shoplake.plans.run import run_warehouse
from shoplake.plans.update import update_warehouse
from shoplake.plans.warehouse import DEFAULT_AS_OF, Warehouse


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="shoplake", description=__doc__)
    parser.add_argument("staging_dir", help="folder holding <table>.parquet for every staging table")
    parser.add_argument("--as-of", default=DEFAULT_AS_OF, help="load time stamped on the loaded rows")
    parser.add_argument("--root", default=None, help="where to store the layers (default: under spark.checkpoint.dir)")
    parser.add_argument("--costs", default=None, help="Parquet cost list with campaign_name, campaign_cost")
    parser.add_argument("--no-gate", action="store_true", help="report critical quality failures without failing")
    parser.add_argument("--update", action="store_true",
                        help="update the warehouse under --root with newly loaded rows; prints the days that changed")
    args = parser.parse_args(argv)
    if args.update and not args.root:
        parser.error("--update needs --root")

    spark = SparkSession.builder.appName("shoplake").getOrCreate()
    wh = Warehouse(spark, args.staging_dir, root=args.root, as_of=args.as_of)
    if args.costs:
        wh.campaign_costs = spark.read.parquet(args.costs)
    if args.update:
        report = update_warehouse(wh, fail_on_critical=not args.no_gate).where("is_restated").orderBy("full_date")
    else:
        report = run_warehouse(wh, fail_on_critical=not args.no_gate)
    report.show(100, truncate=False)
    print(f"stored under {wh.root}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
