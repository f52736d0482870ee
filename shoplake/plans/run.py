"""One warehouse run end to end: dimensions, facts, marts, ROAS, quality verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.plans import build as B
from shoplake.plans import jobs as J
from shoplake.plans import quality as Q
from shoplake.plans.warehouse import STAGING_TABLES, Warehouse

LAYERS = [
    ("dim_date", B.dim_date), ("dim_customer", B.dim_customer), ("dim_product", B.dim_product),
    ("dim_merchant", B.dim_merchant), ("dim_staff", B.dim_staff), ("dim_campaign", B.dim_campaign),
    ("fact_orders", B.fact_orders), ("fact_campaign_performance", B.fact_campaign_performance),
    ("dim_campaign_costed", B.costed_campaigns), ("fact_campaign_cost", B.campaign_cost_ledger),
    ("orders_with_dimensions", B.orders_with_dimensions), ("daily_sales", B.daily_sales),
    ("dashboard_summary", B.dashboard_summary), ("customer_segments", B.customer_segments),
    ("merchant_performance", B.merchant_performance), ("campaign_effectiveness", B.campaign_effectiveness),
    ("campaign_roas", B.campaign_roas), ("campaign_roas_detailed", B.campaign_roas_detailed),
    ("monthly_roas", B.monthly_roas), ("roas_trends", B.roas_trends), ("roas_consistency", B.roas_consistency),
]


def run_warehouse(wh: Warehouse, fail_on_critical: bool = True) -> DataFrame:
    """Build and store every layer, then check quality.

    Returns one row per stored layer with its row count, plus one row per
    severity of the quality report. Raises :class:`QualityGateError` when a
    critical check fails and ``fail_on_critical`` is set.
    """
    counts = []
    for name, build in LAYERS:
        counts.append((name, build(wh).count()))
    checks = Q.union_all([
        J.min_rows_checks(wh, STAGING_TABLES).select(*Q.CHECK_COLUMNS),
        Q.check_nulls(B.fact_orders(wh)).select(*Q.CHECK_COLUMNS),
        Q.check_duplicate_keys(wh.source).select(*Q.CHECK_COLUMNS),
        J.foreign_key_checks(wh).select(*Q.CHECK_COLUMNS),
        Q.check_business_rules(B.fact_orders(wh), wh.as_of).select(*Q.CHECK_COLUMNS),
    ])
    stored = wh.store("quality_checks", checks)
    J.record_issues(wh, stored)
    report = Q.quality_report(stored).collect()
    spark = wh.spark
    layers = spark.createDataFrame([(n, c) for n, c in counts], "step string, row_count bigint").select(
        "step", "row_count", F.lit(None).cast("bigint").alias("failed_checks"),
        F.lit(None).cast("boolean").alias("run_passed"))
    verdict = spark.createDataFrame(
        [(f"quality_{r['severity'].lower()}", r["checks"], r["failed_checks"], r["run_passed"]) for r in report],
        "step string, row_count bigint, failed_checks bigint, run_passed boolean")
    if fail_on_critical:
        Q.enforce(report)
    return layers.unionByName(verdict)
