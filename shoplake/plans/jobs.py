"""Runnable jobs: each takes a Spark session and a staging folder.

Every job opens (or reuses) the warehouse for that folder, builds what it
needs, and returns its result with the documented columns. Jobs that share
layers within one session reuse the stored tables, as dashboards reading the
same marts would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import build as B
from shoplake.plans import facts as FX
from shoplake.plans import measures as MS
from shoplake.plans import roas as R
from shoplake.plans.warehouse import DEFAULT_AS_OF, Warehouse, warehouse_for

# Reference day of the dashboard measures.
REPORT_DAY = "2023-10-01"
NEW_CUSTOMERS_SINCE = "2024-01-01"


def open_warehouse(spark: SparkSession, staging_dir: str) -> Warehouse:
    return warehouse_for(spark, staging_dir, DEFAULT_AS_OF)


# ------------------------------------------------------------- dimensions
def dim_customer(spark, staging_dir) -> DataFrame:
    return B.dim_customer(open_warehouse(spark, staging_dir))


def dim_product(spark, staging_dir) -> DataFrame:
    return B.dim_product(open_warehouse(spark, staging_dir))


def dim_merchant(spark, staging_dir) -> DataFrame:
    return B.dim_merchant(open_warehouse(spark, staging_dir))


def dim_staff(spark, staging_dir) -> DataFrame:
    return B.dim_staff(open_warehouse(spark, staging_dir))


def dim_campaign(spark, staging_dir) -> DataFrame:
    return B.dim_campaign(open_warehouse(spark, staging_dir)).select(
        "campaign_key", "campaign_id", "campaign_name", "campaign_type", "campaign_description", "discount",
        "effective_date", "end_date", "is_current", "created_at", "updated_at")


# ------------------------------------------------------------------ facts
def load_fact_orders(spark, staging_dir) -> DataFrame:
    """Load the order fact from the staging tables as they are now; layers built on it follow when next asked for."""
    wh = open_warehouse(spark, staging_dir)
    wh.begin_load()
    return B.fact_report(B.fact_orders(wh))


def load_fact_campaign_performance(spark, staging_dir) -> DataFrame:
    """Load the campaign fact from the staging tables as they are now."""
    wh = open_warehouse(spark, staging_dir)
    wh.begin_load()
    return B.fact_campaign_performance(wh).select(*FX.FACT_CAMPAIGN_COLUMNS)


def order_line_rollup(spark, staging_dir) -> DataFrame:
    return FX.order_line_rollup(open_warehouse(spark, staging_dir).source("order_lines"))


def representative_product(spark, staging_dir) -> DataFrame:
    return FX.representative_product(open_warehouse(spark, staging_dir).source("order_lines"))


# ------------------------------------------------------------------ marts
def orders_with_dimensions(spark, staging_dir) -> DataFrame:
    return B.orders_with_dimensions(open_warehouse(spark, staging_dir))


def daily_sales(spark, staging_dir) -> DataFrame:
    return B.daily_sales(open_warehouse(spark, staging_dir))


def daily_sales_gross(spark, staging_dir) -> DataFrame:
    return B.daily_sales_gross(open_warehouse(spark, staging_dir))


def dashboard_summary(spark, staging_dir) -> DataFrame:
    return B.dashboard_summary(open_warehouse(spark, staging_dir))


def customer_segments(spark, staging_dir) -> DataFrame:
    return B.customer_segments(open_warehouse(spark, staging_dir))


def merchant_performance(spark, staging_dir) -> DataFrame:
    return B.merchant_performance(open_warehouse(spark, staging_dir))


def campaign_effectiveness(spark, staging_dir) -> DataFrame:
    return B.campaign_effectiveness(open_warehouse(spark, staging_dir))


# --------------------------------------------------------------- measures
def campaign_leaderboard(spark, staging_dir) -> DataFrame:
    wh = open_warehouse(spark, staging_dir)
    return MS.campaign_leaderboard(B.fact_campaign_performance(wh), B.dim_campaign(wh), B.fact_orders(wh),
                                   B.broadcast_bytes(wh))


def top_merchants(spark, staging_dir) -> DataFrame:
    return MS.top_merchants(B.merchant_performance(open_warehouse(spark, staging_dir)))


def customer_value_frequency(spark, staging_dir) -> DataFrame:
    return MS.customer_value_frequency(B.orders_with_dimensions(open_warehouse(spark, staging_dir)))


def monthly_sales_trend(spark, staging_dir) -> DataFrame:
    return MS.monthly_sales_trend(B.daily_sales(open_warehouse(spark, staging_dir)), REPORT_DAY)


def executive_kpis(spark, staging_dir) -> DataFrame:
    return MS.executive_kpis(B.orders_with_dimensions(open_warehouse(spark, staging_dir)), NEW_CUSTOMERS_SINCE)


def revenue_month_to_date(spark, staging_dir) -> DataFrame:
    return MS.revenue_month_to_date(B.daily_sales(open_warehouse(spark, staging_dir)))


def revenue_growth(spark, staging_dir) -> DataFrame:
    return MS.revenue_growth(B.daily_sales(open_warehouse(spark, staging_dir)))


def mart_scorecard(spark, staging_dir) -> DataFrame:
    wh = open_warehouse(spark, staging_dir)
    return MS.mart_scorecard(B.daily_sales(wh), B.customer_segments(wh), B.merchant_performance(wh),
                             B.campaign_effectiveness(wh))


def category_revenue_share(spark, staging_dir) -> DataFrame:
    return MS.category_revenue_share(B.orders_with_dimensions(open_warehouse(spark, staging_dir)))


def revenue_pareto(spark, staging_dir) -> DataFrame:
    wh = open_warehouse(spark, staging_dir)
    return MS.revenue_pareto(MS.customer_value_frequency(B.orders_with_dimensions(wh)))


def delivery_kpis(spark, staging_dir) -> DataFrame:
    return MS.delivery_kpis(B.orders_with_dimensions(open_warehouse(spark, staging_dir)))


def processing_time_distribution(spark, staging_dir) -> DataFrame:
    return MS.processing_time_distribution(B.fact_orders(open_warehouse(spark, staging_dir)))


def calendar_rollup(spark, staging_dir) -> DataFrame:
    return MS.calendar_rollup(B.orders_with_dimensions(open_warehouse(spark, staging_dir)))


def slice_orders(spark, staging_dir) -> DataFrame:
    rows = MS.slice_orders(B.orders_with_dimensions(open_warehouse(spark, staging_dir)), REPORT_DAY)
    return rows.select("order_id", "order_date", "campaign_name", "job_level", "net_amount")


# ------------------------------------------------------------------- ROAS
# These read the campaign costs the warehouse was given (``Warehouse.campaign_costs``);
# without a cost list every current campaign gets the default cost.
def assign_campaign_costs(wh: Warehouse) -> DataFrame:
    return R.campaign_costs_report(B.costed_campaigns(wh))


def load_fact_campaign_cost(wh: Warehouse) -> DataFrame:
    return B.campaign_cost_ledger(wh).select(
        "campaign_id", "cost_date", "cost_amount", "cost_category", "cost_description", "created_at")


def campaign_roas(wh: Warehouse) -> DataFrame:
    return B.campaign_roas(wh)


def campaign_roas_detailed(wh: Warehouse) -> DataFrame:
    return B.campaign_roas_detailed(wh)


def campaign_profitability(wh: Warehouse) -> DataFrame:
    return R.campaign_profitability(B.campaign_roas_detailed(wh))


def monthly_roas(wh: Warehouse) -> DataFrame:
    return B.monthly_roas(wh)


def channel_roas(wh: Warehouse) -> DataFrame:
    return R.channel_roas(B.monthly_roas(wh), wh.source("campaign_costs"))


def roas_trends(wh: Warehouse) -> DataFrame:
    return B.roas_trends(wh)


def roas_consistency(wh: Warehouse) -> DataFrame:
    return B.roas_consistency(wh)


def roas_coverage(wh: Warehouse) -> DataFrame:
    return R.roas_coverage(B.costed_campaigns(wh), B.campaign_roas(wh), B.monthly_roas(wh),
                           B.roas_trends(wh), B.roas_consistency(wh))


def portfolio_roas(wh: Warehouse) -> DataFrame:
    return R.portfolio_roas(B.campaign_roas_detailed(wh))


def monthly_net_roas(wh: Warehouse) -> DataFrame:
    return R.monthly_net_roas(B.orders_with_dimensions(wh), B.costed_campaigns(wh))


def acquisition_cost(wh: Warehouse) -> DataFrame:
    return R.acquisition_cost(B.campaign_roas_detailed(wh), B.orders_with_dimensions(wh))


def performance_alerts(wh: Warehouse) -> DataFrame:
    return MS.performance_alerts(MS.revenue_growth(B.daily_sales(wh)), B.campaign_roas(wh))


# -------------------------------------------------------------- cleansing
def parse_business_keys(spark, staging_dir) -> DataFrame:
    from shoplake.plans import cleansing as C
    wh = open_warehouse(spark, staging_dir)
    return C.parse_business_keys(wh.source("order_headers"), wh.source("order_lines"),
                                 wh.source("order_assignments"), wh.source("campaign_transactions"))


def clean_quantities(spark, staging_dir) -> DataFrame:
    from shoplake.plans import cleansing as C
    return C.clean_quantities(open_warehouse(spark, staging_dir).source("order_lines"))


def resolve_arrival_dates(spark, staging_dir) -> DataFrame:
    from shoplake.plans import cleansing as C
    return C.resolve_arrival_dates(open_warehouse(spark, staging_dir).source("order_headers"))


def classify_deliveries(spark, staging_dir) -> DataFrame:
    from shoplake.plans import cleansing as C
    wh = open_warehouse(spark, staging_dir)
    return C.classify_deliveries(wh.source("order_headers"), wh.source("delivery_delays"))


def standardize_staging(spark, staging_dir) -> DataFrame:
    from shoplake.plans import cleansing as C
    return C.standardize_transactions(open_warehouse(spark, staging_dir).source("campaign_transactions"))


def dedupe_products(spark, staging_dir) -> DataFrame:
    from shoplake.plans import dimensions as D
    return D.dedupe_products(open_warehouse(spark, staging_dir).source("product_catalog"))


def conform_profiles(spark, staging_dir) -> DataFrame:
    from shoplake.plans import cleansing as C
    return C.conform_profiles(open_warehouse(spark, staging_dir).source("customer_profiles"))


# ---------------------------------------------------------------- quality
def staging_tables(wh: Warehouse) -> dict[str, DataFrame]:
    from shoplake.plans.warehouse import STAGING_TABLES
    return {t: wh.source(t) for t in STAGING_TABLES}


def table_row_counts(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    return Q.table_row_counts(staging_tables(open_warehouse(spark, staging_dir)))


REQUIRED_TABLES = (
    "order_headers", "order_lines", "order_assignments", "delivery_delays", "campaign_transactions",
    "campaign_master", "product_catalog", "merchant_master", "staff_master", "customer_profiles",
    "customer_jobs", "customer_cards", "dim_region",
)


def min_rows_checks(wh: Warehouse, required=REQUIRED_TABLES, min_rows: int = 1) -> DataFrame:
    from shoplake.plans import quality as Q
    tables = {t: (wh.source(t) if wh.has_source(t) else None) for t in required}
    return Q.check_min_rows(wh.spark, tables, min_rows)


def check_min_rows(spark, staging_dir) -> DataFrame:
    return min_rows_checks(open_warehouse(spark, staging_dir))


def check_nulls(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    return Q.check_nulls(B.fact_orders(open_warehouse(spark, staging_dir)))


def check_duplicate_keys(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    return Q.check_duplicate_keys(open_warehouse(spark, staging_dir).source)


def foreign_key_checks(wh: Warehouse) -> DataFrame:
    from shoplake.plans import quality as Q
    return Q.check_foreign_keys(B.fact_orders(wh), B.entity_dims(wh), B.dim_date(wh), wh.source,
                                B.broadcast_bytes(wh))


def check_foreign_keys(spark, staging_dir) -> DataFrame:
    return foreign_key_checks(open_warehouse(spark, staging_dir))


def check_business_rules(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    return Q.check_business_rules(B.fact_orders(open_warehouse(spark, staging_dir)), REPORT_DAY)


def all_checks(wh: Warehouse) -> DataFrame:
    from shoplake.plans import quality as Q
    cols = Q.CHECK_COLUMNS
    return Q.union_all([
        min_rows_checks(wh).select(*cols),
        Q.check_nulls(B.fact_orders(wh)).select(*cols),
        Q.check_duplicate_keys(wh.source).select(*cols),
        foreign_key_checks(wh).select(*cols),
        Q.check_business_rules(B.fact_orders(wh), REPORT_DAY).select(*cols),
    ])


def quality_verdict(wh: Warehouse) -> DataFrame:
    """The severity report; failed checks are appended to the stored issues table."""
    from shoplake.plans import quality as Q
    checks = wh.store("quality_checks", all_checks(wh))
    record_issues(wh, checks)
    return Q.quality_report(checks)


def record_issues(wh: Warehouse, checks: DataFrame) -> DataFrame:
    """Append the failed checks to the stored issues table, replacing those of the same load time."""
    from shoplake.plans import quality as Q
    issues = Q.issues_to_record(checks, wh.as_of)
    earlier = wh.previous("data_quality_issues")
    if earlier is not None:
        issues = earlier.where(F.col("detected_at") != F.lit(wh.as_of).cast("timestamp_ntz")).unionByName(issues)
    return wh.store("data_quality_issues", issues)


def quality_report(spark, staging_dir) -> DataFrame:
    return quality_verdict(open_warehouse(spark, staging_dir))


def profile_table(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    tables = staging_tables(open_warehouse(spark, staging_dir))
    return Q.union_all([Q.profile_table(name, df) for name, df in tables.items()])


KEY_COLUMNS = [("order_lines", "product_id"), ("order_lines", "order_id"), ("order_assignments", "merchant_id"),
               ("order_assignments", "order_id"), ("campaign_transactions", "campaign_id"),
               ("campaign_transactions", "order_id"), ("delivery_delays", "order_id")]


def top_repeated_keys(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    wh = open_warehouse(spark, staging_dir)
    return Q.union_all([Q.top_repeated_keys(wh.source(t), t, c) for t, c in KEY_COLUMNS])


def audit_id_patterns(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    wh = open_warehouse(spark, staging_dir)
    return Q.audit_id_patterns(wh.source("campaign_transactions"), wh.source("campaign_master"), B.broadcast_bytes(wh))


def dimension_load_summary(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    wh = open_warehouse(spark, staging_dir)
    return Q.dimension_load_summary(B.entity_dims(wh), B.dim_date(wh))


def fact_load_summary(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    return Q.fact_load_summary(B.fact_orders(open_warehouse(spark, staging_dir)))


def warehouse_metrics(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    wh = open_warehouse(spark, staging_dir)
    return Q.warehouse_metrics(B.entity_dims(wh), B.fact_orders(wh), REPORT_DAY)


def campaign_flow_audit(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    wh = open_warehouse(spark, staging_dir)
    return Q.campaign_flow_audit(wh.source("campaign_transactions"), wh.source("campaign_master"),
                                 B.dim_campaign(wh), B.fact_campaign_performance(wh), B.fact_orders(wh))


def reconcile_layers(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    wh = open_warehouse(spark, staging_dir)
    return Q.reconcile_layers(wh.source("order_headers"), wh.source("campaign_transactions"),
                              B.fact_orders(wh), B.fact_campaign_performance(wh), B.daily_sales(wh))


def check_volume_anomalies(spark, staging_dir) -> DataFrame:
    from shoplake.plans import quality as Q
    return Q.check_volume_anomalies(B.daily_sales(open_warehouse(spark, staging_dir)))


# ---------------------------------------------------------- other facts
def fact_sales_legacy(spark, staging_dir) -> DataFrame:
    """The legacy sales fact, upserted into its stored table by order id."""
    from shoplake.operators.tables import upsert
    wh = open_warehouse(spark, staging_dir)
    rows = FX.fact_sales_legacy(wh.source("order_headers"), wh.source("order_lines"), wh.source("delivery_delays"),
                                wh.source("order_assignments"), B.entity_dims(wh), B.broadcast_bytes(wh))
    previous = wh.previous("fact_sales")
    return wh.store("fact_sales", rows if previous is None else upsert(previous, rows, "order_id"))


def fact_order_lines(spark, staging_dir) -> DataFrame:
    wh = open_warehouse(spark, staging_dir)
    stored = wh.stored("fact_order_lines", lambda: FX.fact_order_lines(
        wh.source("order_headers"), wh.source("order_lines"), B.dim_product(wh), B.broadcast_bytes(wh)),
        partition_by=["order_month"])
    return stored.select("order_id", "line_ordinal", "product_id", "quantity", "price", "line_total",
                         "order_date_key")


def fact_operations(spark, staging_dir) -> DataFrame:
    wh = open_warehouse(spark, staging_dir)
    return FX.fact_operations(wh.source("operations"), wh.source("order_headers"))


# ------------------------------------------------------------- approximate
def approx_daily_customers(spark, staging_dir) -> DataFrame:
    from shoplake.plans import approx as A
    return A.approx_daily_customers(open_warehouse(spark, staging_dir).source("order_headers"))


def approx_processing_quantiles(spark, staging_dir) -> DataFrame:
    from shoplake.plans import approx as A
    return A.approx_processing_quantiles(B.orders_with_dimensions(open_warehouse(spark, staging_dir)))


def approx_profile_distinct(spark, staging_dir) -> DataFrame:
    from shoplake.plans import approx as A
    wh = open_warehouse(spark, staging_dir)
    return A.approx_profile_distinct({t: wh.source(t) for t in ("order_lines", "order_headers", "campaign_transactions")})


# ------------------------------------------------------------ added reports
FANOUT_COLUMNS = {"order_headers": "header_rows", "order_assignments": "assignment_rows",
                  "delivery_delays": "delay_rows", "campaign_transactions": "campaign_rows"}


def order_fanout(fact: DataFrame) -> DataFrame:
    """Per order-level input: dated orders with more than one source row, and the surplus rows."""
    counts = fact.agg(*[agg for col in FANOUT_COLUMNS.values() for agg in (
        F.count_if(F.col(col) > 1).alias(f"{col}_orders"),
        F.sum(F.greatest(F.col(col) - 1, F.lit(0))).alias(f"{col}_surplus"))])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("source_table"), F.col(f"{col}_orders").cast("bigint").alias("orders_repeated"),
                 F.col(f"{col}_surplus").cast("bigint").alias("surplus_rows"))
        for table, col in FANOUT_COLUMNS.items()])).alias("r")).select("r.*")


def order_fanout_report(spark, staging_dir) -> DataFrame:
    return order_fanout(B.fact_orders(open_warehouse(spark, staging_dir)))


def dim_date(spark, staging_dir) -> DataFrame:
    return B.dim_date(open_warehouse(spark, staging_dir))


def data_quality_issues(spark, staging_dir) -> DataFrame:
    """The issues table after a quality run: one row per failed check, with detection time."""
    wh = open_warehouse(spark, staging_dir)
    if not wh.is_stored("data_quality_issues"):
        quality_verdict(wh).collect()
    return wh._stored["data_quality_issues"]
