"""Dashboard measures over the marts and the wide order view.

These are the numbers a BI front end would show: top-k lists, trends,
running totals, KPIs, shares and distributions. Each is a Spark aggregation
that returns numbers; top-k lists sort with ``orderBy().limit(k)``, which
Spark plans as a per-partition top-k followed by a merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.numeric import round_mean, round_percent
from shoplake.operators.ranking import global_rank
from shoplake.plans.marts import campaign_rows_with_orders


def ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k (ranking only the k kept rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def campaign_leaderboard(campaign_fact, dim_campaign, fact, max_bytes: int, k: int = 10) -> DataFrame:
    rows = campaign_rows_with_orders(campaign_fact, dim_campaign, fact, max_bytes)
    grouped = rows.groupBy("campaign_name").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("gross_amount").cast("decimal(24,2)").alias("total_revenue"),
        F.count("gross_amount").alias("matched_rows"),
        F.count_if(F.col("availed")).alias("availed_rows"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        "campaign_name", "total_orders", "total_revenue",
        round_mean("total_revenue", "matched_rows").alias("avg_order_value"),
        round_percent("availed_rows", "rows").alias("avail_rate"),
    )
    order = [F.col("total_revenue").desc_nulls_first(), F.col("campaign_name").asc()]
    return ranked_top(grouped, order, k).select(
        "rank", "campaign_name", "total_orders", "total_revenue", "avg_order_value", "avail_rate")


def top_merchants(merchant_performance: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("total_revenue").desc_nulls_last(), F.col("merchant_name").asc()]
    return ranked_top(merchant_performance, order, k).select(
        "rank", "merchant_name", "total_orders", "total_revenue", "revenue_share_percentage")


def customer_value_frequency(wide_orders: DataFrame) -> DataFrame:
    rows = wide_orders.where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.max("customer_name").alias("customer_name"),
        F.sum("net_amount").cast("decimal(24,2)").alias("lifetime_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def monthly_sales_trend(daily: DataFrame, as_of) -> DataFrame:
    start = F.add_months(F.lit(as_of).cast("date"), -12)
    rows = daily.where(F.col("full_date") >= start)
    g = rows.groupBy(F.trunc("full_date", "month").alias("month")).agg(
        F.sum("daily_revenue").cast("decimal(30,2)").alias("monthly_revenue"),
        F.sum("daily_orders").alias("monthly_orders"),
        F.sum("avg_order_value").alias("aov_sum"),
        F.count("avg_order_value").alias("aov_n"),
    )
    return g.select("month", "monthly_revenue", "monthly_orders",
                    round_mean("aov_sum", "aov_n").alias("avg_monthly_order_value"))


def executive_kpis(wide_orders: DataFrame, new_since="2024-01-01", by: list[str] | None = None) -> DataFrame:
    """Headline KPIs, overall or per ``by`` group.

    Customer counts come from a per-customer pre-aggregation, so the two
    distinct counts need no row expansion.
    """
    by = by or []
    since = F.lit(new_since).cast("date")
    order_level = (wide_orders.groupBy(*by) if by else wide_orders.groupBy()).agg(
        F.sum("net_amount").cast("decimal(30,2)").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        F.avg(F.col("net_amount").cast("double")).alias("avg_order_value"),
        F.count_if(F.col("on_time_delivery")).alias("on_time_orders"),
    )
    per_customer = wide_orders.where(F.col("customer_id").isNotNull()).groupBy(*by, "customer_id").agg(
        F.max(F.col("order_date") >= since).alias("is_new"))
    customer_level = (per_customer.groupBy(*by) if by else per_customer.groupBy()).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("is_new")).alias("new_customers"),
    )
    if by:
        cond = [order_level[c].eqNullSafe(customer_level[c]) for c in by]
        joined = order_level.join(customer_level, cond, "left").select(
            *[order_level[c] for c in by], *[order_level[c] for c in order_level.columns if c not in by],
            "total_customers", "new_customers")
    else:
        joined = order_level.crossJoin(customer_level)
    cust = F.coalesce(F.col("total_customers"), F.lit(0))
    return joined.select(
        *by, "total_revenue", "total_orders", cust.alias("total_customers"),
        F.coalesce(F.col("new_customers"), F.lit(0)).alias("new_customers"),
        "avg_order_value",
        F.when(F.col("total_orders") > 0, F.col("on_time_orders") / F.col("total_orders")).alias("on_time_rate"),
        F.when(cust > 0, F.col("total_revenue").cast("double") / cust).alias("lifetime_value"),
    )


def revenue_month_to_date(daily: DataFrame) -> DataFrame:
    w = (Window.partitionBy(F.year("full_date"), F.month("full_date")).orderBy("full_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("full_date", "daily_revenue",
                        F.sum("daily_revenue").over(w).cast("decimal(30,2)").alias("revenue_mtd"))


def monthly_revenue(daily: DataFrame) -> DataFrame:
    return daily.groupBy(F.trunc("full_date", "month").alias("month")).agg(
        F.sum("daily_revenue").cast("decimal(30,2)").alias("revenue"))


def revenue_growth(daily: DataFrame) -> DataFrame:
    """Change against the previous calendar month (a join on the month before, not the previous row)."""
    months = monthly_revenue(daily)
    prev = months.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("previous_revenue"))
    g = months.join(prev, "month", "left")
    p = F.col("previous_revenue")
    return g.select(
        "month", "revenue", "previous_revenue",
        F.when(p.isNotNull() & (p != 0),
               (F.col("revenue").cast("double") - p.cast("double")) / p.cast("double")).alias("growth"),
    )


def mart_scorecard(daily, segments, merchants, campaigns) -> DataFrame:
    d = daily.agg(F.sum("daily_revenue").cast("decimal(30,2)").alias("total_revenue"),
                  F.sum("daily_orders").alias("total_orders"),
                  F.avg(F.col("avg_order_value").cast("double")).alias("avg_daily_order_value"))
    s = segments.agg(F.sum("customer_count").alias("total_customers"))
    m = merchants.agg(F.count(F.lit(1)).alias("total_merchants"),
                      F.avg(F.col("total_revenue").cast("double")).alias("avg_merchant_revenue"),
                      F.avg(F.col("on_time_delivery_rate").cast("double")).alias("avg_on_time_rate"))
    c = campaigns.agg(F.sum("total_revenue").cast("decimal(30,2)").alias("campaign_revenue"),
                      F.avg(F.col("avail_rate").cast("double")).alias("avg_avail_rate"))
    return d.crossJoin(s).crossJoin(m).crossJoin(c).select(
        "total_revenue", "total_orders", "total_customers", "total_merchants", "campaign_revenue",
        "avg_daily_order_value", "avg_merchant_revenue", "avg_on_time_rate", "avg_avail_rate")


def category_revenue_share(wide_orders: DataFrame, segmented: bool = True) -> DataFrame:
    level = F.col("job_level") if segmented else F.lit(None).cast("string")
    g = wide_orders.groupBy(level.alias("job_level"), "product_type").agg(
        F.sum("net_amount").cast("decimal(30,2)").alias("revenue"),
        F.count(F.lit(1)).alias("orders"))
    # grouped rows per job level are few (one per product type)
    total = F.sum("revenue").over(Window.partitionBy("job_level"))
    return g.select("job_level", "product_type", "revenue", "orders",
                    F.when(total != 0, F.col("revenue").cast("double") * 100 / total.cast("double")).alias("share_pct"))


def revenue_pareto(values: DataFrame) -> DataFrame:
    """Customers by lifetime revenue with cumulative share; the customer crossing 80% is in."""
    total = values.agg(F.sum("lifetime_revenue").alias("total"))
    order = [F.col("lifetime_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    ranked = global_rank(values.select("customer_id", "lifetime_revenue"), order, "rank",
                         value="lifetime_revenue", running_col="cumulative_revenue")
    r = ranked.crossJoin(F.broadcast(total))
    t = F.col("total").cast("double")
    cum = F.col("cumulative_revenue")
    before = cum - F.coalesce(F.col("lifetime_revenue"), F.lit(0))
    return r.select(
        "customer_id", F.col("rank").cast("bigint").alias("rank"), "lifetime_revenue",
        cum.cast("decimal(30,2)").alias("cumulative_revenue"),
        F.when(t != 0, cum.cast("double") / t).alias("cumulative_share"),
        # the share before this customer is below 80%, compared exactly in decimals
        F.when(t != 0, before * 5 < F.col("total") * 4).otherwise(F.lit(True)).alias("in_top_80"),
    )


def delivery_kpis(wide_orders: DataFrame, by: str = "merchant_name") -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("orders"),
        (F.count_if(F.col("on_time_delivery")) / F.count(F.lit(1))).alias("on_time_rate"),
        (F.count_if(F.col("delivery_status") == "Delayed") / F.count(F.lit(1))).alias("late_rate"),
        F.avg("processing_time_hours").alias("avg_processing_hours"),
    ]
    groups = wide_orders.groupBy(F.col(by).cast("string").alias("by_value")).agg(*aggs) \
        .withColumn("is_total", F.lit(False))
    total = wide_orders.agg(*aggs).select(F.lit(None).cast("string").alias("by_value"), "*") \
        .withColumn("is_total", F.lit(True))
    cols = ["by_value", "is_total", "orders", "on_time_rate", "late_rate", "avg_processing_hours"]
    return groups.select(*cols).unionByName(total.select(*cols))


def processing_time_distribution(fact: DataFrame) -> DataFrame:
    """Histogram of processing hours with exact quartiles.

    Spark's exact ``percentile`` keeps one count per distinct value, and
    processing hours take few distinct values, so its state stays small.
    """
    hours = F.col("processing_time_hours")
    hist = fact.groupBy(hours.alias("processing_time_hours")).agg(F.count(F.lit(1)).alias("orders"))
    stats = fact.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.percentile(hours, F.lit(0.25)).alias("q1"),
        F.percentile(hours, F.lit(0.5)).alias("median"),
        F.percentile(hours, F.lit(0.75)).alias("q3"),
        F.max(hours).alias("max_hours"),
    )
    return hist.crossJoin(F.broadcast(stats)).select(
        "processing_time_hours", "orders", (F.col("orders") / F.col("all_rows")).alias("share"),
        "q1", "median", "q3", "max_hours")


def calendar_rollup(wide_orders: DataFrame) -> DataFrame:
    """Revenue and orders at every calendar level; order ids are unique, so rows count orders."""
    rows = wide_orders.where(F.col("order_date").isNotNull()).select(
        F.col("order_year").alias("year"), F.col("order_quarter").alias("quarter"),
        F.col("order_month").alias("month"), "order_date", "net_amount")
    days = rows.groupBy("year", "quarter", "month", "order_date").agg(F.sum("net_amount").alias("net"), F.count("*").alias("n"))
    # only the days, not the orders, are repeated for each level
    g = days.rollup("year", "quarter", "month", "order_date").agg(
        F.sum("net").cast("decimal(30,2)").alias("revenue"),
        F.sum("n").alias("orders"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 15, "total").when(F.col("gid") == 7, "year") \
        .when(F.col("gid") == 3, "quarter").when(F.col("gid") == 1, "month").otherwise("day")
    return g.select(level.alias("level"), "year", "quarter", "month", "order_date", "revenue", "orders")


def slice_orders(wide_orders: DataFrame, as_of="2023-10-01", start=None, end=None,
                 campaigns: list[str] | None = None, job_levels: list[str] | None = None) -> DataFrame:
    day = dt.date.fromisoformat(str(as_of)[:10])
    start = start or (day - dt.timedelta(days=29))
    end = end or day
    rows = wide_orders.where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if campaigns is not None:
        rows = rows.where(F.col("campaign_name").isin(*campaigns))
    if job_levels is not None:
        rows = rows.where(F.col("job_level").isin(*job_levels))
    return rows


def performance_alerts(growth: DataFrame, roas: DataFrame, drop: float = 0.2, min_roas: float = 1.0) -> DataFrame:
    revenue = growth.where(F.col("growth") < -drop).select(
        F.lit("revenue_drop").alias("alert_type"),
        F.date_format("month", "yyyy-MM").alias("subject"),
        F.lit(None).cast("int").alias("subject_id"),
        F.col("growth").alias("value"),
        F.lit(-drop).cast("double").alias("threshold"))
    low = roas.where(F.col("roas").isNotNull() & (F.col("roas") < F.lit(min_roas))).select(
        F.lit("low_roas").alias("alert_type"),
        F.col("campaign_name").alias("subject"),
        F.col("campaign_id").alias("subject_id"),
        F.col("roas").cast("double").alias("value"),
        F.lit(min_roas).cast("double").alias("threshold"))
    return revenue.unionByName(low)
