"""Presentation marts over the stored facts.

Marts aggregate the fact first and join the calendar or a dimension to the
aggregated rows, so the large side is scanned once and shuffled only as
partial aggregates. Shares of a grand total join a one-row total instead of
using an unpartitioned window. Revenue follows each mart's definition: the
daily sales mart and the dashboard use net amounts; segments, merchants and
campaigns use gross amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.numeric import round_mean, round_percent, round_ratio, units
from shoplake.operators.joins import lookup_join

WEEKEND, WEEKDAY = "Weekend", "Weekday"
HOLIDAY, REGULAR = "Holiday", "Regular"


def current(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current"))


def with_total(grouped: DataFrame, **totals) -> DataFrame:
    """Attach grand totals of grouped columns (one-row aggregate, broadcast)."""
    row = grouped.agg(*[F.sum(src).alias(name) for name, src in totals.items()])
    return grouped.crossJoin(F.broadcast(row))


# --------------------------------------------------------------- wide orders
def orders_with_dimensions(fact: DataFrame, dim_date: DataFrame, dims: dict[str, DataFrame],
                           max_bytes: int) -> DataFrame:
    """Every order with its calendar and current dimension attributes; no order dropped."""
    order_day = dim_date.select(
        F.col("date_key").alias("order_date_key"), F.col("full_date").alias("order_date"),
        F.col("year").alias("order_year"), F.col("month").alias("order_month"),
        F.col("month_name").alias("order_month_name"), F.col("quarter").alias("order_quarter"),
        F.col("day_name").alias("order_day_name"))
    arrival_day = dim_date.select(
        F.col("date_key").alias("estimated_arrival_key"), F.col("full_date").alias("estimated_arrival_date"),
        F.col("year").alias("arrival_year"), F.col("month").alias("arrival_month"),
        F.col("month_name").alias("arrival_month_name"))
    customer = current(dims["customer"]).select(
        "customer_id", F.col("name").alias("customer_name"), "job_title", "job_level")
    product = current(dims["product"]).select(
        "product_id", "product_name", "product_type", F.col("price").alias("product_base_price"))
    merchant = current(dims["merchant"]).select("merchant_id", "merchant_name")
    staff = current(dims["staff"]).select("staff_id", "staff_name", F.col("role").alias("staff_role"))
    campaign = current(dims["campaign"]).select(
        "campaign_id", "campaign_name", "campaign_description", F.col("discount").alias("campaign_discount"))

    out = fact
    for lookup, key in [(order_day, "order_date_key"), (arrival_day, "estimated_arrival_key"),
                        (product, "product_id"), (merchant, "merchant_id"), (staff, "staff_id"),
                        (campaign, "campaign_id"), (customer, "customer_id")]:
        out = lookup_join(out, lookup, key, "left", max_bytes)
    return out.select(*WIDE_ORDER_COLUMNS)


WIDE_ORDER_COLUMNS = [
    "order_id", "quantity", "unit_price", "gross_amount", "discount_amount", "net_amount", "availed",
    "delivery_status", "logistics_provider", "processing_time_hours", "on_time_delivery",
    "order_date", "order_year", "order_month", "order_month_name", "order_quarter", "order_day_name",
    "estimated_arrival_date", "arrival_year", "arrival_month", "arrival_month_name",
    "customer_id", "customer_name", "job_title", "job_level",
    "product_id", "product_name", "product_type", "product_base_price",
    "merchant_id", "merchant_name", "staff_id", "staff_name", "staff_role",
    "campaign_id", "campaign_name", "campaign_description", "campaign_discount",
]


# ---------------------------------------------------------------- daily sales
def daily_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per order day with orders: net revenue, orders, customers, means, quantity, discounts.

    Order ids are unique in the fact, so counting rows counts distinct orders.
    """
    per_day = fact.where(F.col("order_date_key").isNotNull()).groupBy("order_date_key").agg(
        F.count(F.lit(1)).alias("daily_orders"),
        F.countDistinct("customer_id").alias("daily_customers"),
        F.sum("net_amount").cast("decimal(24,2)").alias("daily_revenue"),
        F.sum("quantity").cast("bigint").alias("daily_quantity_sold"),
        F.sum("discount_amount").cast("decimal(24,2)").alias("daily_discounts"),
    )
    cal = F.broadcast(dim_date.withColumnRenamed("date_key", "order_date_key"))
    days = per_day.join(cal, "order_date_key")
    return days.select(
        "full_date", "year", "month", "month_name", "quarter", "daily_orders", "daily_customers",
        "daily_revenue",
        round_mean("daily_revenue", "daily_orders").alias("avg_order_value"),
        "daily_quantity_sold", "daily_discounts",
        F.when(F.col("day_of_week").isin(0, 6), WEEKEND).otherwise(WEEKDAY).alias("day_type"),
        F.when(F.col("is_holiday"), HOLIDAY).otherwise(REGULAR).alias("date_category"),
    )


def daily_sales_gross(fact: DataFrame, dim_date: DataFrame, since: str = "2020-01-01") -> DataFrame:
    """The rival daily mart: gross revenue, days from ``since`` on."""
    cal = dim_date.where(F.col("full_date") >= F.lit(since).cast("date"))
    per_day = fact.where(F.col("order_date_key").isNotNull()).groupBy("order_date_key").agg(
        F.count(F.lit(1)).alias("daily_orders"),
        F.countDistinct("customer_id").alias("daily_customers"),
        F.sum("gross_amount").cast("decimal(24,2)").alias("daily_revenue"),
        F.sum("quantity").cast("bigint").alias("daily_quantity_sold"),
    )
    days = per_day.join(F.broadcast(cal.withColumnRenamed("date_key", "order_date_key")), "order_date_key")
    return days.select(
        "full_date", "year", "month", "daily_orders", "daily_customers", "daily_revenue",
        round_mean("daily_revenue", "daily_orders").alias("avg_order_value"),
        "daily_quantity_sold",
    )


# --------------------------------------------------------- dashboard summary
def campaign_rows_per_order(campaign_fact: DataFrame) -> DataFrame:
    return campaign_fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("campaign_rows"),
        F.count_if(F.col("availed")).alias("availed_rows"),
    )


def dashboard_summary(fact: DataFrame, dim_date: DataFrame, campaign_fact: DataFrame) -> DataFrame:
    """Daily sales joined to every campaign row of each order.

    An order with n campaign rows counts n times in sums and means, as the
    row-level join would; the rows are weighted instead of multiplied, so the
    join stays one-to-one.
    """
    per_order = campaign_rows_per_order(campaign_fact)
    dated = fact.where(F.col("order_date_key").isNotNull()).select(
        "order_id", "order_date_key", "customer_id", "net_amount", "quantity", "discount_amount")
    rows = dated.join(per_order, "order_id", "left")
    w = F.coalesce(F.col("campaign_rows"), F.lit(1))
    per_day = rows.groupBy("order_date_key").agg(
        F.sum(F.col("net_amount") * w).cast("decimal(24,2)").alias("daily_revenue"),
        F.count(F.lit(1)).alias("daily_orders"),
        F.countDistinct("customer_id").alias("daily_customers"),
        F.sum(w).alias("joined_rows"),
        F.sum(F.col("quantity").cast("bigint") * w).cast("bigint").alias("daily_quantity_sold"),
        F.sum(F.col("discount_amount") * w).cast("decimal(24,2)").alias("daily_discounts"),
        F.count_if(F.col("availed_rows") > 0).alias("daily_campaigns_availed"),
        F.count_if(F.col("campaign_rows") > 0).alias("daily_campaign_orders"),
        F.coalesce(F.sum(F.col("net_amount") * F.col("availed_rows")), F.lit(0))
        .cast("decimal(24,2)").alias("daily_campaign_revenue"),
    )
    cal = F.broadcast(dim_date.select(F.col("date_key").alias("order_date_key"), "full_date"))
    days = per_day.join(cal, "order_date_key")
    return days.select(
        "full_date", "daily_revenue", "daily_orders", "daily_customers",
        round_mean("daily_revenue", "joined_rows").alias("avg_order_value"),
        "daily_quantity_sold", "daily_discounts", "daily_campaigns_availed", "daily_campaign_orders",
        round_percent("daily_campaigns_availed", "daily_campaign_orders").alias("daily_campaign_avail_rate"),
        "daily_campaign_revenue",
    )


# ------------------------------------------------------------------ segments
def customer_segments(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per job level of current customers: customers, orders, gross revenue and shares."""
    levels = current(dim_customer).select("customer_id", "job_level")
    orders = fact.where(F.col("customer_id").isNotNull()).select("customer_id", "gross_amount", "quantity")
    grouped = orders.join(levels, "customer_id").groupBy("job_level").agg(
        F.countDistinct("customer_id").alias("customer_count"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("gross_amount").cast("decimal(24,2)").alias("total_revenue"),
        F.sum("quantity").alias("quantity_sum"),
    )
    g = with_total(grouped, all_revenue="total_revenue", all_customers="customer_count")
    return g.select(
        "job_level", "customer_count", "total_orders", "total_revenue",
        round_mean("total_revenue", "total_orders").alias("avg_order_value"),
        round_ratio("quantity_sum", "total_orders", 2, "decimal(18,2)").alias("avg_quantity_per_order"),
        round_ratio(units("total_revenue") * 100, units("all_revenue"), 2, "decimal(7,2)").alias("revenue_percentage"),
        round_percent("customer_count", "all_customers").alias("customer_percentage"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), "job_level")


# ----------------------------------------------------------------- merchants
def merchant_performance(fact: DataFrame, dim_merchant: DataFrame, max_bytes: int) -> DataFrame:
    """Per current merchant name: orders, customers, gross revenue, shares and on-time rate."""
    names = current(dim_merchant).select("merchant_id", "merchant_name")
    orders = fact.where(F.col("merchant_id").isNotNull()).select(
        "merchant_id", "order_id", "customer_id", "gross_amount", "on_time_delivery")
    grouped = lookup_join(orders, names, "merchant_id", "inner", max_bytes).groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("gross_amount").cast("decimal(24,2)").alias("total_revenue"),
        F.count_if(F.col("on_time_delivery")).alias("on_time_deliveries"),
    )
    g = with_total(grouped, all_revenue="total_revenue")
    return g.select(
        "merchant_name", "total_orders", "unique_customers", "total_revenue",
        round_mean("total_revenue", "total_orders").alias("avg_order_value"),
        round_mean("total_revenue", "total_orders").alias("revenue_per_order"),
        round_ratio(units("total_revenue") * 100, units("all_revenue"), 2, "decimal(7,2)").alias("revenue_share_percentage"),
        "on_time_deliveries",
        round_percent("on_time_deliveries", "total_orders").alias("on_time_delivery_rate"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), "merchant_name")


# ----------------------------------------------------------------- campaigns
def campaign_rows_with_orders(campaign_fact: DataFrame, dim_campaign: DataFrame, fact: DataFrame,
                              max_bytes: int) -> DataFrame:
    """Campaign-fact rows with a current campaign, their name and the touched order's amount."""
    names = current(dim_campaign).select("campaign_id", "campaign_name")
    rows = lookup_join(campaign_fact.where(F.col("campaign_id").isNotNull()), names, "campaign_id", "inner", max_bytes)
    amounts = fact.select("order_id", "gross_amount", F.lit(True).alias("matched"))
    return rows.select("campaign_name", "order_id", "availed").join(amounts, "order_id", "left")


def campaign_effectiveness(campaign_fact: DataFrame, dim_campaign: DataFrame, fact: DataFrame,
                           max_bytes: int) -> DataFrame:
    """Per current campaign name: orders, availed rows, avail rate and gross revenue touched."""
    rows = campaign_rows_with_orders(campaign_fact, dim_campaign, fact, max_bytes)
    grouped = rows.groupBy("campaign_name").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count_if(F.col("availed")).alias("campaigns_availed"),
        F.count(F.lit(1)).alias("campaign_rows"),
        F.sum("gross_amount").cast("decimal(24,2)").alias("total_revenue"),
    )
    return grouped.select(
        "campaign_name", "total_orders", "campaigns_availed",
        round_percent("campaigns_availed", "campaign_rows").alias("avail_rate"),
        "total_revenue",
    ).orderBy(F.col("total_revenue").desc_nulls_first(), "campaign_name")
