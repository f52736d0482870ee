"""Return on ad spend: campaign costs, the cost ledger and ROAS marts.

Costs come from a cost list keyed by campaign name (the warehouse's
``campaign_costs`` input); campaigns not on it get the default cost. All
ratios are exact decimal divisions rounded once, half away from zero.
Rating bands compare numbers, never formatted text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.numeric import round_amount_ratio, round_mean, round_percent, round_ratio, units
from shoplake.operators.joins import lookup_join
from shoplake.operators.keys import assign_surrogate_keys
from shoplake.operators.tables import add_columns, update_from
from shoplake.plans.marts import current

DEFAULT_CAMPAIGN_COST = 100000
COST_TYPE = "digital_marketing"
DEFAULT_COST_TYPE = "marketing"  # of campaigns without a cost entry
LEDGER_CATEGORY = "digital_ads"
LEDGER_DESCRIPTION = "Facebook and Google Ads spending"
LEDGER_SHARE_PERCENT = 80
LEDGER_DAYS_BEFORE = 30

# Lifetime ROAS bands (lower bound of the ratio, label), best first.
ROAS_BANDS = [(3, "Excellent (3x+)"), (2, "Good (2-3x)"), (1, "Break-even (1-2x)")]
ROAS_BELOW = "Poor (<1x)"
NO_COST = "No Cost Data"
NO_DATA = "No Data"
# Profit margin bands in percent.
MARGIN_BANDS = [(200, "Highly Profitable"), (100, "Profitable"), (0, "Marginal")]
MARGIN_BELOW = "Loss"
# Monthly ROAS levels.
MONTHLY_LEVELS = [(20, "Excellent"), (10, "Good"), (5, "Fair"), (1, "Poor")]
MONTHLY_BELOW = "Very Poor"
# Performer ratings on mean monthly ROAS, and consistency on its deviation.
PERFORMER_BANDS = [(20, "High Performer"), (10, "Good Performer"), (5, "Moderate Performer")]
PERFORMER_BELOW = "Low Performer"
CONSISTENCY_BANDS = [(5, "Very Consistent"), (10, "Consistent"), (20, "Variable")]
CONSISTENCY_ABOVE = "Highly Variable"

COST = "decimal(14,2)"


def band(value, bands, below, otherwise=None):
    """Label of the first band whose lower bound ``value`` reaches."""
    expr = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.when(value.isNotNull(), below)
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def ratio_band(num, den, bands, below):
    """:func:`band` of num / den for den > 0, compared exactly as num >= bound * den."""
    expr = None
    for bound, label in bands:
        cond = num >= den * F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(num.isNotNull() & den.isNotNull(), below)


def upper_band(value, bands, above):
    expr = None
    for bound, label in bands:
        cond = value <= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(above)


# -------------------------------------------------------------------- costs
def assign_campaign_costs(dim_campaign: DataFrame, cost_list: DataFrame | None, as_of,
                          default=DEFAULT_CAMPAIGN_COST) -> DataFrame:
    """The campaign dimension with cost columns set on current rows by name.

    ``cost_list`` has ``campaign_name`` and ``campaign_cost``; names not on it
    (or no list at all) get ``default``. Non-current rows keep null costs.
    Existing cost columns are replaced; absent ones are added.
    """
    dim = dim_campaign.drop("campaign_cost", "cost_type", "cost_last_updated")
    if cost_list is None:
        costs = dim.sparkSession.createDataFrame([], "campaign_name string, listed_cost decimal(14,2)")
    else:
        costs = cost_list.select("campaign_name", F.col("campaign_cost").cast(COST).alias("listed_cost"))
    joined = lookup_join(dim, costs, "campaign_name", "left")
    cur = F.col("is_current")
    return joined.withColumns({
        "campaign_cost": F.when(cur, F.coalesce("listed_cost", F.lit(default).cast(COST))).cast(COST),
        "cost_type": F.when(cur, F.lit(COST_TYPE)),
        "cost_last_updated": F.when(cur, F.lit(as_of).cast("timestamp_ntz")),
    }).drop("listed_cost")


def with_entered_costs(dim_campaign: DataFrame, snapshot: DataFrame, entries: DataFrame, as_of) -> DataFrame:
    """A stored campaign dimension of any age brought up to date with its cost columns.

    Columns that it lacks are added with their defaults, campaigns that only
    ``snapshot`` has are added with new keys, and campaigns with amounts in
    the dated cost ``entries`` get their sum. Stored keys stay, and repeating
    it changes nothing.
    """
    defaults = {"campaign_cost": F.lit(0).cast("decimal(22,2)"), "cost_type": F.lit(DEFAULT_COST_TYPE),
                "cost_last_updated": F.lit(as_of).cast("timestamp_ntz")}
    opened = add_columns(dim_campaign, defaults)
    missing = snapshot.join(opened.select("campaign_id"), "campaign_id", "left_anti").drop("campaign_key")
    keys = assign_surrogate_keys(missing, opened, "campaign_id", "campaign_key").drop("is_new")
    merged = opened.unionByName(add_columns(missing.join(keys, "campaign_id"), defaults).select(*opened.columns))
    sums = entries.where("cost_amount is not null").groupBy("campaign_name").agg(
        F.sum("cost_amount").cast("decimal(22,2)").alias("cost"), F.lit(COST_TYPE).alias("type"))
    return update_from(merged, sums, "campaign_name", {"campaign_cost": "cost", "cost_type": "type"})


def campaign_costs_report(costed: DataFrame) -> DataFrame:
    return current(costed).select("campaign_id", "campaign_name", "campaign_cost", "cost_type", "cost_last_updated")


def cost_ledger_entries(costed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One digital-ads entry of 80% of each current campaign's positive cost."""
    day = (as_of.date() if isinstance(as_of, dt.datetime) else as_of) - dt.timedelta(days=LEDGER_DAYS_BEFORE)
    rows = current(costed).where(F.col("campaign_cost") > 0)
    return rows.select(
        "campaign_id",
        F.lit(day).cast("date").alias("cost_date"),
        round_ratio(units("campaign_cost") * LEDGER_SHARE_PERCENT, F.lit(100 * 100), 2, COST).alias("cost_amount"),
        F.lit(LEDGER_CATEGORY).alias("cost_category"),
        F.lit(LEDGER_DESCRIPTION).alias("cost_description"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
    )


LEDGER_KEY = ["campaign_id", "cost_date", "cost_category"]


def append_missing_entries(ledger: DataFrame | None, entries: DataFrame) -> DataFrame:
    """The ledger plus entries whose (campaign, date, category) it lacks."""
    if ledger is None:
        return entries.dropDuplicates(LEDGER_KEY)
    fresh = entries.join(ledger.select(*LEDGER_KEY), LEDGER_KEY, "left_anti").dropDuplicates(LEDGER_KEY)
    return ledger.unionByName(fresh)


# ---------------------------------------------------------------- lifetime
def campaign_roas(effectiveness: DataFrame, costed: DataFrame) -> DataFrame:
    """Per current campaign id: its name's effectiveness figures against its cost."""
    campaigns = current(costed).select("campaign_id", "campaign_name", "campaign_cost")
    rows = effectiveness.join(campaigns, "campaign_name")
    cost = F.coalesce(F.col("campaign_cost"), F.lit(0).cast(COST))
    rev = F.col("total_revenue")
    has_cost = cost > 0
    return rows.select(
        "campaign_id", "campaign_name", "total_orders", "campaigns_availed", "avail_rate", "total_revenue",
        cost.cast(COST).alias("campaign_cost"),
        F.when(has_cost, round_amount_ratio(rev, cost, "decimal(20,2)")).alias("roas"),
        F.when(has_cost, rev - cost).otherwise(F.lit(0)).cast("decimal(24,2)").alias("campaign_profit"),
        F.when(has_cost & rev.isNotNull(),
               ratio_band(rev, cost, ROAS_BANDS, ROAS_BELOW)).otherwise(NO_COST).alias("performance_rating"),
    ).orderBy(F.col("roas").desc_nulls_last(), "campaign_name", "campaign_id")


def campaign_roas_detailed(campaign_fact: DataFrame, costed: DataFrame, fact: DataFrame,
                           ledger: DataFrame, max_bytes: int) -> DataFrame:
    """Effectiveness per (name, description, cost, ledger total) with basic and detailed ROAS."""
    ledger_totals = ledger.groupBy("campaign_id").agg(F.sum("cost_amount").alias("ledger_total"))
    campaigns = current(costed).select("campaign_id", "campaign_name", "campaign_description", "campaign_cost")
    campaigns = campaigns.join(ledger_totals, "campaign_id", "left")
    rows = lookup_join(campaign_fact.where(F.col("campaign_id").isNotNull()), campaigns, "campaign_id", "inner", max_bytes)
    amounts = fact.select("order_id", "gross_amount")
    rows = rows.join(amounts, "order_id", "left")
    grouped = rows.groupBy("campaign_name", "campaign_description", "campaign_cost", "ledger_total").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count_if(F.col("availed")).alias("campaigns_availed"),
        F.count(F.lit(1)).alias("campaign_rows"),
        F.sum(F.coalesce("gross_amount", F.lit(0))).cast("decimal(24,2)").alias("total_revenue"),
    )
    cost = F.coalesce(F.col("campaign_cost"), F.lit(0)).cast(COST)
    detailed = F.coalesce(F.col("ledger_total"), F.lit(0)).cast("decimal(24,2)")
    rev = F.col("total_revenue")
    profit = F.when(cost > 0, rev - cost).otherwise(F.lit(0)).cast("decimal(24,2)")
    return grouped.select(
        "campaign_name", "campaign_description", "total_orders", "campaigns_availed",
        round_percent("campaigns_availed", "campaign_rows").alias("avail_rate"),
        "total_revenue",
        cost.alias("campaign_cost"),
        detailed.alias("detailed_cost"),
        F.when(cost > 0, round_amount_ratio(rev, cost, "decimal(20,2)")).alias("roas_basic"),
        F.when(detailed > 0, round_amount_ratio(rev, detailed, "decimal(20,2)")).alias("roas_detailed"),
        profit.alias("campaign_profit"),
        F.when(cost > 0, round_amount_ratio(profit, cost, "decimal(20,2)", factor=100)).alias("profit_margin_pct"),
    )


def campaign_profitability(detailed: DataFrame) -> DataFrame:
    rows = detailed.where(F.col("campaign_cost") > 0)
    roas = F.col("roas_basic")
    return rows.select(
        "campaign_name", "total_revenue", "campaign_cost", roas.alias("roas"), "campaign_profit",
        "profit_margin_pct",
        band(roas, ROAS_BANDS, ROAS_BELOW, NO_DATA).alias("performance_rating"),
        band(F.col("profit_margin_pct"), MARGIN_BANDS, MARGIN_BELOW, NO_DATA).alias("profitability_status"),
    ).orderBy(F.col("roas").desc_nulls_last(), "campaign_name")


# ----------------------------------------------------------------- monthly
def monthly_roas(fact: DataFrame, campaign_fact: DataFrame, costed: DataFrame, max_bytes: int) -> DataFrame:
    """Per order month and campaign name with a positive cost; each month is charged the whole cost.

    Rows are first reduced to one per (month, name, order) so the distinct
    order counts need no extra distinct aggregation.
    """
    orders = fact.where(F.col("order_date_key").isNotNull()).select(
        "order_id", "gross_amount",
        F.trunc(F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd"), "month").alias("month_year"))
    campaigns = current(costed).where(F.col("campaign_cost") > 0).select("campaign_id", "campaign_name", "campaign_cost")
    touched = lookup_join(campaign_fact.select("order_id", "campaign_id", "availed"), campaigns,
                          "campaign_id", "inner", max_bytes)
    rows = orders.join(touched, "order_id")
    per_order = rows.groupBy("month_year", "campaign_name", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gross_amount").alias("revenue"),
        F.max("availed").alias("any_availed"),
        F.sum("campaign_cost").alias("cost_sum"),
    )
    grouped = per_order.groupBy("month_year", "campaign_name").agg(
        F.count(F.lit(1)).alias("monthly_orders"),
        F.sum("revenue").cast("decimal(24,2)").alias("monthly_revenue"),
        F.count_if(F.col("any_availed")).alias("availed_orders"),
        F.sum("cost_sum").alias("cost_total"),
        F.sum("n").alias("joined_rows"),
    )
    cost = round_mean("cost_total", "joined_rows", COST)
    return grouped.select(
        "month_year", "campaign_name", "monthly_orders", "monthly_revenue",
        cost.alias("avg_monthly_cost"),
        round_amount_ratio(F.col("monthly_revenue"), cost, "decimal(20,2)").alias("monthly_roas"),
        round_percent("availed_orders", "monthly_orders").alias("monthly_conversion_rate"),
        (F.col("monthly_revenue") - cost).cast("decimal(24,2)").alias("monthly_profit"),
        F.trunc("month_year", "quarter").alias("quarter_year"),
        F.year("month_year").alias("year"),
    )


def channel_roas(monthly: DataFrame, entries: DataFrame) -> DataFrame:
    """Spend, revenue and their ratio per marketing channel, from dated cost entries.

    A campaign's monthly revenue is divided among the channels it spent on in
    that month, in proportion to their spend; months whose refunds outweigh
    the spend of a channel count as no spend there.
    """
    spend = (entries.where("cost_date is not null")
             .groupBy(F.trunc("cost_date", "month").alias("month_year"), "campaign_name", F.col("cost_category").alias("channel"))
             .agg(F.sum("cost_amount").alias("spend")).where("spend > 0"))
    share = F.col("spend").cast("double") / F.sum("spend").over(Window.partitionBy("month_year", "campaign_name")).cast("double")
    shares = spend.withColumn("share", share).join(
        monthly.select("month_year", "campaign_name", "monthly_revenue"), ["month_year", "campaign_name"], "left")
    revenue = F.coalesce(F.col("monthly_revenue").cast("double") * F.col("share"), F.lit(0.0))
    return shares.groupBy("channel").agg(
        F.sum("spend").cast("decimal(24,2)").alias("total_spend"), F.sum(revenue).alias("attributed_revenue")).withColumn(
            "roas", F.col("attributed_revenue") / F.col("total_spend").cast("double"))


def roas_trends(monthly: DataFrame) -> DataFrame:
    """Per campaign in month order: three-row mean, change and percent change, level."""
    w = Window.partitionBy("campaign_name").orderBy("month_year")
    last3 = w.rowsBetween(-2, 0)
    roas = F.col("monthly_roas")
    prev = F.lag(roas).over(w)
    change = (roas - prev).cast("decimal(20,2)")
    mean3 = round_ratio(F.sum(units(roas)).over(last3), F.count(roas).over(last3) * 100, 2, "decimal(20,2)")
    return monthly.select(
        "month_year", "campaign_name", "monthly_roas",
        mean3.alias("roas_3month_avg"),
        change.alias("roas_mom_change"),
        F.when(prev > 0, round_ratio(units(change) * 100, units(prev), 1, "decimal(20,1)")).alias("roas_mom_pct_change"),
        band(roas, MONTHLY_LEVELS, MONTHLY_BELOW, MONTHLY_BELOW).alias("performance_level"),
    )


def roas_consistency(monthly: DataFrame) -> DataFrame:
    roas = F.col("monthly_roas")
    grouped = monthly.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("months_active"),
        F.sum("monthly_revenue").cast("decimal(24,2)").alias("total_revenue"),
        F.sum("monthly_orders").alias("total_orders"),
        F.sum(roas).alias("roas_sum"),
        F.count(roas).alias("roas_n"),
        F.max(roas).alias("best_roas"),
        F.min(roas).alias("worst_roas"),
        F.stddev_samp(roas.cast("double")).alias("sd"),
        F.sum("monthly_conversion_rate").alias("conv_sum"),
        F.count("monthly_conversion_rate").alias("conv_n"),
    )
    return grouped.select(
        "campaign_name", "months_active", "total_revenue", "total_orders",
        round_mean("roas_sum", "roas_n", "decimal(20,2)").cast("double").alias("avg_roas"),
        "best_roas", "worst_roas",
        F.round(F.col("sd"), 2).alias("roas_volatility"),
        round_mean("conv_sum", "conv_n", "decimal(20,2)").cast("double").alias("avg_conversion_rate"),
        F.coalesce(ratio_band(F.col("roas_sum"), F.col("roas_n"), PERFORMER_BANDS, PERFORMER_BELOW),
                   F.lit(PERFORMER_BELOW)).alias("overall_rating"),
        upper_band(F.col("sd"), CONSISTENCY_BANDS, CONSISTENCY_ABOVE).alias("consistency_rating"),
    )


def roas_coverage(costed: DataFrame, roas: DataFrame, monthly: DataFrame, trends: DataFrame,
                  consistency: DataFrame) -> DataFrame:
    """One-row summary; every input is reduced to one row first, then the rows are joined."""
    cur = current(costed).agg(
        F.count(F.lit(1)).alias("total_campaigns"),
        F.count_if(F.col("campaign_cost") > 0).alias("campaigns_with_cost"))
    life = roas.agg(
        F.count("roas").alias("campaigns_with_roas"),
        F.sum("roas").alias("roas_sum"),
        F.sum("campaign_profit").cast("decimal(30,2)").alias("total_profit"))
    mon = monthly.agg(F.count(F.lit(1)).alias("monthly_rows"), F.sum("monthly_roas").alias("m_sum"),
                      F.count("monthly_roas").alias("m_n"))
    tr = trends.agg(F.count(F.lit(1)).alias("trend_rows"))
    co = consistency.agg(F.count(F.lit(1)).alias("consistency_rows"))
    row = cur.crossJoin(life).crossJoin(mon).crossJoin(tr).crossJoin(co)
    return row.select(
        "total_campaigns", "campaigns_with_cost", "campaigns_with_roas",
        round_ratio(F.col("campaigns_with_roas") * 100, "total_campaigns", 1, "decimal(5,1)").alias("coverage_pct"),
        round_mean("roas_sum", "campaigns_with_roas", "decimal(20,2)").alias("avg_roas"),
        "total_profit", "monthly_rows", "trend_rows", "consistency_rows",
        round_mean("m_sum", "m_n", "decimal(20,2)").alias("avg_monthly_roas"),
    )


# ---------------------------------------------------------------- measures
def portfolio_roas(detailed: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    g = (detailed.groupBy(*by) if by else detailed.groupBy()).agg(
        F.sum("total_revenue").cast("decimal(30,2)").alias("total_revenue"),
        F.sum("campaign_cost").cast("decimal(30,2)").alias("total_cost"))
    ratio = round_amount_ratio(F.col("total_revenue"), F.col("total_cost"), "decimal(20,2)")
    return g.select(
        *by, "total_revenue", "total_cost",
        ratio.alias("portfolio_roas"),
        (F.col("total_revenue") - F.col("total_cost")).cast("decimal(30,2)").alias("total_profit"),
        band(ratio, ROAS_BANDS, ROAS_BELOW, NO_DATA).alias("rating"),
    )


def monthly_net_roas(wide_orders: DataFrame, costed: DataFrame) -> DataFrame:
    costs = current(costed).groupBy("campaign_name").agg(
        F.sum("campaign_cost").alias("cost_sum"), F.count("campaign_cost").alias("cost_n"))
    rows = wide_orders.where(F.col("order_date").isNotNull() & F.col("campaign_name").isNotNull())
    grouped = rows.groupBy(F.trunc("order_date", "month").alias("month"), "campaign_name").agg(
        F.sum("net_amount").cast("decimal(24,2)").alias("net_revenue"))
    g = grouped.join(F.broadcast(costs), "campaign_name", "left")
    positive = F.col("cost_sum") > 0
    return g.select(
        "month", "campaign_name", "net_revenue",
        round_mean("cost_sum", "cost_n", "decimal(18,2)").alias("mean_cost"),
        F.when(positive, round_ratio(units("net_revenue") * F.col("cost_n"), units("cost_sum"), 2,
                                     "decimal(20,2)")).alias("net_roas"),
    )


def acquisition_cost(detailed: DataFrame, wide_orders: DataFrame) -> DataFrame:
    spend = detailed.agg(F.sum("campaign_cost").cast("decimal(30,2)").alias("total_cost"),
                         F.sum("campaigns_availed").alias("total_availed"))
    value = wide_orders.agg(F.sum("net_amount").alias("net_total"),
                            F.countDistinct("customer_id").alias("customers"))
    row = spend.crossJoin(value)
    cac = round_ratio(units("total_cost"), F.col("total_availed") * 100, 2, "decimal(20,2)")
    ltv = round_ratio(units("net_total"), F.col("customers") * 100, 2, "decimal(20,2)")
    return row.select(
        "total_cost", F.coalesce("total_availed", F.lit(0)).cast("bigint").alias("total_availed"),
        cac.alias("cac"), ltv.alias("lifetime_value"),
        round_amount_ratio(ltv, cac, "decimal(20,2)").alias("ltv_to_cac"),
    )
