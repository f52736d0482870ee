"""Stored layers of one warehouse run, built on first use.

Each function takes a :class:`~shoplake.plans.warehouse.Warehouse`, reads the
staging tables or the stored layers it depends on, and stores its own result
once. Marts therefore scan the stored fact rather than re-running its joins.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoplake.operators.keys import number_rows
from shoplake.plans import dimensions as D
from shoplake.plans import facts as FX
from shoplake.plans.warehouse import Warehouse

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ORDER_MONTH = "coalesce(order_date_key div 100, 0)"  # yyyymm; late and corrected rows fall into few months


class DuplicateOrderError(RuntimeError):
    """The order fact would hold an order id twice."""


def broadcast_bytes(wh: Warehouse) -> int:
    return getattr(wh, "max_broadcast_bytes", MAX_BROADCAST_BYTES)


# ---------------------------------------------------------------- dimensions
def dim_date(wh: Warehouse) -> DataFrame:
    return wh.stored("dim_date", lambda: D.dim_date(wh.spark, *wh.calendar).coalesce(1))


def dimension_from_staging(wh: Warehouse, entity: str) -> DataFrame:
    """An entity's dimension as the staging tables describe it now, one current row per id."""
    if entity == "customer":
        rows = D.dim_customer(wh.source("customer_profiles"), wh.source("customer_jobs"),
                              wh.source("customer_cards"), wh.as_of)
    elif entity == "product":
        rows = D.dim_product(wh.source("product_catalog"), wh.as_of)
    elif entity == "merchant":
        rows = D.dim_merchant(wh.source("order_assignments"), wh.source("merchant_master"), wh.as_of,
                              broadcast_bytes(wh))
    elif entity == "staff":
        rows = D.dim_staff(wh.source("staff_master"), wh.as_of)
    else:
        rows = D.dim_campaign(wh.source("campaign_transactions"), wh.source("campaign_master"), wh.as_of,
                              broadcast_bytes(wh))
    return D.with_surrogate_key(rows, f"{entity}_key", f"{entity}_id")


def dim_customer(wh: Warehouse) -> DataFrame:
    return wh.stored("dim_customer", lambda: dimension_from_staging(wh, "customer"))


def dim_product(wh: Warehouse) -> DataFrame:
    return wh.stored("dim_product", lambda: dimension_from_staging(wh, "product"))


def dim_merchant(wh: Warehouse) -> DataFrame:
    return wh.stored("dim_merchant", lambda: dimension_from_staging(wh, "merchant"))


def dim_staff(wh: Warehouse) -> DataFrame:
    return wh.stored("dim_staff", lambda: dimension_from_staging(wh, "staff"))


def dim_campaign(wh: Warehouse) -> DataFrame:
    return wh.stored("dim_campaign", lambda: dimension_from_staging(wh, "campaign"))


def entity_dims(wh: Warehouse) -> dict[str, DataFrame]:
    """The five entity dimensions, built concurrently on first use (they are independent jobs)."""
    builders = {"customer": dim_customer, "product": dim_product, "merchant": dim_merchant,
                "staff": dim_staff, "campaign": dim_campaign}
    missing = [name for name in builders if not wh.is_stored(f"dim_{name}")]
    if len(missing) > 1:
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            list(pool.map(lambda name: builders[name](wh), missing))
    return {name: build(wh) for name, build in builders.items()}


# --------------------------------------------------------------------- facts
def store_orders(wh: Warehouse, name: str, source: Callable[[str], DataFrame], dims: dict[str, DataFrame],
                 by_month: bool = False) -> DataFrame:
    """Order fact rows for the orders in ``source``'s tables, stored as ``name``; fails if an order id would repeat.

    The header rollup yields one row per dated order and every joined side is
    unique per key, so the written row count must equal the number of dated
    orders; both are observed while the rows are written, without another scan.
    Orders with more than one source row per input are counted in
    ``wh.reports[name]``, and so are those set aside because they are too
    large for the fact. These are stored as ``<name>_rejects``. ``by_month``
    stores the rows in parts that updates can replace one by one.
    """
    orders_seen = Observation("dated_orders")
    too_large = Observation("too_large")
    written = Observation("fact_orders")
    fact = FX.fact_orders(source("order_headers"), source("order_lines"), source("order_assignments"),
                          source("delivery_delays"), source("campaign_transactions"), dims, wh.as_of,
                          broadcast_bytes(wh), header_observation=orders_seen, size_observation=too_large)
    fact = fact.observe(
        written,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("header_rows") > 1).alias("orders_with_repeated_headers"),
        F.count_if(F.col("assignment_rows") > 1).alias("orders_with_repeated_assignments"),
        F.count_if(F.col("delay_rows") > 1).alias("orders_with_repeated_delays"),
        F.count_if(F.col("campaign_rows") > 1).alias("orders_with_repeated_campaign_rows"),
    )

    def check() -> None:
        report = dict(written.get) | {"dated_orders": orders_seen.get["orders"], "orders_set_aside": too_large.get["orders"]}
        wh.reports[name] = report
        if report["rows"] > report["dated_orders"]:
            raise DuplicateOrderError(f"order fact has {report['rows']} rows for {report['dated_orders']} orders")

    stored = wh.store_parts(name, fact, ORDER_MONTH, check=check) if by_month else wh.store(name, fact, check=check)
    if wh.reports[name]["orders_set_aside"]:
        wh.store(f"{name}_rejects", FX.oversized_orders(source("order_headers"), source("order_lines")))
    return stored


def fact_orders(wh: Warehouse) -> DataFrame:
    """The stored order fact, one row per dated order."""
    if wh.is_stored("fact_orders"):
        return wh._stored["fact_orders"]
    dims = entity_dims(wh)  # built concurrently, before taking the table's lock
    with wh.name_lock("fact_orders"):
        if wh.is_stored("fact_orders"):
            return wh._stored["fact_orders"]
        return store_orders(wh, "fact_orders", wh.source, dims, by_month=wh.keeps_tables)


def load_facts(wh: Warehouse) -> dict[str, DataFrame]:
    """The order fact and the campaign fact, built concurrently once the dimensions exist."""
    entity_dims(wh)
    with ThreadPoolExecutor(max_workers=2) as pool:
        orders = pool.submit(fact_orders, wh)
        campaigns = pool.submit(fact_campaign_performance, wh)
        return {"fact_orders": orders.result(), "fact_campaign_performance": campaigns.result()}


def numbered_transactions(wh: Warehouse) -> DataFrame:
    """Transactions naming an order, numbered 1..n; which row gets which number is free."""
    return number_rows(wh.source("campaign_transactions").where(F.col("order_id").isNotNull()), "campaign_perf_key")


def fact_campaign_performance(wh: Warehouse) -> DataFrame:
    return wh.stored("fact_campaign_performance", lambda: FX.fact_campaign_performance(
        numbered_transactions(wh), dim_campaign(wh), wh.as_of, broadcast_bytes(wh)))


def fact_report(fact: DataFrame) -> DataFrame:
    return fact.select(*FX.FACT_ORDER_COLUMNS)


# --------------------------------------------------------------------- marts
def orders_with_dimensions(wh: Warehouse) -> DataFrame:
    from shoplake.plans import marts as M
    return wh.stored("orders_with_dimensions", lambda: M.orders_with_dimensions(
        fact_orders(wh), dim_date(wh), entity_dims(wh), broadcast_bytes(wh)))


def daily_sales(wh: Warehouse) -> DataFrame:
    """The daily sales mart, stored in full after the fact load."""
    from shoplake.plans import marts as M
    return wh.stored("daily_sales", lambda: M.daily_sales(fact_orders(wh), dim_date(wh)))


def daily_sales_gross(wh: Warehouse, since: str = "2020-01-01") -> DataFrame:
    from shoplake.plans import marts as M
    return wh.stored(f"daily_sales_gross_{since}", lambda: M.daily_sales_gross(fact_orders(wh), dim_date(wh), since))


def dashboard_summary(wh: Warehouse) -> DataFrame:
    from shoplake.plans import marts as M
    return wh.stored("dashboard_summary", lambda: M.dashboard_summary(
        fact_orders(wh), dim_date(wh), fact_campaign_performance(wh)))


def customer_segments(wh: Warehouse) -> DataFrame:
    from shoplake.plans import marts as M
    return wh.stored("customer_segments", lambda: M.customer_segments(fact_orders(wh), dim_customer(wh)))


def merchant_performance(wh: Warehouse) -> DataFrame:
    from shoplake.plans import marts as M
    return wh.stored("merchant_performance", lambda: M.merchant_performance(
        fact_orders(wh), dim_merchant(wh), broadcast_bytes(wh)))


def campaign_effectiveness(wh: Warehouse) -> DataFrame:
    from shoplake.plans import marts as M
    return wh.stored("campaign_effectiveness", lambda: M.campaign_effectiveness(
        fact_campaign_performance(wh), dim_campaign(wh), fact_orders(wh), broadcast_bytes(wh)))


# ---------------------------------------------------------------------- ROAS
def costed_campaigns(wh: Warehouse) -> DataFrame:
    """The campaign dimension with costs from the warehouse's cost list, stored."""
    from shoplake.plans import roas as R

    def build() -> DataFrame:
        return R.assign_campaign_costs(dim_campaign(wh), wh.campaign_costs, wh.as_of)
    with wh.name_lock("dim_campaign_costed"):
        if not wh.is_stored("dim_campaign_costed"):
            costed = wh.store("dim_campaign_costed", build())
            # the stored campaign dimension now carries the cost columns
            wh.store("dim_campaign", costed)
        return wh._stored["dim_campaign_costed"]


def campaign_cost_ledger(wh: Warehouse) -> DataFrame:
    """The cost ledger after appending this load's entries that it lacks."""
    from shoplake.plans import roas as R
    with wh.name_lock("fact_campaign_cost"):
        if wh.is_stored("fact_campaign_cost_loaded"):
            return wh._stored["fact_campaign_cost"]
        previous = wh.previous("fact_campaign_cost")
        entries = R.cost_ledger_entries(costed_campaigns(wh), wh.as_of)
        ledger = wh.store("fact_campaign_cost", R.append_missing_entries(previous, entries))
        wh._stored["fact_campaign_cost_loaded"] = ledger
        return ledger


def campaign_roas(wh: Warehouse) -> DataFrame:
    from shoplake.plans import roas as R
    return wh.stored("campaign_roas", lambda: R.campaign_roas(campaign_effectiveness(wh), costed_campaigns(wh)))


def campaign_roas_detailed(wh: Warehouse) -> DataFrame:
    from shoplake.plans import roas as R
    return wh.stored("campaign_roas_detailed", lambda: R.campaign_roas_detailed(
        fact_campaign_performance(wh), costed_campaigns(wh), fact_orders(wh), campaign_cost_ledger(wh),
        broadcast_bytes(wh)))


def monthly_roas(wh: Warehouse) -> DataFrame:
    from shoplake.plans import roas as R
    return wh.stored("monthly_roas", lambda: R.monthly_roas(
        fact_orders(wh), fact_campaign_performance(wh), costed_campaigns(wh), broadcast_bytes(wh)))


def roas_trends(wh: Warehouse) -> DataFrame:
    from shoplake.plans import roas as R
    return wh.stored("roas_trends", lambda: R.roas_trends(monthly_roas(wh)))


def roas_consistency(wh: Warehouse) -> DataFrame:
    from shoplake.plans import roas as R
    return wh.stored("roas_consistency", lambda: R.roas_consistency(monthly_roas(wh)))
