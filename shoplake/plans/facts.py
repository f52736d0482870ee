"""Order and campaign facts.

The order fact has one row per dated order. Every order-level input is first
reduced to one row per ``order_id`` by an aggregate (the header, the first
assignment, delay and campaign row, and the line rollup), so each large input
is shuffled once on ``order_id`` and the five sides then join partition to
partition with no further exchange. Dimension ids are resolved afterwards
against the current dimension rows; small dimensions are broadcast after a
size check, the customer dimension joins by shuffle when it is large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoplake.functions.cleanse import arrival_date, clean_quantity, date_key, delivery_columns
from shoplake.functions.ids import PREFIXES, embedded_id, first_digits_id, strict_id
from shoplake.functions.numeric import WHOLE, round_ratio, round_row_mean, units
from shoplake.operators.joins import lookup_join
from shoplake.plans.dimensions import first_by_order, nulls_last

# Fixed texts of the order fact.
DISCOUNT_ZERO = 0

# The first quantity and revenue that the fact's int and decimal(14,2) columns cannot hold.
MAX_QUANTITY = 2**31 - 1
MAX_REVENUE = 10**12

# Columns of the order fact as reported (dimension ids, not surrogate keys).
FACT_ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "merchant_id", "staff_id", "campaign_id",
    "order_date_key", "estimated_arrival_key", "quantity", "unit_price", "gross_amount",
    "discount_amount", "net_amount", "availed", "delivery_status", "logistics_provider",
    "processing_time_hours", "on_time_delivery", "updated_at",
]


@dataclass(frozen=True)
class LoaderPolicy:
    """How the order fact treats the cases where its loaders historically differed.

    ``product_rule``: "text" takes the smallest raw product id as text, "numeric" the smallest
    parsed id. ``id_rule``: "strict" parses whole-text ids (products embedded), "embedded" finds
    prefix + digits anywhere for every entity. ``complete_lines_only`` drops lines with a null
    price or quantity first. ``null_without_lines`` leaves quantity, price and revenue null for
    orders with no lines (instead of 1, 0, 0). ``mean_price_without_digits`` charges the mean
    price when no quantity has digits (instead of 0). ``keep_outside_calendar`` keeps orders
    dated outside the calendar with a null date key (instead of dropping them).
    """

    product_rule: str = "text"
    id_rule: str = "strict"
    complete_lines_only: bool = False
    null_without_lines: bool = False
    mean_price_without_digits: bool = False
    keep_outside_calendar: bool = True


DEFAULT_POLICY = LoaderPolicy()
ULTRA_FAST_POLICY = LoaderPolicy(product_rule="numeric", complete_lines_only=True, mean_price_without_digits=True)
OPTIMIZED_POLICY = LoaderPolicy(null_without_lines=True, mean_price_without_digits=True,
                                keep_outside_calendar=False)
BASE_POLICY = LoaderPolicy(id_rule="embedded", mean_price_without_digits=True, keep_outside_calendar=False)


# ------------------------------------------------------------- line rollups
def line_summary(lines: DataFrame, complete_only: bool = False) -> DataFrame:
    """Per order: line counts, quantity and price totals, and product choices.

    A line with a null price still adds its quantity, and a line with a null
    quantity still adds its price, unless ``complete_only`` drops such lines.
    """
    qty = clean_quantity("quantity")
    src = lines.select("order_id", "price", qty.alias("q"), "product_id")
    if complete_only:
        src = src.where(F.col("price").isNotNull() & F.col("q").isNotNull())
    prefix = PREFIXES["product"]
    return src.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("price").alias("priced_lines"),
        F.sum("q").alias("total_quantity"),
        F.sum("price").cast("decimal(20,2)").alias("price_sum"),
        F.min("product_id").alias("first_raw_product"),
        F.min(embedded_id("product_id", prefix)).alias("numeric_min_product"),
    )


def order_line_rollup(lines: DataFrame, complete_only: bool = False) -> DataFrame:
    s = line_summary(lines, complete_only)
    return s.select(
        "order_id", "line_count", "priced_lines", "total_quantity", "price_sum",
        round_ratio(units("price_sum"), F.col("priced_lines") * 100, 10, "decimal(38,10)").alias("mean_price"),
    )


def representative_product(lines: DataFrame) -> DataFrame:
    s = line_summary(lines)
    return s.select(
        "order_id", "first_raw_product",
        embedded_id("first_raw_product", PREFIXES["product"]).alias("product_id"),
        "numeric_min_product",
    )


# ---------------------------------------------------------- order assembly
def first_header(headers: DataFrame) -> DataFrame:
    """One header per dated order: smallest (date, user id, arrival text), nulls last."""
    dated = headers.where(F.col("transaction_date").isNotNull())
    return dated.groupBy("order_id").agg(
        F.min(first_by_order("transaction_date", "user_id", "estimated_arrival")).alias("h"),
        F.count(F.lit(1)).alias("header_rows"),
    ).select(
        "order_id",
        F.col("h.transaction_date").alias("transaction_date"),
        F.col("h.user_id").alias("user_id"),
        F.col("h.estimated_arrival").alias("estimated_arrival"),
        "header_rows",
    )


def first_row(df: DataFrame, value_cols: list[str], order_cols: list[str], prefix: str) -> DataFrame:
    """Per order, the values of its row first by ``order_cols`` and the row count.

    ``value_cols`` are among ``order_cols``. Columns after the last of them
    cannot change the values, so they are neither read nor shuffled.
    """
    deciding = order_cols[:max(map(order_cols.index, value_cols)) + 1]
    order = [c.alias(f"{kind}_{name}") for name in deciding for kind, c in zip(("no", "value"), nulls_last(name))]
    return df.groupBy("order_id").agg(
        F.min(F.struct(*order)).alias("w"),
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
    ).select("order_id", *[F.col(f"w.value_{c}").alias(f"{prefix}_{c}") for c in value_cols], f"{prefix}_rows")


def first_assignment(assignments: DataFrame) -> DataFrame:
    return first_row(assignments, ["merchant_id", "staff_id"],
                     ["unnamed_0", "merchant_id", "staff_id", "loaded_at"], "asg")


def first_delay(delays: DataFrame) -> DataFrame:
    return first_row(delays, ["delay_in_days"], ["unnamed_0", "delay_in_days", "loaded_at"], "dly")


def first_campaign_row(transactions: DataFrame) -> DataFrame:
    named = transactions.where(F.col("order_id").isNotNull())
    return first_row(named, ["campaign_id", "availed"],
                     ["unnamed_0", "transaction_date", "campaign_id", "estimated_arrival", "availed", "loaded_at"],
                     "txn")


def assemble_orders(headers, lines, assignments, delays, transactions, header_observation=None,
                    policy: LoaderPolicy = DEFAULT_POLICY) -> DataFrame:
    """Dated orders left-joined to their line rollup, assignment, delay and campaign row."""
    h = first_header(headers)
    if header_observation is not None:
        h = h.observe(header_observation, F.count(F.lit(1)).alias("orders"))
    joined = (h.join(line_summary(lines, policy.complete_lines_only), "order_id", "left")
              .join(first_assignment(assignments), "order_id", "left")
              .join(first_delay(delays), "order_id", "left")
              .join(first_campaign_row(transactions), "order_id", "left"))
    return joined


def order_measures(orders: DataFrame, policy: LoaderPolicy = DEFAULT_POLICY) -> DataFrame:
    """Quantity, price, revenue, campaign use and date keys per order.

    Orders whose quantity or revenue the fact cannot hold get neither and are
    marked ``is_oversized``.

    The exact operands are projected first, so that later expressions refer
    to plain columns instead of repeating their operand trees.
    """
    tq, ps, pl = F.col("total_quantity"), F.col("price_sum"), F.col("priced_lines")
    operands = orders.withColumns({
        "_charged": ps * tq,  # prices x quantity, exact
    })
    gross = F.when(tq.isNull() | ps.isNull(), F.lit(0).cast("decimal(14,2)")).otherwise(
        round_row_mean("_charged", pl, "decimal(14,2)"))
    unit_price = F.coalesce(round_row_mean(ps, pl, "decimal(12,2)"),
                            F.lit(0).cast("decimal(12,2)"))
    overflow = F.coalesce((tq > MAX_QUANTITY) | (F.col("_charged") >= pl.cast(WHOLE) * F.lit(MAX_REVENUE).cast(WHOLE)), F.lit(False))
    quantity = F.when(tq.isNull(), 1).when(~overflow, tq.try_cast("int"))
    gross = F.when(~overflow, gross)
    if policy.mean_price_without_digits:
        mean_price = round_row_mean(ps, pl, "decimal(14,2)")
        gross = F.when(tq.isNull() & ps.isNotNull(), mean_price).otherwise(gross)
    if policy.null_without_lines:
        no_lines = F.col("line_count").isNull()
        gross = F.when(no_lines, F.lit(None).cast("decimal(14,2)")).otherwise(gross)
        unit_price = F.when(no_lines, F.lit(None).cast("decimal(12,2)")).otherwise(unit_price)
        quantity = F.when(no_lines, F.lit(None).cast("int")).otherwise(quantity)
    arrival = arrival_date("estimated_arrival", "transaction_date")
    cols = {
        "is_oversized": overflow,
        "quantity": quantity,
        "unit_price": unit_price,
        "gross_amount": gross,
        "discount_amount": F.lit(DISCOUNT_ZERO).cast("decimal(14,2)"),
        "availed": F.col("txn_availed") != 0,
        "order_date_key": date_key("transaction_date"),
        "estimated_arrival_key": date_key(arrival),
    }
    out = operands.withColumns(cols).drop("_charged")
    if not policy.keep_outside_calendar:
        out = out.where(F.col("order_date_key").isNotNull())
    return out.withColumn("net_amount", F.col("gross_amount"))


def dimension_refs(orders: DataFrame, policy: LoaderPolicy = DEFAULT_POLICY) -> DataFrame:
    """Orders with the business ids that their raw texts name, and their delivery columns."""
    prefix_rule = embedded_id if policy.id_rule == "embedded" else strict_id
    product = (F.col("numeric_min_product") if policy.product_rule == "numeric"
               else embedded_id("first_raw_product", PREFIXES["product"]))
    return orders.withColumns({
        "customer_ref": prefix_rule("user_id", PREFIXES["user"]),
        "merchant_ref": prefix_rule("asg_merchant_id", PREFIXES["merchant"]),
        "staff_ref": prefix_rule("asg_staff_id", PREFIXES["staff"]),
        "product_ref": product,
        "campaign_ref": first_digits_id("txn_campaign_id"),
    } | delivery_columns("dly_delay_in_days"))


def resolve_dimension(df: DataFrame, dim: DataFrame, entity: str, max_bytes: int) -> DataFrame:
    """Swap ``<entity>_ref`` for the id and surrogate key of the current dimension row."""
    ref, key, ident = f"{entity}_ref", f"{entity}_key", f"{entity}_id"
    lookup = dim.where(F.col("is_current")).select(F.col(ident).alias(ref), F.col(key), F.col(ident))
    return lookup_join(df, lookup, ref, "left", max_bytes).drop(ref)


def oversized_orders(headers: DataFrame, lines: DataFrame, policy: LoaderPolicy = DEFAULT_POLICY) -> DataFrame:
    """Dated orders too large for the fact, with their quantity and revenue in columns that hold them."""
    orders = first_header(headers).select("order_id").join(line_summary(lines, policy.complete_lines_only), "order_id")
    gross_units, den = units("price_sum") * F.col("total_quantity").cast(WHOLE), (F.col("priced_lines") * 100).cast(WHOLE)
    sized = orders.select("order_id", F.col("total_quantity").cast("long").alias("quantity"),
                          round_ratio(gross_units, den, 2, "decimal(38,2)").alias("gross_amount"),
                          (gross_units >= den * F.lit(MAX_REVENUE).cast(WHOLE)).alias("too_dear"))
    return sized.where((F.col("quantity") > MAX_QUANTITY) | F.col("too_dear")).drop("too_dear")


def fact_orders(headers, lines, assignments, delays, transactions, dims: dict[str, DataFrame],
                as_of, max_broadcast_bytes: int, header_observation=None,
                policy: LoaderPolicy = DEFAULT_POLICY, size_observation=None) -> DataFrame:
    """The stored order fact: report columns plus surrogate keys and fan-out counts.

    Orders too large to store are left out and counted by ``size_observation``.

    ``policy`` selects how edge cases are treated (see :class:`LoaderPolicy`).
    """
    orders = order_measures(assemble_orders(headers, lines, assignments, delays, transactions,
                                            header_observation, policy), policy)
    orders = orders.observe(size_observation or Observation(), F.count_if("is_oversized").alias("orders"))
    # after the count above, which ends a generated method: the JVM only interprets methods over 8,000 bytes
    orders = dimension_refs(orders.where(~F.col("is_oversized")), policy)
    for entity in ("product", "merchant", "staff", "campaign", "customer"):
        orders = resolve_dimension(orders, dims[entity], entity, max_broadcast_bytes)
    orders = orders.withColumn("updated_at", F.lit(as_of).cast("timestamp_ntz"))
    return orders.select(
        *FACT_ORDER_COLUMNS,
        "customer_key", "product_key", "merchant_key", "staff_key", "campaign_key",
        "header_rows", F.coalesce("asg_rows", F.lit(0)).alias("assignment_rows"),
        F.coalesce("dly_rows", F.lit(0)).alias("delay_rows"),
        F.coalesce("txn_rows", F.lit(0)).alias("campaign_rows"),
        F.trunc(F.col("transaction_date"), "month").alias("order_month_start"),
    )


# ------------------------------------------------------------ campaign fact
def fact_campaign_performance(numbered_transactions: DataFrame, dim_campaign: DataFrame, as_of,
                              max_broadcast_bytes: int) -> DataFrame:
    """One row per transaction that names an order; repeats kept.

    ``numbered_transactions`` carries ``campaign_perf_key`` (1..n) already.
    """
    t = numbered_transactions.where(F.col("order_id").isNotNull()).withColumn(
        "campaign_ref", first_digits_id("campaign_id"))
    lookup = dim_campaign.where(F.col("is_current")).select(
        F.col("campaign_id").alias("campaign_ref"), F.col("campaign_id").alias("matched_campaign_id"), "campaign_key")
    t = lookup_join(t, lookup, "campaign_ref", "left", max_broadcast_bytes)
    used = F.coalesce(F.col("availed") == 1, F.lit(False))
    return t.select(
        "campaign_perf_key",
        "order_id",
        F.col("matched_campaign_id").alias("campaign_id"),
        "campaign_key",
        date_key("transaction_date").alias("transaction_date_key"),
        used.alias("availed"),
        arrival_date("estimated_arrival", "transaction_date").alias("estimated_arrival"),
        used.alias("conversion_flag"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
    )


FACT_CAMPAIGN_COLUMNS = [
    "campaign_perf_key", "order_id", "campaign_id", "transaction_date_key", "availed",
    "estimated_arrival", "conversion_flag", "created_at",
]


# --------------------------------------------------------------- legacy fact
UNKNOWN_KEY = -1
LEGACY_ON_TIME_DAYS = 3


def fact_sales_legacy(headers, lines, delays, assignments, dims: dict[str, DataFrame], max_bytes: int) -> DataFrame:
    """One row per dated order from its first line: price x quantity, -1 for unknown ids."""
    h = first_header(headers)
    line = first_row(lines, ["product_id", "price", "quantity"],
                     ["unnamed_0", "product_id", "product_name", "price", "quantity", "source_file", "loaded_at"],
                     "ln")
    rows = (h.join(line, "order_id", "left").join(first_delay(delays), "order_id", "left")
            .join(first_assignment(assignments), "order_id", "left"))
    qty = clean_quantity("ln_quantity")
    price = F.col("ln_price")
    total = F.coalesce((price * qty).cast("decimal(14,2)"), F.lit(0).cast("decimal(14,2)"))
    rows = rows.withColumns({
        "customer_ref": strict_id("user_id", PREFIXES["user"]),
        "product_ref": embedded_id("ln_product_id", PREFIXES["product"]),
        "merchant_ref": strict_id("asg_merchant_id", PREFIXES["merchant"]),
        "staff_ref": strict_id("asg_staff_id", PREFIXES["staff"]),
    })
    for entity in ("customer", "product", "merchant", "staff"):
        rows = resolve_dimension(rows, dims[entity], entity, max_bytes)
    unknown = F.lit(UNKNOWN_KEY)
    return rows.select(
        "order_id", F.col("transaction_date").alias("order_date"),
        F.coalesce("customer_id", unknown).alias("customer_key_id"),
        F.coalesce("product_id", unknown).alias("product_key_id"),
        F.coalesce("merchant_id", unknown).alias("merchant_key_id"),
        F.coalesce("staff_id", unknown).alias("staff_key_id"),
        qty.alias("quantity"), price.cast("decimal(10,2)").alias("unit_price"),
        total.alias("total_amount"), total.alias("net_amount"),
        (F.col("dly_delay_in_days") <= LEGACY_ON_TIME_DAYS).alias("on_time"),
    )


# ------------------------------------------------------------ line-grain fact
def fact_order_lines(headers, lines, dim_product: DataFrame, max_bytes: int) -> DataFrame:
    """One row per line of a dated order, repeats kept; product kept only if current."""
    h = first_header(headers).select("order_id", "transaction_date")
    products = dim_product.where(F.col("is_current")).select(
        F.col("product_id").alias("product_ref"), "product_id")
    rows = lines.join(h, "order_id").withColumn("product_ref", embedded_id("product_id", PREFIXES["product"])) \
        .drop("product_id")
    rows = lookup_join(rows, products, "product_ref", "left", max_bytes)
    qty = clean_quantity("quantity")
    return rows.select(
        "order_id", F.col("unnamed_0").alias("line_ordinal"), "product_id", qty.alias("quantity"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        (F.col("price") * qty).cast("decimal(14,2)").alias("line_total"),
        date_key("transaction_date").alias("order_date_key"),
        F.trunc("transaction_date", "month").alias("order_month"),
    )


# ------------------------------------------------------------ operations fact
ON_TIME_HOURS = 48


def fact_operations(operations: DataFrame, headers: DataFrame) -> DataFrame:
    """Per dated order its newest exported delivery state; nulls for orders the exports never saw.

    ``operations`` has a row per export that saw an order; of several from the
    same load, the one with the longest processing time (hours) counts. An
    order is on time when it was delivered within 48 hours.
    """
    h = first_header(headers).select("order_id", "transaction_date")
    state = F.struct("loaded_at", "processing_time", "delivery_status", "logistics_provider", "warehouse")
    newest = operations.groupBy("order_id").agg(F.max(state).alias("o")).select("order_id", "o.*")
    rows = h.join(newest, "order_id", "left")
    status = F.initcap(F.translate(F.trim("delivery_status"), "_", " "))
    return rows.select(
        "order_id", date_key("transaction_date").alias("order_date_key"), status.alias("delivery_status"),
        "logistics_provider", "warehouse", F.col("processing_time").cast("int").alias("processing_time_hours"),
        ((status == "Delivered") & (F.col("processing_time") <= ON_TIME_HOURS)).alias("on_time_delivery"),
    )
