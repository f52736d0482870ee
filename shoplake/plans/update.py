"""Bringing a stored warehouse up to date with its staging tables.

An update merges the dimensions (keys and vanished members stay) and recomputes
only the orders whose rows are new, corrected or gone. Of the order fact it rewrites
the months that hold such orders, and of the daily marts the days; the campaign
fact and the other marts are rebuilt. The new tables become current together at the end, so a run that fails
leaves readers on the last complete one, and repeating a run changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.ids import PREFIXES, embedded_id, first_digits_id, strict_id
from shoplake.operators.merges import merge_type1
from shoplake.plans import build as B
from shoplake.plans import marts as M
from shoplake.plans.changes import LEDGER, changed_orders
from shoplake.plans.facts import FACT_ORDER_COLUMNS
from shoplake.plans.run import run_warehouse
from shoplake.plans.warehouse import PART, WHOLE, Warehouse

ENTITIES = ("customer", "product", "merchant", "staff", "campaign")
VALIDITY = ("effective_date", "end_date", "is_current", "created_at", "updated_at")


def merge_dimension(wh: Warehouse, entity: str, stored: DataFrame) -> DataFrame:
    """The stored dimension after overwriting known members and adding new ones."""
    snapshot = B.dimension_from_staging(wh, entity)
    key, ident = f"{entity}_key", f"{entity}_id"
    attrs = [c for c in snapshot.columns if c not in (key, ident, *VALIDITY)]
    return wh.store(f"dim_{entity}", merge_type1(stored.select(*snapshot.columns), snapshot, ident, key, attrs, wh.as_of))


def touched_orders(wh: Warehouse, changed: DataFrame, new_members: dict[str, DataFrame]) -> DataFrame:
    """Ids of ``changed`` orders, and of those that name a member the dimensions lacked before."""
    ids = [changed]
    named_in = {
        "customer": ("order_headers", strict_id("user_id", PREFIXES["user"])),
        "product": ("order_lines", embedded_id("product_id", PREFIXES["product"])),
        "merchant": ("order_assignments", strict_id("merchant_id", PREFIXES["merchant"])),
        "staff": ("order_assignments", strict_id("staff_id", PREFIXES["staff"])),
        "campaign": ("campaign_transactions", first_digits_id("campaign_id")),
    }
    for entity, members in new_members.items():
        table, member = named_in[entity]
        ids.append(wh.source(table).select("order_id", member.alias(f"{entity}_id"))
                   .join(members, f"{entity}_id", "left_semi").select("order_id"))
    return reduce(DataFrame.union, ids).where(F.col("order_id").isNotNull()).distinct()


def update_stored_layers(wh: Warehouse, changed: DataFrame) -> None:
    """Merge the dimensions of the last published run and bring the ``changed`` orders of its fact up to date."""
    before = {entity: wh.published(f"dim_{entity}") for entity in ENTITIES}
    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        merged = dict(zip(ENTITIES, pool.map(lambda e: merge_dimension(wh, e, before[e]), ENTITIES)))
    new_members = {e: merged[e].select(f"{e}_id").join(before[e].select(f"{e}_id"), f"{e}_id", "left_anti")
                   for e in ENTITIES}
    touched = wh.store("touched_orders", touched_orders(wh, changed, new_members))
    changes = B.store_orders(wh, "fact_orders_changes",
                             lambda table: wh.source(table).join(touched, "order_id", "left_semi"), merged)
    refresh_days(wh, replace_orders(wh, touched, changes))


def replace_orders(wh: Warehouse, touched: DataFrame, changes: DataFrame) -> DataFrame:
    """Put ``changes`` in the place of the ``touched`` orders; returns the days that had or have such an order.

    Only the months of these days are written anew. To find them, the ids and
    days of all orders are read, but no other column.
    """
    fact = wh.published("fact_orders")
    days = wh.store("touched_days", fact.join(touched, "order_id", "left_semi").select("order_date_key")
                    .union(changes.select("order_date_key")).distinct().coalesce(1))
    months = {f"{PART}={r[0]}" for r in days.selectExpr(B.ORDER_MONTH).distinct().collect()}
    parts = wh.last_run()["fact_orders"]
    stale = {part: version for part, version in parts.items() if part in months or part == WHOLE}
    rows = changes.select(*fact.columns)
    if stale:
        rows = rows.unionByName(wh.read_parts("fact_orders", stale).join(touched, "order_id", "left_anti"))
    wh.store_parts("fact_orders", rows, B.ORDER_MONTH, kept={p: v for p, v in parts.items() if p not in stale})
    return days


def orders_on(wh: Warehouse, days: DataFrame) -> DataFrame:
    """The stored fact's orders on the given days, read from the parts of their months only."""
    months = {f"{PART}={r[0]}" for r in days.selectExpr(B.ORDER_MONTH).distinct().collect()}
    parts = {part: version for part, version in wh.written_parts("fact_orders").items() if part in months}
    fact = wh.read_parts("fact_orders", parts) if parts else B.fact_orders(wh).limit(0)
    return fact.join(F.broadcast(days), "order_date_key", "left_semi")  # one row per day


def refresh_days(wh: Warehouse, days: DataFrame) -> None:
    """Recompute the given days of the published daily marts; all other days keep their rows.

    A mart that was not published, or was for another calendar, is left to be built in full.
    """
    calendar, known = B.dim_date(wh), wh.published("dim_date")
    if known is None or known.count() != calendar.count() or known.exceptAll(calendar).count():
        return
    dates = F.broadcast(calendar.join(F.broadcast(days.withColumnRenamed("order_date_key", "date_key")), "date_key", "left_semi")
                        .select("full_date"))
    orders = orders_on(wh, days)
    marts = {"daily_sales": lambda: M.daily_sales(orders, calendar),
             "dashboard_summary": lambda: M.dashboard_summary(orders, calendar, B.fact_campaign_performance(wh))}
    for name, of_days in marts.items():
        before = wh.published(name)
        if before is not None:
            wh.store(name, before.join(dates, "full_date", "left_anti").unionByName(of_days()).coalesce(1))


def changed_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders whose fact row was added, removed or changed between two states, with quantity and revenue in both."""
    columns = [c for c in FACT_ORDER_COLUMNS if c != "updated_at"]
    old, new = (df.select("order_id", F.struct(*columns).alias(name)) for df, name in ((before, "old"), (after, "new")))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    values = [F.col(f"{state}.{c}").alias(f"{state}_{c}") for c in ("quantity", "net_amount") for state in ("old", "new")]
    return old.join(new, "order_id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "order_id", change.alias("change"), *values)


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and revenue per day in two states of the daily sales mart, and whether a reported day changed."""
    old = before.select("full_date", F.col("daily_orders").alias("orders_before"),
                        F.col("daily_revenue").alias("revenue_before"), F.lit(True).alias("reported"))
    new = after.select("full_date", F.col("daily_orders").alias("orders_after"),
                       F.col("daily_revenue").alias("revenue_after"))
    same = (F.col("orders_before").eqNullSafe(F.col("orders_after"))
            & F.col("revenue_before").eqNullSafe(F.col("revenue_after")))
    return old.join(new, "full_date", "full").select(
        "full_date", "orders_before", "revenue_before", "orders_after", "revenue_after",
        (F.col("reported").isNotNull() & ~same).alias("is_restated"))


def update_warehouse(wh: Warehouse, fail_on_critical: bool = True) -> DataFrame:
    """Update the warehouse stored under ``wh.root``, or build it if nothing is published there.

    Needs a newly opened :class:`Warehouse`. Returns :func:`restated_days`
    against the run before. With ``fail_on_critical``, tables that fail a
    critical quality check are not published.
    """
    known = wh.published(LEDGER) is not None
    changed = changed_orders(wh)  # first of all: rows that arrive during the run are new to the next one
    reported = wh.published("daily_sales")
    if reported is not None and known:
        update_stored_layers(wh, changed)
    run_warehouse(wh, fail_on_critical)
    daily = B.daily_sales(wh)
    report = wh.store("restated_days", restated_days(daily.limit(0) if reported is None else reported, daily))
    wh.publish()
    return report
