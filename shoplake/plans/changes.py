"""Which orders changed in staging since the last published run, found from the rows and not from their load times.

A batch is what one staging table was loaded with in one month. Every run
publishes a ledger with a digest of each batch. The next run compares it with
the batches as they are now: equal digests mean equal rows, so only batches
that differ are looked at order by order. For this, the digest of each order
within its batch is stored too, once for every state of the batch; the ledger
says in which version. A corrected batch is thus found even if it was landed
under its old load time, and so are orders whose rows vanished.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.plans.warehouse import ORDER_TABLES, Warehouse

LEDGER = "landed_batches"
ORDERS = "landed_orders"
BATCH = ["source", "batch"]
DIGEST = ["row_count", "low", "high"]


def hashed_rows(wh: Warehouse) -> DataFrame:
    """Every row of the order-level staging tables as its batch, its order id and two halves of a hash."""
    def table(name: str) -> DataFrame:
        rows = wh.source(name)
        columns = [F.col(f"`{c}`") for c in sorted(rows.columns)]
        present = F.concat(*[c.isNull().cast("int").cast("string") for c in columns])  # the hash skips nulls
        return rows.select(F.lit(name).alias("source"), F.date_format("loaded_at", "yyyy-MM").alias("batch"), "order_id",
                           F.xxhash64(present, *columns).alias("hash"))

    return reduce(DataFrame.union, map(table, ORDER_TABLES)).select(
        *BATCH, "order_id", F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"), F.shiftrightunsigned("hash", 32).alias("high"))


def digests(rows: DataFrame, *by: str) -> DataFrame:
    """Digests of groups of rows that do not depend on their order; a repeated row counts each time."""
    return rows.groupBy(*by).agg(F.count("*").alias("row_count"), F.sum("low").alias("low"), F.sum("high").alias("high"))


def changed_orders(wh: Warehouse) -> DataFrame:
    """Stores the ledger of the batches as they are now; returns the orders that differ from the last published one.

    Without a published ledger, those are all orders. The ledger has a row
    per table and month, so comparing it here is cheap at any size.
    """
    spark = wh.spark
    published = wh.published(LEDGER)
    before = {(r["source"], r["batch"]): r for r in published.collect()} if published is not None else {}
    rows = hashed_rows(wh)
    now = {(r["source"], r["batch"]): r for r in digests(rows, *BATCH).collect()}
    same = {b for b in now.keys() & before.keys() if all(now[b][c] == before[b][c] for c in DIGEST)}
    batches = "source string, batch string"

    fresh = spark.createDataFrame([b for b in now if b not in same], batches)
    current = wh.store(ORDERS, digests(rows.join(F.broadcast(fresh), BATCH), *BATCH, "order_id"))
    version = wh.written_version(ORDERS)
    wh.store(LEDGER, spark.createDataFrame(
        [(*b, *[now[b][c] for c in DIGEST], before[b]["version"] if b in same else version) for b in now],
        f"{batches}, row_count long, low long, high long, version int").coalesce(1))

    outdated: dict[int, list] = {}
    for batch in before.keys() - same:
        outdated.setdefault(before[batch]["version"], []).append(batch)
    states = [current, *[wh.version(ORDERS, v).join(F.broadcast(spark.createDataFrame(found, batches)), BATCH).select(*current.columns)
                         for v, found in outdated.items()]]
    digest = F.struct(*DIGEST)
    return (reduce(DataFrame.unionByName, states).groupBy(*BATCH, "order_id")
            .agg(F.count("*").alias("states"), F.min(digest).alias("least"), F.max(digest).alias("most"))
            .where("states = 1 or least != most").select("order_id"))
