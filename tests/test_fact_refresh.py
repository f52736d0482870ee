"""The continuously refreshed order fact: late rows, and what a batch reads of the batches before it."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import build as B
from shoplake.plans.warehouse import ORDER_TABLES, Warehouse
from shoplake.streaming.fact_refresh import BATCH_COL, FactRefresher

AS_OF = "2024-01-01"


@pytest.fixture(scope="module")
def wh(spark, sf_dir):
    return Warehouse(spark, sf_dir)


@pytest.fixture
def refresher(spark, wh, tmp_path):
    columns = {t: wh.source(t).columns for t in ORDER_TABLES}
    dims = {"customer": B.dim_customer(wh), "product": B.dim_product(wh), "staff": B.dim_staff(wh)}
    return FactRefresher(spark, str(tmp_path), columns, dims, wh.source("campaign_master"), wh.source("merchant_master"),
                         AS_OF, B.broadcast_bytes(wh))


def arrivals(spark, wh, headers=(), lines=()):
    """Rows in the envelope of all order tables, made up for the test."""
    envelope = spark.createDataFrame([], "table string")
    for t in ORDER_TABLES:
        envelope = envelope.unionByName(wh.source(t).limit(0), allowMissingColumns=True)
    rows = [("order_headers", o, "2023-01-05", None, None) for o in headers]
    rows += [("order_lines", o, None, price, quantity) for o, price, quantity in lines]
    made = spark.createDataFrame(rows, "table string, order_id string, transaction_date string, price string, quantity string")
    made = made.withColumns({"transaction_date": F.col("transaction_date").cast("date"), "price": F.col("price").cast("decimal(10,2)")})
    return envelope.unionByName(made, allowMissingColumns=True)


def test_late_rows_are_added_to_those_seen_before(spark, wh, refresher):
    refresher.apply_batch(arrivals(spark, wh, ["a", "b"], [("a", "2.00", "1"), ("b", "5.00", "1"), (None, "9.00", "1")]), 0)
    refresher.apply_batch(arrivals(spark, wh, ["c"], [("a", "4.00", "2"), ("d", "1.00", "1"), (None, "9.00", "1")]), 1)
    refresher.apply_batch(arrivals(spark, wh, ["d"]), 2)
    refresher.apply_batch(arrivals(spark, wh, ["d"]), 2)  # replayed after a failure
    got = {r["order_id"]: (r["quantity"], float(r["gross_amount"])) for r in refresher.current_fact().collect()}
    assert got == {"a": (3, 9.0), "b": (1, 5.0), "c": (1, 0.0), "d": (1, 1.0)}


def test_orders_too_large_for_the_fact_are_listed_apart(spark, wh, refresher):
    refresher.apply_batch(arrivals(spark, wh, ["a", "b"], [("a", "99999999.99", "100000"), ("b", "2.00", "1")]), 0)
    refresher.apply_batch(arrivals(spark, wh, (), [("e", "2.00", "1")]), 1)  # an order without a header
    assert [r["order_id"] for r in refresher.current_fact().collect()] == ["b"]
    assert [tuple(r) for r in spark.read.parquet(refresher.rejects_path).select("order_id", BATCH_COL).collect()] == [("a", 0)]


def test_rows_of_earlier_batches_are_not_shuffled(spark, wh, refresher):
    """However many orders a batch touches, earlier rows are only looked up for those that had some."""
    refresher.apply_batch(arrivals(spark, wh, ["a", "b"], [("a", "2.00", "1")]), 0)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the batch named too many orders to broadcast
    try:
        arrivals(spark, wh, ["b", "c"]).withColumn(BATCH_COL, F.lit(1)).write.partitionBy(BATCH_COL).mode("append").parquet(
            refresher.seen_path)
        headers = refresher.rows_of_touched_orders(1)["order_headers"]
        plan = headers._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["order_id"] for r in headers.collect()) == ["b", "b", "c"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
