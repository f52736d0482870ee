"""Physical plans keep the properties the jobs rely on at scale."""

import re

from shoplake.plans import build as B
from shoplake.plans import facts as FX
from shoplake.plans import marts as M
from shoplake.plans.warehouse import ORDER_TABLES, Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_order_fact_plan(spark, sf_dir):
    wh = Warehouse(spark, sf_dir)
    fact = FX.fact_orders(wh.source("order_headers"), wh.source("order_lines"), wh.source("order_assignments"),
                          wh.source("delivery_delays"), wh.source("campaign_transactions"), B.entity_dims(wh),
                          wh.as_of, B.broadcast_bytes(wh))
    text = plan_text(fact)
    assert "EvalPython" not in text and "CartesianProduct" not in text
    # the header scan filters on the date and reads only the columns the fact needs
    header_scan = next(line for line in text.splitlines() if "order_headers" in line and "FileScan" in line)
    assert "IsNotNull(transaction_date)" in header_scan
    assert "source_file" not in header_scan.split("ReadSchema")[1]
    # each order-level input is shuffled once, on order_id
    shuffles = re.findall(r"Exchange hashpartitioning\(([^,]+),", text)
    assert sum(1 for s in shuffles if s.startswith("order_id")) <= 5


def test_first_rows_read_only_the_columns_that_decide(spark, sf_dir):
    wh = Warehouse(spark, sf_dir)
    for first in (FX.first_assignment(wh.source("order_assignments")), FX.first_delay(wh.source("delivery_delays")),
                  FX.first_campaign_row(wh.source("campaign_transactions"))):
        assert "loaded_at" not in plan_text(first).split("ReadSchema")[1]


def test_marts_aggregate_before_joining_the_calendar(spark, sf_dir):
    wh = Warehouse(spark, sf_dir)
    daily = M.daily_sales(B.fact_orders(wh), B.dim_date(wh))
    text = plan_text(daily)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "EvalPython" not in text
    opt = optimized_text(daily)
    # the join sits above the aggregate of the fact
    assert opt.find("Join") < opt.find("Aggregate")


def test_the_jvm_compiles_every_method_of_the_order_fact(spark, sf_dir, capsys):
    """It only interprets methods whose bytecode is longer than 8,000 bytes."""
    wh = Warehouse(spark, sf_dir)
    fact = FX.fact_orders(*map(wh.source, ORDER_TABLES), B.entity_dims(wh), wh.as_of, B.broadcast_bytes(wh))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fact.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
