"""Stored layers across runs, and values that the fact cannot hold. All rows are made up."""

import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.plans import build as B
from shoplake.plans import jobs as J
from shoplake.plans import quality as Q
from shoplake.plans.warehouse import Warehouse
from shoplake.streaming import ingest as I


def test_a_reopened_warehouse_continues_its_versions(spark, tmp_path):
    first = Warehouse(spark, "unused", root=f"{tmp_path}/wh")
    first.store("t", spark.range(3))
    again = Warehouse(spark, "unused", root=f"{tmp_path}/wh")
    assert again.previous("t").count() == 3 and again.previous("other") is None
    before = again.previous("t")
    again.store("t", before.union(spark.range(4)))
    assert before.count() == 3 and Warehouse(spark, "unused", root=f"{tmp_path}/wh").previous("t").count() == 7


def test_a_version_that_fails_its_check_never_becomes_current(spark, tmp_path):
    wh = Warehouse(spark, "unused", root=f"{tmp_path}/wh")
    wh.store("t", spark.range(3))

    def refuse():
        raise ValueError("no")
    with pytest.raises(ValueError):
        wh.store("t", spark.range(9), check=refuse)
    assert wh.previous("t").count() == 3


def test_issues_of_every_run_are_kept(spark, tmp_path):
    checks = spark.createDataFrame([("nulls", "t", "c", "HIGH", 3_000_000_000, False)],
                                   "check_name string, table_name string, column_name string, severity string, affected_rows long, passed boolean")
    for month in ("2023-09-01", "2023-10-01", "2023-10-01"):
        J.record_issues(Warehouse(spark, "unused", root=f"{tmp_path}/wh", as_of=month), checks)
    kept = Warehouse(spark, "unused", root=f"{tmp_path}/wh").previous("data_quality_issues").collect()
    assert [r["affected_rows"] for r in kept] == [3_000_000_000] * 2
    assert Q.SEVERITIES


def test_ledger_keeps_earlier_months(spark, sf_dir, tmp_path):
    counts = []
    for month in ("2023-09-01", "2023-10-01"):
        wh = Warehouse(spark, sf_dir, root=f"{tmp_path}/wh", as_of=month)
        wh.campaign_costs = spark.createDataFrame([], "campaign_name string, campaign_cost decimal(14,2)")
        counts.append(B.campaign_cost_ledger(wh).count())
    assert counts[1] == 2 * counts[0] > 0


def test_a_load_follows_the_staging_tables(spark, sf_dir, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    for name in os.listdir(sf_dir):
        if name != "order_headers.parquet":
            (staging / name).symlink_to(os.path.join(sf_dir, name))
    headers = spark.read.parquet(f"{sf_dir}/order_headers.parquet").where("transaction_date is not null")
    for n in (200, 10):
        target = f"{tmp_path}/headers{n}"
        headers.dropDuplicates(["order_id"]).limit(n).write.parquet(target)
        (staging / "order_headers.parquet").unlink(missing_ok=True)
        (staging / "order_headers.parquet").symlink_to(target)
        assert J.load_fact_orders(spark, str(staging)).count() == n


@pytest.mark.parametrize("quantity, price", [("2000000000", "0.01"), ("1500000000", "900.00")])
def test_too_large_an_order_is_set_aside(spark, sf_dir, tmp_path, quantity, price):
    wh = Warehouse(spark, sf_dir, root=f"{tmp_path}/wh")
    dated = wh.source("order_headers").where("transaction_date is not null")
    order = dated.first()["order_id"]
    lines = wh.source("order_lines")
    line = spark.createDataFrame([(order, quantity, price)] * 2, "order_id string, quantity string, price string")
    big = lines.limit(0).unionByName(line.selectExpr("order_id", "quantity", "cast(price as decimal(10,2)) price"), allowMissingColumns=True)
    source = wh.source
    wh.source = lambda t: big if t == "order_lines" else source(t)
    fact = B.fact_orders(wh)
    assert fact.where(F.col("order_id") == order).count() == 0 and wh.reports["fact_orders"]["orders_set_aside"] == 1
    assert fact.count() == dated.select("order_id").distinct().count() - 1  # it stops no other order
    total = 2 * int(quantity)
    assert [tuple(r) for r in wh.previous("fact_orders_rejects").collect()] == [(order, total, total * Decimal(price))]


def test_new_files_with_old_timestamps_are_loaded(spark, tmp_path):
    for i, age in enumerate((0, 30)):
        spark.range(i, i + 1).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        for name in os.listdir(tmp_path / "in"):
            if name.startswith("part-") and age:
                os.utime(tmp_path / "in" / name, (time.time() - age * 86400,) * 2) if os.path.getmtime(tmp_path / "in" / name) > mark else None
        I.ingest_new_files(spark, f"{tmp_path}/in", "id long", f"{tmp_path}/out", f"{tmp_path}/ckpt")
        mark = time.time()
        time.sleep(1.1)
    assert I.loaded_rows(spark, f"{tmp_path}/out", "id long").count() == 2
