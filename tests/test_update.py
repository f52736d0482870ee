"""Updating a stored warehouse: the tables are split so that the second run brings news."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import build as B
from shoplake.plans import facts as FX
from shoplake.plans import marts as M
from shoplake.plans import update as U
from shoplake.plans.changes import changed_orders
from shoplake.plans.warehouse import ORDER_TABLES, Warehouse

CUSTOMER_TABLES = ("customer_profiles", "customer_jobs", "customer_cards")
STAFF_TABLE = "staff_master"


@pytest.fixture(scope="module")
def runs(spark, sf_dir, tmp_path_factory):
    """A first run without late rows and some customers, and a second one without one staff member."""
    root = str(tmp_path_factory.mktemp("wh"))

    def early(table):
        rows = spark.read.parquet(f"{sf_dir}/{table}.parquet")
        if table in ORDER_TABLES:
            return rows.where("loaded_at < timestamp_ntz '2023-07-01 00:00:00'")
        return rows.where("user_id not like '%7'") if table in CUSTOMER_TABLES else rows

    first = Warehouse(spark, sf_dir, root=root, as_of="2023-07-01", staging_reader=early)
    U.changed_orders(first)
    B.fact_orders(first)
    B.daily_sales(first)
    B.dashboard_summary(first)
    first.publish()
    gone = first.published("dim_staff").agg(F.min("staff_id")).first()[0]

    def late(table):
        rows = spark.read.parquet(f"{sf_dir}/{table}.parquet")
        return rows.where(~F.col("staff_id").rlike(f"^STAFF0*{gone}$")) if table == STAFF_TABLE else rows

    second = Warehouse(spark, sf_dir, root=root, as_of="2024-01-01", staging_reader=late)
    U.update_stored_layers(second, U.changed_orders(second))
    return first, second, gone


def test_an_update_equals_a_full_load(spark, sf_dir, runs, tmp_path):
    full = B.fact_orders(Warehouse(spark, sf_dir, root=str(tmp_path)))
    columns = [c for c in FX.FACT_ORDER_COLUMNS if c != "updated_at"]
    want, got = full.select(*columns), B.fact_orders(runs[1]).select(*columns)
    assert want.count() > runs[0].published("fact_orders").count()
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def same_rows(got, want):
    return want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_daily_marts_after_an_update_equal_full_ones(runs):
    second = runs[1]
    fact, calendar = B.fact_orders(second), B.dim_date(second)
    for name, full in (("daily_sales", M.daily_sales(fact, calendar)),
                       ("dashboard_summary", M.dashboard_summary(fact, calendar, B.fact_campaign_performance(second)))):
        assert same_rows(second._stored[name], full)


def test_a_small_update_writes_only_the_months_it_touches(spark, tmp_path):
    # made-up orders: 1 moves from January to March, 2 vanishes and leaves its month empty, 3 and 4 stay
    row = "order_id string, order_date_key int, net_amount decimal(10,2)"
    old = spark.createDataFrame([("1", 20230105, None), ("2", 20230207, None), ("3", 20230302, None), ("4", 20230409, None),
                                 ("5", None, None), ("6", 20230106, None)], row)
    first = Warehouse(spark, "unused", root=str(tmp_path))
    first.store_parts("fact_orders", old, B.ORDER_MONTH)
    first.publish()

    second = Warehouse(spark, "unused", root=str(tmp_path))
    touched = spark.createDataFrame([("1",), ("2",)], "order_id string")
    days = U.replace_orders(second, touched, spark.createDataFrame([("1", 20230301, None)], row))
    assert {r[0] for r in days.collect()} == {20230105, 20230207, 20230301}
    assert second.written_parts("fact_orders") == {
        "stored_part=202301": 2, "stored_part=202303": 2, "stored_part=202304": 1, "stored_part=0": 1}
    assert {(r[0], r[1]) for r in B.fact_orders(second).collect()} == {
        ("1", 20230301), ("3", 20230302), ("4", 20230409), ("5", None), ("6", 20230106)}
    assert {r["order_id"] for r in U.orders_on(second, days).collect()} == {"1"}
    assert all("stored_part=202301" in f or "stored_part=202303" in f for f in U.orders_on(second, days).inputFiles() if "fact_orders" in f)
    with pytest.raises(ValueError, match="published"):
        second.previous("fact_orders")
    assert first.published("fact_orders").count() == 6  # readers keep the old parts until the update is published

    second.publish()
    third = Warehouse(spark, "unused", root=str(tmp_path))
    everything = third.published("fact_orders").select("order_id")
    U.replace_orders(third, everything, old.limit(0))
    third.publish()
    assert first.published("fact_orders").count() == 0 and first.published("fact_orders").columns == old.columns


def test_dimensions_keep_keys_and_vanished_members(runs):
    first, second, gone = runs
    for entity in U.ENTITIES:
        old, new = first.published(f"dim_{entity}"), second._stored[f"dim_{entity}"]
        key, ident = f"{entity}_key", f"{entity}_id"
        assert old.select(key, ident, "created_at").exceptAll(new.select(key, ident, "created_at")).count() == 0
        assert new.select(key).distinct().count() == new.select(ident).distinct().count() == new.count()
    assert second._stored["dim_staff"].where(F.col("staff_id") == gone).count() == 1
    assert second._stored["dim_customer"].count() > first.published("dim_customer").count()


def test_readers_keep_the_last_published_run(runs):
    first, second, _ = runs
    before = second.published("fact_orders").count()
    assert before == first._stored["fact_orders"].count() < second._stored["fact_orders"].count()
    second.publish()
    assert first.published("fact_orders").count() == second._stored["fact_orders"].count()


def test_restated_days(spark):
    schema = "full_date string, daily_orders long, daily_revenue decimal(24,2)"
    before = spark.createDataFrame([("a", 1, None), ("b", 1, None), ("c", 1, None)], schema)
    after = spark.createDataFrame([("a", 1, None), ("b", 2, None), ("d", 1, None)], schema)
    assert {r["full_date"]: r["is_restated"] for r in U.restated_days(before, after).collect()} == {
        "a": False, "b": True, "c": True, "d": False}


def test_changed_orders_are_found_whatever_their_load_time(spark, tmp_path):
    # made-up batches: order 1 is corrected under its old load time, 2 loses a repeated row, 3 vanishes, 4 is new, 5 stays
    row = "order_id string, price int, loaded_at string"
    old = [("1", 5, "2023-01-01"), ("2", 5, "2023-01-02"), ("2", 5, "2023-01-02"), ("3", 5, "2023-02-01"), ("5", None, "2023-01-01")]
    new = [("1", 6, "2023-01-01"), ("2", 5, "2023-01-02"), ("5", None, "2023-01-01"), ("4", 1, "2022-12-01")]

    def run(rows):
        tables = {t: spark.createDataFrame(rows if t == "order_lines" else [], row).selectExpr(
            "order_id", "price", "cast(loaded_at as timestamp_ntz) loaded_at") for t in ORDER_TABLES}
        wh = Warehouse(spark, "unused", root=str(tmp_path), staging_reader=tables.get)
        found = sorted(r["order_id"] for r in changed_orders(wh).collect())
        wh.publish()
        return found

    assert run(old) == ["1", "2", "3", "5"]
    assert run(old) == []
    assert run(new) == ["1", "2", "3", "4"]
    assert run(new) == []
    assert run(old) == ["1", "2", "3", "4"]
