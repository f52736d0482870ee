"""Dimensions and facts against independent plain-SQL statements, on regular and odd data."""

import pytest

from shoplake.plans import build as B
from shoplake.plans.sql_statements import statement
from shoplake.plans.warehouse import Warehouse
from tests.compare import assert_same_rows, duck_connection

LAYERS = [
    ("dim_date", ()),
    ("dim_customer", ()),
    ("dim_product", ()),
    ("dim_merchant", ()),
    ("dim_staff", ()),
    ("dim_campaign", ()),
    ("fact_campaign_performance", ("campaign_key", "campaign_perf_key")),
]


@pytest.fixture(scope="module", params=["sf", "odd"])
def setup(request, spark, sf_dir, odd_dir):
    folder = sf_dir if request.param == "sf" else odd_dir
    return Warehouse(spark, folder), duck_connection(folder)


@pytest.mark.parametrize("name,ignore", LAYERS)
def test_layer_matches_sql(setup, name, ignore):
    wh, con = setup
    df = getattr(B, name)(wh)
    assert_same_rows(df, con, statement(name, wh.as_of), ignore=ignore)


def test_fact_orders_matches_sql(setup):
    wh, con = setup
    fact = B.fact_report(B.fact_orders(wh))
    assert_same_rows(fact, con, statement("fact_orders", wh.as_of))


def test_campaign_fact_keys_are_one_to_n(setup):
    wh, _ = setup
    keys = sorted(r[0] for r in B.fact_campaign_performance(wh).select("campaign_perf_key").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_dimension_keys_are_distinct(setup):
    wh, _ = setup
    for name, key in [("dim_customer", "customer_key"), ("dim_product", "product_key"),
                      ("dim_merchant", "merchant_key"), ("dim_staff", "staff_key"),
                      ("dim_campaign", "campaign_key")]:
        df = getattr(B, name)(wh)
        assert df.select(key).distinct().count() == df.count()
        ident = key.replace("_key", "_id")
        assert df.select(ident).distinct().count() == df.count()


MARTS = ["orders_with_dimensions", "daily_sales", "dashboard_summary", "customer_segments",
         "merchant_performance", "campaign_effectiveness"]


def test_daily_sales_gross_matches_sql(setup):
    wh, con = setup
    assert_same_rows(B.daily_sales_gross(wh, "2020-01-01"), con,
                     statement("daily_sales_gross", wh.as_of, since=__import__("datetime").date(2020, 1, 1)))
