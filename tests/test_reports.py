"""Reports over small rows made up for the tests, and against plain loops over the tables."""

import datetime as dt

from pyspark.sql import functions as SF

from shoplake.plans import facts as F
from shoplake.plans.measures import mart_scorecard
from shoplake.plans.roas import channel_roas


def test_operations_fact_takes_the_newest_state(spark):
    day = dt.datetime(2023, 5, 1)
    headers = spark.createDataFrame([("A", "U", "x", dt.date(2023, 5, 1)), ("B", "U", "x", dt.date(2023, 5, 1)), ("C", "U", "x", None)],
                                    "order_id string, user_id string, estimated_arrival string, transaction_date date")
    operations = spark.createDataFrame(
        [("A", " DELIVERED", "Fast", "WH001", 40, day + dt.timedelta(2)), ("A", "in_transit", "Fast", "WH001", 90, day),
         ("A", "in_transit", "Fast", "WH001", 90, day), ("C", "pending", None, None, 1, day), ("D", "pending", None, None, 1, day)],
        "order_id string, delivery_status string, logistics_provider string, warehouse string, processing_time int, loaded_at timestamp_ntz")
    assert sorted(map(tuple, F.fact_operations(operations, headers).collect())) == [
        ("A", 20230501, "Delivered", "Fast", "WH001", 40, True), ("B", 20230501, None, None, None, None, None)]


def test_scorecard_adds_up_the_marts(spark):
    daily = spark.createDataFrame([(10.0, 1, 10.0), (30.0, 3, 20.0)], "daily_revenue double, daily_orders long, avg_order_value double")
    segments = spark.createDataFrame([(2,), (3,)], "customer_count long")
    merchants = spark.createDataFrame([(10.0, 50.0), (30.0, 100.0)], "total_revenue double, on_time_delivery_rate double")
    campaigns = spark.createDataFrame([(5.0, 20.0), (7.0, 40.0)], "total_revenue double, avail_rate double")
    assert tuple(mart_scorecard(daily, segments, merchants, campaigns).first()) == (40, 4, 5, 2, 12, 15.0, 20.0, 75.0, 30.0)


def test_channels_share_a_campaigns_revenue_by_spend(spark):
    one, two = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    monthly = spark.createDataFrame([(one, "X", 300.0), (two, "X", 50.0)], "month_year date, campaign_name string, monthly_revenue double")
    entries = spark.createDataFrame(
        [("X", dt.date(2023, 1, 5), "email", 10.0), ("X", dt.date(2023, 1, 9), None, 40.0), ("X", dt.date(2023, 1, 9), None, -20.0),
         ("X", two, "email", -5.0), ("X", None, "email", 99.0), ("Y", one, "email", 10.0)],
        "campaign_name string, cost_date date, cost_category string, cost_amount double").withColumn("cost_amount", SF.col("cost_amount").cast("decimal(12,2)"))
    got = {r["channel"]: (float(r["total_spend"]), round(r["attributed_revenue"], 6), round(r["roas"], 6)) for r in channel_roas(monthly, entries).collect()}
    assert got == {"email": (20, 100, 5), None: (20, 200, 10)}
