"""Cleansing jobs over staging tables: id parsing, quantities, arrivals, deliveries.

Each job reduces to distinct raw values with a (partially aggregated) count
before parsing, so regular expressions run once per distinct text rather
than once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, TimestampNTZType

from shoplake.functions.cleanse import arrival_date, clean_quantity, delivery_columns
from shoplake.functions.ids import PREFIXES, embedded_id, first_digits_id, strict_id
from shoplake.operators.cleanse import conform_to_schema, standardize
from shoplake.plans.facts import first_delay

PROFILE_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("registration_date", TimestampNTZType()),
    StructField("name", StringType()),
    StructField("street", StringType()),
    StructField("state", StringType()),
    StructField("country", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])


def parse_business_keys(headers, lines, assignments, transactions) -> DataFrame:
    raw = (headers.select(F.lit("user").alias("entity"), F.col("user_id").alias("raw_id"))
           .unionByName(lines.select(F.lit("product").alias("entity"), F.col("product_id").alias("raw_id")))
           .unionByName(assignments.select(F.lit("merchant").alias("entity"), F.col("merchant_id").alias("raw_id")))
           .unionByName(assignments.select(F.lit("staff").alias("entity"), F.col("staff_id").alias("raw_id")))
           .unionByName(transactions.select(F.lit("campaign").alias("entity"), F.col("campaign_id").alias("raw_id"))))
    counted = raw.where(F.col("raw_id").isNotNull()).groupBy("entity", "raw_id").agg(
        F.count(F.lit(1)).alias("occurrences"))
    entity = F.col("entity")

    def by_entity(rule):
        expr = F.when(entity == "campaign", first_digits_id("raw_id"))
        for name in ("user", "product", "merchant", "staff"):
            expr = expr.when(entity == name, rule("raw_id", PREFIXES[name]))
        return expr

    return counted.select("entity", "raw_id", by_entity(strict_id).alias("strict_id"),
                          by_entity(embedded_id).alias("embedded_id"), "occurrences")


def clean_quantities(lines: DataFrame) -> DataFrame:
    counted = lines.groupBy("quantity").agg(F.count(F.lit(1)).alias("line_count"))
    return counted.select("quantity", clean_quantity("quantity").alias("quantity_value"), "line_count")


def resolve_arrival_dates(headers: DataFrame) -> DataFrame:
    counted = headers.groupBy("transaction_date", "estimated_arrival").agg(F.count(F.lit(1)).alias("header_rows"))
    return counted.select("transaction_date", "estimated_arrival",
                          arrival_date("estimated_arrival", "transaction_date").alias("arrival_date"),
                          "header_rows")


def classify_deliveries(headers: DataFrame, delays: DataFrame) -> DataFrame:
    orders = headers.select("order_id").distinct()
    joined = orders.join(first_delay(delays), "order_id", "left")
    d = F.coalesce(F.col("dly_delay_in_days"), F.lit(0)).cast("int")
    cols = delivery_columns("dly_delay_in_days")
    return joined.select("order_id", d.alias("delay_days"), cols["delivery_status"].alias("delivery_status"),
                         cols["processing_time_hours"].alias("processing_time_hours"),
                         cols["on_time_delivery"].alias("on_time_delivery"),
                         cols["logistics_provider"].alias("logistics_provider"))


def standardize_transactions(transactions: DataFrame) -> DataFrame:
    return standardize(transactions.drop("unnamed_0", "loaded_at"))


def conform_profiles(profiles: DataFrame) -> DataFrame:
    return conform_to_schema(profiles, PROFILE_SCHEMA)
