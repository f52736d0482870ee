"""Dimension builds: calendar, customer, product, merchant, staff, campaign.

Every entity dimension is keyed by an integer parsed from the raw text id
(strict rule; first digits for campaigns), holds one current row per id and
carries the validity columns ``effective_date``, ``end_date``, ``is_current``,
``created_at`` and ``updated_at``. Surrogate keys are distinct bigints
assigned when the dimension is stored.

One-row-per-key choices are written as ``min(struct(...))`` aggregates rather
than ``row_number`` windows: they aggregate partially before the shuffle, so
a hot key is collapsed on the map side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.cleanse import CALENDAR_END, CALENDAR_START
from shoplake.functions.ids import PREFIXES, first_digits_id, has_digit, is_strict, strict_id

OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)
UNKNOWN_MERCHANT = "Unknown Merchant"
UNKNOWN_CAMPAIGN = "Unknown Campaign"
CAMPAIGN_TYPE = "Marketing"


def nulls_last(*cols) -> list[Column]:
    """Struct fields that order each column ascending with nulls last."""
    fields = []
    for c in cols:
        x = F.col(c) if isinstance(c, str) else c
        fields += [x.isNull(), x]
    return fields


def first_by_order(*cols) -> Column:
    """A struct whose ``min`` picks the row first by ``cols`` (ascending, nulls last)."""
    return F.struct(*nulls_last(*cols))


def with_validity(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    ts = F.lit(as_of).cast("timestamp_ntz")
    return df.withColumns(
        {
            "effective_date": ts,
            "end_date": F.lit(OPEN_END).cast("timestamp_ntz"),
            "is_current": F.lit(True),
            "created_at": ts,
            "updated_at": ts,
        }
    )


def with_surrogate_key(df: DataFrame, key: str, id_col: str | None = None) -> DataFrame:
    """A distinct bigint per row, placed first.

    A freshly built dimension has one row per integer business id, so that id
    is its key: distinct, stable across rebuilds, and free of any ordering.
    Without an id column the key is a per-partition counter, assigned in the
    stage that stores the table. Merges give later versions keys above the
    largest stored key.
    """
    value = F.col(id_col).cast("bigint") if id_col else F.monotonically_increasing_id()
    return df.select(value.alias(key), *df.columns)


# ------------------------------------------------------------------ calendar
def dim_date(spark, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day; ``day_of_week`` counts Sunday as 0; names are full words."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date")
    )
    d = F.col("full_date")
    dow = (F.dayofweek(d) - 1).cast("int")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


# ------------------------------------------------------------------ customer
def customer_rows(profiles: DataFrame, jobs: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per customer id from the three customer sources.

    The business rule is a full outer join of profiles and jobs on the raw
    user id, then of cards on the id of either, keeping per customer id the
    joined row first by (profile id, job id, card id, name, job title, job
    level). Duplicated users would make that join emit every pairing of
    their rows, so the same winner is computed without pairing anything:
    per raw id text, aggregate what each source offers, derive the best
    joined row from those aggregates, then pick the best text per id.
    """
    prefix = PREFIXES["user"]
    none = F.lit(None).cast("string")
    p = profiles.where(is_strict("user_id", prefix)).select(
        "user_id", F.lit(0).alias("src"), "name", none.alias("job_title"), none.alias("job_level"))
    j = jobs.where(is_strict("user_id", prefix)).select(
        "user_id", F.lit(1).alias("src"), "name", "job_title", "job_level")
    c = cards.where(is_strict("user_id", prefix)).select(
        "user_id", F.lit(2).alias("src"), "name", none.alias("job_title"), none.alias("job_level"))
    rows = (p.unionByName(j).unionByName(c)
            .withColumn("customer_id", strict_id("user_id", prefix))
            .where(F.col("customer_id").isNotNull()))

    src, name = F.col("src"), F.col("name")
    title = F.coalesce(F.col("job_title"), F.lit(""))
    level = F.coalesce(F.col("job_level"), F.lit(""))
    per_text = rows.groupBy("customer_id", "user_id").agg(
        F.max(src == 0).alias("has_p"),
        F.max(src == 1).alias("has_j"),
        F.max(src == 2).alias("has_c"),
        F.min(F.when(src == 0, name)).alias("p_name"),
        F.max((src == 0) & name.isNull()).alias("p_null_name"),
        F.min(F.when(src == 2, name)).alias("c_name"),
        F.max((src == 2) & name.isNull()).alias("c_null_name"),
        F.min(F.when(src == 1, F.struct(title.alias("t"), level.alias("l")))).alias("j_tl"),
        F.min(F.when(src == 1, F.struct(name.isNull().alias("n0"), name.alias("n"),
                                        title.alias("t"), level.alias("l")))).alias("j_row"),
    )

    tl_t = F.coalesce(F.col("j_tl.t"), F.lit(""))
    tl_l = F.coalesce(F.col("j_tl.l"), F.lit(""))

    def cand(name_col: Column, t: Column, lv: Column) -> Column:
        return F.struct(name_col.isNull().alias("n0"), name_col.alias("n"), t.alias("t"), lv.alias("l"))

    no_struct = F.lit(None).cast("struct<n0:boolean,n:string,t:string,l:string>")
    p_name_free = ~F.col("has_p") | F.col("p_null_name")  # a joined row whose profile name is null
    c_name_free = ~F.col("has_c") | F.col("c_null_name")
    from_profile = F.when(F.col("p_name").isNotNull(), cand(F.col("p_name"), tl_t, tl_l)).otherwise(no_struct)
    from_card = F.when(p_name_free & F.col("c_name").isNotNull(), cand(F.col("c_name"), tl_t, tl_l)).otherwise(no_struct)
    from_job = (
        F.when(p_name_free & c_name_free & F.col("has_j"), F.col("j_row"))
        .when(p_name_free & c_name_free, cand(F.lit(None).cast("string"), F.lit(""), F.lit("")))
        .otherwise(no_struct)
    )
    best = F.least(from_profile, from_card, from_job)
    rank = F.when(F.col("has_p"), 0).when(F.col("has_j"), 1).otherwise(2)
    per_id = per_text.groupBy("customer_id").agg(
        F.min(F.struct(rank.alias("r"), F.col("user_id").alias("u"), best.alias("b"))).alias("w"))
    return per_id.select(
        "customer_id",
        F.col("w.b.n").alias("name"),
        F.col("w.b.t").alias("job_title"),
        F.col("w.b.l").alias("job_level"),
    )


def dim_customer(profiles, jobs, cards, as_of) -> DataFrame:
    return with_validity(customer_rows(profiles, jobs, cards), as_of)


# ------------------------------------------------------------------- product
def dedupe_products(products: DataFrame) -> DataFrame:
    """One catalog row per strict product id: smallest raw id, then attributes, nulls last."""
    prefix = PREFIXES["product"]
    keyed = products.where(is_strict("product_id", prefix)).withColumn(
        "product_id_int", strict_id("product_id", prefix)).where(F.col("product_id_int").isNotNull())
    order = first_by_order("product_id", "product_name", "product_type", "price", "unnamed_0")
    picked = keyed.groupBy("product_id_int").agg(
        F.min(F.struct(order.alias("o"), F.struct("product_id", "product_name", "product_type", "price").alias("v"))).alias("w"))
    return picked.select("product_id_int", "w.v.*")


def dim_product(products, as_of) -> DataFrame:
    rows = dedupe_products(products).select(
        F.col("product_id_int").alias("product_id"),
        "product_name",
        "product_type",
        F.col("price").cast("decimal(12,2)").alias("price"),
    )
    return with_validity(rows, as_of)


# ------------------------------------------------------------------ merchant
def dim_merchant(assignments: DataFrame, merchants: DataFrame, as_of, broadcast_bytes: int) -> DataFrame:
    """Merchants that appear on orders, named from the merchant list."""
    from shoplake.operators.joins import lookup_join

    prefix = PREFIXES["merchant"]
    seen = (assignments.where(is_strict("merchant_id", prefix))
            .select("merchant_id").distinct()
            .withColumn("id", strict_id("merchant_id", prefix))
            .where(F.col("id").isNotNull()))
    names = merchants.select("merchant_id", F.col("name").alias("master_name"))
    named = lookup_join(seen, names, "merchant_id", "left", broadcast_bytes)
    named = named.withColumn("merchant_name", F.coalesce("master_name", F.lit(UNKNOWN_MERCHANT)))
    picked = named.groupBy("id").agg(
        F.min(F.struct(F.col("merchant_id"), F.col("merchant_name"))).alias("w"))
    rows = picked.select(F.col("id").alias("merchant_id"), F.col("w.merchant_name").alias("merchant_name"))
    return with_validity(rows, as_of)


# --------------------------------------------------------------------- staff
def dim_staff(staff: DataFrame, as_of) -> DataFrame:
    prefix = PREFIXES["staff"]
    keyed = staff.where(is_strict("staff_id", prefix)).withColumn(
        "id", strict_id("staff_id", prefix)).where(F.col("id").isNotNull())
    picked = keyed.groupBy("id").agg(
        F.min(F.struct(first_by_order("staff_id", "name", "unnamed_0").alias("o"), F.col("name"))).alias("w"))
    rows = picked.select(
        F.col("id").alias("staff_id"),
        F.col("w.name").alias("staff_name"),
        F.lit(None).cast("string").alias("role"),
    )
    return with_validity(rows, as_of)


# ------------------------------------------------------------------ campaign
def dim_campaign(transactions: DataFrame, campaigns: DataFrame, as_of, broadcast_bytes: int) -> DataFrame:
    """Campaigns that appear in transactions, matched to the list on the raw id."""
    from shoplake.operators.joins import lookup_join

    seen = (transactions.where(has_digit("campaign_id"))
            .select("campaign_id").distinct()
            .withColumn("id", first_digits_id("campaign_id"))
            .where(F.col("id").isNotNull()))
    names = campaigns.select("campaign_id", F.col("campaign_name").alias("master_name"))
    named = lookup_join(seen, names, "campaign_id", "left", broadcast_bytes)
    picked = named.groupBy("id").agg(
        F.min(F.struct(first_by_order("campaign_id", "master_name").alias("o"), F.col("master_name"))).alias("w"))
    rows = picked.select(
        F.col("id").alias("campaign_id"),
        F.coalesce(F.col("w.master_name"), F.lit(UNKNOWN_CAMPAIGN)).alias("campaign_name"),
        F.lit(CAMPAIGN_TYPE).alias("campaign_type"),
        F.lit(None).cast("string").alias("campaign_description"),
        F.lit(None).cast("string").alias("discount"),
    )
    return with_validity(rows, as_of)


def current(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current"))
