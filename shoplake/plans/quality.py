"""Data-quality checks, profiling and load summaries.

Checks return rows of ``(check_name, table_name, column_name, severity,
affected_rows, passed)``, passing checks included. Each table is scanned by
one aggregate per check family; only the one-row results are combined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.ids import first_digits_id
from shoplake.functions.numeric import round_percent
from shoplake.operators.joins import lookup_join

CRITICAL, HIGH, MEDIUM, LOW = "CRITICAL", "HIGH", "MEDIUM", "LOW"
SEVERITIES = [CRITICAL, HIGH, MEDIUM, LOW]

CHECK_COLUMNS = ["check_name", "table_name", "column_name", "severity", "affected_rows", "passed"]


class QualityGateError(RuntimeError):
    """A critical quality check failed."""


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------------ counts
def tagged_union(tables: dict[str, DataFrame], column: str | None = None) -> DataFrame:
    """All tables' rows as (table_name[, value]) in one relation, so a family of checks shuffles once."""
    parts = []
    for name, df in tables.items():
        cols = [F.lit(name).alias("table_name")]
        if column is not None:
            cols.append(F.col(column).cast("string").alias("v"))
        parts.append(df.select(*cols))
    return union_all(parts)


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table from one aggregate over the tagged union; empty tables count 0."""
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    counts = tagged_union(tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = table_sizes(tables)
    # one row per table: ranking them in one partition is bounded by the table count
    w = Window.orderBy(F.col("row_count").desc(), F.col("table_name"))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "table_name", "row_count")


def check_min_rows(spark, tables: dict[str, DataFrame | None], min_rows: int = 1,
                   critical_tables=("product_catalog",)) -> DataFrame:
    """``tables`` maps each required name to its DataFrame, or None when it does not exist."""
    present = {n: df for n, df in tables.items() if df is not None}
    rules = spark.createDataFrame(
        [(n, df is not None, n in critical_tables) for n, df in tables.items()],
        "table_name string, exists boolean, critical boolean")
    sizes = table_sizes(present) if present else spark.createDataFrame([], "table_name string, row_count bigint")
    rows = rules.join(sizes, "table_name", "left")
    n = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    severity = F.when(~F.col("exists") | F.col("critical"), CRITICAL).otherwise(MEDIUM)
    return rows.select(F.lit("min_rows").alias("check_name"), "table_name",
                       F.lit(None).cast("string").alias("column_name"), severity.alias("severity"),
                       n.alias("affected_rows"), (F.col("exists") & (n >= min_rows)).alias("passed"))


NULL_CHECKED = ["customer_key", "product_key", "merchant_key", "staff_key", "campaign_key",
                "order_date_key", "estimated_arrival_key", "quantity", "net_amount", "delivery_status"]


def check_nulls(fact: DataFrame, columns=NULL_CHECKED, table: str = "fact_orders") -> DataFrame:
    """Null counts of every checked column from one aggregate over the fact."""
    counts = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "affected_rows")
    return stacked.select(
        F.lit("null_check").alias("check_name"), F.lit(table).alias("table_name"), "column_name",
        F.when(F.col("column_name").endswith("_key"), CRITICAL).otherwise(HIGH).alias("severity"),
        F.col("affected_rows").cast("bigint").alias("affected_rows"),
        (F.col("affected_rows") == 0).alias("passed"))


DUPLICATE_CHECKED = [
    ("order_headers", "order_id"), ("order_assignments", "order_id"), ("delivery_delays", "order_id"),
    ("campaign_transactions", "order_id"), ("customer_profiles", "user_id"), ("product_catalog", "product_id"),
    ("merchant_master", "merchant_id"), ("staff_master", "staff_id"), ("campaign_master", "campaign_id"),
]


def check_duplicate_keys(source, pairs=None) -> DataFrame:
    """Repeated raw keys per (table, column), all pairs from one grouped pass over their union."""
    pairs = pairs or DUPLICATE_CHECKED
    parts = [source(t).select(F.lit(t).alias("table_name"), F.lit(k).alias("column_name"),
                              F.col(k).cast("string").alias("v")) for t, k in pairs]
    keys = union_all(parts).where(F.col("v").isNotNull())
    per_key = keys.groupBy("table_name", "column_name", "v").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    per_pair = per_key.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("repeated_keys"), F.sum(F.col("n") - 1).alias("surplus"))
    spark = keys.sparkSession
    listed = spark.createDataFrame(list(pairs), "table_name string, column_name string")
    rows = listed.join(per_pair, ["table_name", "column_name"], "left")
    affected = F.coalesce(F.col("surplus"), F.lit(0)).cast("bigint")
    return rows.select(F.lit("duplicate_keys").alias("check_name"), "table_name", "column_name",
                       F.lit(HIGH).alias("severity"),
                       F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("bigint").alias("repeated_keys"),
                       affected.alias("affected_rows"), (affected == 0).alias("passed"))


def fact_orphans(fact: DataFrame, targets: dict[str, DataFrame], max_bytes: int) -> DataFrame:
    """Per column of ``targets``, fact rows whose value is not among the target's keys, from one pass over the fact."""
    rows = fact.select(*targets)
    for name, keys in targets.items():
        rows = lookup_join(rows, keys.distinct().withColumn(f"_{name}", F.lit(True)), name, "left", max_bytes)
    missing = rows.agg(*[F.count_if(F.col(name).isNotNull() & F.col(f"_{name}").isNull()).alias(name) for name in targets])
    counts = missing.unpivot([], list(targets), "column_name", "affected_rows")
    return counts.select(
        F.lit("foreign_key").alias("check_name"), F.lit("fact_orders").alias("table_name"), "column_name",
        F.lit(CRITICAL).alias("severity"), "affected_rows", (F.col("affected_rows") == 0).alias("passed"))


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame], dim_date: DataFrame, source,
                       max_bytes: int) -> DataFrame:
    targets = {f"{entity}_id": dims[entity].where(F.col("is_current")).select(f"{entity}_id")
               for entity in ("customer", "product", "merchant", "staff", "campaign")}
    for col in ("order_date_key", "estimated_arrival_key"):
        targets[col] = dim_date.select(F.col("date_key").alias(col))
    return union_all([fact_orphans(fact, targets, max_bytes), staging_orphans(source)])


ORDER_ID_TABLES = ("order_lines", "order_assignments", "delivery_delays", "campaign_transactions")


def staging_orphans(source, tables=ORDER_ID_TABLES) -> DataFrame:
    """Order ids of staging tables with no header, from one anti join over their union."""
    refs = union_all([source(t).select(F.lit(t).alias("table_name"), "order_id") for t in tables]) \
        .where(F.col("order_id").isNotNull())
    headers = source("order_headers").select("order_id").where(F.col("order_id").isNotNull()).distinct()
    missing = refs.join(headers, "order_id", "left_anti").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"))
    listed = refs.sparkSession.createDataFrame([(t,) for t in tables], "table_name string")
    rows = listed.join(missing, "table_name", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return rows.select(F.lit("foreign_key").alias("check_name"), "table_name",
                       F.lit("order_id").alias("column_name"), F.lit(CRITICAL).alias("severity"),
                       n.alias("affected_rows"), (n == 0).alias("passed"))


def check_business_rules(fact: DataFrame, as_of) -> DataFrame:
    day = F.lit(as_of).cast("date")
    order_day = F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd")
    counts = fact.agg(
        F.count_if(F.col("net_amount") < 0).alias("negative_amount"),
        F.count_if(order_day > day).alias("future_order"),
        F.count_if(F.col("quantity") <= 0).alias("invalid_quantity"),
    )
    rules = [("negative_amount", "net_amount", HIGH), ("future_order", "order_date_key", MEDIUM),
             ("invalid_quantity", "quantity", HIGH)]
    return union_all([counts.select(
        F.lit(name).alias("check_name"), F.lit("fact_orders").alias("table_name"), F.lit(col).alias("column_name"),
        F.lit(sev).alias("severity"), F.col(name).cast("bigint").alias("affected_rows"),
        (F.col(name) == 0).alias("passed")) for name, col, sev in rules])


def quality_report(checks: DataFrame) -> DataFrame:
    """Checks grouped by severity (all four present); the run fails only on a failed CRITICAL check."""
    spark = checks.sparkSession
    levels = spark.createDataFrame([(s,) for s in SEVERITIES], "severity string")
    per = checks.groupBy("severity").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
        F.sum(F.when(~F.col("passed"), F.col("affected_rows")).otherwise(0)).alias("affected_rows"))
    verdict = checks.agg(F.count_if((F.col("severity") == CRITICAL) & ~F.col("passed")).alias("critical_failed"))
    out = levels.join(per, "severity", "left").crossJoin(F.broadcast(verdict))
    return out.select(
        "severity",
        F.coalesce("checks", F.lit(0)).cast("bigint").alias("checks"),
        F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks"),
        F.coalesce("affected_rows", F.lit(0)).cast("bigint").alias("affected_rows"),
        (F.col("critical_failed") == 0).alias("run_passed"))


def issues_to_record(checks: DataFrame, detected_at) -> DataFrame:
    """Failed checks as rows of the issues table."""
    failed = checks.where(~F.col("passed"))
    return failed.select(
        "table_name", F.col("check_name").alias("issue_type"),
        F.concat_ws(" ", F.col("severity"), F.coalesce(F.col("column_name"), F.lit("")),
                    F.lit("failed")).alias("issue_description"),
        F.col("affected_rows").cast("bigint").alias("affected_rows"),
        F.lit(detected_at).cast("timestamp_ntz").alias("detected_at"))


def enforce(report_rows: list) -> None:
    """Raise :class:`QualityGateError` when the collected report says the run failed."""
    if report_rows and not report_rows[0]["run_passed"]:
        bad = [r for r in report_rows if r["severity"] == CRITICAL]
        raise QualityGateError(f"critical quality checks failed: {bad}")


# --------------------------------------------------------------- profiling
def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Per column: type, nulls, distinct values (null counts as one) and repeats; plus duplicate rows.

    Distinct values are counted by unpivoting to (column, value) pairs and
    grouping them, which Spark combines on the map side.
    """
    cols = df.columns
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])).alias("p")).select("p.*")
    per_value = values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("nulls"),
        F.count(F.lit(1)).alias("distinct_values"))
    dup = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    names = df.sparkSession.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields],
                                            "column_name string, data_type string")
    per_col = names.join(counts, "column_name", "left").fillna(0, ["rows", "nulls", "distinct_values"])
    out = per_col.crossJoin(F.broadcast(dup))
    dv = F.col("distinct_values")
    return out.select(
        F.lit(name).alias("table_name"), "column_name", "data_type", F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"), dv.cast("bigint").alias("distinct_values"),
        (F.col("rows") - dv).cast("bigint").alias("repeats"),
        ((F.col("nulls") > 0) | ((F.col("rows") - dv) > F.col("rows") * 0.1)).alias("flagged"),
        "duplicate_rows")


def top_repeated_keys(df: DataFrame, table: str, column: str, k: int = 10) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value")).agg(
        F.count(F.lit(1)).alias("row_count"))
    total = counts.agg(F.sum("row_count").alias("non_null"))
    order = [F.col("row_count").desc(), F.col("key_value").asc()]
    top = counts.orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.crossJoin(F.broadcast(total)).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rank", "key_value", "row_count",
        (F.col("row_count") / F.col("non_null")).alias("share"))


def audit_id_patterns(transactions: DataFrame, master: DataFrame, max_bytes: int) -> DataFrame:
    t = transactions.where(F.col("campaign_id").isNotNull()).groupBy(F.col("campaign_id").alias("raw_id")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit("transactions"))
    m = master.where(F.col("campaign_id").isNotNull()).groupBy(F.col("campaign_id").alias("raw_id")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit("master"))
    known = master.select(F.col("campaign_id").alias("raw_id")).distinct().withColumn("in_master", F.lit(True))
    rows = lookup_join(t.unionByName(m), known, "raw_id", "left", max_bytes)
    return rows.select(
        "source", "raw_id", F.col("raw_id").rlike(r"\ACAMPAIGN[0-9]+\z").alias("matches_pattern"),
        first_digits_id("raw_id").alias("extracted"),
        F.coalesce("in_master", F.lit(False)).alias("in_master"), "rows")


# --------------------------------------------------------------- summaries
def dimension_load_summary(dims: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    frames = [df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("is_current")).alias("current_rows"))
              .select(F.lit(name).alias("dimension"), "total_rows", "current_rows",
                      F.lit(None).cast("date").alias("first_day"), F.lit(None).cast("date").alias("last_day"))
              for name, df in dims.items()]
    frames.append(dim_date.agg(F.count(F.lit(1)).alias("total_rows"), F.min("full_date").alias("first_day"),
                               F.max("full_date").alias("last_day"))
                  .select(F.lit("date").alias("dimension"), "total_rows", F.col("total_rows").alias("current_rows"),
                          "first_day", "last_day"))
    return union_all(frames)


def fact_load_summary(fact: DataFrame) -> DataFrame:
    """Size, reach and freshness of the order fact.

    Each distinct count scans its own column; one aggregate with all of them
    would multiply every row by their number before the shuffle.
    """
    s = fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("on_time_delivery")).alias("on_time_orders"),
        F.min("updated_at").alias("oldest_update"),
        F.max("updated_at").alias("newest_update"),
    )
    for column, name in {"order_id": "distinct_orders", "order_date_key": "distinct_dates",
                         "customer_id": "distinct_customers", "merchant_id": "distinct_merchants"}.items():
        s = s.crossJoin(fact.agg(F.countDistinct(column).alias(name)))
    return s.select("total_rows", "distinct_orders", "distinct_dates", "distinct_customers", "distinct_merchants",
                    "on_time_orders", round_percent("on_time_orders", "total_rows").alias("on_time_pct"),
                    "oldest_update", "newest_update")


def warehouse_metrics(dims: dict[str, DataFrame], fact: DataFrame, as_of) -> DataFrame:
    day = F.lit(as_of).cast("date")
    c = dims["customer"].agg(F.count(F.lit(1)).alias("total_customers"),
                             F.count_if(F.col("is_current")).alias("active_customers"))
    p = dims["product"].agg(F.count(F.lit(1)).alias("total_products"))
    m = dims["merchant"].agg(F.count(F.lit(1)).alias("total_merchants"))
    f = fact.agg(F.count(F.lit(1)).alias("total_orders"),
                 F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(30,2)").alias("total_revenue"),
                 F.count_if(F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd") == day).alias("orders_on_day"))
    return c.crossJoin(p).crossJoin(m).crossJoin(f)


def campaign_flow_audit(transactions, master, dim_campaign, campaign_fact, fact) -> DataFrame:
    cur = dim_campaign.where(F.col("is_current"))
    stages = [
        ("raw_transactions", transactions.agg(F.count(F.lit(1)))),
        ("raw_with_campaign_digits", transactions.agg(F.count_if(F.col("campaign_id").rlike("[0-9]")))),
        ("master_campaigns", master.agg(F.count(F.lit(1)))),
        ("current_campaigns", cur.agg(F.count(F.lit(1)))),
        ("unknown_campaigns", cur.agg(F.count_if(F.col("campaign_name") == "Unknown Campaign"))),
        ("campaign_fact_rows", campaign_fact.agg(F.count(F.lit(1)))),
        ("campaign_fact_with_key", campaign_fact.agg(F.count(F.col("campaign_id")))),
        ("orders_with_campaign", fact.agg(F.count(F.col("campaign_id")))),
        ("campaign_fact_orders_in_fact", campaign_fact.select("order_id").distinct()
         .join(fact.select("order_id"), "order_id", "left_semi").agg(F.count(F.lit(1)))),
    ]
    return union_all([df.select(F.lit(name).alias("stage"), F.col(df.columns[0]).cast("bigint").alias("value"))
                      for name, df in stages])


def reconcile_layers(headers, transactions, fact, campaign_fact, daily) -> DataFrame:
    dated = fact.where(F.col("order_date_key").isNotNull())
    d38 = "decimal(38,2)"
    src = headers.where(F.col("transaction_date").isNotNull()).agg(
        F.countDistinct("order_id").cast(d38).alias("orders"))
    f = fact.agg(F.count(F.lit(1)).cast(d38).alias("fact_rows"))
    fd = dated.agg(F.count(F.lit(1)).cast(d38).alias("dated"), F.sum("net_amount").cast(d38).alias("rev"),
                   F.sum("quantity").cast(d38).alias("qty"))
    ds = daily.agg(F.sum("daily_orders").cast(d38).alias("m_orders"), F.sum("daily_revenue").cast(d38).alias("m_rev"),
                   F.sum("daily_quantity_sold").cast(d38).alias("m_qty"))
    ct = transactions.agg(F.count(F.col("order_id")).cast(d38).alias("tx"))
    cf = campaign_fact.agg(F.count(F.lit(1)).cast(d38).alias("cf"))
    row = src.crossJoin(f).crossJoin(fd).crossJoin(ds).crossJoin(ct).crossJoin(cf)
    pairs = [("orders", "orders", "fact_rows"), ("dated_orders", "dated", "m_orders"),
             ("revenue", "rev", "m_rev"), ("quantity", "qty", "m_qty"), ("campaign_rows", "tx", "cf")]
    return union_all([row.select(
        F.lit(name).alias("comparison"),
        F.coalesce(F.col(a), F.lit(0)).cast(d38).alias("source_value"),
        F.coalesce(F.col(b), F.lit(0)).cast(d38).alias("target_value"))
        for name, a, b in pairs]).select(
        "comparison", "source_value", "target_value",
        (F.col("source_value") - F.col("target_value")).cast(d38).alias("difference"),
        (F.col("source_value") == F.col("target_value")).alias("matched"))


def check_volume_anomalies(daily: DataFrame, days: int = 28, z: float = 3.0) -> DataFrame:
    """Days far from the trailing mean; the daily mart has one row per calendar day at most."""
    day_no = F.datediff(F.col("full_date"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-days, -1)
    x = F.col("daily_orders").cast("double")
    n = F.count(x).over(w)
    mean = F.when(n >= 2, F.avg(x).over(w))
    sd = F.when(n >= 2, F.stddev_samp(x).over(w))
    out = daily.select("full_date", "daily_orders", mean.alias("trailing_mean"), sd.alias("trailing_std"))
    zs = F.when(F.col("trailing_std").isNotNull() & (F.col("trailing_std") != 0),
                (F.col("daily_orders") - F.col("trailing_mean")) / F.col("trailing_std"))
    return out.withColumn("z_score", zs).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z_score")) > z, F.lit(False)))


def check_dimension_history(dim: DataFrame, key: str = "customer_id", table: str = "dim_customer") -> DataFrame:
    per_key = dim.groupBy(key).agg(F.count_if(F.col("is_current")).alias("cur")).agg(
        F.count_if(F.col("cur") > 1).alias("multiple_current"))
    inverted = dim.agg(F.count_if(F.col("end_date") <= F.col("effective_date")).alias("inverted_validity"))
    nxt = F.lead("effective_date").over(Window.partitionBy(key).orderBy("effective_date", "end_date"))
    overlap = dim.select(F.col("end_date"), nxt.alias("nxt")).agg(
        F.count_if(F.col("nxt").isNotNull() & (F.col("nxt") < F.col("end_date"))).alias("overlapping_validity"))
    row = per_key.crossJoin(inverted).crossJoin(overlap)
    return union_all([row.select(
        F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
        F.lit(CRITICAL).alias("severity"), F.col(name).cast("bigint").alias("affected_rows"),
        (F.col(name) == 0).alias("passed"))
        for name in ("multiple_current", "inverted_validity", "overlapping_validity")])
