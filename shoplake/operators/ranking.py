"""Global ranks and running totals without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` sorts every row in one task.
Here the rows are range-partitioned on the sort key (Spark samples the key
to pick balanced boundaries, so even a value shared by many rows is split by
the tie-breaking columns), checkpointed so the partitioning is fixed, ranked
within each range, and shifted by the counts and sums of the ranges before
it. Only one count and one sum per range reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                value: str | None = None, running_col: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank over ``order`` (a total order) and optionally a running sum of ``value``."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(n_parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    aggs = [F.count(F.lit(1)).alias("n")]
    if value is not None:
        aggs.append(F.sum(value).alias("s"))
    stats = {r["_range"]: r for r in parted.groupBy("_range").agg(*aggs).collect()}
    count_offsets, sum_offsets, seen_n, seen_s = [], [], 0, None
    for part in range(n_parts):
        count_offsets.append(seen_n)
        sum_offsets.append(seen_s)
        if part in stats:
            seen_n += stats[part]["n"]
            if value is not None and stats[part]["s"] is not None:
                seen_s = stats[part]["s"] if seen_s is None else seen_s + stats[part]["s"]
    w = Window.partitionBy("_range").orderBy(*order)
    idx = F.col("_range") + 1
    out = parted.withColumn(
        rank_col,
        F.row_number().over(w) + F.element_at(F.array(*[F.lit(o).cast("long") for o in count_offsets]), idx))
    if value is not None and running_col:
        value_type = df.schema[value].dataType.simpleString()
        offsets = F.array(*[F.lit(o).cast(value_type) for o in sum_offsets])
        # a range whose values so far are all null adds nothing to the running total
        running = F.coalesce(F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
        out = out.withColumn(running_col, F.coalesce(F.element_at(offsets, idx), F.lit(0)) + running)
    return out.drop("_range")
