"""Surrogate keys and row numbering that scale past one partition.

A global ``row_number()`` without ``partitionBy`` moves every row into one
task. These helpers instead number rows per partition and add per-partition
offsets; only one count per partition reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... over all rows, dense and distinct, in no particular order.

    The rows are stored once with their place in their partition, so a
    recomputed task cannot move them; nothing is sorted or shuffled.
    """
    tagged = materialize(df.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}), "numbered")
    counts = dict(tagged.groupBy("_pid").count().collect())
    offsets = list(accumulate((counts.get(pid, 0) for pid in range(max(counts, default=0))), initial=start))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    row_in_part = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return tagged.withColumn(name, offset + row_in_part).drop("_pid", "_mid")


def assign_surrogate_keys(new: DataFrame, existing: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Existing ids keep their key; other ids get distinct keys above the largest one.

    Returns one row per distinct id of ``new`` with ``id_col``, ``key_col`` and
    ``is_new``. The keyed result should be stored before it is reused.
    """
    max_key = existing.agg(F.max(key_col).alias("m")).collect()[0]["m"] or 0
    ids = new.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    matched = ids.join(existing.select(id_col, key_col), id_col, "left")
    fresh = F.lit(max_key + 1) + F.monotonically_increasing_id()
    return matched.select(
        id_col,
        F.coalesce(F.col(key_col), fresh).alias(key_col),
        F.col(key_col).isNull().alias("is_new"),
    )
