"""Merging a new dimension snapshot into a stored dimension.

Type 1 overwrites current rows in place; type 2 keeps history by closing a
changed row and adding a new current version. Keys of existing members never
change; new members get keys above the largest stored key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_END = dt.datetime(9999, 12, 31)


def _new_keys(rows: DataFrame, dim: DataFrame, key_col: str) -> DataFrame:
    top = dim.agg(F.max(key_col).alias("m")).collect()[0]["m"] or 0
    return rows.withColumn(key_col, F.lit(top + 1) + F.monotonically_increasing_id())


def merge_type1(dim: DataFrame, snapshot: DataFrame, id_col: str, key_col: str, attrs: list[str],
                as_of) -> DataFrame:
    """Overwrite matched current rows (attributes, ``updated_at``); insert new ids; keep the rest."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    cur, old = dim.where(F.col("is_current")), dim.where(~F.col("is_current"))
    snap = snapshot.select(id_col, *[F.col(a).alias(f"new_{a}") for a in attrs], F.lit(True).alias("_hit"))
    matched = cur.join(snap, id_col, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = matched.select(
        *[F.when(hit, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in attrs
          else F.when(hit, ts).otherwise(F.col(c)).alias(c) if c == "updated_at"
          else F.col(c) for c in dim.columns])
    inserts = snapshot.join(dim.select(id_col), id_col, "left_anti").select(
        id_col, *attrs, ts.alias("effective_date"), F.lit(OPEN_END).cast("timestamp_ntz").alias("end_date"),
        F.lit(True).alias("is_current"), ts.alias("created_at"), ts.alias("updated_at"))
    inserts = _new_keys(inserts, dim, key_col).select(*dim.columns)
    return updated.unionByName(old).unionByName(inserts)


def merge_type2(dim: DataFrame, snapshot: DataFrame, id_col: str, key_col: str, attrs: list[str],
                as_of) -> DataFrame:
    """Close changed current rows at ``as_of`` and add new current versions; unchanged rows stay."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    cur, old = dim.where(F.col("is_current")), dim.where(~F.col("is_current"))
    snap = snapshot.select(id_col, *[F.col(a).alias(f"new_{a}") for a in attrs]).withColumn("_in", F.lit(True))
    j = cur.join(snap, id_col, "left")
    changed = F.coalesce(F.col("_in"), F.lit(False)) & reduce(
        lambda a, b: a | b, [~F.col(a).eqNullSafe(F.col(f"new_{a}")) for a in attrs])
    j = j.withColumn("_changed", changed)
    kept_or_closed = j.select(*[
        F.when(F.col("_changed"), ts).otherwise(F.col(c)).alias(c) if c == "end_date"
        else F.when(F.col("_changed"), F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
        else F.when(F.col("_changed"), ts).otherwise(F.col(c)).alias(c) if c == "updated_at"
        else F.col(c) for c in dim.columns])
    versions = j.where(F.col("_changed")).select(id_col, *[F.col(f"new_{a}").alias(a) for a in attrs])
    fresh = snapshot.join(dim.select(id_col), id_col, "left_anti").select(id_col, *attrs)
    new_rows = versions.unionByName(fresh).select(
        id_col, *attrs, ts.alias("effective_date"), F.lit(OPEN_END).cast("timestamp_ntz").alias("end_date"),
        F.lit(True).alias("is_current"), ts.alias("created_at"), ts.alias("updated_at"))
    new_rows = _new_keys(new_rows, dim, key_col).select(*dim.columns)
    return kept_or_closed.unionByName(old).unionByName(new_rows)
