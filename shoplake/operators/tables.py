"""Table maintenance on plain Parquet: batch appends, inserts, upserts.

Parquet has no MERGE, so each operation computes the next state of a table
as a DataFrame; the caller stores it as a new version (see
``Warehouse.store``). Batches are partitions of a table, replaced with
dynamic partition overwrite so that loading a batch twice replaces it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_batch(df: DataFrame, target: str, batch_id: str, batch_col: str = "batch_id") -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``target``, replacing that batch only."""
    (df.withColumn(batch_col, F.lit(batch_id))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(batch_col).parquet(target))


def read_batches(spark, target: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(target)


def insert_missing(target: DataFrame, source: DataFrame, key: list[str] | str) -> DataFrame:
    """``target`` unchanged plus ``source`` rows whose key it lacks."""
    keys = [key] if isinstance(key, str) else key
    fresh = source.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, key: list[str] | str) -> DataFrame:
    """Insert new keys, replace matched rows with the source's; never delete."""
    keys = [key] if isinstance(key, str) else key
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_changed(target: DataFrame, source: DataFrame, key: str, watch: list[str],
                   frozen: list[str], stamp_col: str, stamp) -> DataFrame:
    """Upsert that rewrites a stored row only when a ``watch`` column changed.

    A rewritten row takes every column from the source except ``frozen``
    ones, which keep their stored value, and gets ``stamp_col = stamp``. New
    keys are inserted; unchanged and unmatched stored rows stay as they are.
    """
    t, s = target.alias("t"), source.alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full")
    stored, incoming = F.col(f"t.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    changed = stored & incoming & reduce(
        lambda a, b: a | b, [~F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in watch])
    cols = []
    for c in target.columns:
        if c == stamp_col:
            value = F.when(~stored | changed, F.lit(stamp).cast(target.schema[c].dataType)).otherwise(F.col(f"t.{c}"))
        elif c in frozen:
            value = F.when(~stored, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            value = F.when(~stored | changed, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        cols.append(value.alias(c))
    return joined.select(*cols)


def add_columns(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """``df`` with the columns it lacks, filled with their default; columns it has stay as they are."""
    return df.withColumns({name: value for name, value in defaults.items() if name not in df.columns})


def update_from(target: DataFrame, source: DataFrame, key: list[str] | str,
                assignments: dict[str, str]) -> DataFrame:
    """Set target columns from the matching source row; rows without a match are unchanged.

    ``assignments`` maps target column -> source column. A match marker, not
    ``coalesce``, decides, so a null in the source overwrites the target.
    The source must hold at most one row per key (deduplicate it first).
    Nothing is inserted.
    """
    keys = [key] if isinstance(key, str) else key
    src = source.select(*keys, *[F.col(s).alias(f"_new_{t}") for t, s in assignments.items()],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, keys, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in assignments
                           else F.col(c) for c in target.columns])
