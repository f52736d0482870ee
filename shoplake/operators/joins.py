"""Joins to lookup tables with a size-checked broadcast.

A lookup side is broadcast only when Catalyst's size estimate for it (file
sizes of the scanned tables, carried through the plan) is under the limit;
otherwise Spark plans an ordinary shuffle join, with AQE's skew handling.
The estimate costs no job. It overstates filtered or aggregated sides but
counts compressed files, which take several times more room in memory, so a
side must fit the limit :data:`EXPANSION` times over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
EXPANSION = 4  # memory taken by a byte of compressed Parquet, roughly


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's estimate of ``df``'s size in bytes, from the sizes of its files."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    size = stats.sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    return estimated_bytes(df) * EXPANSION <= max_bytes


def lookup_join(left: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``left`` joined to ``lookup``, broadcasting the lookup when its estimate fits ``max_bytes``."""
    right = F.broadcast(lookup) if max_bytes > 0 and fits_broadcast(lookup, max_bytes) else lookup
    return left.join(right, on, how)
