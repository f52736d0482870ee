"""Running Python over whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.session import ship_package

ROWS = 512  # texts held as Python objects at once


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list[str]], list[pa.Array]]], fields: str,
              text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (all by default) plus columns computed from each whole text.

    ``make`` runs once per task and returns a function from a list of texts
    to one Arrow array per column of ``fields`` (a DDL string). A null text
    is passed as the empty string. A kept column named like a new one is
    replaced by it. Rows stay where they are: there is no shuffle.
    """
    ship_package(docs.sparkSession)
    new = StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("__text"))
    names = schema.names

    def run(batches):
        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts = [t or "" for t in part.column(len(kept)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *work(texts)], names=names)
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)
