"""Document lengths from flat token files that have no index.

A token file is nothing but token ids in little-endian integers; an
end-of-document id closes each document. Files are listed without their
content and read in blocks, many tasks to a file, so a file may be larger than
any machine's memory. Each block is searched for that id in one vectorised comparison, and documents that
cross a block boundary are stitched by a prefix scan over the blocks of a
file. It sees one row per block, with its last boundary and its number of
boundaries, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import materialize, ship_package

BLOCK_BYTES = 1 << 20
TASK_BLOCKS = 16  # blocks that a task reads, on average


def open_local(path: str) -> BinaryIO:
    return open(path.removeprefix("file:"), "rb")


def file_blocks(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES,
                open_file: Callable[[str], BinaryIO] | None = None) -> tuple[DataFrame, Callable[[str], BinaryIO] | None]:
    """``file``, ``block`` (from 0), ``size`` in bytes and ``data`` of all files in a folder, and what opens them.

    ``data`` is null where tasks read their blocks themselves: with
    ``open_file``, or without it from mounted folders (``file:``). Python
    cannot open the other stores by itself. There Spark hands over whole
    files, so one must fit an executor's memory and may not exceed 2 GB; a
    larger one is an error, never cut.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    total, mounted = files.agg(F.sum("length"), F.bool_and(F.col("path").startswith("file:"))).first()
    if open_file is None and mounted:
        open_file = open_local
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))
    size = F.least(F.col("length") - F.col("at"), F.lit(block_bytes)).alias("size")
    block = (F.col("at") / block_bytes).cast("int").alias("block")
    if open_file:
        blocks = files.select(F.col("path").alias("file"), "length", F.explode(starts).alias("at"))
        tasks = (total or 0) // (TASK_BLOCKS * block_bytes) + 1
        return blocks.select("file", block, size, F.lit(None).cast("binary").alias("data")).repartition(tasks, "file", "block"), open_file
    blocks = files.select(F.col("path").alias("file"), "length", "content", F.explode(starts).alias("at"))
    data = F.substring(F.col("content"), F.col("at").cast("int") + 1, F.lit(block_bytes)).alias("data")
    return blocks.select("file", block, size, data), None


def document_lengths(spark: SparkSession, path: str, end_id: int, token_type: str = "<u2",
                     block_bytes: int = BLOCK_BYTES, open_file: Callable[[str], BinaryIO] | None = None) -> DataFrame:
    """One row per document: ``file``, ``document`` (from 0), ``start`` (in tokens), ``n_tokens``, ``ended``.

    The end-of-document id is not counted. Tokens behind the last one are a
    document that has not ended. Empty files have no documents; a file that
    ends within a token is an error. ``open_file`` opens a path of a store
    that is not mounted, for reading from any position; see :func:`file_blocks`.
    """
    ship_package(spark)
    width = np.dtype(token_type).itemsize
    if block_bytes % width:
        raise ValueError(f"blocks of {block_bytes} bytes would cut tokens of {width}")

    listed, opener = file_blocks(spark, path, block_bytes, open_file)

    def read(name, block, size):
        with opener(name) as file:
            file.seek(block * block_bytes)
            data = file.read(size)
        if len(data) != size:
            raise OSError(f"{name} gave {len(data)} of {size} bytes at {block * block_bytes}")
        return data

    def scan(batches):
        for batch in batches:
            for at, (name, block, size, data) in enumerate(zip(*[c.to_pylist() for c in batch.columns], strict=True)):
                if size % width:
                    raise ValueError(f"{name} ends within a token")
                tokens = np.frombuffer(read(name, block, size) if data is None else data, token_type)
                ends = np.flatnonzero(tokens == end_id) + block * (block_bytes // width)
                yield pa.RecordBatch.from_arrays([*batch.slice(at, 1).columns[:2], pa.array([len(tokens)], pa.int64()),
                                                  pa.array([len(ends)], pa.int64()), pa.array(ends[-1:].tolist() or [None], pa.int64()),
                                                  pa.array([ends], pa.list_(pa.int64()))], names=["file", "block", "size", "n_ends", "last_end", "ends"])

    found = materialize(listed.mapInArrow(scan, "file string, block int, size long, n_ends long, last_end long, ends array<long>"), "ends")
    blocks = Window.partitionBy("file").orderBy("block")
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    final = F.lead("block").over(blocks).isNull()
    summaries = found.select(
        "file", "block", F.coalesce(F.last("last_end", ignorenulls=True).over(before) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("earlier"),
        F.when(final, F.sum("size").over(blocks)).alias("total"))
    stitched = found.select("file", "block", "last_end", "ends").join(summaries, ["file", "block"])
    # a last block that does not close its document gets one more end, past the file
    closing = F.when(F.col("total") > F.coalesce(F.col("last_end") + 1, F.col("open")), F.array("total")).otherwise(F.array().cast("array<long>"))
    each = stitched.withColumn("all", F.concat("ends", closing)).select("file", "open", "earlier", "total", "all", F.posexplode("all").alias("at", "end"))
    start = F.when(F.col("at") == 0, F.col("open")).otherwise(F.get("all", F.col("at") - 1) + 1)
    return each.select("file", (F.col("earlier") + F.col("at")).alias("document"), start.alias("start"),
                       (F.col("end") - start).alias("n_tokens"), (~F.col("end").eqNullSafe(F.col("total"))).alias("ended"))
