"""Incremental loads with Structured Streaming.

New export files are picked up by a file-source stream; the stream's
checkpoint remembers which files were processed, so a restarted job loads
only files it has not seen. Each micro-batch is written as its own partition
of the target table with dynamic partition overwrite, so a batch replayed
after a failure replaces itself instead of adding rows. No watermark is
used: late rows (old order dates in new files) are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "ingest_batch"

# Spark skips new files this much older than the newest one it has seen. Copies keep old timestamps, so none may be too old.
MAX_FILE_AGE = "36500d"


def write_batch_partition(df: DataFrame, target: str, batch_id: int, batch_col: str = BATCH_COL) -> None:
    (df.withColumn(batch_col, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(batch_col).parquet(target))


def ingest_new_files(spark: SparkSession, source_dir: str, schema, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, fmt: str = "parquet") -> None:
    """Load every file under ``source_dir`` not loaded before into ``target``, then stop."""
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source_dir)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: write_batch_partition(df, target, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def loaded_rows(spark: SparkSession, target: str, schema) -> DataFrame:
    """The target table without its batch column."""
    return spark.read.parquet(target).drop(BATCH_COL)
