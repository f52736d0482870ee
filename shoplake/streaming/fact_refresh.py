"""Keeping the order fact current as staging rows arrive.

Rows of the five order-level tables arrive as files of one envelope schema
(``table`` plus the union of the tables' columns). Each micro-batch:

1. appends its rows to the table of rows seen so far (one partition per
   batch, replaced if the batch is replayed);
2. finds the orders it touches, and those of them that earlier batches had rows of;
   only for these few are rows of earlier batches looked up;
3. recomputes their fact rows with the same plan as the full load;
4. appends them to the fact log as this batch's partition.

The current fact is the newest logged row per order. Nothing is deleted, a
late row simply touches its order again, and a restart resumes from the
stream checkpoint; replayed batches overwrite their own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup_join
from shoplake.plans import facts as FX
from shoplake.plans import dimensions as D
from shoplake.plans.warehouse import ORDER_TABLES
from shoplake.session import materialize
from shoplake.streaming.ingest import MAX_FILE_AGE

BATCH_COL = "refresh_batch"


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(path))


class FactRefresher:
    """State of one continuous refresh: where seen rows and the fact log live, and fixed inputs."""

    def __init__(self, spark: SparkSession, state_root: str, columns: dict[str, list[str]],
                 fixed_dims: dict[str, DataFrame], campaign_master: DataFrame, merchant_master: DataFrame,
                 as_of, max_bytes: int):
        self.spark = spark
        self.seen_path = f"{state_root}/seen_rows"
        self.log_path = f"{state_root}/fact_log"
        self.rejects_path = f"{state_root}/fact_rejects"
        self.columns = columns
        self.fixed_dims = fixed_dims
        self.campaign_master = campaign_master
        self.merchant_master = merchant_master
        self.as_of = as_of
        self.max_bytes = max_bytes

    def rows_of_touched_orders(self, batch_id: int) -> dict[str, DataFrame]:
        """Per table, all rows seen so far of the orders that the batch has rows of.

        Most orders arrive within one batch. Joining only the others to the
        earlier rows keeps that side small, so the history is not shuffled.
        """
        seen = self.spark.read.parquet(self.seen_path).where(F.col("order_id").isNotNull())
        arrived, earlier = seen.where(F.col(BATCH_COL) == batch_id), seen.where(F.col(BATCH_COL) != batch_id)
        returning = materialize(earlier.select("order_id").distinct().join(
            arrived.select("order_id").distinct(), "order_id", "left_semi"), "returning_orders")
        rows = arrived.unionByName(lookup_join(earlier, returning, "order_id", "left_semi", self.max_bytes))
        return {t: rows.where(F.col("table") == t).select(*self.columns[t]) for t in ORDER_TABLES}

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch, self.seen_path, batch_id)
        sources = self.rows_of_touched_orders(batch_id)
        dims = dict(self.fixed_dims)
        # Merchants and campaigns are those named on orders. A touched order's own assignment and
        # campaign rows are among its seen rows, so dimensions built from the touched orders' rows
        # know every id these orders carry; the work per batch stays proportional to the batch.
        dims["merchant"] = D.with_surrogate_key(D.dim_merchant(
            sources["order_assignments"], self.merchant_master, self.as_of, self.max_bytes), "merchant_key")
        dims["campaign"] = D.with_surrogate_key(D.dim_campaign(
            sources["campaign_transactions"], self.campaign_master, self.as_of, self.max_bytes), "campaign_key")
        too_large = Observation()
        fresh = FX.fact_orders(sources["order_headers"], sources["order_lines"], sources["order_assignments"],
                               sources["delivery_delays"], sources["campaign_transactions"], dims, self.as_of,
                               self.max_bytes, size_observation=too_large)
        _write_partition(fresh.select(*FX.FACT_ORDER_COLUMNS), self.log_path, batch_id)
        # orders that have become too large for the fact keep their last state there and are listed apart
        if too_large.get["orders"]:
            _write_partition(FX.oversized_orders(sources["order_headers"], sources["order_lines"]), self.rejects_path, batch_id)

    def run(self, arrivals_dir: str, envelope_schema, checkpoint: str, max_files_per_trigger: int = 1) -> None:
        stream = (self.spark.readStream.schema(envelope_schema).option("maxFileAge", MAX_FILE_AGE)
                  .option("maxFilesPerTrigger", max_files_per_trigger).parquet(arrivals_dir))
        query = (stream.writeStream.foreachBatch(self.apply_batch)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def current_fact(self) -> DataFrame:
        """The newest logged row of every order."""
        log = self.spark.read.parquet(self.log_path)
        latest = log.groupBy("order_id").agg(F.max(BATCH_COL).alias(BATCH_COL))
        return log.join(latest, ["order_id", BATCH_COL]).drop(BATCH_COL)
