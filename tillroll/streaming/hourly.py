"""Lines, baskets and sales per store and clock hour from the stream of lines.

Each micro-batch is reduced to one row per (store, hour window, basket) and written
under its batch id, so a late line adds a row to its own hour whatever batch it
arrives in, and nothing is dropped for lateness. The hourly table is computed from the
partial rows once, at the end of a run; replayed batches overwrite their own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import cents, dollars
from tillroll.plans.workspace import Workspace
from tillroll.streaming.source import read_line_stream


def hour_partials(batch: DataFrame) -> DataFrame:
    """Per (store, clock hour, basket): lines and cents of one batch."""
    hour = F.window("transaction_timestamp", "1 hour").start
    return batch.groupBy("store_id", hour.alias("hour_start"), "basket_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(cents("sales_value")).alias("_cents")
    )


def hourly_table(partials: DataFrame) -> DataFrame:
    """Lines, distinct baskets and sales per (store, hour) from all partial rows."""
    return partials.groupBy("store_id", "hour_start").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.count_distinct("basket_id").cast("long").alias("baskets"),
        dollars(F.sum("_cents")).alias("sales"),
    )


def run_hourly_traffic(
    spark: SparkSession,
    source_root: str,
    state_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every line file available under source_root, then stop; resumable."""

    def add(batch: DataFrame, batch_id: int) -> None:
        hour_partials(batch).write.mode("overwrite").parquet(f"{state_path}/partials/batch={batch_id}")

    query = (
        read_line_stream(spark, source_root, max_files_per_trigger)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    hourly_table(spark.read.parquet(f"{state_path}/partials")).write.mode("overwrite").parquet(f"{state_path}/hourly")


def streaming_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Hourly store traffic after streaming every line under root."""
    ws = Workspace(spark, "streaming_hourly_traffic")
    run_hourly_traffic(spark, root, ws.table_path("state"), ws.table_path("checkpoint"))
    return spark.read.parquet(ws.table_path("state/hourly"))
