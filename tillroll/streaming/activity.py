"""Per-household activity kept up to date from the stream of transaction lines.

Each micro-batch is reduced to one row per (household, basket) with its latest
timestamp, cents and line count, and written under the batch id. A batch that is
replayed after a failure or restart overwrites its own folder, and the stream's
checkpoint records which batches committed, so no line is lost or counted twice.
The household state table is computed from these partial rows once, at the end of a run;
late lines simply land in a later batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import cents, dollars, whole_days
from tillroll.plans.workspace import Workspace
from tillroll.streaming.source import read_line_stream


def basket_partials(batch: DataFrame) -> DataFrame:
    """Per (household, basket): latest timestamp, cents and lines of one batch."""
    return batch.groupBy("household_id", "basket_id").agg(
        F.max("transaction_timestamp").alias("_last"),
        F.sum(cents("sales_value")).alias("_cents"),
        F.count(F.lit(1)).alias("_lines"),
    )


def household_state(partials: DataFrame, threshold_days: int = 21) -> DataFrame:
    """The household table from all partial rows: last purchase, spend, lines, baskets,
    whole days to the latest timestamp seen and the churn flag."""
    per_household = partials.groupBy("household_id").agg(
        F.max("_last").alias("last_purchase"),
        F.sum("_cents").alias("_cents"),
        F.sum("_lines").cast("long").alias("lines"),
        F.count_distinct("basket_id").cast("long").alias("baskets"),
    )
    end = per_household.agg(F.max("last_purchase").alias("_end"))
    days = whole_days(F.col("last_purchase"), F.col("_end")).cast("long")
    return per_household.crossJoin(F.broadcast(end)).select(
        "household_id",
        "last_purchase",
        dollars("_cents").alias("total_spend"),
        "lines",
        "baskets",
        days.alias("days_since_last_purchase"),
        (days >= threshold_days).cast("int").alias("churn"),
    )


def run_household_activity(
    spark: SparkSession,
    source_root: str,
    state_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every line file available under source_root, then stop.

    Running again with the same paths resumes after the last committed batch. The
    household table is written once a run, so a batch costs its own lines only.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        basket_partials(batch).write.mode("overwrite").parquet(f"{state_path}/partials/batch={batch_id}")

    query = (
        read_line_stream(spark, source_root, max_files_per_trigger)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    partials = spark.read.parquet(f"{state_path}/partials")
    household_state(partials).write.mode("overwrite").parquet(f"{state_path}/households")


def streaming_household_activity(spark: SparkSession, root: str) -> DataFrame:
    """Household activity after streaming every line under root."""
    ws = Workspace(spark, "streaming_household_activity")
    run_household_activity(spark, root, ws.table_path("state"), ws.table_path("checkpoint"))
    return spark.read.parquet(ws.table_path("state/households"))
