"""A household feature table maintained by merging batches of lines.

Each merge writes only what its batch adds, keyed by household and basket:

* ``rows/batch=<id>``: cents, lines and weeks per (household, basket) of one batch;
* ``merged/batch=<id>``: written last, the mark that the batch counts;
* ``households/after-<n>-<id>``: the household table after n merged batches; no writer
  replaces one that may still be read.

No merge reads what earlier ones wrote, so the work grows with the lines merged, not with
the number of merges before. Rows meet by household when the table is written; a basket
spread over several batches counts once there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import cents, dollars
from tillroll.plans.workspace import Workspace
from tillroll.sources.tables import read_table

_ROWS_SCHEMA = "household_id BIGINT, basket_id BIGINT, _cents BIGINT, _lines BIGINT, _first BIGINT, _last BIGINT, batch BIGINT"


class HouseholdFeatureStore:
    """Household features under one folder, which a later store can take up again."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._merged = self._committed()

    def _committed(self) -> set[int]:
        try:
            marks = self.spark.read.parquet(f"{self.path}/merged")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return set()
            raise
        return {row.batch for row in marks.select("batch").distinct().collect()}

    def merge(self, batch_id: int, lines: DataFrame) -> bool:
        """Merge a batch of lines; returns False if a batch of this id is merged already.

        Late lines of an old week are merged as a batch with an id of its own.
        """
        if batch_id in self._merged:
            return False
        added = lines.groupBy("household_id", "basket_id").agg(
            F.sum(cents("sales_value")).alias("_cents"),
            F.count(F.lit(1)).alias("_lines"),
            F.min("week").alias("_first"),
            F.max("week").alias("_last"),
        )
        added.write.mode("overwrite").parquet(f"{self.path}/rows/batch={batch_id}")
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/merged/batch={batch_id}")
        self._merged.add(batch_id)
        return True

    def table(self) -> DataFrame:
        """Write the household table over all merged batches and return it."""
        if self._merged:
            rows = self.spark.read.schema(_ROWS_SCHEMA).parquet(f"{self.path}/rows")
            rows = rows.filter(F.col("batch").isin(*sorted(self._merged)))
        else:
            rows = self.spark.createDataFrame([], _ROWS_SCHEMA)
        households = rows.groupBy("household_id").agg(
            dollars(F.coalesce(F.sum("_cents"), F.lit(0))).alias("total_spend"),
            F.sum("_lines").cast("long").alias("transaction_frequency"),
            F.count_distinct("basket_id").cast("long").alias("baskets"),
            F.min("_first").alias("first_week"),
            F.max("_last").alias("last_week"),
        )
        return Workspace(self.spark, "", f"{self.path}/households").save(households, f"after-{len(self._merged)}-{uuid.uuid4().hex}")


def household_features_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every stored week of transaction lines, in week order, into a fresh store."""
    lines = read_table(spark, root, "transaction_lines")
    store = HouseholdFeatureStore(spark, Workspace(spark, "household_features_upsert").table_path("store"))
    weeks = sorted(r.week for r in lines.select("week").distinct().collect())
    for week in weeks:
        store.merge(week, lines.filter(F.col("week") == week))
    return store.table()
