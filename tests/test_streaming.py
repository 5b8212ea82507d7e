"""Streams and weekly merges give the batch result, across restarts and repeated batches."""

import tempfile

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tillroll.operators import features as feat
from tillroll.sources.tables import read_table
from tillroll.streaming import activity, hourly
from tillroll.streaming.upsert import HouseholdFeatureStore


def _staged_source(spark, lines, parts):
    """Write the lines as several files of one table folder, returning (root, writer)."""
    root = tempfile.mkdtemp(prefix="tillroll-stream-src-")
    target = f"{root}/transaction_lines.parquet"

    def add(i):
        lines.filter(F.col("week") % parts == i).write.mode("append").parquet(target)

    return root, add


def test_household_activity_survives_restart(spark):
    lines = read_table(spark, data_dir("sf0.001"), "transaction_lines")
    root, add = _staged_source(spark, lines, 3)
    work = tempfile.mkdtemp(prefix="tillroll-stream-work-")
    add(0)
    add(1)
    activity.run_household_activity(spark, root, f"{work}/state", f"{work}/ck", max_files_per_trigger=1)
    add(2)
    activity.run_household_activity(spark, root, f"{work}/state", f"{work}/ck", max_files_per_trigger=1)
    got = spark.read.parquet(f"{work}/state/households")
    spend = feat.household_spend_features(lines)
    labels = feat.churn_labels(lines)
    expected = labels.join(spend, "household_id").select(
        "household_id",
        "last_purchase",
        "total_spend",
        F.col("transaction_frequency").alias("lines"),
        "baskets",
        "days_since_last_purchase",
        "churn",
    )
    assert_same_rows(got, expected.toPandas())


def test_hourly_traffic_counts_late_lines(spark):
    lines = read_table(spark, data_dir("sf0.001"), "transaction_lines")
    root, add = _staged_source(spark, lines, 2)
    work = tempfile.mkdtemp(prefix="tillroll-stream-work-")
    add(1)
    hourly.run_hourly_traffic(spark, root, f"{work}/state", f"{work}/ck")
    add(0)
    hourly.run_hourly_traffic(spark, root, f"{work}/state", f"{work}/ck")
    got = spark.read.parquet(f"{work}/state/hourly")
    expected = hourly.hourly_table(hourly.hour_partials(lines))
    assert_same_rows(got, expected.toPandas())


def test_weekly_merge_is_idempotent_and_order_free(spark):
    lines = read_table(spark, data_dir("sf0.001"), "transaction_lines")
    weeks = [1, 2, 3, 4]
    part = lines.filter(F.col("week").isin(*weeks))
    a = HouseholdFeatureStore(spark, tempfile.mkdtemp(prefix="tillroll-store-"))
    for w in weeks:
        assert a.merge(w, part.filter(F.col("week") == w))
    assert not a.merge(2, part.filter(F.col("week") == 2))
    b = HouseholdFeatureStore(spark, tempfile.mkdtemp(prefix="tillroll-store-"))
    for w in reversed(weeks):
        b.merge(w, part.filter(F.col("week") == w))
    assert_same_rows(a.table(), b.table().toPandas())
    resumed = HouseholdFeatureStore(spark, a.path)
    assert not resumed.merge(3, part.filter(F.col("week") == 3))
    spend = feat.household_spend_features(part)
    got = {r.household_id: (r.transaction_frequency, r.baskets) for r in resumed.table().collect()}
    want = {r.household_id: (r.transaction_frequency, r.baskets) for r in spend.collect()}
    assert got == want


def test_late_lines_join_an_old_week_in_a_batch_of_their_own(spark):
    lines = read_table(spark, data_dir("sf0.001"), "transaction_lines").filter("week <= 2")
    late = (F.col("week") == 1) & (F.col("product_id") % 3 == 0)
    store = HouseholdFeatureStore(spark, tempfile.mkdtemp(prefix="tillroll-store-"))
    assert store.table().count() == 0
    store.merge(1, lines.filter((F.col("week") == 1) & ~late))
    store.merge(2, lines.filter("week = 2"))
    before = store.table().agg(F.sum("transaction_frequency")).first()[0]
    assert store.merge(101, lines.filter(late))
    assert before < lines.count()
    weeks = lines.groupBy("household_id").agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"))
    expected = feat.household_spend_features(lines).join(weeks, "household_id")
    assert_same_rows(store.table(), expected.select(store.table().columns).toPandas())
