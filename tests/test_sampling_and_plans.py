"""Sampling properties and physical-plan checks."""

from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.functions.frames import overall_positions
from tillroll.operators import marketing, quality
from tillroll.plans import jobs
from tillroll.plans.workspace import Workspace
from tillroll.sources.tables import read_table


def test_sample_is_exact_size_subset_and_stable(spark):
    promotions = read_table(spark, data_dir("odd"), "promotions")
    n = 5000
    a = quality.sample_rows(promotions, n, 42)
    rows_a = [tuple(r) for r in a.collect()]
    assert len(rows_a) == n
    population = Counter(tuple(r) for r in promotions.collect())
    drawn = Counter(rows_a)
    assert all(drawn[k] <= population[k] for k in drawn)
    b = quality.sample_rows(promotions.repartition(7), n, 42)
    assert sorted(rows_a) == sorted(tuple(r) for r in b.collect())
    c = quality.sample_rows(promotions, n, 43)
    assert sorted(rows_a) != sorted(tuple(r) for r in c.collect())
    assert quality.sample_rows(promotions, 10**9, 42).count() == promotions.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_udfs(spark):
    root = data_dir("sf0.001")
    for name in ["churn_feature_table", "household_product_features", "basket_category_rules", "segment_spending", "traffic_heatmap"]:
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_filters_and_columns_reach_the_scan(spark):
    lines = read_table(spark, data_dir("sf0.001"), "transaction_lines")
    plan = _plan(lines.filter(F.col("week") == 3).select("household_id", "sales_value"))
    assert "PushedFilters: [IsNotNull(week), EqualTo(week,3)]" in plan
    assert "ReadSchema: struct<household_id:bigint,sales_value:double,week:bigint>" in plan


def test_split_numbers_households_within_buckets(spark):
    from tillroll.operators import features as feat

    lines = read_table(spark, data_dir("sf0.001"), "transaction_lines")
    plan = feat.household_split(lines)._jdf.queryExecution().sparkPlan().toString()
    numbering = [ln for ln in plan.splitlines() if "Window [row_number()" in ln]
    assert numbering and all("windowspecdefinition(_bucket" in ln for ln in numbering)
    assert "BroadcastHashJoin [_bucket" in plan


def test_sampled_placement_shares_are_within_one_point(spark):
    promotions = read_table(spark, data_dir("sf0.01"), "promotions")
    sample = marketing.sampled_placement_shares(quality.sample_rows(promotions, 20_000, 42))
    assert promotions.count() > 20_000
    exact = {(r.channel, r.code): r.est_pct for r in marketing.sampled_placement_shares(promotions).collect()}
    found = {(r.channel, r.code): r.est_pct for r in sample.collect()}
    assert all(abs(found.get(key, 0.0) - share) <= 1 for key, share in exact.items())
    codes = promotions.toPandas()["display_location"]
    assert abs(exact["display", "0"] - 100 * (codes == "0").mean()) < 1e-9


def test_summary_report_gives_sizes_and_totals(spark):
    root = data_dir("sf0.001")
    got = {(r.section, r.metric): r.value for r in jobs.dataset_summary_report(spark, root).collect()}
    lines = read_table(spark, root, "transaction_lines").toPandas()
    assert got["tables", "transaction_lines.rows"] == len(lines)
    assert got["tables", "products.rows"] == read_table(spark, root, "products").count()
    assert got["transactions", "baskets"] == lines["basket_id"].nunique()
    assert abs(got["transactions", "total_sales"] - lines["sales_value"].sum()) < 0.01


def test_feature_table_reads_the_lines_once(spark, monkeypatch):
    saved, save = [], Workspace.save

    def watch(self, df, name, *args):
        saved.append((name, _plan(df).count("FileScan parquet"), any("transaction_lines" in f for f in df.inputFiles())))
        return save(self, df, name, *args)

    monkeypatch.setattr(Workspace, "save", watch)
    jobs.churn_feature_table(spark, data_dir("sf0.001"))
    assert [(name, scans) for name, scans, lines in saved if lines] == [("household_totals", 1)]
    assert saved[-1][0] == "features"


def test_no_task_ranks_all_coupons_or_products(spark):
    for name in ("coupon_performance", "frequent_products"):
        plan = getattr(jobs, name)(spark, data_dir("sf0.01"))._jdf.queryExecution().sparkPlan().toString()
        numbering = [ln for ln in plan.splitlines() if "Window [row_number()" in ln]
        assert numbering and all("windowspecdefinition(_range" in ln for ln in numbering)


def test_positions_over_many_ranges(spark, tmp_path):
    values = spark.range(5000).select("id", (F.col("id") % 7).alias("v")).repartition(5)
    ranked = overall_positions(values, [F.col("v").desc(), F.col("id")], "place", Workspace(spark, "test", str(tmp_path)).save)
    wanted = sorted(range(5000), key=lambda i: (-(i % 7), i))
    assert [r.id for r in ranked.orderBy("place").collect()] == wanted
    assert [r.place for r in ranked.select("place").orderBy("place").collect()] == list(range(1, 5001))
