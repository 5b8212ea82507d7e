"""Churn models, weighted ROC curves, activity features and histograms against NumPy and hand-worked values."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import features, loyalty, model, stats
from tillroll.plans import jobs
from tillroll.sources.tables import read_table


def newton_fit(x, y):
    """Unpenalised logistic regression by Newton's method; the intercept comes first."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return w


@pytest.fixture(scope="module")
def households(spark):
    # Made-up households for the test: churn grows with a and falls with b, with noise.
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 200))
    churn = (rng.random(200) < 1 / (1 + np.exp(-(a - 2 * b)))).astype(int)
    rows = [(i, int(c), float(x), float(y)) for i, (c, x, y) in enumerate(zip(churn, a, b))]
    return spark.createDataFrame(rows, "household_id BIGINT, churn INT, a DOUBLE, b DOUBLE"), np.column_stack([a, b]), churn


def test_coefficients_and_scores(spark, households):
    table, x, y = households
    fitted = model.fit_logistic(table, ["a", "b"])
    w = newton_fit(x, y)
    terms = {r.term: r for r in model.coefficients(spark, fitted, ["a", "b"], 200).collect()}
    assert [terms[t].estimate for t in ("intercept", "a", "b")] == pytest.approx(w, rel=1e-5)
    assert (terms["intercept"].abs_rank, terms["b"].abs_rank, terms["a"].abs_rank) == (None, 1, 2)
    p = 1 / (1 + np.exp(-(w[0] + x @ w[1:])))
    scored = {r.household_id: r for r in model.score(fitted, table, 0.23).collect()}
    assert [scored[i].score for i in range(200)] == pytest.approx(p, rel=1e-5)
    # A score equal to the threshold is no prediction of churn.
    at = scored[7].score
    again = {r.household_id: r.predicted for r in model.score(fitted, table, at).collect()}
    assert again[7] == 0
    assert all(again[i] == (scored[i].score > at) for i in range(200))


def test_logistic_curve(spark, households):
    table, x, y = households
    curve = sorted(model.logistic_curves(spark, table, ["a"], points=5).collect(), key=lambda r: r.point)
    w = newton_fit(x[:, :1], y)
    at = np.linspace(x[:, 0].min(), x[:, 0].max(), 5)
    assert [r.x for r in curve] == pytest.approx(at)
    assert [r.probability for r in curve] == pytest.approx(1 / (1 + np.exp(-(w[0] + w[1] * at))), rel=1e-5)


@pytest.mark.parametrize("weight", [None, "w"])
def test_roc_curve_with_close_and_equal_scores(spark, weight):
    # Made-up scores for the test: most lie within a millionth, many are equal.
    rng = np.random.default_rng(5)
    score = np.round(0.3 + rng.random(500) * 1e-6, 8)
    churn, w = rng.integers(0, 2, 500), rng.integers(0, 50, 500)
    rows = list(zip(churn.tolist(), score.tolist(), w.tolist()))
    got = sorted(model.roc_curve(spark.createDataFrame(rows, "churn INT, score DOUBLE, w BIGINT"), weight).collect())
    each = w if weight else np.ones(500)
    rate = lambda s, c: each[(score >= s) & (churn == c)].sum() / each[churn == c].sum()
    wanted = [(1, None, 0.0, 0.0)] + [(i + 2, s, rate(s, 1), rate(s, 0)) for i, s in enumerate(np.unique(score)[::-1])]
    assert [r[:2] for r in got] == [r[:2] for r in wanted]
    assert np.array([r[2:4] for r in got]) == pytest.approx(np.array([r[2:] for r in wanted]))
    assert got[0].auc == pytest.approx(np.trapezoid([r[2] for r in wanted], [r[3] for r in wanted]))


def test_roc_curve_without_weight_in_a_class(spark):
    rows = spark.createDataFrame([(1, 0.5, 0), (0, 0.2, 4)], "churn INT, score DOUBLE, w BIGINT")
    got = sorted(model.roc_curve(rows, "w").collect())
    assert [(r.tpr, r.fpr, r.auc) for r in got] == [(None, 0.0, None), (None, 0.0, None), (None, 1.0, None)]


def test_activity_features(spark):
    # Made-up trips for the test, as (household, basket, time).
    rows = [(1, 1, "2017-01-10 12:00"), (1, 2, "2017-02-20 12:00"), (1, 3, "2017-02-27 12:00"), (2, 4, "2017-02-08 00:00"), (3, 5, "2017-03-02 00:00"), (4, 6, "2017-02-08 00:01")]
    lines = spark.createDataFrame(rows, "household_id BIGINT, basket_id BIGINT, t STRING").select("household_id", "basket_id", F.col("t").cast("timestamp_ntz").alias(features.TS))
    got = sorted(loyalty.activity_features(lines, F.lit("2017-03-01 00:00").cast("timestamp_ntz")).collect())
    assert [tuple(r) for r in got] == [(1, 1, 2, pytest.approx(np.log(3)), 1.0), (4, 20, 1, pytest.approx(np.log(2)), 0.0)]


def test_value_histogram(spark):
    values = spark.createDataFrame([(x,) for x in [0.0, 0.1, 0.3, 0.3, 0.5, 1.0, None]], "v DOUBLE")
    got = sorted(stats.value_histogram(values, "v", 10).collect())
    assert [r.values_in_bin for r in got] == [1, 1, 0, 2, 0, 1, 0, 0, 0, 1]
    assert [r.upper for r in got] == pytest.approx(np.arange(1, 11) / 10)
    assert sum(r.share for r in got) == pytest.approx(1)
    fixed = sorted(stats.value_histogram(values, "v", 2, 0.0, 0.5).collect())
    assert [(r.lower, r.values_in_bin) for r in fixed] == [(0.0, 2), (0.25, 3)]
    same = sorted(stats.value_histogram(values.filter("v = 0.3"), "v", 2).collect())
    assert [tuple(r) for r in same] == [(1, 0.3, 0.3, 2, 1.0), (2, 0.3, 0.3, 0, 0.0)]
    assert stats.value_histogram(values.filter("v > 5"), "v", 3).collect() == []


@pytest.mark.parametrize("job", [jobs.households_about_to_churn, jobs.spend_weighted_roc, jobs.distribution_histograms])
def test_reports_hold_plausible_rates(spark, job):
    rows = [r.asDict() for r in job(spark, data_dir("sf0.01")).collect()]
    assert rows
    for row in rows:
        for name in {"accuracy", "precision", "sensitivity", "auc", "churn_probability", "tpr", "fpr", "share"} & row.keys():
            assert row[name] is None or 0 <= row[name] <= 1
        if "true_pos" in row:
            assert sum(row[c] for c in ("true_pos", "false_pos", "true_neg", "false_neg")) == row["households"]


def test_forecast_features_do_not_see_the_weeks_they_foretell(spark):
    lines = read_table(spark, data_dir("sf0.001"), "transaction_lines")
    cutoff = lines.agg(F.max("transaction_timestamp")).first()[0] - timedelta(days=21)
    late = F.col("transaction_timestamp") > F.lit(cutoff).cast("timestamp_ntz")
    changed = lines.withColumn("sales_value", F.when(late, 1000.0).otherwise(F.col("sales_value")))
    before = features.forecast_features(lines).toPandas().sort_values("household_id", ignore_index=True)
    after = features.forecast_features(changed).toPandas().sort_values("household_id", ignore_index=True)
    assert before.equals(after)
    assert set(before["churn"]) == {0, 1}


def test_churn_forecast_matches_newton_fit(spark):
    root = data_dir("sf0.01")
    lines = read_table(spark, root, "transaction_lines").toPandas()
    cutoff = lines["transaction_timestamp"].max() - timedelta(days=21)
    late = lines["transaction_timestamp"] > cutoff
    group = lines[~late].groupby("household_id")
    x = np.log1p(np.column_stack([group["sales_value"].sum(), group.size(), group["sales_value"].sum() / group["basket_id"].nunique()]))
    churn = (~group.size().index.isin(lines[late]["household_id"])).astype(int)
    tags = {r.household_id: r.split for r in features.household_split(read_table(spark, root, "transaction_lines")).collect()}
    split = np.array([tags[h] for h in group.size().index])
    w = newton_fit(x[split == "train"], churn[split == "train"])
    p = 1 / (1 + np.exp(-(w[0] + x @ w[1:])))
    got = {r.split: r for r in jobs.churn_forecast(spark, root).collect()}
    assert set(got) == {"valid", "test"}
    for name, row in got.items():
        y, s = churn[split == name], p[split == name]
        pairs = s[y == 1][:, None] - s[y == 0][None, :]
        assert (row.households, row.churned) == (len(y), y.sum())
        assert (row.true_pos, row.false_pos) == (((s > 0.23) & (y == 1)).sum(), ((s > 0.23) & (y == 0)).sum())
        assert row.auc == pytest.approx(((pairs > 0) + 0.5 * (pairs == 0)).mean())


def test_comparison_of_two_full_classes(spark):
    # Made-up values for the test: the classes overlap and differ in size.
    rng = np.random.default_rng(11)
    x = [rng.normal(5.0, 1.0, 40), rng.normal(5.5, 1.5, 25)]
    rows = [(c, float(v)) for c in (0, 1) for v in x[c]]
    got = stats.compare_by_churn(spark.createDataFrame(rows, "churn INT, f DOUBLE"), ["f"]).first()
    dof = len(rows) - 2
    pooled = sum((len(v) - 1) * v.var(ddof=1) for v in x) / dof
    t = (x[0].mean() - x[1].mean()) / math.sqrt(pooled * sum(1 / len(v) for v in x))
    # The p-value by adding up the density of Student's t between -|t| and |t|.
    at = np.linspace(-abs(t), abs(t), 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    p = 1 - np.trapezoid(scale * (1 + at**2 / dof) ** (-(dof + 1) / 2), at)
    assert 0.001 < p < 0.5
    assert (got.t_statistic, got.p_value) == (pytest.approx(t, abs=6e-5), pytest.approx(p, abs=6e-5))
    assert got.significant == (p < 0.05)
