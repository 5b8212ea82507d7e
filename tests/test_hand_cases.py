"""Small hand-worked cases with values computed from the formulas by hand."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets, coupons, model, quality, stats


def test_association_rules_prune_items_not_pairs(spark):
    # Baskets {A,B}, {A,B,C}, {A,C}, {A}, {B, null}: three keep two or more items.
    rows = [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "C"), (3, "A"), (3, "C"), (4, "A"), (5, "B"), (5, None)]
    lines = spark.createDataFrame(rows, "basket_id BIGINT, product_category STRING")
    items = baskets.basket_items(lines, "product_category")
    rules = {(r.antecedent, r.consequent): r for r in baskets.association_rules(items, 0.01).collect()}
    assert len(rules) == 6
    ab, ba, bc = rules[("A", "B")], rules[("B", "A")], rules[("B", "C")]
    assert (ab.support, ab.confidence, ab.lift) == pytest.approx((2 / 3, 2 / 3, 1.0))
    assert (ba.support, ba.confidence, ba.lift) == pytest.approx((2 / 3, 1.0, 1.0))
    assert (bc.support, bc.confidence, bc.lift) == pytest.approx((1 / 3, 1 / 2, 3 / 4))
    assert ab.baskets == 2
    pruned = {(r.antecedent, r.consequent) for r in baskets.association_rules(items, 0.5).collect()}
    assert ("B", "C") in pruned
    for (a, c), r in rules.items():
        assert r.lift == pytest.approx(rules[(c, a)].lift)


@pytest.fixture
def coupon_tables(spark):
    # Made-up coupons and redemptions for the test.
    cp = spark.createDataFrame(
        [(1, 100, 1), (1, 101, 1), (2, 100, 1), (3, 100, 2)], "coupon_upc BIGINT, product_id BIGINT, campaign_id BIGINT"
    )
    red = spark.createDataFrame(
        [(7, 1, 1, "2017-03-01"), (8, 1, 1, "2017-03-02"), (9, 1, 1, "2017-03-03")],
        "household_id BIGINT, coupon_upc BIGINT, campaign_id BIGINT, redemption_date STRING",
    ).withColumn("redemption_date", F.to_date("redemption_date"))
    desc = spark.createDataFrame([(1, "Type A"), (2, "Type B")], "campaign_id BIGINT, campaign_type STRING")
    return cp, red, desc


def test_coupon_measures(coupon_tables):
    cp, red, desc = coupon_tables
    assert coupons.redemption_join_fanout(red, cp).first().factor == pytest.approx(2.0)
    stats_row = coupons.coupon_redemption_stats(coupons.coupon_performance(cp, red)).first()
    assert stats_row.pct_redeemed == pytest.approx(100 / 3)
    success = coupons.product_coupon_success(cp, red, 3).collect()
    assert [(r.product_id, round(r.success_rate, 2), r.tier) for r in success] == [(100, 33.33, "Average")]
    rates = {r.campaign_id: r.rate for r in coupons.campaign_redemption_rate(cp, red, desc).collect()}
    assert rates == {1: 150.0}


def test_model_evaluation(spark):
    # Made-up labels and scores for the test.
    scores = spark.createDataFrame(
        [(1, 0, 0.10), (2, 0, 0.40), (3, 1, 0.23), (4, 1, 0.80)], "household_id BIGINT, churn INT, score DOUBLE"
    )
    out = model.evaluate(scores, "m", 0.23, loss_fn=5.0, loss_fp=1.0).first()
    assert out.sensitivity == pytest.approx(0.5) and out.specificity == pytest.approx(0.5)
    assert out.precision == pytest.approx(0.5)
    assert out.auc == pytest.approx(0.75)
    assert out.cross_entropy == pytest.approx(0.577, abs=1e-3)
    assert out.decision_loss == pytest.approx(1.5)
    assert out.loss_se == pytest.approx(1.031, abs=1e-3)
    predicted = scores.withColumn("predicted", (F.col("score") > 0.23).cast("int"))
    summary = model.classification_summary(predicted, 0).first()
    assert summary.accuracy == pytest.approx(0.5) and summary.auc == pytest.approx(0.75)
    roc = model.roc_curve(scores).orderBy("point_order").collect()
    assert roc[0].score is None and (roc[0].tpr, roc[0].fpr) == (0.0, 0.0)
    assert (roc[-1].tpr, roc[-1].fpr) == (1.0, 1.0)
    assert roc[0].auc == pytest.approx(0.75)


def test_logistic_fit_and_discrete_information(spark):
    rows = [(i, 0.0, y) for i, y in enumerate([0, 0, 0, 1])] + [(10 + i, 1.0, y) for i, y in enumerate([0, 1, 1, 1])]
    df = spark.createDataFrame(rows, "household_id BIGINT, x DOUBLE, churn INT")
    lr = model.fit_logistic(df, ["x"]).stages[-1]
    assert lr.coefficients[0] == pytest.approx(math.log(9), rel=1e-4)
    assert lr.intercept == pytest.approx(-math.log(3), rel=1e-4)
    mi = stats.discrete_mutual_information(df, ["x"]).first().mutual_information
    assert mi == pytest.approx(0.1308, abs=1e-4)


def test_fit_matches_newton_iterations(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.3 + x @ np.array([1.0, -0.5, 0.25]))))).astype(int)
    df = spark.createDataFrame(
        [(i, float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))],
        "household_id BIGINT, a DOUBLE, b DOUBLE, c DOUBLE, churn INT",
    )
    lr = model.fit_logistic(df, ["a", "b", "c"]).stages[-1]
    design = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        grad = design.T @ (y - p)
        hess = design.T @ (design * (p * (1 - p))[:, None])
        beta = beta + np.linalg.solve(hess, grad)
    got = np.array([lr.intercept, *lr.coefficients])
    assert np.allclose(got, beta, rtol=1e-4, atol=1e-6)


def test_histogram_counts_sum_to_values(spark):
    df = spark.createDataFrame([(i % 2, float(i) / 7) for i in range(50)], "churn INT, v DOUBLE")
    h = stats.histograms(spark, df, ["v"], 30).collect()
    assert sum(r.households for r in h) == 50
    assert len(h) == 60
    top = [r for r in h if r.bin == 30]
    assert sum(r.households for r in top) >= 1


def test_mutual_information_is_non_negative_and_ranked(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        y = int(rng.random() < 0.5)
        rows.append((i, y, float(y + rng.normal(scale=0.5)), float(rng.normal())))
    df = spark.createDataFrame(rows, "household_id BIGINT, churn INT, signal DOUBLE, noise DOUBLE")
    out = {r.feature: r for r in stats.continuous_mutual_information(df, ["signal", "noise"], k=3).collect()}
    assert out["signal"].mutual_information > out["noise"].mutual_information >= 0
    assert out["signal"].mi_rank == 1


def _digamma_int(n: int) -> float:
    return -0.5772156649015329 + sum(1.0 / i for i in range(1, n))


def _brute_force_mi(x, y, k):
    x, y = np.asarray(x, float), np.asarray(y)
    keep = np.isin(y, [c for c in np.unique(y) if (y == c).sum() > 1])
    x, y = x[keep], y[keep]
    n = len(x)
    terms_k, terms_ny, terms_m = [], [], []
    for i in range(n):
        same = np.abs(x[y == y[i]] - x[i])
        kk = min(k, len(same) - 1)
        r = np.sort(same)[kk]
        m = int((np.abs(x - x[i]) < r).sum())
        terms_k.append(_digamma_int(kk))
        terms_ny.append(_digamma_int(int((y == y[i]).sum())))
        terms_m.append(_digamma_int(max(m, 1)))
    return max(0.0, _digamma_int(n) + np.mean(terms_k) - np.mean(terms_ny) - np.mean(terms_m))


def test_continuous_information_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    y = (rng.random(500) < 0.4).astype(int)
    x = rng.normal(size=500) + 0.8 * y
    # One extra class with a single member is left out; one with two members caps k at 1.
    y = np.concatenate([y, [5, 6, 6]])
    x = np.concatenate([x, [0.1, 0.2, 0.35]])
    rows = [(i, int(c), float(v)) for i, (c, v) in enumerate(zip(y, x))]
    df = spark.createDataFrame(rows, "household_id BIGINT, churn INT, f DOUBLE")
    got = stats.continuous_mutual_information(df, ["f"], k=3, buckets=8).first().mutual_information
    assert got == pytest.approx(_brute_force_mi(x, y, 3), rel=1e-9, abs=1e-12)
    few_buckets = stats.continuous_mutual_information(df, ["f"], k=3, buckets=1).first().mutual_information
    assert few_buckets == pytest.approx(got, rel=1e-12)


def test_star_joins_keep_facts_and_fan_out_coupons(spark):
    from tillroll.operators import enrich

    # Made-up facts and dimensions for the test; product 999 has no catalogue row.
    lines = spark.createDataFrame([(1, 100, 2.0), (2, 999, 1.0)], "household_id BIGINT, product_id BIGINT, sales_value DOUBLE")
    products = spark.createDataFrame([(100, "GROCERY")], "product_id BIGINT, department STRING")
    demo = spark.createDataFrame([(1, "25-34")], "household_id BIGINT, age STRING")
    out = {r.household_id: r for r in enrich.enriched_transactions(lines, products, demo).collect()}
    assert out[1].department == "GROCERY" and out[1].age == "25-34"
    assert out[2].department is None and out[2].age is None
    cp = spark.createDataFrame([(1, 100, 1), (1, 101, 1), (1, 100, 1)], "coupon_upc BIGINT, product_id BIGINT, campaign_id BIGINT")
    red = spark.createDataFrame([(1, 1, 1)], "household_id BIGINT, coupon_upc BIGINT, campaign_id BIGINT")
    assert enrich.enriched_redemptions(red, cp, products, demo).count() == 2


def test_exact_percentiles_match_spark_percentile(spark):
    from tillroll.functions.frames import exact_percentiles

    rng = np.random.default_rng(5)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 2000), np.round(rng.gamma(2.0, 3.0, 2000), 2))]
    rows += [(3, 1.0), (4, 2.0), (4, 2.0), (4, 7.0), (0, None)]
    df = spark.createDataFrame(rows, "g INT, v DOUBLE")
    probs = [0.25, 0.5, 0.75, 0.9]
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs, buckets=16).collect()}
    want = {
        r.g: r
        for r in df.groupBy("g").agg(*[F.percentile("v", p).alias(f"_q{i}") for i, p in enumerate(probs)]).collect()
    }
    assert set(got) == set(want)
    for g in want:
        for i in range(len(probs)):
            assert got[g][f"_q{i}"] == pytest.approx(want[g][f"_q{i}"], rel=1e-12, abs=1e-12)
    overall = exact_percentiles(df, [], "v", [0.5]).first()._q0
    small_path = {r.g: r._q1 for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    assert small_path == {g: r._q1 for g, r in want.items()}
    assert overall == pytest.approx(df.agg(F.percentile("v", 0.5)).first()[0])


def test_percentiles_with_one_value_in_most_rows(spark):
    from tillroll.functions.frames import exact_percentiles

    rows = [(i % 2, 3.0 if i % 5 < 3 else float(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "g INT, v DOUBLE")
    probs = [0.0, 0.1, 0.5, 0.61, 0.999, 1.0]
    got = {r.g: list(r)[1:] for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    for g in (0, 1):
        assert np.allclose(got[g], np.percentile([v for k, v in rows if k == g], [100 * p for p in probs]))


def test_class_of_one_household_has_no_t_test(spark):
    from tillroll.operators.stats import compare_by_churn

    several = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 4.0), (1, 3.0)], "churn INT, f DOUBLE")
    row = compare_by_churn(several, ["f"]).first()
    assert row.t_statistic is None and row.p_value is None and row.mean1 == 3.0 and row.median0 == 2.0
    assert compare_by_churn(several.filter("churn = 0"), ["f"]).first().p_value is None


def direct_lowess(x, y, at, frac=2 / 3, passes=3):
    """Robust local fit by its definition, with residuals at every point of the data."""
    robust = np.ones(len(x))

    def fit(x0):
        d = np.abs(x - x0)
        h = np.sort(d)[int(np.ceil(frac * len(x))) - 1]
        w = robust * (np.clip(1 - (d / h) ** 3, 0, None) ** 3 if h > 0 else d == 0)
        mx, my = np.average(x, weights=w), np.average(y, weights=w)
        vx = np.average(x * x, weights=w) - mx * mx
        return my + (np.average(x * y, weights=w) - mx * my) / vx * (x0 - mx) if vx > 1e-12 else my

    for _ in range(passes):
        residual = y - np.array([fit(v) for v in x])
        robust = np.clip(1 - (residual / (6 * np.median(np.abs(residual)))) ** 2, 0, None) ** 2
    return np.array([fit(v) for v in at])


def test_lowess_matches_a_direct_fit_on_long_tails(spark):
    from tillroll.operators.stats import lowess_curves

    rng = np.random.default_rng(3)
    x = np.concatenate([np.zeros(90), rng.standard_normal(150), rng.standard_normal(10) * 40])
    y = (rng.random(250) < 0.3 + 0.3 * (x < -0.5)).astype(int)
    df = spark.createDataFrame([(int(b), float(a)) for a, b in zip(x, y)], "churn INT, f DOUBLE")
    # Residuals are interpolated between points; as many points as rows leave no gap.
    curve = lowess_curves(df, ["f"], points=250).orderBy("point").collect()
    assert np.abs(np.array([r.fitted for r in curve]) - direct_lowess(x, y, [r.x for r in curve])).max() < 0.01
    constant = lowess_curves(df.filter("churn = 0"), ["f"]).collect()
    assert all(abs(r.fitted) < 1e-9 for r in constant)


def test_comparing_rows_is_spread_by_their_number(spark, monkeypatch):
    # Made-up rows for the test: every row three times, with nulls and both zeros.
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    rows = [(i, None if i % 7 == 0 else "x", 0.0 if n else -0.0) for n in range(3) for i in range(500)]
    table = spark.createDataFrame(rows, "a long, b string, c double").coalesce(1)
    compared = quality.equal_rows(table)
    assert compared.rdd.getNumPartitions() == 17
    assert [tuple(r) for r in compared.groupBy("_k").count().collect()] == [(3, 500)]
    assert quality.repeated_row_count(table).first().repeated_rows == 1000
    assert [tuple(r) for r in quality.duplicate_rows({"t": table}).collect()] == [("t", 1500, 1000, 500)]
