"""Itemsets, sequences, recommendations, price response and the random forest against brute force."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.ml import PipelineModel

from tests.conftest import data_dir
from tillroll.operators import model, response
from tillroll.plans import jobs


def itemsets(baskets: list[set], percent: int = 1) -> dict:
    """All frequent sets by growing every frequent one by each item."""
    baskets = [b for b in baskets if len(b) > 1]
    count = lambda s: sum(s <= b for b in baskets)
    single = {i: count({i}) for i in set().union(*baskets)}
    level, found = [(i,) for i in single if 100 * single[i] >= percent * len(baskets)], {}
    often = [i for (i,) in level]
    while level:
        level = [s for s in {tuple(sorted({*s, i})) for s in level for i in often if i not in s} if 100 * count(set(s)) >= percent * len(baskets)]
        for s in level:
            support = count(set(s)) / len(baskets)
            found[" + ".join(s)] = (len(s), count(set(s)), support, support / math.prod(single[i] / len(baskets) for i in s))
    return found


def test_category_itemsets_of_the_smallest_tables(spark):
    root = data_dir("sf0.001")
    held = defaultdict(set)
    for r in jobs.merchandise_lines(spark, root).select("basket_id", "product_category").distinct().collect():
        held[r.basket_id] |= {r.product_category} - {None}
    found = jobs.frequent_category_itemsets(spark, root).collect()
    baskets = [b for b in held.values() if len(b) > 1]
    names = {r["items"] for r in found}
    assert len(names) == len(found) > 0
    for r in random.Random(1).sample(found, min(len(found), 200)):
        s = r["items"].split(" + ")
        assert r.baskets == sum(set(s) <= b for b in baskets) and 100 * r.baskets >= len(baskets)
        assert all(" + ".join(part) in names for k in range(2, len(s)) for part in combinations(s, k))


def test_elasticity_of_close_and_steady_prices(spark):
    # Made-up lines for the test: units fall with the square of the price; prices differ by 1 in 10,000.
    rows = [(1, w, 10**8 - 2 * w * 10**4, (10**8 - 2 * w * 10**4) * (1 + w / 10**4)) for w in range(5)]
    rows += [(2, w, 5, 10.0) for w in range(5)] + [(3, w, 5, 10.0 + w) for w in range(5)] + [(4, 1, 5, 10.0), (4, 2, 6, 10.0)]
    lines = spark.createDataFrame(rows, "product_id long, week long, quantity long, sales_value double")
    got = {r.product_id: r for r in response.price_elasticity(lines).collect()}
    assert got.keys() == {1, 3}
    assert got[1].elasticity == pytest.approx(-2, abs=5e-3) and got[1].r_squared == pytest.approx(1)
    assert (got[3].elasticity, got[3].r_squared, got[3].weeks, got[3].mean_price) == (0, None, 5, pytest.approx(2.4))


def test_forest_is_the_same_on_every_run(spark):
    root = data_dir("sf0.01")
    first, again = (sorted(jobs.churn_random_forest(spark, root).collect()) for _ in range(2))
    assert [r.random_forest for r in first] == [r.random_forest for r in again]
    assert [r.metric for r in first] == ["auc", "cross_entropy", "decision_loss", "precision", "sensitivity", "specificity"]


def test_forest_does_not_depend_on_row_order(spark, tmp_path):
    # Made-up households for the test: churn follows whether a and b have the same sign.
    rng = random.Random(2)
    rows = [(i, a, b, int((a > 0) == (b > 0))) for i in range(600) for a, b in [(rng.gauss(0, 1), rng.gauss(0, 1))]]
    scores = []
    for n in (1, 7):
        rng.shuffle(rows)
        table = spark.createDataFrame(rows, "household_id long, a double, b double, churn int").repartition(n)
        fitted = model.fit_forest(table, ["a", "b"], trees=100, rows_per_task=250)
        fitted.write().overwrite().save(str(tmp_path / "forest"))
        scored = model.score(PipelineModel.load(str(tmp_path / "forest")), table)
        scores.append({r.household_id: (r.score, r.churn) for r in scored.collect()})
    assert scores[0] == scores[1]
    assert sum((s > 0.5) == c for s, c in scores[0].values()) > 540
