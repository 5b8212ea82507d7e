"""Near-copies among made-up vectors against the full matrix of cosines."""

import random
from collections import Counter

import numpy as np

from tillroll.llm import near_vectors
from tillroll.llm.components import connected_components
from tillroll.plans.workspace import Workspace

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors_with_copies(n: int, seed: int, dimensions: int = 24) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = rng.standard_normal((n, dimensions))
    for i in range(1, n):
        if i % 3 == 0:
            rows[i] = rows[rng.integers(i)] * rng.choice([1, 2.5])
        elif i % 3 == 1:
            rows[i] = rows[rng.integers(i)]
            rows[i] += rng.standard_normal(dimensions) * np.linalg.norm(rows[i]) / dimensions**0.5 * rng.choice([0.1, 0.2, 0.3, 0.35])
    odd = [None, [], [0.0] * dimensions, [1.0] * (dimensions - 1), [1.0] * (dimensions - 1) + [float("nan")], [1.0, None], [float("inf")] * dimensions, [0.0] * dimensions]
    return [(i, list(map(float, row)), None) for i, row in enumerate(rows.astype(np.float32))] + [(n + i, x, 1) for i, x in enumerate(odd)]


def check_against_cosines(spark, rows, threshold=0.95):
    got = {r.vec_id: r for r in near_vectors.link_near_vectors(spark.createDataFrame(rows, SCHEMA), threshold).collect()}
    assert set(got) == {r[0] for r in rows}
    plain = [(i, v) for i, v, _ in rows if v and len(v) == len(rows[0][1]) and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v for _, v in plain])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    found = np.array([got[i].n_links for i, _ in plain])
    assert (found <= linked.sum(axis=1)).all()
    assert found.sum() >= 0.95 * linked.sum() > 0
    for r in got.values():
        assert r.kept == (r.vec_id == r.component_id) and r.component_id <= r.vec_id
    for i in {r[0] for r in rows} - {i for i, _ in plain}:
        assert (got[i].n_links, got[i].component_id) == (0, i)


def test_links_match_the_matrix_of_cosines(spark):
    check_against_cosines(spark, vectors_with_copies(900, 1))


def test_split_lists_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 50)
    base = vectors_with_copies(500, 2)
    rng = np.random.default_rng(3)
    near = np.array(base[0][1]) + rng.standard_normal((200, 24)) * 0.1
    check_against_cosines(spark, base + [(10_000 + i, list(map(float, v)), 0) for i, v in enumerate(near)])


def test_vectors_of_an_empty_table(spark):
    assert near_vectors.link_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(40)] + [(200, 200)]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "u long, v long"), Workspace(spark, "test"))
    assert Counter(map(tuple, got.collect())) == Counter([(i, 0) for i in range(61)] + [(i, 100) for i in range(100, 140)])
