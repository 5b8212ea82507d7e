"""Clusters and whitened vectors of made-up embeddings against NumPy."""

import hashlib

import numpy as np
import pytest

from tillroll.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster int, row string"


def made_up_vectors(n: int, dimensions: int) -> list[tuple]:
    # Made-up embeddings for the test: groups, repeated rows, ties and unusable ones.
    rng = np.random.default_rng(8)
    x = rng.standard_normal((n, dimensions)) + 3 * rng.standard_normal((7, dimensions))[rng.integers(0, 7, n)]
    x[n // 2 :: 9] = x[0]
    odd = [None, [], [float("nan")] * dimensions, [float("inf")] + [0.0] * (dimensions - 1), [None] + [1.0] * (dimensions - 1)]
    rows = [(i, list(map(float, v.astype(np.float32))), 3, "x") for i, v in enumerate(x)]
    return rows + [rows[5], rows[5]] + [(n + i, v, None, None) for i, v in enumerate(odd)]


def usable(rows: list[tuple], scale: int) -> tuple[list[int], np.ndarray]:
    kept = [(r[0], r[1]) for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()]
    return [i for i, _ in kept], np.floor(np.array([v for _, v in kept]) * scale).astype(np.int64)


@pytest.mark.parametrize("k, rounds", [(12, 3), (500, 1)])
def test_clusters_match_plain_assignment(spark, k, rounds):
    rows = made_up_vectors(300, 16)
    got = centroids.cluster_report(spark.createDataFrame(rows, SCHEMA).repartition(5), k, rounds, dimensions=16).collect()
    ids, x = usable(rows, 256)
    start = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:k]
    c = x[start].copy()
    for _ in range(rounds):
        nearest = ((x[:, None] - c) ** 2).sum(-1).argmin(1)
        for j in np.unique(nearest):
            c[j] = x[nearest == j].sum(0) // (nearest == j).sum()
    all_of_them = ((x[:, None] - c) ** 2).sum(-1)
    nearest, distance = all_of_them.argmin(1), all_of_them.min(1)
    digest = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in c]
    wanted = [(i, a, d, distance[nearest == a].sum(), distance.sum(), digest[a]) for i, a, d in zip(ids, nearest, distance)]
    assert sorted(map(tuple, got)) == sorted(wanted)


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(1)
    for size in (10, 10**3, 1 << 26):
        x, c = rng.integers(-size, size, (400, 8)), rng.integers(-size, size, (30, 8))
        x[:30] = c
        pivots = c[:6]
        bounds = centroids.lower_bounds(np.sqrt(centroids.squared_distances(x[:, None], pivots)), c, pivots)
        assert (bounds <= np.sqrt(centroids.squared_distances(x[:, None], c))).all()
        assert bounds.max() > 0


def test_whitened_vectors_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 7)
    monkeypatch.setattr(whitening, "BLOCKS_PER_SUM", 5)
    rows = made_up_vectors(150, 10)
    got = whitening.whitening_report(spark.createDataFrame(rows, SCHEMA).repartition(5), 4).collect()
    ids, x = usable(rows, 1024)
    x, n = x + 100000, len(ids)
    apart = n * x - x.sum(0)
    values, axes = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    wanted = apart / n @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 4 * n
    sign = {}
    for r in sorted(got, key=lambda r: -abs(r.whitened)):
        at = ids.index(r.vec_id)
        assert (r.n, r.deviation) == (n, (apart[at] ** 2).sum())
        value = wanted[at, r.component - 1]
        assert r.whitened == pytest.approx(sign.setdefault(r.component, np.sign(r.whitened * value)) * value, abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert 0 <= r.identity_error < 1e-9


def test_tables_without_variance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    equal = spark.createDataFrame([(i, [1.0, 2.0], 0, "") for i in range(4)], SCHEMA)
    assert whitening.whitening_report(empty).columns == whitening.whitening_report(equal).columns
    assert whitening.whitening_report(empty).count() == whitening.whitening_report(equal).count() == 0
    assert centroids.cluster_report(empty, dimensions=2).count() == 0
    assert {r.inertia for r in centroids.cluster_report(equal, dimensions=2).collect()} == {0}
    with pytest.raises(Exception, match="exact distance"):
        centroids.cluster_report(spark.createDataFrame([(1, [1e30, 0.0], 0, "")], SCHEMA), dimensions=2).count()
