"""Clustering of integer vectors around centroids, with lower bounds from pivots."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.plans.workspace import Workspace

#: First centroids that serve as pivots; every pair of them gives a bound.
PIVOTS = 6
#: Vectors compared with all centroids at a time.
ROWS = 4096
#: Largest size of a component for which squared distances stay exact in 64 bits.
LARGEST = 1 << 26
#: What rounding may add to a product of two distances, relative to it.
SLACK = 1e-14


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two arrays of 64-bit integers."""
    return ((a - b) ** 2).sum(axis=-1)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector and centroid, a distance that theirs cannot fall below.

    By Ptolemy's inequality, for pivots p and q: d(v, c) * d(p, q) is at least
    |d(v, p) * d(c, q) - d(v, q) * d(c, p)|. Rounding is always taken off the bound.
    """
    of_centroids = np.sqrt(squared_distances(centroids[:, None], pivots[None]))
    between = np.sqrt(squared_distances(pivots[:, None], pivots[None]))
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        if between[p, q] > 0:
            one = to_pivots[:, p, None] * of_centroids[None, :, q]
            two = to_pivots[:, q, None] * of_centroids[None, :, p]
            np.maximum(bounds, (np.abs(one - two) - SLACK * (one + two)) / between[p, q], out=bounds)
    return bounds * (1 - SLACK)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared
    distance. Centroids whose bound exceeds the distance to the most promising one are
    ruled out; all others are measured exactly."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    first = bounds.argmin(axis=1)
    best = squared_distances(vectors, centroids[first])
    row, number = np.nonzero(bounds <= np.sqrt(best)[:, None] * (1 + SLACK))
    distance = np.full(bounds.shape, np.iinfo(np.int64).max)
    distance[row, number] = squared_distances(vectors[row], centroids[number])
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(vectors)), cluster]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of at most ``ROWS`` rows with their vectors and distances to the pivots."""
    for batch in batches:
        for low in range(0, len(batch), ROWS):
            part = batch.slice(low, ROWS)
            yield part, *(part[name].flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1) for name in ("vector", "to_pivots"))


def move_centroids(points: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Centroids at the floored mean of the vectors that are nearest to each; one that is
    nearest to none stays. Tasks send one sum for each centroid and component."""
    size = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), size + 1), dtype=np.int64)
        for _, vectors, to_pivots in _batches(batches):
            cluster, _ = nearest(vectors, to_pivots, centroids, pivots)
            np.add.at(sums[:, :size], cluster, vectors)
            sums[:, size] += np.bincount(cluster, minlength=len(centroids))
        cluster, at = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(at), pa.array(sums.ravel())], ["cluster", "at", "sum"])

    total = np.zeros((len(centroids), size + 1), dtype=object)
    for row in points.select("vector", "to_pivots").mapInArrow(add_up, "cluster long, at long, sum long").groupBy("cluster", "at").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect():
        total[row["cluster"], row["at"]] = int(row["sum"])
    moved = centroids.copy()
    for cluster in np.flatnonzero(total[:, size]):
        moved[cluster] = [value // total[cluster, size] for value in total[cluster, :size]]
    return moved


def cluster_vectors(vectors: DataFrame, start: Column, k: int, rounds: int, vector: str = "vector") -> DataFrame:
    """Assign integer vectors of one length to k centroids that are moved rounds times.

    The centroids start at the k vectors with the smallest value of start; ties go by the
    vectors themselves. Every round assigns all vectors to the nearest centroid by squared
    Euclidean distance, the smaller number among equals, and moves each centroid to the
    floored mean of its vectors. Distances to the pivots are computed once and kept.

    Adds cluster, distance (squared), cluster_inertia and inertia (distance summed over
    the cluster and over all rows) and centroid_sha256, a digest of the final centroid's
    components, written as decimal integers and joined by commas. Older columns of these
    names are replaced. With fewer than k rows there are as many centroids as rows; an
    empty table stays empty. Components must lie within 2**26 of zero; others are an error.
    """
    work = Workspace(vectors.sparkSession, "centroids")
    added = ["cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    others = [F.col(c) for c in vectors.columns if c == vector or c not in added]
    rows = vectors.select(F.struct(*others).alias("row"), F.col(vector).cast("array<long>").alias("vector"), start.alias("start"))
    first = [r[0] for r in rows.select("vector", "start").orderBy("start", "vector").limit(k).collect()]
    if not first:
        kinds = ("int", "long", "long", "long", "string")
        return rows.limit(0).select("row.*", *[F.lit(None).cast(kind).alias(name) for name, kind in zip(added, kinds)])
    centroids = np.array(first, dtype=np.int64)
    pivots = np.unique(centroids, axis=0)[:PIVOTS]
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
        for batch in batches:
            found = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            if np.abs(found).max(initial=0) > LARGEST:
                raise ValueError(f"components beyond {LARGEST} have no exact distance")
            to_pivots = np.sqrt(squared_distances(found[:, None], pivots[None]))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["vector"], lists(to_pivots)], ["row", "vector", "to_pivots"])

    row = rows.schema["row"]
    schema = T.StructType([row, rows.schema["vector"], T.StructField("to_pivots", T.ArrayType(T.DoubleType()))])
    points = work.save(rows.drop("start").mapInArrow(measure, schema), "points")
    for _ in range(rounds):
        centroids = move_centroids(points, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found, to_pivots in _batches(batches):
            cluster, distance = nearest(found, to_pivots, centroids, pivots)
            yield pa.RecordBatch.from_arrays([part["row"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["row", "cluster", "distance"])

    schema = T.StructType([row, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    assigned = work.save(points.mapInArrow(assign, schema), "assigned")
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    digests = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.crossJoin(F.broadcast(sums.agg(F.sum("cluster_inertia").alias("inertia")))).join(F.broadcast(digests), "cluster")
    return assigned.join(F.broadcast(sums), "cluster").select("row.*", *added)


def cluster_report(embeddings: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256) -> DataFrame:
    """Clusters of the embeddings with exactly dimensions finite components, as integers
    floor(scale * x); all others are left out. The start is chosen by a hash of vec_id."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = embeddings.filter((F.size("embedding") == dimensions) & F.forall("embedding", finite))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    start = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return cluster_vectors(usable.select("vec_id", whole.alias("vector")), start, k, rounds).drop("vector")
