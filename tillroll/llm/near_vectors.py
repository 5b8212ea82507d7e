"""Near-copies among embeddings by collision-counting projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.plans.workspace import Workspace

#: Lists that each vector is entered in: the projections where it lies farthest out.
ENTRIES = 12
#: Vectors that a list holds on average; the number of projections grows with the input.
LIST_SIZE = 256
#: Vectors that one task compares with each other.
BLOCK = 2048
#: Projections on which the collisions of a pair are counted.
COUNTED = 48
#: Share of pairs just at the threshold that the count may miss.
MISSED = 0.001


def directions(dimensions: int, n: int, seed: int) -> np.ndarray:
    """Random directions; projections of two unit vectors on one of them differ by a
    normal deviate whose variance is the square of the vectors' distance."""
    return np.random.default_rng([seed, dimensions, n]).standard_normal((dimensions, n), dtype=np.float32)


def least_collisions(share: float) -> int:
    """The count of collisions that a pair reaches but for MISSED, if each has this chance."""
    below = 0.0
    for n in range(COUNTED + 1):
        below += math.comb(COUNTED, n) * share**n * (1 - share) ** (COUNTED - n)
        if below > MISSED:
            return n
    return COUNTED


def _entries(vectors: DataFrame, projections: int) -> DataFrame:
    """Each vector in the sorted lists of its outermost projections, either side apart."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            for dimensions in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dimensions))
                unit = part["embedding"].flatten().to_numpy().astype(np.float32).reshape(-1, dimensions)
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                for low in range(0, len(unit), 1024):
                    value = unit[low : low + 1024] @ directions(dimensions, projections, 1)
                    most = min(ENTRIES, projections)
                    top = np.sort(np.argpartition(-np.abs(value), most - 1, axis=1)[:, :most], axis=1)
                    chosen = np.take_along_axis(value, top, axis=1)
                    lists = (top * 2 + (chosen < 0)).astype(np.int32)
                    row = pa.array(np.repeat(np.arange(low, low + len(value)), most))
                    every = pa.ListArray.from_arrays(pa.array(np.arange(0, lists.size + 1, most, dtype=np.int32)), pa.array(lists.ravel()))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(lists.size, dimensions, np.int32)),
                            pa.array(lists.ravel()),
                            pa.array(np.abs(chosen).ravel()),
                            every.take(pa.array(np.repeat(np.arange(len(value)), most))),
                            *(part[name].take(row) for name in ("node", "copies", "embedding")),
                        ],
                        ["dimensions", "list", "value", "lists", "node", "copies", "embedding"],
                    )

    return vectors.mapInArrow(enter, "dimensions int, list int, value float, lists array<int>, node long, copies long, embedding array<float>")


def compare_list(table: pa.Table, threshold: float) -> pa.Table:
    """Links within one list: per vector the copies it is linked with here, and the first
    vector of its linked group. A pair is counted only in the first list that it shares."""
    table = table.sort_by("value")
    column = lambda name: table[name].combine_chunks()
    node, copies, side, value = (table[name].to_numpy() for name in ("node", "copies", "side", "value"))
    own = int(table["list"][0].as_py())
    vectors = column("embedding").flatten().to_numpy().astype(np.float64).reshape(len(table), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    lists = column("lists").flatten().to_numpy().reshape(len(table), -1)
    distance = math.sqrt(2 * max(1 - threshold, 1e-12))
    least = least_collisions(math.erf(2 / math.sqrt(2)))
    counted = vectors.astype(np.float32) @ directions(vectors.shape[1], COUNTED, 2)
    whole = len(np.unique(side)) < 2
    links, label = np.zeros(len(table), dtype=np.int64), np.arange(len(table))
    last = np.searchsorted(value, value + 4 * distance, side="right")
    for i in range(len(table)):
        near = slice(i + 1, last[i])
        hits = (np.abs(counted[near] - counted[i]) <= 2 * distance).sum(axis=1)
        found = np.flatnonzero(hits >= least) + i + 1
        if not whole:
            found = found[side[found] != side[i]]
        found = found[vectors[found] @ vectors[i] >= threshold]
        if len(found):
            shared = np.where(np.isin(lists[found], lists[i]), lists[found], np.iinfo(np.int32).max).min(axis=1)
            found = found[shared == own]
        if len(found):
            links[found] += copies[i]
            links[i] += copies[found].sum()
            groups = np.unique(label[np.append(found, i)])
            label[np.isin(label, groups)] = groups[0]
    some = links > 0
    return pa.table({"u": pa.array(node[some]), "v": pa.array(node[label[some]]), "links": pa.array(links[some])})


def link_near_vectors(vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least threshold, and group what links connect.

    Vectors are sorted along many random projections. Each is compared where it lies
    farthest out, with those in a window around it; pairs that also fall into each other's
    windows on enough further projections are verified in double precision. The count that
    is enough follows from the wanted recall at the threshold. Nothing below the threshold
    is linked; a pair just at it is found with a chance of about 0.99, a closer one more
    surely. Equal vectors are compared once and count with all their copies. Lists of more
    than ``BLOCK`` vectors are split into pairs of blocks.

    Returns key, n_links (other rows linked directly), component_id (smallest key reachable,
    itself included) and kept (whether it is that one) for every row. A vector that is null,
    empty, zero or holds null or non-finite components is linked with nothing, as are
    vectors of different lengths.
    """
    work = Workspace(vectors.sparkSession, "near-vectors")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(key, F.when(usable, F.col(vector).cast("array<float>")).alias("embedding")).withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    distinct = work.save(rows.filter("node is not null").groupBy("node", "embedding").agg(F.count("*").alias("copies")), "distinct")
    projections = max(64, ENTRIES * distinct.count() // (2 * LIST_SIZE))
    entries = work.save(_entries(distinct, projections), "entries")
    blocks = entries.groupBy("dimensions", "list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = entries.join(blocks, ["dimensions", "list"]).withColumn("own", F.pmod(F.xxhash64("node", F.lit(1)), "blocks"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"a": F.least("own", "with"), "b": F.greatest("own", "with"), "side": (F.col("own") > F.col("with")).cast("int")}).drop("own", "with", "blocks")
    links = dealt.groupBy("dimensions", "list", "a", "b").applyInArrow(lambda table: compare_list(table, threshold), "u long, v long, links long")
    links = work.save(links, "links")
    linked = links.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(links.select("u", "v"), work)

    known = rows.filter("node is not null").select(key, "node")
    known = known.join(distinct.select("node", "copies"), "node").join(linked, "node", "left").join(components, "node", "left")
    known = known.select(key, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("root"))
    named = known.groupBy("root").agg(F.min(key).alias("component_id"))
    known = known.join(named, "root").select(key, "n_links", "component_id")
    alone = rows.filter("node is null").select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"))
    return known.union(alone).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
