"""Whitening of embeddings by the eigenvectors of their covariance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.frames import ordered_positions
from tillroll.plans.workspace import Workspace

#: Rows and columns of a block.
BLOCK = 1024
#: Blocks of rows whose products one task adds up.
BLOCKS_PER_SUM = 64
#: Eigenvalues below this share of the largest are rounding errors.
NOISE = 1e-12


def _cut(rows: np.ndarray, number: int, most: int) -> Iterator[tuple[tuple[int, int], DenseMatrix]]:
    """A group of rows in blocks of at most most columns; number tells its place from the top."""
    for j, low in enumerate(range(0, rows.shape[1], most)):
        part = rows[:, low : low + most]
        yield (number, j), DenseMatrix(*part.shape, part.ravel(order="F"))


def _distribute(indexed: DataFrame, n: int, size: int) -> BlockMatrix:
    """The n rows (index, centred) as a matrix of blocks, each packed by one task."""
    most = BLOCK

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        values = table["centred"].combine_chunks().flatten().to_numpy()
        return pa.table({"number": [table["index"][0].as_py() // most], "height": [len(table)], "rows": [values.tobytes()]})

    packed = indexed.groupBy(F.floor(F.col("index") / BLOCK)).applyInArrow(pack, "number long, height long, rows binary")
    blocks = packed.rdd.flatMap(lambda b: _cut(np.frombuffer(b["rows"]).reshape(b["height"], size), b["number"], most))
    return BlockMatrix(blocks, BLOCK, BLOCK, n, size)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix transposed times itself, a local one of its columns by its columns.

    Row blocks are shared by many sums, so that no task receives all of them; Python's
    ``multiply`` has no argument for that.
    """
    sums = -(-matrix.numRowBlocks // BLOCKS_PER_SUM)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, sums)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int, vector: str = "vector") -> DataFrame:
    """Project integer vectors of one length onto the principal components of all of them,
    each scaled to a variance of one.

    Components are the unit eigenvectors of the covariance (divisor n), numbered from 1 by
    falling eigenvalue; those without variance are left out. Returns for every row and
    component the other columns with component, n (rows), deviation (exact sum of squares
    of n * x - S, where S is the sum of all vectors), whitened, explained (the component's
    share of the variance) and identity_error (largest entry by which the covariance of
    the whitened rows differs from the identity). Older columns of these names are
    replaced. An empty table, or one of equal rows only, gives no rows.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "whitening")
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    others = [F.col(c) for c in vectors.columns if c not in (vector, *added)]
    rows = work.save(vectors.select(F.struct(*others).alias("row"), F.col(vector).alias("vector")), "vectors")
    n = rows.count()
    sums = [r["sum"] for r in rows.select(F.posexplode(vector).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).orderBy("at").collect()]
    if not sums:
        kinds = ("int", "long", "decimal(38,0)", "double", "double", "double")
        return rows.limit(0).select("row.*", *[F.lit(None).cast(kind).alias(name) for name, kind in zip(added, kinds)])

    # Differences from the mean, times n: whole numbers without any rounding.
    apart = F.zip_with("vector", F.lit(sums), lambda x, total: n * x - total)
    exact = lambda x: x.cast("decimal(18,0)")
    squares = F.aggregate("apart", F.lit(0).cast("decimal(38,0)"), lambda done, x: (done + exact(x) * exact(x)).cast("decimal(38,0)"))
    bucket = F.pmod(F.xxhash64("vector"), F.lit(n // (64 * BLOCK) + 1))
    keyed = rows.select("row", apart.alias("apart"), bucket.alias("_bucket"), F.lit(0).alias("all"))
    placed = ordered_positions(keyed, ["all"], [F.col("apart")], "index")
    centred = F.transform("apart", lambda x: x / F.lit(float(n)))
    indexed = work.save(placed.select("row", (F.col("index") - 1).alias("index"), squares.alias("deviation"), centred.alias("centred")), "centred")

    matrix = _distribute(indexed.select("index", "centred"), n, len(sums))
    covariance = _scatter(matrix) / n
    values, axes = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > NOISE * values[-1]]
    if not kept:
        return whiten(vectors.limit(0), components, vector)
    scaled = axes[:, kept] / np.sqrt(values[kept])
    weights = [block for i, low in enumerate(range(0, len(sums), BLOCK)) for block in _cut(scaled[low : low + BLOCK], i, BLOCK)]
    weights = BlockMatrix(spark.sparkContext.parallelize(weights), BLOCK, BLOCK, len(sums), len(kept))
    projected = matrix.multiply(weights)
    error = float(np.abs(_scatter(projected) / n - np.eye(len(kept))).max())

    height = matrix.rowsPerBlock
    found = projected.blocks.flatMap(lambda block: enumerate(block[1].toArray().tolist(), block[0][0] * height))
    found = spark.createDataFrame(found, "index long, whitened array<double>")
    share = F.lit([float(values[i] / np.trace(covariance)) for i in kept])
    each = indexed.join(found, "index").select("row", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "row.*",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(share, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitening_report(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """The whitened embeddings, taken as integers floor(1024 * x) + 100000.

    Vectors that are null, empty or hold null or non-finite entries are left out, as are
    those whose length is not the commonest (the longest of equally common ones).
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = embeddings.filter((F.size("embedding") > 0) & F.forall("embedding", finite))
    length = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100000)
    same = usable.filter(F.size("embedding") == (length["size"] if length else 0))
    return whiten(same.select("vec_id", whole.alias("vector")), components).withColumn("deviation", F.col("deviation").cast("long"))
