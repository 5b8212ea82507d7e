"""Frame-level helpers: ordered levels, ranking, exact quantiles and descriptive stats."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def levels_frame(
    spark: SparkSession, values: Sequence[str], name: str, order_name: str | None = None
) -> DataFrame:
    """A small frame of the given values with their 1-based position."""
    rows = [(v, i + 1) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, f"{name} STRING, {order_name or name + '_order'} INT")
    return frame


def one_row(df: DataFrame) -> DataFrame:
    """Mark a one-row aggregate for broadcast; its size is fixed at one row."""
    return F.broadcast(df)


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str):
    """Add a 1-based row_number per partition in the given order."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, name: str
) -> DataFrame:
    """Keep the first k rows per partition in the given order, numbered 1..k.

    Spark plans the filter on row_number as a per-partition group limit, so each task
    keeps at most k rows per group before the final window.
    """
    ranked = rank_within(df, partition, order, name)
    return ranked.filter(F.col(name) <= k)


def long_features(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Unpivot feature columns to (keys..., feature, value DOUBLE) rows."""
    cast = df.select(*keys, *[F.col(f).cast("double").alias(f) for f in features])
    return cast.unpivot(list(keys), list(features), "feature", "value")


# Largest dimension table (in rows) that a join broadcasts to every task; beyond it
# the join is left to Spark's planner (sort-merge, or broadcast from runtime sizes).
BROADCAST_ROW_LIMIT = 500_000


def join_dimension(
    fact: DataFrame, dim: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Join a large fact frame to a dimension, broadcasting the dimension only after
    checking that its row count is within max_rows."""
    if dim.count() <= max_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)


#: Tasks over which spread_join deals the rows of one key.
SPREAD = 16


def spread_join(rows: DataFrame, looked_up: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join rows to a smaller table so that a very common key does not end in one task.

    Every looked-up row is sent to ``SPREAD`` places and each of the other rows to one of
    them. With how = "left", a key may have at most one looked-up row.
    """
    others = [c for c in rows.columns if c != on] or [on]
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*others), F.lit(SPREAD)).cast("int"))
    copied = looked_up.withColumn("_part", F.explode(F.lit(list(range(SPREAD)))))
    return dealt.join(copied, [on, "_part"], how).drop("_part")


def inline_rows(*structs: Column) -> Column:
    """Turn one row of aggregates into several rows: pass F.struct(...) per output row."""
    return F.inline(F.array(*structs))


def distinct_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: the exact number of distinct non-null values of a column.

    A distinct over one column is a plain two-phase aggregate that reads one column,
    instead of expanding every row once per distinct aggregate of a wider query.
    """
    return (
        df.select(column)
        .filter(F.col(column).isNotNull())
        .distinct()
        .agg(F.count(F.lit(1)).alias(alias))
    )


def cross_all(frames: list[DataFrame]) -> DataFrame:
    """Cross join one-row frames into a single row."""
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(F.broadcast(f))
    return out


def with_value_buckets(
    df: DataFrame, groups: Sequence[str], value: str, buckets: int, reference: DataFrame | None = None
) -> DataFrame:
    """Add _bucket, the value's range bucket within its group (0 .. buckets-1).

    Bucket edges are approximate quantiles of ``reference`` (default ``df``), so every
    bucket holds about the same number of reference rows; the edges of all groups form
    a small frame that is broadcast.
    """
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    ref = reference if reference is not None else df
    probs = [i / buckets for i in range(1, buckets)]
    edges = ref.groupBy(*groups).agg(F.percentile_approx(value, probs, 10000).alias("_edges"))
    v = F.col(value)
    return df.join(F.broadcast(edges), list(groups)).withColumn(
        "_bucket", F.size(F.filter("_edges", lambda e: e <= v)).cast("int")
    ).drop("_edges")


def ordered_positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Exact 1-based position of each row within its group, in the given order, for a
    frame that already has a _bucket column consistent with that order.

    Rows are numbered within (group, bucket); bucket offsets come from a running sum
    over per-bucket counts, a frame of at most groups x buckets rows. No task sorts a
    whole group.
    """
    counts = df.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bc"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (
        df.join(F.broadcast(offsets), [*groups, "_bucket"])
        .withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("long"))
        .drop("_off")
    )


def overall_positions(df: DataFrame, order: Sequence[Column], name: str, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Add the 1-based position of every row in an order without ties, in no single task.

    Rows are dealt into ranges of the order and written by ``save(df, name)``, which fixes
    the range of each. They are numbered within their range, after the rows of all earlier
    ranges; those counts are one row a range.
    """
    dealt = save(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), name)
    counts = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_k"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_k").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_range").orderBy(*order)
    placed = dealt.join(F.broadcast(offsets), "_range")
    return placed.withColumn(name, F.col("_off") + F.row_number().over(within)).drop("_range", "_off")


def value_positions(df: DataFrame, keys: Sequence[str], value: str, buckets: int = 64) -> DataFrame:
    """Per group and distinct non-null value ``_v``: its rows ``_c``, the position ``_last``
    of the last of them in ascending order, and the rows ``_n`` of the group.

    Equal values are counted first, so a task orders distinct values only, however many
    rows share one. The distinct values of a group are cut into buckets; running totals
    of the counts within buckets, and over them, give the positions.
    """
    data = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = data.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranged = with_value_buckets(counts, keys, "_v", buckets)
    group = Window.partitionBy(*keys)
    before = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(*keys, "_bucket")
        .agg(F.sum("_c").alias("_bc"))
        .select(*keys, "_bucket", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"), F.sum("_bc").over(group).alias("_n"))
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("_to", F.sum("_c").over(within)).join(F.broadcast(offsets), [*keys, "_bucket"])
    return placed.select(*keys, "_v", "_c", (F.col("_off") + F.col("_to")).alias("_last"), "_n")


def exact_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], buckets: int = 64
) -> DataFrame:
    """Linear-interpolation percentiles of ``value`` per group, one column ``_q<i>`` per
    probability. Null values are left out; a group with no values has no row.

    The two order statistics around (n - 1) p + 1 are picked by their positions
    (``value_positions``).
    """
    keys = list(groups) or ["_all"]
    placed = value_positions(df if groups else df.withColumn("_all", F.lit(0)), keys, value, buckets)
    last = F.col("_last")
    picks = []
    for i, p in enumerate(probs):
        rank = (F.col("_n") - 1) * F.lit(float(p)) + 1
        for name, place in (("lo", F.floor(rank)), ("hi", F.ceil(rank))):
            here = (place > last - F.col("_c")) & (place <= last)
            picks.append(F.max(F.when(here, F.col("_v"))).alias(f"_{name}{i}"))
    found = placed.groupBy(*keys).agg(F.max("_n").alias("_n"), *picks)
    quantiles = []
    for i, p in enumerate(probs):
        rank = (F.col("_n") - 1) * F.lit(float(p)) + 1
        low, high = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        quantiles.append((low + (rank - F.floor(rank)) * (high - low)).alias(f"_q{i}"))
    return found.select(*groups, *quantiles)
