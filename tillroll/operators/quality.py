"""Profiling and cleaning: nulls, repeats, value domains, keys, zeros and products."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import is_merchandise, pct
from tillroll.functions.frames import inline_rows, join_dimension


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: declared type, nulls and completeness; per table, null cells
    and rows without any null. One aggregate pass per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
        aggs.append(F.count_if(~F.exists(F.array(*[F.col(c).isNull() for c in cols]), lambda x: x)).alias("_complete"))
        one = df.agg(*aggs)
        rows = inline_rows(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(df.schema[c].dataType.simpleString().upper()).alias("data_type"),
                    F.col(f"_n{i}").alias("null_count"),
                    F.lit(i).alias("_pos"),
                )
                for i, c in enumerate(cols)
            ]
        )
        null_cells = sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0))
        parts.append(
            one.select(
                F.lit(name).alias("table_name"),
                "_rows",
                "_complete",
                null_cells.alias("table_null_cells"),
                rows,
            )
        )
    out = _union(parts)
    return out.select(
        "table_name",
        "column_name",
        "data_type",
        F.col("null_count").cast("long"),
        pct(F.col("_rows") - F.col("null_count"), F.col("_rows")).alias("completeness_pct"),
        F.col("table_null_cells").cast("long"),
        F.col("_complete").cast("long").alias("complete_rows"),
    )


#: Rows that one task compares, and the most tasks. Up to 200 receivers, Spark writes shuffled
#: rows straight to files; beyond that a task gathers all that it sends in memory.
ROWS_PER_TASK, MOST_TASKS = 250_000, 200


def equal_rows(df: DataFrame) -> DataFrame:
    """Each different row once, with the number ``_k`` of rows equal to it (nulls equal).

    Rows are dealt out before they are grouped, as grouping first would hold nearly every row
    of an input split in one task's memory. At least two tasks do it: single ones of several
    tables may be run as one.
    """
    tasks = min(MOST_TASKS, df.count() // ROWS_PER_TASK + 2)
    dealt = df.withColumn("_deal", F.xxhash64(*df.columns)).repartition(tasks, "_deal")
    return dealt.groupBy("_deal", *df.columns).agg(F.count(F.lit(1)).alias("_k")).drop("_deal")


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, rows repeating an earlier row on every column (nulls equal), distinct rows."""
    parts = []
    for name, df in tables.items():
        groups = equal_rows(df)
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "distinct_rows",
            )
        )
    return _union(parts)


def repeated_row_count(df: DataFrame) -> DataFrame:
    """One row: rows beyond the first of each group of equal rows."""
    groups = equal_rows(df)
    return groups.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("repeated_rows"))


# Categorical columns profiled per table.
CATEGORICAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "demographics": (
        "age",
        "income",
        "home_ownership",
        "marital_status",
        "household_size",
        "household_comp",
        "kids_count",
    ),
    "products": ("department", "brand"),
    "campaign_descriptions": ("campaign_type",),
    "promotions": ("display_location", "mailer_location"),
}


def categorical_value_counts(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Rows and percents per stored value of each categorical column, null included."""
    parts = []
    for name, cols in columns.items():
        df = tables[name]
        long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
            [], list(cols), "column_name", "value"
        )
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        w = Window.partitionBy("column_name")
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "value",
                F.col("rows").cast("long"),
                pct(F.col("rows"), F.sum("rows").over(w)).alias("pct_of_rows"),
                F.when(
                    F.col("value").isNotNull(),
                    pct(F.col("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).over(w)),
                ).alias("pct_of_non_null"),
            )
        )
    return _union(parts)


# Join-key columns per table.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "transaction_lines": ("household_id", "store_id", "basket_id", "product_id"),
    "demographics": ("household_id",),
    "products": ("product_id", "manufacturer_id", "department", "product_category"),
    "campaigns": ("campaign_id", "household_id"),
    "coupons": ("coupon_upc", "product_id", "campaign_id"),
    "coupon_redemptions": ("household_id", "coupon_upc", "campaign_id"),
    "promotions": ("product_id", "store_id", "week"),
}


def key_cardinality(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = KEY_COLUMNS
) -> DataFrame:
    """Exact distinct non-null values, null rows and rows of every key column.

    Each column is read and counted by itself. An empty table gives zeros.
    """
    parts = []
    for name, cols in columns.items():
        for c in cols:
            per_value = tables[name].groupBy(F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("_k"))
            nulls = F.sum(F.when(F.col("_v").isNull(), F.col("_k")))
            counts = per_value.agg(
                F.count("_v").cast("long").alias("distinct_values"),
                F.coalesce(nulls, F.lit(0)).cast("long").alias("null_rows"),
                F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("rows"),
            )
            parts.append(counts.select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*"))
    return _union(parts)


MONEY_MEASURES = ("sales_value", "retail_disc", "coupon_disc", "coupon_match_disc")


def nonzero_lines(lines: DataFrame, measures: Sequence[str] = MONEY_MEASURES) -> DataFrame:
    """Lines where every measure is non-zero; a null counts as non-zero."""
    keep = F.lit(True)
    for m in measures:
        keep = keep & ~F.col(m).eqNullSafe(F.lit(0.0))
    return lines.filter(keep)


def zero_measure_profile(lines: DataFrame, measures: Sequence[str] = MONEY_MEASURES) -> DataFrame:
    """Zeros, maximum and nulls per measure, and lines kept and removed by nonzero_lines."""
    keep = F.lit(True)
    for m in measures:
        keep = keep & ~F.col(m).eqNullSafe(F.lit(0.0))
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(keep).alias("_kept")]
    for i, m in enumerate(measures):
        aggs += [
            F.count_if(F.col(m) == 0).alias(f"_z{i}"),
            F.max(m).alias(f"_m{i}"),
            F.count_if(F.col(m).isNull()).alias(f"_n{i}"),
        ]
    one = lines.agg(*aggs)
    rows = inline_rows(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"_z{i}").cast("long").alias("zero_count"),
                F.col(f"_m{i}").cast("double").alias("max_value"),
                F.col(f"_n{i}").cast("long").alias("null_count"),
            )
            for i, m in enumerate(measures)
        ]
    )
    return one.select(rows, F.col("_kept").cast("long").alias("rows_kept"), (F.col("_rows") - F.col("_kept")).cast("long").alias("rows_removed"))


def product_missingness(spark: SparkSession, products: DataFrame) -> DataFrame:
    """Overlap of missing category and type (all four cells), and null rates per department."""
    cells = spark.createDataFrame(
        [(a, b) for a in (False, True) for b in (False, True)],
        "category_missing BOOLEAN, type_missing BOOLEAN",
    )
    counts = products.groupBy(
        F.col("product_category").isNull().alias("category_missing"),
        F.col("product_type").isNull().alias("type_missing"),
    ).agg(F.count(F.lit(1)).alias("_k"))
    overlap = cells.join(counts, ["category_missing", "type_missing"], "left").select(
        F.lit("overlap").alias("kind"),
        F.lit(None).cast("string").alias("department"),
        "category_missing",
        "type_missing",
        F.coalesce(F.col("_k"), F.lit(0)).cast("long").alias("products"),
        F.lit(None).cast("double").alias("package_null_rate"),
        F.lit(None).cast("double").alias("category_null_rate"),
    )
    by_department = products.groupBy("department").agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.avg(F.col("package_size").isNull().cast("double")).alias("package_null_rate"),
        F.avg(F.col("product_category").isNull().cast("double")).alias("category_null_rate"),
    ).select(
        F.lit("department").alias("kind"),
        "department",
        F.lit(None).cast("boolean").alias("category_missing"),
        F.lit(None).cast("boolean").alias("type_missing"),
        "products",
        "package_null_rate",
        "category_null_rate",
    )
    return overlap.unionByName(by_department)


def clean_products(products: DataFrame) -> DataFrame:
    """Null category and type fall back to the department, then 'Unknown'; no package size."""
    fallback = F.coalesce(F.col("department"), F.lit("Unknown"))
    return products.select(
        "product_id",
        "manufacturer_id",
        "department",
        "brand",
        F.coalesce(F.col("product_category"), fallback).alias("product_category"),
        F.coalesce(F.col("product_type"), fallback).alias("product_type"),
    )


def rare_category_report(products: DataFrame, threshold: int = 100) -> DataFrame:
    """Categories by catalogue size with a rare flag below threshold products."""
    total = products.agg(F.count(F.lit(1)).alias("_all"))
    counts = (
        products.filter(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("products"))
        .crossJoin(F.broadcast(total))
    )
    everything = Window.partitionBy()
    ranked = counts.select(
        "product_category",
        F.col("products").cast("long"),
        pct(F.col("products"), F.col("_all")).alias("share_pct"),
        (F.col("products") < threshold).alias("is_rare"),
        F.row_number().over(Window.orderBy(F.col("products").desc(), F.col("product_category"))).alias("size_rank"),
        F.count_if(F.col("products") < threshold).over(everything).cast("long").alias("rare_categories"),
        F.count(F.lit(1)).over(everything).alias("_categories"),
    )
    return ranked.withColumn("rare_pct", pct(F.col("rare_categories"), F.col("_categories"))).drop("_categories")


def key_overlap(left: DataFrame, right: DataFrame, key: str, right_name: str) -> DataFrame:
    """Distinct non-null keys in left only, right only and both, and coverage of left."""
    lk = left.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_l", F.lit(1))
    rk = right.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_r", F.lit(1))
    both = lk.join(rk, key, "full")
    return both.agg(
        F.count_if(F.col("_r").isNull()).cast("long").alias("left_only"),
        F.count_if(F.col("_l").isNull()).cast("long").alias("right_only"),
        F.count_if(F.col("_l").isNotNull() & F.col("_r").isNotNull()).cast("long").alias("both"),
        F.count(F.col("_l")).alias("_left"),
    ).select(
        F.lit(right_name).alias("right_table"),
        "left_only",
        "right_only",
        "both",
        pct(F.col("both"), F.col("_left")).alias("coverage_pct"),
    )


def merchandise_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with department, brand and category, without non-merchandise categories."""
    attrs = products.select("product_id", "department", "brand", "product_category")
    enriched = join_dimension(lines, attrs, "product_id", "left")
    return enriched.filter(is_merchandise(F.col("product_category"))).select(
        *lines.columns, "department", "brand", "product_category"
    )


def sample_rows(df: DataFrame, n: int = 200_000, seed: int = 42, oversample: float = 1.2) -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement, fixed by seed and content.

    Each row gets a seeded hash of its values mapped to [0, 1). Rows below a threshold
    slightly above n / rows are kept without any shuffle; only those candidates are
    ordered, equal rows numbered apart, and the first n taken. If too few rows pass the
    threshold it is raised, so the result is always exactly min(n, rows) rows.
    """
    rows = df.count()
    if rows <= n:
        return df
    u = (F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]).bitwiseAND(F.lit((1 << 53) - 1))).cast(
        "double"
    ) / F.lit(float(1 << 53))
    keyed = df.withColumn("_u", u)
    fraction = min(1.0, oversample * n / rows + 1e-6)
    while True:
        candidates = keyed.filter(F.col("_u") < F.lit(fraction))
        if fraction >= 1.0 or candidates.count() >= n:
            break
        fraction = min(1.0, fraction * 2)
    same = Window.partitionBy(*df.columns).orderBy(F.col("_u"))
    numbered = candidates.withColumn("_r", F.row_number().over(same))
    return numbered.orderBy("_u", F.xxhash64(F.lit(seed), F.col("_r"), *[F.col(c) for c in df.columns]), "_r").limit(n).select(*df.columns)
