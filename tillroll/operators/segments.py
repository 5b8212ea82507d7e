"""Demographic segments: penetration, spending, departments, cells and brand shares.

Merchandise lines of surveyed households are first reduced to one row per
(household, product) with quantity and cents; every segment report aggregates
that much smaller frame, which already carries the household's three segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import age_segment, cents, dollars, income_segment, is_merchandise, kids_segment, pct
from tillroll.functions.frames import exact_percentiles, join_dimension, top_within

SEGMENT_COLUMNS = {"income": "income_segment", "age": "age_segment", "kids": "kids_segment"}


def segment_households(demographics: DataFrame) -> DataFrame:
    """Income, age and kids segment of every demographics row."""
    return demographics.select(
        "household_id",
        income_segment(F.col("income")).alias("income_segment"),
        age_segment(F.col("age")).alias("age_segment"),
        kids_segment(F.col("kids_count")).alias("kids_segment"),
    )


def surveyed_product_totals(lines: DataFrame, products: DataFrame, demographics: DataFrame) -> DataFrame:
    """Merchandise quantity and cents per (surveyed household, product), with the
    product's department, brand and category and the household's segments."""
    per_pair = lines.groupBy("household_id", "product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(cents("sales_value")).alias("_c")
    )
    segments = segment_households(demographics)
    surveyed = join_dimension(per_pair, segments, "household_id", "inner")
    attrs = products.select("product_id", "department", "brand", "product_category")
    enriched = join_dimension(surveyed, attrs, "product_id", "left")
    return enriched.filter(is_merchandise(F.col("product_category")))


def _long_segments(totals: DataFrame, dims: list[str]) -> DataFrame:
    """One row per (dimension, segment) of each household-product row."""
    structs = [F.struct(F.lit(d).alias("dimension"), F.col(SEGMENT_COLUMNS[d]).alias("segment")) for d in dims]
    return totals.select("*", F.inline(F.array(*structs)))


def _penetration(totals: DataFrame, dims: list[str]) -> DataFrame:
    long = _long_segments(totals, dims).filter(F.col("segment") != "Unknown")
    buyers = long.groupBy("dimension", "segment").agg(F.count_distinct("household_id").alias("_seg_households"))
    per_cat = (
        long.filter(F.col("product_category").isNotNull())
        .groupBy("dimension", "segment", "product_category", "household_id")
        .agg(F.sum("quantity").alias("_q"), F.sum("_c").alias("_c"))
        .groupBy("dimension", "segment", "product_category")
        .agg(F.sum("_q").alias("quantity"), F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("households"))
    )
    return per_cat.join(F.broadcast(buyers), ["dimension", "segment"]).select(
        "dimension",
        "segment",
        "product_category",
        F.col("quantity").cast("long"),
        dollars("_c").alias("sales"),
        F.col("households").cast("long"),
        pct(F.col("households"), F.col("_seg_households")).alias("penetration"),
    )


def income_category_penetration(totals: DataFrame, k: int = 5) -> DataFrame:
    """Top k categories by household penetration within each income segment."""
    pen = _penetration(totals, ["income"])
    top = top_within(pen, ["segment"], [F.col("penetration").desc(), F.col("product_category")], k, "rank")
    return top.select(
        F.col("segment").alias("income_segment"),
        "product_category",
        F.col("rank").cast("int"),
        "quantity",
        "sales",
        "households",
        "penetration",
    )


def segment_category_penetration(totals: DataFrame, kids_top: int = 10, age_top: int = 8) -> DataFrame:
    """Top categories by penetration per kids segment (10) and per age segment (8)."""
    pen = _penetration(totals, ["kids", "age"])
    limit = F.when(F.col("dimension") == "kids", kids_top).otherwise(age_top)
    w = Window.partitionBy("dimension", "segment").orderBy(F.col("penetration").desc(), F.col("product_category"))
    ranked = pen.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return ranked.select(
        "dimension",
        "segment",
        "product_category",
        F.col("rank").cast("int"),
        "quantity",
        "sales",
        "households",
        "penetration",
    )


def penetration_gap(totals: DataFrame) -> DataFrame:
    """Penetration with kids minus without, per category, missing as 0."""
    pen = _penetration(totals, ["kids"])
    wide = pen.groupBy("product_category").agg(
        F.coalesce(F.max(F.when(F.col("segment") == "With Kids", F.col("penetration"))), F.lit(0.0)).alias("with_kids"),
        F.coalesce(F.max(F.when(F.col("segment") == "No Kids", F.col("penetration"))), F.lit(0.0)).alias("no_kids"),
    )
    gap = wide.withColumn("gap", F.col("with_kids") - F.col("no_kids"))
    rank = F.row_number().over(Window.orderBy(F.col("gap").desc(), F.col("product_category")))
    return gap.withColumn("gap_rank", rank.cast("int"))


def _household_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("household_id", "income_segment", "age_segment", "kids_segment").agg(
        F.sum("quantity").alias("_q"), F.sum("_c").alias("_c")
    )


def segment_spending(totals: DataFrame) -> DataFrame:
    """Mean and median household sales and quantity per income and kids segment."""
    per_household = _household_totals(totals)
    long = _long_segments(per_household, ["income", "kids"]).filter(F.col("segment") != "Unknown")
    main = long.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).cast("long").alias("households"),
        (F.sum("_c") / F.count(F.lit(1)) / F.lit(100.0)).alias("mean_sales"),
        F.avg("_q").alias("mean_quantity"),
    )
    keys = ["dimension", "segment"]
    sales = exact_percentiles(long, keys, "_c", [0.5]).select(*keys, (F.col("_q0") / 100.0).alias("median_sales"))
    quantity = exact_percentiles(long, keys, "_q", [0.5]).withColumnRenamed("_q0", "median_quantity")
    return main.join(sales, keys, "left").join(quantity, keys, "left").select(
        *keys, "households", "mean_sales", "median_sales", "mean_quantity", "median_quantity"
    )


def segment_departments(totals: DataFrame, income_top: int = 5, kids_top: int = 8) -> DataFrame:
    """Top departments by sales within each income segment (5) and kids segment (8)."""
    long = _long_segments(totals.filter(F.col("department").isNotNull()), ["income", "kids"]).filter(
        F.col("segment") != "Unknown"
    )
    per = (
        long.groupBy("dimension", "segment", "department", "household_id")
        .agg(F.sum("_c").alias("_c"), F.sum("quantity").alias("_q"))
        .groupBy("dimension", "segment", "department")
        .agg(F.sum("_c").alias("_c"), F.sum("_q").alias("_q"), F.count(F.lit(1)).alias("_h"))
    )
    limit = F.when(F.col("dimension") == "income", income_top).otherwise(kids_top)
    w = Window.partitionBy("dimension", "segment").orderBy(F.col("_c").desc(), F.col("department"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return ranked.select(
        "dimension",
        "segment",
        "department",
        F.col("rank").cast("int"),
        dollars("_c").alias("sales"),
        F.col("_q").cast("long").alias("quantity"),
        F.col("_h").cast("long").alias("households"),
    )


def segment_cell_spending(totals: DataFrame) -> DataFrame:
    """Mean household spend per (income, age, kids) cell, then unweighted means of the
    cell means along each dimension."""
    per_household = _household_totals(totals).filter(
        (F.col("income_segment") != "Unknown") & (F.col("age_segment") != "Unknown")
    )
    cells = per_household.groupBy("income_segment", "age_segment", "kids_segment").agg(
        F.count(F.lit(1)).cast("long").alias("households"),
        (F.sum("_c") / F.count(F.lit(1)) / F.lit(100.0)).alias("mean_spend"),
    )
    cell_rows = cells.select(
        F.lit("cell").alias("level"),
        "income_segment",
        "age_segment",
        "kids_segment",
        F.lit(1).cast("long").alias("cells"),
        "households",
        "mean_spend",
    )
    out = cell_rows
    for level, column in SEGMENT_COLUMNS.items():
        rolled = cells.groupBy(column).agg(
            F.count(F.lit(1)).cast("long").alias("cells"),
            F.sum("households").cast("long").alias("households"),
            F.avg("mean_spend").alias("mean_spend"),
        )
        others = {c: F.lit(None).cast("string").alias(c) for c in SEGMENT_COLUMNS.values() if c != column}
        out = out.unionByName(
            rolled.select(
                F.lit(level).alias("level"),
                *[others.get(c, F.col(c)) for c in ("income_segment", "age_segment", "kids_segment")],
                "cells",
                "households",
                "mean_spend",
            )
        )
    return out


def top_department_mix(spark, totals: DataFrame, k: int = 6) -> DataFrame:
    """Sales of the k largest departments by kids segment, zero-filled."""
    with_dept = totals.filter(F.col("department").isNotNull())
    by_dept = with_dept.groupBy("department").agg(F.sum("_c").alias("_c"))
    top = F.broadcast(by_dept.orderBy(F.col("_c").desc(), F.col("department")).limit(k).select("department"))
    segments = spark.createDataFrame([("No Kids",), ("With Kids",)], "kids_segment STRING")
    grid = segments.crossJoin(top)
    sales = with_dept.join(top, "department", "left_semi").groupBy("kids_segment", "department").agg(F.sum("_c").alias("_c"))
    return grid.join(sales, ["kids_segment", "department"], "left").select(
        "kids_segment", "department", dollars(F.coalesce(F.col("_c"), F.lit(0))).alias("sales")
    )


def segment_brand_share(totals: DataFrame) -> DataFrame:
    """Sales, buying households and share of segment sales per brand, by income and kids."""
    long = _long_segments(totals.filter(F.col("brand").isNotNull()), ["income", "kids"]).filter(
        F.col("segment") != "Unknown"
    )
    per = (
        long.groupBy("dimension", "segment", "brand", "household_id")
        .agg(F.sum("_c").alias("_c"))
        .groupBy("dimension", "segment", "brand")
        .agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_h"))
    )
    seg = Window.partitionBy("dimension", "segment")
    return per.select(
        "dimension",
        "segment",
        "brand",
        dollars("_c").alias("sales"),
        F.col("_h").cast("long").alias("households"),
        pct(F.col("_c"), F.sum("_c").over(seg)).alias("share_pct"),
    )


def spend_by_demographic(lines: DataFrame, demographics: DataFrame) -> DataFrame:
    """Mean household spend and households by raw age band and by household size."""
    spend = lines.groupBy("household_id").agg(F.sum(cents("sales_value")).alias("_c"))
    joined = join_dimension(spend, demographics.select("household_id", "age", "household_size"), "household_id", "inner")
    long = joined.unpivot(["household_id", "_c"], ["age", "household_size"], "attribute", "value")
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(
            F.count(F.lit(1)).cast("long").alias("households"),
            (F.sum("_c") / F.count(F.lit(1)) / F.lit(100.0)).alias("mean_spend"),
        )
    )
