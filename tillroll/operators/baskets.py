"""Market baskets: breadth, item support, association rules and pair counts.

Baskets are reduced to distinct (basket_id, item) rows first. Pair generation is a
self-join on basket_id after pruning to frequent items, so its work grows with the
square of the pruned basket width, never with all pairs of all items.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import cents, pct, ratio
from tillroll.functions.frames import join_dimension, overall_positions


def basket_items(merch: DataFrame, item: str) -> DataFrame:
    """Distinct non-null (basket_id, item) pairs."""
    return (
        merch.select("basket_id", F.col(item).alias("item"))
        .filter(F.col("item").isNotNull())
        .distinct()
    )


def basket_breadth(merch: DataFrame) -> DataFrame:
    """Distinct categories and value per basket, summarised over all baskets."""
    per_basket = merch.groupBy("basket_id").agg(
        F.count_distinct("product_category").alias("_k"), F.sum(cents("sales_value")).alias("_c")
    )
    return per_basket.agg(
        F.count(F.lit(1)).cast("long").alias("baskets"),
        F.avg("_k").alias("mean_categories"),
        (F.sum("_c") / F.count(F.lit(1)) / F.lit(100.0)).alias("mean_value"),
        F.count_if(F.col("_k") >= 2).cast("long").alias("multi2"),
        F.count_if(F.col("_k") >= 5).cast("long").alias("multi5"),
    ).select(
        "baskets",
        "mean_categories",
        "mean_value",
        "multi2",
        pct(F.col("multi2"), F.col("baskets")).alias("multi2_pct"),
        "multi5",
        pct(F.col("multi5"), F.col("baskets")).alias("multi5_pct"),
    )


def kept_baskets(items: DataFrame, min_items: int = 2) -> DataFrame:
    """Items of baskets holding at least min_items distinct items, with the basket size."""
    w = Window.partitionBy("basket_id")
    return items.withColumn("_size", F.count(F.lit(1)).over(w)).filter(F.col("_size") >= min_items)


def item_support(items: DataFrame, level: str, min_items: int = 2) -> DataFrame:
    """Share of multi-item baskets holding each item."""
    sizes = items.groupBy("basket_id").agg(F.count(F.lit(1)).alias("_size"))
    totals = sizes.agg(
        F.count_if(F.col("_size") >= min_items).alias("n_baskets"),
        F.count(F.lit(1)).alias("_with_item"),
    )
    kept = items.join(sizes.filter(F.col("_size") >= min_items).select("basket_id"), "basket_id", "left_semi")
    counts = kept.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.crossJoin(F.broadcast(totals)).select(
        F.lit(level).alias("level"),
        "item",
        F.col("baskets").cast("long"),
        pct(F.col("baskets"), F.col("n_baskets")).alias("support_pct"),
        F.col("n_baskets").cast("long"),
        pct(F.col("n_baskets"), F.col("_with_item")).alias("multi_share_pct"),
    )


def association_rules(
    items: DataFrame, min_support: float = 0.01, min_items: int = 2, persist=None
) -> DataFrame:
    """Ordered rules between items of kept baskets (at least min_items items).

    min_support prunes single items only; N stays the number of kept baskets. The
    surviving items number at most (mean basket width) / min_support, so they are
    broadcast as a bounded set. ``persist(df, name)``, when given, writes the kept
    basket items once so the counts and the pair self-join all read that table.
    """
    kept = kept_baskets(items, min_items)
    if persist is not None:
        kept = persist(kept, "kept_basket_items")
    n = kept.agg(F.count_distinct("basket_id").alias("_n"))
    support = kept.groupBy("item").agg(F.count(F.lit(1)).alias("_item_baskets")).crossJoin(F.broadcast(n))
    frequent = support.filter(F.col("_item_baskets") >= F.lit(min_support) * F.col("_n"))
    pruned = kept.join(F.broadcast(frequent.select("item")), "item", "left_semi")
    a = pruned.select("basket_id", F.col("item").alias("antecedent"))
    b = pruned.select("basket_id", F.col("item").alias("consequent"))
    pairs = (
        a.join(b, "basket_id")
        .filter(F.col("antecedent") != F.col("consequent"))
        .groupBy("antecedent", "consequent")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    ant = F.broadcast(frequent.select(F.col("item").alias("antecedent"), F.col("_item_baskets").alias("_a"), "_n"))
    con = F.broadcast(frequent.select(F.col("item").alias("consequent"), F.col("_item_baskets").alias("_b")))
    return (
        pairs.join(ant, "antecedent")
        .join(con, "consequent")
        .select(
            "antecedent",
            "consequent",
            F.col("baskets").cast("long"),
            ratio(F.col("baskets"), F.col("_n")).alias("support"),
            ratio(F.col("baskets"), F.col("_a")).alias("confidence"),
            (ratio(F.col("baskets"), F.col("_a")) / ratio(F.col("_b"), F.col("_n"))).alias("lift"),
        )
    )


def product_baskets(merch: DataFrame, min_baskets: int = 100) -> DataFrame:
    """Products in at least min_baskets distinct baskets, with their baskets."""
    return (
        merch.select("product_id", "basket_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def _most_baskets() -> list[Column]:
    return [F.col("baskets").desc(), F.col("product_id")]


def frequent_products(
    merch: DataFrame, products: DataFrame, save: Callable[[DataFrame, str], DataFrame], min_baskets: int = 100
) -> DataFrame:
    """Products in at least min_baskets distinct baskets, ranked, with attributes."""
    ranked = overall_positions(product_baskets(merch, min_baskets), _most_baskets(), "basket_rank", save)
    attrs = products.select("product_id", "product_category", "department", "brand")
    return join_dimension(ranked, attrs, "product_id", "left").select(
        "product_id",
        F.col("baskets").cast("long"),
        "product_category",
        "department",
        "brand",
        F.col("basket_rank").cast("int"),
    )


def product_pairs(
    merch: DataFrame, products: DataFrame, top: int = 50, min_baskets: int = 100, min_pairs: int = 10
) -> DataFrame:
    """Unordered pairs among the top frequent products with co-occurrence >= min_pairs."""
    frequent = product_baskets(merch, min_baskets).orderBy(*_most_baskets()).limit(top)
    categories = products.select("product_id", "product_category")
    top_ids = F.broadcast(join_dimension(frequent, categories, "product_id", "left"))
    held = merch.select("basket_id", "product_id").distinct().join(top_ids.select("product_id"), "product_id", "left_semi")
    n = held.select("basket_id").distinct().agg(F.count(F.lit(1)).alias("_n"))
    a = held.select("basket_id", F.col("product_id").alias("product_1"))
    b = held.select("basket_id", F.col("product_id").alias("product_2"))
    pairs = (
        a.join(b, "basket_id")
        .filter(F.col("product_1") < F.col("product_2"))
        .groupBy("product_1", "product_2")
        .agg(F.count(F.lit(1)).alias("co_occurrence"))
        .filter(F.col("co_occurrence") >= min_pairs)
    )
    p1 = top_ids.select(F.col("product_id").alias("product_1"), F.col("baskets").alias("_b1"), F.col("product_category").alias("category_1"))
    p2 = top_ids.select(F.col("product_id").alias("product_2"), F.col("baskets").alias("_b2"), F.col("product_category").alias("category_2"))
    return (
        pairs.join(p1, "product_1")
        .join(p2, "product_2")
        .crossJoin(F.broadcast(n))
        .select(
            "product_1",
            "product_2",
            F.col("co_occurrence").cast("long"),
            ratio(F.col("co_occurrence"), F.col("_n")).alias("support"),
            ratio(F.col("co_occurrence"), F.col("_b1")).alias("confidence_1_to_2"),
            ratio(F.col("co_occurrence"), F.col("_b2")).alias("confidence_2_to_1"),
            "category_1",
            "category_2",
        )
    )


def multi_department_items(merch: DataFrame) -> DataFrame:
    """Distinct departments of baskets holding two or more departments."""
    return _multi_department(merch)


def _multi_department(merch: DataFrame) -> DataFrame:
    items = basket_items(merch, "department")
    return kept_baskets(items, 2).drop("_size")


def _top_departments(multi: DataFrame, top: int) -> DataFrame:
    counts = multi.groupBy("item").agg(F.count(F.lit(1)).alias("_k"))
    return counts.orderBy(F.col("_k").desc(), F.col("item")).limit(top).select("item")


def department_pairs(merch: DataFrame, top: int = 8, multi: DataFrame | None = None) -> DataFrame:
    """Unordered pair counts among the top departments of multi-department baskets.

    ``multi`` may pass the multi-department basket items already computed."""
    multi = multi if multi is not None else _multi_department(merch)
    m = multi.select("basket_id").distinct().agg(F.count(F.lit(1)).alias("_m"))
    held = multi.join(F.broadcast(_top_departments(multi, top)), "item", "left_semi")
    a = held.select("basket_id", F.col("item").alias("department_1"))
    b = held.select("basket_id", F.col("item").alias("department_2"))
    pairs = (
        a.join(b, "basket_id")
        .filter(F.col("department_1") < F.col("department_2"))
        .groupBy("department_1", "department_2")
        .agg(F.count(F.lit(1)).cast("long").alias("baskets"))
    )
    order = [F.col("baskets").desc(), F.col("department_1"), F.col("department_2")]
    return pairs.crossJoin(F.broadcast(m)).select(
        "department_1",
        "department_2",
        "baskets",
        pct(F.col("baskets"), F.col("_m")).alias("pct"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pair_rank"),
        F.sum("baskets").over(Window.partitionBy()).cast("long").alias("total_occurrences"),
    )


def department_affinity(
    merch: DataFrame, anchor: str = "GROCERY", top: int = 8, multi: DataFrame | None = None
) -> DataFrame:
    """Share of multi-department anchor baskets that also hold each other top department."""
    multi = multi if multi is not None else _multi_department(merch)
    pairs = department_pairs(merch, top, multi)
    with_anchor = multi.filter(F.col("item") == anchor).agg(F.count(F.lit(1)).alias("_a"))
    mine = pairs.filter((F.col("department_1") == anchor) | (F.col("department_2") == anchor)).select(
        F.when(F.col("department_1") == anchor, F.col("department_2"))
        .otherwise(F.col("department_1"))
        .alias("other_department"),
        "baskets",
    )
    return mine.crossJoin(F.broadcast(with_anchor)).select(
        "other_department", "baskets", pct(F.col("baskets"), F.col("_a")).alias("affinity_pct")
    )
