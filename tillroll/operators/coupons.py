"""Coupons: coverage, redemptions, product success tiers and campaign redemption rates.

A coupon_upc covers many products, so redemptions are aggregated per coupon before
anything is joined to the coupon-product rows; the join never multiplies events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import half_even, pct, ratio
from tillroll.functions.frames import cross_all, distinct_count, join_dimension, overall_positions, top_within


def coupon_coverage(coupons: DataFrame) -> DataFrame:
    """Rows, distinct coupons, products and campaigns, and products per coupon."""
    per_coupon = coupons.groupBy("coupon_upc").agg(F.count_distinct("product_id").alias("_p"))
    spread = per_coupon.agg(
        F.count(F.lit(1)).alias("coupons"),
        F.avg("_p").alias("mean_products"),
        F.max("_p").cast("long").alias("max_products"),
        F.count_if(F.col("_p") == 1).cast("long").alias("single_product"),
    )
    row = cross_all(
        [
            coupons.agg(F.count(F.lit(1)).cast("long").alias("rows")),
            spread,
            distinct_count(coupons, "product_id", "products"),
            distinct_count(coupons, "campaign_id", "campaigns"),
        ]
    )
    return row.select(
        "rows",
        F.col("coupons").cast("long"),
        F.col("products").cast("long"),
        F.col("campaigns").cast("long"),
        "mean_products",
        "max_products",
        "single_product",
        (F.col("coupons") - F.col("single_product")).cast("long").alias("multi_product"),
        pct(F.col("single_product"), F.col("coupons")).alias("single_pct"),
        pct(F.col("coupons") - F.col("single_product"), F.col("coupons")).alias("multi_pct"),
    )


def most_couponed_product(coupons: DataFrame) -> DataFrame:
    """One row: the product with the most coupons rows, ties by smaller id."""
    counts = coupons.groupBy("product_id").agg(F.count(F.lit(1)).alias("_k"))
    return counts.orderBy(F.col("_k").desc(), F.col("product_id")).limit(1).select("product_id")


def product_coupon_drilldown(coupons: DataFrame, redemptions: DataFrame, product: DataFrame) -> DataFrame:
    """For the product in the one-row frame `product`: its coupon rows and UPCs, their
    redemptions and redeeming households, and other products sharing its coupons."""
    pid = F.broadcast(product.select("product_id"))
    mine = coupons.join(pid, "product_id", "left_semi")
    own = mine.agg(F.count(F.lit(1)).alias("coupon_rows"), F.count_distinct("coupon_upc").alias("coupons"))
    upcs = mine.select("coupon_upc").distinct()
    red = join_dimension(redemptions, upcs, "coupon_upc", "left_semi").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.count_distinct("coupon_upc").alias("redeemed_coupons"),
        F.count_distinct("household_id").alias("households"),
    )
    related = (
        join_dimension(coupons, upcs, "coupon_upc", "left_semi")
        .join(pid.withColumnRenamed("product_id", "_self"), F.col("product_id") == F.col("_self"), "left_anti")
        .agg(F.count_distinct("product_id").alias("related_products"))
    )
    return cross_all([F.broadcast(product.select("product_id")), own, red, related]).select(
        "product_id",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ["coupon_rows", "coupons", "redemptions", "redeemed_coupons", "households", "related_products"]
        ],
    )


def redemption_join_fanout(redemptions: DataFrame, coupons: DataFrame) -> DataFrame:
    """Rows before and after joining redemptions to coupons on coupon_upc alone."""
    left = redemptions.groupBy("coupon_upc").agg(F.count(F.lit(1)).alias("_l"))
    right = coupons.groupBy("coupon_upc").agg(F.count(F.lit(1)).alias("_r"))
    joined = left.join(right, "coupon_upc", "left")
    sums = joined.agg(
        F.coalesce(F.sum("_l"), F.lit(0)).alias("left_rows"),
        F.coalesce(F.sum(F.col("_l") * F.col("_r")), F.lit(0)).alias("joined_rows"),
        F.coalesce(F.sum(F.when(F.col("_r").isNull(), F.col("_l"))), F.lit(0)).alias("unmatched_left"),
    )
    right_rows = coupons.agg(F.count(F.lit(1)).alias("right_rows"))
    return sums.crossJoin(F.broadcast(right_rows)).select(
        F.col("left_rows").cast("long"),
        F.col("right_rows").cast("long"),
        F.col("joined_rows").cast("long"),
        F.col("unmatched_left").cast("long"),
        ratio(F.col("joined_rows"), F.col("left_rows")).alias("factor"),
    )


def coupon_performance(coupons: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Per coupon: products covered, first campaign, redemptions (0 if none)."""
    per_coupon = coupons.groupBy("coupon_upc").agg(
        F.count_distinct("product_id").cast("long").alias("products_covered"),
        F.min("campaign_id").alias("first_campaign"),
    )
    red = redemptions.groupBy("coupon_upc").agg(F.count(F.lit(1)).alias("_red"))
    redemptions_or_none = F.coalesce(F.col("_red"), F.lit(0)).cast("long").alias("redemptions")
    return per_coupon.join(red, "coupon_upc", "left").select(
        "coupon_upc", "products_covered", "first_campaign", redemptions_or_none
    )


def rank_coupons(performance: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Add redemption_rank, the coupon's place by redemptions, ties by coupon_upc."""
    order = [F.col("redemptions").desc(), F.col("coupon_upc")]
    ranked = overall_positions(performance, order, "redemption_rank", save)
    return ranked.withColumn("redemption_rank", F.col("redemption_rank").cast("int"))


def coupon_redemption_stats(performance: DataFrame) -> DataFrame:
    """Share of coupons redeemed, and the spread of redemptions among redeemed coupons."""
    r = F.col("redemptions")
    red = F.when(r > 0, r)
    out = performance.agg(
        F.count(F.lit(1)).cast("long").alias("coupons"),
        F.count_if(r > 0).cast("long").alias("redeemed"),
        F.sum(r).cast("long").alias("total_redemptions"),
        F.avg(r).alias("mean_redemptions"),
        F.avg(red).alias("redeemed_mean"),
        F.percentile(red, 0.5).alias("redeemed_median"),
        F.stddev_samp(red).alias("redeemed_sd"),
        F.percentile(red, 0.75).alias("redeemed_p75"),
        F.percentile(red, 0.95).alias("redeemed_p95"),
        F.max(red).cast("long").alias("redeemed_max"),
        F.count_if(r > 50).cast("long").alias("above_50"),
    )
    return out.select(
        "coupons",
        "redeemed",
        pct(F.col("redeemed"), F.col("coupons")).alias("pct_redeemed"),
        F.coalesce(F.col("total_redemptions"), F.lit(0)).cast("long").alias("total_redemptions"),
        "mean_redemptions",
        "redeemed_mean",
        "redeemed_median",
        "redeemed_sd",
        "redeemed_p75",
        "redeemed_p95",
        "redeemed_max",
        "above_50",
    )


def success_tier(rate) -> "F.Column":
    """High at 100, Good from 75, Average from 25, else Under."""
    return (
        F.when(rate == 100, "High").when(rate >= 75, "Good").when(rate >= 25, "Average").otherwise("Under")
    )


def product_coupon_success(coupons: DataFrame, redemptions: DataFrame, min_types: int = 3) -> DataFrame:
    """Per product with at least min_types coupons, the share of its coupons redeemed."""
    redeemed = redemptions.select("coupon_upc").distinct().withColumn("_redeemed", F.lit(True))
    flagged = join_dimension(coupons, redeemed, "coupon_upc", "left")
    is_red = F.col("_redeemed").isNotNull()
    per_product = flagged.groupBy("product_id").agg(
        F.count_distinct("coupon_upc").cast("long").alias("total_coupons"),
        F.count_distinct("campaign_id").cast("long").alias("total_campaigns"),
        F.count_distinct(F.when(is_red, F.col("coupon_upc"))).cast("long").alias("redeemed_coupons"),
        F.count_distinct(F.when(is_red, F.col("campaign_id"))).cast("long").alias("redeemed_campaigns"),
    ).filter(F.col("total_coupons") >= min_types)
    rate = pct(F.col("redeemed_coupons"), F.col("total_coupons"))
    return per_product.withColumn("success_rate", rate).withColumn("tier", success_tier(F.col("success_rate")))


def coupon_success_tiers(success: DataFrame, top: int = 5) -> DataFrame:
    """The top products by coupon count per tier, with tier sizes and the count below 75."""
    # One row for each of the four tiers.
    sizes = success.groupBy("tier").agg(
        F.count(F.lit(1)).cast("long").alias("tier_products"), F.count_if(F.col("success_rate") < 75).alias("_below")
    )
    sizes = sizes.withColumn("below_75", F.sum("_below").over(Window.partitionBy()).cast("long"))
    ranked = top_within(success, ["tier"], [F.col("total_coupons").desc(), F.col("product_id")], top, "position")
    return ranked.join(F.broadcast(sizes), "tier").select(
        "tier",
        F.col("position").cast("int"),
        "product_id",
        "total_coupons",
        "success_rate",
        "tier_products",
        "below_75",
    )


def department_coupon_success(success: DataFrame, products: DataFrame) -> DataFrame:
    """Per department: mean, median and pooled coupon success, the best department."""
    joined = success.join(
        products.select("product_id", "department").filter(F.col("department").isNotNull()), "product_id"
    )
    per_dept = joined.groupBy("department").agg(
        F.avg("success_rate").alias("_avg"),
        F.percentile("success_rate", 0.5).alias("_median"),
        F.count(F.lit(1)).cast("long").alias("products"),
        F.sum("redeemed_coupons").cast("long").alias("total_redeemed"),
        F.sum("total_coupons").cast("long").alias("total_available"),
    )
    dept_rate = half_even(pct(F.col("total_redeemed"), F.col("total_available")), 1)
    rounded = per_dept.select(
        "department",
        half_even(F.col("_avg"), 1).alias("avg_success"),
        half_even(F.col("_median"), 1).alias("median_success"),
        "products",
        "total_redeemed",
        "total_available",
        dept_rate.alias("dept_rate"),
    )
    best = F.row_number().over(Window.orderBy(F.col("dept_rate").desc_nulls_last(), F.col("department"))) == 1
    return rounded.select(
        "*",
        best.alias("best"),
        F.count_if(F.col("dept_rate") > 50).over(Window.partitionBy()).cast("long").alias("above_50"),
    )


def campaign_redemption_rate(
    coupons: DataFrame, redemptions: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Redemption events per distinct coupon of each campaign, as a percent."""
    red = redemptions.groupBy("campaign_id").agg(F.count(F.lit(1)).cast("long").alias("redemptions"))
    total = coupons.groupBy("campaign_id").agg(F.count_distinct("coupon_upc").cast("long").alias("total_coupons"))
    rates = red.join(total, "campaign_id").withColumn(
        "rate", half_even(pct(F.col("redemptions"), F.col("total_coupons")), 2)
    )
    typed = rates.join(descriptions.select("campaign_id", "campaign_type"), "campaign_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("rate").desc(), F.col("campaign_id")))
    return typed.select(
        "campaign_id", "redemptions", "total_coupons", "rate", "campaign_type", rank.cast("int").alias("rate_rank")
    )


def campaign_type_redemption(rates: DataFrame) -> DataFrame:
    """Mean, median and count of rounded campaign rates per non-null campaign type."""
    return (
        rates.filter(F.col("campaign_type").isNotNull())
        .groupBy("campaign_type")
        .agg(
            F.count(F.lit(1)).cast("long").alias("campaigns"),
            F.avg("rate").alias("mean_rate"),
            F.percentile("rate", 0.5).alias("median_rate"),
        )
    )


def coupons_per_campaign(coupons: DataFrame) -> DataFrame:
    """Distinct coupons per campaign with the mean and the campaigns with most and fewest."""
    per = coupons.groupBy("campaign_id").agg(F.count_distinct("coupon_upc").cast("long").alias("coupons"))
    stats = per.agg(
        F.avg("coupons").alias("mean_coupons"),
        F.max_by("campaign_id", F.struct(F.col("coupons"), F.negative("campaign_id"))).alias("most_campaign"),
        F.min_by("campaign_id", F.struct(F.col("coupons"), F.col("campaign_id"))).alias("fewest_campaign"),
    )
    return per.crossJoin(F.broadcast(stats))


def redemption_summary(redemptions: DataFrame, coupons: DataFrame, demographics: DataFrame) -> DataFrame:
    """Events, coupons and households redeeming, shares, and events per household."""
    per_household = redemptions.groupBy("household_id").agg(F.count(F.lit(1)).alias("_k"))
    spread = per_household.agg(
        F.count(F.lit(1)).alias("households"),
        F.sum("_k").alias("events"),
        F.avg("_k").alias("mean_per_household"),
        F.max("_k").cast("long").alias("max_per_household"),
        F.count_if(F.col("_k") == 1).cast("long").alias("exactly_one"),
        F.count_if(F.col("_k") >= 5).cast("long").alias("five_plus"),
    )
    row = cross_all(
        [
            spread,
            distinct_count(redemptions, "coupon_upc", "coupons_redeemed"),
            distinct_count(coupons, "coupon_upc", "_all_coupons"),
            demographics.agg(F.count(F.lit(1)).alias("_demo")),
        ]
    )
    return row.select(
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        F.col("coupons_redeemed").cast("long"),
        F.col("households").cast("long"),
        pct(F.col("coupons_redeemed"), F.col("_all_coupons")).alias("pct_coupons_redeemed"),
        pct(F.col("households"), F.col("_demo")).alias("pct_of_demographics"),
        "mean_per_household",
        "max_per_household",
        "exactly_one",
        "five_plus",
    )


def monthly_redemptions(redemptions: DataFrame, lines: DataFrame) -> DataFrame:
    """Redemptions and their share per calendar month, beside transaction lines."""
    red = redemptions.groupBy(F.month("redemption_date").alias("month")).agg(F.count(F.lit(1)).alias("_r"))
    lin = lines.groupBy(F.month("transaction_timestamp").alias("month")).agg(F.count(F.lit(1)).alias("_l"))
    total = redemptions.agg(F.count(F.lit(1)).alias("_all"))
    return (
        red.join(lin, "month", "full")
        .crossJoin(F.broadcast(total))
        .select(
            F.col("month").cast("int"),
            F.coalesce(F.col("_r"), F.lit(0)).cast("long").alias("redemptions"),
            pct(F.coalesce(F.col("_r"), F.lit(0)), F.col("_all")).alias("pct"),
            F.coalesce(F.col("_l"), F.lit(0)).cast("long").alias("lines"),
        )
    )


def recipient_redemption_rate(campaigns: DataFrame, coupons: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Of households in campaigns that have coupons, the percent that redeemed anything."""
    couponed = coupons.select("campaign_id").distinct()
    recipients = campaigns.join(couponed, "campaign_id", "left_semi").select("household_id").distinct()
    redeemers = recipients.join(redemptions.select("household_id").distinct(), "household_id", "left_semi")
    row = recipients.agg(F.count(F.lit(1)).cast("long").alias("recipients")).crossJoin(
        redeemers.agg(F.count(F.lit(1)).cast("long").alias("redeemers"))
    )
    return row.select("recipients", "redeemers", pct(F.col("redeemers"), F.col("recipients")).alias("pct"))
