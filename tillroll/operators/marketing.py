"""Campaign reach and duration, and promotion placement and intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import cents, pct
from tillroll.functions.frames import cross_all, distinct_count, inline_rows, join_dimension


def campaign_participation(campaigns: DataFrame, demographics: DataFrame) -> DataFrame:
    """Exposures, campaigns, households, their ratio to surveyed rows, rows per household."""
    per_household = campaigns.groupBy("household_id").agg(F.count(F.lit(1)).alias("_k"))
    spread = per_household.agg(
        F.sum("_k").alias("exposures"),
        F.count(F.lit(1)).alias("households"),
        F.avg("_k").alias("mean_per_household"),
        F.percentile("_k", 0.5).alias("median_per_household"),
        F.max("_k").cast("long").alias("max_per_household"),
        F.count_if(F.col("_k") == 1).cast("long").alias("exactly_one"),
        F.count_if(F.col("_k") >= 5).cast("long").alias("five_plus"),
    )
    row = cross_all(
        [spread, distinct_count(campaigns, "campaign_id", "campaigns"), demographics.agg(F.count(F.lit(1)).alias("_demo"))]
    )
    return row.select(
        F.coalesce(F.col("exposures"), F.lit(0)).cast("long").alias("exposures"),
        F.col("campaigns").cast("long"),
        F.col("households").cast("long"),
        pct(F.col("households"), F.col("_demo")).alias("pct_of_demographics"),
        "mean_per_household",
        "median_per_household",
        "max_per_household",
        "exactly_one",
        "five_plus",
    )


def campaign_reach(campaigns: DataFrame) -> DataFrame:
    """Rows and distinct households per campaign, with the mean, largest and smallest."""
    per = campaigns.groupBy("campaign_id").agg(
        F.count(F.lit(1)).cast("long").alias("target_rows"),
        F.count_distinct("household_id").cast("long").alias("households"),
    )
    everything = Window.partitionBy()
    return per.select(
        "campaign_id",
        "target_rows",
        "households",
        F.avg("target_rows").over(everything).alias("mean_rows"),
        F.max("target_rows").over(everything).alias("largest_rows"),
        F.min("target_rows").over(everything).alias("smallest_rows"),
    )


def campaign_type_reach(campaigns: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Distinct households and campaigns per campaign type, and their ratio."""
    typed = join_dimension(campaigns, descriptions.select("campaign_id", "campaign_type"), "campaign_id", "inner")
    per = typed.groupBy("campaign_type").agg(
        F.count_distinct("household_id").cast("long").alias("households"),
        F.count_distinct("campaign_id").cast("long").alias("campaigns"),
    )
    return per.withColumn("households_per_campaign", F.col("households") / F.col("campaigns"))


def campaign_duration(descriptions: DataFrame) -> DataFrame:
    """Days from start to end of each campaign, with the mean, shortest and longest."""
    everything = Window.partitionBy()
    days = F.datediff("end_date", "start_date").cast("int")
    with_days = descriptions.select("campaign_id", "campaign_type", days.alias("duration_days"))
    return with_days.select(
        "*",
        F.avg("duration_days").over(everything).alias("mean_days"),
        F.min("duration_days").over(everything).alias("min_days"),
        F.max("duration_days").over(everything).alias("max_days"),
    )


def promotion_summary(promotions: DataFrame) -> DataFrame:
    """Rows, distinct products, stores and weeks, and the week range."""
    main = promotions.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )
    row = cross_all(
        [
            main,
            distinct_count(promotions, "product_id", "products"),
            distinct_count(promotions, "store_id", "stores"),
            distinct_count(promotions, "week", "weeks"),
        ]
    )
    return row.select(
        "rows",
        F.col("products").cast("long"),
        F.col("stores").cast("long"),
        F.col("weeks").cast("long"),
        "first_week",
        "last_week",
    )


def _channel_codes(promotions: DataFrame) -> DataFrame:
    return promotions.select(
        inline_rows(
            F.struct(F.lit("display").alias("channel"), F.col("display_location").alias("code")),
            F.struct(F.lit("mailer").alias("channel"), F.col("mailer_location").alias("code")),
        )
    )


def promotion_placement(promotions: DataFrame, top: int = 10) -> DataFrame:
    """Top codes per channel with percents, and the share of rows using each channel."""
    codes = _channel_codes(promotions)
    counts = codes.groupBy("channel", "code").agg(F.count(F.lit(1)).alias("rows"))
    per_channel = Window.partitionBy("channel")
    with_totals = counts.select(
        "channel",
        "code",
        F.col("rows").cast("long"),
        F.sum("rows").over(per_channel).alias("_all"),
        F.sum(F.when(~F.col("code").eqNullSafe(F.lit("0")), F.col("rows")).otherwise(0)).over(per_channel).alias("_used"),
    )
    ranked = with_totals.filter(F.col("code").isNotNull()).withColumn(
        "code_rank", F.row_number().over(Window.partitionBy("channel").orderBy(F.col("rows").desc(), F.col("code")))
    )
    return ranked.filter(F.col("code_rank") <= top).select(
        "channel",
        "code",
        "rows",
        pct(F.col("rows"), F.col("_all")).alias("pct"),
        F.col("code_rank").cast("int"),
        pct(F.col("_used"), F.col("_all")).alias("usage_pct"),
    )


def sampled_placement_shares(sample: DataFrame) -> DataFrame:
    """Code shares per channel estimated from a sample of promotion rows."""
    codes = _channel_codes(sample)
    counts = codes.groupBy("channel", "code").agg(F.count(F.lit(1)).alias("sample_rows"))
    size = sample.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.filter(F.col("code").isNotNull())
        .crossJoin(F.broadcast(size))
        .select("channel", "code", F.col("sample_rows").cast("long"), pct(F.col("sample_rows"), F.col("_n")).alias("est_pct"))
    )


def promotion_intensity(promotions: DataFrame) -> DataFrame:
    """Rows per product: mean, maximum, products promoted once and ten or more times."""
    per = promotions.groupBy("product_id").agg(F.count(F.lit(1)).alias("_k"))
    return per.agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.avg("_k").alias("mean_rows"),
        F.max("_k").cast("long").alias("max_rows"),
        F.count_if(F.col("_k") == 1).cast("long").alias("exactly_one"),
        F.count_if(F.col("_k") >= 10).cast("long").alias("ten_plus"),
    )


def promotion_activity(promotions: DataFrame) -> DataFrame:
    """Rows per week and per store: mean, busiest and quietest (ties by smaller value)."""
    parts = []
    for name, col in (("week", "week"), ("store", "store_id")):
        per = promotions.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_k"))
        parts.append(
            per.agg(
                F.count(F.lit(1)).cast("long").alias("groups"),
                F.avg("_k").alias("mean_rows"),
                F.max_by("_v", F.struct(F.col("_k"), F.negative("_v"))).alias("busiest"),
                F.max("_k").cast("long").alias("busiest_rows"),
                F.min_by("_v", F.struct(F.col("_k"), F.col("_v"))).alias("quietest"),
                F.min("_k").cast("long").alias("quietest_rows"),
            ).select(F.lit(name).alias("dimension"), "*")
        )
    return parts[0].unionByName(parts[1])


def top_sellers_promoted(lines: DataFrame, promotions: DataFrame, k: int = 100) -> DataFrame:
    """How many of the k best-selling products appear in promotions at all."""
    sales = lines.groupBy("product_id").agg(F.sum(cents("sales_value")).alias("_c"))
    top = F.broadcast(sales.orderBy(F.col("_c").desc(), F.col("product_id")).limit(k).select("product_id"))
    promoted = promotions.join(top, "product_id", "left_semi").select("product_id").distinct()
    row = top.agg(F.count(F.lit(1)).cast("long").alias("top_products")).crossJoin(
        promoted.agg(F.count(F.lit(1)).cast("long").alias("promoted"))
    )
    return row.select("top_products", "promoted", (F.col("promoted") * 100.0 / F.lit(float(k))).alias("pct"))
