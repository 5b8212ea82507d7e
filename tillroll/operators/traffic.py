"""Shopping trips, gaps between trips, frequency segments and store traffic patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    DAYPARTS,
    FREQUENCY_SEGMENTS,
    cents,
    day_name,
    daypart,
    dollars,
    frequency_segment,
    monday_weekday,
    pct,
)
from tillroll.functions.frames import levels_frame

TS = "transaction_timestamp"


def shopping_trips(lines: DataFrame) -> DataFrame:
    """One row per (household, basket, calendar date) with value, items and products."""
    return lines.groupBy("household_id", "basket_id", F.to_date(TS).alias("trip_date")).agg(
        dollars(F.sum(cents("sales_value"))).alias("trip_value"),
        F.sum("quantity").cast("long").alias("total_items"),
        F.count_distinct("product_id").cast("long").alias("unique_products"),
    )


def hourly_trips(lines: DataFrame, with_measures: bool = False) -> DataFrame:
    """Trips at hour grain: distinct (household, basket, date, hour, weekday, week).

    A basket whose lines cross an hour counts once in each hour.
    """
    keys = [
        "household_id",
        "basket_id",
        F.to_date(TS).alias("trip_date"),
        F.hour(TS).cast("int").alias("hour"),
        monday_weekday(F.col(TS)).alias("weekday"),
        "week",
    ]
    if not with_measures:
        return lines.select(*keys).distinct()
    return lines.groupBy(*keys).agg(
        dollars(F.sum(cents("sales_value"))).alias("trip_value"),
        F.sum("quantity").cast("long").alias("total_items"),
        F.count_distinct("product_id").cast("long").alias("unique_products"),
    )


def trip_gaps(trips: DataFrame) -> DataFrame:
    """Calendar days since the household's previous trip, for every trip but the first.

    Trips are ordered by date, then basket. Only the first trip of a date can have a
    gap above 0 (to the household's previous trip date); later trips of the same date
    have gap 0. So the ordered window runs over each household's distinct trip dates,
    at most one row per day, however many trips a household makes.
    """
    days = trips.groupBy("household_id", "trip_date").agg(F.min("basket_id").alias("_first_basket"))
    by_date = Window.partitionBy("household_id").orderBy("trip_date")
    days = days.withColumn("_previous_date", F.lag("trip_date").over(by_date))
    joined = trips.select("household_id", "basket_id", "trip_date").join(days, ["household_id", "trip_date"])
    first_of_day = F.col("basket_id") == F.col("_first_basket")
    gap = F.when(first_of_day, F.datediff(F.col("trip_date"), F.col("_previous_date"))).otherwise(F.lit(0))
    return joined.select(
        "household_id", "basket_id", "trip_date", gap.cast("int").alias("days_since_last_trip")
    ).filter(F.col("days_since_last_trip").isNotNull())


def gap_statistics(gaps: DataFrame) -> DataFrame:
    """Count, mean, median, smallest mode, sample sd, p75 and p90 of the gaps."""
    g = F.col("days_since_last_trip")
    return gaps.agg(
        F.count(g).cast("long").alias("gaps"),
        F.avg(g).alias("mean_gap"),
        F.percentile(g, 0.5).alias("median_gap"),
        F.mode(g, True).cast("int").alias("mode_gap"),
        F.stddev_samp(g).alias("sd_gap"),
        F.percentile(g, 0.75).alias("p75_gap"),
        F.percentile(g, 0.9).alias("p90_gap"),
    )


def household_shopping_frequency(trips: DataFrame) -> DataFrame:
    """Per household with two or more trips: trips, gaps, mean/median/sd gap, segment."""
    gaps = trip_gaps(trips)
    per_household = gaps.groupBy("household_id").agg(
        F.count(F.lit(1)).cast("long").alias("gaps"),
        F.avg("days_since_last_trip").alias("mean_gap"),
        F.percentile("days_since_last_trip", 0.5).alias("median_gap"),
        F.stddev_samp("days_since_last_trip").alias("sd_gap"),
    )
    return per_household.select(
        "household_id",
        (F.col("gaps") + 1).alias("trips"),
        "gaps",
        "mean_gap",
        "median_gap",
        "sd_gap",
        frequency_segment(F.col("mean_gap")).alias("segment"),
    )


def frequency_segments(spark: SparkSession, frequency: DataFrame) -> DataFrame:
    """Households and percent per frequency segment, all five present."""
    levels = levels_frame(spark, FREQUENCY_SEGMENTS, "segment")
    counts = frequency.groupBy("segment").agg(F.count(F.lit(1)).alias("_k"))
    total = frequency.agg(F.count(F.lit(1)).alias("_all"))
    return (
        levels.join(counts, "segment", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "segment",
            "segment_order",
            F.coalesce(F.col("_k"), F.lit(0)).cast("long").alias("households"),
            pct(F.coalesce(F.col("_k"), F.lit(0)), F.col("_all")).alias("pct"),
        )
    )


def frequency_by_demographic(frequency: DataFrame, demographics: DataFrame) -> DataFrame:
    """Mean of household mean gaps and households, by income and by household size."""
    joined = frequency.select("household_id", "mean_gap").join(
        demographics.select("household_id", "income", "household_size"), "household_id"
    )
    long = joined.unpivot(["household_id", "mean_gap"], ["income", "household_size"], "attribute", "value")
    grouped = (
        long.filter(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("households"), F.avg("mean_gap").alias("mean_of_mean_gaps"))
    )
    w = Window.partitionBy("attribute").orderBy(F.col("mean_of_mean_gaps"), F.col("value"))
    return grouped.withColumn("value_rank", F.row_number().over(w).cast("int"))


def _cells(spark: SparkSession) -> DataFrame:
    return spark.range(1, 8).select(F.col("id").cast("int").alias("weekday")).crossJoin(
        spark.range(0, 24).select(F.col("id").cast("int").alias("hour"))
    )


def traffic_heatmap(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Trips per (weekday, hour), all 168 cells, with the busiest-first rank."""
    counts = trips.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("_k"))
    filled = _cells(spark).join(counts, ["weekday", "hour"], "left").withColumn(
        "trips", F.coalesce(F.col("_k"), F.lit(0)).cast("long")
    )
    w = Window.orderBy(F.col("trips").desc(), F.col("weekday"), F.col("hour"))
    return filled.select("weekday", "hour", "trips", F.row_number().over(w).cast("int").alias("busy_rank"))


def traffic_by_weekday(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Trips and percent per weekday, Monday first, with the peak and the quietest day."""
    days = spark.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    counts = trips.groupBy("weekday").agg(F.count(F.lit(1)).alias("_k"))
    filled = days.join(counts, "weekday", "left").withColumn("trips", F.coalesce(F.col("_k"), F.lit(0)).cast("long"))
    everything = Window.partitionBy()
    peak = F.row_number().over(Window.orderBy(F.col("trips").desc(), F.col("weekday")))
    low = F.row_number().over(Window.orderBy(F.col("trips").asc(), F.col("weekday")))
    return filled.select(
        "weekday",
        day_name(F.col("weekday")).alias("day_name"),
        "trips",
        pct(F.col("trips"), F.sum("trips").over(everything)).alias("pct"),
        (peak == 1).alias("is_peak"),
        (low == 1).alias("is_low"),
    )


def traffic_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per hour that has trips, ranked, with the top three marked."""
    counts = trips.groupBy("hour").agg(F.count(F.lit(1)).cast("long").alias("trips"))
    rank = F.row_number().over(Window.orderBy(F.col("trips").desc(), F.col("hour"))).cast("int")
    return counts.withColumn("hour_rank", rank).withColumn("top3", F.col("hour_rank") <= 3)


def traffic_by_daypart(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Trips and percent per daypart, all four present."""
    parts = levels_frame(spark, DAYPARTS, "daypart")
    counts = trips.groupBy(daypart(F.col("hour")).alias("daypart")).agg(F.count(F.lit(1)).alias("_k"))
    filled = parts.join(counts, "daypart", "left").withColumn("trips", F.coalesce(F.col("_k"), F.lit(0)).cast("long"))
    return filled.select("daypart", "trips", pct(F.col("trips"), F.sum("trips").over(Window.partitionBy())).alias("pct"))


def weekend_ratio(trips: DataFrame) -> DataFrame:
    """Trips per weekend day (/2) against per weekday (/5), and their ratio."""
    weekend = F.col("weekday") >= 6
    one = trips.agg(
        F.count_if(weekend).cast("long").alias("weekend_trips"),
        F.count_if(~weekend).cast("long").alias("weekday_trips"),
    )
    return one.select(
        "weekend_trips",
        "weekday_trips",
        (F.col("weekend_trips") / 2.0).alias("weekend_daily"),
        (F.col("weekday_trips") / 5.0).alias("weekday_daily"),
        F.try_divide(F.col("weekend_trips") / 2.0, F.col("weekday_trips") / 5.0).alias("ratio"),
    )


def weekly_traffic_trend(trips: DataFrame) -> DataFrame:
    """Trips per stored week with a least-squares line, mean, peak, low and CV."""
    weekly = trips.groupBy("week").agg(F.count(F.lit(1)).cast("long").alias("trips"))
    stats = weekly.agg(
        F.regr_slope(F.col("trips").cast("double"), F.col("week").cast("double")).alias("slope"),
        F.regr_intercept(F.col("trips").cast("double"), F.col("week").cast("double")).alias("intercept"),
        F.avg("trips").alias("mean_trips"),
        F.max_by("week", F.struct(F.col("trips"), F.negative("week"))).alias("peak_week"),
        F.min_by("week", F.struct(F.col("trips"), F.col("week"))).alias("low_week"),
        F.stddev_samp("trips").alias("_sd"),
    )
    return weekly.crossJoin(F.broadcast(stats)).select(
        "week",
        "trips",
        "slope",
        "intercept",
        "mean_trips",
        "peak_week",
        "low_week",
        F.try_divide(F.col("_sd"), F.col("mean_trips")).alias("cv"),
    )


def traffic_by_period(trips: DataFrame) -> DataFrame:
    """Trips per four-week period (week - 1) div 4 + 1 of the stored week."""
    period = (F.floor((F.col("week") - 1) / 4) + 1).cast("long")
    return trips.groupBy(period.alias("period")).agg(F.count(F.lit(1)).cast("long").alias("trips"))


def basket_profile_by_time(trips: DataFrame) -> DataFrame:
    """Mean and median trip value, items and products by weekday and daypart, and
    means by each alone.

    Trips are summed once per weekday and daypart; the totals add up those cells.
    """
    counted = ["total_items", "unique_products"]
    cells = (
        trips.withColumn("daypart", daypart(F.col("hour")))
        .groupBy("weekday", "daypart")
        .agg(
            F.count(F.lit(1)).alias("_trips"),
            F.sum(cents("trip_value")).alias("_cents"),
            *[F.sum(c).alias(f"_sum_{c}") for c in counted],
            *[F.count(c).alias(f"_n_{c}") for c in counted],
            *[F.percentile(c, 0.5).alias(f"_median_{c}") for c in ("trip_value", *counted)],
        )
    )

    def mean(c: str):
        return F.try_divide(F.sum(f"_sum_{c}").cast("double"), F.sum(f"_n_{c}"))

    def median(c: str):
        return F.when(F.grouping_id() == 0, F.max(f"_median_{c}"))

    out = cells.cube("weekday", "daypart").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_trips").cast("long").alias("trips"),
        (F.sum("_cents") / F.sum("_trips") / F.lit(100.0)).alias("mean_value"),
        median("trip_value").alias("median_value"),
        mean("total_items").alias("mean_items"),
        median("total_items").alias("median_items"),
        mean("unique_products").alias("mean_products"),
        median("unique_products").alias("median_products"),
    )
    return out.filter(F.col("_gid") != 3).select(
        F.col("weekday").cast("int"),
        "daypart",
        "trips",
        "mean_value",
        "median_value",
        "mean_items",
        "median_items",
        "mean_products",
        "median_products",
    )
