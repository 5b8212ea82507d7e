"""How often, how recently and how loyally households buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import cents, ratio, whole_days
from tillroll.functions.frames import long_features, value_positions
from tillroll.operators.features import TS, end_time


def _days(n: int) -> Column:
    return F.expr(f"INTERVAL {n} DAYS")


def trip_times(lines: DataFrame) -> DataFrame:
    """Per household and basket, the time of its first and of its last line."""
    return lines.groupBy("household_id", "basket_id").agg(F.min(TS).alias("started"), F.max(TS).alias("ended"))


def trailing_frequency(lines: DataFrame, weeks: tuple[int, ...] = (4, 8, 12)) -> DataFrame:
    """Trips of every household in the last weeks of the data, both ends included."""
    end = end_time(lines)
    counts = [F.count_if(F.col("started") >= end - _days(7 * n)).alias(f"trips_{n}w") for n in weeks]
    return trip_times(lines).groupBy("household_id").agg(*counts)


ACTIVITY_FEATURES = ["days_since_last_purchase", "log_recent_trips", "visit_trend"]


def activity_features(lines: DataFrame, at: Column, active_days: int = 21) -> DataFrame:
    """What was known at a time about the households that were active then: whole days
    since the last line, trips in four weeks and their change from the four weeks before."""
    started = F.col("started")
    trips = trip_times(lines.filter(F.col(TS) <= at)).groupBy("household_id").agg(
        F.max("ended").alias("_last"),
        F.count_if(started > at - _days(28)).alias("recent_trips"),
        F.count_if((started > at - _days(56)) & (started <= at - _days(28))).alias("_past"),
    )
    both = (F.col("recent_trips") > 0) & (F.col("_past") > 0)
    return trips.filter(F.col("_last") > at - _days(active_days)).select(
        "household_id",
        whole_days(F.col("_last"), at).cast("long").alias("days_since_last_purchase"),
        "recent_trips",
        F.log1p(F.col("recent_trips").cast("double")).alias("log_recent_trips"),
        F.when(both, ratio(F.col("recent_trips") - F.col("_past"), F.col("_past"))).otherwise(0.0).alias("visit_trend"),
    )


RFM = {"recency_score": "_fresh", "frequency_score": "trips", "spend_score": "total_spend"}


def rfm_scores(households: DataFrame, levels: int = 5) -> DataFrame:
    """Score households from 1 to levels on recency, trips and spend; the best get the most.

    A score is 1 + floor(levels * worse / n), with worse the households of a strictly worse
    value. It rises where a value passes one of levels - 1 order statistics, and only these
    leave the executors.
    """
    ranked = households.withColumn("_fresh", -F.col("days_since_last_purchase"))
    places = value_positions(long_features(ranked, [], list(RFM.values())), ["feature"], "value")
    aims = [F.ceil(F.col("_n") * k / levels) for k in range(1, levels)]
    held = [F.max(F.when((aim > F.col("_last") - F.col("_c")) & (aim <= F.col("_last")), F.col("_v"))) for aim in aims]
    cuts = {row[0]: row[1:] for row in places.groupBy("feature").agg(*held).collect()}

    def level(measure: str) -> Column:
        score = F.lit(1)
        for cut in cuts.get(measure, ()):
            score += (F.col(measure) > F.lit(cut)).cast("int")
        return score

    return ranked.select("household_id", "days_since_last_purchase", "trips", "total_spend", *[level(m).alias(name) for name, m in RFM.items()])


def brand_switching(merchandise: DataFrame) -> DataFrame:
    """Moves between brands from one purchase of a category to the household's next.

    A purchase is a basket's lines of one category; it is Mixed if they carry two brands.
    """
    keys = ["household_id", "product_category"]
    bought = merchandise.filter(F.col("product_category").isNotNull()).groupBy(*keys, "basket_id").agg(
        F.min(TS).alias("_at"), F.min("brand").alias("_a"), F.max("brand").alias("_b")
    )
    brand = F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise("Mixed")
    before = F.lag("to_brand").over(Window.partitionBy(*keys).orderBy("_at", "basket_id"))
    moves = bought.withColumn("to_brand", brand).withColumn("from_brand", before).filter(F.col("from_brand").isNotNull())
    counts = moves.groupBy("product_category", "from_brand", "to_brand").agg(F.count(F.lit(1)).alias("moves"))
    return counts.withColumn("share", ratio(F.col("moves"), F.sum("moves").over(Window.partitionBy("product_category", "from_brand"))))


def cohort_lifetime_value(lines: DataFrame) -> DataFrame:
    """Retention and running spend per household, by monthly cohort of new households and
    months since their first purchase, up to the last month of the data.

    Lines are summed by household and month before households are assigned to cohorts.
    """
    month = F.to_date(F.date_trunc("month", "transaction_timestamp"))
    monthly = lines.groupBy("household_id", month.alias("month")).agg(F.sum(cents("sales_value")).alias("cents"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("household_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    found = monthly.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active"), F.sum("cents").alias("cents"))
    last = monthly.agg(F.max("month").alias("last"))
    sizes = found.filter("months_since = 0").select("cohort_month", F.col("active").alias("households")).crossJoin(F.broadcast(last))
    months = F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))
    grid = sizes.select("cohort_month", "households", F.explode(months).alias("months_since"))
    filled = grid.join(found, ["cohort_month", "months_since"], "left").fillna(0, ["active", "cents"])
    so_far = F.sum("cents").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return filled.select(
        "cohort_month",
        "months_since",
        "households",
        F.col("active").alias("active_households"),
        (F.col("active") / F.col("households")).alias("retention"),
        (F.col("cents") / 100).alias("spend"),
        (so_far / 100 / F.col("households")).alias("lifetime_value"),
    )
