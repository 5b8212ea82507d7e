"""How sales respond to promotions, campaigns and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import cents, ratio

#: Whole weeks of the year; the 53rd is a single day.
WEEKS = 52


def promotion_uplift(lines: DataFrame, promotions: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Sales of promoted products against their own unpromoted weeks in the same store.

    A cell is a product, a store that sells it and a week. Its baseline is the mean over the
    unpromoted weeks of that product and store, weeks without sales included; these are
    never listed, but follow from the total and the number of promoted weeks. Products that
    a store promotes in every week have no baseline and are left out. One row per display
    and mailer code with promoted cells.
    """
    inside = F.col("week").between(1, weeks)
    none = F.lit(None).cast("string")
    sold = lines.select("product_id", "store_id", F.when(inside, F.col("week")).alias("week"), F.when(inside, cents("sales_value")).otherwise(0).alias("cents"), F.lit(1).alias("sold"), none.alias("display"), none.alias("mailer"))
    code = lambda name: F.when(F.col(name) != "0", F.col(name))
    shown = promotions.filter(inside).select("product_id", "store_id", "week", F.lit(0).cast("long").alias("cents"), F.lit(0).alias("sold"), code("display_location").alias("display"), code("mailer_location").alias("mailer"))
    cells = (
        sold.unionByName(shown.filter("display is not null or mailer is not null"))
        .groupBy("product_id", "store_id", "week")
        .agg(F.sum("cents").alias("cents"), F.max("sold").alias("sold"), F.collect_set("display").alias("display"), F.collect_set("mailer").alias("mailer"))
    )
    promoted = (F.size("display") > 0) | (F.size("mailer") > 0)
    # Each group has at most one row per week.
    pairs = cells.groupBy("product_id", "store_id").agg(
        F.max("sold").alias("sold"),
        F.sum(F.when(~promoted, F.col("cents")).otherwise(0)).alias("rest"),
        F.collect_list(F.when(promoted, F.struct("cents", "display", "mailer"))).alias("cells"),
    )
    plain = F.lit(weeks) - F.size("cells")
    each = pairs.filter((F.col("sold") == 1) & (plain > 0)).select((F.col("rest") / plain).alias("baseline"), F.inline("cells"))
    channels = F.array(*[F.struct(F.lit(name).alias("channel"), F.col(name).alias("codes")) for name in ("display", "mailer")])
    coded = each.select("cents", "baseline", F.inline(channels)).select("cents", "baseline", "channel", F.explode("codes").alias("code"))
    sums = coded.groupBy("channel", "code").agg(F.count("*").alias("cells"), F.sum("cents").alias("actual"), F.sum("baseline").alias("expected"))
    return sums.select(
        "channel",
        "code",
        "cells",
        (F.col("actual") / F.col("cells") / 100).alias("actual_sales"),
        (F.col("expected") / F.col("cells") / 100).alias("expected_sales"),
        (ratio(F.col("actual"), F.col("expected")) - 1).alias("uplift"),
    )


def campaign_spend_lift(lines: DataFrame, campaigns: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Daily spend per household during each campaign and in as many days before it, for
    targeted and for other households, and the difference of the two changes.

    Lines are first summed by household and day, then by campaign for targeted households;
    what others spend is the rest of all spend. Days beyond the first or last purchase of
    the data do not count.
    """
    daily = lines.groupBy("household_id", F.to_date("transaction_timestamp").alias("day")).agg(F.sum(cents("sales_value")).alias("cents"))
    totals = daily.groupBy("day").agg(F.sum("cents").alias("cents"))
    span = totals.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = F.date_diff("end_date", "start_date") + 1
    length = lambda low, high: F.greatest(F.date_diff(F.least(high, F.col("last")), F.greatest(low, F.col("first"))) + 1, F.lit(0))
    periods = descriptions.crossJoin(F.broadcast(span)).withColumn("opening", F.date_sub("start_date", days))
    periods = periods.withColumns({"during_days": length(F.col("start_date"), F.col("end_date")), "before_days": length(F.col("opening"), F.date_sub("start_date", 1))}).drop("first", "last")

    during = F.sum(F.when(F.col("day") >= F.col("start_date"), F.col("cents")).otherwise(0))
    before = F.sum(F.when(F.col("day") < F.col("start_date"), F.col("cents")).otherwise(0))
    dates = F.broadcast(descriptions.select("campaign_id", "start_date", "end_date", F.date_sub("start_date", days).alias("opening")))
    inside = F.col("day").between(F.col("opening"), F.col("end_date"))
    households = daily.select("household_id").distinct()
    targeted = campaigns.select("campaign_id", "household_id").distinct().join(households, "household_id", "left_semi")
    spent = targeted.join(dates, "campaign_id").join(daily, "household_id").filter(inside).groupBy("campaign_id").agg(during.alias("t_during"), before.alias("t_before"))
    every = totals.join(dates, inside).groupBy("campaign_id").agg(during.alias("a_during"), before.alias("a_before"))
    sizes = targeted.groupBy("campaign_id").agg(F.count("*").alias("targeted_households"))
    found = periods.join(sizes, "campaign_id", "left").join(spent, "campaign_id", "left").join(every, "campaign_id", "left")
    found = found.fillna(0, ["targeted_households", "t_during", "t_before", "a_during", "a_before"]).crossJoin(F.broadcast(households.agg(F.count("*").alias("all"))))
    found = found.withColumn("other_households", F.col("all") - F.col("targeted_households"))
    rate = lambda total, group, period: ratio(total / 100, F.col(f"{group}_households") * F.col(f"{period}_days"))
    spend = {}
    for period in ("before", "during"):
        spend[f"targeted_{period}"] = rate(F.col(f"t_{period}"), "targeted", period)
        spend[f"other_{period}"] = rate(F.col(f"a_{period}") - F.col(f"t_{period}"), "other", period)
    lift = (F.col("targeted_during") - F.col("targeted_before")) - (F.col("other_during") - F.col("other_before"))
    columns = ["campaign_id", "campaign_type", "targeted_households", "other_households", "targeted_before", "targeted_during", "other_before", "other_during"]
    return found.withColumns(spend).select(*columns, lift.alias("lift"))


def price_elasticity(lines: DataFrame, min_weeks: int = 3, least_change: float = 1e-6) -> DataFrame:
    """Slope of the logarithm of weekly units on that of the weekly price, per product.

    Weeks without units or sales are left out, then products of fewer than min_weeks weeks
    or without a change in price. Spark's regression aggregates keep central moments, so
    prices that lie close together lose no precision.
    """
    weekly = lines.groupBy("product_id", "week").agg(F.sum("quantity").alias("units"), F.sum(cents("sales_value")).alias("cents"))
    weekly = weekly.filter("units > 0 and cents > 0").withColumn("price", F.col("cents") / 100 / F.col("units"))
    x, y = F.log("price"), F.log("units")
    steady = F.min("units") == F.max("units")
    found = weekly.groupBy("product_id").agg(
        F.count("*").alias("weeks"),
        F.avg("price").alias("mean_price"),
        F.when(steady, 0.0).otherwise(F.regr_slope(y, x)).alias("elasticity"),
        F.when(~steady, F.regr_r2(y, x)).alias("r_squared"),
        (F.max("price") - F.min("price") > least_change * F.min("price")).alias("changes"),
    )
    return found.filter((F.col("weeks") >= min_weeks) & F.col("changes")).drop("changes")
