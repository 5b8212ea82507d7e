"""Household labels, the seeded household split and household features.

Everything here is keyed by household_id. Aggregates are two-level (basket, then
household) with map-side partial aggregation, so a very active household costs a
larger partial aggregate, not a single oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import cents, dollars, ratio, whole_days
from tillroll.functions.frames import one_row

TS = "transaction_timestamp"


def data_end(lines: DataFrame) -> DataFrame:
    """One row: _end, the latest transaction_timestamp of the table."""
    return lines.agg(F.max(TS).alias("_end"))


def end_time(lines: DataFrame) -> Column:
    """The latest transaction_timestamp as a literal, so that filters on it reach the scan."""
    end = lines.agg(F.max(TS).cast("string")).first()[0]
    return F.lit(end).cast("timestamp_ntz")


def churn_labels(lines: DataFrame, threshold_days: int = 21) -> DataFrame:
    """Last purchase, whole days since it up to the end of the data, and the churn flag."""
    last = lines.groupBy("household_id").agg(F.max(TS).alias("last_purchase"))
    return churn_by_last_purchase(last, threshold_days)


def churn_by_last_purchase(households: DataFrame, threshold_days: int = 21) -> DataFrame:
    """``churn_labels`` from one row per household with its last_purchase."""
    last = households.select("household_id", "last_purchase")
    end = last.agg(F.max("last_purchase").alias("_end"))
    days = whole_days(F.col("last_purchase"), F.col("_end"))
    return (
        last.crossJoin(one_row(end))
        .select(
            "household_id",
            "last_purchase",
            days.cast("long").alias("days_since_last_purchase"),
        )
        .withColumn(
            "churn", (F.col("days_since_last_purchase") >= threshold_days).cast("int")
        )
    )


def household_split(
    lines: DataFrame,
    seed: int = 42,
    train_tenths: int = 7,
    bucket_hex_digits: int = 4,
) -> DataFrame:
    """Seeded, exact-size split of the shopping households into train, valid and test.

    Households are ordered by the hex MD5 of '<seed>:<household_id>'. The first
    floor(0.7 n) are train, the next floor(0.5 (n - floor(0.7 n))) valid, the rest test.

    Positions are computed without a global sort: households are bucketed by the
    leading hex digits of their digest (which preserves the order), each bucket is
    counted, the bucket offsets come from a running sum over the bucket counts (at
    most 16^digits rows, broadcast), and rows are numbered within each bucket.
    """
    households = lines.select("household_id").distinct()
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("household_id").cast("string")))
    keyed = households.withColumn("_digest", digest).withColumn(
        "_bucket", F.conv(F.substring("_digest", 1, bucket_hex_digits), 16, 10).cast("int")
    )
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"),
        F.sum("_count").over(Window.partitionBy()).alias("_n"),
    )
    in_bucket = Window.partitionBy("_bucket").orderBy("_digest", "household_id")
    positioned = keyed.join(F.broadcast(offsets), "_bucket").withColumn(
        "position", (F.col("_offset") + F.row_number().over(in_bucket)).cast("long")
    )
    n_train = F.floor(F.col("_n") * train_tenths / 10)
    n_valid = F.floor((F.col("_n") - n_train) / 2)
    split = (
        F.when(F.col("position") <= n_train, "train")
        .when(F.col("position") <= n_train + n_valid, "valid")
        .otherwise("test")
    )
    return positioned.select("household_id", split.alias("split"), "position")


def apply_split(df: DataFrame, split: DataFrame, which: str | None = None) -> DataFrame:
    """Tag household-keyed rows with their split; rows of non-shopping households drop."""
    tags = split.select("household_id", "split")
    if which is not None:
        tags = tags.filter(F.col("split") == which)
    return df.join(tags, "household_id", "inner")


def household_totals(lines: DataFrame) -> DataFrame:
    """Per household: last purchase, sales in cents, lines and baskets, in one pass.

    The churn label, the split and the spend features all follow from these rows.
    """
    baskets = lines.groupBy("household_id", "basket_id").agg(
        F.max(TS).alias("last_purchase"),
        F.sum(cents("sales_value")).alias("sales_cents"),
        F.count(F.lit(1)).alias("lines"),
    )
    return baskets.groupBy("household_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("sales_cents").alias("sales_cents"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("baskets"),
    )


def household_spend_features(lines: DataFrame) -> DataFrame:
    """Total spend, line count, baskets and mean basket value per household."""
    return spend_from_totals(household_totals(lines))


def spend_from_totals(totals: DataFrame) -> DataFrame:
    """``household_spend_features`` from the rows of ``household_totals``."""
    return totals.select(
        "household_id",
        dollars("sales_cents").alias("total_spend"),
        F.col("lines").cast("long").alias("transaction_frequency"),
        F.col("baskets").cast("long"),
        (F.col("sales_cents") / F.col("baskets") / F.lit(100.0)).alias("average_basket_size"),
    )


def log_features(df: DataFrame, columns: list[str], prefix: str = "log_") -> DataFrame:
    """ln(1 + x) of each column, null where x <= -1."""
    out = df
    for c in columns:
        x = F.col(c).cast("double")
        out = out.withColumn(prefix + c, F.when(x > -1, F.log1p(x)))
    return out


SPEND_FEATURES = ["total_spend", "transaction_frequency", "average_basket_size"]
LOG_SPEND_FEATURES = ["log_" + c for c in SPEND_FEATURES]


def churn_feature_table(labels: DataFrame, split: DataFrame, spend: DataFrame) -> DataFrame:
    """One modelling row per labelled household: split, label, raw and log features."""
    table = (
        labels.select("household_id", "churn")
        .join(split.select("household_id", "split"), "household_id")
        .join(spend.select("household_id", *SPEND_FEATURES), "household_id")
    )
    return log_features(table, SPEND_FEATURES).select(
        "household_id", "split", "churn", *SPEND_FEATURES, *LOG_SPEND_FEATURES
    )


def campaign_targeting(campaigns: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct campaigns per shopping household (0 if none) and a targeted flag."""
    shoppers = lines.select("household_id").distinct()
    per_household = campaigns.groupBy("household_id").agg(
        F.count_distinct("campaign_id").alias("_n")
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return (
        shoppers.join(per_household, "household_id", "left")
        .select("household_id", n.alias("n_campaigns_targeted"))
        .withColumn("was_targeted", (F.col("n_campaigns_targeted") > 0).cast("int"))
    )


def with_product_attributes(lines: DataFrame, products: DataFrame, attrs: list[str]) -> DataFrame:
    """Lines left-joined to product attributes; unmatched lines keep null attributes."""
    return lines.join(products.select("product_id", *attrs), "product_id", "left")


def household_product_features(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Department and category diversity, private-label share, dominant category and
    mean discount per trip, per household.

    Lines are first reduced to one row per household and product; the catalogue joins those.
    """
    discount = F.coalesce(
        cents(F.abs("retail_disc")) + cents(F.abs("coupon_disc")) + cents(F.abs("coupon_match_disc")),
        F.lit(0),
    )
    bought = lines.groupBy("household_id", "product_id").agg(
        F.sum(cents("sales_value")).alias("_cents"),
        F.sum(discount).alias("_discount"),
        F.count(F.lit(1)).alias("_lines"),
    )
    enriched = with_product_attributes(bought, products, ["department", "brand", "product_category"])
    main = enriched.groupBy("household_id").agg(
        F.count_distinct("department").alias("department_diversity"),
        F.count_distinct("product_category").alias("category_diversity"),
        F.sum(F.when(F.col("brand") == "Private", F.col("_cents")).otherwise(0)).alias("_private"),
        F.sum("_cents").alias("_total"),
        F.sum("_discount").alias("_discount"),
    )
    trips = lines.groupBy("household_id").agg(F.count_distinct("basket_id").alias("_baskets"))
    counts = enriched.filter("product_category is not null").groupBy("household_id", "product_category")
    dominant = _dominant_from_counts(counts.agg(F.sum("_lines").alias("_lines")))
    share = F.coalesce(ratio(F.col("_private"), F.col("_total")), F.lit(0.0))
    return main.join(trips, "household_id").join(dominant, "household_id", "left").select(
        "household_id",
        F.col("department_diversity").cast("long"),
        F.col("category_diversity").cast("long"),
        share.alias("private_label_share"),
        "dominant_category",
        (F.col("_discount") / F.col("_baskets") / F.lit(100.0)).alias("avg_discount_per_trip"),
    )


def dominant_category(enriched: DataFrame) -> DataFrame:
    """Per household, the non-null category with the most lines, ties by category."""
    counts = (
        enriched.filter(F.col("product_category").isNotNull())
        .groupBy("household_id", "product_category")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return _dominant_from_counts(counts)


def _dominant_from_counts(counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("household_id").orderBy(
        F.col("_lines").desc(), F.col("product_category").asc()
    )
    return (
        counts.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("household_id", F.col("product_category").alias("dominant_category"))
    )


def spend_visit_trends(lines: DataFrame) -> DataFrame:
    """Relative change of spend and lines between two four-week windows.

    recent = [end - 56 days, end - 28 days) and past = [end - 84 days, end - 56 days).
    A trend is 0 when either window is empty for the household or the past is 0.
    """
    ts = F.col(TS)
    e = end_time(lines)
    in_recent = (ts >= e - F.expr("INTERVAL 56 DAYS")) & (ts < e - F.expr("INTERVAL 28 DAYS"))
    in_past = (ts >= e - F.expr("INTERVAL 84 DAYS")) & (ts < e - F.expr("INTERVAL 56 DAYS"))
    windowed = lines.filter(in_recent | in_past)
    agg = windowed.groupBy("household_id").agg(
        F.sum(F.when(in_recent, cents("sales_value")).otherwise(0)).alias("_rc"),
        F.sum(F.when(in_past, cents("sales_value")).otherwise(0)).alias("_pc"),
        F.count_if(in_recent).alias("recent_lines"),
        F.count_if(in_past).alias("past_lines"),
    )
    both = (F.col("recent_lines") > 0) & (F.col("past_lines") > 0)
    spend_trend = F.when(
        both & (F.col("_pc") != 0), (F.col("_rc") - F.col("_pc")) / F.col("_pc").cast("double")
    ).otherwise(0.0)
    visit_trend = F.when(
        both, (F.col("recent_lines") - F.col("past_lines")) / F.col("past_lines").cast("double")
    ).otherwise(0.0)
    return agg.select(
        "household_id",
        dollars("_rc").alias("recent_spend"),
        dollars("_pc").alias("past_spend"),
        F.col("recent_lines").cast("long"),
        F.col("past_lines").cast("long"),
        spend_trend.alias("spend_trend"),
        visit_trend.alias("visit_trend"),
    )


def unit_prices(lines: DataFrame) -> DataFrame:
    """Documented loyalty and non-loyalty unit prices per line; null for quantity 0."""
    q = F.col("quantity").cast("double")
    qn = F.when(q != 0, q)
    loyalty = (F.col("sales_value") - (F.col("retail_disc") + F.col("coupon_match_disc"))) / qn
    non_loyalty = (F.col("sales_value") - F.col("coupon_match_disc")) / qn
    return lines.select(
        "household_id",
        "basket_id",
        "product_id",
        "quantity",
        "sales_value",
        loyalty.alias("loyalty_price"),
        non_loyalty.alias("non_loyalty_price"),
    )


def household_recency_frequency(lines: DataFrame) -> DataFrame:
    """Gap between the last two baskets, lines in the final 28 days, average order value."""
    end = data_end(lines)
    baskets = lines.groupBy("household_id", "basket_id").agg(
        F.min(TS).alias("_t"), F.sum(cents("sales_value")).alias("_c")
    )
    # The two latest basket times per household, found by a group-limited window.
    w = Window.partitionBy("household_id").orderBy(F.col("_t").desc(), F.col("basket_id").desc())
    last_two = (
        baskets.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= 2)
        .groupBy("household_id")
        .agg(
            F.max(F.when(F.col("_rn") == 1, F.col("_t"))).alias("_t1"),
            F.max(F.when(F.col("_rn") == 2, F.col("_t"))).alias("_t2"),
        )
        .select("household_id", whole_days(F.col("_t2"), F.col("_t1")).cast("long").alias("last_gap_days"))
    )
    value = baskets.groupBy("household_id").agg(
        (F.sum("_c") / F.count(F.lit(1)) / F.lit(100.0)).alias("average_order_value")
    )
    trailing = (
        lines.crossJoin(one_row(end))
        .groupBy("household_id")
        .agg(
            F.count_if(
                (F.col(TS) >= F.col("_end") - F.expr("INTERVAL 28 DAYS")) & (F.col(TS) <= F.col("_end"))
            ).alias("trailing_lines")
        )
    )
    return (
        trailing.join(last_two, "household_id", "left")
        .join(value, "household_id", "left")
        .select(
            "household_id",
            "last_gap_days",
            F.col("trailing_lines").cast("long"),
            "average_order_value",
        )
    )


def household_coupon_promotion_features(
    lines: DataFrame, redemptions: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Redemptions, days since the last one, and the share of lines bought on promotion."""
    end_date = lines.agg(F.to_date(F.max(TS)).alias("_end_date"))
    red = redemptions.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("_red"), F.max("redemption_date").alias("_last")
    )
    promoted_keys = (
        promotions.filter(
            ~F.col("display_location").eqNullSafe(F.lit("0"))
            | ~F.col("mailer_location").eqNullSafe(F.lit("0"))
        )
        .select("product_id", "store_id", "week")
        .distinct()
        .withColumn("_promoted", F.lit(1))
    )
    # Lines are first counted per (household, product, store, week), so the join with
    # the promotion keys sees one row per distinct purchase key, not one per line.
    keyed = lines.groupBy("household_id", "product_id", "store_id", "week").agg(F.count(F.lit(1)).alias("_k"))
    flagged = keyed.join(promoted_keys, ["product_id", "store_id", "week"], "left")
    share = flagged.groupBy("household_id").agg(
        (F.sum(F.when(F.col("_promoted").isNotNull(), F.col("_k")).otherwise(0)) / F.sum("_k")).alias(
            "promoted_share"
        )
    )
    return (
        share.join(red, "household_id", "left")
        .crossJoin(one_row(end_date))
        .select(
            "household_id",
            F.coalesce(F.col("_red"), F.lit(0)).cast("long").alias("redemptions"),
            F.datediff(F.col("_end_date"), F.col("_last")).cast("int").alias("days_since_last_redemption"),
            F.col("promoted_share").cast("double"),
        )
    )


def weekly_spend_moving_average(lines: DataFrame) -> DataFrame:
    """Per household and week (gaps filled with 0), spend and its trailing 4-week mean."""
    weekly = lines.groupBy("household_id", "week").agg(F.sum(cents("sales_value")).alias("_c"))
    span = weekly.groupBy("household_id").agg(F.min("week").alias("_lo"), F.max("week").alias("_hi"))
    grid = span.select(
        "household_id", "_lo", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("week")
    )
    filled = grid.join(weekly, ["household_id", "week"], "left").withColumn(
        "_c", F.coalesce(F.col("_c"), F.lit(0))
    )
    trailing = Window.partitionBy("household_id").orderBy("week").rowsBetween(-3, 0)
    return filled.select(
        "household_id",
        F.col("week").cast("long"),
        dollars("_c").alias("spend"),
        (F.sum("_c").over(trailing) / F.count(F.lit(1)).over(trailing) / F.lit(100.0)).alias(
            "moving_avg_4w"
        ),
    )


def household_category_drop(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Categories a household bought in the past window but not in the recent one.

    Windows are those of spend_visit_trends: past = [end - 84 days, end - 56 days) and
    recent = [end - 56 days, end - 28 days). One row per household with a line in either
    window: distinct non-null categories in each window, the dropped ones, and their
    share of the past categories (null when the past window has none).
    """
    ts, e = F.col(TS), end_time(lines)
    in_recent = (ts >= e - F.expr("INTERVAL 56 DAYS")) & (ts < e - F.expr("INTERVAL 28 DAYS"))
    in_past = (ts >= e - F.expr("INTERVAL 84 DAYS")) & (ts < e - F.expr("INTERVAL 56 DAYS"))
    windowed = (
        lines.select("household_id", "product_id", TS)
        .filter(in_recent | in_past)
        .select("household_id", "product_id", in_past.alias("_past"), in_recent.alias("_recent"))
    )
    households = windowed.select("household_id").distinct()
    cats = with_product_attributes(windowed, products, ["product_category"]).filter(
        F.col("product_category").isNotNull()
    )
    per_cat = cats.groupBy("household_id", "product_category").agg(
        F.max(F.col("_past").cast("int")).alias("_p"), F.max(F.col("_recent").cast("int")).alias("_r")
    )
    per_household = per_cat.groupBy("household_id").agg(
        F.count_if(F.col("_p") == 1).alias("_pc"),
        F.count_if(F.col("_r") == 1).alias("_rc"),
        F.count_if((F.col("_p") == 1) & (F.col("_r") == 0)).alias("_dc"),
    )
    zero = F.lit(0)
    return households.join(per_household, "household_id", "left").select(
        "household_id",
        F.coalesce(F.col("_pc"), zero).cast("long").alias("past_categories"),
        F.coalesce(F.col("_rc"), zero).cast("long").alias("recent_categories"),
        F.coalesce(F.col("_dc"), zero).cast("long").alias("dropped_categories"),
        ratio(F.col("_dc"), F.col("_pc")).alias("drop_share"),
    )


def forecast_features(lines: DataFrame, horizon_days: int = 21) -> DataFrame:
    """Spend features of what each household bought up to horizon_days before the last
    line, and churn: 1 if it bought nothing after that. Households without a line by then,
    or without a logarithm of a feature, are left out.

    Of later lines only their existence counts, so the label does not leak into features.
    """
    cutoff = end_time(lines) - F.make_dt_interval(F.lit(horizon_days))
    later = lines.filter(F.col(TS) > cutoff).select("household_id").distinct().withColumn("_later", F.lit(True))
    known = log_features(household_spend_features(lines.filter(F.col(TS) <= cutoff)), SPEND_FEATURES)
    split = household_split(lines).select("household_id", "split")
    return (
        known.dropna(subset=LOG_SPEND_FEATURES)
        .join(split, "household_id")
        .join(later, "household_id", "left")
        .select("household_id", "split", F.col("_later").isNull().cast("int").alias("churn"), *SPEND_FEATURES, *LOG_SPEND_FEATURES)
    )
