"""Jobs over a folder of retail tables: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding ``<table>.parquet`` for the eight retail tables. Each job
loads only the tables it needs, with their declared schemas, and composes operators.
Jobs whose steps are reused elsewhere write those steps to a per-run workspace under
the session's checkpoint folder and continue from the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    AGE_LEVELS,
    COLLAPSED_INCOME_LEVELS,
    HOUSEHOLD_SIZE_LEVELS,
    KIDS_COUNT_LEVELS,
    cents,
    collapse_income,
)
from tillroll.operators import baskets, coupons, enrich, features as feat, loyalty, marketing, model, patterns, quality, response, sales, segments, stats, traffic
from tillroll.plans.workspace import Workspace
from tillroll.sources.tables import load_tables, read_table, table_overview


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transaction_lines")


# ---------------------------------------------------------------- loading and profiling


def load_retail_tables(spark: SparkSession, root: str, which=None) -> DataFrame:
    """Rows, declared columns and size class of the requested retail tables."""
    return table_overview(spark, load_tables(spark, root, which))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Declared type, nulls and completeness of every column of the eight tables."""
    return quality.column_profile(load_tables(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeating an earlier row on every column, per table."""
    return quality.duplicate_rows(load_tables(spark, root))


def categorical_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Value domains of the categorical columns with counts and percents."""
    return quality.categorical_value_counts(load_tables(spark, root, list(quality.CATEGORICAL_COLUMNS)))


def key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values, null rows and rows of every key column."""
    return quality.key_cardinality(load_tables(spark, root, list(quality.KEY_COLUMNS)))


def zero_measure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Zeros per money measure; the lines with no zero measure are kept for charts."""
    lines = _lines(spark, root)
    Workspace(spark, "zero_measure_profile").save(quality.nonzero_lines(lines), "nonzero_lines")
    return quality.zero_measure_profile(lines)


def product_missingness(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of missing category and type, and null rates per department."""
    return quality.product_missingness(spark, _t(spark, root, "products"))


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """The product catalogue with filled category and type; written for reuse."""
    cleaned = quality.clean_products(_t(spark, root, "products"))
    return Workspace(spark, "clean_products").save(cleaned, "products")


def merchandise_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines with product attributes, without non-merchandise categories."""
    return quality.merchandise_lines(_lines(spark, root), _t(spark, root, "products"))


def rare_category_report(spark: SparkSession, root: str) -> DataFrame:
    """Categories by catalogue size, flagging those under 100 products."""
    return quality.rare_category_report(_t(spark, root, "products"))


def household_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of shoppers with surveyed and with campaign-targeted households."""
    lines = _lines(spark, root)
    return quality.key_overlap(lines, _t(spark, root, "demographics"), "household_id", "demographics").unionByName(
        quality.key_overlap(lines, _t(spark, root, "campaigns"), "household_id", "campaigns")
    )


def sample_promotions(spark: SparkSession, root: str) -> DataFrame:
    """A seeded sample of exactly min(200000, rows) promotion rows."""
    return quality.sample_rows(_t(spark, root, "promotions"), 200_000, 42)


# ---------------------------------------------------------------- labels, split and features


def churn_labels(spark: SparkSession, root: str) -> DataFrame:
    """Whole days since each household's last purchase and its 21-day churn flag."""
    return feat.churn_labels(_lines(spark, root))


def household_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded exact 70/15/15 split of the shopping households, written for reuse."""
    split = feat.household_split(_lines(spark, root))
    return Workspace(spark, "household_split").save(split, "split")


def household_spend_features(spark: SparkSession, root: str) -> DataFrame:
    """Total spend, lines, baskets and mean basket value per household."""
    return feat.household_spend_features(_lines(spark, root))


def _feature_table(spark: SparkSession, root: str, ws: Workspace) -> DataFrame:
    """The feature table from written household totals, so that the lines are read once."""
    totals = ws.save(feat.household_totals(_lines(spark, root)), "household_totals")
    return feat.churn_feature_table(
        feat.churn_by_last_purchase(totals), feat.household_split(totals), feat.spend_from_totals(totals)
    )


def churn_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One modelling row per household with split, label and raw and log features."""
    ws = Workspace(spark, "churn_feature_table")
    return ws.save(_feature_table(spark, root, ws), "features")


def campaign_targeting(spark: SparkSession, root: str) -> DataFrame:
    """Distinct campaigns per shopping household and whether any targeted it."""
    return feat.campaign_targeting(_t(spark, root, "campaigns"), _lines(spark, root))


def household_product_features(spark: SparkSession, root: str) -> DataFrame:
    """Diversity, private-label share, dominant category and discount per trip."""
    return feat.household_product_features(_lines(spark, root), _t(spark, root, "products"))


def spend_visit_trends(spark: SparkSession, root: str) -> DataFrame:
    """Spend and line-count trends between two four-week windows."""
    return feat.spend_visit_trends(_lines(spark, root))


def unit_prices(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty and non-loyalty unit prices per line."""
    return feat.unit_prices(_lines(spark, root))


def household_recency_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Last gap between baskets, lines in the final 28 days, average order value."""
    return feat.household_recency_frequency(_lines(spark, root))


def household_coupon_promotion_features(spark: SparkSession, root: str) -> DataFrame:
    """Redemptions, days since the last one, and share of lines bought on promotion."""
    return feat.household_coupon_promotion_features(
        _lines(spark, root), _t(spark, root, "coupon_redemptions"), _t(spark, root, "promotions")
    )


def household_category_drop(spark: SparkSession, root: str) -> DataFrame:
    """Categories each household stopped buying between the two trend windows."""
    return feat.household_category_drop(_lines(spark, root), _t(spark, root, "products"))


def weekly_spend_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Weekly spend per household with its trailing four-week mean."""
    return feat.weekly_spend_moving_average(_lines(spark, root))


def split_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Surveyed shoppers with their split, unreliable columns dropped, top incomes merged."""
    return _split_demographics(_lines(spark, root), _t(spark, root, "demographics"))


def _split_demographics(lines: DataFrame, demographics: DataFrame) -> DataFrame:
    split = feat.household_split(lines)
    return feat.apply_split(demographics, split).select(
        "household_id",
        "split",
        "age",
        collapse_income(F.col("income")).alias("income"),
        "household_size",
        "household_comp",
        "kids_count",
    )


def rare_dominant_category_merge(spark: SparkSession, root: str, threshold: int = 30) -> DataFrame:
    """Dominant categories with levels rare among train households recoded to Other."""
    lines = _lines(spark, root)
    enriched = feat.with_product_attributes(lines, _t(spark, root, "products"), ["product_category"])
    dominant = feat.dominant_category(enriched)
    split = feat.household_split(lines).select("household_id", "split")
    tagged = split.join(dominant, "household_id", "left")
    kept = (
        tagged.filter((F.col("split") == "train") & F.col("dominant_category").isNotNull())
        .groupBy("dominant_category")
        .agg(F.count(F.lit(1)).alias("_k"))
        .filter(F.col("_k") >= threshold)
        .select(F.col("dominant_category").alias("_kept"))
    )
    merged = tagged.join(F.broadcast(kept), F.col("dominant_category") == F.col("_kept"), "left")
    return merged.select(
        "household_id",
        "split",
        "dominant_category",
        F.when(F.col("_kept").isNotNull(), F.col("dominant_category")).otherwise("Other").alias("merged_category"),
    )


def churn_table_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows, households and repeated rows per split of three household-keyed tables;
    each table's split rows are written, partitioned by split."""
    lines = _lines(spark, root)
    ws = Workspace(spark, "churn_table_split")
    split = ws.save(feat.household_split(lines), "split")
    tables = {
        "transaction_lines": lines,
        "demographics": _t(spark, root, "demographics").drop("home_ownership", "marital_status"),
        "campaigns": _t(spark, root, "campaigns"),
    }
    parts = []
    for name, df in tables.items():
        # Split by split: writing all three at once would sort the rows of each task in memory.
        for which in ("train", "valid", "test"):
            ws.save(feat.apply_split(df, split, which).drop("split"), f"{name}/split={which}")
        parts.append(
            quality.equal_rows(ws.load(name)).groupBy("split").agg(
                F.sum("_k").alias("_rows"),
                F.count_distinct("household_id").alias("_hh"),
                F.sum(F.col("_k") - 1).alias("_rep"),
            ).withColumn("table_name", F.lit(name))
        )
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    grid = spark.createDataFrame(
        [(t, s) for t in tables for s in ("train", "valid", "test")], "table_name STRING, split STRING"
    )
    return grid.join(counts, ["table_name", "split"], "left").select(
        "table_name",
        "split",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("_hh"), F.lit(0)).cast("long").alias("households"),
        F.coalesce(F.col("_rep"), F.lit(0)).cast("long").alias("repeated_rows"),
    )


# ---------------------------------------------------------------- churn analysis


def _labelled_train(lines: DataFrame) -> DataFrame:
    """Train households with their churn label."""
    return feat.apply_split(feat.churn_labels(lines), feat.household_split(lines), "train")


def _train_features(spark: SparkSession, root: str, ws: Workspace) -> DataFrame:
    """The feature table's train households, written for the steps that follow."""
    return ws.save(_feature_table(spark, root, ws).filter(F.col("split") == "train"), "train_features")


def churn_rate(spark: SparkSession, root: str) -> DataFrame:
    """Households and percent per churn class, overall and per split."""
    lines = _lines(spark, root)
    return stats.churn_rate(spark, feat.churn_labels(lines), feat.household_split(lines))


DEMOGRAPHIC_ORDERS = {
    "age": AGE_LEVELS,
    "income": COLLAPSED_INCOME_LEVELS,
    "household_size": HOUSEHOLD_SIZE_LEVELS,
    "kids_count": KIDS_COUNT_LEVELS,
}


def _labelled_demographics(lines: DataFrame, demographics: DataFrame) -> DataFrame:
    labelled = _labelled_train(lines)
    demo = demographics.withColumn("income", collapse_income(F.col("income")))
    return labelled.join(demo, "household_id")


def churn_by_demographic_level(spark: SparkSession, root: str) -> DataFrame:
    """Retained and churned train households and churn rate per demographic level."""
    households = _labelled_demographics(_lines(spark, root), _t(spark, root, "demographics"))
    attrs = ["age", "income", "household_size", "kids_count", "household_comp"]
    return stats.churn_by_level(spark, households, attrs, DEMOGRAPHIC_ORDERS)


def campaign_exposure_churn(spark: SparkSession, root: str) -> DataFrame:
    """Churn of campaign-exposed versus unexposed train households."""
    return stats.campaign_exposure_churn(spark, _t(spark, root, "campaigns"), _labelled_train(_lines(spark, root)))


def churn_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Mean churn label of targeted train households per campaign."""
    return stats.churn_by_campaign(_t(spark, root, "campaigns"), _labelled_train(_lines(spark, root)))


def product_features_by_churn(spark: SparkSession, root: str) -> DataFrame:
    """Train households by dominant category and class; class medians of product features."""
    lines = _lines(spark, root)
    product = feat.household_product_features(lines, _t(spark, root, "products"))
    labelled = _labelled_train(lines).join(product, "household_id")
    return stats.product_features_by_churn(spark, Workspace(spark, "product_features_by_churn").save(labelled, "households"))


def compare_features_by_churn(spark: SparkSession, root: str) -> DataFrame:
    """Class statistics and pooled t-test of the log spend features."""
    train = _train_features(spark, root, Workspace(spark, "compare_features_by_churn"))
    return stats.compare_by_churn(train, feat.LOG_SPEND_FEATURES)


HOUSEHOLD_FEATURES = [
    "total_spend",
    "transaction_frequency",
    "average_basket_size",
    "department_diversity",
    "category_diversity",
    "n_campaigns_targeted",
]


def household_feature_describe(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of household features, overall and per churn class."""
    lines = _lines(spark, root)
    frame = (
        feat.churn_labels(lines)
        .join(feat.household_spend_features(lines), "household_id")
        .join(feat.household_product_features(lines, _t(spark, root, "products")), "household_id")
        .join(feat.campaign_targeting(_t(spark, root, "campaigns"), lines), "household_id")
    )
    frame = Workspace(spark, "household_feature_describe").save(frame, "households")
    return stats.describe_by_group(frame, HOUSEHOLD_FEATURES, "churn")


def discrete_mutual_information(spark: SparkSession, root: str) -> DataFrame:
    """Demographic and targeting attributes ranked by mutual information with churn."""
    lines = _lines(spark, root)
    households = _labelled_demographics(lines, _t(spark, root, "demographics")).join(
        feat.campaign_targeting(_t(spark, root, "campaigns"), lines), "household_id"
    )
    attrs = ["age", "income", "household_size", "kids_count", "household_comp", "was_targeted"]
    return stats.discrete_mutual_information(households, attrs)


TREND_FEATURES = ["spend_trend", "visit_trend"]


def _with_trends(frame: DataFrame, lines: DataFrame) -> DataFrame:
    trends = feat.spend_visit_trends(lines).select("household_id", *TREND_FEATURES)
    out = frame.join(trends, "household_id", "left")
    return out.fillna(0.0, subset=TREND_FEATURES)


def continuous_mutual_information(spark: SparkSession, root: str) -> DataFrame:
    """Raw, log and trend features of train households ranked by nearest-neighbour
    mutual information with churn (k = 3)."""
    ws = Workspace(spark, "continuous_mutual_information")
    frame = _with_trends(_train_features(spark, root, ws), _lines(spark, root))
    cols = feat.SPEND_FEATURES + feat.LOG_SPEND_FEATURES + TREND_FEATURES
    return stats.continuous_mutual_information(ws.save(frame, "households"), cols, k=3, persist=ws.save)


def churn_trend_information(spark: SparkSession, root: str) -> DataFrame:
    """Spend and visit trends of labelled households ranked by mutual information."""
    lines = _lines(spark, root)
    frame = _with_trends(feat.churn_labels(lines), lines)
    ws = Workspace(spark, "churn_trend_information")
    return stats.continuous_mutual_information(ws.save(frame, "households"), TREND_FEATURES, k=3, persist=ws.save)


def feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-bin histograms of the log spend features per churn class."""
    train = _train_features(spark, root, Workspace(spark, "feature_histograms"))
    return stats.histograms(spark, train, feat.LOG_SPEND_FEATURES, 30)


def density_curves(spark: SparkSession, root: str) -> DataFrame:
    """Kernel densities of the log spend features per churn class."""
    train = _train_features(spark, root, Workspace(spark, "density_curves"))
    return stats.density_curves(train, feat.LOG_SPEND_FEATURES, 200)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outliers of the log spend features per churn class."""
    train = _train_features(spark, root, Workspace(spark, "box_stats"))
    return stats.box_stats(train, feat.LOG_SPEND_FEATURES)


def lowess_curves(spark: SparkSession, root: str) -> DataFrame:
    """Robust local fits of churn on each household feature of train households."""
    ws = Workspace(spark, "lowess_curves")
    frame = ws.save(_with_trends(_train_features(spark, root, ws), _lines(spark, root)), "features")
    return stats.lowess_curves(frame, feat.LOG_SPEND_FEATURES + TREND_FEATURES, persist=ws.save)


def logistic_curves(spark: SparkSession, root: str) -> DataFrame:
    """One-feature logistic fits of churn per log spend feature."""
    train = _train_features(spark, root, Workspace(spark, "logistic_curves"))
    return model.logistic_curves(spark, train, feat.LOG_SPEND_FEATURES)


# ---------------------------------------------------------------- churn model


def _model_inputs(spark: SparkSession, root: str, ws: Workspace) -> DataFrame:
    table = _feature_table(spark, root, ws)
    complete = F.lit(True)
    for c in feat.LOG_SPEND_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return ws.save(table.filter(complete), "features")


def _fit(spark: SparkSession, features: DataFrame, ws: Workspace, cols=None):
    cols = cols or feat.LOG_SPEND_FEATURES
    train = features.filter(F.col("split") == "train")
    fitted = model.fit_logistic(train, cols)
    fitted.write().overwrite().save(ws.table_path("model_" + "_".join(cols)))
    return fitted, train.count()


def churn_model_fit(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and coefficients of the unpenalised logistic churn model; the fitted
    model is saved for scoring."""
    ws = Workspace(spark, "churn_model_fit")
    features = _model_inputs(spark, root, ws)
    fitted, n_train = _fit(spark, features, ws)
    return ws.save(model.coefficients(spark, fitted, feat.LOG_SPEND_FEATURES, n_train), "coefficients")


def _valid_scores(spark: SparkSession, root: str, ws: Workspace) -> tuple[DataFrame, int]:
    features = _model_inputs(spark, root, ws)
    fitted, n_train = _fit(spark, features, ws)
    valid = features.filter(F.col("split") == "valid")
    return ws.save(model.score(fitted, valid, 0.23), "valid_scores"), n_train


def churn_scores(spark: SparkSession, root: str) -> DataFrame:
    """Validation households scored by the churn model, predicted churn above 0.23."""
    scores, _ = _valid_scores(spark, root, Workspace(spark, "churn_scores"))
    return scores


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the churn model on validation households, with the AUC."""
    scores, _ = _valid_scores(spark, root, Workspace(spark, "roc_curve"))
    return model.roc_curve(scores)


def spend_weighted_roc(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the churn model on validation households weighted by their spend."""
    ws = Workspace(spark, "spend_weighted_roc")
    scores, _ = _valid_scores(spark, root, ws)
    spend = ws.load("features").select("household_id", F.greatest(cents("total_spend"), F.lit(0)).alias("weight"))
    return model.roc_curve(ws.save(scores.join(spend, "household_id"), "weighted_scores"), "weight")


def households_about_to_churn(spark: SparkSession, root: str) -> DataFrame:
    """Active households with their chance of buying nothing in the coming three weeks,
    learned from who did so in the last three; the fitted model is saved."""
    ws = Workspace(spark, "households_about_to_churn")
    lines = _lines(spark, root)
    end = feat.end_time(lines)
    then = end - F.expr("INTERVAL 21 DAYS")
    later = lines.filter(F.col(feat.TS) > then).select("household_id").distinct().withColumn("_later", F.lit(True))
    known = loyalty.activity_features(lines, then).join(later, "household_id", "left")
    train = ws.save(known.withColumn("churn", F.col("_later").isNull().cast("int")).drop("_later"), "train")
    fitted = model.fit_logistic(train, loyalty.ACTIVITY_FEATURES)
    fitted.write().overwrite().save(ws.table_path("model"))
    now = ws.save(loyalty.activity_features(lines, end), "active")
    scores = model.score(fitted, now.withColumn("churn", F.lit(0)), 0.23)
    return now.join(scores, "household_id").select(
        "household_id",
        "days_since_last_purchase",
        "recent_trips",
        "visit_trend",
        F.col("score").alias("churn_probability"),
        (F.col("predicted") == 1).alias("send_offer"),
    )


def churn_study(spark: SparkSession, root: str) -> DataFrame:
    """Label, split, build features, fit on train and report validation metrics.

    Labels, split, feature table, coefficients and validation scores are written to
    the run's workspace.
    """
    ws = Workspace(spark, "churn_study")
    features = _model_inputs(spark, root, ws)
    fitted, n_train = _fit(spark, features, ws)
    ws.save(model.coefficients(spark, fitted, feat.LOG_SPEND_FEATURES, n_train), "coefficients")
    valid = features.filter(F.col("split") == "valid")
    scores = ws.save(model.score(fitted, valid, 0.23), "valid_scores")
    return model.classification_summary(scores, n_train)


def churn_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How well behaviour before the last three weeks foretells who buys nothing in them,
    on validation and test households.

    Features, coefficients and scores are written to the run's workspace.
    """
    ws = Workspace(spark, "churn_forecast")
    features = ws.save(feat.forecast_features(_lines(spark, root)), "features")
    fitted, n_train = _fit(spark, features, ws)
    ws.save(model.coefficients(spark, fitted, feat.LOG_SPEND_FEATURES, n_train), "coefficients")
    held = features.filter("split != 'train'")
    scores = ws.save(model.score(fitted, held, 0.23).join(held.select("household_id", "split"), "household_id"), "scores")
    valid, test = (
        model.classification_summary(scores.filter(F.col("split") == name), n_train).select(
            F.lit(name).alias("split"),
            F.col("n_valid").alias("households"),
            (F.col("true_pos") + F.col("false_neg")).alias("churned"),
            *["true_pos", "false_pos", "true_neg", "false_neg", "accuracy", "precision", "sensitivity", "auc"],
        )
        for name in ("valid", "test")
    )
    return valid.unionByName(test)


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The full churn model against three one-feature models on validation."""
    ws = Workspace(spark, "model_comparison")
    features = _model_inputs(spark, root, ws)
    valid = features.filter(F.col("split") == "valid")
    parts = []
    for name, cols in [("full", feat.LOG_SPEND_FEATURES)] + [(c, [c]) for c in feat.LOG_SPEND_FEATURES]:
        fitted, _ = _fit(spark, features, ws, cols)
        parts.append(model.evaluate(model.score(fitted, valid, 0.23), name, 0.23, 1.0, 1.0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def churn_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """The logistic churn model against a random forest on the same features and split,
    one row per validation metric. Both models and the forest's scores are saved."""
    ws = Workspace(spark, "churn_random_forest")
    features = _model_inputs(spark, root, ws)
    logistic, _ = _fit(spark, features, ws)
    forest = model.fit_forest(features.filter("split = 'train'"), feat.LOG_SPEND_FEATURES)
    forest.write().overwrite().save(ws.table_path("forest"))
    metrics = ["decision_loss", "sensitivity", "specificity", "precision", "auc", "cross_entropy"]
    parts = []
    for name, fitted in (("logistic", logistic), ("random_forest", forest)):
        scores = ws.save(model.score(fitted, features.filter("split = 'valid'"), 0.23), f"{name}_scores")
        parts.append(model.evaluate(scores, name, 0.23).select(*metrics).unpivot([], metrics, "metric", name))
    return parts[0].join(parts[1], "metric")


# ---------------------------------------------------------------- sales and products


def transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row overview of the transaction lines."""
    return sales.transaction_summary(_lines(spark, root))


def basket_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and maximum basket value, quantity and products; the per-basket
    table is written."""
    table = Workspace(spark, "basket_summary").save(sales.basket_table(_lines(spark, root)), "baskets")
    return sales.basket_summary(table)


def household_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and maximum trips and spend per household."""
    per_household = sales.household_trips_and_spend(_lines(spark, root))
    return sales.household_summary(Workspace(spark, "household_summary").save(per_household, "households"))


def sales_series(spark: SparkSession, root: str) -> DataFrame:
    """Lines and sales per day, stored week and month."""
    return sales.sales_series(_lines(spark, root))


def top_products_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products with their catalogue attributes."""
    return sales.top_products(_lines(spark, root), _t(spark, root, "products"), 10)


def top_products_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Department rollup of the ten best-selling products."""
    return sales.top_products_by_department(sales.top_products(_lines(spark, root), _t(spark, root, "products"), 10))


def top_product_types(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen product types with the highest sales."""
    return sales.top_product_types(_lines(spark, root), _t(spark, root, "products"), 15)


def spend_by_department_brand(spark: SparkSession, root: str) -> DataFrame:
    """Train-household spend of the top departments and each brand's share."""
    lines = _lines(spark, root)
    train_lines = feat.apply_split(lines, feat.household_split(lines), "train")
    return sales.spend_by_department_brand(train_lines, _t(spark, root, "products"), 15)


def product_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row overview of the product catalogue."""
    return sales.product_catalog_summary(_t(spark, root, "products"))


def _surveyed_merchandise(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    surveyed = lines.join(_t(spark, root, "demographics").select("household_id"), "household_id", "left_semi")
    return quality.merchandise_lines(surveyed, _t(spark, root, "products"))


def product_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Top products by sales and top categories by households among surveyed shoppers."""
    return sales.product_popularity(_surveyed_merchandise(spark, root), 10)


# ---------------------------------------------------------------- market baskets


def _merch(spark: SparkSession, root: str) -> DataFrame:
    return quality.merchandise_lines(_lines(spark, root), _t(spark, root, "products"))


def basket_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Categories per merchandise basket, summarised."""
    return baskets.basket_breadth(_merch(spark, root))


def item_support(spark: SparkSession, root: str) -> DataFrame:
    """Share of multi-item baskets holding each category and each department."""
    merch = _merch(spark, root)
    ws = Workspace(spark, "item_support")
    categories = ws.save(baskets.basket_items(merch, "product_category"), "category_items")
    departments = ws.save(baskets.basket_items(merch, "department"), "department_items")
    return baskets.item_support(categories, "category").unionByName(baskets.item_support(departments, "department"))


def _rules(spark: SparkSession, root: str, item: str, min_support: float) -> DataFrame:
    ws = Workspace(spark, f"association_rules_{item}")
    items = ws.save(baskets.basket_items(_merch(spark, root), item), "basket_items")
    return baskets.association_rules(items, min_support, persist=ws.save)


def basket_category_rules(spark: SparkSession, root: str) -> DataFrame:
    """Ordered category association rules (item support at least 0.05)."""
    return _rules(spark, root, "product_category", 0.05)


def department_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Ordered department association rules (item support at least 0.10)."""
    return _rules(spark, root, "department", 0.10)


def frequent_products(spark: SparkSession, root: str) -> DataFrame:
    """Products in at least 100 merchandise baskets, ranked."""
    ws = Workspace(spark, "frequent_products")
    return baskets.frequent_products(_merch(spark, root), _t(spark, root, "products"), ws.save, 100)


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs among the fifty most frequent products."""
    items = _merch(spark, root).select("basket_id", "product_id").distinct()
    items = Workspace(spark, "product_pairs").save(items, "basket_items")
    return baskets.product_pairs(items, _t(spark, root, "products"), 50, 100, 10)


def _multi_departments(spark: SparkSession, root: str, job: str) -> tuple[DataFrame, DataFrame]:
    merch = _merch(spark, root)
    multi = Workspace(spark, job).save(baskets.multi_department_items(merch), "multi_department_items")
    return merch, multi


def department_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pair counts among the eight most common departments of multi-department baskets."""
    merch, multi = _multi_departments(spark, root, "department_pairs")
    return baskets.department_pairs(merch, 8, multi)


def department_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Share of multi-department GROCERY baskets holding each other top department."""
    merch, multi = _multi_departments(spark, root, "department_affinity")
    return baskets.department_affinity(merch, "GROCERY", 8, multi)


# ---------------------------------------------------------------- coupons


def coupon_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How coupons map to products."""
    return coupons.coupon_coverage(_t(spark, root, "coupons"))


def product_coupon_drilldown(spark: SparkSession, root: str, product_id: int | None = None) -> DataFrame:
    """Coupons, redemptions and related products of one product (default: the product
    with the most coupon rows)."""
    cp = _t(spark, root, "coupons")
    product = (
        coupons.most_couponed_product(cp)
        if product_id is None
        else spark.createDataFrame([(int(product_id),)], "product_id BIGINT")
    )
    return coupons.product_coupon_drilldown(cp, _t(spark, root, "coupon_redemptions"), product)


def redemption_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after joining redemptions to coupons on coupon_upc."""
    return coupons.redemption_join_fanout(_t(spark, root, "coupon_redemptions"), _t(spark, root, "coupons"))


def _performance(spark: SparkSession, root: str) -> DataFrame:
    return coupons.coupon_performance(_t(spark, root, "coupons"), _t(spark, root, "coupon_redemptions"))


def coupon_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per coupon: products, first campaign and redemptions, ranked."""
    return coupons.rank_coupons(_performance(spark, root), Workspace(spark, "coupon_performance").save)


def coupon_redemption_stats(spark: SparkSession, root: str) -> DataFrame:
    """Share of coupons redeemed and the spread of redemptions."""
    return coupons.coupon_redemption_stats(_performance(spark, root))


def _success(spark: SparkSession, root: str) -> DataFrame:
    return coupons.product_coupon_success(_t(spark, root, "coupons"), _t(spark, root, "coupon_redemptions"), 3)


def coupon_product_success(spark: SparkSession, root: str) -> DataFrame:
    """Share of coupons redeemed per product with three or more coupons, with a tier."""
    return _success(spark, root)


def coupon_success_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Products per success tier and the five with the most coupons in each."""
    success = Workspace(spark, "coupon_success_tiers").save(_success(spark, root), "success")
    return coupons.coupon_success_tiers(success, 5)


def department_coupon_success(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and pooled coupon success per department."""
    return coupons.department_coupon_success(_success(spark, root), _t(spark, root, "products"))


def _rates(spark: SparkSession, root: str) -> DataFrame:
    return coupons.campaign_redemption_rate(
        _t(spark, root, "coupons"), _t(spark, root, "coupon_redemptions"), _t(spark, root, "campaign_descriptions")
    )


def campaign_redemption_rate(spark: SparkSession, root: str) -> DataFrame:
    """Redemption events per distinct coupon of each campaign, as a percent."""
    return _rates(spark, root)


def campaign_type_redemption(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and count of campaign redemption rates per campaign type."""
    return coupons.campaign_type_redemption(_rates(spark, root))


def coupons_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Distinct coupons per campaign with the mean, most and fewest."""
    return coupons.coupons_per_campaign(_t(spark, root, "coupons"))


def redemption_summary(spark: SparkSession, root: str) -> DataFrame:
    """Redemption events, coupons and households, and their spread."""
    return coupons.redemption_summary(
        _t(spark, root, "coupon_redemptions"), _t(spark, root, "coupons"), _t(spark, root, "demographics")
    )


def monthly_redemptions(spark: SparkSession, root: str) -> DataFrame:
    """Redemptions per calendar month beside transaction lines."""
    return coupons.monthly_redemptions(_t(spark, root, "coupon_redemptions"), _lines(spark, root))


def recipient_redemption_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percent of couponed-campaign recipients that redeemed any coupon."""
    return coupons.recipient_redemption_rate(
        _t(spark, root, "campaigns"), _t(spark, root, "coupons"), _t(spark, root, "coupon_redemptions")
    )


# ---------------------------------------------------------------- campaigns and promotions


def campaign_participation(spark: SparkSession, root: str) -> DataFrame:
    """Campaign exposures, campaigns and households, and exposures per household."""
    return marketing.campaign_participation(_t(spark, root, "campaigns"), _t(spark, root, "demographics"))


def campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Targeting rows per campaign with the mean, largest and smallest."""
    return marketing.campaign_reach(_t(spark, root, "campaigns"))


def campaign_type_reach(spark: SparkSession, root: str) -> DataFrame:
    """Households and campaigns per campaign type."""
    return marketing.campaign_type_reach(_t(spark, root, "campaigns"), _t(spark, root, "campaign_descriptions"))


def campaign_duration(spark: SparkSession, root: str) -> DataFrame:
    """Length of each campaign in days, with the mean, shortest and longest."""
    return marketing.campaign_duration(_t(spark, root, "campaign_descriptions"))


def promotion_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row overview of promotions."""
    return marketing.promotion_summary(_t(spark, root, "promotions"))


def promotion_placement(spark: SparkSession, root: str) -> DataFrame:
    """Top display and mailer codes and channel usage."""
    return marketing.promotion_placement(_t(spark, root, "promotions"), 10)


def sampled_placement_shares(spark: SparkSession, root: str) -> DataFrame:
    """Code shares estimated from a seeded 200,000-row sample of promotions."""
    return marketing.sampled_placement_shares(quality.sample_rows(_t(spark, root, "promotions"), 200_000, 42))


def promotion_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Promotion rows per product, summarised."""
    return marketing.promotion_intensity(_t(spark, root, "promotions"))


def promotion_activity(spark: SparkSession, root: str) -> DataFrame:
    """Promotion rows per week and per store: mean, busiest and quietest."""
    return marketing.promotion_activity(_t(spark, root, "promotions"))


def top_sellers_promoted(spark: SparkSession, root: str) -> DataFrame:
    """How many of the hundred best sellers were ever promoted."""
    return marketing.top_sellers_promoted(_lines(spark, root), _t(spark, root, "promotions"), 100)


# ---------------------------------------------------------------- demographic segments


def segment_households(spark: SparkSession, root: str) -> DataFrame:
    """Income, age and kids segment of every surveyed household."""
    return segments.segment_households(_t(spark, root, "demographics"))


def _segment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Merchandise totals per (surveyed household, product), written once per job run
    because each segment report reads them several times."""
    totals = segments.surveyed_product_totals(
        _lines(spark, root), _t(spark, root, "products"), _t(spark, root, "demographics")
    )
    return Workspace(spark, "segment_totals").save(totals, "household_product_totals")


def income_category_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Top five categories by penetration within each income segment."""
    return segments.income_category_penetration(_segment_totals(spark, root), 5)


def segment_category_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Top categories by penetration within each kids and age segment."""
    return segments.segment_category_penetration(_segment_totals(spark, root), 10, 8)


def penetration_gap(spark: SparkSession, root: str) -> DataFrame:
    """Penetration with kids minus without, per category."""
    return segments.penetration_gap(_segment_totals(spark, root))


def segment_spending(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median household sales and quantity per income and kids segment."""
    return segments.segment_spending(_segment_totals(spark, root))


def segment_departments(spark: SparkSession, root: str) -> DataFrame:
    """Top departments by sales within each income and kids segment."""
    return segments.segment_departments(_segment_totals(spark, root), 5, 8)


def segment_cell_spending(spark: SparkSession, root: str) -> DataFrame:
    """Mean household spend per segment cell and unweighted means along each dimension."""
    return segments.segment_cell_spending(_segment_totals(spark, root))


def top_department_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sales of the six largest departments by kids segment."""
    return segments.top_department_mix(spark, _segment_totals(spark, root), 6)


def segment_brand_share(spark: SparkSession, root: str) -> DataFrame:
    """Brand sales, buyers and share of segment sales, by income and kids segment."""
    return segments.segment_brand_share(_segment_totals(spark, root))


def spend_by_demographic(spark: SparkSession, root: str) -> DataFrame:
    """Mean household spend by raw age band and by household size."""
    return segments.spend_by_demographic(_lines(spark, root), _t(spark, root, "demographics"))


# ---------------------------------------------------------------- trips and traffic


def shopping_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per shopping trip; the trip table is written."""
    return Workspace(spark, "shopping_trips").save(traffic.shopping_trips(_lines(spark, root)), "trips")


def trip_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days since each household's previous trip."""
    return traffic.trip_gaps(traffic.shopping_trips(_lines(spark, root)))


def gap_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of days between consecutive trips."""
    return traffic.gap_statistics(traffic.trip_gaps(traffic.shopping_trips(_lines(spark, root))))


def household_shopping_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Gap summary and frequency segment per household with two or more trips."""
    return traffic.household_shopping_frequency(traffic.shopping_trips(_lines(spark, root)))


def frequency_segments(spark: SparkSession, root: str) -> DataFrame:
    """Households and percent per shopping-frequency segment."""
    return traffic.frequency_segments(spark, traffic.household_shopping_frequency(traffic.shopping_trips(_lines(spark, root))))


def frequency_by_demographic(spark: SparkSession, root: str) -> DataFrame:
    """Mean of household mean gaps by income and by household size."""
    freq = traffic.household_shopping_frequency(traffic.shopping_trips(_lines(spark, root)))
    return traffic.frequency_by_demographic(freq, _t(spark, root, "demographics"))


def _hourly(spark: SparkSession, root: str, measures: bool = False) -> DataFrame:
    return traffic.hourly_trips(_lines(spark, root), measures)


def traffic_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Trips per weekday and hour, all 168 cells, ranked."""
    return traffic.traffic_heatmap(spark, _hourly(spark, root))


def traffic_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Trips and percent per weekday with the peak and quietest day."""
    return traffic.traffic_by_weekday(spark, _hourly(spark, root))


def traffic_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trips per hour with the three busiest marked."""
    return traffic.traffic_by_hour(_hourly(spark, root))


def traffic_by_daypart(spark: SparkSession, root: str) -> DataFrame:
    """Trips and percent per daypart."""
    return traffic.traffic_by_daypart(spark, _hourly(spark, root))


def weekend_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Trips per weekend day against per weekday."""
    return traffic.weekend_ratio(_hourly(spark, root))


def weekly_traffic_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trips per stored week with a trend line and spread."""
    return traffic.weekly_traffic_trend(_hourly(spark, root))


def traffic_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Trips per four-week period."""
    return traffic.traffic_by_period(_hourly(spark, root))


def basket_profile_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Trip value, items and products by weekday and daypart."""
    return traffic.basket_profile_by_time(_hourly(spark, root, True))


# ---------------------------------------------------------------- report


def _metrics(section: str, frame: DataFrame, columns: list[str]) -> DataFrame:
    """Turn chosen columns of a one-row frame into (section, metric, value) rows."""
    return frame.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(section).alias("section"), F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        )
    )


def dataset_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over all eight tables as (section, metric, value) rows: table
    sizes, transaction totals, household coverage, campaigns, coupons, redemptions,
    promotions and mean spend by age band and household size."""
    tables = load_tables(spark, root)
    lines = tables["transaction_lines"]
    sizes = table_overview(spark, tables).select(
        F.lit("tables").alias("section"), F.concat(F.col("table_name"), F.lit(".rows")).alias("metric"),
        F.col("row_count").cast("double").alias("value"),
    )
    tx = _metrics(
        "transactions",
        sales.transaction_summary(lines),
        ["lines", "households", "products", "stores", "baskets", "day_span", "total_sales", "mean_sales", "median_sales"],
    )
    coverage = quality.key_overlap(lines, tables["demographics"], "household_id", "demographics").unionByName(
        quality.key_overlap(lines, tables["campaigns"], "household_id", "campaigns")
    ).select(
        F.lit("coverage").alias("section"),
        F.concat(F.col("right_table"), F.lit(".coverage_pct")).alias("metric"),
        F.col("coverage_pct").alias("value"),
    )
    camp = _metrics(
        "campaigns",
        marketing.campaign_participation(tables["campaigns"], tables["demographics"]),
        ["exposures", "campaigns", "households", "pct_of_demographics", "mean_per_household"],
    )
    cov = _metrics(
        "coupons", coupons.coupon_coverage(tables["coupons"]), ["rows", "coupons", "products", "mean_products", "max_products"]
    )
    red = _metrics(
        "redemptions",
        coupons.redemption_summary(tables["coupon_redemptions"], tables["coupons"], tables["demographics"]),
        ["events", "coupons_redeemed", "households", "pct_coupons_redeemed", "mean_per_household"],
    )
    recip = _metrics(
        "redemptions",
        coupons.recipient_redemption_rate(tables["campaigns"], tables["coupons"], tables["coupon_redemptions"]),
        ["recipients", "redeemers", "pct"],
    )
    promo = _metrics(
        "promotions", marketing.promotion_summary(tables["promotions"]), ["rows", "products", "stores", "weeks"]
    )
    promoted = _metrics(
        "promotions", marketing.top_sellers_promoted(lines, tables["promotions"], 100), ["promoted", "pct"]
    )
    spend = segments.spend_by_demographic(lines, tables["demographics"]).select(
        F.lit("spend_by_demographic").alias("section"),
        F.concat(F.col("attribute"), F.lit("="), F.col("value"), F.lit(".mean_spend")).alias("metric"),
        F.col("mean_spend").alias("value"),
    )
    out = sizes
    for part in (tx, coverage, camp, cov, red, recip, promo, promoted, spend):
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- loyalty, seasons and joined tables


def household_trailing_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Trips of every household in the last 4, 8 and 12 weeks of the data."""
    return loyalty.trailing_frequency(_lines(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Households scored from 1 to 5 on recency, trips and spend."""
    lines = _lines(spark, root)
    spend = feat.household_spend_features(lines).withColumnRenamed("baskets", "trips")
    households = feat.churn_labels(lines).join(spend, "household_id")
    return loyalty.rfm_scores(Workspace(spark, "rfm_scores").save(households, "households"))


def brand_switching(spark: SparkSession, root: str) -> DataFrame:
    """Moves between national and private brands per category."""
    return loyalty.brand_switching(_merch(spark, root))


def seasonal_sales_index(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each category per month against its average over the data."""
    return sales.seasonal_sales_index(_lines(spark, root), _merch(spark, root))


def enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Lines with product and household attributes, for those that have both.

    Campaign targets with descriptions and demographics, and redemptions with every coupon
    row of their code, products and demographics, are written beside them.
    """
    ws = Workspace(spark, "enriched_transactions")
    products, households = _t(spark, root, "products"), _t(spark, root, "demographics")
    lines = _lines(spark, root)
    targets = [(_t(spark, root, "campaign_descriptions"), "campaign_id", "inner"), (households, "household_id", "inner")]
    ws.save(enrich.enrich(_t(spark, root, "campaigns"), targets), "campaign_targets")
    covered = _t(spark, root, "coupons").withColumnRenamed("campaign_id", "coupon_campaign_id")
    covers = [(covered, "coupon_upc", "inner"), (products, "product_id", "inner"), (households, "household_id", "inner")]
    ws.save(enrich.enrich(_t(spark, root, "coupon_redemptions"), covers), "redeemed_products")
    joined = enrich.enrich(lines, [(products, "product_id", "inner"), (households, "household_id", "inner")])
    return joined.select(*dict.fromkeys([*lines.columns, *products.columns, *households.columns]))


def distribution_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Histograms of the days between trips and of coupon coverage, redemptions and success."""
    ws = Workspace(spark, "distribution_histograms")
    gaps = ws.save(traffic.trip_gaps(traffic.shopping_trips(_lines(spark, root))), "trip_gaps")
    performance = ws.save(_performance(spark, root), "coupon_performance")
    found = {
        "trip_gap": stats.value_histogram(gaps, "days_since_last_trip", 50),
        "trip_gap_30": stats.value_histogram(gaps, "days_since_last_trip", 30, 0.0, 30.0),
        "products_per_coupon": stats.value_histogram(performance, "products_covered", 30),
        "redemptions_per_coupon": stats.value_histogram(performance.filter("redemptions > 0"), "redemptions", 20),
        "coupon_success_rate": stats.value_histogram(ws.save(_success(spark, root), "coupon_success"), "success_rate", 20),
    }
    out = None
    for name, bins in found.items():
        bins = bins.select(F.lit(name).alias("measure"), *bins.columns)
        out = bins if out is None else out.unionByName(bins)
    return out


# ---------------------------------------------------------------- patterns and responses


def frequent_category_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Sets of categories, of any size, in at least one in a hundred baskets."""
    return patterns.category_itemsets(_merch(spark, root), Workspace(spark, "frequent_category_itemsets").save, 1)


def sequential_basket_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of categories over two and three consecutive trips."""
    ws = Workspace(spark, "sequential_basket_patterns")
    return patterns.sequential_patterns(ws.save(patterns.trip_windows(_merch(spark, root)), "windows"), ws.save, 1)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products per household that go with what it buys and that it has not bought."""
    ws = Workspace(spark, "product_recommendations")
    held = ws.save(_merch(spark, root).select("household_id", "basket_id", "product_id"), "held")
    found = ws.save(held.groupBy("basket_id").agg(F.collect_set("product_id").alias("products")), "baskets")
    companions = ws.save(patterns.product_companions(found.select("basket_id", F.explode("products").alias("product_id")), 100), "companions")
    return patterns.recommend_products(held.select("household_id", "product_id").distinct(), companions, 10, ws.save)


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Sales under each display and mailer code against the same products unpromoted."""
    return response.promotion_uplift(_lines(spark, root), _t(spark, root, "promotions"))


def campaign_spend_lift(spark: SparkSession, root: str) -> DataFrame:
    """Change in daily spend of each campaign's households beyond that of all others."""
    return response.campaign_spend_lift(_lines(spark, root), _t(spark, root, "campaigns"), _t(spark, root, "campaign_descriptions"))


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """How weekly unit sales of each product respond to its price."""
    return response.price_elasticity(_lines(spark, root))


def cohort_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Retention and running spend of monthly cohorts of new households."""
    return loyalty.cohort_lifetime_value(_lines(spark, root))
