"""Logistic churn models: fit, score, evaluate, ROC curve and AUC.

Fitting uses ``pyspark.ml`` logistic regression without penalty, so each solver
iteration is one distributed aggregation over the training households. AUC and
ROC points need running totals over scores in order; they are computed by
bucketing distinct scores, taking per-bucket totals (a small frame), and adding
bucket offsets to running sums within each bucket, so no step sorts all rows in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ratio
from tillroll.functions.frames import with_value_buckets


def fit_logistic(train: DataFrame, features: Sequence[str], label: str = "churn") -> PipelineModel:
    """Unpenalised maximum-likelihood logistic regression with intercept."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="skip")
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        maxIter=500,
        tol=1e-12,
    )
    data = train.withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, lr]).fit(data)


def fit_forest(train: DataFrame, features: Sequence[str], label: str = "churn", trees: int = 200, rows_per_task: int = 100_000) -> PipelineModel:
    """A random forest that is the same on every run over equal rows.

    Trees draw their samples task by task, so households are dealt by their id, in a number
    of tasks that follows from their number, and sorted within each.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="skip")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=trees, maxDepth=5, minInstancesPerNode=5, seed=17)
    dealt = train.repartition(train.count() // rows_per_task + 1, "household_id").sortWithinPartitions("household_id")
    return Pipeline(stages=[assembler, forest]).fit(dealt.withColumn("_label", F.col(label).cast("double")))


def coefficients(spark: SparkSession, model: PipelineModel, features: Sequence[str], n_train: int) -> DataFrame:
    """One row per term: intercept and coefficients, ranked by absolute size."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(features, lr.coefficients)]
    frame = spark.createDataFrame(rows, "term STRING, estimate DOUBLE")
    is_coef = F.col("term") != "intercept"
    rank = F.row_number().over(Window.partitionBy(is_coef).orderBy(F.abs("estimate").desc(), F.col("term")))
    return frame.select(
        "term",
        "estimate",
        F.when(is_coef, rank).cast("int").alias("abs_rank"),
        F.lit(n_train).cast("long").alias("n_train"),
    )


def score(model: PipelineModel, df: DataFrame, threshold: float = 0.23, label: str = "churn") -> DataFrame:
    """Class-1 probability per row and a prediction strictly above the threshold."""
    scored = model.transform(df.withColumn("_label", F.col(label).cast("double")))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "household_id",
        F.col(label).cast("int").alias("churn"),
        p.alias("score"),
        (p > threshold).cast("int").alias("predicted"),
    )


def score_counts(scores: DataFrame, buckets: int = 256, weight: str | None = None) -> DataFrame:
    """Per distinct score: its place from the highest down, the rows of positives and of
    negatives, and those with a strictly higher score. With a weight column of whole
    numbers, its sums take the place of row counts.

    Scores are cut into ranges of about equally many distinct scores, however close they
    lie. Places and sums within a range are added to the totals of the ranges above it.
    """
    each = F.lit(1) if weight is None else F.col(weight)
    per_score = scores.groupBy("score").agg(
        F.sum(F.when(F.col("churn") == 1, each).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col("churn") == 0, each).otherwise(0)).alias("_neg"),
    )
    keyed = with_value_buckets(per_score.withColumn("_all", F.lit(0)), ["_all"], "score", buckets)
    totals = keyed.groupBy("_bucket").agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn"), F.count(F.lit(1)).alias("_bc"))
    higher = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(o) for c, o in (("_bp", "_op"), ("_bn", "_on"), ("_bc", "_oc"))])
    down = Window.partitionBy("_bucket").orderBy(F.col("score").desc())
    within = down.rowsBetween(Window.unboundedPreceding, -1)
    return keyed.join(F.broadcast(offsets), "_bucket").select(
        "score",
        (F.col("_oc") + F.row_number().over(down)).alias("_place"),
        "_pos",
        "_neg",
        (F.col("_op") + F.coalesce(F.sum("_pos").over(within), F.lit(0))).alias("_pos_above"),
        (F.col("_on") + F.coalesce(F.sum("_neg").over(within), F.lit(0))).alias("_neg_above"),
    )


def auc_frame(counts: DataFrame) -> DataFrame:
    """One row: the chance a positive outscores a negative, ties counting half."""
    below_neg = F.col("_neg_total") - F.col("_neg_above") - F.col("_neg")
    totals = counts.agg(F.sum("_pos").alias("_pos_total"), F.sum("_neg").alias("_neg_total"))
    return (
        counts.crossJoin(F.broadcast(totals))
        .agg(
            F.sum(F.col("_pos").cast("double") * (below_neg + F.col("_neg") * 0.5)).alias("_s"),
            F.first("_pos_total").alias("_p"),
            F.first("_neg_total").alias("_n"),
        )
        .select(ratio(F.col("_s"), F.col("_p").cast("double") * F.col("_n")).alias("auc"))
    )


def roc_curve(scores: DataFrame, weight: str | None = None) -> DataFrame:
    """One ROC point per distinct score (descending) after a first (0, 0) point.

    With a weight column of whole numbers, rates are shares of weight, and null for a
    class without weight.
    """
    counts = score_counts(scores, weight=weight)
    totals = counts.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    points = counts.crossJoin(F.broadcast(totals)).select(
        (F.col("_place") + 1).cast("int").alias("point_order"),
        "score",
        ratio(F.col("_pos_above") + F.col("_pos"), F.col("_P")).alias("tpr"),
        ratio(F.col("_neg_above") + F.col("_neg"), F.col("_N")).alias("fpr"),
    )
    start = [F.lit(0.0) if weight is None else ratio(F.lit(0), F.col(total)) for total in ("_P", "_N")]
    origin = totals.select(F.lit(1).alias("point_order"), F.lit(None).cast("double").alias("score"), start[0].alias("tpr"), start[1].alias("fpr"))
    return origin.unionByName(points).crossJoin(F.broadcast(auc_frame(counts)))


def classification_summary(scores: DataFrame, n_train: int) -> DataFrame:
    """Confusion counts, accuracy, precision, sensitivity and AUC of scored rows."""
    y, p = F.col("churn"), F.col("predicted")
    conf = scores.agg(
        F.count(F.lit(1)).cast("long").alias("n_valid"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("true_pos"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("false_pos"),
        F.count_if((y == 0) & (p == 0)).cast("long").alias("true_neg"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("false_neg"),
    )
    auc = auc_frame(score_counts(scores))
    return conf.crossJoin(F.broadcast(auc)).select(
        F.lit(n_train).cast("long").alias("n_train"),
        "n_valid",
        "true_pos",
        "false_pos",
        "true_neg",
        "false_neg",
        ratio(F.col("true_pos") + F.col("true_neg"), F.col("n_valid")).alias("accuracy"),
        ratio(F.col("true_pos"), F.col("true_pos") + F.col("false_pos")).alias("precision"),
        ratio(F.col("true_pos"), F.col("true_pos") + F.col("false_neg")).alias("sensitivity"),
        "auc",
    )


def evaluate(scores: DataFrame, model_name: str, threshold: float = 0.23, loss_fn: float = 1.0, loss_fp: float = 1.0) -> DataFrame:
    """Decision loss and its standard error, sensitivity, specificity, precision, AUC
    and cross-entropy of one model's scores."""
    y, s = F.col("churn"), F.col("score")
    pred = s > threshold
    loss = F.when((y == 1) & ~pred, loss_fn).when((y == 0) & pred, loss_fp).otherwise(0.0)
    clipped = F.least(F.greatest(s, F.lit(1e-15)), F.lit(1 - 1e-15))
    ce = -F.when(y == 1, F.log(clipped)).otherwise(F.log(1 - clipped))
    stats = scores.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(loss).alias("decision_loss"),
        F.stddev_pop(loss).alias("_sd"),
        F.count_if((y == 1) & pred).alias("_tp"),
        F.count_if((y == 0) & pred).alias("_fp"),
        F.count_if((y == 0) & ~pred).alias("_tn"),
        F.count_if((y == 1) & ~pred).alias("_fn"),
        F.avg(ce).alias("cross_entropy"),
    )
    auc = auc_frame(score_counts(scores))
    return stats.crossJoin(F.broadcast(auc)).select(
        F.lit(model_name).alias("model"),
        "n",
        "decision_loss",
        (F.col("_sd") / F.sqrt(F.col("n").cast("double"))).alias("loss_se"),
        ratio(F.col("_tp"), F.col("_tp") + F.col("_fn")).alias("sensitivity"),
        ratio(F.col("_tn"), F.col("_tn") + F.col("_fp")).alias("specificity"),
        F.coalesce(ratio(F.col("_tp"), F.col("_tp") + F.col("_fp")), F.lit(0.0)).alias("precision"),
        "auc",
        "cross_entropy",
    )


def separable(train: DataFrame, feature: str, label: str = "churn") -> bool:
    """True when one feature separates the classes, so no finite optimum exists."""
    row = train.agg(
        F.min(F.when(F.col(label) == 0, F.col(feature))).alias("min0"),
        F.max(F.when(F.col(label) == 0, F.col(feature))).alias("max0"),
        F.min(F.when(F.col(label) == 1, F.col(feature))).alias("min1"),
        F.max(F.when(F.col(label) == 1, F.col(feature))).alias("max1"),
    ).first()
    if row is None or None in (row.min0, row.min1):
        return True
    return row.max0 <= row.min1 or row.max1 <= row.min0


def logistic_curves(spark: SparkSession, train: DataFrame, features: Sequence[str], points: int = 100) -> DataFrame:
    """One single-feature logistic fit per feature, with its probability over the range."""
    parts = []
    for f in features:
        data = train.select("churn", f).filter(F.col(f).isNotNull())
        if separable(data, f):
            continue
        lr = fit_logistic(data, [f]).stages[-1]
        b0, b1 = float(lr.intercept), float(lr.coefficients[0])
        rng = data.agg(F.min(f).alias("_lo"), F.max(f).alias("_hi"))
        grid = rng.select(F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"), "_lo", "_hi")
        x = F.col("_lo") + (F.col("point") - 1) * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
        parts.append(
            grid.select(F.lit(f).alias("feature"), F.col("point").cast("int"), x.alias("x")).select(
                "*",
                (F.lit(1.0) / (1 + F.exp(-(F.lit(b0) + F.lit(b1) * F.col("x"))))).alias("probability"),
                F.lit(b0).alias("intercept"),
                F.lit(b1).alias("coefficient"),
            )
        )
    if not parts:
        return spark.createDataFrame(
            [], "feature STRING, point INT, x DOUBLE, probability DOUBLE, intercept DOUBLE, coefficient DOUBLE"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
