"""Churn analysis statistics over household feature tables.

Inputs are household-level frames (one row per household). Statistics per class or
per level are grouped aggregations; curve grids are small generated frames joined
to per-group statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import half_even, pct, ratio
from tillroll.functions.frames import exact_percentiles, inline_rows, long_features, ordered_positions, with_value_buckets

SPLITS = ("all", "train", "valid", "test")


def churn_rate(spark: SparkSession, labels: DataFrame, split: DataFrame) -> DataFrame:
    """Households and percent per churn class, overall and within each split."""
    tagged = labels.select("household_id", "churn").join(split.select("household_id", "split"), "household_id")
    both = tagged.select("churn", F.explode(F.array(F.lit("all"), F.col("split"))).alias("split"))
    counts = both.groupBy("split", "churn").agg(F.count(F.lit(1)).alias("_k"))
    grid = spark.createDataFrame([(s, c) for s in SPLITS for c in (0, 1)], "split STRING, churn INT")
    filled = grid.join(counts, ["split", "churn"], "left").withColumn(
        "households", F.coalesce(F.col("_k"), F.lit(0)).cast("long")
    )
    return filled.select(
        "split", "churn", "households", pct(F.col("households"), F.sum("households").over(Window.partitionBy("split"))).alias("pct")
    )


def churn_by_level(
    spark: SparkSession,
    households: DataFrame,
    attributes: Sequence[str],
    orders: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Retained and churned households and churn rate per level of each attribute.

    Attributes with an order get exactly those levels (zero-filled, others dropped);
    the rest get their non-null values in ascending order.
    """
    long = households.select("churn", *[F.col(a).cast("string").alias(a) for a in attributes]).unpivot(
        ["churn"], list(attributes), "attribute", "level"
    )
    counts = long.filter(F.col("level").isNotNull()).groupBy("attribute", "level").agg(
        F.count_if(F.col("churn") == 0).alias("_r"), F.count_if(F.col("churn") == 1).alias("_c")
    )
    fixed = spark.createDataFrame(
        [(a, lvl, i + 1) for a in attributes if a in orders for i, lvl in enumerate(orders[a])],
        "attribute STRING, level STRING, level_order INT",
    )
    free_attrs = [a for a in attributes if a not in orders]
    levels = fixed
    if free_attrs:
        seen = counts.filter(F.col("attribute").isin(*free_attrs)).select("attribute", "level")
        levels = levels.unionByName(
            seen.withColumn(
                "level_order", F.row_number().over(Window.partitionBy("attribute").orderBy("level")).cast("int")
            )
        )
    filled = levels.join(counts, ["attribute", "level"], "left").select(
        "attribute",
        "level",
        "level_order",
        F.coalesce(F.col("_r"), F.lit(0)).cast("long").alias("retained"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("churned"),
    )
    return filled.withColumn("churn_rate", ratio(F.col("churned"), F.col("retained") + F.col("churned")))


def campaign_exposure_churn(spark: SparkSession, campaigns: DataFrame, labelled: DataFrame) -> DataFrame:
    """Churn rate of exposed and unexposed households, and campaign-count statistics
    per exposure group and per churn class."""
    counts = campaigns.groupBy("household_id").agg(F.count(F.lit(1)).alias("_k"))
    hh = labelled.select("household_id", "churn").join(counts, "household_id", "left").withColumn(
        "campaign_count", F.coalesce(F.col("_k"), F.lit(0)).cast("long")
    )
    groups = hh.select(
        "churn",
        "campaign_count",
        F.explode(
            F.array(
                F.when(F.col("campaign_count") > 0, "Exposed").otherwise("Not Exposed"),
                F.when(F.col("churn") == 0, "Retained").otherwise("Churned"),
            )
        ).alias("grp"),
    )
    c = F.col("campaign_count")
    stats = groups.groupBy("grp").agg(
        F.count(F.lit(1)).alias("_h"),
        F.avg("churn").alias("churn_rate"),
        F.avg(c).alias("mean_count"),
        F.stddev_samp(c).alias("sd_count"),
        F.min(c).cast("long").alias("min_count"),
        F.percentile(c, 0.25).alias("p25_count"),
        F.percentile(c, 0.5).alias("median_count"),
        F.percentile(c, 0.75).alias("p75_count"),
        F.max(c).cast("long").alias("max_count"),
    )
    names = spark.createDataFrame(
        [("Exposed",), ("Not Exposed",), ("Retained",), ("Churned",)], "grp STRING"
    )
    return names.join(stats, "grp", "left").select(
        "grp",
        F.coalesce(F.col("_h"), F.lit(0)).cast("long").alias("households"),
        "churn_rate",
        "mean_count",
        "sd_count",
        "min_count",
        "p25_count",
        "median_count",
        "p75_count",
        "max_count",
    )


def churn_by_campaign(campaigns: DataFrame, labelled: DataFrame) -> DataFrame:
    """Mean churn label of the labelled targeted households per campaign."""
    rows = campaigns.join(labelled.select("household_id", "churn"), "household_id", "left")
    per = rows.groupBy("campaign_id").agg(
        F.count(F.lit(1)).cast("long").alias("target_rows"),
        F.count("churn").cast("long").alias("labelled_rows"),
        F.avg("churn").alias("churn_rate"),
    )
    rank = F.row_number().over(Window.orderBy(F.col("churn_rate").desc_nulls_last(), F.col("campaign_id")))
    return per.withColumn("rate_rank", rank.cast("int"))


def product_features_by_churn(spark: SparkSession, labelled: DataFrame, top: int = 10) -> DataFrame:
    """Households per top dominant category and class, and class medians of department
    diversity and discount per trip."""
    with_cat = labelled.filter(F.col("dominant_category").isNotNull())
    top_cats = (
        with_cat.groupBy("dominant_category")
        .agg(F.count(F.lit(1)).alias("_k"))
        .orderBy(F.col("_k").desc(), F.col("dominant_category"))
        .limit(top)
        .select("dominant_category")
    )
    classes = spark.createDataFrame([(0,), (1,)], "churn INT")
    counts = with_cat.groupBy("dominant_category", "churn").agg(F.count(F.lit(1)).alias("_k"))
    cat_rows = (
        F.broadcast(top_cats)
        .crossJoin(classes)
        .join(counts, ["dominant_category", "churn"], "left")
        .select(
            F.lit("category").alias("kind"),
            "dominant_category",
            "churn",
            F.coalesce(F.col("_k"), F.lit(0)).cast("long").alias("households"),
            F.lit(None).cast("double").alias("median_department_diversity"),
            F.lit(None).cast("double").alias("median_avg_discount"),
        )
    )
    per_class = labelled.groupBy("churn").agg(F.count(F.lit(1)).cast("long").alias("households"))
    diversity = exact_percentiles(labelled, ["churn"], "department_diversity", [0.5]).withColumnRenamed(
        "_q0", "median_department_diversity"
    )
    discount = exact_percentiles(labelled, ["churn"], "avg_discount_per_trip", [0.5]).withColumnRenamed(
        "_q0", "median_avg_discount"
    )
    med = per_class.join(diversity, "churn", "left").join(discount, "churn", "left")
    med_rows = med.select(
        F.lit("median").alias("kind"),
        F.lit(None).cast("string").alias("dominant_category"),
        F.col("churn").cast("int"),
        "households",
        "median_department_diversity",
        "median_avg_discount",
    )
    return cat_rows.unionByName(med_rows)


def _t_test_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: the regularised incomplete beta function
    I(df / (df + t^2); df / 2, 1 / 2), evaluated on the JVM by Commons Math."""
    x = df / (df + t * t)
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        df / F.lit(2.0),
        F.lit(0.5),
    ).cast("double")


def _digamma(c: Column) -> Column:
    """The digamma function, evaluated on the JVM by Commons Math."""
    return F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Gamma"), F.lit("digamma"), c.cast("double")
    ).cast("double")


def compare_by_churn(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Class statistics, pooled two-sample t-test (class 0 minus class 1) and the
    percent difference of the back-transformed means, rounded as a report."""
    long = long_features(labelled, ["churn"], features).filter(F.col("value").isNotNull())
    v = F.col("value")
    aggs = []
    for cls in (0, 1):
        x = F.when(F.col("churn") == cls, v)
        aggs += [
            F.count(x).alias(f"_n{cls}"),
            F.avg(x).alias(f"_mean{cls}"),
            F.var_samp(x).alias(f"_var{cls}"),
        ]
    per = long.groupBy("feature").agg(*aggs)
    quartiles = exact_percentiles(long, ["feature", "churn"], "value", [0.25, 0.5, 0.75])
    for cls in (0, 1):
        per = per.join(
            quartiles.filter(F.col("churn") == cls).select(
                "feature", F.col("_q1").alias(f"_median{cls}"), (F.col("_q2") - F.col("_q0")).alias(f"_iqr{cls}")
            ),
            "feature",
            "left",
        )
    n0, n1 = F.col("_n0"), F.col("_n1")
    dof = (n0 + n1 - 2).cast("double")
    # Null, and so no p-value, when a class has fewer than two households.
    pooled = F.try_divide((n0 - 1) * F.col("_var0") + (n1 - 1) * F.col("_var1"), dof)
    shares = F.try_divide(F.lit(1.0), n0) + F.try_divide(F.lit(1.0), n1)
    t = F.try_divide(F.col("_mean0") - F.col("_mean1"), F.sqrt(pooled * shares))
    raw = per.select(
        "feature",
        F.col("_mean0").alias("mean0"),
        F.col("_mean1").alias("mean1"),
        (F.col("_mean1") - F.col("_mean0")).alias("mean_difference"),
        F.col("_median0").alias("median0"),
        F.col("_median1").alias("median1"),
        F.sqrt("_var0").alias("sd0"),
        F.sqrt("_var1").alias("sd1"),
        F.col("_iqr0").alias("iqr0"),
        F.col("_iqr1").alias("iqr1"),
        t.alias("t_statistic"),
        dof.alias("_dof"),
    ).withColumn(
        "p_value",
        F.when(
            F.col("t_statistic").isNotNull(),
            _t_test_p(F.coalesce("t_statistic", F.lit(0.0)), F.greatest("_dof", F.lit(1.0))),
        ),
    )
    stat_cols = ["mean0", "mean1", "mean_difference", "median0", "median1", "sd0", "sd1", "iqr0", "iqr1", "t_statistic", "p_value"]
    rounded = raw.select("feature", *[half_even(F.col(c), 4).alias(c) for c in stat_cols])
    return rounded.select(
        "*",
        F.expm1("mean0").alias("original0"),
        F.expm1("mean1").alias("original1"),
    ).select(
        "*",
        (F.lit(100.0) * F.try_divide(F.col("original1") - F.col("original0"), F.col("original0"))).alias("percent_difference"),
        (F.col("p_value") < 0.05).alias("significant"),
    )


def describe_by_group(frame: DataFrame, features: Sequence[str], group: str = "churn") -> DataFrame:
    """n, mean, sd, min, quartiles and max of each feature, overall and per group value.

    Quartiles come from ``exact_percentiles``, so no group of households is held in one
    task."""
    long = long_features(frame, [group], features)
    tagged = long.select(
        "feature", "value", F.explode(F.array(F.lit("all"), F.col(group).cast("string"))).alias("grp")
    ).filter(F.col("grp").isNotNull())
    v = F.col("value")
    main = tagged.groupBy("feature", "grp").agg(
        F.count(v).cast("long").alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    q = exact_percentiles(tagged, ["feature", "grp"], "value", [0.25, 0.5, 0.75])
    return main.join(q, ["feature", "grp"], "left").select(
        "feature",
        "grp",
        "n",
        "mean",
        "sd",
        "min",
        F.col("_q0").alias("p25"),
        F.col("_q1").alias("p50"),
        F.col("_q2").alias("p75"),
        "max",
    )


def discrete_mutual_information(households: DataFrame, attributes: Sequence[str], target: str = "churn") -> DataFrame:
    """Plug-in mutual information (nats) between each attribute and the label; null is
    a level of its own."""
    long = households.select(target, *[F.col(a).cast("string").alias(a) for a in attributes]).unpivot(
        [target], list(attributes), "attribute", "level"
    )
    cells = long.groupBy("attribute", "level", target).agg(F.count(F.lit(1)).alias("_k"))
    per_attr = Window.partitionBy("attribute")
    per_level = Window.partitionBy("attribute", "level")
    per_label = Window.partitionBy("attribute", target)
    n = F.sum("_k").over(per_attr)
    p = F.col("_k") / n
    p_level = F.sum("_k").over(per_level) / n
    p_label = F.sum("_k").over(per_label) / n
    terms = cells.select("attribute", (p * F.log(p / (p_level * p_label))).alias("_term"))
    mi = terms.groupBy("attribute").agg(F.greatest(F.sum("_term"), F.lit(0.0)).alias("mutual_information"))
    rank = F.row_number().over(Window.orderBy(F.col("mutual_information").desc(), F.col("attribute")))
    return mi.withColumn("mi_rank", rank.cast("int"))


def continuous_mutual_information(
    labelled: DataFrame,
    features: Sequence[str],
    target: str = "churn",
    k: int = 3,
    buckets: int = 64,
    persist=None,
) -> DataFrame:
    """Nearest-neighbour mutual information (Ross 2014) between each feature and the
    label, clipped at 0.

    Values are separated by a tiny jitter from a hash of the household, so ties are
    broken reproducibly. In one dimension the
    k-th same-class neighbour is among the k previous and k next values of the class:
    each value gets its exact position within its class (from value buckets and bucket
    offsets), and the neighbours are found by an equi-join on position +- 1..k. m counts
    points of any class strictly within the radius, the point itself included, from
    running point counts over value buckets. Classes with one member are left out.
    ``persist(df, name)`` writes the scaled points, their positions and radii and reads
    them back, which keeps each step's plan short.
    """
    keep = persist if persist is not None else (lambda df, name: df)
    long = long_features(labelled, ["household_id", target], features).filter(F.col("value").isNotNull())
    # The estimate does not change when a feature is rescaled, so values stay as they
    # are; only the tie-breaking jitter follows the feature's scale, rounded to a power
    # of ten so that it does not depend on the summation order of the deviation.
    sd = long.groupBy("feature").agg(F.stddev_pop("value").alias("_sd"))
    scale = F.coalesce(F.pow(F.lit(10.0), F.floor(F.log10(F.when(F.col("_sd") > 0, F.col("_sd"))))), F.lit(1.0))
    fraction = (F.xxhash64("household_id", "feature") % 1000003).cast("double") / F.lit(1000003.0)
    scaled = long.join(F.broadcast(sd), "feature").select(
        "feature",
        "household_id",
        F.col(target).alias("_y"),
        (F.col("value") + fraction * F.lit(1e-9) * scale).alias("_x"),
    )
    sizes = scaled.groupBy("feature", "_y").agg(F.count(F.lit(1)).alias("_ny")).filter(F.col("_ny") > 1)
    points = scaled.join(F.broadcast(sizes), ["feature", "_y"]).withColumn("_k", F.least(F.lit(k), F.col("_ny") - 1))
    points = keep(points, "mi_points")
    bucketed = with_value_buckets(points, ["feature", "_y"], "_x", buckets)
    ranked = ordered_positions(bucketed, ["feature", "_y"], [F.col("_x"), F.col("household_id")], "_pos").drop("_bucket")
    ranked = keep(ranked, "mi_positions")
    offsets = ranked.sparkSession.range(1, k + 1).select(
        F.explode(F.array(F.col("id"), -F.col("id"))).alias("_d")
    )
    probes = ranked.select("feature", "_y", "household_id", "_x", "_pos", "_k").crossJoin(F.broadcast(offsets))
    other = ranked.select("feature", "_y", F.col("_pos").alias("_npos"), F.col("_x").alias("_nx"))
    near = probes.join(
        other, (probes.feature == other.feature) & (probes._y == other._y) & (probes._pos + probes._d == other._npos)
    ).select(probes.feature, "household_id", "_k", F.abs(F.col("_nx") - F.col("_x")).alias("_dist"))
    radius = near.groupBy("feature", "household_id", "_k").agg(F.sort_array(F.collect_list("_dist")).alias("_ds")).select(
        "feature", "household_id", F.element_at("_ds", F.col("_k").cast("int")).alias("_r")
    )
    with_r = keep(ranked.join(radius, ["feature", "household_id"]), "mi_radii")
    # Range counts: kind 0 is a point, 2 an upper bound (strict), 1 a lower bound (inclusive).
    events = with_r.select(
        "feature",
        F.inline(
            F.array(
                F.struct((F.col("_x") - F.col("_r")).alias("_at"), F.lit(1).alias("_kind"), F.col("household_id").alias("_id")),
                F.struct((F.col("_x") + F.col("_r")).alias("_at"), F.lit(2).alias("_kind"), F.col("household_id").alias("_id")),
            )
        ),
    ).unionByName(points.select("feature", F.col("_x").alias("_at"), F.lit(0).alias("_kind"), F.col("household_id").alias("_id")))
    kind_order = F.when(F.col("_kind") == 2, 0).when(F.col("_kind") == 0, 1).otherwise(2)
    ev_buckets = with_value_buckets(
        events, ["feature"], "_at", buckets, reference=points.select("feature", F.col("_x").alias("_at"))
    )
    point_counts = ev_buckets.filter(F.col("_kind") == 0).groupBy("feature", "_bucket").agg(F.count(F.lit(1)).alias("_bc"))
    before = Window.partitionBy("feature").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_off = point_counts.select("feature", "_bucket", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"))
    running = Window.partitionBy("feature", "_bucket").orderBy("_at", kind_order, "_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    counted = ev_buckets.join(F.broadcast(bucket_off), ["feature", "_bucket"], "left").withColumn(
        "_below", F.coalesce(F.col("_off"), F.lit(0)) + F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(running)
    )
    bounds = counted.filter(F.col("_kind") != 0).groupBy("feature", "_id").agg(
        F.max(F.when(F.col("_kind") == 2, F.col("_below"))).alias("_hi"),
        F.max(F.when(F.col("_kind") == 1, F.col("_below"))).alias("_lo"),
    )
    m = bounds.select(
        "feature", F.col("_id").alias("household_id"), F.greatest(F.col("_hi") - F.col("_lo"), F.lit(1)).alias("_m")
    )
    joined = with_r.join(m, ["feature", "household_id"])
    # psi(n) + mean psi(k) - mean psi(n_y) - mean psi(m), each digamma worked out once per count.
    counts = joined.groupBy("feature", "_k", "_ny", "_m").agg(F.count(F.lit(1)).alias("_c"))
    used = counts.select(
        "feature",
        inline_rows(
            F.struct(F.col("_k").cast("long").alias("_a"), F.col("_c").alias("_w"), F.col("_c").alias("_rows")),
            F.struct(F.col("_ny").cast("long").alias("_a"), (-F.col("_c")).alias("_w"), F.lit(0).cast("long").alias("_rows")),
            F.struct(F.col("_m").cast("long").alias("_a"), (-F.col("_c")).alias("_w"), F.lit(0).cast("long").alias("_rows")),
        ),
    )
    terms = used.groupBy("feature", "_a").agg(F.sum("_w").alias("_w"), F.sum("_rows").alias("_rows"))
    means = terms.select("feature", "_rows", (F.col("_w") * _digamma(F.col("_a"))).alias("_t")).groupBy("feature").agg(
        F.sum("_rows").alias("_n"), F.sum("_t").alias("_t")
    )
    information = _digamma(F.col("_n")) + F.col("_t") / F.col("_n")
    mi = means.select("feature", F.greatest(F.lit(0.0), information).alias("mutual_information"))
    rank = F.row_number().over(Window.orderBy(F.col("mutual_information").desc(), F.col("feature")))
    return mi.withColumn("mi_rank", rank.cast("int"))


def histograms(spark: SparkSession, labelled: DataFrame, features: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts and densities per feature and churn class, zero-filled.

    The bin edges are shared by both classes; the last bin holds the maximum.
    """
    long = long_features(labelled, ["churn"], features).filter(F.col("value").isNotNull())
    rng = long.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("_hi")).otherwise(F.col("_lo") + i * width)

    x = F.col("value")
    first = F.least(
        F.floor((x - F.col("_lo")) * F.try_divide(F.lit(float(bins)), F.col("_hi") - F.col("_lo"))), F.lit(bins - 1)
    )
    binned = long.join(F.broadcast(rng), "feature").withColumn(
        "_i", F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(first)
    )
    binned = binned.withColumn("_i", F.when(x < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i")))
    binned = binned.withColumn(
        "_i",
        F.when((x >= edge(F.col("_i") + 1)) & (F.col("_i") != bins - 1), F.col("_i") + 1).otherwise(F.col("_i")),
    )
    counts = binned.groupBy("feature", "churn", (F.col("_i") + 1).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("_k")
    )
    class_n = long.groupBy("feature", "churn").agg(F.count(F.lit(1)).alias("_n"))
    grid = (
        rng.crossJoin(spark.createDataFrame([(0,), (1,)], "churn INT"))
        .crossJoin(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))
    )
    filled = grid.join(counts, ["feature", "churn", "bin"], "left").join(class_n, ["feature", "churn"], "left")
    households = F.coalesce(F.col("_k"), F.lit(0)).cast("long")
    return filled.select(
        "feature",
        "churn",
        "bin",
        edge(F.col("bin") - 1).alias("lower"),
        edge(F.col("bin")).alias("upper"),
        households.alias("households"),
        F.when(width > 0, F.try_divide(households.cast("double"), F.col("_n") * width)).alias("density"),
    )


def density_curves(labelled: DataFrame, features: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per feature and class on an evenly spaced grid, with
    Scott's bandwidth s * n^(-1/5)."""
    long = long_features(labelled, ["churn"], features).filter(F.col("value").isNotNull())
    st = (
        long.groupBy("feature", "churn")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp("value").alias("_s"),
            F.min("value").alias("_lo"),
            F.max("value").alias("_hi"),
        )
        .filter((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("bandwidth", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    )
    start = F.col("_lo") - 3 * F.col("bandwidth")
    stop = F.col("_hi") + 3 * F.col("bandwidth")
    grid = st.select(
        "feature",
        "churn",
        "_n",
        "bandwidth",
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
        start.alias("_start"),
        stop.alias("_stop"),
    ).withColumn("x", F.col("_start") + (F.col("point") - 1) * (F.col("_stop") - F.col("_start")) / F.lit(float(points - 1)))
    # Equal values contribute equally, so each distinct value enters once with its count.
    distinct_values = long.groupBy("feature", "churn", "value").agg(F.count(F.lit(1)).alias("_w"))
    # The grid has `points` rows for each feature and class, whatever the number of households.
    pairs = distinct_values.join(F.broadcast(grid), ["feature", "churn"])
    z = (F.col("x") - F.col("value")) / F.col("bandwidth")
    phi = F.col("_w") * F.exp(-0.5 * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    return pairs.groupBy("feature", "churn", "point", "x", "bandwidth", "_n").agg(F.sum(phi).alias("_s")).select(
        "feature",
        F.col("churn").cast("int"),
        F.col("point").cast("int"),
        "x",
        (F.col("_s") / (F.col("_n") * F.col("bandwidth"))).alias("density"),
        "bandwidth",
    )


def box_stats(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outliers per class."""
    long = long_features(labelled, ["churn"], features).filter(F.col("value").isNotNull())
    counts = long.groupBy("feature", "churn").agg(F.count(F.lit(1)).cast("long").alias("n"))
    quartiles = exact_percentiles(long, ["feature", "churn"], "value", [0.25, 0.5, 0.75]).select(
        "feature", "churn", F.col("_q0").alias("q1"), F.col("_q1").alias("median"), F.col("_q2").alias("q3")
    )
    q = counts.join(quartiles, ["feature", "churn"]).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("value")
    w = long.join(F.broadcast(q), ["feature", "churn"]).groupBy("feature", "churn").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).cast("long").alias("outliers"),
    )
    return q.join(w, ["feature", "churn"]).select(
        "feature", F.col("churn").cast("int"), "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


#: Quantile ranges that the values of a feature are dealt into, and equal steps within each.
RANGES, STEPS = 64, 64


def summed_points(long: DataFrame) -> DataFrame:
    """Points (feature, _x, _y) drawn together where they nearly coincide.

    Returns one row per feature, narrow value range and _y, with the mean _x and the number
    _n of its points: at most ``RANGES * STEPS`` rows per feature and distinct _y.
    """
    probs = [i / RANGES for i in range(RANGES + 1)]
    edges = long.groupBy("feature").agg(F.percentile_approx("_x", probs, 10000).alias("_edges"))
    reached = F.size(F.filter("_edges", lambda e: e <= F.col("_x")))
    placed = long.join(F.broadcast(edges), "feature").withColumn("_range", F.least(F.greatest(reached, F.lit(1)), F.lit(RANGES)))
    low, high = F.element_at("_edges", F.col("_range")), F.element_at("_edges", F.col("_range") + 1)
    step = F.floor(F.coalesce(F.try_divide((F.col("_x") - low) * STEPS, high - low), F.lit(0.0)))
    step = F.least(F.greatest(step, F.lit(0)), F.lit(STEPS - 1))
    summed = placed.groupBy("feature", "_range", step.alias("_step"), "_y").agg(F.avg("_x").alias("_x"), F.count(F.lit(1)).alias("_n"))
    return summed.select("feature", "_x", "_y", "_n")


def lowess_curves(
    labelled: DataFrame,
    features: Sequence[str],
    target: str = "churn",
    frac: float = 2 / 3,
    points: int = 50,
    iterations: int = 3,
    persist=None,
) -> DataFrame:
    """Robust locally weighted linear fit of target on each feature, on a grid of quantiles.

    At each grid point the bandwidth is the frac-quantile of distances to the data,
    weights are tricube, and each of the robustness passes reweights the data by the
    bisquare of its residual, the fit at a data point interpolated from the grid.
    Households are first summed by narrow value ranges (``summed_points``), so that the fits
    cost the same however many there are; target should have few distinct values.
    ``persist(df, name)`` writes the summed points with a pass's weights and returns them
    read back, so each pass starts from stored weights.
    """
    keep = persist if persist is not None else (lambda df, name: df)
    long = long_features(labelled, [target], features).filter(F.col("value").isNotNull()).select(
        "feature", F.col("value").alias("_x"), F.col(target).cast("double").alias("_y")
    )
    data = keep(summed_points(long).withColumn("_robust", F.lit(1.0)), "lowess_points")
    # Points at quantiles, so that a long tail does not take them from where the data lie.
    probs = [i / (points - 1) for i in range(points)]
    grid = (
        long.groupBy("feature")
        .agg(F.percentile_approx("_x", probs, 10000).alias("_at"))
        .select("feature", F.posexplode("_at").alias("point", "x"))
        .withColumn("point", F.col("point") + 1)
    )
    dist = F.abs(F.col("_x") - F.col("x"))
    widths = data.join(F.broadcast(grid), "feature").groupBy("feature", "point", "x").agg(F.percentile(dist, frac, F.col("_n")).alias("_h"))
    grid = keep(widths, "lowess_grid")
    near = F.when(F.col("_h") > 0, F.pow(F.greatest(F.lit(0.0), 1 - F.pow(F.try_divide(dist, F.col("_h")), 3)), 3))
    w = near.otherwise((dist == 0).cast("double")) * F.col("_n") * F.col("_robust")
    for step in range(iterations + 1):
        sums = data.join(F.broadcast(grid), "feature").groupBy("feature", "point", "x").agg(
            F.sum(w).alias("_s0"),
            F.sum(w * F.col("_x")).alias("_sx"),
            F.sum(w * F.col("_y")).alias("_sy"),
            F.sum(w * F.col("_x") * F.col("_x")).alias("_sxx"),
            F.sum(w * F.col("_x") * F.col("_y")).alias("_sxy"),
        )
        mx = F.try_divide(F.col("_sx"), F.col("_s0"))
        my = F.try_divide(F.col("_sy"), F.col("_s0"))
        vx = F.try_divide(F.col("_sxx"), F.col("_s0")) - mx * mx
        cxy = F.try_divide(F.col("_sxy"), F.col("_s0")) - mx * my
        slope = F.when(vx > 1e-12, cxy / vx).otherwise(0.0)
        fit = sums.select("feature", "point", "x", (my + slope * (F.col("x") - mx)).alias("fitted"))
        if step == iterations:
            break
        curve = fit.groupBy("feature").agg(F.array_sort(F.collect_list(F.struct("point", "x", "fitted"))).alias("_c"))
        reached = F.size(F.filter("_c", lambda p: p["x"] <= F.col("_x")))
        pos = F.least(F.greatest(reached, F.lit(1)), F.lit(points - 1))
        left = F.element_at("_c", pos)
        right = F.element_at("_c", pos + 1)
        t = F.coalesce(F.try_divide(F.col("_x") - left["x"], right["x"] - left["x"]), F.lit(0.0))
        at_x = left["fitted"] + t * (F.coalesce(right["fitted"], left["fitted"]) - left["fitted"])
        off = data.join(F.broadcast(curve), "feature").select("feature", "_x", "_y", "_n", (F.col("_y") - at_x).alias("_res"))
        scale = off.groupBy("feature").agg(F.percentile(F.abs("_res"), 0.5, F.col("_n")).alias("_s"))
        u = F.try_divide(F.col("_res"), 6 * F.col("_s"))
        bisquare = F.when(F.col("_s") > 1e-12, F.pow(F.greatest(F.lit(0.0), 1 - u * u), 2)).otherwise(1.0)
        data = keep(off.join(F.broadcast(scale), "feature").select("feature", "_x", "_y", "_n", bisquare.alias("_robust")), f"lowess_weights_{step}")
    return fit.select("feature", F.col("point").cast("int"), "x", "fitted")


#: Distance from an edge within which a value counts as on it.
EDGE = 1e-9


def value_histogram(values: DataFrame, value: str, bins: int, low: float | None = None, high: float | None = None) -> DataFrame:
    """Counts of a column in equally wide bins from low to high, by default its extremes.

    A bin holds its lower edge, the last one both. Null values, and those outside given
    edges, are left out. If all values are equal, every edge is that value and the first
    bin holds all. Without values there are no rows.
    """
    v = F.col(value).cast("double")
    counts = values.select(v.alias("_v")).filter(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    if low is not None and high is not None:
        counts = counts.filter(F.col("_v").between(low, high))
    least, most, total = counts.agg(F.min("_v"), F.max("_v"), F.sum("_c")).first()
    low, high = (least if low is None else low), (most if high is None else high)
    width = ((high - low) / bins) if total else 0.0
    at = F.floor((F.col("_v") - F.lit(low) + EDGE) / width) + 1 if width else F.lit(1)
    held = counts.groupBy(F.least(at, F.lit(bins)).cast("int").alias("bin")).agg(F.sum("_c").alias("_n"))
    grid = values.sparkSession.range(1, bins + 1 if total else 1).select(F.col("id").cast("int").alias("bin"))
    n = F.coalesce("_n", F.lit(0)).cast("long")
    edge = lambda i: (F.lit(low) + i * F.lit(width)).cast("double")
    return grid.join(held, "bin", "left").select(
        "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"), n.alias("values_in_bin"), (n / F.lit(total)).alias("share")
    )
