"""Forecast verification of scored samples, grouped by (model, target, split).

Ranked metrics are computed from a table aggregated by distinct score: the
raw scores are reduced map-side to (group, score, positives, negatives)
before the running counts are taken, and those counts are a distributed
prefix sum over range slices, so no task holds a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumbre.operators.labels import scores_from_counts
from cumbre.operators.profile import density_histogram
from cumbre.operators.scan import exact_percentiles, running_totals
from cumbre.session import stored

GROUP = ("model", "target", "split")


def usable_scores(scores: DataFrame) -> DataFrame:
    """Scores with exact repeats counted once and NULL labels or scores dropped."""
    return scores.dropDuplicates().where(F.col("label").isNotNull() & F.col("prob").isNotNull())


def contingency_scores(scores: DataFrame, threshold: float | Column = 0.5, group: Sequence[str] = GROUP) -> DataFrame:
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    fc = F.col("prob") >= thr
    y = F.col("label") == 1
    counts = scores.groupBy(*group).agg(
        F.count_if(fc & y).alias("tp"), F.count_if(fc & ~y).alias("fp"),
        F.count_if(~fc & y).alias("fn"), F.count_if(~fc & ~y).alias("tn"),
        F.count(F.lit(1)).alias("n_samples"), F.count_if(y).alias("n_positive"),
    )
    return scores_from_counts(counts).select(
        *group, "tp", "fp", "fn", "tn", "pod", "far", "csi", "f1", "n_samples", "n_positive"
    )


def score_counts(scores: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """(group, prob, pos, neg) per distinct score."""
    return scores.groupBy(*group, "prob").agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") != 1).alias("_neg")
    )


def pr_curve(scores: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Precision and recall at every distinct score (positives at prob >= t).
    The running counts over descending scores are a distributed prefix sum, so
    no task has to sort all distinct scores of a group."""
    c = running_totals(score_counts(scores, group), group, "prob", ["_pos", "_neg"], descending=True)
    x = c.withColumnsRenamed({"_pos_cum": "tp", "_neg_cum": "fp", "_pos_total": "_P", "_neg_total": "_N"})
    return x.select(
        *group, F.col("prob").alias("threshold"), "tp", "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("_P") > 0, F.col("tp") / F.col("_P")).alias("recall"),
        "_pos", "_neg", "_P", "_N",
    )


def _curve_steps(curve: DataFrame, group: Sequence[str]) -> DataFrame:
    """Adds the recall and precision of the next higher threshold (0 and 1
    before the first point), from the counts without that row's scores."""
    tp0 = F.col("tp") - F.col("_pos")
    fp0 = F.col("fp") - F.col("_neg")
    return curve.withColumns(
        {
            "_r0": F.coalesce(F.try_divide(tp0, F.col("_P")), F.lit(0.0)),
            "_p0": F.coalesce(F.try_divide(tp0, tp0 + fp0), F.lit(1.0)),
        }
    )


def pr_auc(scores: DataFrame, group: Sequence[str] = GROUP, curve: DataFrame | None = None) -> DataFrame:
    """Trapezoid area under the PR curve from (recall 0, precision 1); 0 without positives."""
    x = _curve_steps(curve if curve is not None else pr_curve(scores, group), group)
    area = (F.col("recall") - F.col("_r0")) * (F.col("precision") + F.col("_p0")) / 2.0
    agg = x.groupBy(*group).agg(F.sum(area).alias("_a"), F.max("_P").alias("_P"))
    return agg.select(*group, F.when(F.col("_P") > 0, F.col("_a")).otherwise(F.lit(0.0)).alias("pr_auc"))


def average_precision(scores: DataFrame, group: Sequence[str] = GROUP, curve: DataFrame | None = None) -> DataFrame:
    """Sum of recall steps times precision at the new point; 0 without positives."""
    x = _curve_steps(curve if curve is not None else pr_curve(scores, group), group)
    area = (F.col("recall") - F.col("_r0")) * F.col("precision")
    agg = x.groupBy(*group).agg(F.sum(area).alias("_a"), F.max("_P").alias("_P"))
    return agg.select(*group, F.when(F.col("_P") > 0, F.col("_a")).otherwise(F.lit(0.0)).alias("average_precision"))


def roc_auc(scores: DataFrame, group: Sequence[str] = GROUP, curve: DataFrame | None = None) -> DataFrame:
    """P(score of a positive > score of a negative), ties one half; 0 without
    positives, NULL without negatives."""
    x = curve if curve is not None else pr_curve(scores, group)
    wins = F.col("_neg") * (F.col("tp") - F.col("_pos") + F.col("_pos") * 0.5)
    agg = x.groupBy(*group).agg(F.sum(wins).alias("_w"), F.max("_P").alias("_P"), F.max("_N").alias("_N"))
    auc = F.when(F.col("_P") == 0, F.lit(0.0)).when(F.col("_N") == 0, F.lit(None)).otherwise(
        F.col("_w") / (F.col("_P") * F.col("_N"))
    )
    return agg.select(*group, auc.cast("double").alias("roc_auc"))


def brier_skill(scores: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    agg = scores.groupBy(*group).agg(
        F.avg(F.pow(F.col("prob") - F.col("label"), 2)).alias("brier"), F.avg(F.col("label").cast("double")).alias("base_rate")
    )
    ref = F.col("base_rate") * (1 - F.col("base_rate"))
    return agg.select(*group, "brier", "base_rate", F.when(ref > 0, 1 - F.col("brier") / ref).alias("bss"))


def best_f1_threshold(scores: DataFrame, group: Sequence[str] = GROUP, curve: DataFrame | None = None) -> DataFrame:
    """Threshold maximising F1 (ties to the lowest), for groups with positives."""
    x = (curve if curve is not None else pr_curve(scores, group)).where(F.col("_P") > 0)
    f1 = 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + 1e-9)
    best = x.groupBy(*group).agg(F.max(F.struct(f1.alias("f1"), (-F.col("threshold")).alias("_nt"))).alias("_b"))
    return best.select(*group, (-F.col("_b._nt")).alias("threshold"), F.col("_b.f1").alias("f1"))


def reliability_bins(scores: DataFrame, group: Sequence[str] = GROUP, bins: int = 10) -> DataFrame:
    """Quantile-binned calibration curve; the edges are exact percentiles,
    ranked by a distributed prefix sum rather than gathered per group."""
    inner = [i / bins for i in range(1, bins)]
    edges = stored(exact_percentiles(scores, group, "prob", inner, out="_e"), "bin-edges")
    j = scores.join(edges, list(group))
    b = F.size(F.filter(F.col("_e"), lambda e: e < F.col("prob")))
    return j.groupBy(*group, b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("prob").alias("mean_prob"), F.avg(F.col("label").cast("double")).alias("observed_rate")
    )


def score_histogram(scores: DataFrame, group: Sequence[str] = GROUP, bins: int = 50) -> DataFrame:
    return density_histogram(scores, [*group, "label"], "prob", bins)


def weighted_log_loss(scores: DataFrame, group: Sequence[str] = GROUP, w: float | None = None, eps: float = 1e-7) -> DataFrame:
    """Mean of -(w y ln p + (1 - y) ln(1 - p)); w defaults to negatives / max(positives, 1).
    The weight is the same for a whole group, so both parts are averaged first and weighted after."""
    balanced = F.count_if(F.col("label") == 0) / F.greatest(F.count_if(F.col("label") == 1), F.lit(1))
    p = F.least(F.greatest(F.col("prob"), F.lit(eps)), F.lit(1 - eps))
    parts = scores.groupBy(*group).agg(
        (balanced if w is None else F.lit(float(w))).alias("w"),
        F.avg(-F.col("label") * F.log(p)).alias("_pos"), F.avg((F.col("label") - 1) * F.log(1 - p)).alias("_neg"),
    )
    return parts.select(*group, "w", (F.col("w") * F.col("_pos") + F.col("_neg")).alias("loss"))


# ---------------------------------------------------------------- calibration

def platt_feature(prob: Column) -> Column:
    return F.log(prob / (1 - prob + 1e-9) + 1e-9)


def platt_fit(scores: DataFrame, group: Sequence[str] = ("model", "target"), iterations: int = 30,
              tol: float = 1e-10) -> DataFrame:
    """Logistic calibration per group: slope a and intercept b minimising
    0.5 a^2 + sum of log loss of sigmoid(a x + b), by Newton steps that update
    every group at once.  Each step is one grouped aggregate of gradient and
    Hessian sums; only the small coefficient table returns to the driver.
    Groups with one class get no row."""
    spark: SparkSession = scores.sparkSession
    data = scores.select(*group, platt_feature(F.col("prob")).alias("_x"), F.col("label").cast("double").alias("_y"))
    classes = data.groupBy(*group).agg(F.count(F.lit(1)).alias("n_val"), F.sum("_y").alias("_np"))
    keep = classes.where((F.col("_np") > 0) & (F.col("_np") < F.col("n_val"))).select(*group, "n_val")
    data = data.join(keep.select(*group), list(group)).persist()
    params = {tuple(r[g] for g in group): (0.0, 0.0) for r in keep.collect()}
    n_val = {tuple(r[g] for g in group): r["n_val"] for r in keep.collect()}
    for _ in range(iterations):
        if not params:
            break
        pt = spark.createDataFrame([(*k, a, b) for k, (a, b) in params.items()], [*group, "_a", "_b"])
        z = F.col("_a") * F.col("_x") + F.col("_b")
        p = 1 / (1 + F.exp(-z))
        r = p - F.col("_y")
        wgt = p * (1 - p)
        sums = data.join(F.broadcast(pt), list(group)).groupBy(*group).agg(
            F.sum(r * F.col("_x")).alias("ga"), F.sum(r).alias("gb"),
            F.sum(wgt * F.col("_x") * F.col("_x")).alias("haa"), F.sum(wgt * F.col("_x")).alias("hab"),
            F.sum(wgt).alias("hbb"),
        ).collect()
        moved = 0.0
        for s in sums:
            k = tuple(s[g] for g in group)
            a, b = params[k]
            ga, gb = a + s["ga"], s["gb"]
            haa, hab, hbb = 1 + s["haa"], s["hab"], s["hbb"]
            det = haa * hbb - hab * hab
            if det <= 0 or not math.isfinite(det):
                continue
            da = (hbb * ga - hab * gb) / det
            db = (haa * gb - hab * ga) / det
            params[k] = (a - da, b - db)
            moved = max(moved, abs(da), abs(db))
        if moved < tol:
            break
    data.unpersist()
    rows = [(*k, a, b, int(n_val[k])) for k, (a, b) in params.items()]
    schema = ", ".join(f"{g} string" for g in group) + ", slope double, intercept double, n_val bigint"
    return spark.createDataFrame(rows, schema)


def platt_apply(scores: DataFrame, coef: DataFrame, group: Sequence[str] = ("model", "target")) -> DataFrame:
    """Scores with `prob` replaced by the calibrated probability."""
    j = scores.join(F.broadcast(coef.select(*group, "slope", "intercept")), list(group))
    z = F.col("slope") * platt_feature(F.col("prob")) + F.col("intercept")
    return j.withColumn("prob", 1 / (1 + F.exp(-z))).drop("slope", "intercept")


def save_calibration(coef: DataFrame, path: str, settings: dict | None = None) -> None:
    """Store fitted coefficients in a new folder, together with the settings that produced them."""
    meta = settings or {"objective": "0.5*a^2 + log loss", "feature": "ln(p/(1-p+1e-9)+1e-9)"}
    out = coef
    for k, v in meta.items():
        out = out.withColumn(f"setting_{k}", F.lit(str(v)))
    out.write.parquet(path)


def calibrated_evaluation(scores: DataFrame) -> DataFrame:
    """Calibrate on val, choose the F1-best threshold on calibrated val, score test."""
    group = ("model", "target")
    val = scores.where(F.col("split") == "val")
    test = scores.where(F.col("split") == "test")
    coef = platt_fit(val, group)
    cval = platt_apply(val, coef, group)
    ctest = platt_apply(test, coef, group)
    thr = best_f1_threshold(cval, group).select(*group, F.col("threshold").alias("_thr"))
    ctest = ctest.join(thr, list(group))
    counts = contingency_scores(ctest, F.col("_thr"), group).drop("n_samples", "n_positive")
    curve = pr_curve(ctest, group)
    out = (
        counts.join(thr.withColumnRenamed("_thr", "threshold"), list(group))
        .join(average_precision(ctest, group, curve), list(group))
        .join(roc_auc(ctest, group, curve), list(group))
        .join(brier_skill(ctest, group).drop("base_rate"), list(group))
    )
    return out.select(
        *group, "threshold", "tp", "fp", "fn", "tn", "pod", "far", "csi", "f1",
        "average_precision", "roc_auc", "brier", "bss",
    )


# ---------------------------------------------------------------- model choice and importances

def top_features(importances: DataFrame, k: int = 20) -> DataFrame:
    """Features ranked by importance averaged over their lag positions."""
    mean = importances.groupBy("model", "target", "feature").agg(F.avg("importance").alias("_imp"))
    w = Window.partitionBy("model", "target").orderBy(F.col("_imp").desc(), F.col("feature").asc())
    ranked = mean.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("model", "target", F.col("rank").cast("int"), "feature", F.round("_imp", 6).alias("importance"))


def best_model(pr: DataFrame, fallback: str = "lstm") -> DataFrame:
    """The (model, target) with the highest PR-AUC; `fallback` if none is above 0."""
    best = pr.agg(F.min(F.struct((-F.col("pr_auc")).alias("_n"), "model", "target")).alias("_b"))
    ok = F.coalesce(-F.col("_b._n") > 0, F.lit(False))
    return best.select(
        F.when(ok, F.col("_b.model")).otherwise(F.lit(fallback)).alias("best_model"),
        F.when(ok, F.col("_b.target")).alias("target"),
        F.when(ok, -F.col("_b._n")).alias("pr_auc"),
    )
