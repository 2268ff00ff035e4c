"""Verification jobs over the scored-sample table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumbre.operators import verification as V
from cumbre.session import scratch_path
from cumbre.sources.tables import read_table

CURVE = ("model", "target", "split", "threshold", "tp", "fp", "precision", "recall")


def _scores(spark, root):
    return V.usable_scores(read_table(spark, root, "model_scores"))


def contingency_scores(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Contingency counts and categorical scores at a probability threshold."""
    return V.contingency_scores(_scores(spark, root), threshold)


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall at every distinct score."""
    return V.pr_curve(_scores(spark, root)).select(*CURVE)


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve."""
    return V.pr_auc(_scores(spark, root))


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Step-wise average precision."""
    return V.average_precision(_scores(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve."""
    return V.roc_auc(_scores(spark, root))


def brier_skill(spark: SparkSession, root: str) -> DataFrame:
    """Brier score and skill against the base rate."""
    return V.brier_skill(_scores(spark, root))


def best_f1_threshold(spark: SparkSession, root: str) -> DataFrame:
    """F1-maximising threshold."""
    return V.best_f1_threshold(_scores(spark, root))


def reliability_bins(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin quantile calibration curve."""
    return V.reliability_bins(_scores(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifty-bin score density per class."""
    return V.score_histogram(_scores(spark, root))


def weighted_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted log loss."""
    return V.weighted_log_loss(_scores(spark, root))


def platt_calibration(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Logistic calibration fitted on the validation split per model and target, as stored with its settings."""
    path = path or scratch_path(spark, "calibration")
    fitted = V.platt_fit(_scores(spark, root).where(F.col("split") == "val"))
    V.save_calibration(fitted, path)
    return spark.read.parquet(path).select(*fitted.columns)


def calibrated_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated, F1-thresholded test scores per model and target."""
    return V.calibrated_evaluation(_scores(spark, root))


def top_features(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 features by lag-averaged importance per model and target."""
    return V.top_features(read_table(spark, root, "tree_importances"))


def best_model(spark: SparkSession, root: str) -> DataFrame:
    """The model with the highest test PR-AUC over all targets."""
    return V.best_model(V.pr_auc(_scores(spark, root).where(F.col("split") == "test")))
