"""Label, threshold, climatology and training-set jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumbre.config import DEFAULT_SPLITS, Splits
from cumbre.functions.expr import station_time
from cumbre.operators import labels as L
from cumbre.plans import base
from cumbre.plans.features import kt_rows


def _imputed_with_position(spark, root):
    return base.with_position(base.imputed(spark, root), base.stations(spark, root))


def ramp_labels(spark: SparkSession, root: str) -> DataFrame:
    rows = base.with_position(kt_rows(spark, root), base.stations(spark, root))
    return L.solar_ramp_labels(rows)


@base.fills_gaps_once
def solar_ramp_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sharp kt drop within 1 h, 3 h, 6 h and 12 h, per station step."""
    return ramp_labels(spark, root).select("site_id", "station_id", "ts", "horizon", "label", "is_target")


def heavy_rain_threshold(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Per-site heavy-rain threshold from wet training steps at the summit."""
    return L.heavy_rain_threshold(_imputed_with_position(spark, root), splits)


def rain_labels(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    rows = _imputed_with_position(spark, root)
    return L.heavy_rain_labels(rows, L.heavy_rain_threshold(rows, splits))


@base.fills_gaps_once
def heavy_rain_labels(spark: SparkSession, root: str) -> DataFrame:
    """Any single step above the site threshold within each horizon."""
    return rain_labels(spark, root)


def future_rain_sum(spark: SparkSession, root: str) -> DataFrame:
    """Rain total over the next 3 h, 6 h and 12 h per station step."""
    return L.future_rain_sums(base.imputed(spark, root))


def _sums(spark, root):
    return L.future_rain_sums(_imputed_with_position(spark, root))


def accumulation_thresholds(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Per site and horizon, wet-total statistics at the summit and the threshold."""
    return L.accumulation_thresholds(_sums(spark, root), splits)


@base.fills_gaps_once
def accumulation_labels(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Heavy accumulation per station step against the site's summit threshold."""
    sums = _sums(spark, root)
    return L.accumulation_labels(sums, L.accumulation_thresholds(sums, splits))


def smoothed_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed day-of-year temperature mean and spread per station."""
    return L.smoothed_climatology(base.imputed(spark, root))


@base.fills_gaps_once
def temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Temperature z-score against the climatology, with an extreme flag."""
    rows = base.imputed(spark, root)
    return L.temperature_anomaly(rows, L.smoothed_climatology(rows))


def time_split(spark: SparkSession, root: str, embargo_hours: int = 0) -> DataFrame:
    """train / val / test per grid step, optionally embargoing later splits."""
    return L.time_split(base.grid(spark, root), embargo_hours=embargo_hours).select("station_id", "ts", "split")


def embargoed_time_split(spark: SparkSession, root: str) -> DataFrame:
    """The split with the first 12 hours of validation and test left out."""
    return time_split(spark, root, embargo_hours=12)


@base.fills_gaps_once
def standardize(spark: SparkSession, root: str, sample: bool = False) -> DataFrame:
    """z-scores of every measure with training statistics per station."""
    return L.standardize_long(base.imputed(spark, root), sample=sample)


@base.fills_gaps_once
def class_weight(spark: SparkSession, root: str) -> DataFrame:
    """Positive-class weight per site and horizon from summit training labels."""
    lab = ramp_labels(spark, root).where(F.col("is_target"))
    train = lab.where((F.col("ts") < station_time(DEFAULT_SPLITS.train_end)) & F.col("label").isNotNull())
    return L.class_weights(train)


@base.fills_gaps_once
def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Positives and rates for every label kind, horizon, station and split."""
    kinds = [
        ramp_labels(spark, root).select("station_id", "ts", "horizon", "label").withColumn("kind", F.lit("solar_ramp")),
        rain_labels(spark, root).select("station_id", "ts", "horizon", "label").withColumn("kind", F.lit("heavy_rain")),
        accumulation_labels(spark, root).select("station_id", "ts", "horizon", "label").withColumn("kind", F.lit("accumulation")),
    ]
    allk = kinds[0].unionByName(kinds[1]).unionByName(kinds[2])
    return L.label_balance(allk.withColumn("split", L.split_column("ts")))


@base.fills_gaps_once
def persistence_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Skill of a persistence forecast of the summit ramp labels."""
    lab = ramp_labels(spark, root).where(F.col("is_target"))
    return L.persistence_skill(lab).select(
        "site_id", "horizon", "tp", "fp", "fn", "tn", "pod", "far", "csi", "f1"
    )
