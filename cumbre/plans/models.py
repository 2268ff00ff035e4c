"""Model jobs: model input, sequence windows, recurrent scoring, training and
scoring of boosted trees and a neural classifier, and the feature table
hand-off to training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumbre.config import DEFAULT_SPLITS, SUMMIT, Splits
from cumbre.operators import event_models as EM
from cumbre.operators import features as FE
from cumbre.operators import labels as L
from cumbre.operators import models as MD
from cumbre.operators import verification as V
from cumbre.operators import windows as WN
from cumbre.plans import base
from cumbre.session import scratch_path
from cumbre.sources.logger import read_partitioned, write_partitioned
from cumbre.sources.tables import read_table

# The eight summit inputs of the sequence models, in input order.
MODEL_FEATURES = ("kt", "ramp_15m", "solar_kw", "temp_c", "rh_avg", "wind_speed_ms", "rain_mm", "dewpoint_depression")
SCORES = "model string, target string, split string, site_id string, ts timestamp_ntz, label int, prob double"
SKILL = ("target", "model", "n_samples", "n_positive", "pr_auc", "pod", "far", "csi", "f1", "bss", "reload_diff")
TARGETS = {"solar_ramp_3h": ("solar_ramp", "3h"), "heavy_rain_3h": ("heavy_rain", "3h")}


@base.fills_gaps_once
def summit_inputs(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS, keep_observed: bool = False) -> DataFrame:
    """Summit rows with the model features, their split, and the 3 h ramp and rain labels."""
    rows = base.with_position(base.imputed(spark, root, keep_observed=keep_observed), base.stations(spark, root))
    summit = FE.add_dewpoint(FE.kt_features(rows.where(F.col("position") == SUMMIT), splits))
    ramp = L.solar_ramp_labels(summit, {"3h": 12}).select("station_id", "ts", F.col("label").alias("solar_ramp_3h"))
    rain = L.heavy_rain_labels(summit, L.heavy_rain_threshold(summit, splits), {"3h": 12}).select(
        "station_id", "ts", F.col("label").alias("heavy_rain_3h"))
    keep = ["site_id", "station_id", "ts", *MODEL_FEATURES] + (["observed"] if keep_observed else [])
    found = summit.select(*keep).withColumn("split", L.split_column("ts", splits))
    return found.join(ramp, ["station_id", "ts"], "left").join(rain, ["station_id", "ts"], "left")


def model_input(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS, keep_observed: bool = False) -> DataFrame:
    """Summit inputs standardised by the training mean and population deviation of their station."""
    summit = summit_inputs(spark, root, splits, keep_observed)
    train = F.col("split") == "train"
    stats = summit.groupBy("station_id").agg(
        *[F.avg(F.when(train, F.col(c))).alias(f"_mu_{c}") for c in MODEL_FEATURES],
        *[F.stddev_pop(F.when(train, F.col(c))).alias(f"_sd_{c}") for c in MODEL_FEATURES],
    )
    cols = {}
    for c in MODEL_FEATURES:
        sd = F.col(f"_sd_{c}")
        v = (F.col(c) - F.col(f"_mu_{c}")) / F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        cols[c] = F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)
    return summit.join(stats, "station_id", "left").withColumns(cols).select(*summit.columns)


def lookback_windows(spark: SparkSession, root: str, lookback: int = 96, target: str = "solar_ramp_3h") -> DataFrame:
    """96-step windows of the model inputs with the label at the last step, per site and split."""
    w = WN.lookback_windows(model_input(spark, root), MODEL_FEATURES, target, lookback)
    return w.where(F.col("label").isNotNull())


def contiguous_windows(spark: SparkSession, root: str, lookback: int = 96, target: str = "solar_ramp_3h") -> DataFrame:
    """Windows ending one step before the label over observed steps only,
    kept where all lookback + 1 steps are exactly contiguous."""
    rows = model_input(spark, root, keep_observed=True).where(F.col("observed"))
    w = WN.contiguous_windows(rows, MODEL_FEATURES, target, lookback)
    return w.where(F.col("label").isNotNull())


def _target_windows(spark, root, lookback):
    rows = base.stored(model_input(spark, root), "model-inputs")
    parts = [
        WN.lookback_windows(rows, MODEL_FEATURES, t, lookback).where(F.col("label").isNotNull()).withColumn("target", F.lit(t))
        for t in TARGETS
    ]
    return reduce(DataFrame.unionByName, parts)


def recurrent_batch_score(spark: SparkSession, root: str, lookback: int = 96) -> DataFrame:
    """Every window scored by the stored plain, LSTM and GRU networks of its target."""
    return MD.recurrent_scores(_target_windows(spark, root, lookback), read_table(spark, root, "rnn_weights"))


def _test_scores(inputs: DataFrame, fitted: list[EM.EventModel]) -> DataFrame:
    """Scores of every model on its test samples, written and read back."""
    scores = inputs.sparkSession.createDataFrame([], SCORES)
    for m in fitted:
        found = m.with_probability(m.samples(inputs.where("split = 'test'")))
        scores = scores.unionByName(found.select(F.lit(m.kind).alias("model"), F.lit(m.target).alias("target"), "split", "site_id", "ts", "label", "prob"))
    return base.stored(scores, "test-scores")


def boosted_trees_fit(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Boosted trees per target on flattened windows of a whole day; test-split scores.
    Settings are those of `fit_event_models`."""
    inputs = base.stored(summit_inputs(spark, root), "model-inputs")
    return _test_scores(inputs, EM.fit_event_models(inputs, list(TARGETS), MODEL_FEATURES, [EM.TREES], **settings))


def neural_classifier_fit(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Class-balanced neural classifier per target, best epoch count by validation loss; test scores."""
    inputs = base.stored(summit_inputs(spark, root), "model-inputs")
    return _test_scores(inputs, EM.fit_event_models(inputs, list(TARGETS), MODEL_FEATURES, [EM.NEURAL], **settings))


def train_and_compare(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Both model kinds fitted for every target; their skill on the test split."""
    inputs = base.stored(summit_inputs(spark, root), "model-inputs")
    scores = _test_scores(inputs, EM.fit_event_models(inputs, list(TARGETS), MODEL_FEATURES, **settings))
    return skill(scores)


def skill(scores: DataFrame) -> DataFrame:
    """Areas, contingency scores and Brier skill of every model and target."""
    group = ["model", "target"]
    curve = V.pr_curve(scores, group)
    found = V.pr_auc(scores, group, curve).join(V.roc_auc(scores, group, curve), group)
    return found.join(V.contingency_scores(scores, 0.5, group), group).join(V.brier_skill(scores, group), group)


def saved_model_skill(spark: SparkSession, root: str, folder: str | None = None, **settings) -> DataFrame:
    """Both model kinds fitted, saved under `folder` and loaded again; the test skill of the loaded ones.

    `reload_diff` is the largest difference between a sample's probability before saving and after
    loading. The skill is also written there as JSON. By default the folder is a new one in the
    session's shared folder."""
    folder = folder or scratch_path(spark, "event-models")
    inputs = base.stored(summit_inputs(spark, root), "model-inputs")
    test = inputs.where("split = 'test'")
    scores, moved = spark.createDataFrame([], SCORES), spark.createDataFrame([], "model string, target string, reload_diff double")
    for fitted in EM.fit_event_models(inputs, list(TARGETS), MODEL_FEATURES, **settings):
        path = f"{folder}/{fitted.target}/{fitted.kind}"
        fitted.save(spark, path)
        loaded = EM.load(spark, path)
        name = {"model": F.lit(loaded.kind), "target": F.lit(loaded.target)}
        both = base.stored(loaded.with_probability(fitted.with_probability(loaded.samples(test), "before")).drop("features").withColumns(name), "reloaded")
        scores = scores.unionByName(both.select(*scores.columns))
        moved = moved.unionByName(both.groupBy("model", "target").agg(F.max(F.abs(F.col("prob") - F.col("before"))).alias("reload_diff")))
    counts = [
        EM.samples(test, t, MODEL_FEATURES, settings.get("lookback", 96), {c: (0.0, 1.0) for c in MODEL_FEATURES})
        .agg(F.count("*").alias("n_samples"), F.count_if(F.col("label") == 1).alias("n_positive"))
        .select(F.lit(t).alias("target"), F.explode(F.array(F.lit(EM.TREES), F.lit(EM.NEURAL))).alias("model"), "n_samples", "n_positive")
        for t in TARGETS
    ]
    out = reduce(DataFrame.unionByName, counts).join(skill(scores).drop("n_samples", "n_positive"), ["target", "model"], "left")
    out = out.join(moved, ["target", "model"], "left").select(*SKILL)
    out.coalesce(1).write.option("ignoreNullFields", "false").json(f"{folder}/skill")
    return spark.read.schema(out.schema).json(f"{folder}/skill")


@base.fills_gaps_once
def feature_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The feature table with summit labels written partitioned by site and
    year under the shared folder, and read back."""
    from cumbre.plans.features import feature_matrix

    labels = model_input(spark, root).select("site_id", "ts", "solar_ramp_3h", "heavy_rain_3h")
    path = scratch_path(spark, "features")
    write_partitioned(feature_matrix(spark, root, labels), path, by_month=True)
    return read_partitioned(spark, path)
