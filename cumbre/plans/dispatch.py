"""Dispatch, alert and transect-summary jobs built on the gap-filled readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumbre.config import COAST, DEFAULT_SPLITS, DEFAULT_THRESHOLDS, MID, SUMMIT, Splits
from cumbre.functions import expr as X
from cumbre.operators import dispatch as D
from cumbre.operators import propagation as PR
from cumbre.operators import transect as TR
from cumbre.plans import base
from cumbre.plans.features import kt_rows
from cumbre.session import scratch_path
from cumbre.sources.stations import station_dimension as _station_dimension

DISPATCH_COLUMNS = ("site_id", "ts", "wind_power_kw", "rdi", "color", "state", "diesel")


def summit_kt_rows(spark: SparkSession, root: str) -> DataFrame:
    """Summit rows with kt features and dispatch state."""
    rows = base.with_position(kt_rows(spark, root), base.stations(spark, root))
    return D.dispatch_rows(rows.where(F.col("position") == SUMMIT))


def dispatch_index(spark: SparkSession, root: str) -> DataFrame:
    """Dispatch index and traffic-light state per site step from summit solar and wind."""
    rows = base.with_position(base.imputed(spark, root), base.stations(spark, root))
    return D.dispatch_rows(rows.where(F.col("position") == SUMMIT)).select(*DISPATCH_COLUMNS)


def _daily(spark, root):
    return D.first_transitions(D.daytime_rows(dispatch_index(spark, root)))


def first_transition(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day, the first colour change in daytime rows."""
    return _daily(spark, root).drop("n_rows")


def action_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day, the generator advice or how long the state holds."""
    return D.action_triggers(_daily(spark, root))


def state_bands(spark: SparkSession, root: str) -> DataFrame:
    """Runs of equal dispatch colour per site."""
    return D.state_bands(dispatch_index(spark, root))


def dispatch_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of steps per dispatch colour per site."""
    return D.color_shares(dispatch_index(spark, root))


@base.fills_gaps_once
def heuristic_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based ramp and rain probabilities per station step."""
    rows = kt_rows(spark, root)
    return rows.select(
        "station_id", "ts", X.ramp_probability("ramp_15m").alias("ramp_prob"), X.rain_probability("rain_mm").alias("rain_prob")
    )


@base.fills_gaps_once
def sky_status(spark: SparkSession, root: str) -> DataFrame:
    """clear / partly_cloudy / cloudy per station step from kt."""
    return kt_rows(spark, root).select("station_id", "ts", X.sky_status("kt").alias("status"))


# ---------------------------------------------------------------- propagation

def cross_correlation(spark: SparkSession, root: str, variable: str = "solar_kw") -> DataFrame:
    """Normalised cross-correlation of solar per station pair at lags 0 to 16."""
    series = PR.pair_series(base.imputed(spark, root), base.station_pairs(spark, root), variable)
    return PR.cross_correlation(series)


def propagation_lags(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The lag table, written as JSON for alerting elsewhere and read back."""
    path = path or scratch_path(spark, "lags")
    lags = lag_table(spark, root)
    PR.write_lags_json(lags, path)
    return spark.read.schema(lags.schema).json(path)


def lag_table(spark: SparkSession, root: str) -> DataFrame:
    """Best lag, correlation and speed per station pair."""
    return PR.best_lags(cross_correlation(spark, root), base.station_pairs(spark, root))


def _pair_lag(lags: DataFrame, st: DataFrame, pos_a: int, pos_b: int, name: str) -> DataFrame:
    """lag_min of the pair (station at pos_a, station at pos_b) per site."""
    pa = st.where(F.col("position") == pos_a).select("site_id", F.col("station_id").alias("station_a"))
    pb = st.where(F.col("position") == pos_b).select("site_id", F.col("station_id").alias("station_b"))
    return pa.join(pb, "site_id").join(lags.select("site_id", "station_a", "station_b", "lag_min"), ["site_id", "station_a", "station_b"]).select(
        "site_id", F.col("lag_min").alias(name)
    )


def alert_inputs_from(filled: DataFrame, st: DataFrame, pairs: DataFrame, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Per site step: coastal and mid ramps, summit lapse deviation and the
    humidity gradient, with the pair lags that set the warning lead times,
    from any table of gap-filled readings."""
    from cumbre.operators.features import kt_features

    rows = kt_features(filled, splits).join(st.select("station_id", "position", "elevation_m"), "station_id")
    coast_t = TR.at_position("temp_c", COAST)
    coast_z = TR.at_position("elevation_m", COAST)
    expected = coast_t - F.lit(DEFAULT_THRESHOLDS.lapse_rate_c_per_km) * (F.col("elevation_m") - coast_z) / 1000.0
    rows = rows.withColumn("deviation", F.when(F.col("position") != COAST, F.col("temp_c") - expected))
    wide = TR.align(rows, ["ramp_15m", "deviation", "rh_avg"], (COAST, MID, SUMMIT))
    wide = wide.withColumn("rh_gradient", F.col("summit_rh_avg") - F.col("coast_rh_avg"))
    lags = PR.best_lags(PR.cross_correlation(PR.pair_series(filled, pairs)), pairs)
    wide = wide.join(_pair_lag(lags, st, COAST, SUMMIT, "_lag_cs"), "site_id", "left")
    return wide.join(_pair_lag(lags, st, MID, SUMMIT, "_lag_ms"), "site_id", "left")


def alert_inputs(spark: SparkSession, root: str) -> DataFrame:
    return alert_inputs_from(base.imputed(spark, root), base.stations(spark, root), base.station_pairs(spark, root))


def rule_alert_rows(inputs: DataFrame, t=DEFAULT_THRESHOLDS) -> DataFrame:
    """Zero to four alerts per site step, as (rule, event, severity, eta, confidence)."""
    def alert(rule, cond, event, severity, eta, conf):
        return F.when(F.coalesce(cond, F.lit(False)), F.struct(
            F.lit(rule).alias("rule"), F.lit(event).alias("event"), F.lit(severity).alias("severity"),
            eta.cast("long").alias("eta_min"), F.lit(conf).alias("confidence"),
        ))

    arr = F.array_compact(F.array(
        alert(1, F.col("coast_ramp_15m") < t.kt_ramp, "coast_ramp", "warning", F.coalesce(F.col("_lag_cs"), F.lit(45)), 0.78),
        alert(2, F.col("summit_deviation") > t.inversion_alert, "summit_inversion", "info", F.lit(0), 0.65),
        alert(3, F.col("rh_gradient") > t.rh_gradient_alert, "humidity_gradient", "info", F.lit(30), 0.60),
        alert(4, F.col("mid_ramp_15m") < t.kt_ramp, "mid_ramp", "warning", F.coalesce(F.col("_lag_ms"), F.lit(28)), 0.82),
    ))
    return inputs.withColumn("_a", arr).select("site_id", "ts", F.inline("_a")).select(
        "site_id", "ts", "rule", "event", "severity", "eta_min", "confidence"
    )


@base.fills_gaps_once
def rule_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Cross-station early-warning alerts per site step."""
    return rule_alert_rows(alert_inputs(spark, root))


# ---------------------------------------------------------------- daily summaries

@base.fills_gaps_once
def most_eventful_day(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Per site, the test day with the most solar ramp activity."""
    return D.most_eventful_day(summit_kt_rows(spark, root), splits.val_end)


@base.fills_gaps_once
def dispatch_timeline(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Per site, the daytime dispatch timeline of the chosen day, display-rounded."""
    summit = summit_kt_rows(spark, root)
    days = D.most_eventful_day(summit, splits.val_end)
    rows = D.timeline_rows(summit, days)
    return rows.select(
        "site_id", "ts",
        F.round("solar_kw", 3).alias("solar_kw"), F.round("clearsky", 3).alias("clearsky"),
        F.round("wind_speed_ms", 1).alias("wind_ms"), "rain_mm",
        F.round("rdi", 2).alias("rdi"), F.round("kt", 2).alias("kt"),
        F.round(X.ramp_probability("ramp_15m"), 3).alias("ramp_prob"),
        F.round(X.rain_probability("rain_mm"), 3).alias("rain_prob"),
        "color",
    )


def _inversions(spark, root):
    st = base.stations(spark, root).select("station_id", "position", "elevation_m")
    return TR.lapse_rate(base.imputed(spark, root).join(st, "station_id"))


@base.fills_gaps_once
def annual_event_rates(spark: SparkSession, root: str) -> DataFrame:
    """Yearly rates of 3 h ramp labels per month and of summit inversions, per site."""
    from cumbre.plans.labels import ramp_labels

    summit = summit_kt_rows(spark, root)
    ramp3h = ramp_labels(spark, root).where(F.col("is_target") & (F.col("horizon") == "3h"))
    inv = _inversions(spark, root).where(F.col("position") == SUMMIT)
    return D.annual_rates(summit, ramp3h, inv)


@base.fills_gaps_once
def station_snapshot(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Per site, each station's conditions at 10:00 of the chosen day, with transect totals."""
    st = base.stations(spark, root)
    days = D.most_eventful_day(summit_kt_rows(spark, root), splits.val_end)
    probes = days.select("site_id", F.timestamp_add("HOUR", F.lit(10), F.col("day").cast("timestamp_ntz")).alias("probe"))
    rows = kt_rows(spark, root).join(st.select("station_id", "position", "elevation_m"), "station_id")
    coast_t = TR.at_position("temp_c", COAST)
    coast_z = TR.at_position("elevation_m", COAST)
    expected = coast_t - F.lit(DEFAULT_THRESHOLDS.lapse_rate_c_per_km) * (F.col("elevation_m") - coast_z) / 1000.0
    rows = rows.withColumn("deviation", F.when(F.col("position") != COAST, F.col("temp_c") - expected))
    rows = rows.select("site_id", "station_id", "ts", "position", "elevation_m", "kt", "rain_mm", "wind_speed_ms", "temp_c", "deviation", "rh_avg")
    near = D.nearest_rows(rows, probes)
    dim = _station_dimension(st, base.station_pairs(spark, root)).select("station_id", "name", "zone")
    near = near.join(dim, "station_id", "left")
    inv = F.coalesce(F.col("deviation") > DEFAULT_THRESHOLDS.inversion_feature, F.lit(False))
    near = near.withColumn("inversion", F.when(F.col("position") == COAST, F.lit(False)).otherwise(inv))
    site = near.groupBy("site_id").agg(
        F.bool_or("inversion").alias("any_inversion"),
        (F.max(F.when(F.col("position") == SUMMIT, F.col("rh_avg"))) - F.max(F.when(F.col("position") == COAST, F.col("rh_avg")))).alias("rh_gradient"),
    )
    span = st.groupBy("site_id").agg((F.max("elevation_m") - F.min("elevation_m")).alias("elevation_span"))
    pa = st.where(F.col("position") == COAST).select("site_id", F.col("station_id").alias("station_a"))
    pb = st.where(F.col("position") == SUMMIT).select("site_id", F.col("station_id").alias("station_b"))
    dist = pa.join(pb, "site_id").join(base.station_pairs(spark, root), ["site_id", "station_a", "station_b"]).groupBy("site_id").agg(
        F.first("distance_km").alias("distance_km")
    )
    lag = _pair_lag(lag_table(spark, root), st, COAST, SUMMIT, "_lag")
    out = near.join(site, "site_id").join(span, "site_id", "left").join(dist, "site_id", "left").join(lag, "site_id", "left")
    return out.select(
        "site_id", "station_id", "position", "name", "zone", "elevation_m", "ts",
        F.round("kt", 2).alias("kt"), F.round("rain_mm", 2).alias("rain_mm"),
        F.round("wind_speed_ms", 1).alias("wind_ms"), F.round("temp_c", 1).alias("temp_c"),
        F.round("deviation", 1).alias("deviation"), X.sky_status("kt").alias("status"),
        "inversion", "any_inversion", "rh_gradient", "elevation_span", "distance_km",
        F.coalesce(F.col("_lag"), F.lit(48)).cast("long").alias("lag_min"),
    )


def monthly_energy_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per site and month, how much demand renewables covered, what was left over and what diesel supplied."""
    rows = base.with_position(base.imputed(spark, root), base.stations(spark, root))
    return D.energy_balance(D.dispatch_rows(rows.where(F.col("position") == SUMMIT)))
