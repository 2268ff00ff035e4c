"""Feature jobs: per-station features, cross-station features, the wide
feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumbre.config import COAST, DEFAULT_SPLITS, MEASURES, SUMMIT, Splits
from cumbre.operators import features as FE
from cumbre.operators import transect as TR
from cumbre.plans import base

KT_COLUMNS = ("clearsky", "kt", "ramp_15m", "ramp_30m", "ramp_1h", "std_1h", "std_3h")


def kt_rows(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS, keep_envelope: bool = False) -> DataFrame:
    """Imputed readings with the clear-sky index and its dynamics."""
    return FE.kt_features(base.imputed(spark, root), splits, keep_envelope=keep_envelope)


def cyclical_time(spark: SparkSession, root: str) -> DataFrame:
    """Sine and cosine of time of day and day of year per grid row."""
    g = base.grid(spark, root).select("station_id", "ts")
    return FE.add_cyclical_time(g).select("station_id", "ts", "hour_sin", "hour_cos", "doy_sin", "doy_cos")


def wind_components(spark: SparkSession, root: str) -> DataFrame:
    """Wind vector components from speed and direction."""
    return FE.add_wind_components(base.imputed(spark, root)).select("station_id", "ts", "wind_x", "wind_y")


def dewpoint(spark: SparkSession, root: str) -> DataFrame:
    """Magnus dewpoint and dewpoint depression."""
    return FE.add_dewpoint(base.imputed(spark, root)).select("station_id", "ts", "dewpoint", "dewpoint_depression")


def soil_tendency(spark: SparkSession, root: str) -> DataFrame:
    """Three-hour change of soil moisture at three depths."""
    return FE.add_soil_tendency(base.imputed(spark, root)).select(
        "station_id", "ts", "soil_tend_1", "soil_tend_2", "soil_tend_3"
    )


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 1 h, 3 h and 6 h rain totals and weather means and spreads."""
    return FE.rolling_stats_long(base.imputed(spark, root))


def clearsky_envelope(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Exact 95th percentile of training solar per station, hour and month."""
    return FE.clearsky_envelope(base.imputed(spark, root), splits)


def approx_clearsky_envelope(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """The envelope with a bounded-memory percentile sketch."""
    return FE.clearsky_envelope(base.imputed(spark, root), splits, approximate=True)


@base.fills_gaps_once
def kt_features(spark: SparkSession, root: str) -> DataFrame:
    """Clear-sky index per reading with its ramps and variability."""
    return kt_rows(spark, root).select("station_id", "ts", *KT_COLUMNS)


@base.fills_gaps_once
def daytime_flag(spark: SparkSession, root: str) -> DataFrame:
    """Daytime per site step from the summit station's clear-sky envelope."""
    rows = base.with_position(kt_rows(spark, root, keep_envelope=True), base.stations(spark, root))
    summit = rows.where(F.col("position") == SUMMIT)
    return summit.select("site_id", "ts", FE.daytime().alias("is_daytime"))


@base.fills_gaps_once
def kt_gradients(spark: SparkSession, root: str) -> DataFrame:
    """Coast and mid kt minus summit kt per site step."""
    rows = base.with_position(kt_rows(spark, root), base.stations(spark, root))
    return TR.kt_gradients(rows)


def lapse_rate_inversion(spark: SparkSession, root: str) -> DataFrame:
    """Lapse-rate expectation, deviation and inversion flag for upper stations."""
    st = base.stations(spark, root).select("station_id", "position", "elevation_m")
    rows = base.imputed(spark, root).join(st, "station_id")
    return TR.lapse_rate(rows).select(
        "site_id", "station_id", "ts", "temp_expected", "deviation", "inversion", "inversion_strength"
    )


def humidity_gradient(spark: SparkSession, root: str) -> DataFrame:
    """Summit minus coast humidity and its one-hour change per site step."""
    rows = base.with_position(base.imputed(spark, root), base.stations(spark, root))
    return TR.humidity_gradient(rows)


@base.fills_gaps_once
def upstream_lags(spark: SparkSession, root: str) -> DataFrame:
    """Lagged coastal and mid-station values that lead the summit."""
    rows = FE.add_dewpoint(kt_rows(spark, root))
    return TR.upstream_lags(base.with_position(rows, base.stations(spark, root)))


# ---------------------------------------------------------------- wide matrix

STATION_FEATURES = (
    *MEASURES, "rain_missing", "wind_x", "wind_y", "dewpoint", "dewpoint_depression",
    "soil_tend_1", "soil_tend_2", "soil_tend_3",
    *[f"{s}_{w}" for w in ("1h", "3h", "6h") for s in ("rain_sum", "temp_mean", "temp_std", "wind_mean", "rh_mean")],
    *KT_COLUMNS, "temp_expected", "deviation", "inversion", "daylight",
)


# Earlier values, taken while the rows still hold one station each: a site's wide rows would have to be sorted for them.
LAGGED = sorted({(v, n) for _, v, n in TR.UPSTREAM_LAGS} | {("rh_avg", 4)})


# A step's month adds nothing to its key, but lets rows that lie together by site and month stay where they are.
STEP_IN_MONTH = ("site_id", "_month", "ts")


def station_feature_rows(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS, labels: DataFrame | None = None) -> DataFrame:
    """Every per-station feature on one row per station and step.  With `labels`, which have one row per site
    and step, those rows follow as they are, and all rows of a site's month lie in one partition."""
    st = base.stations(spark, root).select("station_id", "position", "elevation_m")
    rows = FE.kt_features(base.imputed(spark, root), splits, keep_envelope=True)
    rows = FE.add_soil_tendency(FE.add_dewpoint(FE.add_wind_components(rows)))
    rows = rows.withColumns(FE.rolling_columns() | {f"{v}_lag{n}": F.lag(v, n).over(FE.station_window()) for v, n in LAGGED})
    rows = rows.withColumn("daylight", FE.daytime())
    rows = rows.join(st, "station_id")
    if labels is not None:
        rows = rows.unionByName(labels, allowMissingColumns=True)
    rows = rows.withColumn("_month", F.trunc(F.to_date("ts"), "month"))
    if labels is not None:
        rows = rows.repartition("site_id", "_month")
    coast_t = TR.at_position("temp_c", COAST, STEP_IN_MONTH)
    coast_z = TR.at_position("elevation_m", COAST, STEP_IN_MONTH)
    expected = coast_t - F.lit(6.5) * (F.col("elevation_m") - coast_z) / 1000.0
    upper = F.col("position") != COAST
    rows = rows.withColumn("temp_expected", F.when(upper, expected))
    rows = rows.withColumn("deviation", F.col("temp_c") - F.col("temp_expected"))
    return rows.withColumn("inversion", F.when(upper, F.coalesce((F.col("deviation") > 1.0).cast("int"), F.lit(0))))


def align_stations(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per site and step with every station's measures as `<role>_<measure>`."""
    rows = base.with_position(base.imputed(spark, root), base.stations(spark, root))
    # Stations meet as they are: an aggregate begun before the shuffle would send every row four times as wide.
    return TR.align(rows.repartition("site_id", "ts"), [*MEASURES, "rain_missing"])


def _label_names(labels: DataFrame | None) -> list[str]:
    return [] if labels is None else [c for c in labels.columns if c not in TR.STEP]


def feature_table(spark: SparkSession, root: str, splits: Splits = DEFAULT_SPLITS, labels: DataFrame | None = None) -> DataFrame:
    """The wide per-site feature table, before the final zero fill, with the columns of `labels` if given."""
    rows = station_feature_rows(spark, root, splits, labels)
    wide = TR.align(rows, [*STATION_FEATURES, *[f"{v}_lag{n}" for v, n in LAGGED]], step=STEP_IN_MONTH, site_cols=_label_names(labels))
    hs, hc = FE.X.cyclical_hour("ts")
    ds, dc = FE.X.cyclical_doy("ts")
    cols = {
        "hour_sin": hs, "hour_cos": hc, "doy_sin": ds, "doy_cos": dc,
        "kt_gradient_coast": F.col("coast_kt") - F.col("summit_kt"),
        "kt_gradient_mid": F.col("mid_kt") - F.col("summit_kt"),
        "is_daytime": F.col("summit_daylight"),
        "inversion_strength": F.col("summit_deviation"),
        "rh_gradient": F.col("summit_rh_avg") - F.col("coast_rh_avg"),
    }
    lags = [f"{TR.ROLES[pos]}_{v}_lag{n}" for pos, v, n in TR.UPSTREAM_LAGS]
    earlier = F.col("summit_rh_avg_lag4") - F.col("coast_rh_avg_lag4")
    wide = wide.withColumns(cols).withColumn("rh_gradient_trend_1h", F.col("rh_gradient") - earlier)
    stations = [f"{role}_{c}" for role in TR.ROLES.values() for c in STATION_FEATURES]
    wide = wide.select("site_id", "ts", *stations, *cols, *lags, "rh_gradient_trend_1h", *_label_names(labels))
    drop = [f"{TR.ROLES[p]}_{c}" for p in (1, 2, 3, 4) for c in ("daylight",)] + [
        f"coast_{c}" for c in ("temp_expected", "deviation", "inversion")
    ]
    return wide.drop(*drop)


@base.fills_gaps_once
def feature_matrix(spark: SparkSession, root: str, labels: DataFrame | None = None) -> DataFrame:
    """The full per-site feature table with remaining gaps set to 0.  `labels`, one row per site and step,
    are laid beside the features with their gaps; the table's rows then lie together by site and month."""
    wide = feature_table(spark, root, labels=labels)
    numeric = [c for c in wide.columns if c not in ("site_id", "ts", *_label_names(labels))]
    return wide.fillna(0, subset=numeric)
