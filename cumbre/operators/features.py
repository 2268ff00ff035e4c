"""Per-station features: calendar encodings, wind vectors, dewpoint, soil
tendency, rolling statistics, the clear-sky envelope and the clear-sky index.

Windows are partitioned by station and ordered by time; all features of one
window spec share a single shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumbre.config import DEFAULT_SPLITS, ROLLING_WINDOWS, Splits
from cumbre.functions import expr as X
from cumbre.session import stored

KEY = ("station_id",)


def station_window(key=KEY, order: str = "ts"):
    return Window.partitionBy(*key).orderBy(order)


def trailing(n: int, key=KEY, order: str = "ts"):
    """The current row and up to n - 1 previous rows."""
    return station_window(key, order).rowsBetween(-(n - 1), 0)


def add_cyclical_time(df: DataFrame, ts: str = "ts") -> DataFrame:
    hs, hc = X.cyclical_hour(ts)
    ds, dc = X.cyclical_doy(ts)
    return df.withColumns({"hour_sin": hs, "hour_cos": hc, "doy_sin": ds, "doy_cos": dc})


def add_wind_components(df: DataFrame, speed: str = "wind_speed_ms", direction: str = "wind_dir") -> DataFrame:
    x, y = X.wind_xy(speed, direction)
    return df.withColumns({"wind_x": x, "wind_y": y})


def add_dewpoint(df: DataFrame, temp: str = "temp_c", rh: str = "rh_avg") -> DataFrame:
    out = df.withColumn("dewpoint", X.dewpoint(temp, rh))
    return out.withColumn("dewpoint_depression", F.col(temp) - F.col("dewpoint"))


def add_soil_tendency(df: DataFrame, rows: int = 12, key=KEY) -> DataFrame:
    w = station_window(key)
    return df.withColumns(
        {f"soil_tend_{k}": F.col(f"soil_moisture_{k}") - F.lag(f"soil_moisture_{k}", rows).over(w) for k in (1, 2, 3)}
    )


def rolling_columns(windows: Mapping[str, int] = ROLLING_WINDOWS, key=KEY) -> dict:
    """Trailing sums, means and sample deviations as wide columns `<stat>_<label>`."""
    cols = {}
    for label, n in windows.items():
        w = trailing(n, key)
        cols[f"rain_sum_{label}"] = F.sum("rain_mm").over(w)
        cols[f"temp_mean_{label}"] = F.avg("temp_c").over(w)
        cols[f"temp_std_{label}"] = F.stddev_samp("temp_c").over(w)
        cols[f"wind_mean_{label}"] = F.avg("wind_speed_ms").over(w)
        cols[f"rh_mean_{label}"] = F.avg("rh_avg").over(w)
    return cols


def rolling_stats_long(df: DataFrame, windows: Mapping[str, int] = ROLLING_WINDOWS, key=KEY) -> DataFrame:
    """One row per station, ts and window label."""
    wide = df.withColumns(rolling_columns(windows, key))
    stats = ("rain_sum", "temp_mean", "temp_std", "wind_mean", "rh_mean")
    rows = F.array(
        *[F.struct(F.lit(label).alias("window"), *[F.col(f"{s}_{label}").alias(s) for s in stats]) for label in windows]
    )
    return wide.select("station_id", "ts", F.inline(rows))


# ---------------------------------------------------------------- clear sky

def clearsky_envelope(
    readings: DataFrame,
    splits: Splits = DEFAULT_SPLITS,
    percentile: float = 0.95,
    min_solar: float = 0.01,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """High percentile of training solar above `min_solar` per station, hour
    and month.  The exact percentile keeps a count per distinct value of each
    group; `approximate` uses a bounded sketch instead, for long histories."""
    train = readings.where((F.col("ts") < X.station_time(splits.train_end)) & (F.col("solar_kw") > min_solar))
    stat = (
        F.percentile_approx("solar_kw", percentile, accuracy)
        if approximate
        else F.percentile("solar_kw", F.lit(percentile))
    )
    return (
        train.groupBy("station_id", F.hour("ts").alias("hour"), F.month("ts").alias("month"))
        .agg(stat.alias("envelope"), F.count(F.lit(1)).alias("n_rows"))
    )


def add_kt(readings: DataFrame, envelope: DataFrame, floor: float = 0.01, cap: float = 1.5,
           keep_envelope: bool = False) -> DataFrame:
    """Clear-sky solar and the clear-sky index kt = solar / clear-sky, clipped.
    With `keep_envelope` the raw (nullable) envelope stays as `envelope`."""
    env = envelope.select(
        F.col("station_id").alias("_sid"), F.col("hour").alias("_h"), F.col("month").alias("_m"),
        F.col("envelope").alias("_env"),
    )
    keyed = readings.withColumns({"_sid": F.col("station_id"), "_h": F.hour("ts"), "_m": F.month("ts")})
    joined = keyed.join(env, ["_sid", "_h", "_m"], "left").drop("_sid")
    clearsky = F.greatest(F.coalesce(F.col("_env"), F.lit(floor)), F.lit(floor))
    out = joined.withColumn("clearsky", clearsky).withColumn("kt", X.clip(F.col("solar_kw") / F.col("clearsky"), 0.0, cap))
    if keep_envelope:
        out = out.withColumnRenamed("_env", "envelope")
    return out.drop("_env", "_h", "_m")


def add_kt_dynamics(df: DataFrame, key=KEY) -> DataFrame:
    """kt change over 1, 2 and 4 rows and its spread over 4 and 12 rows."""
    w = station_window(key)
    return df.withColumns(
        {
            "ramp_15m": F.col("kt") - F.lag("kt", 1).over(w),
            "ramp_30m": F.col("kt") - F.lag("kt", 2).over(w),
            "ramp_1h": F.col("kt") - F.lag("kt", 4).over(w),
            "std_1h": F.stddev_samp("kt").over(trailing(4, key)),
            "std_3h": F.stddev_samp("kt").over(trailing(12, key)),
        }
    )


def kt_features(readings: DataFrame, splits: Splits = DEFAULT_SPLITS, keep_envelope: bool = False) -> DataFrame:
    """Readings with clearsky, kt, ramps and spreads; the envelope is fitted on
    the same readings' training rows.  It is stored: Spark then knows that it is
    small and doesn't shuffle and sort the readings to join it."""
    envelope = stored(clearsky_envelope(readings, splits), "envelope")
    return add_kt_dynamics(add_kt(readings, envelope, keep_envelope=keep_envelope))


def daytime(envelope_col: str = "envelope", ts: str = "ts", threshold: float = 0.01):
    """1 where a clear-sky envelope exists and exceeds `threshold`; without an
    envelope, 1 for hours 6 to 18 inclusive."""
    env = F.col(envelope_col)
    return (
        F.when(env.isNotNull(), (env > threshold).cast("int"))
        .otherwise(F.hour(ts).between(6, 18).cast("int"))
    )
