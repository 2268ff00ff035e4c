"""Event labels over future horizons, fitted thresholds and training-set helpers.

Future-looking labels use bounded following frames (rows t+1 .. t+h) over
each station's series and are NULL for the last h rows, where the future is
unknown.  Thresholds are small per-site tables fitted on training rows and
joined back by site.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumbre.config import (
    ACCUMULATION_HORIZONS,
    DEFAULT_SPLITS,
    DEFAULT_THRESHOLDS,
    MEASURES,
    RAMP_HORIZONS,
    SUMMIT,
    Splits,
    Thresholds,
)
from cumbre.functions.expr import station_time
from cumbre.session import stored

KEY = ("station_id",)


def _w(key=KEY):
    return Window.partitionBy(*key).orderBy("ts")


def future_any(event: Column, h: int, key=KEY) -> Column:
    """1 if any of the next h rows has `event`, 0 otherwise; NULL for the last h rows."""
    w = _w(key)
    hit = F.max(F.coalesce(event, F.lit(False)).cast("int")).over(w.rowsBetween(1, h))
    return F.when(F.lead("ts", h).over(w).isNotNull(), hit)


def future_sum(c: str, h: int, key=KEY) -> Column:
    w = _w(key)
    return F.when(F.lead("ts", h).over(w).isNotNull(), F.sum(c).over(w.rowsBetween(1, h)))


def long_by_horizon(df: DataFrame, keep: list[str], columns: Mapping[str, Column], value: str) -> DataFrame:
    """Computes one column per horizon, then one row per horizon."""
    wide = df.withColumns({f"_h_{k}": c for k, c in columns.items()})
    arr = F.array(*[F.struct(F.lit(k).alias("horizon"), F.col(f"_h_{k}").alias(value)) for k in columns])
    return wide.withColumn("_hz", arr).select(*keep, F.inline("_hz"))


def solar_ramp_labels(kt_rows: DataFrame, horizons=RAMP_HORIZONS, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Whether a kt drop below the ramp threshold happens within each horizon.
    `kt_rows` needs ramp_15m and position."""
    event = F.col("ramp_15m") < t.kt_ramp
    cols = {k: future_any(event, h) for k, h in horizons.items()}
    out = long_by_horizon(kt_rows, ["site_id", "station_id", "ts", "position"], cols, "label")
    return out.withColumn("is_target", F.col("position") == SUMMIT).drop("position")


def _percentile_interp(c: Column, p) -> Column:
    return F.percentile(c, F.lit(p) if not isinstance(p, Column) else p)


def heavy_rain_threshold(rows: DataFrame, splits: Splits = DEFAULT_SPLITS, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per site: the percentile of wet training steps at the summit (NULL and
    n_wet 0 without any).  One aggregate over the summit rows of all sites."""
    wet = (F.col("ts") < station_time(splits.train_end)) & (F.col("rain_mm") > 0)
    summit = rows.where(F.col("position") == SUMMIT)
    return summit.groupBy("site_id").agg(
        F.percentile(F.when(wet, F.col("rain_mm")), F.lit(t.rain_percentile)).alias("threshold"),
        F.count_if(wet).alias("n_wet"),
    )


def heavy_rain_labels(rows: DataFrame, thresholds: DataFrame, horizons=RAMP_HORIZONS) -> DataFrame:
    """Any single step above the site's threshold within each horizon."""
    joined = rows.join(thresholds.select("site_id", F.col("threshold").alias("_thr")), "site_id", "left")
    event = F.col("rain_mm") > F.col("_thr")
    cols = {k: F.when(F.col("_thr").isNotNull(), future_any(event, h)) for k, h in horizons.items()}
    return long_by_horizon(joined, ["site_id", "station_id", "ts"], cols, "label")


def future_rain_sums(rows: DataFrame, horizons=ACCUMULATION_HORIZONS) -> DataFrame:
    cols = {k: future_sum("rain_mm", h) for k, h in horizons.items()}
    keep = ["site_id", "station_id", "ts"] + (["position"] if "position" in rows.columns else [])
    return long_by_horizon(rows, keep, cols, "future_sum")


def accumulation_thresholds(sums: DataFrame, splits: Splits = DEFAULT_SPLITS, t: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per site and horizon, statistics of wet future totals at the summit in
    training and the heavy-accumulation threshold max(p95, floor)."""
    wet = (F.col("ts") < station_time(splits.train_end)) & (F.col("future_sum") > 0)
    v = F.when(wet, F.col("future_sum"))
    stats = (
        sums.where(F.col("position") == SUMMIT)
        .groupBy("site_id", "horizon")
        .agg(
            F.count_if(wet).alias("n_wet"),
            F.avg(v).alias("mean"),
            F.percentile(v, F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))).alias("_p"),
        )
    )
    floor = F.lit(t.accumulation_floor_mm)
    return stats.select(
        "site_id", "horizon", "n_wet", "mean",
        F.col("_p")[0].alias("median"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"),
        F.coalesce(F.greatest(F.col("_p")[1], floor), floor).alias("threshold"),
    )


def accumulation_labels(sums: DataFrame, thresholds: DataFrame) -> DataFrame:
    thr = thresholds.select("site_id", "horizon", F.col("threshold").alias("_thr"))
    j = sums.join(thr, ["site_id", "horizon"], "left")
    label = F.when(F.col("future_sum").isNotNull(), F.coalesce((F.col("future_sum") >= F.col("_thr")).cast("int"), F.lit(0)))
    return j.select("site_id", "station_id", "ts", "horizon", label.alias("label"))


# ---------------------------------------------------------------- climatology

def smoothed_climatology(rows: DataFrame, splits: Splits = DEFAULT_SPLITS, half_width: int = 7,
                         min_values: int = 5) -> DataFrame:
    """Per station and day of year: training mean and sample deviation of
    temperature, smoothed by a centred mean over neighbouring present days,
    then gaps filled from the next and then the previous day."""
    raw = (
        rows.where(F.col("ts") < station_time(splits.train_end))
        .groupBy("station_id", F.dayofyear("ts").alias("doy"))
        .agg(F.avg("temp_c").alias("_mean"), F.stddev_samp("temp_c").alias("_std"))
    )
    w = Window.partitionBy("station_id").orderBy("doy")
    frame = w.rowsBetween(-half_width, half_width)

    def smooth(c):
        return F.when(F.count(c).over(frame) >= min_values, F.avg(c).over(frame))

    sm = raw.withColumns({"_ms": smooth("_mean"), "_ss": smooth("_std")})
    rev = Window.partitionBy("station_id").orderBy(F.col("doy").desc()).rowsBetween(Window.unboundedPreceding, 0)
    fwd = w.rowsBetween(Window.unboundedPreceding, 0)
    sm = sm.withColumns({"_mb": F.last("_ms", True).over(rev), "_sb": F.last("_ss", True).over(rev)})
    sm = sm.withColumns({"clim_mean": F.last("_mb", True).over(fwd), "clim_std": F.last("_sb", True).over(fwd)})
    return sm.select("station_id", "doy", "clim_mean", "clim_std")


def temperature_anomaly(rows: DataFrame, clim: DataFrame, limit: float = 2.0) -> DataFrame:
    c = clim.select(F.col("station_id").alias("_sid"), F.col("doy").alias("_doy"), "clim_mean", "clim_std")
    j = rows.withColumns({"_sid": F.col("station_id"), "_doy": F.dayofyear("ts")}).join(c, ["_sid", "_doy"], "left")
    dev = F.col("temp_c") - F.col("clim_mean")
    z = F.coalesce(F.when(F.col("clim_std") != 0, F.try_divide(dev, F.col("clim_std"))), F.lit(0.0))
    extreme = F.coalesce((F.abs(dev) > F.col("clim_std") * limit).cast("int"), F.lit(0))
    return j.select("station_id", "ts", z.alias("z"), extreme.alias("extreme"))


# ---------------------------------------------------------------- splits and scaling

def split_column(ts: str = "ts", splits: Splits = DEFAULT_SPLITS) -> Column:
    return (
        F.when(F.col(ts) < station_time(splits.train_end), "train")
        .when(F.col(ts) < station_time(splits.val_end), "val")
        .otherwise("test")
    )


def time_split(rows: DataFrame, splits: Splits = DEFAULT_SPLITS, embargo_hours: int | None = None) -> DataFrame:
    """Adds `split`; with an embargo, drops the first hours of val and test."""
    hours = splits.embargo_hours if embargo_hours is None else embargo_hours
    out = rows.withColumn("split", split_column("ts", splits))
    if hours:
        gap = F.make_dt_interval(F.lit(0), F.lit(hours))
        val_start = station_time(splits.train_end) + gap
        test_start = station_time(splits.val_end) + gap
        keep = ~(((F.col("split") == "val") & (F.col("ts") < val_start)) | ((F.col("split") == "test") & (F.col("ts") < test_start)))
        out = out.where(keep)
    return out


def standardize_long(rows: DataFrame, measures=MEASURES, sample: bool = False, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """z-scores with per-station training statistics, one row per station, ts
    and measure.  The statistics are one row per station, joined before each
    row is turned into one row per measure."""
    dev = F.stddev_samp if sample else F.stddev_pop
    split = rows.select("station_id", "ts", *[F.col(m).cast("double").alias(m) for m in measures], split_column("ts", splits).alias("split"))
    stats = split.where(F.col("split") == "train").groupBy("station_id").agg(
        *[F.avg(m).alias(f"_mu_{m}") for m in measures], *[dev(m).alias(f"_sd_{m}") for m in measures]
    )

    def z_score(m: str) -> Column:
        mu, sd = F.col(f"_mu_{m}"), F.col(f"_sd_{m}")
        z = (F.col(m) - mu) / F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        return F.when(z.isNull() | F.isnan(z) | (F.abs(z) == float("inf")), F.lit(0.0)).otherwise(z)

    scores = F.array(*[F.struct(F.lit(m).alias("measure"), z_score(m).alias("z")) for m in measures])
    wide = split.join(stored(stats, "scaling"), "station_id", "left").withColumn("_z", scores)
    return wide.select("station_id", "ts", "split", F.inline("_z")).select("station_id", "ts", "measure", "split", "z")


def class_weights(labels: DataFrame, cap: float = 20.0) -> DataFrame:
    """Per site and horizon: negatives / max(positives, 1), and the ratio
    capped at `cap` (1 with a single class)."""
    agg = labels.groupBy("site_id", "horizon").agg(
        F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") == 0).alias("n_neg")
    )
    ratio = F.col("n_neg") / F.greatest(F.col("n_pos"), F.lit(1))
    capped = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(1.0)).otherwise(
        F.least(F.col("n_neg") / F.col("n_pos"), F.lit(cap))
    )
    return agg.select("site_id", "horizon", "n_pos", "n_neg", ratio.alias("weight"), capped.alias("weight_capped"))


def label_balance(labels: DataFrame) -> DataFrame:
    """Positive counts and rates per kind, horizon, station and split, plus
    split 'all', in one grouping-sets aggregate."""
    g = labels.groupingSets(
        [["kind", "horizon", "station_id", "split"], ["kind", "horizon", "station_id"]],
        "kind", "horizon", "station_id", "split",
    ).agg(
        F.count("label").alias("n"),
        F.count_if(F.col("label") == 1).alias("n_pos"),
        F.grouping("split").alias("_all"),
    )
    return g.select(
        "kind", "horizon", "station_id",
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
        "n", "n_pos",
        F.when(F.col("n") > 0, F.col("n_pos") / F.col("n")).alias("rate"),
    )


def contingency(forecast: Column, observed: Column) -> list[Column]:
    """tp, fp, fn, tn and the categorical scores, as aggregate columns."""
    tp = F.count_if((forecast == 1) & (observed == 1))
    fp = F.count_if((forecast == 1) & (observed == 0))
    fn = F.count_if((forecast == 0) & (observed == 1))
    tn = F.count_if((forecast == 0) & (observed == 0))
    return [tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn")]


def scores_from_counts(df: DataFrame) -> DataFrame:
    """pod, far, csi and f1 from tp/fp/fn; a zero denominator gives 0."""
    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return df.withColumns(
        {
            "pod": ratio(tp, tp + fn),
            "far": ratio(fp, tp + fp),
            "csi": ratio(tp, tp + fn + fp),
            "f1": ratio(2 * tp, 2 * tp + fp + fn),
        }
    )


def persistence_skill(labels: DataFrame, horizons=RAMP_HORIZONS) -> DataFrame:
    """Skill of repeating the label observed one horizon earlier."""
    w = Window.partitionBy("station_id", "horizon").orderBy("ts")
    earlier = F.coalesce(*[F.when(F.col("horizon") == k, F.lag("label", h).over(w)) for k, h in horizons.items()])
    forecast = labels.withColumn("_fc", earlier)  # pairs with a NULL count nowhere, but keep their site's row
    counts = forecast.groupBy("site_id", "horizon").agg(*contingency(F.col("_fc"), F.col("label")))
    return scores_from_counts(counts)
