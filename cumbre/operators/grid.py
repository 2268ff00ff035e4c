"""Regular 15-minute grid per site, so row-based windows mean fixed time spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumbre.config import STEP_MINUTES


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def site_spans(readings: DataFrame) -> DataFrame:
    """Earliest and latest reading time of each site over all its stations."""
    return readings.groupBy("site_id").agg(F.min("ts").alias("grid_start"), F.max("ts").alias("grid_end"))


def grid_steps(spans: DataFrame, stations: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """(site_id, station_id, ts) for every listed station and every step of
    its site's span.  Days are generated first and spread over tasks, then
    each day is expanded to its steps, so no task builds a whole series."""
    st = stations.select("site_id", "station_id")
    days = (
        spans.join(st, "site_id")
        .withColumn("_day", F.explode(F.sequence(F.to_date("grid_start"), F.to_date("grid_end"))))
        .repartition(_partitions(spans), "station_id", "_day")
    )
    per_day = 24 * 60 // step_minutes
    steps = days.withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))))
    ts = F.timestamp_add("MINUTE", F.col("_step") * step_minutes, F.col("_day").cast("timestamp_ntz"))
    return (
        steps.withColumn("ts", ts)
        .where(F.col("ts").between(F.col("grid_start"), F.col("grid_end")))
        .select("site_id", "station_id", "ts")
    )


def regular_grid(readings: DataFrame, stations: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Every station of a site on the site's complete grid, with its measures
    where a reading exists and NULL otherwise."""
    grid = grid_steps(site_spans(readings), stations, step_minutes)
    measures = [c for c in readings.columns if c not in ("site_id", "station_id", "ts")]
    values = readings.select("station_id", "ts", *measures)
    return grid.join(values, ["ts", "station_id"], "left").select("site_id", "station_id", "ts", *measures)
