"""Checks of the system's own output: what alerts were worth, and what the nightly figures missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumbre.config import MEASURES
from cumbre.sources.logger import READING_KEY, measure_values, winner_struct, with_parsed_time


def alert_outcomes(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per site, rule and horizon: how often an event followed an alert, against how often it happens anyway.

    `labels` has one row per site, step and horizon; steps whose label is NULL count on neither side.
    `lift` is NULL at a site without events, and so is `caught_share`, the part of all steps before an
    event at which the rule gave an alert."""
    known = labels.where(F.col("label").isNotNull()).select("site_id", "ts", "horizon", "label")
    usual = known.groupBy("site_id", "horizon").agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_events"))
    counts = alerts.join(known, ["site_id", "ts"]).groupBy("site_id", "rule", "horizon", "event", "confidence").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.sum("label").alias("n_hits")
    )
    hit_rate, base_rate = F.col("n_hits") / F.col("n_alerts"), F.col("_events") / F.col("_n")
    return counts.join(usual, ["site_id", "horizon"]).select(
        "site_id", "rule", "horizon", "event", "confidence", "n_alerts", "n_hits",
        hit_rate.alias("hit_rate"), base_rate.alias("base_rate"),
        F.when(F.col("_events") > 0, hit_rate / base_rate).alias("lift"),
        F.when(F.col("_events") > 0, F.col("n_hits") / F.col("_events")).alias("caught_share"),
    )


def late_line_impact(lines: DataFrame, stations: DataFrame, run_hour: int = 6) -> DataFrame:
    """Per station and day: the readings, rain and temperature known to the run at `run_hour` of the next
    day, and the same once all lines had arrived.

    One aggregate over the lines finds both the line that won by then and the one that wins in the end.
    `n_added` counts steps without a reading by then, `n_corrected` those with another value in any
    measure since; a line sent again with equal values corrects nothing."""
    parsed = with_parsed_time(lines).where(F.col("ts").isNotNull())
    run = F.timestamp_add("HOUR", F.lit(24 + run_hour), F.date_trunc("day", "ts").cast("timestamp_ntz"))
    won = parsed.groupBy(*READING_KEY).agg(
        F.max(winner_struct()).alias("final"), F.max(F.when(F.col("received_at") < run, winner_struct())).alias("known")
    )
    rows = won.join(stations.select("station_id", F.col("header_layout").alias("_layout")), "station_id", "left")
    final, known = (measure_values(F.col("_layout"), line) for line in ("final", "known"))
    both = rows.select(
        "station_id", F.to_date("ts").alias("day"), F.col("final.site_id").alias("site_id"), F.col("known").isNotNull().alias("in_time"),
        *[final[m].alias(f"final_{m}") for m in MEASURES], *[known[m].alias(f"known_{m}") for m in MEASURES],
    )
    same = F.lit(True)
    for m in MEASURES:
        same &= F.col(f"final_{m}").eqNullSafe(F.col(f"known_{m}"))
    return both.groupBy("station_id", "day").agg(
        F.max("site_id").alias("site_id"),
        F.count_if("in_time").alias("n_known"), F.count(F.lit(1)).alias("n_final"),
        F.count_if(~F.col("in_time")).alias("n_added"), F.count_if(F.col("in_time") & ~same).alias("n_corrected"),
        *[F.coalesce(F.sum(f"{v}_rain_mm"), F.lit(0.0)).alias(f"rain_{v}") for v in ("known", "final")],
        *[F.avg(f"{v}_temp_c").alias(f"temp_{v}") for v in ("known", "final")],
    ).select(
        "site_id", "station_id", "day", "n_known", "n_final", "n_added", "n_corrected",
        "rain_known", "rain_final", "temp_known", "temp_final",
    )
