"""Jobs from raw logger lines to complete grid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumbre.config import MEASURES
from cumbre.operators import fill
from cumbre.plans import base
from cumbre.session import scratch_path
from cumbre.sources.logger import READING_COLUMNS, read_partitioned, rejected_from_lines, write_partitioned
from cumbre.sources.tables import read_table

SERIES = ("site_id", "station_id", "ts")


def clean_readings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One validated numeric reading per station and step; the newest delivered line wins.

    Below `folder`, the readings are written partitioned by site and year, and the rejected lines
    with their reasons as a quarantine table. A rerun replaces only the partitions that it touches."""
    folder = folder or scratch_path(spark, "clean-readings")
    write_partitioned(base.readings(spark, root), f"{folder}/readings")
    write_partitioned(rejected_from_lines(read_table(spark, root, "logger_rows"), ("site_id",)), f"{folder}/quarantine", "received_at")
    return read_partitioned(spark, f"{folder}/readings").select(*READING_COLUMNS)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that cannot become a reading, with the reason, for follow-up."""
    return rejected_from_lines(read_table(spark, root, "logger_rows"))


def regular_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every station of every site on the site's complete 15-minute grid."""
    return base.grid(spark, root)


def impute_readings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Grid readings after the full gap-filling policy; no measure is NULL.

    Below `folder`, the table is written partitioned by site and year, and the number of missing cells
    per station before and after as JSON."""
    folder = folder or scratch_path(spark, "imputed-readings")
    missing = sum((F.col(m).isNull().cast("int") for m in MEASURES), F.lit(0))
    grid = base.grid(spark, root).withColumn("missing_cells", missing)
    write_partitioned(fill.impute(grid, measures=MEASURES), f"{folder}/readings")
    table = read_partitioned(spark, f"{folder}/readings")
    report = table.groupBy("station_id").agg(F.sum("missing_cells").alias("missing_before"), F.sum(missing).alias("missing_after"))
    report.write.json(f"{folder}/missing")
    return table.select(*READING_COLUMNS, "rain_missing")


def interpolate_linear(spark: SparkSession, root: str, measure: str = "temp_c", limit: int = 24) -> DataFrame:
    """Straight-line fill of the first `limit` rows of each gap of one measure."""
    g = base.grid(spark, root).select(*SERIES, F.col(measure).alias("value"))
    return fill.interpolate(g, ["value"], limit)


def interpolate_time(spark: SparkSession, root: str, measure: str = "temp_c", limit: int = 24) -> DataFrame:
    """Time-weighted fill of gaps of one measure in the irregular readings."""
    r = base.readings(spark, root).select(*SERIES, F.col(measure).alias("value"))
    return fill.interpolate(r, ["value"], limit, by_time=True)


def forward_fill(spark: SparkSession, root: str, measure: str = "wind_dir", limit: int | None = None) -> DataFrame:
    """Carry the last known value of one measure forward up to `limit` rows."""
    g = base.grid(spark, root).select(*SERIES, F.col(measure).alias("value"))
    return fill.forward_fill(g, ["value"], limit)


def backward_fill(spark: SparkSession, root: str, measure: str = "temp_c", limit: int = 96) -> DataFrame:
    """Carry the next known value of one measure backward up to `limit` rows."""
    g = base.grid(spark, root).select(*SERIES, F.col(measure).alias("value"))
    return fill.backward_fill(g, ["value"], limit)


def rain_zero_fill(spark: SparkSession, root: str) -> DataFrame:
    """Rain with missing steps recorded in `rain_missing` and set to 0."""
    g = base.grid(spark, root).select(*SERIES, "rain_mm")
    return fill.zero_fill_with_indicator(g).select(*SERIES, "rain_mm", "rain_missing")
