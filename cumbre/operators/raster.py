"""Gridded rain as a long cell table (day, y, x, rain_rate)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0


def describe(grid: DataFrame) -> DataFrame:
    """Dimensions, time range and masked / NaN counts of a raster, one row.
    Rows are first summed up per cell; only the cells, and the days on their own, are counted apart."""
    rate = F.col("rain_rate")
    finite = rate.isNotNull() & ~F.isnan(rate) & (F.abs(rate) != float("inf"))
    cells = grid.groupBy("y", "x").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(rate.isNull()).alias("n_masked"), F.count_if(rate.isNotNull() & F.isnan(rate)).alias("n_nan"),
        F.max(F.when(finite, rate)).alias("max_rate"),
    )
    total = cells.agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        F.count_distinct("y").alias("n_y"), F.count_distinct("x").alias("n_x"),
        F.count_if(F.col("y").isNotNull() & F.col("x").isNotNull()).alias("n_cells"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_rows", "n_masked", "n_nan")],
        F.max("max_rate").alias("max_rate"),
    )
    days = grid.agg(F.count_distinct("day")).scalar()
    return total.select(
        days.alias("n_days"), "first_day", "last_day", "n_y", "n_x", "n_cells", "n_rows", "n_masked", "n_nan", "max_rate"
    )


def cell_time_mean(grid: DataFrame) -> DataFrame:
    """Mean rain per cell in mm/day over its unmasked days."""
    return (
        grid.groupBy("y", "x")
        .agg((F.lit(SECONDS_PER_DAY) * F.avg("rain_rate")).alias("mean_mm_day"), F.count("rain_rate").alias("n_days"))
        .where(F.col("n_days") > 0)
    )


def wettest_cell_series(grid: DataFrame) -> DataFrame:
    """Daily mm/day series of the cell with the highest mean (NaN means as 0,
    ties to the smallest y then x).  The chosen cell is a one-row table."""
    means = cell_time_mean(grid)
    m = F.when(F.isnan("mean_mm_day"), F.lit(0.0)).otherwise(F.col("mean_mm_day"))
    best = means.select("y", "x", m.alias("_m")).orderBy(F.col("_m").desc(), "y", "x").limit(1).select("y", "x")
    return grid.join(F.broadcast(best), ["y", "x"]).select(
        "y", "x", "day", (F.lit(SECONDS_PER_DAY) * F.col("rain_rate")).alias("rain_mm_day")
    )
