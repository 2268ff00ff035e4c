"""Shared building blocks of the jobs: each reads the input tables under a
folder and returns a lazy DataFrame, so a job's whole plan is optimised at once."""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumbre.config import DEFAULT_POLICY, MEASURES, ImputePolicy
from cumbre.operators.fill import impute
from cumbre.operators.grid import regular_grid
from cumbre.session import stored
from cumbre.sources.logger import clean_lines
from cumbre.sources.tables import read_table


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


def station_pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_pairs")


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Validated readings, one per station and step."""
    return clean_lines(read_table(spark, root, "logger_rows"), stations(spark, root))


def grid(spark: SparkSession, root: str) -> DataFrame:
    """Readings on each site's complete 15-minute grid.  The readings are stored, as the sites' spans and
    the grid's values both need them."""
    return regular_grid(stored(readings(spark, root), "readings"), stations(spark, root))


_filled: ContextVar[dict[tuple, DataFrame] | None] = ContextVar("filled", default=None)


def fills_gaps_once(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For jobs that use the gap-filled readings in several places: they are computed once, stored,
    and read wherever the job or a job that it calls needs them."""
    @functools.wraps(job)
    def run(spark: SparkSession, root: str, *args, **settings) -> DataFrame:
        if _filled.get() is not None:
            return job(spark, root, *args, **settings)
        before = _filled.set({})
        try:
            return job(spark, root, *args, **settings)
        finally:
            _filled.reset(before)
    return run


def imputed(spark: SparkSession, root: str, policy: ImputePolicy = DEFAULT_POLICY, keep_observed: bool = False) -> DataFrame:
    """Gap-filled grid readings, every measure complete.  With `keep_observed`,
    `observed` marks grid steps at which the station delivered a reading."""
    known, key = _filled.get(), (root, repr(policy), keep_observed)
    if known is not None and key in known:
        return known[key]
    g = grid(spark, root)
    if keep_observed:
        g = g.withColumn("observed", F.greatest(*[F.col(m).isNotNull().cast("int") for m in MEASURES]) == 1)
    filled = impute(g, policy, measures=list(MEASURES))
    if known is not None:
        filled = known[key] = stored(filled, "filled")
    return filled


def with_position(df: DataFrame, st: DataFrame) -> DataFrame:
    """Adds each station's transect position (1 coast ... 4 summit)."""
    return df.join(st.select("station_id", "position"), "station_id")
