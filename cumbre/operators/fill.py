"""Gap filling per series: interpolation, forward and backward carry, zero fill.

All operators are windows partitioned by the series key and ordered by time,
so Spark shuffles once by key and sorts within partitions; series of one key
are bounded by the grid (one row per step).  Frames that would reach to the
end of a partition are written as running frames over the reversed order, or
as the next value that is not NULL, which keeps every window linear in the
series length.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumbre.config import DEFAULT_POLICY, ImputePolicy

KEY = ("station_id",)


def _w(key: Sequence[str], order: str, descending: bool = False):
    o = F.col(order).desc() if descending else F.col(order).asc()
    return Window.partitionBy(*key).orderBy(o)


def _carry(df: DataFrame, cols: Iterable[str], limit: int | None, key: Sequence[str], order: str, descending: bool) -> DataFrame:
    """The last known value up to each row in the given direction, if at most `limit` rows away. The value
    runs along with its row number, so the cost of a row doesn't depend on the limit."""
    cols = list(cols)
    running = _w(key, order, descending).rowsBetween(Window.unboundedPreceding, 0)
    if limit is None:
        return df.withColumns({c: F.last(c, ignorenulls=True).over(running) for c in cols})
    known = {f"_at_{c}": F.last(F.when(F.col(c).isNotNull(), F.col("_pos")), ignorenulls=True).over(running) for c in cols}
    found = df.withColumn("_pos", F.row_number().over(_w(key, order, descending)))
    found = found.withColumns(known | {f"_last_{c}": F.last(c, ignorenulls=True).over(running) for c in cols})
    found = found.withColumns({c: F.when(F.col("_pos") - F.col(f"_at_{c}") <= limit, F.col(f"_last_{c}")) for c in cols})
    return found.select(*df.columns)


def forward_fill(df: DataFrame, cols: Iterable[str], limit: int | None = None, key=KEY, order: str = "ts") -> DataFrame:
    """Latest known value among the previous `limit` rows and this one."""
    return _carry(df, cols, limit, key, order, descending=False)


def backward_fill(df: DataFrame, cols: Iterable[str], limit: int = 96, key=KEY, order: str = "ts") -> DataFrame:
    """Earliest known value among this row and the next `limit` rows."""
    return _carry(df, cols, limit, key, order, descending=True)


def zero_fill_with_indicator(df: DataFrame, c: str = "rain_mm", flag: str = "rain_missing") -> DataFrame:
    """`flag` = 1 where `c` is NULL, then NULL becomes 0."""
    return df.withColumn(flag, F.col(c).isNull().cast("int")).withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))


def _with_gap_ends(df: DataFrame, cols: Iterable[str], key: Sequence[str], order: str) -> DataFrame:
    """Adds each row's number `_pos`, and for every column `_prev_` and `_next_`: the number, value and time of
    the last known value up to the row and of the first one after it.  Both come from one ascending sort."""
    def known(c):
        return F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v"), F.col(order).alias("t")))

    running = _w(key, order).rowsBetween(Window.unboundedPreceding, 0)
    series = f"partition by {', '.join(f'`{k}`' for k in key)} order by `{order}`"
    found = df.withColumn("_pos", F.row_number().over(_w(key, order))).withColumns({f"_known_{c}": known(c) for c in cols})
    ends = {f"_prev_{c}": F.last(f"_known_{c}", ignorenulls=True).over(running) for c in cols}
    return found.withColumns(ends | {f"_next_{c}": F.expr(f"lead(`_known_{c}`) ignore nulls over ({series})") for c in cols})


def interpolate(
    df: DataFrame,
    cols: Iterable[str],
    limit: int,
    key=KEY,
    order: str = "ts",
    by_time: bool = False,
) -> DataFrame:
    """Fill the first `limit` rows of every gap on the line between the gap's
    two ends (by row position, or by elapsed time when `by_time`).  A trailing
    gap repeats the last value for `limit` rows; a leading gap stays NULL."""
    cols = list(cols)
    filled = {c: _filled(c, [("time" if by_time else "linear", limit)], order) for c in cols}
    return _with_gap_ends(df, cols, key, order).withColumns(filled).select(*df.columns)


def _filled(c: str, stages: Sequence[tuple[str, int | None]], order: str) -> Column:
    """A column after the stages, each on the result of the one before.  Every stage fills the first rows that
    are still empty in a gap, so the gap's two ends and the limits tell which stage fills a row, and with what."""
    prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
    value, done = prev["v"], 0
    row, gap = F.col("_pos") - prev["p"], nxt["p"] - prev["p"]
    found = F.when(F.col(c).isNotNull(), F.col(c)).when(prev.isNull(), F.lit(None))
    for kind, limit in stages:
        if kind == "ffill":
            if limit is None:
                return found.otherwise(value)
            here = last = value
        elif kind == "linear":
            here, last = (F.when(nxt.isNull(), value).otherwise(value + (nxt["v"] - value) * at / (gap - done)) for at in (row - done, F.lit(limit)))
        elif kind == "time":
            span, past = (F.timestamp_diff("SECOND", prev["t"], t).cast("double") for t in (nxt["t"], F.col(order)))
            here = last = F.when(nxt.isNull(), value).otherwise(value + (nxt["v"] - value) * (past / span))
        else:
            raise ValueError(f"unknown fill stage {kind!r}")
        done += limit
        found, value = found.when(row <= done, here), last
    return found


def impute(
    grid: DataFrame,
    policy: ImputePolicy = DEFAULT_POLICY,
    measures: Sequence[str] | None = None,
    key=KEY,
    order: str = "ts",
    rain_col: str = "rain_mm",
) -> DataFrame:
    """The full gap-filling policy: per-measure stages in order, each on the
    previous result, rain zero-filled with an indicator, then a common
    forward carry, backward carry and final constant."""
    if measures is None:
        measures = [c for c in grid.columns if c not in ("site_id", "station_id", "ts")]
    others = [m for m in measures if m != rain_col]
    stages = {m: list(policy.stages.get(m, ())) for m in measures}
    filled = {m: _filled(m, stages[m], order) for m in measures if m == rain_col and stages[m]}
    for m in others:
        nxt = F.col(f"_next_{m}")
        near = F.lit(True) if policy.tail_bfill is None else nxt["p"] - F.col("_pos") <= policy.tail_bfill
        filled[m] = F.coalesce(_filled(m, [*stages[m], ("ffill", policy.tail_ffill)], order), F.when(near, nxt["v"]))
        if policy.final_fill is not None:
            filled[m] = F.coalesce(filled[m], F.lit(float(policy.final_fill)))
    out = _with_gap_ends(grid, filled, key, order).withColumns(filled).select(*grid.columns)
    return zero_fill_with_indicator(out, rain_col) if rain_col in measures else out
