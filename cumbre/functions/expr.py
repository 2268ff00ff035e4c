"""Column expressions: physics, dispatch rules and display classes.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cumbre.config import DEFAULT_POWER, DEFAULT_THRESHOLDS, PowerSystem, Thresholds


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def station_time(moment) -> Column:
    """A date or time as zone-less station time; a plain literal would move with the session's time zone."""
    return F.lit(str(moment)).cast("timestamp_ntz")


def clip(x: str | Column, lo: float | None, hi: float | None) -> Column:
    """Clamp to [lo, hi], keeping NULL (unlike least/greatest, which skip NULL)."""
    x = col(x)
    out = x
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(float(hi))).otherwise(out)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out)


# ---------------------------------------------------------------- dispatch

def wind_power_kw(speed: str | Column, power: PowerSystem = DEFAULT_POWER) -> Column:
    """Fleet output: 0 below cut-in, full above rated, cubic in between."""
    v = col(speed)
    cap = power.wind_capacity_kw
    span = power.rated_ms - power.cut_in_ms
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(v < power.cut_in_ms, F.lit(0.0))
        .when(v > power.rated_ms, F.lit(cap))
        .otherwise(F.lit(cap) * F.pow((v - power.cut_in_ms) / span, 3))
    )


def dispatch_index(solar_kw: str | Column, wind_kw: str | Column | None, power: PowerSystem = DEFAULT_POWER,
                   floor: float | None = 0.0, cap: float = 2.0) -> Column:
    """Renewable supply over demand: (1000 * solar kW/m2 + wind kW) / demand, clipped."""
    supply = col(solar_kw) * 1000.0
    if wind_kw is not None:
        supply = supply + col(wind_kw)
    return clip(supply / power.demand_kw, floor, cap)


def dispatch_color(rdi: str | Column, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """green above the surplus threshold, yellow above the watch threshold, else red
    (a missing index is red, the safe state)."""
    r = col(rdi)
    return F.when(r > t.rdi_green, "green").when(r > t.rdi_yellow, "yellow").otherwise("red")


def dispatch_state(color: str | Column) -> Column:
    c = col(color)
    return F.when(c == "green", "SURPLUS").when(c == "yellow", "WATCH").otherwise("DEFICIT")


def diesel_mode(color: str | Column) -> Column:
    c = col(color)
    return F.when(c == "green", "off").when(c == "yellow", "standby").otherwise("on")


def grid_status(color: str | Column) -> Column:
    c = col(color)
    return F.when(c == "green", "STABLE").when(c == "red", "DEFICIT").otherwise("WATCH")


def backup_state(color: str | Column) -> Column:
    return F.when(col(color) == "red", "ACTIVE").otherwise("INACTIVE")


# ---------------------------------------------------------------- display text

def number_text(value: str | Column, decimals: int = 1) -> Column:
    """Fixed decimals; `--` for a missing number."""
    c = col(value)
    return F.when(c.isNull() | F.isnan(c), "--").otherwise(F.format_string(f"%.{decimals}f", c.cast("double")))


def percent_text(share: str | Column) -> Column:
    """A share of 1 in whole percent; `--` for a missing one."""
    c = col(share)
    return F.when(c.isNull() | F.isnan(c), "--").otherwise(F.concat(half_up(c * 100).cast("long").cast("string"), F.lit("%")))


def time_text(ts: str | Column) -> Column:
    return F.coalesce(F.date_format(col(ts), "HH:mm"), F.lit(""))


def date_text(ts: str | Column) -> Column:
    """Short month, day and year, such as `Mar 5, 2024`."""
    return F.coalesce(F.date_format(col(ts), "MMM d, yyyy"), F.lit(""))


def solar_kw_from_wm2(wm2: str | Column, panel_kw_per_wm2: float = 0.0008) -> Column:
    return col(wm2) * panel_kw_per_wm2


# ---------------------------------------------------------------- physics

def cyclical_hour(ts: str | Column) -> tuple[Column, Column]:
    h = F.hour(col(ts)) + F.minute(col(ts)) / 60.0
    a = F.lit(2 * math.pi) * h / 24.0
    return F.sin(a), F.cos(a)


def cyclical_doy(ts: str | Column) -> tuple[Column, Column]:
    a = F.lit(2 * math.pi) * F.dayofyear(col(ts)) / 365.25
    return F.sin(a), F.cos(a)


def wind_xy(speed: str | Column, direction_deg: str | Column) -> tuple[Column, Column]:
    r = F.radians(col(direction_deg))
    return col(speed) * F.cos(r), col(speed) * F.sin(r)


def dewpoint(temp_c: str | Column, rh: str | Column, a: float = 17.27, b: float = 237.7, eps: float = 1e-8) -> Column:
    """Magnus dewpoint with humidity clipped to [1, 100]; NULL where a denominator is 0."""
    t = col(temp_c)
    r = clip(rh, 1.0, 100.0)
    g = F.try_divide(t * a, t + b) + F.log(r / 100.0 + eps)
    return F.try_divide(g * b, F.lit(a) - g)


def sky_status(kt: str | Column, clear: float = 0.7, partly: float = 0.4) -> Column:
    k = col(kt)
    return F.when(k > clear, "clear").when(k > partly, "partly_cloudy").otherwise("cloudy")


def ramp_probability(ramp_15m: str | Column) -> Column:
    """Display heuristic: a drop of 0.5 in clear-sky index per step is certain."""
    return clip(col(ramp_15m) * -2.0, 0.0, 1.0)


def rain_probability(rain_mm: str | Column) -> Column:
    """Display heuristic: 2 mm in a step is certain."""
    return clip(col(rain_mm) / 2.0, None, 1.0)


def half_up(x: str | Column) -> Column:
    """Round to the nearest integer, halves up (as floor(x + 0.5))."""
    return F.floor(col(x) + 0.5)
