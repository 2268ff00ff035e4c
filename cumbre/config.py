"""Settings shared by the operators.  Every default can be overridden per call."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

STEP_MINUTES = 15
STEPS_PER_DAY = 24 * 60 // STEP_MINUTES

# The 14 canonical measures of a reading, in table order.
MEASURES = (
    "rain_mm",
    "temp_c",
    "rh_avg",
    "rh_max",
    "rh_min",
    "solar_kw",
    "net_rad_wm2",
    "wind_speed_ms",
    "wind_dir",
    "soil_moisture_1",
    "soil_moisture_2",
    "soil_moisture_3",
    "leaf_wetness",
    "leaf_wet_minutes",
)

# Logger header for each measure.  Soil moisture depends on the station's
# header layout: layout B writes the *_Avg headers, every other layout the bare ones.
RAW_HEADER = {
    "rain_mm": "Rain_mm_Tot",
    "temp_c": "AirTC_Avg",
    "rh_avg": "RH_Avg",
    "rh_max": "RH_Max",
    "rh_min": "RH_Min",
    "solar_kw": "SlrkW_Avg",
    "net_rad_wm2": "NR_Wm2_Avg",
    "wind_speed_ms": "WS_ms_Avg",
    "wind_dir": "WindDir",
    "leaf_wetness": "LWmV_Avg",
    "leaf_wet_minutes": "LWMWet_Tot",
}
SOIL_HEADERS_LAYOUT_B = ("VW_Avg", "VW_2_Avg", "VW_3_Avg")
SOIL_HEADERS_OTHER = ("VW", "VW_2", "VW_3")

# Text values a logger writes for "no value" besides NULL and unparseable text.
MISSING_SENTINEL = -7999.0

# Transect positions.
COAST, MID, HIGHLAND, SUMMIT = 1, 2, 3, 4


@dataclass(frozen=True)
class Splits:
    """Chronological train / validation / test boundaries."""

    train_end: dt.datetime = dt.datetime(2023, 1, 1)
    val_end: dt.datetime = dt.datetime(2024, 7, 1)
    embargo_hours: int = 0


@dataclass(frozen=True)
class Thresholds:
    kt_ramp: float = -0.3
    rain_percentile: float = 0.95
    rdi_green: float = 1.0
    rdi_yellow: float = 0.6
    lapse_rate_c_per_km: float = 6.5
    inversion_feature: float = 1.0
    inversion_alert: float = 1.5
    rh_gradient_alert: float = 20.0
    accumulation_floor_mm: float = 2.0


@dataclass(frozen=True)
class PowerSystem:
    turbines: int = 3
    turbine_kw: float = 800.0
    cut_in_ms: float = 3.0
    rated_ms: float = 12.0
    demand_kw: float = 800.0

    @property
    def wind_capacity_kw(self) -> float:
        return self.turbines * self.turbine_kw


# Label horizons in 15-minute rows.
RAMP_HORIZONS = {"1h": 4, "3h": 12, "6h": 24, "12h": 48}
ACCUMULATION_HORIZONS = {"3h": 12, "6h": 24, "12h": 48}
ROLLING_WINDOWS = {"1h": 4, "3h": 12, "6h": 24}


@dataclass(frozen=True)
class ImputePolicy:
    """Gap-filling stages per measure, applied in order, then a common tail.

    Each stage is (kind, limit): kind is "linear" or "ffill"; limit None means
    unlimited.  Rain is zero-filled with an indicator instead.
    """

    stages: dict = field(
        default_factory=lambda: {
            **{m: (("linear", 24),) for m in (
                "temp_c", "rh_avg", "rh_max", "rh_min", "solar_kw", "net_rad_wm2",
                "soil_moisture_1", "soil_moisture_2", "soil_moisture_3")},
            "wind_speed_ms": (("ffill", 2), ("linear", 8)),
            "wind_dir": (("ffill", None),),
            "leaf_wetness": (("ffill", 8),),
            "leaf_wet_minutes": (("ffill", 8),),
        }
    )
    tail_ffill: int = 96
    tail_bfill: int = 96
    final_fill: float | None = 0.0


DEFAULT_SPLITS = Splits()
DEFAULT_THRESHOLDS = Thresholds()
DEFAULT_POWER = PowerSystem()
DEFAULT_POLICY = ImputePolicy()
