"""Alert outcomes and late lines on small inputs with results worked out by hand."""

import datetime as dt

from cumbre.operators.audit import alert_outcomes, late_line_impact
from cumbre.sources.tables import LOGGER_SCHEMA, STATIONS_SCHEMA

T0 = dt.datetime(2023, 5, 1)


def test_alerts_are_held_against_the_usual_rate(spark):
    labels = [("a", T0 + dt.timedelta(hours=i), "1h", v) for i, v in enumerate([1, 0, 0, 1, 0, None])]
    labels += [("b", T0, "1h", 0)]
    alerts = [("a", T0 + dt.timedelta(hours=i), 1, "coast_ramp", 0.78) for i in (0, 1, 5)] + [("b", T0, 1, "coast_ramp", 0.78)]
    found = alert_outcomes(
        spark.createDataFrame(alerts, "site_id string, ts timestamp_ntz, rule int, event string, confidence double"),
        spark.createDataFrame(labels, "site_id string, ts timestamp_ntz, horizon string, label int"),
    )
    rows = {r["site_id"]: tuple(r)[5:] for r in found.collect()}
    assert rows == {"a": (2, 1, 0.5, 0.4, 1.25, 0.5), "b": (1, 0, 0.0, 0.0, None, None)}


def line(step, received, rain, temp="20", record=1):
    values = {"site_id": "s", "station_id": "s-1", "network_id": "n", "file_name": "f", "record": record,
              "TIMESTAMP": step.isoformat(), "Rain_mm_Tot": rain, "AirTC_Avg": temp, "received_at": received}
    return tuple(values.get(f.name) for f in LOGGER_SCHEMA)


def test_late_and_corrected_lines_change_a_day(spark):
    night, later = T0 + dt.timedelta(hours=29, minutes=59), T0 + dt.timedelta(hours=30)
    steps = [T0 + dt.timedelta(minutes=15 * i) for i in range(4)]
    lines = [
        line(steps[0], night, "1"), line(steps[0], later, " 1.0 "),  # sent again with the same value
        line(steps[1], night, "2"), line(steps[1], later, "5"),  # corrected
        line(steps[2], night, "NAN", "10"),
        line(steps[3], later, "4", "NAN"),  # added, exactly at the time of the run
        line(T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=9), "1"),  # a day that the run knew nothing of
    ]
    stations = spark.createDataFrame([("s-1", "s", "n", "x", "y", 1, 0.0, 0.0, 4, "A", True)], STATIONS_SCHEMA)
    for some in (lines, lines[::-1]):
        found = late_line_impact(spark.createDataFrame(some, LOGGER_SCHEMA), stations).orderBy("day").collect()
        assert [tuple(r)[3:] for r in found] == [
            (3, 4, 1, 1, 3.0, 10.0, 50 / 3, 50 / 3), (0, 1, 1, 0, 0.0, 1.0, None, 20.0)
        ]
