"""Yearly rates, split embargo, aligned stations, flat windows and envelopes on inputs worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cumbre.operators.features import clearsky_envelope
from cumbre.operators.labels import standardize_long, time_split


def test_embargo_leaves_out_the_start_of_later_splits(spark):
    times = ["2022-12-31 23:45", "2023-01-01 00:00", "2023-01-01 11:45", "2023-01-01 12:00", "2024-07-01 11:45", "2024-07-01 12:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").withColumn("ts", F.to_timestamp_ntz("t", F.lit("yyyy-MM-dd HH:mm")))
    kept = [(r["t"], r["split"]) for r in time_split(rows, embargo_hours=12).orderBy("t").collect()]
    assert kept == [(times[0], "train"), (times[3], "val"), (times[5], "test")]


@pytest.mark.parametrize("approximate", [False, True])
def test_envelope_is_a_high_percentile_of_training_sun(spark, approximate):
    sunny = [("s", dt.datetime(2022, 6, 1 + i, 12), float(i + 1)) for i in range(21)]
    other = [("s", dt.datetime(2022, 6, 1, 12, 15), 0.0), ("s", dt.datetime(2023, 6, 1, 12), 99.0)]
    rows = spark.createDataFrame(sunny + other, "station_id string, ts timestamp_ntz, solar_kw double")
    assert [tuple(r) for r in clearsky_envelope(rows, approximate=approximate).collect()] == [("s", 12, 6, 20.0, 21)]


def test_scaling_learns_from_training_rows_only(spark):
    rows = [("s", dt.datetime(2022, 1, 1), 1.0, 5.0), ("s", dt.datetime(2022, 1, 2), 3.0, 5.0), ("s", dt.datetime(2024, 1, 1), 6.0, 7.0),
            ("new", dt.datetime(2024, 1, 1), 6.0, None)]
    table = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, temp_c double, rain_mm double")
    found = standardize_long(table, ["temp_c", "rain_mm"]).orderBy("station_id", "ts", "measure").collect()
    assert [(r["station_id"], r["measure"], r["split"], r["z"]) for r in found] == [
        ("new", "rain_mm", "val", 0.0), ("new", "temp_c", "val", 0.0),
        ("s", "rain_mm", "train", 0.0), ("s", "temp_c", "train", -1.0), ("s", "rain_mm", "train", 0.0), ("s", "temp_c", "train", 1.0),
        ("s", "rain_mm", "val", 2.0), ("s", "temp_c", "val", 4.0),
    ]
