"""Small inputs with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumbre.operators import fill
from cumbre.operators.labels import persistence_skill, time_split
from cumbre.plans import dispatch, labels
from cumbre.sources.logger import parse_measure, read_partitioned, write_partitioned
from sample_data import data_root


def test_split_does_not_follow_the_session_time_zone(spark):
    rows = spark.createDataFrame([("2022-12-31 20:00:00",), ("2023-01-01 00:00:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("ts"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        found = []
        for name in ("UTC", "America/Guayaquil", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append([r["split"] for r in time_split(rows, embargo_hours=0).orderBy("ts").collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [["train", "val"]] * 3


@pytest.mark.parametrize("text,value", [(" 1.5 ", 1.5), ("-2e3", -2000.0), (".5", 0.5), ("1.5f", None), ("2d", None), ("0x1p3", None), ("inf", None), ("NAN", None), ("-7999", None), ("", None)])
def test_only_plain_numbers_are_numbers(spark, text, value):
    assert spark.createDataFrame([(text,)], "v string").select(parse_measure(F.col("v"))).first()[0] == value


def test_short_series_keep_their_row(spark):
    rows = [("s", "s-1", h, dt.datetime(2023, 1, 1) + dt.timedelta(minutes=15 * i), i % 2) for h in ("1h", "12h") for i in range(10)]
    labels = spark.createDataFrame(rows, "site_id string, station_id string, horizon string, ts timestamp_ntz, label int")
    found = {r["horizon"]: (r["tp"], r["fp"], r["fn"], r["tn"], r["f1"]) for r in persistence_skill(labels).collect()}
    assert found == {"1h": (3, 0, 0, 3, 1.0), "12h": (0, 0, 0, 0, 0.0)}


def test_site_ids_stay_text(spark, tmp_path):
    rows = spark.createDataFrame([("0012", dt.datetime(2023, 1, 1), 1.0)], "site_id string, ts timestamp_ntz, v double")
    write_partitioned(rows, str(tmp_path / "t"))
    assert read_partitioned(spark, str(tmp_path / "t")).first()["site_id"] == "0012"


@pytest.mark.parametrize("job", [dispatch.most_eventful_day, labels.class_weight])
def test_jobs_do_not_follow_the_session_time_zone(spark, job):
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/Guayaquil", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(sorted(map(str, job(spark, data_root("sf0.01")).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] and found[0] == found[1] == found[2]


def test_carries_reach_no_further_than_their_limit(spark):
    rows = spark.createDataFrame([("a", i, 1.0 * i if i in (2, 7) else None) for i in range(10)], "station_id string, ts int, v double")
    forward = [r["v"] for r in fill.forward_fill(rows, ["v"], 2).orderBy("ts").collect()]
    backward = [r["v"] for r in fill.backward_fill(rows, ["v"], 2).orderBy("ts").collect()]
    assert forward == [None, None, 2, 2, 2, None, None, 7, 7, 7]
    assert backward == [2, 2, 2, None, None, 7, 7, 7, None, None]
