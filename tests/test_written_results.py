"""What the jobs write beside their result, and the texts and documents of the feed. All values are made up."""

import datetime as dt

from pyspark.sql import functions as F
from sample_data import data_root

from cumbre.functions import expr as X
from cumbre.plans import dispatch, readings, verification
from cumbre.sources.logger import read_partitioned

T0 = dt.datetime(2024, 5, 1)


def rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_readings_and_quarantine_are_written(spark, tmp_path):
    folder = str(tmp_path / "out")
    out = readings.clean_readings(spark, data_root("sf0.001"), folder)
    assert rows(read_partitioned(spark, f"{folder}/readings"), out.columns) == rows(out, out.columns)
    quarantine, rejected = read_partitioned(spark, f"{folder}/quarantine"), readings.rejected_lines(spark, data_root("sf0.001"))
    assert rows(quarantine, rejected.columns) == rows(rejected, rejected.columns) and "site_id" in quarantine.columns
    n = out.count()
    assert readings.clean_readings(spark, data_root("sf0.001"), folder).count() == n  # a rerun replaces


def test_missing_cells_are_reported_per_station(spark, tmp_path):
    folder = str(tmp_path / "out")
    out = readings.impute_readings(spark, data_root("sf0.001"), folder)
    report = {r["station_id"]: (r["missing_before"], r["missing_after"]) for r in spark.read.json(f"{folder}/missing").collect()}
    grid = readings.regular_grid(spark, data_root("sf0.001")).toPandas()
    missing = grid.drop(columns=["site_id", "ts"]).groupby("station_id").apply(lambda x: int(x.isna().sum().sum()))
    assert report == {s: (n, 0) for s, n in missing.items()} and out.count() == len(grid)


def test_lags_and_calibration_are_written(spark, tmp_path):
    lags = dispatch.propagation_lags(spark, data_root("sf0.01"), str(tmp_path / "lags"))
    assert lags.count() == spark.read.json(str(tmp_path / "lags")).count() > 0
    fitted = verification.platt_calibration(spark, data_root("sf0.01"), str(tmp_path / "fit"))
    assert fitted.columns == ["model", "target", "slope", "intercept", "n_val"] and fitted.count() > 0
    assert spark.read.parquet(str(tmp_path / "fit")).where("setting_feature is not null").count() == fitted.count()


def test_texts_for_display(spark):
    df = spark.createDataFrame([(1.005, 0.125, T0), (None, None, None), (float("nan"), 2.0, T0)], "v double, share double, ts timestamp_ntz")
    found = df.select(X.number_text("v", 1), X.percent_text("share"), X.time_text("ts"), X.date_text("ts")).collect()
    assert [tuple(r) for r in found] == [("1.0", "13%", "00:00", "May 1, 2024"), ("--", "--", "", ""), ("--", "200%", "00:00", "May 1, 2024")]
