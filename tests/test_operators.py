"""Boundary cases of the operators on small tables built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cumbre.config import ImputePolicy
from cumbre.functions import expr as X
from cumbre.operators import fill
from cumbre.operators import labels as L
from cumbre.operators import verification as V
from cumbre.sources.logger import parse_measure

T0 = dt.datetime(2022, 3, 1, 0, 0)


def series(spark, values, col="v", station="s1", site="A", step_min=15):
    rows = [(site, station, T0 + dt.timedelta(minutes=step_min * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"site_id string, station_id string, ts timestamp_ntz, {col} double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("ts").collect()]


def test_linear_interpolation_fills_first_rows_of_each_gap(spark):
    df = series(spark, [None, 0, None, None, None, None, 10, None, None, None])
    got = ordered(fill.interpolate(df, ["v"], 2), "v")
    assert got == [None, 0, 2, 4, None, None, 10, 10, 10, None]


def test_wind_speed_policy_carries_then_interpolates(spark):
    df = series(spark, [0, None, None, None, None, 9], col="wind_speed_ms")
    policy = ImputePolicy(stages={"wind_speed_ms": (("ffill", 2), ("linear", 8))}, final_fill=None)
    got = ordered(fill.impute(df, policy, measures=["wind_speed_ms"]), "wind_speed_ms")
    assert got == [0, 0, 0, 3, 6, 9]


def test_time_weighted_interpolation_uses_elapsed_time(spark):
    rows = [("A", "s1", T0, 0.0), ("A", "s1", T0 + dt.timedelta(minutes=15), None), ("A", "s1", T0 + dt.timedelta(minutes=60), 8.0)]
    df = spark.createDataFrame(rows, "site_id string, station_id string, ts timestamp_ntz, v double")
    assert ordered(fill.interpolate(df, ["v"], 24, by_time=True), "v") == [0.0, 2.0, 8.0]


def test_unparseable_values_become_null(spark):
    df = spark.createDataFrame([("1.5",), ("NAN",), ("x",), (" -7999 ",), ("",)], "raw string")
    assert [r[0] for r in df.select(parse_measure(F.col("raw"))).collect()] == [1.5, None, None, None, None]


def test_ramp_label_looks_at_the_next_rows_only(spark):
    df = series(spark, [0, 0, 1, 0, 0, 0], col="ev")
    out = df.withColumn("label", L.future_any(F.col("ev") == 1, 2))
    assert ordered(out, "label") == [1, 1, 0, 0, None, None]


def test_accumulation_threshold_without_wet_rows_is_the_floor(spark):
    df = series(spark, [0, 0, 0], col="future_sum", station="s4").withColumn("position", F.lit(4)).withColumn("horizon", F.lit("3h"))
    row = L.accumulation_thresholds(df).first()
    assert row["threshold"] == 2.0 and row["n_wet"] == 0 and row["p95"] is None


def test_wind_power_curve(spark):
    df = spark.createDataFrame([(v,) for v in (2.9, 3.0, 7.5, 12.0, 30.0)], "v double")
    assert [r[0] for r in df.select(X.wind_power_kw("v")).collect()] == [0.0, 0.0, 300.0, 2400.0, 2400.0]


def test_dispatch_colors_and_missing_index(spark):
    df = spark.createDataFrame([(0.6,), (0.61,), (1.0,), (1.01,), (None,)], "rdi double")
    assert [r[0] for r in df.select(X.dispatch_color("rdi")).collect()] == ["red", "yellow", "yellow", "green", "red"]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (3.0,)], "x double")
    assert [r[0] for r in df.select(X.clip("x", 0.0, 2.0)).collect()] == [None, 0.0, 2.0]


def _pair(spark, a, b):
    rows = [("A", "a", "b", T0 + dt.timedelta(minutes=15 * i), float(x), float(y)) for i, (x, y) in enumerate(zip(a, b))]
    return spark.createDataFrame(rows, "site_id string, station_a string, station_b string, ts timestamp_ntz, a double, b double")


def test_ranked_metrics_on_the_small_example(spark):
    rows = [("m", "t", "test", lab, p) for lab, p in [(1, 0.8), (0, 0.4), (1, 0.35), (0, 0.1)]]
    s = spark.createDataFrame(rows, "model string, target string, split string, label int, prob double")
    assert V.pr_auc(s).first()["pr_auc"] == pytest.approx(0.791667, abs=1e-6)
    assert V.average_precision(s).first()["average_precision"] == pytest.approx(0.833333, abs=1e-6)
    assert V.roc_auc(s).first()["roc_auc"] == pytest.approx(0.75)
    b = V.brier_skill(s).first()
    assert (b["brier"], b["bss"]) == (pytest.approx(0.158125), pytest.approx(0.3675))


def test_ranked_metrics_without_positives(spark):
    s = spark.createDataFrame([("m", "t", "test", 0, 0.3), ("m", "t", "test", 0, 0.2)], "model string, target string, split string, label int, prob double")
    assert V.pr_auc(s).first()["pr_auc"] == 0.0 and V.roc_auc(s).first()["roc_auc"] == 0.0
    assert V.best_f1_threshold(s).count() == 0


def _feed(spark, hist):
    row = Row(entry_id=1, site_id="A", fecha="2024-05-01T12:00:00.000Z",
              variables_predictoras=Row(indice_claridad=None, temperatura_actual=20.0, humedad=50.0, nubosidad=10.0, presion_atmosferica=1010.0),
              historico=[Row(timestamp=t, radiacion=r) for t, r in hist], predicciones={"prediccion_1": 100.0})
    from cumbre.sources.tables import FEED_SCHEMA
    return spark.createDataFrame([row], FEED_SCHEMA)


def _manual_lstm(x, w_ih, w_hh, b_ih, b_hh):
    h = np.zeros(w_hh.shape[1])
    c = np.zeros(w_hh.shape[1])
    for t in range(x.shape[0]):
        g = w_ih @ x[t] + b_ih + w_hh @ h + b_hh
        n = len(h)
        i, f, gg, o = (1 / (1 + np.exp(-g[:n])), 1 / (1 + np.exp(-g[n:2 * n])), np.tanh(g[2 * n:3 * n]), 1 / (1 + np.exp(-g[3 * n:])))
        c = f * c + i * gg
        h = o * np.tanh(c)
    return h


def test_platt_coefficients_are_the_penalised_optimum(spark):
    rng = np.random.default_rng(5)
    p = rng.uniform(0.02, 0.98, size=400)
    y = (rng.uniform(size=400) < p).astype(int)
    s = spark.createDataFrame([("m", "t", int(a), float(b)) for a, b in zip(y, p)], "model string, target string, label int, prob double")
    c = V.platt_fit(s).first()
    x = np.log(p / (1 - p + 1e-9) + 1e-9)
    q = 1 / (1 + np.exp(-(c["slope"] * x + c["intercept"])))
    assert c["slope"] + np.sum((q - y) * x) == pytest.approx(0.0, abs=1e-6)
    assert np.sum(q - y) == pytest.approx(0.0, abs=1e-6)
    assert c["n_val"] == 400


def test_fill_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(2)
    vals = [None if rng.uniform() < 0.3 else float(v) for v in rng.normal(size=200)]
    df = series(spark, vals)
    a = ordered(fill.interpolate(df.repartition(1), ["v"], 5), "v")
    b = ordered(fill.interpolate(df.repartition(7), ["v"], 5), "v")
    assert a == b


@pytest.mark.parametrize("slices", [1, 3, 50])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_equal_a_plain_cumulative_sum(spark, slices, descending):
    from cumbre.operators.scan import running_totals

    rng = np.random.default_rng(7)
    rows = [("a", float(k), int(rng.integers(0, 5)), int(rng.integers(0, 3))) for k in rng.permutation(40)]
    rows += [("b", 0.5, 2, 1), (None, 0.1, 1, 0), (None, 0.9, 3, 4)]
    df = spark.createDataFrame(rows, "g string, k double, x long, y long")
    got = {(r.g, r.k): (r.x_cum, r.y_cum, r.x_total, r.y_total)
           for r in running_totals(df, ["g"], "k", ["x", "y"], descending=descending, slices=slices).collect()}
    assert len(got) == len(rows)
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: r[1], reverse=descending)
        cx = cy = 0
        for _, k, x, y in mine:
            cx, cy = cx + x, cy + y
            assert got[(g, k)][:2] == (cx, cy)
            assert got[(g, k)][2:] == (sum(r[2] for r in mine), sum(r[3] for r in mine))


def test_exact_percentiles_equal_numpy_linear_percentiles(spark):
    from cumbre.operators.scan import exact_percentiles

    rng = np.random.default_rng(3)
    vals = {"a": [float(v) for v in rng.integers(0, 6, 31)], "b": [2.5], "c": [1.0, None, 4.0, 4.0]}
    rows = [(g, v) for g, vs in vals.items() for v in vs]
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r.edges for r in exact_percentiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", qs).collect()}
    for g, vs in vals.items():
        want = np.percentile([v for v in vs if v is not None], [q * 100 for q in qs])
        assert got[g] == pytest.approx(list(want), abs=1e-12)
