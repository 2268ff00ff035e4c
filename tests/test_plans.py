"""What the jobs shuffle and how often they look at a line, read from their plans."""

import datetime as dt
import re

from pyspark.sql import functions as F

from cumbre.config import MEASURES
from cumbre.operators.features import kt_features
from cumbre.operators.fill import impute
from cumbre.plans import base, features
from cumbre.sources.logger import parse_measure, with_parsed_time


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_site_rows_are_not_shuffled_again(spark, root):
    assert not re.search(r"windowspecdefinition\(site_id#\d+, ts#\d+ ASC", plan(features.feature_table(spark, root)))


def test_labelled_site_rows_lie_by_month_and_are_not_shuffled_again(spark, root):
    labels = base.grid(spark, root).groupBy("site_id", "ts").agg(F.max(F.when(F.minute("ts") == 15, 1)).alias("event"))
    table = features.feature_matrix(spark, root, labels)
    assert "Exchange" not in plan(table).split("Aggregate")[0]
    found = table.groupBy("event").agg(F.count("*"), F.count_if(F.minute("ts") == 15), F.count_if(F.col("coast_temp_c").isNull())).collect()
    steps = labels.groupBy("event").count().collect()
    assert {r[0]: r[1] for r in found} == {r[0]: r[1] for r in steps}
    assert {r[0]: (r[2] == r[1], r[3]) for r in found} == {1: (True, 0), None: (False, 0)}


def test_clear_sky_envelope_is_known_before_it_is_joined(spark, root):
    assert "percentile" not in plan(kt_features(base.imputed(spark, root)))


def test_stations_are_shuffled_before_they_are_laid_side_by_side(spark, root):
    assert "ENSURE_REQUIREMENTS" not in plan(features.align_stations(spark, root)).split("REPARTITION_BY_COL")[0]


def test_times_and_measures_are_matched_once(spark):
    found = plan(with_parsed_time(spark.range(1).select(F.col("id").cast("string").alias("TIMESTAMP"))).select("ts"))
    assert found.count("regexp_extract") <= 1
    assert found.count("regexp_replace") + found.count("RLIKE") == 1
    assert plan(spark.range(1).select(parse_measure(F.col("id").cast("string")).alias("v"))).count("RLIKE") == 1


def test_all_gaps_are_filled_after_one_sort(spark):
    grid = spark.range(9).select(F.lit("a").alias("station_id"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("ts"),
                                 *[F.when(F.col("id") % 2 == 0, F.rand()).alias(m) for m in MEASURES])
    assert plan(impute(grid)).count("Sort [") == 1


def test_lines_are_cleaned_once_for_a_grid(spark, root):
    assert "logger_rows" not in plan(base.grid(spark, root))
