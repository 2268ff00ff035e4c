"""Explicit schemas of the input tables and a reader that applies them.

Reading with a fixed schema keeps every job independent of what a writer
happened to infer, and lets Parquet prune to the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SENSOR_COLUMNS = (
    "Rain_mm_Tot", "AirTC_Avg", "RH_Avg", "RH_Max", "RH_Min", "SlrkW_Avg", "NR_Wm2_Avg",
    "WS_ms_Avg", "WindDir", "VW", "VW_2", "VW_3", "VW_Avg", "VW_2_Avg", "VW_3_Avg",
    "LWmV_Avg", "LWMWet_Tot",
)

LOGGER_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("network_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("record", T.LongType()),
        T.StructField("TIMESTAMP", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in RAW_SENSOR_COLUMNS],
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("remarks", T.StringType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("network_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("elevation_m", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("header_layout", T.StringType()),
        T.StructField("has_net_radiation", T.BooleanType()),
    ]
)

STATION_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("station_a", T.StringType()),
        T.StructField("station_b", T.StringType()),
        T.StructField("distance_km", T.DoubleType()),
    ]
)

PREDICTORS_TYPE = T.StructType(
    [
        T.StructField("indice_claridad", T.DoubleType()),
        T.StructField("temperatura_actual", T.DoubleType()),
        T.StructField("humedad", T.DoubleType()),
        T.StructField("nubosidad", T.DoubleType()),
        T.StructField("presion_atmosferica", T.DoubleType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("fecha", T.StringType()),
        T.StructField("variables_predictoras", PREDICTORS_TYPE),
        T.StructField(
            "historico",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("timestamp", T.LongType()),
                        T.StructField("radiacion", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField("predicciones", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

RAIN_GRID_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("rain_rate", T.DoubleType()),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

RNN_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("cell", T.StringType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("tensor", T.StringType()),
        T.StructField("shape", T.ArrayType(T.IntegerType())),
        T.StructField("data", T.ArrayType(T.FloatType())),
    ]
)

TREE_IMPORTANCES_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("lag_index", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
    ]
)

SCHEMAS = {
    "logger_rows": LOGGER_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "station_pairs": STATION_PAIRS_SCHEMA,
    "radiation_feed": FEED_SCHEMA,
    "rain_grid": RAIN_GRID_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "rnn_weights": RNN_WEIGHTS_SCHEMA,
    "tree_importances": TREE_IMPORTANCES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from the folder `root` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
