"""Raw logger lines -> validated readings, and the lines that cannot become one.

A line is identified by station and parsed time.  When several lines describe
the same station and step, the one delivered last wins (latest `received_at`,
then highest logger `record`); remaining ties are broken by the line's text so
that results never depend on input order.  Copies are dropped map-side before
any shuffle: a hot key made of many repeated lines costs one row per map task,
not one row per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cumbre.config import (
    MEASURES,
    MISSING_SENTINEL,
    RAW_HEADER,
    SOIL_HEADERS_LAYOUT_B,
    SOIL_HEADERS_OTHER,
    STEP_MINUTES,
)
from cumbre.sources.tables import RAW_SENSOR_COLUMNS

# A logger's time is written without zero padding, as "6/1/2015 0:15", or in ISO form with seconds and an
# optional fraction, as "2019-12-11T12:45:00.000000".  The pattern takes any other text whole, without its parts.
TIME = (r"(?s)^(?:(\d{{1,2}})/(\d{{1,2}})/(\d{{4}}) (\d{{1,2}}):({minutes})"
        r"|(\d{{4}})-(\d{{2}})-(\d{{2}})T(\d{{2}}):({minutes}):{seconds}|.*)$")
TIME_PARTS = "$3$6-$1$7-$2$8 $4$9:$5$10:00"
ON_GRID = TIME.format(minutes="|".join(f"{m:02}" for m in range(0, 60, STEP_MINUTES)), seconds=r"00(?:\.0+)?")
ANY_TIME = TIME.format(minutes=r"\d{2}", seconds=r"[0-5]\d(?:\.\d+)?")

READING_KEY = ("station_id", "ts")
READING_COLUMNS = ("site_id", "station_id", "ts", *MEASURES)

# The columns that make two raw lines exact repeats of each other.
LINE_COLUMNS = (
    "site_id", "station_id", "network_id", "file_name", "record", "TIMESTAMP",
    *RAW_SENSOR_COLUMNS, "received_at", "remarks",
)
# Order of competing lines of one station and step after received_at and
# record: the time text, the sensor texts and the site break remaining ties
# for readings; the line's other columns extend it to single out one line.
_TIE_BREAK = ("TIMESTAMP", *RAW_SENSOR_COLUMNS, "site_id")
_LINE_TIE_BREAK = (*_TIE_BREAK, "network_id", "file_name", "remarks")


NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_measure(raw: Column) -> Column:
    """Trimmed text as double; NULL for empty, NaN, the -7999 sentinel and non-numbers,
    among them forms that only Java reads as numbers, such as `1.5f` or `Infinity`."""
    text = F.trim(raw)
    return F.nullif(F.when(text.rlike(NUMBER), text.try_cast("double")), F.lit(MISSING_SENTINEL))


def with_parsed_time(lines: DataFrame, raw_col: str = "TIMESTAMP") -> DataFrame:
    """Adds `ts` (timestamp_ntz, NULL unless on the 15-minute grid) and
    `time_status` ('ok', 'bad_time', 'off_grid').  One match reads a time: Spark copies the expression
    of `ts` into every filter on it, so anything that it repeats would be done many times for each line."""
    def minute_of(pattern: str) -> Column:
        return F.regexp_replace(F.trim(F.col(raw_col)), pattern, TIME_PARTS).try_cast("timestamp_ntz")

    status = F.when(F.col("ts").isNotNull(), "ok").when(minute_of(ANY_TIME).isNotNull(), "off_grid").otherwise("bad_time")
    return lines.withColumn("ts", minute_of(ON_GRID)).withColumn("time_status", status)


def winner_struct(fields=_TIE_BREAK) -> Column:
    """Struct whose maximum is the winning line of a station and step."""
    return F.struct(F.col("received_at"), F.col("record"), *[F.col(c) for c in fields])


def newest(rows: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """The row of every station and step that is last by the columns `order`.  Each task keeps only
    its own newest row of a step before the shuffle.  Rows are sorted by time first: comparing times is
    cheap, while the ids of a site's stations differ only in their last letters."""
    latest = Window.partitionBy("ts", "station_id").orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place")


def winning_lines(lines: DataFrame) -> DataFrame:
    """One row per station and step: the winning raw line (as columns) and its
    received_at / record, from lines already carrying `ts`."""
    order = ("received_at", "record", *_TIE_BREAK)
    return newest(lines.where(F.col("ts").isNotNull()).select(*READING_KEY, *order), order)


def measure_values(layout: Column, line: str | None = None) -> dict[str, Column]:
    """Every measure from the raw texts of a line, which are columns or the fields of the struct `line`.
    The soil headers are chosen by the station's header layout."""
    def text(header: str) -> Column:
        return F.col(f"{line}.{header}" if line else header)

    is_b = F.coalesce(layout == "B", F.lit(False))
    cols = {m: parse_measure(text(h)) for m, h in RAW_HEADER.items()}
    for i, (b, other) in enumerate(zip(SOIL_HEADERS_LAYOUT_B, SOIL_HEADERS_OTHER), start=1):
        cols[f"soil_moisture_{i}"] = parse_measure(F.when(is_b, text(b)).otherwise(text(other)))
    return cols


def readings_from_lines(winners: DataFrame, stations: DataFrame, keep_version: bool = False) -> DataFrame:
    """Typed readings from winning raw lines."""
    layout = stations.select("station_id", F.col("header_layout").alias("_layout"))
    joined = winners.join(layout, "station_id", "left")
    cols = measure_values(F.col("_layout"))
    out = [F.col("site_id"), F.col("station_id"), F.col("ts"), *[cols[m].alias(m) for m in MEASURES]]
    if keep_version:
        out += [F.col("received_at"), F.col("record"), F.struct(*[F.col(c) for c in _TIE_BREAK]).alias("tie")]
    return joined.select(*out)


def clean_lines(logger_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """One validated numeric reading per station and 15-minute step."""
    return readings_from_lines(winning_lines(with_parsed_time(logger_rows)), stations)


def repeat_rows(df: DataFrame, count_col: str, key_cols: tuple[str, ...], chunk: int = 4096) -> DataFrame:
    """Each row repeated `count_col` times.  Counts are split into chunks of at
    most `chunk` copies that are hashed over tasks, so no single task
    materialises a huge group of copies."""
    n = F.col(count_col).cast("long")
    last_chunk = F.floor((n - 1) / chunk).cast("long")
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    spread = chunks.withColumn("_size", size).repartition(*[F.col(c) for c in key_cols], F.col("_chunk"))
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size")))).drop(
        "_chunk", "_size", "_i", count_col
    )


def rejected_from_lines(lines: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Lines that cannot become a reading, with reason bad_time, off_grid or
    superseded, and their columns `also`.  Exact repeats appear as often as they occur.
    Only lines that share their station and step with another one are compared."""
    parsed = with_parsed_time(lines)
    out_cols = (*also, "station_id", "record", "TIMESTAMP", "received_at")
    bad = parsed.where(F.col("time_status") != "ok").select(*out_cols, F.col("time_status").alias("reason"))

    ok = parsed.where(F.col("time_status") == "ok")
    shared = ok.groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1").drop("_lines")
    ok = ok.join(shared, list(READING_KEY), "left_semi")
    distinct = ok.groupBy(*LINE_COLUMNS, "ts").agg(F.count(F.lit(1)).alias("_copies"))
    best = distinct.groupBy(*READING_KEY).agg(F.max(winner_struct(_LINE_TIE_BREAK)).alias("_best"))
    marked = distinct.join(best, list(READING_KEY)).withColumn(
        "_n", F.col("_copies") - F.when(winner_struct(_LINE_TIE_BREAK).eqNullSafe(F.col("_best")), 1).otherwise(0)
    )
    superseded = repeat_rows(
        marked.where(F.col("_n") > 0).select(*out_cols, F.col("_n")), "_n", ("station_id", "TIMESTAMP")
    ).withColumn("reason", F.lit("superseded"))
    return bad.unionByName(superseded)


def write_partitioned(df: DataFrame, path: str, time_col: str = "ts", by_month: bool = False) -> None:
    """Write a site-keyed table partitioned by site and year, replacing only
    the partitions present in `df`.  Rows are shuffled on site, year and
    month, so each site-year folder is written by up to twelve tasks.  With
    `by_month`, they lie together in this way already and are not shuffled."""
    rows = df.withColumn("year", F.year(time_col))
    (
        (rows if by_month else rows.repartition("site_id", "year", F.month(time_col)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("site_id", "year")
        .parquet(path)
    )


def read_partitioned(spark, path: str) -> DataFrame:
    """Read a table written by `write_partitioned` back with its original columns."""
    return read_by_site(spark, path).drop("year")


def read_by_site(spark, path: str) -> DataFrame:
    """A table partitioned by site_id, whose ids stay text: Spark would read `0012` as 12."""
    guessed = spark.read.parquet(path).schema
    kinds = [StructField(f.name, StringType() if f.name == "site_id" else f.dataType) for f in guessed]
    return spark.read.schema(StructType(kinds)).parquet(path)
