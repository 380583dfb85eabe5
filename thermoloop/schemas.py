"""Table schemas, key columns and the constants of the heating model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Sensor ids, matched exactly (case and white space matter).
TEMPERATURE_SENSOR = "ti0A0001"
BOILER_SENSOR = "bs0B0002"

# Boiler state codes: 1 is on, anything else is off, 2 is also overflow.
BOILER_ON = 1
BOILER_OVERFLOW = 2

HOUR_S = 3600  # readings and runs meet by the hour, however long a window is

# Scoring constants.
WINDOW_S = 3600  # a run is scored from the hour that starts at start_ts
MIN_AGE_S = 3600  # a queued run is due once it is strictly older than this
SET_POINT_SCALE = 10  # target reading = set_temp * 10


@dataclass(frozen=True)
class CostRules:
    """From which readings a run is scored, and what each part of it costs."""

    per_start: int = 600
    per_on_second: int = 2
    per_peak_unit: int = 150  # hundredths of a degree between peak and target
    overflow: int = 3600  # once, if the boiler ever came out of overflow straight into on
    miss_charge_s: int = 4200  # time to target if it is never reached
    window_s: int = WINDOW_S
    set_point_scale: int = SET_POINT_SCALE


# Retraining constants.
KMEANS_K = 10
KMEANS_MAX_ITER = 200
KMEANS_SEED = 42
FALLBACK_MARGIN = 10

# Scoring runs at minute 5 of every hour.
SCORE_TICK_OFFSET_S = 300

# Legacy store row keys put time first as 9999999999 minus epoch seconds.
REV_BASE = 9999999999

RUN_KEY = ["device_id", "start_ts", "version_ts", "slot"]
SCENARIO_KEY = ["device_id", "version_ts", "slot"]
READING_KEY = ["device_id", "sensor_id", "ts", "suffix"]

SENSOR_READINGS = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("suffix", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("loaded_ts", T.TimestampType()),
    ]
)

HEATING_RUNS = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("version_ts", T.TimestampType()),
        T.StructField("slot", T.StringType()),
        T.StructField("set_temp", T.IntegerType()),
        T.StructField("out_temp_diff", T.IntegerType()),
        T.StructField("temp_diff", T.IntegerType()),
        T.StructField("score", T.LongType()),
        T.StructField("loaded_ts", T.TimestampType()),
    ]
)

SCORE_QUEUE = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("version_ts", T.TimestampType()),
        T.StructField("slot", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("claimed_ts", T.TimestampType()),
    ]
)

PLAN_CATALOG = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("version_ts", T.TimestampType()),
        T.StructField("slot", T.StringType()),
        T.StructField("group_id", T.IntegerType()),
        T.StructField("score", T.LongType()),
        T.StructField("out_temp_diff", T.IntegerType()),
        T.StructField("temp_diff", T.IntegerType()),
        T.StructField("steps", T.ArrayType(T.StringType())),
    ]
)

WEATHER_DOCS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("fetched_ts", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

OUTDOOR_TEMPS = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("temp_centi", T.IntegerType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

KV_CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("cell_ts", T.TimestampType()),
    ]
)

DEVICES = T.StructType([T.StructField("device_id", T.StringType()), T.StructField("city_id", T.LongType())])

TABLES = {
    "sensor_readings": SENSOR_READINGS,
    "heating_runs": HEATING_RUNS,
    "score_queue": SCORE_QUEUE,
    "plan_catalog": PLAN_CATALOG,
    "weather_docs": WEATHER_DOCS,
    "outdoor_temps": OUTDOOR_TEMPS,
    "kv_cells": KV_CELLS,
    "devices": DEVICES,
}
