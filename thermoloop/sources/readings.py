"""The keyed reading store: one row per (device_id, sensor_id, ts, suffix).

Devices land readings more than once: exact repeats, and keys landed again
later, sometimes with another value. The store keeps, for every key, the
value and ``loaded_ts`` of the latest landing; among landings with the same
``loaded_ts`` the greatest value wins and a null value counts lowest. This
rule is associative and idempotent, so loading in any batches, or twice,
gives the same store.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoloop.functions import hour_bucket, utc_day
from thermoloop.schemas import READING_KEY, SENSOR_READINGS
from thermoloop.sources.tables import read_in_parts, write_snapshot

# Store layout: one folder per UTC day and shard, where the shard hashes
# (device_id, hour). A merge rewrites only the folders its batch touches, and
# a device with a large share of the readings still spreads over every
# shard. The shard count is chosen when the store is created, so that one
# day/shard folder holds about ROWS_PER_FOLDER readings, which a single task
# can merge and sort in memory, and is recorded in the store for later merges.
ROWS_PER_FOLDER = 1_000_000
STORE_SHARDS = 4  # for a store created by a stream, whose size is unknown up front
SHARDS_META = "_shards"
STORE_PARTITIONS = ["day", "shard"]
# Inside a folder rows are in this order, so that a scan of one device or sensor reads only the pages that have it.
STORE_ORDER = ["device_id", "sensor_id", "ts"]

# Readings grouped by one task, which takes some hundred bytes for each.
READINGS_PER_TASK = 500_000
READINGS_PER_HOUR = 4_000  # of a device whose boiler is on all the time


def spread(readings: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``readings`` hash-partitioned by ``keys`` over ``tasks`` tasks, or one for each core if that is more.

    The number is given since readings take only a few bytes each in a shuffle:
    partitions merged by that size would hold so many that grouping them fills
    the memory.
    """
    return readings.repartition(max(tasks, readings.sparkSession.sparkContext.defaultParallelism), *keys)


def tasks_for(readings: DataFrame) -> int:
    """The number of tasks for ``spread``, by a count of the readings."""
    return math.ceil(readings.count() / READINGS_PER_TASK)


def latest_landing(df: DataFrame, key: list[str], value: str = "value", loaded: str = "loaded_ts") -> DataFrame:
    """One row per ``key``: the value and time of the latest landing, greatest value on ties.

    Two hash aggregates: the greatest value per (key, landing time), where
    ``max`` skips nulls so a null only wins when it is alone, then the value
    of the greatest landing time. Both keep fixed-width buffers, so Spark
    runs them as hash aggregates; when ``df`` is already partitioned by a
    subset of ``key`` neither needs a shuffle.
    """
    per_landing = df.groupBy(*key, loaded).agg(F.max(value).alias("_v"))
    return per_landing.groupBy(*key).agg(
        F.max_by("_v", loaded).alias(value), F.max(loaded).alias(loaded)
    )


def keyed_readings(readings: DataFrame) -> DataFrame:
    """Collapse landed readings to one row per key (the latest landing wins). Null values are kept."""
    r = readings.select(*READING_KEY, "value", "loaded_ts").repartition(*READING_KEY)
    return latest_landing(r, READING_KEY)


def sensor_range_scan(
    readings: DataFrame, device_id: str, sensor_id: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Keyed readings of one device sensor with ``start <= ts < end``, null values included.

    The device, sensor and time filters are literals, so they reach the
    Parquet scan before the de-duplication.
    """
    r = readings.where(
        (F.col("device_id") == device_id)
        & (F.col("sensor_id") == sensor_id)
        & (F.col("ts") >= F.lit(start))
        & (F.col("ts") < F.lit(end))
    )
    return keyed_readings(r).select(*READING_KEY, "value")


def choose_shards(readings: DataFrame, rows_per_folder: int = ROWS_PER_FOLDER) -> int:
    """Shard count so that a day/shard folder holds about ``rows_per_folder`` readings.

    Sized from the day with most readings, so stray timestamps and quiet days
    change nothing; the result is a single number.
    """
    fullest = readings.groupBy(utc_day("ts").alias("day")).count().agg(F.max("count")).first()[0]
    return max(1, math.ceil((fullest or 0) / rows_per_folder))


def store_shard_count(spark: SparkSession, store_path: str) -> int | None:
    """The shard count recorded in a store, or None when the store has none yet."""
    from thermoloop.streaming.store import store_exists

    meta = f"{store_path.rstrip('/')}/{SHARDS_META}"
    if not store_exists(spark, meta):
        return None
    return int(spark.read.parquet(meta).first()["shards"])


def record_shard_count(spark: SparkSession, store_path: str, shards: int) -> None:
    spark.createDataFrame([(shards,)], "shards int").coalesce(1).write.mode("errorifexists").parquet(
        f"{store_path.rstrip('/')}/{SHARDS_META}"
    )


def with_store_partitions(df: DataFrame, shards: int = STORE_SHARDS) -> DataFrame:
    """Add the store's partition columns: UTC day, and a shard hashed from (device_id, hour)."""
    return df.withColumn("day", utc_day("ts")).withColumn(
        "shard", F.pmod(F.xxhash64(F.col("device_id"), hour_bucket("ts")), F.lit(shards)).cast("int")
    )


def keyed_store_rows(rows: DataFrame) -> DataFrame:
    """Keyed readings of rows that carry the store partitions, computed inside that partitioning.

    Every landing of a key falls in the same day and shard, so grouping by
    (day, shard, key) is the store's rule; after one shuffle by (day, shard)
    neither aggregate moves data again, and each folder is written by one task.
    """
    r = spread(rows.select(*STORE_PARTITIONS, *READING_KEY, "value", "loaded_ts"), tasks_for(rows), *STORE_PARTITIONS)
    return latest_landing(r, STORE_PARTITIONS + READING_KEY).select(*READING_KEY, "value", "loaded_ts", *STORE_PARTITIONS)


def load_readings(spark: SparkSession, readings: DataFrame, store_path: str, shards: int | None = None) -> DataFrame:
    """Write the keyed reading store for ``readings`` at a new ``store_path`` and return it.

    The store is partitioned by UTC day and shard; the shard count is sized
    from the input unless given, and recorded in the store. Loading the same
    input again gives the same rows, and merging batches into the store
    (``merge_into_store``) gives the same store as loading them at once.
    """
    n = shards or choose_shards(readings)
    keyed = keyed_store_rows(with_store_partitions(readings, n))
    write_snapshot(keyed.sortWithinPartitions(*STORE_PARTITIONS, *STORE_ORDER), store_path, STORE_PARTITIONS)
    record_shard_count(spark, store_path, n)
    return read_store(spark, store_path)


STORE_SCHEMA = T.StructType(
    [*SENSOR_READINGS.fields, T.StructField("day", T.DateType()), T.StructField("shard", T.IntegerType())]
)


def read_store(spark: SparkSession, store_path: str, keep_partitions: bool = False) -> DataFrame:
    """The keyed reading store; with ``keep_partitions`` the day/shard columns stay for pruning."""
    store = read_in_parts(spark, store_path, STORE_SCHEMA)
    return store if keep_partitions else store.select(*READING_KEY, "value", "loaded_ts")


def prune_to_range(readings: DataFrame, start_s: int, end_s: int, days: list[int]) -> DataFrame:
    """Readings with ``start_s <= epoch(ts) < end_s`` (epoch seconds) on any of ``days`` (since 1970).

    The bounds become timestamp and date literals, so the filter is pushed
    to the Parquet scan; on the keyed store read with its partition columns
    the matching day folders are selected before any file is opened.
    """
    lo, hi = F.timestamp_seconds(F.lit(start_s)), F.timestamp_seconds(F.lit(end_s))
    day = F.col("day") if "day" in readings.columns else utc_day("ts")
    epoch = dt.date(1970, 1, 1)
    return readings.where((F.col("ts") >= lo) & (F.col("ts") < hi) & day.isin([epoch + dt.timedelta(days=d) for d in days]))


def merge_into_store(
    spark: SparkSession, batch: DataFrame, store_path: str, stage_path: str, shards: int = STORE_SHARDS
) -> None:
    """Merge a batch of landed readings into the store, rewriting only the touched day/shard folders.

    An existing store keeps its recorded shard count; a store created by
    this merge has at least ``shards`` and records the number. It is written
    at once, as it has no rows that a stage would have to protect.
    """
    from thermoloop.streaming.store import merge_partitions, store_exists

    if not store_exists(spark, store_path):
        load_readings(spark, batch, store_path, max(shards, choose_shards(batch)))
        return
    recorded = store_shard_count(spark, store_path)
    n = recorded or max(shards, choose_shards(batch))
    rows = with_store_partitions(batch.select(*READING_KEY, "value", "loaded_ts"), n)
    merge_partitions(spark, rows, store_path, stage_path, STORE_PARTITIONS, keyed_store_rows, STORE_ORDER)
    if recorded is None:
        record_shard_count(spark, store_path, n)
