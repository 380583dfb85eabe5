"""Archiving old readings: hourly summaries replace them in the reading store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoloop.functions import as_utc, epoch_s, hour_bucket
from thermoloop.schemas import WINDOW_S
from thermoloop.sources.readings import STORE_ORDER, STORE_PARTITIONS, read_store, record_shard_count, spread, store_shard_count, tasks_for
from thermoloop.sources.tables import fresh_path, write_snapshot
from thermoloop.streaming.store import complete_stage


def hourly_summaries(readings: DataFrame) -> DataFrame:
    """Count, least, greatest and total value of keyed readings per device, sensor and UTC hour."""
    hour = F.timestamp_seconds(hour_bucket("ts") * WINDOW_S).alias("hour_ts")
    value = [F.count("value").alias("value_count"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.sum("value").alias("value_sum")]
    return readings.groupBy("device_id", "sensor_id", hour).agg(F.count("*").alias("readings"), *value)


def in_queued_hours(readings: DataFrame, queue: DataFrame) -> DataFrame:
    """Readings that lie in the hour of any queued run of their device."""
    start = epoch_s("start_ts")
    hours = F.explode(F.array(F.floor(start / WINDOW_S), F.floor((start + WINDOW_S - 1) / WINDOW_S))).alias("hour")
    queued = queue.select(F.col("device_id").alias("run_device"), start.alias("start"), hours).distinct()
    offset = epoch_s("ts") - F.col("start")
    inside = (F.col("device_id") == F.col("run_device")) & (hour_bucket("ts") == F.col("hour")) & (offset >= 0) & (offset < WINDOW_S)
    return readings.join(queued.hint("shuffle_hash"), inside, "left_semi")


def archive_readings(spark: SparkSession, store_path: str, queue: DataFrame, out_dir: str, as_of: dt.datetime, keep_days: int = 90) -> tuple[str, str]:
    """Fold readings older than ``keep_days`` into hourly summaries and write a store without them.

    Returns the paths of the summaries and of the reduced store; the store
    at ``store_path`` is left as it is. Old readings in the hour of a queued
    run are summarised and kept, so that its score doesn't change. The
    summaries are complete before the store is written, and each is written
    once for a cutoff: a repeated job finds the finished ones and keeps them.
    """
    cutoff = as_utc(as_of) - dt.timedelta(days=keep_days)
    store = read_store(spark, store_path, keep_partitions=True)
    day = F.lit(cutoff.date())
    old = store.where((F.col("day") <= day) & (F.col("ts") < F.lit(cutoff)))
    base = f"{out_dir.rstrip('/')}/{int(cutoff.timestamp())}"

    if complete_stage(spark, f"{base}/summaries") is None:
        write_snapshot(hourly_summaries(old), fresh_path(f"{base}/summaries/attempt"))
    if complete_stage(spark, f"{base}/store") is None:
        kept = store.where((F.col("day") >= day) & (F.col("ts") >= F.lit(cutoff))).unionByName(in_queued_hours(old, queue))
        write_snapshot(spread(kept, tasks_for(store), *STORE_PARTITIONS).sortWithinPartitions(*STORE_PARTITIONS, *STORE_ORDER), fresh_path(f"{base}/store/attempt"), STORE_PARTITIONS)
    reduced = complete_stage(spark, f"{base}/store")
    if store_shard_count(spark, reduced) is None:
        record_shard_count(spark, reduced, store_shard_count(spark, store_path))
    return complete_stage(spark, f"{base}/summaries"), reduced
