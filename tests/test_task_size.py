"""How many readings a task holds, which must not grow with the table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from thermoloop.operators import boiler_burns, scoring, windows
from thermoloop.sources import readings as R
from thermoloop.sources.tables import read_table

START = 1_700_006_400  # on the hour


@pytest.fixture
def small_tasks(monkeypatch):
    for module in (R, windows):
        monkeypatch.setattr(module, "READINGS_PER_TASK", 1_000)
    monkeypatch.setattr(windows, "READINGS_PER_HOUR", 60)


def readings_of(spark, devices: int, hours: int = 10, per_hour: int = 60):
    """A boiler reading every minute from each device."""
    minute = F.col("id") % (hours * per_hour)
    ts = F.timestamp_seconds(START + minute * 60)
    device = F.format_string("%08x", F.floor(F.col("id") / (hours * per_hour)))
    return spark.range(devices * hours * per_hour).select(
        device.alias("device_id"),
        F.lit("bs0B0002").alias("sensor_id"),
        ts.alias("ts"),
        F.lit("0000001").alias("suffix"),
        (minute % 2).cast("int").alias("value"),
        ts.alias("loaded_ts"),
    )


def runs_of(readings):
    """A run of each device in each full hour."""
    start = F.date_trunc("hour", "ts")
    return readings.select("device_id", start.alias("start_ts"), start.alias("version_ts"), F.lit("0000001").alias("slot"), F.lit(200).alias("set_temp")).distinct()


def largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("run_hours_sent", [0, 200_000])
def test_scoring_spreads_readings_by_their_number(spark, small_tasks, monkeypatch, run_hours_sent):
    monkeypatch.setattr(windows, "BROADCAST_RUN_HOURS", run_hours_sent)
    readings = readings_of(spark, 100)
    rows = scoring.keyed_window_rows(runs_of(readings), readings)
    assert rows.count() == 60_000
    assert largest_task(rows) < 4_000


def test_burns_spread_readings_by_their_number(spark, small_tasks):
    seconds = boiler_burns.boiler_seconds(readings_of(spark, 100))
    assert seconds.count() == 60_000
    assert largest_task(seconds) < 4_000


def test_a_store_is_merged_in_tasks_of_bounded_size(spark, small_tasks):
    rows = R.keyed_store_rows(R.with_store_partitions(readings_of(spark, 100), 100))
    assert rows.count() == 60_000
    assert largest_task(rows) < 6_000


def test_tasks_read_small_parts_of_files(spark, scratch):
    readings_of(spark, 100).coalesce(1).write.parquet(scratch + "/readings")
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert spark.read.parquet(scratch + "/readings").count() == 60_000


def test_readings_are_read_in_small_parts_in_any_session(spark, scratch):
    # ids and values made up so that they hardly compress and the file is larger than a part
    rows = readings_of(spark, 2_500).withColumn("device_id", F.hex(F.xxhash64("ts", "device_id"))).withColumn("value", F.hash("device_id"))
    rows.coalesce(1).write.option("parquet.block.size", 4 << 20).parquet(scratch + "/sensor_readings.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    readings = read_table(session, scratch, "sensor_readings")
    assert largest_task(readings) < 1_000_000
    assert readings.count() == 1_500_000
    assert readings.sparkSession is session
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "128m"
