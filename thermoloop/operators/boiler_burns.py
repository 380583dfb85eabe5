"""Burns: how long each boiler stays on at a time.

A second of a device is on when one of its boiler readings is 1, and off when
it has readings but none is 1. A burn is a series of on seconds with no off
second between them and each at most ``SILENCE_S`` after the one before.

Burns are found in two steps, so that a device with a large share of all
readings is spread over many tasks: first within each hour of a device, then
the few burns of its hours are joined where they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoloop.functions import epoch_s, from_epoch_s, hour_bucket
from thermoloop.schemas import BOILER_ON, BOILER_SENSOR
from thermoloop.sources.readings import latest_landing, spread, tasks_for

SILENCE_S = 60  # longest time without a reading inside a burn
BURN_COLUMNS = ["device_id", "start_ts", "end_ts", "on_seconds"]


def boiler_seconds(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """``device_id``, ``hour``, ``t`` (epoch seconds) and ``on`` for each second with a boiler reading.

    For each reading the latest landing counts, and nulls don't. The result is
    partitioned by device and hour, over ``tasks`` tasks if the readings are not to be counted.
    """
    boiler = readings.where(F.col("sensor_id") == BOILER_SENSOR)
    hourly = boiler.select("device_id", hour_bucket("ts").alias("hour"), "ts", "suffix", "value", "loaded_ts")
    hourly = spread(hourly, tasks_for(boiler) if tasks is None else tasks, "device_id", "hour")
    keyed = latest_landing(hourly, ["device_id", "hour", "ts", "suffix"]).where(F.col("value").isNotNull())
    return keyed.groupBy("device_id", "hour", epoch_s("ts").alias("t")).agg(F.bool_or(F.col("value") == BOILER_ON).alias("on"))


def burns_of_seconds(seconds: DataFrame) -> DataFrame:
    """The burns made up by ``seconds`` (see ``boiler_seconds``): ``BURN_COLUMNS``."""
    in_hour = Window.partitionBy("device_id", "hour").orderBy("t")
    beside = seconds.withColumns({"before": F.lag("on").over(in_hour), "last": F.lag("t").over(in_hour), "after": F.lead("on").over(in_hour)})
    goes_on = F.coalesce(F.col("before") & (F.col("t") - F.col("last") <= SILENCE_S), F.lit(False))
    numbered = beside.withColumn("part", F.sum((F.col("on") & ~goes_on).cast("int")).over(in_hour)).where("on")
    parts = numbered.groupBy("device_id", "hour", "part").agg(
        F.min("t").alias("start"),
        F.max("t").alias("end"),
        F.count("*").alias("seconds"),
        F.coalesce(F.bool_or(~F.col("before")), F.lit(False)).alias("follows_off"),
        F.coalesce(F.bool_or(~F.col("after")), F.lit(False)).alias("precedes_off"),
    )

    in_order = Window.partitionBy("device_id").orderBy("start")
    near = F.col("start") - F.lag("end").over(in_order) <= SILENCE_S
    joined = F.coalesce(near & ~F.col("follows_off") & ~F.lag("precedes_off").over(in_order), F.lit(False))
    burns = parts.withColumn("joined", joined).withColumn("burn", F.sum((~F.col("joined")).cast("int")).over(in_order))
    whole = burns.groupBy("device_id", "burn").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("seconds").alias("on_seconds"))
    return whole.select("device_id", from_epoch_s("start").alias("start_ts"), from_epoch_s("end").alias("end_ts"), "on_seconds")


def boiler_burns(readings: DataFrame) -> DataFrame:
    """All burns in ``readings``, one row each: first and last on second and the number of on seconds."""
    return burns_of_seconds(boiler_seconds(readings))
