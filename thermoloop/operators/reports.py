"""Fleet reports over computed run scores and landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoloop.functions import utc_day
from thermoloop.schemas import BOILER_ON, BOILER_SENSOR, READING_KEY, WINDOW_S
from thermoloop.sources.readings import latest_landing

# Relative rank error of the percentile sketch is 1 / accuracy.
PERCENTILE_ACCURACY = 10000


def score_percentiles(scores: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per device: exact run count and approximate p50, p90 and p99 of the non-null scores.

    ``percentile_approx`` keeps a bounded sketch per device and merges
    sketches across partitions, so a device with a large share of the runs
    is summarised without gathering its scores in one place.
    """
    s = scores.where(F.col("score").isNotNull())
    p = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy("device_id").agg(F.count("*").alias("runs"), p.alias("p")).select(
        "device_id",
        F.col("runs").cast("long"),
        F.col("p")[0].cast("long").alias("p50"),
        F.col("p")[1].cast("long").alias("p90"),
        F.col("p")[2].cast("long").alias("p99"),
    )


def daily_device_cost(scores: DataFrame) -> DataFrame:
    """Runs, scored runs, score sum, on time, starts and overflow runs per device and UTC day."""
    return (
        scores.groupBy("device_id", utc_day("start_ts").alias("day"))
        .agg(
            F.count("*").alias("runs"),
            F.count("score").alias("scored_runs"),
            F.sum("score").alias("score_sum"),
            F.sum("on_time").alias("on_time_sum"),
            F.sum("starts").alias("starts_sum"),
            F.count_if(F.col("overflows") > 0).alias("overflow_runs"),
        )
        .select(
            "device_id",
            "day",
            *[F.col(c).cast("long") for c in ["runs", "scored_runs", "score_sum", "on_time_sum", "starts_sum", "overflow_runs"]],
        )
    )


def readings_quality(readings: DataFrame) -> DataFrame:
    """Per device and sensor: rows, exact repeats, replaced keys, null values, late rows, crowded seconds.

    One shuffle by (device_id, sensor_id, ts): the distinct-row, distinct-key
    and per-second aggregates all group by supersets of it and run inside
    that partitioning; only small per-second partials move to the final
    per-sensor aggregate.
    """
    r = readings.select(*READING_KEY, "value", "loaded_ts").repartition("device_id", "sensor_id", "ts")
    rows = r.groupBy(*READING_KEY, "value", "loaded_ts").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.unix_seconds("loaded_ts") - F.unix_seconds("ts") > WINDOW_S).alias("late"),
    )
    keys = rows.groupBy(*READING_KEY).agg(
        F.sum("n").alias("n"), F.count("*").alias("distinct_rows"), F.sum("nulls").alias("nulls"), F.sum("late").alias("late")
    )
    seconds = keys.groupBy("device_id", "sensor_id", "ts").agg(
        F.sum("n").alias("n"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count("*").alias("keys"),
        F.sum("nulls").alias("nulls"),
        F.sum("late").alias("late"),
    )
    return seconds.groupBy("device_id", "sensor_id").agg(
        F.sum("n").cast("long").alias("row_count"),
        (F.sum("n") - F.sum("distinct_rows")).cast("long").alias("exact_repeats"),
        (F.sum("distinct_rows") - F.sum("keys")).cast("long").alias("replaced"),
        F.sum("nulls").cast("long").alias("null_values"),
        F.sum("late").cast("long").alias("late_rows"),
        F.count_if(F.col("keys") > 1).cast("long").alias("crowded_seconds"),
    )


def boiler_duty_cycle(readings: DataFrame) -> DataFrame:
    """Per device and UTC day: seconds with a boiler reading, seconds with the boiler on, and their share of the day.

    A second counts as on when any keyed boiler reading in it is on. The
    readings are hash-partitioned by (device_id, ts) once: the latest-landing
    aggregates and the per-second aggregate run inside that partitioning,
    and only small per-day partials move to the final aggregate.
    """
    b = (
        readings.where(F.col("sensor_id") == BOILER_SENSOR)
        .select(*READING_KEY, "value", "loaded_ts")
        .repartition("device_id", "ts")
    )
    keyed = latest_landing(b, ["device_id", "ts", "sensor_id", "suffix"]).where(F.col("value").isNotNull())
    seconds = keyed.groupBy("device_id", "ts").agg(F.max((F.col("value") == BOILER_ON).cast("int")).alias("on"))
    return (
        seconds.groupBy("device_id", utc_day("ts").alias("day"))
        .agg(F.count("*").alias("boiler_seconds"), F.sum("on").alias("on_seconds"))
        .select(
            "device_id",
            "day",
            F.col("boiler_seconds").cast("long"),
            F.col("on_seconds").cast("long"),
            (F.col("on_seconds") / F.lit(86400.0)).alias("duty_cycle"),
        )
    )
