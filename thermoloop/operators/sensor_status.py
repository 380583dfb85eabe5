"""The present value of every sensor: its latest usable reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoloop.session import written
from thermoloop.sources.readings import keyed_readings

SENSOR_ERROR = -9999  # sent by a temperature sensor that can't measure
SENSOR = ["device_id", "sensor_id"]


def latest(ts: str = "ts", value: str = "value") -> Column:
    """Aggregate: the latest time with the highest value there."""
    return F.max(F.struct(F.col(ts).alias("ts"), F.col(value).alias("value")))


def usable() -> Column:
    """Whether a reading has a value that is no error."""
    return F.col("value").isNotNull() & (F.col("value") != SENSOR_ERROR)


def usable_readings(readings: DataFrame) -> DataFrame:
    """Keyed readings with a value that is no error."""
    return keyed_readings(readings).where(usable())


def latest_usable(readings: DataFrame) -> DataFrame:
    """``device_id``, ``sensor_id`` and ``now``: time and value of the latest usable reading, from landed readings.

    Only readings at the last time for which a usable value ever landed are
    keyed. Where all of these were replaced by unusable ones, the sensor's
    other readings are searched.
    """
    last = written(readings.where(usable()).groupBy(*SENSOR).agg(F.max("ts").alias("ts")), "last")
    found = written(usable_readings(readings.join(last, [*SENSOR, "ts"], "left_semi")).groupBy(*SENSOR).agg(latest().alias("now")), "found")
    replaced = written(last.join(found, SENSOR, "left_anti").select(*SENSOR), "replaced")
    return found.unionByName(usable_readings(readings.join(replaced, SENSOR, "left_semi")).groupBy(*SENSOR).agg(latest().alias("now")))


def sensor_status(readings: DataFrame) -> DataFrame:
    """``device_id``, ``sensor_id``, ``ts`` and ``value`` of the latest usable reading; sensors without one have no row."""
    return usable_readings(readings).groupBy(*SENSOR).agg(latest().alias("now")).select(*SENSOR, "now.ts", "now.value")
