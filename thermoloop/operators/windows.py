"""The hour-window join of runs to readings.

Spark has no range join. Joining on ``device_id`` alone and filtering on
time would compare every run of a device with all of its readings. Instead
each reading carries its UTC hour ``hb`` and each run is exploded to the hours
its window touches, one or two for the usual window of an hour; the join is
an equi-join on ``(device_id, hb)`` followed by the exact range test. A
reading lies in exactly one hour, so no (run, reading) pair is produced
twice, and one device-hour holds a bounded number of readings however large
the device is.

The join output is always hash-partitioned by ``(device_id, hb)``, so the
per-run de-duplication and aggregation that follow need no shuffle of their
own. The number of partitions grows with the readings, which bounds the memory
of a task. The run hours are few beside the readings: each task keeps its own
in a hash table and lets the readings pass, so that none are sorted. Two
physical strategies give that layout:

* few runs (an hourly batch): the run hours are counted, and when the count
  is within ``BROADCAST_RUN_HOURS`` they are broadcast; readings are filtered
  against them where they are scanned and only matching readings are
  shuffled;
* many runs (a backfill): readings are shuffled by ``(device_id, hb)`` and
  the run hours are shuffled to the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoloop.functions import epoch_s
from thermoloop.schemas import BOILER_SENSOR, HOUR_S, RUN_KEY, TEMPERATURE_SENSOR, WINDOW_S
from thermoloop.sources.readings import READINGS_PER_HOUR, READINGS_PER_TASK, latest_landing, spread, tasks_for

WINDOW_SENSORS = [TEMPERATURE_SENSOR, BOILER_SENSOR]

# Largest number of run-hour rows broadcast to every executor: about 80 bytes
# each, so at most ~16 MB. An hourly batch of a large fleet fits; a backfill
# of all runs takes the shuffle join.
BROADCAST_RUN_HOURS = 200_000


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run key (copies of a run are identical rows)."""
    return runs.dropDuplicates(RUN_KEY)


def run_hours(runs: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Runs with ``s`` (start epoch seconds) and one row per hour ``hb`` their window touches."""
    s = epoch_s("start_ts")
    first = F.floor(s / F.lit(HOUR_S))
    last = F.floor((s + F.lit(window_s - 1)) / F.lit(HOUR_S))
    return runs.withColumn("s", s).withColumn("hb", F.explode(F.sequence(first, last)))


def tag_hours(readings: DataFrame) -> DataFrame:
    """Readings with ``t`` (epoch seconds) and their UTC hour ``hb``."""
    t = epoch_s("ts")
    return readings.withColumn("t", t).withColumn("hb", F.floor(t / F.lit(HOUR_S)))


def join_run_hours(
    hours: DataFrame,
    readings: DataFrame,
    run_cols: list[str],
    reading_cols: list[str],
    cutoff_col: str | None = None,
    window_s: int = WINDOW_S,
) -> DataFrame:
    """Range-join run hours with hour-tagged readings, output hash-partitioned by (device_id, hb).

    ``hours`` comes from ``run_hours`` with the same ``window_s``; ``readings`` from ``tag_hours``.
    ``run_cols`` and ``reading_cols`` are carried to the output (``device_id``,
    ``hb`` and ``s`` always are). With ``cutoff_col`` (a run column), only
    readings with ``loaded_ts`` at or before it match.
    """
    u = hours.select("device_id", "hb", "s", *[c for c in run_cols if c not in ("device_id", "hb", "s")]).alias("u")
    cond = (
        (F.col("r.device_id") == F.col("u.device_id"))
        & (F.col("r.hb") == F.col("u.hb"))
        & (F.col("r.t") >= F.col("u.s"))
        & (F.col("r.t") < F.col("u.s") + F.lit(window_s))
    )
    if cutoff_col:
        cond = cond & (F.col("r.loaded_ts") <= F.col(f"u.{cutoff_col}"))
    out = [F.col("u.device_id").alias("device_id"), F.col("u.hb").alias("hb"), F.col("u.s").alias("s")]
    out += [F.col(f"u.{c}").alias(c) for c in run_cols if c not in ("device_id", "hb", "s")]
    out += [F.col(f"r.{c}").alias(c) for c in reading_cols if c not in ("device_id", "hb")]
    n = hours.count()
    if n <= BROADCAST_RUN_HOURS:
        matched = readings.alias("r").join(F.broadcast(u), cond, "inner").select(*out)
        return spread(matched, n * READINGS_PER_HOUR // READINGS_PER_TASK, "device_id", "hb")
    tasks = tasks_for(readings)
    r = spread(readings, tasks, "device_id", "hb").alias("r")
    return r.join(spread(u, tasks, "device_id", "hb").alias("u").hint("shuffle_hash"), cond, "inner").select(*out)


def run_window_join(runs: DataFrame, readings: DataFrame, sensors: list[str] | None = None) -> DataFrame:
    """Each run with the keyed readings of its device inside its hour window.

    ``runs`` must be distinct by run key; extra run columns are carried
    along. Readings are keyed per run (latest landing per key, non-null
    value); every landing of a key has the same ``ts``, so this equals
    keying the whole store first. A reading inside several overlapping runs
    appears once per run. Adds ``offset_s`` (seconds from start) and the
    kept landing time as ``reading_loaded_ts``.
    """
    sensors = sensors or WINDOW_SENSORS
    extra = [c for c in runs.columns if c not in RUN_KEY and c != "loaded_ts"]
    r = tag_hours(readings.where(F.col("sensor_id").isin(sensors)).select("device_id", "sensor_id", "ts", "suffix", "value", "loaded_ts"))
    joined = join_run_hours(
        run_hours(runs.select(*RUN_KEY, *extra)),
        r,
        RUN_KEY + extra,
        ["sensor_id", "ts", "t", "suffix", "value", "loaded_ts"],
    )
    group = ["device_id", "hb", *RUN_KEY[1:], "s", *extra, "sensor_id", "ts", "t", "suffix"]
    keyed = latest_landing(joined, group).where(F.col("value").isNotNull())
    return keyed.select(
        *RUN_KEY,
        *extra,
        "sensor_id",
        "ts",
        "suffix",
        "value",
        (F.col("t") - F.col("s")).alias("offset_s"),
        F.col("loaded_ts").alias("reading_loaded_ts"),
    )


def window_join_output(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Run-window readings in the published column layout."""
    return run_window_join(distinct_runs(runs).select(*RUN_KEY), readings).select(
        *RUN_KEY, "sensor_id", "ts", "suffix", "value", "offset_s"
    )
