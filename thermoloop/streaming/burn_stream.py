"""The burns of every boiler, kept up to date as readings arrive.

Each micro-batch is appended to a keyed store of boiler readings. Late,
repeated and replaced readings can lengthen, join, split or remove burns that
were written before, but only near a second that the batch has changed. So
only the burns within ``SILENCE_S`` of such a second are built again, from the
stored readings of just that stretch of time.

The burns are a log: a burn that is built again gets a new row with the number
of its batch, one that no longer exists a row without ``on_seconds``, and the
newest row of each start counts. The log is folded into the table of burns every few
batches. A replayed batch starts from the burns of the batches before it, so a
stop at any point neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermoloop.functions import epoch_s, hour_bucket, utc_day
from thermoloop.operators.boiler_burns import BURN_COLUMNS, SILENCE_S, boiler_seconds, burns_of_seconds
from thermoloop.schemas import BOILER_SENSOR, SENSOR_READINGS
from thermoloop.session import checkpoint
from thermoloop.sources.readings import READINGS_PER_HOUR, READINGS_PER_TASK, prune_to_range, read_store
from thermoloop.streaming import landings
from thermoloop.streaming.readings_stream import fold_readings, land_readings
from thermoloop.streaming.store import merge_partitions, store_exists

MONTH = "start_month"
BURN_LOG = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
        T.StructField("on_seconds", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)
STORED_BURNS = T.StructType([*BURN_LOG.fields, T.StructField(MONTH, T.DateType())])


def newest_rows(log: DataFrame) -> DataFrame:
    """The burns that exist by a log."""
    newest = log.groupBy("device_id", "start_ts").agg(F.max_by(F.struct("end_ts", "on_seconds", "version"), "version").alias("newest"))
    return newest.select("device_id", "start_ts", "newest.*").where(F.col("on_seconds").isNotNull())


def with_month(burns: DataFrame) -> DataFrame:
    return burns.select(*BURN_LOG.names).withColumn(MONTH, F.trunc(utc_day("start_ts"), "MM"))


def stored_burns(spark: SparkSession, out: str, before: int | None = None, between: tuple[int, int] | None = None) -> DataFrame:
    """The burns written so far, or before batch ``before``; with ``between``, at least those that reach into these epoch seconds."""
    log = landings.landed(spark, f"{out}/burns-landings", BURN_LOG, before).select(*BURN_LOG.names)
    if store_exists(spark, f"{out}/burns"):
        stored = spark.read.schema(STORED_BURNS).parquet(f"{out}/burns")
        if between:
            first, last = (F.timestamp_seconds(F.lit(s)) for s in between)
            stored = stored.where((F.col("end_ts") >= first) & (F.col("start_ts") <= last) & (F.col(MONTH) <= F.trunc(utc_day(last), "MM")))
        log = log.unionByName(stored.select(*BURN_LOG.names))
    return newest_rows(log)


def by_hour(stretches: DataFrame) -> DataFrame:
    """``device_id``, ``lo`` and ``hi`` (epoch seconds), once for each hour within ``SILENCE_S`` of the stretch."""
    first, last = (F.floor((F.col(c) + s) / 3600) for c, s in (("lo", -SILENCE_S), ("hi", SILENCE_S)))
    return stretches.withColumn("hour", F.explode(F.sequence(first, last)))


def rebuilt_burns(spark: SparkSession, changed: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Log rows for all burns near ``changed`` (stretches of changed seconds): as they are now, or no longer there."""
    span = changed.agg(F.min("lo"), F.max("hi")).first()
    lo, hi = span[0] - SILENCE_S, span[1] + SILENCE_S
    before = stored_burns(spark, out, batch_id, (lo, hi)).select(*BURN_COLUMNS, epoch_s("start_ts").alias("lo"), epoch_s("end_ts").alias("hi"))
    b, c = by_hour(before).alias("b"), by_hour(changed).alias("c")
    near = (F.col("b.lo") - SILENCE_S <= F.col("c.hi")) & (F.col("b.hi") + SILENCE_S >= F.col("c.lo"))
    same = (F.col("b.device_id") == F.col("c.device_id")) & (F.col("b.hour") == F.col("c.hour"))
    touched = checkpoint(b.join(c, same & near, "left_semi").drop("hour").distinct())

    # On seconds count inside the stretches only, off seconds also around them, where they part two burns.
    stretches = checkpoint(by_hour(touched.select("device_id", "lo", "hi").unionByName(changed)))
    days = [r[0] for r in stretches.select(F.floor(F.col("hour") / 24).cast("int")).distinct().collect()]
    start, end = min(days) * 86400, (max(days) + 1) * 86400
    hours = checkpoint(stretches.select("device_id", "hour").distinct())
    tasks = hours.count() * READINGS_PER_HOUR // READINGS_PER_TASK
    seconds = boiler_seconds(near_readings(spark, out, hours, start, end, days), tasks)
    s, r = seconds.alias("s"), stretches.alias("r")
    margin = F.when(F.col("s.on"), 0).otherwise(SILENCE_S)
    inside = (F.col("s.t") >= F.col("r.lo") - margin) & (F.col("s.t") <= F.col("r.hi") + margin)
    same = (F.col("s.device_id") == F.col("r.device_id")) & (F.col("s.hour") == F.col("r.hour"))
    now = checkpoint(burns_of_seconds(s.join(r.hint("shuffle_hash"), same & inside, "left_semi")))
    gone = touched.join(now, ["device_id", "start_ts"], "left_anti").select("device_id", "start_ts", "end_ts", F.lit(None).cast("long").alias("on_seconds"))
    return now.unionByName(gone).withColumn("version", F.lit(batch_id).cast("long"))


def near_readings(spark: SparkSession, out: str, hours: DataFrame, start: int, end: int, days: list[int]) -> DataFrame:
    """Boiler readings of the given hours of devices, from the day folders that have them and from recent batches."""
    recent = prune_to_range(landings.landed(spark, f"{out}/readings-landings", SENSOR_READINGS).select(*SENSOR_READINGS.names), start, end, days)
    if store_exists(spark, f"{out}/readings"):
        stored = prune_to_range(read_store(spark, f"{out}/readings", keep_partitions=True), start, end, days)
        recent = recent.unionByName(stored.select(*SENSOR_READINGS.names))
    return recent.withColumn("hour", hour_bucket("ts")).join(hours.hint("shuffle_hash"), ["device_id", "hour"], "left_semi")


def fold_burns(spark: SparkSession, out: str) -> None:
    """Merge the log since the last fold into the table of burns."""

    def merge(rows: DataFrame, last: int) -> None:
        merge_partitions(spark, with_month(rows), f"{out}/burns", f"{out}/burns-landings/stage/batch={last}", [MONTH], lambda r: with_month(newest_rows(r)))

    landings.fold(spark, f"{out}/burns-landings", BURN_LOG, merge)


def update_burns(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Bring the burns under ``out_dir`` up to date with a batch of landed readings."""
    out = out_dir.rstrip("/")
    boiler = checkpoint(batch.where(F.col("sensor_id") == BOILER_SENSOR).select(*SENSOR_READINGS.names))
    t = epoch_s("ts")
    changed = checkpoint(boiler.groupBy("device_id", F.floor(t / SILENCE_S).alias("minute")).agg(F.min(t).alias("lo"), F.max(t).alias("hi")).drop("minute"))
    land_readings(spark, boiler, f"{out}/readings", batch_id)
    if not changed.isEmpty():
        landings.land(rebuilt_burns(spark, changed, out, batch_id), f"{out}/burns-landings", batch_id)
    if landings.is_turn_to_fold(batch_id):
        fold_burns(spark, out)


def start_burn_stream(
    spark: SparkSession, source_path: str, out_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream from ``source_path`` (a folder or glob of landed readings); ``current_burns`` reads its result."""
    reader = spark.readStream.schema(SENSOR_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_path).writeStream.foreachBatch(lambda batch, batch_id: update_burns(spark, batch, batch_id, out_dir))
    writer = writer.option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_burns(spark: SparkSession, out_dir: str) -> DataFrame:
    """All burns up to the last batch: ``BURN_COLUMNS``."""
    return stored_burns(spark, out_dir.rstrip("/")).select(*BURN_COLUMNS)


def run_burn_stream(spark: SparkSession, source_path: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed reading file and return the burns."""
    start_burn_stream(spark, source_path, out_dir, max_files_per_trigger).awaitTermination()
    out = out_dir.rstrip("/")
    fold_readings(spark, f"{out}/readings")
    fold_burns(spark, out)
    return current_burns(spark, out)
