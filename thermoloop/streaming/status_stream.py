"""The present value of every sensor, kept up to date as readings arrive.

A reading older than a sensor's present value changes nothing. For all other
sensors of a batch, only the days on which the batch has such readings are
looked at. When the reading that gave the present value is replaced by an
unusable one, and nothing newer is there, the value before it is searched in
the stored readings of just these sensors.

Changes are a log, as a sensor gets a new row with the number of the batch, one
without a value if it has no usable reading left. The log is folded into the table
of values every few batches, and a replayed batch starts from the values of the
batches before it, so a stop at any point neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermoloop.functions import utc_day
from thermoloop.operators.sensor_status import SENSOR, latest_usable
from thermoloop.schemas import SENSOR_READINGS
from thermoloop.session import written
from thermoloop.sources.readings import read_store
from thermoloop.streaming import landings
from thermoloop.streaming.readings_stream import fold_readings, land_readings
from thermoloop.streaming.store import merge_partitions, store_exists

STATUS_LOG = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("version", T.LongType()),
    ]
)
PART, PARTS = "part", 64  # of the table of values, by device
STORED_STATUS = T.StructType([*STATUS_LOG.fields, T.StructField(PART, T.IntegerType())])


def newest_rows(log: DataFrame) -> DataFrame:
    """The row of each sensor that counts by a log."""
    newest = log.groupBy(*SENSOR).agg(F.max_by(F.struct("ts", "value", "version"), "version").alias("newest"))
    return newest.select(*SENSOR, "newest.*").where(F.col("value").isNotNull())


def with_part(log: DataFrame) -> DataFrame:
    return log.select(*STATUS_LOG.names, F.pmod(F.xxhash64("device_id"), F.lit(PARTS)).cast("int").alias(PART))


def stored_status(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The values written so far, or before batch ``before``."""
    log = landings.landed(spark, f"{out}/status-landings", STATUS_LOG, before).select(*STATUS_LOG.names)
    if store_exists(spark, f"{out}/status"):
        log = log.unionByName(spark.read.schema(STORED_STATUS).parquet(f"{out}/status").select(*STATUS_LOG.names))
    return newest_rows(log)


def readings_of(spark: SparkSession, out: str, sensors: DataFrame, days: list | None = None) -> DataFrame:
    """All readings of ``sensors``, or those of some days, whose folders alone are read then."""
    rows = landings.landed(spark, f"{out}/readings-landings", SENSOR_READINGS).withColumn("day", utc_day("ts")).drop("batch_id")
    if store_exists(spark, f"{out}/readings"):
        rows = rows.unionByName(read_store(spark, f"{out}/readings", keep_partitions=True).drop("shard"))
    if days is not None:
        rows = rows.where(F.col("day").isin(days))
    return rows.join(sensors.select(*SENSOR), SENSOR, "left_semi")


def changed_status(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Log rows for the sensors whose value changes with a batch that has been landed."""
    # Tables of sensors are written, so that their size is known and they are sent to the readings and not the other way round.
    before = written(stored_status(spark, out, batch_id).select(*SENSOR, F.col("ts").alias("old_ts"), F.col("value").alias("old_value")), "before")
    news = batch.select(*SENSOR, "ts").join(before, SENSOR, "left").where("old_ts is null or ts >= old_ts")
    replaced = F.bool_or(F.col("ts").eqNullSafe(F.col("old_ts"))).alias("replaced")
    daily = news.groupBy(*SENSOR, "old_ts", "old_value", utc_day("ts").alias("day")).agg(replaced)
    heard = written(daily.groupBy(*SENSOR, "old_ts", "old_value").agg(F.bool_or("replaced").alias("replaced"), F.collect_set("day").alias("days")), "heard")
    days = [r[0] for r in heard.select(F.explode("days")).distinct().collect()]

    found = latest_usable(readings_of(spark, out, heard, days)).withColumnRenamed("now", "found")
    old = F.when(~F.col("replaced") & F.col("old_ts").isNotNull(), F.struct(F.col("old_ts").alias("ts"), F.col("old_value").alias("value")))
    now = written(heard.drop("days").join(found, SENSOR, "left").withColumn("now", F.greatest(old, "found")), "status")
    # What was found on these days is older than the replaced reading: days between may hold a newer one.
    unsure = F.col("replaced") & (F.col("now").isNull() | (F.col("now.ts") < F.col("old_ts")))
    lost = written(now.where(unsure).select(*SENSOR), "lost")
    gone = lost.join(latest_usable(readings_of(spark, out, lost)), SENSOR, "left")
    sure = now.where(~unsure & F.col("now").isNotNull()).select(*SENSOR, "now")
    return sure.unionByName(gone).select(*SENSOR, "now.ts", "now.value", F.lit(batch_id).cast("long").alias("version"))


def fold_status(spark: SparkSession, out: str) -> None:
    """Merge the log since the last fold into the table of values."""

    def merge(rows: DataFrame, last: int) -> None:
        merge_partitions(spark, with_part(rows), f"{out}/status", f"{out}/status-landings/stage/batch={last}", [PART], lambda r: with_part(newest_rows(r)))

    landings.fold(spark, f"{out}/status-landings", STATUS_LOG, merge)


def update_status(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Bring the values under ``out_dir`` up to date with a batch of landed readings."""
    out = out_dir.rstrip("/")
    land_readings(spark, batch, f"{out}/readings", batch_id)
    landings.land(changed_status(spark, batch, out, batch_id), f"{out}/status-landings", batch_id)
    if landings.is_turn_to_fold(batch_id):
        fold_status(spark, out)


def current_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """``device_id``, ``sensor_id``, ``ts`` and ``value`` of every sensor, up to the last batch."""
    return stored_status(spark, out_dir.rstrip("/")).drop("version")


def start_status_stream(
    spark: SparkSession, source_path: str, out_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream from ``source_path`` (a folder or glob of landed readings); ``current_status`` reads its result."""
    reader = spark.readStream.schema(SENSOR_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_path).writeStream.foreachBatch(lambda batch, batch_id: update_status(spark, batch, batch_id, out_dir))
    writer = writer.option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def run_status_stream(spark: SparkSession, source_path: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed reading file and return the present values."""
    start_status_stream(spark, source_path, out_dir, max_files_per_trigger).awaitTermination()
    out = out_dir.rstrip("/")
    fold_readings(spark, f"{out}/readings")
    fold_status(spark, out)
    return current_status(spark, out)
