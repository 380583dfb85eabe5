"""The keyed reading store fed as a stream.

Landed readings are read with the file stream source. Micro-batches are
appended and, every few batches, merged together into the store by its rule
(latest landing wins, greatest value on ties, null lowest), rewriting only the
day/shard folders they touch. The rule is associative and idempotent, so any
batch split, and a replay after a restart, give the same store as a one-shot
load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermoloop.schemas import SENSOR_READINGS
from thermoloop.sources.readings import keyed_readings, merge_into_store, read_store
from thermoloop.streaming import landings
from thermoloop.streaming.store import store_exists


def fold_readings(spark: SparkSession, store_path: str) -> None:
    """Merge the readings landed since the last fold into the store."""

    def merge(rows: DataFrame, last: int) -> None:
        merge_into_store(spark, rows, store_path, f"{store_path}-landings/stage/batch={last}")

    landings.fold(spark, f"{store_path}-landings", SENSOR_READINGS, merge)


def land_readings(spark: SparkSession, batch: DataFrame, store_path: str, batch_id: int) -> None:
    """Append a batch of landed readings beside the store, and fold all of them when it is their turn."""
    landings.land(batch.select(*SENSOR_READINGS.names), f"{store_path}-landings", batch_id)
    if landings.is_turn_to_fold(batch_id):
        fold_readings(spark, store_path)


def current_readings(spark: SparkSession, store_path: str) -> DataFrame:
    """The keyed readings up to the last batch, those not folded yet included."""
    recent = landings.landed(spark, f"{store_path}-landings", SENSOR_READINGS).drop("batch_id")
    if not store_exists(spark, store_path):
        return keyed_readings(recent)
    return keyed_readings(read_store(spark, store_path).select(*SENSOR_READINGS.names).unionByName(recent))


def start_readings_stream(
    spark: SparkSession,
    source_path: str,
    store_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream into ``store_path``; ``current_readings`` reads the store at any time."""
    reader = spark.readStream.schema(SENSOR_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(source_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        land_readings(spark, batch, store_path, batch_id)

    writer = landed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_readings_stream(
    spark: SparkSession, source_path: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge every landed reading file into a store under ``out_dir`` and return the store."""
    out = out_dir.rstrip("/")
    q = start_readings_stream(spark, source_path, f"{out}/store", f"{out}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    fold_readings(spark, f"{out}/store")
    return read_store(spark, f"{out}/store")
