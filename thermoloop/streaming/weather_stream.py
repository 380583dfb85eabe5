"""Weather ingest as a stream.

Landed weather documents are read with the file stream source; every
micro-batch is parsed, its rejects are written once under the batch id and
its accepted observations are appended. Every few batches they are merged into
the stored outside temperatures (partitioned by observation month, only
touched months rewritten). The
stream's checkpoint records which files were processed, and every write is
keyed by batch id or idempotent, so a stop and restart at any point gives the
same final table and the same rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermoloop.functions import utc_day
from thermoloop.schemas import OUTDOOR_TEMPS, WEATHER_DOCS
from thermoloop.sources.weather import TEMP_COLUMNS, latest_observations, weather_ingest
from thermoloop.streaming import landings
from thermoloop.streaming.store import merge_partitions, store_exists, write_batch_output

MONTH = "obs_month"


def _with_month(df: DataFrame) -> DataFrame:
    return df.select(*TEMP_COLUMNS).withColumn(MONTH, F.trunc(utc_day("ts"), "MM"))


def init_temperature_store(spark: SparkSession, initial: DataFrame, store_path: str) -> None:
    """Write the starting outside temperatures into a new store (once)."""
    if not store_exists(spark, store_path):
        merge_partitions(spark, _with_month(initial), store_path, f"{store_path}_init_stage", [MONTH], _merge)


def _merge(rows: DataFrame) -> DataFrame:
    return _with_month(latest_observations(rows))


STORE_SCHEMA = T.StructType([*OUTDOOR_TEMPS.fields, T.StructField(MONTH, T.DateType())])


def read_temperature_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store_path).select(*TEMP_COLUMNS)


def fold_temperatures(spark: SparkSession, store_path: str) -> None:
    """Merge the observations landed since the last fold into the store."""

    def merge(rows: DataFrame, last: int) -> None:
        merge_partitions(spark, _with_month(rows), store_path, f"{store_path}-landings/stage/batch={last}", [MONTH], _merge)

    landings.fold(spark, f"{store_path}-landings", OUTDOOR_TEMPS, merge)


def current_temperatures(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored temperatures up to the last batch, those not folded yet included."""
    recent = landings.landed(spark, f"{store_path}-landings", OUTDOOR_TEMPS).select(*TEMP_COLUMNS)
    return latest_observations(read_temperature_store(spark, store_path).unionByName(recent))


def start_weather_stream(
    spark: SparkSession,
    source_path: str,
    store_path: str,
    rejects_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from ``source_path`` (a folder or glob of Parquet documents)."""
    reader = spark.readStream.schema(WEATHER_DOCS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    docs = reader.parquet(source_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        accepted, rejects = weather_ingest(batch)
        write_batch_output(rejects, rejects_path, batch_id)
        landings.land(accepted.select(*TEMP_COLUMNS), f"{store_path}-landings", batch_id)
        if landings.is_turn_to_fold(batch_id):
            fold_temperatures(spark, store_path)

    writer = docs.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_weather_stream(
    spark: SparkSession,
    source_path: str,
    initial: DataFrame,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landed document (starting from ``initial``) and return the stored table."""
    out = out_dir.rstrip("/")
    init_temperature_store(spark, initial, f"{out}/outdoor_temps")
    q = start_weather_stream(
        spark, source_path, f"{out}/outdoor_temps", f"{out}/rejects", f"{out}/checkpoint", max_files_per_trigger
    )
    q.awaitTermination()
    fold_temperatures(spark, f"{out}/outdoor_temps")
    return read_temperature_store(spark, f"{out}/outdoor_temps")
