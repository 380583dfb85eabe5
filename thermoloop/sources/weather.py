"""Outside temperature from landed weather-service documents.

A document is accepted when its body, trimmed, is a JSON object with an
integer ``dt`` (observation time, epoch seconds) and a numeric ``main.temp``
(Kelvin). The temperature is stored in hundredths of a degree Celsius,
``round((K - 273.15) * 100)`` with halves away from zero. Everything else goes
to a reject output with a reason. The stored table keeps one row per
(city_id, ts), a null city counting as one city; the row with the greatest
``ingest_seq`` wins, so applying the same documents again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoloop.schemas import OUTDOOR_TEMPS
from thermoloop.sources.tables import write_snapshot

# Fields read from a weather document; other fields are ignored.
DOC_SCHEMA = "dt bigint, id bigint, main struct<temp double>"
KELVIN_OFFSET = 273.15
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
TIME_RANGE = (-62135596800, 253402300799)  # epoch seconds of the years 1 to 9999
MAX_KELVIN = 1e7  # fits the stored integer; anything near it is no temperature
TEMP_COLUMNS = [f.name for f in OUTDOOR_TEMPS.fields]


def parse_weather_docs(docs: DataFrame) -> DataFrame:
    """Every document with its parsed fields and a reject ``reason`` (null when accepted)."""
    body = F.trim(F.col("body"))
    parsed = F.from_json(body, DOC_SCHEMA, STRICT_JSON)
    # As the only element of an array, so that nothing may follow the object.
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    dt, kelvin = F.col("_j.dt"), F.col("_j.main.temp")
    reason = (
        F.when(F.col("body").isNull() | (body == ""), F.lit("empty"))
        .when((F.size(alone) != 1) | F.get(alone, F.lit(0)).isNull() | alone.isNull(), F.lit("not_a_json_object"))
        .when(dt.isNull() | ~dt.between(*TIME_RANGE), F.lit("missing_or_bad_dt"))
        .when(kelvin.isNull() | F.isnan(kelvin) | (F.abs(kelvin) > MAX_KELVIN), F.lit("missing_or_bad_temp"))
    )
    return docs.select("ingest_seq", parsed.alias("_j"), "body").select(
        "ingest_seq",
        F.col("_j.id").alias("city_id"),
        F.col("_j.dt").alias("dt"),
        F.col("_j.main.temp").alias("kelvin"),
        reason.alias("reason"),
    )


def to_centi_celsius(kelvin: F.Column) -> F.Column:
    """Hundredths of a degree Celsius, rounded half away from zero, as int."""
    return F.round((kelvin - F.lit(KELVIN_OFFSET)) * 100, 0).cast("int")


def weather_ingest(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse documents into (accepted observations, rejects with ingest_seq and reason)."""
    parsed = parse_weather_docs(docs)
    accepted = parsed.where(F.col("reason").isNull()).select(
        "ingest_seq",
        F.col("city_id").cast("long"),
        F.timestamp_seconds("dt").alias("ts"),
        to_centi_celsius(F.col("kelvin")).alias("temp_centi"),
    )
    rejects = parsed.where(F.col("reason").isNotNull()).select("ingest_seq", "reason")
    return accepted, rejects


def latest_observations(rows: DataFrame) -> DataFrame:
    """One row per (city_id, ts), a null city counting as one city: the greatest ingest_seq wins."""
    return (
        rows.groupBy("city_id", "ts")
        .agg(F.max_by("temp_centi", "ingest_seq").alias("temp_centi"), F.max("ingest_seq").alias("ingest_seq"))
        .select(*TEMP_COLUMNS)
    )


def weather_upsert(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge new observations into the stored table; a later landing replaces an earlier one."""
    return latest_observations(stored.select(*TEMP_COLUMNS).unionByName(observations.select(*TEMP_COLUMNS)))


def weather_load(spark: SparkSession, docs: DataFrame, stored: DataFrame, out_dir: str) -> DataFrame:
    """The hourly ingest job: parse, quarantine rejects, merge and write a new table snapshot.

    Writes ``outdoor_temps`` and ``rejects`` under ``out_dir`` and returns the
    merged table. Running it again on its own output with the same
    documents gives the same table.
    """
    out = out_dir.rstrip("/")
    accepted, rejects = weather_ingest(docs)
    write_snapshot(rejects, f"{out}/rejects")
    write_snapshot(weather_upsert(stored, accepted), f"{out}/outdoor_temps")
    return spark.read.schema(OUTDOOR_TEMPS).parquet(f"{out}/outdoor_temps")


def outside_temp_gaps(temps: DataFrame) -> DataFrame:
    """Runs of consecutive UTC hours without an observation, per city, between its first and last hour.

    Works on distinct observed hours; a city's hours are bounded by the
    time span, not by the number of observations.
    """
    hours = (
        temps.where(F.col("city_id").isNotNull())
        .select("city_id", F.floor(F.unix_seconds("ts") / 3600).alias("h"))
        .distinct()
    )
    w = Window.partitionBy("city_id").orderBy("h")
    return (
        hours.withColumn("next_h", F.lead("h").over(w))
        .where(F.col("next_h") - F.col("h") > 1)
        .select(
            "city_id",
            F.timestamp_seconds((F.col("h") + 1) * 3600).alias("gap_start"),
            (F.col("next_h") - F.col("h") - 1).cast("long").alias("missing_hours"),
        )
    )
