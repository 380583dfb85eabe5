"""Scoring as a stream.

Uploaded runs are read with the file stream source; only runs without a
score take part. A scoring clock ticks at minute 5 of every hour. A run is
due at the first tick strictly after both its window end (start + 3600 s)
and its upload time; it is then scored from the readings that had landed by
that tick (``loaded_ts <= tick``), so readings landing later never change
its score, however late the scorer actually runs.

State lives in two tables under the output folder, both written per batch
id so that a replay after a restart rewrites the same rows:

* ``results`` — scored runs (``scored_at`` = their tick), partitioned by
  run start day and batch id;
* ``waiting`` — runs not yet due, one snapshot per batch id.

A run already in ``results`` from an earlier batch is never scored again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoloop.functions import as_utc, epoch_s, next_score_tick, utc_day
from thermoloop.operators.scoring import scored, window_bounds
from thermoloop.schemas import HEATING_RUNS, RUN_KEY, WINDOW_S
from thermoloop.session import checkpoint
from thermoloop.sources.tables import replace_partitions
from thermoloop.streaming.store import store_exists, write_batch_output

WAITING_COLUMNS = RUN_KEY + ["set_temp", "tick_ts"]
RESULT_COLUMNS = RUN_KEY + ["scored_at", "score"]
_KEY_SCHEMA = "device_id string, start_ts timestamp, version_ts timestamp, slot string"
WAITING_SCHEMA = _KEY_SCHEMA + ", set_temp int, tick_ts timestamp, batch_id bigint"
RESULT_SCHEMA = _KEY_SCHEMA + ", scored_at timestamp, score bigint, start_day date, batch_id bigint"


def due_tick(start_ts: str = "start_ts", loaded_ts: str = "loaded_ts") -> F.Column:
    """First scoring tick strictly after both the window end and the upload time."""
    return F.timestamp_seconds(next_score_tick(F.greatest(epoch_s(start_ts) + WINDOW_S, epoch_s(loaded_ts))))


def _last_waiting(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The waiting runs left by the last batch (before batch ``before``), none if it left none.

    Every batch is recorded in ``batches``, since one that leaves no run
    waiting writes no rows to ``waiting``.
    """
    if not store_exists(spark, f"{out}/batches"):
        return None
    batches = spark.read.schema("done boolean, batch_id bigint").parquet(f"{out}/batches")
    last = batches.where(F.lit(True) if before is None else F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]
    if last is None or not store_exists(spark, f"{out}/waiting"):
        return None
    waiting = spark.read.schema(WAITING_SCHEMA).parquet(f"{out}/waiting")
    return waiting.where(F.col("batch_id") == last).select(*WAITING_COLUMNS)


def _store_results(due: DataFrame, readings: DataFrame, results_path: str, batch_id: int) -> None:
    """Score ``due`` runs, each from the readings landed by its tick, as the results of one batch."""
    results = scored(due, readings, cutoff_col="tick_ts", bounds=window_bounds(due)).select(
        *RUN_KEY, F.col("tick_ts").alias("scored_at"), F.col("computed_score").alias("score")
    )
    dated = results.withColumn("start_day", utc_day("start_ts")).withColumn("batch_id", F.lit(batch_id).cast("long"))
    replace_partitions(dated, results_path, ["start_day", "batch_id"])


def score_waiting(spark: SparkSession, readings: DataFrame, out_dir: str, now: dt.datetime) -> None:
    """Score the waiting runs that are due by ``now`` without a new upload.

    To be run while the stream is idle, for instance every hour. The results
    belong to a batch numbered below all uploads, so the next upload finds
    these runs scored; running it again for the same ``now`` replaces them.
    """
    out, now = out_dir.rstrip("/"), as_utc(now)
    waiting = _last_waiting(spark, out)
    if waiting is None:
        return
    own_batch = -1 - int(now.timestamp())
    if store_exists(spark, f"{out}/results"):
        done = spark.read.schema(RESULT_SCHEMA).parquet(f"{out}/results").where(F.col("batch_id") != own_batch)
        waiting = waiting.join(done.select(*RUN_KEY), RUN_KEY, "left_anti")
    _store_results(checkpoint(waiting.where(F.col("tick_ts") <= F.lit(now))), readings, f"{out}/results", own_batch)


def score_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, readings: DataFrame, out_dir: str, now: dt.datetime
) -> None:
    """Add a batch of uploaded runs to the waiting set and score every run due by ``now``."""
    out = out_dir.rstrip("/")
    results_path, waiting_path = f"{out}/results", f"{out}/waiting"
    new = (
        batch.where(F.col("score").isNull())
        .dropDuplicates(RUN_KEY)
        .select(*RUN_KEY, "set_temp", due_tick().alias("tick_ts"))
    )
    prev = _last_waiting(spark, out, batch_id)
    candidates = new if prev is None else prev.unionByName(new)
    candidates = candidates.groupBy(*RUN_KEY).agg(F.first("set_temp").alias("set_temp"), F.min("tick_ts").alias("tick_ts"))
    if store_exists(spark, results_path):
        bounds = window_bounds(candidates)
        done = spark.read.schema(RESULT_SCHEMA).parquet(results_path).where(F.col("batch_id") < batch_id)
        if bounds is not None:
            done = done.where(
                (F.col("start_day") >= F.date_from_unix_date(F.lit(bounds[0] // 86400)))
                & (F.col("start_day") <= F.date_from_unix_date(F.lit(bounds[1] // 86400)))
            )
        candidates = candidates.join(done.select(*RUN_KEY), RUN_KEY, "left_anti")
    candidates = checkpoint(candidates)

    due = candidates.where(F.col("tick_ts") <= F.lit(now))
    _store_results(due, readings, results_path, batch_id)
    write_batch_output(candidates.where(F.col("tick_ts") > F.lit(now)), waiting_path, batch_id)
    write_batch_output(spark.createDataFrame([(True,)], "done boolean"), f"{out}/batches", batch_id)


def start_incremental_scoring(
    spark: SparkSession,
    runs_source: str,
    readings: Callable[[], DataFrame],
    out_dir: str,
    clock: dt.datetime | Callable[[int], dt.datetime],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream. ``clock`` is the scoring time of a batch (fixed, or a function of the batch id).

    ``readings`` opens the landed readings. It is called for every batch, since
    a DataFrame keeps the list of files that it was made with and would miss
    readings that land while the stream runs.
    """
    reader = spark.readStream.schema(HEATING_RUNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    runs = reader.parquet(runs_source)

    def process(batch: DataFrame, batch_id: int) -> None:
        now = as_utc(clock(batch_id) if callable(clock) else clock)
        score_batch(spark, batch, batch_id, readings(), out_dir, now)

    writer = runs.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def scoring_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per run taking part: scored runs with their tick and score, waiting runs with nulls."""
    out = out_dir.rstrip("/")
    parts = []
    if store_exists(spark, f"{out}/results"):
        parts.append(spark.read.schema(RESULT_SCHEMA).parquet(f"{out}/results").select(*RESULT_COLUMNS))
    waiting = _last_waiting(spark, out)
    if waiting is not None:
        if parts:
            waiting = waiting.join(parts[0].select(*RUN_KEY), RUN_KEY, "left_anti")
        parts.append(waiting.select(*RUN_KEY, F.lit(None).cast("timestamp").alias("scored_at"), F.lit(None).cast("long").alias("score")))
    if not parts:
        return spark.createDataFrame([], _KEY_SCHEMA + ", scored_at timestamp, score bigint")
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def run_incremental_scoring(
    spark: SparkSession,
    runs_source: str,
    readings: Callable[[], DataFrame],
    out_dir: str,
    clock: dt.datetime | Callable[[int], dt.datetime],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every uploaded run file and return the scoring state."""
    q = start_incremental_scoring(spark, runs_source, readings, out_dir, clock, max_files_per_trigger)
    q.awaitTermination()
    return scoring_state(spark, out_dir)
