"""Scoring jobs: the hourly queue scorer, the backfill and the score upsert.

Each job reads its inputs, writes new snapshots to fresh output paths and
never overwrites a path it reads. Outputs are a pure function of the inputs
and ``as_of``, so a retry rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoloop.functions import as_utc, utc_day
from thermoloop.operators.scoring import scored, window_bounds
from thermoloop.operators.windows import distinct_runs
from thermoloop.operators.work_queue import QUEUE_COLUMNS, RUNNING, claim_runs, due_runs
from thermoloop.schemas import HEATING_RUNS, RUN_KEY, SCORE_QUEUE
from thermoloop.session import checkpoint
from thermoloop.sources.tables import balanced, fresh_path, replace_partitions, write_snapshot

RUN_COLUMNS = [f.name for f in HEATING_RUNS.fields]
SCORED = "scored"


def score_due_runs(queue: DataFrame, runs: DataFrame, readings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Score every due queue row from the readings landed by ``as_of``.

    One row per due queue row: run key, score (null when the run is missing
    or its window has no temperature reading) and ``status_after``. The
    reading scan is pruned to the days of the due runs and to landings at or
    before ``as_of``, both as literal filters.
    """
    as_of = as_utc(as_of)
    due_keys = due_runs(queue, as_of).select(*RUN_KEY).distinct()
    due = checkpoint(distinct_runs(runs.join(due_keys, RUN_KEY, "left_semi")).select(*RUN_KEY, "set_temp"))
    landed = readings.where(F.col("loaded_ts") <= F.lit(as_of))
    terms = scored(due, landed, bounds=window_bounds(due)).select(*RUN_KEY, "computed_score")
    return due_keys.join(terms, RUN_KEY, "left").select(
        *RUN_KEY,
        F.col("computed_score").alias("score"),
        F.when(F.col("computed_score").isNotNull(), F.lit(SCORED)).otherwise(F.lit(RUNNING)).alias("status_after"),
    )


def store_scores(runs: DataFrame, scores: DataFrame, keep_stored: bool = False) -> DataFrame:
    """Runs with computed scores stored on every row of the key; other rows and columns unchanged.

    With ``keep_stored`` a stored score wins over a computed one.
    """
    new = scores.where(F.col("score").isNotNull()).select(*RUN_KEY, F.col("score").alias("_new"))
    merged = F.coalesce("score", "_new") if keep_stored else F.coalesce("_new", "score")
    return runs.join(new, RUN_KEY, "left").select(
        *[merged.alias("score") if c == "score" else F.col(c) for c in RUN_COLUMNS]
    )


def score_pending_runs(
    spark: SparkSession,
    queue: DataFrame,
    runs: DataFrame,
    readings: DataFrame,
    as_of: dt.datetime,
    out_dir: str,
) -> DataFrame:
    """The hourly scoring job.

    1. Claim: write the queue with due rows set to ``running`` (``queue_claimed``).
    2. Score the due rows from the readings landed by ``as_of`` and write the
       result rows (``results``).
    3. Write a new runs snapshot with the scores stored (``heating_runs``).
    4. Write a new queue snapshot without the scored rows (``score_queue``);
       rows that could not be scored stay ``running`` and are not picked again.

    The batch never fails on a missing run or missing readings. Running it
    again on its own output at the same ``as_of`` finds nothing due, returns
    no rows and writes the same tables.
    """
    as_of = as_utc(as_of)
    out = out_dir.rstrip("/")
    write_snapshot(claim_runs(queue, as_of), f"{out}/queue_claimed")
    claimed = spark.read.parquet(f"{out}/queue_claimed")

    write_snapshot(score_due_runs(queue, runs, readings, as_of), f"{out}/results")
    results = spark.read.parquet(f"{out}/results")

    write_snapshot(store_scores(runs, results), f"{out}/heating_runs")
    done = results.where(F.col("status_after") == SCORED).select(*RUN_KEY)
    write_snapshot(claimed.join(done, RUN_KEY, "left_anti").select(*QUEUE_COLUMNS), f"{out}/score_queue")
    return results


def rescore_all_runs(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Every distinct run recomputed over all readings; a computed score replaces the stored one."""
    d = distinct_runs(runs).select(*RUN_COLUMNS)
    s = scored(d, readings)
    return s.select(
        *[F.coalesce("computed_score", "score").alias("score") if c == "score" else F.col(c) for c in RUN_COLUMNS]
    )


def score_upsert(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Every distinct run; runs without a stored score take the computed one (which may be null)."""
    d = distinct_runs(runs).select(*RUN_COLUMNS)
    s = scored(d, readings)
    return s.select(
        *[F.coalesce("score", "computed_score").alias("score") if c == "score" else F.col(c) for c in RUN_COLUMNS]
    )


def write_runs_snapshot(spark: SparkSession, runs: DataFrame, path: str) -> DataFrame:
    """Write a runs snapshot and return it as read back from storage."""
    write_snapshot(runs, path)
    return spark.read.schema(HEATING_RUNS).parquet(path)


# ---------------------------------------------------------------------------
# The same job against long-lived stores: heating_runs partitioned by the UTC
# day of start_ts, so storing an hour's scores rewrites only the few day
# folders that hold scored runs instead of the whole run history.

RUNS_PARTITION = "start_day"
RUNS_STORE_SCHEMA = T.StructType([*HEATING_RUNS.fields, T.StructField(RUNS_PARTITION, T.DateType())])


def create_runs_store(spark: SparkSession, runs: DataFrame, store_path: str) -> None:
    """Write runs into a new store partitioned by start day."""
    write_snapshot(balanced(runs.withColumn(RUNS_PARTITION, utc_day("start_ts")), [RUNS_PARTITION]), store_path, [RUNS_PARTITION])


def read_runs_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(RUNS_STORE_SCHEMA).parquet(store_path).select(*RUN_COLUMNS)


def store_scores_in_place(spark: SparkSession, scores: DataFrame, store_path: str, stage_path: str) -> None:
    """Store non-null scores on the runs store, rewriting only the day folders they fall in."""
    new = scores.where(F.col("score").isNotNull()).select(*RUN_KEY, "score")
    days = [r[0] for r in new.select(utc_day("start_ts")).distinct().collect()]
    if not days:
        return
    current = spark.read.schema(RUNS_STORE_SCHEMA).parquet(store_path).where(F.col(RUNS_PARTITION).isin(days))
    stage = fresh_path(stage_path)
    write_snapshot(store_scores(current.select(*RUN_COLUMNS), new).withColumn(RUNS_PARTITION, utc_day("start_ts")), stage)
    replace_partitions(spark.read.schema(RUNS_STORE_SCHEMA).parquet(stage), store_path, [RUNS_PARTITION])


def score_pending_runs_in_store(
    spark: SparkSession, queue_path: str, runs_store: str, readings: DataFrame, as_of: dt.datetime, stage_dir: str
) -> DataFrame:
    """The hourly scoring job against a queue snapshot and a day-partitioned runs store.

    ``readings`` is best the keyed reading store read with its partition
    columns (``read_store(..., keep_partitions=True)``): the scan is then
    pruned to the day folders of the due runs' windows. Raw landings work as
    well; both give the same scores for landings up to ``as_of``.

    Same steps and results as ``score_pending_runs``: claim, score, store
    scores in the runs store (rewriting only touched day folders), and write
    the next queue snapshot, without the scored rows, to
    ``stage_dir/score_queue``. Every intermediate is staged under
    ``stage_dir`` first, so no step overwrites a path it is reading.
    """
    as_of = as_utc(as_of)
    st = stage_dir.rstrip("/")
    queue = spark.read.schema(SCORE_QUEUE).parquet(queue_path)
    runs = read_runs_store(spark, runs_store)
    write_snapshot(claim_runs(queue, as_of), f"{st}/queue_claimed")
    write_snapshot(score_due_runs(queue, runs, readings, as_of), f"{st}/results")
    results = spark.read.parquet(f"{st}/results")
    store_scores_in_place(spark, results, runs_store, f"{st}/runs_days")
    claimed = spark.read.schema(SCORE_QUEUE).parquet(f"{st}/queue_claimed")
    done = results.where(F.col("status_after") == SCORED).select(*RUN_KEY)
    write_snapshot(claimed.join(done, RUN_KEY, "left_anti").select(*QUEUE_COLUMNS), f"{st}/score_queue")
    return results
