"""The scoring queue: which runs wait for a score, claiming them, and clearing scored ones.

A queue row is *due* at ``as_of`` when its run is strictly older than an hour
(``as_of - start_ts > 3600 s``) and its status is null or contains ``tbc`` in
any case. Claiming sets due rows to ``running`` with the claim time, so no
other scorer picks them; a row left ``running`` is never selected again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoloop.functions import as_utc, epoch_s, is_due_status
from thermoloop.operators.scoring import window_bounds
from thermoloop.operators.windows import distinct_runs, run_window_join
from thermoloop.schemas import MIN_AGE_S, RUN_KEY, TEMPERATURE_SENSOR
from thermoloop.session import checkpoint
from thermoloop.sources.readings import prune_to_range

QUEUE_COLUMNS = RUN_KEY + ["status", "claimed_ts"]
RUNNING = "running"


def is_due(as_of: dt.datetime, min_age_s: int = MIN_AGE_S) -> F.Column:
    """Due predicate. The age test is a literal bound on start_ts, so it reaches the scan."""
    return (F.col("start_ts") < F.lit(as_utc(as_of) - dt.timedelta(seconds=min_age_s))) & is_due_status("status")


def due_runs(queue: DataFrame, as_of: dt.datetime, min_age_s: int = MIN_AGE_S) -> DataFrame:
    """Queue rows that are finished and still wait for a score at ``as_of``, unchanged."""
    return queue.where(is_due(as_of, min_age_s)).select(*QUEUE_COLUMNS)


def claim_runs(queue: DataFrame, as_of: dt.datetime, min_age_s: int = MIN_AGE_S) -> DataFrame:
    """Every queue row once; due rows become ``running`` with ``claimed_ts = as_of``.

    Claiming again at the same ``as_of`` changes nothing, since claimed rows
    are no longer due.
    """
    due = is_due(as_of, min_age_s)
    return queue.dropDuplicates(RUN_KEY).select(
        *RUN_KEY,
        F.when(due, F.lit(RUNNING)).otherwise(F.col("status")).alias("status"),
        F.when(due, F.lit(as_utc(as_of))).otherwise(F.col("claimed_ts")).alias("claimed_ts"),
    )


def scored_keys(runs: DataFrame) -> DataFrame:
    """Run keys with a stored score."""
    return runs.where(F.col("score").isNotNull()).select(*RUN_KEY).distinct()


def dequeue_scored(queue: DataFrame, runs: DataFrame) -> DataFrame:
    """Queue rows whose run has no stored score (runs absent from ``runs`` stay)."""
    return queue.join(scored_keys(runs), RUN_KEY, "left_anti").select(*QUEUE_COLUMNS)


def run_lookup(queue: DataFrame, runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Set point, conditions and stored score of the due runs that exist in ``runs``."""
    keys = due_runs(queue, as_of).select(*RUN_KEY)
    due = distinct_runs(runs.join(keys, RUN_KEY, "left_semi"))
    return due.select(*RUN_KEY, "set_temp", "out_temp_diff", "temp_diff", "score")


def runs_with_temperature(keys: DataFrame, readings: DataFrame) -> DataFrame:
    """The keys whose device has a keyed, non-null temperature reading in the key's hour window."""
    keys = checkpoint(keys.select(*RUN_KEY).distinct())
    bounds = window_bounds(keys)
    near = prune_to_range(readings, *bounds) if bounds else readings.limit(0)
    return run_window_join(keys, near, [TEMPERATURE_SENSOR]).select(*RUN_KEY).distinct()


def stuck_runs(
    queue: DataFrame, runs: DataFrame, readings: DataFrame, as_of: dt.datetime, max_claim_s: int = 7200
) -> DataFrame:
    """Rows claimed (exactly ``running``) more than ``max_claim_s`` ago, or with no claim time.

    Adds whether the run exists and whether its window has any temperature
    reading, which tells a failed run apart from one that was never uploaded.
    """
    stuck = queue.where(
        (F.col("status") == RUNNING)
        & (F.col("claimed_ts").isNull() | (F.col("claimed_ts") < F.lit(as_utc(as_of) - dt.timedelta(seconds=max_claim_s))))
    ).select(*QUEUE_COLUMNS)
    has_run = runs.join(stuck, RUN_KEY, "left_semi").select(*RUN_KEY).distinct().withColumn("has_run", F.lit(True))
    has_temp = runs_with_temperature(stuck, readings).withColumn("has_temperature", F.lit(True))
    return (
        stuck.join(has_run, RUN_KEY, "left")
        .join(has_temp, RUN_KEY, "left")
        .select(
            *QUEUE_COLUMNS,
            F.coalesce("has_run", F.lit(False)).alias("has_run"),
            F.coalesce("has_temperature", F.lit(False)).alias("has_temperature"),
        )
    )


def queue_orphans(queue: DataFrame, runs: DataFrame) -> DataFrame:
    """Queue rows without a run (``queue_only``) and unscored runs missing from the queue (``run_only``)."""
    run_keys = runs.select(*RUN_KEY).distinct()
    queue_keys = queue.select(*RUN_KEY).distinct()
    queue_only = queue_keys.join(run_keys, RUN_KEY, "left_anti").withColumn("kind", F.lit("queue_only"))
    unscored = runs.where(F.col("score").isNull()).select(*RUN_KEY).distinct()
    run_only = unscored.join(queue_keys, RUN_KEY, "left_anti").withColumn("kind", F.lit("run_only"))
    return queue_only.unionByName(run_only)


def queue_backlog(queue: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per device: due rows, the oldest due start and how long it has waited."""
    return (
        due_runs(queue, as_of)
        .groupBy("device_id")
        .agg(F.count("*").alias("due_count"), F.min("start_ts").alias("oldest_start_ts"))
        .select(
            "device_id",
            F.col("due_count").cast("long"),
            "oldest_start_ts",
            (F.lit(int(as_of.timestamp())) - epoch_s("oldest_start_ts")).cast("long").alias("waiting_s"),
        )
    )
