"""Scoring heating runs from their hour of temperature and boiler readings.

The cost of a run (lower is better) is

    600 * starts + 2 * on_time + 150 * |peak - target| + 3600 * [overflows > 0] + time_to_target

where ``target = set_temp * 10``; ``peak`` is the highest temperature in the
window; ``time_to_target`` is the offset of the last temperature reading at
or above target (4200 when none); ``on_time`` counts boiler readings that are
on; ``starts`` counts pairs of an on reading and an off reading exactly one
second earlier, both in the window (several readings in one second
multiply); ``overflows`` counts those pairs whose off reading is state 2. A
run without temperature readings has no peak and no score.

``score_terms`` computes every term in one pass over the readings with a
single large shuffle on ``(device_id, hour)``:

1. Readings are tagged with their UTC hour. A boiler reading in the last
   second of an hour is also copied, as a *border* row, into the next hour,
   where it serves as the "one second earlier" reading of that hour's first
   second.
2. Runs are exploded to the hours their window touches and joined on
   ``(device_id, hour)`` plus the exact range test.
3. Inside that partitioning, with no further shuffle: keys are de-duplicated
   per run (latest landing wins, optionally only landings up to a per-run
   cutoff), readings are reduced to one row per run and second, each
   second's off counts are shifted one second forward, and
   ``on(t) * off(t - 1)`` is summed.
4. One small aggregate per run finishes the terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoloop.functions import epoch_s
from thermoloop.operators.windows import WINDOW_SENSORS, distinct_runs, join_run_hours, run_hours, run_window_join
from thermoloop.sources.readings import latest_landing, prune_to_range
from thermoloop.schemas import (
    BOILER_ON,
    BOILER_OVERFLOW,
    BOILER_SENSOR,
    RUN_KEY,
    HOUR_S,
    SET_POINT_SCALE,
    TEMPERATURE_SENSOR,
    WINDOW_S,
    CostRules,
)

COSTS = CostRules()


def window_bounds(runs: DataFrame, window_s: int = WINDOW_S) -> tuple[int, int, list[int]] | None:
    """Smallest start, largest window end (epoch seconds) and the days since 1970 that a batch of runs touches.

    One tiny aggregate; the result becomes literal filters that Parquet can
    push down to skip row groups and day folders outside the batch, also the
    days between one forgotten run and the rest. There are no more days than
    the calendar has. Epoch seconds keep the bounds exact whatever the
    driver's local time zone.
    """
    s = epoch_s("start_ts")
    day = F.explode(F.sequence(F.floor(s / 86400), F.floor((s + window_s - 1) / 86400)))
    row = runs.select(s.alias("s"), day.alias("day")).agg(F.min("s").alias("lo"), F.max("s").alias("hi"), F.collect_set("day").alias("days")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"]) + window_s, sorted(row["days"])


def _tagged_readings(readings: DataFrame, bounds) -> DataFrame:
    r = readings.where(F.col("sensor_id").isin(WINDOW_SENSORS))
    if bounds is not None:
        r = prune_to_range(r, *bounds)
    t = epoch_s("ts")
    hb = F.floor(t / F.lit(HOUR_S))
    last_second = F.col("is_boiler") & (F.pmod(F.col("t"), F.lit(HOUR_S)) == HOUR_S - 1)
    return (
        r.select(
            "device_id",
            (F.col("sensor_id") == BOILER_SENSOR).alias("is_boiler"),
            "suffix",
            "value",
            "loaded_ts",
            t.alias("t"),
            hb.alias("own_hb"),
        )
        .withColumn("hb", F.explode(F.when(last_second, F.array("own_hb", F.col("own_hb") + 1)).otherwise(F.array("own_hb"))))
        .withColumn("border", F.col("hb") != F.col("own_hb"))
        .drop("own_hb")
    )


GROUP_RUN = ["device_id", "hb", "start_ts", "version_ts", "slot", "s", "target"]


def keyed_window_rows(
    runs: DataFrame,
    readings: DataFrame,
    cutoff_col: str | None = None,
    bounds: tuple[int, int, list[int]] | None = None,
    costs: CostRules = COSTS,
) -> DataFrame:
    """Keyed window readings of every run, hash-partitioned by (device_id, hour).

    ``runs`` is distinct by run key and has ``set_temp``. Boiler readings in
    the last second of an hour appear a second time as ``border`` rows of the
    next hour. Keys are de-duplicated per run (latest landing, optionally
    only landings up to ``cutoff_col``) and null values dropped.
    """
    extra = [cutoff_col] if cutoff_col else []
    hours = run_hours(
        runs.select(*RUN_KEY, target_col(costs).alias("target"), *extra), costs.window_s
    )
    joined = join_run_hours(
        hours,
        _tagged_readings(readings, bounds),
        RUN_KEY + ["target"] + extra,
        ["is_boiler", "t", "suffix", "border", "value", "loaded_ts"],
        cutoff_col=cutoff_col,
        window_s=costs.window_s,
    )
    return (
        latest_landing(joined, GROUP_RUN + ["is_boiler", "t", "suffix", "border"])
        .where(F.col("value").isNotNull())
        .select(*GROUP_RUN, "is_boiler", "t", "suffix", "border", F.col("value").alias("v"))
    )


def score_terms(
    runs: DataFrame,
    readings: DataFrame,
    cutoff_col: str | None = None,
    bounds: tuple[int, int, list[int]] | None = None,
    costs: CostRules = COSTS,
) -> DataFrame:
    """Cost terms of the runs in ``runs`` (distinct by run key, with ``set_temp``) that have readings.

    Returns the run key plus starts, on_time, overflows, peak and
    first_hit_s / last_hit_s (null without a hit); ``with_terms`` fills in
    runs without readings. With ``cutoff_col``, only landings with
    ``loaded_ts`` at or before that run column count, as if the store were
    read at that moment. ``bounds`` (from ``window_bounds``) optionally prunes
    the reading scan to the time range and days of the windows. ``costs`` sets
    the window length and the scale of the set point.
    """
    group_run = GROUP_RUN
    keyed = keyed_window_rows(runs, readings, cutoff_col, bounds, costs)

    # Each reading speaks for its own second; a boiler reading also tells the
    # next second whether the boiler was off (or overflowing) one second before.
    is_boiler = F.col("is_boiler")
    own = ~F.col("border")
    own_part = F.struct(
        F.col("t").alias("sec"),
        (own & is_boiler & (F.col("v") == BOILER_ON)).cast("long").alias("on"),
        F.when(own & ~is_boiler, F.col("v")).alias("temp"),
        F.lit(0).cast("long").alias("prev_off"),
        F.lit(0).cast("long").alias("prev_ovf"),
    )
    shift_part = F.struct(
        (F.col("t") + 1).alias("sec"),
        F.lit(0).cast("long").alias("on"),
        F.lit(None).cast("int").alias("temp"),
        (F.col("v") != BOILER_ON).cast("long").alias("prev_off"),
        (F.col("v") == BOILER_OVERFLOW).cast("long").alias("prev_ovf"),
    )
    parts = keyed.select(
        *group_run, F.explode(F.when(is_boiler, F.array(own_part, shift_part)).otherwise(F.array(own_part))).alias("p")
    ).select(*group_run, "p.*")
    per_second = parts.groupBy(*group_run, "sec").agg(
        F.sum("on").alias("n_on"),
        F.sum("prev_off").alias("n_prev_off"),
        F.sum("prev_ovf").alias("n_prev_ovf"),
        F.max("temp").alias("max_temp"),
    )

    offset = F.col("sec") - F.col("s")
    hit = F.col("max_temp").cast("long") >= F.col("target")
    per_run = per_second.groupBy(*RUN_KEY).agg(
        F.sum(F.col("n_on") * F.col("n_prev_off")).alias("starts"),
        F.sum("n_on").alias("on_time"),
        F.sum(F.col("n_on") * F.col("n_prev_ovf")).alias("overflows"),
        F.max("max_temp").alias("peak"),
        F.min(F.when(hit, offset)).alias("first_hit_s"),
        F.max(F.when(hit, offset)).alias("last_hit_s"),
    )
    return per_run


def with_terms(runs: DataFrame, terms: DataFrame) -> DataFrame:
    """Attach cost terms to every run; runs without readings get zero counts and null peak."""
    return runs.join(terms, RUN_KEY, "left").select(
        *runs.columns,
        F.coalesce("starts", F.lit(0)).cast("long").alias("starts"),
        F.coalesce("on_time", F.lit(0)).cast("long").alias("on_time"),
        F.coalesce("overflows", F.lit(0)).cast("long").alias("overflows"),
        F.col("peak").cast("int").alias("peak"),
        F.col("first_hit_s").cast("long").alias("first_hit_s"),
        F.col("last_hit_s").cast("long").alias("last_hit_s"),
    )


def target_col(costs: CostRules = COSTS) -> F.Column:
    """The temperature reading that meets a run's set point."""
    return F.col("set_temp").cast("long") * costs.set_point_scale


def time_to_target_col(pick: str = "last", costs: CostRules = COSTS) -> F.Column:
    if pick not in ("last", "first"):
        raise ValueError("pick must be 'last' or 'first'")
    hit = F.col("last_hit_s") if pick == "last" else F.col("first_hit_s")
    return F.coalesce(hit, F.lit(costs.miss_charge_s).cast("long"))


def score_col(target: F.Column, costs: CostRules = COSTS) -> F.Column:
    """The weighted cost from the term columns; null when there is no peak."""
    return F.when(
        F.col("peak").isNotNull(),
        F.col("starts") * costs.per_start
        + F.col("on_time") * costs.per_on_second
        + F.abs(F.col("peak").cast("long") - target) * costs.per_peak_unit
        + F.when(F.col("overflows") > 0, F.lit(costs.overflow)).otherwise(F.lit(0))
        + F.col("time_to_target"),
    ).cast("long")


def scored(
    runs: DataFrame, readings: DataFrame, pick: str = "last", cutoff_col: str | None = None, bounds=None, costs: CostRules = COSTS
) -> DataFrame:
    """``runs`` (distinct) with the cost terms, time_to_target and score appended."""
    terms = score_terms(runs, readings, cutoff_col=cutoff_col, bounds=bounds, costs=costs)
    return (
        with_terms(runs, terms)
        .withColumn("time_to_target", time_to_target_col(pick, costs))
        .withColumn("computed_score", score_col(target_col(costs), costs))
    )


SCORE_COLUMNS = RUN_KEY + ["starts", "on_time", "overflows", "peak", "time_to_target", "score"]


def run_score(runs: DataFrame, readings: DataFrame, pick: str = "last", costs: CostRules = COSTS) -> DataFrame:
    """Cost of every distinct run with each term as a column (``pick`` chooses the hit, ``costs`` the weights)."""
    d = distinct_runs(runs).select(*RUN_KEY, "set_temp")
    return scored(d, readings, pick=pick, costs=costs).select(*SCORE_COLUMNS[:-1], F.col("computed_score").alias("score"))


def _terms(runs: DataFrame, readings: DataFrame, sensor: str) -> DataFrame:
    """Score terms that depend on one sensor only; readings of others are not read."""
    readings = readings.where(F.col("sensor_id") == sensor)
    d = distinct_runs(runs).select(*RUN_KEY, "set_temp")
    return with_terms(d, score_terms(d, readings))


def boiler_starts(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Number of off-to-on transitions in each run's window, 0 when none."""
    return _terms(runs, readings, BOILER_SENSOR).select(*RUN_KEY, "starts")


def boiler_overflow(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Transitions straight out of overflow into on, and the flat overflow cost."""
    return _terms(runs, readings, BOILER_SENSOR).select(
        *RUN_KEY,
        "overflows",
        F.when(F.col("overflows") > 0, F.lit(COSTS.overflow)).otherwise(F.lit(0)).cast("long").alias("overflow_cost"),
    )


def boiler_on_time(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Seconds the boiler was on: the number of on readings in the window."""
    return _terms(runs, readings, BOILER_SENSOR).select(*RUN_KEY, "on_time")


def peak_temperature(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Highest temperature in each run's window, null when there is none."""
    return _terms(runs, readings, TEMPERATURE_SENSOR).select(*RUN_KEY, "peak")


def time_to_target(runs: DataFrame, readings: DataFrame, pick: str = "last") -> DataFrame:
    """Offset of the last (or first) reading at or above target, 4200 when never reached."""
    return _terms(runs, readings, TEMPERATURE_SENSOR).select(*RUN_KEY, time_to_target_col(pick).alias("time_to_target"))


def target_hits(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Per run with window temperature readings: target, hit count, first and last hit offsets."""
    d = distinct_runs(runs).select(*RUN_KEY, "set_temp")
    w = run_window_join(d, readings, [TEMPERATURE_SENSOR])
    target = F.col("set_temp").cast("long") * SET_POINT_SCALE
    hit = F.col("value").cast("long") >= target
    return w.groupBy(*RUN_KEY, "set_temp").agg(
        F.count_if(hit).alias("hit_count"),
        F.min(F.when(hit, F.col("offset_s"))).alias("first_hit_s"),
        F.max(F.when(hit, F.col("offset_s"))).alias("last_hit_s"),
    ).select(
        *RUN_KEY,
        (F.col("set_temp") * SET_POINT_SCALE).cast("int").alias("target"),
        F.col("hit_count").cast("long").alias("hit_count"),
        F.col("first_hit_s").cast("long").alias("first_hit_s"),
        F.col("last_hit_s").cast("long").alias("last_hit_s"),
    )


def boiler_states(readings: DataFrame) -> DataFrame:
    """Every keyed boiler reading labelled on (1), off (not 1) and overflow (2)."""
    from thermoloop.sources.readings import keyed_readings

    b = keyed_readings(readings.where(F.col("sensor_id") == BOILER_SENSOR)).where(F.col("value").isNotNull())
    return b.select(
        "device_id",
        "ts",
        "suffix",
        "value",
        (F.col("value") == BOILER_ON).alias("is_on"),
        (F.col("value") != BOILER_ON).alias("is_off"),
        (F.col("value") == BOILER_OVERFLOW).alias("is_overflow"),
    )


def boiler_transitions(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Every pair of an on reading and an off reading one second earlier in the same run window.

    Both readings come from the run's window, so an on reading at offset 0
    has no partner. Same-second readings under different suffixes multiply.
    Inside the window join's partitioning, a window over each run-hour
    ordered by second gathers the off readings of the previous second for
    every on reading; the frame covers one second, and the border rows give
    an hour's first second its predecessor, so no second shuffle is needed.
    """
    from pyspark.sql import Window

    d = distinct_runs(runs).select(*RUN_KEY, "set_temp")
    boiler = keyed_window_rows(d, readings.where(F.col("sensor_id") == BOILER_SENSOR))
    second_before = (
        Window.partitionBy("device_id", "hb", "start_ts", "version_ts", "slot")
        .orderBy("t")
        .rangeBetween(-1, -1)
    )
    off = F.when(F.col("v") != BOILER_ON, F.struct(F.col("suffix").alias("off_suffix"), F.col("v").alias("off_value")))
    return (
        boiler.withColumn("offs", F.collect_list(off).over(second_before))
        .where(~F.col("border") & (F.col("v") == BOILER_ON) & (F.size("offs") > 0))
        .select(
            *RUN_KEY,
            F.timestamp_seconds("t").alias("on_ts"),
            F.col("suffix").alias("on_suffix"),
            F.explode("offs").alias("off"),
        )
        .select(*RUN_KEY, "on_ts", "on_suffix", "off.off_suffix", "off.off_value")
    )


def boiler_gaps(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Seconds of the hour with a boiler reading, the rest, and the longest silent stretch.

    Distinct offsets per run are bounded by the 3600 seconds of the window,
    so the per-run window function sorts at most 3600 rows.
    """
    from pyspark.sql import Window

    d = distinct_runs(runs).select(*RUN_KEY)
    w = run_window_join(d, readings, [BOILER_SENSOR]).select(*RUN_KEY, "offset_s").distinct()
    order = Window.partitionBy(*RUN_KEY).orderBy("offset_s")
    gaps = w.withColumn("prev", F.lag("offset_s").over(order)).withColumn(
        "gap", F.col("offset_s") - F.coalesce(F.col("prev"), F.lit(-1)) - 1
    )
    per_run = gaps.groupBy(*RUN_KEY).agg(
        F.count("*").alias("boiler_seconds"),
        F.max("gap").alias("inner_gap"),
        F.max("offset_s").alias("last_offset"),
    )
    return d.join(per_run, RUN_KEY, "left").select(
        *RUN_KEY,
        F.coalesce("boiler_seconds", F.lit(0)).cast("long").alias("boiler_seconds"),
        (F.lit(WINDOW_S) - F.coalesce("boiler_seconds", F.lit(0))).cast("long").alias("missing_seconds"),
        F.when(F.col("boiler_seconds").isNull(), F.lit(WINDOW_S))
        .otherwise(F.greatest(F.col("inner_gap"), F.lit(WINDOW_S - 1) - F.col("last_offset")))
        .cast("long")
        .alias("max_gap_s"),
    )


def late_readings(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Runs whose window got readings that landed after the run's hourly scoring time.

    The scoring time is the first hh:05:00 strictly after the window end.
    """
    from thermoloop.functions import next_score_tick

    d = distinct_runs(runs).select(*RUN_KEY)
    w = run_window_join(d, readings)
    score_time = F.timestamp_seconds(next_score_tick(epoch_s("start_ts") + WINDOW_S))
    return (
        w.withColumn("score_time", score_time)
        .groupBy(*RUN_KEY, "score_time")
        .agg(
            F.count_if(F.col("reading_loaded_ts") > F.col("score_time")).alias("late_count"),
            F.count("*").alias("window_count"),
        )
        .where(F.col("late_count") > 0)
        .select(*RUN_KEY, "score_time", F.col("late_count").cast("long"), F.col("window_count").cast("long"))
    )
