"""Small worked cases, with results reckoned by hand, for scoring, queue, catalog, reading and cell reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermoloop.operators import catalog as C
from thermoloop.operators import cost_trials
from thermoloop.operators import reports as R
from thermoloop.operators import scoring as S
from thermoloop.operators import work_queue as Q
from thermoloop.plans import catalog_jobs as CJ
from thermoloop.plans import scoring_jobs as SJ
from thermoloop.schemas import BOILER_SENSOR, HEATING_RUNS, KV_CELLS, PLAN_CATALOG, SCORE_QUEUE, SENSOR_READINGS, TEMPERATURE_SENSOR, CostRules
from thermoloop.sources import cells as CE
from thermoloop.sources import readings as RD

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 25, tzinfo=UTC)
START = dt.datetime(2026, 3, 1, 10, tzinfo=UTC)
VERSION = dt.datetime(2026, 2, 1, tzinfo=UTC)
DEV = "0000000a"
ONE, TWO, THREE, NINE = (f"000000{i}" for i in (1, 2, 3, 9))
SCORE = 2 * 600 + 3 * 2 + 10 * 150 + 3600 + 200  # starts, seconds on, 10 over target, overflow, last hit


def naive(t):
    return t.replace(tzinfo=None)


def reading(sensor, offset, value, suffix=ONE, landed=60):
    at = START + dt.timedelta(seconds=offset)
    return (DEV, sensor, at, suffix, value, at + dt.timedelta(seconds=landed))


@pytest.fixture(scope="module")
def readings(spark):
    boiler = [(9, 0), (10, 1), (11, 1), (20, 2), (21, 1)]  # two starts, the second out of overflow
    inside = [(0, 1900), (100, 2005), (200, 2010), (300, 1990)]
    rows = [reading(BOILER_SENSOR, *x) for x in boiler] + [reading(TEMPERATURE_SENSOR, *x) for x in inside]
    return spark.createDataFrame(rows, SENSOR_READINGS)


@pytest.fixture(scope="module")
def runs(spark):
    """Runs one and three share an hour with readings; run two has none. Run one was uploaded twice."""
    def run(slot, hours, score):
        return (DEV, START + dt.timedelta(hours=hours), VERSION, slot, 200, 1, 2, score, START)

    return spark.createDataFrame([run(ONE, 0, 5), run(ONE, 0, 5), run(TWO, 5, 77), run(THREE, 0, None)], HEATING_RUNS)


def by_slot(df, *columns):
    rows = df.collect()
    assert len({r["slot"] for r in rows}) == len(rows)
    return {r["slot"]: tuple(r[c] for c in columns) for r in rows}


def test_scores_and_what_is_stored(runs, readings):
    assert by_slot(S.run_score(runs, readings), "score") == {ONE: (SCORE,), TWO: (None,), THREE: (SCORE,)}
    assert by_slot(SJ.rescore_all_runs(runs, readings), "score") == {ONE: (SCORE,), TWO: (77,), THREE: (SCORE,)}
    assert by_slot(SJ.score_upsert(runs, readings), "score") == {ONE: (5,), TWO: (77,), THREE: (SCORE,)}


def test_other_cost_rules(runs, readings):
    rules = CostRules(per_start=1, per_on_second=10, per_peak_unit=0, overflow=0, miss_charge_s=50)
    assert by_slot(S.run_score(runs, readings, costs=rules), "score", "time_to_target") == {ONE: (232, 200), TWO: (None, 50), THREE: (232, 200)}


def test_trial_weights_choose_another_scenario(spark, runs):
    """Run one starts twice and is on for 3 s; run two starts once and is on for 500 s."""
    def state(offset, value):
        return reading(BOILER_SENSOR, offset, value)

    later = 5 * 3600
    rows = [state(*x) for x in [(9, 0), (10, 1), (11, 1), (20, 0), (21, 1), (later, 0), *[(later + i, 1) for i in range(1, 501)]]]
    rows += [reading(TEMPERATURE_SENSOR, at, 2000) for at in (0, later)]
    landed, some = spark.createDataFrame(rows, SENSOR_READINGS), runs.where(F.col("slot") != THREE)
    found = cost_trials.trial_cost_weights(spark, some, landed, CostRules(per_start=2000)).collect()
    assert [(r["runs"], r["slot"], r["mean_score"], r["trial_slot"], r["trial_mean_score"]) for r in found] == [(2, ONE, 1206, TWO, 3000)]
    same = cost_trials.trial_cost_weights(spark, some, landed, CostRules()).first()
    assert (same["slot"], same["mean_score"]) == (same["trial_slot"], same["trial_mean_score"])


@pytest.mark.parametrize(("window_s", "peak", "last_hit"), [(1800, 2010, 300), (7200, 2100, 5400)])
def test_a_trial_with_another_window_scores_as_that_window_does(spark, runs, readings, window_s, peak, last_hit):
    late = spark.createDataFrame([reading(TEMPERATURE_SENSOR, 5400, 2100), reading(TEMPERATURE_SENSOR, 2500, 2050)], SENSOR_READINGS)
    rules, landed, one = CostRules(window_s=window_s, set_point_scale=9), readings.unionByName(late), runs.where(F.col("slot") == ONE)
    alone = S.run_score(one, landed, costs=rules).first()
    trial = cost_trials.trial_cost_weights(spark, one, landed, rules).first()
    assert (alone["peak"], alone["time_to_target"]) == (peak, last_hit)
    assert trial["trial_mean_score"] == alone["score"] != trial["mean_score"]


def test_hits_and_silence(runs, readings):
    hits = by_slot(S.target_hits(runs, readings), "target", "hit_count", "first_hit_s", "last_hit_s")
    assert hits == {ONE: (2000, 2, 100, 200), THREE: (2000, 2, 100, 200)}
    gaps = by_slot(S.boiler_gaps(runs, readings), "boiler_seconds", "missing_seconds", "max_gap_s")
    assert gaps == {ONE: (5, 3595, 3578), TWO: (0, 3600, 3600), THREE: (5, 3595, 3578)}


def test_cost_and_duty_of_a_day(runs, readings):
    day = START.date()
    assert list(map(tuple, R.daily_device_cost(S.run_score(runs, readings)).collect())) == [(DEV, day, 3, 2, 2 * SCORE, 6, 4, 2)]
    assert list(map(tuple, R.boiler_duty_cycle(readings).collect())) == [(DEV, day, 5, 3, 3 / 86400)]


def test_scenarios_against_their_runs(spark, runs, readings):
    plans = [(DEV, VERSION, slot, 0, score, 1, 2, ["a"] * 6) for slot, score in [(ONE, 6000), (TWO, 1), (THREE, None), (NINE, 1)]]
    catalog = spark.createDataFrame(plans, PLAN_CATALOG)
    check = by_slot(C.scenario_score_check(S.run_score(runs, readings), catalog), "expected", "runs", "mean_score", "diff")
    assert check == {ONE: (6000, 1, SCORE, SCORE - 6000), THREE: (None, 1, SCORE, None)}
    first, second = naive(START), naive(START + dt.timedelta(hours=5))
    usage = by_slot(C.scenario_usage(runs, catalog), "runs", "scored_runs", "first_start_ts", "last_start_ts")
    assert usage == {ONE: (1, 1, first, first), TWO: (1, 1, second, second), THREE: (1, 0, first, first), NINE: (0, 0, None, None)}


def test_queue_against_runs(spark, runs):
    day_before = START - dt.timedelta(days=1)
    rows = [(DEV, START, VERSION, ONE, "tbc", None), (DEV, day_before, VERSION, NINE, None, None), (DEV, START, VERSION, TWO, "running", None)]
    queue = spark.createDataFrame(rows, SCORE_QUEUE)
    assert by_slot(Q.run_lookup(queue, runs, AS_OF), "set_temp", "out_temp_diff", "temp_diff", "score") == {ONE: (200, 1, 2, 5)}
    assert set(by_slot(Q.dequeue_scored(queue, runs))) == {NINE, TWO}  # run two started at another time
    assert by_slot(Q.queue_orphans(queue, runs), "kind") == {NINE: ("queue_only",), TWO: ("queue_only",), THREE: ("run_only",)}
    waiting = int((AS_OF - day_before).total_seconds())
    assert list(map(tuple, Q.queue_backlog(queue, AS_OF).collect())) == [(DEV, 2, naive(day_before), waiting)]


def test_dirt_in_readings_and_range_scan(spark):
    again = reading(BOILER_SENSOR, 0, 1)
    rows = [again, again, reading(BOILER_SENSOR, 0, 2, landed=3601), reading(BOILER_SENSOR, 0, None, suffix=TWO, landed=3600), reading(BOILER_SENSOR, 10, 1)]
    landed = spark.createDataFrame(rows, SENSOR_READINGS)
    assert list(map(tuple, R.readings_quality(landed).collect())) == [(DEV, BOILER_SENSOR, 5, 1, 1, 1, 1, 1)]
    found = RD.sensor_range_scan(landed, DEV, BOILER_SENSOR, START, START + dt.timedelta(seconds=10)).collect()
    assert sorted((r["suffix"], r["value"]) for r in found) == [(ONE, 2), (TWO, None)]


def test_rejected_cells(spark):
    # Made-up legacy cells: one bad number in each imported table, one key cut short.
    reading_key, run_key, plan_key = f"{DEV}_{BOILER_SENSOR}_8232000000_{ONE}", f"{DEV}_8232000000_{DEV}_8233000000_{ONE}", f"{DEV}_8233000000_{ONE}"
    bad = [("readings", reading_key, "cd", "1.5"), ("runs", run_key, "score", "x"), ("scenarios", plan_key, "group", "7 "), ("runs", run_key[:-1], "score", "1")]
    good = [("runs", run_key, "settemp", "200"), ("scenarios", plan_key, "run0", "any text")]
    cells = spark.createDataFrame([(key, table, qualifier, value, START) for table, key, qualifier, value in bad + good], KV_CELLS)
    assert sorted(tuple(r)[:4] for r in CE.import_rejects(cells).collect()) == sorted(bad)


def test_publishing_leaves_older_files_alone(spark, scratch):
    plan = (DEV, dt.datetime(2026, 3, 2, tzinfo=UTC), ONE, 0, 1, 1, 2, ["a"] * 6)
    store, files = f"{scratch}/store", lambda: set(spark.read.parquet(f"{scratch}/store").inputFiles())
    CJ.create_catalog_store(spark, spark.createDataFrame([plan], PLAN_CATALOG), store)
    before = files()
    for attempt in range(2):
        for day in (24, 25):
            at = dt.datetime(2026, 3, day, tzinfo=UTC)
            version = spark.createDataFrame([(DEV, at, ONE, 0, day, 1, 2, ["b"] * 6)], PLAN_CATALOG)
            CJ.publish_version(spark, version, store, f"{scratch}/stage", at)
            assert before <= files()
        before = before if attempt else files() - {f for f in files() if "published=2026" in f}
    assert sorted(r["score"] for r in CJ.read_catalog_store(spark, store).collect()) == [1, 24, 25]


def test_only_touched_days_are_read(spark, readings, runs, scratch):
    old = runs.where(F.col("slot") == ONE).withColumn("start_ts", F.lit(START - dt.timedelta(days=90)))
    lo, hi, days = S.window_bounds(runs.unionByName(old))
    today = (START.date() - dt.date(1970, 1, 1)).days
    assert (hi - lo, days) == (90 * 86400 + 6 * 3600, [today - 90, today])
    RD.load_readings(spark, readings, scratch + "/readings")
    pruned = RD.prune_to_range(RD.read_store(spark, scratch + "/readings", keep_partitions=True), lo, hi, days)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "day#" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0] and " IN (" in plan.split("PartitionFilters: [")[1]
    assert pruned.count() == readings.count()
