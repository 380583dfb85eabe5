"""Worked cases: plans to run now, heating-up times, the effect of retraining, archived readings, the legacy import."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermoloop.operators.heating_advice import heatup_model, inside_status, learning_effect, next_plans
from thermoloop.plans.archive_jobs import archive_readings
from thermoloop.plans.legacy_import import migrate_legacy_store
from thermoloop.schemas import HEATING_RUNS, KV_CELLS, PLAN_CATALOG, SCORE_QUEUE, SENSOR_READINGS
from thermoloop.sources.readings import load_readings, read_store

T0 = dt.datetime(2026, 1, 10, 8, tzinfo=dt.timezone.utc)
DAY, HOUR, SECOND = dt.timedelta(days=1), dt.timedelta(hours=1), dt.timedelta(seconds=1)


def run(device, start, outside=0, inside=0, score=None, version=T0 - 90 * DAY, set_temp=200):
    return (device, start, version, "0000001", set_temp, outside, inside, score, start)


def reading(device, ts, value, sensor="ti0A0001", loaded=None):
    return (device, sensor, ts, "0000001", value, loaded or ts)


def test_next_plan_has_the_nearest_conditions_of_the_newest_version(spark):
    devices = spark.createDataFrame([("a", 1), ("b", None), ("c", 1)], "device_id string, city_id long")
    runs = spark.createDataFrame([run("a", T0 - DAY), run("a", T0 - 2 * DAY, set_temp=250), run("a", T0 + DAY, set_temp=300), run("c", T0 - DAY)], HEATING_RUNS)
    late = reading("a", T0 - 5 * SECOND, 100, loaded=T0 + SECOND)
    readings = spark.createDataFrame([reading("a", T0 - HOUR, 1900), reading("a", T0 - SECOND, -9999), reading("a", T0 - 2 * SECOND, None), late], SENSOR_READINGS)
    temps = spark.createDataFrame([(1, T0 - HOUR, 500, 1), (1, T0 + HOUR, 900, 2)], "city_id long, ts timestamp, temp_centi int, ingest_seq long")
    new, old = T0 - DAY, T0 - 9 * DAY
    # wanted conditions of device a: 2000 - 500 outside, 2000 - 1900 inside
    rows = [("a", old, "1", 0, 1, 150, 10), ("a", new, "2", 0, None, 151, 10), ("a", new, "4", 0, 7, 149, 10), ("a", new, "3", 0, 7, 150, 11), ("a", new, "5", 0, 1, 150, None), ("a", T0 + DAY, "6", 0, 1, 150, 10)]
    catalog = spark.createDataFrame([(*r, ["x", None]) for r in rows], PLAN_CATALOG)
    got = {r["device_id"]: tuple(r)[1:] for r in next_plans(devices, runs, inside_status(readings, T0), temps, catalog, T0).withColumn("version_ts", F.unix_seconds("version_ts")).collect()}
    assert got == {"a": (200, 1900, 500, int(new.timestamp()), "3", ["x", None]), "b": (None,) * 6, "c": (200, None, 500, None, None, None)}


def test_heating_time_follows_both_conditions_where_they_vary(spark):
    points = {"a": [(0, 0), (10, 0), (0, 10), (20, 30), (20, 30)], "line": [(0, 0), (1, 2), (3, 6)], "once": [(5, 5)]}
    starts = [(d, T0 + k * DAY, x, y) for d, some in points.items() for k, (x, y) in enumerate(some)]
    runs = [run(d, at, x, y) for d, at, x, y in starts] + [run("a", T0 + 50 * DAY, 900, 1)]  # the last never gets warm
    readings = [reading(d, at + (100 + 3 * x + 7 * y) * SECOND, 2000) for d, at, x, y in starts]
    model = heatup_model(spark.createDataFrame(runs + runs[:2], HEATING_RUNS), spark.createDataFrame(readings, SENSOR_READINGS))
    got = {r["device_id"]: tuple(r)[1:] for r in model.collect()}
    assert got["a"] == pytest.approx((5, 100, 3, 7))
    assert got["line"] == (3, None, None, None) and got["once"] == (1, None, None, None)


def test_versions_are_compared_with_earlier_ones_in_their_cluster(spark):
    v1, v2, v3 = (T0 - k * DAY for k in (30, 20, 10))
    runs = [run("a", T0, 0, 0, 100, v1), run("a", T0 + HOUR, 0, 0, 200, v1), run("a", T0, 0, 0, 90, v2), run("a", T0 + HOUR, 500, 0, 1000, v2), run("a", T0, 0, 0, 60, v3), run("a", T0 + HOUR, 500, 0, 800, v3)]
    got = [tuple(r)[2:] for r in learning_effect(spark, spark.createDataFrame(runs + runs[:1], HEATING_RUNS)).orderBy("version_ts").collect()]
    assert got == [(2, 0, None, None), (2, 1, 90.0, 150.0), (2, 2, 430.0, (130 + 1000) / 2)]


def test_archived_readings_leave_the_store_unless_a_queued_run_needs_them(spark, scratch):
    old = T0 - 100 * DAY
    landed = [reading("a", old, 5), reading("a", old + SECOND, None), reading("a", old + HOUR, -9999), reading("b", old, 7), reading("a", T0 - 90 * DAY, 1)]
    load_readings(spark, spark.createDataFrame(landed + landed[:1], SENSOR_READINGS), f"{scratch}/store")
    queue = spark.createDataFrame([("a", old + SECOND, T0, "1", "done", None)], SCORE_QUEUE)
    paths = archive_readings(spark, f"{scratch}/store", queue, f"{scratch}/archive", T0)
    summaries = {(r["device_id"], r["hour_ts"].minute, r["readings"], r["value_count"], r["min_value"], r["max_value"], r["value_sum"]) for r in spark.read.parquet(paths[0]).collect()}
    assert summaries == {("a", 0, 2, 1, 5, 5, 5), ("a", 0, 1, 1, -9999, -9999, -9999), ("b", 0, 1, 1, 7, 7, 7)}
    kept = read_store(spark, paths[1])
    assert sorted((r["device_id"], r["value"]) for r in kept.where("value is not null").collect()) == [("a", -9999), ("a", 1)] and kept.count() == 3
    assert archive_readings(spark, f"{scratch}/store", queue.limit(0), f"{scratch}/archive", T0) == paths  # what is finished stays


def test_legacy_import_reports_on_every_table(spark, scratch):
    scenario, rev = "0000000a_8300000000_0000001", "8200000000"
    good, lost = f"0000000a_{rev}_{scenario}", f"0000000a_{rev}_0000000a_8300000000_0000002"
    cells = [(scenario, "scenarios", "group", "3"), (good, "runs", "settemp", "200"), (lost, "runs", "settemp", "2x"), ("short", "runs", "settemp", "1")]
    cells += [(good, "queue", "cd", "tbc"), (good, "queue", "vepoch", "soon"), (f"0000000b_{rev}_{scenario}", "queue", "cd", "tbc"), (rev, "outside_temp", "curt", "-120"), (rev + "\n", "outside_temp", "curt", "1")]
    report = migrate_legacy_store(spark, spark.createDataFrame([(*c, T0) for c in cells], KV_CELLS), f"{scratch}/import")
    got = {r["table_name"]: tuple(r)[1:] for r in report.collect()}
    assert got == {"readings": (0, 0, 0, 0, None), "runs": (3, 1, 2, 1, 1), "queue": (2, 0, 2, 1, 1), "scenarios": (1, 0, 1, 0, None), "outside_temp": (2, 1, 1, 0, None)}
    assert [r["temp_centi"] for r in spark.read.parquet(f"{scratch}/import/outside_temp").collect()] == [-120]
