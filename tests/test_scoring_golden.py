"""Worked scoring cases, on both physical strategies of the hour-window join.

Devices, runs and readings here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thermoloop.operators import scoring as S
from thermoloop.operators import windows as W
from thermoloop.schemas import HEATING_RUNS, SENSOR_READINGS

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 11, 3, 8, 0, 0, tzinfo=UTC)
LOADED = dt.datetime(2025, 11, 3, 12, 0, 0, tzinfo=UTC)
TEMP, BOILER = "ti0A0001", "bs0B0002"

# case: (temperature readings, boiler readings, expected terms), readings as
# (seconds from start, value); set_temp is 200 so the target is 2000.
CASES = {
    "a_last_hit": (
        [(0, 1950), (600, 2000), (1200, 2010), (1800, 1990)],
        [(0, 0), (1, 1), (2, 1), (3, 0), (4, 1)],
        dict(starts=2, on_time=3, overflows=0, peak=2010, ttt=1200, score=3906, score_first=3306),
    ),
    "b_miss_and_overflow": (
        [(0, 1900), (1800, 1980)],
        [(0, 2), (1, 1), (2, 1)],
        dict(starts=1, on_time=2, overflows=1, peak=1980, ttt=4200, score=11404, score_first=11404),
    ),
    "c_window_edges": (
        [(-1, 2500), (0, 2000), (3599, 2000), (3600, 2500)],
        [(-1, 0), (0, 1), (3599, 0), (3600, 1)],
        dict(starts=0, on_time=1, overflows=0, peak=2000, ttt=3599, score=3601, score_first=2),
    ),
    "d_gap_and_free_overflow": (
        [(10, 2000)],
        [(0, 0), (2, 1), (3, 2), (4, 0), (5, 1)],
        dict(starts=1, on_time=2, overflows=0, peak=2000, ttt=10, score=614, score_first=614),
    ),
    "e_same_second_duplicates": (
        [(10, 2000)],
        [(0, 0), (0, 2), (1, 1), (1, 1)],
        dict(starts=4, on_time=2, overflows=2, peak=2000, ttt=10, score=6014, score_first=6014),
    ),
    "f_no_boiler": (
        [(10, 2000)],
        [],
        dict(starts=0, on_time=0, overflows=0, peak=2000, ttt=10, score=10, score_first=10),
    ),
    "g_no_temperature": (
        [],
        [(0, 1)],
        dict(starts=0, on_time=1, overflows=0, peak=None, ttt=4200, score=None, score_first=None),
    ),
}


def _device(i: int) -> str:
    return f"{i:08x}"


def _build(spark, start: dt.datetime):
    runs, readings = [], []
    for i, (name, (temps, boiler, _)) in enumerate(sorted(CASES.items())):
        dev = _device(i + 1)
        runs.append((dev, start, T0 - dt.timedelta(days=1), "0000001", 200, 10, 5, None, LOADED))
        for k, (off, v) in enumerate(temps):
            readings.append((dev, TEMP, start + dt.timedelta(seconds=off), "0000001", v, LOADED))
        for k, (off, v) in enumerate(boiler):
            # Same-second readings arrive under different suffixes.
            readings.append((dev, BOILER, start + dt.timedelta(seconds=off), f"{k:07d}", v, LOADED))
    return spark.createDataFrame(runs, HEATING_RUNS), spark.createDataFrame(readings, SENSOR_READINGS)


@pytest.fixture(params=["broadcast", "shuffle"])
def strategy(request, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr(W, "BROADCAST_RUN_HOURS", 0)
    return request.param


# Starting on the hour keeps each window in one hour; starting at :59:30
# makes every window span two hours, so pairs cross the hour boundary.
@pytest.mark.parametrize("start", [T0, T0 + dt.timedelta(minutes=59, seconds=30)])
def test_golden_cases(spark, strategy, start):
    runs, readings = _build(spark, start)
    last = {r["device_id"]: r for r in S.run_score(runs, readings).collect()}
    first = {r["device_id"]: r for r in S.run_score(runs, readings, pick="first").collect()}
    for i, (name, (_, _, exp)) in enumerate(sorted(CASES.items())):
        got, got_first = last[_device(i + 1)], first[_device(i + 1)]
        assert got["starts"] == exp["starts"], name
        assert got["on_time"] == exp["on_time"], name
        assert got["overflows"] == exp["overflows"], name
        assert got["peak"] == exp["peak"], name
        assert got["time_to_target"] == exp["ttt"], name
        assert got["score"] == exp["score"], name
        assert got_first["score"] == exp["score_first"], name


def test_overlapping_runs_share_readings(spark, strategy):
    dev = "0000aaaa"
    runs = spark.createDataFrame(
        [
            (dev, T0, T0, "0000001", 200, 1, 1, None, LOADED),
            (dev, T0 + dt.timedelta(seconds=1800), T0, "0000002", 200, 1, 1, None, LOADED),
            # An exact copy of the first run counts once.
            (dev, T0, T0, "0000001", 200, 1, 1, None, LOADED),
        ],
        HEATING_RUNS,
    )
    readings = spark.createDataFrame(
        [
            (dev, BOILER, T0 + dt.timedelta(seconds=2000), "0000001", 0, LOADED),
            (dev, BOILER, T0 + dt.timedelta(seconds=2001), "0000001", 1, LOADED),
            (dev, TEMP, T0 + dt.timedelta(seconds=2500), "0000001", 2100, LOADED),
        ],
        SENSOR_READINGS,
    )
    rows = S.run_score(runs, readings).orderBy("slot").collect()
    assert len(rows) == 2
    for r in rows:
        assert (r["starts"], r["on_time"], r["peak"]) == (1, 1, 2100)
    assert rows[0]["time_to_target"] == 2500 and rows[1]["time_to_target"] == 700


def test_latest_landing_and_cutoff(spark, strategy):
    dev = "0000bbbb"
    later = LOADED + dt.timedelta(hours=5)
    runs = spark.createDataFrame(
        [(dev, T0, T0, "0000001", 200, 1, 1, None, LOADED)], HEATING_RUNS
    ).withColumn("cutoff", F.lit(LOADED))
    readings = spark.createDataFrame(
        [
            (dev, TEMP, T0 + dt.timedelta(seconds=5), "0000001", 1990, LOADED),
            # Landed again later with another value: the later landing wins.
            (dev, TEMP, T0 + dt.timedelta(seconds=5), "0000001", 2050, later),
            # A later null landing hides the key entirely.
            (dev, TEMP, T0 + dt.timedelta(seconds=9), "0000001", 2400, LOADED),
            (dev, TEMP, T0 + dt.timedelta(seconds=9), "0000001", None, later),
        ],
        SENSOR_READINGS,
    )
    d = runs.select("device_id", "start_ts", "version_ts", "slot", "set_temp", "cutoff")
    full = S.with_terms(d, S.score_terms(d, readings)).collect()[0]
    assert full["peak"] == 2050
    as_of_load = S.with_terms(d, S.score_terms(d, readings, cutoff_col="cutoff")).collect()[0]
    assert as_of_load["peak"] == 2400


def test_boiler_transitions_multiply(spark, strategy):
    runs, readings = _build(spark, T0)
    pairs = S.boiler_transitions(runs, readings).collect()
    dev_e = _device(sorted(CASES).index("e_same_second_duplicates") + 1)
    e_pairs = [p for p in pairs if p["device_id"] == dev_e]
    assert len(e_pairs) == 4
    assert sorted(p["off_value"] for p in e_pairs) == [0, 0, 2, 2]
