"""Edge rules on small made-up rows: boiler codes, the hourly scoring time, stale claims."""

from __future__ import annotations

import datetime as dt

from thermoloop.operators import scoring as S
from thermoloop.operators import work_queue as Q
from thermoloop.schemas import HEATING_RUNS, SCORE_QUEUE, SENSOR_READINGS

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 11, 3, 10, 0, 0, tzinfo=UTC)
DEV = "0000000c"


def test_boiler_codes(spark):
    rows = [(DEV, "bs0B0002", T0 + dt.timedelta(seconds=i), "0000001", v, T0) for i, v in enumerate([0, 1, 2, 3, -1])]
    rows.append((DEV, "bs0B0002", T0 + dt.timedelta(seconds=9), "0000001", None, T0))
    got = {r["value"]: (r["is_on"], r["is_off"], r["is_overflow"]) for r in S.boiler_states(spark.createDataFrame(rows, SENSOR_READINGS)).collect()}
    assert got == {
        0: (False, True, False),
        1: (True, False, False),
        2: (False, True, True),
        3: (False, True, False),
        -1: (False, True, False),
    }


def test_late_readings_scoring_time(spark):
    runs = spark.createDataFrame([(DEV, T0, T0, "0000001", 200, 1, 1, None, T0)], HEATING_RUNS)
    score_time = T0 + dt.timedelta(hours=1, minutes=5)  # first hh:05 strictly after the window end
    readings = spark.createDataFrame(
        [
            (DEV, "ti0A0001", T0 + dt.timedelta(seconds=10), "0000001", 2000, score_time),
            (DEV, "bs0B0002", T0 + dt.timedelta(seconds=11), "0000001", 1, score_time + dt.timedelta(seconds=1)),
        ],
        SENSOR_READINGS,
    )
    rows = S.late_readings(runs, readings).collect()
    assert len(rows) == 1
    assert rows[0]["score_time"] == score_time.replace(tzinfo=None)
    assert (rows[0]["late_count"], rows[0]["window_count"]) == (1, 2)


def test_window_end_on_a_tick_moves_to_the_next_tick(spark):
    start = T0 - dt.timedelta(hours=1) + dt.timedelta(minutes=5)  # window ends exactly at 10:05
    runs = spark.createDataFrame([(DEV, start, T0, "0000001", 200, 1, 1, None, T0)], HEATING_RUNS)
    readings = spark.createDataFrame(
        [(DEV, "ti0A0001", start + dt.timedelta(seconds=1), "0000001", 2000, T0 + dt.timedelta(hours=2))], SENSOR_READINGS
    )
    rows = S.late_readings(runs, readings).collect()
    assert rows[0]["score_time"] == (T0 + dt.timedelta(hours=1, minutes=5)).replace(tzinfo=None)


def test_stuck_claims(spark):
    as_of = dt.datetime(2026, 3, 25, tzinfo=UTC)

    def row(slot, status, claimed_age):
        claimed = None if claimed_age is None else as_of - dt.timedelta(seconds=claimed_age)
        return (DEV, as_of - dt.timedelta(days=2), as_of - dt.timedelta(days=9), slot, status, claimed)

    queue = spark.createDataFrame(
        [
            row("0000001", "running", 7200),
            row("0000002", "running", 7201),
            row("0000003", "running", None),
            row("0000004", "Running", 9999),
            row("0000005", "tbc", 9999),
        ],
        SCORE_QUEUE,
    )
    runs = spark.createDataFrame([], HEATING_RUNS)
    readings = spark.createDataFrame([], SENSOR_READINGS)
    got = {r["slot"]: (r["has_run"], r["has_temperature"]) for r in Q.stuck_runs(queue, runs, readings, as_of).collect()}
    assert got == {"0000002": (False, False), "0000003": (False, False)}


def test_latest_catalog_is_not_filled_from_older_versions(spark):
    from thermoloop.operators import catalog as C
    from thermoloop.schemas import PLAN_CATALOG

    v0, v1 = T0 - dt.timedelta(days=2), T0 - dt.timedelta(days=1)
    rows = [(DEV, v0, f"{i:07d}", 1, 10, 0, 0, ["s"] * 6) for i in range(12)]
    rows += [(DEV, v1, f"{i:07d}", 2, 20, 0, 0, ["t"] * 6) for i in range(5)]  # a cut-short write
    latest = C.catalog_latest(spark.createDataFrame(rows, PLAN_CATALOG)).collect()
    assert len(latest) == 5 and {r["version_ts"] for r in latest} == {v1.replace(tzinfo=None)}


def test_cells_tie_on_write_time_goes_to_greatest_value(spark):
    from thermoloop.schemas import KV_CELLS
    from thermoloop.sources import cells as CE

    # Made-up legacy reading cells written twice in the same instant.
    key = "0000000c_bs0B0002_8232000000_0000001"
    cells = spark.createDataFrame(
        [(key, "readings", "cd", "5", T0), (key, "readings", "cd", "7", T0), (key, "readings", "cd", "9", T0 - dt.timedelta(seconds=1))],
        KV_CELLS,
    )
    rows, rejects = CE.decode_row_keys(cells)
    r = rows.collect()
    assert [(x["sensor_id"], x["suffix"], x["value"]) for x in r] == [("bs0B0002", "0000001", 7)]
    assert rejects.count() == 0


def test_weather_merge_rules(spark):
    from thermoloop.schemas import OUTDOOR_TEMPS
    from thermoloop.sources import weather as WE

    t = T0.replace(tzinfo=None)
    stored = spark.createDataFrame([(7, T0, 100, 50), (None, T0, 300, 5)], OUTDOOR_TEMPS)
    new = spark.createDataFrame([(7, T0, 200, 40), (None, T0, 400, 6), (None, T0, 500, 4)], OUTDOOR_TEMPS)
    got = {(r["city_id"], r["ts"]): (r["temp_centi"], r["ingest_seq"]) for r in WE.weather_upsert(stored, new).collect()}
    # The stored row with the greater sequence survives; a null city is one city.
    assert got == {(7, t): (100, 50), (None, t): (400, 6)}


def test_outside_temp_gaps_worked_case(spark):
    from thermoloop.schemas import OUTDOOR_TEMPS
    from thermoloop.sources import weather as WE

    hours = [0, 1, 4, 5, 9]
    rows = [(7, T0 + dt.timedelta(hours=h, minutes=10), 0, h) for h in hours] + [(None, T0 + dt.timedelta(hours=20), 0, 99)]
    gaps = sorted((r["gap_start"], r["missing_hours"]) for r in WE.outside_temp_gaps(spark.createDataFrame(rows, OUTDOOR_TEMPS)).collect())
    t = T0.replace(tzinfo=None)
    assert gaps == [(t + dt.timedelta(hours=2), 2), (t + dt.timedelta(hours=6), 3)]


def test_runs_missing_scenario_worked_case(spark):
    from thermoloop.operators import catalog as C
    from thermoloop.schemas import PLAN_CATALOG

    v = T0 - dt.timedelta(days=1)
    catalog = spark.createDataFrame([(DEV, v, "0000001", 1, 1, 0, 0, ["a"] * 6)], PLAN_CATALOG)
    runs = spark.createDataFrame(
        [
            (DEV, T0, v, "0000001", 200, 1, 1, None, T0),
            (DEV, T0, v, "0000002", 200, 1, 1, None, T0),
            (DEV, T0, v - dt.timedelta(days=1), "0000001", 200, 1, 1, None, T0),
        ],
        HEATING_RUNS,
    )
    got = sorted((r["slot"], r["version_exists"]) for r in C.runs_missing_scenario(runs, catalog).collect())
    assert got == [("0000001", False), ("0000002", True)]
