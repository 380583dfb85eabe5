"""Present values of sensors, kept up to date as readings arrive, against a plain pass over all readings."""

from __future__ import annotations

import datetime as dt
import random

from conftest import assert_same_rows, data_dir, duck_query
from thermoloop.operators.sensor_status_sql import SENSOR_STATUS_SQL
from thermoloop.plans.queries import sensor_status_stream
from thermoloop.schemas import SENSOR_READINGS
from thermoloop.streaming import landings, status_stream
from thermoloop.streaming.status_stream import current_status, update_status

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def reading(sensor: str, hour: int, value: int | None, loaded: int, suffix: str = "0000001"):
    return ("a", sensor, START + dt.timedelta(hours=hour), suffix, value, START + dt.timedelta(days=90, seconds=loaded))


def plain_status(rows) -> dict[str, tuple]:
    newest, status = {}, {}
    for _, sensor, ts, suffix, value, loaded in rows:
        landing = (loaded, -99999 if value is None else value)
        newest[sensor, ts, suffix] = max(newest.get((sensor, ts, suffix), landing), landing)
    for (sensor, ts, _), (_, value) in newest.items():
        if value not in (-99999, -9999):
            status[sensor] = max(status.get(sensor, (ts, value)), (ts, value))
    return status


def status_in(spark, out) -> dict[str, tuple]:
    return {r["sensor_id"]: (r["ts"].replace(tzinfo=dt.timezone.utc), r["value"]) for r in current_status(spark, out).collect()}


def feed(spark, out, batches, first: int = 0):
    for i, rows in enumerate(batches, first):
        update_status(spark, spark.createDataFrame(rows, SENSOR_READINGS), i, out)


def test_replaced_readings_correct_the_status(spark, scratch):
    first = [reading("s", 1, 10, 0), reading("s", 60, 20, 0), reading("s", 100, 30, 0), reading("t", 5, 7, 0)]
    later = [reading("s", 100, -9999, 1), reading("s", 2, 11, 1), reading("t", 5, None, 1)]  # hour 60 lies on a day without news
    feed(spark, scratch, [first])
    assert {s: v for s, (_, v) in status_in(spark, scratch).items()} == {"s": 30, "t": 7}
    feed(spark, scratch, [later], 1)
    assert status_in(spark, scratch) == plain_status(first + later) == {"s": (START + dt.timedelta(hours=60), 20)}


def test_any_split_into_batches_gives_the_same_status(spark, scratch, monkeypatch):
    monkeypatch.setattr(landings, "SLOTS", 3)  # folds on the way
    pick = random.Random(3)
    rows = [reading(pick.choice("stuv"), pick.randrange(100), pick.choice([1, 2, 3, None, -9999]), pick.randrange(9), pick.choice("12")) for _ in range(160)]
    rows += [reading(s, h, None, 10, x) for s in "st" for h in range(60, 100) for x in "12"]  # takes the newest values back
    batches = [rows[i : i + 48] for i in range(0, len(rows), 48)]
    feed(spark, scratch, batches[:4])
    feed(spark, scratch, batches[3:], 3)  # as after a restart: the last batch comes again
    assert status_in(spark, scratch) == plain_status(rows)


def test_only_corrections_search_the_history(spark, scratch, monkeypatch):
    looked, readings_of = [], status_stream.readings_of
    monkeypatch.setattr(status_stream, "readings_of", lambda spark, out, sensors, days=None: looked.append((sensors.count(), days)) or readings_of(spark, out, sensors, days))
    feed(spark, scratch, [[reading("s", 50, 1, 0), reading("t", 50, 1, 0)], [reading("s", 2, 5, 1), reading("t", 51, -9999, 1)]])
    assert [n for n, _ in looked] == [2, 0, 1, 0] and looked[2][1] == [dt.date(2026, 1, 3)]


def test_status_of_landed_readings_equals_sql(spark):
    folder = data_dir("sf0.001")
    assert_same_rows(sensor_status_stream(spark, folder), duck_query(folder, SENSOR_STATUS_SQL), ["device_id", "sensor_id"])
