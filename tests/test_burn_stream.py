"""Burns kept up to date as readings arrive, against a plain count over all readings; level disk use of the streams."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from thermoloop.schemas import BOILER_SENSOR, SENSOR_READINGS
from thermoloop.sources.readings import keyed_readings
from thermoloop.sources.tables import read_table
from thermoloop.streaming import landings, readings_stream, store
from thermoloop.streaming.burn_stream import current_burns, run_burn_stream, update_burns

UTC = dt.timezone.utc
START = dt.datetime(2025, 12, 1, 0, 59, tzinfo=UTC)  # a minute before an hour ends


def at(second: int) -> dt.datetime:
    return START + dt.timedelta(seconds=second)


def reading(device: str, second: int, value: int | None, loaded: int, suffix: str = "0000001", sensor: str = BOILER_SENSOR):
    return (device, sensor, at(second), suffix, value, at(10**6 + loaded))


def plain_burns(rows) -> list[tuple]:
    """Burns by the definition, second by second."""
    newest = {}
    for device, sensor, ts, suffix, value, loaded in rows:
        if sensor == BOILER_SENSOR:
            key = (device, ts, suffix)
            newest[key] = max(newest.get(key, (loaded, -99)), (loaded, -99 if value is None else value))
    on = {}
    for (device, ts, _), (_, value) in newest.items():
        if value != -99:
            on[device, ts] = on.get((device, ts), False) or value == 1
    burns, last = [], None
    for (device, ts), is_on in sorted(on.items()):
        if is_on and last and last[0] == device and last[2] and (ts - last[1]).total_seconds() <= 60:
            burns[-1][2:] = [ts, burns[-1][3] + 1]
        elif is_on:
            burns.append([device, ts, ts, 1])
        last = (device, ts, is_on)
    return [tuple(b) for b in burns]


def burns_in(spark, out) -> list[tuple]:
    rows = current_burns(spark, out).orderBy("device_id", "start_ts").collect()
    return [(r[0], r[1].replace(tzinfo=UTC), r[2].replace(tzinfo=UTC), r[3]) for r in rows]


def feed(spark, out, batches, first: int = 0):
    for i, rows in enumerate(batches, first):
        update_burns(spark, spark.createDataFrame(rows, SENSOR_READINGS), i, out)


def test_late_readings_join_split_and_remove_burns(spark, scratch):
    first = [reading("a", s, 1, 0) for s in [*range(0, 40), *range(110, 150), 400]] + [reading("b", 5, 1, 0)]
    feed(spark, scratch, [first])
    assert [b[3] for b in burns_in(spark, scratch)] == [40, 40, 1, 1]
    joins = [reading("a", 75, 1, 1)]  # closes a silence of 70 seconds, over the end of an hour
    feed(spark, scratch, [joins], 1)
    assert [b[3] for b in burns_in(spark, scratch)] == [81, 1, 1]
    splits, vanishes = [reading("a", 20, 0, 2), reading("a", 90, 2, 2)], [reading("a", 400, None, 2), reading("b", 5, 0, 2)]
    feed(spark, scratch, [splits + vanishes], 2)
    assert burns_in(spark, scratch) == plain_burns(first + joins + splits + vanishes)
    assert [b[3] for b in burns_in(spark, scratch)] == [20, 20, 40]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_into_batches_gives_the_same_burns(spark, scratch, monkeypatch, seed):
    monkeypatch.setattr(landings, "SLOTS", 3)  # folds twice on the way
    pick = random.Random(seed)
    rows = []
    for device in ("a", "b"):
        for _ in range(25):
            begin, value = pick.randrange(9000), pick.choice([1, 1, 1, 0, 2, None])
            rows += [reading(device, begin + s, value, pick.randrange(50), pick.choice(["0000001", "0000002"])) for s in range(0, pick.randrange(1, 300), pick.choice([1, 7, 59]))]
    rows += [reading("a", 10, 1, 3, sensor="ti0A0001"), *pick.sample(rows, 40)]  # another sensor, and repeated readings
    pick.shuffle(rows)
    cuts = sorted(pick.sample(range(len(rows)), 6))
    batches = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
    feed(spark, scratch, batches[:4])
    feed(spark, scratch, batches[3:], 3)  # as after a restart: the last batch comes again
    assert burns_in(spark, scratch) == plain_burns(rows)


def test_burn_stream_goes_on_after_a_restart(spark, scratch):
    landing = f"{scratch}/landing"
    readings = read_table(spark, data_dir("sf0.001"), "sensor_readings").where(F.col("sensor_id") == BOILER_SENSOR)
    late = F.xxhash64("ts", "suffix") % 5 == 0
    readings.where(~late).coalesce(1).write.mode("append").parquet(landing)
    run_burn_stream(spark, landing, f"{scratch}/out", 1)
    readings.where(late).coalesce(1).write.mode("append").parquet(landing)
    run_burn_stream(spark, landing, f"{scratch}/out", 1)
    rows = [(r[0], r[1], r[2].replace(tzinfo=UTC), r[3], r[4], r[5].replace(tzinfo=UTC)) for r in readings.collect()]
    assert burns_in(spark, f"{scratch}/out") == plain_burns(rows)


def size_of(folder: str) -> int:
    return sum(p.stat().st_size for p in Path(folder).rglob("*.parquet"))


def test_disk_stays_level_over_many_small_batches(spark, scratch):
    path, sizes = f"{scratch}/store", []
    for i in range(50):
        batch = spark.createDataFrame([reading("a", s, i % 3, i) for s in range(300)], SENSOR_READINGS).coalesce(1)
        readings_stream.land_readings(spark, batch, path, i)
        sizes.append(size_of(scratch))
    assert max(sizes[33:]) <= 1.05 * max(sizes[:33])
    readings_stream.land_readings(spark, batch, path, 49)  # a replay
    found = readings_stream.current_readings(spark, path).collect()
    assert len(found) == 300 and {r["value"] for r in found} == {49 % 3}
    readings_stream.fold_readings(spark, path)
    assert readings_stream.current_readings(spark, path).count() == 300


def test_a_merge_cut_short_is_finished_from_its_stage(spark, scratch, monkeypatch):
    rows = [spark.createDataFrame([reading("a", s, v, v) for s in range(50)], SENSOR_READINGS) for v in (1, 2)]
    readings_stream.merge_into_store(spark, rows[0], f"{scratch}/store", f"{scratch}/stage/0")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as crash, pytest.raises(InterruptedError):
        crash.setattr(store, "replace_partitions", stop)
        readings_stream.merge_into_store(spark, rows[1], f"{scratch}/store", f"{scratch}/stage/1")
    readings_stream.merge_into_store(spark, rows[1], f"{scratch}/store", f"{scratch}/stage/1")
    found = readings_stream.read_store(spark, f"{scratch}/store").collect()
    assert len(found) == keyed_readings(rows[0].unionByName(rows[1])).count() and {r["value"] for r in found} == {2}
    assert not list(Path(f"{scratch}/stage/0").glob("attempt-*"))
