"""Worked cases: drifting cluster centres, outside temperature at run start, strict documents and cells, wide merges."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from thermoloop.operators.condition_checks import cluster_drift, run_outside_temp
from thermoloop.schemas import HEATING_RUNS, PLAN_CATALOG
from thermoloop.sources.cells import import_catalog_cells
from thermoloop.sources.readings import choose_shards, keyed_readings, load_readings, merge_into_store, read_store
from thermoloop.sources.tables import replace_partitions
from thermoloop.sources.weather import weather_ingest
from thermoloop.streaming.incremental_scoring import score_batch, score_waiting, scoring_state

UTC = dt.timezone.utc
DAY1, DAY2, DAY3 = (dt.datetime(2026, 1, d, tzinfo=UTC) for d in (1, 2, 3))


def catalog(spark, rows):
    """Rows of (version, slot, group, score, outside, inside) for one device."""
    full = [{"device_id": "d", "version_ts": v, "slot": s, "group_id": g, "score": c, "out_temp_diff": o, "temp_diff": i, "steps": []} for v, s, g, c, o, i in rows]
    return spark.createDataFrame(full, PLAN_CATALOG)


def test_centres_are_compared_with_the_nearest_of_the_previous_version(spark):
    rows = [
        (DAY1, "1", 0, 10, 0, 0), (DAY1, "2", 1, 10, 100, 0), (DAY1, "3", 2, 50, 3, 4),  # the last won no cluster
        (DAY2, "1", 7, 12, 3, 4), (DAY2, "2", 7, 11, 100, 1), (DAY2, "3", 5, 60, 0, 0),
        (DAY3, "1", 4, 9, 1, 1), (DAY3, "2", None, 20, 1, 1),
    ]
    got = {(r["version_ts"].day, r["group_id"]): (r["out_temp_diff"], r["prev_group_id"], r["moved"]) for r in cluster_drift(catalog(spark, rows)).collect()}
    assert got == {(2, 7): (100, 1, 1.0), (3, 4): (1, 7, 99.0)}


def test_outside_temperature_is_the_last_one_up_to_the_start(spark):
    def run(device, start, out):
        return {"device_id": device, "start_ts": start, "version_ts": DAY1, "slot": "1", "set_temp": 200, "out_temp_diff": out, "temp_diff": 0, "score": None, "loaded_ts": start}

    runs = spark.createDataFrame([run("a", DAY2, 150), run("a", DAY2, 150), run("a", DAY1, 150), run("b", DAY2, 1), run("c", DAY3, None)], HEATING_RUNS)
    devices = spark.createDataFrame([("a", 1), ("c", 1), ("b", None)], "device_id string, city_id long")
    temps = spark.createDataFrame([(1, DAY2, 490, 1), (1, DAY3, 700, 2), (None, DAY1, 5, 3)], "city_id long, ts timestamp, temp_centi int, ingest_seq long")
    got = sorted((r["device_id"], r["start_ts"].day, r["temp_centi"], r["deviation_centi"]) for r in run_outside_temp(runs, devices, temps).collect())
    assert got == [("a", 1, None, None), ("a", 2, 490, 10), ("b", 2, None, None), ("c", 3, 700, None)]


# Documents made up for the test: each must be rejected without stopping the job.
BAD_DOCUMENTS = [
    '{"dt":1700000000,"main":{"temp":"NaN"}}', '{"dt":1700000000,"main":{"temp":"Infinity"}}', '{"dt":1700000000,"main":{"temp":1e12}}',
    '{"dt":99999999999999999,"main":{"temp":280}}', '{"dt":1700000000,"main":{"temp":280}} oops', "{'dt':1700000000,'main':{'temp':280}}",
]


def test_no_weather_document_stops_the_job(spark):
    good = '{"id":7,"dt":1700000000,"main":{"temp":280.15}}'
    accepted, rejects = weather_ingest(spark.createDataFrame(list(enumerate([good, *BAD_DOCUMENTS])), "ingest_seq long, body string"))
    assert [(r["city_id"], r["temp_centi"]) for r in accepted.collect()] == [(7, 700)]
    assert sorted(r["ingest_seq"] for r in rejects.collect()) == list(range(1, len(BAD_DOCUMENTS) + 1))


def test_catalog_cells_reject_newlines_and_impossible_times(spark):
    key = "0123abcd_8233871999_0000001"
    cells = [(key, "scenarios", "score", "7\n", DAY1), (key, "scenarios", "iepoch", "99999999999999999", DAY1), (key + "\n", "scenarios", "score", "7", DAY1)]
    rows, rejects = import_catalog_cells(spark.createDataFrame(cells, "row_key string, table_name string, qualifier string, value string, cell_ts timestamp"))
    assert [(r["score"], r["created_ts"]) for r in rows.collect()] == [(None, None)]
    assert rejects.count() == 3


def readings(spark, hours, value):
    times = spark.range(hours).select(F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 43_200).alias("ts"))
    return times.select(F.lit("0123abcd").alias("device_id"), F.lit("ti0A0001").alias("sensor_id"), "ts", F.lit("0000001").alias("suffix"), F.lit(value).alias("value"), F.lit(DAY1 if value == 1 else DAY2).alias("loaded_ts"))


def test_a_merge_may_touch_hundreds_of_folders_and_survives_a_crash(spark, scratch):
    first, second = readings(spark, 900, 1), readings(spark, 800, 2)
    load_readings(spark, first, f"{scratch}/store", shards=1)
    merge_into_store(spark, second, f"{scratch}/store", f"{scratch}/batch=1")
    expected = sorted(map(tuple, keyed_readings(first.unionByName(second)).collect()))
    assert sorted(map(tuple, read_store(spark, f"{scratch}/store").collect())) == expected
    # As after a crash that removed folders: the same batch again, from its finished stage.
    merge_into_store(spark, second.limit(0), f"{scratch}/store", f"{scratch}/batch=1")
    assert sorted(map(tuple, read_store(spark, f"{scratch}/store").collect())) == expected


def test_store_files_are_sorted_after_a_load_and_a_merge(spark, scratch):
    device, at = F.hex(F.xxhash64("suffix", "ts")), F.timestamp_seconds(F.lit(1_700_000_000) + F.unix_seconds("ts") % 7)
    landed = readings(spark, 30, 1).withColumn("device_id", device).withColumn("ts", at).repartition(4)
    load_readings(spark, landed, f"{scratch}/store", shards=1)
    for merged in (False, True):
        if merged:
            merge_into_store(spark, landed.withColumn("sensor_id", F.lit("bs0B0002")), f"{scratch}/store", f"{scratch}/batch=1")
        files = [pq.read_table(p, partitioning=None).select(["device_id", "sensor_id"]).to_pylist() for p in Path(f"{scratch}/store").glob("day=*/*/*.parquet")]
        keys = [[tuple(r.values()) for r in rows] for rows in files]
        assert sum(map(len, keys)) == (60 if merged else 30) and all(k == sorted(k) for k in keys)


def test_a_large_partition_is_written_by_several_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        replace_partitions(spark.range(200_000).withColumn("batch_id", F.lit(1)), f"{scratch}/t", ["batch_id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(spark.read.parquet(f"{scratch}/t").inputFiles()) > 1


def test_a_stray_timestamp_does_not_change_the_shards(spark):
    rows = readings(spark, 10, 1).withColumn("ts", F.lit(DAY1))
    stray = rows.limit(1).withColumn("ts", F.lit(dt.datetime(1971, 1, 1, tzinfo=UTC)))
    assert choose_shards(rows, 2) == choose_shards(rows.unionByName(stray), 2) == 5


@pytest.mark.parametrize("idle", [False, True])
def test_runs_are_scored_once_as_the_clock_advances(spark, scratch, idle):
    def upload(start):
        row = ("0123abcd", start, DAY1, "0000001", 200, 0, 0, None, start)
        return spark.createDataFrame([dict(zip(["device_id", "start_ts", "version_ts", "slot", "set_temp", "out_temp_diff", "temp_diff", "score", "loaded_ts"], row))], HEATING_RUNS)

    landed, hour = readings(spark, 1, 1), dt.timedelta(hours=1)
    score_batch(spark, upload(DAY1), 0, landed, scratch, DAY1)
    assert [r["scored_at"] for r in scoring_state(spark, scratch).collect()] == [None]
    if idle:
        score_waiting(spark, landed, scratch, DAY1 + 3 * hour)
        assert [r["scored_at"] is None for r in scoring_state(spark, scratch).collect()] == [False]
    score_batch(spark, upload(DAY2), 1, landed, scratch, DAY3)
    score_batch(spark, upload(DAY1), 2, landed, scratch, DAY3 + hour)
    state = scoring_state(spark, scratch).collect()
    assert sorted(r["start_ts"].day for r in state) == [1, 2]
    assert all(r["scored_at"] for r in state)
