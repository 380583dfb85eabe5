"""k-means against a brute-force model and its laws, report tolerances, job reruns and stream restarts."""

from __future__ import annotations

import datetime as dt
import math
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck_query
from thermoloop.operators import clustering as K
from thermoloop.operators import reports as R
from thermoloop.operators import scoring as S
from thermoloop.plans import scoring_jobs as SJ
from thermoloop.sources import readings_sql, weather_sql
from thermoloop.sources.tables import read_table
from thermoloop.streaming.readings_stream import run_readings_stream
from thermoloop.streaming.weather_stream import run_weather_stream

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 25, tzinfo=UTC)


def lloyd_brute_force(points: list[tuple[int, int]], k: int = 10, max_iter: int = 200):
    """Plain Lloyd iterations from the sorted-distinct start, ties to the lower centre."""
    pts = np.array(points, dtype=float)
    distinct = sorted(set(points))
    m = len(distinct)
    kd = min(k, m)
    centers = np.array([distinct[(i * m) // kd] for i in range(kd)], dtype=float)
    assign = None
    for _ in range(max_iter):
        d2 = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new = d2.argmin(axis=1)
        for c in range(kd):
            mask = new == c
            if mask.any():
                centers[c] = pts[mask].mean(axis=0)
        if assign is not None and (new == assign).all():
            break
        assign = new
    return centers, np.bincount(new, minlength=kd)


def test_kmeans_per_device_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows, per_device = [], {}
    for d in range(4):
        dev = f"{d:08x}"
        n = [3, 12, 60, 150][d]
        blobs = rng.integers(-200, 200, size=(4, 2))
        pts = [tuple(int(v) for v in blobs[i % 4] + rng.integers(-15, 15, size=2)) for i in range(n)]
        pts += pts[:5]  # repeated conditions count once per run
        per_device[dev] = pts
        for j, (x, y) in enumerate(pts):
            rows.append((dev, dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(hours=j), dt.datetime(2024, 12, 1, tzinfo=UTC), "0000001", x, y, 1000 + j))
    training = spark.createDataFrame(
        rows, "device_id string, start_ts timestamp, version_ts timestamp, slot string, out_temp_diff int, temp_diff int, score bigint"
    )
    handled, assign = [], K._assign_per_device
    monkeypatch.setattr(K, "_assign_per_device", lambda points, centers: handled.append(assign(points, centers).count()) or assign(points, centers))
    got = K.kmeans_per_device(spark, training).collect()
    steps = handled[:-1]  # the last one assigns all points again
    assert steps == sorted(steps, reverse=True) and steps[-1] < steps[0] == handled[-1]
    for dev, pts in per_device.items():
        centers, members = lloyd_brute_force(pts)
        mine = sorted((r["cluster_id"], r["out_temp_diff"], r["temp_diff"], r["members"]) for r in got if r["device_id"] == dev)
        assert len(mine) == len(centers)
        for (cid, x, y, n), (ex, ey), en in zip(mine, centers, members):
            assert math.isclose(x, ex, abs_tol=1e-9) and math.isclose(y, ey, abs_tol=1e-9), (dev, cid)
            assert n == en, (dev, cid)


def test_kmeans_fit_laws(spark):
    training = K.scored_runs(read_table(spark, data_dir("sf0.01"), "heating_runs"))
    fit = K.kmeans_fit(spark, training).collect()
    assert 1 <= len(fit) <= 10
    assert len({(r["out_temp_diff"], r["temp_diff"]) for r in fit}) == len(fit)
    assert [r["cluster_id"] for r in sorted(fit, key=lambda r: (r["out_temp_diff"], r["temp_diff"]))] == list(range(len(fit)))
    assert sum(r["members"] for r in fit) == training.count()
    centers = K.fit_centers(spark, training)
    means = K.kmeans_assign(training, centers).groupBy("cluster_id").agg(F.avg("out_temp_diff").alias("mx"), F.avg("temp_diff").alias("my"))
    m = {r["cluster_id"]: r for r in means.collect()}
    for r in fit:
        if r["members"]:
            assert abs(r["out_temp_diff"] - m[r["cluster_id"]]["mx"]) <= 1.0
            assert abs(r["temp_diff"] - m[r["cluster_id"]]["my"]) <= 1.0


def test_score_percentiles_within_tolerance(spark):
    d = data_dir("sf0.01")
    scores = S.run_score(read_table(spark, d, "heating_runs"), read_table(spark, d, "sensor_readings")).cache()
    by_dev = {}
    for r in scores.where(F.col("score").isNotNull()).collect():
        by_dev.setdefault(r["device_id"], []).append(r["score"])
    for r in R.score_percentiles(scores).collect():
        vals = sorted(by_dev[r["device_id"]])
        assert r["runs"] == len(vals)
        for n, got in ((50, r["p50"]), (90, r["p90"]), (99, r["p99"])):
            target = math.ceil(n / 100 * len(vals))
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(vals) + 1e-9


def test_score_pending_runs_rerun_is_a_no_op(spark, scratch):
    d = data_dir("odd")
    q, runs, rd = (read_table(spark, d, n) for n in ("score_queue", "heating_runs", "sensor_readings"))
    first = SJ.score_pending_runs(spark, q, runs, rd, AS_OF, f"{scratch}/one")
    assert first.count() > 0
    q1 = spark.read.parquet(f"{scratch}/one/score_queue")
    r1 = spark.read.parquet(f"{scratch}/one/heating_runs")
    second = SJ.score_pending_runs(spark, q1, r1, rd, AS_OF, f"{scratch}/two")
    assert second.count() == 0
    q2 = spark.read.parquet(f"{scratch}/two/score_queue")
    r2 = spark.read.parquet(f"{scratch}/two/heating_runs")
    assert sorted(map(tuple, q2.collect())) == sorted(map(tuple, q1.collect()))
    assert sorted(map(tuple, r2.collect()), key=str) == sorted(map(tuple, r1.collect()), key=str)
    assert r1.count() == runs.count()
    failed = first.where(F.col("status_after") == "running").select("device_id", "start_ts", "version_ts", "slot")
    assert q1.join(failed, ["device_id", "start_ts", "version_ts", "slot"]).where(F.col("status") != "running").count() == 0


def _split_parquet(src: str, dest: Path, parts: int, order: str) -> list[Path]:
    """Write ``src`` sorted by ``order`` as ``parts`` files, oldest first."""
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = dest / f"part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        files.append(path)
    return files


def test_weather_stream_survives_restart(spark, scratch):
    d = data_dir("odd")
    staging, landing = Path(scratch) / "staging", Path(scratch) / "landing"
    staging.mkdir()
    landing.mkdir()
    files = _split_parquet(f"{d}/weather_docs.parquet", staging, 5, "ingest_seq")
    initial = read_table(spark, d, "outdoor_temps")
    out = f"{scratch}/out"
    for f in files[:2]:
        shutil.copy(f, landing / f.name)
    run_weather_stream(spark, str(landing), initial, out, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(f, landing / f.name)
    final = run_weather_stream(spark, str(landing), initial, out, max_files_per_trigger=1)
    assert_same_rows(final, duck_query(d, weather_sql.WEATHER_LOAD_SQL), ["city_id", "ts"])
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == rejects.select("ingest_seq").distinct().count()


def test_readings_stream_survives_restart(spark, scratch):
    d = data_dir("sf0.001")
    staging, landing = Path(scratch) / "staging", Path(scratch) / "landing"
    staging.mkdir()
    landing.mkdir()
    files = _split_parquet(f"{d}/sensor_readings.parquet", staging, 4, "loaded_ts")
    out = f"{scratch}/out"
    shutil.copy(files[0], landing / files[0].name)
    run_readings_stream(spark, str(landing), out, max_files_per_trigger=1)
    for f in files[1:]:
        shutil.copy(f, landing / f.name)
    final = run_readings_stream(spark, str(landing), out, max_files_per_trigger=1)
    assert_same_rows(final, duck_query(d, readings_sql.READINGS_LOAD_SQL), ["device_id", "sensor_id", "ts", "suffix"])


def test_incremental_scoring_survives_restart(spark, scratch):
    from thermoloop.streaming import incremental_scoring_sql
    from thermoloop.streaming.incremental_scoring import run_incremental_scoring

    d = data_dir("odd")
    staging, landing = Path(scratch) / "staging", Path(scratch) / "landing"
    staging.mkdir()
    landing.mkdir()
    files = _split_parquet(f"{d}/heating_runs.parquet", staging, 3, "loaded_ts")
    out = f"{scratch}/out"

    def readings():
        return read_table(spark, d, "sensor_readings")

    shutil.copy(files[0], landing / files[0].name)
    run_incremental_scoring(spark, str(landing), readings, out, AS_OF, max_files_per_trigger=1)
    for f in files[1:]:
        shutil.copy(f, landing / f.name)
    final = run_incremental_scoring(spark, str(landing), readings, out, AS_OF, max_files_per_trigger=1)
    key = ["device_id", "start_ts", "version_ts", "slot"]
    assert final.count() == final.select(*key).distinct().count()
    assert_same_rows(final, duck_query(d, incremental_scoring_sql.INCREMENTAL_SCORING_SQL), key)


def test_readings_that_land_while_the_scoring_stream_runs_count(spark, scratch):
    from thermoloop.schemas import HEATING_RUNS, SENSOR_READINGS
    from thermoloop.streaming.incremental_scoring import run_incremental_scoring

    start, landing = dt.datetime(2025, 12, 1, 10, tzinfo=UTC), f"{scratch}/readings"
    runs = [(f"0000000{i}", start, start, "0000001", 200, 1, 1, None, start) for i in (1, 2)]
    for run in runs:
        spark.createDataFrame([run], HEATING_RUNS).coalesce(1).write.mode("append").parquet(f"{scratch}/runs")

    def land(device, value):
        row = (device, "ti0A0001", start + dt.timedelta(seconds=60), "0000001", value, start + dt.timedelta(seconds=90))
        spark.createDataFrame([row], SENSOR_READINGS).write.mode("append").parquet(landing)

    def clock(batch_id):
        """The first batch is early; before the second one, readings of both runs have landed."""
        if batch_id == 0:
            return start
        land("00000001", 2000)
        land("00000002", 2000)
        return start + dt.timedelta(hours=3)

    land("00000009", 1)
    found = run_incremental_scoring(spark, f"{scratch}/runs", lambda: spark.read.schema(SENSOR_READINGS).parquet(landing), f"{scratch}/out", clock, 1)
    assert sorted((r["device_id"], r["score"]) for r in found.collect()) == [("00000001", 60), ("00000002", 60)]


def test_in_store_scoring_matches_snapshot_job(spark, scratch):
    d = data_dir("odd")
    q, runs, rd = (read_table(spark, d, n) for n in ("score_queue", "heating_runs", "sensor_readings"))
    snap = SJ.score_pending_runs(spark, q, runs, rd, AS_OF, f"{scratch}/snap")
    store, queue_path = f"{scratch}/runs_store", f"{scratch}/queue"
    SJ.create_runs_store(spark, runs, store)
    q.write.parquet(queue_path)
    from thermoloop.sources.readings import load_readings, read_store

    load_readings(spark, rd.where(F.col("loaded_ts") <= F.lit(AS_OF)), f"{scratch}/readings_store")
    keyed = read_store(spark, f"{scratch}/readings_store", keep_partitions=True)
    res = SJ.score_pending_runs_in_store(spark, queue_path, store, keyed, AS_OF, f"{scratch}/stage")
    assert sorted(map(tuple, res.collect()), key=str) == sorted(map(tuple, snap.collect()), key=str)
    got_runs = sorted(map(tuple, SJ.read_runs_store(spark, store).collect()), key=str)
    exp_runs = sorted(map(tuple, spark.read.parquet(f"{scratch}/snap/heating_runs").collect()), key=str)
    assert got_runs == exp_runs
    got_q = sorted(map(tuple, spark.read.parquet(f"{scratch}/stage/score_queue").collect()), key=str)
    exp_q = sorted(map(tuple, spark.read.parquet(f"{scratch}/snap/score_queue").collect()), key=str)
    assert got_q == exp_q


def test_score_then_retrain_laws(spark):
    from thermoloop.plans import queries as Q

    d = data_dir("odd")
    version = Q.score_then_retrain(spark, d).cache()
    rows = version.collect()
    assert rows, "a new version is published"
    assert len({(r["device_id"], r["slot"]) for r in rows}) == len(rows)
    assert {r["version_ts"] for r in rows} == {AS_OF.replace(tzinfo=None)}
    trained = {r["device_id"] for r in K.scored_runs(read_table(spark, d, "heating_runs")).collect()}
    scored_now = {
        r["device_id"]
        for r in SJ.score_due_runs(read_table(spark, d, "score_queue"), read_table(spark, d, "heating_runs"),
                                   read_table(spark, d, "sensor_readings"), AS_OF).where(F.col("score").isNotNull()).collect()
    }
    catalog_devices = {r["device_id"] for r in read_table(spark, d, "plan_catalog").collect()}
    assert {r["device_id"] for r in rows} <= (trained | scored_now) & catalog_devices


def test_load_then_merge_equals_one_load(spark, scratch):
    from thermoloop.sources.readings import load_readings, merge_into_store, read_store, store_shard_count

    d = data_dir("odd")
    rd = read_table(spark, d, "sensor_readings")
    cut = F.lit(dt.datetime(2026, 1, 15, tzinfo=UTC))
    store = f"{scratch}/store"
    load_readings(spark, rd.where(F.col("loaded_ts") < cut), store, shards=3)
    merge_into_store(spark, rd.where(F.col("loaded_ts") >= cut), store, f"{scratch}/stage")
    assert store_shard_count(spark, store) == 3
    assert_same_rows(read_store(spark, store), duck_query(d, readings_sql.READINGS_LOAD_SQL), ["device_id", "sensor_id", "ts", "suffix"])
