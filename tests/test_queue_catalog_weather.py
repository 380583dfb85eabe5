"""Worked cases for the queue, the catalog retrain, weather parsing and the legacy cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from thermoloop.operators import catalog as C
from thermoloop.operators import work_queue as Q
from thermoloop.plans import catalog_jobs as CJ
from thermoloop.schemas import HEATING_RUNS, KV_CELLS, PLAN_CATALOG, SCORE_QUEUE, WEATHER_DOCS
from thermoloop.sources import cells as CE
from thermoloop.sources import weather as WE

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 25, tzinfo=UTC)


def test_due_rules(spark):
    def row(slot, age, status):
        return ("0000000a", AS_OF - dt.timedelta(seconds=age), AS_OF - dt.timedelta(days=3), slot, status, None)

    rows = [
        row("0000001", 3599, "tbc"),
        row("0000002", 3600, "tbc"),
        row("0000003", 3601, "tbc"),
        row("0000004", 3601, "TBC"),
        row("0000005", 3601, None),
        row("0000006", 3601, "running"),
        row("0000007", 3601, "Tbc "),
        row("0000008", 3601, "tbc-retry"),
        row("0000009", 3601, "done"),
        row("0000010", 3601, ""),
        row("0000011", -50, "tbc"),
    ]
    queue = spark.createDataFrame(rows, SCORE_QUEUE)
    due = sorted(r["slot"] for r in Q.due_runs(queue, AS_OF).collect())
    assert due == ["0000003", "0000004", "0000005", "0000007", "0000008"]
    claimed = Q.claim_runs(queue, AS_OF)
    assert claimed.count() == len(rows)
    assert {r["slot"] for r in claimed.where(F.col("status") == "running").collect()} == set(due) | {"0000006"}
    again = Q.claim_runs(claimed, AS_OF)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, claimed.collect()))


V1 = dt.datetime(2026, 1, 1, tzinfo=UTC)
V0 = dt.datetime(2025, 12, 1, tzinfo=UTC)
DEV = "0000000a"


def _catalog(spark, extra=()):
    rows = [
        (DEV, V1, "0000001", 7, 500, 1, 2, ["a", None, "c", "d", "e", "f"]),
        (DEV, V1, "0000002", 8, 600, 3, 4, ["b"] * 6),
        (DEV, V1, "0000003", 9, 700, 5, 6, ["x" * 5000, "c", "c", "c", "c", "c"]),
        *extra,
    ]
    return spark.createDataFrame(rows, PLAN_CATALOG)


def _runs(spark, s2_low=1500, scored=True):
    def run(i, slot, x, y, score):
        return (DEV, V1 + dt.timedelta(hours=i), V1, slot, 200, x, y, score if scored else None, V1)

    rows = [
        run(1, "0000001", -3, 10, 1000),
        run(2, "0000001", -2, 11, 1001),
        run(3, "0000002", -3, 11, s2_low),
        run(4, "0000002", -2, 10, s2_low),
        run(5, "0000002", 100, 50, 2000),
        run(6, "0000003", 102, 52, 3000),
        run(7, "0000003", 500, 500, None),
    ]
    return spark.createDataFrame(rows, HEATING_RUNS)


def _version(spark, runs, catalog):
    rows = CJ.new_catalog_version(spark, runs, catalog, AS_OF, k=2).collect()
    return {(r["device_id"], r["slot"]): r for r in rows}


def test_catalog_retrain_worked_case(spark):
    v = _version(spark, _runs(spark), _catalog(spark))
    assert len(v) == 3
    s1, s2, s3 = (v[(DEV, f"000000{i}")] for i in (1, 2, 3))
    assert (s1["group_id"], s1["score"], s1["out_temp_diff"], s1["temp_diff"]) == (0, 1000, -2, 11)
    assert (s2["group_id"], s2["score"], s2["out_temp_diff"], s2["temp_diff"]) == (1, 2000, 101, 51)
    assert (s3["group_id"], s3["score"], s3["out_temp_diff"], s3["temp_diff"]) == (9, 2010, 5, 6)
    assert s3["steps"][0] == "x" * 5000 and s1["steps"][1] is None
    assert {r["version_ts"] for r in v.values()} == {AS_OF.replace(tzinfo=None)}


def test_catalog_winner_survives_older_version(spark):
    older = [(DEV, V0, "0000001", 1, 100, 0, 0, ["o"] * 6)]
    v = _version(spark, _runs(spark), _catalog(spark, older))
    assert (v[(DEV, "0000001")]["group_id"], v[(DEV, "0000001")]["score"]) == (0, 1000)


def test_catalog_one_scenario_wins_two_clusters(spark):
    v = _version(spark, _runs(spark, s2_low=900), _catalog(spark))
    assert (v[(DEV, "0000002")]["group_id"], v[(DEV, "0000002")]["score"]) == (0, 900)
    assert v[(DEV, "0000001")]["score"] == 2010


def test_catalog_tie_goes_to_lower_slot(spark):
    v = _version(spark, _runs(spark, s2_low=1000), _catalog(spark))
    assert (v[(DEV, "0000001")]["group_id"], v[(DEV, "0000001")]["score"]) == (0, 1000)


def test_catalog_without_scores_publishes_nothing(spark):
    assert _version(spark, _runs(spark, scored=False), _catalog(spark)) == {}


def test_publish_is_idempotent_and_keeps_old_versions(spark, scratch):
    catalog = _catalog(spark, [(DEV, V0, "0000001", 1, 100, 0, 0, ["o"] * 6)])
    store = f"{scratch}/store"
    CJ.create_catalog_store(spark, catalog, store)
    first = CJ.retrain_catalog(spark, _runs(spark), store, f"{scratch}/stage1", AS_OF, k=2)
    after_one = sorted(map(tuple, CJ.read_catalog_store(spark, store).collect()))
    second = CJ.retrain_catalog(spark, _runs(spark), store, f"{scratch}/stage2", AS_OF, k=2)
    after_two = sorted(map(tuple, CJ.read_catalog_store(spark, store).collect()))
    assert after_one == after_two
    assert first.count() == second.count() == 3
    old = sorted(map(tuple, catalog.collect()))
    assert all(r in after_two for r in old)


def test_weather_parsing(spark):
    def doc(seq, body):
        return (seq, V1, body)

    # Weather-service documents made up for the test.
    docs = spark.createDataFrame(
        [
            doc(1, '{"dt": 100, "id": 7, "main": {"temp": 293.15}}'),
            doc(2, ' {"dt": 200, "id": 7, "main": {"temp": 273.15}} '),
            doc(3, '{"dt": 300, "id": 7, "main": {"temp": 263.15}}'),
            doc(4, '{"dt": 400, "id": 7, "main": {"temp": 280.324}}'),
            doc(5, '{"dt": 500, "id": 7, "main": {"temp": 280.326}}'),
            doc(6, '{"dt": 500, "id": 7, "main": {"temp": 290.0}}'),
            doc(7, '{"dt": 600, "id": 7, "main": {}}'),
            doc(8, '{"dt": 600, "id": 7, "main": {"temp": "280.1"}}'),
            doc(9, '{"dt": 600.5, "id": 7, "main": {"temp": 280.1}}'),
            doc(10, '{"cod": "404", "message": "city not found"}'),
            doc(11, '{"dt": 600, "main": {"temp": 28'),
            doc(12, ""),
            doc(13, None),
        ],
        WEATHER_DOCS,
    )
    accepted, rejects = WE.weather_ingest(docs)
    got = {r["ingest_seq"]: r["temp_centi"] for r in accepted.collect()}
    assert got == {1: 2000, 2: 0, 3: -1000, 4: 717, 5: 718, 6: 1685}
    assert sorted(r["ingest_seq"] for r in rejects.collect()) == list(range(7, 14))
    merged = WE.weather_upsert(accepted.limit(0), accepted)
    at_500 = merged.where(F.col("ts") == F.timestamp_seconds(F.lit(500))).collect()
    assert [(r["temp_centi"], r["ingest_seq"]) for r in at_500] == [(1685, 6)]
    again = WE.weather_upsert(merged, accepted)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_catalog_cells_round_trip(spark):
    catalog = _catalog(spark, [(DEV, V0, "0000001", None, -5, 0, None, ["o", None, None, None, None, None])])
    cells = CE.table_to_cells(catalog).withColumn("table_name", F.lit("scenarios")).withColumn("cell_ts", F.lit(V1))
    back, rejects = CE.import_catalog_cells(cells.select(*[f.name for f in KV_CELLS.fields]))
    assert rejects.count() == 0
    got = sorted((r["device_id"], r["version_ts"], r["slot"], r["group_id"], r["score"], r["out_temp_diff"], r["temp_diff"], tuple(r["steps"])) for r in back.collect())
    exp = sorted((r["device_id"], r["version_ts"], r["slot"], r["group_id"], r["score"], r["out_temp_diff"], r["temp_diff"], tuple(r["steps"])) for r in catalog.collect())
    assert got == exp
    assert {r["created_ts"] for r in back.collect()} == {r["version_ts"] for r in catalog.collect()}


def test_run_cells_round_trip(spark):
    runs = _runs(spark)
    cells = CE.export_store_cells(runs, _catalog(spark)).where(F.col("table_name") == "runs").withColumn("cell_ts", F.lit(V1))
    back, rejects = CE.cells_to_table(cells.select(*[f.name for f in KV_CELLS.fields]))
    assert rejects.count() == 0
    cols = ["device_id", "start_ts", "version_ts", "slot", "set_temp", "out_temp_diff", "temp_diff", "score"]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, runs.select(*cols).distinct().collect()))


def test_strict_cells(spark):
    # Made-up legacy cells with bad numbers, a truncated key and an older cell version.
    key = "0000000a_8232000000_0000000a_8233000000_0000001"
    cells = spark.createDataFrame(
        [
            (key, "runs", "settemp", "200", V0),
            (key, "runs", "settemp", "210", V1),
            (key, "runs", "outtempdif", " 12", V1),
            (key, "runs", "tempdif", "1.5", V1),
            (key, "runs", "score", "-42", V1),
            (key[:-2], "runs", "score", "1", V1),
        ],
        KV_CELLS,
    )
    rows, rejects = CE.cells_to_table(cells)
    r = rows.collect()
    assert len(r) == 1
    assert (r[0]["set_temp"], r[0]["out_temp_diff"], r[0]["temp_diff"], r[0]["score"]) == (210, None, None, -42)
    assert r[0]["start_ts"] == dt.datetime.fromtimestamp(9999999999 - 8232000000, UTC).replace(tzinfo=None)
    assert rejects.count() == 3


def test_version_diff(spark):
    rows = [
        (DEV, V0, "0000001", 1, 10, 0, 0, ["a", None]),
        (DEV, V0, "0000002", 1, 10, 0, 0, ["a"]),
        (DEV, V1, "0000001", 1, 10, 0, 0, ["a", None]),
        (DEV, V1, "0000003", 1, 10, 0, 0, ["a"]),
    ]
    diff = {r["slot"]: r["change"] for r in C.catalog_version_diff(spark.createDataFrame(rows, PLAN_CATALOG)).collect()}
    assert diff == {"0000001": "same", "0000002": "removed", "0000003": "added"}


def test_catalog_retrain_per_device_worked_case(spark):
    rows = CJ.new_catalog_version(spark, _runs(spark), _catalog(spark), AS_OF, k=2, per_device=True).collect()
    v = {(r["device_id"], r["slot"]): r for r in rows}
    s1, s2, s3 = (v[(DEV, f"000000{i}")] for i in (1, 2, 3))
    assert (s1["group_id"], s1["score"], s1["out_temp_diff"], s1["temp_diff"]) == (0, 1000, -2, 11)
    assert (s2["group_id"], s2["score"], s2["out_temp_diff"], s2["temp_diff"]) == (1, 2000, 101, 51)
    assert (s3["group_id"], s3["score"], s3["out_temp_diff"], s3["temp_diff"]) == (9, 2010, 5, 6)


def test_publish_replaces_only_published_devices_at_as_of(spark, scratch):
    other = "0000000b"
    extra = [
        (DEV, AS_OF, "0000009", 3, 30, 0, 0, ["old"] * 6),  # an earlier attempt of this version
        (other, AS_OF, "0000001", 4, 40, 0, 0, ["keep"] * 6),  # another device, same time, not retrained
    ]
    catalog = _catalog(spark, extra)
    store = f"{scratch}/store"
    CJ.create_catalog_store(spark, catalog, store)
    CJ.retrain_catalog(spark, _runs(spark), store, f"{scratch}/stage", AS_OF, k=2)
    after = CJ.read_catalog_store(spark, store)
    at_as_of = {(r["device_id"], r["slot"]): r for r in after.where(F.col("version_ts") == F.lit(AS_OF)).collect()}
    # The other device's row at the same time is kept exactly.
    assert (at_as_of[(other, "0000001")]["score"], list(at_as_of[(other, "0000001")]["steps"])) == (40, ["keep"] * 6)
    # The earlier attempt's row is replaced by the new version's row for that slot (fallback score).
    assert at_as_of[(DEV, "0000009")]["score"] == 2010
    assert sum(1 for k in at_as_of if k[0] == DEV) == 4
