"""Physical plans: no cartesian products, nested-loop joins or Python UDFs; filters reach the scans."""

from __future__ import annotations

import pytest

from conftest import data_dir
from thermoloop.operators import windows as W
from thermoloop.plans import queries as Q

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]
PLAIN_QUERIES = [
    "run_score", "run_window_join", "target_hits", "boiler_transitions", "boiler_gaps", "late_readings",
    "readings_quality", "stuck_runs", "queue_orphans", "runs_missing_scenario", "catalog_version_diff",
    "scenario_score_check", "daily_device_cost", "cells_to_table", "export_store_cells", "outside_temp_gaps",
]


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df.write.format("noop").mode("overwrite").save()
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_cartesian_nested_loop_or_python(spark, monkeypatch, name, strategy):
    if strategy == "shuffle":
        monkeypatch.setattr(W, "BROADCAST_RUN_HOURS", 0)
    plan = _plan(getattr(Q, name)(spark, data_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_window_filters_reach_the_scan(spark):
    plan = _plan(Q.run_score(spark, data_dir("sf0.01")))
    assert "In(sensor_id, [bs0B0002,ti0A0001])" in plan or "In(sensor_id, [ti0A0001,bs0B0002])" in plan


def test_due_bound_reaches_the_scan(spark):
    plan = _plan(Q.due_runs(spark, data_dir("sf0.01")))
    assert "LessThan(start_ts," in plan


def test_range_scan_is_pushed_down(spark):
    plan = _plan(Q.sensor_range_scan(spark, data_dir("sf0.01")))
    assert "EqualTo(device_id,aa349827)" in plan and "EqualTo(sensor_id,bs0B0002)" in plan
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
