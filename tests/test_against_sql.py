"""Every query with expected-result SQL returns the same rows as DuckDB does from that SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_query
from thermoloop.operators import boiler_burns_sql, catalog_sql, reports_sql, scoring_sql, work_queue_sql
from thermoloop.plans import queries as Q
from thermoloop.plans import scoring_jobs_sql
from thermoloop.sources import cells_sql, readings_sql, weather_sql
from thermoloop.streaming import incremental_scoring_sql

RUN = ["device_id", "start_ts", "version_ts", "slot"]
SCEN = ["device_id", "version_ts", "slot"]
READ = ["device_id", "sensor_id", "ts", "suffix"]

CASES = {
    "run_score": (scoring_sql.RUN_SCORE_SQL, RUN),
    "run_score_first_hit": (scoring_sql.RUN_SCORE_FIRST_HIT_SQL, RUN),
    "run_window_join": (scoring_sql.RUN_WINDOW_JOIN_SQL, RUN + ["sensor_id", "ts", "suffix"]),
    "target_hits": (scoring_sql.TARGET_HITS_SQL, RUN),
    "boiler_states": (scoring_sql.BOILER_STATES_SQL, ["device_id", "ts", "suffix"]),
    "boiler_transitions": (scoring_sql.BOILER_TRANSITIONS_SQL, RUN + ["on_ts", "on_suffix", "off_suffix"]),
    "boiler_starts": (scoring_sql.BOILER_STARTS_SQL, RUN),
    "boiler_overflow": (scoring_sql.BOILER_OVERFLOW_SQL, RUN),
    "boiler_on_time": (scoring_sql.BOILER_ON_TIME_SQL, RUN),
    "peak_temperature": (scoring_sql.PEAK_TEMPERATURE_SQL, RUN),
    "time_to_target": (scoring_sql.TIME_TO_TARGET_SQL, RUN),
    "boiler_gaps": (scoring_sql.BOILER_GAPS_SQL, RUN),
    "late_readings": (scoring_sql.LATE_READINGS_SQL, RUN),
    "readings_load": (readings_sql.READINGS_LOAD_SQL, READ),
    "sensor_range_scan": (readings_sql.SENSOR_RANGE_SCAN_SQL, READ),
    "readings_quality": (reports_sql.READINGS_QUALITY_SQL, ["device_id", "sensor_id"]),
    "daily_device_cost": (reports_sql.DAILY_DEVICE_COST_SQL, ["device_id", "day"]),
    "boiler_duty_cycle": (reports_sql.BOILER_DUTY_CYCLE_SQL, ["device_id", "day"]),
    "due_runs": (work_queue_sql.DUE_RUNS_SQL, RUN),
    "claim_runs": (work_queue_sql.CLAIM_RUNS_SQL, RUN),
    "dequeue_scored": (work_queue_sql.DEQUEUE_SCORED_SQL, RUN),
    "run_lookup": (work_queue_sql.RUN_LOOKUP_SQL, RUN),
    "stuck_runs": (work_queue_sql.STUCK_RUNS_SQL, RUN),
    "queue_orphans": (work_queue_sql.QUEUE_ORPHANS_SQL, RUN + ["kind"]),
    "queue_backlog": (work_queue_sql.QUEUE_BACKLOG_SQL, ["device_id"]),
    "score_pending_runs": (scoring_jobs_sql.SCORE_PENDING_RUNS_SQL, RUN),
    "rescore_all_runs": (scoring_jobs_sql.RESCORE_ALL_RUNS_SQL, RUN),
    "score_upsert": (scoring_jobs_sql.SCORE_UPSERT_SQL, RUN),
    "scored_runs": (catalog_sql.SCORED_RUNS_SQL, RUN),
    "condition_features": (catalog_sql.CONDITION_FEATURES_SQL, RUN),
    "catalog_scan": (catalog_sql.CATALOG_SCAN_SQL, SCEN),
    "catalog_latest": (catalog_sql.CATALOG_LATEST_SQL, SCEN),
    "catalog_version_diff": (catalog_sql.CATALOG_VERSION_DIFF_SQL, SCEN),
    "runs_missing_scenario": (catalog_sql.RUNS_MISSING_SCENARIO_SQL, RUN),
    "scenario_score_check": (catalog_sql.SCENARIO_SCORE_CHECK_SQL, SCEN),
    "weather_ingest": (weather_sql.WEATHER_INGEST_SQL, ["ingest_seq"]),
    "weather_upsert": (weather_sql.WEATHER_UPSERT_SQL, ["city_id", "ts"]),
    "weather_load": (weather_sql.WEATHER_LOAD_SQL, ["city_id", "ts"]),
    "outside_temp_gaps": (weather_sql.OUTSIDE_TEMP_GAPS_SQL, ["city_id", "gap_start"]),
    "cells_to_table": (cells_sql.CELLS_TO_TABLE_SQL, RUN),
    "decode_row_keys": (cells_sql.DECODE_ROW_KEYS_SQL, READ),
    "import_catalog_cells": (cells_sql.IMPORT_CATALOG_CELLS_SQL, SCEN),
    "table_to_cells": (cells_sql.TABLE_TO_CELLS_SQL, ["row_key", "qualifier"]),
    "export_store_cells": (cells_sql.EXPORT_STORE_CELLS_SQL, ["table_name", "row_key", "qualifier"]),
    "import_rejects": (cells_sql.IMPORT_REJECTS_SQL, ["table_name", "row_key", "qualifier"]),
    "scenario_usage": (catalog_sql.SCENARIO_USAGE_SQL, SCEN),
    "weather_stream": (weather_sql.WEATHER_LOAD_SQL, ["city_id", "ts"]),
    "readings_stream": (readings_sql.READINGS_LOAD_SQL, READ),
    "boiler_burns": (boiler_burns_sql.BOILER_BURNS_SQL, ["device_id", "start_ts"]),
    "incremental_scoring": (incremental_scoring_sql.INCREMENTAL_SCORING_SQL, RUN),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, name, folder):
    sql, key = CASES[name]
    d = data_dir(folder)
    assert_same_rows(getattr(Q, name)(spark, d), duck_query(d, sql), key)


@pytest.mark.parametrize("name", ["run_score", "daily_device_cost", "late_readings", "queue_backlog", "outside_temp_gaps", "table_to_cells"])
def test_results_do_not_depend_on_session_time_zone(spark, scratch, name):
    sql, key = CASES[name]
    d = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        getattr(Q, name)(spark, d).write.parquet(f"{scratch}/out")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(spark.read.parquet(f"{scratch}/out"), duck_query(d, sql), key)
