"""Named queries over a folder of project tables.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` with their fixed schemas and returns a DataFrame. Jobs that
write tables write them under a new folder in the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermoloop.operators import condition_checks
from thermoloop.operators import catalog as C
from thermoloop.operators import clustering as K
from thermoloop.operators import cost_trials
from thermoloop.operators import heating_advice
from thermoloop.operators import reports as R
from thermoloop.operators import scoring as S
from thermoloop.operators import work_queue as Q
from thermoloop.operators.windows import window_join_output
from thermoloop.plans import archive_jobs
from thermoloop.plans import catalog_jobs as CJ
from thermoloop.plans import legacy_import
from thermoloop.plans import scoring_jobs as SJ
from thermoloop.session import checkpoint, new_work_dir
from thermoloop.sources import cells as CE
from thermoloop.sources import readings as RD
from thermoloop.sources import weather as W
from thermoloop.sources.tables import read_table, write_snapshot
from thermoloop.schemas import BOILER_SENSOR, CostRules

# Default analysis time of the reports and jobs.
AS_OF = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)

# The sensor range scan shown as an example: one device's boiler over a winter.
SCAN_DEVICE = "aa349827"
SCAN_SENSOR = BOILER_SENSOR
SCAN_FROM = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
SCAN_TO = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Weights on trial: starts cost half as much as now, seconds on twice as much.
TRIAL_COSTS = CostRules(per_start=300, per_on_second=4)


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _runs(spark, d):
    return _t(spark, d, "heating_runs")


def _readings(spark, d):
    return _t(spark, d, "sensor_readings")


# --- readings ---------------------------------------------------------------


def readings_load(spark: SparkSession, d: str) -> DataFrame:
    """Write the keyed reading store from the landed readings and return it."""
    return RD.load_readings(spark, _readings(spark, d), new_work_dir(spark, "readings_store"))


def sensor_range_scan(spark: SparkSession, d: str) -> DataFrame:
    """One device's boiler readings over a winter, keyed, as a pushed-down range scan."""
    return RD.sensor_range_scan(_readings(spark, d), SCAN_DEVICE, SCAN_SENSOR, SCAN_FROM, SCAN_TO)


def readings_quality(spark: SparkSession, d: str) -> DataFrame:
    """How dirty the landed readings are, per device and sensor."""
    return R.readings_quality(_readings(spark, d))


# --- scoring ----------------------------------------------------------------


def run_score(spark: SparkSession, d: str) -> DataFrame:
    """Cost of every heating run, with each term of the cost."""
    return S.run_score(_runs(spark, d), _readings(spark, d))


def run_score_first_hit(spark: SparkSession, d: str) -> DataFrame:
    """Cost of every run with time to target measured to the first hit."""
    return S.run_score(_runs(spark, d), _readings(spark, d), pick="first")


def run_window_join(spark: SparkSession, d: str) -> DataFrame:
    """Every run with the keyed temperature and boiler readings of its hour."""
    return window_join_output(_runs(spark, d), _readings(spark, d))


def target_hits(spark: SparkSession, d: str) -> DataFrame:
    """Per run: target, number of readings reaching it, first and last hit offsets."""
    return S.target_hits(_runs(spark, d), _readings(spark, d))


def boiler_states(spark: SparkSession, d: str) -> DataFrame:
    """Every keyed boiler reading labelled on, off and overflow."""
    return S.boiler_states(_readings(spark, d))


def boiler_transitions(spark: SparkSession, d: str) -> DataFrame:
    """Every boiler start: an on reading with an off reading one second earlier."""
    return S.boiler_transitions(_runs(spark, d), _readings(spark, d))


def boiler_starts(spark: SparkSession, d: str) -> DataFrame:
    """Number of boiler starts per run."""
    return S.boiler_starts(_runs(spark, d), _readings(spark, d))


def boiler_overflow(spark: SparkSession, d: str) -> DataFrame:
    """Starts straight out of overflow per run, and the flat overflow cost."""
    return S.boiler_overflow(_runs(spark, d), _readings(spark, d))


def boiler_on_time(spark: SparkSession, d: str) -> DataFrame:
    """Seconds the boiler was on per run."""
    return S.boiler_on_time(_runs(spark, d), _readings(spark, d))


def peak_temperature(spark: SparkSession, d: str) -> DataFrame:
    """Highest inside temperature in each run's hour."""
    return S.peak_temperature(_runs(spark, d), _readings(spark, d))


def time_to_target(spark: SparkSession, d: str) -> DataFrame:
    """Offset of the last reading at or above target per run, 4200 when never reached."""
    return S.time_to_target(_runs(spark, d), _readings(spark, d))


def boiler_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Per run: seconds with and without a boiler reading, and the longest silence."""
    return S.boiler_gaps(_runs(spark, d), _readings(spark, d))


def late_readings(spark: SparkSession, d: str) -> DataFrame:
    """Runs whose hour received readings after their hourly scoring time."""
    return S.late_readings(_runs(spark, d), _readings(spark, d))


def score_percentiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate p50, p90 and p99 of computed run scores per device."""
    return R.score_percentiles(S.run_score(_runs(spark, d), _readings(spark, d)))


def boiler_duty_cycle(spark: SparkSession, d: str) -> DataFrame:
    """Share of each UTC day a device's boiler was on, from the keyed boiler readings."""
    return R.boiler_duty_cycle(_readings(spark, d))


def daily_device_cost(spark: SparkSession, d: str) -> DataFrame:
    """Runs, scores, on time, starts and overflow runs per device and UTC day."""
    return R.daily_device_cost(S.run_score(_runs(spark, d), _readings(spark, d)))


def scenario_score_check(spark: SparkSession, d: str) -> DataFrame:
    """Each scenario's expected score against the mean score its runs got."""
    return C.scenario_score_check(S.run_score(_runs(spark, d), _readings(spark, d)), _t(spark, d, "plan_catalog"))


def rescore_all_runs(spark: SparkSession, d: str) -> DataFrame:
    """Backfill: every run rescored from all readings, written as a new runs snapshot."""
    return SJ.write_runs_snapshot(
        spark, SJ.rescore_all_runs(_runs(spark, d), _readings(spark, d)), new_work_dir(spark, "rescored_runs")
    )


def score_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Computed scores stored on unscored runs, written as a new runs snapshot."""
    return SJ.write_runs_snapshot(
        spark, SJ.score_upsert(_runs(spark, d), _readings(spark, d)), new_work_dir(spark, "upserted_runs")
    )


# --- queue ------------------------------------------------------------------


def due_runs(spark: SparkSession, d: str) -> DataFrame:
    """Queue rows due for scoring at AS_OF."""
    return Q.due_runs(_t(spark, d, "score_queue"), AS_OF)


def claim_runs(spark: SparkSession, d: str) -> DataFrame:
    """The queue with due rows claimed as running, written as a new snapshot."""
    path = new_work_dir(spark, "claimed_queue")
    write_snapshot(Q.claim_runs(_t(spark, d, "score_queue"), AS_OF), path)
    return spark.read.parquet(path)


def dequeue_scored(spark: SparkSession, d: str) -> DataFrame:
    """The queue without runs that already have a score, written as a new snapshot."""
    path = new_work_dir(spark, "dequeued_queue")
    write_snapshot(Q.dequeue_scored(_t(spark, d, "score_queue"), _runs(spark, d)), path)
    return spark.read.parquet(path)


def run_lookup(spark: SparkSession, d: str) -> DataFrame:
    """Set point, conditions and stored score of the due runs."""
    return Q.run_lookup(_t(spark, d, "score_queue"), _runs(spark, d), AS_OF)


def stuck_runs(spark: SparkSession, d: str) -> DataFrame:
    """Claimed runs that never finished, with whether the run and its temperature data exist."""
    return Q.stuck_runs(_t(spark, d, "score_queue"), _runs(spark, d), _readings(spark, d), AS_OF)


def queue_orphans(spark: SparkSession, d: str) -> DataFrame:
    """Queue rows without a run, and unscored runs missing from the queue."""
    return Q.queue_orphans(_t(spark, d, "score_queue"), _runs(spark, d))


def queue_backlog(spark: SparkSession, d: str) -> DataFrame:
    """Per device: due runs and how long the oldest has waited."""
    return Q.queue_backlog(_t(spark, d, "score_queue"), AS_OF)


def score_pending_runs(spark: SparkSession, d: str) -> DataFrame:
    """The hourly scoring job at AS_OF; returns one row per due queue row."""
    return SJ.score_pending_runs(
        spark, _t(spark, d, "score_queue"), _runs(spark, d), _readings(spark, d), AS_OF, new_work_dir(spark, "score_pending")
    )


# --- clustering and catalog ---------------------------------------------------


def scored_runs(spark: SparkSession, d: str) -> DataFrame:
    """Distinct scored runs with both conditions: the training rows."""
    return K.scored_runs(_runs(spark, d))


def condition_features(spark: SparkSession, d: str) -> DataFrame:
    """The unscaled condition vector of each training run."""
    return K.condition_features(K.scored_runs(_runs(spark, d)))


def kmeans_fit(spark: SparkSession, d: str) -> DataFrame:
    """Ten condition clusters over the training runs of all devices."""
    return K.kmeans_fit(spark, K.scored_runs(_runs(spark, d)))


def _global_assignment(spark, d):
    training = checkpoint(K.scored_runs(_runs(spark, d)))
    centers = K.fit_centers(spark, training)
    return training, centers, K.kmeans_assign(training, centers)


def kmeans_assign(spark: SparkSession, d: str) -> DataFrame:
    """Each training run's nearest cluster and its distance."""
    _, _, assigned = _global_assignment(spark, d)
    return assigned.select(*K.RUN_KEY, "cluster_id", "distance")


def cluster_centers(spark: SparkSession, d: str) -> DataFrame:
    """Cluster centres with their published whole-number rounding."""
    return K.cluster_centers(K.fit_centers(spark, K.scored_runs(_runs(spark, d))))


def kmeans_per_device(spark: SparkSession, d: str) -> DataFrame:
    """Deterministic per-device clusters of the training runs."""
    return K.kmeans_per_device(spark, K.scored_runs(_runs(spark, d)))


def scenario_mean_score(spark: SparkSession, d: str) -> DataFrame:
    """Truncated mean score of each scenario within each cluster."""
    _, _, assigned = _global_assignment(spark, d)
    return C.scenario_mean_score(assigned)


def best_scenario_per_cluster(spark: SparkSession, d: str) -> DataFrame:
    """The cheapest scenario of each device and cluster."""
    _, _, assigned = _global_assignment(spark, d)
    return C.best_scenario_per_cluster(C.scenario_mean_score(assigned))


def fallback_score(spark: SparkSession, d: str) -> DataFrame:
    """Score for scenarios that win nothing: highest winning mean plus 10."""
    _, _, assigned = _global_assignment(spark, d)
    return C.fallback_score(C.best_scenario_per_cluster(C.scenario_mean_score(assigned)))


def winners_with_centers(spark: SparkSession, d: str) -> DataFrame:
    """Winners with their cluster's rounded centre as new conditions."""
    _, centers, assigned = _global_assignment(spark, d)
    best = C.best_scenario_per_cluster(C.scenario_mean_score(assigned))
    return C.winners_with_centers(best, K.cluster_centers(centers))


def catalog_merge(spark: SparkSession, d: str) -> DataFrame:
    """Every catalog row of a trained device merged with its winning clusters."""
    _, centers, assigned = _global_assignment(spark, d)
    best = C.best_scenario_per_cluster(C.scenario_mean_score(assigned))
    winners = C.winners_with_centers(best, K.cluster_centers(centers))
    return C.catalog_merge(_t(spark, d, "plan_catalog"), winners, C.fallback_score(best))


def reversion_catalog(spark: SparkSession, d: str) -> DataFrame:
    """The next catalog version at AS_OF: one row per device and slot."""
    return CJ.new_catalog_version(spark, _runs(spark, d), _t(spark, d, "plan_catalog"), AS_OF)



def publish_version(spark: SparkSession, d: str) -> DataFrame:
    """The whole catalog after publishing the version at AS_OF into a new store."""
    store = new_work_dir(spark, "catalog_store")
    CJ.create_catalog_store(spark, _t(spark, d, "plan_catalog"), store)
    version = CJ.new_catalog_version(spark, _runs(spark, d), CJ.read_catalog_store(spark, store), AS_OF)
    stage = new_work_dir(spark, "catalog_stage")
    write_snapshot(version, f"{stage}/version")
    return CJ.publish_version(spark, spark.read.parquet(f"{stage}/version"), store, f"{stage}/published", AS_OF)


def retrain_catalog(spark: SparkSession, d: str) -> DataFrame:
    """The daily retrain job: the published catalog version at AS_OF."""
    store = new_work_dir(spark, "catalog_store")
    CJ.create_catalog_store(spark, _t(spark, d, "plan_catalog"), store)
    return CJ.retrain_catalog(spark, _runs(spark, d), store, new_work_dir(spark, "catalog_stage"), AS_OF)


def retrain_catalog_per_device(spark: SparkSession, d: str) -> DataFrame:
    """The retrain job with deterministic per-device clusters."""
    store = new_work_dir(spark, "catalog_store")
    CJ.create_catalog_store(spark, _t(spark, d, "plan_catalog"), store)
    return CJ.retrain_catalog(spark, _runs(spark, d), store, new_work_dir(spark, "catalog_stage"), AS_OF, per_device=True)


def score_then_retrain(spark: SparkSession, d: str) -> DataFrame:
    """Score every due run at as_of, then retrain the catalog on the updated runs."""
    out = new_work_dir(spark, "score_pending")
    SJ.score_pending_runs(spark, _t(spark, d, "score_queue"), _runs(spark, d), _readings(spark, d), AS_OF, out)
    runs = spark.read.parquet(f"{out}/heating_runs")
    store = new_work_dir(spark, "catalog_store")
    CJ.create_catalog_store(spark, _t(spark, d, "plan_catalog"), store)
    return CJ.retrain_catalog(spark, runs, store, new_work_dir(spark, "catalog_stage"), AS_OF)


def catalog_scan(spark: SparkSession, d: str) -> DataFrame:
    """Every scenario of every catalog version."""
    return C.catalog_scan(_t(spark, d, "plan_catalog"))


def catalog_latest(spark: SparkSession, d: str) -> DataFrame:
    """The newest catalog version of every device."""
    return C.catalog_latest(_t(spark, d, "plan_catalog"))


def catalog_version_diff(spark: SparkSession, d: str) -> DataFrame:
    """Slot-by-slot changes of each catalog version against the previous one."""
    return C.catalog_version_diff(_t(spark, d, "plan_catalog"))


def runs_missing_scenario(spark: SparkSession, d: str) -> DataFrame:
    """Runs naming a scenario absent from the catalog."""
    return C.runs_missing_scenario(_runs(spark, d), _t(spark, d, "plan_catalog"))


# --- weather ----------------------------------------------------------------


def weather_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Accepted weather documents as outside temperatures in hundredths of a degree."""
    accepted, _ = W.weather_ingest(_t(spark, d, "weather_docs"))
    return accepted


def weather_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Rejected weather documents with the reason."""
    _, rejects = W.weather_ingest(_t(spark, d, "weather_docs"))
    return rejects


def weather_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Stored outside temperatures merged with the accepted documents."""
    accepted, _ = W.weather_ingest(_t(spark, d, "weather_docs"))
    return W.weather_upsert(_t(spark, d, "outdoor_temps"), accepted)


def weather_load(spark: SparkSession, d: str) -> DataFrame:
    """The hourly weather ingest job; returns the merged table it wrote."""
    return W.weather_load(spark, _t(spark, d, "weather_docs"), _t(spark, d, "outdoor_temps"), new_work_dir(spark, "weather_load"))


def outside_temp_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Runs of missing observation hours per city."""
    return W.outside_temp_gaps(weather_upsert(spark, d))


# --- legacy cells -------------------------------------------------------------


def cells_to_table(spark: SparkSession, d: str) -> DataFrame:
    """Legacy run cells as typed run rows."""
    rows, _ = CE.cells_to_table(_t(spark, d, "kv_cells"))
    return rows


def decode_row_keys(spark: SparkSession, d: str) -> DataFrame:
    """Legacy reading cells as typed readings."""
    rows, _ = CE.decode_row_keys(_t(spark, d, "kv_cells"))
    return rows


def import_catalog_cells(spark: SparkSession, d: str) -> DataFrame:
    """Legacy catalog cells as typed catalog rows with their plan steps."""
    rows, _ = CE.import_catalog_cells(_t(spark, d, "kv_cells"))
    return rows


def table_to_cells(spark: SparkSession, d: str) -> DataFrame:
    """The newest catalog version of every device as legacy cells."""
    return CE.table_to_cells(C.catalog_latest(_t(spark, d, "plan_catalog")))


def import_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Legacy cells the imports reject, with the reason, for the data-quality report."""
    return CE.import_rejects(_t(spark, d, "kv_cells"))


def scenario_usage(spark: SparkSession, d: str) -> DataFrame:
    """How often each catalog scenario was run, scored, first and last used."""
    return C.scenario_usage(_runs(spark, d), _t(spark, d, "plan_catalog"))


def export_store_cells(spark: SparkSession, d: str) -> DataFrame:
    """All runs and catalog versions as legacy cells, written as a cell table."""
    path = new_work_dir(spark, "exported_cells")
    write_snapshot(CE.export_store_cells(_runs(spark, d), _t(spark, d, "plan_catalog")), path)
    return spark.read.parquet(path)


# --- streams ------------------------------------------------------------------


def weather_stream(spark: SparkSession, d: str) -> DataFrame:
    """Weather documents streamed into the stored outside temperatures."""
    from thermoloop.streaming.weather_stream import run_weather_stream

    return run_weather_stream(
        spark, f"{d.rstrip('/')}/weather_docs*.parquet", _t(spark, d, "outdoor_temps"), new_work_dir(spark, "weather_stream")
    )


def readings_stream(spark: SparkSession, d: str) -> DataFrame:
    """Landed readings streamed into the keyed reading store."""
    from thermoloop.streaming.readings_stream import run_readings_stream

    return run_readings_stream(spark, f"{d.rstrip('/')}/sensor_readings*.parquet", new_work_dir(spark, "readings_stream"))


def boiler_burns(spark: SparkSession, d: str) -> DataFrame:
    """Every burn of every boiler with its start, end and length, from readings that arrive as a stream."""
    from thermoloop.streaming.burn_stream import run_burn_stream

    return run_burn_stream(spark, f"{d.rstrip('/')}/sensor_readings*.parquet", new_work_dir(spark, "boiler_burns"))


def sensor_status_stream(spark: SparkSession, d: str) -> DataFrame:
    """The present value of every sensor, from readings that arrive as a stream."""
    from thermoloop.streaming.status_stream import run_status_stream

    return run_status_stream(spark, f"{d.rstrip('/')}/sensor_readings*.parquet", new_work_dir(spark, "sensor_status"))


def incremental_scoring(spark: SparkSession, d: str) -> DataFrame:
    """Uploaded runs streamed through the hourly scoring clock, stopped at AS_OF."""
    from thermoloop.streaming.incremental_scoring import run_incremental_scoring

    return run_incremental_scoring(
        spark, f"{d.rstrip('/')}/heating_runs*.parquet", lambda: _readings(spark, d), new_work_dir(spark, "incremental_scoring"), AS_OF
    )


def cluster_drift(spark: SparkSession, d: str) -> DataFrame:
    """How far each cluster centre moved between a device's catalog versions."""
    return condition_checks.cluster_drift(_t(spark, d, "plan_catalog"))


def run_outside_temp(spark: SparkSession, d: str) -> DataFrame:
    """Stored outside temperature at the start of each run, against the run's own condition."""
    return condition_checks.run_outside_temp(_t(spark, d, "heating_runs"), _t(spark, d, "devices"), _t(spark, d, "outdoor_temps"))


def trial_cost_weights(spark: SparkSession, d: str) -> DataFrame:
    """The winning scenario of each device and cluster under the present and the trial cost weights."""
    return cost_trials.trial_cost_weights(spark, _runs(spark, d), _readings(spark, d), TRIAL_COSTS)


def next_plans(spark: SparkSession, d: str) -> DataFrame:
    """The boiler plan each registered device should run at AS_OF."""
    status = heating_advice.inside_status(_readings(spark, d), AS_OF)
    return heating_advice.next_plans(_t(spark, d, "devices"), _runs(spark, d), status, _t(spark, d, "outdoor_temps"), _t(spark, d, "plan_catalog"), AS_OF)


def heatup_model(spark: SparkSession, d: str) -> DataFrame:
    """Per device, how the time to reach the set point depends on the conditions."""
    return heating_advice.heatup_model(_runs(spark, d), _readings(spark, d))


def learning_effect(spark: SparkSession, d: str) -> DataFrame:
    """What each catalog version's runs cost against earlier runs under like conditions."""
    return heating_advice.learning_effect(spark, _runs(spark, d))


def archive_readings(spark: SparkSession, d: str) -> DataFrame:
    """Hourly summaries of the readings that are over 90 days old at AS_OF and leave the reading store."""
    store = new_work_dir(spark, "readings_store")
    RD.load_readings(spark, _readings(spark, d), store)
    summaries, _ = archive_jobs.archive_readings(spark, store, _t(spark, d, "score_queue"), new_work_dir(spark, "archive"), AS_OF)
    return spark.read.parquet(summaries)


def migrate_legacy_store(spark: SparkSession, d: str) -> DataFrame:
    """The whole legacy store as typed tables; returns the report on each table."""
    return legacy_import.migrate_legacy_store(spark, _t(spark, d, "kv_cells"), new_work_dir(spark, "legacy_import"))
