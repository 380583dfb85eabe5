"""Expected results as SQL (DuckDB dialect) for the queue queries at as_of 2026-03-25 00:00:00 UTC."""

AS_OF = "TIMESTAMPTZ '2026-03-25 00:00:00+00'"

DUE_PREDICATE = f"""date_diff('second', start_ts, {AS_OF}) > 3600
    AND (status IS NULL OR lower(status) LIKE '%tbc%')"""

DUE_RUNS_SQL = f"""
SELECT device_id, start_ts, version_ts, slot, status, claimed_ts
FROM score_queue WHERE {DUE_PREDICATE}"""

CLAIM_RUNS_SQL = f"""
SELECT DISTINCT device_id, start_ts, version_ts, slot,
       CASE WHEN {DUE_PREDICATE} THEN 'running' ELSE status END AS status,
       CASE WHEN {DUE_PREDICATE} THEN {AS_OF} ELSE claimed_ts END AS claimed_ts
FROM score_queue"""

DEQUEUE_SCORED_SQL = """
SELECT q.* FROM score_queue q
WHERE NOT EXISTS (
    SELECT 1 FROM heating_runs r
    WHERE r.score IS NOT NULL AND r.device_id = q.device_id AND r.start_ts = q.start_ts
      AND r.version_ts = q.version_ts AND r.slot = q.slot)"""

RUN_LOOKUP_SQL = f"""
SELECT DISTINCT r.device_id, r.start_ts, r.version_ts, r.slot, r.set_temp, r.out_temp_diff, r.temp_diff, r.score
FROM heating_runs r JOIN (SELECT * FROM score_queue WHERE {DUE_PREDICATE}) q
  USING (device_id, start_ts, version_ts, slot)"""

STUCK_RUNS_SQL = f"""
WITH stuck AS (
    SELECT * FROM score_queue
    WHERE status = 'running'
      AND (claimed_ts IS NULL OR date_diff('second', claimed_ts, {AS_OF}) > 7200)
),
keyed AS (
    SELECT device_id, ts, value FROM (
        SELECT *, row_number() OVER (
            PARTITION BY device_id, sensor_id, ts, suffix
            ORDER BY loaded_ts DESC, value DESC NULLS LAST) AS rn
        FROM sensor_readings WHERE sensor_id = 'ti0A0001')
    WHERE rn = 1 AND value IS NOT NULL
)
SELECT s.*,
       EXISTS (SELECT 1 FROM heating_runs r WHERE r.device_id = s.device_id AND r.start_ts = s.start_ts
               AND r.version_ts = s.version_ts AND r.slot = s.slot) AS has_run,
       EXISTS (SELECT 1 FROM keyed k WHERE k.device_id = s.device_id AND k.ts >= s.start_ts
               AND k.ts < s.start_ts + INTERVAL 3600 SECOND) AS has_temperature
FROM stuck s"""

QUEUE_ORPHANS_SQL = """
SELECT DISTINCT device_id, start_ts, version_ts, slot, 'queue_only' AS kind FROM score_queue q
WHERE NOT EXISTS (SELECT 1 FROM heating_runs r WHERE r.device_id = q.device_id AND r.start_ts = q.start_ts
                  AND r.version_ts = q.version_ts AND r.slot = q.slot)
UNION ALL
SELECT DISTINCT device_id, start_ts, version_ts, slot, 'run_only' AS kind FROM heating_runs r
WHERE r.score IS NULL
  AND NOT EXISTS (SELECT 1 FROM score_queue q WHERE r.device_id = q.device_id AND r.start_ts = q.start_ts
                  AND r.version_ts = q.version_ts AND r.slot = q.slot)"""

QUEUE_BACKLOG_SQL = f"""
SELECT device_id, count(*)::BIGINT AS due_count, min(start_ts) AS oldest_start_ts,
       date_diff('second', min(start_ts), {AS_OF})::BIGINT AS waiting_s
FROM score_queue WHERE {DUE_PREDICATE}
GROUP BY device_id"""
