"""Expected results as SQL (DuckDB dialect) for the scoring jobs at as_of 2026-03-25 00:00:00 UTC."""

from thermoloop.operators.scoring_sql import score_select, terms_cte
from thermoloop.operators.work_queue_sql import AS_OF, DUE_PREDICATE

# Due rows scored from the readings landed by as_of; every due row reported.
SCORE_PENDING_RUNS_SQL = f"""
WITH due AS (
    SELECT DISTINCT device_id, start_ts, version_ts, slot FROM score_queue WHERE {DUE_PREDICATE}
),
{terms_cte(
    runs="SELECT DISTINCT r.device_id, r.start_ts, r.version_ts, r.slot, r.set_temp "
         "FROM heating_runs r JOIN due USING (device_id, start_ts, version_ts, slot)",
    readings=f"(SELECT * FROM sensor_readings WHERE loaded_ts <= {AS_OF})",
)[1:]},
scores AS ({score_select("last_hit")})
SELECT d.device_id, d.start_ts, d.version_ts, d.slot, s.score,
       CASE WHEN s.score IS NOT NULL THEN 'scored' ELSE 'running' END AS status_after
FROM due d LEFT JOIN scores s USING (device_id, start_ts, version_ts, slot)"""

_ALL_SCORES = "WITH " + terms_cte() + ", scores AS (" + score_select("last_hit") + ")"

RESCORE_ALL_RUNS_SQL = _ALL_SCORES + """
SELECT DISTINCT r.device_id, r.start_ts, r.version_ts, r.slot, r.set_temp, r.out_temp_diff, r.temp_diff,
       coalesce(s.score, r.score) AS score, r.loaded_ts
FROM heating_runs r JOIN scores s USING (device_id, start_ts, version_ts, slot)"""

SCORE_UPSERT_SQL = _ALL_SCORES + """
SELECT DISTINCT r.device_id, r.start_ts, r.version_ts, r.slot, r.set_temp, r.out_temp_diff, r.temp_diff,
       coalesce(r.score, s.score) AS score, r.loaded_ts
FROM heating_runs r JOIN scores s USING (device_id, start_ts, version_ts, slot)"""
