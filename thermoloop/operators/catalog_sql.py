"""Expected results as SQL (DuckDB dialect) for the catalog and training-input queries."""

from thermoloop.operators.scoring_sql import score_select, terms_cte

CATALOG_SCAN_SQL = """
SELECT device_id, version_ts, slot, group_id, score, out_temp_diff, temp_diff, steps FROM plan_catalog"""

CATALOG_LATEST_SQL = """
SELECT c.* FROM plan_catalog c
JOIN (SELECT device_id, max(version_ts) AS version_ts FROM plan_catalog GROUP BY device_id) n
  USING (device_id, version_ts)"""

SCORED_RUNS_SQL = """
SELECT DISTINCT device_id, start_ts, version_ts, slot, out_temp_diff, temp_diff, score FROM heating_runs
WHERE score IS NOT NULL AND out_temp_diff IS NOT NULL AND temp_diff IS NOT NULL"""

CONDITION_FEATURES_SQL = """
SELECT DISTINCT device_id, start_ts, version_ts, slot, [out_temp_diff::DOUBLE, temp_diff::DOUBLE] AS features
FROM heating_runs WHERE score IS NOT NULL AND out_temp_diff IS NOT NULL AND temp_diff IS NOT NULL"""

RUNS_MISSING_SCENARIO_SQL = """
SELECT DISTINCT r.device_id, r.start_ts, r.version_ts, r.slot,
       EXISTS (SELECT 1 FROM plan_catalog c WHERE c.device_id = r.device_id AND c.version_ts = r.version_ts) AS version_exists
FROM heating_runs r
WHERE NOT EXISTS (SELECT 1 FROM plan_catalog c WHERE c.device_id = r.device_id
                  AND c.version_ts = r.version_ts AND c.slot = r.slot)"""

# Consecutive versions per device, then slots of either version compared.
CATALOG_VERSION_DIFF_SQL = """
WITH v AS (SELECT DISTINCT device_id, version_ts FROM plan_catalog),
pairs AS (
    SELECT device_id, version_ts,
           lag(version_ts) OVER (PARTITION BY device_id ORDER BY version_ts) AS prev_version_ts
    FROM v
),
slots AS (
    SELECT p.device_id, p.version_ts, p.prev_version_ts, c.slot FROM pairs p
    JOIN plan_catalog c ON c.device_id = p.device_id AND c.version_ts = p.version_ts
    WHERE p.prev_version_ts IS NOT NULL
    UNION
    SELECT p.device_id, p.version_ts, p.prev_version_ts, c.slot FROM pairs p
    JOIN plan_catalog c ON c.device_id = p.device_id AND c.version_ts = p.prev_version_ts
)
SELECT s.device_id, s.version_ts, s.slot, s.prev_version_ts,
       CASE WHEN o.slot IS NULL THEN 'added'
            WHEN n.slot IS NULL THEN 'removed'
            WHEN n.group_id IS NOT DISTINCT FROM o.group_id AND n.score IS NOT DISTINCT FROM o.score
             AND n.out_temp_diff IS NOT DISTINCT FROM o.out_temp_diff
             AND n.temp_diff IS NOT DISTINCT FROM o.temp_diff
             AND n.steps IS NOT DISTINCT FROM o.steps THEN 'same'
            ELSE 'changed' END AS change
FROM slots s
LEFT JOIN plan_catalog n ON n.device_id = s.device_id AND n.version_ts = s.version_ts AND n.slot = s.slot
LEFT JOIN plan_catalog o ON o.device_id = s.device_id AND o.version_ts = s.prev_version_ts AND o.slot = s.slot"""

SCENARIO_SCORE_CHECK_SQL = "WITH " + terms_cte() + ", scores AS (" + score_select("last_hit") + """)
SELECT c.device_id, c.version_ts, c.slot, c.score AS expected, count(*)::BIGINT AS runs,
       (sum(s.score) // count(*))::BIGINT AS mean_score,
       ((sum(s.score) // count(*)) - c.score)::BIGINT AS diff
FROM plan_catalog c JOIN scores s
  ON s.device_id = c.device_id AND s.version_ts = c.version_ts AND s.slot = c.slot
WHERE s.score IS NOT NULL
GROUP BY c.device_id, c.version_ts, c.slot, c.score"""

SCENARIO_USAGE_SQL = """
WITH r AS (SELECT DISTINCT device_id, start_ts, version_ts, slot, score FROM heating_runs),
u AS (
    SELECT device_id, version_ts, slot, count(*) AS runs, count(score) AS scored_runs,
           min(start_ts) AS first_start_ts, max(start_ts) AS last_start_ts
    FROM r GROUP BY ALL
)
SELECT c.device_id, c.version_ts, c.slot, coalesce(u.runs, 0)::BIGINT AS runs,
       coalesce(u.scored_runs, 0)::BIGINT AS scored_runs, u.first_start_ts, u.last_start_ts
FROM plan_catalog c LEFT JOIN u USING (device_id, version_ts, slot)"""
