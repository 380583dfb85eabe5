"""Expected results as SQL (DuckDB dialect) for the fleet reports."""

from thermoloop.operators.scoring_sql import score_select, terms_cte

_ALL_SCORES = "WITH " + terms_cte() + ", scores AS (" + score_select("last_hit") + ")"

DAILY_DEVICE_COST_SQL = _ALL_SCORES + """
SELECT device_id, CAST(start_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*)::BIGINT AS runs, count(score)::BIGINT AS scored_runs, sum(score)::BIGINT AS score_sum,
       sum(on_time)::BIGINT AS on_time_sum, sum(starts)::BIGINT AS starts_sum,
       count(*) FILTER (WHERE overflows > 0)::BIGINT AS overflow_runs
FROM scores GROUP BY ALL"""

# Distinct rows, distinct keys and crowded seconds counted per device and sensor.
READINGS_QUALITY_SQL = """
WITH base AS (
    SELECT device_id, sensor_id,
           count(*) AS row_count,
           count(*) FILTER (WHERE value IS NULL) AS null_values,
           count(*) FILTER (WHERE date_diff('second', ts, loaded_ts) > 3600) AS late_rows
    FROM sensor_readings GROUP BY ALL
),
rows_ AS (SELECT device_id, sensor_id, count(*) AS n FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY ALL),
keys_ AS (SELECT device_id, sensor_id, count(*) AS n FROM (SELECT DISTINCT device_id, sensor_id, ts, suffix FROM sensor_readings) GROUP BY ALL),
crowded AS (
    SELECT device_id, sensor_id, count(*) AS n FROM (
        SELECT device_id, sensor_id, ts FROM (SELECT DISTINCT device_id, sensor_id, ts, suffix FROM sensor_readings)
        GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT b.device_id, b.sensor_id, b.row_count::BIGINT AS row_count,
       (b.row_count - r.n)::BIGINT AS exact_repeats, (r.n - k.n)::BIGINT AS replaced,
       b.null_values::BIGINT AS null_values, b.late_rows::BIGINT AS late_rows,
       coalesce(c.n, 0)::BIGINT AS crowded_seconds
FROM base b JOIN rows_ r USING (device_id, sensor_id) JOIN keys_ k USING (device_id, sensor_id)
LEFT JOIN crowded c USING (device_id, sensor_id)"""

BOILER_DUTY_CYCLE_SQL = """
WITH keyed AS (
    SELECT device_id, ts, value FROM (
        SELECT *, row_number() OVER (
            PARTITION BY device_id, sensor_id, ts, suffix
            ORDER BY loaded_ts DESC, value DESC NULLS LAST) AS rn
        FROM sensor_readings WHERE sensor_id = 'bs0B0002')
    WHERE rn = 1 AND value IS NOT NULL
),
secs AS (SELECT device_id, ts, max(CASE WHEN value = 1 THEN 1 ELSE 0 END) AS on_ FROM keyed GROUP BY ALL)
SELECT device_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS boiler_seconds,
       sum(on_)::BIGINT AS on_seconds, sum(on_) / 86400.0 AS duty_cycle
FROM secs GROUP BY ALL"""
