"""Expected result as SQL (DuckDB dialect) for the burns of each boiler."""

from thermoloop.sources.readings_sql import READINGS_LOAD_SQL

BOILER_BURNS_SQL = """
WITH seconds AS (
    SELECT device_id, ts, bool_or(value = 1) AS is_on FROM (""" + READINGS_LOAD_SQL + """)
    WHERE sensor_id = 'bs0B0002' AND value IS NOT NULL GROUP BY device_id, ts),
beside AS (
    SELECT *, lag(is_on) OVER w AS was_on, epoch(ts) - epoch(lag(ts) OVER w) AS gap
    FROM seconds WINDOW w AS (PARTITION BY device_id ORDER BY ts)),
numbered AS (
    SELECT *, sum(CASE WHEN is_on AND NOT coalesce(was_on AND gap <= 60, false) THEN 1 ELSE 0 END)
        OVER (PARTITION BY device_id ORDER BY ts) AS burn
    FROM beside)
SELECT device_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS on_seconds
FROM numbered WHERE is_on GROUP BY device_id, burn"""
