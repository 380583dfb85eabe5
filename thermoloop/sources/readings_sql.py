"""Expected results as SQL (DuckDB dialect) for the keyed reading store."""

READINGS_LOAD_SQL = """
SELECT device_id, sensor_id, ts, suffix, value, loaded_ts FROM (
    SELECT *, row_number() OVER (
        PARTITION BY device_id, sensor_id, ts, suffix
        ORDER BY loaded_ts DESC, value DESC NULLS LAST) AS rn
    FROM sensor_readings)
WHERE rn = 1"""

SENSOR_RANGE_SCAN_SQL = """
SELECT device_id, sensor_id, ts, suffix, value FROM (""" + READINGS_LOAD_SQL + """)
WHERE device_id = 'aa349827' AND sensor_id = 'bs0B0002'
  AND ts >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'"""
