"""Expected result as SQL (DuckDB dialect) for the present value of every sensor."""

from thermoloop.sources.readings_sql import READINGS_LOAD_SQL

SENSOR_STATUS_SQL = """
SELECT device_id, sensor_id, ts, max(value) AS value
FROM (""" + READINGS_LOAD_SQL + """)
WHERE value IS NOT NULL AND value <> -9999
GROUP BY device_id, sensor_id, ts
QUALIFY row_number() OVER (PARTITION BY device_id, sensor_id ORDER BY ts DESC) = 1"""
