"""Expected results as SQL (DuckDB dialect) for incremental scoring with the clock stopped at 2026-03-25 00:00:00 UTC.

Each unscored run gets its tick (first hh:05 strictly after both its window
end and its upload); runs due by the clock are scored from the readings
landed by their own tick.
"""

from thermoloop.operators.scoring_sql import TERMS_BODY, score_select

AS_OF = "TIMESTAMPTZ '2026-03-25 00:00:00+00'"

INCREMENTAL_SCORING_SQL = f"""
WITH taking_part AS (
    SELECT DISTINCT device_id, start_ts, version_ts, slot, set_temp, loaded_ts FROM heating_runs WHERE score IS NULL
),
ticked AS (
    SELECT *, to_timestamp((floor((greatest(epoch(start_ts) + 3600, epoch(loaded_ts)) - 300) / 3600) * 3600 + 3900)::BIGINT) AS tick
    FROM taking_part
),
runs AS (SELECT * FROM ticked WHERE tick <= {AS_OF}),
raw AS (
    SELECT r.device_id, r.start_ts, r.version_ts, r.slot, r.set_temp, s.sensor_id, s.ts, s.suffix, s.value, s.loaded_ts
    FROM runs r JOIN sensor_readings s
      ON s.device_id = r.device_id AND s.ts >= r.start_ts AND s.ts < r.start_ts + INTERVAL 3600 SECOND
    WHERE s.loaded_ts <= r.tick AND s.sensor_id IN ('ti0A0001', 'bs0B0002')
),
win AS (
    SELECT device_id, start_ts, version_ts, slot, set_temp, sensor_id, ts, suffix, value,
           date_diff('second', start_ts, ts) AS offset_s
    FROM (SELECT *, row_number() OVER (
              PARTITION BY device_id, start_ts, version_ts, slot, sensor_id, ts, suffix
              ORDER BY loaded_ts DESC, value DESC NULLS LAST) AS rn
          FROM raw)
    WHERE rn = 1 AND value IS NOT NULL
){TERMS_BODY},
scores AS ({score_select("last_hit")})
SELECT t.device_id, t.start_ts, t.version_ts, t.slot,
       CASE WHEN t.tick <= {AS_OF} THEN t.tick END AS scored_at, s.score
FROM ticked t LEFT JOIN scores s USING (device_id, start_ts, version_ts, slot)"""
