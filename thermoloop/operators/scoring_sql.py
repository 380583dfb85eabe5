"""Expected results as SQL (DuckDB dialect) for the scoring queries, written the naive way.

Each statement runs over the project tables registered as views under their
own names. The window join is a plain range join and the boiler starts are a
self-join, so the SQL checks the bucketed join and the shifted per-second
counts of ``scoring`` independently.
"""

DISTINCT_RUNS = "SELECT DISTINCT device_id, start_ts, version_ts, slot, set_temp FROM heating_runs"


def window_readings_cte(runs: str = DISTINCT_RUNS, readings: str = "sensor_readings") -> str:
    """Distinct runs, keyed readings (latest landing per key, greatest value on
    ties, null lowest) and the readings of each run's hour window."""
    return f"""
runs AS ({runs}),
keyed AS (
    SELECT device_id, sensor_id, ts, suffix, value, loaded_ts FROM (
        SELECT *, row_number() OVER (
            PARTITION BY device_id, sensor_id, ts, suffix
            ORDER BY loaded_ts DESC, value DESC NULLS LAST) AS rn
        FROM {readings})
    WHERE rn = 1
),
win AS (
    SELECT r.device_id, r.start_ts, r.version_ts, r.slot, r.set_temp,
           k.sensor_id, k.ts, k.suffix, k.value, k.loaded_ts,
           date_diff('second', r.start_ts, k.ts) AS offset_s
    FROM runs r JOIN keyed k
      ON k.device_id = r.device_id
     AND k.ts >= r.start_ts AND k.ts < r.start_ts + INTERVAL 3600 SECOND
    WHERE k.value IS NOT NULL AND k.sensor_id IN ('ti0A0001', 'bs0B0002')
)"""


WINDOW_READINGS_CTE = window_readings_cte()


# Cost terms per run: self-join pairs for starts, plain aggregates for the rest.
TERMS_BODY = """,
pairs AS (
    SELECT a.device_id, a.start_ts, a.version_ts, a.slot,
           count(*) AS starts,
           count(*) FILTER (WHERE b.value = 2) AS overflows
    FROM win a JOIN win b
      ON a.device_id = b.device_id AND a.start_ts = b.start_ts
     AND a.version_ts = b.version_ts AND a.slot = b.slot
     AND b.offset_s = a.offset_s - 1
    WHERE a.sensor_id = 'bs0B0002' AND b.sensor_id = 'bs0B0002'
      AND a.value = 1 AND b.value <> 1
    GROUP BY ALL
),
agg AS (
    SELECT device_id, start_ts, version_ts, slot,
           count(*) FILTER (WHERE sensor_id = 'bs0B0002' AND value = 1) AS on_time,
           max(value) FILTER (WHERE sensor_id = 'ti0A0001') AS peak,
           min(offset_s) FILTER (WHERE sensor_id = 'ti0A0001' AND value >= set_temp * 10) AS first_hit,
           max(offset_s) FILTER (WHERE sensor_id = 'ti0A0001' AND value >= set_temp * 10) AS last_hit
    FROM win GROUP BY ALL
),
terms AS (
    SELECT r.device_id, r.start_ts, r.version_ts, r.slot, r.set_temp,
           coalesce(p.starts, 0)::BIGINT AS starts,
           coalesce(a.on_time, 0)::BIGINT AS on_time,
           coalesce(p.overflows, 0)::BIGINT AS overflows,
           a.peak::INTEGER AS peak,
           a.first_hit, a.last_hit
    FROM runs r
    LEFT JOIN agg a USING (device_id, start_ts, version_ts, slot)
    LEFT JOIN pairs p USING (device_id, start_ts, version_ts, slot)
)"""


def terms_cte(runs: str = DISTINCT_RUNS, readings: str = "sensor_readings") -> str:
    return window_readings_cte(runs, readings) + TERMS_BODY


TERMS_CTE = terms_cte()


def score_select(hit: str) -> str:
    return f"""
SELECT device_id, start_ts, version_ts, slot, starts, on_time, overflows, peak,
       coalesce({hit}, 4200)::BIGINT AS time_to_target,
       CASE WHEN peak IS NULL THEN NULL ELSE
           (600 * starts + 2 * on_time + 150 * abs(peak::BIGINT - set_temp * 10)
            + CASE WHEN overflows > 0 THEN 3600 ELSE 0 END + coalesce({hit}, 4200))::BIGINT
       END AS score
FROM terms"""


RUN_SCORE_SQL = "WITH " + TERMS_CTE + score_select("last_hit")

RUN_SCORE_FIRST_HIT_SQL = "WITH " + TERMS_CTE + score_select("first_hit")

RUN_WINDOW_JOIN_SQL = "WITH " + WINDOW_READINGS_CTE + """
SELECT device_id, start_ts, version_ts, slot, sensor_id, ts, suffix, value, offset_s::BIGINT AS offset_s
FROM win"""

BOILER_STARTS_SQL = "WITH " + TERMS_CTE + """
SELECT device_id, start_ts, version_ts, slot, starts FROM terms"""

BOILER_OVERFLOW_SQL = "WITH " + TERMS_CTE + """
SELECT device_id, start_ts, version_ts, slot, overflows,
       (CASE WHEN overflows > 0 THEN 3600 ELSE 0 END)::BIGINT AS overflow_cost
FROM terms"""

BOILER_ON_TIME_SQL = "WITH " + TERMS_CTE + """
SELECT device_id, start_ts, version_ts, slot, on_time FROM terms"""

PEAK_TEMPERATURE_SQL = "WITH " + TERMS_CTE + """
SELECT device_id, start_ts, version_ts, slot, peak FROM terms"""

TIME_TO_TARGET_SQL = "WITH " + TERMS_CTE + """
SELECT device_id, start_ts, version_ts, slot, coalesce(last_hit, 4200)::BIGINT AS time_to_target FROM terms"""

TARGET_HITS_SQL = "WITH " + WINDOW_READINGS_CTE + """
SELECT device_id, start_ts, version_ts, slot, (set_temp * 10)::INTEGER AS target,
       count(*) FILTER (WHERE value >= set_temp * 10)::BIGINT AS hit_count,
       min(offset_s) FILTER (WHERE value >= set_temp * 10)::BIGINT AS first_hit_s,
       max(offset_s) FILTER (WHERE value >= set_temp * 10)::BIGINT AS last_hit_s
FROM win WHERE sensor_id = 'ti0A0001'
GROUP BY device_id, start_ts, version_ts, slot, set_temp"""

BOILER_STATES_SQL = """
WITH keyed AS (
    SELECT device_id, sensor_id, ts, suffix, value FROM (
        SELECT *, row_number() OVER (
            PARTITION BY device_id, sensor_id, ts, suffix
            ORDER BY loaded_ts DESC, value DESC NULLS LAST) AS rn
        FROM sensor_readings WHERE sensor_id = 'bs0B0002')
    WHERE rn = 1
)
SELECT device_id, ts, suffix, value, value = 1 AS is_on, value <> 1 AS is_off, value = 2 AS is_overflow
FROM keyed WHERE value IS NOT NULL"""

BOILER_TRANSITIONS_SQL = "WITH " + WINDOW_READINGS_CTE + """
SELECT a.device_id, a.start_ts, a.version_ts, a.slot, a.ts AS on_ts, a.suffix AS on_suffix,
       b.suffix AS off_suffix, b.value AS off_value
FROM win a JOIN win b
  ON a.device_id = b.device_id AND a.start_ts = b.start_ts
 AND a.version_ts = b.version_ts AND a.slot = b.slot
 AND b.offset_s = a.offset_s - 1
WHERE a.sensor_id = 'bs0B0002' AND b.sensor_id = 'bs0B0002' AND a.value = 1 AND b.value <> 1"""

# Longest silent stretch: gaps between consecutive boiler seconds, plus the
# leading and trailing stretches of the window.
BOILER_GAPS_SQL = "WITH " + WINDOW_READINGS_CTE + """,
secs AS (
    SELECT DISTINCT device_id, start_ts, version_ts, slot, offset_s FROM win WHERE sensor_id = 'bs0B0002'
),
gaps AS (
    SELECT device_id, start_ts, version_ts, slot, offset_s,
           offset_s - coalesce(lag(offset_s) OVER (
               PARTITION BY device_id, start_ts, version_ts, slot ORDER BY offset_s), -1) - 1 AS gap
    FROM secs
),
per_run AS (
    SELECT device_id, start_ts, version_ts, slot, count(*) AS n,
           greatest(max(gap), 3599 - max(offset_s)) AS max_gap
    FROM gaps GROUP BY ALL
)
SELECT r.device_id, r.start_ts, r.version_ts, r.slot,
       coalesce(p.n, 0)::BIGINT AS boiler_seconds,
       (3600 - coalesce(p.n, 0))::BIGINT AS missing_seconds,
       coalesce(p.max_gap, 3600)::BIGINT AS max_gap_s
FROM (SELECT DISTINCT device_id, start_ts, version_ts, slot FROM runs) r
LEFT JOIN per_run p USING (device_id, start_ts, version_ts, slot)"""

LATE_READINGS_SQL = "WITH " + WINDOW_READINGS_CTE + """,
timed AS (
    SELECT *, to_timestamp(
        (floor((epoch(start_ts)::BIGINT + 3600 - 300) / 3600) * 3600 + 3900)::BIGINT) AS score_time
    FROM win
)
SELECT device_id, start_ts, version_ts, slot, score_time,
       count(*) FILTER (WHERE loaded_ts > score_time)::BIGINT AS late_count,
       count(*)::BIGINT AS window_count
FROM timed
GROUP BY device_id, start_ts, version_ts, slot, score_time
HAVING count(*) FILTER (WHERE loaded_ts > score_time) > 0"""
