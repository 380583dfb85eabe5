"""Expected results as SQL (DuckDB dialect) for the weather ingest."""

# Accepted documents: a JSON object with an integer dt and a numeric main.temp.
WEATHER_INGEST_SQL = """
WITH d AS (SELECT ingest_seq, trim(body) AS b FROM weather_docs),
ok AS (
    SELECT * FROM d
    WHERE b IS NOT NULL AND b <> '' AND json_valid(b) AND json_type(b) = 'OBJECT'
      AND json_type(b, '$.dt') IN ('UBIGINT', 'BIGINT')
      AND json_type(b, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT ingest_seq,
       CASE WHEN json_type(b, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(b, '$.id') AS BIGINT) END AS city_id,
       to_timestamp(CAST(json_extract(b, '$.dt') AS BIGINT)) AS ts,
       CAST(round((CAST(json_extract(b, '$.main.temp') AS DOUBLE) - 273.15) * 100) AS INTEGER) AS temp_centi
FROM ok"""

WEATHER_UPSERT_SQL = """
WITH obs AS (""" + WEATHER_INGEST_SQL + """),
allrows AS (
    SELECT city_id, ts, temp_centi, ingest_seq FROM outdoor_temps
    UNION ALL SELECT city_id, ts, temp_centi, ingest_seq FROM obs
)
SELECT city_id, ts, arg_max(temp_centi, ingest_seq) AS temp_centi, max(ingest_seq) AS ingest_seq
FROM allrows GROUP BY city_id, ts"""

WEATHER_LOAD_SQL = WEATHER_UPSERT_SQL

# Islands of missing hours between consecutive observed hours of each city.
OUTSIDE_TEMP_GAPS_SQL = """
WITH t AS (""" + WEATHER_UPSERT_SQL + """),
h AS (SELECT DISTINCT city_id, floor(epoch(ts) / 3600)::BIGINT AS h FROM t WHERE city_id IS NOT NULL),
n AS (SELECT city_id, h, lead(h) OVER (PARTITION BY city_id ORDER BY h) AS next_h FROM h)
SELECT city_id, to_timestamp((h + 1) * 3600) AS gap_start, (next_h - h - 1)::BIGINT AS missing_hours
FROM n WHERE next_h - h > 1"""
