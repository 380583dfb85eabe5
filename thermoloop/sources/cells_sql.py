"""Expected results as SQL (DuckDB dialect) for the legacy key-value cell import and export."""


def _latest(table: str, extra: str = "") -> str:
    """Latest cell per (row_key, qualifier): greatest cell_ts, ties to the greatest value."""
    return f"""
    SELECT row_key, qualifier, value FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY cell_ts DESC, value DESC) AS rn
        FROM kv_cells WHERE table_name = '{table}' {extra})
    WHERE rn = 1"""


def _int(expr: str, type_name: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS {type_name}) END"


def _rev(expr: str) -> str:
    return f"to_timestamp(9999999999 - CAST({expr} AS BIGINT))"


def _q(name: str) -> str:
    return f"max(value) FILTER (WHERE qualifier = '{name}')"


CELLS_TO_TABLE_SQL = f"""
WITH l AS ({_latest('runs')}),
p AS (
    SELECT row_key, {_q('settemp')} AS settemp, {_q('outtempdif')} AS outtempdif,
           {_q('tempdif')} AS tempdif, {_q('score')} AS score
    FROM l WHERE regexp_full_match(row_key, '[0-9a-f]{{8}}_[0-9]{{10}}_[0-9a-f]{{8}}_[0-9]{{10}}_[0-9]{{7}}')
    GROUP BY row_key
)
SELECT split_part(row_key, '_', 1) AS device_id, {_rev("split_part(row_key, '_', 2)")} AS start_ts,
       {_rev("split_part(row_key, '_', 4)")} AS version_ts, split_part(row_key, '_', 5) AS slot,
       {_int('settemp')} AS set_temp, {_int('outtempdif')} AS out_temp_diff,
       {_int('tempdif')} AS temp_diff, {_int('score', 'BIGINT')} AS score
FROM p"""

DECODE_ROW_KEYS_SQL = f"""
WITH l AS ({_latest('readings', "AND qualifier = 'cd'")})
SELECT split_part(row_key, '_', 1) AS device_id, split_part(row_key, '_', 2) AS sensor_id,
       {_rev("split_part(row_key, '_', 3)")} AS ts, split_part(row_key, '_', 4) AS suffix,
       {_int('value')} AS value
FROM l WHERE regexp_full_match(row_key, '[0-9a-f]{{8}}_[^_]{{8}}_[0-9]{{10}}_[0-9]{{7}}')"""

IMPORT_CATALOG_CELLS_SQL = f"""
WITH l AS ({_latest('scenarios')}),
p AS (
    SELECT row_key, {_q('group')} AS g, {_q('score')} AS score, {_q('outtempdif')} AS outtempdif,
           {_q('tempdif')} AS tempdif, {_q('iepoch')} AS iepoch,
           [{_q('run0')}, {_q('run1')}, {_q('run2')}, {_q('run3')}, {_q('run4')}, {_q('run5')}] AS steps
    FROM l WHERE regexp_full_match(row_key, '[0-9a-f]{{8}}_[0-9]{{10}}_[0-9]{{7}}')
    GROUP BY row_key
)
SELECT split_part(row_key, '_', 1) AS device_id, {_rev("split_part(row_key, '_', 2)")} AS version_ts,
       split_part(row_key, '_', 3) AS slot, {_int('g')} AS group_id, {_int('score', 'BIGINT')} AS score,
       {_int('outtempdif')} AS out_temp_diff, {_int('tempdif')} AS temp_diff,
       to_timestamp({_int('iepoch', 'BIGINT')}) AS created_ts, steps
FROM p"""


def _rev_text(ts: str) -> str:
    return f"lpad(CAST(9999999999 - CAST(epoch({ts}) AS BIGINT) AS VARCHAR), 10, '0')"


def _catalog_cells(source: str) -> str:
    key = f"device_id || '_' || {_rev_text('version_ts')} || '_' || slot"
    cells = [
        ("group", "CAST(group_id AS VARCHAR)"),
        ("score", "CAST(score AS VARCHAR)"),
        ("outtempdif", "CAST(out_temp_diff AS VARCHAR)"),
        ("tempdif", "CAST(temp_diff AS VARCHAR)"),
        ("iepoch", "CAST(CAST(epoch(version_ts) AS BIGINT) AS VARCHAR)"),
    ] + [(f"run{i}", f"steps[{i + 1}]") for i in range(6)]
    return " UNION ALL ".join(
        f"SELECT {key} AS row_key, '{q}' AS qualifier, {v} AS value FROM ({source}) WHERE {v} IS NOT NULL"
        for q, v in cells
    )


_LATEST_CATALOG = """
SELECT c.* FROM plan_catalog c
JOIN (SELECT device_id, max(version_ts) AS version_ts FROM plan_catalog GROUP BY device_id) n
  USING (device_id, version_ts)"""

TABLE_TO_CELLS_SQL = _catalog_cells(_LATEST_CATALOG)


def _run_cells() -> str:
    src = "SELECT DISTINCT device_id, start_ts, version_ts, slot, set_temp, out_temp_diff, temp_diff, score FROM heating_runs"
    key = f"device_id || '_' || {_rev_text('start_ts')} || '_' || device_id || '_' || {_rev_text('version_ts')} || '_' || slot"
    cells = [
        ("scenariokey", f"device_id || '_' || {_rev_text('version_ts')} || '_' || slot"),
        ("settemp", "CAST(set_temp AS VARCHAR)"),
        ("outtempdif", "CAST(out_temp_diff AS VARCHAR)"),
        ("tempdif", "CAST(temp_diff AS VARCHAR)"),
        ("score", "CAST(score AS VARCHAR)"),
    ]
    return " UNION ALL ".join(
        f"SELECT 'runs' AS table_name, {key} AS row_key, '{q}' AS qualifier, {v} AS value FROM ({src}) WHERE {v} IS NOT NULL"
        for q, v in cells
    )


EXPORT_STORE_CELLS_SQL = _run_cells() + " UNION ALL SELECT 'scenarios' AS table_name, * FROM (" + _catalog_cells(
    "SELECT * FROM plan_catalog"
) + ")"


def _rejects(table: str, key_pattern: str, numeric: list[str], extra: str = "") -> str:
    bad_number = " OR ".join(
        f"(qualifier = '{q}' AND NOT coalesce(regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS {t}) IS NOT NULL, false))"
        for q, t in numeric
    ) or "false"
    return f"""
    SELECT '{table}' AS table_name, row_key, qualifier, value,
           CASE WHEN NOT regexp_full_match(row_key, '{key_pattern}') THEN 'invalid_row_key' ELSE 'not_a_number' END AS reason
    FROM ({_latest(table, extra)})
    WHERE NOT regexp_full_match(row_key, '{key_pattern}') OR {bad_number}"""


IMPORT_REJECTS_SQL = " UNION ALL ".join(
    [
        _rejects("runs", "[0-9a-f]{8}_[0-9]{10}_[0-9a-f]{8}_[0-9]{10}_[0-9]{7}",
                 [("settemp", "INTEGER"), ("outtempdif", "INTEGER"), ("tempdif", "INTEGER"), ("score", "BIGINT")]),
        _rejects("readings", "[0-9a-f]{8}_[^_]{8}_[0-9]{10}_[0-9]{7}", [("cd", "INTEGER")], "AND qualifier = 'cd'"),
        _rejects("scenarios", "[0-9a-f]{8}_[0-9]{10}_[0-9]{7}",
                 [("group", "INTEGER"), ("score", "BIGINT"), ("outtempdif", "INTEGER"), ("tempdif", "INTEGER"), ("iepoch", "BIGINT")]),
    ]
)
