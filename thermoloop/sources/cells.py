"""Import and export of the legacy key-value cell layout.

The legacy store holds one row per cell: ``row_key``, ``qualifier`` and a
text ``value``, written at ``cell_ts``. Row keys put time first as
``rev = 9999999999 - epoch seconds`` (10 digits), so the newest rows sort
first:

* readings:  ``device_sensor_rev_suffix``
* runs:      ``device_rev(start)_device_rev(version)_slot``
* queue:     as runs
* scenarios: ``device_rev(version)_slot``
* outside temperatures: ``rev``

On import only the latest cell of each (row_key, qualifier) counts (greatest
``cell_ts``, ties to the greatest value). Whole numbers parse strictly
(optional '-' then ASCII digits); other text and absent cells give null.
Keys of the wrong shape and unparsable cells go to a reject output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoloop.functions import epoch_s, from_rev, rev_text, strict_int
from thermoloop.schemas import RUN_KEY

# Row key shapes of the legacy tables.
RUN_ROW_KEY = r"^[0-9a-f]{8}_[0-9]{10}_[0-9a-f]{8}_[0-9]{10}_[0-9]{7}\z"
READING_ROW_KEY = r"^[0-9a-f]{8}_[^_]{8}_[0-9]{10}_[0-9]{7}\z"
SCENARIO_ROW_KEY = r"^[0-9a-f]{8}_[0-9]{10}_[0-9]{7}\z"
OUTSIDE_TEMP_ROW_KEY = r"^[0-9]{10}\z"

MAX_EPOCH = 253402300799  # the last second of the year 9999

# Qualifiers of the legacy tables, with the typed column each one fills.
RUN_QUALIFIERS = {"settemp": ("set_temp", "int"), "outtempdif": ("out_temp_diff", "int"), "tempdif": ("temp_diff", "int"), "score": ("score", "long")}
SCENARIO_QUALIFIERS = {"group": ("group_id", "int"), "score": ("score", "long"), "outtempdif": ("out_temp_diff", "int"), "tempdif": ("temp_diff", "int"), "iepoch": ("created_epoch", "long")}
EPOCH_QUALIFIERS = ["iepoch", "vepoch"]
STEP_QUALIFIERS = ["run0", "run1", "run2", "run3", "run4", "run5"]


def latest_cells(cells: DataFrame, table_name: str, qualifiers: list[str] | None = None) -> DataFrame:
    """The latest cell per (row_key, qualifier) of one legacy table.

    The cells are hash-partitioned by row_key once; the two aggregates and
    the later pivot by row_key then run without further shuffles.
    """
    c = cells.where(F.col("table_name") == table_name)
    if qualifiers is not None:
        c = c.where(F.col("qualifier").isin(qualifiers))
    c = c.select("row_key", "qualifier", "value", "cell_ts").repartition("row_key")
    per_time = c.groupBy("row_key", "qualifier", "cell_ts").agg(F.max("value").alias("value"))
    return per_time.groupBy("row_key", "qualifier").agg(F.max_by("value", "cell_ts").alias("value"))


def _pivot(latest: DataFrame, text_qualifiers: list[str]) -> DataFrame:
    return latest.groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in text_qualifiers]
    )


def typed_value(text: str, qualifier: str, type_name: str) -> F.Column:
    """The whole number in ``text``, null if it is none or, for times, no time up to the year 9999."""
    number = strict_int(text, type_name)
    return F.when(number.between(0, MAX_EPOCH), number) if qualifier in EPOCH_QUALIFIERS else number


def _rejects(latest: DataFrame, key_pattern: str, numeric: dict[str, tuple[str, str]]) -> DataFrame:
    bad_key = ~F.col("row_key").rlike(key_pattern)
    bad_number = F.lit(False)
    for q, (_, type_name) in numeric.items():
        number = typed_value("value", q, type_name)
        bad_number = bad_number | ((F.col("qualifier") == q) & number.isNull())
    return latest.where(bad_key | bad_number).select(
        "row_key", "qualifier", "value", F.when(bad_key, F.lit("invalid_row_key")).otherwise(F.lit("not_a_number")).alias("reason")
    )


def cells_to_table(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legacy run cells to typed run rows, plus rejects (invalid keys, unparsable numbers)."""
    latest = latest_cells(cells, "runs")
    rows = _pivot(latest.where(F.col("row_key").rlike(RUN_ROW_KEY)), list(RUN_QUALIFIERS))
    parts = F.split("row_key", "_")
    typed = rows.select(
        parts[0].alias("device_id"),
        from_rev(parts[1]).alias("start_ts"),
        from_rev(parts[3]).alias("version_ts"),
        parts[4].alias("slot"),
        *[strict_int(q, t).alias(name) for q, (name, t) in RUN_QUALIFIERS.items()],
    )
    return typed, _rejects(latest, RUN_ROW_KEY, RUN_QUALIFIERS)


def decode_row_keys(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legacy reading cells (qualifier ``cd``) to typed readings, plus rejects."""
    latest = latest_cells(cells, "readings", ["cd"])
    parts = F.split("row_key", "_")
    typed = latest.where(F.col("row_key").rlike(READING_ROW_KEY)).select(
        parts[0].alias("device_id"),
        parts[1].alias("sensor_id"),
        from_rev(parts[2]).alias("ts"),
        parts[3].alias("suffix"),
        strict_int("value", "int").alias("value"),
    )
    return typed, _rejects(latest, READING_ROW_KEY, {"cd": ("value", "int")})


def import_catalog_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legacy scenario cells to typed catalog rows with their six plan steps, plus rejects."""
    latest = latest_cells(cells, "scenarios")
    rows = _pivot(latest.where(F.col("row_key").rlike(SCENARIO_ROW_KEY)), list(SCENARIO_QUALIFIERS) + STEP_QUALIFIERS)
    parts = F.split("row_key", "_")
    typed = rows.select(
        parts[0].alias("device_id"),
        from_rev(parts[1]).alias("version_ts"),
        parts[2].alias("slot"),
        strict_int("group", "int").alias("group_id"),
        strict_int("score", "long").alias("score"),
        strict_int("outtempdif", "int").alias("out_temp_diff"),
        strict_int("tempdif", "int").alias("temp_diff"),
        F.timestamp_seconds(typed_value("iepoch", "iepoch", "long")).alias("created_ts"),
        F.array(*[F.col(q) for q in STEP_QUALIFIERS]).alias("steps"),
    )
    return typed, _rejects(latest, SCENARIO_ROW_KEY, SCENARIO_QUALIFIERS)


def import_queue_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legacy queue cells to typed queue rows with status and claim time, plus rejects."""
    latest = latest_cells(cells, "queue")
    rows = _pivot(latest.where(F.col("row_key").rlike(RUN_ROW_KEY)), ["cd", "vepoch"])
    parts = F.split("row_key", "_")
    typed = rows.select(
        parts[0].alias("device_id"),
        from_rev(parts[1]).alias("start_ts"),
        from_rev(parts[3]).alias("version_ts"),
        parts[4].alias("slot"),
        F.col("cd").alias("status"),
        F.timestamp_seconds(typed_value("vepoch", "vepoch", "long")).alias("claimed_ts"),
    )
    return typed, _rejects(latest, RUN_ROW_KEY, {"vepoch": ("claimed_ts", "long")})


def import_outside_temp_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legacy outside temperatures (qualifier ``curt``, hundredths of a degree) to typed rows, plus rejects."""
    latest = latest_cells(cells, "outside_temp")
    valid = latest.where(F.col("row_key").rlike(OUTSIDE_TEMP_ROW_KEY) & (F.col("qualifier") == "curt"))
    typed = valid.select(from_rev("row_key").alias("ts"), strict_int("value", "int").alias("temp_centi"))
    return typed, _rejects(latest, OUTSIDE_TEMP_ROW_KEY, {"curt": ("temp_centi", "int")})


def _cells(row_key: F.Column, pairs: list[tuple[str, F.Column]]) -> F.Column:
    return F.explode(
        F.array(*[F.struct(row_key.alias("row_key"), F.lit(q).alias("qualifier"), v.cast("string").alias("value")) for q, v in pairs])
    )


def scenario_row_key() -> F.Column:
    return F.concat_ws("_", F.col("device_id"), rev_text("version_ts"), F.col("slot"))


def catalog_cells(catalog: DataFrame) -> DataFrame:
    """Catalog rows as legacy cells; null values and null or missing steps write no cell."""
    pairs = [
        ("group", F.col("group_id")),
        ("score", F.col("score")),
        ("outtempdif", F.col("out_temp_diff")),
        ("tempdif", F.col("temp_diff")),
        ("iepoch", epoch_s("version_ts")),
    ] + [(q, F.try_element_at("steps", F.lit(i + 1))) for i, q in enumerate(STEP_QUALIFIERS)]
    return catalog.select(_cells(scenario_row_key(), pairs).alias("c")).select("c.*").where(F.col("value").isNotNull())


def run_cells(runs: DataFrame) -> DataFrame:
    """Distinct runs as legacy cells, keyed device_rev(start)_device_rev(version)_slot."""
    key = F.concat_ws("_", F.col("device_id"), rev_text("start_ts"), F.col("device_id"), rev_text("version_ts"), F.col("slot"))
    pairs = [
        ("scenariokey", scenario_row_key()),
        ("settemp", F.col("set_temp")),
        ("outtempdif", F.col("out_temp_diff")),
        ("tempdif", F.col("temp_diff")),
        ("score", F.col("score")),
    ]
    d = runs.dropDuplicates(RUN_KEY)
    return d.select(_cells(key, pairs).alias("c")).select("c.*").where(F.col("value").isNotNull())


def table_to_cells(latest_catalog: DataFrame) -> DataFrame:
    """The given catalog rows (normally the newest version per device) as legacy cells."""
    return catalog_cells(latest_catalog)


def export_store_cells(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """All distinct runs and all catalog versions as one legacy cell table."""
    return run_cells(runs).withColumn("table_name", F.lit("runs")).unionByName(
        catalog_cells(catalog).withColumn("table_name", F.lit("scenarios"))
    ).select("table_name", "row_key", "qualifier", "value")


def import_rejects(cells: DataFrame) -> DataFrame:
    """Rejected cells of the run, reading and catalog imports, with the legacy table they came from."""
    parts = [
        (name, fn(cells)[1])
        for name, fn in (("runs", cells_to_table), ("readings", decode_row_keys), ("scenarios", import_catalog_cells))
    ]
    out = None
    for name, rejects in parts:
        tagged = rejects.select(F.lit(name).alias("table_name"), "row_key", "qualifier", "value", "reason")
        out = tagged if out is None else out.unionByName(tagged)
    return out
