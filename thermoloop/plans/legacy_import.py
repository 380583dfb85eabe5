"""Moving a dump of the whole legacy key-value store into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoloop.schemas import RUN_KEY, SCENARIO_KEY
from thermoloop.sources import cells as CE
from thermoloop.sources.tables import write_snapshot

#: Each legacy table with the shape of its keys and the import that types its cells.
LEGACY_TABLES = {
    "readings": (CE.READING_ROW_KEY, CE.decode_row_keys),
    "runs": (CE.RUN_ROW_KEY, CE.cells_to_table),
    "queue": (CE.RUN_ROW_KEY, CE.import_queue_cells),
    "scenarios": (CE.SCENARIO_ROW_KEY, CE.import_catalog_cells),
    "outside_temp": (CE.OUTSIDE_TEMP_ROW_KEY, CE.import_outside_temp_cells),
}


def migrate_legacy_store(spark: SparkSession, cells: DataFrame, out_dir: str) -> DataFrame:
    """Write the five typed tables and the rejected cells under ``out_dir`` and report on each table.

    The report has one row for each legacy table, also for one without cells:
    its distinct keys, those of the wrong shape, the rows imported, the cells
    that hold no valid number, and the rows whose parent (a run's scenario, a
    queue row's run) was not imported.
    """
    out = out_dir.rstrip("/")
    for name, (_, typed) in LEGACY_TABLES.items():
        rows, rejects = typed(cells)
        write_snapshot(rows, f"{out}/{name}")
        write_snapshot(rejects, f"{out}/rejects/table_name={name}")
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in LEGACY_TABLES}
    unmatched = {
        "runs": tables["runs"].join(tables["scenarios"], SCENARIO_KEY, "left_anti"),
        "queue": tables["queue"].join(tables["runs"], RUN_KEY, "left_anti"),
    }

    def report(name: str, key_shape: str) -> DataFrame:
        keys = cells.where(F.col("table_name") == name).select("row_key").distinct()
        counts = keys.agg(F.count("*").alias("row_keys"), F.count_if(~F.col("row_key").rlike(key_shape)).alias("rejected_keys"))
        bad = spark.read.parquet(f"{out}/rejects/table_name={name}").where("reason = 'not_a_number'")
        lost = unmatched[name].agg(F.count("*").alias("unmatched")) if name in unmatched else None
        one_row = [counts, tables[name].agg(F.count("*").alias("imported")), bad.agg(F.count("*").alias("bad_cells")), lost]
        values = [df.withColumn("table_name", F.lit(name)) for df in one_row if df is not None]
        joined = reduce(lambda a, b: a.join(b, "table_name"), values)
        return joined if lost is not None else joined.withColumn("unmatched", F.lit(None).cast("long"))

    return reduce(DataFrame.unionByName, [report(name, shape) for name, (shape, _) in LEGACY_TABLES.items()])
