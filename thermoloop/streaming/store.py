"""Merging micro-batches into partitioned Parquet tables.

Without a table format that supports MERGE, a merge rewrites the partitions
a batch touches: their current rows and the batch are combined by the
table's own rule, staged under a path named after the batch, and written
back with dynamic partition overwrite. Every rule used here is idempotent
(latest landing wins, greatest sequence wins), so replaying a batch after a
restart writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoloop.sources.tables import fresh_path, read_in_parts, replace_partitions, write_snapshot


def store_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def complete_stage(spark: SparkSession, stage_path: str) -> str | None:
    """The finished staged copy of a batch, left by an attempt that may have ended before the store was updated."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{stage_path.rstrip('/')}/attempt-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found[0].getPath().getParent().toString() if found else None


def merge_partitions(
    spark: SparkSession,
    batch: DataFrame,
    store_path: str,
    stage_path: str,
    partition_cols: list[str],
    merge: Callable[[DataFrame], DataFrame],
    sort_by: list[str] | None = None,
) -> None:
    """Merge ``batch`` (with the partition columns) into the store at ``store_path``.

    ``merge`` maps the union of current and new rows to the merged rows and
    must keep the partition columns. Only the partitions present in the batch
    are read and rewritten: the values of the first column, which depend on
    the time span only, prune the scan, and a semi join picks the rest.

    ``stage_path`` names the batch. The merged rows are staged there in full
    before the store changes; when a batch is replayed after a crash, a
    finished stage is applied again, so a crash between removing and moving
    folders loses nothing. Once the store has changed, a replay can merge
    again, and the stage is removed.
    """
    stage = complete_stage(spark, stage_path)
    left_by_a_crash = stage is not None
    if stage is None:
        first = partition_cols[0]
        values = [r[0] for r in batch.select(first).distinct().collect()]
        if not values:
            return
        rows = batch
        if store_exists(spark, store_path):
            touched = batch.select(*partition_cols).distinct()
            stored = read_in_parts(spark, store_path, batch.schema).where(F.col(first).isin(values))
            rows = stored.join(touched, partition_cols, "left_semi").select(*batch.columns).unionByName(batch)
        stage = fresh_path(f"{stage_path.rstrip('/')}/attempt")
        write_snapshot(merge(rows), stage)
    replace_partitions(spark.read.parquet(stage), store_path, partition_cols, sort_by)
    if not left_by_a_crash:
        remove_folder(spark, stage)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def write_batch_output(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output under ``batch_id=<id>``; a replay replaces it."""
    replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])
