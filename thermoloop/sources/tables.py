"""Reading and writing the project tables with fixed schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoloop.schemas import TABLES
from thermoloop.session import FILE_PART

READINGS = "sensor_readings"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the project tables from ``base_dir`` with its fixed schema."""
    return read_path(spark, table_path(base_dir, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table stored at ``path`` (a file or a folder) with the schema of ``name``."""
    return read_in_parts(spark, path, TABLES[name]) if name == READINGS else spark.read.schema(TABLES[name]).parquet(path)


def read_in_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table of readings in parts of ``FILE_PART``, whatever size ``spark`` is set to.

    The size is a setting of the session that opens the files, so a second
    session with otherwise the same settings opens them and ``spark`` keeps
    its own for other tables. The union with no rows, which costs nothing,
    makes the result one of ``spark``.
    """
    opener = spark.newSession()
    known = opener.conf.getAll
    for key, value in spark.conf.getAll.items():
        if known.get(key) != value and (spark.conf.isModifiable(key) or not key.startswith("spark.")):
            opener.conf.set(key, value)
    opener.conf.set("spark.sql.files.maxPartitionBytes", FILE_PART)
    return spark.createDataFrame([], schema).limit(0).unionByName(opener.read.schema(schema).parquet(path))


def fresh_path(base: str) -> str:
    """A new, unique path next to ``base`` (for staging a single attempt)."""
    return f"{base.rstrip('/')}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new snapshot at ``path``, which must not exist yet.

    Snapshots are immutable: a job writes each one once, to a path of its
    own, and never replaces data it did not write in the same run.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def balanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` dealt for a partitioned write: few files a partition, but large partitions over several tasks."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str] | None = None) -> None:
    """Replace the partitions present in ``df`` in a partitioned store; other partitions stay.

    This is how the library's own stores (catalog, reading store, runs
    store, stream outputs) take an update. ``df`` must be staged
    (materialised) first, never a lazy plan over the partitions it replaces.
    With ``sort_by``, the rows of each file are in that order, so that a scan
    of a few values skips most of it.
    """
    dealt = balanced(df, partition_by)
    (
        (dealt.sortWithinPartitions(*partition_by, *sort_by) if sort_by else dealt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
