"""Micro-batches appended as they land and folded into their table from time to time.

Merging every small batch into a partitioned table would rewrite the same
days again and again. Instead a batch is only appended, to one of ``SLOTS``
slots in turn, and every ``SLOTS`` batches all of them are merged at once. The
slots are then written over by the next batches, so the disk in use stays
level however long the stream runs.

A small record tells up to which batch the landings are folded; readers skip
older ones. A batch that is replayed after a crash writes over its own slot,
and folding twice changes nothing, since all merges are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoloop.sources.tables import read_in_parts, replace_partitions
from thermoloop.streaming.store import store_exists

SLOTS = 16
RING = "ring_slot"


def land(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append the rows of one micro-batch."""
    numbered = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    numbered.write.mode("overwrite").parquet(f"{path}/slots/{RING}={batch_id % SLOTS}")


def folded_through(spark: SparkSession, path: str) -> int:
    """The last batch that is part of the table, -1 if there is none."""
    if not store_exists(spark, f"{path}/folded"):
        return -1
    return spark.read.schema("batch_id long, turn int").parquet(f"{path}/folded").agg(F.max("batch_id")).first()[0]


def landed(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows landed since the last fold (and before batch ``before``), with their ``batch_id``."""
    numbered = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not store_exists(spark, f"{path}/slots"):
        return spark.createDataFrame([], numbered)
    rows = read_in_parts(spark, f"{path}/slots", T.StructType([*numbered.fields, T.StructField(RING, T.IntegerType())])).drop(RING)
    rows = rows.where(F.col("batch_id") > folded_through(spark, path))
    return rows if before is None else rows.where(F.col("batch_id") < before)


def fold(spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame, int], None]) -> None:
    """Merge all landed rows into their table with ``merge(rows, last batch)`` and record that they are part of it."""
    rows = landed(spark, path, schema)
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    merge(rows.drop("batch_id"), last)
    done = spark.createDataFrame([(last, last // SLOTS % 2)], "batch_id long, turn int")
    replace_partitions(done, f"{path}/folded", ["turn"])


def is_turn_to_fold(batch_id: int) -> bool:
    """Whether the next batch begins to write over the slots."""
    return batch_id % SLOTS == SLOTS - 1
