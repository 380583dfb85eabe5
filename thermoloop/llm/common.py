"""Helpers shared by the corpus operators: tables on the shared folder and exact running totals."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoloop.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"  # a word: anything between ASCII white space


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a corpus folder, with whatever columns it has."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared work folder and read it back.

    The result no longer depends on the plan that made it, so a lost executor
    costs a reread and not a second computation, and its size is known to the
    planner.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_by_worker(name: str, version: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for this ``version`` of ``name``, kept by a Python worker from task to task.

    Functions reach workers as copies, so a module of this package holds
    nothing between tasks, and workers may not have the package at all. The
    interpreter's own ``sys`` is what all tasks of a worker share.
    """
    kept = vars(sys).setdefault("thermoloop_kept", {})
    if kept.get(name, (None,))[0] != version:
        kept[name] = version, make()
    return kept[name][1]


def running_totals(df: DataFrame, order_by: list[Column], totals: dict[str, str]) -> DataFrame:
    """Add running totals: for each new column of ``totals``, the sum of its source column up to and including this row.

    The rows are range-partitioned by ``order_by`` and written once; each
    range is summed in a task of its own and starts from the sum of the ranges
    before it, of which there is one row for each partition. ``order_by``
    should leave no ties between rows with different amounts.
    """
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    kept = materialise(ranged.withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy("_range").agg(*[F.sum(amount).alias(f"_{new}") for new, amount in totals.items()])
    starts = starts.select("_range", *[F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in totals])
    inside = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    summed = kept.withColumns({new: F.sum(amount).over(inside) for new, amount in totals.items()}).join(F.broadcast(starts), "_range")
    return summed.withColumns({new: F.col(new) + F.col(f"_{new}") for new in totals}).drop("_range", *[f"_{new}" for new in totals])
