"""Retraining jobs and the catalog store they publish into.

The catalog store is a Parquet folder partitioned by the UTC month of
``version_ts`` and, within it, by the publish that wrote the rows. An imported
catalog has one folder a month, since its versions are created per device at
different times; each version published at ``as_of`` gets a folder of its own.
So publishing is an append that leaves every older file as it is, and a retry
replaces only the folder of that version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoloop.functions import as_utc, utc_day
from thermoloop.operators import catalog as C
from thermoloop.operators import clustering as K
from thermoloop.schemas import KMEANS_K, KMEANS_MAX_ITER, KMEANS_SEED, PLAN_CATALOG
from thermoloop.session import checkpoint
from thermoloop.sources.tables import balanced, fresh_path, replace_partitions, write_snapshot

CATALOG_PARTITIONS = ["version_month", "published"]
CATALOG_STORE_SCHEMA = T.StructType(
    [*PLAN_CATALOG.fields, T.StructField("version_month", T.DateType()), T.StructField("published", T.StringType())]
)
IMPORTED = "imported"


def _with_partitions(df: DataFrame, published: Column) -> DataFrame:
    return df.select(*C.CATALOG_COLUMNS, F.trunc(utc_day("version_ts"), "MM").alias("version_month"), published.alias("published"))


def create_catalog_store(spark: SparkSession, catalog: DataFrame, store_path: str) -> DataFrame:
    """Write an existing catalog (all versions) into a new store at ``store_path``."""
    rows = _with_partitions(catalog, F.lit(IMPORTED))
    write_snapshot(balanced(rows, CATALOG_PARTITIONS), store_path, CATALOG_PARTITIONS)
    return read_catalog_store(spark, store_path)


def read_catalog_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(CATALOG_STORE_SCHEMA).parquet(store_path).select(*C.CATALOG_COLUMNS)


def publish_version(spark: SparkSession, version_rows: DataFrame, store_path: str, stage_path: str, as_of: dt.datetime) -> DataFrame:
    """Append ``version_rows`` (all with ``version_ts = as_of``) to the store.

    Only the published devices' rows at ``as_of`` are replaced. A device that
    has such rows already, from an earlier attempt or an import, keeps them in
    the folder they are in; all others go to the folder of this version. Just
    these folders are rebuilt, from a staged copy, so none is read while it
    is written. Returns the whole catalog afterwards.
    """
    as_of = as_utc(as_of)
    store = spark.read.schema(CATALOG_STORE_SCHEMA).parquet(store_path).where(F.col("version_month") == F.lit(dt.date(as_of.year, as_of.month, 1)))
    present = store.where(F.col("version_ts") == F.lit(as_of)).select("device_id", "published").distinct()
    own_folder = F.coalesce("published", F.lit(f"{as_of:%Y-%m-%dT%H%M%S}"))
    new = _with_partitions(version_rows.join(present, "device_id", "left"), own_folder)
    folders = [r["published"] for r in new.select("published").distinct().collect()]  # this version's and perhaps the imported one
    devices = version_rows.select("device_id", F.lit(as_of).alias("version_ts")).distinct()
    kept = store.where(F.col("published").isin(folders)).join(devices, ["device_id", "version_ts"], "left_anti")
    stage = fresh_path(stage_path)
    write_snapshot(new.unionByName(kept), stage)
    replace_partitions(spark.read.schema(CATALOG_STORE_SCHEMA).parquet(stage), store_path, CATALOG_PARTITIONS)
    return read_catalog_store(spark, store_path)


def new_catalog_version(
    spark: SparkSession,
    runs: DataFrame,
    catalog: DataFrame,
    as_of: dt.datetime,
    k: int = KMEANS_K,
    max_iter: int = KMEANS_MAX_ITER,
    seed: int = KMEANS_SEED,
    per_device: bool = False,
) -> DataFrame:
    """The next catalog version of every device with training runs and catalog rows.

    Global clusters come from MLlib k-means over all devices; with
    ``per_device`` each device gets its own deterministic Lloyd fit.
    """
    as_of = as_utc(as_of)
    training = checkpoint(K.scored_runs(runs))
    if per_device:
        centers, points = K.lloyd_per_device(spark, training, k, max_iter)
        assigned = K.assign_per_device(training, points)
        centers_out = centers.select(
            "device_id", "cluster_id", F.col("cx").alias(K.X), F.col("cy").alias(K.Y)
        )
        rounded = centers_out.select(
            "device_id",
            "cluster_id",
            K.round_half_up(F.col(K.X)).cast("int").alias("round_out_temp_diff"),
            K.round_half_up(F.col(K.Y)).cast("int").alias("round_temp_diff"),
        )
    else:
        centers = K.fit_centers(spark, training, k, max_iter, seed)
        assigned = K.kmeans_assign(training, centers)
        rounded = K.cluster_centers(centers)
    means = C.scenario_mean_score(assigned)
    best = C.best_scenario_per_cluster(means)
    fallback = C.fallback_score(best)
    winners = C.winners_with_centers(best, rounded, per_device=per_device)
    merged = C.catalog_merge(catalog, winners, fallback)
    return C.reversion_catalog(merged, as_of)


def retrain_catalog(
    spark: SparkSession,
    runs: DataFrame,
    store_path: str,
    stage_path: str,
    as_of: dt.datetime,
    per_device: bool = False,
    **fit: int,
) -> DataFrame:
    """The daily retrain job: compute the next version from the store and publish it.

    Returns the rows of the new version, read from their staged copy so
    that later publishes into the store do not change the result. Devices
    without training runs get no rows and keep their catalog.
    """
    as_of = as_utc(as_of)
    catalog = read_catalog_store(spark, store_path)
    version = new_catalog_version(spark, runs, catalog, as_of, per_device=per_device, **fit)
    version_path = fresh_path(f"{stage_path.rstrip('/')}/version")
    write_snapshot(version, version_path)
    version = spark.read.schema(PLAN_CATALOG).parquet(version_path)
    publish_version(spark, version, store_path, f"{stage_path.rstrip('/')}/published", as_of)
    return version
