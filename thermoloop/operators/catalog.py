"""The versioned plan catalog: scanning it, choosing winners and building the next version.

A scenario is one catalog row, keyed by (device_id, version_ts, slot). After
clustering, every scenario gets a truncated mean score per cluster; the
cheapest scenario of each (device, cluster) wins the cluster and takes the
cluster's rounded centre as its new conditions; scenarios that win nothing
take the device's fallback score (highest winning mean plus 10). The next
version keeps one row per (device, slot), re-keyed to the new version time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoloop.schemas import FALLBACK_MARGIN, PLAN_CATALOG, RUN_KEY, SCENARIO_KEY

CATALOG_COLUMNS = [f.name for f in PLAN_CATALOG.fields]


def catalog_scan(catalog: DataFrame, version_ts: dt.datetime | None = None) -> DataFrame:
    """Every scenario of every version (or of one version) with all columns, steps unchanged."""
    c = catalog.select(*CATALOG_COLUMNS)
    return c if version_ts is None else c.where(F.col("version_ts") == F.lit(version_ts))


def catalog_latest(catalog: DataFrame) -> DataFrame:
    """For each device, all rows of its newest version (missing slots are not filled in)."""
    newest = catalog.groupBy("device_id").agg(F.max("version_ts").alias("version_ts"))
    return catalog.join(newest, ["device_id", "version_ts"], "left_semi").select(*CATALOG_COLUMNS)


def scenario_mean_score(assigned: DataFrame) -> DataFrame:
    """Runs, score sum and truncated mean score per (scenario, cluster); versions are not pooled."""
    return (
        assigned.groupBy(*SCENARIO_KEY, "cluster_id")
        .agg(F.count("*").alias("runs"), F.sum("score").alias("score_sum"))
        .select(
            *SCENARIO_KEY,
            "cluster_id",
            F.col("runs").cast("long"),
            F.col("score_sum").cast("long"),
            F.expr("score_sum div runs").cast("long").alias("mean_score"),
        )
    )


def best_scenario_per_cluster(means: DataFrame) -> DataFrame:
    """Per (device, cluster): the lowest mean score; ties to the older version, then the lower slot."""
    best = means.groupBy("device_id", "cluster_id").agg(
        F.min(F.struct("mean_score", "version_ts", "slot")).alias("b")
    )
    return best.select("device_id", "cluster_id", "b.version_ts", "b.slot", "b.mean_score")


def fallback_score(winners: DataFrame, margin: int = FALLBACK_MARGIN) -> DataFrame:
    """Per device with winners: the highest winning mean plus ``margin``."""
    return winners.groupBy("device_id").agg((F.max("mean_score") + margin).cast("long").alias("fallback"))


def winners_with_centers(winners: DataFrame, centers: DataFrame, per_device: bool = False) -> DataFrame:
    """Winners with their cluster's rounded centre as new conditions.

    ``centers`` comes from ``cluster_centers``. The global fit has at most k
    centres, so that side is broadcast; per-device centres join on
    (device_id, cluster_id).
    """
    c = centers.select(
        *(["device_id"] if per_device else []),
        "cluster_id",
        F.col("round_out_temp_diff").alias("out_temp_diff"),
        F.col("round_temp_diff").alias("temp_diff"),
    )
    keys = ["device_id", "cluster_id"] if per_device else ["cluster_id"]
    return winners.join(c if per_device else F.broadcast(c), keys, "inner").select(
        "device_id", "cluster_id", "version_ts", "slot", "mean_score", "out_temp_diff", "temp_diff"
    )


def catalog_merge(catalog: DataFrame, winners: DataFrame, fallback: DataFrame) -> DataFrame:
    """Every catalog row of each device with a fallback, merged with its winning clusters.

    A row won by m clusters gives m rows (cluster id, mean score, rounded
    centre); an unmatched row keeps its group and conditions and takes the
    fallback score. Steps are copied unchanged.
    """
    rows = catalog.select(*CATALOG_COLUMNS).join(fallback, "device_id", "inner")
    w = winners.select(
        *SCENARIO_KEY,
        F.col("cluster_id").alias("w_group"),
        F.col("mean_score").alias("w_score"),
        F.col("out_temp_diff").alias("w_out"),
        F.col("temp_diff").alias("w_temp"),
    )
    m = rows.join(w, SCENARIO_KEY, "left")
    won = F.col("w_group").isNotNull()
    return m.select(
        *SCENARIO_KEY,
        F.when(won, F.col("w_group")).otherwise(F.col("group_id")).cast("int").alias("group_id"),
        F.when(won, F.col("w_score")).otherwise(F.col("fallback")).cast("long").alias("score"),
        F.when(won, F.col("w_out")).otherwise(F.col("out_temp_diff")).cast("int").alias("out_temp_diff"),
        F.when(won, F.col("w_temp")).otherwise(F.col("temp_diff")).cast("int").alias("temp_diff"),
        "steps",
        won.alias("won"),
    )


def reversion_catalog(merged: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per (device, slot), re-keyed to version ``as_of``.

    Preference: a winner, then the lower score (null last), then the newer
    source version, then the lower group id (null last). A (device, slot)
    holds one row per version and won cluster, so the window is bounded by
    the number of versions of one slot.
    """
    order = Window.partitionBy("device_id", "slot").orderBy(
        F.col("won").desc(),
        F.col("score").asc_nulls_last(),
        F.col("version_ts").desc(),
        F.col("group_id").asc_nulls_last(),
    )
    return (
        merged.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .select(
            "device_id",
            F.lit(as_of).cast("timestamp").alias("version_ts"),
            "slot",
            "group_id",
            "score",
            "out_temp_diff",
            "temp_diff",
            "steps",
        )
    )


def catalog_version_diff(catalog: DataFrame) -> DataFrame:
    """Slot-by-slot change of every version against the device's previous version.

    ``change`` is added, removed, changed (any of group, score, conditions
    or steps differ, null equal to null) or same.
    """
    versions = catalog.select("device_id", "version_ts").distinct()
    w = Window.partitionBy("device_id").orderBy("version_ts")
    pairs = versions.withColumn("prev_version_ts", F.lag("version_ts").over(w)).where(F.col("prev_version_ts").isNotNull())
    cols = ["group_id", "score", "out_temp_diff", "temp_diff", "steps"]
    new = catalog.select("device_id", "version_ts", "slot", *[F.col(c).alias(f"n_{c}") for c in cols]).join(
        pairs, ["device_id", "version_ts"]
    )
    old = catalog.select(
        "device_id", F.col("version_ts").alias("prev_version_ts"), "slot", *[F.col(c).alias(f"o_{c}") for c in cols]
    ).join(pairs, ["device_id", "prev_version_ts"])
    both = new.withColumn("_n", F.lit(True)).join(
        old.withColumn("_o", F.lit(True)), ["device_id", "version_ts", "prev_version_ts", "slot"], "full"
    )
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}"))
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("device_id", "version_ts", "slot", "prev_version_ts", change.alias("change"))


def runs_missing_scenario(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct runs naming a scenario absent from the catalog, and whether that version exists."""
    keys = runs.select(*RUN_KEY).distinct()
    missing = keys.join(catalog.select(*SCENARIO_KEY), SCENARIO_KEY, "left_anti")
    versions = catalog.select("device_id", "version_ts").distinct().withColumn("version_exists", F.lit(True))
    return missing.join(versions, ["device_id", "version_ts"], "left").select(
        *RUN_KEY, F.coalesce("version_exists", F.lit(False)).alias("version_exists")
    )


def scenario_score_check(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows with scored runs: expected score, runs, truncated mean and the difference."""
    per = (
        scores.where(F.col("score").isNotNull())
        .groupBy(*SCENARIO_KEY)
        .agg(F.count("*").alias("runs"), F.sum("score").alias("total"))
    )
    return catalog.select(*SCENARIO_KEY, F.col("score").alias("expected")).join(per, SCENARIO_KEY, "inner").select(
        *SCENARIO_KEY,
        "expected",
        F.col("runs").cast("long"),
        F.expr("total div runs").cast("long").alias("mean_score"),
        (F.expr("total div runs") - F.col("expected")).cast("long").alias("diff"),
    )


def scenario_usage(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """How often each catalog scenario was run: runs, scored runs, first and last start (0 and null when unused)."""
    used = (
        runs.dropDuplicates(RUN_KEY)
        .groupBy(*SCENARIO_KEY)
        .agg(
            F.count("*").alias("runs"),
            F.count("score").alias("scored_runs"),
            F.min("start_ts").alias("first_start_ts"),
            F.max("start_ts").alias("last_start_ts"),
        )
    )
    return catalog.select(*SCENARIO_KEY).join(used, SCENARIO_KEY, "left").select(
        *SCENARIO_KEY,
        F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
        F.coalesce("scored_runs", F.lit(0)).cast("long").alias("scored_runs"),
        "first_start_ts",
        "last_start_ts",
    )
