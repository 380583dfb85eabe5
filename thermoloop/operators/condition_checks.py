"""Checks of the conditions that scenarios are chosen by: drifting clusters, and runs against the weather store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoloop.functions import utc_day
from thermoloop.operators.windows import distinct_runs
from thermoloop.schemas import RUN_KEY


def cluster_centres(catalog: DataFrame) -> DataFrame:
    """The centre of each cluster of each catalog version.

    Scenarios that won no cluster carry the version's highest score and old
    conditions, so a centre is read from the cheapest row of its group below
    that score, the lowest slot on ties.
    """
    highest = catalog.groupBy("device_id", "version_ts").agg(F.max("score").alias("highest"))
    won = catalog.where("group_id is not null and temp_diff is not null").join(highest, ["device_id", "version_ts"]).where("score < highest")
    centre = F.min_by(F.struct("out_temp_diff", "temp_diff"), F.struct("score", "slot"))
    return won.groupBy("device_id", "version_ts", "group_id").agg(centre.alias("c")).select("device_id", "version_ts", "group_id", "c.*")


def cluster_drift(catalog: DataFrame) -> DataFrame:
    """How far each cluster centre moved since the device's previous catalog version, in tenths of a degree.

    Cluster ids are numbered anew by each retraining, so a centre is compared
    with the nearest one of the previous version (the lowest id on ties);
    null when that version has no centre.
    """
    centres = cluster_centres(catalog)
    earlier = F.lag("version_ts").over(Window.partitionBy("device_id").orderBy("version_ts"))
    versions = catalog.select("device_id", "version_ts").distinct().withColumn("prev_version_ts", earlier).where("prev_version_ts is not null")
    before = centres.toDF("device_id", "prev_version_ts", "prev_group_id", "_out", "_in")
    moved = F.sqrt(F.pow(F.col("out_temp_diff") - F.col("_out"), 2) + F.pow(F.col("temp_diff") - F.col("_in"), 2))
    pairs = centres.join(versions, ["device_id", "version_ts"]).join(before, ["device_id", "prev_version_ts"], "left")
    nearest = F.min(F.when(F.col("prev_group_id").isNotNull(), F.struct(moved.alias("moved"), "prev_group_id"))).alias("n")
    keys = ["device_id", "version_ts", "group_id", "out_temp_diff", "temp_diff", "prev_version_ts"]
    return pairs.groupBy(*keys).agg(nearest).select(*keys, "n.prev_group_id", "n.moved")


def run_outside_temp(runs: DataFrame, devices: DataFrame, temps: DataFrame) -> DataFrame:
    """For each run, its city's last stored outside temperature up to the start, and how far the run's condition is off.

    ``deviation_centi`` is in hundredths of a degree and 0 where the stored
    condition agrees with the weather store. Runs and observations are merged
    in time order within each city and day, and each day begins with the last
    observation of the days before, so a large city is spread over many tasks.
    Runs without a city take no part in that.
    """
    known = distinct_runs(runs).select(*RUN_KEY, "set_temp", "out_temp_diff").join(devices.select("device_id", "city_id"), "device_id", "left")
    run = F.struct(*RUN_KEY, "set_temp", "out_temp_diff").alias("run")
    no_observation = F.lit(None).cast("struct<obs_ts:timestamp,temp_centi:int>").alias("seen")
    asked = known.where("city_id is not null").select("city_id", F.col("start_ts").alias("at"), F.lit(1).alias("later"), run, no_observation)
    observed = temps.where("city_id is not null").select("city_id", F.col("ts").alias("at"), F.lit(0).alias("later"), F.struct(F.col("ts").alias("obs_ts"), "temp_centi").alias("seen"))
    events = asked.unionByName(observed, allowMissingColumns=True).withColumn("day", utc_day("at"))
    of_day = events.groupBy("city_id", "day").agg(F.max_by("seen", F.when(F.col("later") == 0, F.col("at"))).alias("seen"))
    before = F.last("seen", ignorenulls=True).over(Window.partitionBy("city_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    carried = of_day.select("city_id", "day", F.lit(None).cast("timestamp").alias("at"), F.lit(0).alias("later"), before.alias("seen"))
    in_order = Window.partitionBy("city_id", "day").orderBy(F.asc_nulls_first("at"), "later").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = events.unionByName(carried, allowMissingColumns=True).withColumn("seen", F.last("seen", ignorenulls=True).over(in_order)).where("later = 1")
    homeless = known.where("city_id is null").select("city_id", run, no_observation)
    deviation = (F.col("run.set_temp") * 10 - F.col("seen.temp_centi")) - F.col("run.out_temp_diff") * 10
    return last.select("city_id", "run", "seen").unionByName(homeless).select(
        *[F.col(f"run.{c}").alias(c) for c in RUN_KEY], "city_id", "seen.obs_ts", "seen.temp_centi", "run.out_temp_diff", deviation.cast("long").alias("deviation_centi")
    )
