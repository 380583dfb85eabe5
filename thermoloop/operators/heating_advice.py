"""What the data says about heating next: the plan to run now, the time heating up takes, and whether retraining pays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoloop.operators.catalog import catalog_latest
from thermoloop.operators.clustering import X, Y, assign_per_device, lloyd_per_device, scored_runs
from thermoloop.operators.scoring import target_hits
from thermoloop.operators.sensor_status import sensor_status
from thermoloop.operators.windows import distinct_runs
from thermoloop.schemas import RUN_KEY, TEMPERATURE_SENSOR
from thermoloop.session import checkpoint


def inside_status(readings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each device's inside temperature at ``as_of`` from landed readings, for use without a stream that keeps it."""
    now = F.lit(as_of)
    return sensor_status(readings.where((F.col("sensor_id") == TEMPERATURE_SENSOR) & (F.col("ts") <= now) & (F.col("loaded_ts") <= now)))


def next_plans(devices: DataFrame, runs: DataFrame, status: DataFrame, temps: DataFrame, catalog: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The plan each registered device should run at ``as_of``: the nearest conditions in its newest catalog version.

    ``status`` has the present value of every sensor, as the status stream
    keeps it, so no history of readings is read.
    Set point and inside temperature are the device's latest, the outside
    temperature is that of its city. Among equally near scenarios the lower
    score wins, then the lower slot. A device keeps its row without a plan
    when anything is missing.
    """
    now = F.lit(as_of)
    started = runs.where((F.col("start_ts") <= now) & (F.col("version_ts") <= now) & (F.col("loaded_ts") <= now))
    set_point = started.groupBy("device_id").agg(F.max(F.struct("start_ts", "set_temp"))["set_temp"].alias("set_temp"))
    inside = status.where(F.col("sensor_id") == TEMPERATURE_SENSOR).select("device_id", F.col("value").alias("inside_centi"))
    outside = temps.where(F.col("ts") <= now).groupBy("city_id").agg(F.max_by("temp_centi", "ts").alias("outside_centi"))
    state = devices.select("device_id", "city_id").join(set_point, "device_id", "left").join(inside, "device_id", "left").join(outside, "city_id", "left")

    off_outside = F.col(X).cast("long") * 10 - (F.col("set_temp").cast("long") * 10 - F.col("outside_centi"))
    off_inside = F.col(Y).cast("long") * 10 - (F.col("set_temp").cast("long") * 10 - F.col("inside_centi"))
    distance = (off_outside * off_outside + off_inside * off_inside).alias("distance")
    candidates = catalog_latest(catalog.where(F.col("version_ts") <= now)).select("device_id", "version_ts", "slot", "steps", "score", X, Y)
    ranked = state.join(candidates, "device_id").select("device_id", distance, "score", "version_ts", "slot", "steps").where("distance is not null")
    order = F.struct("distance", F.col("score").isNull(), "score", "slot")
    chosen = ranked.groupBy("device_id").agg(F.min_by(F.struct("version_ts", "slot", "steps"), order).alias("plan"))
    return state.join(chosen, "device_id", "left").select("device_id", "set_temp", "inside_centi", "outside_centi", "plan.version_ts", "plan.slot", "plan.steps")


def heatup_model(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Per device, seconds to the first reading at the set point as a linear function of both conditions.

    Ordinary least squares over all runs that reach their target. The
    coefficients are null when all conditions of a device lie on one line,
    which is told exactly: no point is off the line from its lowest to its
    highest point.
    """
    conditions = distinct_runs(runs).where(F.col(X).isNotNull() & F.col(Y).isNotNull()).select(*RUN_KEY, X, Y)
    hits = target_hits(runs, readings).where("first_hit_s is not null").select(*RUN_KEY, F.col("first_hit_s").cast("double").alias("t"))
    training = checkpoint(conditions.join(hits, RUN_KEY).select("device_id", X, Y, "t"))
    line = training.groupBy("device_id").agg(F.min(F.struct(X, Y)).alias("a"), F.max(F.struct(X, Y)).alias("b"))

    def apart(p: str, q: str) -> F.Column:
        return F.col(p).cast("decimal(11,0)") - F.col(q).cast("decimal(11,0)")

    off_line = apart(X, f"a.{X}") * apart(f"b.{Y}", f"a.{Y}") != apart(Y, f"a.{Y}") * apart(f"b.{X}", f"a.{X}")
    x, y, t = F.col(X).cast("double"), F.col(Y).cast("double"), F.col("t")
    spread = {"xx": F.var_pop(x), "yy": F.var_pop(y), "xy": F.covar_pop(x, y), "xt": F.covar_pop(x, t), "yt": F.covar_pop(y, t)}
    sums = training.join(line, "device_id").groupBy("device_id").agg(
        F.count("*").alias("runs"), F.bool_or(off_line).alias("unique"), *[c.alias(n) for n, c in spread.items()], *[F.avg(c).alias(n) for n, c in {"x": x, "y": y, "t": t}.items()]
    )
    fitted = sums.withColumn("d", F.expr("if(unique, nullif(xx * yy - xy * xy, 0), null)"))
    fitted = fitted.withColumn("per_out_temp_diff", F.expr("(xt * yy - yt * xy) / d")).withColumn("per_temp_diff", F.expr("(yt * xx - xt * xy) / d"))
    return fitted.select("device_id", "runs", F.expr("t - per_out_temp_diff * x - per_temp_diff * y").alias("intercept"), "per_out_temp_diff", "per_temp_diff")


def learning_effect(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Per catalog version, the mean score of its runs next to that of earlier versions under like conditions.

    Like conditions are the device's own clusters. Only runs with an earlier
    run in their cluster are compared; a version saved cost when
    ``mean_score`` is below ``mean_baseline``.
    """
    training = checkpoint(scored_runs(runs))
    _, points = lloyd_per_device(spark, training)
    by_version = assign_per_device(training, points).groupBy("device_id", "cluster_id", "version_ts").agg(F.count("*").alias("n"), F.sum("score").alias("total"))
    earlier = Window.partitionBy("device_id", "cluster_id").orderBy("version_ts").rowsBetween(Window.unboundedPreceding, -1)
    baseline = (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("baseline")
    known = F.col("baseline").isNotNull()
    sums = by_version.select("*", baseline).groupBy("device_id", "version_ts").agg(
        F.sum("n").alias("runs"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("compared"),
        F.sum(F.when(known, F.col("total"))).alias("total"),
        F.sum(F.col("n") * F.col("baseline")).alias("baseline"),
    )
    means = [F.try_divide(F.col(c).cast("double"), F.col("compared")).alias(n) for n, c in {"mean_score": "total", "mean_baseline": "baseline"}.items()]
    return sums.select("device_id", "version_ts", "runs", "compared", *means)
