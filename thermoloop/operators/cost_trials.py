"""Which scenarios other cost weights would choose, before the weights are put to use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoloop.operators.catalog import best_scenario_per_cluster, scenario_mean_score
from thermoloop.operators.clustering import X, Y, assign_per_device, lloyd_per_device
from thermoloop.operators.scoring import COSTS, score_col, scored, target_col, time_to_target_col
from thermoloop.operators.windows import distinct_runs
from thermoloop.schemas import RUN_KEY, CostRules
from thermoloop.session import checkpoint


def trial_cost_weights(
    spark: SparkSession, runs: DataFrame, readings: DataFrame, trial: CostRules, present: CostRules = COSTS
) -> DataFrame:
    """Per device and condition cluster, the winning scenario under the present and under the trial weights.

    Stored scores play no part. Each device's runs are clustered once, so only
    the scores differ. Both come from one pass over the readings, unless the
    trial has another window length or set-point scale. Runs without a
    temperature reading in either window are left out.
    """
    distinct = distinct_runs(runs).select(*RUN_KEY, "set_temp", X, Y)
    terms = scored(distinct, readings, costs=present)
    if (trial.window_s, trial.set_point_scale) == (present.window_s, present.set_point_scale):
        other = terms.withColumn("time_to_target", time_to_target_col(costs=trial)).withColumn("trial", score_col(target_col(trial), trial))
    else:
        tried = scored(distinct, readings, costs=trial).select(*RUN_KEY, F.col("computed_score").alias("trial"))
        other = terms.join(tried.where(F.col("trial").isNotNull()), RUN_KEY)
    usable = other.where(F.col("computed_score").isNotNull() & F.col(X).isNotNull() & F.col(Y).isNotNull())
    training = checkpoint(usable.select(*RUN_KEY, X, Y, F.col("computed_score").alias("score"), "trial"))

    _, points = lloyd_per_device(spark, training)
    means = scenario_mean_score(assign_per_device(training, points))
    trial_means = scenario_mean_score(assign_per_device(training.withColumn("score", F.col("trial")), points))
    counts = means.groupBy("device_id", "cluster_id").agg(F.sum("runs").alias("runs"))
    winners = [best_scenario_per_cluster(m) for m in (means, trial_means)]
    tried = winners[1].withColumnsRenamed({c: f"trial_{c}" for c in ("version_ts", "slot", "mean_score")})
    return counts.join(winners[0], ["device_id", "cluster_id"]).join(tried, ["device_id", "cluster_id"])
