"""Clustering runs by their temperature conditions (out_temp_diff, temp_diff).

Runs are reduced to weighted distinct points first: every run at the same
conditions goes to the same centre, so k-means over (point, count) is k-means
over the runs, and the number of distinct points is bounded by the range of
the conditions rather than by the number of runs.

Two fits are offered:

* ``kmeans_fit`` — MLlib ``KMeans`` over all devices together (k-means||
  start, fixed seed). Only the at most k centres reach the driver.
* ``kmeans_per_device`` — Lloyd's algorithm as DataFrame steps, one model
  per device, from a deterministic start, so the result can be checked
  exactly. Each iteration joins the points with their device's centres,
  takes the nearest, and averages; its tables are written, so that no plan
  grows with the iterations. Devices that have settled take no further part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoloop.functions import round_half_up
from thermoloop.operators.windows import distinct_runs
from thermoloop.schemas import KMEANS_K, KMEANS_MAX_ITER, KMEANS_SEED, RUN_KEY
from thermoloop.session import checkpoint, written

X, Y = "out_temp_diff", "temp_diff"
POINTS_PER_PARTITION = 200_000
CENTER_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField(X, T.DoubleType(), False),
        T.StructField(Y, T.DoubleType(), False),
    ]
)


def scored_runs(runs: DataFrame) -> DataFrame:
    """Distinct runs usable for training: score and both conditions present."""
    return (
        distinct_runs(runs)
        .where(F.col("score").isNotNull() & F.col(X).isNotNull() & F.col(Y).isNotNull())
        .select(*RUN_KEY, X, Y, "score")
    )


def condition_features(training: DataFrame) -> DataFrame:
    """The unscaled feature vector [out_temp_diff, temp_diff] of each training run."""
    return training.select(*RUN_KEY, F.array(F.col(X).cast("double"), F.col(Y).cast("double")).alias("features"))


def weighted_points(training: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct condition points with the number of runs at each."""
    return training.groupBy(*(by or []), X, Y).agg(F.count("*").alias("w"))


def fit_centers(
    spark: SparkSession, training: DataFrame, k: int = KMEANS_K, max_iter: int = KMEANS_MAX_ITER, seed: int = KMEANS_SEED
) -> DataFrame:
    """MLlib k-means over all training runs; centres numbered in ascending (x, y) order.

    Duplicate centres, if the fit returns any, are merged. The result has at
    most k rows and is small enough to broadcast or inline.
    """
    points = weighted_points(training).select(F.col(X).cast("double"), F.col(Y).cast("double"), F.col("w").cast("double"))
    points = checkpoint(points)
    n = points.count()
    if n == 0:
        return spark.createDataFrame([], CENTER_SCHEMA)
    # Each k-means iteration is one job over the points; size the partitions
    # by the number of distinct points rather than by the shuffle setting.
    parts = max(1, -(-n // POINTS_PER_PARTITION))
    data = VectorAssembler(inputCols=[X, Y], outputCol="features").transform(points.coalesce(parts)).cache()
    model = KMeans(k=k, maxIter=max_iter, seed=seed, weightCol="w", featuresCol="features").fit(data)
    data.unpersist()
    centers = sorted({(float(c[0]), float(c[1])) for c in model.clusterCenters()})
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(centers)], CENTER_SCHEMA)


def nearest(centers: list[tuple[int, float, float]]) -> F.Column:
    """Struct (d2, cluster_id) of the nearest of a small fixed list of centres; ties to the lower id."""
    x, y = F.col(X).cast("double"), F.col(Y).cast("double")
    return F.array_min(
        F.array(
            *[
                F.struct(((x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy))).alias("d2"), F.lit(cid).alias("cid"))
                for cid, cx, cy in centers
            ]
        )
    )


def collect_centers(centers: DataFrame) -> list[tuple[int, float, float]]:
    """The at most k centres as a driver-side list (bounded by k)."""
    return [(int(r["cluster_id"]), float(r[X]), float(r[Y])) for r in centers.orderBy("cluster_id").collect()]


def kmeans_assign(training: DataFrame, centers: DataFrame) -> DataFrame:
    """Each training run with its nearest centre and the Euclidean distance to it.

    The centre list is inlined as literals, so the assignment is a plain
    projection with no join and no shuffle.
    """
    cs = collect_centers(centers)
    if not cs:
        return training.select(
            *RUN_KEY, X, Y, "score", F.lit(None).cast("int").alias("cluster_id"), F.lit(None).cast("double").alias("distance")
        ).where(F.lit(False))
    best = nearest(cs)
    return training.select(
        *RUN_KEY, X, Y, "score", best["cid"].cast("int").alias("cluster_id"), F.sqrt(best["d2"]).alias("distance")
    )


def kmeans_fit(spark: SparkSession, training: DataFrame, **kwargs) -> DataFrame:
    """Centres of the global fit with the number of runs nearest to each."""
    centers = fit_centers(spark, training, **kwargs)
    members = kmeans_assign(training, centers).groupBy("cluster_id").agg(F.count("*").alias("members"))
    return (
        F.broadcast(centers)
        .join(members, "cluster_id", "left")
        .select("cluster_id", X, Y, F.coalesce("members", F.lit(0)).cast("long").alias("members"))
    )


def cluster_centers(centers: DataFrame) -> DataFrame:
    """Centres with the published whole conditions: floor(x + 0.5), so halves round up."""
    return centers.select(
        "cluster_id",
        X,
        Y,
        round_half_up(F.col(X)).cast("int").alias("round_out_temp_diff"),
        round_half_up(F.col(Y)).cast("int").alias("round_temp_diff"),
    )


# ---------------------------------------------------------------------------
# Per-device Lloyd iterations with a deterministic start.


def initial_centers(points: DataFrame, k: int = KMEANS_K) -> DataFrame:
    """Centre i of a device starts at D[floor(i * m / kd)], kd = min(k, m).

    D is the device's distinct points in ascending (x, y) order and m their
    number. Point j is a start when i = ceil(j * kd / m) maps back to j.
    The window sorts a device's distinct points, which are bounded by the
    range of the conditions, not by its runs.
    """
    order = Window.partitionBy("device_id").orderBy(X, Y)
    ranked = points.select("device_id", X, Y).withColumn("j", F.row_number().over(order) - 1).withColumn(
        "m", F.count("*").over(Window.partitionBy("device_id"))
    )
    kd = F.least(F.lit(k), F.col("m"))
    i = F.expr(f"(j * least({k}, m) + m - 1) div m")
    return (
        ranked.withColumn("i", i)
        .where((F.col("i") < kd) & (F.expr(f"(i * m) div least({k}, m)") == F.col("j")))
        .select("device_id", F.col("i").cast("int").alias("cluster_id"), F.col(X).cast("double").alias("cx"), F.col(Y).cast("double").alias("cy"))
    )


def _assign_per_device(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Nearest centre of each weighted point among its device's centres (ties to the lower id).

    Points of devices without centres are left out. ``moved`` tells whether a
    point that comes with a ``cid`` has another one now; a first one counts too.
    """
    per_device = centers.groupBy("device_id").agg(F.collect_list(F.struct("cluster_id", "cx", "cy")).alias("cs"))
    x, y = F.col(X).cast("double"), F.col(Y).cast("double")
    best = F.array_min(
        F.transform(
            "cs",
            lambda c: F.struct(((x - c["cx"]) * (x - c["cx"]) + (y - c["cy"]) * (y - c["cy"])).alias("d2"), c["cluster_id"].alias("cid")),
        )
    )
    moved = ~F.col("cid").eqNullSafe(best["cid"])
    return points.join(per_device, "device_id", "inner").select("device_id", X, Y, "w", best["cid"].alias("cid"), moved.alias("moved"))


def _move_centers(assigned: DataFrame, centers: DataFrame) -> DataFrame:
    """Each centre with points moves to their weighted mean; an empty centre stays.

    ``from_x`` and ``from_y`` keep the place that the points were assigned by.
    A device is ``settled`` once none of its points has moved.
    """
    means = assigned.groupBy("device_id", F.col("cid").alias("cluster_id")).agg(
        (F.sum(F.col("w") * F.col(X)) / F.sum("w")).alias("nx"),
        (F.sum(F.col("w") * F.col(Y)) / F.sum("w")).alias("ny"),
        F.bool_or("moved").alias("moved"),
    )
    settled = ~F.bool_or(F.coalesce("moved", F.lit(False))).over(Window.partitionBy("device_id"))
    return centers.join(means, ["device_id", "cluster_id"], "left").select(
        "device_id", "cluster_id", F.coalesce("nx", "cx").alias("cx"), F.coalesce("ny", "cy").alias("cy"),
        F.col("cx").alias("from_x"), F.col("cy").alias("from_y"), settled.alias("settled"),
    )


def lloyd_per_device(
    spark: SparkSession, training: DataFrame, k: int = KMEANS_K, max_iter: int = KMEANS_MAX_ITER
) -> tuple[DataFrame, DataFrame]:
    """Run Lloyd's algorithm for every device at once.

    Returns (centres, assignment): centres per (device_id, cluster_id) and
    the final centre of every weighted point. A device leaves the iteration
    with the first step that moves none of its points, so later steps handle
    only the devices that still change. The assignment is made again at the
    end, from the centres of each device's last step.
    """
    points = written(weighted_points(training, ["device_id"]), "points")
    start = initial_centers(points, k).select("*", F.col("cx").alias("from_x"), F.col("cy").alias("from_y"), F.lit(False).alias("settled"))
    active, centers, finished = points.withColumn("cid", F.lit(None).cast("int")), written(start, "centres"), []
    for _ in range(max_iter):
        active = written(_assign_per_device(active, centers), "assigned")
        step = written(_move_centers(active, centers), "centres")
        finished.append(step.where("settled"))
        centers = step.where("not settled")
        if centers.isEmpty():
            break
    last = written(reduce(DataFrame.unionByName, finished, centers), "centres")
    by = last.select("device_id", "cluster_id", F.col("from_x").alias("cx"), F.col("from_y").alias("cy"))
    assigned = written(_assign_per_device(points.withColumn("cid", F.lit(None).cast("int")), by).drop("moved"), "assigned")
    return last.select("device_id", "cluster_id", "cx", "cy"), assigned


def kmeans_per_device(spark: SparkSession, training: DataFrame, k: int = KMEANS_K, max_iter: int = KMEANS_MAX_ITER) -> DataFrame:
    """Final centres of every device with the number of runs in the last assignment."""
    centers, assigned = lloyd_per_device(spark, training, k, max_iter)
    members = assigned.groupBy("device_id", F.col("cid").alias("cluster_id")).agg(F.sum("w").alias("members"))
    return centers.join(members, ["device_id", "cluster_id"], "left").select(
        "device_id",
        F.col("cluster_id").cast("int"),
        F.col("cx").alias(X),
        F.col("cy").alias(Y),
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
    )


def assign_per_device(training: DataFrame, assigned_points: DataFrame) -> DataFrame:
    """Training runs with the cluster of their point in the final per-device assignment."""
    return training.join(
        assigned_points.select("device_id", X, Y, F.col("cid").cast("int").alias("cluster_id")), ["device_id", X, Y], "inner"
    ).select(*RUN_KEY, X, Y, "score", "cluster_id")
