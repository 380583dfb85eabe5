"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

For each anchor, the best rows of its own label are its positives. The hard
negatives of a positive are the best rows of other labels whose score lies
within given shares of the positive's. Scores are inner products of vectors
scaled to whole numbers, so they are exact and ties are real.

Anchors are grouped into clusters of like direction. In each shard of the
candidates, a cluster has one list for all its anchors: the candidates sorted
by an upper bound on their score, which follows from their length, their
angle to the cluster's centre and the widest angle of any anchor to it. An
anchor walks the list until the next bound is below what it already has; no
later candidate can then be better. The best of all shards are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoloop.llm.common import materialise

SCALE = 256  # components are multiplied by this and rounded down
CLUSTERS, FIT_ANCHORS, FIT_STEPS = 16, 4000, 10  # centres come from a sample of at most so many anchors
SHARD_VALUES = 8_000_000  # vector components that a task holds
SHARD_ROWS = 4000  # no need to deal fewer rows to a task
STEP = 1024  # candidates taken from a list at once
TOGETHER = 128  # anchors that walk a list together


def usable(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and the scaled vector ``v``, without rows that lack an id, a label or a finite component."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select("vec_id", "label", whole.alias("v"))


def stacked(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    if all(len(v) == width for v in vectors):
        return np.array(vectors, float).reshape(len(vectors), width)
    return np.array([np.pad(v, (0, width - len(v))) for v in vectors], float).reshape(len(vectors), width)


def angles(matrix: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Angle of each row to ``centre``, which has length 1; zero for a row of zeros."""
    lengths = np.linalg.norm(matrix, axis=1)
    return np.arccos(np.clip(np.divide(matrix @ centre, lengths, out=np.ones(len(matrix)), where=lengths > 0), -1, 1))


def cluster_centres(sample: np.ndarray) -> np.ndarray:
    """Directions around which the rows of ``sample`` gather, by k-means on the sphere."""
    units = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-12)
    centres = units[:: max(1, len(units) // CLUSTERS)][:CLUSTERS]
    for _ in range(FIT_STEPS):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.stack([units[nearest == k].sum(axis=0) for k in range(len(centres))])
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres


class Shard:
    """Some of the candidates, with a sorted list for each cluster that asks."""

    def __init__(self, ids: list[int], labels: list[int], vectors: list[np.ndarray], width: int, centres: np.ndarray, widest: np.ndarray):
        order = np.argsort(ids, kind="stable")  # positions then stand for ids in ties
        self.ids, self.labels, self.matrix = np.array(ids, np.int64)[order], np.array(labels, np.int64)[order], stacked(vectors, width)[order]
        self.lengths, self.centres, self.widest, self.lists = np.linalg.norm(self.matrix, axis=1), centres, widest, {}

    def candidates(self, cluster: int, label: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions, of one label if given, by falling bound, and the bounds. They hold for an anchor of length 1."""
        if (cluster, None) not in self.lists:
            bounds = self.lengths * np.cos(np.maximum(0, angles(self.matrix, self.centres[cluster]) - self.widest[cluster]))
            order = np.argsort(-bounds, kind="stable")
            self.lists[cluster, None] = order, bounds[order]
        if (cluster, label) not in self.lists:
            order, bounds = self.lists[cluster, None]
            own = self.labels[order] == label
            self.lists[cluster, label] = order[own], bounds[own]
        return self.lists[cluster, label]

    def walk(self, anchors: pd.DataFrame, cluster: int, label: int, k: int, band: tuple[int, int] | None) -> pd.DataFrame:
        """For anchors of one cluster and label, the best ``k`` candidates for each entry of ``scores``.

        Without a ``band`` these are rows of the same label; with one, rows of
        other labels whose score is within so many percent of the entry.
        """
        matrix = stacked(anchors["v"].tolist(), self.matrix.shape[1])
        lengths, ids = np.linalg.norm(matrix, axis=1), anchors["vec_id"].to_numpy()
        asked = anchors["scores"].tolist()
        owner, place = np.repeat(np.arange(len(asked)), [len(s) for s in asked]), np.concatenate([np.arange(len(s)) for s in asked])
        goal = np.concatenate(asked).astype(float)
        least = goal * band[0] / 100 if band else np.full(len(goal), -np.inf)
        worst, last = np.full(len(goal), -np.inf), np.full(len(goal), len(self.ids))  # score and position of the k-th so far
        found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]  # entry, score, position
        order, bounds = self.candidates(cluster, None if band else label)
        for start in range(0, len(order), STEP):
            # The margin covers rounding in the bounds.
            on = np.flatnonzero(bounds[start] * lengths[owner] + 1e-6 * (1 + lengths[owner] * self.lengths.max()) >= np.maximum(least, worst))
            if not len(on):
                break
            some = order[start : start + STEP]
            scores = (matrix @ self.matrix[some].T)[owner[on]]
            allowed = self.ids[some] != ids[owner[on], None]
            if band:
                allowed &= (self.labels[some] != label) & (100 * scores >= band[0] * goal[on, None]) & (100 * scores <= band[1] * goal[on, None])
            allowed &= (scores > worst[on, None]) | ((scores == worst[on, None]) & (some < last[on, None]))
            scores = np.where(allowed, scores, -np.inf)
            if len(some) > k:
                allowed &= scores >= np.partition(scores, len(some) - k, axis=1)[:, len(some) - k, None]
            row, column = np.nonzero(allowed)
            entry, score, position = (np.concatenate(x) for x in zip(found, (on[row], scores[row, column], some[column])))
            sort = np.lexsort((position, -score, entry))
            entry, score, position = entry[sort], score[sort], position[sort]
            rank = np.arange(len(entry)) - np.searchsorted(entry, entry)
            found = [x[rank < k] for x in (entry, score, position)]
            full = rank == k - 1
            worst[entry[full]], last[entry[full]] = score[full], position[full]
        entry, score, position = found
        return pd.DataFrame({"anchor_id": ids[owner[entry]], "place": place[entry], "vec_id": self.ids[position], "score": score.astype(np.int64)})


def best_candidates(points: DataFrame, anchors: DataFrame, centres: np.ndarray, widest: np.ndarray, shards: int, k: int, band: tuple[int, int] | None) -> DataFrame:
    """The best ``k`` of ``points`` for each entry of ``scores`` of each anchor: ``anchor_id``, ``place``, ``vec_id``, ``score``, ``rank``."""
    width = centres.shape[1]

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, shard = None, [], None
        for batch in batches:
            for number, rows in batch.groupby("shard", sort=False):
                if number != current:
                    current, held, shard = number, [], None
                stored, asking = rows[rows["cluster"] < 0], rows[rows["cluster"] >= 0]
                if len(stored):
                    held.append(stored[["vec_id", "label", "v"]])
                if len(asking) and held:
                    if shard is None:
                        every = pd.concat(held)
                        shard = Shard(every["vec_id"].tolist(), every["label"].tolist(), every["v"].tolist(), width, centres, widest)
                    for (cluster, label), group in asking.groupby(["cluster", "label"]):
                        for start in range(0, len(group), TOGETHER):
                            yield shard.walk(group.iloc[start : start + TOGETHER], cluster, label, k, band)

    # In each partition the candidates of a shard come before its anchors.
    stored = points.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(-1).alias("cluster"), "vec_id", "label", "v", F.lit(None).cast("array<long>").alias("scores"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "cluster", "vec_id", "label", "v", "scores")
    dealt = stored.unionByName(asking).repartition(shards, "shard").sortWithinPartitions("shard", "cluster", "label")
    found = dealt.mapInPandas(answers, "anchor_id long, place int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: int = SCALE) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor``
    picks the anchors among them. Each anchor has up to ``positives`` best
    other rows of its label, and each of these up to ``negatives`` best rows
    of other labels that score ``band`` percent of it. Ties go to the smaller
    ``vec_id``. A positive without such a row is left out.

    Rows without an id, a label or a vector, or with a null or infinite
    component, take no part. Vectors of unequal length count as filled up with
    zeros. Rows that share a ``vec_id`` are candidates one by one, but never
    for each other. Scores are exact below 2^46. Other columns are ignored; an
    empty table gives an empty result.
    """
    points = usable(vectors, scale)
    anchors = usable(vectors.where(is_anchor), scale)
    total = points.agg(F.count("*").alias("rows"), F.max(F.size("v")).alias("width")).first()
    rows, width = total["rows"], total["width"] or 1
    sample = anchors.orderBy(F.xxhash64("vec_id")).limit(FIT_ANCHORS).toPandas()["v"].tolist()
    centres = cluster_centres(stacked(sample, width)) if sample else np.zeros((1, width))
    shards = max(1, rows * width // SHARD_VALUES, min(rows // SHARD_ROWS, vectors.sparkSession.sparkContext.defaultParallelism))

    @F.pandas_udf("cluster int, angle double")
    def nearest(v: pd.Series) -> pd.DataFrame:
        matrix = stacked(v.tolist(), width)
        cluster = (matrix @ centres.T).argmax(axis=1)
        return pd.DataFrame({"cluster": cluster, "angle": [angles(row[None], centres[c])[0] for row, c in zip(matrix, cluster)]})

    grouped = materialise(anchors.withColumn("near", nearest("v")).select("vec_id", "label", "v", "near.*"), "anchors")
    widest = np.zeros(len(centres))
    for r in grouped.groupBy("cluster").agg(F.max("angle").alias("widest")).collect():
        widest[r["cluster"]] = r["widest"]

    once = grouped.withColumn("scores", F.array(F.lit(0).cast("long")))
    matches = materialise(best_candidates(points, once, centres, widest, shards, positives, None), "positives")
    listed = matches.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("matches"))
    asking = grouped.join(listed, F.col("vec_id") == F.col("anchor_id")).withColumn("scores", F.col("matches.score"))
    found = best_candidates(points, asking, centres, widest, shards, negatives, band)
    matches = matches.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = found.select("anchor_id", "place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(matches, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
