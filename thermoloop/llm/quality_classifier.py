"""A quality classifier: regularised quadratic discriminant over document statistics.

Each text is reduced to a few statistics (shares of kinds of characters, word
length, repetition), transformed so that they are roughly normal. Spark sums
their first and second moments per class over all labelled documents; the
driver sees only these sums. Each class covariance is shrunk towards the
pooled one and towards a multiple of the identity, so that a statistic that
never varies in a class cannot decide alone. The score compares the two
class densities through Mahalanobis distances with Cholesky factors computed
once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from thermoloop.llm.common import materialise

SYMBOLS = b"#*$%&|<>{}[]=~^_@\\/+"
STATISTICS = ["words", "word_bytes", "symbols", "exclamations", "upper", "digits", "bars", "stops", "foreign", "line_words", "repeated_words", "repeated_pairs", "repeated_lines"]

FEW = 10  # words added to each denominator, so that a short text has no extreme shares
POOLED_SHARE = 0.3  # of the pooled covariance in each class covariance
IDENTITY_SHARE = 0.05  # of a multiple of the identity


def byte_set(values: bytes) -> np.ndarray:
    chosen = np.zeros(256)
    chosen[list(values)] = 1
    return chosen


#: One column for each kind of byte that is counted.
BYTE_KINDS = np.stack([byte_set(SYMBOLS), byte_set(b"!"), byte_set(bytes(range(65, 91))), byte_set(bytes(range(48, 58))), byte_set(b"|"), byte_set(b".,;:?"), byte_set(bytes(range(128, 256)))], axis=1)


def statistics_of(text: str | None) -> np.ndarray:
    """The transformed statistics of one text, in the order of ``STATISTICS``; an empty text has zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros(len(STATISTICS))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = sum(map(len, words))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n, pairs = len(words), len(words) - 1
    repeated = [(n - len(set(words))) / (n + FEW), (pairs - len(set(zip(words, words[1:])))) / (pairs + FEW), (len(lines) - len(set(lines))) / (len(lines) + FEW)]
    shares = np.sqrt(counts @ BYTE_KINDS / (size + 5 * FEW))
    return np.concatenate([[np.log1p(n), np.log(size / n)], shares, [np.log(n / len(lines))], repeated])


@F.pandas_udf(ArrayType(DoubleType()))
def statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics_of(t) for t in texts])


@dataclass(frozen=True)
class Discriminant:
    """Fitted class densities: for classes 0 and 1 the mean, the inverted Cholesky factor and the log weight."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """For each row, a number from 0 to 1 that is at least 0.5 where class 1 is likelier."""
        distance = [(((x - m) @ f.T) ** 2).sum(axis=1) for m, f in zip(self.means, self.factors)]
        odds = (distance[0] - distance[1]) / 2 + self.weights[1] - self.weights[0]
        return 0.5 + 0.5 * odds / (x.shape[1] + np.abs(odds))  # keeps the order of far outliers, where a logistic curve is flat


def fit(labelled: DataFrame) -> Discriminant | None:
    """Fit on columns ``x`` (array<double>) and ``quality`` (0 or 1); None unless both classes occur.

    Covers all rows. What reaches the driver is one row for each class, with
    a sum for each statistic and pair of statistics.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(d)] + [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}_{j}") for i, j in pairs]
    rows = {r["quality"]: r for r in labelled.where("quality in (0, 1)").groupBy("quality").agg(F.count("*").alias("n"), *sums).collect()}
    if len(rows) < 2:
        return None
    n = np.array([rows[k]["n"] for k in (0, 1)], float)
    means = np.array([[rows[k][f"s{i}"] for i in range(d)] for k in (0, 1)]) / n[:, None]
    spread = np.zeros((2, d, d))
    for k in (0, 1):
        for i, j in pairs:
            spread[k, i, j] = spread[k, j, i] = rows[k][f"p{i}_{j}"] / n[k] - means[k, i] * means[k, j]
    pooled = (n[:, None, None] * spread).sum(axis=0) / n.sum()
    scale = np.diag(pooled) + 1e-6  # statistics have different units
    shrunk = (1 - POOLED_SHARE - IDENTITY_SHARE) * spread + POOLED_SHARE * pooled + IDENTITY_SHARE * np.diag(scale)
    factors = np.linalg.inv(np.linalg.cholesky(shrunk + 1e-9 * np.eye(d)))
    weights = np.log(n / n.sum()) + np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, factors, weights)


def scorer(model: Discriminant | None):
    """A column function from statistics to the score; without a model every score is 0.5."""

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        if model is None or not len(x):
            return pd.Series(np.full(len(x), 0.5))
        return pd.Series(model.score(np.stack(x.to_numpy())))

    return score


def training_row(doc_id="doc_id"):
    """Whether a document may be learned from: its id hashes to one of two thirds of all ids."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 != 1


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    Learns from labelled rows that are not held out. Null and empty texts are
    scored like any other; rows without ``doc_id`` are scored and count as not
    held out. If the labels lack a class, every score is 0.5. Other columns
    are ignored.
    """
    measured = materialise(docs.select("doc_id", statistics("text").alias("x")), "statistics")
    known = measured.where(training_row()).join(labels.select("doc_id", "quality"), "doc_id")
    score = scorer(fit(known))
    scored = measured.select("doc_id", F.coalesce(~training_row(), F.lit(False)).alias("held_out"), score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, with all columns, without the rows that the classifier predicts to be of low quality.

    Fits as ``classify`` does, then measures each text again as it filters,
    which costs less than moving whole texts to join them with their scores.
    """
    chosen = labels.where(training_row()).select("doc_id", "quality")
    measured = docs.where(training_row()).select("doc_id", statistics("text").alias("x"))
    known = measured.join(chosen, "doc_id").select("quality", "x")
    return docs.where(scorer(fit(known))(statistics("text")) >= 0.5)
