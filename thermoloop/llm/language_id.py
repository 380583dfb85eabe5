"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text is lower-cased, everything but letters becomes a gap, and each run of
one to three characters is hashed to a bucket. A language is known by how its
n-grams fall into the buckets. The table of log-probabilities, one row for
each bucket and one column for each language, has a fixed upper size and is
broadcast; workers hash a batch of texts, look all n-grams up at once and sum
them for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
MAX_CHARS = 3  # longest n-gram
BUCKET_BITS, TABLE_BITS = 16, 22  # buckets, and entries of the whole table, as powers of two
TRAIN_DOCUMENTS = 20_000  # about as many documents are learned from for each language; all, if it has fewer
SMOOTHING = 0.5
SLICE = 1 << 18  # characters hashed, and n-grams looked up, at once
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)  # large odd numbers


def is_gap(codes: np.ndarray) -> np.ndarray:
    """Whether a lower-case code point is ASCII but no letter."""
    return (codes < 128) & ((codes < 97) | (codes > 122))


def ngram_buckets(text: str, bits: int) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text, in slices; runs of gaps count as one, and gaps alone are no n-grams."""
    text = f" {text.lower()} "
    for start in range(0, len(text), SLICE):
        codes = np.frombuffer(text[start : start + SLICE].encode("utf-32-le", "replace"), np.uint32)
        gap = is_gap(codes)
        again = np.zeros(len(gap), bool)
        again[1:] = gap[1:] & gap[:-1]
        codes, gap = np.where(gap, np.uint32(32), codes)[~again], gap[~again]
        mixed = np.zeros(len(codes), np.uint32)
        for n in range(min(MAX_CHARS, len(codes))):
            end = len(codes) - n
            mixed = (mixed[:end] ^ (mixed[:end] >> np.uint32(15))) * MULTIPLIERS[0] + codes[n:] * MULTIPLIERS[1] + MULTIPLIERS[2]
            spread = (mixed ^ (mixed >> np.uint32(13))) * MULTIPLIERS[2] >> np.uint32(32 - bits)
            yield spread[~gap] if n == 0 else spread


@dataclass(frozen=True)
class LanguageModel:
    """``table`` has the log-probability of each bucket (rows) in each of ``languages`` (columns)."""

    languages: list[str]
    priors: np.ndarray
    table: np.ndarray
    bits: int

    def log_scores(self, texts: list[str]) -> np.ndarray:
        """Log-likelihood of each text (rows) in each language, the prior included."""
        scores = np.tile(self.priors, (len(texts), 1))
        waiting, rows, size = [], [], 0

        def add_up() -> None:
            starts = np.cumsum([0, *map(len, waiting[:-1])])
            sums = np.add.reduceat(self.table[np.concatenate(waiting)], starts, axis=0, dtype=np.float64)
            np.add.at(scores, rows, sums)

        for row, text in enumerate(texts):
            for found in ngram_buckets(text, self.bits):
                if len(found):
                    waiting.append(found)
                    rows.append(row)
                    size += len(found)
                if size >= SLICE:
                    add_up()
                    waiting, rows, size = [], [], 0
        if waiting:
            add_up()
        return scores


def learnable(doc_id: str = "doc_id"):
    """Whether a document may be learned from: its id hashes to one of three quarters of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 != 2, F.lit(False))


def fit(docs: DataFrame, train_documents: int = TRAIN_DOCUMENTS) -> LanguageModel | None:
    """Learn from the rows of ``docs`` that have a ``doc_id`` and a ``lang``; None if there are none.

    Of a language with more than ``train_documents`` rows, about that many are
    used, chosen by a hash of the id. The driver receives one count for each
    language and bucket; buckets shrink in number as languages grow, so these
    stay below four million.
    """
    known = docs.where("lang is not null and doc_id is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows")).orderBy("lang").toPandas()
    if sizes.empty:
        return None
    languages = sizes["lang"].tolist()
    bits = max(1, min(BUCKET_BITS, TABLE_BITS - len(languages).bit_length()))
    shares = docs.sparkSession.createDataFrame([(x, train_documents / n, i) for i, (x, n) in enumerate(zip(languages, sizes["rows"].tolist()))], "lang string, share double, language int")
    point = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)  # spread evenly from 0 to 1
    chosen = known.select("doc_id", "lang", "text").join(F.broadcast(shares), "lang").where(point < F.col("share")).select("language", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["language"], batch["text"]):
                held = counts.setdefault(language, np.zeros(1 << bits, np.int64))
                for found in ngram_buckets(text or "", bits):
                    held += np.bincount(found, minlength=len(held))
            if len(counts) << bits > 1 << TABLE_BITS - 1:
                yield from map(sparse, counts.items())
                counts.clear()
        yield from map(sparse, counts.items())

    def sparse(held: tuple[int, np.ndarray]) -> pd.DataFrame:
        bucket = np.flatnonzero(held[1])
        return pd.DataFrame({"language": held[0], "bucket": bucket, "times": held[1][bucket]})

    counted = chosen.mapInPandas(count, "language int, bucket int, times long").groupBy("language", "bucket").agg(F.sum("times").alias("times")).toPandas()
    times = np.full((1 << bits, len(languages)), SMOOTHING)
    times[counted["bucket"], counted["language"]] += counted["times"]
    priors = np.log(sizes["rows"].to_numpy(float) / sizes["rows"].sum())
    return LanguageModel(languages, priors, np.log(times / times.sum(axis=0)).astype(np.float32), bits)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language given the text.

    Only ``text`` is looked at, in full. Texts that are null or have no letter
    get ``und`` and score 0, as does every text without a model.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        fitted, names, scores = held.value, np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        rows = [i for i, t in enumerate(texts) if fitted and t and any(map(str.isalpha, t))]
        if rows:
            logs = fitted.log_scores([texts.iloc[i] for i in rows])
            names[rows] = np.array(fitted.languages, object)[logs.argmax(axis=1)]
            scores[rows] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return docs.withColumn("_found", predict("text")).withColumns({c: F.col("_found")[c] for c in ("lang_pred", "score")}).drop("_found")


def predict_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every row of ``docs``.

    Learns from documents that are not held out and have a ``lang``. Rows
    without a ``doc_id`` are predicted, but neither learned from nor held out.
    Rows that repeat a ``doc_id`` are treated one by one. Other columns are
    ignored; an empty table gives an empty result.
    """
    model = fit(docs.where(learnable()))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out")
    return identify(docs.select("doc_id", held_out, "text"), model).drop("text")
