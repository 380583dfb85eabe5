"""Exact BM25 search for the best documents, with block-max WAND pruning in every shard.

Each task turns the documents it reads into inverted indexes, *shards* of
bounded size, which are stored once. Document frequencies and the mean length
are summed over all shards, so scores from different shards compare, and the
best of all shards are exact. Ties go to the smaller ``doc_id``.

Queries are answered in blocks of bounded size, each sent to all workers and
run past the stored shards. Every document gets an upper bound of its score.
What common terms add to it comes from one matrix product for many queries, in
single precision and rounded up; rare terms are added from their lists. The
highest bound of ``BLOCK`` neighbouring documents is that of their block. The
search scores the documents of the ``k`` highest bounds and then moves forward
through the shard from pivot to pivot: a pivot is the next block whose bound
reaches the ``k``-th best score so far, and in it only documents that reach it
themselves are scored. That threshold rises with every step and is carried from
shard to shard. Scores are summed anew in double precision, so they are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoloop.llm.common import materialise

K1, B = 1.2, 0.75
BLOCK = 64  # documents that share a bound
STEP = 16  # blocks scored before the threshold rises
COMMON = 16  # a term is common in a shard if one of so many documents has it
MOST_COMMON = 4_096  # terms in the matrix
SLACK = 1.001  # above the rounding error of a single-precision sum of MOST_COMMON parts
CELLS = 4_000_000  # bounds held at once
SHARD_WORDS = 3_000_000  # a shard ends with the document that reaches this
QUERY_WORDS = 3_000_000  # about so many words of queries are sent to the workers at once
INDEX = "documents long, words long, ids binary, lengths binary, term array<long>, found_in array<int>, doc binary, times binary"


def terms(text: str) -> Column:
    """Hashes (64 bits) of the words of a text column: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``."""
    ends = np.cumsum(counts)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Positions at which a row differs from the row before it; the first row does."""
    differs = reduce(np.logical_or, [c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(np.concatenate([[True], differs])[: len(columns[0])])


def invert(ids: list[int], words: list[np.ndarray]) -> tuple:
    """The row of ``INDEX`` for some documents: for each term the documents it occurs in and how often."""
    by_id = np.argsort(np.array(ids, np.int64), kind="stable")
    lengths = np.array([len(words[i]) for i in by_id], np.int32)
    term = np.concatenate([words[i] for i in by_id])
    doc = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
    order = np.argsort(term, kind="stable")  # documents stay in order within a term
    term, doc = term[order], doc[order]
    first = changes(term, doc)
    times = np.diff(np.append(first, len(term))).astype(np.int32)
    term, doc = term[first], doc[first]
    start = changes(term)
    found_in = np.diff(np.append(start, len(term))).astype(np.int32)
    return len(ids), int(lengths.sum()), np.array(ids, np.int64)[by_id].tobytes(), lengths.tobytes(), term[start], found_in, doc.tobytes(), times.tobytes()


class Shard:
    """A stored index made ready for search. Weights are those of BM25 without the factor for rare terms."""

    def __init__(self, row: tuple, mean_length: float):
        _, _, ids, lengths, self.terms, found_in, doc, times = row
        self.ids, times = np.frombuffer(ids, np.int64), np.frombuffer(times, np.int32)
        self.doc, self.size = np.frombuffer(doc, np.int32).astype(np.intp), np.asarray(found_in, np.int64)
        slowed = K1 * (1 - B + B * np.frombuffer(lengths, np.int32) / max(mean_length, 1e-9))
        self.weight = times * (K1 + 1) / (times + slowed[self.doc])
        self.start = np.cumsum(self.size) - self.size
        # The same by document, with its terms in order.
        by_doc = np.argsort(self.doc, kind="stable")
        self.doc_size = np.bincount(self.doc, minlength=len(self.ids))
        self.doc_start = np.cumsum(self.doc_size) - self.doc_size
        self.doc_term = np.repeat(np.arange(len(self.size), dtype=np.int32), self.size)[by_doc]
        self.doc_weight = self.weight[by_doc]
        # Common terms as a matrix, which has at most COMMON cells for each entry of the index.
        common = np.flatnonzero(self.size * COMMON >= len(self.ids))[:MOST_COMMON]
        self.row = np.full(len(self.size), -1)
        self.row[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), len(self.ids)), np.float32)
        at = expand(self.start[common], self.size[common])
        self.matrix[np.repeat(np.arange(len(common)), self.size[common]), self.doc[at]] = self.weight[at]
        self.factor = np.zeros(len(self.size))

    def improve(self, best: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
        """For each query, ids and scores of the ``k`` best documents among its ``best`` and this shard, best first."""
        improved, together = [], CELLS // len(self.ids) + 1
        for first in range(0, len(queries), together):
            known = [self.known(terms, rarity) for _, terms, rarity in queries[first : first + together]]
            asked = np.zeros((len(known), len(self.matrix)), np.float32)
            for line, (at, rarity) in zip(asked, known):
                common = self.row[at] >= 0
                line[self.row[at[common]]] = rarity[common]
            for (at, rarity), old, bounds in zip(known, best[first : first + together], asked @ self.matrix):
                improved.append(self.walk(old, at, rarity, bounds, k))
        return improved

    def known(self, query: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and rarity of the query's terms that occur in this shard."""
        at = np.searchsorted(self.terms, query)
        found = at < len(self.terms)
        found[found] = self.terms[at[found]] == query[found]
        return at[found], rarity[found]

    def walk(self, best: tuple, at: np.ndarray, rarity: np.ndarray, common: np.ndarray, k: int) -> tuple:
        """The search for one query; ``common`` has what common terms add to each document."""
        rare = self.row[at] < 0
        sizes = self.size[at[rare]]
        postings = expand(self.start[at[rare]], sizes)
        bounds = np.bincount(self.doc[postings], self.weight[postings] * np.repeat(rarity[rare], sizes), len(self.ids))
        bounds = (bounds + common) * SLACK
        self.factor[at] = rarity
        threshold = best[1][k - 1] if len(best[1]) == k else 0.0
        pivots = np.argpartition(-bounds, k - 1)[:k] if len(bounds) > k else np.arange(len(bounds))
        blocks = np.arange(0, len(bounds), BLOCK)
        while True:
            pivots = pivots[(bounds[pivots] > 0) & (bounds[pivots] >= threshold)]
            best = self.scored(best, pivots, k)
            threshold = best[1][k - 1] if len(best[1]) == k else 0.0
            bounds[pivots] = 0  # done
            highest = np.maximum.reduceat(bounds, blocks)
            ahead = np.flatnonzero((highest > 0) & (highest >= threshold))[:STEP]
            if not len(ahead):
                break
            pivots = expand(blocks[ahead], np.minimum(BLOCK, len(bounds) - blocks[ahead]))
        self.factor[at] = 0
        return best

    def scored(self, best: tuple, docs: np.ndarray, k: int) -> tuple:
        """The ``k`` best among ``best`` and ``docs``, whose scores are summed in the order of their terms."""
        sizes = self.doc_size[docs]
        postings = expand(self.doc_start[docs], sizes)
        parts = self.doc_weight[postings] * self.factor[self.doc_term[postings]]
        ids = np.append(best[0], self.ids[docs])
        scores = np.append(best[1], np.bincount(np.repeat(np.arange(len(docs)), sizes), parts, len(docs)))
        top = np.lexsort((ids, -scores))[:k]
        return ids[top], scores[top]


def build_index(docs: DataFrame) -> DataFrame:
    """Store the inverted index of ``docs`` (``doc_id``, ``text``), one row for each shard; no text is moved."""

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, words, held = [], [], 0
        for batch in batches:
            for doc_id, term in zip(batch["doc_id"], batch["terms"]):
                ids.append(doc_id)
                words.append(np.array(term, np.int64))
                held += len(term)
                if held >= SHARD_WORDS:
                    yield pd.DataFrame([invert(ids, words)], columns=columns)
                    ids, words, held = [], [], 0
        if ids:
            yield pd.DataFrame([invert(ids, words)], columns=columns)

    columns = [c.split()[0] for c in INDEX.split(", ")]
    return materialise(docs.where("doc_id is not null").select("doc_id", terms("text").alias("terms")).mapInPandas(shards, INDEX), "index")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``query_id`` and
    ``text``; whole texts are used, and a word that a query repeats counts
    once. Documents without a shared word are no hits, so queries without
    words, null ones too, have none. Rows without an id are left out.
    Documents that share an id are found one by one; queries that share one are
    asked as one, with the words of all. Other columns are ignored.
    """
    spark, index = docs.sparkSession, build_index(docs)
    total = index.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("n"), F.sum("words").alias("words")).first()
    n, mean_length = total["n"], (total["words"] or 0) / max(total["n"], 1)

    wanted = queries.where("query_id is not null").select("query_id", F.explode(F.array_distinct(terms("text"))).alias("term"))
    found = index.select(F.inline(F.arrays_zip("term", "found_in"))).groupBy("term").agg(F.sum("found_in").alias("df"))
    rarity = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("rarity")
    weighed = wanted.join(found, "term").groupBy("query_id").agg(F.sort_array(F.collect_set(F.struct("term", rarity))).alias("t"))
    asked = materialise(weighed.select("query_id", "t.term", "t.rarity"), "queries")
    blocks = (asked.agg(F.sum(F.size("term"))).first()[0] or 0) // QUERY_WORDS + 1

    def answered(block: int) -> DataFrame:
        rows = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast([(i.as_py(), t.values.to_numpy(), r.values.to_numpy()) for i, t, r in zip(*rows.columns)])

        def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = [(np.zeros(0, np.int64), np.zeros(0))] * len(sent.value)
            for batch in batches:
                for row in batch.itertuples(index=False, name=None):
                    shard = Shard(row, mean_length)
                    best = shard.improve(best, sent.value, k)
            for (query_id, _, _), (ids, scores) in zip(sent.value, best):
                if len(ids):
                    yield pd.DataFrame({"query_id": query_id, "doc_id": ids, "score": scores})

        hits = materialise(index.mapInPandas(answers, "query_id long, doc_id long, score double"), "hits")
        sent.destroy()
        return hits

    hits = reduce(DataFrame.unionByName, [answered(block) for block in range(blocks)])
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
