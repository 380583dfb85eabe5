"""Phrases of two and three words that occur together more often than their parts suggest.

Texts are cut into pieces at punctuation and line ends. The word pairs of a
language are the nodes of a graph and its word triples the edges: a triple
leads from its first pair to its second, weighted by how often it occurs. Only
edges are counted in the texts. A pair occurs as often as edges leave its
node, plus the times it ends a piece; a word as often as the pairs that it
begins, plus the times it ends a piece. A node with one way in and one way on
is no phrase of its own but part of the longer one, and is folded into it.

Workers count the edges of many texts before anything is shuffled. One shuffle
and sort brings the edges of a node together, and one pass over them gives all
three counts, whatever the size of a task. Nodes with a large share of all
edges are dealt over several tasks, whose counts are added up at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoloop.llm.common import materialise

NO_LANGUAGE = "und"
SLICE = 1 << 19  # words whose triples are counted at once
SAMPLE = 5_000  # documents in which busy nodes are looked for; they only decide how work is dealt
BUSY_SHARE = 2000  # a node with over 1/2000 of all edges is dealt over several tasks

END = b"\xff"  # marks the end of a piece; no UTF-8 text has this byte
#: Lower-cases A-Z, turns piece separators into ``END`` and tabs into spaces.
FOLD = bytes(0xFF if b in b".,;:!?\x0a\x0b\x0c\x0d" else 0x20 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_and_ends(text: bytes | None) -> list[bytes]:
    """The words of a text in order, with ``END`` after each piece."""
    return (text or b"").translate(FOLD).replace(END, b" \xff ").split() + [END, END]


def edges_of(lang: str, words: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Distinct triples of a run of words as ``edge`` (language, tab, words) with their ``times``.

    The second or third word is empty where the piece has ended.
    """
    for start in range(0, len(words), SLICE):
        part = words[start : start + SLICE + 2]  # each slice begins its triples itself and looks two words ahead
        number = defaultdict(count().__next__)
        end = number[END]
        ids = np.fromiter(map(number.__getitem__, part), np.int64, len(part))
        ids = np.append(ids, [end, end])
        first, second, third = ids[:-2][:SLICE], ids[1:-1][:SLICE], ids[2:][:SLICE]
        triples = first << 42 | second << 21 | np.where(second == end, end, third)
        found, times = np.unique(triples[first != end], return_counts=True)
        names = pa.array([b"", *list(number)[1:]], pa.binary()).cast(pa.string())
        parts = [names.take(pa.array(found >> shift & (1 << 21) - 1)) for shift in (42, 21, 0)]
        opened = pc.binary_join_element_wise(pa.scalar(lang), parts[0], "\t")
        yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(opened, parts[1], parts[2], " "), pa.array(times, pa.int64())], ["edge", "times"])


def count_edges(docs: DataFrame) -> DataFrame:
    """The edges of all texts, ``edge`` and ``times``, with one row or more for each."""

    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words = words_and_ends(text.as_py())
                waiting[lang] += words
                size += len(words)
                if size >= 2 * SLICE:
                    for held in waiting.items():
                        yield from edges_of(*held)
                    waiting, size = defaultdict(list), 0
        for held in waiting.items():
            yield from edges_of(*held)

    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(count_in_batches, "edge string, times long")


def busy_nodes(docs: DataFrame) -> list[str]:
    """Nodes with a large share of the edges of some documents; fewer than ``BUSY_SHARE``."""
    some = docs.sample(min(1.0, SAMPLE / max(1, docs.count())), seed=1)
    seen = materialise(count_edges(some).groupBy(F.substring_index("edge", " ", 2).alias("node")).count(), "nodes")
    edges = seen.agg(F.sum("count")).first()[0] or 0
    return [r["node"] for r in seen.where(F.col("count") > max(1, edges // BUSY_SHARE)).select("node").collect()]


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """How often phrases occur: ``lang``, ``words`` (1 to 3), ``phrase``, ``times``.

    Single words are all there, longer phrases if they occur ``min_count`` times.
    """
    busy = busy_nodes(docs)

    def flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum sorted edges, and all edges of a pair and of a word, for a stretch of rows at a time."""
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= SLICE // 2:
                yield from summed(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if size:
            yield from summed(pa.Table.from_batches(waiting))

    def summed(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        edge, times = rows["edge"].combine_chunks(), rows["times"].to_numpy()
        parts = pc.split_pattern(edge, " ").flatten()
        column = [parts.take(pa.array(np.arange(k, len(parts), 3))) for k in range(3)]
        fresh, phrase = np.zeros(len(times), bool), None
        fresh[0] = True
        for words in (1, 2, 3):
            part = column[words - 1]
            fresh[1:] |= pc.not_equal(part[1:], part[:-1]).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(fresh)
            phrase = part if phrase is None else pc.binary_join_element_wise(phrase, part, " ")
            total, names = np.add.reduceat(times, starts), phrase.take(pa.array(starts))
            # The first and last sum may go on in another stretch, those of busy nodes in another task.
            keep = total >= (min_count if words > 1 else 0)
            keep[[0, -1]] = True
            if words == 2:
                keep |= pc.is_in(names, pa.array(busy, pa.string())).to_numpy(zero_copy_only=False)
            keep &= pc.not_equal(part.take(pa.array(starts)), "").to_numpy(zero_copy_only=False)
            chosen = pa.array(np.flatnonzero(keep))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(chosen), words, np.int32)), names.take(chosen), pa.array(total[keep], pa.int64())], ["words", "phrase", "times"])

    node = F.substring_index("edge", " ", 2)
    dealt = count_edges(docs).repartition(F.when(node.isin(busy), F.xxhash64("edge")).otherwise(F.xxhash64(node)))
    sums = dealt.sortWithinPartitions("edge").mapInArrow(flows, "words int, phrase string, times long")
    counted = sums.groupBy("words", "phrase").agg(F.sum("times").alias("times")).where((F.col("words") == 1) | (F.col("times") >= min_count))
    return counted.select(F.substring_index("phrase", "\t", 1).alias("lang"), "words", F.substring_index("phrase", "\t", -1).alias("phrase"), "times")


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, within: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase occurs ``a`` times, its parts ``l`` and ``r`` times and the
    language has ``n`` words. The score is a * a / (l * r) in millionths, at
    the cut that makes it lowest. A pair goes if ``within`` percent of its
    occurrences or more lie in one longer phrase. Ties go to the more frequent
    phrase, then to the first in byte order.

    Null texts count as empty and a null ``lang`` as ``und``; repeated rows
    count one by one; other columns are ignored. An empty table gives an empty
    result. Sums and products are exact for up to 10^15 words.
    """
    counts = materialise(phrase_counts(docs, min_count), "phrase-counts")
    known = counts.where(F.col("times") >= min_count).select("lang", "phrase", "times")
    total = counts.where("words = 1").groupBy("lang").agg(F.sum("times").alias("n"))

    triples = counts.where("words = 3").select("lang", "phrase", "times")
    ends = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    longer = triples.select("lang", F.explode(ends).alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    pairs = counts.where("words = 2").join(longer, ["lang", "phrase"], "left")
    pairs = pairs.where(F.coalesce(100 * F.col("longer") < within * F.col("times"), F.lit(True))).select("lang", "phrase", "times")

    size = F.when(F.substring_index("phrase", " ", 2) == F.col("phrase"), 1).otherwise(2)  # places to cut
    cut = triples.unionByName(pairs).withColumnRenamed("times", "a").withColumn("k", F.explode(F.sequence(F.lit(1), size)))
    cut = cut.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring(phrase, length(substring_index(phrase, ' ', k)) + 2)")})
    left = known.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    weighed = cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")}
    score = weighed.withColumns({f"_{c}": v for c, v in exact.items()}).withColumn("score", F.expr("(1000000 * (_a * _a)) div (_l * _r)"))
    best = score.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = best.select("lang", "phrase", "a", "cut.*").withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(total), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
