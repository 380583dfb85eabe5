"""SimHash near-duplicates found through Golay codewords.

A document's fingerprint has 64 bits, each the majority over the hashes of
its word shingles. Documents are linked when their fingerprints differ in at
most two bits, and linked documents form a component.

Candidates come from error-correcting codes. The 64 bits are cut into three
parts; of two errors, one part has none, so two linked fingerprints agree
exactly on a part. From the remaining bits 23 are read as a word of the
perfect binary Golay code: the words within one flip of it decode to one or
six codewords, and any two words up to two flips apart share one of these.
Part and codeword index together make a key of 33 or 34 bits.

Fingerprints that share a key are then verified. Two of them are at most two
flips apart exactly if some value lies within one flip of both, so each
candidate is joined to the 65 values around it and linked to the smallest
document at each. This needs no list of pairs: the work grows with the number
of distinct fingerprints, also inside a large group of near copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoloop.llm.common import materialise

HASH_SEED = 42
CHUNK = 1 << 15  # shingles whose bits are counted at once

GOLAY_LENGTH, GOLAY_CHECK_BITS = 23, 11
GOLAY_POLYNOMIAL = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1

# Bits (first, count) of each part that may be free of errors, and the first
# of the 23 bits (counted round the end of the fingerprint) decoded beside it.
PARTS = [((0, 21), 21), ((21, 21), 42), ((42, 22), 0)]


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text; 0 if it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # ASCII letters and white space only
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts, ends = (ends - lengths)[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[k : k + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every row; a null text counts as empty."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def remainder(words: np.ndarray) -> np.ndarray:
    """Syndrome of each 23-bit word: its remainder modulo the generator polynomial."""
    left = words.copy()
    for bit in range(GOLAY_LENGTH - 1, GOLAY_CHECK_BITS - 1, -1):
        left ^= ((left >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - GOLAY_CHECK_BITS))
    return left


def error_patterns() -> np.ndarray:
    """For each syndrome, the one pattern of at most three flips that causes it."""
    flips = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(GOLAY_LENGTH), n)]
    patterns = np.array(flips, np.int64)
    table = np.zeros(1 << GOLAY_CHECK_BITS, np.int64)
    table[remainder(patterns)] = patterns
    return table


def codeword_indices(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Indices of the codewords to which each word and its 23 neighbours decode, sorted, one row a word."""
    near = words[:, None] ^ np.array([0, *(1 << b for b in range(GOLAY_LENGTH))])
    return np.sort((near ^ errors[remainder(near)]) >> GOLAY_CHECK_BITS, axis=1)


def candidate_keys(prints: np.ndarray, errors: np.ndarray) -> list[np.ndarray]:
    """The keys of each fingerprint (unsigned 64-bit); those at most two flips apart share one."""
    keys = []
    for n, ((first, count), start) in enumerate(PARTS):
        exact = ((prints >> np.uint64(first)) & np.uint64((1 << count) - 1)).astype(np.int64)
        turned = (prints >> np.uint64(start)) | (prints << np.uint64((64 - start) % 64)) if start else prints
        near = codeword_indices((turned & np.uint64((1 << GOLAY_LENGTH) - 1)).astype(np.int64), errors)
        keys.append((exact[:, None] << 14) | (near << 2) | n)
    found = np.sort(np.concatenate(keys, axis=1), axis=1)
    fresh = np.concatenate([np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)
    return [row[new] for row, new in zip(found, fresh)]


def links(prints: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) with a > b of ``node`` ids, which connect all fingerprints at most two flips apart.

    ``prints`` has one row for each distinct ``fingerprint``, with its ``node``.
    """

    @F.pandas_udf("array<long>")
    def keys(values: pd.Series) -> pd.Series:
        return pd.Series(candidate_keys(values.to_numpy(np.int64).view(np.uint64), error_patterns()))

    keyed = materialise(prints.select("fingerprint", "node", F.explode(keys("fingerprint")).alias("key")), "codewords")
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    candidates = keyed.join(shared.select("key"), "key", "left_semi").select("fingerprint", "node").distinct()
    around = F.array(F.lit(0).cast("long"), *[F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long") for b in range(64)])
    met = candidates.select("node", "fingerprint", F.explode(around).alias("flip")).select("node", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    met = materialise(met, "neighbours")
    lowest = met.groupBy("middle").agg(F.min("node").alias("b"), F.max("node").alias("high")).where("b < high").select("middle", "b")
    return met.join(lowest, "middle").where("node > b").select(F.col("node").alias("a"), "b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (``a`` > ``b``), the smallest ``root`` it is connected to.

    Alternates two steps until nothing changes: each node's larger
    neighbours, then its smaller ones, are linked to the smallest node next to
    it. A few rounds turn every component into a star around its smallest
    node; each round is written to the shared folder.
    """
    before = None
    while True:
        edges = materialise(edges, "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = materialise(larger, "edges")
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def near_duplicate_components(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    (fingerprints at most two bits apart), itself included. Texts without
    words, null ones too, have fingerprint 0 and link like any other. Rows
    without a ``doc_id`` take the component of rows with an equal fingerprint,
    or null. Other columns are ignored; an empty table gives an empty result.
    """
    prints = materialise(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialise(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-prints")
    roots = connected(links(distinct))
    component = distinct.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(component, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with only the document of smallest ``doc_id`` from each near-duplicate component.

    All columns stay. Rows without a ``doc_id`` stay too, since nothing can
    name them as the copy to drop; of rows that share a ``doc_id``, one stays.
    """
    found = near_duplicate_components(docs.select("doc_id", "text"), shingle_words)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    whole = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"))
    one = whole.where("_id is not null").join(kept, F.col("_id") == F.col("_kept"), "left_semi").dropDuplicates(["_id"])
    return one.unionByName(whole.where("_id is null")).select("_row.*")
