"""Token ids of a corpus in compact files: Simple-8b words, one after another in document order.

Documents are range-partitioned by ``doc_id``, tokenised, and gathered into
segments of a few million ids. The ids of a segment are cut into blocks, and
each block is packed into 64-bit words: four bits select how many ids of which
width the other sixty hold. Ids of more than sixty bits follow an escape word
as they are. The offset of each block is stored, so blocks can be decoded
alone, and decoding is array arithmetic, without a loop over words.

A segment is one row of a Parquet table: ``part`` and ``segment`` give its
place, ``doc_ids`` and ``lengths`` its documents, ``words`` the packed ids and
``offsets`` the first word of each block. Spark commits the files, so lost
tasks are repeated cleanly and any file system will do. The table next to it,
``<path>-index``, has the number of ids before each segment.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoloop.llm.common import kept_by_worker

#: (ids in a word, bits of each) by selector; selector 0 is the escape for one id in a word of its own.
PACKINGS = [(1, 64), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
COUNTS = np.array([n for n, _ in PACKINGS])
BLOCK = 8192  # ids
SEGMENT = 1 << 21  # ids after which a segment is closed
KEPT_WORDS = 1_000_000  # words whose ids a Python worker remembers before it starts anew
#: Letters or digits, then signs with what they touch, then white space, of which the last before a word belongs to it.
WORD_IN_TEXT = re.compile(r" ?\w+(?<!_)| ?(?:[^\w\s]|[_\x1c-\x1f])+[^\W_]*|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
#: Byte-level vocabularies spell a visible Latin-1 byte as itself and the others, in order, as characters from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = dict(zip((b for b in range(256) if b not in VISIBLE), range(256, 512)))
SPELLED_SPACE = chr(SPELLING[32])

SEGMENT_COLUMNS = "part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, words binary, offsets array<int>"


def pack(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words of one block of unsigned 64-bit ids."""
    n = len(ids)
    widths = np.zeros(n + 60, np.int8)  # nothing after the end needs any bits
    widths[:n] = np.frexp(ids.astype(np.float64))[1]
    widths[:n][ids >= 1 << 52] = np.array([int(x).bit_length() for x in ids[ids >= 1 << 52]], np.int8)
    choice, reach, spread = np.zeros(n, np.int8), widths, 1  # reach[i]: the widest of ``spread`` ids from i on
    for selector in range(len(PACKINGS) - 1, 0, -1):
        count, bits = PACKINGS[selector]
        while spread < count:
            step = min(spread, count - spread)
            reach, spread = np.maximum(reach[:-step], reach[step:]), spread + step
        choice[reach[:n] <= bits] = selector
    jumps, starts, i = COUNTS[choice].tolist(), [], 0
    while i < n:
        starts.append(i)
        i += jumps[i]
    starts = np.array(starts, np.int64)
    chosen = choice[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == 0) - (chosen == 0)  # an escape takes two words
    words = np.zeros(len(starts) + int((chosen == 0).sum()), np.uint64)
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(60, np.uint64)])
    for selector, (count, bits) in enumerate(PACKINGS):
        at = chosen == selector
        if selector == 0:
            words[place[at] + 1] = padded[starts[at]]
        elif at.any():
            values = padded[starts[at][:, None] + np.arange(count)] << (np.arange(count) * bits).astype(np.uint64)
            words[place[at]] = np.bitwise_or.reduce(values, axis=1) | np.uint64(selector << 60)
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selectors == 0).tolist():
        if not raw[i]:  # an escape: the next word is an id, whatever its first bits
            raw[i + 1] = True
    counts = np.where(raw, 1, np.where(selectors == 0, 0, COUNTS[np.minimum(selectors, len(COUNTS) - 1)]))
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    out[ends[raw] - 1] = words[raw]
    for selector, (count, bits) in enumerate(PACKINGS[1:], 1):
        at = np.flatnonzero((selectors == selector) & ~raw)
        if len(at):
            shifts = (np.arange(count) * bits).astype(np.uint64)
            out[(ends[at] - count)[:, None] + np.arange(count)] = (words[at][:, None] >> shifts) & np.uint64((1 << bits) - 1)
    return out[:n]


class Encoder(dict):
    """Token ids of texts, with the ids of every word met kept from text to text.

    Byte-level tokenizers always split a text where a ``WORD_IN_TEXT`` ends,
    whatever stands around, so each word can be encoded alone. They never
    split letters or digits, so such words go straight to the merges; the tokenizer
    splits the others further.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # in a text they are ordinary text
        self.merges = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        body = word[word[0] == " " :]
        if body.isalpha() or body.isdecimal():
            spelled = word.replace(" ", SPELLED_SPACE) if word.isascii() else word.encode().decode("latin-1").translate(SPELLING)
            ids = [token.id for token in self.merges.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = array("I", ids).tobytes()
        return self[word]

    def encode(self, text: str | None) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, WORD_IN_TEXT.findall(text or ""))), "<u4")


def segment_row(part: int, segment: int, docs: list[tuple[int, np.ndarray]]) -> dict:
    ids = np.concatenate([x for _, x in docs])
    blocks = [pack(ids[k : k + BLOCK]) for k in range(0, len(ids), BLOCK)]
    offsets = np.cumsum([0, *map(len, blocks)])
    return {"part": part, "segment": segment, "n_ids": len(ids), "doc_ids": [d for d, _ in docs], "lengths": [len(x) for _, x in docs], "words": np.concatenate(blocks).astype("<u8").tobytes(), "offsets": offsets.tolist()}


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to new files at ``path``, in ``doc_id`` order.

    ``vocabulary`` is the content of a byte-level tokenizer file. Null and
    empty texts have just the end id. Rows without ``doc_id`` come first; rows
    that share one follow each other in the order of their texts. Other columns are ignored.
    """

    version = sha256(vocabulary.encode()).hexdigest()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept_by_worker("token encoder", version, lambda: Encoder(vocabulary))
        held, size, number, part = [], 0, 0, 0
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            missing = batch["doc_id"].isna().to_numpy()
            for doc_id, none, ids in zip(batch["doc_id"], missing, map(encoder.encode, batch["text"])):
                held.append((None if none else int(doc_id), np.append(ids, np.uint32(end_id))))
                size += len(ids) + 1
                if size >= SEGMENT:
                    yield pd.DataFrame([segment_row(part, number, held)])
                    held, size, number = [], 0, number + 1
        if held:
            yield pd.DataFrame([segment_row(part, number, held)])

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.withColumn("part", F.spark_partition_id()).mapInPandas(segments, SEGMENT_COLUMNS).write.parquet(path)

    spark = docs.sparkSession
    sizes = spark.read.schema(SEGMENT_COLUMNS).parquet(path).select("part", "segment", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("size")).select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, 0)
    index = sizes.withColumn("until", F.sum("n_ids").over(inside)).join(parts, "part")
    index.select("part", "segment", (F.col("start") + F.col("until") - F.col("n_ids")).alias("start")).write.parquet(f"{path}-index")


def segment_ids(words: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
    """All ids of a segment."""
    packed = np.frombuffer(words, "<u8")
    return np.concatenate([unpack(packed[a:b], min(BLOCK, n - k * BLOCK)) for k, (a, b) in enumerate(zip(offsets, offsets[1:]))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files at ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is taken
    over its decoded ids as little-endian 32-bit integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = segment_ids(row.words, row.offsets, row.n_ids).astype("<u4")
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "start": row.start + starts, "n_tokens": row.lengths, "ids_crc32": sums})

    index = spark.read.schema("part int, segment int, start long").parquet(f"{path}-index")
    placed = spark.read.schema(SEGMENT_COLUMNS).parquet(path).join(index, ["part", "segment"])
    return placed.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
