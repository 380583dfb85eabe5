"""Encoding texts as SentencePiece ids, and back, with a Viterbi search over whole batches of words.

No piece has a space after its beginning, so a text can be cut before each run
of spaces, and also between letters and signs if no piece has both. Each
distinct word is searched once. Words of equal length
advance together: hashes of all their substrings are looked up in the sorted
hashes of the pieces, and for each position the best last piece is stored for
every word, from which the segmentation is read backwards.

What is best depends on the model. Unigram models take the highest sum of
scores. Models built from merges (BPE) have one valid last piece at each
position: the one that merging would leave next to the piece before it. This
can be told from the two pieces alone, so the search gives the same ids as
merging does.

Text is taken as it is, with a leading space added as these models expect.
Characters without a piece become the pieces of their UTF-8 bytes, and so does
the sign that stands for a space in pieces, so that decoding is exact.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoloop.llm.common import kept_by_worker

SPACE = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0  # below the lowest score of any piece
BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))  # odd multipliers of two rolling hashes
STRETCH = 4096  # positions whose substrings are looked up at once
REMEMBERED = 1 << 21  # pairs of pieces
NEVER = 1 << 40  # a rank below all others
NOTHING = np.iinfo(np.int32).min  # before the beginning of a word
WORD = re.compile(" +[^ ]*")
LETTERS_OR_SIGNS = re.compile(r" *(?:[^\W\d_¹²³]+|(?:[^\w ]|[\d_¹²³])+)| +")
KEPT_WORDS = 150_000  # words whose ids a Python worker remembers before it forgets those not met again
TEXTS_AT_ONCE = 1000


def rolling(codes: np.ndarray, base: np.uint64) -> np.ndarray:
    """Hashes of all beginnings of each row of character codes."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * base + codes[:, i]
    return out


def codes_of(words: list[str]) -> np.ndarray:
    """Character codes of words of equal length, one row a word."""
    raw = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(raw, np.uint32).reshape(len(words), -1).astype(np.uint64)


class PieceTable:
    """The pieces of a model file: their hashes by length, scores, and bytes for decoding."""

    def __init__(self, model_file: str, merged: bool = True):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.raw, self.byte_ids, usable = [], {}, defaultdict(list)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.raw.append(bytes([value]))
                self.byte_ids[value] = i
                continue
            text = piece.replace(SPACE, " ")
            special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            self.raw.append(b"" if special else text.encode())
            if not special:
                usable[len(text)].append((text, i, model.get_score(i)))
        self.merged, self.longest, self.by_length = merged, max(usable), {}
        mixed = any(len(LETTERS_OR_SIGNS.findall(text)) > 1 for found in usable.values() for text, _, _ in found)
        self.word = WORD if mixed else LETTERS_OR_SIGNS
        self.score = np.full(len(self.raw), -np.inf)
        self.hashes, self.powers = np.zeros((2, len(self.raw)), np.uint64), np.ones((2, len(self.raw)), np.uint64)
        for length, found in usable.items():
            ids = np.array([x[1] for x in found])
            self.score[ids] = [x[2] for x in found]
            for k, base in enumerate(BASES):
                self.hashes[k, ids] = rolling(codes_of([x[0] for x in found]), base)[:, -1]
                self.powers[k, ids] = np.power(base, np.uint64(length), dtype=np.uint64)
            ids = ids[np.argsort(self.hashes[0, ids])]
            self.by_length[length] = (self.hashes[0, ids], self.hashes[1, ids], ids)
        self.unknown_score = self.score[np.isfinite(self.score)].min() - UNKNOWN_PENALTY
        self.met = self.apart = None  # made where they are used
        if merged:
            self.by_hash = np.argsort(self.hashes[0])
            self.sorted_hashes = self.hashes[0, self.by_hash]
            self.rank = np.empty(len(self.raw), np.int64)
            self.rank[np.argsort(-self.score, kind="stable")] = np.arange(len(self.raw))
            self.learn_merges({text: i for found in usable.values() for text, i, _ in found})

    def ranks_of_unions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair of pieces would merge into, or ``NEVER``."""
        first, second = (h[left] * power[right] + h[right] for h, power in zip(self.hashes, self.powers))
        place = np.minimum(np.searchsorted(self.sorted_hashes, first), len(self.by_hash) - 1)
        found = self.by_hash[place]
        return np.where((self.sorted_hashes[place] == first) & (self.hashes[1][found] == second), self.rank[found], NEVER)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of each pair of pieces ends with just these two.

        Takes the merges inside both pieces back, latest first. Had the parts
        that then touch each other merged before the merge just taken back,
        the pair would never have come about. Of equal ranks, the left merges first.
        """
        good, rows = np.ones(len(left), bool), np.arange(len(left))
        limit = np.full(len(left), 2 * NEVER)
        while len(rows):
            fine = 2 * self.ranks_of_unions(left, right) >= limit
            good[rows[~fine]] = False
            rank_left, rank_right = self.inner_rank[left], self.inner_rank[right]
            on = fine & ((rank_left >= 0) | (rank_right >= 0))
            rows, left, right, rank_left, rank_right = (x[on] for x in (rows, left, right, rank_left, rank_right))
            undo_left = rank_left > rank_right
            limit = np.where(undo_left, 2 * rank_left, 2 * rank_right + 1)
            left, right = np.where(undo_left, self.tail[left], left), np.where(undo_left, right, self.head[right])
        return good

    def stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``stay_apart``, remembering the pairs met last: each has one place, which a later pair may take."""
        if self.met is None:
            self.met, self.apart = np.full(REMEMBERED, -1, np.int64), np.zeros(REMEMBERED, bool)
        pair = left.astype(np.int64) * len(self.raw) + right
        place = (pair * 0x9E3779B1 >> 15) & (REMEMBERED - 1)
        new = np.flatnonzero(self.met[place] != pair)
        out = self.apart[place]
        if len(new):
            some, back = np.unique(pair[new], return_inverse=True)
            out[new] = self.stay_apart(some // len(self.raw), some % len(self.raw))[back]
            self.met[place[new]], self.apart[place[new]] = pair[new], out[new]
        return out

    def learn_merges(self, pieces: dict[str, int]) -> None:
        """For each piece, the two parts that merge into it last."""
        self.head, self.tail = np.arange(len(self.raw)), np.arange(len(self.raw))
        self.inner_rank = np.full(len(self.raw), -1)
        for text, i in pieces.items():
            parts = list(text)
            while len(parts) > 2:
                ranks = [self.rank[pieces[x + y]] if x + y in pieces else NEVER for x, y in zip(parts, parts[1:])]
                k = ranks.index(min(ranks))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 2 and parts[0] in pieces and parts[1] in pieces:
                self.head[i], self.tail[i], self.inner_rank[i] = pieces[parts[0]], pieces[parts[1]], self.rank[i]

    def search(self, words: list[str]) -> list[bytes]:
        """Ids (32 bits each) of the best segmentation of each word; all words have the same length."""
        codes, n, size, top = codes_of(words), len(words), len(words[0]), self.longest
        hashes, every = [rolling(codes, b) for b in BASES], np.arange(n)
        best = np.full((n, size + 1 + top), -np.inf)  # shifted by ``top``, so that every position has as many before it
        best[:, top] = 0
        steps, chosen = np.ones((n, size + 1), np.int32), np.full((n, size + 1), -1, np.int32)
        for begin in range(1, size + 1, STRETCH):
            end = min(size + 1, begin + STRETCH)
            # Column k is for pieces of length top - k, so that the longest comes first among equals.
            ids = np.full((end - begin, top, n), -1, np.int32)
            for length, (first, second, piece_ids) in self.by_length.items():
                at = max(begin, length)
                if at >= end:
                    continue
                part, check = ((h[:, at:end] - h[:, at - length : end - length] * np.power(b, np.uint64(length), dtype=np.uint64)).T for h, b in zip(hashes, BASES))
                place = np.minimum(np.searchsorted(first, part), len(first) - 1)
                ids[at - begin :, top - length] = np.where((first[place] == part) & (second[place] == check), piece_ids[place], -1)
            lengths = [np.flatnonzero(x) for x in (ids >= 0).any(axis=2)]
            for i in range(begin, end):
                if self.merged:
                    open_rows = every
                    for k in lengths[i - begin]:
                        rows = open_rows[ids[i - begin, k, open_rows] >= 0]
                        if not len(rows):
                            continue
                        piece, before = ids[i - begin, k, rows], chosen[rows, i - top + k]
                        alone = before < 0  # at the beginning, or after a character without a piece
                        if k == top - 1:  # one last piece is valid, so here it is the single character
                            alone[:] = True
                        else:
                            alone[~alone] = self.stable(before[~alone], piece[~alone])
                        chosen[rows[alone], i], steps[rows[alone], i] = piece[alone], top - k
                        open_rows = open_rows[chosen[open_rows, i] < 0]
                else:
                    here = ids[i - begin].T
                    ways = best[:, i : i + top] + np.where(here >= 0, self.score[here], -np.inf)
                    ways[:, -1] = np.where(here[:, -1] >= 0, ways[:, -1], best[:, i + top - 1] + self.unknown_score)
                    k = ways.argmax(axis=1)
                    best[:, i + top], steps[:, i], chosen[:, i] = ways[every, k], top - k, here[every, k]
        return self.walk(words, steps, chosen)

    def walk(self, words: list[str], steps: np.ndarray, chosen: np.ndarray) -> list[bytes]:
        """Follow the stored steps back from the end of every word."""
        at, every, path = np.full(len(words), len(words[0])), np.arange(len(words)), []
        while at.any():
            path.append(np.where(at > 0, chosen[every, at], NOTHING))
            missing = np.flatnonzero((path[-1] == -1) & (at > 0))
            for r in missing:  # stands for the character, to be written as bytes
                path[-1][r] = -2 - ord(words[r][at[r] - 1])
            at = np.maximum(0, at - steps[every, at])
        table = np.stack(path[::-1], axis=1)
        flat, counts = table[table != NOTHING].astype("<i4").tobytes(), (table != NOTHING).sum(axis=1)
        ends = 4 * np.cumsum(counts)
        out = [flat[a:b] for a, b in zip((ends - 4 * counts).tolist(), ends.tolist())]
        for r in np.flatnonzero(((table < 0) & (table != NOTHING)).any(axis=1)):
            ids = [[i] if i >= 0 else [self.byte_ids[b] for b in chr(-2 - i).replace(HELD, SPACE).encode("utf-8", "replace")] for i in table[r].tolist() if i != NOTHING]
            out[r] = np.array([x for some in ids for x in some], "<i4").tobytes()
        return out

    def encode(self, texts: Iterator[str | None], known: dict[str, bytes]) -> list[np.ndarray]:
        """Ids of each text; ``known`` keeps the ids of words from call to call."""
        met, split = {}, []  # each distinct word is held once, however often the texts have it
        for text in texts:
            words = self.word.findall(" " + text.replace(SPACE, HELD)) if text else []
            split.append(list(map(met.setdefault, words, words)))
        if len(known) > KEPT_WORDS:
            again = {w: known[w] for w in met if w in known}
            known.clear()
            known.update(again)
        fresh = defaultdict(list)
        for word in met:
            if word not in known:
                fresh[len(word)].append(word)
        for size, words in fresh.items():
            block = max(1, 1_000_000 // (min(size, STRETCH) * self.longest))
            for k in range(0, len(words), block):
                known.update(zip(words[k : k + block], self.search(words[k : k + block])))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids) -> str:
        """The text that ``encode`` turned into ``ids``."""
        return b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace")[1:]


HELD = "\U0010ffff"  # holds the place of SPACE in a text; no piece has this character


def encode_pieces(docs: DataFrame, model_file: str, merged: bool = True) -> DataFrame:
    """``doc_id``, the ``ids`` of the whole text, ``n_ids``, and whether decoding them gives back the text (``exact``).

    ``model_file`` is read once, by the driver; ``merged`` tells a BPE model
    from a unigram model. Null and empty texts have no
    ids. Rows and ids may repeat; other columns are ignored.
    """
    table = PieceTable(model_file, merged)
    model = f"{merged} {sha256(table.hashes.tobytes() + table.score.tobytes()).hexdigest()}"

    @F.pandas_udf("struct<ids:array<int>,exact:boolean>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = kept_by_worker("words in pieces", model, dict)
        for texts in (batch.iloc[k : k + TEXTS_AT_ONCE] for batch in batches for k in range(0, len(batch), TEXTS_AT_ONCE)):
            ids = table.encode(texts, known)
            exact = [table.decode(x.tolist()) == (t or "") for x, t in zip(ids, texts)]
            yield pd.DataFrame({"ids": ids, "exact": exact})

    found = docs.select("doc_id", encoded("text").alias("found"))
    return found.select("doc_id", "found.ids", F.size("found.ids").alias("n_ids"), "found.exact")
