"""Language identification, phrases and hard negatives, on small invented rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermoloop.llm import collocations, hard_negatives, language_id

SCHEMA = "doc_id long, text string, lang string, score double, node string, times int"  # the last three clash with internal names
WORDS = {
    "en": "the heat of this room rises slowly when wind turns north and then falls again".split(),
    "de": "die wärme im zimmer steigt langsam wenn der wind nach norden dreht und fällt dann".split(),
    "fr": "la chaleur de cette pièce monte lentement quand le vent tourne au nord et puis retombe".split(),
}


def prose(seed: int, n: int, lang: str) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS[lang]) + pick.choice([" ", " ", "\t ", ". ", "\n", "! "]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents made up for the test; some texts or languages are missing, one text is long, one row is repeated."""
    made = [(i, prose(i, 30 + i % 50, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 60)]
    made += [(500, None, "en"), (501, "", "de"), (502, "12 + 30 = 42 ...", "fr"), (503, "Heat AND wind", None), (504, prose(9, 90_000, "de"), "de"), (505, prose(8, 80, "fr"), None)]
    return [(*r, 0.5, "n", 3) for r in [*made, made[3], (None, "the wind of the room", "en")]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_languages_of_held_out_documents(spark, docs, rows):
    found = {r["doc_id"]: r for r in language_id.predict_languages(docs).collect()}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {500, 501, 502}
    held_out = [(found[r[0]]["lang_pred"], r[2]) for r in rows if r[0] is not None and r[0] < 500 and found[r[0]]["held_out"]]
    assert len(held_out) > 20 and all(a == b for a, b in held_out)
    assert found[505]["lang_pred"] == "fr" and found[504]["lang_pred"] == "de"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language_id.predict_languages(docs.limit(0)).collect() == []
    unlabelled = language_id.predict_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r["lang_pred"], r["score"]) for r in unlabelled.collect()} == {("und", 0.0)}


def test_language_scores_equal_a_plain_sum():
    pick = np.random.default_rng(1)
    model = language_id.LanguageModel(["a", "b"], np.log([0.25, 0.75]), pick.normal(size=(1 << 10, 2)).astype(np.float32), 10)
    texts = ["Ein Wort, 2 Wörter", "x", "", "日本語 " * 100_000]
    plain = [model.priors + sum(model.table[b].sum(axis=0, dtype=float) for b in language_id.ngram_buckets(t, 10)) for t in texts]
    assert np.allclose(model.log_scores(texts), plain)


def plain_collocations(rows, min_count, top):
    """Count every phrase of one to three words and apply the definition."""
    times, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            times[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = []
    for lang, f in times.items():
        longer = Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= min_count:
                longer.update({p: max(0, a - longer[p]) for p in {phrase[:2], phrase[1:]}})
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= min_count and 100 * longer[phrase] < 50 * a:
                parts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(result)


@pytest.mark.parametrize("slice_words", [collocations.SLICE, 64])
def test_collocations_equal_plain_counts(docs, rows, monkeypatch, slice_words):
    monkeypatch.setattr(collocations, "SLICE", slice_words)  # the small one cuts texts and groups in many places
    some = docs.where("doc_id is null or doc_id <> 504") if slice_words == 64 else docs
    used = [r for r in rows if slice_words > 64 or r[0] != 504]
    assert sorted(map(tuple, collocations.collocations(some, 4, 50).collect())) == plain_collocations(used, 4, 50)
    assert collocations.collocations(docs.limit(0)).collect() == []


def plain_negatives(rows):
    rows = [(i, label, np.floor(256 * np.array(v, float))) for i, label, v, *_ in rows if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    result = []
    for i, label, v in (r for r in rows if r[0] % 10 == 0):
        best = sorted((-int(v @ w), j, other) for j, other, w in rows if j != i)
        for s, positive, _ in [b for b in best if b[2] == label][:5]:
            fit = [(n, j) for n, j, other in best if other != label and 50 * -s <= 100 * -n <= 95 * -s][:3]
            result += [(i, positive, k + 1, j, -s, -n) for k, (n, j) in enumerate(fit)]
    return sorted(result)


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 200)
    monkeypatch.setattr(hard_negatives, "STEP", 64)
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(6, 8))
    rows = [(i, int(i % 4), [float(x) for x in centres[i % 6] + pick.normal(size=8) * 0.6], "c", 1) for i in range(900)]
    rows += [(1000 + i, i % 4, [float(x) for x in centres[0]], "c", 1) for i in range(150)]  # many equal vectors
    rows += [(2000, None, [1.0] * 8, "c", 1), (2010, 1, None, "c", 1), (2020, 1, [1.0, None] * 4, "c", 1), (2030, 1, [float("nan")] * 8, "c", 1)]
    rows += [(2040, 1, [float("inf")] * 8, "c", 1), (2050, 2, [0.0] * 8, "c", 1), (2060, 7, [1.0] * 8, "c", 1), (None, 1, [1.0] * 8, "c", 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, cluster string, shard int")
    exact = [(*r[:2], r[2] and [None if x is None else float(np.float32(x)) for x in r[2]]) for r in rows]
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(exact)
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).collect() == []
