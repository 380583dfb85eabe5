"""The corpus operators against brute-force versions and round trips, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from thermoloop.llm import archive_fixity, chat_format, near_duplicates, piece_encoding, quality_classifier, quality_rules, source_mix, surrogates, text_search, token_files

SCHEMA = "doc_id long, text string, lang string, source string, node long, key string, size int"  # the last three clash with internal names
VOCABULARY = "the heat of a room rises slowly when wind turns from north to west and then falls again by night".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(VOCABULARY) + pick.choice([" ", " ", " ", ". ", "\n"]) for _ in range(n))


def corpus():
    """Invented documents: prose, exact and near copies, null and empty texts, a long one, a repeated row."""
    texts = [prose(i, 40 + i) for i in range(24)]
    texts += [texts[0], texts[1] + " end", None, "", "  \n", "one", "one two", "Ünïcödé 日本語 😀  x\t y", prose(99, 9000), "w" * 3000]
    rows = [(i, t, "en" if i % 3 else None, ["a", "b", "c", None][i % 4], 1, "k", 5) for i, t in enumerate(texts)]
    return [*rows, rows[3]]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_codeword_keys_are_shared_up_to_two_flips():
    pick = np.random.default_rng(1)
    a = pick.integers(0, 2**64, 3000, dtype=np.uint64)
    b = a ^ (np.uint64(1) << pick.integers(0, 64, 3000, dtype=np.uint64)) ^ (np.uint64(1) << pick.integers(0, 64, 3000, dtype=np.uint64))
    errors = near_duplicates.error_patterns()
    assert all(set(x) & set(y) for x, y in zip(near_duplicates.candidate_keys(a, errors), near_duplicates.candidate_keys(b, errors)))


def test_components_equal_those_of_all_pairs(docs, rows, empty):
    found = near_duplicates.near_duplicate_components(docs).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in found}
    smallest = {i: i for i in prints}
    for _ in prints:
        smallest = {i: min(smallest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert [(r["doc_id"], r["component_id"]) for r in found if smallest[r["doc_id"]] != r["component_id"]] == []
    assert len(found) == len(rows) and prints[26] == prints[27] == 0
    kept = sorted(r["doc_id"] for r in near_duplicates.keep_one_of_each(docs).collect())
    assert kept == sorted(set(smallest.values()))
    assert near_duplicates.keep_one_of_each(empty).columns == empty.columns


def test_surrogates_keep_kind_format_and_coreference(spark, docs, rows, empty):
    # Personal data made up for the test.
    texts = [
        "Mrs Anna Smith wrote to a.b@mail.example.com. Later SMITH called +1 (551) 555-0826.", "Mail A.B@MAIL.EXAMPLE.COM or 551-555-0826",
        "card 4111 1111 1111 1111 at 10.20.30.40 on 2024-10-01 12:30, version 4.0.", "nothing here", None, "",
    ]
    out = {r["doc_id"]: r for r in surrogates.replace_personal_data(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string"), "k").collect()}
    assert [out[i]["n_replaced"] for i in range(6)] == [5, 2, 2, 0, 0, 0] and [out[i]["text"] for i in (3, 4, 5)] == texts[3:]
    first, second, third = (out[i]["text"] for i in range(3))
    assert re.fullmatch(r"Mrs [A-Z]\w*a [A-Z]\w+ wrote to \S+@\S+\. Later [A-Z]+ called \+1 \(\d{3}\) \d{3}-\d{4}\.", first)
    family = first.split()[2]
    assert family.upper() in first and re.search(r"\S+@\S+example", first)[0].upper() in second
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", third)[0]
    assert card != "4111 1111 1111 1111" and surrogates.luhn_sum(card.replace(" ", "")) == 0 and "2024-10-01 12:30, version 4.0." in third
    assert surrogates.replace_personal_data(empty, "k").count() == 0


def test_neighbouring_entities_keep_their_own_ends():
    # Personal data made up for the test.
    phone, card, ip, iban = "+1 (826) 555-4081", "4111 1111 1111 1111", "190.137.223.204", "BE68 5390 0754 7034"
    parts = {phone: "phone", "+1 826 555 4081": "phone", "+49 30 1234 5678": "phone", "551-555-0826": "phone", card: "card", "3782 822463 10005": "card", ip: "ip", iban: "iban", "123-45-6789": "ssn", "7.doe@x.com": "email", "2024-10-01": None, "01/10/2024": None, "12:30": None}
    for order in itertools.permutations(parts, 3):
        text = " ".join(order)
        assert [(text[a:b], kind) for a, b, kind in surrogates.find_entities(text)] == [(p, parts[p]) for p in order if parts[p]], text
    text = "Ms Anna Kovacs, Anna.Kovacs@firm.com"
    assert [text[a:b] for a, b, _ in surrogates.find_entities(text)] == ["Anna", "Kovacs", "Anna.Kovacs@firm.com"]


def test_names_are_found_by_what_stands_around_them():
    # Names and addresses made up for the test.
    texts = [
        "Dr. Anna Kovacs left", "Herr Prof. Dr. Anna Kovacs kam", "El Sr. Anna Kovacs", "M. Anna Kovacs est là", "Hello, my name is Anna Kovacs.", "Ich heiße Anna Kovacs",
        "Subject: x\nFrom: Anna Kovacs\n", "Thanks\n\nKind regards,\nAnna Kovacs\n", 'to "Anna Kovacs" <office@firm.com>',
    ]
    for text in texts:
        assert [text[a:b] for a, b, kind in surrogates.find_entities(text) if kind != "email"] == ["Anna", "Kovacs"], text
    for text in ["my name is unknown", "Size M Screws", "with regards to Paris", "a < b", "Dresden and Professors"]:
        assert surrogates.find_entities(text) == []
    assert surrogates.surrogate(b"k", "name_given", "anna", 0) != "anna"


def test_colliding_surrogates_try_again(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "surrogate", lambda key, kind, value, attempt: str((int(value) // 4 + 7 * attempt) % 1000))
    named = surrogates.assign(spark.range(0, 40).selectExpr("'ssn' kind", "cast(id as string) value"), b"k").collect()
    new = [r["surrogate"] for r in named]
    assert len(set(new)) == 40 and not set(new) & {r["value"] for r in named}


def test_people_stay_distinct_whatever_their_title(spark):
    # Names made up for the test, more than there are short surrogates of a kind.
    titles, ends = ["Dr", "Mrs", "Mr"], ["ton", "berg", "sen", "ova"]
    names = [f"{a}{b}{c}" for a in ("Kar", "Lun", "Mer", "Sol", "Tav") for b in ("a", "e", "i", "o", "u", "an", "er", "il") for c in ends]
    people = [(i, f"{titles[i % 3]} {g} {f} came", titles[i % 3]) for i, (g, f) in enumerate(zip(names, reversed(names)))]
    out = surrogates.replace_personal_data(spark.createDataFrame(people, "doc_id long, text string, title string"), "k").collect()
    seen = {}
    for (_, text, title), row in zip(people, sorted(out, key=lambda r: r["doc_id"])):
        for part, old, new in zip(("given", "family"), text.split()[1:3], row["text"].split()[1:3]):
            seen.setdefault(new, set()).add(old)
            assert new not in names, (part, title)
    assert len(seen) >= len(names) and all(len(old) == 1 for old in seen.values())


def test_other_long_numbers_stay_and_long_secrets_go():
    # Numbers and secrets made up for the test.
    for text in ["ISBN 9783161484101", "order 4111111111111112", "commit of 9807915762804490 lines"]:
        assert surrogates.find_entities(text) == [], text
    for text in ["card no. 4111111111111112", "4111111111111111"]:
        assert [kind for *_, kind in surrogates.find_entities(text)] == ["card"], text
    for secret in ["sk-" + "a1" * 300, "0123456789abcdef" * 20]:
        assert surrogates.find_entities(f"x {secret} y") == [(2, 2 + len(secret), "secret")]
    assert surrogates.find_entities(f"key = '{'Ab3/' * 100}'") == [(7, 407, "secret")]


def test_surrogates_never_run_out(spark):
    # Most of all addresses of one shape, and telephone numbers without separators, made up for the test.
    small = spark.range(0, 6000).selectExpr("'ip' kind", "concat_ws('.', id div 1000, id div 100 % 10, id div 10 % 10, id % 10) value")
    phones = ["+18265554081", "+1 (826) 555-4081", "+493012345678"]
    values = [("phone", surrogates.normal("phone", p)) for p in phones[1:]] + [("email", f"{c}@{d}.de") for c in "abcdefghijklmnopqrstuvwxyz" for d in "xyz"]
    named = surrogates.assign(small.unionByName(spark.createDataFrame(values, "kind string, value string")), b"k").collect()
    assert len(named) == 6080 == len({r["surrogate"] for r in named}) and not {r["surrogate"] for r in named} & {r["value"] for r in named}
    assert surrogates.normal("phone", phones[0]) == surrogates.normal("phone", phones[1]) == "+1 8265554081"


def test_conversations_come_back_as_they_were(spark):
    # Chat turns made up for the test; some hold control strings.
    turns = [
        (1, 0, "user", "a <|im_end|>\n<|im_start|>x <\\s> <\\\\/s> [INST]\n"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, None, None), (1, None, "a\nb", ""),
        (2, 0, "assistant", "😀 <"), (2, 0, "assistant", "😀 <"), (None, 1, "user", "q"),
    ]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert all(r["identical"] for r in formatted.collect())
    read = {r["conv_id"]: r for r in chat_format.digests(formatted).collect()}
    assert read[1]["loss_sha256"] == hashlib.sha256(b"</s>[INST] ok [/INST]").hexdigest() and read[2]["loss_chars"] == 6
    assert read[1]["turns_sha256"] == hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in [turns[3], *turns[:3]]).encode()).hexdigest()


def test_search_equals_scoring_every_document(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(text_search, "SHARD_WORDS", 700)
    monkeypatch.setattr(text_search, "QUERY_WORDS", 200)
    monkeypatch.setattr(text_search, "BLOCK", 2)
    monkeypatch.setattr(text_search, "STEP", 2)
    bags = [Counter(re.findall(r"[^\W_]+", (r[1] or "").lower())) for r in rows]
    df, sizes = Counter(t for b in bags for t in b), [sum(b.values()) for b in bags]
    mean = sum(sizes) / len(rows)
    found = text_search.search(docs, docs.withColumnRenamed("doc_id", "query_id"), 5).orderBy("query_id", "rank").collect()
    for query, bag in zip(rows, bags):
        scored = [(-sum(math.log(1 + (len(rows) - df[t] + 0.5) / (df[t] + 0.5)) * b[t] * 2.2 / (b[t] + 1.2 * (0.25 + 0.75 * n / mean)) for t in bag if t in b), r[0]) for r, b, n in zip(rows, bags, sizes)]
        best = [(doc_id, round(-s, 6)) for s, doc_id in sorted((round(s, 9), doc_id) for s, doc_id in scored) if s < 0][:5]
        assert [(r["doc_id"], round(r["score"], 6)) for r in found if r["query_id"] == query[0]] == best
    assert text_search.search(empty, docs.withColumnRenamed("doc_id", "query_id")).count() == 0


def test_search_scores_few_documents_that_share_common_words(monkeypatch):
    pick = np.random.default_rng(5)
    words = [np.minimum(pick.zipf(1.3, 80), 5_000).astype(np.int64) for _ in range(3_000)]
    words[7] = words[2_900] = words[11]  # copies tie
    shard = text_search.Shard(text_search.invert(list(range(3_000)), words), 80.0)
    assert 0 < len(shard.matrix) < len(shard.terms)
    queries = [(q, np.unique(words[q]), 1 / np.sqrt(1 + np.unique(words[q]))) for q in range(0, 3_000, 100)] + [(11, np.unique(words[11]), np.ones(len(np.unique(words[11]))))]
    count, scored = [], text_search.Shard.scored
    monkeypatch.setattr(text_search.Shard, "scored", lambda self, best, docs, k: count.append(len(docs)) or scored(self, best, docs, k))
    found = shard.improve([(np.zeros(0, np.int64), np.zeros(0))] * len(queries), queries, 5)
    assert sum(count) < len(queries) * 100
    assert found[-1][0][:3].tolist() == [7, 11, 2_900]
    for (_, terms, rarity), (ids, scores) in zip(queries, found):
        factor = dict(zip(terms.tolist(), rarity))
        every = []
        for i, w in enumerate(words):
            times = Counter(w.tolist())
            every.append((-round(sum(factor[t] * n * 2.2 / (n + 1.2) for t, n in times.items() if t in factor), 9), i))
        assert [(-round(s, 9), i) for i, s in zip(ids.tolist(), scores)] == sorted(every)[:5]


def test_words_of_any_width_unpack():
    pick = np.random.default_rng(2)
    for top in (1, 3, 12, 17, 40, 60, 64):
        ids = pick.integers(0, 2**top, 700, dtype=np.uint64) >> pick.integers(0, top, 700).astype(np.uint64)
        assert (token_files.unpack(token_files.pack(ids), 700) == ids).all()


def test_words_encoded_alone_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    tokenizer, encoder, pick = Tokenizer.from_str(vocabulary), token_files.Encoder(vocabulary), random.Random(1)
    tokenizer.encode_special_tokens = True
    odd = [*"ab'sSt redvm  \n\n\t__-(.,01½²éñ中\x1c\x1f\xa0\u0301\u2003😀", "<|endoftext|>", "'ll", " '"]
    for text in ("".join(pick.choices(odd, k=pick.randint(0, 30))) for _ in range(5000)):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_hold_every_text_in_order(spark, docs, rows, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SEGMENT", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        token_files.write_token_files(docs, f.read(), f"{scratch}/ids", 2)
    tokenizer, start = Tokenizer.from_file(path), 0
    for want, got in zip(sorted(rows, key=lambda r: r[0]), token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()):
        ids = np.array([*tokenizer.encode(want[1] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got) == (want[0], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_audit_names_exactly_the_damaged_records(spark, scratch):
    pages = spark.range(3000).selectExpr("id page_id", "concat('http://x/', id) url", "if(id % 9 = 0, null, repeat('y', id % 50)) html")
    records = archive_fixity.page_records(pages)
    # Deliberately corrupted copy: two records changed, the last one lost.
    damaged = records.where("position != 2999").selectExpr("archive", "position", "record_id", "if(position in (5, 2000), cast(replace(cast(record as string), 'y', 'z') as binary), record) record")
    found = {(r["record_id"], r["damage"]) for r in archive_fixity.audit(records, damaged).collect()}
    assert found == {("urn:page:5", "changed"), ("urn:page:2000", "changed"), ("urn:page:2999", "missing")}
    assert archive_fixity.audit(records, records).count() == 0
    with open(f"{scratch}/pages-0.warc", "wb") as f:
        f.writelines(bytes(r["record"]) for r in records.where("archive = 'pages-0.warc'").orderBy("position").collect())
    read = archive_fixity.read_warc(spark, scratch).collect()
    assert len(read) == 1024 and read[7]["record_id"] == "urn:page:7"


def test_audit_locates_lost_inserted_and_moved_records(spark):
    def replica(names, archive="x"):
        # Made up: the content tells the record apart, a trailing mark stands for damage.
        rows = [(archive, i, n.rstrip("!") or None, n.encode() * 3000, 1) for i, n in enumerate(names)]
        return spark.createDataFrame(rows, "archive string, position long, record_id string, record binary, node int")  # the last clashes with an internal name

    def damage(first, second):
        return sorted((r["archive"], r["record_id"], r["damage"]) for r in archive_fixity.audit(first, second).collect())

    names = [f"r{i:03}" for i in range(300)]
    shorter = names[:100] + names[101:]
    assert damage(replica(names), replica(shorter)) == [("x", "r100", "missing")]
    assert damage(replica(shorter), replica(names)) == [("x", "r100", "extra")]
    swapped = [*names[:10], "r011", "r010", *names[12:]]
    assert damage(replica(names), replica(swapped)) == [("x", r, "moved") for r in ("r010", "r011", "r012")]
    both = [*names[:5], "r005!", *names[6:200], *names[201:]]
    found = archive_fixity.audit(replica(names, None), replica(both, None)).orderBy("offset").collect()
    assert [tuple(r) for r in found] == [(None, 5 * 12000, "r005", "changed"), (None, 200 * 12000, "r200", "missing")]
    assert damage(replica([], "x"), replica(names[:2])) == [("x", "r000", "extra"), ("x", "r001", "extra")]
    assert damage(replica([]), replica([])) == []


def test_mix_meets_targets_and_repeats_within_bounds(docs, rows, empty):
    mix = source_mix.mix_sources(docs).collect()
    total, by = sum(len(words(r[1])) for r in rows), {}
    for r in rows:
        by[r[3]] = by.get(r[3], 0) + len(words(r[1]))
    order = sorted(by, key=lambda s: (s is None, s or ""))
    weight, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, set()
    while True:
        left = total - sum(3 * by[s] for s in full)
        target = {s: 3 * by[s] if s in full else left * weight[s] / sum(weight[x] for x in order if x not in full) for s in order}
        if not (over := {s for s in order if target[s] > 3 * by[s] + 1e-6}):
            break
        full |= over
    assert {round(r["target"], 6) for r in mix} == {round(t, 6) for t in target.values()}
    assert all(r["taken"] <= 3 * r["size"] for r in mix) and sum(r["taken"] for r in mix) <= total
    assert sorted(map(tuple, mix)) == sorted(map(tuple, source_mix.mix_sources(docs).collect()))
    assert source_mix.mix_sources(empty).count() == 0 and source_mix.mixed_documents(empty).columns == empty.columns


def test_sources_without_words_are_mixed_once(spark):
    texts = [(1, "one two three", "a"), (2, "four", "b"), (3, None, "c"), (4, "", "c"), (5, " \n", None)]
    mix = {r["doc_id"]: r for r in source_mix.mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()}
    assert sorted(mix) == [1, 2, 3, 4, 5] and [mix[i]["copies"] for i in (3, 4, 5)] == [1, 1, 1]
    assert mix[1]["taken"] == 3 and sum(r["taken"] for r in mix.values()) <= 4


def test_mix_takes_rows_one_by_one_whatever_their_id(spark):
    rows = [(None if i % 2 else 7, " ".join([f"w{i}"] * (5 + i)), "a" if i < 10 else "b") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = Counter(r["text"] for r in source_mix.mixed_documents(docs).collect())
    copies = sorted((r["size"], r["copies"]) for r in source_mix.mix_sources(docs).collect())
    assert copies == [(5 + i, mixed[t]) for i, (_, t, _) in enumerate(rows)]
    assert sum(mixed[t] * (5 + i) for i, (_, t, _) in enumerate(rows)) <= sum(5 + i for i in range(40)) and len({n for _, n in copies}) > 1


def test_rules_measure_and_bound_rejections(spark, docs, rows, empty):
    def repeated(w):
        seen, marked = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7)), set()
        for i in range(len(w) - 7):
            marked |= set(range(i, i + 8)) if seen[tuple(w[i : i + 8])] > 1 else set()
        return len(marked)

    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    got = sorted((r["doc_id"], r["n_words"], r["word_chars"], r["n_repeat_words"], r["kept"]) for r in quality_rules.apply_rules(docs, labels).collect())
    want = [(r[0], len(w := words(r[1])), sum(map(len, w)), repeated(w), len(w) >= 20 and 100 * repeated(w) <= 30 * len(w)) for r in rows]
    assert got == sorted(want)
    cases = [(k, n) for n in (50, 5000) for k in (0, 1, 9, 80)]
    chance = quality_rules.chance_of_so_few(quality_rules.F.col("k"), quality_rules.F.col("n"), 0.02)
    for r in spark.createDataFrame(cases, "k long, n long").withColumn("p", chance).collect():
        exact = sum(math.comb(r["n"], j) * 0.02**j * 0.98 ** (r["n"] - j) for j in range(r["k"] + 1)) if r["k"] <= 0.02 * r["n"] else 1
        assert r["p"] == pytest.approx(exact, rel=1e-8)
    assert quality_rules.apply_rules(empty, labels).count() == 0


def test_pieces_equal_those_of_merging(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = piece_encoding.encode_pieces(docs, path).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert len(found) == len(rows) and all(r["exact"] for r in found)
    assert [r["doc_id"] for r in found if list(r["ids"]) != model.encode(texts[r["doc_id"]])] == []


def test_classifier_ranks_held_out_documents(spark, empty):
    texts = [(i, prose(i, 60) if i % 2 else re.sub(r"\s", "*** ", prose(i, 60)), i % 2) for i in range(600)] + [(600, None, 1), (601, "", 0)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    found = {r["doc_id"]: r for r in quality_classifier.classify(docs, docs.select("doc_id", "quality")).collect()}
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all(found[i]["held_out"] for i in held) and sum(found[i]["predicted"] == i % 2 for i in held) > 0.98 * len(held)
    assert 0 <= found[600]["score"] <= 1 and found[600]["score"] == found[601]["score"]
    unlabelled = quality_classifier.classify(docs, docs.select("doc_id", "quality").limit(0)).first()
    assert unlabelled["score"] == 0.5 and quality_classifier.classify(empty, docs.select("doc_id", "quality")).count() == 0


def test_encoding_holds_each_word_once(monkeypatch):
    monkeypatch.setattr(piece_encoding, "KEPT_WORDS", 3)
    table = piece_encoding.PieceTable(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = {}
    first = table.encode(["warm water in every room"], known)[0]
    assert np.array_equal(table.encode(["warm water"], known)[0], first[: len(table.encode(["warm water"], {})[0])])
    assert set(known) == {" warm", " water"}  # words not met again are forgotten
    texts = ["warm water " * 1_000] * 200
    tracemalloc.start()
    ids = table.encode(texts, known)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [table.decode(x.tolist()) for x in ids] == texts
    assert peak < 30 * 2_000 * 200  # bytes for each of the words, where a string of its own would take over 50
