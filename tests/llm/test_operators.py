"""Training-text operators against plain versions of themselves, on small made-up texts.

The personal data, card numbers included, is invented for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobtide.llm import (byte_bpe, language_id, minhash, packing, pii, quality_classifier, quality_rules, simhash,
                         token_counts, token_files)
from jobtide.llm.documents import stored_tables, tokenizer_file
from jobtide.llm.encoding import TextEncoder
from jobtide.session import scratch_path

rnd = random.Random(7)
WORDS = ["the", "chef", "cooks", "über", "Straße", "niño", "12,5", "it's", "###", "中文", "áb", "$5"]


def sentence(n):
    return "".join(rnd.choice(WORDS) + rnd.choice([" ", " ", " ", "\n", "  ", "\t", " \n "]) for _ in range(n))


TEXTS = [None, "", " ", "one", "  two \n\n words ", "x" * 3000, " " * 500 + "y", "\x1c\x85 a", *(sentence(n) for n in (3, 40, 400, 3000))]
TEXTS += [TEXTS[-1], TEXTS[-2] + " changed"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en" if i % 2 else None, None if i == 3 else "web", "clash", 1, 2.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[4], (None, "no id", None, None, None, None, None)],
                                 "doc_id bigint, text string, lang string, source string, ids string, n_words int, score double")


def by_id(rows):
    return {r.doc_id: r for r in rows.collect()}


def test_token_files_round_trip_and_single_reads(spark, docs):
    path, folder = tokenizer_file("word_bpe_49k.json"), scratch_path(spark, "tokens")
    token_files.write_token_files(docs, folder, path, end_id=2)
    rows = token_files.read_token_files(spark, folder).collect()
    plain, start = Tokenizer.from_file(path), 0
    assert len(rows) == docs.count()
    for r in sorted(rows, key=lambda r: r.start):
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id // 3] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids + [2]
        assert r.start == start
        start += len(r.ids) // 4
    some = token_files.read_token_files(spark, folder, [9, 30]).collect()
    assert {(r.doc_id, r.start, r.ids) for r in some} == {(r.doc_id, r.start, r.ids) for r in rows if r.doc_id in (9, 30)}


def test_encoder_equals_the_library_on_odd_characters():
    odd = random.Random(8)
    parts = ["YENİ EVİ.", "İ.Ö.", "İ", "i̇", ".", ",", "'", "ß", "ǅ", "a", "B7", " ", "\n", "½", "①", "́", "中", "🙂", "_", "-"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain, encoder = Tokenizer.from_file(tokenizer_file(name)), TextEncoder(tokenizer_file(name))
        for text in parts + ["".join(odd.choice(parts) for _ in range(odd.randint(2, 9))) for _ in range(3000)]:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_damaged_frame_is_noticed(tmp_path):
    import pyarrow as pa
    with open(tmp_path / "f.zst", "wb") as out:
        token_files.write_frames(out, [(1, b"abcd" * 50), (2, b"efgh")])
    data = bytearray((tmp_path / "f.zst").read_bytes())
    assert [x[0] for x in token_files.read_frames(pa.BufferReader(bytes(data)))] == [1, 2]
    index = data.index(b"efgh")
    data[index] ^= 1
    with pytest.raises(ValueError):
        list(token_files.read_frames(pa.BufferReader(bytes(data)), {2}))


def test_byte_bpe_equals_public_library_and_decodes(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.ByteBpe(path).ranks, special_tokens={})
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect():
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id // 3] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert r.decoded.decode() == text


def test_packing_holds_every_id_once(docs):
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer_file("byte_bpe_50k.json"),
                                    capacity=128, fragment=32, block_windows=8, spare=32).collect()
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == 3 * i), key=lambda p: p.start)
        ids = b"".join(p.ids for p in own)
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [0]
    for number in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset):
            assert p.offset == at
            at += len(p.ids) // 4
        assert at <= 128


def test_differencing_balances_and_adds_windows():
    sizes = [rnd.randint(1, 60) for _ in range(200)]
    sums = [sum(sizes[k] for k in w) for w in packing.difference(sizes, 10)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) <= 2
    assert len(packing.deal([60, 60, 60], 100)) == 3
    assert packing.deal([], 100) == []


def test_fingerprint_likeness_follows_common_runs(docs, spark):
    rows = by_id(docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", minhash.fingerprint(F.col("text")).alias("fp")))
    assert rows[0].fp == rows[3].fp == rows[6].fp != rows[9].fp
    assert rows[33].fp == rows[36].fp

    def runs(text):
        w = re.split(r"[\x20\t-\r]+", text.strip(" \t\n"))
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    long = [" ".join(str(rnd.random()) for _ in range(600)) for _ in range(2)]
    mixed = long[0][:len(long[0]) // 2] + long[1][len(long[1]) // 2:]
    pair = spark.createDataFrame([(long[0], mixed)], "a string, b string")
    near = pair.select(minhash.likeness(minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b")))).first()[0]
    exact = len(runs(long[0]) & runs(mixed)) / len(runs(long[0]) | runs(mixed))
    assert abs(near - exact) < 0.2


def test_next_document_over_gaps_and_blocks(spark):
    ids = [5, 6, 511, 512, 5_000_000, 9_000_000_000, -3]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id bigint, text string")
    after = {r.doc_id: r.next_text for r in minhash.with_next_document(docs, ["text"]).collect()}
    falling = sorted(ids, reverse=True)
    assert after == {i: f"t{falling[(k + 1) % len(ids)]}" for k, i in enumerate(falling)}


def test_quality_counts_equal_plain_counts(spark):
    texts = ["a b c d a b c x", "a a a a a", "x\nx\n \nx\ny #|", None, "", *(t for t in TEXTS if t)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    for r in quality_rules.with_counts(rows).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rules_reject_junk_and_keep_clean_text(spark):
    vocabulary = ["".join(rnd.choice("etaoinshrdlu") for _ in range(rnd.randint(2, 9))) for _ in range(3000)]
    clean = [" ".join(rnd.choices(vocabulary, k=rnd.randint(60, 400))) for _ in range(120)]
    junk = ["### ".join(rnd.choices(vocabulary, k=200)) for _ in range(12)] + [clean[0].upper()]
    rows = [(i, t, "en", None, "kept") for i, t in enumerate(clean + junk)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, n_words string")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()}
    assert kept <= set(range(120)) and len(kept) >= 118


def test_junk_is_rejected_in_small_groups_too(spark):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(2, 9))) for _ in range(3000)]
    rows = []
    for size, junk in [(1, 1), (2, 1), (3, 2), (6, 2), (12, 5)] + [(4, 0)] * 40:
        for k in range(size):
            text = ("### " if k < junk else " ").join(draw.choices(vocabulary, k=200))
            rows.append((k < junk, text, "en", f"source of {size}, {len(rows) - k}"))
    docs = spark.createDataFrame(rows, "junk boolean, text string, lang string, source string")
    kept = [r.junk for r in quality_rules.keep_good_documents(docs).collect()]
    assert not any(kept) and len(kept) >= sum(not r[0] for r in rows) - 2


def test_classifier_learns_from_positives_and_mixture():
    draw = np.random.default_rng(1)
    good, bad = draw.normal(1, 1, (4000, 2)), draw.normal(-2, 1, (1000, 2))
    unlabelled = np.vstack([good[2000:], bad[:500]])
    scale = unlabelled.mean(0), unlabelled.std(0)
    model = quality_classifier.fit_positive_unlabelled((good[:2000], np.ones(2000)), (unlabelled, np.ones(2500)), 0.8, *scale)
    z = (np.vstack([good, bad]) - model.centre) / model.spread @ model.weights + model.bias
    assert ((z > 0) == (np.arange(5000) < 4000)).mean() > 0.95
    assert quality_classifier.fit_positive_unlabelled((np.zeros((0, 2)), np.zeros(0)), (good, np.ones(4000)), 0.8, *scale).weights.tolist() == [0, 0]


def test_personal_data_is_found_and_masked(spark):
    text = "é mail me.x@a-b.example.org, call +1 (017) 555-7713 from 10.0.255.1 not 10.0.256.1; 4111 1111 1111 1111"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x"), (4, "a@b no 12345", "x")], "doc_id int, text string, _at string")
    found = {r.doc_id: r.c for r in docs.select("doc_id", pii.candidates(F.col("text")).alias("c")).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in found[1] if s.sure] == [
        ("email", "me.x@a-b.example.org"), ("ip", "10.0.255.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert found[2] == found[3] == found[4] == []
    masked = {r.doc_id: r.text for r in pii.mask_documents(docs).collect()}
    assert masked[1].startswith("é mail [EMAIL], call [PHONE] from [IP] not ") and masked[1].endswith("; [CARD]")
    assert masked[2] is None and masked[3] == "" and masked[4] == "a@b no 12345"


def test_phone_numbers_without_plus_and_disguised_addresses_are_masked(spark):
    texts = {"office (415) 555-0134.": "office [PHONE].", "Call 415-555-0134 now": "Call [PHONE] now",  # made up for the test
             "ask jo.doe [at] example (dot) org": "ask [EMAIL]", "an info@bücher.example": "an [EMAIL]", "a (at) b": "a (at) b"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text for r in pii.mask_documents(docs).collect()} == set(texts.values())


def test_trees_decide_on_what_rules_leave_open(spark):
    def number():
        return f"{rnd.randint(200, 999)}-555-{rnd.randint(0, 9999):04}"  # made up for the test

    rows = []
    for i in range(150):
        person, a, b, c = f"jo{i}", number(), number(), number()
        rows += [(f"please call {a} today", "please call [PHONE] today"), (f"see order {b} today", None),
                 (f"reach +1 {c} today", "reach [PHONE] today"), (f"ask {person} [at] example [dot] org", "ask [EMAIL]"),
                 (f"room{i} [at] 3.{i}", None), (f"write {person}@example.org", "write [EMAIL]")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id int, text string")
    found = {r.doc_id: r.text for r in pii.mask_documents(docs).collect()}
    assert [(text, found[i]) for i, (text, wanted) in enumerate(rows) if found[i] != (wanted or text)] == []


def test_every_example_of_personal_data_is_learned_from(spark):
    """Sixty thousand made-up numbers: their weights add up to all of them."""
    number = F.format_string("call +1 415 555 %05d and 10.0.%d.1", F.col("id"), F.col("id") % 400)
    found = spark.range(30_000).select(pii.candidates(number).alias("candidates"))
    with stored_tables() as stored:
        pii.CandidateModel(found)
    examples = found.select(F.explode("candidates").alias("c")).where("c.label is not null").count()
    learned = spark.read.parquet(stored[0])
    assert examples >= 60_000 and learned.agg(F.sum("n")).first()[0] == examples
    assert learned.count() < 1000


def plain_finds(text):
    """Spans that meet the strict rules, by the same rules as loops over plain patterns."""
    def digits(match):
        return [int(c) for c in match if c in "0123456789"]

    def luhn(d):
        return sum(sum(divmod(2 * x, 10)) if i % 2 else x for i, x in enumerate(reversed(d))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return sorted((kind, m.start(), m.end()) for kind, (pattern, holds) in rules.items()
                  for m in re.finditer(pattern, text) if holds(m[0]))


def test_strict_rules_equal_plain_patterns_on_random_texts(spark):
    draw = random.Random(11)
    parts = [*"0123456789" * 2, *"..--  @@++()%_", "a", "Z", "é", "😀", "\n", "10.0.0.1", "4111 1111 1111 1111", "x@y.z", "+1 415 555 0134"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").select("doc_id", pii.candidates(F.col("text")).alias("c"))
    for r in rows.collect():
        assert sorted({(s.kind, s.start, s.end) for s in r.c if s.sure}) == plain_finds(texts[r.doc_id]), texts[r.doc_id]


def test_languages_are_told_apart(spark):
    known = {"en": "the cat and this dog with that house", "de": "die katze und der hund mit dem haus"}
    rows = [(i, " ".join(rnd.choices(known[lang].split(), k=12)), lang) for i in range(40) for lang in known]
    model = language_id.fit_languages(spark.createDataFrame(rows + [(1, None, "en"), (2, "x", None)], "doc_id int, text string, lang string"))
    docs = spark.createDataFrame([(1, "the dog"), (2, "der hund"), (3, None), (4, "12 ! ½ ①"), (5, "hundekatze")], "doc_id int, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.label_languages(docs, model).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "de"}


def test_rare_languages_are_learned_beside_many_copies(spark):
    english = "the cat and this dog with that house".split()
    # The hash of this text is low, so a sample by hash meets the copies early.
    copies = spark.range(30_000).select(F.lit("the same old text 77").alias("text"), F.lit("en").alias("lang"))
    rows = [(" ".join(rnd.choices(english, k=12)), "en") for _ in range(300)]
    rows += [(f"kissa ja koira talossa {w}", "fi") for w in ("tänään", "huomenna", "eilen")]
    model = language_id.fit_languages(copies.union(spark.createDataFrame(rows, "text string, lang string")))
    assert model.languages == ["en", "fi"]
    assert [model.predict(t)[0] for t in ("koira ja kissa", "this house", "the old dog")] == ["fi", "en", "en"]


def test_every_labelled_text_is_counted(spark):
    """Made-up texts: the word and n-gram frequencies are those of all 6,000 texts, counted plainly."""
    words = "the cat and this dog with that house".split()
    texts = [" ".join(rnd.choices(words, k=12)) for _ in range(6000)]
    model = language_id.fit_languages(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"))
    said = " ".join(texts).split()
    for n, table in enumerate(model.tables):
        counts = Counter(part for w in said for part in (language_id.ngrams(w, n) if n else [w]))
        total = sum(counts.values()) + 1
        assert {p: round(float(s[0]), 9) for p, s in table.items()} == \
            {p: round(float(np.log(c / total + 0.5 / total)), 9) for p, c in counts.items()}


def test_unlabelled_texts_are_kept(spark):
    rows = [(1, "the dog", None), (2, "собака", None), (3, None, None), (4, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert {r.doc_id for r in language_id.keep_known_languages(docs).collect()} == {1, 2}


def test_only_texts_are_sent_to_the_language_model(spark, capsys):
    """Whole documents in every batch, texts twice, took most of a worker's memory."""
    model = language_id.LanguageModel(["en"], [{"dog": np.zeros(1)}, *({} for _ in range(language_id.LONGEST_NGRAM))])
    docs = spark.createDataFrame([(1, "the dog", None), (2, "12", "en")], "doc_id int, text string, lang string")
    kept = language_id.keep_known_languages(docs, model)
    assert [tuple(r) for r in kept.collect()] == [(1, "the dog", "en")]
    kept.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" not in plan and plan.count("ArrowEvalPython") == 1
    assert re.search(r"ArrowEvalPython \[label\(text#\d+\)", plan)


def test_section_counts_add_up_and_follow_the_rule(docs):
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = token_counts.count_section_tokens(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer_file("byte_bpe_50k.json")).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == 3 * i), key=lambda r: r.section)
        starts = [a for a, _ in plain.encode(text or "", add_special_tokens=False).offsets]
        assert [r.n_tokens for r in own] == [sum(r.start <= a < r.end for a in starts) for r in own]
        assert sum(r.n_tokens for r in own) == len(starts) == own[0].doc_tokens


def test_golay_keys_never_miss_four_bits():
    draw = np.random.default_rng(3)
    a = draw.integers(-2**63, 2**63 - 1, 500)
    b = a.copy()
    for i in range(500):
        for bit in draw.choice(64, draw.integers(0, 5), replace=False):
            b[i] ^= np.uint64(1 << int(bit)).astype(np.int64)
    keys = simhash.GolayKeys()
    sets = [[set() for _ in a] for _ in range(2)]
    for group, values in zip(sets, (a, b)):
        for key, owner in zip(*(x.tolist() for x in keys(values))):
            group[owner].add(key)
    assert all(x & y for x, y in zip(*sets))


def test_near_duplicates_equal_brute_force(spark):
    base = [" ".join(str(rnd.randint(0, 10**6)) for _ in range(150)) for _ in range(30)]
    texts = base + [t.replace("7", "8", k) for t in base[:12] for k in range(1, 14)] + [None, "", "A b", "a B"]

    def mark(text):
        w = (text or "").lower().split()
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    marks = [mark(t) for t in texts]
    group = list(range(len(texts)))
    for _ in range(len(texts)):
        new = [min(group[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 4) for i in range(len(texts))]
        if new == group:
            break
        group = new
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = by_id(simhash.near_duplicates(docs))
    assert [rows[i].fingerprint & (2**64 - 1) for i in range(len(texts))] == marks
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert simhash.keep_one_of_each(docs).count() == len(set(group))


def test_large_group_is_connected_by_few_links():
    marks = np.sort(np.array([1 << a | 1 << b for a in range(40) for b in range(a)], np.int64))
    links = simhash.links_in_groups(np.zeros(len(marks), np.int64), marks)
    assert links.shape[1] == len(marks) - 1


def test_operators_take_empty_tables(spark, docs):
    none = docs.where("false")
    assert simhash.near_duplicates(none).count() == 0
    assert quality_rules.keep_good_documents(none).count() == 0
    assert pii.mask_documents(none).count() == 0
    assert language_id.keep_known_languages(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert minhash.with_next_document(none.select("doc_id", "text"), ["text"]).count() == 0
    folder = scratch_path(spark, "none")
    token_files.write_token_files(none, folder, tokenizer_file("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_next_document_of_sparse_ids(spark):
    draw = random.Random(10)
    ids = [draw.randrange(-2**61, 2**62) for _ in range(300)] + list(range(50)) + [None]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id bigint, text string").repartition(3)
    falling = sorted(ids, key=lambda i: -2**62 if i is None else i, reverse=True)
    found = minhash.with_next_document(docs, ["text"], {"size": F.length("text")}).collect()
    assert {r.doc_id: (r.next_text, r.next_size) for r in found} == {
        a: (f"text {b}", len(f"text {b}")) for a, b in zip(falling, [*falling[1:], falling[0]])}


def test_quality_is_learned_from_every_document(spark):
    """Made-up counts: bad texts repeat their words. Finer groups, down to single documents, learn the same."""
    draw = random.Random(9)
    rows = [(i, n := draw.randint(50, 900), 5 * n + draw.randint(0, n), draw.randint(0, 3), 0, (n * draw.randint(50, 90) // 100) if i % 4 == 0 else 0, n // 9)
            for i in range(2000)]
    counted = spark.createDataFrame(rows, "doc_id int, n_words int, word_chars int, n_symbols int, n_dup_lines int, n_repeat_words int, capitals int")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 2000, 3)] + [(None, 1), (5, None)], "doc_id int, quality int")
    assert quality_classifier.grouped(counted)[1].sum() == 2000
    scores = []
    for cells in (quality_classifier.CELLS, 100_000):
        model = quality_classifier.fit_quality(counted, labels, cells)
        found = by_id(counted.select("doc_id", model.score(quality_classifier.inputs()).alias("score")))
        assert sum((found[i].score >= 0.7) == (i % 4 > 0) for i in range(2000)) > 1950
        scores.append([found[i].score for i in range(2000)])
    assert np.abs(np.subtract(*scores)).mean() < 0.03
    nothing = quality_classifier.fit_quality(counted.limit(0), labels)
    assert counted.select(nothing.score(quality_classifier.inputs()).alias("s")).distinct().count() == 1


def test_stages_leave_all_columns_as_they_are(spark, small_dir):
    import corpus_pipeline
    names = ["scale", "m0", "_words", "_lines", "_language", "_spans", "_key", "key", "document", "n_words", "lang_pred", "lang_key", "spans", "a.b"]
    given = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns({f"`{n}`" if "." not in n else n: F.concat(F.lit(n), "doc_id") for n in names})
    given = given.withColumnsRenamed({f"`{n}`": n for n in names})
    docs = given
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == given.columns
        assert stage(spark, given.limit(0), small_dir).count() == 0
    rows = docs.collect()
    assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_pipeline_keeps_columns_until_packing(spark, small_dir):
    import corpus_pipeline
    with stored_tables() as outer:
        packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() > 0 and "sequence_id" in packed.columns and outer == []
    left = [name for name in os.listdir(os.path.join(spark.sparkContext.getCheckpointDir()[5:], "jobtide")) if name.startswith("corpus-")]
    assert [name.rpartition("-")[0] for name in left] == ["corpus-packing"]  # earlier stages' tables are gone


def test_last_stage_keeps_token_ids(spark, docs):
    import corpus_pipeline
    one = docs.where("doc_id = 12")
    pieces = corpus_pipeline.packed(spark, one.dropDuplicates(["doc_id"]), "").collect()
    ids = b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start))
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert np.frombuffer(ids, "<u4").tolist() == plain.encode(TEXTS[4], add_special_tokens=False).ids + [0]
