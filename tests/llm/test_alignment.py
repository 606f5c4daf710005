"""Token alignment against the public tokenizers and a plain merge, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from jobtide.llm import alignment
from jobtide.llm.documents import tokenizer_file

PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTES = {chr(b): b for b in PRINTABLE} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
PARTS = ["The", " chef", "cooks", "²", ".", "\r\n", "\n", "  ", " ", "\t", "über", "中文", "();\r", "'s", "12,5", "<s>", "<|endoftext|>", "🙂", "　", "\x85"]


@pytest.fixture(scope="module")
def plain():
    """Token ids and their bytes by both public libraries, from whole texts."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))

    def piece(i):
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    def encode(text):
        if not text:
            return [], []
        tokens = [(i, bytes(BYTES[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        pieces = [(i, piece(i)) for i in b.encode(text)]
        whole = (" " + text).encode()
        alike = b"".join(t for _, t in tokens) == b"".join(p for _, p in pieces) == whole
        return (tokens, pieces) if alike else ([], [])

    return encode


def groups_and_links(tokens, pieces):
    """Groups as a string and the overlapping pairs, from the sets of byte offsets."""
    ends = [list(accumulate(len(t) for _, t in side)) for side in (tokens, pieces)]
    common = sorted(set(ends[0]) & set(ends[1]))
    inside = lambda side, low, high: ",".join(str(i) for (i, _), e in zip((tokens, pieces)[side], ends[side]) if low < e <= high)
    groups = ";".join(inside(0, low, high) + "|" + inside(1, low, high) for low, high in zip([0, *common], common))
    links = [(a, b) for (a, ta), ea in zip(tokens, ends[0]) for (b, tb), eb in zip(pieces, ends[1]) if max(ea - len(ta), eb - len(tb)) < min(ea, eb)]
    return groups, links


def test_merge_path_reports_every_overlap():
    rnd = np.random.default_rng(5)
    for size in (1, 2, 7, 63, 64, 65, 1000):
        a, b = (np.unique(np.append(rnd.integers(1, 3 * size, size), 3 * size)) for _ in range(2))
        for piece in (1, 3, 64):
            i, j, closes = alignment.merge_ends(a, b, piece)
            assert sorted(zip(i[~closes], j[~closes])) == sorted(
                {(int(np.searchsorted(a, e)), int(np.searchsorted(b, e))) for e in np.union1d(a, b)})
            assert a[i[closes] - 1].tolist() == np.intersect1d(a, b).tolist()


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 40])
def test_alignment_and_scores_equal_plain_versions(spark, plain, frequent):
    rnd = random.Random(6)
    texts = [None, "", " ", "a", "▁x", "x\x00y", *("".join(rnd.choice(PARTS) for _ in range(n)) for n in [1, 2, 3, 5, 9] * 8 + [300])]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1), (None, "none", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_a int")
    pieces = tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), pieces).cache()
    scored = alignment.score_links(aligned, alignment.count_pairs(aligned, len(alignment.piece_bytes(pieces))), frequent).collect()

    plainly = [(doc_id, *map(len, plain(text)), *groups_and_links(*plain(text))) for doc_id, text, _ in rows]
    counts = Counter(link for row in plainly for link in row[4])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = Counter((doc_id, n_a, n_b, groups.count("|"), len(links), groups, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
                   for doc_id, n_a, n_b, groups, links in plainly)
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in scored) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    aligned = alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert alignment.score_links(aligned, alignment.count_pairs(aligned, 32_000)).count() == 0
