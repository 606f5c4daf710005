"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes.

Each text is encoded by both. The byte offsets where tokens of A and of B end are
two sorted lists, merged along their merge path: the path is cut into pieces of
equal length, a binary search on each cut's diagonal finds where its piece starts
in both lists, and all pieces advance together, one step at a time, so a text of
millions of tokens costs no more a token than a short one. A step that consumes
an end reports the pair of tokens that overlap before it; where both lists end a
token, a group closes. Closings are numbered over all pieces, which joins the
groups that a cut went through.

Pairs of token ids are then counted over all texts. How often a pair occurs is
looked up in two ways: pairs with at least a millionth of all links are at most
a million, so they are sent to every task; the rest, each rare, is joined.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobtide.llm.documents import read_table, tokenizer_file, written
from jobtide.llm.encoding import PUNCTUATION, SPACE, ChunkMemory

PIECE = 64  # steps of the merge path in one piece
TOKENS_AT_ONCE = 500_000
LINKS_AT_ONCE = 2_000_000
FREQUENT_PAIRS = 1 << 20  # most pairs that are sent to every task
# Neither kind of tokenizer has a token with white space after other characters (but for a carriage
# return after punctuation), nor one with punctuation after a letter or digit (but for "²."), so
# none reaches across these cuts.
CHUNKS = re.compile(f"[{SPACE}]*[^\\W_²]++(?![^{SPACE}{PUNCTUATION}])"
                    f"|[{SPACE}]*[^{SPACE}]+(?:\\r[{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
MAX_CHUNKS = 600_000


@lru_cache(maxsize=1)
def byte_level_lengths(path: str) -> np.ndarray:
    """Bytes of each id of a byte-level tokenizer file, whose vocabulary has one character for each byte."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    lengths = dict((i, len(token)) for token, i in model["model"]["vocab"].items())
    lengths.update((t["id"], len(t["content"].encode())) for t in model["added_tokens"])
    return np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)], np.int64)


@lru_cache(maxsize=1)
def piece_bytes(path: str) -> list[bytes]:
    """What each id of a sentencepiece model stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
            for p in map(model.id_to_piece, range(model.get_piece_size()))]


class PairEncoder:
    """Encodes texts, with a space in front, by a byte-level tokenizer and a sentencepiece model.

    Both cut a text into the same chunks; those seen before need not be encoded again.
    """

    def __init__(self, byte_level: str, pieces: str):
        self.byte_level = Tokenizer.from_file(byte_level)
        self.byte_level.encode_special_tokens = True  # their strings in a text are ordinary text
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.tokens = piece_bytes(pieces)
        self.chunks = ChunkMemory(lambda chunks: map(self._encode, chunks), MAX_CHUNKS)

    def _spells(self, ids: list[int], text: str) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text.encode()

    def _encode(self, chunk: str) -> tuple[bytes, bytes | None]:
        a = self.byte_level.encode(chunk, add_special_tokens=False).ids
        b = self.pieces.encode("\n" + chunk)[2:]  # the model puts a space first; the line break keeps it apart
        return struct.pack(f"<{len(a)}I", *a), struct.pack(f"<{len(b)}I", *b) if self._spells(b, chunk) else None

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The text's ids by both; None if those of the model stand for other bytes, or there are none."""
        if not text:
            return None
        a, b = zip(*self.chunks.values(CHUNKS.findall(" " + text)))
        if None in b:
            whole = self.pieces.encode(text)
            if not self._spells(whole, " " + text):
                return None
            b = [struct.pack(f"<{len(whole)}I", *whole)]
        return np.frombuffer(b"".join(a), "<u4"), np.frombuffer(b"".join(b), "<u4")


@lru_cache(maxsize=1)
def pair_encoder(byte_level: str, pieces: str) -> PairEncoder:
    """The encoder for two files, kept for later tasks of the same Python process."""
    return PairEncoder(byte_level, pieces)


@lru_cache(maxsize=1)
def token_names(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id in decimal with what follows it (comma, then bar, then semicolon), and the lengths of these."""
    names = np.array([f"{i}{sign}" for sign in ",|;" for i in range(size)], "S")
    return names, np.char.str_len(names)


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two increasing lists of token ends that have their last in common.

    For every step: the current token of a, that of b, and whether the step closes
    a group, which reports no pair. Of two equal ends that of a comes first.
    """
    steps = len(a) + len(b)
    cuts = np.arange(0, steps, piece)
    low, high = np.maximum(cuts - len(b), 0), np.minimum(cuts, len(a))
    beyond = np.iinfo(np.int64).max
    a, b = np.append(a, [beyond, -1]), np.append(b, beyond)  # a[-1] is what precedes the first end
    while (open_ := low < high).any():
        middle = (low + high) // 2
        right = open_ & (a[middle] <= b[np.maximum(cuts - 1 - middle, 0)])
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    i, j = low, cuts - low
    path = np.empty((3, piece, len(cuts)), np.int64)
    for step in range(piece):
        ends_a, ends_b = a[i], b[j]
        from_a = ends_a <= ends_b
        path[0, step], path[1, step], path[2, step] = i, j, ~from_a & (a[i - 1] == ends_b)
        i = np.minimum(i + from_a, len(a) - 2)
        j = np.minimum(j + ~from_a, len(b) - 1)
    i, j, closes = path.transpose(0, 2, 1).reshape(3, -1)[:, :steps]
    return i, j, closes.astype(bool)


def align(a_ids: list[np.ndarray], b_ids: list[np.ndarray], a_lengths: np.ndarray, b_lengths: np.ndarray):
    """For each text, given its ids: number of groups, overlapping pairs as one number each, groups as a string.

    All texts are merged as one, since both tokenizers end a token at the end of each.
    """
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    n_a, n_b = (np.cumsum(list(map(len, ids))) for ids in (a_ids, b_ids))
    i, j, closes = merge_ends(np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b]))
    linked = ~closes
    pairs = a[i[linked]].astype(np.uint64) * np.uint64(len(b_lengths)) + b[j[linked]]
    if len(a_lengths) * len(b_lengths) <= 1 << 32:
        pairs = pairs.astype(np.uint32)

    # Tokens in the order of the string: of each group those of a, then those of b.
    a_upto, b_upto = i[closes], j[closes] + 1
    a_before, b_before = np.append(0, a_upto[:-1]), np.append(0, b_upto[:-1])
    names = np.empty(len(a) + len(b), np.int64)
    size = max(len(a_lengths), len(b_lengths))
    names[np.arange(len(a)) + np.repeat(b_before, a_upto - a_before)] = a
    names[np.arange(len(b)) + np.repeat(a_upto, b_upto - b_before)] = b
    names[a_upto + b_before - 1] += size
    names[a_upto + b_upto - 1] += 2 * size
    words, lengths = token_names(size)
    text = words[names].view(np.uint8)
    text = text[text != 0].tobytes().decode()
    characters = np.append(0, np.cumsum(lengths[names]))[np.append(0, n_a + n_b)].tolist()

    groups = np.searchsorted(a_upto, n_a, side="right")
    n_groups = np.diff(groups, prepend=0)
    links = np.append(0, n_a + n_b - groups).tolist()
    for k, count in enumerate(n_groups.tolist()):
        yield count, pairs[links[k]:links[k + 1]].tobytes(), text[characters[k]:characters[k + 1] - 1]


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``row, doc_id, n_a, n_b, n_groups, n_links, links, groups`` of every document.

    ``byte_level`` (A) and ``pieces`` (B) are tokenizer files. A group is written as
    its A ids, a bar and its B ids; groups are separated by semicolons. ``links`` has
    the overlapping pairs, each as A id times the size of B plus B id. Null and empty
    texts, and those that B cannot spell, have no tokens: zeros and an empty string.
    Repeated rows stay, each under a ``row`` number of its own; other columns are ignored.
    """
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                        ("links", pa.binary()), ("groups", pa.string())])

    def aligned(batches):
        encoder = pair_encoder(byte_level, pieces)
        a_lengths, b_lengths = byte_level_lengths(byte_level), np.array(list(map(len, piece_bytes(pieces))))
        rows, a_ids, b_ids, held = [], [], [], 0

        def table():
            found = align(a_ids, b_ids, a_lengths, b_lengths) if a_ids else iter(())
            each = iter(zip(map(len, a_ids), map(len, b_ids), found))
            made = []
            for row, doc_id, has_tokens in rows:
                n_a, n_b, (n, links, groups) = next(each) if has_tokens else (0, 0, (0, b"", ""))
                made.append((row, doc_id, n_a, n_b, n, n_a + n_b - n, links, groups))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)

        for batch in batches:
            for row, doc_id, text in zip(*(batch[c] for c in ("row", "doc_id", "text"))):
                ids = encoder.encode(text.as_py())
                rows.append((row.as_py(), doc_id.as_py(), ids is not None))
                if ids is not None:
                    a_ids.append(ids[0])
                    b_ids.append(ids[1])
                    held += len(ids[0])
                if held >= TOKENS_AT_ONCE or len(rows) >= 10_000:
                    yield table()
                    rows, a_ids, b_ids, held = [], [], [], 0
        if rows:
            yield table()

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    return numbered.mapInArrow(aligned, "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                        "links binary, groups string")


def _links(batches):
    """Batches of bounded size with all pairs of their rows, and how many each row has."""
    for batch in batches:
        upto = np.append(0, np.cumsum(batch["n_links"].to_numpy()))
        first = 0
        while first < batch.num_rows:
            after = max(first + 1, int(np.searchsorted(upto, upto[first] + LINKS_AT_ONCE, side="right")) - 1)
            rows = batch.slice(first, after - first)
            data, n = b"".join(x.as_py() for x in rows["links"]), int(upto[after] - upto[first])
            yield rows, np.frombuffer(data, "<u8" if len(data) == 8 * n else "<u4"), upto[first:after + 1] - upto[first]
            first = after


def count_pairs(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """``pair, n, best``: the links of each pair of ids, and whether no other pair of its B id has more.

    Links are counted within each batch first, so a pair found everywhere costs a row a batch.
    """

    def counted(batches):
        for _, links, _ in _links(batches):
            pairs, n = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    counts = written(aligned.select("n_links", "links").mapInArrow(counted, "pair bigint, n bigint")
                     .groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    piece = F.col("pair") % n_pieces
    most = counts.groupBy(piece.alias("piece")).agg(F.max("n").alias("most"))  # at most one row for each id of B
    return counts.join(F.broadcast(most), piece == F.col("piece")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``n_best`` and ``count_sum`` added to aligned documents; ``links`` is left out.

    ``n_best`` counts the links whose pair is its B id's most frequent one, ``count_sum``
    adds up how often the pairs of all links occur. At most ``frequent`` pairs go to every task.
    """
    spark = aligned.sparkSession
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.where(F.col("n") * frequent >= total).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))
    kept = [c for c in aligned.columns if c != "links"]

    def scored(batches):
        pairs, n, best = (np.append(c, 0) for c in known.value)
        for batch, links, upto in _links(batches):
            links = links.astype(np.int64)
            at = np.searchsorted(pairs[:-1], links)
            found = (pairs[at] == links) & (at < len(pairs) - 1)
            sums = [np.append(0, np.cumsum(np.where(found, c[at], 0)))[upto] for c in (best, n)]
            rare = np.append(0, np.cumsum(~found))[upto]
            lists = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(links[~found]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *(pa.array(np.diff(s)) for s in sums), lists],
                                             [*kept, "n_best", "count_sum", "rare"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept)
    rows = written(aligned.mapInArrow(scored, f"{fields}, n_best bigint, count_sum bigint, rare array<bigint>"), "scored-links")
    others = (rows.select("row", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("row")
              .agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more")))
    return rows.join(others, "row", "left").select(
        *kept, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on every document, with a digest of the groups."""
    pieces = tokenizer_file("piece_bpe_32k.model")
    aligned = align_documents(read_table(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment", compression="zstd")
    counts = written(count_pairs(stored, len(piece_bytes(pieces))), "pair-counts")
    return score_links(stored, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
