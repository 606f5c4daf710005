"""Byte-level BPE encoding and decoding from a file of ranked byte strings.

A text is split by the vocabulary's pattern, and each match is merged alone:
always the pair of neighbouring tokens whose joined bytes have the lowest rank,
the leftmost of equals. A segment tree over the byte positions holds these
ranks, so finding the pair takes one look at the root, and a merge changes three
leaves and the nodes above them: n bytes take O(n log n) steps, also in one
very long run of letters or spaces.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.documents import read_table, tokenizer_file
from jobtide.llm.encoding import ChunkMemory, chunks_of, id_and_text, in_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = 1 << 62


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece of text after all merges."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    following, previous = list(range(1, n + 2)), list(range(-1, n))
    rank_of = ranks.get

    def pair_at(i: int) -> int:
        """Rank of the token at i joined with the next one, then i, as one number."""
        j = following[i]
        rank = rank_of(piece[i:following[j]]) if j < n else None
        return NO_PAIR if rank is None else rank * n + i

    leaves = 1 << (n - 1).bit_length()
    level = [NO_PAIR if (rank := rank_of(piece[i:i + 2])) is None else rank * n + i for i in range(n - 1)]
    level += [NO_PAIR] * (leaves - n + 1)
    levels = [level]
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        levels.append(level)
    tree = [NO_PAIR, *chain.from_iterable(reversed(levels))]  # node k has the children 2k and 2k + 1

    while (lowest := tree[1]) != NO_PAIR:
        i = lowest % n
        gone = following[i]
        following[i] = after = following[gone]
        previous[after] = i
        changed = [(gone, NO_PAIR), (i, pair_at(i))]
        if i:
            changed.append((previous[i], pair_at(previous[i])))
        for leaf, value in changed:
            node = leaves + leaf
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:following[i]]])
        i = following[i]
    return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary file (base64 bytes and rank on each line)."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pattern = regex.compile(pattern)
        self.chunks = ChunkMemory(lambda chunks: map(self._split, chunks))

    def _split(self, chunk: str) -> bytes:
        ids = [i for piece in self.pattern.findall(chunk) for i in merge_bytes(piece.encode(), self.ranks)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; no special tokens."""
        return b"".join(self.chunks.values(chunks_of(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder for a vocabulary file, kept for later tasks of the same Python process."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (binary) of every document's whole text.

    A null or empty text has no ids. Repeated rows stay; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def encode(batches):
        bpe = byte_bpe(vocabulary)
        yield from in_batches(((i, bpe.encode(text)) for i, text in id_and_text(batches)), schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the bytes they stand for) of encoded documents."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])

    def decode(batches):
        bpe = byte_bpe(vocabulary)
        rows = ((row["doc_id"], row["ids"], bpe.decode(row["ids"])) for b in batches for row in b.to_pylist())
        yield from in_batches(rows, schema)

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, decoded binary")


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, decode the ids again and digest both."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, tables_dir), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
