"""Packing documents into training sequences by multiway number partitioning.

Every document's ids, ended by a separator id, are cut into full sequences and
a rest. Rests are cut into fragments and gathered in blocks that fill a fixed
number of sequences almost exactly (the last document of a block is cut, its
remainder opens the next block). Within a block the Karmarkar-Karp differencing
method deals the fragments into near-equal windows: it keeps merging the two
partial partitions that are most out of balance so that the fullest windows of
one meet the emptiest of the other. Whenever a window would exceed the capacity,
the block is dealt again into one window more.

Blocks are formed inside each task as rows stream by, so nothing is shuffled and
a task holds one block and one document at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.documents import read_table, tokenizer_file
from jobtide.llm.encoding import id_and_text, in_batches, text_encoder

SEQUENCE_BITS = 36  # sequences that one task may number
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Indices of ``sizes`` dealt into so many windows of near-equal sums (Karmarkar-Karp)."""
    # A partial partition: its imbalance, then its windows from empty to full as (sum, indices).
    heap = [(-size, k, [(0, [])] * (windows - 1) + [(size, [k])]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        merged = sorted(((x + y, i + j) for (x, i), (y, j) in zip(a, reversed(b))), key=lambda w: w[0])
        least = merged[0][0]
        merged = [(total - least, members) for total, members in merged]
        heapq.heappush(heap, (-merged[-1][0], order, merged))
        order += 1
    return [members for _, members in heap[0][2]] if heap else []


def deal(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows of differencing that all keep within the capacity."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = difference(sizes, windows)
        if all(sum(sizes[k] for k in window) <= capacity for window in dealt):
            return [window for window in dealt if window]
        windows += 1


def pack(documents: Iterator[tuple[int | None, bytes]], capacity: int, fragment: int,
         block_windows: int, spare: int) -> Iterator[tuple]:
    """Pieces (doc_id, start, doc_tokens, sequence, offset, ids) of (doc_id, ids) pairs."""
    target = block_windows * capacity - spare
    sequence, held, total = 0, [], 0

    def close():
        nonlocal sequence, held, total
        for window in deal([len(piece[3]) // 4 for piece in held], capacity):
            offset = 0
            for k in sorted(window):
                doc_id, start, n, ids = held[k]
                yield doc_id, start, n, sequence, offset, ids
                offset += len(ids) // 4
            sequence += 1
        held, total = [], 0

    for doc_id, ids in documents:
        n = len(ids) // 4
        start = 0
        while n - start >= capacity:
            yield doc_id, start, n, sequence, 0, ids[4 * start:4 * (start + capacity)]
            start, sequence = start + capacity, sequence + 1
        parts = -(-(n - start) // fragment)
        for k in range(parts, 0, -1):  # equal parts, so that no sliver is left
            end = start + (n - start) // k
            while start < end:
                cut = min(end, start + target - total)
                held.append((doc_id, start, n, ids[4 * start:4 * cut]))
                total += cut - start
                start = cut
                if total == target:
                    yield from close()
    yield from close()


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, separator: int = 0,
                   fragment: int = 256, block_windows: int = 32, spare: int = 256) -> DataFrame:
    """One row per piece: ``doc_id, start, doc_tokens, sequence_id, offset, ids``.

    ``start`` counts the document's ids before the piece and ``doc_tokens`` all of
    them with the separator; ``offset`` is the piece's place in its sequence, where
    pieces follow each other without gaps. A null text counts as empty and still
    has its separator. Repeated rows are packed each; other columns are ignored.
    """

    def packed(batches):
        encoder, end = text_encoder(tokenizer), np.array([separator], "<u4").tobytes()
        first = TaskContext.get().partitionId() << SEQUENCE_BITS
        documents = ((doc_id, encoder.encode(text) + end) for doc_id, text in id_and_text(batches))
        pieces = pack(documents, capacity, fragment, block_windows, spare)
        yield from in_batches(((d, s, n, first + q, o, ids) for d, s, n, q, o, ids in pieces), PIECES)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        packed, "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")


def pack_sequences(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of 1024 ids: each piece with its ids, their number and their digest."""
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of all documents are packed, with digests in place of their ids."""
    return pack_sequences(read_table(spark, tables_dir)).drop("ids")
