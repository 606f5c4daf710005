"""Benchmark passages inside documents, found by a set join on rare shingles.

A benchmark item is cut into windows of ten words; a shorter item is one window.
A document holds a window only if it has all the window's shingles (runs of five
words), so a join needs just one of them: the rarest, by its count over all
documents. A window with a shingle that no document has is not looked up at all.
Where the rare shingle turns up, the window can start at one place only; if it fits
into the text there, it is compared word by word.

Documents are not shuffled. Each task keeps the shingles that a bit table lets
through, which is made from the benchmark and has a fixed size. A few strangers
pass with them; the join drops those.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.documents import read_table, written

WINDOW = 10  # words
SHINGLE = 5  # words
SLOT_BITS = 20  # the bit table has 2**20 slots of 64 bits
MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)  # odd, to spread bits
# Letters become lower case; all of ASCII but letters and digits separates words.
LOWER = {ord(a): ord(b) for a, b in zip(ascii_uppercase, ascii_lowercase)}
WORD_BYTES = bytes(b if b > 127 or chr(b) in ascii_lowercase + digits else LOWER.get(b, 32) for b in range(256))
DOCUMENTS = """row bigint, doc_id bigint, n_words bigint,
               found array<struct<shingle: bigint, start: bigint, before: int, around: string>>"""


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for null."""
    return (text or "").encode().translate(WORD_BYTES).split()


def shingle_hashes(words: list[bytes], sizes: list[int]) -> dict[int, np.ndarray]:
    """For each size, the hashes of all runs of that many words, by where they start."""
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    total, found = np.zeros(len(words), np.uint64), {}
    for size in range(1, min(max(sizes, default=0), len(words)) + 1):
        total = total[:len(words) - size + 1] * MULTIPLIERS[0] + each[size - 1:]
        if size in sizes:
            mixed = (total ^ (total >> np.uint64(29))) * MULTIPLIERS[1]
            found[size] = mixed ^ (mixed >> np.uint64(32))
    return found


def item_windows(items: DataFrame) -> DataFrame:
    """``words, shingles, items``: every different window with its shingles' hashes and the items that have it.

    Items are named by the column ``item_id`` as a string; those without words have no window.
    """
    schema = pa.schema([("item", pa.string()), ("words", pa.list_(pa.string())), ("shingles", pa.list_(pa.int64()))])

    def cut(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"]):
                words = split_words(text.as_py())
                size = min(SHINGLE, len(words))
                hashes = shingle_hashes(words, [size])[size].view(np.int64).tolist() if words else []
                names = [w.decode() for w in words]
                for start in range(min(len(words), max(len(words) - WINDOW, 0) + 1)):
                    held = names[start:start + WINDOW]
                    rows.append((item.as_py(), held, hashes[start:start + len(held) - size + 1]))
                    if len(words) <= WINDOW:
                        break
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)

    named = items.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    windows = named.mapInArrow(cut, "item string, words array<string>, shingles array<bigint>")
    return windows.groupBy("words", "shingles").agg(F.collect_set("item").alias("items"))


def bit_table(hashes: DataFrame) -> Broadcast:
    """The column ``shingle`` as a table of bits on every executor; its size does not depend on the rows."""
    slot, bit = F.shiftrightunsigned("shingle", 64 - SLOT_BITS), F.expr("shiftleft(1L, cast(shingle & 63 as int))")
    slots = hashes.groupBy(slot.cast("int").alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << SLOT_BITS, np.uint64)
    table[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(table)


def _known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where the table has the hash's bit set."""
    return np.flatnonzero(table[hashes >> np.uint64(64 - SLOT_BITS)] >> (hashes & np.uint64(63)) & np.uint64(1))


def shingle_counts(docs: DataFrame, table: Broadcast, sizes: list[int]) -> DataFrame:
    """``shingle, n``: how often shingles of the table occur in all documents."""

    def count(batches):
        for batch in batches:
            kept = [np.empty(0, np.uint64)]
            for text in batch["text"]:
                kept.extend(h[_known(table.value, h)] for h in shingle_hashes(split_words(text.as_py()), sizes).values())
            shingles, n = np.unique(np.concatenate(kept), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))


def find_shingles(docs: DataFrame, table: Broadcast, sizes: list[int]) -> DataFrame:
    """Each document with its occurrences of the table's shingles and the words around them."""
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("found", pa.list_(pa.struct(
        [("shingle", pa.int64()), ("start", pa.int64()), ("before", pa.int32()), ("around", pa.string())])))])

    def occurrences(words):
        for size, hashes in shingle_hashes(words, sizes).items():
            beside = WINDOW - size if size == SHINGLE else 0  # shorter shingles are whole windows
            for start in _known(table.value, hashes).tolist():
                first = max(start - beside, 0)
                around = b" ".join(words[first:start + size + beside]).decode()
                yield int(hashes[start].view(np.int64)), start, start - first, around

    def find(batches):
        for batch in batches:
            rows, size = [], 0
            for row, doc_id, text in zip(*(batch[c] for c in ("row", "doc_id", "text"))):
                words = split_words(text.as_py())
                found = [dict(zip(("shingle", "start", "before", "around"), f)) for f in occurrences(words)]
                rows.append((row.as_py(), doc_id.as_py(), len(words), found))
                size += len(found)
                if size > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    return numbered.mapInArrow(find, DOCUMENTS)


def find_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, n_words, hits, items`` of every document.

    ``hits`` has the first word and the word after the last one of each window found,
    in order; ``items`` are the ids (as strings, sorted) of the items that have one of
    them. Both are empty for clean documents. Null and empty texts have no words.
    Repeated rows stay, and each is searched; other columns are ignored. Items may
    repeat; those without id are left out.
    """
    windows = written(item_windows(items), "windows")
    shingles = windows.select("words", "items", F.size("shingles").alias("size"), F.posexplode("shingles").alias("offset", "shingle"))
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]

    counts = shingle_counts(docs, bit_table(shingles), sizes)
    rarest = written(shingles.join(counts, "shingle").groupBy("words", "items", "size")
                     .agg(F.min(F.struct("n", "shingle", "offset")).alias("rarest"), F.count("*").alias("present"))
                     .where("present = size").select("words", "items", "rarest.shingle", "rarest.offset"), "rare-shingles")

    found = written(find_shingles(docs, bit_table(rarest), sizes), "found-shingles")
    places = found.select("row", F.inline("found")).withColumn("around", F.split("around", " "))
    first = F.col("before") - F.col("offset")
    fits = (first >= 0) & (first + F.size("words") <= F.size("around"))
    begin = F.col("start") - F.col("offset")
    hits = (places.join(rarest, "shingle").where(fits)
            .where(F.when(fits, F.slice("around", first + 1, F.size("words")) == F.col("words")))
            .groupBy("row").agg(F.array_sort(F.collect_set(F.struct(begin.alias("start"), (begin + F.size("words")).alias("end")))).alias("hits"),
                                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return found.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("hits", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = find_benchmark_items(read_table(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto")),
        lambda done, hit: F.struct((done["n"] + F.greatest(hit["end"] - F.greatest(hit["start"], done["upto"]), F.lit(0))).alias("n"),
                                   F.greatest(hit["end"], done["upto"]).alias("upto")),
        lambda done: done["n"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
