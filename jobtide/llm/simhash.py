"""Near-duplicate documents by SimHash, found with the perfect Golay code.

Each document gets a 64-bit fingerprint: the bitwise majority over the hashes of
its runs of four words. Fingerprints that differ in at most four bits are linked.

Candidates come from keys. A fingerprint is cut into segments of 23, 23 and 18
bits. In the (23, 12) Golay code every 23-bit string has one or six codewords
within four bits, and two strings that differ in at most two bits share one of
them. Four errors fall on three segments in one of two ways:

* one segment has none, and another at most two: the first segment itself with a
  shared codeword of the second is a common key;
* every segment has one or two: the three shared codewords are a common key.

So every link shows in some key, while keys of 30 bits and more keep unrelated
fingerprints apart. Texts alike share a fingerprint and are looked up once.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.documents import read_table, written

SHINGLE = 4
MAX_BITS = 4  # that linked fingerprints may differ in; the keys are made for four
SEED = 42
SEGMENTS = [(0, 23), (23, 23), (46, 18)]  # first bit and length
GOLAY_POLYNOMIAL = 0b101011100011
SMALL_GROUP = 8  # fingerprints of a key that are all compared with each other
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    A-Z are lower-cased and words split at ASCII white space. A text of fewer
    than four words is one run of them all.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = min(SHINGLE, len(words)) - 1
    spans = zip((ends - lengths)[:len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), ">u8", len(words) - last)
    ones = sum(np.unpackbits(hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
               for i in range(0, len(hashes), HASHES_AT_ONCE))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainder of each 12-bit message; error patterns of up to four bits by syndrome, and their number."""
    remainders = np.arange(4096, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        remainders ^= np.where(remainders >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    patterns, counts = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            syndrome = remainders[error >> 11] ^ (error & 2047)
            patterns[syndrome, counts[syndrome]] = error
            counts[syndrome] += 1
    return remainders, patterns, counts


class GolayKeys:
    """Keys of fingerprints; two that differ in at most four bits have one in common."""

    def __init__(self):
        self.remainders, self.patterns, self.counts = _golay_tables()

    def codewords(self, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the codewords within four bits (up to six for each), and which of the six there are."""
        syndrome = self.remainders[segment >> 11] ^ (segment & 2047)
        return (segment[:, None] ^ self.patterns[syndrome]) >> 11, np.arange(6) < self.counts[syndrome][:, None]

    def __call__(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All keys, and for each the place of its fingerprint."""
        parts = [(fingerprints >> first) & ((1 << length) - 1) for first, length in SEGMENTS]
        codes, there = zip(*map(self.codewords, parts))
        triple = (codes[0][:, :, None, None] << 24) | (codes[1][:, None, :, None] << 12) | codes[2][:, None, None, :]
        mask = there[0][:, :, None, None] & there[1][:, None, :, None] & there[2][:, None, None, :]
        keys, owners = [triple[mask]], [np.nonzero(mask)[0]]
        for tag, (same, other) in enumerate(permutations(range(3), 2), start=1):
            pair = (tag << 40) | (parts[same][:, None] << 12) | codes[other]
            keys.append(pair[there[other]])
            owners.append(np.nonzero(there[other])[0])
        return np.concatenate(keys), np.concatenate(owners)


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS


def _search(group: np.ndarray) -> list[np.ndarray]:
    """Links that hold a large group's connected fingerprints together, one for each but the first.

    What was reached is not compared again, so a group of copies takes few steps.
    """
    links, rest = [], group
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _close(rest, one)
            if near.any():
                links.append(np.stack([np.full(near.sum(), one), rest[near]]))
                reached.extend(rest[near])
                rest = rest[~near]
    return links


def links_in_groups(keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Links (two rows) among fingerprints of equal keys; both arrays are sorted by key."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    sizes = np.diff(starts, append=len(keys))
    links = [_link for s, n in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP])
             for _link in _search(fingerprints[s:s + n])]
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    keys, fingerprints = keys[small], fingerprints[small]
    for lag in range(1, SMALL_GROUP):
        a, b = fingerprints[:-lag], fingerprints[lag:]
        found = (keys[:-lag] == keys[lag:]) & _close(a, b)
        links.append(np.stack([a[found], b[found]]))
    found = np.concatenate(links, axis=1)
    return np.unique(np.sort(found, axis=0), axis=1)


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of the column ``fingerprint`` that connect all that are linked.

    Fingerprints must be distinct. Of a large group with a common key only as many
    pairs are returned as connect it.
    """

    def keys(batches):
        golay = GolayKeys()
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for i in range(0, len(values), 2000):
                key, owner = golay(values[i:i + 2000])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[i:i + 2000][owner])], ["key", "fingerprint"])

    def link(batches):
        held: list[np.ndarray] = []
        size = 0

        def linked(rows: np.ndarray):
            if rows.shape[1] > 1:
                a, b = links_in_groups(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            held.append(np.stack([batch["key"].to_numpy(), batch["fingerprint"].to_numpy()]))
            size += batch.num_rows
            if size >= 200_000 and held[-1][0, -1] != held[0][0, 0]:
                rows = np.concatenate(held, axis=1)
                last = int(np.searchsorted(rows[0], rows[0, -1]))  # its key may go on in the next batch
                yield from linked(rows[:, :last])
                held, size = [rows[:, last:]], rows.shape[1] - last
        if held:
            yield from linked(np.concatenate(held, axis=1))

    keyed = fingerprints.select("fingerprint").mapInArrow(keys, "key bigint, fingerprint bigint")
    pairs = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a bigint, b bigint")
    return pairs.distinct()


def connected(links: DataFrame) -> DataFrame:
    """For every linked value, its component's smallest: columns ``member`` and ``root``.

    Alternates two steps on the table of pairs until nothing changes: every value
    passes the smallest neighbour to its larger ones, then to its smaller ones.
    Each step is a grouped minimum and a join; their results are written to the
    shared folder.
    """
    stars = written(links.select(F.greatest("a", "b").alias("member"), F.least("a", "b").alias("root")), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("member"), F.col("member").alias("root")))
        least = both.groupBy("member").agg(F.least(F.min("root"), F.col("member")).alias("least"))
        larger = both.join(least, "member").where("root > member").select(F.col("root").alias("member"), F.col("least").alias("root"))
        larger = written(larger.distinct(), "links")
        least = larger.groupBy("member").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "member").where("root > least").select(F.col("root").alias("member"), F.col("least").alias("root"))
        stars = written(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("member", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars


def near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest key among all documents that links lead to,
    the document itself included. Null and empty texts have the fingerprint 0 and are
    linked like others. Repeated rows stay; a null key never names a component
    that also has another. Other columns are ignored.
    """

    def hashed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array([fingerprint(t.as_py()) for t in batch["text"]], pa.int64())], ["key", "fingerprint"])

    keyed = docs.select(F.col(key).cast("bigint").alias("key"), "text")
    marked = written(keyed.mapInArrow(hashed, "key bigint, fingerprint bigint"), "fingerprints")
    nodes = written(marked.groupBy("fingerprint").agg(F.min("key").alias("least")), "fingerprints")
    roots = connected(fingerprint_links(nodes)).withColumnRenamed("member", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    by_fingerprint = written(rooted.join(components, "root").select("fingerprint", "component_id"), "components")
    return marked.join(by_fingerprint, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group of near-duplicates, with all its columns.

    It is the one with the lowest hash of id and text; of repeated rows one stays.
    Texts without words (null and empty ones) are alike, so one of them stays.
    """
    keyed = docs.select(F.struct("*").alias("document"), "text", F.xxhash64("doc_id", "text").alias("key"))
    first = near_duplicates(keyed, "key").select(F.col("component_id").alias("key")).distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint (in hexadecimal digits) and the near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
