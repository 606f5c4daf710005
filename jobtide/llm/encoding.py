"""Whole-text encoding with a public tokenizer, fast on texts that share words.

A tokenizer splits a text into pieces before it merges anything, and none of
these pieces reaches across the cuts made here: before a space that leads into
a word, between a word and the punctuation after it (but for an apostrophe), and
around longer runs of white space. (No cut follows a capital dotted I, whose dot becomes
a character of its own in lower case and joins the punctuation.) So a text's ids are those of its chunks in
order, and a chunk that was seen before need not be encoded again.
The memory for chunks is bounded; what was not used lately is dropped.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Unicode's White_Space characters.
SPACE = r"\t-\r \x85\xa0  -     　"
PUNCTUATION = r"!-&(-/:-@\[-`{-~"  # of ASCII, without the apostrophe


def _pattern(word_end: str = "") -> re.Pattern:
    return re.compile(f" ?[^\\W_]++{word_end}(?![^{SPACE}{PUNCTUATION}])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


CHUNKS, CHUNKS_WITH_DOTTED_I = _pattern(), _pattern("(?<!İ)")
MAX_CHUNKS = 1_000_000
LONGEST_KEPT = 64  # characters; longer chunks are worked out each time


def chunks_of(text: str) -> list[str]:
    """The chunks of a text, in order."""
    return (CHUNKS_WITH_DOTTED_I if "İ" in text else CHUNKS).findall(text)


class ChunkMemory:
    """What ``make`` (from a list of chunks to their values) has said about each chunk.

    Values are kept in two halves. When the recent half is full it becomes the older
    one, whose own values are dropped unless they were asked for since.
    """

    def __init__(self, make: Callable[[list[str]], Iterable], most: int = MAX_CHUNKS):
        self.make, self.most = make, most
        self.recent: dict = {}
        self.older: dict = {}

    def values(self, chunks: list[str]) -> list:
        values = list(map(self.recent.get, chunks))
        if None not in values:
            return values
        missing = {c for c, v in zip(chunks, values) if v is None}
        found = {c: self.older[c] for c in missing if c in self.older}
        new = [c for c in missing if c not in found]
        found.update(zip(new, self.make(new)))
        if len(self.recent) + len(found) > self.most // 2:
            self.older, self.recent = self.recent, {}
        self.recent.update((c, v) for c, v in found.items() if len(c) <= LONGEST_KEPT)
        return [found[c] if v is None else v for c, v in zip(chunks, values)]


class TextEncoder:
    """Encodes texts as the tokenizer does for the whole text without special tokens."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

        # Chunks are short: one call for each takes half the processor time of the library's batches,
        # whose threads mostly wait.
        def ids(chunks):
            encoded = (tokenizer.encode(c, add_special_tokens=False).ids for c in chunks)
            return (struct.pack(f"<{len(e)}I", *e) for e in encoded)

        def starts(chunks):
            return (tuple(a for a, _ in tokenizer.encode(c, add_special_tokens=False).offsets) for c in chunks)

        self._ids, self._starts = ChunkMemory(ids), ChunkMemory(starts)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return b"".join(self._ids.values(chunks_of(text)))

    def token_starts(self, text: str) -> np.ndarray:
        """The position (in characters) where each token of the text starts."""
        chunks = chunks_of(text)
        starts = self._starts.values(chunks)
        counts = np.fromiter(map(len, starts), np.int64, len(starts))
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        inside = np.fromiter(chain.from_iterable(starts), np.int64, int(counts.sum()))
        return np.repeat(np.cumsum(lengths) - lengths, counts) + inside


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for a tokenizer file, kept for later tasks of the same Python process."""
    return TextEncoder(path)


def in_batches(rows: Iterator[tuple], schema, max_bytes: int = 8 << 20, max_rows: int = 10_000) -> Iterator:
    """Arrow record batches of bounded size from tuples whose last value is binary or a string."""
    import pyarrow as pa

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if size >= max_bytes or len(held) >= max_rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def id_and_text(batches) -> Iterator[tuple]:
    """(doc_id, text) of each row; an empty text for null."""
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            yield doc_id.as_py(), text.as_py() or ""
