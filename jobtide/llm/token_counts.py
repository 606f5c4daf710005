"""Token counts for the sections of documents, from one encoding of each whole text.

Counting sections one by one would give other totals than the text that a model
reads, since tokens may reach across a boundary. Here a document is encoded once,
the character span of each of its tokens is joined with the spans of its sections
(both are sorted, so this is a search for each boundary), and a token that reaches
across a boundary counts where it starts. The sections' counts therefore add up
to the document's.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.documents import read_table, tokenizer_file
from jobtide.llm.encoding import id_and_text, text_encoder

LINE = re.compile(r"[^\n]*\n|[^\n]+")
COUNTS = pa.schema([("doc_id", pa.int64()), ("section", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                    ("n_tokens", pa.int64()), ("doc_tokens", pa.int64())])


def line_ends(text: str) -> np.ndarray:
    """Where each line of a text ends, its line break included; 0 for an empty text."""
    return np.array([m.end() for m in LINE.finditer(text)] or [0], np.int64)


def count_section_tokens(docs: DataFrame, tokenizer: str, ends=line_ends) -> DataFrame:
    """One row per section: ``doc_id, section, start, end, n_tokens, doc_tokens``.

    ``ends`` gives the sections of a text by their ends in characters; together
    they must cover the text. Sections are numbered from 0. A null or empty text is
    one empty section without tokens. Repeated rows are counted each; other columns
    are ignored.
    """

    def count(batches):
        encoder, held, size = text_encoder(tokenizer), [], 0

        def table():
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c) if k else list(chain.from_iterable(c)), COUNTS.field(k).type)
                                               for k, c in enumerate(zip(*held))], schema=COUNTS)

        for doc_id, text in id_and_text(batches):
            upto, tokens = ends(text), encoder.token_starts(text)
            n = len(upto)
            before = np.searchsorted(tokens, upto, side="left")
            held.append(([doc_id] * n, np.arange(n), np.concatenate([[0], upto[:-1]]), upto,
                         np.diff(before, prepend=0), np.full(n, len(tokens))))
            size += n
            if size > 50_000:
                yield table()
                held, size = [], 0
        if held:
            yield table()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, ", ".join(f"{name} bigint" for name in COUNTS.names))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(read_table(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
