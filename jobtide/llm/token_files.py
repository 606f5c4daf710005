"""Token ids in seekable Zstandard files: one frame per document.

A file holds, for documents in ascending ``doc_id`` order,

* one independent Zstandard frame per document with its ids as little-endian
  unsigned 32-bit integers,
* a skippable frame with the documents' ids as an Arrow stream,
* a trailing seek table in the public seekable format: compressed size, size
  and checksum (low half of XXH64) of every frame.

A reader that wants a few documents decompresses only their frames, and any
Zstandard tool can decompress the whole file. Each task writes its file under a
name of its own, and only files named in the folder's manifest count, so a task
that is run again after an executor was lost leaves nothing in the result.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm.documents import read_table, tokenizer_file
from jobtide.llm.encoding import id_and_text, in_batches, text_encoder
from jobtide.session import scratch_path

# Magic numbers of the Zstandard seekable format.
SEEK_TABLE_FRAME, INDEX_FRAME, SEEK_FOOTER = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
CHECKSUMS = 0x80
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FRAMES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder as Spark names it (``file:/a``, ``hdfs://host/a``, ``/a``)."""
    if uri.startswith("file:/"):
        uri = uri.removeprefix("file:").replace("///", "/", 1)
    return fs.FileSystem.from_uri(uri)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_frames(out, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (doc_id, ids) pairs as one seekable file; return the counts of documents and of ids."""
    compressor = zstandard.ZstdCompressor(level=3)
    doc_ids, entries, n_ids = [], [], 0
    for doc_id, ids in documents:
        frame = compressor.compress(ids)
        out.write(frame)
        doc_ids.append(doc_id)
        entries.append((len(frame), len(ids), _checksum(ids)))
        n_ids += len(ids) // 4
    index = io.BytesIO()
    with pa.ipc.new_stream(index, pa.schema([("doc_id", pa.int64())])) as stream:
        stream.write_batch(pa.record_batch([pa.array(doc_ids, pa.int64())], ["doc_id"]))
    out.write(struct.pack("<II", INDEX_FRAME, index.tell()) + index.getvalue())
    entries.append((8 + index.tell(), 0, _checksum(b"")))
    out.write(struct.pack("<II", SEEK_TABLE_FRAME, len(entries) * ENTRY.itemsize + 9))
    out.write(np.array(entries, ENTRY).tobytes() + struct.pack("<IBI", len(entries), CHECKSUMS, SEEK_FOOTER))
    return len(doc_ids), n_ids


def read_frames(file, wanted: set[int] | None = None):
    """(doc_id, ids before it in this file, ids) of the wanted documents, or of all.

    Raises ValueError when a frame does not match its checksum.
    """
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEK_FOOTER:
        raise ValueError("not a seekable Zstandard file")
    table_at = size - 9 - count * ENTRY.itemsize
    file.seek(table_at)
    entries = np.frombuffer(file.read(count * ENTRY.itemsize), ENTRY)
    at = np.concatenate([[0], np.cumsum(entries["compressed"], dtype=np.int64)])
    before = np.concatenate([[0], np.cumsum(entries["size"] // 4, dtype=np.int64)])
    file.seek(int(at[-2]) + 8)
    doc_ids = pa.ipc.open_stream(file.read(int(entries["compressed"][-1]) - 8)).read_all()["doc_id"].to_pylist()
    decompressor = zstandard.ZstdDecompressor()
    file.seek(0)
    for k, doc_id in enumerate(doc_ids):
        if wanted is not None:
            if doc_id not in wanted:
                continue
            file.seek(int(at[k]))
        ids = decompressor.decompress(file.read(int(entries["compressed"][k])))
        if _checksum(ids) != entries["checksum"][k]:
            raise ValueError(f"checksum of document {doc_id} does not match")
        yield doc_id, int(before[k]), ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every document's whole text and write the ids, each ended by ``end_id``.

    A null text counts as empty, so it has the end id alone. Documents are
    ordered by ``doc_id`` over all files, nulls first; repeated ids stay beside
    each other. Other columns are ignored. A table without rows gives no files.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches):
        rows = id_and_text(batches)
        first = next(rows, None)
        if first is None:
            return
        encoder = text_encoder(tokenizer)
        files, root = _open(folder)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst"

        def encoded():
            yield first[0], encoder.encode(first[1]) + end
            for doc_id, text in rows:
                yield doc_id, encoder.encode(text) + end

        files.create_dir(root)
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            n_docs, n_ids = write_frames(out, encoded())
        yield pa.RecordBatch.from_pydict({"file": [name], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange(F.col("doc_id").asc_nulls_first())
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first()))
    ordered.mapInArrow(write, "file string, n_docs bigint, n_ids bigint").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start`` (ids of all before it), ``ids``.

    With ``doc_ids``, only the frames of these documents are decompressed.
    Files are read one per task.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches):
        files, root = _open(folder)

        def documents():
            for batch in batches:
                for row in batch.to_pylist():
                    with files.open_input_file(f"{root}/{row['file']}") as file:
                        for doc_id, before, ids in read_frames(file, wanted):
                            yield doc_id, row["start"] + before, ids

        yield from in_batches(documents(), FRAMES)

    manifest = spark.read.schema("file string, n_docs bigint, n_ids bigint").parquet(f"{folder}/manifest")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = manifest.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))
    return starts.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and digest each document's ids."""
    folder = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
