"""Token-id files whose documents can be read one at a time.

A file is a row of independent zstandard frames, one per document, each holding
its ids as little-endian unsigned 32-bit integers. Two skippable frames follow:
the document ids, and a seek table in the public zstandard seekable layout
(compressed size, decompressed size and checksum per frame). Any zstandard tool can
decompress the whole file; ``TokenFile`` decompresses only the frames it is asked for
and verifies each one's checksum.

Documents lie in ascending id order across the files. Rows with equal ids keep
separate frames, ordered by text. A null id sorts first and comes back null; a null
or empty text holds the end id alone. Other columns are ignored.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import encoder, stored
from starloom.session import new_run_dir

SEEK_TABLE = 0x184D2A5E
DOCUMENT_IDS = 0x184D2A50
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUMS = 0x80
NO_ID = -(1 << 63)
FOOTER = struct.Struct("<IBI")
MANIFEST = "file string, first_id long, documents long, tokens long"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named by a URI or a plain path."""
    return fs.FileSystem.from_uri(uri)


class TokenFileWriter:
    """Appends documents to one file and closes it with its tables."""

    def __init__(self, sink):
        self.sink, self.ids, self.entries, self.tokens = sink, [], [], 0
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=False)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.sink.write(frame)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.tokens += len(ids) // 4

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        self.sink.write(struct.pack("<II", DOCUMENT_IDS, len(ids)) + ids)
        table = np.array(self.entries, "<u4").tobytes()
        self.sink.write(struct.pack("<II", SEEK_TABLE, len(table) + FOOTER.size) + table
                        + FOOTER.pack(len(self.entries), CHECKSUMS, SEEKABLE_MAGIC))
        self.sink.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        frames, flags, magic = FOOTER.unpack(self._at(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUMS:
            raise ValueError("not a token file: it ends without a seek table")
        table = end - FOOTER.size - 12 * frames
        self.entries = np.frombuffer(self._at(table, 12 * frames), "<u4").reshape(-1, 3)
        self.ids = np.frombuffer(self._at(table - 8 - 8 * frames, 8 * frames), "<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.entries[:, 0], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def _at(self, offset: int, size: int) -> bytes:
        self.source.seek(offset)
        return self.source.read(size)

    def read(self, index: int) -> bytes:
        """The ids of the document in frame ``index``."""
        packed, size, checksum = map(int, self.entries[index])
        ids = self.decompressor.decompress(self._at(int(self.starts[index]), packed), max_output_size=size)
        if len(ids) != size or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {index} does not match its checksum")
        return ids

    def find(self, doc_id: int) -> list[bytes]:
        """The ids of every document with this id; no other frame is decompressed."""
        first, last = np.searchsorted(self.ids, [doc_id, doc_id + 1])
        return [self.read(i) for i in range(first, last)]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, *, space_starts_word: bool,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write the files.

    Returns the manifest: one row per file with its document and token counts. A file's
    name is new for each attempt of a task and only successful attempts reach the
    manifest, so a lost executor or a speculative copy leaves no wrong data.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token_files")
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        writer, name = None, ""
        for batch in batches:
            texts = encoder(tokenizer_file, space_starts_word).encode(batch.column(1).to_pylist())
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.zst"
                    writer = TokenFileWriter(system.open_output_stream(f"{path}/{name}", compression=None))
                writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first_id": [writer.ids[0]],
                                              "documents": [len(writer.ids)], "tokens": [writer.tokens]})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, MANIFEST), "token_manifest") \
        .withColumn("folder", F.lit(folder))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and its ids as bytes.

    The running sum is over files, of which there is one per write task.
    """
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_folder(row["folder"])
                with system.open_input_file(f"{path}/{row['file']}") as source:
                    yield from _documents(TokenFile(source), row["start"])

    # One file to a task: each holds what one task wrote.
    spread = files.select("folder", "file", "start").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(tokens: TokenFile, start: int, batch_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for index in count():
        full = index == len(tokens.ids)
        if rows and (full or size >= batch_bytes):
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())]))
            rows, size = [], 0
        if full:
            return
        ids, doc_id = tokens.read(index), int(tokens.ids[index])
        rows.append({"doc_id": None if doc_id == NO_ID else doc_id, "start": start, "ids": ids})
        start, size = start + len(ids) // 4, size + len(ids)
