"""Remove passages that already occur in an earlier document, by seed and extend.

A repeat is a run of at least ``window`` words that also starts in a document with a smaller
id. Seeds come from winnowing: of the ``SEED``-word runs inside every window the one with the
smallest hash is its anchor, so equal windows always have equal anchors, and neighbouring
windows mostly share one. A stretch of windows with one anchor is a region; it spans the
anchor and all the words it can be extended by, to both sides, within a window.

Regions are joined on their anchor. Where a whole region is equal to an earlier one the match
extends as far as it can and all its windows are repeats. Regions that share only the
anchor are extended word by word: their windows are compared with those of one
representative per distinct region. Overlapping repeats merge into maximal ones.

Groups are only ever aggregated to their smallest id, never listed, so a passage found in
a third of all documents costs one row for each.

Words are separated by ASCII white space. Null and empty texts have no words. A row
with a null id neither loses words nor makes others lose any. Repeated rows with one id are
one document. Other columns are kept by ``drop_repeats`` and ignored by ``find_repeats``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import Windows, WordHashes, as_bytes, stored

SEED = 16
BATCH_ROWS = 20_000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values, by doubling."""
    done = 1
    low = values
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    return low


def regions(hashes: np.ndarray, windows: Windows, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first and last window start of every region of a text."""
    anchors = _smallest(windows.all(hashes, SEED), window - SEED + 1)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.append(first[1:], len(anchors)) - 1
    return anchors[first], windows.spans(windows.prefix(hashes), first, last + window), first, last


def _regions(docs: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, windows = WordHashes(), Windows()
        for batch in batches:
            for doc_id, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                             as_bytes(batch.column(2))):
                hashes = words.of(text.split())
                if len(hashes) >= window:
                    anchor, content, first, last = regions(hashes, windows, window)
                    yield doc_id, version, anchor, content, first, last

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for found in find(batches):
            held.append(found)
            size += len(found[2])
            if size >= BATCH_ROWS:
                yield _batch(held)
                held, size = [], 0
        if held:
            yield _batch(held)

    return docs.where("doc_id IS NOT NULL").mapInArrow(
        rows, "doc_id long, version long, anchor long, content long, first int, last int")


def _batch(held: list[tuple]) -> pa.RecordBatch:
    sizes = [len(found[2]) for found in held]
    flat = [np.concatenate([found[k] for found in held]) for k in range(2, 6)]
    return pa.RecordBatch.from_arrays([
        pa.array(np.repeat(np.array([f[0] for f in held], np.int64), sizes)),
        pa.array(np.repeat(np.array([f[1] for f in held], np.int64), sizes)),
        pa.array(flat[0].view(np.int64)), pa.array(flat[1].view(np.int64)),
        pa.array(flat[2].astype(np.int32)), pa.array(flat[3].astype(np.int32)),
    ], ["doc_id", "version", "anchor", "content", "first", "last"])


def _extended(docs: DataFrame, open_regions: DataFrame, window: int) -> DataFrame:
    """The hash of every window in the given regions, from their texts."""
    wanted = open_regions.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("anchor", "content", "first", "last")).alias("regions"))
    kind = "anchor long, content long, doc_id long, windows array<long>"

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, windows = WordHashes(), Windows()
        for batch in batches:
            for doc_id, found, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                           as_bytes(batch.column(2))):
                own = windows.all(words.of(text.split()), window).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["anchor"] for r in found], pa.int64()),
                    pa.array([r["content"] for r in found], pa.int64()),
                    pa.array([doc_id] * len(found), pa.int64()),
                    pa.array([own[r["first"]:r["last"] + 1] for r in found], pa.list_(pa.int64())),
                ], ["anchor", "content", "doc_id", "windows"])

    return docs.join(wanted, ["doc_id", "version"]).select("doc_id", "regions", "text").mapInArrow(extend, kind)


def _repeated(docs: DataFrame, window: int) -> DataFrame:
    """Per document version: the spans of words that an earlier document also holds."""
    found = stored(_regions(docs, window), "repeat_regions")
    alike = found.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "version", "first", "last")).alias("earliest"), F.count("*").alias("n"))
    anchors = alike.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).where("n > 1")
    classes = stored(alike.join(anchors.select("anchor", "kinds"), "anchor")
                     .select("anchor", "content", "earliest.*", "kinds"), "repeat_classes")

    windows = stored(_extended(docs, classes.where("kinds > 1").drop("kinds"), window), "repeat_windows") \
        .select("anchor", "content", "doc_id", F.posexplode("windows").alias("at", "window"))
    shared = stored(windows.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
                    .where("earliest < latest").select("window", "earliest"), "repeat_shared")
    partly = windows.join(shared, "window").where("earliest < doc_id") \
        .groupBy("anchor", "content").agg(F.collect_list("at").alias("repeats"))

    known = stored(classes.select("anchor", "content", F.col("doc_id").alias("earliest"))
                   .join(partly, ["anchor", "content"], "left"), "repeat_known")
    whole = F.array(F.struct(F.col("first"), F.col("last")))
    some = F.transform("repeats", lambda at: F.struct((F.col("first") + at).alias("first"),
                                                      (F.col("first") + at).alias("last")))
    return found.join(known, ["anchor", "content"]) \
        .withColumn("spans", F.when(F.col("earliest") < F.col("doc_id"), whole).otherwise(some)) \
        .where("spans IS NOT NULL").groupBy("doc_id", "version").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _covered(n_words: int, spans: list[dict] | None, window: int) -> np.ndarray:
    """Which words lie in a window that starts inside one of the spans."""
    edges = np.zeros(n_words + 1, np.int32)
    if spans:
        np.add.at(edges, [s["first"] for s in spans], 1)
        np.add.at(edges, [s["last"] + window for s in spans], -1)
    return np.cumsum(edges[:-1]) > 0


def find_repeats(docs: DataFrame, window: int = 50, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the text that stays, its words joined by one space."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("version"),
                       F.col(text_col).alias("text"))
    return rows.join(_repeated(rows, window), ["doc_id", "version"], "left").select("doc_id", "spans", "text") \
        .mapInArrow(_cutter(window), "doc_id long, n_words long, n_removed long, kept string")


def _cutter(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for spans, text in zip(batch.column(1).to_pylist(), as_bytes(batch.column(2))):
                words = text.split()
                gone = _covered(len(words), spans, window)
                totals.append(len(words))
                removed.append(int(gone.sum()))
                if removed[-1]:
                    words = [words[i] for i in np.flatnonzero(~gone).tolist()]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return cut


def drop_repeats(docs: DataFrame, window: int = 50, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their repeats cut out; those left without words go.

    A text without repeats stays as it is. In the others the white space around the words
    that stay is kept too, and a cut leaves one line break. A column ``n_chars`` is brought up to date.
    """
    own = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                      docs[f"`{id_col}`"].cast("long").alias("doc_id"), docs[f"`{text_col}`"].alias("text")) \
        .withColumn("version", F.xxhash64("text"))
    texts = own.select("doc_id", "version", "text")
    joined = own.join(_repeated(texts, window), ["doc_id", "version"], "left").select("row", "spans")
    names = docs.columns
    position = names.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            texts = [_cut_text(text, spans, window) if spans else text.decode()
                     for text, spans in zip(as_bytes(rows.field(position)), batch.column(1).to_pylist())]
            columns = rows.flatten()
            columns[position] = pa.array(texts, columns[position].type)
            if "n_chars" in names:
                at = names.index("n_chars")
                columns[at] = pa.array([len(text) for text in texts]).cast(columns[at].type)
            kept = pa.RecordBatch.from_arrays(columns, names)
            yield kept.filter(pa.array([bool(text.strip()) for text in texts], pa.bool_()))

    return joined.mapInArrow(cut, docs.schema)


def _cut_text(text: bytes, spans: list[dict], window: int) -> str:
    bounds = [match.span() for match in re.finditer(rb"[^\x20\x09-\x0D]+", text)]
    gone = _covered(len(bounds), spans, window)
    kept, at = [], 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(text[at:bounds[first][0]].rstrip())
        at = bounds[last - 1][1]
    kept.append(text[at:].lstrip() if at else text)
    return b"\n".join(piece for piece in kept if piece.strip()).decode()
