"""Find benchmark passages in documents by a prefix-filtered join on word shingles.

An item's windows are its runs of ``window`` consecutive words; a shorter item is one
window of all its words. A document holds a window only if it holds all the window's
shingles, so joining on a single one of them is enough: the prefix, which is
the shingle rarest in the corpus. A match then has to pass the positional and length
bounds (the window must fit into the document around the shingle) and an exact comparison
of all words.

Items are handled in blocks of bounded size. Each block's index is broadcast and
joined with every document, so neither the benchmark's size nor a passage shared by
many documents makes a shuffle or a large broadcast.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. Null
and empty texts have no words and match nothing. Items without an id or words are
skipped; repeated items count once. Other columns of the documents pass through.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import Windows, WordHashes, as_bytes

BLOCK_BYTES = 1 << 20
FILTER_BITS = 20
#: Separators become spaces, A-Z lower case; everything else stays.
FOLD = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80
             else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))
FOUND = "n_words long, spans array<struct<first: long, last: long>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class Shingles:
    """Looks up a document's shingles in a small set of them."""

    def __init__(self, shingles: dict[int, np.ndarray]):
        """``shingles``: sorted hashes by shingle length."""
        self.hashes, self.windows, self.by_length = WordHashes(), Windows(), {}
        for k, wanted in shingles.items():
            coarse = np.zeros(1 << FILTER_BITS, bool)
            coarse[wanted >> np.uint64(64 - FILTER_BITS)] = True
            self.by_length[k] = (wanted, coarse)

    def found(self, words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per shingle length: positions in the document and the shingles there."""
        hashes = self.hashes.of(words)
        for k, (wanted, coarse) in self.by_length.items():
            own = self.windows.all(hashes, k)
            at = np.flatnonzero(coarse[own >> np.uint64(64 - FILTER_BITS)])
            own = own[at]
            slot = np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)
            same = wanted[slot] == own
            yield k, at[same], own[same]


class Block:
    """The windows of some items, indexed by their rarest shingle."""

    def __init__(self, items: list[tuple[str, bytes]], window: int, shingle: int):
        self.window, self.shingle = window, shingle
        self.items = [(name, words) for name, text in items if (words := words_of(text))]
        self.own = []
        hashes, windows = WordHashes(), Windows()
        self.shingles = defaultdict(set)
        for _, words in self.items:
            k = min(shingle, len(words))
            self.own.append((k, windows.all(hashes.of(words), k).tolist()))
            self.shingles[k].update(self.own[-1][1])
        self.prefixes: dict[int, list[tuple[int, int, int]]] = {}

    def table(self) -> dict[int, np.ndarray]:
        return {k: np.array(sorted(v), np.uint64) for k, v in self.shingles.items()}

    def order(self, frequency: dict[int, int]) -> None:
        """Choose each window's prefix, the rarest of its shingles."""
        prefixes, kept = defaultdict(list), defaultdict(set)
        for i, (_, words) in enumerate(self.items):
            k, own = self.own[i]
            size = min(self.window, len(words))
            for start in range(len(words) - size + 1):
                inside = range(start, start + size - k + 1)
                at = min(inside, key=lambda p: (frequency.get(own[p], 0), own[p]))
                prefixes[own[at]].append((i, start, at - start))
                kept[k].add(own[at])
        self.prefixes, self.shingles, self.own = dict(prefixes), kept, []

    def match(self, words: list[bytes], found: Shingles) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of the document covered by windows, and the items they come from."""
        spans, names = set(), set()
        for _, positions, shingles in found.found(words):
            for p, shingle in zip(positions.tolist(), shingles.tolist()):
                for i, start, offset in self.prefixes[shingle]:
                    name, item = self.items[i]
                    size, first = min(self.window, len(item)), p - offset
                    if first < 0 or first + size > len(words):
                        continue
                    if words[first:first + size] == item[start:start + size]:
                        spans.add((first, first + size))
                        names.add(name)
        return sorted(spans), names


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping or touching spans joined; ``last`` is the first word after a span."""
    out: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def _blocks(items: DataFrame, item_id: str, item_text: str) -> Iterator[list[tuple[str, bytes]]]:
    texts = items.select(F.col(item_id).cast("string").alias("item"),
                         F.col(item_text).cast("binary").alias("text")) \
        .where("item IS NOT NULL AND text IS NOT NULL").distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES)
    for k in range(n):
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k) if n > 1 else texts
        yield [(r.item, bytes(r.text)) for r in rows.collect()]


def _corpus_frequency(docs: DataFrame, text_col: str, table: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each of the block's shingles occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, counts = Shingles(shared.value), Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                for _, _, shingles in lookup.found(words_of(text)):
                    counts.update(shingles.tolist())
        keys = np.array(list(counts), np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(list(counts.values()), pa.int64())],
                                         ["shingle", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "shingle long, n long") \
        .groupBy("shingle").agg(F.sum("n").alias("n")).collect()
    return {r.shingle % (1 << 64): r.n for r in rows}


def find_passages(docs: DataFrame, items: DataFrame, *, window: int = 10, shingle: int = 5,
                  text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every document as ``row``, with its word count, the spans that items cover, and the items.

    ``row`` is a struct of the document's own columns, so none of them can clash.
    """
    out = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                      F.lit(0).cast("long").alias("n_words"),
                      F.expr("CAST(array() AS array<struct<first: long, last: long>>)").alias("spans"),
                      F.expr("CAST(array() AS array<string>)").alias("items"))
    blocks = [b for texts in _blocks(items, item_id, item_text) if (b := Block(texts, window, shingle)).items]
    for block in blocks or [Block([], window, shingle)]:
        if block.items:
            block.order(_corpus_frequency(docs, text_col, block.table()))
        out = out.mapInArrow(_matcher(docs, block, text_col), out.schema)
    return out


def _matcher(docs: DataFrame, block: Block, text_col: str) -> Callable:
    shared = docs.sparkSession.sparkContext.broadcast(block)
    position = docs.columns.index(text_col)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        lookup = Shingles(items.table())
        for batch in batches:
            rows = batch.column(0)
            sizes, spans, names = [], [], []
            before = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            for text, (old_spans, old_names) in zip(as_bytes(rows.field(position)), before):
                words = words_of(text)
                new_spans, new_names = items.match(words, lookup)
                sizes.append(len(words))
                spans.append(merged(new_spans + [(s["first"], s["last"]) for s in old_spans]))
                names.append(sorted(new_names.union(old_names)))
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array(sizes, pa.int64()), pa.array(spans, batch.schema.field(2).type),
                 pa.array(names, batch.schema.field(3).type)], batch.schema.names)

    return match


def drop_contaminated(docs: DataFrame, items: DataFrame, *, window: int = 10, min_words: int = 10,
                      text_col: str = "text") -> DataFrame:
    """The documents without a benchmark passage of at least ``min_words`` words in a row."""
    longest = F.expr("coalesce(array_max(transform(spans, s -> s.last - s.first)), 0)")
    return find_passages(docs, items, window=window, text_col=text_col) \
        .where(longest < min_words).select("row.*")
