"""Quality rules: fixed statistics of a text, and a line labeller that finds its content.

A text fails outright with fewer than 20 words, or when more than 30 hundredths of its words lie
in 8-word runs that occur again in it. The others are judged line by line: a linear-chain
conditional random field labels each line content or boilerplate, and the text stays when at
least half its words are content.

The field is fitted on a bounded sample: up to ``per_label`` labelled documents of either
quality, chosen by a hash of their ids. Statistics and labels always cover whole texts.

Null and empty texts have no words and fail. Without labels of both kinds every
line counts as content. Labels that are null or neither 0 nor 1 are ignored. Repeated rows are
judged one by one, and other columns pass through the filter unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import Windows, WordHashes, as_bytes
from starloom.llm.line_crf import LineField, fit

MIN_WORDS = 20
RUN = 8
REPEATED_PERCENT = 30
CONTENT_SHARE = 0.5
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(0x41, 0x5B))
LETTERS = UPPER + bytes(range(0x61, 0x7B))
#: UTF-8 bytes that continue a character; the others count code points.
CONTINUING = bytes(range(0x80, 0xC0))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _without(text: bytes, some: bytes) -> int:
    """How many of the bytes ``some`` the text has."""
    return len(text) - len(text.translate(None, some))


def line_features(lines: list[list[bytes]]) -> np.ndarray:
    """One row per line (given as its words): size, case, symbols, repetition and ending."""
    rows = []
    for words in lines:
        text = b" ".join(words)
        n, letters = len(words), _without(text, LETTERS)
        rows.append((1.0, min(n, 50) / 50, _without(text, UPPER) / max(letters, 1),
                     min(_without(text, SYMBOLS + b"!") / n, 4.0), 1 - len(set(words)) / n,
                     float(text.endswith((b".", b"!", b"?", b":")))))
    return np.array(rows)


def worded_lines(text: bytes) -> list[list[bytes]]:
    return [words for line in text.split(b"\n") if (words := line.split())]


def fit_lines(docs: DataFrame, labels: DataFrame, per_label: int = 500, *, id_col: str = "doc_id",
              text_col: str = "text") -> LineField:
    """The line labeller, fitted on up to ``per_label`` documents of each quality."""
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").distinct()
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
              for q in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # at most 2 * per_label rows
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")) \
        .join(sample, "doc_id").where("text IS NOT NULL").collect()
    texts = [(line_features(lines), r.quality) for r in sorted(rows, key=lambda r: (r.doc_id, r.text))
             if (lines := worded_lines(bytes(r.text)))]
    return fit([t for t, _ in texts], [q for _, q in texts])


class Judge:
    """Counts and verdict for one text at a time."""

    def __init__(self, field: LineField):
        self.field, self.hashes, self.windows = field, WordHashes(), Windows()

    def counts(self, text: bytes) -> tuple[int, ...]:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        joined = b"".join(words)
        return (len(words), len(joined) - _without(joined, CONTINUING), _without(text, SYMBOLS),
                len(lines) - len(set(lines)), self._repeated(words))

    def _repeated(self, words: list[bytes]) -> int:
        runs = self.windows.all(self.hashes.of(words), RUN) if len(words) > RUN else np.zeros(0, np.uint64)
        order = np.argsort(runs, kind="stable")
        same = runs[order[1:]] == runs[order[:-1]]
        if not same.any():
            return 0
        twice = np.zeros(len(words), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        edges = np.cumsum(np.concatenate([[0], twice]))
        return int((edges[1:] - edges[np.maximum(np.arange(1, len(edges)) - RUN, 0)] > 0).sum())

    def failed(self, counts: tuple[int, ...]) -> bool:
        return counts[0] < MIN_WORDS or 100 * counts[4] > REPEATED_PERCENT * counts[0]

    def content_share(self, text: bytes) -> float:
        lines = worded_lines(text)
        sizes = np.array([len(words) for words in lines])
        return float(sizes @ self.field.decode(line_features(lines)) / sizes.sum())

    def keeps(self, text: bytes, counts: tuple[int, ...]) -> bool:
        return not self.failed(counts) and self.content_share(text) >= CONTENT_SHARE


def judge(docs: DataFrame, field: LineField, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the counts, base_failed and kept."""
    kind = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, kept boolean"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judged = Judge(field)
        for batch in batches:
            texts = as_bytes(batch.column(1))
            counts = [judged.counts(text) for text in texts]
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, pa.array([judged.failed(c) for c in counts], pa.bool_()),
                 pa.array([judged.keeps(t, c) for t, c in zip(texts, counts)], pa.bool_())],
                ["doc_id", *COUNTS, "base_failed", "kept"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(rows, kind)


def drop_low_quality(docs: DataFrame, field: LineField, *, text_col: str = "text") -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    position = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judged = Judge(field)
        for batch in batches:
            texts = as_bytes(batch.column(position))
            yield batch.filter(pa.array([judged.keeps(t, judged.counts(t)) for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
