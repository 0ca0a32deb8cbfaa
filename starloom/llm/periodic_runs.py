"""Stretches of a text that repeat with a fixed period, such as a sentence said ten times over.

A run is a stretch of words in which words one period apart are equal; it is at least
``MIN_WORDS`` words and ``MIN_TURNS`` periods long, has no smaller period, and can't be extended.

At each dyadic scale B the text is cut into blocks of B words. A block convolution tells at
which distances from B up to 2B the block occurs again without a mismatch: the sum of squared
differences between the block and the words at that distance is zero. It is computed exactly,
by a number-theoretic transform. A run with a period in that range is long enough to hold one
whole block and its next occurrence, so every run is hit. The distances found are seeds, which
are extended to both sides word by word.

Words are separated by ASCII white space and compared as they are. Null and empty texts have no
words and no runs. Repeated rows are handled one by one, and an empty table gives an empty
result. A document is handled as a whole by one task, whatever its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import as_bytes

MIN_WORDS, MIN_TURNS = 24, 3
#: 7 * 2**20 + 1, with the primitive root 3. Sums of 128 products stay exact in 64-bit floats.
PRIME, ROOT, LONGEST = 7_340_033, 3, 1 << 20
#: Words handled together, and numbers in one array of blocks.
GROUP_WORDS, CHUNK = 1 << 18, 1 << 20
FIRST_SCALE = 8
RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string"


def _reduced(x: np.ndarray) -> np.ndarray:
    """Whole numbers below 2**53 modulo the prime."""
    x -= np.floor(x / PRIME) * PRIME
    return x


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    table = np.ones(int(exponents.max()) + 1)
    for at in range(1, len(table)):
        table[at] = table[at - 1] * base % PRIME
    return table[exponents]


class Transform:
    """Number-theoretic transform of rows of a power-of-two length, by small matrix products.

    Frequencies come in an order of their own, which products by element don't mind.
    """

    def __init__(self, length: int):
        self.rows = length if length <= 128 else 1 << (length.bit_length() // 2)
        self.columns = length // self.rows
        root = pow(ROOT, (PRIME - 1) // length, PRIME)
        grid = np.outer(np.arange(self.rows), np.arange(self.rows)) % self.rows
        inner = pow(root, self.columns, PRIME)
        self.forth = _powers(inner, grid)
        self.back = _reduced(_powers(pow(inner, -1, PRIME), grid) * pow(self.rows, -1, PRIME))
        if self.columns > 1:
            turn = np.outer(np.arange(self.rows), np.arange(self.columns))
            self.twist, self.untwist = _powers(root, turn), _powers(pow(root, -1, PRIME), turn)
            self.rest = transform(self.columns)

    def forward(self, x: np.ndarray) -> np.ndarray:
        if self.columns == 1:
            return _reduced(x @ self.forth)
        x = _reduced(self.forth @ x.reshape(-1, self.rows, self.columns))
        x = _reduced(x * self.twist)
        return self.rest.forward(x.reshape(-1, self.columns)).reshape(-1, self.rows * self.columns)

    def inverse(self, x: np.ndarray) -> np.ndarray:
        if self.columns == 1:
            return _reduced(x @ self.back)
        x = self.rest.inverse(x.reshape(-1, self.columns)).reshape(-1, self.rows, self.columns)
        x = _reduced(x * self.untwist)
        return _reduced(self.back @ x).reshape(-1, self.rows * self.columns)


@lru_cache(maxsize=None)
def transform(length: int) -> Transform:
    return Transform(length)


def occurrences(words: np.ndarray, starts: np.ndarray, size: int, first: int, shifts: int) -> tuple[np.ndarray, ...]:
    """Where blocks occur again: indexes into ``starts`` and distances.

    Searched are the distances from ``first`` on, ``shifts`` of them. ``words`` are small whole
    numbers, so that no sum of squared differences over a block reaches the prime; the array
    goes on for at least ``first + shifts + size`` places after the last start.
    """
    length = 1 << (size + shifts - 2).bit_length()
    ntt = transform(length)
    squares = np.concatenate([[0], np.cumsum(words * words)])
    block_views = np.lib.stride_tricks.sliding_window_view(words, size)
    later_views = np.lib.stride_tricks.sliding_window_view(words, size + shifts - 1)
    found = []
    for at in range(0, len(starts), max(1, CHUNK // length)):
        own = starts[at:at + max(1, CHUNK // length)]
        block, later = np.zeros((2, len(own), length))
        reversed_block = block_views[own][:, ::-1]  # a product with the mirrored block is a correlation
        block[:, 0], block[:, length - size + 1:] = reversed_block[:, -1], reversed_block[:, :-1]
        later[:, :size + shifts - 1] = later_views[own + first]
        products = ntt.inverse(_reduced(ntt.forward(block) * ntt.forward(later)))[:, :shifts]
        places = own[:, None] + first + np.arange(shifts)
        sums = (squares[own + size] - squares[own])[:, None] + squares[places + size] - squares[places]
        hit, shift = np.nonzero(sums == 2 * products)
        found.append((hit + at, shift + first))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, int),) * 2


def seeds(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows of (text, period, start, block size) where a block occurs again one period later.

    ``words`` holds the texts one after another; text k starts at ``offsets[k]``.
    """
    sizes = np.diff(offsets)
    found = [np.zeros((0, 4), int)]
    size, first = FIRST_SCALE, 1
    while True:
        shifts = 2 * size - 1 if first == 1 else size
        texts = np.flatnonzero(sizes >= max(MIN_WORDS, MIN_TURNS * first))
        if not len(texts):
            return np.concatenate(found)
        blocks = (sizes[texts] - first) // size  # whole blocks with room for the nearest occurrence
        owner = np.repeat(texts, blocks)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = offsets[owner] + inside * size
        most = isqrt((PRIME - 1) // size)
        padded = np.full(len(words) + first + shifts + 2 * size, most, float)
        padded[:len(words)] = words % most
        hit, period = occurrences(padded, starts, size, first, shifts)
        inner = starts[hit] + period + size <= offsets[owner[hit] + 1]
        hit, period = hit[inner], period[inner]
        found.append(np.stack([owner[hit], period, inside[hit] * size, np.full(len(hit), size)], axis=1))
        first = first + shifts
        if 4 * size <= LONGEST:  # beyond, blocks keep their size and are sought further away
            size *= 2 if first >= 2 * size else 1


def _equal_until(left: np.ndarray, right: np.ndarray) -> int:
    """Number of leading places in which both arrays agree."""
    at, step = 0, 64
    while at < len(left):
        differ = left[at:at + step] != right[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return len(left)


def extend(words: np.ndarray, found: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) of one text from its seeds (period, start, block size)."""
    runs: list[tuple[int, int, int]] = []
    order = np.lexsort((found[:, 1], found[:, 0]))
    periods, first = np.unique(found[order, 0], return_index=True)
    for period, own in zip(periods.tolist(), np.split(order, first[1:])):
        starts, ends = found[own, 1], found[own, 1] + found[own, 2] + period
        if runs:  # a multiple of a run's period is no period of its own
            known = np.array(runs)
            known = known[period % known[:, 2] == 0]
            if len(known):
                known = known[np.argsort(known[:, 0], kind="stable")]
                reach = np.maximum.accumulate(known[:, 0] + known[:, 1])
                before = np.searchsorted(known[:, 0], starts, "right")
                free = (before == 0) | (reach[before - 1] < ends)
                starts, ends = starts[free], ends[free]
        done = 0
        for start, end in zip(starts.tolist(), ends.tolist()):
            if end <= done or (words[start:end - period] != words[start + period:end]).any():
                continue
            done = end + _equal_until(words[end - period:-period], words[end:])
            begin = start - _equal_until(words[:start][::-1], words[period:start + period][::-1])
            if done - begin >= max(MIN_WORDS, MIN_TURNS * period):
                runs.append((begin, done - begin, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given its words."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    offsets = np.cumsum([0, *map(len, texts)])
    words = np.fromiter((numbers[word] for text in texts for word in text), np.int64, offsets[-1])
    found = seeds(words, offsets)
    found = found[np.argsort(found[:, 0], kind="stable")]
    result: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owners, first = np.unique(found[:, 0], return_index=True)
    for text, own in zip(owners.tolist(), np.split(found, first[1:])):
        result[text] = extend(words[offsets[text]:offsets[text + 1]], own[:, 1:])
    return result


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the repetitions: of each run its first period stays."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[at] for at in np.flatnonzero(keep).tolist()]


def _groups(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for text in texts:
        group.append(text.split())
        size += len(group[-1])
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def find_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of words, its runs by start and period, and the words that stay
    when each run keeps only its first period, joined by single spaces."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ("start", "length", "period")
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in fields]))
        for batch in batches:
            at = 0
            for texts in _groups(as_bytes(batch.column(1))):
                runs = runs_of(texts)
                kept = [b" ".join(collapse(words, own)) for words, own in zip(texts, runs)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(list(map(len, texts)), pa.int64()),
                     pa.array([[dict(zip(fields, run)) for run in own] for own in runs], kind),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "kept"])
                at += len(texts)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(rows, RUNS)
