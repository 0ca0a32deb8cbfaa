"""Helpers shared by the operators: stored intermediate tables, word hashing, cached encoding.

Texts travel to Python as Arrow batches and are handled as UTF-8 bytes, where
splitting and ASCII case folding run at C speed.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from starloom.session import new_run_dir

CACHE_ENTRIES = 800_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, never a re-run.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column, with nulls as empty texts."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(kind).to_pylist()]


class WordHashes(dict):
    """64-bit hash per word, kept for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Windows:
    """Hashes of all runs of k consecutive words, from prefix sums of a polynomial."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, 2 * len(self.powers), 4096)
            steps = np.full(size, self.BASE, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps)
            steps[1:] = pow(self.BASE, -1, 1 << 64)
            self.inverses = np.cumprod(steps)

    def prefix(self, hashes: np.ndarray) -> np.ndarray:
        self._grow(len(hashes) + 1)
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self.powers[: len(hashes)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words from ``first`` up to but without ``last``."""
        return mix((sums[last] - sums[first]) * self.inverses[first] + (last - first).astype(np.uint64))

    def all(self, hashes: np.ndarray, k: int) -> np.ndarray:
        if len(hashes) < k:
            return np.zeros(0, np.uint64)
        sums = self.prefix(hashes)
        n = len(hashes) - k + 1
        return mix((sums[k:] - sums[:n]) * self.inverses[:n] + np.uint64(k))


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    A text is cut only at single spaces between two other characters that are not
    white space. Both supported vocabularies start a new pre-token there, so the ids
    of the pieces, joined, are those of the whole text, and a repeated word is
    encoded once. ``space_starts_word`` tells whether the space belongs to the word
    after it (byte-level vocabularies) or is dropped.

    Where spaces are dropped, a line break is as good as a space, and a space before the comma or
    full stop after a letter changes nothing, so "tree", "tree," and "tree." share one word.

    New words are encoded many at a time, as one text. Their ids are told apart by the tokens
    that start with a space, or by a mark between the words where spaces are dropped.
    """

    CUT = re.compile(r"(?<=\S) (?=\S)")
    BESIDE_SPACE = re.compile(r" (?:(?=\s|\Z)|(?<=\s )|(?<=\A ))")
    #: Behind any letter but the one whose lower case ends in a combining mark. The literal
    #: comes first, which the search makes use of.
    COMMA, STOP = re.compile(r",(?<=[^\W\d_\u0130],)"), re.compile(r"\.(?<=[^\W\d_\u0130]\.)")
    GROUP_CHARS = 1 << 20
    #: Words encoded as one text; longer texts take more time per word.
    JOINED = 50
    #: Memory that the known words may take, and what one takes besides its characters and ids.
    CACHE_BYTES, ENTRY_BYTES = 64 << 20, 180
    MARK = "\u2026"

    def __init__(self, tokenizer_file: str, space_starts_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # An added token's text may hold or end at a space; such vocabularies are not cut.
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = any(re.search(r"\s", text) for text in added)
        self.known: dict[str, bytes] = {}
        self.room = self.CACHE_BYTES
        self.before = " " if space_starts_word else ""
        self.between = " " if space_starts_word else f" {self.MARK} "
        vocabulary = self.tokenizer.get_vocab()
        self.starts = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts[[at for token, at in vocabulary.items() if token.startswith("\u0120")]] = space_starts_word
        if not space_starts_word:
            mark = np.frombuffer(self._batch([self.MARK])[0], np.uint32)
            if len(mark) == 1:  # otherwise no mark is found, and words are encoded one by one
                self.starts[mark] = True

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; a null text has none."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= self.GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        if self.whole:
            yield from self._batch(texts)
            return
        split = [self._split(text) for text in texts]
        firsts = self._batch([words[0] for words in split])
        found = [list(map(self.known.get, words)) for words in split]
        gaps = [[at for at, ids in enumerate(own) if ids is None] if None in own else () for own in found]
        new = self._encode_words(list({words[at] for words, missing in zip(split, gaps) for at in missing}))
        for first, words, own, missing in zip(firsts, split, found, gaps):
            for at in missing:
                own[at] = new[words[at]]
            own[0] = first
            yield b"".join(own)
        # Common words come early; once the cache is full, later ones are not kept.
        if self.room > 0:
            self.known.update(new)
            self.room -= sum(map(len, new)) + sum(map(len, new.values())) + self.ENTRY_BYTES * len(new)

    def _split(self, text: str) -> list[str]:
        if not self.before:
            return self.STOP.sub(" .", self.COMMA.sub(" ,", text.replace("\n", " "))).split(" ")
        return self.CUT.split(text) if self.BESIDE_SPACE.search(text) else text.split(" ")

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that follow a space."""
        groups = [words[at:at + self.JOINED] for at in range(0, len(words), self.JOINED)]
        found: dict[str, bytes] = {}
        alone = []
        skip = 0 if self.before else 4  # the mark is no part of the word after it
        for group, joined in zip(groups, self._batch([self.before + self.between.join(g) for g in groups])):
            starts = (4 * np.flatnonzero(self.starts[np.frombuffer(joined, np.uint32)])).tolist()
            firsts = [at + skip for at in starts] if self.before else [0, *(at + skip for at in starts)]
            ends = [*starts[1:], len(joined)] if self.before else [*starts, len(joined)]
            if len(firsts) == len(group):
                found.update(zip(group, [joined[a:b] for a, b in zip(firsts, ends)]))
            else:  # a word holds the mark itself
                alone += group
        found.update(zip(alone, self._batch([self.before + word for word in alone])))
        return found

    def _batch(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, space_starts_word: bool) -> Encoder:
    """One encoder per vocabulary and Python worker, whose known words serve later tasks too."""
    return Encoder(tokenizer_file, space_starts_word)
