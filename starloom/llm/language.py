"""The language of a text, by its words first and by their letters where a word is unknown.

Each known word has a logarithmic frequency per language. A word that was never seen is scored by
the character n-grams of the greatest length at which at least one of its own is known, from
``LONGEST`` letters down to single ones; word ends count as characters. Words add up to the text's
score, and the share of the best language in the sum of likelihoods is the reported certainty.

Words are runs of letters in lower case. A null text and one without a letter get ``und``. Labels
that are null are not learned from; without any labelled text every text is ``und``. Repeated rows
count as often as they come, and empty tables give empty results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST = 5
WORD = re.compile(r"[^\W\d_]+")
#: Words scored lately, kept for later texts.
KEPT_WORDS = 200_000
SMOOTHING = 0.5
SHARES = 1 << 30


def grams(word: str, size: int) -> list[str]:
    """All stretches of ``size`` characters, word ends included; single letters without them."""
    padded = f" {word} " if size > 1 else word
    return [padded[at:at + size] for at in range(len(padded) - size + 1)]


@dataclass(frozen=True)
class Languages:
    """Learned logarithmic frequencies: one row per word or n-gram, one column per language."""

    names: list[str]
    prior: np.ndarray
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray


def fit_languages(docs: DataFrame, per_language: int = 400, features: int = 20_000, languages: int = 500, *,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Languages:
    """Learn from about ``per_language`` texts of each language, picked by a hash.

    Kept are the ``features`` most frequent words and as many n-grams of each length, for the
    ``languages`` most frequent languages. These three bounds hold whatever the size of the table.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.count("*").alias("n"))
             .orderBy(F.desc("n"), "lang").limit(languages).collect()}
    names = sorted(sizes)
    if not names:
        return Languages([], np.zeros(0), {}, {}, np.zeros((1, 0)))
    shares = labelled.sparkSession.createDataFrame(
        [(name, min(SHARES, SHARES * per_language // n)) for name, n in sizes.items()], "lang string, share long")
    picked = labelled.join(F.broadcast(shares), "lang") \
        .where(F.pmod(F.xxhash64("id", "text"), F.lit(SHARES)) < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.update((lang, 0, word) for word in WORD.findall(text.lower()))
            for (lang, _, word), n in list(found.items()):
                for size in range(1, LONGEST + 1):
                    for gram in grams(word, size):
                        found[lang, size, gram] += n
            columns = [*zip(*found)] or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.string()),
                 pa.array(found.values(), pa.int64())], ["lang", "size", "feature", "n"])

    counts = picked.mapInArrow(count, "lang string, size int, feature string, n long") \
        .groupBy("size", "feature", "lang").agg(F.sum("n").alias("n")) \
        .groupBy("size", "feature").agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("by_lang")) \
        .persist()
    column = {name: at for at, name in enumerate(names)}
    known: list[dict[str, int]] = [{}, {}]
    blocks, rows = [], 0
    for size in range(LONGEST + 1):
        top = counts.where(F.col("size") == size).orderBy(F.desc("total"), "feature").limit(features) \
            .select("feature", "by_lang").toArrow()
        block = np.zeros((top.num_rows, len(names)))
        for at, pairs in enumerate(top.column("by_lang").to_pylist()):
            for pair in pairs:
                block[at, column[pair["lang"]]] = pair["n"]
        known[size > 0].update(zip(top.column("feature").to_pylist(), range(rows, rows + len(block))))
        blocks.append(np.log((block + SMOOTHING) / (block.sum(0) + SMOOTHING * max(len(block), 1))))
        rows += len(block)
    counts.unpersist()
    prior = np.log(np.array([sizes[name] for name in names]) / sum(sizes.values()))
    return Languages(names, prior, known[0], known[1], np.concatenate(blocks))


class Scorer:
    """Scores texts one after another and remembers the words it has met."""

    def __init__(self, model: Languages):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.zeros((1 << 16, len(self.model.names)))

    def _score(self, word: str) -> np.ndarray | float:
        at = self.model.words.get(word)
        if at is not None:
            return self.model.weights[at]
        for size in range(LONGEST, 0, -1):
            rows = [row for gram in grams(word, size) if (row := self.model.grams.get(gram)) is not None]
            if rows:
                return self.model.weights[rows].mean(0)
        return 0.0

    def _place(self, word: str) -> int:
        at = self.places[word] = len(self.places)
        if at == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[at] = self._score(word)
        return at

    def best(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood."""
        words = WORD.findall(text.lower()) if text and self.model.names else ()
        if not words:
            return UNKNOWN, 0.0
        if len(self.places) > KEPT_WORDS:
            self._forget()
        known = self.places.get
        places = [at if (at := known(word)) is not None else self._place(word) for word in words]
        total = self.model.prior + self.scores[places].sum(0)
        likely = np.exp(total - total.max())
        return self.model.names[int(total.argmax())], float(likely.max() / likely.sum())


def predict_languages(docs: DataFrame, model: Languages, *, text_col: str = "text") -> DataFrame:
    """The table's columns in a struct ``row``, without the text, and lang_pred and score."""
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != text_col])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            found = [scorer.best(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name for name, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["row", "lang_pred", "score"])

    given = docs.select(others.alias("row"), F.col(text_col).alias("text"))
    return given.mapInArrow(rows, f"row {given.schema['row'].dataType.simpleString()}, lang_pred string, score double")
