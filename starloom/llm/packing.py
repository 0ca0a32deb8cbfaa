"""Pack documents into sequences of a fixed size by exact-complement hashing.

Only documents longer than a sequence are cut; the first piece takes the remainder and the
others fill whole sequences. Packing then needs nothing but how many pieces there are of each
length, at most ``size`` numbers. For the longest piece left, the free room is looked up among
the lengths still available: one piece that fills it exactly, or two, or three. Without such
a combination the longest piece that fits goes in and the search goes on with what remains.
A pattern is used as often as its lengths last, so the plan stays small at any corpus size.

The pieces are numbered per length where they are cut, and each finds its sequence and offset by
its number. The plan is broadcast; it is bounded by ``size``, not by the data.

A null or empty text is a single end id. Null and repeated ids are packed row by row. Other
columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import encoder, stored

BATCH_BYTES = 8 << 20
PIECES = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
          ("part", pa.int32()), ("number", pa.int64()), ("ids", pa.binary())]


def piece_bounds(n: int, size: int) -> list[tuple[int, int]]:
    """Start and end of a document's pieces."""
    first = n if n <= size else n % size or size
    return [(0, first), *((at, at + size) for at in range(first, n, size))]


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048, *, space_starts_word: bool = True,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and cut it.

    ``part`` and ``number`` number the pieces of one length within one task. Store the result
    before packing it: another run may deal the rows to other tasks.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = Counter(), TaskContext.get().partitionId()
        rows, held = [], 0
        for batch in batches:
            texts = encoder(tokenizer_file, space_starts_word).encode(batch.column(1).to_pylist())
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                ids += end
                for piece, (first, last) in enumerate(piece_bounds(len(ids) // 4, size)):
                    rows.append((doc_id, piece, first, last - first, part, seen[last - first],
                                 ids[4 * first:4 * last]))
                    seen[last - first] += 1
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, part int, number long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), PIECES)],
                                      [name for name, _ in PIECES])


class Lengths:
    """How many pieces of each length are left."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left = np.zeros(size + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n

    def longest(self, room: int) -> int:
        found = np.flatnonzero(self.left[1:room + 1])
        return int(found[-1]) + 1 if len(found) else 0

    def exact(self, room: int) -> list[int]:
        """One, two or three available lengths that add up to ``room``, long ones first."""
        return self._single(room) or self._pair(room) or self._triple(room)

    def _single(self, room: int) -> list[int]:
        return [room] if self.left[room] else []

    def _pair(self, room: int) -> list[int]:
        low = np.arange(1, room // 2 + 1)
        enough = (self.left[low] > (low * 2 == room)) & (self.left[room - low] > 0)
        at = int(enough.argmax()) if enough.any() else -1
        return [room - int(low[at]), int(low[at])] if at >= 0 else []

    def _triple(self, room: int) -> list[int]:
        for first in np.flatnonzero(self.left[:room - 1])[::-1].tolist():
            if 3 * first < room:
                break
            self.left[first] -= 1
            rest = self._pair(room - first)
            self.left[first] += 1
            if rest:
                return [first, *rest]
        return []


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[Counter, int]]:
    """Patterns (pieces per length) and how many sequences follow each."""
    lengths, plan = Lengths(counts, size), []
    while longest := lengths.longest(size):
        pattern, room = Counter([longest]), size - longest
        lengths.left[longest] -= 1
        while room:
            fitting = lengths.exact(room) or [n for n in [lengths.longest(room)] if n]
            if not fitting:
                break
            for length in fitting:
                pattern[length] += 1
                lengths.left[length] -= 1
                room -= length
        more = min(int(lengths.left[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            lengths.left[length] -= more * n
        plan.append((pattern, more + 1))
    return plan


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """The stored pieces with sequence_id and offset in place of ``part`` and ``number``."""
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rows, used, sequence = [], Counter(), 0
    for pattern, times in plan_sequences(counts, size):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            rows.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    plan = pieces.sparkSession.createDataFrame(
        rows, "plan_length long, first long, last long, each long, sequence long, place long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.col("rank") - F.col("first")
    return pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("number")) \
        .join(F.broadcast(plan), (F.col("length") == F.col("plan_length")) & (F.col("rank") >= F.col("first"))
              & (F.col("rank") < F.col("last"))) \
        .select(*[c for c in pieces.columns if c not in ("part", "number")],
                (F.col("sequence") + F.floor(own / F.col("each"))).alias("sequence_id"),
                (F.col("place") + own % F.col("each") * F.col("length")).alias("offset"))


def join_sequences(packed: DataFrame) -> DataFrame:
    """The packed pieces' ids as whole sequences, each of at most the packing size."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(ordered["ids"], "")).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    pieces = cut_pieces(docs, tokenizer_file, end_id, size).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces"), size)
