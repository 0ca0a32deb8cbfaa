"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Vectors are rounded down to whole numbers, ordered by label and along a Hilbert curve, and stored
as Parquet in blocks. Each block has a zone map: its smallest and largest label and, per dimension,
its smallest and largest component. Interval arithmetic on it bounds every score that an anchor can
reach in the block, so the blocks that can't hold a wanted score are never read.

A search takes slices of anchors to tiles of blocks. What a task holds is bounded by the size of a
slice and of a tile, whatever the number of anchors, rows or labels, and only the best rows of each
tile are merged. The whole work still grows with anchors times rows, less what the bounds exclude.

Rows without an id, label or vector take no part, nor do those with a component that is null or not
finite. Exact copies of a row count once. A shorter vector counts as if zeros followed. Ties go to
the smaller id. An empty table gives an empty result. Scores that don't fit into a 64-bit integer
are an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored

BLOCK_ROWS, TILE_ROWS = 2048, 1 << 17
#: Anchors in a slice: few for few anchors, so that all cores have work.
LEAST_SLICE, LARGEST_SLICE, SLICES = 128, 1 << 14, 16
CURVE_BITS = 4
WINDOWS_AT_ONCE = 512
FAR = 1 << 62
ROWS = "id long, label long, vector binary, curve binary"
PACK = "size int, width int, ids binary, labels binary, vectors binary"
BLOCKS = f"tile int, block long, label_low long, label_high long, low binary, high binary, {PACK}"
FOUND = "slice int, anchor int, window int, id long, score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve, as rows of bytes, of points with ``bits`` bits a dimension.

    Skilling's transposition (2004): undo the rotations from the highest bit down, then Gray-code.
    """
    x = cells.astype(np.uint32).T.copy()
    levels = [1 << b for b in range(bits - 1, 0, -1)]
    for level in levels:
        below = np.uint32(level - 1)
        for axis in x:
            turned = (axis & level) != 0
            swapped = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    for before, axis in zip(x, x[1:]):
        axis ^= before
    flip = np.zeros_like(x[0])
    for level in levels:
        flip ^= np.where(x[-1] & level, np.uint32(level - 1), np.uint32(0))
    x ^= flip
    planes = [(x >> b) & 1 for b in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _whole_vectors(vectors: DataFrame, scale: int, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """Usable rows with components rounded down to whole numbers, and their places on the curve."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column(2)
            sizes = np.diff(lists.offsets.to_numpy())
            matrix = np.zeros((len(sizes), max(sizes.max(), 1)))
            matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            matrix = np.floor(matrix * scale)
            if np.abs(matrix).max() >= FAR:
                raise ValueError("vector components are too large for 64-bit scores")
            typical = scale / np.sqrt(matrix.shape[1])
            cells = np.floor((1 + matrix / (np.abs(matrix) + typical)) * (1 << CURVE_BITS - 1))
            keys = hilbert_keys(cells.clip(0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            whole = matrix.astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes() for row in whole], pa.binary()),
                 pa.array([key.tobytes() for key in keys], pa.binary())], ["id", "label", "vector", "curve"])

    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                            F.col(vector_col).cast("array<double>").alias("vector")) \
        .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL") \
        .where("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    return usable.mapInArrow(convert, ROWS)


def _in_order(rows: DataFrame, parts: int) -> DataFrame:
    """Dealt and sorted by label and curve; the id splits a vector that many rows share."""
    order = ("label", "curve", "id", "vector")
    return rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)


def _matrices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of up to ``rows`` sorted rows at a time, copies left out."""
    own, last = [], None

    def matrix() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = np.zeros((len(own), max(len(v) for _, _, v in own) // 8), np.int64)
        for at, (_, _, vector) in enumerate(own):
            vectors[at, :len(vector) // 8] = np.frombuffer(vector, np.int64)
        return np.array([i for i, _, _ in own]), np.array([label for _, label, _ in own]), vectors

    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in ("id", "label", "vector"))):
            if row != last:
                own.append(row)
                last = row
            if len(own) == rows:
                yield matrix()
                own = []
    if own:
        yield matrix()


def _pack(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> dict:
    return {"size": len(ids), "width": vectors.shape[1], "ids": ids.tobytes(), "labels": labels.tobytes(),
            "vectors": vectors.tobytes()}


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64),
            np.frombuffer(row["vectors"], np.int64).reshape(row["size"], row["width"]))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tile = TaskContext.get().partitionId()
    for number, (ids, labels, vectors) in enumerate(_matrices(batches, BLOCK_ROWS)):
        yield _batch([{"tile": tile, "block": tile << 32 | number, "label_low": labels.min(), "label_high": labels.max(),
                       "low": vectors.min(0).tobytes(), "high": vectors.max(0).tobytes(), **_pack(ids, labels, vectors)}],
                     BLOCKS)


def _to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for number, columns in enumerate(_matrices(batches, LARGEST_SLICE)):
        yield _batch([{"slice": part << 12 | number, **_pack(*columns)}], f"slice int, {PACK}")


def _batch(rows: list[dict], kind: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, types[of]) for name, of in (column.split() for column in kind.split(", "))])
    return pa.RecordBatch.from_pylist(rows, schema)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of ``a`` with all rows of ``b``; missing components are zero."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if most < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if most >= FAR:
        raise ValueError("vector components are too large for 64-bit scores")
    return a @ b.T


def needed_blocks(anchors: tuple, windows: np.ndarray, zones: list[dict], same: bool, count: int) -> list[int]:
    """The blocks of a tile that may hold one of the best ``count`` rows in some window.

    ``windows`` has rows of (anchor, number, lowest score, highest score).
    """
    _, labels, vectors = anchors
    width = max(vectors.shape[1], *(len(zone["low"]) // 8 for zone in zones))
    low, high = np.zeros((2, len(zones), width), np.int64)
    for at, zone in enumerate(zones):
        low[at, :len(zone["low"]) // 8] = np.frombuffer(zone["low"], np.int64)
        high[at, :len(zone["high"]) // 8] = np.frombuffer(zone["high"], np.int64)
    up, down = vectors.clip(min=0), vectors.clip(max=0)
    upper, lower = _product(up, high) + _product(down, low), _product(up, low) + _product(down, high)
    sizes = np.array([zone["size"] for zone in zones])
    first, last = (np.array([zone[name] for zone in zones]) for name in ("label_low", "label_high"))
    needed = np.zeros(len(zones), bool)
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        anchor, _, least, most = windows[at:at + WINDOWS_AT_ONCE].T
        label, top, bottom = labels[anchor][:, None], upper[anchor], lower[anchor]
        inside, only = (first <= label) & (label <= last), (first == label) & (label == last)
        possible, sure = (inside, only) if same else (~only, ~inside)
        possible = possible & (top >= least[:, None]) & (bottom <= most[:, None])
        sure = sure & (bottom >= least[:, None]) & (top <= most[:, None])
        # So many rows lie in blocks that are surely within the window that lower scores can't be wanted.
        floor = np.where(sure, bottom, -FAR)
        order = np.argsort(-floor, axis=1)
        enough = np.cumsum(np.take_along_axis(np.where(sure, sizes, 0), order, 1), axis=1) > count
        reached = np.take_along_axis(np.take_along_axis(floor, order, 1), enough.argmax(1)[:, None], 1)
        needed |= (possible & (top >= np.where(enough.any(1)[:, None], reached, -FAR))).any(0)
    return [zone["block"] for zone, wanted in zip(zones, needed) if wanted]


def best_rows(anchors: tuple, windows: np.ndarray, blocks: Iterator[tuple], same: bool, count: int) -> list[np.ndarray]:
    """Anchor, window, id and score of the best ``count`` rows in each window."""
    own_ids, own_labels, vectors = anchors
    ids = np.full((len(windows), count), FAR)
    scores = np.full((len(windows), count), -FAR)
    for block_ids, block_labels, block in blocks:
        products = _product(vectors, block)
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            anchor, _, least, most = windows[at:at + WINDOWS_AT_ONCE].T
            best, known = scores[at:at + WINDOWS_AT_ONCE], ids[at:at + WINDOWS_AT_ONCE]
            own = products[anchor]
            fits = (own >= np.maximum(least, best[:, -1])[:, None]) & (own <= most[:, None]) \
                & ((block_labels == own_labels[anchor][:, None]) == same) & (block_ids != own_ids[anchor][:, None])
            if len(block_ids) > count:  # equal scores at the border all stay until their ids are compared
                ranked = np.where(fits, own, -FAR)
                fits &= own >= np.partition(ranked, -count, axis=1)[:, -count, None]
            row, column = np.nonzero(fits)
            if not len(row):
                continue
            rows = np.concatenate([row, np.repeat(np.arange(len(best)), count)])
            values = np.concatenate([own[row, column], best.ravel()])
            names = np.concatenate([block_ids[column], known.ravel()])
            order = np.lexsort((names, -values, rows))
            rows = rows[order]
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
            kept = rank < count
            best[rows[kept], rank[kept]] = values[order][kept]
            known[rows[kept], rank[kept]] = names[order][kept]
    window, rank = np.nonzero(scores > -FAR)
    return [windows[window, 0], windows[window, 1], ids[window, rank], scores[window, rank]]


def _windows(column: list[dict]) -> np.ndarray:
    return np.array([[w["anchor"], w["window"], w["least"], w["most"]] for w in column], np.int64).reshape(-1, 4)


def search(slices: DataFrame, blocks: DataFrame, tiles: int, same: bool, count: int) -> DataFrame:
    """For each window of each anchor, the best ``count`` rows of the same or of another label."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chosen = needed_blocks(_unpack(row), _windows(row["windows"]), row["zones"], same, count)
                yield _batch([{"slice": row["slice"], "block": block} for block in chosen], "slice int, block long")

    def read(given: pa.Table, own: pa.Table) -> pa.Table:
        names = [column.split()[0] for column in FOUND.split(", ")]
        rows = own.to_pylist()
        if not rows or not given.num_rows:
            return pa.table([[]] * 5, pa.schema(zip(names, [pa.int32()] * 3 + [pa.int64()] * 2)))
        blocks = (_unpack(given.slice(at, 1).to_pylist()[0]) for at in range(given.num_rows))
        anchor, window, ids, scores = best_rows(_unpack(rows[0]), _windows(rows[0]["windows"]), blocks, same, count)
        columns = [pa.array(np.full(len(ids), rows[0]["slice"]), pa.int32()), pa.array(anchor, pa.int32()),
                   pa.array(window, pa.int32()), pa.array(ids), pa.array(scores)]
        return pa.table(columns, names)

    zones = blocks.groupBy("tile").agg(F.collect_list(F.struct(
        "block", "size", "label_low", "label_high", "low", "high")).alias("zones"))  # a tile has a bounded number
    placed = slices.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    chosen = placed.join(zones, "tile").mapInArrow(choose, "slice int, block long")
    found = blocks.join(chosen, "block").groupBy("slice", "tile") \
        .cogroup(placed.groupBy("slice", "tile")).applyInArrow(read, FOUND)
    return found.withColumn("rank", F.expr(
        "row_number() OVER (PARTITION BY slice, anchor, window ORDER BY score DESC, id)")).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: str, *, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, scale: int = 256, id_col: str = "id", label_col: str = "label",
                   vector_col: str = "vector") -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best ``negatives``
    rows of other labels that score from ``least_percent`` to ``most_percent`` of the positive.

    ``anchors`` is a SQL condition on the column ``id``. Scores are inner products of the vectors,
    multiplied by ``scale`` and rounded down component by component.
    """
    rows = stored(_whole_vectors(vectors, scale, id_col, label_col, vector_col), "whole_vectors")
    asking = rows.where(anchors)
    tiles = max(1, -(-rows.count() // TILE_ROWS))
    in_slice = min(LARGEST_SLICE, max(LEAST_SLICE, (n_anchors := asking.count()) // SLICES))
    blocks = stored(_in_order(rows, tiles).mapInArrow(_to_blocks, BLOCKS), "vector_blocks")
    slices = stored(_in_order(asking, max(1, -(-n_anchors // in_slice))).mapInArrow(_to_slices, f"slice int, {PACK}"),
                    "anchor_slices")

    whole = F.expr(f"""transform(sequence(0, size - 1), a -> struct(
        a AS anchor, 0 AS window, {-FAR + 1}L AS least, {FAR}L AS most))""")
    near = stored(search(slices.withColumn("windows", whole), blocks, tiles, True, positives), "positives")

    least = F.expr(f"({least_percent} * score + 99 - pmod({least_percent} * score + 99, 100)) div 100")
    most = F.expr(f"({most_percent} * score - pmod({most_percent} * score, 100)) div 100")
    bounds = near.groupBy("slice").agg(F.collect_list(F.struct(  # at most positives times the size of a slice
        "anchor", F.col("rank").alias("window"), least.alias("least"), most.alias("most"))).alias("windows"))
    far = search(slices.join(bounds, "slice"), blocks, tiles, False, negatives)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["slice"]] * len(ids), pa.int32()), pa.array(range(len(ids)), pa.int32()), pa.array(ids)],
                    ["slice", "anchor", "anchor_id"])

    names = slices.select("slice", "ids").mapInArrow(name, "slice int, anchor int, anchor_id long")
    pairs = near.select("slice", "anchor", F.col("rank").alias("window"), F.col("id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return far.join(pairs, ["slice", "anchor", "window"]).join(names, ["slice", "anchor"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
