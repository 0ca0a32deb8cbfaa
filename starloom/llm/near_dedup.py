"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set holds its distinct runs of five words (A-Z in lower case); a shorter text is
one run of all its words. Documents with equal sets collapse to one node first, so copies cost
one aggregation. Each node's signature is then written in several orders, one per tree,
and every tree is sorted as a whole. Neighbours that share at least ``MIN_DEPTH`` leading
values are candidates. The depth adapts to the region: where few nodes share a prefix all
of them are compared. Where many do, those with the longest common prefixes are compared
first, and the most similar of these are kept. The sort splits a crowded region over many tasks.

Candidates are confirmed on their full sets. Those that fail may still belong together through
a third text, so their nodes are tried with the most linked texts around the other side.
At last every crowded region that still holds several groups is searched in full: all its
pairs of different groups are compared on their full sets, large regions in blocks.

Documents without words have an empty set and link with nothing. Rows with a null id are not
linked either; they have no component and are kept. Repeated rows share a component.
Other columns are ignored by ``near_duplicates`` and kept by ``drop_near_duplicates``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import Windows, WordHashes, as_bytes, stored
from starloom.llm.components import connected_components

SHINGLE = 5
TREES = 12
OWN_VALUES = 4
MIN_DEPTH = 3
NEIGHBOURS = 8
WINDOW = 32
VALUES = TREES * OWN_VALUES
#: Standard errors by which an estimate may fall short of the threshold.
SLACK = 5
CHUNK = 4096
#: Rows and shingles of a crowded region that one block holds at most on average.
BLOCK_ROWS = 2048
BLOCK_SHINGLES = 1 << 22
#: Shingles in more than this share of a block's sets are counted by matrix products.
COMMON = 1 / 16
MULTIPLIERS = np.random.default_rng(20).integers(1, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


class ShingleSets:
    """The sorted distinct shingle hashes of a text."""

    def __init__(self):
        self.hashes, self.windows = WordHashes(), Windows()

    def of(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        return np.unique(self.windows.all(self.hashes.of(words), min(SHINGLE, len(words))))


def signature(shingles: np.ndarray) -> bytes:
    """The minimum of each hash function over the set, big-endian so that bytes sort as numbers."""
    low = np.full(VALUES, (1 << 64) - 1, np.uint64)
    for start in range(0, len(shingles), CHUNK):
        part = shingles[None, start:start + CHUNK] * MULTIPLIERS[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(">u4").tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sets = ShingleSets()
    for batch in batches:
        found = [sets.of(text) for text in as_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(s) for s in found], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found], pa.binary()),
            pa.array([signature(s) for s in found], pa.binary()),
        ], ["doc_id", "n_shingles", "content", "signature"])


def _neighbours(limit: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds pairs of rows in sorted trees whose estimated similarity reaches ``limit``.

    A region is a run of rows that share their first ``MIN_DEPTH`` values. Each row is compared
    with the ``WINDOW`` rows before it in its region, those with the longest common prefixes.
    The first ``NEIGHBOURS`` rows of a region keep all their pairs, later ones the best on either side;
    ``_crowded_links`` compares the others.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, node = np.zeros(0, np.int32), np.zeros(0, np.int64)
        order = np.zeros((0, VALUES), np.uint32)
        for batch in batches:
            held = min(len(node), WINDOW)
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, VALUES)
            tree = np.concatenate([tree[-WINDOW:], batch.column(0).to_numpy()])
            order = np.concatenate([order[-WINDOW:], values])
            node = np.concatenate([node[-WINDOW:], batch.column(2).to_numpy()])
            rows = np.arange(len(node))
            starts = np.ones(len(node), bool)
            starts[1:] = (tree[1:] != tree[:-1]) | (order[1:, :MIN_DEPTH] != order[:-1, :MIN_DEPTH]).any(axis=1)
            place = rows - np.maximum.accumulate(np.where(starts, rows, 0))
            found = [(rows[:0], rows[:0], np.zeros(0))]
            for distance in range(1, WINDOW + 1):
                later = held + np.flatnonzero(place[held:] >= distance)
                likely = (order[later] == order[later - distance]).mean(axis=1)
                near = likely >= limit
                found.append((later[near], later[near] - distance, likely[near]))
            later, earlier, likely = map(np.concatenate, zip(*found))
            keep = (place[later] < NEIGHBOURS) | _best(later, likely) | _best(earlier, likely)
            one, other = node[later[keep]], node[earlier[keep]]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(one, other)), pa.array(np.minimum(one, other))],
                                             ["a", "b"])

    return find


def _best(group: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Marks the first entry with the highest score of each group."""
    ranked = np.lexsort((-score, group))
    marks = np.zeros(len(group), bool)
    marks[ranked[np.flatnonzero(np.diff(group[ranked], prepend=-1))]] = True
    return marks


def _candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a > b) of forest neighbours whose estimated similarity can reach the threshold."""
    turned = lambda at: F.concat(F.substring("signature", at + 1, 4 * VALUES), F.substring("signature", 1, at))
    trees = F.array(*[F.struct(F.lit(t).alias("tree"), turned(4 * OWN_VALUES * t).alias("order"))
                      for t in range(TREES)])
    rows = nodes.select(F.explode(trees).alias("t"), "node").select("t.tree", "t.order", "node")
    limit = percent / 100 - SLACK * (percent / 100 * (1 - percent / 100) / VALUES) ** 0.5
    return rows.repartitionByRange("tree", "order", "node").sortWithinPartitions("tree", "order", "node") \
        .mapInArrow(_neighbours(limit), "a long, b long").distinct()


def _crowded(nodes: DataFrame) -> DataFrame:
    """The nodes of every region with more than ``NEIGHBOURS`` rows, and the number of blocks it needs."""
    heads = F.array(*[F.xxhash64(F.lit(t), F.substring("signature", 4 * OWN_VALUES * t + 1, 4 * MIN_DEPTH))
                      for t in range(TREES)])
    rows = nodes.select(F.explode(heads).alias("region"), "node", "n_shingles")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES))
    large = rows.groupBy("region").agg(F.count("*").alias("size"), blocks.alias("blocks")) \
        .where(F.col("size") > NEIGHBOURS).drop("size")
    return rows.join(large, "region").select("region", "node", "blocks")


def _sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Full shingle sets of the nodes in ``wanted``, made from their texts again.

    The join is on the document id; on large inputs Spark filters the scan of the texts
    with a Bloom filter of the wanted ids before it shuffles them.
    """
    wanted = wanted.distinct().join(nodes, "node").select("node", "content")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets()
        for batch in batches:
            for node, content, text in zip(batch.column(0), batch.column(1).to_pylist(),
                                           as_bytes(batch.column(2))):
                found = sets.of(text)
                if xxhash.xxh3_128_digest(found.tobytes()) == content:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([node.as_py()], pa.int64()),
                         pa.array([found.view(np.int64)], pa.list_(pa.int64()))], ["node", "shingles"])

    return wanted.join(docs, wanted.node == docs.doc_id).select("node", "content", "text") \
        .mapInArrow(build, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b") \
        .where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b")


def _joined_groups(pairs: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the confirmed ``links`` and of those that hubs add.

    Edited copies of one text may each be similar to that text alone, which a crowded region
    hides among them. So where a pair lies in different components, each node is tried with
    two hubs: of its candidate's neighbours and of its candidate's component, the ones with
    the most links. This goes on until it finds no further link.
    """
    parts, left = connected_components(links), pairs.select("a", "b")
    part = lambda name: parts.select(F.col("node").alias(name), F.col("component").alias(f"{name}_part"))
    apart = lambda some: some.join(part("a"), "a", "left").join(part("b"), "b", "left") \
        .withColumn("a_part", F.coalesce("a_part", "a")).withColumn("b_part", F.coalesce("b_part", "b")) \
        .where("a_part != b_part")
    turned = lambda some: some.unionByName(some.select(F.col("b").alias("a"), F.col("a").alias("b"),
                                                       F.col("b_part").alias("a_part"), F.col("a_part").alias("b_part")))
    while True:
        left = stored(apart(left.select("a", "b")), "near_apart")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        linked = both.groupBy(F.col("b").alias("hub")).agg(F.count("*").alias("links"))
        most = F.max_by("hub", F.struct("links", "hub")).alias("hub")
        near = both.withColumnRenamed("b", "hub").join(linked, "hub").groupBy(F.col("a").alias("b")).agg(most)
        top = parts.join(linked, parts.node == linked.hub).groupBy(F.col("component").alias("b_part")).agg(most)
        sides = turned(left)
        tries = sides.join(near, "b").select("a", F.col("hub").alias("b")) \
            .unionByName(sides.select("a", "b_part").distinct().join(top, "b_part").select("a", F.col("hub").alias("b")))
        fresh = stored(_confirmed(tries.distinct(), sets, percent), "near_links")
        if fresh.isEmpty():
            return parts
        links = links.unionByName(fresh)
        parts = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                     .unionByName(fresh))


def shared_counts(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """How many shingles the sets i < j have in common, at [i, j]; ``shingles`` holds set after set."""
    n = len(sizes)
    order = np.argsort(shingles, kind="stable")
    row = np.repeat(np.arange(n), sizes)[order]
    slot = np.cumsum(np.diff(shingles[order], prepend=shingles[order[:1]]) != 0)
    often = np.bincount(slot)
    common = often > max(NEIGHBOURS, n * COMMON)
    both = np.zeros((n, n), np.float32)

    dense = common[slot]
    place, rows = (np.cumsum(common) - 1)[slot[dense]], row[dense]
    for first in range(0, int(common.sum()), CHUNK):
        start, end = np.searchsorted(place, [first, first + CHUNK])
        marks = np.zeros((n, place[end - 1] + 1 - first), np.float32)
        marks[rows[start:end], place[start:end] - first] = 1
        both += marks @ marks.T

    slot, row = slot[~dense], row[~dense]
    for distance in range(1, len(slot)):
        same = np.flatnonzero(slot[distance:] == slot[:-distance])
        if not len(same):
            break
        np.add.at(both.reshape(-1), row[same] * n + row[same + distance], np.float32(1))
    return both


def _group_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Compares all sets of different groups, and links each two groups that belong together once."""

    def find(table: pa.Table) -> pa.Table:
        group = table.column("component").to_numpy().copy()
        sets = [part for part in table.column("shingles").chunks if len(part)]
        sizes = np.concatenate([part.value_lengths().to_numpy() for part in sets]).astype(np.int64)
        shared = shared_counts(sizes, np.concatenate([part.flatten().to_numpy() for part in sets]))
        one, other = [], []
        for row in range(len(group) - 1):
            both = shared[row, row + 1:].astype(np.int64)
            near = 100 * both >= percent * (sizes[row] + sizes[row + 1:] - both)
            fresh = np.setdiff1d(group[row + 1:][near], group[row])
            if len(fresh):
                one += [group[row]] * len(fresh)
                other += fresh.tolist()
                group[np.isin(group, fresh)] = group[row]
        return pa.table({"a": pa.array(one, pa.int64()), "b": pa.array(other, pa.int64())})

    return find


def _crowded_links(crowded: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components of ``parts`` that meet in a crowded region.

    A region of one or two blocks is one task; a larger one has a task for every two of its blocks.
    """
    rows = crowded.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = rows.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("region")
    tasks = rows.join(mixed, "region").withColumn("block", F.expr("pmod(xxhash64(node), blocks)")) \
        .withColumn("other", F.explode(F.expr(
            "if(blocks <= 2, array(block), filter(sequence(0L, blocks - 1), b -> b != block))"))) \
        .select("region", "node", "component",
                F.expr("if(blocks <= 2, 0L, least(block, other))").alias("first"),
                F.expr("if(blocks <= 2, 0L, greatest(block, other))").alias("second"))
    return tasks.join(sets, "node").select("region", "first", "second", "component", "shingles") \
        .groupBy("region", "first", "second").applyInArrow(_group_links(percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id reachable) and kept.

    Two documents are linked when their sets' intersection is at least ``percent`` hundredths
    of their union.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = stored(docs.mapInArrow(
        _describe, "doc_id long, n_shingles long, content binary, signature binary"), "signatures")
    nodes = stored(described.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("content", "signature", "n_shingles")
                   .agg(F.min("doc_id").alias("node")), "near_nodes")
    pairs = stored(_candidates(nodes, percent), "near_pairs")
    crowded = stored(_crowded(nodes), "near_crowded")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(crowded.select("node"))
    sets = stored(_sets(docs, nodes, wanted), "near_sets")

    parts = _joined_groups(pairs, stored(_confirmed(pairs, sets, percent), "near_links"), sets, percent)
    links = stored(_crowded_links(crowded, parts, sets, percent), "near_links")
    if not links.isEmpty():
        parts = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                     .unionByName(links))

    groups = stored(nodes.join(parts, "node", "left")
                    .select("content", F.coalesce("component", "node").alias("component")), "near_groups")
    return described.join(groups, "content", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component")))
        .otherwise(F.col("doc_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, *, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Ids are taken to be unique: rows that repeat an id stay or go together. Rows with a null id all stay.
    """
    found = near_duplicates(docs, percent, id_col=id_col, text_col=text_col)
    gone = found.where("NOT kept").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs[f"`{id_col}`"] == gone["__gone"], "left_anti")
