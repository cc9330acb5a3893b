"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A vantage point splits fingerprints into a ball around it and the rest.  By the
triangle inequality, a close pair that the border separates has its inner half
just inside the border, so that thin shell is copied to the outer side and both
sides can be searched alone.  The upper part of one tree deals the corpus to
shards; each shard builds the lower part for itself and compares fingerprints only
in the leaves.  Linked fingerprints are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved
from quarry.llm.components import connected_components

SEED = 42
MAX_DISTANCE = 3
LEAF = 256
#: Fingerprints that the upper tree is grown on.
SAMPLE = 32_768
#: Fingerprints in a shard: a small share of them all, but not over SHARD_ROWS.  Each border
#: copies its shell, so shards are no smaller than they need to be.
SHARDS, SHARD_ROWS = 16, 250_000
#: Tasks that shards are dealt to; their few bytes would otherwise be merged into one or two.
MOST_TASKS = 10_000
#: Shingles counted at a time, so that very long texts need little memory.
BLOCK = 65_536


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer words than a shingle is one shingle.  A bit is set if over half of the
    shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - words_per_shingle + 1)
    ends = ends[-last:]
    hashed = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, last, BLOCK):
        spans = zip(starts[at:min(at + BLOCK, last)].tolist(), ends[at:at + BLOCK].tolist())
        found = np.array([hashed(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint bigint) for every row of docs(doc_id, text)."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def choose_border(prints: np.ndarray, distance: int) -> tuple[np.uint64, int, np.ndarray] | None:
    """A vantage point, the radius of its ball and all distances to it.

    The radius keeps the larger side smallest, their shared shell included.  None if every
    radius leaves nearly all on one side: such fingerprints lie too close together.
    """
    point = prints[len(prints) // 2]
    away = np.bitwise_count(prints ^ point)
    inside = np.cumsum(np.bincount(away, minlength=65))
    radius = np.arange(65)
    outside = len(prints) - np.where(radius >= distance, inside[np.maximum(radius - distance, 0)], 0)
    best = int(np.maximum(inside, outside).argmin())
    return (point, best, away) if max(inside[best], outside[best]) <= 0.9 * len(prints) else None


def sides(away: np.ndarray, radius: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Who is searched inside the ball, and who outside; the shell is in both."""
    return away <= radius, away > radius - distance


@dataclass
class Branch:
    """An inner node of the upper tree; shards are the numbers at its ends."""

    point: np.uint64
    radius: int
    inner: Branch | int
    outer: Branch | int


def grow(sample: np.ndarray, largest: float, distance: int) -> tuple[Branch | int, int]:
    """A tree whose ends hold at most `largest` of the sample, and the number of its ends."""
    ends = 0

    def split(prints: np.ndarray) -> Branch | int:
        nonlocal ends
        border = choose_border(prints, distance) if len(prints) > max(largest, 8) else None
        if border is None:
            ends += 1
            return ends - 1
        point, radius, away = border
        inner, outer = sides(away, radius, distance)
        return Branch(point, radius, split(prints[inner]), split(prints[outer]))

    return split(sample), ends


def route(tree: Branch | int, prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of the fingerprints that are searched in it."""
    todo = [(tree, np.arange(len(prints)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, int):
            yield node, rows
        elif len(rows):
            inner, outer = sides(np.bitwise_count(prints[rows] ^ node.point), node.radius, distance)
            todo += [(node.inner, rows[inner]), (node.outer, rows[outer])]


def link(prints: np.ndarray, distance: int = MAX_DISTANCE) -> np.ndarray:
    """For each fingerprint, the first place of the group it is linked with, directly or not."""
    group = np.arange(len(prints))
    todo = [group.copy()]
    while todo:
        rows = todo.pop()
        border = choose_border(prints[rows], distance) if len(rows) > LEAF else None
        if border is not None:
            _, radius, away = border
            todo += [rows[side] for side in sides(away, radius, distance)]
            continue
        own = prints[rows]
        for at in range(0, len(rows), step := max(1, 1_000_000 // max(1, len(rows)))):
            close = np.bitwise_count(own[at:at + step, None] ^ own) <= distance
            for i in np.flatnonzero(close.sum(axis=1) > 1):
                groups = np.unique(group[rows[close[i]]])
                if len(groups) > 1:
                    group[np.isin(group, groups[1:])] = groups[0]
    return group


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of docs(doc_id, text).

    Fingerprints link at `distance` or fewer differing bits; component_id is the
    smallest doc_id that links reach, the document itself included.  All texts
    without words (null, empty, blank) have fingerprint 0 and are linked.  Rows
    whose doc_id is null never name a component.  Other columns are ignored.

    Equal fingerprints are one node, however many documents share them, and a
    shard returns one link per fingerprint, never its pairs.
    """
    marked = saved(fingerprints(docs, words_per_shingle), "fingerprints")
    nodes = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    count = nodes.count()
    sample = np.array([r.fingerprint for r in nodes.select("fingerprint").orderBy(F.xxhash64("fingerprint"))
                       .limit(SAMPLE).collect()], np.int64).view(np.uint64)
    tree, shards = grow(sample, min(1 / SHARDS, SHARD_ROWS / max(1, count)) * len(sample), distance)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for shard, rows in route(tree, prints, distance):
                if len(rows):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), shard, np.int32)), *batch.take(pa.array(rows)).columns],
                        names=["shard", "fingerprint", "node"])

    def search(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        order = np.argsort(node)
        node = node[order]
        group = link(table.column("fingerprint").to_numpy()[order].view(np.uint64), distance)
        linked = group != np.arange(len(group))
        return pa.table({"a": node[linked], "b": node[group[linked]]})

    dealt = nodes.where("node is not null").mapInArrow(deal, "shard int, fingerprint bigint, node bigint")
    links = dealt.repartition(min(shards, MOST_TASKS), "shard").groupBy("shard").applyInArrow(search, "a bigint, b bigint")
    joined = connected_components(links)
    named = (nodes.join(joined, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
