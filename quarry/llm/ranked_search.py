"""Ranked search for texts, with a K2-treap over the grid of terms and documents.

Documents are indexed in shards.  A shard's grid has a row for each term, frequent
ones first, and a column for each document; a filled cell holds the term's impact there.
The grid is cut into four, again and again, down to single cells.  Of every part the
tree keeps only whether it is empty and its largest impact, level by level.

A search follows the rows of all its terms down at once.  The parts over one range of
documents bound every score in it; ranges with the highest bound are cut first, and
those that can't reach the best scores found so far are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved

#: A term is a run of ASCII letters and digits and of any characters beyond ASCII.  In UTF-8
#: their bytes are these, A-Z being lower-cased; all others become spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Most documents in a shard.
SHARD_DOCUMENTS = 5000
#: Terms of items, repeats counted, that are searched for in one pass over the shards; every task gets them.
TERMS_PER_PASS = 1_000_000
#: Ranges of documents that are cut in one step of a search.
CUT_AT_ONCE = 64


def terms_of(texts: pa.Array) -> pa.ListArray:
    """The terms of each text in order, perhaps with empty ones among them; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))
    return pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(texts), ends, plain, offset=texts.offset))


@dataclass
class Treap:
    """Levels of the tree from the whole grid down to cells.

    `filled[i]` has four bits for each part of level i: which quarters hold anything.
    Those that do follow each other in level i + 1, in the order of these bits, so
    counting the bits before a quarter finds it.  `impacts[i]` holds their maxima.
    """

    bits: int
    filled: list[np.ndarray]
    ranks: list[np.ndarray]
    impacts: list[np.ndarray]

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> Treap:
        """From the filled cells of a grid, given in any order."""
        bits = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        key = np.zeros(len(rows), np.int64)
        for b in range(bits - 1, -1, -1):
            key = (key << 2) | ((rows >> b & 1) << 1) | (columns >> b & 1)
        order = np.argsort(key)
        key, best = key[order], impacts[order].astype(np.int32)
        filled, maxima = [], [best]
        for _ in range(bits):
            parent = key >> 2
            starts = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1]))) if len(key) else np.zeros(0, np.int64)
            quarters = np.zeros(4 * len(starts), np.uint8)
            quarters[4 * np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(key)))) + (key & 3)] = 1
            filled.append(np.packbits(quarters, bitorder="little"))
            best = np.maximum.reduceat(best, starts) if len(starts) else best
            key = parent[starts]
            maxima.append(best)
        return cls.open(bits, filled[::-1], maxima[::-1])

    @classmethod
    def open(cls, bits: int, filled: list[np.ndarray], impacts: list[np.ndarray]) -> Treap:
        """With the counts of set bits before each byte."""
        ranks = [np.concatenate(([0], np.cumsum(np.bitwise_count(f), dtype=np.int64))) for f in filled]
        return cls(bits, filled, ranks, impacts)

    def quarters(self, level: int, parts: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The places in the next level of a quarter of each part; -1 for empty ones and for parts that are -1."""
        at = 4 * np.maximum(parts, 0) + quarter
        byte, bit = at >> 3, at & 7
        held = self.filled[level][byte]
        place = self.ranks[level][byte] + np.bitwise_count(held & ((1 << bit) - 1).astype(np.uint8))
        return np.where((parts >= 0) & (held >> bit & 1 == 1), place, -1)

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k columns with the highest weighted sum of the rows' impacts, and these sums; ties to the smaller column."""
        if not len(self.impacts[-1]) or not len(rows):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Waiting ranges by level: first column at that level, the part each term's row crosses, and the bound.
        waiting = [(np.zeros(0, np.int64), np.zeros((0, len(rows)), np.int64), np.zeros(0, np.int64)) for _ in range(self.bits + 1)]
        bound = (weights * int(self.impacts[0][0])).sum(keepdims=True)
        waiting[0] = np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64), bound
        while True:
            tops = [bounds.max(initial=0) for _, _, bounds in waiting[:-1]]
            level = int(np.argmax(tops))
            least = scores[-1] if len(scores) == k else 1
            if tops[level] < least:
                return found, scores
            columns, parts, bounds = waiting[level]
            if len(bounds) > CUT_AT_ONCE:
                chosen = np.zeros(len(bounds), bool)
                chosen[np.argpartition(-bounds, CUT_AT_ONCE)[:CUT_AT_ONCE]] = True
                waiting[level] = columns[~chosen], parts[~chosen], bounds[~chosen]
                columns, parts = columns[chosen], parts[chosen]
            else:
                waiting[level] = columns[:0], parts[:0], bounds[:0]
            half = (rows >> (self.bits - level - 1) & 1) << 1
            parts = np.concatenate([self.quarters(level, parts, half), self.quarters(level, parts, half + 1)])
            columns = np.concatenate([2 * columns, 2 * columns + 1])
            bounds = np.where(parts >= 0, self.impacts[level + 1][np.maximum(parts, 0)], 0).astype(np.int64) @ weights
            able = bounds >= least
            columns, parts, bounds = columns[able], parts[able], bounds[able]
            if level + 1 < self.bits:
                waiting[level + 1] = tuple(map(np.concatenate, zip(waiting[level + 1], (columns, parts, bounds))))
                continue
            found, scores = np.concatenate([found, columns]), np.concatenate([scores, bounds])
            order = np.lexsort((found, -scores))[:k]
            found, scores = found[order], scores[order]


@dataclass
class Shard:
    """A grid of terms, the frequent ones first, and documents by doc_id, those without one last."""

    doc_ids: pa.Array
    sizes: np.ndarray
    terms: pa.Array
    found_in: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def lay_out(cls, doc_ids: pa.Array, texts: pa.Array) -> Shard:
        """Documents without terms are left out, as no search finds them."""
        found = terms_of(texts)
        words = found.values.dictionary_encode()
        names, owner = words.dictionary, np.repeat(np.arange(len(texts)), np.diff(found.offsets.to_numpy()))
        real = pc.not_equal(names, "").to_numpy(zero_copy_only=False)
        term = words.indices.to_numpy()
        owner, term = owner[real[term]], term[real[term]].astype(np.int64)
        cells, counts = np.unique(owner * len(names) + term, return_counts=True)
        owner, term = np.divmod(cells, max(1, len(names)))
        sizes = np.bincount(owner, weights=counts, minlength=len(texts)).astype(np.int64)
        unnamed = doc_ids.is_null().to_numpy(zero_copy_only=False)
        order = np.lexsort((doc_ids.fill_null(0).to_numpy(), unnamed, sizes == 0))[:np.count_nonzero(sizes)]
        found_in = np.bincount(term, minlength=len(names))
        frequent = np.argsort(-found_in, kind="stable")[:np.count_nonzero(found_in)]
        column, row = np.empty(len(texts), np.int32), np.empty(len(names), np.int32)
        column[order], row[frequent] = np.arange(len(order)), np.arange(len(frequent))
        return cls(doc_ids.take(pa.array(order)), sizes[order], names.take(pa.array(frequent)), found_in[frequent], row[term], column[owner], counts)


def shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[Shard]:
    """The grids of batches of (doc_id, text)."""
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            yield Shard.lay_out(*batch.slice(at, most).columns)


def count_terms(docs: DataFrame, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """(n_docs, n_terms, terms, found_in) of each shard: its sizes, and how many documents hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_documents):
            lists = [pa.ListArray.from_arrays([0, len(v)], v) for v in (shard.terms.cast(pa.string()), pa.array(shard.found_in))]
            yield pa.RecordBatch.from_arrays([pa.array([len(shard.sizes)]), pa.array([int(shard.sizes.sum())]), *lists],
                                             names=["n_docs", "n_terms", "terms", "found_in"])

    return docs.mapInArrow(count, "n_docs bigint, n_terms bigint, terms array<string>, found_in array<bigint>")


def impact(counts: np.ndarray, sizes: np.ndarray, documents: int, terms: int, columns: np.ndarray) -> np.ndarray:
    """What each cell's occurrences are worth, in whole millionths; long documents need more of them.

    `sizes` are the terms of each column's document; `documents` and `terms` count those of the whole table.
    """
    damping = np.array([10 + 90 * n * documents // terms for n in sizes.tolist()], np.int64)[columns]
    return 1_000_000_000 * counts // (1000 * counts + 8 * damping)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents of docs(doc_id, text) that suit each of items(item_id, text) best.

    A document's score sums weight times impact over the item's terms that it has, once
    each; rare terms weigh more.  All of this is whole-number arithmetic, so scores are
    exact.  Ties go to the smaller doc_id, rows without one last.

    Rows that share an item_id, null included, are one item with all their terms.  Rows
    that share a doc_id are ranked each by itself.  Null texts and texts without terms
    neither find nor are found, and other columns are ignored.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), terms_of(batch.column(1)).cast(pa.list_(pa.string()))], names=["item_id", "terms"])

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    counted = saved(count_terms(docs, shard_documents), "term-counts")
    documents, terms = counted.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.sum("n_terms")).first()
    wanted = saved(items.select(F.col("item_id").cast("bigint"), "text").mapInArrow(split, "item_id bigint, terms array<string>")
                   .select("item_id", F.explode("terms").alias("term")).where("term <> ''").distinct(), "item-terms")
    held = (counted.select(F.inline(F.arrays_zip("terms", "found_in"))).toDF("term", "n").join(wanted.select("term").distinct(), "term")
            .groupBy("term").agg(F.sum("n").alias("n")))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("n") + 1)))
    weighted = saved(wanted.join(held, "term").select("item_id", "term", weight.alias("weight")), "item-weights")
    passes = max(1, -(-weighted.count() // TERMS_PER_PASS))
    found = None
    for n in range(passes):
        some = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).toArrow()
        hits = _search(docs, some, documents, terms, k, shard_documents)
        found = hits if found is None else found.unionByName(hits)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, weighted: pa.Table, documents: int, terms: int, k: int, shard_documents: int) -> DataFrame:
    """The best k documents of every shard for each item of weighted(item_id, term, weight)."""
    weighted = weighted.sort_by("item_id").combine_chunks()
    term, weights = weighted["term"].combine_chunks().cast(pa.large_string()), weighted["weight"].to_numpy()
    ids = weighted["item_id"].to_pylist()
    borders = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_documents):
            treap = Treap.build(shard.rows, shard.columns, impact(shard.counts, shard.sizes, documents, terms, shard.columns))
            row = pc.index_in(term, value_set=shard.terms).fill_null(-1).to_numpy()
            doc_ids, out = shard.doc_ids.to_pylist(), []
            for start, end in zip(borders, borders[1:]):
                own = row[start:end]
                found, scores = treap.best(own[own >= 0], weights[start:end][own >= 0], k)
                out += [(ids[start], doc_ids[c], s) for c, s in zip(found.tolist(), scores.tolist())]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")
