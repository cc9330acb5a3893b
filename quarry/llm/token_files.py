"""Token id files with Re-Pair grammar compression.

A corpus is written in ascending doc_id order as shards of about a million ids.
Within a shard, frequent pairs of neighbouring ids are replaced by new symbols,
again and again, so that the shard becomes a short sequence and a list of rules.
Each rule's expansion length is stored beside it: a reader finds any id by adding
lengths up, without expanding what comes before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import expand, word_tokenizer

SHARD_IDS = 1_000_000
#: Ids are below this; rules are numbered from here on and all symbols fit 16 bits.
FIRST_RULE = 49_408
#: No rule has this number, so that no two symbols make NO_PAIR, which stands between documents.
NO_SYMBOL = (1 << 16) - 1
NO_PAIR = np.uint32((NO_SYMBOL << 16) | NO_SYMBOL)
#: The rule numbers are spread over so many rounds; more follow while numbers and frequent pairs are left.
ROUNDS = 8
LEAST_COUNT = 8
HASH_BITS = 16
SHARD_SCHEMA = ("part int, shard int, n_ids bigint, n_unnamed bigint, doc_ids binary, ends binary, symbols binary, "
                "rules binary, rule_lengths binary")


def _frequent_pairs(pairs: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` pairs that occur LEAST_COUNT times or more, the most frequent first."""
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(starts, len(ordered)))
    often = np.flatnonzero((counts >= LEAST_COUNT) & (ordered[starts] != NO_PAIR))
    return ordered[starts[often[np.argsort(-counts[often], kind="stable")[:most]]]]


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint32(2_654_435_761)) >> np.uint32(32 - HASH_BITS)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols, each document's end among them, and the rules as rows of two symbols.

    `ends` are the documents' ends among `ids`.  Pairs never span documents.  Where
    chosen pairs overlap, the more frequent one is replaced; in a run of equal ids it is
    every second one.  This ends when no pair is frequent or all rule numbers are used.
    """
    symbols = ids.astype(np.uint32)
    rules: list[np.ndarray] = []
    free = NO_SYMBOL - FIRST_RULE
    left = ROUNDS
    while free and len(symbols) > 1:
        pairs = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        pairs[ends[:-1] - 1] = NO_PAIR
        chosen = _frequent_pairs(pairs, -(-free // left))
        left = max(1, left - 1)
        if not len(chosen):
            break
        _, first = np.unique(_slot(chosen), return_index=True)
        chosen = chosen[np.sort(first)]
        rank_at, pair_at = np.zeros(1 << HASH_BITS, np.int32), np.full(1 << HASH_BITS, NO_PAIR - 1)
        slots = _slot(chosen)
        rank_at[slots], pair_at[slots] = np.arange(len(chosen)), chosen
        slots = _slot(pairs)
        at = np.flatnonzero(pair_at[slots] == pairs)
        rank = rank_at[slots[at]]
        starts = np.ones(len(at), bool)
        starts[1:] = (at[1:] != at[:-1] + 1) | (rank[1:] != rank[:-1])
        place = np.arange(len(at))
        second = (place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 1
        at, rank = at[~second], rank[~second]
        touching = at[1:] == at[:-1] + 1
        wins = np.ones(len(at), bool)
        wins[1:] &= ~touching | (rank[1:] < rank[:-1])
        wins[:-1] &= ~touching | (rank[:-1] < rank[1:])
        at, rank = at[wins], rank[wins]
        symbols[at] = FIRST_RULE + sum(map(len, rules)) + rank
        symbols = np.delete(symbols, at + 1)
        ends = ends - np.searchsorted(at + 1, ends)
        rules.append(np.column_stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)]))
        free -= len(chosen)
    return symbols.astype("<u2"), ends, np.concatenate(rules).astype("<u2") if rules else np.zeros((0, 2), "<u2")


@dataclass
class TokenShard:
    """One stored shard, opened for reading."""

    doc_ids: np.ndarray
    ends: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    _offsets: np.ndarray
    _expansions: np.ndarray

    @classmethod
    def open(cls, row: dict) -> TokenShard:
        """From a row of the shard table."""
        rules = np.frombuffer(row["rules"], "<u2").reshape(-1, 2)
        lengths = np.concatenate([np.ones(FIRST_RULE, np.int64), np.frombuffer(row["rule_lengths"], "<u4")])
        offsets = np.cumsum(lengths) - lengths
        expansions = np.arange(FIRST_RULE, dtype="<u4")
        newest, done = rules.max(axis=1, initial=0), 0
        while done < len(rules):
            later = newest[done:] >= FIRST_RULE + done
            ready = done + int(later.argmax()) if later.any() else len(rules)
            expansions = np.concatenate([expansions, expand(rules[done:ready].ravel(), lengths, offsets, expansions)])
            done = ready
        return cls(np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["ends"], "<i8"),
                   np.frombuffer(row["symbols"], "<u2"), lengths, offsets, expansions)

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        return expand(symbols, self.lengths, self._offsets, self._expansions)

    def _symbols(self, n: int) -> np.ndarray:
        return self.symbols[self.ends[n - 1] if n else 0:self.ends[n]]

    def document(self, n: int) -> np.ndarray:
        """All ids of the shard's n-th document."""
        return self._expand(self._symbols(n))

    def documents(self) -> list[np.ndarray]:
        """All ids of every document, in order."""
        ends = np.cumsum(self.lengths[self.symbols])[self.ends - 1]
        return np.split(self._expand(self.symbols), ends[:-1])

    def part(self, n: int, start: int, stop: int) -> np.ndarray:
        """Ids start to stop of the n-th document; only the symbols they lie in are expanded."""
        symbols = self._symbols(n)
        ends = np.cumsum(self.lengths[symbols])
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
        before = ends[first - 1] if first else 0
        return self._expand(symbols[first:last + 1])[start - before:max(start, stop) - before]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Writes every row of docs(doc_id, text) as token ids, in ascending doc_id order.

    A document is its text's ids and then end_id; a null text counts as empty.  Rows
    with equal ids are all written, next to each other.  Rows without a doc_id go
    first; n_unnamed counts them in each shard.  An empty table writes none.
    """
    end = end_id.to_bytes(4, "little")

    def shard(number: int, doc_ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([len(t) // 4 for t in texts])
        symbols, symbol_ends, rules = compress(np.frombuffer(b"".join(texts), "<u4"), ends)
        lengths = [1] * FIRST_RULE
        for a, b in rules.tolist():
            lengths.append(lengths[a] + lengths[b])
        row = (TaskContext.get().partitionId(), number, int(ends[-1]), doc_ids.count(None), np.array([i or 0 for i in doc_ids], "<i8"),
               symbol_ends.astype("<i8"), symbols, rules, np.array(lengths[FIRST_RULE:], "<u4"))
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes() if isinstance(x, np.ndarray) else x], t) for x, t in zip(row, types)],
            names=["part", "shard", "n_ids", "n_unnamed", "doc_ids", "ends", "symbols", "rules", "rule_lengths"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        number, size, doc_ids, texts = 0, 0, [], []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= SHARD_IDS:
                    yield shard(number, doc_ids, texts)
                    number, size, doc_ids, texts = number + 1, 0, [], []
        if texts:
            yield shard(number, doc_ids, texts)

    (docs.select(F.col("doc_id").cast("bigint"), "text")
     .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(write, SHARD_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, decoded from its shard.

    start counts the ids of all documents before it.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard.open(row)
                ids = shard.documents()
                sizes = np.array([len(x) for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), row["part"], np.int32)), pa.array(np.full(len(ids), row["shard"], np.int32)),
                     pa.array(shard.doc_ids, mask=np.arange(len(ids)) < (row["n_unnamed"] or 0)), pa.array(np.cumsum(sizes) - sizes), pa.array(sizes),
                     pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())],
                    names=["part", "shard", "doc_id", "within", "n_tokens", "ids_crc32"])

    documents = shards.mapInArrow(decode, "part int, shard int, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint")
    earlier = Window.unboundedPreceding, -1
    parts = (shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("first")))
    in_part = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard").rowsBetween(*earlier))
    starts = (shards.select("part", "shard", F.coalesce(in_part, F.lit(0)).alias("before")).join(parts, "part")
              .select("part", "shard", (F.col("first") + F.col("before")).alias("first")))
    return documents.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
