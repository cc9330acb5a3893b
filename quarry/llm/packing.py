"""Packing tokenised documents into training sequences of fixed capacity.

Bounded-space online best-fit: a packer keeps a fixed number of sequences open,
in a bitset keyed by free space, and puts each piece where the least space stays
free.  When too many are open, the fullest closes.  Pieces reach a packer longest
first, which leaves the short ones to fill the gaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.common import saved
from quarry.llm.tokens import word_tokenizer

OPEN_SEQUENCES = 16_384
#: Pieces that one packer gets: enough that its last, half-filled sequences don't matter.
PIECES_PER_PACKER = 65_536


class BestFit:
    """Places lengths into numbered bins of equal capacity."""

    def __init__(self, capacity: int, open_bins: int = OPEN_SEQUENCES) -> None:
        self._capacity, self._limit = capacity, open_bins
        self._by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._bits = 0
        self._open = self._made = 0

    def _take(self, free: int) -> int:
        chosen = self._by_free[free].pop()
        if not self._by_free[free]:
            self._bits ^= 1 << free
        self._open -= 1
        return chosen

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for the next piece."""
        fitting = self._bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(free)
        else:
            if self._open >= self._limit:
                self._take((self._bits & -self._bits).bit_length() - 1)
            free, chosen = self._capacity, self._made
            self._made += 1
        left = free - length
        if left:
            self._by_free[left].append(chosen)
            self._bits |= 1 << left
            self._open += 1
        return chosen, self._capacity - free


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): documents as runs of at most `capacity` ids.

    Each document of docs(doc_id, text) is its text's ids and then end_id; a null
    text counts as empty.  Only longer documents are cut, into full pieces and a rest.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    run = ids[at:at + 4 * capacity]
                    rows.append((doc_id, n, at // 4, len(run) // 4, zlib.crc32(run), run)[:5 + with_ids])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][:5 + with_ids]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Adds sequence_id and offset to pieces(doc_id, piece, length, ...), each no longer than capacity.

    Sequence numbers are unique, not gapless.  Repeated rows are packed each by itself.
    """
    pieces = saved(pieces, "token-pieces")
    packers = max(1, round(pieces.count() / PIECES_PER_PACKER))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        bins = BestFit(capacity, open_sequences)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + b for b, _ in placed], pa.int64()),
                 pa.array([at for _, at in placed], pa.int64())], names=[*batch.schema.names, "sequence_id", "offset"])

    return (pieces.repartition(packers, F.xxhash64("doc_id", "piece"))
            .sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(pack, schema))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """Tokenises docs(doc_id, text) and packs them; see token_pieces and pack_pieces.

    Null texts are empty documents of one id.  Other columns are ignored, and an
    empty table gives no pieces.
    """
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity, end_id, with_ids), capacity)
