"""Packing like documents into the same training sequences, along a space-filling curve.

Each document's token ids are hashed into a vector of counts, which a random projection
brings down to a few dimensions.  A Hilbert curve through that space visits
neighbouring points one after another, so a range sort by curve position lines up
like documents.  Sequences are cut from this line; each is full, whatever the
lengths of the documents in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved
from quarry.llm.tokens import word_tokenizer

#: Length of the vectors that token ids are hashed into, a power of two.
HASHED = 1024
DIMENSIONS = 4
#: Bits of each dimension in a curve position.
BITS = 15
#: Documents whose counts are held at a time.
BLOCK = 512
#: Documents whose ids are held at a time.
ROWS = 2048
PROJECTION = np.random.default_rng(11).standard_normal((HASHED, DIMENSIONS)).astype(np.float32)


def project(documents: list[bytes]) -> np.ndarray:
    """A point for each document, given as unsigned 32-bit ids; one without ids lies at 0.

    Counts are damped by their square root and scaled to a unit vector, so that
    neither frequent tokens nor long documents stand out.
    """
    points = np.zeros((len(documents), DIMENSIONS), np.float32)
    for at in range(0, len(documents), BLOCK):
        some = documents[at:at + BLOCK]
        ids = np.frombuffer(b"".join(some), "<u4")
        slot = (ids * np.uint32(2_654_435_761)) >> np.uint32(32 - HASHED.bit_length() + 1)
        owner = np.repeat(np.arange(len(some)), [len(d) // 4 for d in some])
        counts = np.sqrt(np.bincount(owner * HASHED + slot, minlength=len(some) * HASHED).reshape(-1, HASHED).astype(np.float32))
        points[at:at + BLOCK] = counts @ PROJECTION / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    return points


def hilbert_position(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place along the Hilbert curve of each row of whole coordinates below 2 ** bits.

    From the coarsest bit down, each coordinate's bit tells how the finer part of the
    curve is turned or mirrored there; undoing this leaves the place in Gray code.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        finer = bit - 1
        for axis in axes:
            mirrored = (axis & bit) != 0
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(mirrored, finer, swapped)
            axis ^= swapped
    place = np.zeros(axes.shape[1], np.int64)
    ones = np.zeros_like(place)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            ones ^= (axis >> b) & 1
            place = (place << 1) | ones
    return place


def _located(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(doc_id, ids, point, row) of every document; row numbers are unique."""
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        row = TaskContext.get().partitionId() << 33
        for batch in (some.slice(at, ROWS) for some in batches for at in range(0, some.num_rows, ROWS)):
            documents = list(tokenizer.encode(batch.column(1)))
            points = project(documents)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([ids + end for ids in documents], pa.binary()),
                 pa.FixedSizeListArray.from_arrays(points.ravel(), DIMENSIONS).cast(pa.list_(pa.float32())),
                 pa.array(np.arange(row, row + len(documents)))], names=["doc_id", "ids", "point", "row"])
            row += len(documents)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, "doc_id bigint, ids binary, point array<float>, row bigint")


def along_curve(located: DataFrame) -> DataFrame:
    """Adds `place`, the curve position of each row's point.

    Every dimension is first stretched so that its mean and spread over all documents
    fill the coordinates; points beyond three standard deviations lie on the border.
    """
    figures = located.agg(*[f(F.col("point")[d]).alias(f"{n}{d}") for d in range(DIMENSIONS)
                            for n, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    mean, spread = (np.array([figures[f"{n}{d}"] or 0.0 for d in range(DIMENSIONS)]) for n in ("mean", "spread"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
            share = (points - mean) / np.maximum(6 * spread, 1e-9) + 0.5
            cells = np.clip(share * (1 << BITS), 0, (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_position(cells))],
                                             names=[*batch.schema.names, "place"])

    return located.mapInArrow(place, f"{_ddl(located)}, place bigint")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def pack_along_curve(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                     with_ids: bool = False) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids]): all documents in sequences.

    Each row of docs(doc_id, text) is its text's ids and then end_id; a null text counts
    as empty.  A document that doesn't fit into what is left of a sequence goes on in the
    next one.  Sequences have `capacity` ids, a power of two; only the last ids of each
    stretch of the curve make shorter ones, whose lengths are powers of two as well, so
    that none needs padding.  Sequence numbers are unique, not gapless.

    Rows with equal or missing ids are each packed by themselves, equal texts side by
    side.  Other columns are ignored; an empty table gives no rows.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    schema = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
              "offset bigint" + ", ids binary" * with_ids)
    names = [part.split()[0] for part in schema.split(", ")]
    types = [*[pa.int64()] * 7, pa.binary()][:len(names)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = TaskContext.get().partitionId() << 33, 0
        waiting: list[tuple] = []
        for batch in batches:
            done = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                size, start = len(ids) // 4, 0
                while start < size:
                    length = min(size - start, capacity - filled)
                    waiting.append((doc_id, start, length, size, ids[4 * start:4 * (start + length)]))
                    start, filled = start + length, filled + length
                    if filled == capacity:
                        done += placed(waiting, sequence, capacity)
                        waiting, sequence, filled = [], sequence + 1, 0
            if done:
                yield table(done)
        if waiting:
            yield table(placed(waiting, sequence, filled))

    def placed(pieces: list[tuple], sequence: int, total: int) -> Iterator[tuple]:
        """The pieces in sequences whose lengths are the powers of two that make up their total."""
        room, offset = 1 << (total.bit_length() - 1), 0
        for doc_id, start, length, size, ids in pieces:
            while length:
                taken = min(length, room - offset)
                part = ids[:4 * taken]
                yield (doc_id, start, taken, zlib.crc32(part), size, sequence, offset, part)[:len(names)]
                start, length, ids, offset = start + taken, length - taken, ids[4 * taken:], offset + taken
                if offset == room:
                    total -= room
                    sequence, room, offset = sequence + 1, 1 << max(0, total.bit_length() - 1), 0

    def table(rows: list[tuple] | Iterator[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    ordered = along_curve(saved(_located(docs, tokenizer_file, end_id), "located-documents")).select("doc_id", "ids", "place", "row")
    return ordered.repartitionByRange("place", "row").sortWithinPartitions("place", "row").mapInArrow(cut, schema)
