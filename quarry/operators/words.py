"""Relations between frequent words: spellings one letter apart, and vectors by shared surroundings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.session import stored

#: Words whose rows and columns make a block of the matrix: at least so many, and at most BLOCKS blocks.
BLOCK_WORDS, BLOCKS = 4096, 64
#: Words whose pairs a task holds at a time.
PART_WORDS = 100_000
#: Entries of the matrix multiplied at a time, few enough that their vectors stay in the processor's cache.
SOME = 1024
#: Directions searched for beyond those wanted; they speed up the search.
SPARE = 30
ROUNDS = 8


def word_variants(totals: DataFrame) -> DataFrame:
    """(word, variant, n_word, n_variant): pairs of totals(word, n_w) that are one letter apart.

    The commoner word comes first, of equally common ones the first by code point.
    Every word is listed once for each letter left out.  Two words that differ in one
    letter agree on a place and what is left; a word with a letter more agrees with the
    shorter one itself.  So words meet only those they may pair with.
    """
    totals = stored(totals, "word-totals")
    place = F.explode(F.sequence(F.lit(1), F.length("word")))
    cut = (totals.select("word", "n_w", place.alias("place"))
           .withColumn("left", F.expr("concat(substring(word, 1, place - 1), substring(word, place + 1))")))
    other = cut.select("place", "left", F.col("word").alias("other"), F.col("n_w").alias("n_other"))
    replaced = cut.join(other, ["place", "left"]).where("word < other").select("word", "n_w", "other", "n_other")
    shorter = totals.select(F.col("word").alias("left"), F.col("n_w").alias("n_other"))
    inserted = (cut.select("word", "n_w", "left").distinct().join(shorter, "left")
                .select("word", "n_w", F.col("left").alias("other"), "n_other"))
    first = F.struct((-F.col("n_w")).alias("rank"), F.col("word").alias("word"))
    second = F.struct((-F.col("n_other")).alias("rank"), F.col("other").alias("word"))
    return (replaced.unionByName(inserted).select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
            .select(F.col("a.word").alias("word"), F.col("b.word").alias("variant"), (-F.col("a.rank")).alias("n_word"),
                    (-F.col("b.rank")).alias("n_variant")))


def neighbour_scores(docs: DataFrame, text: str = "text", reach: int = 5, min_count: int = 5) -> tuple[DataFrame, DataFrame]:
    """words(word, number), the frequent ones, and scores(a, b, score) of those found near each other.

    A score is the pointwise mutual information of two words standing at most `reach`
    tokens apart, if positive.  It is the same both ways; both are listed.
    """
    kept = stored(docs.select(tokens(text).alias("t")), "post-words")
    at = F.posexplode("t").alias("place", "word")
    near = F.least("place", F.lit(reach)) + F.least(F.col("size") - 1 - F.col("place"), F.lit(reach))
    totals = stored(kept.select(F.size("t").alias("size"), at).groupBy("word")
                    .agg(F.count("*").alias("n_w"), F.sum(near).alias("n_near")), "neighbour-totals")
    n = F.lit(totals.agg(F.coalesce(F.sum("n_near"), F.lit(0))).first()[0])
    code = _codes(totals)
    words = stored(_numbered(totals.where(F.col("n_w") >= min_count)), "frequent-words")

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each pair once, from its first word, with the smaller code first."""
        for batch in batches:
            codes, of = batch.column(0).flatten().to_numpy(), pc.list_parent_indices(batch.column(0)).to_numpy()
            for at in range(0, len(codes), PART_WORDS):
                v, w = [], []
                for apart in range(1, reach + 1):
                    end = max(at, min(at + PART_WORDS, len(codes) - apart))
                    here = at + np.flatnonzero(of[at:end] == of[at + apart:end + apart])
                    v.append(np.minimum(codes[here], codes[here + apart]))
                    w.append(np.maximum(codes[here], codes[here + apart]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(v)), pa.array(np.concatenate(w))], names=["v", "w"])

    pairs = (kept.select(F.transform("t", code).alias("codes")).mapInArrow(followed, "v bigint, w bigint")
             .groupBy("v", "w").agg(F.count("*").alias("n_ab")))
    sides = [words.select(code(F.col("word")).alias(k), F.struct("number", "n_near").alias(f"of_{k}")) for k in "vw"]
    both = pairs.join(sides[0], "v").join(sides[1], "w").select(
        "n_ab", F.least("of_v", "of_w").alias("a"), F.greatest("of_v", "of_w").alias("b"))
    twice = F.when(F.col("a.number") == F.col("b.number"), 2).otherwise(1)
    score = F.log(F.col("n_ab") * twice / F.col("a.n_near") * (n / F.col("b.n_near")))
    half = stored(both.select(F.col("a.number").alias("a"), F.col("b.number").alias("b"), score.alias("score")).where("score > 0"),
                  "neighbour-scores")
    return words.select("word", "number"), half.unionByName(half.where("a <> b").select(
        F.col("b").alias("a"), F.col("a").alias("b"), "score"))


def _codes(words: DataFrame, code: Callable[[int, Column], Column] = lambda seed, word: F.xxhash64(F.lit(seed), word)) -> Callable[[Column], Column]:
    """A 64-bit number for each word that no other of words(word, ...) has: the first of a row of hashes that tells all apart.

    Numbers are counted and compared far faster than texts.
    """
    seed = 0
    while not words.agg(F.count("word") == F.countDistinct(code(seed, F.col("word")))).first()[0]:
        seed += 1
    return lambda word: code(seed, word)


def _numbered(words: DataFrame) -> DataFrame:
    """Adds number, gapless from 0 in order of word, without a window over all rows."""
    ordered = stored(words.repartitionByRange("word").sortWithinPartitions("word").withColumn("id", F.monotonically_increasing_id()), "ordered-words")
    part = F.shiftright("id", 33)
    sizes = {r.part: r.n for r in ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    before, first = 0, []
    for p in sorted(sizes):
        first += [F.lit(p), F.lit(before - (p << 33))]
        before += sizes[p]
    shift = F.element_at(F.create_map(*first), part) if first else F.lit(0)
    return ordered.withColumn("number", (F.col("id") + shift).cast("bigint")).drop("id")


def leading_directions(scores: DataFrame, size: int, wanted: int, rounds: int = ROUNDS) -> DataFrame:
    """(number, vector): each row of a symmetric matrix measured along its `wanted` leading directions.

    scores(a, b, score) are the matrix's entries other than 0, numbered below `size`.
    Starting from random directions, the matrix is applied again and again, which turns
    them towards the leading ones; they are made perpendicular in between.

    Matrix and directions are cut into blocks.  Tasks multiply single blocks, and only
    the sums of products that directions have with each other, a few thousand numbers,
    reach the driver.
    """
    block = max(BLOCK_WORDS, -(-size // BLOCKS))
    width = min(size, wanted + SPARE)

    def gather(table: pa.Table) -> pa.Table:
        order = np.argsort(table["a"].to_numpy(), kind="stable")
        parts = [(table["a"].to_numpy()[order] % block).astype("<i4"), (table["b"].to_numpy()[order] % block).astype("<i4"),
                 table["score"].to_numpy()[order]]
        return pa.table({"of": table["of"][:1], "by": table["by"][:1], **{n: pa.array([p.tobytes()]) for n, p in zip("abs", parts)}})

    blocks = stored(scores.select("*", F.floor(F.col("a") / block).alias("of"), F.floor(F.col("b") / block).alias("by"))
                    .groupBy("of", "by").applyInArrow(gather, "of bigint, by bigint, a binary, b binary, s binary"), "matrix-blocks")

    def rows_in(by: int) -> int:
        return min(block, size - by * block)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for by in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([by]), pa.array([np.random.default_rng(by).standard_normal((rows_in(by), width)).tobytes()])], names=["by", "rows"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = np.frombuffer(row["a"], "<i4"), np.frombuffer(row["b"], "<i4")
                score, vectors = np.frombuffer(row["s"]), np.frombuffer(row["rows"]).reshape(-1, width)
                out = np.zeros((rows_in(row["of"]), width))
                for at in range(0, len(a), SOME):
                    own = a[at:at + SOME]
                    starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
                    out[own[starts]] += np.add.reduceat(vectors[b[at:at + SOME]] * score[at:at + SOME, None], starts)
                yield pa.RecordBatch.from_arrays([pa.array([row["of"]]), pa.array([out.tobytes()])], names=["by", "rows"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py()) for part in table["rows"])
        return pa.table({"by": table["by"][:1], "rows": pa.array([total.tobytes()])})

    def square(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for part in batch.column("rows"):
                rows = np.frombuffer(part.as_py()).reshape(-1, width)
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sum"])

    def turned(rows: DataFrame, by: np.ndarray) -> DataFrame:
        def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for n, part in zip(*(c.to_pylist() for c in batch.columns)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([n]), pa.array([(np.frombuffer(part).reshape(-1, width) @ by).tobytes()])], names=["by", "rows"])
        return rows.mapInArrow(turn, "by bigint, rows binary")

    def axes(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and turns that make the columns of rows perpendicular, the longest first."""
        total = sum(np.frombuffer(r[0]) for r in rows.mapInArrow(square, "sum binary").toLocalIterator())
        squares, turns = np.linalg.eigh(np.reshape(total, (width, width)))
        return np.sqrt(np.maximum(squares[::-1], 0)), turns[:, ::-1]

    spark = scores.sparkSession
    rows = spark.range(-(-size // block)).mapInArrow(start, "by bigint, rows binary")
    for n in range(rounds + 1):
        lengths, turns = axes(rows)
        unit = np.where(lengths > 1e-9 * lengths[0], 1 / np.maximum(lengths, 1e-300), 0)
        rows = stored(blocks.join(turned(rows, turns * unit), "by").mapInArrow(multiply, "by bigint, rows binary")
                      .groupBy("by").applyInArrow(add, "by bigint, rows binary"), "directions")
    _, turns = axes(rows)
    chosen = np.zeros((width, wanted))
    chosen[:, :min(width, wanted)] = turns[:, :wanted]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for by, part in zip(*(c.to_pylist() for c in batch.columns)):
                vectors = np.frombuffer(part).reshape(-1, wanted)
                for at in range(0, len(vectors), 4096):
                    some = vectors[at:at + 4096]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.arange(len(some)) + at + by * block),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * wanted), pa.array(some.ravel()))],
                        names=["number", "vector"])

    return turned(rows, chosen).mapInArrow(unpack, "number bigint, vector array<double>")


def word_vectors(docs: DataFrame, text: str = "text", dimensions: int = 50) -> DataFrame:
    """(word, vector): frequent words in a space where those with like surroundings lie close together.

    Each word's scores with all others (see neighbour_scores) are measured along the
    directions that keep most of their length.  A word without any score lies at 0.
    """
    words, scores = neighbour_scores(docs, text)
    size = words.count()
    if not size:
        return words.select("word", F.lit(None).cast("array<double>").alias("vector"))
    vectors = leading_directions(scores, size, dimensions)
    return words.join(vectors, "number", "left").select(
        "word", F.coalesce("vector", F.array_repeat(F.lit(0.0), dimensions)).alias("vector"))
