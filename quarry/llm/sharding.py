"""Splitting a corpus into shards of nearly equal bytes.

Records are ordered by the hash of their text, so equal texts are neighbours.  A
bounded, size-weighted sample of keys gives quantile boundaries; the ranges
between them are measured exactly and dealt to the shards, largest first.  A
range that alone exceeds a shard's fair share is subdivided by document.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved, uniform

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16
SLOT_GROUP_ROWS = 4096
LARGEST_KEY = (1 << 63) - 1


def splitters(keyed: DataFrame, ranges: int) -> list[int]:
    """Ascending lower bounds of about `ranges` key ranges that hold equal bytes.

    The sample has a fixed size and prefers large records (each row draws
    -ln(u)/size, the smallest draws win).  A key that fills several quantiles
    gets a range of its own.
    """
    draw = -F.log(uniform(F.col("key"), F.col("doc_id"), F.lit(1))) / F.col("size")
    sample = sorted(r.key for r in keyed.select("key", draw.alias("draw"))
                    .orderBy("draw", "key").limit(ranges * SAMPLES_PER_RANGE).collect())
    quantiles = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []
    heavy = {a for a, b in zip(quantiles, quantiles[1:]) if a == b and a < LARGEST_KEY}
    return sorted({*quantiles, *(k + 1 for k in heavy)})


def range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending bounds are at or below the key, by binary search."""
    depth = len(bounds).bit_length()
    padded = F.lit(bounds + [LARGEST_KEY] * ((1 << depth) - 1 - len(bounds)))
    steps = F.lit([1 << i for i in reversed(range(depth))])
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        F.element_at(padded, low + step) <= key, low + step).otherwise(low)) if depth else F.lit(0)


def deal(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Each range's shard: largest range first, to the shard with the fewest bytes so far."""
    loads = [(0, s) for s in range(shards)]
    out = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        out[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return out


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of docs(doc_id, text).

    size is the text's UTF-8 length plus 1; a null text counts as empty.  Equal
    texts share a shard unless they alone exceed its fair share.  Slots number a
    shard's rows from 0 without gaps.  Other columns are ignored; repeated rows
    are rows like any other, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = saved(docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")),
                  "shard-keys")
    ranges = shards * RANGES_PER_SHARD
    bounds = splitters(keyed, ranges)
    ranged = keyed.withColumn("range", range_of(F.col("key"), bounds))
    measured = {r.range: (r.bytes, r.rows) for r in
                ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    total, rows = (sum(x[i] for x in measured.values()) for i in (0, 1))

    pieces = [1] * (len(bounds) + 1)
    for r, (size, _) in measured.items():
        if size * shards > total:
            pieces[r] = math.ceil(size * ranges / total)
    first = [sum(pieces[:i]) for i in range(len(pieces))]
    number = F.element_at(F.lit(pieces), F.col("range") + 1)
    unit = F.element_at(F.lit(first), F.col("range") + 1) + F.pmod(F.xxhash64("doc_id", F.lit(2)), number).cast("int")
    ranged = ranged.withColumn("unit", unit)
    if max(pieces) > 1:
        sizes = {r.unit: r.bytes for r in ranged.groupBy("unit").agg(F.sum("size").alias("bytes")).collect()}
    else:
        sizes = {first[r]: size for r, (size, _) in measured.items()}
    shard_of = deal({u: sizes.get(u, 0) for u in range(sum(pieces))}, shards)
    dealt = ranged.withColumn("shard", F.element_at(F.lit([shard_of[u] for u in range(sum(pieces))]), F.col("unit") + 1))
    return _with_slots(dealt, max(1, rows // (shards * SLOT_GROUP_ROWS))).select(
        "doc_id", "size", "text_crc32", "shard", "slot")


def _with_slots(dealt: DataFrame, groups: int) -> DataFrame:
    """Numbers each shard's rows: by position in small groups, after the rows of earlier groups."""
    grouped = dealt.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(groups)))
    earlier = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (grouped.groupBy("shard", "group").agg(F.count("*").alias("n"))
               .select("shard", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "group").orderBy("doc_id", "key")
    return (grouped.withColumn("place", F.row_number().over(within)).join(offsets, ["shard", "group"])
            .withColumn("slot", F.col("offset") + F.col("place") - 1))
