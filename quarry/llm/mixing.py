"""Mixing sources to target shares of words, by entropy balancing.

Each document gets an expected number of copies, as near to one as the targets
allow.  That is a convex problem whose dual has one multiplier per source: rates are
exponentially tilted by it, and Newton steps over the whole corpus find it.  The
rates are then rounded to whole copies so that each source meets its target within
about one short document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import WORD, saved

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
TOLERANCE = 1e-6
#: Documents of equal source and size are numbered in groups of about this many.
GROUP_ROWS = 256


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """Adds target to sources(source, source_size, ...), one row each.

    Sources in code-point order, null last, weigh `weights` in turn and share
    total_share of all words.  None gets over `most` times its size; what it can't
    take is shared by the others.  Sources fill up in order of size over weight, so
    the level at which the rest settles follows from running sums.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    fullness = Window.orderBy("fills_at", "turn")
    everyone = Window.partitionBy()
    full = F.col("source_size") * most
    levelled = (sources.withColumn("turn", turn)
                .withColumn("weight", F.element_at(F.lit(list(weights)), F.col("turn") % len(weights) + 1))
                .withColumn("fills_at", full / F.col("weight"))
                .withColumn("budget", F.sum("source_size").over(everyone) * total_share)
                .withColumn("given", F.coalesce(F.sum(full).over(fullness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .withColumn("waiting", F.sum("weight").over(fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
                .withColumn("level", (F.col("budget") - F.col("given")) / F.col("waiting"))
                .withColumn("is_full", F.col("level") >= F.col("fills_at")))
    settled = F.min_by(F.when(~F.col("is_full"), F.col("level")), F.when(~F.col("is_full"), F.col("fills_at"))).over(everyone)
    return (levelled.withColumn("target", F.when(F.col("is_full"), full.cast("double")).otherwise(F.col("weight") * settled))
            .select(*sources.columns, "target"))


def _rate(most: int) -> Column:
    """Expected copies under the source's tilt; a source that takes everything needs none."""
    return F.when(F.col("full"), F.lit(float(most))).otherwise(most / (1 + F.exp(-F.col("tilt") * F.col("pull"))))


def balance(cells: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(key, tilt): the multiplier of each source with which its expected words meet its target.

    cells(key, size, n, pull, target, full) count the documents of equal source and
    size.  Every Newton step sums over all cells in Spark; steps that leave the known
    bracket are replaced by its middle, so the search always settles.
    """
    state = saved(cells.groupBy("key").agg(F.lit(0.0).alias("tilt"), F.lit(-1000.0).alias("low"), F.lit(1000.0).alias("high")), "tilts")
    for _ in range(100):
        rate = _rate(most)
        words = F.col("n") * F.col("size")
        slope = F.when(F.col("full"), 0.0).otherwise(words * F.col("pull") * rate * (1 - rate / most))
        sums = (cells.join(state, "key").groupBy("key", "tilt", "low", "high")
                .agg(F.sum(words * rate).alias("got"), F.sum(slope).alias("slope"), F.first("target").alias("target"),
                     F.sum(words).alias("all")))
        short = F.col("got") < F.col("target")
        off = F.when(F.col("all") > 0, F.abs(F.col("got") - F.col("target")) / F.col("all")).otherwise(0.0)
        stepped = (sums.withColumn("off", off).withColumn("low", F.when(short, F.col("tilt")).otherwise(F.col("low")))
                   .withColumn("high", F.when(short, F.col("high")).otherwise(F.col("tilt")))
                   .withColumn("next", F.col("tilt") + F.try_divide(F.col("target") - F.col("got"), F.col("slope"))))
        inside = (F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
        tilt = (F.when(F.col("off") <= TOLERANCE, F.col("tilt")).when(inside, F.col("next"))
                .otherwise((F.col("low") + F.col("high")) / 2))
        state = saved(stepped.select("key", tilt.alias("tilt"), "low", "high", "off"), "tilts")
        if (state.agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE:
            return state.select("key", "tilt")
        state = state.drop("off")
    raise RuntimeError("the sources' rates did not settle")


def copies_per_cell(cells: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Adds copies, the whole number that a cell's documents get together.

    Running sums of expected copies are rounded from the longest documents down, which
    keeps every length in proportion.  What a source then lacks or has too many of is
    made up with its shortest documents.
    """
    down = Window.partitionBy("key").orderBy(F.desc("size"))
    so_far = F.round(F.sum(F.col("n") * F.col("rate")).over(down)).cast("bigint")
    rounded = (cells.withColumn("so_far", so_far)
               .withColumn("copies", F.col("so_far") - F.coalesce(F.lag("so_far").over(down), F.lit(0)))
               .withColumn("copies", F.greatest(F.lit(0), F.least("copies", F.col("n") * most))))
    missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(Window.partitionBy("key"))
    room = F.when(F.col("missing") > 0, F.col("n") * most - F.col("copies")).otherwise(F.col("copies"))
    up = Window.partitionBy("key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    filled = (rounded.withColumn("missing", missing).withColumn("room", room)
              .withColumn("before", F.coalesce(F.sum(F.col("room") * F.col("size")).over(up), F.lit(0))))
    moved = F.floor(F.try_divide(F.abs("missing") - F.col("before"), F.col("size")))
    moved = F.greatest(F.lit(0), F.least(F.coalesce(moved, F.lit(0)), F.col("room")))
    return filled.withColumn("copies", F.col("copies") + F.signum("missing").cast("int") * moved)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most: int = MOST_COPIES) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of docs(doc_id, source, text).

    size counts words; null texts have none.  A null source is a source of its own.
    copies is 0 to `most`, and the same on every run.  Repeated rows are separate
    documents.  An empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
                              size.alias("size")), "document-sizes")
    cells = saved(sized.groupBy("key", "source", "size").agg(F.count("*").alias("n")), "size-cells")
    sources = cells.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("rows"))
    targets = saved(source_targets(sources, weights, total_share, most), "source-targets")
    mean = F.col("source_size") / F.col("rows")
    cells = saved(cells.drop("source").join(targets, "key").select(
        "key", "size", "n", "target", "source_size", F.coalesce(F.try_divide(F.col("size"), F.col("size") + mean), F.lit(0.0)).alias("pull"),
        (F.col("target") >= F.col("source_size") * most * (1 - 1e-9)).alias("full")), "size-cells")
    rated = cells.join(balance(cells, most), "key").withColumn("rate", _rate(most))
    dealt = saved(copies_per_cell(rated, most).select("key", "size", "n", "source_size", "target", "copies"), "cell-copies")
    return _share_copies(sized.join(dealt, ["key", "size"])).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def _share_copies(docs: DataFrame) -> DataFrame:
    """Deals each cell's copies to its documents, at most one apart, in the order of their hashes."""
    same = ["key", "size", "group"]
    groups = F.ceil(F.col("n") / GROUP_ROWS)
    grouped = docs.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(4)), groups))
    earlier = Window.partitionBy("key", "size").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (grouped.groupBy(same).agg(F.count("*").alias("in_group"))
               .select(*same, F.coalesce(F.sum("in_group").over(earlier), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy(same).orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id"))
    extra = F.col("offset") + F.col("place") <= F.col("copies") % F.col("n")
    return (grouped.withColumn("place", place).join(offsets, same)
            .withColumn("copies", (F.floor(F.col("copies") / F.col("n")) + extra.cast("int")).cast("int")))
