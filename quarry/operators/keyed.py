"""A stored table that keeps the newest row of each key while batches arrive.

Every batch adds a part of its own, named by the batch's id, so writing a batch again
replaces that part.  After every MERGE_EVERY batches, the newest rows are written as one
merged part, and readers skip all that came before it.  However long a stream runs, a
scan reads one merged part and fewer than MERGE_EVERY small ones.

A part appears as a whole when its write is committed: a stop while merging leaves the
earlier parts in use.  Parts that a merge has replaced stay on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.posts import latest_versions

MERGE_EVERY = 16


def _write_part(rows: DataFrame, path: str, merged: bool, batch_id: int) -> None:
    (rows.withColumn("_merged", F.lit(int(merged))).withColumn("_batch", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_merged", "_batch").parquet(path))


def parts_in_use(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the last merged part and of the batches after it."""
    parts = spark.read.parquet(path)
    last = parts.where("_merged = 1").agg(F.coalesce(F.max("_batch"), F.lit(-1))).first()[0]
    return parts.where(f"(_merged = 1 AND _batch = {last}) OR (_merged = 0 AND _batch > {last})").drop("_merged", "_batch")


def merge_batch(updates: DataFrame, path: str, keys: Sequence[str], order: str, batch_id: int,
                merge_every: int = MERGE_EVERY) -> None:
    """Merges one batch, numbered from 0, into the table at `path`.

    The row with the greatest `order` stays, whenever it arrives; rows of a batch that are
    equal in it must be copies.  Null keys match.
    """
    spark = updates.sparkSession
    newest = latest_versions(updates, keys, order).withColumn("_key", F.struct(*keys)).withColumn("_order", F.col(order))
    _write_part(newest, path, False, batch_id)
    if (batch_id + 1) % merge_every == 0:
        _write_part(latest_versions(parts_in_use(spark, path), "_key", "_order"), path, True, batch_id)


def read_merged(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """`columns` of the newest row of each key."""
    return latest_versions(parts_in_use(spark, path), "_key", "_order").select(*columns)
