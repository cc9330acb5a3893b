"""An idempotent, additive count table.

Each merged batch of counts is written as its own partition, named by the
batch's id, with dynamic partition overwrite.  Writing a batch again replaces
that partition instead of adding to it, so a rerun never counts rows twice,
and each batch lands atomically through the file commit protocol.  Readers
merge the partitions by key with a partial/final sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CountTable:
    """Counts keyed by `keys`, merged additively from identified batches."""

    def __init__(self, path: str, keys: Sequence[str], value: str):
        self.path = path
        self.keys = list(keys)
        self.value = value

    def merge(self, counts: DataFrame, batch_id: str) -> None:
        """Adds `counts` under `batch_id`; merging the same id again replaces, never adds."""
        (counts.select(*self.keys, self.value).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """Current counts: one row per key, summed over merged batches (null keys match)."""
        return (spark.read.parquet(self.path).groupBy(*self.keys)
                .agg(F.sum(self.value).cast("bigint").alias(self.value)))
