"""Locating the input tables of a data folder.

A data folder holds one Parquet table per name (`<folder>/<name>.parquet`).
Jobs take the folder as an argument and read only what they need; column
pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Session setting for tables whose files hold a single row group, which Spark reads in one
# task: the number of partitions to deal their rows to.  Unset, a scan adds no shuffle.
SCAN_PARTITIONS = "quarry.scan.partitions"


def read_table(spark: SparkSession, folder: str, name: str, spread_out: bool = True) -> DataFrame:
    """The Parquet table `name` of a data folder; `spread_out` lets SCAN_PARTITIONS apply to it."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions and spread_out else df
