"""Plain-text outputs: word lists and matrix cell lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_word_list(words: DataFrame, path: str, column: str = "word") -> None:
    """One word per line, no header, score or order; replaces earlier output."""
    words.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a word-list folder as (word)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("word"))
