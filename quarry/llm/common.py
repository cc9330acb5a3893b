"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes df to a new folder of the shared checkpoint location and reads it back.

    This cuts the lineage: a lost executor costs no recomputation of what is
    stored, and every later use sees the same rows.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def uniform(*cols: Column) -> Column:
    """A reproducible number in (0, 1) drawn from the hash of the given columns."""
    bits = F.shiftrightunsigned(F.xxhash64(*cols), 11)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))
