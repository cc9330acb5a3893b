"""Where jobs keep intermediate and side output.

Jobs never pick a machine-local folder themselves: they read the shared
folder the cluster names in `spark.checkpoint.dir` (for example with
`--conf spark.checkpoint.dir=hdfs://.../checkpoints`) and make a fresh,
uniquely named sub-folder of it per run.  A session without that setting uses
a folder beside its warehouse tables, which all executors can reach too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A table is broadcast by hand only if its rows take at most this many bytes as text.
BROADCAST_BYTES = 32 << 20


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or one in its warehouse if it names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root (not yet created)."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to a new shared folder and read back: later uses repeat none of its work."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, name: str) -> DataFrame:
    """The side of a join that is expected to be small, stored and measured.

    It is marked for broadcast if its rows take at most BROADCAST_BYTES; a larger
    one is returned as it is, and the join shuffles.
    """
    table = stored(df, name)
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct(*table.columns))))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier such as a database name."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
