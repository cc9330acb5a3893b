"""Warehouse-owned delimited tables: create, append by position, append batches once.

A managed table is a `csv` table without a LOCATION, so the warehouse owns its
files and DROP TABLE removes them.  Values are written unquoted, joined by the
separator, with null as '\\N'.  A backslash in a text is written twice, so that the text
'\\N' differs from null; `scan_managed_table` undoes this.  An unquoted file cannot hold
its own separator or a line break, so rows whose values hold a tab, CR, LF or '\\x01' are
split off before writing rather than corrupting the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stored, unique_name

# Declared columns of the experiments table; `date` stays text.
TRIAL_COLUMNS: list[tuple[str, str]] = [
    ("id", "INT"), ("experiment_name", "STRING"), ("subject", "STRING"), ("date", "STRING"),
    ("result", "STRING"),
]

# Characters an unquoted, line-oriented text file cannot hold inside a value.
UNWRITABLE = "[\\t\\n\\r\\x01]"


def _options(sep: str) -> str:
    # No stored value holds '\x01', so with it as the quote no character of a value is special.
    s = sep.replace("\\", "\\\\").replace("\t", "\\t").replace("\x01", "\\u0001")
    return (f"OPTIONS (sep '{s}', quote '\\u0001', escape '\\u0001', nullValue '\\\\N', emptyValue '', "
            f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', lineSep '\\n')")


def create_managed_table(spark: SparkSession, name: str,
                         columns: Sequence[tuple[str, str]] = TRIAL_COLUMNS, sep: str = "\t",
                         partition_by: str | None = None) -> DataFrame:
    """Creates an empty warehouse-owned delimited table; fails if it already exists."""
    cols = ", ".join(f"`{n}` {t}" for n, t in columns)
    part = ""
    if partition_by:
        cols += f", `{partition_by}` BIGINT"
        part = f" PARTITIONED BY (`{partition_by}`)"
    spark.sql(f"CREATE TABLE {name} ({cols}) USING csv {_options(sep)}{part}")
    return spark.table(name)


def writable(columns: Sequence[str]) -> Column:
    """True when no value holds a character the unquoted format cannot store."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~F.coalesce(F.col(c).cast("string").rlike(UNWRITABLE), F.lit(False))
    return cond


def split_writable(rows: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows that can be stored, rows that cannot)."""
    ok = writable(columns)
    return rows.where(ok), rows.where(~ok)


def _texts_replaced(rows: DataFrame, found: str, by: str) -> DataFrame:
    return rows.select(*[F.replace(F.col(n), F.lit(found), F.lit(by)).alias(n) if t == "string" else F.col(n)
                         for n, t in rows.dtypes])


def append_rows(rows: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Appends `columns` of `rows` to `table` by position, keeping earlier rows."""
    _texts_replaced(rows.select(*columns), "\\", "\\\\").write.insertInto(table)


def scan_managed_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a managed table, texts as they were when appended."""
    return _texts_replaced(spark.table(table), "\\\\", "\\")


def create_table_from(rows: DataFrame, name: str) -> DataFrame:
    """Creates a warehouse-owned table with the rows, columns and types of a DataFrame; fails,
    changing nothing, if the table exists."""
    rows.write.mode("errorifexists").format("parquet").saveAsTable(name)
    return rows.sparkSession.table(name)


class BatchTable:
    """A managed delimited table to which each batch of rows is appended exactly once.

    Every run writes all pending batches with one insert into a partition of its own and then
    records them, in one file, in the table `<name>_log`.  A run that stops before that
    leaves no record; the next one takes the same run number and replaces its partition.
    Readers see the recorded runs only, so never half a batch.
    """

    def __init__(self, spark: SparkSession, name: str, columns: Sequence[tuple[str, str]] = TRIAL_COLUMNS,
                 batch: str = "batch_id"):
        self.spark, self.name, self.log, self.batch = spark, name, f"{name}_log", batch
        self.columns = [c for c, _ in columns]
        if not spark.catalog.tableExists(name):
            create_managed_table(spark, name, columns, partition_by="run")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.log} (`{batch}` BIGINT, run BIGINT) USING parquet")

    def append(self, rows: DataFrame) -> int:
        """Appends the batches not recorded yet, in batch order; returns how many there were."""
        log = self.spark.table(self.log)
        pending = rows.join(log, self.batch, "left_anti")
        batches = stored(pending.select(self.batch).distinct(), "pending-batches")
        found = batches.count()
        if found:
            run = log.agg(F.coalesce(F.max("run") + 1, F.lit(0))).first()[0]
            view = unique_name("pending")
            _texts_replaced(pending.orderBy(self.batch).select(*self.columns), "\\", "\\\\").createOrReplaceTempView(view)
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (run = {run}) SELECT * FROM {view}")
            self.spark.catalog.dropTempView(view)
            batches.withColumn("run", F.lit(run).cast("bigint")).coalesce(1).write.insertInto(self.log)
        return found

    def read(self) -> DataFrame:
        """The rows of all recorded runs."""
        runs = self.spark.table(self.log).select("run").distinct()
        return scan_managed_table(self.spark, self.name).join(runs, "run", "left_semi").select(*self.columns)
