"""Headerless delimited text tables with a declared schema (schema on read).

A line is split on every separator; quotes are ordinary characters and nothing
is trimmed.  Field k takes the k-th declared column:

* '\\N' or a missing field is null, extra fields are ignored;
* a string keeps its text exactly, an empty field stays empty;
* a number is null unless it is an optional '-' and ASCII decimal digits that
  fit its type (' 7', '12.5', '1e3' and '4\\r' are null).

Spark's CSV reader skips blank lines, reads empty fields as null and parses
numbers leniently, so tables are scanned as text and typed with the SQL
expressions below.  The same expressions back both the DataFrame parser and
the catalog view over an external folder, so the two always agree.

An external table is a `text` table over the folder (files stay where they
are, new files show up in the next scan) plus a view that applies the
declared types.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of the employee table, in file order.
STAFF_COLUMNS: list[tuple[str, str]] = [
    ("eid", "INT"), ("ename", "STRING"), ("age", "INT"), ("jobtype", "STRING"),
    ("storeid", "INT"), ("storelocation", "STRING"), ("salary", "BIGINT"), ("yrsofexp", "INT"),
]

NUMERIC = {"INT", "BIGINT", "SMALLINT", "TINYINT"}


def _sep_regex(sep: str) -> str:
    return re.escape(sep).replace("'", "\\'")


def field_sql(index: int, type_name: str, parts: str = "_p") -> str:
    """SQL for the typed value of field `index` (0-based) of the split array `parts`."""
    raw = f"get({parts}, {index})"
    if type_name.upper() in NUMERIC:
        return (f"CAST(CASE WHEN {raw} RLIKE '^-?[0-9]+\\\\z' THEN try_cast({raw} AS {type_name}) END "
                f"AS {type_name})")
    return f"CASE WHEN {raw} = '\\\\N' THEN CAST(NULL AS STRING) ELSE {raw} END"


def split_sql(line: str, sep: str) -> str:
    """SQL splitting `line` on every occurrence of `sep`, keeping empty trailing fields."""
    return f"split({line}, '{_sep_regex(sep)}', -1)"


def typed_select_sql(columns: Sequence[tuple[str, str]], parts: str = "_p") -> str:
    return ", ".join(f"{field_sql(k, t, parts)} AS `{n}`" for k, (n, t) in enumerate(columns))


def parse_delimited(lines: DataFrame, columns: Sequence[tuple[str, str]] = STAFF_COLUMNS,
                    sep: str = ",", line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., declared columns) typed from the text column `line`; one row per line."""
    parts = lines.select(*keep, F.expr(split_sql(f"`{line}`", sep)).alias("_p"))
    return parts.select(*keep, *[F.expr(field_sql(k, t)).alias(n) for k, (n, t) in enumerate(columns)])


def read_delimited(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]] = STAFF_COLUMNS,
                   sep: str = ",") -> DataFrame:
    """Typed full scan of the headerless delimited text files under `path`."""
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
             .text(path).withColumnRenamed("value", "line"))
    return parse_delimited(lines, columns, sep)


def checked_lines(lines: DataFrame, columns: Sequence[tuple[str, str]] = STAFF_COLUMNS,
                  sep: str = ",", line: str = "line", keep: Sequence[str] = (),
                  required: Sequence[str] = ()) -> DataFrame:
    """(keep..., line, reason, column, declared columns) for every line.

    The reason is null if the line fits the declared layout.  It is 'field_count' when the
    line has another number of fields (a blank line has one); otherwise 'bad_number' naming
    the first numeric field that is neither '\\N', empty, nor an integer fitting its
    type.  A numeric field in `required` must be such an integer.
    """
    staged = lines.select(*keep, line, F.expr(split_sql(f"`{line}`", sep)).alias("_p"))
    bad = []
    for k, (name, t) in enumerate(columns):
        if t.upper() in NUMERIC:
            fits = F.expr(field_sql(k, t)).isNotNull()
            if name not in required:
                fits = fits | F.get(F.col("_p"), k).isin("\\N", "")
            bad.append(F.when(~fits, F.lit(name)))
    right_count = F.size("_p") == len(columns)
    column = F.when(right_count, F.coalesce(*bad, F.lit(None)))
    reason = F.when(~right_count, F.lit("field_count")).when(column.isNotNull(), F.lit("bad_number"))
    return staged.select(*keep, line, reason.alias("reason"), column.alias("column"),
                         *[F.expr(field_sql(k, t)).alias(n) for k, (n, t) in enumerate(columns)])


def invalid_lines(lines: DataFrame, columns: Sequence[tuple[str, str]] = STAFF_COLUMNS,
                  sep: str = ",", line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., line, reason, column) for lines that do not fit the declared layout."""
    return (checked_lines(lines, columns, sep, line, keep).where(F.col("reason").isNotNull())
            .select(*keep, line, "reason", "column"))


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """CREATE DATABASE IF NOT EXISTS, optionally at a given folder."""
    loc = f" LOCATION '{_quote_path(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def register_external_table(spark: SparkSession, database: str, table: str, location: str,
                            columns: Sequence[tuple[str, str]] = STAFF_COLUMNS, sep: str = ",",
                            database_location: str | None = None) -> DataFrame:
    """Makes the delimited files under `location` queryable as `database.table`.

    Safe to repeat: the database, the raw text table and the typed view are each
    created only if absent.  The files are left in place (the table is external)
    and files added later appear in the next scan.  Returns a scan by name.
    """
    create_database(spark, database, database_location)
    raw = f"`{database}`.`{table}_lines`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {raw} (value STRING) USING text "
              f"OPTIONS (lineSep '\\n', recursiveFileLookup 'true') LOCATION '{_quote_path(location)}'")
    spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`{table}` AS "
              f"SELECT {typed_select_sql(columns)} FROM "
              f"(SELECT {split_sql('value', sep)} AS _p FROM {raw})")
    return scan_table(spark, database, table)


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A fresh scan by name: the file listing is refreshed, so newly added files count."""
    spark.sql(f"REFRESH TABLE `{database}`.`{table}_lines`")
    return spark.table(f"`{database}`.`{table}`")


def load_files(spark: SparkSession, database: str, table: str, paths: str | Sequence[str]) -> None:
    """Adds the lines of the files at `paths` to an external table (appended as new files)."""
    lines = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    lines.write.insertInto(f"`{database}`.`{table}_lines`")
    spark.sql(f"REFRESH TABLE `{database}`.`{table}_lines`")


def list_databases(spark: SparkSession) -> DataFrame:
    """SHOW DATABASES as a DataFrame."""
    return spark.sql("SHOW DATABASES")
