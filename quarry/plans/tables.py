"""Delimited-table jobs: the employee external table and the experiments managed table.

Each job takes (spark, folder) or explicit paths and returns a lazy DataFrame.
Databases are created under a fresh folder of the session's shared root, so a
job never writes into the process's working directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.posts import latest_versions
from quarry.session import fresh_dir, unique_name
from quarry.sources import delimited as D
from quarry.sources import managed as T
from quarry.sources.tables import read_table

STAFF_NAMES = [n for n, _ in D.STAFF_COLUMNS]
TRIAL_NAMES = [n for n, _ in T.TRIAL_COLUMNS]

# A list of files, however long, is added to a table in at most so many loads.
LOADS = 50


def _staff_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staff_lines")


def read_staff_delimited(spark: SparkSession, folder: str) -> DataFrame:
    return D.parse_delimited(_staff_lines(spark, folder), keep=("file", "line_no"))


def staff_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return D.invalid_lines(_staff_lines(spark, folder), keep=("file", "line_no"))


def staff_by_store(staff: DataFrame) -> DataFrame:
    """(storeid, n_rows, n_employees, avg_salary, max_yrsofexp) per store, null store included."""
    return staff.groupBy("storeid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("eid").alias("n_employees"),
        F.avg("salary").alias("avg_salary"),
        F.max("yrsofexp").alias("max_yrsofexp"))


def staff_by_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return staff_by_store(D.parse_delimited(_staff_lines(spark, folder)))


def staff_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line, n_files, n_rows, first_file, last_file) for employee lines that occur more than
    once, as when a file is loaded again.  A partial/final aggregation per line; no list of
    files is gathered, so a line found in every file costs no more than any other."""
    lines = _staff_lines(spark, folder)
    return (lines.groupBy("line")
            .agg(F.countDistinct("file").alias("n_files"), F.count(F.lit(1)).alias("n_rows"),
                 F.min("file").alias("first_file"), F.max("file").alias("last_file"))
            .where(F.col("n_rows") > 1))


def staff_external_table(spark: SparkSession, files_dir: str, database: str | None = None,
                         table: str = "employee") -> DataFrame:
    """Creates the database and the external employee table over `files_dir` (each only
    if absent), finds the database in the catalog's list and scans the table by name."""
    database = database or unique_name("staff")
    location = fresh_dir(spark, f"{database}.db")
    D.register_external_table(spark, database, table, files_dir, database_location=location)
    if D.list_databases(spark).where(F.col("namespace") == database).isEmpty():
        raise RuntimeError(f"database {database} is not listed after its creation")
    return D.scan_table(spark, database, table)


def load_staff_files(spark: SparkSession, files: Sequence[str], database: str | None = None,
                     table: str = "employee") -> DataFrame:
    """Registers the employee table over a new, empty folder, then loads `files` in path
    order; returns the scan after the last load.

    Files are loaded one at a time up to LOADS of them.  Of more, neighbours share a load, as
    each load costs a job and a new listing of the whole table, however little it adds.
    """
    database = database or unique_name("staff")
    location = fresh_dir(spark, f"{database}.db")
    D.register_external_table(spark, database, table, f"{location}/{table}",
                              database_location=location)
    ordered, share = sorted(files), -(-len(files) // LOADS)
    for at in range(0, len(ordered), max(share, 1)):
        D.load_files(spark, database, table, ordered[at:at + share])
    return D.scan_table(spark, database, table)


def _trial_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trial_rows")


def _experiments_db(spark: SparkSession) -> str:
    database = unique_name("trials")
    D.create_database(spark, database, fresh_dir(spark, f"{database}.db"))
    return database


def create_trial_table(spark: SparkSession, folder: str) -> DataFrame:
    """Creates the experiments table from an empty selection of the trial rows; a second
    create must fail and change nothing."""
    name = f"`{_experiments_db(spark)}`.experiments"
    T.create_managed_table(spark, name)
    try:
        T.create_managed_table(spark, name)
    except Exception as err:  # the expected outcome: the table already exists
        if "already exists" not in str(err).lower() and "TABLE_OR_VIEW_ALREADY_EXISTS" not in str(err):
            raise
    else:
        raise RuntimeError("creating the experiments table twice did not fail")
    T.append_rows(_trial_rows(spark, folder).where(F.lit(False)), name, TRIAL_NAMES)
    return T.scan_managed_table(spark, name)


def append_trial_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Appends every storable trial row to a new experiments table by position."""
    name = f"`{_experiments_db(spark)}`.experiments"
    T.create_managed_table(spark, name)
    ok, _ = T.split_writable(_trial_rows(spark, folder), TRIAL_NAMES)
    T.append_rows(ok.orderBy("batch_id", "row_id"), name, TRIAL_NAMES)
    return T.scan_managed_table(spark, name)


def trial_managed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole table job: create, append batches in batch order, write unstorable rows
    with their row_id to a side output, and scan the result."""
    database = _experiments_db(spark)
    name = f"`{database}`.experiments"
    T.create_managed_table(spark, name)
    rows = _trial_rows(spark, folder)
    ok, rejected = T.split_writable(rows, TRIAL_NAMES)
    rejected.select("row_id", "batch_id", *TRIAL_NAMES).write.mode("overwrite").parquet(
        fresh_dir(spark, "experiments-rejected"))
    T.append_rows(ok.orderBy("batch_id", "row_id"), name, TRIAL_NAMES)
    return T.scan_managed_table(spark, name)


def trial_append_once(spark: SparkSession, folder: str) -> DataFrame:
    """Appends batches exactly once across a stop and a restart.

    The first run sees only the first half of the batches (as if it stopped
    there); the restart sees them all, skips the recorded ones and appends the
    rest.  Returns the final scan.
    """
    table = T.BatchTable(spark, f"`{_experiments_db(spark)}`.experiments_batches")
    ok, _ = T.split_writable(_trial_rows(spark, folder), TRIAL_NAMES)
    half = ok.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    table.append(ok.where(F.col("batch_id") <= F.lit(half)))
    table.append(ok)
    return table.read()


def staff_master_table(spark: SparkSession, folder: str) -> DataFrame:
    """Builds a warehouse-owned table with one row per employee: the last usable line, by file
    and line number.  Unusable lines go to a side output."""
    database = unique_name("staff")
    D.create_database(spark, database, fresh_dir(spark, f"{database}.db"))
    lines = D.checked_lines(_staff_lines(spark, folder), keep=("file", "line_no"), required=("eid",))
    (lines.where("reason IS NOT NULL").select("file", "line_no", "line", "reason", "column")
     .write.parquet(fresh_dir(spark, "staff-unusable")))
    usable = lines.where("reason IS NULL").select(F.struct("file", "line_no").alias("position"), *STAFF_NAMES)
    return T.create_table_from(latest_versions(usable, "eid", "position").select(*STAFF_NAMES),
                               f"`{database}`.employee_master")


# --- expected results as DuckDB SQL ----------------------------------------------------------

def _field(k: int, t: str) -> str:
    raw = f"p[{k + 1}]"
    if t == "STRING":
        return f"CASE WHEN {raw} = '\\N' THEN NULL ELSE {raw} END"
    return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS {t}) END"


_STAFF_FIELDS = ", ".join(f"{_field(k, t)} AS {n}" for k, (n, t) in enumerate(D.STAFF_COLUMNS))

READ_STAFF_DELIMITED_SQL = f"""
SELECT file, line_no, {_STAFF_FIELDS}
FROM (SELECT file, line_no, string_split(line, ',') AS p FROM staff_lines)"""

STAFF_BY_STORE_SQL = f"""
SELECT storeid, count(*)::BIGINT AS n_rows, count(DISTINCT eid)::BIGINT AS n_employees,
       avg(salary) AS avg_salary, max(yrsofexp) AS max_yrsofexp
FROM ({READ_STAFF_DELIMITED_SQL}) GROUP BY storeid"""

STAFF_SCAN_SQL = f"SELECT {', '.join(STAFF_NAMES)} FROM ({READ_STAFF_DELIMITED_SQL})"

_NUM = [(k, n, t) for k, (n, t) in enumerate(D.STAFF_COLUMNS) if t != "STRING"]
_FIRST_BAD = "CASE " + " ".join(
    f"WHEN NOT (p[{k + 1}] IN ('\\N', '') OR ({_field(k, t)}) IS NOT NULL) THEN '{n}'"
    for k, n, t in _NUM) + " END"

STAFF_INVALID_LINES_SQL = f"""
SELECT file, line_no, line, reason, "column" FROM (
  SELECT file, line_no, line,
         CASE WHEN len(p) <> 8 THEN 'field_count' WHEN {_FIRST_BAD} IS NOT NULL THEN 'bad_number' END
           AS reason,
         CASE WHEN len(p) = 8 THEN {_FIRST_BAD} END AS "column"
  FROM (SELECT file, line_no, line, string_split(line, ',') AS p FROM staff_lines))
WHERE reason IS NOT NULL"""

_TRIAL_OK = " AND ".join(
    f"NOT coalesce(regexp_matches({c}::VARCHAR, '[\\t\\n\\r\\x01]'), false)"
    for c in TRIAL_NAMES)

APPEND_TRIAL_ROWS_SQL = f"""
SELECT id, experiment_name, subject, nullif(date, '') AS date, nullif(result, '') AS result
FROM trial_rows WHERE {_TRIAL_OK}"""

CREATE_TRIAL_TABLE_SQL = APPEND_TRIAL_ROWS_SQL + " AND false"

STAFF_DUPLICATE_LINES_SQL = """
SELECT line, count(DISTINCT file)::BIGINT AS n_files, count(*)::BIGINT AS n_rows,
       min(file) AS first_file, max(file) AS last_file
FROM staff_lines GROUP BY line HAVING count(*) > 1"""

STAFF_MASTER_TABLE_SQL = f"""
SELECT {', '.join(STAFF_NAMES)} FROM ({READ_STAFF_DELIMITED_SQL}) s
WHERE eid IS NOT NULL AND (file, line_no) NOT IN (SELECT (file, line_no) FROM ({STAFF_INVALID_LINES_SQL}))
QUALIFY row_number() OVER (PARTITION BY eid ORDER BY file DESC, line_no DESC) = 1"""
