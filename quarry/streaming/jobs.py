"""Streaming jobs.  Each `start_*` function starts a query and returns it.

`trigger` is passed to `DataStreamWriter.trigger`; the default processes what
has arrived and stops (`availableNow`), which is also how a scheduled
incremental run works.  Pass for example `{"processingTime": "1 minute"}` for
a continuously running job.  Sources are read with `read_*_stream` and may be
any streaming DataFrame of the same schema (files, Kafka values parsed
upstream, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.parsing import utc_date, utc_floor
from quarry.operators import association as A
from quarry.operators import matrix as M
from quarry.operators.ledger import CountTable
from quarry.operators.keyed import merge_batch, read_merged
from quarry.session import stored
from quarry.sources.delimited import STAFF_COLUMNS, parse_delimited
from quarry.sources.posts import POST_COLUMNS, POSTS_SCHEMA
from quarry.streaming.sinks import read_batches, write_batch

AVAILABLE_NOW = {"availableNow": True}

HOUR = 3600
DAY = 86400

# A row is late for its window when it arrives more than this long after the window's end.
ALLOWED_LATENESS = 2 * DAY

KEY_SCHEMA = "post_id BIGINT, ingested_at TIMESTAMP"

MATRIX_LINE_SCHEMA = "problem_id BIGINT, file STRING, line_no BIGINT, line STRING"


# --- sources ---------------------------------------------------------------------------------

def read_posts_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Posts arriving as Parquet files in `path`, oldest file first."""
    return (spark.readStream.schema(POSTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def read_matrix_lines_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Coordinate lines (problem_id, file, line_no, line) arriving as Parquet files."""
    return (spark.readStream.schema(MATRIX_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def read_text_files_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of text files landing anywhere under `path`; each file is picked up once."""
    return (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", files_per_batch).text(path)
            .withColumnRenamed("value", "line"))


# --- helpers ---------------------------------------------------------------------------------

def _with_window(stream: DataFrame, seconds: int) -> DataFrame:
    """Adds window_start (UTC-aligned, `seconds` long) and whether the row is on time."""
    start = utc_floor(F.col("created_at"), seconds)
    deadline = F.unix_micros(start) + F.lit((seconds + ALLOWED_LATENESS) * 1_000_000)
    return (stream.withColumn("window_start", start)
            .withColumn("_on_time", F.unix_micros(F.col("ingested_at")) <= deadline))


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append",
           sink=None, fmt: str | None = None, path: str | None = None,
           partition_by: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(
        **(trigger or AVAILABLE_NOW))
    if sink is not None:
        return w.foreachBatch(sink).start()
    if partition_by:
        w = w.partitionBy(partition_by)
    return w.format(fmt).option("path", path).start()


def _keyed_sink(table: str, keys: list[str]):
    """foreachBatch sink: each batch's rows replace the stored rows of their keys."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.withColumn("_v", F.lit(batch_id).cast("bigint")), table, keys, "_v", batch_id)
    return sink


def read_keyed(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The current rows of a table kept by a keyed sink."""
    return read_merged(spark, table, columns)


# --- jobs ------------------------------------------------------------------------------------

def start_word_label_counts(posts: DataFrame, table: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Running (word, label) occurrence counts over every row received.

    A stateful aggregation in update mode: each micro-batch emits only the
    counts it changed and the sink merges them into `table` by key.
    """
    counts = A.association_counts(posts)
    return _start(counts, checkpoint, trigger, "update", _keyed_sink(table, ["word", "label"]))


def start_latest_posts_upsert(posts: DataFrame, table: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keeps the newest version of every post in `table`, merged by post_id."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.select(*POST_COLUMNS), table, ["post_id"], "ingested_at", batch_id)
    return _start(posts, checkpoint, trigger, "append", sink)


def start_dedup_posts(posts: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Passes each distinct (post_id, ingested_at) once; re-deliveries are dropped.

    A batch is compared with the keys that earlier batches stored for the same span of
    ingested_at.  So a row may arrive any time late, and no state grows in memory; as
    rows come roughly in order, the scan skips nearly all older files.
    """
    keys = ["post_id", "ingested_at"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(keys)
        if batch_id:
            first, last = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
            known = (batch.sparkSession.read.schema(f"{KEY_SCHEMA}, _batch BIGINT").parquet(path)
                     .where((F.col("_batch") < batch_id) & F.col("ingested_at").between(F.lit(first), F.lit(last))))
            rows = rows.join(known, keys, "left_anti")
        write_batch(rows.select(*POST_COLUMNS), path, batch_id)
    return _start(posts, checkpoint, trigger, "append", sink)


def start_windowed_word_counts(posts: DataFrame, table: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """(window_start, word, label, n_wl) per UTC day of created_at, late rows left out.

    Each batch adds its counts under its own id, so a replay replaces rather than re-adds.
    No window is ever closed: a post dated in the future costs no other post its count.
    """
    counts = CountTable(table, keys=("window_start", "word", "label"), value="n_wl")

    def sink(batch: DataFrame, batch_id: int) -> None:
        on_time = _with_window(batch, DAY).where("_on_time")
        counts.merge(A.association_counts(on_time, by=("window_start",)), str(batch_id))
    return _start(posts, checkpoint, trigger, "append", sink)


def late_posts(posts: DataFrame, seconds: int = DAY) -> DataFrame:
    """Rows that arrive too late for their window, with late_seconds: whole seconds from the
    window's end to ingested_at, rounded down."""
    windowed = _with_window(posts, seconds)
    end = F.unix_micros(F.col("window_start")) + F.lit(seconds * 1_000_000)
    late_seconds = F.floor((F.unix_micros(F.col("ingested_at")) - end) / F.lit(1_000_000))
    return (windowed.where(~F.col("_on_time"))
            .select(*POST_COLUMNS, late_seconds.cast("bigint").alias("late_seconds")))


def start_late_post_quarantine(posts: DataFrame, on_time_path: str, late_path: str,
                               checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Routes rows too late for their UTC day to `late_path`, the rest to `on_time_path`."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(_with_window(batch, DAY).where("_on_time").select(*POST_COLUMNS),
                    on_time_path, batch_id)
        write_batch(late_posts(batch), late_path, batch_id)
    return _start(posts, checkpoint, trigger, "append", sink)


def start_community_hourly_posts(posts: DataFrame, table: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Distinct posts per community and UTC hour of created_at, late rows left out.

    Each batch stores its distinct (community, hour, post_id); `read_hourly_posts` counts
    them, so a post that comes again in a later batch still counts once.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(_with_window(batch, HOUR).where("_on_time")
                    .select("community", "window_start", "post_id").distinct(), table, batch_id)
    return _start(posts, checkpoint, trigger, "append", sink)


def read_hourly_posts(spark: SparkSession, table: str) -> DataFrame:
    """(community, window_start, n_posts) from the posts stored by the hourly job."""
    return (read_batches(spark, table).distinct().groupBy("community", "window_start")
            .agg(F.count(F.lit(1)).alias("n_posts")))


def start_posts_to_table(posts: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Lands every row once in a Parquet table partitioned by created_date (UTC)."""
    dated = posts.withColumn("created_date", utc_date(F.col("created_at")))
    return _start(dated, checkpoint, trigger, "append", fmt="parquet", path=path,
                  partition_by="created_date")


def start_distinctive_words(posts: DataFrame, counts_table: str, answer_path: str,
                            checkpoint: str, label: str = "1", min_count: int = 5,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keeps the words tied for the top PMI with `label` current.

    The running counts are merged into `counts_table`; after each micro-batch
    the whole answer is recomputed from those counts (work proportional to the
    vocabulary, not the corpus) and replaces `answer_path`.
    """
    counts = A.association_counts(posts)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _keyed_sink(counts_table, ["word", "label"])(batch, batch_id)
        current = read_merged(spark, counts_table, ["word", "label", "n_wl"])
        best = A.top_with_ties(A.scores_for_label(A.pmi_scores(current, min_count=min_count), label))
        best.write.mode("overwrite").parquet(answer_path)
    return _start(counts, checkpoint, trigger, "update", sink)


def start_matrix_line_validation(lines: DataFrame, accepted_path: str, rejected_path: str,
                                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Sends accepted entries and rejected lines (with the failed check) to separate sinks."""
    classified = M.classify_lines(lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("status") == "accepted")
                    .select("problem_id", "file", "line_no", "matrix", "i", "j", "value"),
                    accepted_path, batch_id)
        write_batch(batch.where(F.col("status") != "accepted")
                    .select("problem_id", "file", "line_no", "line", F.col("status").alias("reason")),
                    rejected_path, batch_id)
        batch.unpersist()
    return _start(classified, checkpoint, trigger, "append", sink)


def start_matrix_multiply(lines: DataFrame, problems: DataFrame, cells_table: str, product_table: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps every problem's full product current as coordinate lines arrive.

    Each batch is merged into the stored coordinates, where the greatest (file, line_no)
    wins whenever it arrives.  Then only the product rows of A rows it names and the product
    columns of B columns it names are computed anew, each cell once: named rows meet all
    of B, and the other rows the named columns.  Values are never corrected by differences,
    which would add up rounding errors and can't undo a NaN.
    """
    cell = ["problem_id", "matrix", "i", "j"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        entries = stored(M.read_matrix_entries(batch).withColumn("position", F.struct("file", "line_no"))
                         .select(*cell, "value", "position"), "matrix-entries")
        merge_batch(entries, cells_table, cell, "position", batch_id)
        rows, columns = (entries.where(F.col("matrix") == m).select("problem_id", "matrix", i, F.lit(True).alias("named")).distinct()
                         for m, i in (("A", "i"), ("B", "j")))
        cells = read_merged(spark, cells_table, [*cell, "value"]).join(entries.select("problem_id").distinct(), "problem_id", "left_semi")
        cells = stored(cells.join(rows, ["problem_id", "matrix", "i"], "left").withColumnRenamed("named", "_row")
                       .join(columns, ["problem_id", "matrix", "j"], "left")
                       .select(*cell, "value", F.coalesce("_row", "named", F.lit(False)).alias("named")), "matrix-cells")
        a, b = F.col("matrix") == "A", F.col("matrix") == "B"
        products = (M.partial_products(cells.where(b | F.col("named")), problems)
                    .unionByName(M.partial_products(cells.where((a & ~F.col("named")) | (b & F.col("named"))), problems)))
        changed = M.fill_missing(M.emitted_cells(cells.where("named"), problems), M.sum_products(products))
        _keyed_sink(product_table, ["problem_id", "i", "j"])(changed, batch_id)
    return _start(lines, checkpoint, trigger, "append", sink)


def start_staff_file_ingest(lines: DataFrame, path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Appends the typed rows of each newly landed employee file to a Parquet table."""
    typed = parse_delimited(lines, STAFF_COLUMNS)
    return _start(typed, checkpoint, trigger, "append", fmt="parquet", path=path)
