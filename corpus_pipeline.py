"""From raw documents to packed training sequences.

STAGES name the steps in order.  Each takes (spark, docs, sf_dir) and returns a
DataFrame; `run` stores what a step returns and hands the stored rows to the next.
All steps but the last return the columns of the documents table.  A document is
known by all its columns, so rows without a doc_id, or with one that others share,
are judged by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language, line_quality, mixing, packing, simhash
from quarry.llm.common import saved
from quarry.llm.queries import read_documents, tokenizer_file


def by_row(docs: DataFrame) -> DataFrame:
    """(_row, doc): each document whole, and a hash of all its columns, which only equal rows share."""
    values = [x for c in docs.columns for x in (F.col(c).isNull(), F.col(c))]
    return docs.select(F.xxhash64(*values).alias("_row"), F.struct(*docs.columns).alias("doc"))


def named_by_row(rows: DataFrame) -> DataFrame:
    """What operators need of the documents, with _row as their doc_id."""
    return rows.select(F.col("_row").alias("doc_id"), "doc.text", "doc.source")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no known language and fills in missing language codes."""
    hidden = [c if c in ("text", "lang") else f"own_{c}" for c in docs.columns]  # none is named like a new column
    found = language.identify_languages(docs.toDF(*hidden), language.fit_language_model(docs))
    return (found.where(F.col("lang_pred") != language.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(hidden).toDF(*docs.columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and lines that many documents of a host share."""
    rows = by_row(docs)
    verdicts = (line_quality.check_quality(named_by_row(rows)).where("kept")
                .select(F.col("doc_id").alias("_row"), "removed_lines").dropDuplicates(["_row"]))
    clean = F.udf(line_quality.without_lines, "string", useArrow=True)
    cut = F.col("removed_lines").isNotNull()
    text = F.coalesce(clean(F.when(cut, F.col("doc.text")), "removed_lines"), "doc.text")
    n_chars = F.when(cut, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("doc.n_chars"))
    return (rows.join(verdicts, "_row").withColumn("text", text)
            .select(F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars).alias("doc")).select("doc.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates; one without a doc_id comes last."""
    rows = by_row(docs)
    groups = (simhash.near_duplicates(named_by_row(rows)).select(F.col("doc_id").alias("_row"), "component_id")
              .dropDuplicates(["_row"]))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = (groups.join(rows.select("_row", "doc.doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
             .select("first._row"))
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources meet their target weights."""
    rows = by_row(docs)
    copies = (mixing.mix_sources(named_by_row(rows)).where("copies > 0")
              .groupBy(F.col("doc_id").alias("_row")).agg(F.max("copies").alias("_copies")))
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's token runs in training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language ID", identify_language),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
