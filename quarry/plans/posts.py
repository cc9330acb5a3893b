"""Post-version jobs over a data folder holding the `posts` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import utc_date
from quarry.operators.keyed import merge_batch, read_merged
from quarry.operators.posts import clean_versions, validation_reasons, version_history
from quarry.operators.shifts import share_shifts
from quarry.session import fresh_dir, unique_name
from quarry.sources.delimited import create_database
from quarry.sources.managed import create_table_from
from quarry.sources.posts import POST_COLUMNS
from quarry.sources.tables import read_table

# Instant that splits posts into the first load and the later merge, by ingested_at.
FIRST_LOAD_BEFORE = "2024-07-01 00:00:00+00:00"


def posts_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Builds a post_id-keyed table from the first load, merges the rest and returns
    the table."""
    posts = read_table(spark, folder, "posts").select(*POST_COLUMNS)
    cut = F.lit(FIRST_LOAD_BEFORE).cast("timestamp")
    path = fresh_dir(spark, "posts-latest")
    for n, load in enumerate((F.col("ingested_at") < cut, F.col("ingested_at") >= cut)):
        merge_batch(posts.where(load), path, ["post_id"], "ingested_at", n)
    return read_merged(spark, path, POST_COLUMNS)


def posts_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine report beside the clean versions and returns the report."""
    posts = read_table(spark, folder, "posts")
    out = fresh_dir(spark, "posts-validation")
    validation_reasons(posts).write.mode("overwrite").parquet(f"{out}/quarantine")
    clean_versions(posts).write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine")


def post_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stores every state of every post as a table of its own and returns the table.

    `quarry.operators.posts.as_of` reads it as the posts were at any moment.
    """
    database = unique_name("history")
    create_database(spark, database, fresh_dir(spark, f"{database}.db"))
    history = version_history(read_table(spark, folder, "posts").select(*POST_COLUMNS))
    return create_table_from(history, f"`{database}`.post_history")


def label_shift_days(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches of days in which a community's share of label '1' stayed the same."""
    posts = read_table(spark, folder, "posts").where(F.col("label").isin("0", "1"))
    return share_shifts(posts.select("community", utc_date(F.col("created_at")).alias("day"), (F.col("label") == "1").alias("one")),
                        "community", "day", "one")


POST_HISTORY_SQL = """
WITH v AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id, ingested_at) = 1),
s AS (SELECT *, row(community, author, created_at, title, body, label) AS state FROM v),
c AS (SELECT *, lag(state) OVER w AS before, row_number() OVER w AS n FROM s WINDOW w AS (PARTITION BY post_id ORDER BY ingested_at))
SELECT post_id, community, author, created_at, title, body, label, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY post_id ORDER BY ingested_at) AS valid_to
FROM c WHERE n = 1 OR state IS DISTINCT FROM before"""

POSTS_VALIDATION_SQL = r"""
WITH v AS (SELECT post_id, ingested_at, count(*)::BIGINT AS n_copies, any_value(title) AS title,
                  any_value(body) AS body, any_value(label) AS label
           FROM posts GROUP BY post_id, ingested_at),
r AS (
  SELECT post_id, ingested_at, 'no_text' AS reason, n_copies FROM v
   WHERE regexp_full_match(coalesce(title, ''), '[\t-\r\x1c-\x1f\x85\p{Z}]*')
     AND regexp_full_match(coalesce(body, ''), '[\t-\r\x1c-\x1f\x85\p{Z}]*')
  UNION ALL SELECT post_id, ingested_at, 'missing_label', n_copies FROM v WHERE label IS NULL
  UNION ALL SELECT post_id, ingested_at, 'bad_label', n_copies FROM v
   WHERE label IS NOT NULL AND label NOT IN ('0', '1')
  UNION ALL SELECT post_id, ingested_at, 'redelivered', n_copies FROM v WHERE n_copies > 1)
SELECT * FROM r"""

POSTS_LATEST_VERSIONS_SQL = """
SELECT post_id, community, author, created_at, ingested_at, title, body, label FROM posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1"""
