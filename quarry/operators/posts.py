"""Post versions: the newest ones, their history and a quarantine report.

A post is re-delivered as an exact copy (same post_id and ingested_at) or
edited (same post_id, later ingested_at).  The newest version of a post is
picked with `max_by` over a struct of its columns: a partial/final aggregate,
so each map task ships at most one row per post and no group is ever
collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE_CLASS


def latest_versions(rows: DataFrame, key: str | Sequence[str] = "post_id",
                    order: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest `order` (ties must be identical rows).

    Null key values form their own group, so keys match null-safely.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = rows.columns
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


def version_history(rows: DataFrame, key: str = "post_id", order: str = "ingested_at") -> DataFrame:
    """Each state that a key was in, with valid_from and valid_to instead of `order`.

    Rows equal in key and order are copies.  Versions in a row that agree in every other
    column are one period, from the first of them until the next period begins; the last
    one's valid_to is null.  A return to earlier values begins a new period.
    """
    state = [c for c in rows.columns if c != order]
    by_time = Window.partitionBy(key).orderBy(order)
    versions = rows.groupBy(key, order).agg(F.first(F.struct(*state)).alias("state"))
    changed = versions.withColumn("before", F.lag(F.struct("state")).over(by_time)).where(~F.struct("state").eqNullSafe(F.col("before")))
    return (changed.withColumn("valid_to", F.lead(order).over(by_time))
            .select(*[F.col(f"state.{c}").alias(c) for c in state], F.col(order).alias("valid_from"), "valid_to"))


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The rows of a history as they were at an instant, one for each key known by then."""
    return (history.where((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))
            .drop("valid_from", "valid_to"))


def _blank(c: str):
    return F.coalesce(F.col(c), F.lit("")).rlike(f"^[{WHITESPACE_CLASS}]*$")


def validation_reasons(posts: DataFrame) -> DataFrame:
    """(post_id, ingested_at, reason, n_copies) for every problem of every distinct version.

    Reasons: 'no_text', 'missing_label', 'bad_label' (not exactly '0' or '1'),
    'redelivered' (more than one identical copy).
    """
    versions = (posts.groupBy("post_id", "ingested_at")
                .agg(F.count(F.lit(1)).alias("n_copies"),
                     F.first("title").alias("title"), F.first("body").alias("body"),
                     F.first("label").alias("label")))
    reasons = F.array(
        F.when(_blank("title") & _blank("body"), F.lit("no_text")),
        F.when(F.col("label").isNull(), F.lit("missing_label")),
        F.when(F.col("label").isNotNull() & ~F.col("label").isin("0", "1"), F.lit("bad_label")),
        F.when(F.col("n_copies") > 1, F.lit("redelivered")),
    )
    return (versions.select("post_id", "ingested_at", "n_copies",
                            F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
            .select("post_id", "ingested_at", "reason", "n_copies"))


def clean_versions(posts: DataFrame) -> DataFrame:
    """Distinct post versions with usable text and a label of exactly '0' or '1'."""
    first = posts.dropDuplicates(["post_id", "ingested_at"])
    return first.where(~(_blank("title") & _blank("body")) & F.col("label").isin("0", "1"))
