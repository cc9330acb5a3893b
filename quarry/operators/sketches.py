"""Approximate statistics of the association corpus.

* distinct counts use Spark's HyperLogLog++ (`approx_count_distinct`), whose
  per-partition sketches merge in the shuffle: fixed memory per group however
  many rows it has, so a hot label or community never gathers its values;
* quantiles use Spark's mergeable quantile summaries (`percentile_approx`),
  which return values that occur in the data;
* heavy hitters come from the exact (word, label) counts.  Those counts are
  aggregated map-side before their only shuffle, so an exact answer costs no
  more than a sketch would and has no error at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import association as A
from quarry.session import stored

# Relative standard deviation asked of HyperLogLog++: 1% (so 5% is five deviations).
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile summaries: error at most N / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_words_per_label(posts: DataFrame) -> DataFrame:
    """(label, est_words) for every label with at least one token."""
    rows = A.tokenize(A.labelled_text(posts), keep=("label",))
    return rows.groupBy("label").agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("est_words"))


def approx_distinct_authors_per_community(posts: DataFrame) -> DataFrame:
    """(community, est_authors): distinct non-null authors; 0 when there are none."""
    return posts.groupBy("community").agg(
        F.approx_count_distinct("author", DISTINCT_RSD).cast("double").alias("est_authors"))


def frequent_words_per_label(counts: DataFrame, share: float = 0.001) -> DataFrame:
    """(label, word, est_count): words making up at least `share` of their label's tokens."""
    counts = stored(counts, "word-label-counts")
    totals = A.label_totals(counts)
    joined = A.attach_totals(counts, totals)
    return (joined.where(F.col("n_wl") >= F.lit(share) * F.col("n_l"))
            .select("label", "word", F.col("n_wl").cast("double").alias("est_count")))


def pmi_quantiles(scores: DataFrame) -> DataFrame:
    """(label, q50, q90, q99) of each label's scores."""
    q = F.percentile_approx("pmi", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (scores.groupBy("label").agg(q.alias("_q"))
            .select("label", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                    F.col("_q")[2].alias("q99")))
