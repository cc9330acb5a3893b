"""Word-by-word co-occurrence: the Gram matrix X^T X of a document-word count matrix.

X[d, w] is the number of occurrences of word w in document d, restricted to
the `top_n` most frequent words V.  The result holds, for each ordered pair
(a, b) of V, sum_d X[d, a] * X[d, b] when that sum is positive.

Forming the pairs of words inside each document would emit |V ∩ d|^2 rows per
document.  Instead each task accumulates the dense |V| x |V| Gram matrix of
its own documents with one BLAS product per Arrow batch and emits only that
matrix; the per-task matrices are then summed by a partial/final aggregation.
The shuffle therefore carries at most |V|^2 rows per task whatever the
document lengths, and the vocabulary side is a proven-small (<= top_n rows)
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAM_SCHEMA = T.StructType([
    T.StructField("a", T.IntegerType()),
    T.StructField("b", T.IntegerType()),
    T.StructField("value", T.LongType()),
])


def top_words(token_rows: DataFrame, top_n: int) -> DataFrame:
    """(word, idx, n_w): the top_n words by occurrences, ties by word; idx is 0-based."""
    totals = token_rows.groupBy("word").agg(F.count(F.lit(1)).alias("n_w"))
    best = totals.orderBy(F.col("n_w").desc(), F.col("word").asc()).limit(top_n)
    order = Window.orderBy(F.col("n_w").desc(), F.col("word").asc())
    return best.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def _gram_batches(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((size, size), dtype=np.float64)
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = np.zeros((len(pdf), size), dtype=np.float64)
            for r, (idx, cnt) in enumerate(zip(pdf["idx"], pdf["cnt"])):
                x[r, np.asarray(idx, dtype=np.int64)] = np.asarray(cnt, dtype=np.float64)
            acc += x.T @ x
        if not seen:
            return
        a, b = np.nonzero(acc)
        yield pd.DataFrame({"a": a.astype(np.int32), "b": b.astype(np.int32),
                            "value": np.rint(acc[a, b]).astype(np.int64)})
    return run


def cooccurrence_counts(token_rows: DataFrame, doc: str = "doc_id", top_n: int = 500) -> DataFrame:
    """(word_a, word_b, value) for the top_n words; token_rows holds (doc, word) per occurrence.

    Counts are exact while a cell stays below 2^53.
    """
    vocab = F.broadcast(top_words(token_rows, top_n).select("word", "idx"))
    per_doc = (token_rows.join(vocab, "word")
               .groupBy(doc, "idx").agg(F.count(F.lit(1)).alias("cnt"))
               .groupBy(doc).agg(F.collect_list("idx").alias("idx"), F.collect_list("cnt").alias("cnt")))
    gram = (per_doc.select("idx", "cnt").mapInPandas(_gram_batches(top_n), GRAM_SCHEMA)
            .groupBy("a", "b").agg(F.sum("value").alias("value")))
    names_a = vocab.select(F.col("idx").alias("a"), F.col("word").alias("word_a"))
    names_b = vocab.select(F.col("idx").alias("b"), F.col("word").alias("word_b"))
    return gram.join(names_a, "a").join(names_b, "b").select("word_a", "word_b", "value")
