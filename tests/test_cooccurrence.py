"""The Gram-matrix co-occurrence agrees with brute-force pair counting."""

from collections import Counter

from pyspark.sql import functions as F

from quarry.operators.cooccurrence import cooccurrence_counts

# Made-up documents; 'b' and 'c' tie on total count, so the cut at top_n=3 uses the word order.
DOCS = ["a a b c", "a d d d", "b c e", "c", "", "a b b b c c"]


def test_matches_brute_force(spark):
    rows = [(d, w) for d, text in enumerate(DOCS) for w in text.split()]
    df = spark.createDataFrame(rows, "doc_id bigint, word string")
    got = {(r.word_a, r.word_b): r.value for r in cooccurrence_counts(df, top_n=3).collect()}
    totals = Counter(w for _, w in rows)
    vocab = sorted(totals, key=lambda w: (-totals[w], w))[:3]
    want = Counter()
    for text in DOCS:
        c = Counter(text.split())
        for a in vocab:
            for b in vocab:
                if c[a] and c[b]:
                    want[(a, b)] += c[a] * c[b]
    assert got == dict(want)


def test_symmetric_on_real_posts(spark, small):
    from quarry.plans.association import word_cooccurrence_counts
    df = word_cooccurrence_counts(spark, small, top_n=50)
    mirrored = df.select(F.col("word_b").alias("word_a"), F.col("word_a").alias("word_b"), "value")
    assert df.exceptAll(mirrored).count() == 0
