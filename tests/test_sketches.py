"""Approximate statistics stay inside their error bounds; the classifier learns."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import association as A
from quarry.operators import classifier as C
from quarry.operators import sketches as S
from quarry.plans import sketches as P


def test_distinct_words_within_five_percent(spark, odd):
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    exact = {r.label: r.n for r in A.tokenize(A.labelled_text(posts)).groupBy("label")
             .agg(F.countDistinct("word").alias("n")).collect()}
    est = {r.label: r.est_words for r in P.approx_distinct_words_per_label(spark, odd).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_distinct_authors_within_five_percent(spark, odd):
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    exact = {r.community: r.n for r in posts.groupBy("community")
             .agg(F.countDistinct("author").alias("n")).collect()}
    est = {r.community: r.est_authors for r in P.approx_distinct_authors_per_community(spark, odd).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert (est[k] == 0) if v == 0 else abs(est[k] - v) <= 0.05 * v


def test_heavy_hitters_bounds(spark, odd):
    counts = A.association_counts(spark.read.parquet(f"{odd}/posts.parquet"))
    totals = {r.label: r.n_l for r in A.label_totals(counts).collect()}
    got = {(r.label, r.word): r.est_count for r in P.approx_frequent_words_per_label(spark, odd).collect()}
    for r in counts.collect():
        share = r.n_wl / totals[r.label]
        if share >= 0.001:
            assert abs(got[(r.label, r.word)] - r.n_wl) <= 0.0005 * totals[r.label]
        if share < 0.0005:
            assert (r.label, r.word) not in got


def test_quantiles_are_scores_near_their_rank(spark, odd):
    scores = A.pmi_scores(A.association_counts(spark.read.parquet(f"{odd}/posts.parquet")))
    by_label = {}
    for r in scores.collect():
        by_label.setdefault(r.label, []).append(r.pmi)
    for r in P.approx_pmi_quantiles(spark, odd).collect():
        values = sorted(by_label[r.label])
        n = len(values)
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert v in values
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_classifier_beats_chance_on_held_out_posts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scored = P.label_classifier(spark, folder)
    truth = C.labelled(C.examples(spark.read.parquet(f"{folder}/posts.parquet")))
    assert scored.where((F.col("p_one") < 0) | (F.col("p_one") > 1)).count() == 0
    assert scored.where(F.pmod("post_id", F.lit(10)) != 0).count() == 0
    assert C.roc_auc(scored, truth) >= 0.75


def test_frequent_words_read_the_posts_once(spark):
    counts = spark.createDataFrame([("red", "1", 5), ("green", "1", 1)], "word string, label string, n_wl bigint")
    seen = spark.sparkContext.accumulator(0)
    read = counts.rdd.map(lambda r: (seen.add(1), r)[1]).toDF(counts.schema)
    assert S.frequent_words_per_label(read).count() == 2
    assert seen.value == 2
