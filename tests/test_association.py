"""Word-label association on the literal corpus of five posts and on the odd tables."""

import math
import re

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset, duck
from quarry.operators import association as A
from quarry.plans import association as P
from quarry.sources.posts import POST_COLUMNS, write_quoted_csv
from quarry.sources.text_output import read_word_list

# Five made-up posts: a repeated word, a null title, a null label and a multi-line body.
POSTS = [
    (1, "Rain rain", 'rain, RAIN! "rain" sun', "1"),
    (2, None, "fog fog fog fog fog fog", "1"),
    (3, "sun sun", None, "0"),
    (4, "Sun", "sun\nice is 42", "0"),
    (5, "sun", None, None),
]


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(POSTS, "post_id bigint, title string, body string, label string")


def test_counts_and_totals(posts):
    counts = A.association_counts(posts)
    totals = {r.label: r.n_l for r in A.label_totals(counts).collect()}
    assert totals == {"1": 12, "0": 5, None: 1}
    assert A.corpus_total(A.label_totals(counts)).first().n == 18
    assert sum(r.n_wl for r in counts.collect()) == 18
    words = {r.word: r.n_w for r in A.word_totals(counts).collect()}
    assert words["ice"] == 1 and words["rain"] == 5 and words["sun"] == 6


def test_each_distinct_piece_of_text_is_split_into_words_once(spark):
    # Made-up texts: white space other than spaces, deleted characters, a sigma that ends a word, nothing at all.
    texts = ["rain\tRain, ra-in", " - ", "ΟΔΟΣ, ΟΔΟΣ! ΟΔΟΣ-ΟΔΟΣ", "rain\u00a0sun\n abc1 foo_bar", None] * 3
    docs = spark.createDataFrame([(n, t, None, "1") for n, t in enumerate(texts)], "post_id bigint, title string, body string, label string")
    counts = A.association_counts(docs)
    assert as_multiset(counts.collect()) == as_multiset(A.word_label_counts(A.tokenize(A.labelled_text(docs))).collect())
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("regexp_replace") < plan.rindex("Aggregate")  # above the count of pieces


def test_pmi_scores(posts):
    got = {(r.word, r.label): r.pmi for r in A.pmi_scores(A.association_counts(posts)).collect()}
    want = {("fog", "1"): 0.405465, ("rain", "1"): 0.405465, ("sun", "1"): -1.386294,
            ("sun", "0"): 0.875469, ("sun", None): 1.098612}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_top_words_with_ties(posts):
    best = A.distinctive_words(posts, "1")
    assert sorted(r.word for r in best.collect()) == ["fog", "rain"]
    assert A.distinctive_words(posts, "2").count() == 0


def test_max_score_of_missing_label_is_null(posts):
    scores = A.pmi_scores(A.association_counts(posts))
    assert A.max_score(A.scores_for_label(scores, "2")).collect()[0].max_pmi is None


def test_label_match_is_exact(spark):
    df = spark.createDataFrame([(1, "alpha beta gamma", None, "1.0"), (2, "alpha beta", None, " 1")],
                               "post_id bigint, title string, body string, label string")
    scores = A.pmi_scores(A.association_counts(df), min_count=1)
    assert A.scores_for_label(scores, "1").count() == 0


def test_profiles_round_trip(posts):
    scores = A.pmi_scores(A.association_counts(posts))
    prof = A.profiles(scores, "pmi", "scores")
    sun = prof.where(F.col("word") == "sun").first().scores
    assert [s.label for s in sun] == [None, "0", "1"]
    assert as_multiset(A.flatten_profiles(prof).collect()) == as_multiset(scores.collect())


def test_laws_hold_and_repartitioning_changes_nothing(spark, odd):
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    counts = A.association_counts(posts)
    scores = A.pmi_scores(counts, keep_counts=True)
    caps = scores.where(F.col("pmi") > F.log(F.col("n") / F.col("n_l")) + F.lit(1e-12))
    assert caps.count() == 0
    n = A.corpus_total(A.label_totals(counts)).first().n
    assert counts.agg(F.sum("n_wl")).first()[0] == n
    again = A.distinctive_words(posts.repartition(7), "1")
    assert as_multiset(again.collect()) == as_multiset(A.distinctive_words(posts, "1").collect())


@pytest.mark.parametrize("name,sql", [
    ("pmi_scores", P.PMI_SCORES_SQL),
    ("top_words_with_ties", P.TOP_WORDS_WITH_TIES_SQL),
    ("distinctive_words_all_labels", P.DISTINCTIVE_WORDS_ALL_LABELS_SQL),
    ("top_k_words_per_label", P.TOP_K_WORDS_PER_LABEL_SQL),
    ("label_distribution", P.LABEL_DISTRIBUTION_SQL),
    ("word_post_counts", P.WORD_POST_COUNTS_SQL),
    ("distinctive_words_latest_posts", P.DISTINCTIVE_WORDS_LATEST_POSTS_SQL),
    ("label_totals_by_month", P.LABEL_TOTALS_BY_MONTH_SQL),
    ("distinctive_words_by_month", P.DISTINCTIVE_WORDS_BY_MONTH_SQL),
    ("community_similarity", P.COMMUNITY_SIMILARITY_SQL),
    ("word_collocations", P.WORD_COLLOCATIONS_SQL),
])
def test_jobs_match_expected_sql_on_odd_rows(spark, odd, name, sql):
    got = getattr(P, name)(spark, odd).collect()
    want = duck(odd, ["posts"], sql)
    assert as_multiset(got, 6) == as_multiset(want, 6)


def test_grouped_corpora_match_per_group_runs(spark, odd):
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    by = P.distinctive_words_by_community(spark, odd)
    some = [r.community for r in posts.select("community").distinct().limit(3).collect()]
    for c in some:
        alone = A.distinctive_words(posts.where(F.col("community") == c), "1")
        want = as_multiset([(c, r.word, r.pmi) for r in alone.collect()])
        assert as_multiset(by.where(F.col("community") == c).collect()) == want


def test_update_merge_equals_one_pass_and_is_idempotent(spark, odd):
    got = P.update_word_label_counts(spark, odd)
    want = P.word_label_counts(spark, odd)
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_no_python_or_cross_join_in_flagship_plan(spark, odd):
    df = P.top_words_with_ties(spark, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    plan = P.word_label_counts(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(re.sub(r"#\d+", "", s) == "title,body,label" for s in scans)


def test_scores_are_finite(spark, odd):
    for r in P.pmi_scores(spark, odd).collect():
        assert math.isfinite(r.pmi)


def test_counts_are_not_shuffled_by_label_nor_scores_by_value(spark, odd):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (P.attach_label_totals, P.top_words_with_ties, P.distinctive_words_all_labels):
            plan = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
            assert not re.search(r"hashpartitioning\([^)]*(label|pmi)#", plan), job
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def posts_folder(spark, path, rows):
    """A data folder whose posts have the given (post_id, community, day, title, label)."""
    df = spark.createDataFrame(rows, "post_id bigint, community string, day int, title string, label string")
    (df.selectExpr("post_id", "community", "'u' AS author", "timestamp_seconds(1714550400 + day * 86400) AS created_at",
                   "timestamp_seconds(1714550400 + day * 86400) AS ingested_at", "title", "CAST(NULL AS STRING) AS body", "label")
     .write.parquet(f"{path}/posts.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    # Made-up posts: 'tea' five times under '1' and '0', 'fog' five times under '' only.
    path = tmp_path_factory.mktemp("tiny")
    spark.createDataFrame([("c", "en", "food"), ("e", "de", "none")], "community string, lang string, topic string") \
        .write.parquet(f"{path}/communities.parquet")
    return posts_folder(spark, path, [(1, "c", 0, "tea tea tea", "1"), (2, "c", 0, "tea", "0"), (2, "d", 1, "tea rare", "0"),
                                      (3, "d", 0, "fog fog fog fog fog fog", "")])


def test_jobs_on_known_posts(spark, tiny):
    def rows(df):
        return sorted(map(tuple, df.collect()))
    assert rows(P.label_totals(spark, tiny)) == [("", 6), ("0", 3), ("1", 3)]
    assert rows(P.corpus_total(spark, tiny)) == [(12,)]
    assert rows(P.word_totals(spark, tiny)) == [("fog", 6), ("rare", 1), ("tea", 5)]
    assert rows(P.write_word_list_job(spark, tiny)) == [("fog",), ("tea",)]
    assert rows(P.restrict_to_vocabulary(spark, tiny)) == [("fog", "", 6), ("tea", "0", 2), ("tea", "1", 3)]
    assert rows(P.attach_label_totals(spark, tiny)) == [("fog", "", 6, 6, 12), ("tea", "0", 2, 3, 12), ("tea", "1", 3, 3, 12)]
    assert rows(P.word_post_counts(spark, tiny)) == [("fog", "", 1), ("rare", "0", 1), ("tea", "0", 1), ("tea", "1", 1)]
    scores = {(w, c): s for w, c, s in rows(P.write_pmi_scores_table(spark, tiny))}
    assert scores == pytest.approx({("fog", ""): math.log(2), ("tea", "0"): math.log(1.6), ("tea", "1"): math.log(2.4)})
    assert rows(P.community_label_rates(spark, tiny)) == [
        ("c", "food", "en", 1, 1, 0, 1.0), ("d", None, None, 2, 0, 1, 0.0), ("e", "none", "de", 0, 0, 0, None)]


def test_neighbours_and_alike_communities(spark, tiny):
    # Eight pairs: 'tea tea' twice, 'tea rare' once and 'fog fog' five times.
    assert [(r.word_a, r.word_b, r.n_ab, r.pmi) for r in P.word_collocations(spark, tiny).collect()] == \
        [("fog", "fog", 5, pytest.approx(math.log(8 / 5)))]
    assert [tuple(r) for r in P.community_similarity(spark, tiny).collect()] == [("c", "d", 0.0)]


def test_the_written_word_list_is_the_answer_and_is_replaced(spark, tmp_path):
    # Made-up posts: 'tea' and 'jam' tie for '1'; in the second export only 'fog' is left.
    first = posts_folder(spark, tmp_path / "a", [(1, "c", 0, "tea jam " * 5, "1"), (2, "c", 0, "fog " * 9, "0")])
    second = posts_folder(spark, tmp_path / "b", [(1, "c", 0, "fog " * 5, "1"), (2, "c", 0, "tea " * 9, "0")])
    out = str(tmp_path / "words")
    for folder, words in ((first, ["jam", "tea"]), (first, ["jam", "tea"]), (second, ["fog"])):
        write_quoted_csv(spark.read.parquet(f"{folder}/posts.parquet").select(*POST_COLUMNS), f"{folder}/csv")
        best = P.distinctive_words_from_csv(spark, f"{folder}/csv", out)
        assert sorted(r.word for r in best.collect()) == words
        assert sorted(r.word for r in read_word_list(spark, out).collect()) == words


def test_a_preview_has_ten_rows_of_the_table(spark, odd, tiny):
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    shown = P.preview_posts(spark, odd)
    rows = spark.createDataFrame(shown.collect(), shown.schema)
    assert rows.count() == 10 and rows.columns == posts.columns
    assert rows.exceptAll(posts).count() == 0
    assert P.preview_posts(spark, tiny).count() == 4


def test_posts_of_a_word_are_counted_without_a_row_for_each(spark):
    # Made-up posts: versions and copies of one post, one under two labels, and two without an id.
    rows = [(1, "tea fog", "0"), (1, "fog fog", "0"), (1, "fog fog", "0"), (2, "fog", "0"), (2, "fog", None), (None, "fog rain", "0"), (None, "rain", "0")]
    counts = A.word_post_counts(spark.createDataFrame(rows, "post_id bigint, title string, label string").withColumn("body", F.lit(None).cast("string")))
    assert as_multiset(counts.collect()) == as_multiset([("tea", "0", 1), ("fog", "0", 2), ("fog", None, 1), ("rain", "0", 0)])
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*word#[^)]*post_id#", plan)


def test_collocations_split_a_text_once(posts, monkeypatch):
    plans, stored = [], A.stored

    def kept(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(A, "stored", kept)
    A.collocations(A.labelled_text(posts))
    assert plans[0].count("regexp_replace") == 1
