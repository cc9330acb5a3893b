"""Spelling variants, word vectors and score intervals against plain computations."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators import words


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_are_all_pairs_one_letter_apart(spark):
    rng = random.Random(2)
    vocabulary = {"".join(rng.choices("abé𝔞", k=rng.choice([3, 3, 4, 5]))) for _ in range(150)} | {"aaaa", "aaaaa", "aaab"}
    totals = {w: rng.choice([5, 6, 90]) for w in vocabulary}
    want = []
    for a, b in combinations(totals, 2):
        if one_letter_apart(a, b):
            a, b = sorted((a, b), key=lambda w: (-totals[w], w))
            want.append((a, b, totals[a], totals[b]))
    got = words.word_variants(spark.createDataFrame(list(totals.items()), "word string, n_w bigint"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def surroundings(texts, reach=5):
    """The matrix of positive scores between frequent words, cell by cell."""
    near, n_w = Counter(), Counter(w for t in texts for w in t)
    for t in texts:
        for i, a in enumerate(t):
            near.update((a, b) for b in t[max(0, i - reach):i] + t[i + 1:i + 1 + reach])
    of = Counter()
    for (a, _), n in near.items():
        of[a] += n
    kept = sorted(w for w, n in n_w.items() if n >= 5)
    scores = [[max(0.0, math.log(near[a, b] / of[a] * (of.total() / of[b]))) if near[a, b] else 0.0 for b in kept] for a in kept]
    return kept, np.array(scores)


@pytest.mark.parametrize("n_words, block", [(20, 4096), (150, 40)])
def test_vectors_keep_what_the_leading_directions_hold(spark, monkeypatch, n_words, block):
    monkeypatch.setattr(words, "BLOCK_WORDS", block)
    monkeypatch.setattr(words, "BLOCKS", 10 ** 6)
    rng = random.Random(n_words)
    lexicon = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n_words)]
    texts = [rng.choices(lexicon[k:k + n_words // 2], k=rng.choice([1, 2, 7, 40])) for k in [0, n_words // 4, n_words // 2] * 60]
    docs = spark.createDataFrame([(" ".join(t),) for t in texts] + [("",), ("solitary",)], "text string")
    got = {r.word: r.vector for r in words.word_vectors(docs).collect()}
    kept, scores = surroundings(texts)
    assert sorted(got) == kept and all(len(v) == 50 for v in got.values())
    vectors = np.array([got[w] for w in kept])
    strengths = np.linalg.svd(scores, compute_uv=False)[:50]
    assert (vectors ** 2).sum() == pytest.approx((strengths ** 2).sum(), rel=0.01)
    # Measured along perpendicular directions, the first vectors' columns are as long as the leading singular values.
    assert np.linalg.norm(vectors, axis=0)[:5] == pytest.approx(strengths[:5], rel=0.01)
    assert np.allclose(vectors.T @ vectors, np.diag((vectors ** 2).sum(axis=0)), atol=1e-6 * strengths[0] ** 2)


def test_texts_are_split_into_words_once(spark, monkeypatch):
    plans, stored = [], words.stored
    monkeypatch.setattr(words, "stored", lambda df, name: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or stored(df, name))
    words.neighbour_scores(spark.createDataFrame([("one two three one two three " * 5,)], "text string"))
    assert sum(plan.count("regexp_replace") for plan in plans) == 1


def test_words_of_equal_hash_get_codes_apart(spark):
    table = spark.createDataFrame([("aaa", 1), ("bbb", 1), ("cccc", 1)], "word string, n_w bigint")
    code = words._codes(table, lambda seed, word: F.length(word) if seed == 0 else F.xxhash64(F.lit(seed), word))
    assert table.select(code(F.col("word"))).distinct().count() == 3


def test_no_words_have_no_vectors(spark):
    assert words.word_vectors(spark.createDataFrame([("a b",)], "text string")).count() == 0
