"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import ranked_search as S


def words(text):
    return [w for w in re.split(r"[\x00-/:-@\[-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def expected(docs, items, k):
    counted = [(i, Counter(words(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(words(text))
    out = []
    for item, terms in wanted.items():
        df = {t: sum(t in c for _, c in counted) for t in terms}
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms}
        scored = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        out += [(item, r, None if none else d, -s) for r, (s, none, d) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("shard_documents, passes", [(10_000, 1), (7, 3)])
def test_ranks_equal_those_of_scoring_everything(spark, monkeypatch, shard_documents, passes):
    monkeypatch.setattr(S, "TERMS_PER_PASS", 10 ** 9 if passes == 1 else 60)
    rng = random.Random(9)
    lexicon = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(900)]
    docs = [(i * 13 % 997, " ".join(rng.choices(lexicon, k=rng.choice([1, 8, 60, 300])))) for i in range(300)]
    # Made-up odd rows: copies, ties, a shared id, no id, nulls, no terms, capitals, very long texts.
    docs += [(2000 + i, docs[5][1]) for i in range(15)] + [(1, "w1 W1 É-é"), (1, "w2"), (None, "w1 é"), (None, None), (3000, None), (3001, " -- "),
                                                            (3002, "w3 " * 50_000 + "ü_x")]
    items = [(i, " ".join(rng.choices(lexicon, k=rng.choice([1, 6, 30])))) for i in range(25)]
    items += [(100, docs[5][1]), (101, None), (102, "nowhere"), (103, "É, X w1 w1"), (104, "w1"), (104, "w2"), (None, "é")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3).withColumn("terms", F.lit(1))
    got = S.rank_documents(table, spark.createDataFrame(items, "item_id bigint, text string"), 10, shard_documents).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(docs, items, 10), key=str)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert S.rank_documents(some.limit(0), items).count() == 0
    assert S.rank_documents(some, items.limit(0)).count() == 0


def test_a_search_opens_few_parts_of_the_tree(monkeypatch):
    rng = np.random.default_rng(4)
    cells = np.unique(np.column_stack([(rng.pareto(1, 200_000) * 20).astype(int) % 5000, rng.integers(0, 20_000, 200_000)]), axis=0)
    worth = rng.integers(1, 1_000_000, len(cells))
    treap = S.Treap.build(cells[:, 0], cells[:, 1], worth)
    opened = []
    plain = S.Treap.quarters
    monkeypatch.setattr(S.Treap, "quarters", lambda self, level, parts, q: opened.append(parts.size) or plain(self, level, parts, q))
    rows, weights = np.array([3, 40, 700, 2500]), np.array([100, 2000, 5000, 9000])
    found, scores = treap.best(rows, weights, 10)
    total = np.zeros(20_000, np.int64)
    for r, w in zip(rows, weights):
        mine = cells[:, 0] == r
        total[cells[mine, 1]] += w * worth[mine]
    assert found.tolist() == np.lexsort((np.arange(20_000), -total))[:10].tolist()
    assert scores.tolist() == total[found].tolist()
    assert sum(opened) < 2 * len(rows) * 20_000 / 4  # a full descent opens two quarters for every column of every row
