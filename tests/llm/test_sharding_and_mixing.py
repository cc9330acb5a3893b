"""Shards of equal bytes and mixes that meet their sources' targets."""

import random
import zlib
from collections import defaultdict

import pytest

from quarry.llm.mixing import mix_sources
from quarry.llm.sharding import shard_by_bytes

SCHEMA = "doc_id bigint, source string, text string, size string, key string"


def make(spark, rows):
    return spark.createDataFrame([(i, s, t, "x", None) for i, (s, t) in enumerate(rows)], SCHEMA)


def some_texts(n, seed=1):
    rng = random.Random(seed)
    return [(f"s{rng.choice([0, 0, 0, 1, 2, 3, 4])}", " ".join(rng.choices(["a", "bé", "ccc"], k=rng.randint(0, 200)))) for _ in range(n)]


def check_shards(docs, balance):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = shard_by_bytes(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots, sizes, places = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        places[raw].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) <= set(range(8))
    mean = sum(sizes.values()) / 8
    assert all(abs(sizes[s] - mean) <= balance * mean for s in range(8))
    return places


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = some_texts(3000) + [("s0", None), ("s0", "")] + [("s1", "same text " * 5)] * 300
    assert all(len(s) == 1 for s in check_shards(make(spark, rows), 0.03).values())


def test_a_text_too_large_for_a_shard_is_spread(spark):
    places = check_shards(make(spark, some_texts(1000) + [("s1", "hot " * 50)] * 1500), 0.05)
    assert len(places[("hot " * 50).encode()]) > 1


def targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    out, left = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in out]
        level = left / max(1, sum(weight[s] for s in rest))
        full = [s for s in rest if level * weight[s] > 2 * sizes[s]]
        if not full:
            return out | {s: level * weight[s] for s in rest}
        for s in full:
            out[s] = 2 * sizes[s]
            left -= out[s]


@pytest.mark.parametrize("extra", [[], [(None, "one two"), (None, None), ("s9", "word " * 5000), ("", "x y z")],
                                   [("s1", "five words are in here")] * 900])
def test_mix_meets_targets(spark, extra):
    docs = make(spark, some_texts(800) + extra)
    rows = mix_sources(docs).collect()
    assert sorted(rows) == sorted(mix_sources(docs).collect())
    assert len(rows) == 800 + len(extra)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    wanted = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(wanted[r.source])
    for s in sizes:
        if s != "s9":
            assert abs(taken[s] - wanted[s]) <= max(5, 0.005 * wanted[s])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert shard_by_bytes(none).count() == 0
    assert mix_sources(none).count() == 0
