"""Fingerprints and groups of near duplicates against comparing all pairs."""

import random

import numpy as np
import xxhash

from quarry.llm.components import connected_components
from quarry.llm.simhash import fingerprint, grow, link, near_duplicates, route


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def scattered(rng, n):
    """Random fingerprints, some of them a few bits from an earlier one."""
    out = []
    for _ in range(n):
        if out and rng.random() < 0.6:
            p = rng.choice(out)
            for b in rng.sample(range(64), rng.randint(0, 5)):
                p ^= 1 << b
        else:
            p = rng.getrandbits(64)
        out.append(p)
    return out


def test_fingerprint_follows_its_definition():
    rng = random.Random(2)
    texts = [None, "", " \n", "One", "Two WORDS", "É x\x1cy ÄB c d", "a b c " * 40] + [
        " ".join(rng.choices("alpha Beta gamma delta EPS".split(), k=n)) for n in (3, 4, 50, 999)]
    for text in texts:
        assert fingerprint(text) == plain_fingerprint(text), repr(text)


def test_tree_search_links_what_all_pairs_link():
    for seed in range(4):
        prints = scattered(random.Random(seed), 1500)
        assert link(np.array(prints, np.uint64)).tolist() == plain_groups(prints)


def test_every_close_pair_meets_in_one_of_many_shards():
    prints = np.array(list(dict.fromkeys(scattered(random.Random(7), 3000))), np.uint64)
    tree, shards = grow(prints, 400, 3)
    parts = [set(rows.tolist()) for _, rows in route(tree, prints, 3)]
    assert shards > 8 and max(map(len, parts)) <= 400
    close = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 3, 1))
    assert len(close) and all(any(a in part and b in part for part in parts) for a, b in close.tolist())


def test_close_fingerprints_all_link():
    rng = random.Random(9)
    base = rng.getrandbits(64)
    prints = list({base ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(64)})
    assert set(link(np.array(prints, np.uint64)).tolist()) == {0}


def test_components_of_a_long_path(spark):
    n = 70
    links = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(200, 100), (100, 100), (300, 300)], "a bigint, b bigint")
    assert sorted(connected_components(links).collect()) == [(i, 0) for i in range(1, n + 1)] + [(200, 100)]


def test_near_duplicate_documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "  ", "x"]
    for _ in range(40):
        first = rng.choices(words, k=300)
        texts.append(" ".join(first))
        for _ in range(rng.choice([0, 0, 1, 8])):
            changed = list(first)
            changed[rng.randrange(300)] = "new"
            texts.append(" ".join(changed))
    texts += [texts[10]] * 30
    docs = spark.createDataFrame([(1000 - i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, node int").repartition(5)
    ids = sorted(r.doc_id for r in docs.collect())
    prints = [fingerprint(texts[1000 - i]) for i in ids]
    want = {i: (p, ids[g]) for i, p, g in zip(ids, prints, plain_groups(prints))}
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    assert got == want
    assert near_duplicates(docs.where("false")).count() == 0
