"""Packing along a space-filling curve: the curve itself, whole documents, full sequences, like neighbours."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.curve_packing import DIMENSIONS, hilbert_position, pack_along_curve

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * DIMENSIONS), axis=-1).reshape(-1, DIMENSIONS)
    place = hilbert_position(cells, bits=3)
    assert sorted(place.tolist()) == list(range(8 ** DIMENSIONS))
    steps = np.abs(np.diff(cells[np.argsort(place)], axis=0))
    assert (steps.sum(axis=1) == 1).all()


def check_packed(docs, rows, capacity):
    """Every row of docs has all its ids in place once; sequences are gapless and need no padding."""
    encode = Tokenizer.from_file(PATH).encode
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids)) and 4 * r.length == len(r.ids)
        pieces[r.doc_id, r.doc_tokens].append((r.start, bytes(r.ids)))
    want = defaultdict(list)
    for doc_id, text in docs:
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        want[doc_id, len(ids)].append(np.array(ids, "<u4").tobytes())
    assert pieces.keys() == want.keys()
    for key, found in pieces.items():
        assert sum(len(ids) for _, ids in found) == sum(map(len, want[key]))
        if len(want[key]) == 1:
            assert b"".join(ids for _, ids in sorted(found)) == want[key][0]
    for runs in sequences.values():
        at = 0
        for offset, length in sorted(runs):
            assert offset == at
            at += length
        assert at <= capacity and at & (at - 1) == 0


def test_all_documents_lie_whole_in_full_sequences(spark):
    rng = random.Random(5)
    words = ["river", "Stone,", "the", "2048", "tionally", "&", "é"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 3, 40, 700])))) for i in range(120)]
    docs += [(7, "same id, other text of its own"), (None, None), (None, "no id"), (500, None), (501, ""), (502, "the " * 9000),
             (503, "copy"), (503, "copy")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3).withColumn("ids", F.lit("x")).withColumn("place", F.lit(1))
    check_packed(docs, pack_along_curve(table, PATH, capacity=256, with_ids=True).collect(), 256)
    assert pack_along_curve(table.limit(0), PATH).count() == 0


def test_like_documents_share_sequences(spark):
    rng = random.Random(6)
    subjects = [[f"{a}{b}" for a in pair for b in ("ing", "er", "ful", "ly", "ness", "s", "ed")]
                for pair in (("rain", "wind", "storm"), ("coin", "bank", "loan"), ("goal", "ball", "team"), ("leaf", "root", "tree"))]
    docs = [(i, " ".join(rng.choices(subjects[i % 4], k=60))) for i in range(800)]
    rows = pack_along_curve(spark.createDataFrame(docs, "doc_id bigint, text string"), PATH, capacity=1024).collect()
    members = defaultdict(list)
    for r in rows:
        members[r.sequence_id].append(r.doc_id % 4)
    alike = [max(map(m.count, set(m))) / len(m) for m in members.values() if len(m) > 3]
    assert sum(alike) / len(alike) > 0.7  # in random order the commonest subject holds about 0.4
