"""Token ids, packing into sequences, and token files against plain whole-text encoding."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import BestFit, pack_documents
from quarry.llm.token_files import TokenShard, compress, read_token_files, write_token_files
from quarry.llm.tokens import WordTokenizer
from quarry.session import fresh_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " ", "A  b\n\nc", "It's <|endoftext|> x<|ENDOFTEXT|>", "é ́a ΣΑΣ İ", "a\x1cb c d\x85e\tf\rg",
       "x" * 5000, "1,234.5%%% 你好 \U0001f600", "\x00 \x7f", "a\x01b \x01 c", "ÀB. c.. D!, e, 5. _. f.\n\u0301, g.",
       "İstanbul. ŉa Ǆ É, ŁÓDŹ! ß ẞ. \u212a. ſt? ΣΑΣ. .. . DON'T. ſ. I. ı."]


def plain(text, end):
    ids = Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids + [end]
    return np.array(ids, "<u4")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["the", "river", "Ran", "past,", "over", "2048", "stones", "quietly", "&", "tionally"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 5, 300, 900, 5000]))) for _ in range(60)]
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate([*texts, *ODD, None, texts[3]])]
    return spark.createDataFrame(rows, "doc_id bigint, text string, length string").repartition(3)


def test_remembered_words_give_the_same_ids():
    for text, got in zip(ODD, WordTokenizer(PATH).encode(ODD)):
        assert got == plain(text, 1)[:-1].tobytes(), repr(text)


def test_every_id_has_one_place(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = pack_documents(docs, PATH, with_ids=True).collect()
    for doc_id, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = plain(text, 0).tobytes()
        assert b"".join(bytes(p.ids) for p in pieces) == ids
        assert [p.start for p in pieces] == [i * 2048 for i in range(len(pieces))]
        assert all(p.length == 2048 for p in pieces[:-1])
        assert all(p.ids_crc32 == zlib.crc32(bytes(p.ids)) for p in pieces)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for runs in sequences.values():
        at = 0
        for offset, length in sorted(runs):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 2048 + 1


def test_fullest_fitting_bin_is_used_and_fullest_closes():
    bins = BestFit(10, open_bins=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (6, 7, 8)] == [(2, 0), (3, 0), (4, 0)]
    assert bins.place(3) == (5, 0) or bins.place(2) == (4, 8)


def rule_lengths(rules):
    lengths = [1] * 49408
    for a, b in rules.tolist():
        lengths.append(lengths[a] + lengths[b])
    return lengths[49408:]


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 40, 6).astype("<u4") for _ in range(30)]
    runs = [np.concatenate([phrases[i] for i in rng.integers(0, 30, n)])[n % 5:] for n in (1, 500, 2, 1500)]
    runs.append(np.full(999, 5, "<u4"))
    ends = np.cumsum([len(r) for r in runs])
    symbols, symbol_ends, rules = compress(np.concatenate(runs), ends)
    assert len(symbols) < ends[-1] / 2
    lengths = [1] * 49408
    for a, b in rules.tolist():
        lengths.append(lengths[a] + lengths[b])
    shard = TokenShard.open({"doc_ids": np.arange(5).tobytes(), "ends": symbol_ends.astype("<i8").tobytes(),
                             "symbols": symbols.tobytes(), "rules": rules.tobytes(),
                             "rule_lengths": np.array(lengths[49408:], "<u4").tobytes()})
    for n, run in enumerate(runs):
        assert (shard.document(n) == run).all()
        for start, stop in ((0, 1), (len(run) // 3, len(run) // 2), (0, len(run)), (len(run), len(run))):
            assert (shard.part(n, start, stop) == run[start:stop]).all()


def test_runs_and_copies_shrink_until_no_pair_is_frequent():
    rng = np.random.default_rng(2)
    copied = np.tile(rng.integers(0, 40_000, 5000), 100).astype("<u4")
    for ids, most in ((np.full(1_000_000, 7, "<u4"), 20), (copied, 1000), (np.full(1, 7, "<u4"), 1)):
        symbols, ends, rules = compress(ids, np.array([len(ids)]))
        assert len(symbols) <= most
        shard = TokenShard.open({"doc_ids": b"", "ends": ends.astype("<i8").tobytes(), "symbols": symbols.tobytes(), "rules": rules.tobytes(),
                                 "rule_lengths": np.array(rule_lengths(rules), "<u4").tobytes()})
        assert (shard.document(0) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, docs):
    path = fresh_dir(spark, "token-files")
    write_token_files(docs, path, PATH)
    rows = sorted(read_token_files(spark, path).collect())
    at = 0
    for row, (doc_id, text) in zip(rows, sorted((r.doc_id, r.text) for r in docs.collect()), strict=True):
        ids = plain(text, 1)
        assert tuple(row) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_token_files_hold_rows_without_an_id_first(spark):
    texts = [(3, "c d"), (None, "a b"), (-2, "e"), (None, None), (None, "f g h"), (0, "i")]
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.createDataFrame(texts, "doc_id bigint, text string"), path, PATH)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, None, -2, 0, 3]
    sums = {zlib.crc32(plain(text or "", 1).tobytes()) for doc_id, text in texts if doc_id is None}
    assert {r.ids_crc32 for r in rows[:3]} == sums


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(none, PATH).count() == 0
    path = fresh_dir(spark, "token-files")
    write_token_files(none, path, PATH)
    assert read_token_files(spark, path).count() == 0
