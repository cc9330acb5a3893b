"""The whole pipeline on a small made-up corpus."""

import random

import corpus_pipeline
from quarry.llm import mixing

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_acts_on_its_input(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(900)]
    good = {i: " ".join(rng.choices(words, k=rng.randint(60, 400))) for i in range(120)}
    texts = good | {200 + i: good[i] for i in range(5)} | {300: None, 301: "1 2 3", 302: "short text", 303: good[7] + " end"}
    docs = spark.createDataFrame([(i, t, "en" if i % 9 else None, f"s{i % 4}", len(t or "")) for i, t in texts.items()], SCHEMA)
    kept = [set(texts)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[1] == set(texts) - {300, 301}
    assert kept[2] == set(good) | {200, 201, 202, 203, 204, 303}
    assert kept[3] == set(good)
    assert all(r.text == good[r.doc_id] for r in docs.collect())
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == kept[4]
    assert sum(r.piece == 0 for r in packed) == docs.count()


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_themselves(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(900)]
    good = [" ".join(rng.choices(words, k=200)) for _ in range(6)]
    rows = [(None, good[0]), (None, good[1]), (7, good[2]), (7, good[3]), (7, "too short"), (8, good[4]), (None, good[4]), (9, good[5])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    clean = corpus_pipeline.apply_quality_rules(spark, docs, "").checkpoint()
    assert sorted(r.text for r in clean.collect()) == sorted([*good, good[4]])
    single = corpus_pipeline.drop_near_duplicates(spark, clean, "").checkpoint()
    assert {(r.doc_id, r.text) for r in single.collect()} == {(i, t) for i, t in rows if t in good} - {(None, good[4])}
    mixed = corpus_pipeline.mix_sources(spark, single, "").count()
    assert mixed == mixing.mix_sources(single).agg({"copies": "sum"}).first()[0]


def test_other_columns_come_through_whatever_their_names(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(900)]
    extra = ["removed_lines", "cleaned", "lang_pred", "score", "_row", "doc", "copies", "component_id"]
    rows = [(i, " ".join(rng.choices(words, k=200)), "en", "s", 1, *[f"{c} {i}" for c in extra]) for i in range(4)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {c} string" for c in extra))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns[5:] == extra, name
        assert all(r[c] == f"{c} {r.doc_id}" for r in docs.collect() for c in extra), name
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() >= docs.count() > 0


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
