"""Choosing and formatting conversations from reply trees.  All messages are made up."""

import hashlib

from pyspark.sql import functions as F

from quarry.llm import chat
from quarry.llm.queries import formatted_chats

SCHEMA = "conv_id bigint, node bigint, parent bigint, role string, text string, score double"


def test_best_branch_of_a_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "weak", 1.0), (1, 3, 1, "assistant", "good", 2.0),
            (1, 4, 3, "user", "more", 0.0), (1, 5, 4, "assistant", "best", 3.0), (1, 6, 4, "assistant", "worst", None),
            (2, 1, 99, "user", "alone", 0.0), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0),
            (None, 1, None, "user", "no", 0.0), (None, 2, 1, "assistant", "name", 1.0)]
    messages = spark.createDataFrame(rows, SCHEMA)
    found = {(r.conv_id, r.branch): [t.text for t in r.turns] for r in
             chat.format_chats(messages, branches=2).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert found == {(1, 1): ["q", "good", "more", "best"], (1, 2): ["q", "good", "more", "worst"], (2, 1): ["alone"],
                     (None, 1): ["no", "name"]}


def test_long_and_odd_conversations_come_back(spark):
    marks = ["<|end|>", "<", "<\\", "[INST]\\", "</s><|turn|>user<|says|>", "|end|>", "a\nb", "", None, "[<|", "\\", "é😀"]
    talks = {1: [(i, "user" if i % 2 else "assistant", t) for i, t in enumerate(marks)],
             2: [(i, "assistant", f"m{i}") for i in range(75)], 3: [(0, None, "only")], 4: [(0, "us<er", None)]}
    rows = [(c, t, r, x) for c, turns in talks.items() for t, r, x in turns]
    got = {r.conv_id: r for r in formatted_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    for c, turns in talks.items():
        said = "".join(f"{r or ''}\n{x or ''}\n" for _, r, x in turns)
        learned = "".join(x or "" for _, r, x in turns if r == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_repeated_turns_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", "b")],
                                 "conv_id bigint, turn bigint, role string, text string")
    assert formatted_chats(rows).first().n_turns == 3
    assert formatted_chats(rows.where("false")).count() == 0
