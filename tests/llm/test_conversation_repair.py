"""Conversation repair against a plain search over whole edit sequences, in one and in many chunks."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from quarry.llm import conversation_repair as R
from quarry.llm.queries import repaired_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, row string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """(cost, audit, repaired rows) by Dijkstra's search over (cost, audit), which visits the least audit first."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, said, made = heapq.heappop(heap)
        state = said if len(said) < 2 else said[-1] + "+"
        if (at, state) in seen:
            continue
        if at == len(rows) and SOUND.fullmatch(said):
            return cost, audit, made
        seen.add((at, state))
        ways = [(3, "I", at, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            ways.append((4, "D", at + 1, None, None))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                ways += [(more, "K", at + 1, role, text)] + [(3 + more, "R", at + 1, r, text) for r in ("user", "assistant")]
        for price, edit, after, role, text in ways:
            new = said + role[:1] if role is not None else said
            if re.fullmatch(r"s?(ua)*u?", new):
                heapq.heappush(heap, (cost + price, audit + edit, after, new, made if role is None else (*made, (role, text))))


def expected(messages):
    """The report of each conversation, worked out row by row."""
    groups = defaultdict(list)
    for conv_id, turn, role, text, *_ in messages:
        groups[conv_id].append((turn, role or " ", text if text is not None else " "))
    out = {}
    for conv_id, rows in groups.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        seen, judged = set(), []
        for _, role, text in rows:
            shown = text.strip("\x20\t\n\v\f\r")
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
            seen.add((role, text))
            judged.append((role, text, fault))
        turns = {t for t, _, _ in rows if t is not None}
        cost, audit, made = cheapest(judged)
        faults = [f for _, _, f in judged]
        pairs = [a[0][0] + b[0][0] for a, b in zip(rows and judged, judged[1:])]
        out[conv_id] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
                        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest())
    return out


@pytest.mark.parametrize("chunk_bits", [16, 2])
def test_repairs_are_the_cheapest_with_the_least_audit(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(R, "CHUNK_BITS", chunk_bits)
    rng = random.Random(chunk_bits)
    # Made-up messages: wrong roles, blanks, repeats, gaps, ties and nulls.
    messages = [(c, rng.choice([t, t, t, t + 1, None]), rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]),
                 rng.choice([f"Say {rng.random()}.", f"Say {rng.random()}!", f"cut {rng.random()}", "Same.", "", " \n", None]), "x", "y")
                for c in range(60) for t in range(rng.choice([1, 2, 5, 9, 14]))]
    messages += [(None, 1, "assistant", "No id.", "x", "y"), (77, 1, "system", "Alone.\n", "x", "y"), (78, None, "", "\x85", "x", "y")]
    table = spark.createDataFrame(messages, SCHEMA)
    known = table.select("conv_id").union(spark.createDataFrame([(1000,)], "conv_id bigint")).distinct()
    got = {r[0]: tuple(r[1:]) for r in repaired_conversations(table, known).collect()}
    want = expected(messages)
    want[1000] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got.keys() == want.keys()
    for conv_id, row in want.items():
        assert got[conv_id] == row, conv_id


def test_chunks_meet_the_costs_of_the_whole():
    rng = random.Random(1)
    for alphabet in ("ua", "u", "suaoSUAO-"):
        codes = "".join(rng.choices(alphabet, k=3000))
        whole, constant, _ = R.run_back(codes, R.FINISH)
        guessed = R.run_back(codes[:2000], R.FINISH)
        behind = R.run_back(codes[2000:], R.FINISH)
        again = R.run_back(codes[:2000], behind[0], guessed[2])
        assert (again[0], again[1] + behind[1]) == (whole, constant)
        assert again[2] == R.run_back(codes[:2000], behind[0])[2]


def test_an_empty_table_has_no_repairs(spark):
    edits, report = R.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert edits.count() == 0 and report.count() == 0


def test_edits_carry_the_repaired_messages(spark):
    rows = [(1, 1, "assistant", "Late."), (1, 2, "user", "Why?"), (1, 3, "user", "Go on.")]
    edits, _ = R.repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    got = [(r.edit, r.role, r.text) for r in edits.orderBy("row", "step").collect()]
    assert got == [("I", "user", ""), ("K", "assistant", "Late."), ("K", "user", "Why?"), ("R", "assistant", "Go on.")]
