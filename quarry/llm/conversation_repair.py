"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system message and then questions and answers in
turn.  Messages can be kept, given another role, deleted or inserted; each edit has a
price, and a Viterbi search finds the cheapest edits.

A conversation may be far longer than what one task should hold, so it is searched in
chunks, backwards and in parallel.  Each chunk starts from a guess of the costs behind
it.  Where the chunk behind ends with other costs, a fix-up pass runs again, until its
costs differ from the earlier ones only by a constant: all before that stays right.
The stitched costs then lead the choice of edits from the first message to the last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved

#: A chunk holds at most 2 ** CHUNK_BITS messages.
CHUNK_BITS = 16
#: Messages after which a pass notes its costs, for later passes to meet.
NOTED = 256
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What has been said so far: nothing, a system message, a question, an answer.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What a question or an answer leads to, and which of them may come next.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Costs of finishing a conversation after its last message, by what has been said.
FINISH = "0630"
#: Initials of roles by fault: none, cut short, and must be deleted.
CODES = {code: (initial, fault) for fault, codes in enumerate(("suao", "SUAO", "----")) for code, initial in zip(codes, "suao")}
WHITE_SPACE = "\x20\x09-\x0D"


def _kept(said: int, initial: str) -> int | None:
    """What has been said after a message with this initial, if it may follow."""
    if initial == "s":
        return SYSTEM if said == NOTHING else None
    return NEXT[said] if initial == {USER: "u", ASSISTANT: "a"}[NEXT[said]] else None


@lru_cache(maxsize=None)
def costs_before(after: str, code: str) -> tuple[str, int]:
    """The costs to the end before a message, from those after it: one digit for each state, and a constant."""
    behind = [int(d) for d in after]
    initial, fault = CODES[code]
    costs = []
    for said in range(4):
        ways = [DELETE + behind[said]]
        if fault < 2:
            ways.append(REROLE + fault * TRUNCATED + behind[NEXT[said]])
            if (kept := _kept(said, initial)) is not None:
                ways.append(fault * TRUNCATED + behind[kept])
        costs.append(min(ways))
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[said]]) for said, c in enumerate(costs)]
    least = min(costs)
    return "".join(str(c - least) for c in costs), least


@lru_cache(maxsize=None)
def edits_at(after: str, code: str, said: int) -> tuple[str, int]:
    """The cheapest edits up to and with a message, the first in alphabetical order, and what has been said then.

    Edits are D, I, K and R with the role's initial behind an I or R, parted by spaces.
    """
    before, constant = costs_before(after, code)
    initial, fault = CODES[code]
    edits = []
    while True:
        left, new = constant + int(before[said]), NEXT[said]
        role = "ua"[new == ASSISTANT]
        if left == DELETE + int(after[said]):
            return " ".join([*edits, "D"]), said
        if left == INSERT + constant + int(before[new]):
            edits.append("I" + role)
            said = new
            continue
        kept = _kept(said, initial) if fault < 2 else None
        if kept is not None and left == fault * TRUNCATED + int(after[kept]):
            return " ".join([*edits, "K"]), kept
        return " ".join([*edits, "R" + role]), new


def run_back(codes: str, after: str, notes: list[tuple[str, int]] | None = None) -> tuple[str, int, list[tuple[str, int]]]:
    """Costs before a chunk, as digits and a constant, and the costs noted on the way.

    With the notes of an earlier pass, this stops where the costs meet them again.
    """
    total, found = 0, []
    for done, code in enumerate(reversed(codes)):
        if done % NOTED == 0:
            if notes and notes[len(found)][0] == after:
                shift = total - notes[len(found)][1]
                later = [(digits, constant + shift) for digits, constant in notes[len(found):]]
                return later[-1][0], later[-1][1], found + later
            found.append((after, total))
        after, constant = costs_before(after, code)
        total += constant
    return after, total, [*found, (after, total)]


def trace(codes: str, after: str, said: int, last: bool) -> tuple[list[str], int]:
    """The edits at each message of a chunk, and what has been said at its end.

    The last chunk's last message also gets what must be inserted behind it.
    """
    behind = []
    for code in reversed(codes):
        behind.append(after)
        after, _ = costs_before(after, code)
    edits = []
    for code in codes:
        edit, said = edits_at(behind.pop(), code, said)
        edits.append(edit)
    while last and said in (SYSTEM, USER):
        said = NEXT[said]
        edits[-1] += " I" + "ua"[said == ASSISTANT]
    return edits, said


def in_order(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, row, fault) of all messages, where row numbers follow their order.

    Messages go by turn, role and text, nulls first; a null role or text reads as one
    space.  fault is blank (no text), duplicate (role and text were there before),
    truncated (no full stop, question or exclamation mark at the end) or null.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    order = ["conv_id", "turn", "role", "text"]
    rows = saved(messages.select("conv_id", "turn", role, text)
                 .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions(*order)
                 .withColumn("row", F.monotonically_increasing_id()), "messages-in-order")
    first = (rows.groupBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)).agg(F.min("row").alias("row"))
             .select("row", F.lit(True).alias("first")))
    last = F.regexp_extract("text", f"([^{WHITE_SPACE}])[{WHITE_SPACE}]*\\z", 1)
    faults = rows.select("row", last.alias("last")).join(first, "row", "left").select("row", (
        F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.col("last").isin(*".!?"), "truncated")).alias("fault"))
    return saved(rows.join(faults, "row").select(*order, "row", "fault"), "messages-with-faults")


def _code() -> Column:
    initial = F.when(F.substring("role", 1, 1).isin(*"sua"), F.substring("role", 1, 1)).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), F.lit("-")).when(F.col("fault") == "truncated", F.upper(initial))
            .otherwise(initial))


def _searched(chunks: DataFrame) -> DataFrame:
    """Runs back through each chunk(conv_id, first_row, codes, after, notes) and adds the costs before it."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                notes = row["notes"] and [(n["digits"], n["constant"]) for n in row["notes"]]
                row["before"], row["constant"], found = run_back(row["codes"], row["after"], notes)
                row["notes"] = [{"digits": d, "constant": c} for d, c in found] if row["chunks"] > 1 else None
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    notes = pa.list_(pa.struct([("digits", pa.string()), ("constant", pa.int64())]))
    schema = pa.schema([("conv_id", pa.int64()), ("first_row", pa.int64()), ("chunks", pa.int64()), ("last", pa.bool_()),
                        ("codes", pa.string()), ("after", pa.string()), ("notes", notes), ("before", pa.string()),
                        ("constant", pa.int64())])
    return chunks.select(*schema.names[:7]).mapInArrow(search, (
        "conv_id bigint, first_row bigint, chunks bigint, last boolean, codes string, after string, "
        "notes array<struct<digits: string, constant: bigint>>, before string, constant bigint"))


def _stitched(chunks: DataFrame) -> DataFrame:
    """Searches all chunks and repeats that for those whose guess was wrong, until none is."""
    done = saved(_searched(chunks), "searched-chunks")
    single, spanning = done.where("chunks = 1"), done.where("chunks > 1")
    behind = F.lead("before").over(Window.partitionBy("conv_id").orderBy("first_row"))
    while True:
        checked = saved(spanning.withColumn("true_after", F.coalesce(behind, F.lit(FINISH))), "checked-chunks")
        wrong = checked.where("after <> true_after")
        if wrong.isEmpty():
            return single.unionByName(spanning)
        again = _searched(wrong.withColumn("after", F.col("true_after")))
        spanning = saved(checked.where("after = true_after").drop("true_after").unionByName(again), "searched-chunks")


def _traced(chunks: DataFrame) -> DataFrame:
    """(first_row, edits): the edits at each message of every chunk."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[trace(codes, after, said, last) for said in (range(4) if chunks > 1 else [NOTHING])]
                     for codes, after, chunks, last in zip(*(batch.column(c).to_pylist() for c in ("codes", "after", "chunks", "last")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("first_row"), batch.column("chunks"),
                 pa.array([[edits for edits, _ in ways] for ways in found], pa.list_(pa.list_(pa.string()))),
                 pa.array([[said for _, said in ways] for ways in found], pa.list_(pa.int32()))],
                names=["conv_id", "first_row", "chunks", "ways", "said"])

    ways = saved(chunks.mapInArrow(follow, "conv_id bigint, first_row bigint, chunks bigint, ways array<array<string>>, said array<int>"),
                 "traced-chunks")
    # A chunk's entry says where each state leads, so a short walk over the entries finds every chunk's first state.
    entry = F.struct("first_row", "said")
    walk = F.aggregate("entries", F.array(F.lit(NOTHING)), lambda states, e: F.concat(
        states, F.array(F.element_at(e.said, F.element_at(states, -1) + 1))))
    start = (ways.where("chunks > 1").groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
             .select(F.inline(F.arrays_zip(F.col("entries.first_row").alias("first_row"), walk.alias("state"))))
             .toDF("first_row", "state").where("first_row is not null"))
    spanning = ways.where("chunks > 1").join(start, "first_row").select("first_row", F.element_at("ways", F.col("state") + 1).alias("edits"))
    return ways.where("chunks = 1").select("first_row", F.col("ways")[0].alias("edits")).unionByName(spanning)


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edits that repair each conversation of messages(conv_id, turn, role, text), and a report.

    edits(conv_id, row, step, edit, role, text): in order of row and step, K (kept), R (new
    role), D (deleted) and I (inserted, with an empty text).  What is not deleted has the
    roles user and assistant in turn, perhaps after one system message.  Blank and
    repeated messages are always deleted.  Of equally cheap repairs, the one whose edits
    come first in the alphabet is chosen.

    report(conv_id, gaps, blank, duplicate, truncated, illegal, cost): missing turns
    between the first and the last, messages by fault (see in_order), and neighbouring
    messages whose roles can't follow each other.

    Only the first letter of a role counts.  Messages without a conv_id are one
    conversation.  Other columns are ignored; an empty table gives no rows.
    """
    rows = in_order(messages)
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    coded = F.sort_array(F.collect_list(F.struct("row", _code().alias("code"), initial.alias("initial"))))
    conversation = Window.partitionBy("conv_id")
    in_turn = conversation.orderBy("first_row")
    initials = F.concat(F.coalesce(F.lag(F.substring("initials", -1, 1)).over(in_turn), F.lit("")), "initials")
    chunks = saved(
        rows.groupBy("conv_id", F.shiftright("row", CHUNK_BITS)).agg(F.min("row").alias("first_row"), coded.alias("coded"))
        .select("conv_id", "first_row", F.array_join("coded.code", "").alias("codes"), F.array_join("coded.initial", "").alias("initials"))
        .select("conv_id", "first_row", F.count("*").over(conversation).alias("chunks"), F.lead("first_row").over(in_turn).isNull().alias("last"),
                "codes", F.lit(FINISH).alias("after"),
                F.lit(None).cast("array<struct<digits: string, constant: bigint>>").alias("notes"), initials.alias("initials"))
        .withColumn("illegal", F.length("initials") - 1 - F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)")))
        .drop("initials"), "conversation-chunks")
    stitched = _stitched(chunks)
    first = F.min_by("before", "first_row")
    costs = stitched.groupBy("conv_id").agg((F.sum("constant") + F.substring(first, 1, 1).cast("bigint")).alias("cost"))

    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    figures = [faults, chunks.groupBy("conv_id").agg(F.sum("illegal").alias("illegal")), costs]
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = by_conversation(figures, names)

    at = F.posexplode("edits").alias("place", "said")
    said = _traced(stitched).select("first_row", at).select((F.col("first_row") + F.col("place")).alias("row"), F.split("said", " ").alias("said"))
    edits = rows.join(said, "row").select("conv_id", "row", "role", "text", F.posexplode("said").alias("step", "said"))
    edit, new = F.substring("said", 1, 1), F.substring("said", 2, 1)
    edits = edits.select("conv_id", "row", "step", edit.alias("edit"),
                         F.when(new == "u", "user").when(new == "a", "assistant").otherwise(F.col("role")).alias("role"),
                         F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))
    return edits, report


def by_conversation(tables: list[DataFrame], names: list[str]) -> DataFrame:
    """Joins tables with one row for each conv_id; unlike an equi-join, this also matches a null conv_id."""
    wide = None
    for table in tables:
        part = table.select("conv_id", *[F.col(n) if n in table.columns else F.lit(None).alias(n) for n in names])
        wide = part if wide is None else wide.unionByName(part)
    return wide.groupBy("conv_id").agg(*[F.max(n).alias(n) for n in names])
