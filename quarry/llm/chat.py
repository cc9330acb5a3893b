"""Chat training text from reply trees.

Messages answer each other and so form trees.  Every path from a root to a leaf is a
possible conversation; the best-scored ones are formatted, each as one text with the
spans that a model is trained on.  Paths are found by self-joins that double the
distance they reach, so their number grows with the logarithm of a tree's depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escape(text: Column) -> Column:
    """Puts a backslash behind every < and [, so that no control string survives in a text.

    This covers the template's own marks and those of common chat formats, such as
    </s> or [INST].
    """
    return F.regexp_replace(text, r"([<\[])", r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of escape."""
    return F.regexp_replace(text, r"([<\[])\\", "$1")


def reply_chain(conversations: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as messages, each a reply to the one before it.

    Equal turns are ordered by role and text; null turns come first.
    """
    node = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("bigint")
    return conversations.select("conv_id", node.alias("node"), "role", "text", F.lit(1.0).alias("score")).withColumn(
        "parent", F.when(F.col("node") > 1, F.col("node") - 1))


def with_message(left: DataFrame, right: DataFrame, node: str, how: str = "inner") -> DataFrame:
    """Joins on conv_id and the column `node`; rows without a conv_id are one conversation."""
    other = right.withColumnRenamed("conv_id", "_conv_id").withColumnRenamed(node, "_node")
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col(node) == F.col("_node"))
    return left.join(other, same, how).drop("_conv_id", "_node")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(conv_id, branch, position, node): the messages on the best root-to-leaf paths.

    messages(conv_id, node, parent, score): a path's score is the sum over its
    messages; ties go to the longer path, then to the smaller leaf.  A message whose
    parent is null or missing is a root.  Messages on or below a circle of replies
    have no root and are left out.
    """
    known = messages.select("conv_id", F.col("node").alias("parent"), F.lit(True).alias("known"))
    hop = saved(with_message(messages, known, "parent", "left").select(
        "conv_id", "node", F.when(F.col("known"), F.col("parent")).alias("up"),
        F.coalesce("score", F.lit(0.0)).alias("score"), F.lit(1).cast("bigint").alias("steps")), "reply-hops")
    settled, going = hop.where("up is null"), hop.where("up is not null")
    hops, before = [going], None
    while (left := going.count()) and left != before:
        above = settled.union(going).select("conv_id", F.col("node").alias("up"), F.col("up").alias("next"),
                                            F.col("score").alias("more"), F.col("steps").alias("further"))
        moved = saved(with_message(going, above, "up").select(
            "conv_id", "node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("steps") + F.col("further")).alias("steps")), "reply-hops")
        settled, going = settled.union(moved.where("up is null")), moved.where("up is not null")
        hops.append(going)
        before = left
    best = Window.partitionBy("conv_id").orderBy(F.desc("score"), F.desc("steps"), "node")
    replied = hops[0].select("conv_id", F.col("up").alias("node")).where("node is not null").distinct()
    path = (with_message(settled, replied, "node", "left_anti")
            .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
            .select("conv_id", "branch", F.col("steps").alias("position"), "node"))
    for power in reversed(range(len(hops))):
        above = with_message(path, hops[power], "node").select(
            "conv_id", "branch", (F.col("position") - (1 << power)).alias("position"), F.col("up").alias("node"))
        path = saved(path.union(above), "reply-paths")
    return path


def format_chats(messages: DataFrame, branches: int = 1, learn_role: str = "assistant") -> DataFrame:
    """(conv_id, branch, formatted, loss_spans): one training text for each chosen path.

    messages(conv_id, node, parent, role, text, score), where node is unique in its
    tree.  loss_spans are the (start, length) of the texts of `learn_role` in code
    points, in order.  Null roles and texts count as empty.
    """
    path = best_branches(messages, branches)
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    turns = (with_message(path, messages.select("conv_id", "node", "role", "text"), "node")
             .withColumn("head", F.concat(F.lit(TURN), role, F.lit(SAYS))).withColumn("body", text))
    whole = F.length("head") + F.length("body") + len(END)
    earlier = Window.partitionBy("conv_id", "branch").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(whole).over(earlier), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == learn_role, F.struct(start.alias("start"), F.length("body").cast("bigint").alias("length")))
    turn = F.struct("position", F.concat("head", "body", F.lit(END)).alias("said"), "span")
    return (turns.withColumn("span", span).groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", "branch", F.array_join("turns.said", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    said = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(said, 1, F.size(said) - 1), lambda turn: F.struct(
        unescape(F.substring_index(F.substring(turn, len(TURN) + 1, 2 ** 31 - 1), SAYS, 1)).alias("role"),
        unescape(F.substring_index(turn, SAYS, -1)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        formatted.substr((s.start + 1).cast("int"), s.length.cast("int")))), "")
