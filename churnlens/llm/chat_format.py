"""Chat transcripts from reply trees, with a loss mask over the assistant's words.

Replies form trees: each message names its parent. A branch is the path from a root to a leaf. Paths are
found by iterative self-joins that double the distance at each step, so a branch of n messages takes
about log2(n) joins. Branches are ranked by the mean score of their messages, and each chosen branch is
written as one conversation.

A turn is written as ``### role``, a line break, the text and ``</turn>``. Inside roles and texts, ``#``,
``<`` and the backslash are written as a backslash and a letter, and so are line breaks in roles. No text
can pose as markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.joins import materialize

ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"))
HEAD, BREAK, END = "### ", "\n", "</turn>\n"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def reply_chains(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``), each a reply to the one before.

    Turns that repeat a number follow each other by role and text. Rows without ``conv_id`` are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.where("conv_id IS NOT NULL")
            .select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text")
            .withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))
            .withColumn("score", F.lit(1.0)))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of each tree: ``tree_id``, ``rank``, ``depth`` and ``message_id``.

    ``messages`` has unique (``tree_id``, ``message_id``), ``parent_id`` and ``score``. A null score counts
    as 0, and a parent that does not exist as none. Ties go to the smallest leaf. Messages whose parents form
    a circle have no root, and neither they nor the replies below them are on any path.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    # For each message: the ancestor 2^k steps up, and number and sum of scores of the messages before it.
    up = materialize(nodes.join(known, ["tree_id", "parent_id"], "left")
                     .select("tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("above"),
                             F.lit(1).alias("steps"), F.col("score").alias("total")))
    leaves = nodes.join(nodes.select("tree_id", F.col("parent_id").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    # Only messages that haven't reached their root go on. No path is longer than the table.
    longest, jumps = up.count(), []
    rooted, climbing = up.where("above IS NULL"), up.where("above IS NOT NULL")
    while 1 << len(jumps) <= longest and not climbing.isEmpty():
        jumps.append(climbing)
        next_up = rooted.unionByName(climbing).select(
            "tree_id", F.col("message_id").alias("above"), F.col("above").alias("above2"),
            F.col("steps").alias("steps2"), F.col("total").alias("total2"))
        # Repartitioned, as a join with a union has the partitions of all earlier steps together.
        up = materialize(climbing.join(next_up, ["tree_id", "above"]).select(
            "tree_id", "message_id", F.col("above2").alias("above"), (F.col("steps") + F.col("steps2")).alias("steps"),
            (F.col("total") + F.col("total2")).alias("total")).repartition("tree_id", "message_id"))
        rooted, climbing = rooted.unionByName(up.where("above IS NULL")), up.where("above IS NOT NULL")
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), "message_id")
    paths = materialize(rooted.join(leaves.select("tree_id", "message_id"), ["tree_id", "message_id"])
                        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
                        .select("tree_id", "rank", "message_id"))
    for jump in jumps:
        # Written at once: each step reads all earlier ones, so an unwritten plan would double every time.
        higher = materialize(paths.join(jump, ["tree_id", "message_id"])
                             .select("tree_id", "rank", F.col("above").alias("message_id"))
                             .repartition("tree_id", "message_id"))
        paths = paths.unionByName(higher)
    return paths.join(rooted.select("tree_id", "message_id", F.col("steps").alias("depth")), ["tree_id", "message_id"])


def format_conversations(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """One row per chosen branch: ``tree_id``, ``rank``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the places (start, end; code points, end exclusive) of the texts of ``learned_role``
    in ``formatted``. Null roles and texts count as empty.
    """
    blank = lambda name: escape(F.coalesce(F.col(name), F.lit("")))
    one_line = F.replace(blank("role"), F.lit(BREAK), F.lit("\\n")).alias("role")
    messages = materialize(messages)  # read at each step of the search
    turns = (materialize(best_branches(messages, branches))
             .join(messages.select("tree_id", "message_id", one_line, blank("text").alias("text"),
                                   (F.col("role") == learned_role).alias("learned")), ["tree_id", "message_id"])
             .groupBy("tree_id", "rank")
             .agg(F.array_sort(F.collect_list(F.struct("depth", "role", "text", "learned"))).alias("turns")))
    written = F.transform("turns", lambda t: F.concat(F.lit(HEAD), t["role"], F.lit(BREAK), t["text"], F.lit(END)))

    def step(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(t["role"]) + len(HEAD + BREAK)
        end = start + F.length(t["text"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + len(END)).alias("at"),
                        F.when(t["learned"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return turns.select("tree_id", "rank", F.array_join(written, "").alias("formatted"),
                        F.aggregate("turns", start, step, lambda done: done["spans"]).alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role, text) and ``learned`` (texts under the mask), parsed from its output."""
    parts = F.split("formatted", END, -1)
    turns = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda t: F.struct(
        unescape(F.replace(F.substring_index(F.substring(t, F.lit(len(HEAD) + 1), F.length(t)), BREAK, 1),
                           F.lit("\\n"), F.lit(BREAK))).alias("role"),
        unescape(F.substring(t, F.instr(t, BREAK) + 1, F.length(t))).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    return formatted.select("*", turns.alias("turns"), learned.alias("learned"))
