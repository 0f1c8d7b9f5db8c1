"""Turn reply trees into chat-formatted training texts.

Messages answer other messages, so a conversation is a tree and each of its
leaves ends one possible dialogue. Paths are enumerated by self-joins that
double the distance covered each time: the number of joins grows with the
logarithm of the deepest reply. Branches are ranked by the mean score of their
messages before any path is written out, and only chosen ones are.

A formatted dialogue marks each turn by its role. Control strings inside texts
get a backslash after their first character, which reading takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.session import checkpoint_root

#: How each role's turns begin and end; any other role is named in its marks.
TURNS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
_OTHER = ("<<ROLE ", ">>", "<</ROLE>>")
#: What follows the first character of a control string.
_CONTROL = r"(/?s>|/?INST\]|<?/?SYS>>|<?/?ROLE)"
_TURN = (r"(?s)(\[INST\]|<s>|<<SYS>>|<<ROLE .*?>>)(.*?)(\[/INST\]|</s>|<</SYS>>|<</ROLE>>)")


def escape(text: Column) -> Column:
    """Mark the control strings in a text as plain text."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text as it was before :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def reply_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` root-to-leaf paths of each conversation: ``conv_id, branch, position, id``.

    ``messages(conv_id, id, parent, score)``; a parent that does not exist
    makes a root. Branches rank by mean score, null as 0, ties by the leaf's
    id; positions count from 0 at the root. Ids are unique and not null
    within a conversation. Messages that reply to each other in a circle, and
    replies to them, have no root and are on no path.
    """
    checkpoint_root(messages.sparkSession)
    nodes = messages.select("conv_id", "id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    own = nodes.select("conv_id", F.col("id").alias("parent"), F.lit(True).alias("exists"))
    jump = nodes.join(own, ["conv_id", "parent"], "left").select(
        "conv_id", "id", F.when(F.col("exists"), F.col("parent")).alias("up"), F.lit(1).alias("depth"), "total").checkpoint()
    jumps = [jump]
    # No path is longer than all messages; whoever still has someone above then is in a circle or below one.
    steps = jump.count().bit_length()
    while len(jumps) <= steps and jump.where("up IS NOT NULL").limit(1).count():
        above = jump.select("conv_id", F.col("id").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"),
                            F.col("total").alias("_total"))
        # Messages that have reached their root stay as they are.
        jump = jump.where("up IS NULL").unionByName(jump.where("up IS NOT NULL").join(above, ["conv_id", "up"]).select(
            "conv_id", "id", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"),
            (F.col("total") + F.col("_total")).alias("total"))).checkpoint()
        jumps.append(jump)
    parents = jumps[0].where("up IS NOT NULL").select("conv_id", F.col("up").alias("id")).distinct()
    leaves = jump.where("up IS NULL").join(parents, ["conv_id", "id"], "left_anti")
    rank = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("depth")), "id")
    paths = (leaves.withColumn("branch", F.row_number().over(rank)).where(F.col("branch") <= best)
             .select("conv_id", "branch", (F.col("depth") - 1).alias("position"), "id"))
    # From the longest jump to the shortest, each doubles the messages found of a path.
    for power in range(len(jumps) - 2, -1, -1):
        step = jumps[power].where("up IS NOT NULL").select("conv_id", "id", "up")
        # Both sides of the union read the paths, so a plan of all steps would double with each.
        paths = paths.union(paths.join(step, ["conv_id", "id"]).select(
            "conv_id", "branch", F.col("position") - (1 << power), F.col("up").alias("id"))).checkpoint()
    return paths


def format_dialogues(turns: DataFrame) -> DataFrame:
    """One training text per branch of ``turns(conv_id, branch, position, role, text)``.

    Returns ``conv_id, branch, formatted, loss``; ``loss`` lists where the
    assistant's texts stand (``start`` from 1 and ``length``, in characters).
    Null texts and roles count as empty.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    opening = F.concat(F.lit(_OTHER[0]), escape(F.regexp_replace(role, ">", ">\\\\")), F.lit(_OTHER[1]))
    closing = F.lit(_OTHER[2])
    for name, (start, end) in TURNS.items():
        opening, closing = F.when(role == name, start).otherwise(opening), F.when(role == name, end).otherwise(closing)
    parts = turns.select("conv_id", "branch", F.struct("position", opening.alias("opening"), text.alias("text"),
                                                       closing.alias("closing"), (role == "assistant").alias("learn")).alias("turn"))
    whole = parts.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    nothing = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    measured = F.aggregate("turns", nothing, lambda done, turn: F.struct(
        (done["next"] + F.length(turn["opening"]) + F.length(turn["text"]) + F.length(turn["closing"])).alias("next"),
        F.when(turn["learn"], F.concat(done["loss"], F.array(F.struct(
            (done["next"] + F.length(turn["opening"])).alias("start"), F.length(turn["text"]).alias("length")))))
        .otherwise(done["loss"]).alias("loss")))
    return whole.select("conv_id", "branch", F.array_join(F.transform(
        "turns", lambda t: F.concat(t["opening"], t["text"], t["closing"])), "").alias("formatted"),
        measured["loss"].alias("loss"))


def read_dialogue(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role, text``."""
    marks, texts = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(group)) for group in (1, 2))

    def turn(mark: Column, text: Column) -> Column:
        role = F.regexp_replace(unescape(F.regexp_extract(mark, r"(?s)^<<ROLE (.*)>>$", 1)), r">\\", ">")
        for name, (start, _) in TURNS.items():
            role = F.when(mark == start, name).otherwise(role)
        return F.struct(role.alias("role"), unescape(text).alias("text"))
    return F.zip_with(marks, texts, turn)


def text_under_loss(formatted: Column, loss: Column) -> Column:
    """All text that the loss mask covers, as it was before escaping."""
    return F.array_join(F.transform(loss, lambda x: unescape(F.substring(formatted, x["start"], x["length"]))), "")


def conversation_messages(rows: DataFrame) -> DataFrame:
    """Plain conversations ``(conv_id, turn, role, text)`` as reply chains with ``id, parent, score``.

    Each row answers the one before it by turn; equal turns go by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (rows.select("conv_id", "turn", "role", "text").withColumn("id", F.row_number().over(order))
            .withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1)).withColumn("score", F.lit(0.0)))


def chat_texts(messages: DataFrame, best: int = 1) -> DataFrame:
    """Format the ``best`` branches of ``messages(conv_id, id, parent, score, role, text)``; see the functions above."""
    turns = reply_paths(messages, best).join(messages.select("conv_id", "id", "role", "text"), ["conv_id", "id"])
    return format_dialogues(turns)
