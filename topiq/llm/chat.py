"""Chat formatting of reply trees: every chosen root-to-leaf path becomes one conversation.

Paths are found by self-joins that double their reach each time, so a tree of
depth d takes log2(d) of them.  A conversation is a list of segments: marks and
roles without loss, and what the assistant says with loss.  Control strings
inside texts are escaped so that they can be neither taken for marks nor lost.
All steps are built-in column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiq.session import checkpointed

START, END = "<|im_start|>", "<|im_end|>\n"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` with one backslash more between each ``<`` and ``|``, so no mark is left in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths of ``messages`` (tree_id, message_id, parent_id).

    One row per path and message: ``tree_id``, ``leaf_id``, ``message_id`` and
    ``up``, the number of messages below it on the path.  A message whose parent
    is null or missing is a root.  Messages whose parents run in a circle, and replies
    to these, belong to no path.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id")
    ids = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    steps = checkpointed(nodes.join(ids, ["tree_id", "parent_id"]).select(
        "tree_id", "message_id", F.col("parent_id").alias("above_id")))
    parents = steps.select("tree_id", F.col("above_id").alias("message_id")).distinct()
    leaves = nodes.join(parents, ["tree_id", "message_id"], "leftanti")
    # Each level holds, of every message, the one twice as far above it as the last level.
    levels, longest = [steps], nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while 1 << len(levels) <= 2 * longest and not levels[-1].isEmpty():
        onward = levels[-1].select("tree_id", F.col("message_id").alias("above_id"),
                                   F.col("above_id").alias("next_id"))
        levels.append(checkpointed(levels[-1].join(onward, ["tree_id", "above_id"]).select(
            "tree_id", "message_id", F.col("next_id").alias("above_id"))))
    # Whoever still has a message above after more steps than the tree has messages runs
    # into a circle.
    paths = leaves.join(levels[-1], ["tree_id", "message_id"], "leftanti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id",
        F.lit(0).cast("long").alias("up"))
    for i, level in enumerate(levels[:-1]):
        higher = paths.join(level, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("above_id").alias("message_id"),
            (F.col("up") + (1 << i)).alias("up"))
        paths = checkpointed(paths.unionByName(higher))
    return paths


def format_trees(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The best ``branches`` paths of each tree (None: all) as formatted conversations.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id, role,
    text and score.  Paths are ranked by their mean score, a null score counting
    as 0, then by leaf id.  One row per path: ``tree_id``, ``leaf_id``,
    ``branch_rank``, ``segments`` (text and loss) and ``formatted``, their
    concatenation.  Null roles and texts are empty; other columns are left out.
    """
    text = escape(F.coalesce(F.col("text"), F.lit("")))
    role = F.coalesce(F.col("role"), F.lit(""))
    contents = messages.select(
        "tree_id", "message_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        F.array(F.struct(F.concat(F.lit(START), F.url_encode(role), F.lit("\n")).alias("text"),
                         F.lit(False).alias("loss")),
                F.struct(text.alias("text"), (role == LOSS_ROLE).alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))).alias("turn"))
    paths = reply_paths(messages)
    best = paths.join(contents.select("tree_id", "message_id", "score"),
                      ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(
                          F.avg("score").alias("mean_score"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("mean_score"), "leaf_id")
    best = best.withColumn("branch_rank", F.row_number().over(order))
    if branches is not None:
        best = best.filter(F.col("branch_rank") <= branches)
    chosen = paths.join(best, ["tree_id", "leaf_id"]).join(contents, ["tree_id", "message_id"])
    turns = F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "turn")))
    return chosen.groupBy("tree_id", "leaf_id", "branch_rank").agg(
        F.flatten(F.transform(turns, lambda turn: turn["turn"])).alias("segments")).withColumn(
            "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = part.substr(F.char_length(role) + 2,
                           F.char_length(part) - F.char_length(role) - 1 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def read_loss(segments: Column) -> Column:
    """All text under the loss mask, as the assistant said it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Messages of linear conversations (conv_id, turn, role, text), each replying to the last.

    Equal turns are ordered by role and text; a null turn comes first.  Rows without a
    conversation id belong to no conversation and are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.filter("conv_id is not null").select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"),
        "role", "text")
    return numbered.withColumns({"parent_id": F.col("message_id") - 1,
                                 "score": F.lit(None).cast("double")})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What a reader finds in each formatted conversation: turns, loss text and lengths."""
    formatted = format_trees(checkpointed(thread_messages(conversations)))
    read = formatted.select(F.col("tree_id").alias("conv_id"), read_turns(F.col("formatted"))
                            .alias("turns"), read_loss(F.col("segments")).alias("loss"),
                            F.char_length("formatted").cast("long").alias("formatted_chars"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(spoken, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
