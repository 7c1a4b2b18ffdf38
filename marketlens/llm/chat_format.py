"""Chat formatting: one training text per conversation, taken from its reply tree.

Messages reply to messages, so a conversation is a tree and each way from the
first message to a last one could be trained on.  Self-joins of the reply
links double their reach each time (parent, grandparent, fourth ancestor, ...),
so the paths of a tree of depth ``n`` are known after ``log2(n)`` joins; the
same links, longest first, then list the messages of each path exactly once.
Paths are ranked within their tree by score, and each chosen one is written
as a text of marked turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import staged

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Strings that steer common chat models. Inside a message, a backslash after their first character makes
# them plain text; where backslashes stand already, there is one more of them.
CONTROL_TAIL = r"(?=\|im_(?:start|end)\||\|endoftext\||/?s>|/?INST\]|</?SYS>>)"

CERTAIN_ROUNDS = 6  # replies may lie so many doublings deep before circles are looked for


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2")


def linear_replies(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """Messages of conversations without branches: every turn replies to the turn before it.

    Null turns come first; ties are ordered by role and text.  Null roles and texts are empty.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).select("conv_id", F.row_number().over(order).alias("message_id"), "role", "text").withColumn(
        "parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(1.0))


def reply_paths(messages: DataFrame) -> DataFrame:
    """``(conv_id, leaf, message_id, height)`` for every way from a first message to a last one.

    ``height`` counts replies from the message down to the leaf.  A parent
    that is missing makes its reply a first message, and so is the smallest
    message of a circle of replies.  ``conv_id`` must not be null, since joins
    match no nulls.
    """
    nodes = staged(messages.select("conv_id", "message_id", "parent_id"), "chat-replies")
    known = nodes.select("conv_id", F.col("message_id").alias("parent_id")).distinct()
    links = [staged(nodes.join(known, ["conv_id", "parent_id"]).select(
        "conv_id", "message_id", F.col("parent_id").alias("up")).distinct(), "chat-links")]
    while not links[-1].isEmpty():
        if len(links) > CERTAIN_ROUNDS and 2 ** (len(links) - 1) >= nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0]:
            # Only a circle reaches further up than there are messages, and what it reaches lies on the circle.
            first = links[-1].groupBy("conv_id").agg(F.min("up").alias("message_id"), F.lit(True).alias("first"))
            cut = nodes.join(first, ["conv_id", "message_id"], "left").withColumn("parent_id", F.when(F.col("first").isNull(), F.col("parent_id")))
            return reply_paths(cut)
        further = links[-1].select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("further"))
        links.append(staged(links[-1].join(further, ["conv_id", "up"]).select(
            "conv_id", "message_id", F.col("further").alias("up")), "chat-links"))
    parents = links[0].select("conv_id", F.col("up").alias("message_id"))
    paths = nodes.join(parents, ["conv_id", "message_id"], "left_anti").select(
        "conv_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("height")).distinct()
    for k, reach in reversed(list(enumerate(links[:-1]))):
        higher = F.struct(F.col("up").alias("message_id"), (F.col("height") + 2**k).alias("height"))
        both = F.array(F.struct("message_id", "height"), F.when(F.col("up").isNotNull(), higher))
        paths = paths.join(reach, ["conv_id", "message_id"], "left").select(
            "conv_id", "leaf", F.explode(F.array_compact(both)).alias("at")).select("conv_id", "leaf", "at.*")
    return paths


def format_conversations(messages: DataFrame, paths_per_tree: int = 1, learn_role: str = "assistant") -> DataFrame:
    """Format the best ``paths_per_tree`` paths of every reply tree.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``
    (see :func:`linear_replies`); a path's score is its messages' mean, and
    of equal scores the longer path and then the smaller leaf id comes first.
    Roles may hold any text.  Messages with a null ``conv_id`` are one
    conversation.  An empty table gives an empty one.

    Returns ``conv_id, path_rank, path_score, formatted, loss_mask``; the
    mask lists ``(start, length)`` in code points of the texts to learn from.
    """
    messages = messages.withColumn("conv_id", F.struct("conv_id"))  # joins match a null inside a struct
    path = Window.partitionBy("conv_id", "leaf")
    in_order = path.orderBy(F.desc("height"))
    content = messages.select("conv_id", "message_id", "role", "text", "score").dropDuplicates(["conv_id", "message_id"])
    head = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns = reply_paths(messages).join(content, ["conv_id", "message_id"]).select(
        "conv_id", "leaf", "height", "score", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    turn = F.concat("head", "body", F.lit(TURN_END))
    start = F.sum(F.length("head") + F.length("body") + len(TURN_END)).over(in_order) - F.length("body") - len(TURN_END)
    mask = F.when(F.col("role") == learn_role, F.struct(start.cast("int").alias("start"), F.length("body").alias("length")))
    lines = turns.select("conv_id", "leaf", "height", "score", turn.alias("turn"), mask.alias("mask"))
    texts = lines.groupBy("conv_id", "leaf").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("at"), "turn", "mask"))).alias("turns"),
        F.avg("score").alias("path_score"))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("path_score"), F.desc(F.size("turns")), "leaf"))
    return texts.withColumn("path_rank", rank).where(F.col("path_rank") <= paths_per_tree).select(
        "conv_id.conv_id", "path_rank", "path_score", F.array_join("turns.turn", "").alias("formatted"),
        F.array_compact("turns.mask").alias("loss_mask"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Add what the formatted texts say: ``turns`` as ``(role, text)`` and ``loss_text``, both unescaped."""
    piece = lambda p: F.substring(p, len(TURN_START) + 1, 2**31 - 1)
    role = lambda p: F.substring_index(piece(p), "\n", 1)
    text = lambda p: p.substr(F.length(role(p)) + len(TURN_START) + 2, F.length(p))
    pieces = F.split("formatted", TURN_END.replace("|", r"\|"), -1)
    turns = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        F.url_decode(role(p)).alias("role"), unescape(text(p)).alias("text")))
    learnt = F.transform("loss_mask", lambda m: unescape(F.col("formatted").substr(m["start"] + 1, m["length"])))
    return formatted.withColumns({"turns": turns, "loss_text": F.array_join(learnt, "")})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and sum up each formatted text, as read back from it.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    back = read_back(format_conversations(linear_replies(conversations)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
