"""Chat training texts from trees of replies.

A message may have several replies. Every way from the first message to one
without replies is a possible conversation. The best ways of each tree are
written as texts with marked turns, together with the spans that a model
should learn to write.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bootlace.llm.stored import stored

TURN, STOP, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
NODE = ["tree_id", "message_id"]


def escape(text: str) -> str:
    """Text without control strings: ``<|`` gets a backslash inside, and one more if it had some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_chat(turns: Sequence[tuple[str, str]], learned: Sequence[str] = ("assistant",)) -> tuple[str, list[tuple[int, int]]]:
    """One text of (role, text) turns, and where the texts of ``learned`` roles begin and end in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role).replace('\n', LINE)}\n", escape(text)
        parts += [head, body, f"{STOP}\n"]
        at += len(head)
        if role in learned:
            spans.append((at, at + len(body)))
        at += len(body) + len(STOP) + 1
    return "".join(parts), spans


def read_chat(chat: str) -> list[tuple[str, str]]:
    """The turns of :func:`write_chat`."""
    turns, at = [], 0
    while at < len(chat):
        body = chat.index("\n", at) + 1
        end = chat.index(STOP, body)
        role = chat[at + len(TURN) : body - 1].replace(LINE, "\n")
        turns.append((unescape(role), unescape(chat[body:end])))
        at = end + len(STOP) + 1
    return turns


def messages_of_turns(conversations: DataFrame) -> DataFrame:
    """Conversations without branches as messages: each row of ``conv_id``, in the order
    of ``turn``, role and text, answers the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return placed.select(F.col("conv_id").alias("tree_id"), "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def _leaps(answers: DataFrame, n_messages: int) -> tuple[list[DataFrame], DataFrame]:
    """Tables of each message's ancestor 1, 2, 4, ... replies above it, while any has one,
    and the messages whose ancestors go round in a circle."""
    leaps = [stored(answers, "replies")]
    while True:
        above = leaps[-1].select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"))
        leap = stored(leaps[-1].join(above, ["tree_id", "above"]).select(*NODE, F.col("next").alias("above")), "replies")
        if leap.isEmpty() or 2 ** len(leaps) > n_messages:
            return leaps, leap
        leaps.append(leap)


def reply_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The messages on the way to the ``branches`` best last replies of each tree, or to all of them.

    Returns ``tree_id``, ``leaf_id``, ``message_id`` and ``back``, the number of replies
    between the message and the last. A way's score is the mean of its messages'
    scores, null counting as 0; of equal ones the smaller last id wins. The number of
    self-joins grows with the logarithm of the longest way.
    """
    answers = messages.join(messages.select("tree_id", F.col("message_id").alias("parent_id")), ["tree_id", "parent_id"])
    answers = answers.select(*NODE, F.col("parent_id").alias("above"))
    leaps, circles = _leaps(answers, messages.count())
    answered = leaps[0].select("tree_id", F.col("above").alias("message_id"))
    last = messages.select(NODE).join(answered, NODE, "left_anti").join(circles, NODE, "left_anti")
    ways = last.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("back"))
    # the longest leaps first, so that few rows are carried through most joins
    for power, leap in reversed(list(enumerate(leaps))):
        here = F.struct("message_id", "back")
        there = F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("message_id"), (F.col("back") + 2**power).alias("back")))
        both = F.array_compact(F.array(here, there))
        ways = ways.join(leap, NODE, "left").select("tree_id", "leaf_id", F.inline(both))
    if branches is None:
        return ways
    ways = stored(ways, "reply-paths")
    score = F.avg(F.coalesce("score", F.lit(0.0))).alias("score")
    scores = ways.join(messages.select(*NODE, "score"), NODE).groupBy("tree_id", "leaf_id").agg(score)
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    best = scores.withColumn("rank", rank).where(F.col("rank") <= branches)
    return ways.join(best.select("tree_id", "leaf_id"), ["tree_id", "leaf_id"])


def format_chats(messages: DataFrame, branches: int | None = 1, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """One training text for each of the best ways through each tree of replies.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` (null or unknown for a first
    message), ``role``, ``text`` and ``score``; other columns are ignored. Returns ``tree_id``, the
    last message as ``leaf_id``, ``chat`` and ``learned``, the spans of code points that a
    model should learn. Null roles and texts are empty. Of messages that share an id in
    a tree, the least by parent, role, text and score counts. Messages without
    tree or id, and those whose ancestors go round in a circle, belong to no conversation.
    """
    known = messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL")
    one = known.groupBy(NODE).agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("m"))
    nodes = stored(one.select(*NODE, "m.*"), "messages")
    turn = F.struct((-F.col("back")).alias("place"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = reply_paths(nodes, branches).join(nodes.select(*NODE, "role", "text"), NODE).groupBy("tree_id", "leaf_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written = [write_chat([(t["role"], t["text"]) for t in turns], learned) for turns in batch.column("turns").to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in found] for _, found in written], kind)
            chat = pa.array([text for text, _ in written], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("tree_id"), batch.column("leaf_id"), chat, spans], ["tree_id", "leaf_id", "chat", "learned"])

    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    gathered = chats.agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.mapInArrow(run, "tree_id long, leaf_id long, chat string, learned array<struct<start: long, end: long>>")


def read_chats(chats: DataFrame) -> DataFrame:
    """Take :func:`format_chats` apart: ``tree_id``, ``leaf_id``, the ``turns`` with role and text, and
    the texts ``learned``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("chat").to_pylist()
            turns = pa.array([[{"role": role, "text": text} for role, text in read_chat(chat)] for chat in texts], kind)
            spans = batch.column("learned").to_pylist()
            learned = [[unescape(chat[s["start"] : s["end"]]) for s in found] for chat, found in zip(texts, spans, strict=True)]
            columns = [batch.column("tree_id"), batch.column("leaf_id"), turns, pa.array(learned, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["tree_id", "leaf_id", "turns", "learned"])

    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    return chats.mapInArrow(run, "tree_id long, leaf_id long, turns array<struct<role: string, text: string>>, learned array<string>")
