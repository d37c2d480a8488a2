"""Chat training texts from reply trees: the best-scored branches, each formatted as one conversation.

A message names the one it answers.  Self-joins that double their reach each
round find how deep every message lies and what its branch scores; the same
steps, taken back from a chosen leaf, list the messages of its branch.  Only ids
take part, and texts join at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regweave.llm.spans import map_texts
from regweave.session import stored

LEARNED_ROLE = "assistant"
END = "<|end|>\n"
TURN = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>\n", re.S)
CHATS = "conv_id long, branch int, score double, n_turns long, formatted string, loss array<struct<start:long,stop:long>>"


def escape(text: str) -> str:
    """``text`` without ``<|`` and ``|>``: each gets a backslash inside, after those that are already there."""
    return re.sub(r"\|(\\*)>", r"|\1\\>", re.sub(r"<(\\*)\|", r"<\1\\|", text))


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", re.sub(r"\|(\\*)\\>", r"|\1>", text))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One text of all ``(role, text)`` turns, and the spans of it that a model learns to write."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{escape(role)}|>", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that a formatted text was made of."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def branch_messages(links: DataFrame, branches: int | None) -> DataFrame:
    """``(conv_id, branch, score, place, message_id)``: the messages of the best branches, from the root on.

    ``links`` has one row ``(conv_id, message_id, parent_id, score)`` for each message.
    """
    key = ["conv_id", "message_id"]
    known = links.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    # ``up`` is where the walk has come to, ``steps`` and ``total`` count the messages before it.
    walks = stored(links.join(known, ["conv_id", "parent_id"], "left").select(
        *key, F.when(F.col("known"), F.col("parent_id")).alias("up"), F.lit(1).cast("long").alias("steps"), F.col("score").alias("total")), "walks")
    done, going, jumps = [walks.where("up is null")], walks.where("up is not null"), []
    while not going.isEmpty():
        jumps.append(going.select(*key, "up"))
        there = reduce(DataFrame.unionByName, [*done, going]).select(
            "conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("total").alias("added"))
        walks = stored(going.join(there, ["conv_id", "up"]).select(
            *key, F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), (F.col("total") + F.col("added")).alias("total")), "walks")
        ended, going = walks.where("up is null"), walks.where("up is not null")
        if ended.isEmpty():  # the rest answer each other in a circle
            break
        done.append(ended)

    answered = links.select("conv_id", F.col("parent_id").alias("message_id")).where("message_id is not null").distinct()
    leaves = reduce(DataFrame.unionByName, done).join(answered, key, "left_anti").withColumn("score", F.col("total") / F.col("steps"))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), F.desc("steps"), "message_id"))
    chosen = leaves.withColumn("branch", rank)
    if branches is not None:
        chosen = chosen.where(F.col("branch") <= branches)
    found = [stored(chosen.select("conv_id", "branch", "score", (F.col("steps") - 1).alias("place"), "message_id"), "branches")]
    for power in range(len(jumps) - 1, -1, -1):
        above = reduce(DataFrame.unionByName, found).join(jumps[power], key)
        found.append(stored(above.select("conv_id", "branch", "score", (F.col("place") - 2**power).alias("place"), F.col("up").alias("message_id")), "branches"))
    return reduce(DataFrame.unionByName, found)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    loss = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for batch in batches:
        turns = [[(t["role"], t["text"]) for t in row] for row in batch.column("turns").to_pylist()]
        texts, spans = zip(*map(format_turns, turns)) if turns else ((), ())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv_id", "branch", "score")), pa.array(map(len, turns), pa.int64()), pa.array(texts, pa.string()),
             pa.array([[{"start": a, "stop": b} for a, b in s] for s in spans], loss)],
            ["conv_id", "branch", "score", "n_turns", "formatted", "loss"])


def formatted_branches(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Format the best ``branches`` of every reply tree (all without a number), one row for each.

    ``messages`` has ``(conv_id, message_id, parent_id, role, text, score)``; ids
    are unique within a conversation.  A branch runs from a root to a message
    that nobody answered.  ``branch`` ranks the branches of a conversation by
    the mean score of their messages (``score``), then by length, then by the id of
    the last one.  ``formatted`` marks every turn and can be read by
    :func:`read_turns`; ``loss`` holds the character spans of the assistant's texts.

    A null score is 0, a null role or text is empty.  A message whose parent is
    null or missing is a root.  Messages that answer each other in a circle, or hang
    on one that does, are on no branch.  Of rows with one id, the first by parent,
    score and a hash of role and text counts, copies once.  Rows without ``conv_id`` or
    ``message_id`` are left out.  No messages give no rows.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    given = (messages.where("conv_id is not null and message_id is not null")
             .select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0)).cast("double").alias("score"), role, text)
             .withColumn("same", F.xxhash64("role", "text")))
    links = stored(given.groupBy("conv_id", "message_id").agg(F.min(F.struct("parent_id", "score", "same")).alias("first"))
                    .select("conv_id", "message_id", "first.*"), "links")
    places = branch_messages(links, branches).join(links.select("conv_id", "message_id", "same"), ["conv_id", "message_id"])
    turns = places.join(given.select("conv_id", "message_id", "same", "role", "text"), ["conv_id", "message_id", "same"])
    # Copies of a message stand at one place and count once.
    listed = F.array_distinct(F.sort_array(F.collect_list(F.struct("place", "role", "text"))))
    return map_texts(turns.groupBy("conv_id", "branch", "score").agg(listed.alias("turns")), _format, CHATS)
