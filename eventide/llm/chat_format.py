"""Conversations from reply trees: the best path from the first message to a last reply, as one training text.

Paths are found by self-joins that double the step: after k joins every message
knows its ancestor 2^k replies up, so a thread of a thousand replies takes ten
joins. Messages without replies end a path; paths are ranked by the sum of their
messages' scores. The chosen ones are spelled out by the same steps, from the
largest down, and each becomes one text.

A turn reads ``<|turn|>role``, a line break, its text and ``<|end|>``. Inside
roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no text can
pass for a mark and the original can be read back.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import saved

TURN, END = "<|turn|>", "<|end|>"
LEARNED_ROLE = "assistant"
_ESCAPES = {"\\": "\\\\", "\n": "\\n", "<|": "<\\|"}
_ORIGINALS = {"\\\\": "\\", "\\n": "\n", "\\|": "|"}
_TURNS = re.compile(re.escape(TURN) + r"(.*?)\n(.*?)" + re.escape(END), re.S)


def escaped(text: str, one_line: bool = False) -> str:
    """The text with nothing in it that could be read as a mark."""
    return re.sub(r"\\|<\||\n" if one_line else r"\\|<\|", lambda m: _ESCAPES[m[0]], text)


def unescaped(text: str) -> str:
    return re.sub(r"\\[\\n|]", lambda m: _ORIGINALS[m[0]], text)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and (start, length) of what the loss covers: the texts of the learned role."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role or '', True)}\n", escaped(text or "")
        if role == LEARNED_ROLE:
            spans.append((at + len(head), len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURNS.findall(formatted)]


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, node, up) for each message on the ``branches`` best paths of its tree; ``up`` counts from the last reply.

    ``messages`` has tree, node (unique in its tree), parent and score. A
    message whose parent is missing begins a path. Messages that answer each
    other in a circle have no beginning and are on no path.
    """
    nodes = messages.select("tree", "node")
    parents = nodes.select("tree", F.col("node").alias("parent"), F.col("node").alias("above"))
    step = saved(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
                 .join(parents, ["tree", "parent"], "left").select("tree", "node", "above", "score"), "replies")
    rooted, open_ = step.where(F.col("above").isNull()), step.where(F.col("above").isNotNull())
    steps, replies = [step], open_.count()
    longest = replies + 1
    while replies and 2 ** len(steps) <= 2 * longest:  # only messages that have not reached their first one go on
        further = rooted.unionByName(open_).select("tree", F.col("node").alias("above"), F.col("above").alias("next"), F.col("score").alias("more"))
        step = saved(open_.join(further, ["tree", "above"]).select(
            "tree", "node", F.col("next").alias("above"), (F.col("score") + F.col("more")).alias("score")), "replies")
        steps.append(step)
        rooted, open_ = rooted.unionByName(step.where(F.col("above").isNull())), step.where(F.col("above").isNotNull())
        replies = open_.count()

    answered = steps[0].where(F.col("above").isNotNull()).select("tree", F.col("above").alias("node")).distinct()
    ends = rooted.join(answered, ["tree", "node"], "left_anti")
    ranked = ends.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "node")))
    path = ranked.where(F.col("rank") <= branches).select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    for k in range(len(steps) - 2, -1, -1):
        jump = steps[k].where(F.col("above").isNotNull()).select("tree", "node", "above")
        path = path.unionByName(path.join(jump, ["tree", "node"]).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("up") + 2**k).alias("up")))
        if k % 2 == 0:  # two steps a table: half as many jobs, and little is computed twice
            path = saved(path, "path")
    return path


def format_threads(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: tree, leaf, ``formatted`` text and ``loss`` spans in characters.

    ``messages`` has tree, node, parent, role, text and score; null roles and
    texts count as empty. Other columns are left out.
    """
    turns = best_paths(messages, branches).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    whole = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text"))).alias("turns"))

    def run(batches):
        for batch in batches:
            made = [render([(t["role"], t["text"]) for t in row]) for row in batch.column("turns").to_pylist()]
            spans = [[{"start": a, "length": n} for a, n in s] for _, s in made]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("leaf"), pa.array([t for t, _ in made], pa.string()),
                                              pa.array(spans, kind)], ["tree", "leaf", "formatted", "loss"])

    return whole.mapInArrow(run, "tree long, leaf long, formatted string, loss array<struct<start: long, length: long>>")


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as reply trees in which each turn answers the one before.

    Rows that share a turn follow each other by role and text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select(F.col("conv_id").cast("long").alias("tree"), F.row_number().over(order).cast("long").alias("node"),
                                    "role", "text")
    return numbered.select("tree", "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and state what its text holds, read back from that text.

    Per conversation: n_turns, the digest of its roles and texts, and length and
    digest of the texts that the loss covers, without escapes.
    """
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches):
        for batch in batches:
            rows = []
            for conv_id, formatted, loss in zip(*(batch.column(c).to_pylist() for c in ("tree", "formatted", "loss"))):
                turns = read_back(formatted)
                learned = "".join(unescaped(formatted[s["start"]:s["start"] + s["length"]]) for s in loss)
                rows.append((conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(formatted)))
            kinds = pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return format_threads(linear_threads(conversations)).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
