"""Chat formatting: conversations that begin alike share one training sequence, a prefix tree of their turns.

Each turn is written once, depth first, and is marked by control strings. A
turn knows the position its first token has in its own conversation, and the
intervals of the sequence that it may attend to: its ancestors, not the other
branches. A model trained with both sees every conversation as if it stood
alone, but reads shared turns once.

Conversations are sorted by their turns, so each task builds trees from a
stream of neighbours and holds one tree at a time. A tree that grows beyond a
limit ends, and the next one repeats the turns that they share; so a first turn
that very many conversations share is spread over many tasks.

Defined results: turns without a ``conv_id`` belong to no conversation and are
left out; null texts and roles are empty; turns with equal numbers, repeated
rows among them, are all kept, by role and then by a hash of the text; a turn
without a number comes first; bytes that are no UTF-8 are read as U+FFFD; other
columns are not read. A conversation is held whole by one task.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcope.llm.texts import slices, utf8

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

# A tree ends at so many tokens or conversations; the next goes on with the rest.
TREE_TOKENS = 1 << 20
TREE_CONVERSATIONS = 4096
TREES_PER_BATCH = 64

INTERVAL = pa.struct([("start", pa.int64()), ("end", pa.int64())])
NODE = pa.struct(
    [
        ("text", pa.string()),
        ("start", pa.int64()),
        ("body_start", pa.int64()),
        ("body_end", pa.int64()),
        ("end", pa.int64()),
        ("position", pa.int64()),
        ("visible", pa.list_(INTERVAL)),
        ("trained", pa.bool_()),
    ]
)
MEMBER = pa.struct([("conv_id", pa.int64()), ("node", pa.int64())])
TREE_SCHEMA = (
    "nodes array<struct<text: string, start: long, body_start: long, body_end: long, end: long, position: long,"
    " visible: array<struct<start: long, end: long>>, trained: boolean>>,"
    " conversations array<struct<conv_id: long, node: long>>"
)


def escape(text: str) -> str:
    """Add a backslash to every ``<|``, also to one that has some between its characters already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """What precedes a turn's text, the text, and what ends it."""
    name = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{escape(name)}\n", escape(text), f"{END}\n"


def read_turn(written: str) -> tuple[str, str]:
    """Role and text of a written turn."""
    name, _, text = written[len(START) : -len(END) - 1].partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return role, unescape(text)


@dataclass
class Tree:
    """Turns in depth-first order, and the node where each conversation ends."""

    measure: Callable[[str], int]
    nodes: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    branch: list[tuple[tuple[str, str], int]] = field(default_factory=list)  # the latest turns and their nodes

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """With how many turns of the latest conversation this one begins."""
        same = 0
        for turn, (latest, _) in zip(turns, self.branch, strict=False):
            if turn != latest:
                break
            same += 1
        return same

    def full(self) -> bool:
        return len(self.conversations) >= TREE_CONVERSATIONS or self.nodes[-1]["end"] >= TREE_TOKENS

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        del self.branch[self.shared(turns) :]
        for turn in turns[len(self.branch) :]:
            self.branch.append((turn, len(self.nodes)))
            self.nodes.append(self.node(*turn))
        self.conversations.append({"conv_id": conv_id, "node": self.branch[-1][1]})

    def node(self, role: str, text: str) -> dict:
        before, body, after = turn_parts(role, text)
        start = self.nodes[-1]["end"] if self.nodes else 0
        body_start = start + self.measure(before)
        body_end = body_start + self.measure(body)
        position, visible = 0, []
        if len(self.branch) > 1:
            parent = self.nodes[self.branch[-2][1]]
            position = parent["position"] + parent["end"] - parent["start"]
            visible = [*parent["visible"], {"start": parent["start"], "end": parent["end"]}]
            if len(visible) > 1 and visible[-2]["end"] == visible[-1]["start"]:
                visible[-2:] = [{"start": visible[-2]["start"], "end": visible[-1]["end"]}]
        return {
            "text": before + body + after,
            "start": start,
            "body_start": body_start,
            "body_end": body_end,
            "end": body_end + self.measure(after),
            "position": position,
            "visible": visible,
            "trained": role == TRAINED_ROLE,
        }


def trees(rows: Iterable[tuple[int, list[tuple[str, str]]]], measure: Callable[[str], int]) -> Iterator[Tree]:
    """Trees of conversations that come sorted by their turns."""
    tree = Tree(measure)
    for conv_id, turns in rows:
        if tree.nodes and (tree.full() or not tree.shared(turns)):
            yield tree
            tree = Tree(measure)
        tree.add(conv_id, turns)
    if tree.nodes:
        yield tree


def turns_of(tree: dict, member: dict) -> list[dict]:
    """A conversation's nodes: those that its last one may attend to, and that one."""
    nodes = tree["nodes"]
    last = nodes[member["node"]]
    found = []
    for part in last["visible"]:
        at = bisect_left(nodes, part["start"], key=lambda node: node["start"])
        while at < len(nodes) and nodes[at]["start"] < part["end"]:
            found.append(nodes[at])
            at += 1
    return [*found, last]


def gathered(turns: DataFrame) -> DataFrame:
    """One row per conversation: its turns in order, and whether others begin with the same turn."""
    texts = [utf8("role").alias("role"), F.xxhash64(utf8()).alias("key"), utf8().alias("text")]
    rows = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", *texts)
    first = rows.groupBy("conv_id").agg(F.min(F.struct("turn", "role", "key")).alias("first"))
    heads = first.select("conv_id", F.xxhash64("first.role", "first.key").alias("head"))
    repeated = heads.groupBy("head").count().filter("count > 1").select("head")
    # Conversations that share a turn are marked by a row without one, so that whole texts are dealt out once.
    marks = heads.join(repeated, "head").select("conv_id", F.lit(True).alias("shares"))
    marked = rows.select("conv_id", F.struct("turn", "role", "key", "text").alias("item"), F.lit(False).alias("shares"))
    return (
        marked.unionByName(marks, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("item")).alias("items"), F.max("shares").alias("shares"))
    )


def format_conversations(turns: DataFrame, measure: Callable[[str], int] = len) -> DataFrame:
    """Training sequences from ``conv_id, turn, role, text``: one row per tree, with its nodes and conversations.

    ``measure`` tells how many tokens a piece of text has; by default each
    character is one. What precedes a turn's text, the text and what ends it
    are measured, and must be encoded, each on its own. The loss covers
    ``body_start`` to ``body_end`` of nodes that are ``trained``.
    """

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, list[tuple[str, str]]]]:
            for part in slices(batches):
                for conv_id, items in zip(*(part.column(i).to_pylist() for i in (0, 1)), strict=True):
                    yield conv_id, [tuple(t[n].decode("utf-8", "replace") for n in ("role", "text")) for t in items]

        def batch(done: list[Tree]) -> pa.RecordBatch:
            nodes = pa.array([tree.nodes for tree in done], pa.list_(NODE))
            members = pa.array([tree.conversations for tree in done], pa.list_(MEMBER))
            return pa.RecordBatch.from_arrays([nodes, members], ["nodes", "conversations"])

        done: list[Tree] = []
        for tree in trees(rows(), measure):
            done.append(tree)
            if len(done) >= TREES_PER_BATCH or sum(t.nodes[-1]["end"] for t in done) >= TREE_TOKENS:
                yield batch(done)
                done = []
        yield batch(done)

    whole = gathered(turns)
    path = F.transform("items", lambda t: F.xxhash64(t["role"], t["key"]))
    neighbours = whole.filter("shares").withColumn("path", path).repartitionByRange("path", "conv_id")
    written = F.transform("items", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    together = neighbours.sortWithinPartitions("path", "conv_id").select("conv_id", written)
    alone = whole.filter("NOT shares").select("conv_id", written)
    return alone.union(together).mapInArrow(build, TREE_SCHEMA)
