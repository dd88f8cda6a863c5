"""Repair of chat conversations whose messages are missing, repeated, cut short or out of turn.

A good conversation may open with a system message and then alternates between
user and assistant, ending with the assistant. The cheapest edits that make it
so are found in one pass over its messages in order. For each role that the
repaired conversation may stand at, the pass keeps the best edits so far as a
path in a tree of backpointers. Nodes count their children: once all paths share
an ancestor, the edits up to it are settled and leave the tree. Ties need whole
unsettled paths compared; as no path is the start of another, their order is
kept from message to message instead of being read again.

Each path also carries the running digest of its repaired text, so no message is
held back, however late the edits before it are settled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.llm.common import SPACE_CHARS, slices

#: What each edit costs, and what a message costs that is cut short and stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: Where a repaired conversation may stand: at its start, or after a message of the role with this initial.
STATES = ["", "s", "u", "a"]
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

#: A path that costs this much more than one after a user or assistant message cannot win any more:
#: one insertion of each role lets the other take the same edits from here on.
HOPELESS = 2 * INSERT


def inserted(state: str) -> list[tuple[str, str]]:
    """(edits, state) after inserting no, one or two messages."""
    found = [("", state)]
    for _ in range(2):
        edits, at = found[-1]
        found.append((edits + "I", "a" if at == "u" else "u"))
    return found


@lru_cache(maxsize=None)
def steps(initial: str, fault: str | None) -> list[list[tuple[int, str, int]]]:
    """For each state after a message, the cheapest edits from each state before it: (cost, edits, state before)."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    stay = TRUNCATED if fault == "truncated" else 0
    for before in STATES:
        for edits, at in inserted(before):
            ways = [(DELETE, "D", at)]
            if fault in (None, "truncated"):
                ways.append((REROLE + stay, "R", "a" if at == "u" else "u"))
                if initial and initial in FOLLOWS[at]:
                    ways.append((KEEP + stay, "K", initial))
            for cost, edit, after in ways:
                way = (INSERT * len(edits) + cost, edits + edit)
                best[before, after] = min(best.get((before, after), way), way)
    return [
        [(*best[before, after], i) for i, before in enumerate(STATES) if (before, after) in best] for after in STATES
    ]


class Node:
    """The edits for one message on a path, with the number of nodes and survivors that build on it."""

    __slots__ = ("before", "edits", "uses")

    def __init__(self, before: Node | None, edits: str):
        self.before, self.edits, self.uses = before, edits, 1
        if before is not None:
            before.uses += 1


def release(node: Node | None) -> None:
    """Drop one use of ``node``, and every node that only it used."""
    while node is not None:
        node.uses -= 1
        if node.uses:
            return
        node = node.before


class Repair:
    """The surviving paths of one conversation, message by message."""

    def __init__(self):
        self.settled: list[str] = []
        self.root = Node(None, "")
        #: Per state: (cost, order among the paths, node, digest of the repaired text, whether it has any).
        self.paths: list[tuple | None] = [(0, 0, self.root, hashlib.sha256(), False), None, None, None]

    def _text(self, state: str, edits: str, digest, begun: bool, role: str, text: str):
        """Digest of a path's repaired text after ``edits``."""
        if edits == "D":
            return digest, begun
        digest = digest.copy()
        for edit in edits:
            if edit == "D":
                continue
            state = role[0] if edit == "K" else "a" if state == "u" else "u"
            message = f"{ROLES[state]}:" if edit == "I" else f"{role if edit == 'K' else ROLES[state]}:{text}"
            digest.update(("\n" + message if begun else message).encode())
            begun = True
        return digest, begun

    def add(self, role: str, text: str, fault: str | None) -> None:
        chosen: list[tuple | None] = []
        for ways in steps(role[:1], fault):
            open_ways = [
                (self.paths[i][0] + cost, self.paths[i][1], edits, i) for cost, edits, i in ways if self.paths[i] is not None
            ]
            chosen.append(min(open_ways, default=None))
        limit = min((way[0] for way in chosen[2:] if way), default=1 << 60) + HOPELESS
        chosen = [way if way and way[0] <= limit else None for way in chosen]
        order = {way: i for i, way in enumerate(sorted(filter(None, chosen), key=lambda way: way[1:3]))}
        paths: list[tuple | None] = []
        for way in chosen:
            if way is None:
                paths.append(None)
                continue
            cost, _, edits, i = way
            _, _, node, digest, begun = self.paths[i]
            paths.append((cost, order[way], Node(node, edits), *self._text(STATES[i], edits, digest, begun, role, text)))
        for path in self.paths:
            if path is not None:
                release(path[2])
        self.paths = paths
        self._settle()

    def _settle(self) -> None:
        """Take the edits that all paths share out of the tree."""
        if self.root.uses > 1:
            return
        nodes = [path[2] for path in self.paths if path is not None]
        if len(nodes) == 1:
            shared = nodes[0]
        else:
            # Walk up from one path to the root; the last node used once on the way down is shared.
            line = [nodes[0]]
            while line[-1].before is not None:
                line.append(line[-1].before)
            shared = next((node for node in reversed(line) if node.uses > 1), nodes[0])
        edits, node = [], shared
        while node is not None:
            edits.append(node.edits)
            node = node.before
        self.settled += reversed(edits)
        shared.before, shared.edits, self.root = None, "", shared

    def finish(self) -> tuple[int, str, str]:
        """(cost, edits, digest) of the cheapest way to a complete conversation."""
        ways = []
        for i, path in enumerate(self.paths):
            if path is not None:
                for edits, at in inserted(STATES[i]):
                    if at in ("", "a"):
                        ways.append((path[0] + INSERT * len(edits), path[1], edits, i))
        cost, _, last, i = min(ways)
        _, _, node, digest, begun = self.paths[i]
        digest, _ = self._text(STATES[i], last or "D", digest, begun, "", "")
        edits = []
        while node is not None:
            edits.append(node.edits)
            node = node.before
        return cost, "".join([*self.settled, *reversed(edits), last]), digest.hexdigest()


REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class Conversation:
    """Counts and repair of one conversation."""

    LEGAL = {"su", "ua", "au"}

    def __init__(self, conv_id):
        self.conv_id, self.repair = conv_id, Repair()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
        self.first = self.turn = None
        self.turns = self.illegal = 0
        self.initial: str | None = None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        self.faults[fault] += 1
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        if self.initial is not None and self.initial + role[:1] not in self.LEGAL:
            self.illegal += 1
        self.initial = role[:1]
        self.repair.add(role, text, fault)

    def report(self) -> tuple:
        gaps = 0 if self.turn is None else self.turn - self.first + 1 - self.turns
        faults = (self.faults[name] for name in ("blank", "duplicate", "truncated"))
        return self.conv_id, gaps, *faults, self.illegal, *self.repair.finish()


def fault(text: Column, copy: Column) -> Column:
    """The first fault of a message: blank, duplicate (``copy`` is above 1) or truncated; null if it has none."""
    last = F.substring(F.rtrim(text, F.lit(SPACE_CHARS)), -1, 1)
    return F.when(last == "", "blank").when(copy > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")


def faulty_messages(rows: DataFrame) -> DataFrame:
    """Messages with their ``fault``; a null role or text is one space."""
    clean = rows.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    same = Window.partitionBy("conv_id", "role", F.md5(F.col("text").cast("binary"))).orderBy(F.asc_nulls_first("turn"))
    return clean.withColumn("fault", fault(F.col("text"), F.row_number().over(same)))


def in_order() -> list[Column]:
    """Sort keys for the messages of a conversation: by turn, then role and text, duplicates last."""
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text"), F.col("fault").eqNullSafe("duplicate").asc()]


def repair_reports(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Messages are taken by turn, those without one first; messages of one turn go by role and text. A null role
    or text counts as one space. Each message counts with its first fault: blank, duplicate (role and text came
    before) or truncated (no sentence end). ``gaps`` counts missing turns, ``illegal`` neighbours whose roles do
    not follow each other. ``audit`` lists the edits: (K)eep, give another (R)ole, (D)elete, (I)nsert an empty
    message; equally cheap lists go by ASCII order. ``repaired_sha256`` is the digest of the repaired messages,
    written ``role:text`` and joined by line feeds.

    ``conversations`` holds a ``conv_id`` column of conversations to report; without messages they have zeros.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one: Conversation | None = None
        for batch in batches:
            done = []
            for part in slices(batch):
                for conv_id, *message in zip(*(column.to_pylist() for column in part.columns), strict=True):
                    if open_one is None or conv_id != open_one.conv_id:
                        if open_one is not None:
                            done.append(open_one.report())
                        open_one = Conversation(conv_id)
                    open_one.add(*message)
            yield from table(done)
        if open_one is not None:
            yield from table([open_one.report()])

    id_type = rows.schema["conv_id"].dataType
    arrow_id = rows.select("conv_id").limit(0).toArrow().schema.field("conv_id").type
    names = ["conv_id", *(column.split()[0] for column in REPORT.split(", "))]

    def table(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        if done:
            first, *others = zip(*done, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(first, arrow_id), *map(pa.array, others)], names)

    messages = faulty_messages(rows).repartition("conv_id").sortWithinPartitions("conv_id", *in_order())
    reports = messages.mapInArrow(run, f"conv_id {id_type.simpleString()}, {REPORT}")
    if conversations is None:
        return reports
    known = conversations.select(F.col("conv_id").alias("_id")).distinct()
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return known.join(reports, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *(F.coalesce(F.col(c), nothing.get(c, F.lit(0))).alias(c) for c in names[1:])
    )


def repaired_messages(rows: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: conv_id, place (from 0), role and text.

    The edits of each report are joined to the messages they keep, so long conversations are spread over tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, audit in enumerate(batch.column("audit").to_pylist()):
                edits = np.frombuffer(audit.encode(), "S1")
                stays = edits != b"D"
                place, position = np.cumsum(stays) - 1, np.cumsum(edits != b"I")
                # An odd number of messages means that a system message comes first.
                user = (place + stays.sum()) % 2 == 0
                for start in range(0, len(edits), 100_000):
                    at = np.flatnonzero(stays[start : start + 100_000]) + start
                    yield pa.RecordBatch.from_pydict(
                        {
                            "conv_id": batch.column("conv_id").take(pa.array([i] * len(at), pa.int64())),
                            "place": place[at],
                            "position": pa.array(position[at], mask=edits[at] == b"I"),
                            "given": pa.array(np.where(user[at], "user", "assistant"), mask=edits[at] == b"K"),
                        }
                    )

    id_type = rows.schema["conv_id"].dataType.simpleString()
    edits = repair_reports(rows).select("conv_id", "audit").mapInArrow(
        run, f"conv_id {id_type}, place long, position long, given string"
    )
    position = F.row_number().over(Window.partitionBy("conv_id").orderBy(*in_order())).cast("long")
    messages = faulty_messages(rows).select(F.col("conv_id").alias("_id"), position.alias("_position"), "role", "text")
    met = F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("position") == F.col("_position"))
    return edits.join(messages, met, "left").select(
        "conv_id", "place", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
