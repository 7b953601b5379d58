"""Repair the turn structure of conversations with as few edits as possible.

A sound conversation may start with a system turn, after which user and assistant
take turns, and ends with the assistant.  The cheapest edits are found by dynamic
programming over the turns: for each role that the repaired conversation may end in
so far, only the best way to get there matters.

Conversations are sorted by turn and streamed through a task, so their length
doesn't matter: the state carried from one batch to the next is four costs and four
running digests.  The way back through the decisions takes four bytes a turn; those
of very long conversations are kept in files in the shared work folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_work_dir

# What the repaired turns end in so far.
START, SYSTEM, USER, ASSISTANT = range(4)
# Edits before and of one turn.  D deletes it, K keeps it, U and A make it a turn of
# the user or the assistant; u and a insert an empty turn of theirs.
STEPS = ("D", "K", "uK", "aK", "U", "A", "uA", "aU")
# What an audit calls each edit: Delete, Keep, Rerole, Insert.
AUDIT_LETTERS = str.maketrans("UAua", "RRII")
COSTS = {"D": 4, "K": 0, "U": 3, "A": 3, "u": 3, "a": 3}
TRUNCATED_COST = 3
# Turns missing at the end, by what the repaired ones end in.
ENDINGS = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}
ROLES = {"u": "user:", "a": "assistant:", "U": "user:", "A": "assistant:"}

# Bytes of decisions that a conversation may hold in memory.
SPILL_BYTES = 4 << 20

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, repaired_sha256 string"


@lru_cache
def _moves(initial: str, fault: str) -> list[tuple[int, int, int, str, int]]:
    """Each useful step over a turn: from, to, cost, audit and the step's number."""
    found = [(state, state, "D") for state in range(4)]
    if fault not in ("blank", "duplicate"):
        found += [(state, ASSISTANT, "A") if state == USER else (state, USER, "U") for state in range(4)]
        # No cheaper than rerole and insert, but its audit may sort first.
        found += [(state, USER, "aU") if state == USER else (state, ASSISTANT, "uA") for state in range(4)]
        if initial == "s":
            found.append((START, SYSTEM, "K"))
        elif initial == "u":
            found += [(state, USER, "aK" if state == USER else "K") for state in range(4)]
        elif initial == "a":
            found += [(state, ASSISTANT, "K" if state == USER else "uK") for state in range(4)]
    extra = TRUNCATED_COST if fault == "truncated" else 0
    return [(a, b, sum(COSTS[c] for c in s) + (0 if s == "D" else extra), s.translate(AUDIT_LETTERS), STEPS.index(s)) for a, b, s in found]


class _Path(NamedTuple):
    """The best edits that lead to a state.  ``order`` ranks the audits of all states."""

    cost: int
    order: int
    digest: hashlib._Hash


class _Decisions:
    """Four bytes a turn: the step into each state and the state before it."""

    def __init__(self, folder: str):
        self.folder, self.bytes, self.file, self.sizes = folder, bytearray(), None, []

    def add(self, step: bytes) -> None:
        self.bytes += step
        if len(self.bytes) >= SPILL_BYTES:
            if self.file is None:
                self.system, root = fs.FileSystem.from_uri(self.folder)
                self.system.create_dir(root)
                self.path = f"{root}/{uuid.uuid4().hex}"
                self.file = self.system.open_output_stream(self.path)
            self.file.write(bytes(self.bytes))
            self.sizes.append(len(self.bytes))
            self.bytes = bytearray()

    def _latest_first(self) -> Iterator[bytes]:
        yield self.bytes
        if self.file is not None:
            self.file.close()
            with self.system.open_input_file(self.path) as file:
                for i in reversed(range(len(self.sizes))):
                    yield file.read_at(self.sizes[i], sum(self.sizes[:i]))
            self.system.delete_file(self.path)

    def edits(self, state: int) -> str:
        """The edits of all turns that lead to ``state``."""
        parts = []
        for part in self._latest_first():
            steps = []
            for at in range(len(part) - 4, -1, -4):
                step, state = divmod(part[at + state], 4)
                steps.append(STEPS[step])
            parts.append("".join(reversed(steps)))
        return "".join(reversed(parts))


class _Conversation:
    def __init__(self, key: str | None, folder: str):
        self.key = key
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        self.illegal, self.initial = 0, None
        self.first = self.last = None
        self.turns = 0
        self.paths = {START: _Path(0, 0, hashlib.sha256())}
        self.decisions = _Decisions(folder)

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.faults[fault] += 1
        best: dict[int, tuple] = {}
        for source, target, cost, audit, step in _moves(initial, fault):
            if source in self.paths:
                path = self.paths[source]
                way = (path.cost + cost, path.order, audit, source, step)
                if target not in best or way < best[target]:
                    best[target] = way
        # No audit of one state begins with that of another, as each ends with the same turn.
        ranked = sorted(best, key=lambda state: best[state][1:3])
        paths, taken = {}, bytearray(4)
        for order, target in enumerate(ranked):
            cost, _, _, source, step = best[target]
            taken[target] = step * 4 + source
            paths[target] = _Path(cost, order, _written(self.paths[source].digest, source, STEPS[step], role, text))
        self.paths = paths
        self.decisions.add(taken)

    def report(self) -> tuple:
        cost, _, ending, state = min((p.cost + 3 * len(ENDINGS[s]), p.order, ENDINGS[s], s) for s, p in self.paths.items())
        digest = _written(self.paths[state].digest, state, ending, "", "")
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        faults = (self.faults[f] for f in ("blank", "duplicate", "truncated"))
        return (self.key, gaps, *faults, self.illegal, cost, self.decisions.edits(state) + ending, digest.hexdigest())


def _written(digest: hashlib._Hash, state: int, edits: str, role: str, text: str) -> hashlib._Hash:
    """The digest of the repaired turns after some more edits."""
    if edits in ("", "D"):
        return digest
    lines = [ROLES[e] + (text if e in "UA" else "") if e != "K" else f"{role}:{text}" for e in edits]
    longer = digest.copy()
    longer.update(("" if state == START else "\n").encode() + "\n".join(lines).encode())
    return longer


def _reports(done: list[tuple]) -> pa.RecordBatch:
    kinds = {"conversation": pa.string(), **{name: pa.int64() if kind == "long" else pa.string() for name, kind in (c.split() for c in REPORT.split(", "))}}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def _repair(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        done = []
        for key, present, turn, role, text, fault in zip(*[column.to_pylist() for column in batch.columns]):
            if now is None or key != now.key:
                if now is not None:
                    done.append(now.report())
                now = _Conversation(key, folder)
            if present:
                now.add(turn, role, text, fault)
        yield _reports(done)
    if now is not None:
        yield _reports([now.report()])


def _turns(conversations: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns with nulls filled and each one's first fault."""
    blank = F.lit(" ")
    columns = [F.col(f"`{key}`").alias("key"), F.col(f"`{turn}`").cast("long").alias("turn")]
    rows = conversations.select(*columns, F.coalesce(f"`{role}`", blank).alias("role"), F.coalesce(f"`{text}`", blank).alias("text"))
    # A window over equal turns, which sorts and spills, however many there are.
    earlier = F.expr("row_number() OVER (PARTITION BY key, role, text ORDER BY turn NULLS FIRST) > 1")
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(earlier, "duplicate")
    return rows.withColumn("fault", fault.when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))


def plan_repairs(
    conversations: DataFrame,
    expected: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair its structure.

    Turns are taken by their number, unnumbered ones first, and equal numbers by role
    and text.  Returns ``key`` with ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal`` (pairs
    of neighbours whose roles don't follow one another), ``cost``, ``edits`` (see
    ``STEPS``; of equally cheap ones those whose audit sorts first) and
    ``repaired_sha256`` of the repaired ``role:text`` lines.

    A null role or text counts as one space, and turns without a key are one
    conversation.  Keys of ``expected`` without turns are answered as empty
    conversations.  Other columns are ignored.
    """
    folder = new_work_dir(conversations.sparkSession, "conversations")
    kind = conversations.schema[key].dataType.simpleString()
    rows = _turns(conversations, key, turn, role, text).select(F.col("key").cast("string").alias("key"), F.lit(True).alias("present"), F.col("turn"), "role", "text", "fault")
    if expected is not None:
        empty = [F.lit(None).cast("long"), F.lit(""), F.lit(""), F.lit("")]
        rows = rows.union(expected.select(F.col(f"`{key}`").cast("string")).distinct().select("*", F.lit(False), *empty))
    # The order of equal turns matches the window's: a duplicate follows the turn it repeats.
    order = [F.asc_nulls_first("key"), "present", F.asc_nulls_first("turn"), "role", "text", F.col("fault") == "duplicate"]
    ordered = rows.repartition("key").sortWithinPartitions(*order)
    found = ordered.mapInArrow(lambda batches: _repair(batches, folder), f"conversation string, {REPORT}")
    return found.select(F.col("conversation").cast(kind).alias(key), *found.columns[1:])


def audit(edits: str) -> F.Column:
    """The initials of edits: Delete, Keep, Rerole and Insert."""
    return F.translate(edits, "UAua", "RRII")


def repaired_turns(conversations: DataFrame, repairs: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of the repaired conversations: ``key, position, role, text``.

    ``repairs`` are those that :func:`plan_repairs` found for the same turns, with
    the same arguments.
    """
    rows = _turns(conversations, key, turn, role, text)
    number = "row_number() OVER (PARTITION BY key ORDER BY turn NULLS FIRST, role, text, fault = 'duplicate')"
    rows = rows.select(F.col("key").alias("own_key"), F.expr(number).alias("own_number"), "role", "text")
    # One step for each turn, with what is inserted before it, and one for the end.
    steps = F.regexp_extract_all("edits", F.lit("[ua]*[DKUA]|[ua]+$"), F.lit(0))
    steps = repairs.select(F.col(f"`{key}`").alias("key"), F.posexplode(steps).alias("number", "step"))
    both = steps.join(rows, F.col("key").eqNullSafe(F.col("own_key")) & (F.col("number") + 1 == F.col("own_number")), "left")
    edit = both.select("key", "number", "role", "text", F.posexplode(F.split("step", "")).alias("part", "edit")).where("edit != 'D'")
    new_role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    kept = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
    position = F.expr("row_number() OVER (PARTITION BY key ORDER BY number, part)").cast("long")
    return edit.select(F.col("key").alias(key), position.alias("position"), new_role.alias("role"), kept.alias("text"))
