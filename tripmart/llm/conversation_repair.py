"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A sound conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn. The cheapest edits that make one of a
damaged conversation are its lightest derivation: items say how many rows are
done and what came last, each edit deduces an item from another, and an agenda
pops them by cost, then by the letters of their edits. Both only grow along a
derivation and keep their order, so the first goal popped is the best.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm import text as tx

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
#: Rows that one agenda repairs at once; longer conversations join the derivations of such blocks.
_BLOCK = 64
_BLANKS = " \t\n\v\f\r"

#: What may follow nothing (""), a system (s), a user (u) or an assistant turn (a).
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_COMPLETE = ("", "a")

Derivations = dict[tuple[str, str], tuple[int, str]]


def derivations(rows: str, before: str) -> Iterator[tuple[str, int, str]]:
    """Repairs of some rows as (last role, cost, edits), cheapest first, then by the edits' letters; one for each last role.

    ``rows`` has one letter a row: s, u or a for its role, x for any other,
    a capital if its text is truncated, or - if it has to go. ``before`` is
    the last role ahead of the rows.
    """
    agenda, done = [(0, "", 0, before)], set()
    while agenda:
        cost, edits, at, last = heapq.heappop(agenda)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows):
            yield last, cost, edits
        else:
            row = rows[at]
            heapq.heappush(agenda, (cost + COSTS[DELETE], edits + DELETE, at + 1, last))
            if row != "-":
                kept = cost + (TRUNCATED_COST if row.isupper() else 0)
                for role in _FOLLOWS[last]:
                    if role == row.lower():
                        heapq.heappush(agenda, (kept + COSTS[KEEP], edits + KEEP, at + 1, role))
                    if role != "s":
                        heapq.heappush(agenda, (kept + COSTS[REROLE], edits + REROLE, at + 1, role))
        for role in _FOLLOWS[last]:
            if role != "s":
                heapq.heappush(agenda, (cost + COSTS[INSERT], edits + INSERT, at, role))


@lru_cache(maxsize=1 << 14)
def _block(rows: str) -> Derivations:
    return {(before, last): (cost, edits) for before in _FOLLOWS for last, cost, edits in derivations(rows, before)}


def _joined(rows: str) -> Derivations:
    """The best repair of some rows from every role before them to every last role; halves join into wholes."""
    if len(rows) <= _BLOCK:
        return _block(rows)
    middle = len(rows) // 2
    first, second, best = _joined(rows[:middle]), _joined(rows[middle:]), {}
    for (before, between), (cost, edits) in first.items():
        for last in _FOLLOWS:
            if (between, last) in second:
                more, further = second[between, last]
                whole = (cost + more, edits + further)
                best[before, last] = min(whole, best.get((before, last), whole))
    return best


@lru_cache(maxsize=1 << 14)
def _short_repair(rows: str) -> tuple[int, str]:
    return next((cost, edits) for last, cost, edits in derivations(rows, "") if last in _COMPLETE)


def cheapest_repair(rows: str) -> tuple[int, str]:
    """Cost and edits, one letter each, that make a sound conversation of ``rows`` (letters as in ``derivations``)."""
    if len(rows) <= _BLOCK:
        return _short_repair(rows)
    best = _joined(rows)
    return min(best["", last] for last in _COMPLETE if ("", last) in best)


class _Conversation:
    """What one conversation's rows are like, gathered without their texts, and how to repair them."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []

    def add(self, *columns: np.ndarray) -> None:
        self.parts.append(columns)

    def plan(self) -> None:
        """Find each row's fault and the edits; ``place`` and ``emitted`` count the rows and turns given out so far."""
        role, ending, digest = (np.concatenate(column) for column in zip(*self.parts))
        self.parts.clear()
        again = np.ones(len(role), dtype=bool)
        again[np.unique(digest, return_index=True)[1]] = False
        blank, cut = ending == ord("-"), ending == ord("~")
        self.faults = np.where(blank, 1, np.where(again, 2, np.where(cut, 3, 0)))
        pairs = role[:-1].astype(np.int64) * 256 + role[1:]
        sound = np.isin(pairs, [ord(a) * 256 + ord(b) for a, b in ("su", "ua", "au")])
        self.misplaced = np.append(False, ~sound)
        letters = np.where(self.faults == 3, role - 32, role)
        letters[(self.faults == 1) | (self.faults == 2)] = ord("-")
        _, self.edits = cheapest_repair(letters.astype(np.uint8).tobytes().decode())
        turns = len(self.edits) - self.edits.count(DELETE)
        self.roles = ("assistant", "user") if turns % 2 else ("user", "assistant")
        self.step = self.place = self.emitted = 0


_FAULTS = (None, "blank", "duplicate", "truncated")
_COLUMNS = ("step", "edit", "fault", "misplaced", "cost")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in the order of ``repair_conversations``: each conversation's without texts, then with them."""
    conversation, second_pass = _Conversation(), False
    for batch in tx.sliced(batches):
        passes = batch.column("with_text").to_numpy(zero_copy_only=False)
        role, ending = (tx.utf8(batch.column(name))[0] for name in ("role_letter", "ending"))
        digest = batch.column("digest").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(passes)) + 1).tolist(), len(passes)]
        source, out = [], []
        for start, end in zip(cuts, cuts[1:]):
            if not passes[start]:
                if second_pass:
                    conversation = _Conversation()
                second_pass = False
                conversation.add(role[start:end], ending[start:end], digest[start:end])
                continue
            if not second_pass:
                conversation.plan()
            second_pass = True
            edits, faults, misplaced = conversation.edits, conversation.faults, conversation.misplaced
            for row in range(start, end):
                fault, last = faults[conversation.place], conversation.place + 1 == len(faults)
                pending = True
                while conversation.step < len(edits) and (pending or last):
                    edit = edits[conversation.step]
                    new_role = None
                    if edit != DELETE:
                        new_role = conversation.roles[conversation.emitted % 2] if edit != KEEP else None
                        conversation.emitted += 1
                    if edit == INSERT:
                        out.append((conversation.step, edit, None, False, COSTS[INSERT], new_role))
                    else:
                        pending = False
                        cost = COSTS[edit] + (TRUNCATED_COST if fault == 3 and edit != DELETE else 0)
                        out.append((conversation.step, edit, _FAULTS[fault], bool(misplaced[conversation.place]), cost, new_role))
                    source.append(row)
                    conversation.step += 1
                conversation.place += 1
        if not out:
            continue
        rows = batch.select(["conv_id", "turn", "role", "text"]).take(pa.array(source))
        *columns, new_role = (list(column) for column in zip(*out))
        added = pa.array([edit == INSERT for edit in columns[1]])
        nothing = [pa.scalar(None, rows.schema.field(name).type) for name in ("turn", "text")]
        arrays = [
            rows.column("conv_id"),
            *[pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.int64()))],
            pc.if_else(added, nothing[0], rows.column("turn")),
            pc.coalesce(pa.array(new_role, pa.string()), rows.column("role")),
            pc.if_else(added, pa.scalar("", rows.schema.field("text").type), rows.column("text")),
        ]
        yield pa.RecordBatch.from_arrays(arrays, ["conv_id", *_COLUMNS, "turn", "role", "text"])


def _ending() -> Column:
    """How a text ends: - if it is blank, . after a full stop, question or exclamation mark, else ~."""
    last = F.substring(F.rtrim("text", F.lit(_BLANKS)), -1, 1)
    return F.when(F.coalesce(last, F.lit("")) == "", "-").when(last.isin(".", "!", "?"), ".").otherwise("~")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Edit the conversations of ``rows`` (conv_id, turn, role, text) into sound ones at the least cost.

    A row is at fault if it is blank, a duplicate (role and text came earlier
    in the conversation) or truncated (doesn't end in a full stop, question or
    exclamation mark); the first of these counts. Blank and duplicate rows are
    deleted. Other rows are kept, get another role or are deleted, and turns
    without text are inserted, by ``COSTS``; a truncated row that stays adds
    ``TRUNCATED_COST``. Of equally cheap edits, those with the first letters win.

    Returns one row per edit: conv_id; step, its number; edit, its letter;
    fault, the row's or null; misplaced, whether the row's role doesn't follow
    that of the row before; cost; turn; role and text after the edit. A
    deleted row (edit D) shows what it had. Each conversation's rows stay
    together and in order, so that narrow steps can read them as a stream.

    Rows are taken by turn, those without one first, and rows of equal turn
    by role, then by a hash of role and text. A null text is blank; a null or
    unknown role can't be kept. Rows without a conv_id form one conversation.
    Further columns are ignored, and an empty table gives an empty result.

    Each row travels twice, first without its text: so a task knows all edits
    of a conversation before its texts pass by, and holds some ten bytes a row.
    """
    role = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    facts = rows.select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.when(role.isin("s", "u", "a"), role).otherwise("x").alias("role_letter"),
        _ending().alias("ending"),
        F.xxhash64("role", F.lit(0), "text").alias("digest"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text"),
    )
    ordered = (
        facts.withColumn("text", F.when(F.col("with_text"), F.col("text")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "with_text", "turn", "role", "digest")
    )
    kinds = (T.LongType(), T.StringType(), T.StringType(), T.BooleanType(), T.LongType())
    schema = T.StructType([rows.schema["conv_id"], *[T.StructField(name, kind) for name, kind in zip(_COLUMNS, kinds)]])
    for name in ("turn", "role", "text"):
        schema.add(name, rows.schema[name].dataType)
    return ordered.mapInArrow(_edited, schema)


_REPORT = {
    **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), (pa.int64(), T.LongType())),
    **dict.fromkeys(("audit", "repaired_sha256"), (pa.string(), T.StringType())),
}


class _Report:
    """One conversation's totals, while its edits pass by."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.lines = hashlib.sha256()
        self.newline = b""

    def add(self, edit: str, fault: str | None, misplaced: bool, cost: int, turn: int | None, role: str, text: bytes) -> None:
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        if fault:
            self.faults[fault] += 1
        self.illegal += misplaced
        self.cost += cost
        self.audit.append(edit)
        if edit != DELETE:
            self.lines.update(self.newline + role.encode() + b":" + text)
            self.newline = b"\n"

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.lines.hexdigest()


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a conversation from the edits of ``repair_conversations``, in their order."""
    open_report = None
    for batch in tx.sliced(batches):
        kinds = [batch.column("conv_id").type, *[arrow for arrow, _ in _REPORT.values()]]
        ended = []
        texts = pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()
        details = [batch.column(name).to_pylist() for name in ("edit", "fault", "misplaced", "cost", "turn", "role")]
        for conv_id, step, text, *detail in zip(batch.column("conv_id").to_pylist(), batch.column("step").to_pylist(), texts, *details):
            if step == 0:
                if open_report:
                    ended.append(open_report.row())
                open_report = _Report(conv_id)
            open_report.add(*detail, text)
        if ended:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*ended), kinds)], ["conv_id", *_REPORT])
    if open_report:
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(open_report.row(), kinds)], ["conv_id", *_REPORT])


def report_repairs(edits: DataFrame) -> DataFrame:
    """What ``repair_conversations`` found and did, one row per conversation.

    Columns: conv_id; gaps, the turn numbers missing between the first and the
    last; blank, duplicate and truncated, the rows with that fault; illegal,
    the rows whose role doesn't follow that of the row before; cost; audit,
    the letters of all edits; and repaired_sha256, the digest of the repaired
    conversation as lines ``role:text``. ``edits`` must come straight from
    ``repair_conversations``, as a digest has to read its rows in order.
    """
    return edits.mapInArrow(_reported, T.StructType([edits.schema["conv_id"], *[T.StructField(name, kind) for name, (_, kind) in _REPORT.items()]]))
