"""Cheapest repair of damaged conversations, as a stream over sorted turns.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn.  Four edits lead there: keep a turn, give it another role, delete
it, or insert an empty one.  Blank and repeated turns must go, and turns that
break off cost extra if they stay.

Turns are dealt by conversation and sorted.  One pass reads each conversation
from its end and carries four numbers from row to row and from batch to batch:
the cheapest cost of the rest after a start, a system, a user or an assistant
turn.  The best edit for each of the four goes into one byte beside the turn, so
Spark sorts and spills these notes with the rows.  A second pass reads forwards
and follows them.  Neither holds more than a batch, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"

DELETE, INSERT, KEEP, REROLE = range(4)  # in the order of their initials
EDITS = "DIKR"
EDIT_COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF_COST = 5  # for a turn that breaks off and stays

NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)

# What the last turn was: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # also what a new or changed turn becomes
OPENS = {(START, "s"): SYSTEM} | {(s, "uua"[n - 1] if n == USER else "a"): n for s, n in NEXT.items()}
ROLE = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, 2 * EDIT_COST[INSERT], EDIT_COST[INSERT], 0)  # a system turn alone lacks two turns, a last user turn one


@cache
def _before(rest: tuple[int, ...], role: str, fault: int) -> tuple[tuple[int, ...], int]:
    """Costs from a turn on, given those after it, less their minimum; and the best edits, two bits for each state."""
    options = []
    for state in range(4):
        own = {DELETE: EDIT_COST[DELETE] + rest[state]}
        if fault not in (BLANK, DUPLICATE):
            stays = CUT_OFF_COST if fault == TRUNCATED else 0
            own[REROLE] = EDIT_COST[REROLE] + stays + rest[NEXT[state]]
            if (state, role) in OPENS:
                own[KEEP] = stays + rest[OPENS[state, role]]
        options.append(own)
    for _ in range(2):  # more than two insertions in a row lead back to the same state
        least = [min(own.values()) for own in options]
        for state, own in enumerate(options):
            own[INSERT] = EDIT_COST[INSERT] + least[NEXT[state]]
    costs = [min(own.values()) for own in options]
    edits = sum(min(e for e, c in own.items() if c == cost) << 2 * state
                for state, (own, cost) in enumerate(zip(options, costs)))
    return tuple(c - min(costs) for c in costs), edits


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Backwards: add the best edits of each turn."""
    now, rest = (), AT_END
    for rows in batches:
        edits = []
        for conv, role, fault in zip(*(rows.column(c).to_pylist() for c in ("conv", "role", "fault"))):
            if now != (conv,):
                now, rest = (conv,), AT_END
            rest, best = _before(rest, role[:1], fault)
            edits.append(best)
        yield rows.append_column("edits", pa.array(edits, pa.int32()))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forwards: follow the edits, and add the inserted turns."""
    now, state = (), START
    names = ["conv", "turn", "was", "fault", "edit", "role", "text"]
    schema = None

    def insert() -> None:
        nonlocal state
        state = NEXT[state]
        out.append((now[0], None, None, None, "I", ROLE[state], ""))

    def close() -> None:
        while state in (SYSTEM, USER):
            insert()

    out: list[tuple] = []
    for rows in batches:
        schema = pa.schema([rows.schema.field("conv"), rows.schema.field("turn"), ("was", pa.string()),
                            ("fault", pa.int32()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
        columns = [rows.column(c).to_pylist() for c in ("conv", "turn", "role", "text", "fault", "edits")]
        for conv, turn, role, text, fault, edits in zip(*columns):
            if now != (conv,):
                close()
                now, state = (conv,), START
            while (edit := edits >> 2 * state & 3) == INSERT:
                insert()
            new = role
            if edit == KEEP:
                state = OPENS[state, role[:1]]
            elif edit == REROLE:
                state = NEXT[state]
                new = ROLE[state]
            out.append((conv, turn, role, fault, EDITS[edit], new, text))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)] if out else
                              [pa.array([], f.type) for f in schema], names)
        out.clear()
    close()
    if out:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], names)


def repair_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Every turn with its edit, and the inserted turns: ``conv, turn, was, fault, edit, role, text``.

    Turns follow each other by ``turn_col``, nulls first, and where that is equal by
    role and text; the rows of a conversation lie together and in order within a
    partition.  ``edit`` is K (kept), R (given another role), D (deleted) or I
    (inserted); of equally cheap repairs the one whose edits come first in the
    alphabet is chosen.  ``was`` is the role before the repair.  ``fault`` is the
    first that holds of 1 (only white space), 2 (role and text occurred earlier in
    the conversation) and 3 (does not end in one of ``.!?``), else 0.  Roles count
    by their first letter.  A null role or text is empty, rows without a
    conversation id form one conversation, and other columns play no part.  An
    empty table gives an empty result.
    """
    trimmed = F.rtrim("text", F.lit(SPACE))
    ends_well = F.right(trimmed, F.lit(1)).isin(".", "!", "?")
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn")))
    rows = (turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
            .repartition("conv").withColumn("copy", copy)
            .withColumn("fault", F.when(trimmed == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
                        .when(~ends_well, TRUNCATED).otherwise(NO_FAULT)))
    kind = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    keys = ["turn", "role", "text", "copy"]
    planned = (rows.sortWithinPartitions("conv", *map(F.desc_nulls_last, keys))
               .mapInArrow(_plan, rows.withColumn("edits", F.lit(0)).schema))
    return (planned.sortWithinPartitions("conv", *map(F.asc_nulls_first, keys))
            .mapInArrow(_apply, f"conv {kind['conv']}, turn {kind['turn']}, was string, fault int, edit string, "
                                "role string, text string"))


class _Report:
    """What one conversation's repaired turns add up to, row by row."""

    def __init__(self, conv):
        self.conv, self.faults, self.illegal, self.cost, self.audit = conv, [0] * 4, 0, 0, []
        self.first = self.last = self.before = None
        self.turns, self.parts, self.digest = 0, 0, hashlib.sha256()

    def add(self, turn, was: str | None, fault: int | None, edit: str, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += EDIT_COST[EDITS.index(edit)] + (CUT_OFF_COST if fault == TRUNCATED and edit != "D" else 0)
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.before is not None and self.before[:1] + was[:1] not in ("su", "ua", "au")
            self.before = was
            if turn is not None and turn != self.last:
                self.turns += 1
                self.first, self.last = turn if self.first is None else self.first, turn
        if edit != "D":
            self.digest.update(("\n" * bool(self.parts) + f"{role}:{text}").encode())
            self.parts += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults[1:], self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for every conversation of :func:`repair_turns`, whose order of rows must be unchanged.

    ``conv, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``:
    turn numbers missing between the first and the last, turns by fault, pairs of
    neighbouring turns whose roles do not follow each other, cost and initials of
    the edits, and a digest of the repaired turns as ``role:text`` lines.
    """
    kind = repaired.schema["conv"].dataType.simpleString()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, schema = None, None
        for rows in batches:
            done = []
            schema = pa.schema([rows.schema.field("conv"), *[(n, pa.int64()) for n in names],
                                ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for conv, *turn in zip(*(c.to_pylist() for c in rows.columns)):
                if now is None or now.conv != conv:
                    done += [now.row()] if now else []
                    now = _Report(conv)
                now.add(*turn)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, now.row()))], schema)

    return repaired.mapInArrow(report, f"conv {kind}, " + ", ".join(f"{n} bigint" for n in names)
                               + ", audit string, repaired_sha256 string")
