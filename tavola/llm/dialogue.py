"""Repairing the structure of conversations at the least cost.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word.  It has no blank or repeated turns.
Any other is repaired by edits, each of which costs something: turns are kept (K),
given the other role (R), deleted (D) or, with empty text, inserted (I).

What the rest of a conversation costs depends only on what must come next, so it is a
vector of one cost for each of four states.  Its entries differ by little, so few
vectors exist once their least entry is taken off.  For each of these and every
block of turns a table says which vector precedes the block (the method of
the Four Russians).  Conversations are read backward, a block at a time, with one
look into the table each.  Then they are read forward, and each block is expanded
to find its edits.

Turns stream past in both directions, so memory doesn't depend on how long a
conversation is.  Spark turns their order round in between.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4  # turns
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
ROLES = "sua"  # initials of system, user and assistant
NAMES = {"u": "user", "a": "assistant"}
FAULTS = ["blank", "duplicate", "truncated"]

# What was said before: nothing, the system turn, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
ENDS = (0, 2 * INSERT, INSERT, 0)  # cost of what is missing at the end

# A turn is a number: 0 for none (blocks are filled up with these), 1 if it must be deleted,
# otherwise 2 and more by role, others last, and by whether it breaks off.
NONE, USELESS = 0, 1
SYMBOLS = 2 + 2 * (len(ROLES) + 1)


def _symbol(role: str | None, fault: str | None) -> int:
    if fault in ("blank", "duplicate"):
        return USELESS
    found = ROLES.find((role or " ")[0])
    return 2 + 2 * (found if found >= 0 else len(ROLES)) + (fault == "truncated")


def _edits(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the edit, its cost and the state after it."""
    yield "D", DELETE, state
    if symbol == USELESS:
        return
    role, broken = (symbol - 2) // 2, UNFINISHED * ((symbol - 2) % 2)
    for initial, then in FOLLOWS[state].items():
        if role < len(ROLES) and initial == ROLES[role]:
            yield "K", broken, then
        elif initial in NAMES:
            yield "R", REROLE + broken, then


def _inserted(state: int) -> int:
    """The state after the one turn that can be inserted."""
    return ASSISTANT if state == USER else USER


def _before(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Costs of a turn and all after it, given those of all after it."""
    if symbol == NONE:
        return costs
    found = [min(cost + costs[then] for _, cost, then in _edits(state, symbol)) for state in range(4)]
    for _ in range(2):  # at most two insertions in a row are of use
        found = [min(cost, INSERT + found[_inserted(state)]) for state, cost in enumerate(found)]
    return tuple(found)


@functools.cache
def tables() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All cost vectors without their least entry, and for each and every block the vector before it."""
    vectors, numbers, steps = [ENDS], {ENDS: 0}, []
    for vector in vectors:  # grows as new ones are found
        row = []
        for symbol in range(SYMBOLS):
            costs = _before(vector, symbol)
            least = min(costs)
            rest = tuple(c - least for c in costs)
            if rest not in numbers:
                numbers[rest] = len(vectors)
                vectors.append(rest)
            row.append(numbers[rest])
        steps.append(row)
    step, before = np.array(steps), np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):  # the last turn of a block is its lowest digit
        before = step[before].swapaxes(1, 2).reshape(len(vectors), -1)
    return vectors, before


@functools.lru_cache(100_000)
def expand(ahead: int, block: tuple[int, ...], state: int) -> tuple[tuple[str, ...], int]:
    """Cheapest edits for each turn of a block, insertions before it included, and the state after them.

    ``ahead`` is the vector of what follows.  Of equally cheap edits the first in the
    alphabet is taken, at every turn anew, so all edits together come first as well.
    """
    costs = [tables()[0][ahead]]
    for symbol in reversed(block):
        costs.append(_before(costs[-1], symbol))
    found = []
    for symbol, here, after in zip(block, costs[:0:-1], costs[-2::-1]):
        edits = ""
        while True:
            ways = [(edit, then) for edit, cost, then in _edits(state, symbol) if cost + after[then] == here[state]]
            if INSERT + here[_inserted(state)] == here[state]:
                ways.append(("I", _inserted(state)))
            edit, state = min(ways)
            edits += edit
            if edit != "I":
                break
        found.append(edits)
    return tuple(found), state


def with_faults(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """``turns`` with ``fault``: the first of blank, duplicate and truncated that applies, or null.

    A turn is a duplicate if the same role said the same earlier in the conversation,
    and truncated if its last character but white space ends no sentence.  Null
    texts are blank.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    earlier = Window.partitionBy(conversation, role, text).orderBy(F.col(order).asc_nulls_first())
    return turns.withColumn("fault", F.when(~body.rlike(r"[^\x20\x09-\x0D]"), "blank")
                            .when(F.row_number().over(earlier) > 1, "duplicate")
                            .when(~body.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def _runs(values: list) -> Iterator[tuple[object, int, int]]:
    at = 0
    for value, group in itertools.groupby(values):
        size = sum(1 for _ in group)
        yield value, at, at + size
        at += size


def _read_backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``later``, how many turns follow a turn, and ``ahead``, the vector of all after its block.

    Blocks are counted from the end of a conversation.
    """
    _, before = tables()
    current, ahead, block, count = object(), 0, 0, 0
    for batch in batches:
        later, vectors = [], []
        symbols = [_symbol(*pair) for pair in zip(batch["role"].to_pylist(), batch["fault"].to_pylist())]
        for conversation, start, end in _runs(batch["conversation"].to_pylist()):
            if conversation != current:
                current, ahead, block, count = conversation, 0, 0, 0
            for symbol in symbols[start:end]:
                later.append(count)
                vectors.append(ahead)
                block += symbol * SYMBOLS ** (count % BLOCK)
                count += 1
                if count % BLOCK == 0:
                    ahead, block = int(before[ahead, block]), 0
        yield batch.append_column("later", pa.array(later, pa.int64())).append_column("ahead", pa.array(vectors, pa.int32()))


def _read_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each turn, in order; insertions at the end come with a row of their own."""
    names = ["conversation", "turn", "role", "text", "fault", "edit", "new_role"]
    current, state = None, NOTHING
    held: list[tuple] = []  # turns of a block that is not yet whole
    rows: list[tuple] = []

    def insert() -> None:
        nonlocal state
        state = _inserted(state)
        rows.append((current, None, None, "", None, "I", NAMES["a" if state == ASSISTANT else "u"]))

    def finish() -> None:
        while ENDS[state]:
            insert()

    def batch_of(kind: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [()] * len(names)
        types = [kind.field(n).type for n in names[:5]] + [pa.string()] * 2
        result = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        rows.clear()
        return result

    kind = None
    for batch in batches:
        kind = batch.schema
        for conversation, turn, role, text, fault, later, ahead in zip(*[batch[n].to_pylist() for n in [*names[:5], "later", "ahead"]]):
            if conversation != current:
                finish()
                current, state = conversation, NOTHING
            held.append((turn, role, text, fault))
            if later % BLOCK:
                continue
            edits, then = expand(ahead, tuple([_symbol(h[1], h[3]) for h in held]), state)
            for (turn, role, text, fault), steps in zip(held, edits):
                for step in steps:
                    if step == "I":
                        insert()
                    elif step == "D":
                        rows.append((current, turn, role, text, fault, "D", None))
                    else:
                        initial = ROLES[(_symbol(role, fault) - 2) // 2] if step == "K" else "a" if state == USER else "u"
                        state = FOLLOWS[state][initial]
                        rows.append((current, turn, role, text, fault, step, role if step == "K" else NAMES[initial]))
            held.clear()
        yield batch_of(kind)
    if kind is not None:
        finish()
        yield batch_of(kind)


def repair(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that mend each conversation at the least cost, in order within each partition.

    One row for each turn, and one for each inserted turn: ``conversation``, ``turn`` (the value of ``order``),
    ``role``, ``text`` and ``fault`` of the turn, ``edit`` (K, R, D or I) and ``new_role``, null for deleted turns.
    Turns count in the order of ``order``, nulls first, then of role and text.  Roles go by their first letter; null
    and other roles fit nowhere.  Other columns are left out.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(order).alias("turn"), F.col(role).alias("role"),
                        F.col(text).alias("text")).repartition("conversation")
    rows = with_faults(rows, "conversation")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    given = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    # Of equal turns the first one isn't a duplicate.
    last_first = [k.desc_nulls_last() for k in (F.col("turn"), F.col("role"), F.col("text"), F.col("fault").eqNullSafe("duplicate"))]
    backward = (rows.sortWithinPartitions("conversation", *last_first)
                .mapInArrow(_read_backward, f"{given}, later long, ahead int"))
    return (backward.sortWithinPartitions("conversation", F.desc("later"))
            .mapInArrow(_read_forward, f"{given}, edit string, new_role string"))


class Summary:
    """What is known of a conversation as its edits stream past."""

    def __init__(self, conversation: object) -> None:
        self.conversation = conversation
        self.first = self.last = None
        self.turns, self.faults = 0, dict.fromkeys(FAULTS, 0)
        self.before, self.illegal, self.cost = "", 0, 0
        self.edits: list[str] = []
        self.text, self.lines = hashlib.sha256(), 0

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edit: str, new_role: str | None) -> None:
        self.edits.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            initial = (role or " ")[0]
            self.illegal += bool(self.before) and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            self.cost += UNFINISHED * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.text.update(f"{chr(10) if self.lines else ''}{new_role}:{text or ''}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.text.hexdigest())


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conversation", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    found: Summary | None = None
    done: list[tuple] = []

    def batch_of(kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*done)) if done else [()] * len(names)
        types = [kind] + [pa.int64()] * 6 + [pa.string()] * 2
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    kind = None
    for batch in batches:
        kind = batch.schema.field("conversation").type
        for conversation, *turn in zip(*[c.to_pylist() for c in batch.columns]):
            if found is None or conversation != found.conversation:
                if found:
                    done.append(found.row())
                found = Summary(conversation)
            found.add(*turn)
        yield batch_of(kind)
    if found:
        done.append(found.row())
        yield batch_of(kind)


def repair_report(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row per conversation: missing turn numbers, faults, the repair's cost and edits, and a digest of the result."""
    edits = repair(turns, conversation, order, role, text)
    kind = edits.schema["conversation"].dataType.simpleString()
    return edits.mapInArrow(
        _summarise, f"conversation {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                    "cost long, audit string, repaired_sha256 string").withColumnRenamed("conversation", conversation)
