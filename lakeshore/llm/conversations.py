"""Repair of chat transcripts at the least cost.

A well-formed conversation is empty, or has an optional system turn and then one or
more pairs of a user's and an assistant's turn. :func:`repair` finds the cheapest
edits that make every conversation well-formed.

The cheapest edits come from dynamic programming over a conversation's turns: the
cost of repairing the rest of it, for each state of the pattern. Going backward,
only every so many turns' costs are kept (about the square root of their number).
Going forward again, the costs between two of them are computed once more while the
edits are read off. So a task holds few turns at a time, however long a conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACE = " \t\n\x0b\f\r"
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: States of the pattern: nothing yet, after a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The user's or assistant's turn that may follow each state, and the state it leads to.
FITTING = (("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER))
NEVER = (float("inf"),) * 4
BATCH = 1024

Costs = tuple[float, ...]
Turn = tuple  # begins with the role's first letter and the fault


def _choices(state: int, turn: Turn, here: Costs, after: Costs) -> Iterator[tuple]:
    """What may be done at a turn, by letter: total cost, letter, new role, next state, own cost."""
    initial, fault = turn[:2]
    role, fitting = FITTING[state]
    yield DELETE + after[state], "D", None, state, DELETE
    yield INSERT + here[fitting], "I", role, fitting, INSERT
    if fault in (None, "truncated"):
        own = TRUNCATED if fault else 0
        if initial == role[0]:
            yield own + after[fitting], "K", None, fitting, own
        elif initial == "s" and state == START:
            yield own + after[SYSTEM], "K", None, SYSTEM, own
        yield own + REROLE + after[fitting], "R", role, fitting, own + REROLE


def _with_inserts(costs: Sequence[float]) -> Costs:
    """Costs when up to two turns may be inserted first; more never help."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[FITTING[state][1]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _before(turn: Turn, after: Costs) -> Costs:
    """Costs from a turn on, given those from the next turn on."""
    return _with_inserts([min(c[0] for c in _choices(state, turn, NEVER, after)) for state in range(4)])


END = _with_inserts([0, float("inf"), float("inf"), 0])


class Checkpoints:
    """Costs from every ``step``-th turn on, counted from the end; about the square root of all."""

    def __init__(self) -> None:
        self.turns, self.step, self.costs, self._last = 0, 1, [END], END

    def back(self, turn: Turn) -> None:
        """Go back by one turn."""
        self._last = _before(turn, self._last)
        self.turns += 1
        if self.turns % self.step == 0:
            self.costs.append(self._last)
            if len(self.costs) > 2 * self.step + 1:
                self.costs, self.step = self.costs[::2], self.step * 2


def cheapest_edits(points: Checkpoints, turns: Iterator[Turn]) -> Iterator[tuple]:
    """The cheapest edits in order: turn (None if inserted), letter, new role, cost.

    Among equally cheap repairs, the one whose letters come first in ASCII is taken.
    """
    left, state = points.turns, START
    while left:
        block = (left - 1) // points.step
        held = [next(turns) for _ in range(left - block * points.step)]
        costs = [points.costs[block]]
        for turn in reversed(held):
            costs.append(_before(turn, costs[-1]))
        for turn in held:
            here, after, letter = costs.pop(), costs[-1], "I"
            while letter == "I":
                _, letter, role, state, cost = next(
                    c for c in _choices(state, turn, here, after) if c[0] == here[state])
                yield None if letter == "I" else turn, letter, role, cost
        left = block * points.step
    while END[state]:
        role, state = FITTING[state]
        yield None, "I", role, INSERT


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
           ) -> DataFrame:
    """The cheapest edits of every conversation, one row per edit.

    Turns are taken in ``turn`` order, NULL first, ties by role and text. ``fault``
    is a turn's first fault: ``blank`` (only white space), ``duplicate`` (role and
    text came before) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). Roles
    are told by their first letter; a NULL role or text counts as empty.

    Keeping a turn (``K``) costs 0, a new role (``R``) 1, deleting (``D``) 2 and
    inserting an empty turn (``I``) 5. Blank and duplicate turns must go, and a
    truncated turn that stays costs 5 more.

    Returns ``key, step, turn, role, text, fault, edit, new_role, cost`` with ``step``
    counting a conversation's edits from 1. An inserted turn has a NULL ``turn``,
    ``role`` and ``text``, and ``new_role`` is NULL for deleted turns. A conversation's rows lie
    together in one partition, in order. Conversations without rows don't appear.
    """
    rows = turns.select(F.col(key).alias("_key"), F.col(turn).alias("_turn"), F.coalesce(role, F.lit("")).alias("_role"),
                        F.coalesce(text, F.lit("")).alias("_text")).repartition("_key")
    in_order = Window.partitionBy("_key").orderBy(F.col("_turn").asc_nulls_first(), "_role", "_text")
    alike = Window.partitionBy("_key", "_role", "_text").orderBy("_at")
    numbered = rows.withColumn("_at", F.row_number().over(in_order)).withColumn("_copy", F.row_number().over(alike))
    ending = F.right(F.rtrim("_text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(ending == "", "blank").when(F.col("_copy") > 1, "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated"))
    facts = [F.left("_role", F.lit(1)).alias("_initial"), fault.alias("_fault")]
    backward = F.struct(F.lit(False).alias("_forward"), (-F.col("_at")).alias("_place"), *facts,
                        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("_turn", "_role", "_text")])
    forward = F.struct(F.lit(True).alias("_forward"), F.col("_at").alias("_place"), *facts, "_turn", "_role", "_text")
    twice = numbered.select("_key", F.inline(F.array(backward, forward))).sortWithinPartitions(
        "_key", "_forward", "_place")

    types = {f.name: f.dataType for f in rows.schema}
    schema = T.StructType([T.StructField(*f) for f in (
        (key, types["_key"]), ("step", T.LongType()), (turn, types["_turn"]), (role, T.StringType()),
        (text, T.StringType()), ("fault", T.StringType()), ("edit", T.StringType()),
        ("new_role", T.StringType()), ("cost", T.LongType()))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        out: list[tuple] = []
        for conversation, own in groupby(read, itemgetter(0)):
            points = Checkpoints()
            for first in own:
                if first[1]:
                    break
                points.back(first[3:])
            for step, (done, letter, new_role, cost) in enumerate(
                    cheapest_edits(points, (row[3:] for row in chain([first], own))), 1):
                _, fault, at, old, said = done or (None,) * 5
                out.append((conversation, step, at, old, said, fault, letter, old if letter == "K" else new_role, cost))
                if len(out) == BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
                    out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    return twice.mapInArrow(run, schema)
