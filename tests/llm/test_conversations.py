"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random

import pytest

from lakeshore.llm import conversations

FOLLOW = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def _cheapest(turns):
    """Cost and letters of the cheapest repair, the smallest letters first, by best-first search."""
    seen, faults = set(), []
    for _, role, text in turns:
        words, kind = (text or "").strip(" \t\n\v\f\r"), (role or "", text or "")
        faults.append("blank" if not words else "duplicate" if kind in seen else None if words[-1] in ".!?" else "truncated")
        seen.add(kind)
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, state = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return cost, letters, faults
        if (at, state) in done:
            continue
        done.add((at, state))
        fitting = "a" if state == "u" else "u"
        steps = [(5, "I", at, fitting)]
        if at < len(turns):
            steps.append((2, "D", at + 1, state))
            if faults[at] in (None, "truncated"):
                extra, first = 5 if faults[at] else 0, (turns[at][1] or "")[:1]
                steps.append((extra + 1, "R", at + 1, fitting))
                if first in FOLLOW[state]:
                    steps.append((extra, "K", at + 1, first))
        for more, letter, place, after in steps:
            heapq.heappush(heap, (cost + more, letters + letter, place, after))


def _made_up(rng, length):
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Fine. \t"] + [f"Turn {i}." for i in range(length * 3)]
    return [(i // 2 if rng.random() < 0.1 else i, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             rng.choice(texts)) for i in range(length)]


def _order(turn):
    return turn[0] is not None, turn[0] or 0, turn[1] or "", turn[2] or ""


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(8)
    talks = {key: _made_up(rng, length) for key, length in enumerate([*range(1, 40), 700, 2500])}
    talks[100] = [(None, "user", "Hi."), (None, None, None), (0, "assistant", "Hello.")]
    talks[101] = [(0, "system", "Be kind.")]
    talks[None] = [(0, "user", "Hi."), (1, "user", "Hi.")]
    rows = [(key, *turn) for key, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    edits = conversations.repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    found = {}
    for row in edits.orderBy("conv_id", "step").collect():
        found.setdefault(row.conv_id, []).append(row)
    assert set(found) == set(talks)
    for key, turns in talks.items():
        cost, letters, faults = _cheapest(sorted(turns, key=_order))
        own = found[key]
        assert (sum(r.cost for r in own), "".join(r.edit for r in own)) == (cost, letters)
        assert [r.fault for r in own if r.edit != "I"] == faults
        roles = "".join(r.new_role[0] for r in own if r.edit != "D")
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2) and (roles != "s")


@pytest.mark.parametrize("turns", [0, 1, 2, 3, 100, 4097])
def test_few_costs_are_held_at_once(turns):
    points = conversations.Checkpoints()
    talk = [("u" if i % 3 else "a", None) for i in range(turns)]
    for turn in reversed(talk):
        points.back(turn)
    assert len(points.costs) <= 3 * turns ** 0.5 + 3 and points.step <= turns ** 0.5 + 1
    assert sum(done is not None for done, *_ in conversations.cheapest_edits(points, iter(talk))) == turns


def test_no_conversations(spark):
    assert conversations.repair(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
