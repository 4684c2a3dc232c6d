"""Conversation repair against a search over all edits, on made-up chat turns."""

import hashlib
import heapq
import random

import pytest

from studyloom.llm import turn_repair
from studyloom.llm.turn_repair import Repair

TURNS = "conv_id long, turn long, role string, text string, cost string"


def plain_repair(turns):
    """The cheapest edits by trying them in order of cost, and the turns they leave."""
    faults, seen = [], set()
    for role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, said, left = heapq.heappop(heap)
        if (at, said) in done:
            continue
        done.add((at, said))
        if at == len(turns) and said in ("", "a"):
            return cost, edits, [*left]

        def follow(price, edit, step, role, text):
            if role[:1] in {"": "su", "s": "u", "u": "a", "a": "u"}[said] and role[:1]:
                heapq.heappush(heap, (cost + price, edits + edit, at + step, role[0], (*left, (role, text))))

        follow(5, "I", 0, "user", "")
        follow(5, "I", 0, "assistant", "")
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, said, left))
            if faults[at] in ("", "truncated"):
                extra = 5 if faults[at] else 0
                follow(extra, "K", 1, role, text)
                follow(1 + extra, "R", 1, "user", text)
                follow(1 + extra, "R", 1, "assistant", text)


def run(turns):
    repair, left = Repair(), []
    for role, text in turns:
        left += repair.add(role, text)
    left += repair.end()
    return repair.cost, "".join(repair.audit), left


@pytest.mark.parametrize("seed", range(6))
def test_repairs_are_the_cheapest_of_all(seed):
    pick = random.Random(seed)
    for _ in range(80):
        turns = [(pick.choice(["system", "user", "assistant", "user", "assistant", " ", "tool", ""]),
                  pick.choice(["One.", "Two!", "Three?", "cut off", "", " \t", f"Text {pick.random()}."]))
                 for _ in range(pick.choice([0, 1, 2, 3, 5, 9, 24, 45]))]
        assert run(turns) == plain_repair(turns), turns


def test_long_conversations_are_repaired_as_they_come():
    turns = [(("user", "assistant")[i % 2], f"Line {i}.") for i in range(5000)]
    repair = Repair()
    done = sum(len(repair.add(*turn)) for turn in turns)
    assert done > 4900 and len(repair._texts) < 100
    assert done + len(repair.end()) == 5000 and (repair.cost, set("".join(repair.audit))) == (0, {"K"})


def test_reports_of_odd_rows(spark):
    rows = [(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Yes?", "x"), (1, 4, "user", "More", "x"),
            (2, None, None, None, "x"), (3, 2, "user", "Same.", None), (3, 2, "user", "Same.", None),
            (None, 1, "assistant", "Lost.", "x"), (4, None, "system", "Be brief.", "x"), (4, 7, "user", "Go " * 50_000 + ".", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r for r in turn_repair.repair_reports(turns).collect()}
    one = found[1]
    assert (one.gaps, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 0, 2, "KKD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes?").hexdigest()
    assert (found[2].blank, found[2].gaps, found[2].audit) == (1, 0, "D")
    assert found[2].repaired_sha256 == hashlib.sha256().hexdigest()
    assert (found[3].duplicate, found[3].illegal, found[3].audit) == (1, 1, "DD")
    assert found[None].audit == "D" and found[4].audit == "RR" and found[4].gaps == 0
    assert turn_repair.repair_reports(turns.limit(0)).count() == 0
    kept = turn_repair.repaired_turns(turns).where("conv_id = 1").orderBy("place").collect()
    assert [(r.place, r.role, r.text) for r in kept] == [(0, "user", "Hi."), (1, "assistant", "Yes?")]
