"""Cheapest repair of conversations whose turns are damaged or out of order.

A sound conversation has an optional system turn, then user and assistant in
turns: ``(s?(ua)+)?`` by the initials of the roles. Turns may be kept, given
another role, deleted, or inserted, each at its cost.

The repairs are the parses of a grammar in Chomsky normal form. Its symbols are
the steps ``pq`` from what was said last (``p``) to what was said last some turns
later (``q``), with the rules ``pq -> pr rq``. A chart holds for each span of turns
and each symbol the cheapest edits, first in the alphabet where several cost the
same; insertions, which take no turn, are closed over beforehand. Spans are
combined by length, from single turns to the whole. A long conversation is cut
into stretches, whose cells are combined in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
STRETCH = 10        # turns parsed in one chart
# What may follow what was said last: nothing yet, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
        (ASSISTANT, "u"): USER}
SOUND_ENDS = (NOTHING, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
SPACE = b" \t\n\v\f\r"
ROWS_PER_BATCH = 1000

Cell = tuple[tuple[int, int, int, str], ...]      # from, to, cost, edits


def _cell(steps) -> Cell:
    """The best edits for each pair of ends."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for p, q, cost, edits in steps:
        if (p, q) not in best or (cost, edits) < best[p, q]:
            best[p, q] = cost, edits
    return tuple((p, q, *best[p, q]) for p, q in sorted(best))


@lru_cache(200_000)
def join_cells(*cells: Cell) -> Cell:
    """The cell of a span from the cells of its two parts, given as (left, right) for each split."""
    return _cell((p, q, x + y, a + b) for left, right in zip(cells[::2], cells[1::2])
                 for p, r, x, a in left for s, q, y, b in right if r == s)


def _insertions() -> Cell:
    """The cell of no turns: nothing, or any insertions."""
    none = tuple((p, p, 0, "") for p in range(4))
    one = tuple((p, q, INSERT, "I") for (p, role), q in NEXT.items() if role in ROLES)
    closed = _cell(none + one)
    while (more := join_cells(closed, closed)) != closed:
        closed = more
    return closed


INSERTIONS = _insertions()


@lru_cache(1000)
def turn_cell(initial: str, fault: str) -> Cell:
    """What may become of a single turn, with insertions around it."""
    steps = [(p, p, DELETE, "D") for p in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        steps += [(p, q, KEEP + extra, "K") for (p, role), q in NEXT.items() if role == initial]
        steps += [(p, q, REROLE + extra, "R") for (p, role), q in NEXT.items() if role in ROLES]
    return join_cells(join_cells(INSERTIONS, _cell(steps)), INSERTIONS)


@lru_cache(100_000)
def parse(turns: tuple[tuple[str, str], ...]) -> Cell:
    """Fill the chart over some turns, given by initial and fault; return the cell of all of them."""
    chart = {(i, i + 1): turn_cell(*turn) for i, turn in enumerate(turns)}
    for size in range(2, len(turns) + 1):
        for i in range(len(turns) - size + 1):
            j = i + size
            chart[i, j] = join_cells(*(chart[part] for k in range(i + 1, j) for part in ((i, k), (k, j))))
    return chart[0, len(turns)]


class Repair:
    """The repair of one conversation, given turn by turn.

    Edits are applied as soon as all ways to go on agree on them, so texts are
    not held for longer than that.
    """

    def __init__(self):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.cost, self.audit = 0, []
        self._seen, self._last = set(), None
        self._turns: list[tuple[str, str]] = []       # not parsed yet
        self._texts: list[tuple[str, str]] = []       # not edited yet
        self._done: Cell = ((NOTHING, NOTHING, 0, ""),)
        self._said = NOTHING

    def fault(self, role: str, text: str) -> str:
        """The first fault of the next turn, or nothing."""
        words = text.encode().rstrip(SPACE)
        mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        seen = mark in self._seen
        self._seen.add(mark)
        if not words:
            return "blank"
        return "duplicate" if seen else "" if words[-1:] in (b".", b"!", b"?") else "truncated"

    def add(self, role: str, text: str) -> list[tuple[str, str]]:
        """Take the next turn; return repaired turns that are certain by now."""
        fault, initial = self.fault(role, text), role[:1]
        if fault:
            self.counts[fault] += 1
        if self._last is not None and self._last + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self._last = initial
        self._turns.append((initial if initial in ("s", "u", "a") else "", fault))
        self._texts.append((role, text))
        return self._advance() if len(self._turns) == STRETCH else []

    def _advance(self) -> list[tuple[str, str]]:
        if self._turns:
            self._done = join_cells(self._done, parse(tuple(self._turns)))
            self._turns = []
        # with the user answered before, a start afresh or after a system turn only costs more
        answered = min((cost for _, q, cost, _ in self._done if q == ASSISTANT), default=float("inf"))
        most = {NOTHING: answered + DELETE, SYSTEM: answered}
        self._done = tuple(step for step in self._done if step[2] <= most.get(step[1], float("inf")))
        sure = commonprefix([edits for *_, edits in self._done])
        self._done = tuple((p, q, cost, edits[len(sure):]) for p, q, cost, edits in self._done)
        return self._apply(sure)

    def _apply(self, edits: str) -> list[tuple[str, str]]:
        self.audit.append(edits)
        turns, at = [], 0
        for edit in edits:
            role = text = ""
            if edit != "I":
                role, text = self._texts[at]
                at += 1
            if edit == "D":
                continue
            initial = role[:1] if edit == "K" else "a" if self._said == USER else "u"
            self._said = NEXT[self._said, initial]
            turns.append((role if edit == "K" else ROLES[initial], text))
        del self._texts[:at]
        return turns

    def end(self) -> list[tuple[str, str]]:
        """Settle the rest after the last turn; return its repaired turns."""
        turns = self._advance()
        self.cost, rest = min((cost, edits) for _, q, cost, edits in self._done if q in SOUND_ENDS)
        return turns + self._apply(rest)


def _repairs(batches) -> Iterator[tuple]:
    """Repair conversations from sorted batches of ``conv_id, turn, role, text``.

    Yields the id, the repair, some repaired turns, the turn's number and whether it was the last.
    """
    last = repair = None
    for batch in batches:
        for conv, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or conv != last:
                if repair is not None:
                    yield last, repair, repair.end(), None, True
                last, repair = conv, Repair()
            yield conv, repair, repair.add(role or "", text or ""), turn, False
    if repair is not None:
        yield last, repair, repair.end(), None, True


def _run(turns: DataFrame, rows_of, schema: str) -> DataFrame:
    """Run ``rows_of`` over the repairs of all conversations, each in the order of its turns."""
    first = ["conv_id", "turn", "role", "text"]
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        rows = []
        for row in rows_of(_repairs(batches)):
            rows.append(row)
            if len(rows) == ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, arrow)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, arrow)

    ordered = turns.select(*first).repartition("conv_id").sortWithinPartitions(*first)
    return ordered.mapInArrow(run, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, place, role, text``: the repaired conversations, turn by turn from place 0.

    See ``repair_reports`` for the rules and for odd rows.
    """
    def rows_of(repairs):
        place = 0
        for conv, _, repaired, _, ended in repairs:
            for role, text in repaired:
                yield {"conv_id": conv, "place": place, "role": role, "text": text}
                place += 1
            place = 0 if ended else place

    return _run(turns, rows_of, "conv_id long, place long, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """Return what is wrong with each conversation, and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``, taken in the order of ``turn``
    (nulls first; role and text decide ties). A turn has at most one fault:

    * ``blank``: no word. It must be deleted.
    * ``duplicate``: an earlier turn has the same role and text. It must be deleted.
    * ``truncated``: the last word does not end in ``.``, ``!`` or ``?``. Unless deleted it costs 5.

    ``gaps`` counts the numbers that are missing between the first and the last turn,
    ``illegal`` the turns that may not follow the one before. ``cost`` is that of the
    repair: 1 for another role, 2 for a deletion, 5 for an empty turn inserted.
    ``audit`` has an initial for each edit in order (Keep, Rerole, Delete, Insert);
    of the cheapest repairs the first in the alphabet is taken. ``repaired_sha256``
    is the hash of the repaired turns as lines ``role:text``.

    Null roles and texts count as empty. Turns with a null ``conv_id`` are one
    conversation. One task reads a conversation as a stream and keeps a mark and
    a letter for each of its turns, but not the texts.
    """
    def rows_of(repairs):
        digest, numbers, lines = hashlib.sha256(), [], 0
        for conv, repair, repaired, turn, ended in repairs:
            for role, text in repaired:
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
            if ended:
                gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
                yield {"conv_id": conv, "gaps": gaps, **repair.counts, "cost": repair.cost,
                       "audit": "".join(repair.audit), "repaired_sha256": digest.hexdigest()}
                digest, numbers, lines = hashlib.sha256(), [], 0
            elif turn is not None and (not numbers or turn != numbers[1]):
                numbers = [numbers[0], turn, numbers[2] + 1] if numbers else [turn, turn, 1]

    return _run(turns, rows_of, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                "illegal long, cost long, audit string, repaired_sha256 string")
