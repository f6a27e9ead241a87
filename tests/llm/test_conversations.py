"""Repairs of conversations against a search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import groupby

from claimfeatures.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
BLANKS = " \t\n\x0b\f\r"


def faults(rows):
    """First fault of each (role, text), in order."""
    seen, out = set(), []
    for role, text in rows:
        end = text.rstrip(BLANKS)
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """The first of the cheapest lists of edits, by trying them in order of cost."""
    found, queue, done = faults(rows), [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, speakers, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", speakers):
            return cost, audit, "\n".join(lines)
        if (at, speakers[-1:]) in done or not re.fullmatch("s?(ua)*u?", speakers):
            continue
        done.add((at, speakers[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, speakers + role[0], (*lines, f"{role}:")))
        if at < len(rows):
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, speakers, lines))
            if found[at] in ("", "truncated"):
                role, text = rows[at]
                more = cost + (found[at] == "truncated")
                heapq.heappush(queue, (more, audit + "K", at + 1, speakers + (role[:1] or "-"), (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (more + 2, audit + "R", at + 1, speakers + other[0], (*lines, f"{other}:{text}")))


def test_repairs_are_the_cheapest(spark):
    draw, rows = random.Random(2), []
    for key in range(300):
        weights = draw.choice([(1, 9, 9, 1), (1, 1, 1, 1), (9, 1, 1, 0)])
        for turn in range(draw.randint(1, 9)):
            role = draw.choices(["system", "user", "assistant", draw.choice(["tool", "", None])], weights)[0]
            text = draw.choice(["Yes.", "No!", "", None, f"What is {turn}?", f"Half a {turn}", f"Line {turn}. \n", "é"])
            number = None if turn == 0 and key % 9 == 0 else turn + draw.choice([0, 0, 0, 100 * turn])
            rows += [(key, number, role, text, "x")] * draw.choice([1, 1, 1, 1, 2])
    gone = spark.createDataFrame([(1,), (1000,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in C.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), gone).collect()}
    assert set(found) == {*range(300), 1000, None}
    for key, group in groupby(rows, lambda r: r[0]):
        group = list(group)
        order = [(" " if r is None else r, " " if t is None else t) for _, _, r, t, _ in sorted(group, key=lambda r: -1 if r[1] is None else r[1])]
        counts = defaultdict(int)
        for fault in faults(order):
            counts[fault] += 1
        numbers = {r[1] for r in group} - {None}
        speakers = [r[:1] for r, _ in order]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:]))
        cost, audit, text = cheapest(order)
        r = found[key]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (r.blank, r.duplicate, r.truncated, r.illegal) == (counts["blank"], counts["duplicate"], counts["truncated"], illegal)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), order
    for key in (1000, None):
        assert tuple(found[key])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_long_runs(spark):
    """A conversation longer than one record batch, with long runs of one speaker."""
    rows = [(7, i, "user" if i < 20_000 else "assistant", f"Turn {i}.", "x") for i in range(40_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    report = C.repair_report(table).first()
    # Every other turn changes its role.
    assert (report.gaps, report.illegal, report.cost) == (0, 39_998, 40_000)
    edits = C.find_edits(table)
    repaired = C.repaired_turns(table, edits).orderBy("turn").collect()
    assert [r.turn for r in repaired] == list(range(len(repaired)))
    assert all(r.role == ("user", "assistant")[i % 2] for i, r in enumerate(repaired))
    assert [r.text for r in repaired if r.edit != "I"] == [f"Turn {i}." for i in range(40_000)]


def test_no_conversations(spark):
    assert C.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
