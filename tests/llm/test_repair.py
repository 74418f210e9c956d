"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from cadenza.llm import repair
from cadenza.llm.repair import cheapest_repair, repair_report

LEGAL = re.compile(r"(s?(ua)+)?")
FULL = {"u": "user", "a": "assistant"}


def faults_of(rows):
    seen, faults = set(), []
    for role, text in rows:
        inked = text.strip("\x20\x09\x0a\x0b\x0c\x0d")
        faults.append("b" if not inked else "d" if (role, text) in seen else "." if inked[-1] in ".!?" else "t")
        seen.add((role, text))
    return faults


def plain_repair(rows):
    """Every edit of every turn, cheapest first, then ASCII-least: no states, only the rule itself."""
    faults = faults_of(rows)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and LEGAL.fullmatch(roles):
            return cost, audit, "\n".join(lines)
        if (at, roles) in done or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        done.add((at, roles))
        if len(roles) < len(rows) + 3:
            for r in "ua":
                heapq.heappush(heap, (cost + 5, audit + "I", at, roles + r, lines + (FULL[r] + ":",)))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, lines))
            if faults[at] in ".t":
                cost += 5 * (faults[at] == "t")
                heapq.heappush(heap, (cost, audit + "K", at + 1, roles + (role[:1] or " "), lines + (f"{role}:{text}",)))
                for r in "ua":
                    heapq.heappush(heap, (cost + 1, audit + "R", at + 1, roles + r, lines + (f"{FULL[r]}:{text}",)))


def made_conversation(rng):  # made-up turns with faults
    n = rng.randint(1, 8)
    roles = rng.choices(["system", "user", "assistant", "tool", ""], [1, 4, 4, 1, 1], k=n)
    return [(r, rng.choice(["Yes.", "No!", "Why? \n", "and then", " ", "", "Ok. x", f"Reply {rng.random()}."])) for r in roles]


@pytest.mark.parametrize("segment", [1024, 2])
def test_report_matches_plain_search(spark, monkeypatch, segment):
    monkeypatch.setattr(repair, "SEGMENT", segment)
    rng = random.Random(11)
    convs = {c: made_conversation(rng) for c in range(150)}
    turns = [(c, 2 * t, role, text) for c, rows in convs.items() for t, (role, text) in enumerate(rows)]
    rng.shuffle(turns)
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert got.keys() == convs.keys()
    for c, rows in convs.items():
        cost, audit, text = plain_repair(rows)
        r, faults = got[c], faults_of(rows)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), (rows, text)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in "bdt")
        assert r.gaps == len(rows) - 1
        assert r.illegal == sum((a[0][:1] or " ") + (b[0][:1] or " ") not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_long_conversation_is_searched_quickly():
    rng = random.Random(2)
    turns = [rng.choice("ssuuaax") + rng.choice("bdt....") for _ in range(1024)]
    cost, audit = cheapest_repair(turns, 0, (0, 3))
    assert len(audit) - audit.count("I") == 1024 and cost > 0


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, extra int"
    rows = [(None, None, None, None, 1), (1, None, "user", "Hi.", 1), (1, None, "user", "Hi.", 2), (1, 3, "assistant", "a" * 500_000 + ".", 1)]
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in repair_report(spark.createDataFrame(rows, schema)).collect()}
    assert got == {None: (0, 1, 0, 2, "D"), 1: (0, 0, 1, 2, "KDK")}
    assert repair_report(spark.createDataFrame([], schema)).count() == 0
