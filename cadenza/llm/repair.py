"""Repairing the structure of conversations with the fewest and cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns are kept, given another role, deleted or inserted. The cheapest edits are
found by depth-first branch-and-bound: an explicit stack of partial repairs, lower bounds for the
turns still to come, the best complete repair so far, and for each place and state the best
partial repair that led there.

Conversations are cut into segments of up to 1024 turns, which are searched apart, once for every
pair of a state before and a state after. The segments' repairs are then joined. So a very long
conversation is spread over many tasks; only its letters, never its texts, come together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.storage import stored

SEGMENT = 1024
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# States: 0 at the start, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
FITS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
NEEDED = (2, 2, 3, 2)  # the state after the turn that an insertion or a new role gives
COMPLETE = (0, 3)
LEGAL_PAIRS = ("su", "ua", "au")
BLANK, DUPLICATE, CUT, WHOLE = "bdt."
SPACE = r"\x20\x09-\x0D"
Repair = tuple[int, str]


def _moves(turn: str, state: int) -> list[tuple[str, int, int]]:
    """The edits that a turn allows in a state: letter, cost and next state."""
    role, fault = turn
    moves = [("D", DELETE, state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT else 0
        if state in FITS.get(role, ()):
            moves.append(("K", KEEP + extra, FITS[role][state]))
        moves.append(("R", REROLE + extra, NEEDED[state]))
    return moves


def _bounds(turns: list[str], end: int) -> list[list[float]]:
    """For each place and state, the least cost of everything up to the state `end`."""
    bounds = [[0.0 if s == end else float("inf") for s in range(4)]]
    for turn in [None, *reversed(turns)]:
        now = [min(c + bounds[-1][to] for _, c, to in _moves(turn, s)) for s in range(4)] if turn else bounds.pop()
        for _ in range(2):  # at most two insertions in a row can help
            now = [min(now[s], INSERT + now[NEEDED[s]]) for s in range(4)]
        bounds.append(now)
    return bounds[::-1]


def cheapest_repair(turns: list[str], start: int, ends: tuple[int, ...]) -> Repair | None:
    """The cost and the edits' initials of the cheapest repair between two states.

    A turn is the initial of its role and its fault. Equal costs go to the ASCII-least initials.
    """
    best = None
    for end in ends:
        bounds = _bounds(turns, end)
        reached: dict[tuple[int, int], Repair] = {}
        stack = [(0, "", 0, start)] if bounds[0][start] < float("inf") else []
        while stack:
            cost, audit, at, state = stack.pop()
            if best and (cost + bounds[at][state], audit) >= best:
                continue
            if reached.get((at, state), (float("inf"), "")) <= (cost, audit):
                continue
            reached[at, state] = (cost, audit)
            if at == len(turns) and state == end:
                best = (cost, audit)
                continue
            steps = [(cost + INSERT, audit + "I", at, NEEDED[state])]
            if at < len(turns):
                steps += [(cost + c, audit + letter, at + 1, to) for letter, c, to in _moves(turns[at], state)]
            steps = [s for s in steps if s[0] + bounds[s[2]][s[3]] < float("inf")]
            stack += sorted(steps, key=lambda s: (s[0] + bounds[s[2]][s[3]], s[1]), reverse=True)
    return best


def placed_turns(turns: DataFrame) -> DataFrame:
    """`conv_id`, `turn`, `role`, `text` and `at`, a number that rises with the order of turns.

    Turns without a number come first; turns of equal number are ordered by role and text. A null
    role or text counts as empty.
    """
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    ordered = dealt.sortWithinPartitions("conv_id", "turn", "role", F.substring("text", 1, 64), "text")
    return stored(ordered.withColumn("at", F.monotonically_increasing_id()), "placed-turns")


def with_faults(placed: DataFrame) -> DataFrame:
    """`conv_id`, `at`, and `mark`: the initial of the role and the first fault of each turn."""
    rows = placed.withColumn("digest", F.sha2("text", 256))
    # Stored, so that the join below has no grouping under it and a text repeated very often can be split.
    said = rows.groupBy(F.struct("conv_id", "role", "digest").alias("said")).agg(F.min("at").alias("first"), F.count("at").alias("n"))
    first = stored(said.where("n > 1"), "repeated-turns")
    same = [F.col(k).eqNullSafe(F.col("said")[k]) for k in ("conv_id", "role", "digest")]
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK)
        .when(F.col("at") > F.col("first"), DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), CUT)
        .otherwise(WHOLE)
    )
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    return rows.join(first, same, "left").select("conv_id", "at", F.concat(initial, fault).alias("mark"))


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """The rows of sorted batches, grouped by their first columns."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, group in groupby(rows, itemgetter(*range(keys))):
        yield key, list(group)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    @lru_cache(1 << 14)  # most conversations look like many others
    def repairs(marks: str) -> list[Repair | None]:
        turns = [marks[k : k + 2] for k in range(0, len(marks), 2)]
        return [cheapest_repair(turns, start, (end,)) for start in range(4) for end in range(4)]

    for part in _parts(_groups(batches, 2)):
        marks = ["".join(row[3] for row in rows) for _, rows in part]
        found = [repairs(m) for m in marks]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([key[0] for key, _ in part], pa.int64()),
                pa.array([rows[0][2] for _, rows in part], pa.int64()),
                pa.array(marks, pa.string()),
                pa.array([[r and r[0] for r in rs] for rs in found], pa.list_(pa.int64())),
                pa.array([[r and r[1] for r in rs] for rs in found], pa.list_(pa.string())),
            ],
            ["conv_id", "at", "marks", "costs", "audits"],
        )


def _parts(groups: Iterator, size: int = 1024) -> Iterator[list]:
    part = []
    for group in groups:
        part.append(group)
        if len(part) == size:
            yield part
            part = []
    if part:
        yield part


def _joined(segments: list[tuple]) -> Iterator[tuple]:
    """The repair of each segment of one conversation, so that all of them together are cheapest."""
    inf = float("inf")
    rest = [[0 if s in COMPLETE else inf for s in range(4)]]
    for *_, costs, _ in reversed(segments[1:]):
        rest.append([min(inf if costs[4 * s + e] is None else costs[4 * s + e] + rest[-1][e] for e in range(4)) for s in range(4)])
    state, before = 0, ""
    for conv_id, first, marks, costs, audits in segments:
        ahead = rest.pop()
        cost, audit, end = min((costs[4 * state + e] + ahead[e], audits[4 * state + e], e) for e in range(4) if audits[4 * state + e] is not None)
        ats, roles, at, now = [], [], first, state
        for letter in audit:
            ats.append(None if letter == "I" else at)
            if letter in "RI":
                now = NEEDED[now]
            elif letter == "K":
                now = FITS[marks[2 * (at - first)]][now]
            roles.append({2: "user", 3: "assistant"}[now] if letter in "RI" else None)
            at += letter != "I"
        initials = before + marks[::2]
        illegal = sum(initials[k : k + 2] not in LEGAL_PAIRS for k in range(len(initials) - 1))
        yield conv_id, first, marks, illegal, costs[4 * state + end], audit, ats, roles
        state, before = end, initials[-1]


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.string()))
    names = ["conv_id", "at", "marks", "illegal", "cost", "audit", "ats", "roles"]
    for part in _parts(row for _, segments in _groups(batches, 1) for row in _joined(segments)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def repaired_segments(placed: DataFrame) -> DataFrame:
    """One row per segment of a conversation with its faults (`marks`), `illegal` role pairs and edits."""
    marked = with_faults(placed).select("conv_id", F.floor(F.col("at") / SEGMENT).alias("segment"), "at", "mark")
    dealt = marked.repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", "at")
    found = dealt.mapInArrow(_search, "conv_id bigint, at bigint, marks string, costs array<bigint>, audits array<string>")
    whole = found.repartition("conv_id").sortWithinPartitions("conv_id", "at")
    schema = "conv_id bigint, at bigint, marks string, illegal bigint, cost bigint, audit string, ats array<bigint>, roles array<string>"
    return stored(whole.mapInArrow(_join, schema), "repaired-segments")


def edited_turns(placed: DataFrame, segments: DataFrame) -> DataFrame:
    """Every edit in order (`conv_id`, `segment`, `place`), with the repaired `role` and `text`.

    `edit` is Keep, Rerole, Delete or Insert; deleted turns keep their role and text here.
    """
    letters = F.split("audit", "(?!^)")
    edits = segments.where("audit <> ''").select("conv_id", F.col("at").alias("segment"), F.posexplode(F.arrays_zip(letters.alias("letter"), "ats", "roles")).alias("place", "e"))
    edits = edits.select("conv_id", "segment", "place", F.col("e.letter").alias("letter"), F.col("e.ats").alias("source"), F.col("e.roles").alias("given"))
    names = F.create_map(*(F.lit(w) for pair in (("K", "Keep"), ("R", "Rerole"), ("D", "Delete"), ("I", "Insert")) for w in pair))
    return edits.join(placed.select("at", "role", "text"), F.col("source") == F.col("at"), "left").select(
        "conv_id", "segment", "place", names[F.col("letter")].alias("edit"), F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, a line at a time."""

    def finished() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()))
        for conv_id, lines in groupby(rows, itemgetter(0)):
            digest, between = hashlib.sha256(), b""
            for _, line in lines:
                digest.update(between + line.encode())
                between = b"\n"
            yield conv_id, digest.hexdigest()

    for part in _parts(finished()):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), (pa.int64(), pa.string()))], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns`: its faults, the cheapest repair and a digest of the result.

    `gaps` counts the turn numbers missing between the least and the greatest; `blank`,
    `duplicate` and `truncated` the turns by their first fault; `illegal` the neighbours whose
    roles may not follow each other. `audit` has the initials of all edits, `repaired_sha256` is
    over the repaired lines `role:text`. Turns without a `conv_id` form one conversation.
    """
    placed = placed_turns(turns)
    segments = repaired_segments(placed)
    numbers = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps")
    )
    faults = F.regexp_replace("marks", "(?s).(.)", "$1")
    counts = {name: F.sum(F.length(faults) - F.length(F.replace(faults, F.lit(mark), F.lit("")))).alias(name) for name, mark in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", CUT))}
    repairs = segments.groupBy("conv_id").agg(
        *counts.values(), F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "audit"))), lambda s: s["audit"]), "").alias("audit"),
    )
    lines = edited_turns(placed, segments).where("edit <> 'Delete'").select("conv_id", "segment", "place", F.concat_ws(":", "role", "text").alias("line"))
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place").mapInArrow(_digests, "conv_id bigint, repaired_sha256 string")
    joined = repairs.join(numbers, repairs["conv_id"].eqNullSafe(numbers["conv_id"])).join(digests, repairs["conv_id"].eqNullSafe(digests["conv_id"]), "left")
    return joined.select(
        repairs["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
