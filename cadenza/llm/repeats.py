"""Removing long passages that occur earlier in the corpus, byte by byte.

A byte is repeated if it lies in a string of 100 bytes that also starts earlier: in a document with
a smaller id, or before in the same one. To find all of them, suffixes are sorted by induction:

1. Anchors are chosen by content: in every window of 100 bytes, the 40 bytes with the least hash.
   Equal windows have the same anchor, so only anchors that occur twice matter.
2. The suffixes that start at those anchors are sorted on disk by Spark, together with the few
   bytes before them, and the length that neighbours have in common is counted.
3. Suffixes that start one byte earlier are put in order from those, by the one byte in front, and
   their common lengths follow from those before. This is repeated up to the next anchor. Where
   at least 100 bytes are common, all but the first suffix are repeats.

No step holds a whole shard: a task reads its sorted suffixes one anchor after another. The windows
of anchors that very many documents share are grouped by Spark instead, so that no task gets them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.storage import stored, table
from cadenza.llm.words import BASE, mixed

WINDOW, ANCHOR = 100, 40
REACH = WINDOW - ANCHOR  # how far before its anchor a window can start
PIECE = 1 << 18
HOT = 50_000
BATCH = 50_000


class AnchorFinder:
    """`finder(text)` gives the anchors of a text: hash, place, first and last start of the windows of each."""

    def __init__(self):
        self.powers = np.cumprod(np.full(PIECE, BASE, np.uint64))
        self.inverse = np.cumprod(np.full(PIECE, pow(BASE, -1, 1 << 64), np.uint64))

    def __call__(self, text: np.ndarray) -> np.ndarray:
        found = [np.zeros((4, 0), np.int64)]
        for at in range(0, len(text) - WINDOW + 1, PIECE - WINDOW + 1):
            part = text[at : at + PIECE]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part + np.uint64(1)) * self.powers[: len(part)], out=sums[1:])
            hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * self.inverse[: len(part) - ANCHOR + 1])
            # The least hash of each window, from ever longer runs; the low bits hold the place, so the first one wins.
            places = np.uint64((1 << PIECE.bit_length()) - 1)
            low, run = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64), 1
            while run <= REACH:
                step = min(run, REACH + 1 - run)
                low = np.minimum(low[step:], low[:-step])
                run += step
            first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
            last = np.append(first[1:], len(low)) - 1
            place = (low[first] & places).astype(np.int64)
            found.append(np.array([hashes[place].view(np.int64), place + at, first + at, last + at]))
        return np.concatenate(found, axis=1)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for k, text in enumerate(batch["text"].cast(pa.large_binary())):
        yield k, np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's anchors; one that it holds more often comes twice."""
    find = AnchorFinder()
    for batch in batches:
        rows = batch["row"].to_numpy()
        hashes, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k, text in _texts(batch):
            once, n = np.unique(find(text)[0], return_counts=True)
            hashes.append(np.repeat(once, np.minimum(n, 2)))
            owners.append(np.full(len(hashes[-1]), rows[k]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (hashes, owners)], ["anchor", "row"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted anchors that occur at least twice.

    The first and the last one of the task always stay, as another task may hold the same.
    """
    rest, first = np.zeros((2, 0), np.int64), True

    def kept(rows: np.ndarray, first: bool, last: bool) -> pa.RecordBatch:
        same = rows[0, 1:] == rows[0, :-1]
        keep = np.append(same, last) | np.insert(same, 0, first)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, keep]], ["anchor", "row"])

    for batch in batches:
        rows = np.concatenate((rest, [batch["anchor"].to_numpy(), batch["row"].to_numpy()]), axis=1)
        cut = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
        if cut:
            yield kept(rows[:, :cut], first, False)
            first = False
        # Of a run that goes on, its rows are passed on as they come, but for two.
        rest = rows[:, cut:]
        if rest.shape[1] > 2:
            yield kept(rest[:, :-1], True, True)
            rest = rest[:, -2:]
    if rest.shape[1]:
        yield kept(rest, True, True)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each repeated anchor of a document, the bytes of its windows before the anchor and from it on.

    What a document repeats of itself with the same anchor and bytes is known to be repeated: such
    spans come without an anchor, from `at` to `until`.
    """
    find = AnchorFinder()
    for batch in batches:
        rows = []
        for k, text in _texts(batch):
            found, data = find(text), text.tobytes()
            seen, start, until = set(), 0, 0
            for anchor, at, first, last in found[:, np.isin(found[0], batch["anchors"][k].values.to_numpy())].T.tolist():
                context = (anchor, data[first:at], data[at : last + WINDOW])
                if context not in seen:
                    seen.add(context)
                    rows.append((k, at, None, *context))
                elif first <= until:
                    until = last + WINDOW
                else:
                    if until:
                        rows.append((k, start, until, None, None, None))
                    start, until = first, last + WINDOW
                if len(rows) >= BATCH:
                    yield _context_batch(batch, rows)
                    rows = []
            if until:
                rows.append((k, start, until, None, None, None))
        yield _context_batch(batch, rows)


def _context_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    at, *made = (pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([],) * 6, types))
    return pa.RecordBatch.from_arrays([batch["doc_id"].take(at), batch["row"].take(at), *made], ["doc_id", "row", "at", "until", "anchor", "before", "after"])


def _padded(strings: list[bytes], size: int) -> np.ndarray:
    return np.frombuffer(b"".join(s.ljust(size, b"\0") for s in strings), np.uint8).reshape(-1, size)


def induced_repeats(anchor: np.ndarray, before: list[bytes], after: list[bytes], rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes sorted by anchor and by the bytes from it on: how far before the anchor repeats start.

    `before` holds the bytes of each context up to the anchor, `after` those from it on; `rank` orders
    the contexts by document and place. Returns the greatest and the smallest distance at which a
    window starts that a context of lower rank has, too; -1 and `WINDOW` without any.
    """
    far, near = np.full(len(anchor), -1), np.full(len(anchor), WINDOW)
    size, ahead = np.array([len(s) for s in before]), np.array([len(s) for s in after])
    left, right = _padded([s[::-1] for s in before], REACH), _padded(after, WINDOW)
    order = np.arange(len(anchor))
    differ = right[1:] != right[:-1]
    common = np.where(differ.any(1), differ.argmax(1), WINDOW)
    common = np.minimum(common, np.minimum(ahead[1:], ahead[:-1]))
    common = np.insert(np.where(anchor[1:] == anchor[:-1], common, -WINDOW), 0, -WINDOW)
    for distance in range(REACH + 1):
        if distance:  # all suffixes start one byte earlier
            alive = np.flatnonzero(size[order] >= distance)
            if not len(alive):
                break
            front = left[order[alive], distance - 1]
            moved = np.argsort(front, kind="stable")
            place = alive[moved]
            # Neighbours have in common what all those between them had, and the new byte.
            ends = np.stack((place[:-1] + 1, place[1:] + 1), 1)
            same = np.flatnonzero(front[moved][1:] == front[moved][:-1])
            new = np.full(len(place), -WINDOW)
            if len(same):
                new[same + 1] = np.minimum.reduceat(np.append(common, WINDOW), ends[same].ravel())[::2] + 1
            order, common = order[place], new
        heads = np.flatnonzero(common < WINDOW)
        if len(heads) < len(order):
            least = np.repeat(np.minimum.reduceat(rank[order], heads), np.diff(np.append(heads, len(order))))
            repeats = order[rank[order] > least]
            far[repeats] = distance
            near[repeats] = np.minimum(near[repeats], distance)
    return far, near


def _induced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated spans of sorted contexts; equal contexts are taken once."""
    rest, last = None, None
    for batch in batches:
        known = batch.filter(batch["anchor"].is_null())
        yield pa.RecordBatch.from_arrays([known[c] for c in ("row", "at", "until")], ["row", "start", "end"])
        batch = batch.filter(batch["anchor"].is_valid())
        rows = pa.Table.from_batches([batch])
        keys = [np.array(batch[c].to_pylist(), object) for c in ("anchor", "before", "after")]
        same = np.ones(len(keys[0]), bool)
        for key, old in zip(keys, last or [None] * 3):
            same[1:] &= key[1:] == key[:-1]
            same[:1] &= last is not None and key[:1] == old
        if len(same):
            last = [key[-1] for key in keys]
        copies = rows.filter(pa.array(same))
        size = np.array([len(s) for s in copies["before"].to_pylist()], np.int64)
        yield _spans(copies, size, np.array([WINDOW - len(s) for s in copies["after"].to_pylist()], np.int64))
        rows = rows.filter(pa.array(~same))
        rest = pa.concat_tables([rest, rows]) if rest is not None else rows
        anchor = rest["anchor"].to_numpy()
        cut = int(np.flatnonzero(anchor != anchor[-1])[-1]) + 1 if len(anchor) and anchor[0] != anchor[-1] else 0
        if cut >= BATCH:
            yield _solved(rest.slice(0, cut))
            rest = rest.slice(cut).combine_chunks()
    if rest is not None:
        yield _solved(rest)


def _solved(rows: pa.Table) -> pa.RecordBatch:
    if not rows.num_rows:
        return _spans(rows, np.zeros(0, np.int64), np.zeros(0, np.int64))
    order = rows.select(["doc_id", "row", "at"]).append_column("k", pa.array(range(rows.num_rows)))
    rank = np.empty(rows.num_rows, np.int64)
    rank[order.sort_by([(c, "ascending") for c in ("doc_id", "row", "at")])["k"].to_numpy()] = np.arange(rows.num_rows)
    far, near = induced_repeats(rows["anchor"].to_numpy(), rows["before"].to_pylist(), rows["after"].to_pylist(), rank)
    found = far >= 0
    return _spans(rows.filter(pa.array(found)), far[found], near[found])


def _spans(rows: pa.Table, far: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    # Windows of one anchor overlap, so together they cover everything from the first to the last.
    at = rows["at"].to_numpy()
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (rows["row"].to_numpy(), at - far, at - near + WINDOW)], ["row", "start", "end"])


SPANS = "row bigint, start bigint, end bigint"


def _shared_windows(contexts: DataFrame) -> DataFrame:
    """The repeated windows among contexts of very common anchors, grouped by their bytes."""
    windows = contexts.select(
        "doc_id", "row", F.col("at") - F.length("before"), F.concat("before", "after").alias("bytes")
    ).toDF("doc_id", "row", "first", "bytes")
    windows = windows.select("doc_id", "row", "first", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - WINDOW)).alias("k")).select(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", (F.col("first") + F.col("k")).alias("start")).alias("place"),
        F.sha2(F.substring(F.col("bytes"), F.col("k") + 1, F.lit(WINDOW)), 256).alias("window"),
    )
    # Stored, so that the join below has no grouping under it and a common window can be split.
    first = stored(windows.groupBy("window").agg(F.min("place").alias("first"), F.count("place").alias("n")).where("n > 1"), "common-windows")
    later = windows.join(first, "window").where("place > first")
    return later.select("place.row", "place.start", (F.col("place.start") + WINDOW).alias("end"))


def numbered(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and `row`, a number for each row that stays the same whenever `docs` is read again."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"), F.monotonically_increasing_id().alias("row"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """`row` and the byte ranges (`start`, `end`) that occur earlier, in any order; they may overlap."""
    found = texts.select("text", "row").mapInArrow(_anchor_rows, "anchor bigint, row bigint")
    ordered = found.repartitionByRange("anchor", "row").sortWithinPartitions("anchor", "row")
    repeated = stored(ordered.mapInArrow(_repeated, "anchor bigint, row bigint"), "repeated-anchors")
    hot = stored(repeated.groupBy("anchor").count().where(F.col("count") > HOT).select("anchor"), "common-anchors")
    wanted = repeated.groupBy(F.col("row").alias("owner")).agg(F.collect_set("anchor").alias("anchors"))
    schema = "doc_id bigint, row bigint, at bigint, until bigint, anchor bigint, before binary, after binary"
    held = texts.join(wanted, F.col("row") == F.col("owner")).select("doc_id", "row", "text", "anchors").mapInArrow(_contexts, schema)
    if hot.isEmpty():
        rare, common = held, None
    else:
        held = stored(held, "contexts")
        rare, common = held.join(hot, "anchor", "left_anti").select(held.columns), held.join(hot, "anchor", "left_semi").select(held.columns)
    order = ["anchor", "after", "before", F.asc_nulls_last("doc_id"), "row", "at"]
    spans = rare.repartition(F.coalesce("anchor", F.xxhash64("row"))).sortWithinPartitions(*order).mapInArrow(_induced, SPANS)
    return spans.union(_shared_windows(common)) if common is not None else spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for k, text in _texts(batch):
            spans, data, at, n, parts = batch["spans"][k].as_py() or [], text.tobytes(), 0, 0, []
            end = -1
            for span in sorted((s["start"], s["end"]) for s in spans):
                if span[0] > end:
                    n += 1
                    parts.append(data[at : span[0]])
                end = max(end, span[1])
                at = end
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(len(data) - len(kept[-1]))
            runs.append(n)
        made = [pa.array(c, t) for c, t in ((kept, pa.binary()), (removed, pa.int64()), (runs, pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *made], ["doc_id", "kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """`doc_id`, the bytes `kept`, and how many bytes (`n_removed`) in how many runs (`n_spans`) are gone.

    Null texts count as empty. Rows that repeat a `doc_id` are documents of their own, in the order
    in which they are stored; those without one come last. Characters may be cut in two. `docs` is
    read several times and must give its rows in the same order each time, as stored files do.
    """
    texts = numbered(docs)
    spans = repeated_spans(texts).groupBy(F.col("row").alias("owner")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = texts.join(spans, F.col("row") == F.col("owner"), "left").select("doc_id", "text", "spans")
    return cut.mapInArrow(_cut, "doc_id bigint, kept binary, n_removed bigint, n_spans bigint")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    n_bytes = F.length("kept") + F.col("n_removed")
    rows = without_repeats(table(spark, folder, "documents"))
    return rows.select("doc_id", n_bytes.cast("bigint").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
