"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits: each bit is the majority of that bit over the hashes of all word
shingles. Documents whose fingerprints differ in at most 3 bits are linked, and linked
documents form groups.

Links are found with pigeonring filtering. The fingerprint is a ring of 16 segments of 4 bits.
If two fingerprints differ in at most 3 bits, then from some segment on, every chain of k
segments differs in at most 3k/16 bits: none in the first 5 segments, at most 1 in 10, at most
2 in 15. So for each of the 16 starts, fingerprints are joined on the 5 segments that must be
equal plus one half of the next 5 (one of the halves must be equal, too); within such a bucket
the longer chains are checked before the whole distance.

Exact copies are merged first. A bucket only gives the links of a spanning forest, not all of
its pairs, and a large one is cut into tiles of bounded size that different tasks compare, so a
huge group of copies neither lands in one task nor multiplies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.storage import stored, table, with_row_keys
from cadenza.operators.components import connected_components

SEGMENTS, SEGMENT_BITS = 16, 4
MAX_BITS = 3
TILE = 2048


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's lower-cased words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # in parts, so that a very long text needs little memory
        part = words[at : min(at + (1 << 16), n) + shingle - 1]
        grams = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, seed) for g in grams), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """`doc_id` and `print`, the fingerprint as a signed long. A null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "print"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(compute, "doc_id bigint, print bigint")


def bucket_keys(prints: Column) -> Column:
    """The 32 bucket keys of a fingerprint: the start segment, the half, and the 30 bits that must be equal."""
    keys = []
    for start in range(SEGMENTS):
        turn = start * SEGMENT_BITS
        ring = F.shiftleft(prints, turn).bitwiseOR(F.shiftrightunsigned(prints, 64 - turn)) if turn else prints
        first = F.shiftrightunsigned(ring, 44)
        for half in (0, 1):
            then = F.shiftrightunsigned(ring, 34 - 10 * half).bitwiseAND(F.lit(1023))
            keys.append(F.lit((2 * start + half) << 30).bitwiseOR(F.shiftleft(first, 10)).bitwiseOR(then))
    return F.array(*keys)


def _forest(prints: np.ndarray, ids: np.ndarray, start: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all members of one bucket which chains of close members connect."""
    turn = np.uint64(start * SEGMENT_BITS)
    ring = (prints << turn) | (prints >> np.uint64(64 - start * SEGMENT_BITS)) if start else prints
    tops = [(np.uint64(((1 << 64) - 1) ^ ((1 << (64 - SEGMENT_BITS * k)) - 1)), max_bits * k // SEGMENTS) for k in (10, 15)]
    left, links = np.arange(1, len(ring)), []
    frontier = [0]
    while len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
            continue
        at = frontier.pop()
        differ = ring[left] ^ ring[at]
        near = np.ones(len(left), bool)
        for mask, budget in tops:
            near &= np.bitwise_count(differ & mask) <= budget
        near[near] = np.bitwise_count(differ[near]) <= max_bits
        found = left[near]
        links += [(int(ids[at]), int(ids[i])) for i in found]
        frontier += found.tolist()
        left = left[~near]
    return links


def _links(max_bits: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buckets come one after another; the last of a batch may go on in the next."""
        rest = np.zeros((5, 0), np.int64)

        def linked(rows: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
            links = []
            for a, b in zip(ends[:-1], ends[1:]):
                if b - a > 1:
                    links += _forest(rows[3, a:b].view(np.uint64), rows[4, a:b], int(rows[0, a]) >> 31, max_bits)
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            rows = np.concatenate((rest, np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns])), axis=1)
            ends = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(0)) + 1
            if len(ends):
                yield linked(rows, np.concatenate(([0], ends)))
                rows = rows[:, ends[-1] :]
            rest = rows
        yield linked(rest, np.array([0, rest.shape[1]]))

    return compare


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between the ids of distinct fingerprints (`print`, `id`) that connect all near ones.

    `max_bits` may be at most 3, for which the bucket keys are made.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    keys = stored(prints.select(F.explode(bucket_keys(F.col("print"))).alias("key"), "print", "id"), "bucket-keys")
    shared = keys.groupBy("key").agg(F.count("key").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    members = (
        keys.join(shared, "key")
        .withColumn("tiles", tiles)
        .withColumn("own", F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("key", F.least("own", "other").cast("bigint").alias("low"), F.greatest("own", "other").cast("bigint").alias("high"), "print", "id")
    )
    dealt = members.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return dealt.mapInArrow(_links(max_bits), "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hex digits) and `component_id` of every row of `docs`.

    `component_id` is the smallest id that links can reach. Texts without words, null ones
    included, have fingerprint 0 and are linked like any other. A row without an id is linked
    by its text, but names no group unless all of the group lack one.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.where("id is not null"), max_bits), stored)
    groups = distinct.join(groups, distinct["id"] == groups["node"], "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that with the smallest id.

    Rows without an id come after all others. Of rows that repeat the smallest id, one stays.
    """
    rows, key = with_row_keys(docs)
    groups = near_duplicate_groups(rows.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias("member"), "component_id")
    members = stored(groups.join(rows.select(key, "doc_id"), F.col("member") == F.col(key)).select("component_id", "doc_id", "member"), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "member"))["member"]
    # Stored, so that the join below has no grouping under it and a huge group can be split.
    kept = stored(members.groupBy("component_id").agg(first.alias("kept"), F.count("member").alias("n")).where("n > 1"), "kept-rows")
    gone = members.join(kept, "component_id").where("member <> kept").select(F.col("member").alias("gone"))
    return rows.join(gone, rows[key] == gone["gone"], "left_anti").drop(key)
