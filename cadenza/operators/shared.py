"""Counting what sets have in common, for every pair of sets, without a row per pair.

Sets are dealt into blocks. One task counts the common members of the sets of two blocks in a matrix
and returns only the pairs its caller picks from it, so counts of other pairs never leave the task.
Members travel as packed numbers, in chunks: a task holds its matrix and one chunk at a time,
however many members there are. With more members there are more blocks, hence more tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.store import stored

BLOCK = 6000
ROWS_PER_CHUNK = 100_000
PAIRS_AT_ONCE = 2_000_000

# Called with the counts of a row and a column block and the sizes of their sets; gives rows and columns.
Pick = Callable[[np.ndarray, np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]


def _add_pairs(shared: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add one to the count of each left and right set for each member that both have."""
    width = len(shared)
    members, rows = np.divmod(left, width)
    right_members, columns = np.divmod(right, width)
    first = np.searchsorted(right_members, members, "left")
    found = np.searchsorted(right_members, members, "right") - first
    ends = np.cumsum(found)
    cuts = np.searchsorted(ends, np.arange(PAIRS_AT_ONCE, ends[-1], PAIRS_AT_ONCE))
    for start, stop in zip([0, *cuts], [*cuts, len(left)]):
        n = found[start:stop]
        at = np.arange(n.sum()) + np.repeat(first[start:stop] - np.cumsum(n) + n, n)
        # A number of the matrix's own type: NumPy adds any other ten times slower.
        np.add.at(shared.reshape(-1), np.repeat(rows[start:stop] * width, n) + columns[at], shared.dtype.type(1))


def _count_blocks(width: int, pick: Pick):
    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            codes = batch.column("codes")
            for i, place in enumerate(zip(*(batch.column(c).to_pylist() for c in ("low", "high", "chunk", "block")))):
                yield *place, codes[i].values.to_numpy()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (low, high), rows in groupby(chunks(batches), itemgetter(0, 1)):
            shared = np.zeros((width, width), np.int32)
            sizes = {low: np.zeros(width, np.int64), high: np.zeros(width, np.int64)}
            for _, sides in groupby(rows, itemgetter(2)):
                codes = {block: found for *_, block, found in sides}
                for block, found in codes.items():
                    sizes[block] += np.bincount(found % width, minlength=width)
                if len(codes) == len(sizes):
                    _add_pairs(shared, codes[low], codes[high])
            if low == high:
                np.fill_diagonal(shared, 0)
            for a, b, counts in ((low, high, shared), (high, low, shared.T))[: len(sizes)]:
                for x, y in pick(counts, sizes[a], sizes[b]):
                    columns = (a * width + x, b * width + y, counts[x, y], sizes[a][x], sizes[b][y])
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["a", "b", "shared", "size_a", "size_b"])

    return count


def shared_members(sets: DataFrame, pick: Pick, block: int = BLOCK) -> DataFrame:
    """`a`, `b`, `shared`, `size_a` and `size_b` of the pairs that `pick` chooses; each pair is offered both ways.

    `sets` has a set and a member column, without NULLs or repeated rows. Within a block, sets keep
    their order, so `pick` can prefer smaller ones. A pair in one block is offered as (a, b) and (b, a) at once.
    """
    rows = stored(sets.toDF("item", "member"), "set-members")
    ids = rows.select("item").distinct()
    n_rows, n_sets = rows.count(), ids.count()
    blocks = max(1, math.ceil(n_sets / block), min(n_sets, math.ceil(math.sqrt(n_rows / 200_000))))
    chunks = math.ceil((n_rows + 1) / ROWS_PER_CHUNK)

    in_block = Window.partitionBy("block").orderBy("item")
    places = stored(
        ids.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")).withColumn("place", F.row_number().over(in_block) - 1), "set-places"
    )
    width = (places.agg(F.max("place")).first()[0] or 0) + 1
    in_chunk = Window.partitionBy("chunk").orderBy("member")
    numbered = rows.withColumn("chunk", F.pmod(F.xxhash64("member"), F.lit(chunks)).cast("int")).withColumn("number", F.dense_rank().over(in_chunk) - 1)
    code = (F.col("number").cast("bigint") * width + F.col("place")).cast("int")
    packed = numbered.join(places, "item").groupBy("block", "chunk").agg(F.sort_array(F.collect_list(code)).alias("codes"))

    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = stored(packed, "packed-members").select("*", other).select(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "chunk", "block", "codes"
    )
    task = (F.col("high") * (F.col("high") + 1) / 2 + F.col("low")).cast("int")
    # Counting takes long for few bytes, so two blocks have a task of their own unless they are tiny.
    tasks = min(blocks * (blocks + 1) // 2, math.ceil((n_rows + 1) * blocks / ROWS_PER_CHUNK))
    found = dealt.repartitionById(tasks, task).sortWithinPartitions("low", "high", "chunk").mapInArrow(
        _count_blocks(width, pick), "a bigint, b bigint, shared bigint, size_a bigint, size_b bigint"
    )

    def named(side: str) -> DataFrame:
        return places.select((F.col("block").cast("bigint") * width + F.col("place")).alias(side), F.col("item").alias(f"item_{side}"))

    return found.join(named("a"), "a").join(named("b"), "b").select(
        F.col("item_a").alias("a"), F.col("item_b").alias("b"), "shared", "size_a", "size_b"
    )
