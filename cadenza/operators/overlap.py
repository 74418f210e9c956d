"""For each set, the k most similar other sets, exact.

Similarity is the share of common members among all members of two sets. Common members are counted
block by block (see cadenza.operators.shared). Each task returns the k best sets of one block for
every set of another; the best of all blocks are chosen from those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.shared import BLOCK, shared_members

ROWS_AT_ONCE = 500


def _most_similar(k: int, min_shared: int):
    """Picks, for each row, the k columns of largest similarity; of equal ones the first."""

    def pick(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(shared), ROWS_AT_ONCE):
            counts = shared[start : start + ROWS_AT_ONCE]
            either = size_a[start : start + ROWS_AT_ONCE, None] + size_b - counts
            likeness = np.where(counts >= min_shared, counts / np.maximum(either, 1), 0)
            least = np.partition(likeness, -k, axis=1)[:, -k, None] if k < likeness.shape[1] else 0
            row, column = np.nonzero((likeness >= least) & (likeness > 0))
            order = np.lexsort((column, -likeness[row, column], row))
            row, column = row[order], column[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            yield row[best] + start, column[best]

    return pick


def most_similar_sets(members: DataFrame, k: int, min_shared: int = 2, block: int = BLOCK) -> DataFrame:
    """`a`, `b`, `shared`, `similarity` and `rank` of the k sets `b` most similar to each set `a`; ties by smaller `b`.

    `members` has a set and a member column; repeated and null rows change nothing. Pairs with fewer
    than `min_shared` (at least 1) common members do not count. A task compares up to about `block`
    sets with as many others.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    named = members.toDF("item", "member").where("item IS NOT NULL AND member IS NOT NULL").distinct()
    found = shared_members(named, _most_similar(k, min_shared), block)
    scored = found.select("a", "b", "shared", (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("similarity"))
    best = Window.partitionBy("a").orderBy(F.col("similarity").desc(), "b")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
