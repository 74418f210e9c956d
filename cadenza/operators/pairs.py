"""Top-k co-occurring pairs, exact, without pairing every item of every basket.

Given (basket, item) rows, the count of a pair a < b is the number of baskets
holding both. The k pairs with the largest counts are found like this:

1. support(i) = baskets holding item i (one grouped count, combined map-side).
2. Pairs are counted among the few best-supported items only; more of them are
   taken until there are k pairs. The k-th largest
   of these real counts is a lower bound L on the k-th largest count overall.
3. A pair counted c times needs both items with support >= c, so only items with
   support >= L can be in the answer. Pairs are formed among those items alone,
   counted, and the top k taken (ties by the first, then the second item).

Every basket takes part in step 3; only items that cannot reach the top k are
left out of the pairing. If the data make L small the pruning weakens, but the
result stays exact. A very large basket is cut into tiles, and different tasks
pair its tiles. Where baskets hold so many candidates that their pairs far outnumber
them, the pairs are counted in blocks (see cadenza.operators.shared), with the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.relational import top_k
from cadenza.operators.shared import BLOCK, shared_members
from cadenza.sources.store import stored

TILE = 1000
PAIRS_TO_JOIN = 10_000_000


def pairs_within(rows: DataFrame, group: list[str], item: str, a: str, b: str) -> DataFrame:
    """Every pair a < b of items that share a group, once per shared group; NULL is no group.

    A group of more than `TILE` items is cut into tiles. Each item goes to the pairs of its own
    tile with every other one, so that no task pairs more than a tile with a tile at a time.
    """
    # Stored, so that the join below has no grouping under it and a huge group can be split.
    large = stored(rows.groupBy(*group).count().where(F.col("count") > TILE), "large-groups")
    tiles = F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1)).cast("int")
    dealt = rows.join(large, group, "left").withColumn("tiles", tiles).select(
        *group, item, F.pmod(F.xxhash64(item), "tiles").cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    )
    left = dealt.withColumnsRenamed({item: a, "own": "tile_a", "other": "tile_b"})
    right = dealt.withColumnsRenamed({item: b, "own": "tile_b", "other": "tile_a"})
    return left.join(right, [*group, "tile_a", "tile_b"]).where(F.col(a) < F.col(b)).select(*group, a, b)


def _pair_counts(baskets: DataFrame, basket: str, item: str, a: str, b: str) -> DataFrame:
    left = baskets.select(basket, F.col(item).alias(a))
    right = baskets.select(basket, F.col(item).alias(b))
    return (
        left.join(right, basket)
        .filter(F.col(a) < F.col(b))
        .groupBy(a, b)
        .agg(F.count(F.lit(1)).alias("pair_count"))
    )


def _at_least(bound: int):
    """Picks every pair with `bound` or more common members."""

    def pick(shared: np.ndarray, *_: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(shared), 500):
            row, column = np.nonzero(shared[start : start + 500] >= bound)
            yield row + start, column

    return pick


def _frequent_pairs(baskets: DataFrame, basket: str, item: str, a: str, b: str, bound: int) -> DataFrame:
    """The pairs a < b found together in at least `bound` (1 or more) baskets."""
    sizes = baskets.groupBy(basket).count()
    rows, pairs = sizes.agg(F.sum("count"), F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)).first()
    blocks = math.ceil(baskets.select(item).distinct().count() / BLOCK)
    # Each block meets every other one, so counting in blocks moves all rows once per block.
    if pairs > max(PAIRS_TO_JOIN, 4 * rows * blocks):
        found = shared_members(baskets.select(item, basket), _at_least(bound)).where("a < b")
        return found.select(F.col("a").alias(a), F.col("b").alias(b), F.col("shared").alias("pair_count"))
    together = pairs_within(baskets, [basket], item, a, b)
    return together.groupBy(a, b).agg(F.count(F.lit(1)).alias("pair_count")).filter(F.col("pair_count") >= F.lit(bound))


def top_cooccurring_pairs(
    rows: DataFrame, basket: str, item: str, k: int, a: str = "item_a", b: str = "item_b", seed_items: int | None = None
) -> DataFrame:
    """The k item pairs (a < b) found together in the most baskets, with their count."""
    baskets = rows.select(basket, item).filter(F.col(basket).isNotNull() & F.col(item).isNotNull()).distinct()
    support = baskets.groupBy(item).agg(F.count(F.lit(1)).alias("support"))

    m = seed_items or max(8, math.ceil(math.sqrt(2 * k)) + 8)
    while True:
        seeds = top_k(support, [F.col("support").desc(), F.col(item).asc()], m)
        seed_pairs = _pair_counts(baskets.join(seeds.select(item), item), basket, item, a, b)
        best = top_k(seed_pairs, [F.col("pair_count").desc()], k)
        kth = best.agg(F.count(F.lit(1)).alias("n"), F.min("pair_count").alias("c")).first()
        if kth["n"] == k:
            break
        # Too few pairs among the seeds to bound the answer; with all items as seeds it is the answer.
        if seeds.count() < m:
            return top_k(seed_pairs, [F.col("pair_count").desc(), F.col(a).asc(), F.col(b).asc()], k)
        m *= 4
    bound = int(kth["c"])

    candidates = support.filter(F.col("support") >= F.lit(bound)).select(item)
    pairs = _frequent_pairs(stored(baskets.join(candidates, item), "candidates"), basket, item, a, b, bound)
    return top_k(pairs, [F.col("pair_count").desc(), F.col(a).asc(), F.col(b).asc()], k)
