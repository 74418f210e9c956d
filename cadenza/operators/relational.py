"""Relational building blocks shared by the reports.

These carry decisions that matter at scale: de-duplicating on a narrow
projection, keeping top-k
as an ordered limit (a per-partition top-k merge, not a global sort), and ranking
inside groups with a total order so results never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Rows of the projection on `cols` (all columns if none), each once.

    The store tables promise that rows sharing their key column are copies, so
    de-duplicating a projection that contains the key equals de-duplicating
    whole rows and then projecting, while shuffling only the columns needed.
    """
    projected = df.select(*cols) if cols else df
    return projected.distinct()


def dedup_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key combination."""
    return df.dropDuplicates(list(keys))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in a total order; planned as TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)


def rank_within(
    df: DataFrame, partition: Sequence[str | Column], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Rank with gaps (1, 1, 3) inside each group."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w))


def top_per_group(
    df: DataFrame,
    partition: Sequence[str | Column],
    order: Sequence[Column],
    keep_ties: bool,
    n: int = 1,
) -> DataFrame:
    """Best rows of each group.

    keep_ties=True keeps every row whose rank is at most n (ties share a rank);
    otherwise `order` must be a total order and exactly n rows per group remain.
    Spark plans the rank filter as a WindowGroupLimit below the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    fn = F.rank() if keep_ties else F.row_number()
    return df.withColumn("_pos", fn.over(w)).filter(F.col("_pos") <= n).drop("_pos")
