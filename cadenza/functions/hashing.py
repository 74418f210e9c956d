"""Reproducible per-key pseudo-random values.

`rand(seed)` depends on how rows are partitioned, so a rerun on other hardware
gives other values. Hashing the key instead gives the same value for a row on
every run, in any engine that has md5:

    h(seed, key) = the integer whose hex form is the first 8 hex digits of md5("<seed>:<key>")
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(key: str | Column, seed: int | str = 42) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_index(key: str | Column, n: int, seed: int | str = 42) -> Column:
    """A uniform integer in [0, n) per key."""
    return F.pmod(keyed_hash(key, seed), F.lit(n))


def keyed_int(key: str | Column, lo: int, hi: int, seed: int | str = 42) -> Column:
    """A uniform integer in [lo, hi] per key, both ends included."""
    return (F.lit(lo) + keyed_index(key, hi - lo + 1, seed)).cast("int")


def pick_from_pool(pool: list[str], index: Column) -> Column:
    """The element of a literal list at a 0-based index."""
    return F.array(*[F.lit(v) for v in pool])[index]
