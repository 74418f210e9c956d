"""Fingerprints that stay alike when a document is edited.

A text's bytes are counted in 256 buckets, by a hash of triplets: each byte with those 4 and 9
places on, which says more about what a text contains and less about its language than
neighbouring bytes do. The fingerprint keeps the quartile of each bucket (2 bits) and the
logarithm of the length (8 bits), as 130 hex digits. Two fingerprints are compared by the
distance of their quartiles and lengths, bounded by what unrelated texts reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

BUCKETS = 256
AHEAD = (4, 9)
PIECE = 1 << 18
#: Mean distance per bucket of two random quartiles, over which texts count as unrelated.
UNRELATED = 1.25 * BUCKETS
MAX_LENGTH_STEPS = 16


def digest(text: bytes) -> str:
    """The fingerprint of a text; texts under 10 bytes have no triplet and differ by length only."""
    counts = np.zeros(BUCKETS, np.int64)
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - AHEAD[-1], PIECE):
        part = data[at : at + PIECE + AHEAD[-1]].astype(np.uint32)
        n = len(part) - AHEAD[-1]
        h = part[:n] * np.uint32(0x9E3779B1)
        h += part[AHEAD[0] : AHEAD[0] + n] * np.uint32(0x85EBCA6B)
        h += part[AHEAD[1] : AHEAD[1] + n] * np.uint32(0xC2B2AE35)
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        counts += np.bincount(h >> np.uint32(24), minlength=BUCKETS)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > cuts).sum(1).astype(np.uint8).reshape(-1, 4)
    packed = quartiles @ np.array([64, 16, 4, 1], np.uint8)
    steps = min(int(np.log(len(data) + 1) * 8), 255)
    return packed.astype(np.uint8).tobytes().hex() + f"{steps:02x}"


def _digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([digest(t) for t in texts.cast(pa.binary()).fill_null(b"").to_pylist()], pa.string())


def _likeness(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for a, b in batches:
        known = np.array(a.is_valid()) & np.array(b.is_valid())
        blank = "00" * (BUCKETS // 4 + 1)
        bytes_a, bytes_b = (np.frombuffer(bytes.fromhex("".join(x.fill_null(blank).to_pylist())), np.uint8).reshape(len(x), -1) for x in (a, b))
        apart = np.zeros(len(a))
        for shift in (0, 2, 4, 6):
            one, other = ((x[:, :-1] >> shift & 3).astype(np.int64) for x in (bytes_a, bytes_b))
            apart += np.abs(one - other).sum(1)
        apart += np.minimum(np.abs(bytes_a[:, -1].astype(np.int64) - bytes_b[:, -1]), MAX_LENGTH_STEPS)
        yield pa.array(1 - np.minimum(apart, UNRELATED) / UNRELATED, pa.float64(), mask=~known)


_digests.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
_likeness.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}


def fingerprint(text):
    """Fingerprint of a text column, over the whole text; null counts as empty."""
    return F.arrow_udf(_digests, "string")(text)


def likeness(a, b):
    """How alike two fingerprint columns are: 1 for equal ones, 0 for unrelated texts, null if either is."""
    return F.arrow_udf(_likeness, "double")(a, b)
