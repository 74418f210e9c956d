"""Hashes of the words of many texts at once, with NumPy over Arrow's text buffers.

A word is a run of letters and digits. Bytes outside ASCII count as letters, except the
common non-ASCII punctuation and spaces (U+00A0-00BF, U+2000-203F and U+3000-303F).
Texts are cut at word ends into pieces of about 128 KB, so the working memory stays small
whatever the length of a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 17
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data or b"", np.uint8), offsets


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all of their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words(NamedTuple):
    hashes: np.ndarray  # of every word, in order
    stems: np.ndarray  # of the first four bytes of every word
    offsets: np.ndarray  # of the first word of each text, and the number of words


class WordHasher:
    """`hasher(texts)` gives the `Words` of a text column.

    With `marks`, runs of punctuation are words as well.
    """

    def __init__(self, marks: bool = False):
        kind = np.zeros(256, np.uint8)
        for low, high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
            kind[low:high] = 1
        if marks:
            kind[(kind == 0) & (np.arange(256) > 0x20) & (np.arange(256) != 0x7F)] = 2
        self.kind, self.other = kind, 2 if marks else 0
        self.powers = np.cumprod(np.full(2 * PIECE, BASE, np.uint64))
        self.inverse = np.cumprod(np.full(2 * PIECE, pow(BASE, -1, 1 << 64), np.uint64))

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        kind = self.kind[data]
        for lead, second, size in ((0xC2, (0xA0, 0xBF), 2), (0xE2, (0x80, 0x80), 3), (0xE3, (0x80, 0x80), 3)):
            at = np.flatnonzero(data[: 1 - size or None] == lead)
            at = at[(data[at + 1] >= second[0]) & (data[at + 1] <= second[1])]
            for k in range(size):
                kind[at + k] = self.other
        return kind

    def _piece(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word starts, hashes and stems of one piece; `starts` are offsets at which a text begins."""
        if len(data) > len(self.powers):  # a single word longer than a piece
            self.powers = np.cumprod(np.full(len(data), BASE, np.uint64))
            self.inverse = np.cumprod(np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64))
        kind = self._kinds(data)
        change = np.empty(len(data) + 1, bool)
        change[0] = change[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
        change[starts] = True
        edges = np.flatnonzero(change)
        begin, end = edges[:-1], edges[1:]
        words = kind[begin] > 0
        begin, end = begin[words], end[words]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[: len(data)], out=sums[1:])
        shift = self.inverse[begin]
        stems = np.minimum(begin + 4, end)
        return begin, mixed((sums[end] - sums[begin]) * shift), mixed((sums[stems] - sums[begin]) * shift + np.uint64(1))

    def __call__(self, texts: pa.Array) -> Words:
        data, offsets = text_bytes(texts)
        at, last = int(offsets[0]), int(offsets[-1])
        begins, hashes, stems = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        while at < last:
            end = min(at + PIECE, last)
            size = PIECE
            while end < last:  # back to a space, or on if there is none
                spaces = np.flatnonzero(data[at:end][-4096:] <= 0x20)
                if len(spaces):
                    end += int(spaces[-1]) - min(end - at, 4096)
                    if end > at:
                        break
                size *= 2
                end = min(at + size, last)
            first, stop = np.searchsorted(offsets, [at, end])
            b, h, s = self._piece(data[at:end], offsets[first:stop] - at)
            begins.append(b + at)
            hashes.append(h)
            stems.append(s)
            at = end
        return Words(np.concatenate(hashes), np.concatenate(stems), np.searchsorted(np.concatenate(begins), offsets))
