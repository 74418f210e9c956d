"""Packing documents into training sequences of a fixed length.

Each document becomes token ids with an end id after it. A document longer than a sequence is
cut into full sequences, with the remainder as its first piece. Pieces are placed online, as
the tokeniser yields them, by best fit over a fixed number of open sequences: one bitset has a
bit for each amount of free space that some open sequence has, so the tightest fit is the
lowest set bit from the piece's length up. When too many are open, the fullest closes. At the
end of a partition the pieces of the sequences still open are placed once more, longest first.

All of this happens where a document is read: no shuffle, and memory for the open sequences only.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.storage import table

#: How the vocabulary's byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space near the length at which tiktoken's regular expressions overflow their stack.
LONG_SPACE = re.compile(r"(?<!\s)\s{500000}")
PIECES = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary, sequence_id bigint, offset bigint"


@functools.cache
def tokenizer(path: str) -> Callable[[str], list[int]]:
    """A function from text to token ids, for a byte-level BPE rank file with its tokenizers JSON beside it.

    The JSON defines the ids. tiktoken gives the same for a quarter of the CPU time, but knows no
    added tokens and fails on very long white space, so texts with either are left to tokenizers.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    quick = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    whole = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
    added = [token.content for token in whole.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if any(token in text for token in added) or LONG_SPACE.search(text):
            return whole.encode(text, add_special_tokens=False).ids
        return quick(text)

    return encode


class OpenSequences:
    """Best fit over at most `limit` open sequences of `size` tokens.

    `place(length, item)` puts an item into an open sequence or a new one and returns the
    sequences this closes, each a list of items in order.
    """

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.spaces = 0  # bit f: some open sequence has f tokens free
        self.by_space: dict[int, list[list]] = {}
        self.count = 0

    def _take(self, free: int) -> list:
        stack = self.by_space[free]
        items = stack.pop()
        if not stack:
            self.spaces ^= 1 << free
        self.count -= 1
        return items

    def place(self, length: int, item) -> list[list]:
        fits = self.spaces >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            items = self._take(free)
        else:
            free, items = self.size, []
        items.append((length, item))
        free -= length
        if not free:
            return [items]
        self.by_space.setdefault(free, []).append(items)
        self.spaces |= 1 << free
        self.count += 1
        if self.count > self.limit:
            return [self._take((self.spaces & -self.spaces).bit_length() - 1)]
        return []

    def close(self) -> list[list]:
        """The open sequences, their items placed anew from the longest to the shortest."""
        held = [x for stack in self.by_space.values() for items in stack for x in items]
        again, closed = OpenSequences(self.size, len(held) + 1), []
        for length, item in sorted(held, key=lambda x: -x[0]):
            closed += again.place(length, item)
        return closed + [items for stack in again.by_space.values() for items in stack]


def packed(docs: DataFrame, ranks: str, size: int = 1024, end_id: int = 2, open_sequences: int = 4096) -> DataFrame:
    """One row per piece: its document, number, place in the document and in its sequence, and tokens.

    `ranks` is the path of the tokeniser's rank file on every machine; see `tokenizer`. `token_ids` are unsigned
    32-bit little-endian ids. `sequence_id` is unique over the result; a sequence's pieces fill
    it from offset 0 without gaps. A null text counts as empty and gives the end id alone.
    A text that spells an added token of the vocabulary gets that token's id there.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bins = tokenizer(ranks), OpenSequences(size, open_sequences)
        sequence = TaskContext.get().partitionId() << 33
        columns: list[list] = [[] for _ in range(7)]
        held = 0

        def emit(closed: list[list]) -> None:
            nonlocal sequence, held
            for items in closed:
                offset = 0
                for length, (doc, piece, start, ids) in items:
                    for column, value in zip(columns, (doc, piece, start, length, ids, sequence, offset)):
                        column.append(value)
                    offset += length
                sequence += 1
                held += offset

        def batch_of_rows() -> pa.RecordBatch:
            nonlocal held
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "token_ids", "sequence_id", "offset")
            rows = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
            for column in columns:
                column.clear()
            held = 0
            return rows

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py())
                ids.append(end_id)
                ids, start = np.array(ids, "<u4"), 0
                cuts = range(len(ids) % size or min(size, len(ids)), len(ids) + 1, size)
                for piece, stop in enumerate(cuts):
                    emit(bins.place(stop - start, (doc, piece, start, ids[start:stop].tobytes())))
                    start = stop
                if held > 1 << 20:
                    yield batch_of_rows()
        emit(bins.close())
        yield batch_of_rows()

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(pack, PIECES)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` with the 50k byte-level BPE of `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return packed(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with the tokens' CRC-32 in their place, for comparing runs."""
    pieces = packed_documents(table(spark, folder, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")
