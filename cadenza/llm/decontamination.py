"""Finding benchmark passages in training documents, also with words replaced.

A spaced seed is the hash of a few words at fixed distances; the words between them do not
count. Three masks are chosen so that any 15 words in which up to 3 were replaced still agree
on at least one seed. Items too short for them are looked up from their first word on, with
masks that leave out any one or two words. Seeds of the benchmark are joined with those at every
position of every document. Around each hit the two texts are then compared word by word: a
passage is reported where at least 80% of 15 neighbouring words agree (of all words, in items
with fewer). In scripts without spaces every character is a word.

Some matches are weak evidence: items of a few words, and text that many items share, such as a
common instruction. Shared text is reported once, for the first item that holds it.

The benchmark is dealt into blocks of a bounded number of words. Each block goes to all tasks,
which scan the documents where they are read; nothing of the documents is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.storage import stored, table, with_row_keys
from cadenza.llm.words import WordHasher, mixed

MASKS = ((0, 1, 3, 4, 5, 6), (0, 1, 2, 6, 9, 10), (0, 1, 5, 7, 9, 10))
SLIDING = 13  # words from which on these masks find every item
WINDOW = 15
FEWEST = 4  # items with fewer words are left out
SHARED = 10  # text in more items than this is weak evidence
BLOCK_WORDS = 500_000
SCAN_BYTES = 4 << 20
# Thai, Lao, Myanmar, Khmer, Japanese syllables and Chinese characters; ranges are cheaper than script names.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}])"
RESULT = "doc_id bigint, item_id bigint, doc_word bigint, item_word bigint, words bigint, agreeing bigint, weak boolean"


def masks_without(replaced: int, n: int) -> list[tuple[int, ...]]:
    """Masks over `n` words such that, whichever `replaced` words differ, one mask touches none of them."""
    groups = replaced + 2
    return [tuple(k for k in range(n) if k % groups not in left) for left in combinations(range(groups), replaced)]


def short_masks(least_words: int) -> list[tuple[tuple[int, ...], int, int]]:
    """(mask, fewest words, most words) of the items that each mask finds from their first word on."""
    verbatim = [(tuple(range(n)), n, n) for n in range(FEWEST, least_words)]
    spaced = [(m, low, high) for r, low, high in ((1, 8, 9), (2, 10, SLIDING - 1)) for m in masks_without(r, low)]
    return verbatim + [(m, max(low, least_words), high) for m, low, high in spaced if high >= least_words]


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The mask's hash at each position where it fits."""
    n = len(words) - mask[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, mask[-1], np.uint64)
    for k, at in enumerate(mask):
        total += words[at : at + n] * np.uint64((0x9E3779B97F4A7C15 * (2 * k + 3)) & ((1 << 64) - 1) | 1)
    return mixed(total)


class Block(NamedTuple):
    """Some benchmark items with their seeds."""

    ids: np.ndarray
    offsets: np.ndarray  # of each item's first word
    words: np.ndarray
    common: np.ndarray  # of each word: whether it lies in text that many items share
    repeated: np.ndarray  # of each word: whether it does, and an earlier item has that text
    tables: list  # per mask: the mask, which seeds can occur, sorted seeds, their first words, whether they begin an item


def shared_text(words: np.ndarray, item: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word, whether it lies in a window that over `most` items hold, and whether this is not the first."""
    common, repeated = np.zeros(len(words) + 1, np.int64), np.zeros(len(words) + 1, np.int64)
    found = seeds(words, tuple(range(WINDOW)))
    at = np.flatnonzero(item[: len(found)] == item[WINDOW - 1 :]) if len(found) else np.zeros(0, np.int64)
    if len(at):
        at = at[np.argsort(found[at], kind="stable")]
        new = np.concatenate(([True], found[at][1:] != found[at][:-1]))
        group = np.cumsum(new) - 1
        other_item = new | np.concatenate(([True], item[at][1:] != item[at][:-1]))
        many = np.bincount(group, other_item)[group] > most
        later = many & (item[at] != item[at[new]][group])
        for marks, which in ((common, many), (repeated, later)):
            np.add.at(marks, at[which], 1)
            np.add.at(marks, at[which] + WINDOW, -1)
    return np.cumsum(common)[:-1] > 0, np.cumsum(repeated)[:-1] > 0


def block_of(ids: np.ndarray, texts: pa.Array, least_words: int, most: int) -> Block:
    hashed = WordHasher()(texts)
    words, offsets = hashed.hashes, hashed.offsets
    sizes = np.diff(offsets)
    item = np.repeat(np.arange(len(ids)), sizes)
    common, repeated = shared_text(words, item, most)
    known = np.concatenate(([0], np.cumsum(repeated)))
    tables = []
    for mask, low, high in [(m, max(SLIDING, least_words), None) for m in MASKS] + short_masks(least_words):
        found = seeds(words, mask)
        if high is None:
            at = np.arange(len(found))
            at = at[(item[at] == item[at + mask[-1]]) & (sizes[item[at]] >= low)]
            at = at[known[at + mask[-1] + 1] - known[at] <= mask[-1]]
        else:
            at = offsets[:-1][(sizes >= low) & (sizes <= high)]
            if not len(at):
                continue
        found = found[at]
        order = np.argsort(found, kind="stable")
        slots = np.zeros(1 << 20, bool)
        slots[found >> np.uint64(44)] = True
        tables.append((mask, slots, found[order], at[order], high is not None))
    return Block(ids, offsets, words, common, repeated, tables)


def whole_items(block: Block, words: np.ndarray, ends: np.ndarray, item: np.ndarray, start: np.ndarray, share: float) -> np.ndarray:
    """Which short items agree with the texts from their words `start` on."""
    begin, size = block.offsets[item], block.offsets[item + 1] - block.offsets[item]
    same = np.zeros(len(item), np.int64)
    for k in range(int(size.max(initial=0))):
        inside = np.flatnonzero((k < size) & (start + k < ends))
        same[inside] += words[start[inside] + k] == block.words[begin[inside] + k]
    return (same >= share * size) & (start + size <= ends)


def passages(block: Block, words: np.ndarray, offsets: np.ndarray, window: int, share: float, least_words: int) -> Iterator[tuple]:
    """(text, item, first word in both, words, agreeing words, weak) of each passage; one per text, item and alignment."""
    hits = [np.zeros((3, 0), np.int64)]
    for mask, slots, table, at, begins in block.tables:
        found = seeds(words, mask)
        place = np.flatnonzero(slots[found >> np.uint64(44)])
        low, high = (np.searchsorted(table, found[place], side) for side in ("left", "right"))
        count = high - low
        place, low, count = place[count > 0], low[count > 0], count[count > 0]
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        place = np.repeat(place, count)
        text = np.searchsorted(offsets, place, "right") - 1
        item = np.searchsorted(block.offsets, at[entry], "right") - 1
        keep = place + mask[-1] < offsets[text + 1]
        if begins:
            keep &= whole_items(block, words, offsets[text + 1], item, place, share)
        hits.append(np.stack((text, item, place - at[entry] + block.offsets[item]))[:, keep])
    for text, item, start in np.unique(np.concatenate(hits, axis=1), axis=1).T:
        # The item laid over the text from word `start` on, as far as both reach.
        a, b = block.offsets[item], block.offsets[item + 1]
        low, high = max(start, offsets[text]), min(start + b - a, offsets[text + 1])
        here = slice(a + low - start, a + high - start)
        same, size = words[low:high] == block.words[here], min(window, b - a)
        if len(same) < size:
            continue
        within = lambda marks: (sums := np.concatenate(([0], np.cumsum(marks))))[size:] - sums[:-size]
        good = within(same) >= share * size
        weak = b - a < least_words
        if block.common[here].any():
            # What an item has of its own must agree, too, unless it stands for the shared text.
            own = ~block.common[here]
            firm = good & (within(own) > (1 - share) * size) & (within(same & own) >= share * within(own))
            weak = not firm.any()
            good = good & (within(block.repeated[here]) == 0) if weak else firm
        good = np.flatnonzero(good)
        if len(good):
            first, last = good[0], good[-1] + size
            yield text, item, low - offsets[text] + first, low - start + first, last - first, same[first:last].sum(), weak


def spaced(text: Column) -> Column:
    """Lower-case text in which each character of a script without spaces stands alone."""
    return F.regexp_replace(F.lower(text), UNSPACED, " $1 ")


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = 0.8, least_words: int = 8, shared_by: int = SHARED
) -> DataFrame:
    """One row per document, benchmark item and alignment with a shared passage.

    `doc_word` and `item_word` are where it begins, `words` its length and `agreeing` how many of
    its words are equal. `weak` marks items with fewer than `least_words` words, which are found
    word for word, and passages without anything but text that more than `shared_by` items of a
    block have. Items with fewer than four words are left out, as are null texts. Items with equal
    texts are one, named by the smallest id. Repeated documents repeat their result.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), spaced(F.col("text")).alias("text")).where("text is not null")
    items = items.groupBy("text").agg(F.min("item_id").alias("item_id"))
    # The number of spaces bounds the number of words closely enough to deal out the items.
    size = items.agg(F.sum(F.length("text") - F.length(F.translate("text", " \n\t", "")) + 1)).first()[0] or 0
    blocks = -(-size // BLOCK_WORDS) or 1
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), spaced(F.coalesce("text", F.lit(""))).alias("text"))
    spark, found = docs.sparkSession, None
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item_id", "text").toPandas()
        # A plain tuple, so that executors can read it without this package.
        block = spark.sparkContext.broadcast(tuple(block_of(part["item_id"].to_numpy(), pa.array(part["text"], pa.string()), least_words, shared_by)))

        def scan(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            hasher, items = WordHasher(), Block(*block.value)
            for whole in batches:
                step = max(1, len(whole) * SCAN_BYTES // max(whole.nbytes, 1))
                for at in range(0, len(whole), step):
                    batch = whole.slice(at, step)
                    words = hasher(batch["text"])
                    rows = np.array(list(passages(items, words.hashes, words.offsets, window, share, least_words)), np.int64).reshape(-1, 7).T
                    ids = pa.array(items.ids[rows[1]], pa.int64(), from_pandas=True)
                    columns = [batch["doc_id"].take(pa.array(rows[0])), ids, *map(pa.array, rows[2:6]), pa.array(rows[6] > 0)]
                    yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RESULT.split(", ")])

        here = texts.mapInArrow(scan, RESULT)
        found = here if found is None else found.union(here)
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that share no passage with the benchmark, with all their columns.

    Weak evidence alone removes nothing. Each row is judged by its own text, also if its id is
    null or repeated.
    """
    rows, key = with_row_keys(docs)
    passages = benchmark_passages(rows.select(F.col(key).alias("doc_id"), "text"), benchmark).where(~F.col("weak"))
    found = stored(passages.select(F.col("doc_id").alias("found")).distinct(), "contaminated")
    return rows.join(found, rows[key] == found["found"], "left_anti").drop(key)
