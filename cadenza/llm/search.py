"""Ranked lexical search: every document is scored for many items in one pass.

Items share most of their common terms. So the sets of terms that several items hold are mined
first, by joining the two parts that most items have in common, again and again. This gives a
graph of sums: a document's weights are added once for each shared part, and each item's score
is the sum of the few parts that are left of it. Items are taken in blocks of bounded size, and
each block reads the documents once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.storage import stored, table

BLOCK_TERMS = 1 << 17
PIECE = 1 << 20
CHUNK = 512
RANKED = "item bigint, doc_id bigint, score bigint"
# A term is a run of ASCII letters, digits and bytes of non-ASCII characters; only A-Z are lower-cased.
FOLD = bytes(c | 0x20 if 0x41 <= c <= 0x5A else c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a UTF-8 text in order, a bounded part of the text at a time."""
    at = 0
    while at < len(text):
        part = text[at : at + PIECE].translate(FOLD)
        end = len(part)
        while at + end < len(text) and part[-1] != 0x20:  # on to the end of the term
            part += text[at + end : at + end + 64].translate(FOLD)
            cut = part.find(b" ", end)
            part, end = (part[: cut + 1], cut + 1) if cut >= 0 else (part, len(part))
        yield part.split()
        at += end


def shared_sums(items: list[list[int]], parts: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[list[int]]]:
    """The graph of sums for items that are sets of the parts 0 to `parts - 1`.

    Each round joins pairs of parts that at least two items have in common, the most common pair
    first; the joined parts get the next numbers. Returns the pairs of each round and what is left
    of each item.
    """
    left = [set(item) for item in items]
    rounds = []
    while True:
        common = Counter(pair for item in left for pair in combinations(sorted(item), 2))
        holders: dict[int, list[int]] = {}
        for at, item in enumerate(left):
            for part in item:
                holders.setdefault(part, []).append(at)
        joined, free = [], [set(item) for item in left]
        for (a, b), n in sorted(common.items(), key=lambda kv: (-kv[1], kv[0])):
            if n < 2:
                break
            both = [at for at in min(holders[a], holders[b], key=len) if a in free[at] and b in free[at]]
            if len(both) < 2:
                continue
            for at in both:
                free[at] -= {a, b}
                left[at] -= {a, b}
                left[at].add(parts + len(joined))
            joined.append((a, b))
        if not joined:
            return rounds, [sorted(item) for item in left]
        rounds.append(tuple(np.array(side, np.int64) for side in zip(*joined)))
        parts += len(joined)


def term_counts(docs: DataFrame, wanted: list[bytes]) -> DataFrame:
    """`doc_id`, the number `n` of all terms, and the `terms` (places in `wanted`) with their `counts`.

    Documents without any term are left out.
    """
    places = docs.sparkSession.sparkContext.broadcast({t: k for k, t in enumerate(wanted)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                n, found = 0, Counter()
                for part in terms(text or b""):
                    n += len(part)
                    found.update(map(place, part))
                found.pop(None, None)
                if n:
                    rows.append((doc_id, n, list(found), list(found.values())))
            columns = zip(*rows) if rows else ([],) * 4
            types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row: highest score, then smallest id."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def _ranked_block(docs: DataFrame, items: list[list[bytes]], k: int) -> DataFrame:
    """`item` (its place in `items`), `doc_id` and `score`: each task's k best documents of each item."""
    spark = docs.sparkSession
    wanted = sorted({t for item in items for t in item})
    place = {t: p for p, t in enumerate(wanted)}
    counted = stored(term_counts(docs, wanted), "term-counts")
    n_docs, n_terms = counted.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(wanted), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    rounds, left = shared_sums([[place[t] for t in item] for item in items], len(wanted))
    parts = len(wanted) + sum(len(a) for a, _ in rounds)
    # An item without terms keeps the part behind all others, which stays 0.
    left = [item or [parts] for item in left]
    starts = np.cumsum([0] + [len(item) for item in left[:-1]])
    shared = spark.sparkContext.broadcast((weights, rounds, np.concatenate(left).astype(np.int64), starts))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, rounds, flat, starts = shared.value
        sums = np.zeros((parts + 1, CHUNK), np.int64)
        ids, scores = np.zeros((len(starts), 0), np.int64), np.zeros((len(starts), 0), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                length = 10 + 90 * part["n"].to_numpy() * n_docs // n_terms
                held = np.diff(part["terms"].offsets.to_numpy())
                doc = np.repeat(np.arange(part.num_rows), held)
                term, tf = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy()
                sums[: len(weights)] = 0
                sums[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
                end = len(weights)
                for a, b in rounds:
                    np.add(sums[a], sums[b], out=sums[end : end + len(a)])
                    end += len(a)
                found = np.add.reduceat(sums[flat], starts, axis=0)[:, : part.num_rows]
                own = np.broadcast_to(part["doc_id"].to_numpy(), found.shape)
                ids, scores = _best(np.hstack((ids, own)), np.hstack((scores, found)), k)
        item, column = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (item, ids[item, column], scores[item, column])], ["item", "doc_id", "score"])

    return counted.where("doc_id is not null").mapInArrow(rank, RANKED)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """`item_id`, `rank` (from 1), `doc_id` and `score` of the k best documents of each item.

    Equal scores are ordered by `doc_id`; documents that share no weighted term with an item are
    not ranked. Null and empty texts hold no terms. Rows that repeat an `item_id`, null included,
    are one item with the terms of all of them. Rows that repeat a `doc_id` are ranked each for
    itself; those without one count in the statistics but cannot be named in a ranking.
    """
    spark = docs.sparkSession
    texts = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("binary").alias("text"))
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")

    def search(ids: list[int | None], block: list[list[bytes]]) -> DataFrame:
        named = spark.createDataFrame(list(enumerate(ids)), "item bigint, item_id bigint")
        return _ranked_block(docs, block, k).join(named, "item").select("item_id", "doc_id", "score")

    ids, block, size = [], [], 0
    for item_id, rows in texts.groupBy("item_id").agg(F.collect_set("text")).orderBy("item_id").toLocalIterator():
        if size > BLOCK_TERMS:
            found, ids, block, size = found.union(search(ids, block)), [], [], 0
        ids.append(item_id)
        block.append(sorted({t for text in rows for part in terms(bytes(text)) for t in part}))
        size += len(block[-1])
    if ids:
        found = found.union(search(ids, block))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
