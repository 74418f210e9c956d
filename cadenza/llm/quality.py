"""Quality of texts by logistic regression on hashed words and word pairs.

Runs of punctuation count as words, since they tell noise from prose. A text becomes a sparse
vector: each distinct hashed word and pair of neighbouring words, all equal, of length 1. All
pairs of a word with itself share one feature, since any stuttering text is bad in the same way.
Weights are learned with follow-the-regularised-leader updates (FTRL-Proximal), one example
after another. A fixed number of tasks learn from a share of the examples each and their
weights are averaged. Scoring is a sum of a text's weights, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.labelled import examples, fold
from cadenza.llm.storage import table
from cadenza.llm.words import WordHasher

BITS = 18


def features(hasher: WordHasher, texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature numbers of each text; the last, 2**BITS, is always there (the bias)."""
    words = hasher(texts)
    bias = np.array([1 << BITS])
    pairs = words.hashes.copy()
    pairs[1:] ^= words.hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
    pairs[1:][words.hashes[1:] == words.hashes[:-1]] = 0
    shift = np.uint64(64 - BITS)
    single, pairs = (words.hashes >> shift).astype(np.int64), (pairs >> shift).astype(np.int64)
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        yield np.concatenate((np.unique(np.concatenate((single[a:b], pairs[a + 1 : b]))), bias))


def learn(rows: list[np.ndarray], labels: np.ndarray, passes: int, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """FTRL-Proximal weights after `passes` passes over the rows."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for at, label in zip(rows, labels):
            w, x = weights(at), 1 / np.sqrt(len(at))
            gradient = (1 / (1 + np.exp(-np.clip(w.sum() * x, -30, 30))) - label) * x
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient**2
    return weights(np.arange(len(z)))


def fit(
    docs: DataFrame, labels: DataFrame, label: str = "quality", max_examples: int = 20_000, shares: int = 8,
    passes: int = 3, alpha: float = 15.0, beta: float = 1.0, l1: float = 0.05, l2: float = 0.0,
) -> np.ndarray:
    """Learn from up to about `max_examples` labelled rows of `docs`, dealt to `shares` tasks.

    Few examples go to fewer tasks, at least 500 to each. Without labelled rows all weights are
    0, and every text scores 0.5.
    """
    known = examples(docs, labels, label, max_examples)
    shares = max(1, min(shares, known.select("label").count() // 500))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, rows, labels = WordHasher(marks=True), [], []
        for batch in batches:
            rows.extend(features(hasher, batch["text"]))
            labels.extend(batch["label"].to_pylist())
        if rows:
            weights = learn(rows, np.array(labels), passes, alpha, beta, l1, l2)
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["at", "weight"])

    # Dealt by an even hash of the id: each task holds at most its share of the bounded examples.
    dealt = known.select("text", "label", F.pmod(F.xxhash64("doc_id"), F.lit(shares)).alias("share")).repartition(shares, "share")
    learned = dealt.mapInArrow(train, "at bigint, weight double").groupBy("at").agg((F.sum("weight") / shares).alias("weight")).toPandas()
    weights = np.zeros((1 << BITS) + 1)
    weights[learned["at"].to_numpy(np.int64)] = learned["weight"].to_numpy(np.float64)
    return weights


def scored(spark: SparkSession, weights: np.ndarray):
    """A function from a text column to the chance, 0 to 1, that its label is 1."""
    shared = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, hasher = shared.value, WordHasher(marks=True)
        for texts in batches:
            sums = np.array([weights[at].sum() / np.sqrt(len(at)) for at in features(hasher, texts)])
            yield pa.array(1 / (1 + np.exp(-sums.clip(-30, 30))), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from two of three labelled rows.

    `held_out` marks the rows from which nothing was learned. A null text scores as an empty one.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    score = scored(spark, fit(docs, table(spark, folder, "labels").where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
