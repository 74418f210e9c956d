"""Toxicity of texts from their nearest labelled examples.

Every labelled example is a TF-IDF vector of all its words and word beginnings (the first four
bytes, which inflected forms share). A term counts for more if it occurs mostly in examples with
the label. A text is compared by exact cosine with all examples and takes the votes of the
`neighbours` nearest, weighted by their similarity. The votes are also the evidence: the ids of the
nearest examples are returned.

The nearest examples are found with a block-max inverted index. Examples lie in blocks of 64. The
postings of rare terms are read first. What common terms can add to a block is bounded by their
largest weights in it, so only blocks that can still reach the nearest ones are completed, for
several texts at a time. The result equals a comparison with every example.

The model comes from a bounded number of labelled rows, read once, and is sent to every task. Texts
are scored where they are read, whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.labelled import examples, fold
from cadenza.llm.storage import table
from cadenza.llm.words import WordHasher

BLOCK = 64
#: So many texts are compared at a time.
TEXTS = 64
#: A term is common if more than this share of the examples has it.
COMMON = 1 / 16
#: Weight of a term without any tie to the label; one that tells the label alone has 1 more.
PLAIN = 0.03
#: Chi-squared at one degree of freedom for p = 0.001.
ASSOCIATED = 10.83
RESULT = "score double, evidence array<struct<doc_id: bigint, similarity: double, label: int>>"


def text_terms(hasher: WordHasher, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct terms of each text and how often each occurs."""
    words = hasher(texts)
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        yield np.unique(np.concatenate((words.hashes[a:b], words.stems[a:b])), return_counts=True)


def _terms_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        found = list(text_terms(hasher, batch["text"]))
        terms = pa.array([t.view(np.int64) for t, _ in found], pa.list_(pa.int64()))
        counts = pa.array([n for _, n in found], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], terms, counts], ["doc_id", "label", "terms", "counts"])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places starts[0], starts[0] + 1, ... of all runs one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Index(NamedTuple):
    """Examples in blocks; rare terms have postings, common ones a row with a weight for every example."""

    terms: np.ndarray  # vocabulary, sorted
    scale: np.ndarray  # of each term: inverse document frequency and tie to the label
    ids: np.ndarray  # of the examples
    labels: np.ndarray
    starts: np.ndarray  # of each term's postings, and their number
    places: np.ndarray  # of each posting's example
    weights: np.ndarray
    rows: np.ndarray  # of common terms, -1 for rare ones
    common: np.ndarray  # weight by row, block and place in the block
    largest: np.ndarray  # weight by row and block

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vocabulary positions and unit-length TF-IDF weights of a text's terms."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weights = at[known], (1 + np.log(counts[known])) * self.scale[at[known]]
        return at, weights / max(np.sqrt((weights**2).sum()), 1e-12)

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and similarities of the k nearest examples that share a term with each text; ties by position."""
        blocks = self.common.shape[1]
        scores = np.zeros((len(texts), blocks, BLOCK), np.float32)
        often = np.zeros((len(texts), len(self.common)), np.float32)
        for text, (at, weights) in enumerate(texts):
            rows = self.rows[at]
            rare = rows < 0
            often[text, rows[~rare]] = weights[~rare]
            starts = self.starts[at[rare]]
            sizes = self.starts[at[rare] + 1] - starts
            posting = _spread(starts, sizes)
            found = np.bincount(self.places[posting], np.repeat(weights[rare], sizes) * self.weights[posting], blocks * BLOCK)
            scores[text] = found.reshape(blocks, BLOCK)
        # The k-th best block holds an example at least this near, so k examples are.
        sure = scores.max(2, initial=0)
        least = np.partition(sure, -k, axis=1)[:, -k] if blocks >= k else np.zeros(len(texts))
        left = np.flatnonzero((sure + often @ self.largest >= least[:, None] - 1e-5).any(0))
        rest = self.common if len(left) == blocks else self.common[:, left]
        near = scores[:, left].reshape(len(texts), -1) + often @ rest.reshape(len(rest), -1)
        places = (left[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        for row in near:
            last = np.partition(row, -k)[-k] if len(row) > k else 0
            some = np.flatnonzero((row >= last - 1e-6) & (row > 0))
            best = some[np.lexsort((some, -row[some].round(6)))[:k]]
            yield places[best], row[best].astype(np.float64)


def build_index(ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> Index:
    """The index of examples that have `sizes` distinct terms each, all in one row in `terms`.

    If no term is tied to the label beyond chance, as with few labels or one label only, nothing can
    be learned and the index is empty.
    """
    n, positive = len(ids), int(labels.sum())
    vocabulary, at = np.unique(terms, return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    held = np.bincount(at, minlength=len(vocabulary))
    with_label = np.bincount(at, labels[owner], len(vocabulary))
    rest = held - with_label
    other = n - positive
    spread = held * (n - held) * float(positive * other)
    chi = (with_label * (other - rest) - rest * (positive - with_label)) ** 2 * n / np.maximum(spread, 1)
    chi[with_label * other <= rest * positive] = 0
    if not ((chi >= ASSOCIATED) & (held >= 3)).any():
        vocabulary, ids, labels, at, owner, counts, held, chi = (x[:0] for x in (vocabulary, ids, labels, at, owner, counts, held, chi))
    scale = np.log((n + 1) / held) * (PLAIN + np.sqrt(chi / max(n, 1)))
    weights = (1 + np.log(counts)) * scale[at]
    weights /= np.sqrt(np.bincount(owner, weights**2, n))[owner]
    # Examples are ordered by their heaviest term, so that blocks hold similar ones and their bounds are tight.
    by_weight = np.lexsort((-weights, owner))
    heaviest = np.zeros(len(ids), np.int64)
    first = by_weight[np.flatnonzero(np.diff(owner[by_weight], prepend=-1))]
    heaviest[owner[first]] = at[first]
    order = np.lexsort((ids, heaviest))
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    places = place[owner]
    often = held > COMMON * n
    rows = np.where(often, np.cumsum(often) - 1, -1)
    blocks = -(-len(ids) // BLOCK)
    common = np.zeros((int(often.sum()), blocks * BLOCK), np.float32)
    dense = often[at]
    common[rows[at[dense]], places[dense]] = weights[dense]
    common = common.reshape(len(common), blocks, BLOCK)
    sparse = np.flatnonzero(~dense)
    sparse = sparse[np.argsort(at[sparse], kind="stable")]
    starts = np.searchsorted(at[sparse], np.arange(len(vocabulary) + 1))
    return Index(
        vocabulary, scale.astype(np.float32), ids[order], labels[order], starts.astype(np.int32), places[sparse].astype(np.int32),
        weights[sparse].astype(np.float32), rows.astype(np.int32), common, common.max(2, initial=0),
    )


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = 4000) -> Index:
    """Learn from up to about `max_examples` labelled rows of `docs`, each with all its terms."""
    known = examples(docs, labels, label, max_examples).select(F.col("doc_id").cast("bigint").alias("doc_id"), "label", F.lower("text").alias("text"))
    rows = known.mapInArrow(_terms_of_rows, "doc_id bigint, label int, terms array<bigint>, counts array<int>").toArrow().sort_by("doc_id").combine_chunks()
    terms, counts = (rows[c].combine_chunks() for c in ("terms", "counts"))
    sizes = terms.value_lengths().to_numpy().astype(np.int64)
    return build_index(rows["doc_id"].to_numpy(), rows["label"].to_numpy(), sizes, terms.flatten().to_numpy().view(np.uint64), counts.flatten().to_numpy())


def judged(spark: SparkSession, index: Index, neighbours: int = 15, doubt: float = 0.05, evidence: int = 3):
    """A function from a text column to `score` (0 to 1) and `evidence`, the nearest examples.

    `doubt` is the weight against the label beside the votes: one exact match counts 1. Null and
    empty texts, and texts that share no term with any example, score 0 without evidence.
    """
    shared = spark.sparkContext.broadcast(tuple(index))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, hasher = Index(*shared.value), WordHasher()
        for texts in batches:
            scores, shown = np.zeros(len(texts)), [[] for _ in range(len(texts))]
            for start in range(0, len(texts) if len(index.ids) else 0, TEXTS):
                vectors = [index.vector(*terms) for terms in text_terms(hasher, texts.slice(start, TEXTS))]
                for row, (found, near) in enumerate(index.nearest(vectors, neighbours), start):
                    scores[row] = near @ index.labels[found] / (near.sum() + doubt)
                    shown[row] = [{"doc_id": int(index.ids[i]), "similarity": float(s), "label": int(index.labels[i])} for i, s in zip(found[:evidence], near)]
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())]))
            yield pa.StructArray.from_arrays([pa.array(scores.clip(0, 1)), pa.array(shown, kind)], ["score", "evidence"])

    # The hint tells Spark that batches come as an iterator, so that tables are built once per task.
    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    judge = F.arrow_udf(score, RESULT)
    return lambda text: judge(F.lower(text))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document, learning from three of four labelled rows.

    `held_out` marks the rows from which nothing was learned. Null and empty texts score 0.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 4) == 2
    judge = judged(spark, fit(docs, table(spark, folder, "labels").where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), judge(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= threshold).cast("int").alias("predicted"), "found.evidence")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs` that score below `threshold`, with all their columns.

    All rows stay if the labels are too few or too much alike to learn from.
    """
    judge = judged(docs.sparkSession, fit(docs, labels))
    return docs.where(judge(F.col("text"))["score"] < threshold)
