"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1, rows of a Hadamard matrix, which differ from each
other in half of their bits. For each bit one linear classifier on hashed character n-grams (1
to 3 bytes) tells the languages with +1 from those with -1; its weights are the log ratio of
the two groups' n-gram frequencies, counted over all labelled texts in one distributed pass.

A text's predicted bits are compared with every codeword: each bit adds a loss that grows
exponentially with how firmly its classifier disagrees, weighted by how well that classifier
tells the languages apart. The codeword with the least loss names the language. Where the
second best is nearly as good, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.labelled import fold
from cadenza.llm.storage import table
from cadenza.llm.words import text_bytes

SLOTS = 1 << 12
PIECE = 1 << 18
UNKNOWN = "und"
RESULT = "lang string, score double, ambiguous boolean"


def ngram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row of the first text, counts by text and slot) of a few texts at a time.

    Everything but letters counts as a space, and n-grams with two spaces in a row are left out.
    """
    letter = np.full(256, 0x20, np.uint8)
    for low, high in ((0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
        letter[low:high] = np.arange(low, high)
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, min(row + 64, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1))
        counts = np.zeros((stop - row) * SLOTS, np.int64)
        for at in range(int(offsets[row]), int(offsets[stop]), PIECE):
            part = letter[data[at : min(at + PIECE + 2, offsets[stop])]].astype(np.uint32)
            text = (np.searchsorted(offsets[row : stop + 1], np.arange(at, at + len(part)), "right") - 1).astype(np.int64) if stop > row + 1 else np.zeros(len(part), np.int64)
            grams = part.copy()
            blank = part == 0x20
            for n in (1, 2, 3):
                if n > 1:
                    grams = (grams[:-1] << np.uint32(8)) | part[n - 1 :]
                m = min(len(grams), PIECE)
                keep = text[:m] == text[n - 1 : n - 1 + m]
                keep &= ~blank[:m] if n == 1 else ~(blank[:m] & blank[1 : 1 + m])
                if n == 3:
                    keep &= ~(blank[1 : 1 + m] & blank[2 : 2 + m])
                slots = ((grams[:m] * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B)) >> np.uint32(20)
                counts += np.bincount((text[:m] * SLOTS + slots)[keep], minlength=len(counts))
        yield row, counts.reshape(-1, SLOTS)
        row = stop


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # language by bit
    weights: np.ndarray  # slot by bit
    scale: np.ndarray  # of each bit: the mean margin of its languages
    trust: np.ndarray  # of each bit, from how well it tells its languages apart


def codewords(n: int) -> np.ndarray:
    """n rows of a Hadamard matrix without the columns in which they all agree."""
    matrix = np.ones((1, 1))
    while len(matrix) < max(n + 1, 8):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    rows = matrix[1 : n + 1]
    return rows[:, np.abs(rows.sum(0)) < n] if n > 1 else rows[:, :1]


def fit(docs: DataFrame) -> Model:
    """Learn the languages in `lang` from the texts of all rows that name one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for row, counts in ngram_counts(batch["text"]):
                for i, of_text in enumerate(counts):
                    # Long texts weigh no more than the root of their length.
                    share = of_text / max(np.sqrt(of_text.sum()), 1)
                    totals[langs[row + i]] = totals.get(langs[row + i], 0) + share
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["lang", "slot", "n"])

    known = docs.select("lang", "text").where("lang is not null and text is not null")
    sums = known.mapInArrow(count, "lang string, slot bigint, n double").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    totals = np.zeros((len(languages), SLOTS))
    totals[[languages.index(x) for x in sums["lang"]], sums["slot"].to_numpy(np.int64)] = sums["n"]
    return model_of(languages, totals)


def model_of(languages: list[str], totals: np.ndarray) -> Model:
    """The classifiers from each language's n-gram counts."""
    if not languages:
        return Model([], np.zeros((0, 1)), np.zeros((SLOTS, 1)), np.ones(1), np.ones(1))
    rates = (totals + 1e-3) / (totals + 1e-3).sum(1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((SLOTS, codes.shape[1]))
    for bit, code in enumerate(codes.T):
        if len(languages) > 1:
            weights[:, bit] = np.log(rates[code > 0].mean(0) / rates[code < 0].mean(0))
    margins = rates @ weights
    middle = np.array([(m[c > 0].min() + m[c < 0].max()) / 2 if len(languages) > 1 else 0 for m, c in zip(margins.T, codes.T)])
    margins = (margins - middle) * codes
    scale = np.maximum(margins.mean(0), 1e-9)
    return Model(languages, codes, weights - middle, scale, np.maximum(margins.min(0) / scale, 0.05))


def decoded(model: Model, counts: np.ndarray, close: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, score and ambiguity of each row of counts."""
    bits = (counts @ model.weights) / np.maximum(counts.sum(1, keepdims=True), 1) / model.scale
    agreement = bits[:, None, :] * model.codes[None]
    loss = (np.exp(-np.clip(agreement, -20, 20)) * model.trust).sum(2) / model.trust.sum()
    chance = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
    chance /= chance.sum(1, keepdims=True)
    best = loss.argmin(1)
    second = np.partition(loss, 1, axis=1)[:, 1] if loss.shape[1] > 1 else np.full(len(loss), np.inf)
    return best, chance[np.arange(len(best)), best], second - loss.min(1) < close


def identified(spark: SparkSession, model: Model, close: float = 0.05):
    """A function from a text column to `lang`, `score` (0 to 1) and `ambiguous`.

    A text that is null or has no letter is `und` with score 0, as is every text if no language
    was learned. `ambiguous` means that the two least losses differ by less than `close`.
    """
    shared = spark.sparkContext.broadcast(tuple(model))  # plain data, readable without this package

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Model(*shared.value)
        for texts in batches:
            langs, scores, unclear = [], [np.zeros(0)], [np.zeros(0, bool)]
            for _, counts in ngram_counts(texts) if model.languages else ():
                best, score, close_by = decoded(model, counts, close)
                langs += [model.languages[i] for i in best]
                scores.append(score)
                unclear.append(close_by)
            if not model.languages:
                langs, scores, unclear = [UNKNOWN] * len(texts), [np.zeros(len(texts))], [np.zeros(len(texts), bool)]
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(unclear))], ["lang", "score", "ambiguous"]
            )

    identify.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(identify, RESULT)

    def of(text):
        has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
        return F.when(has_letter, udf(F.lower(text))).otherwise(unknown)

    return of


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four.

    `held_out` marks the rows from which nothing was learned.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    learnt = docs.where(~held_out).select("lang", F.lower("text").alias("text"))
    found = docs.select("doc_id", held_out.alias("held_out"), identified(spark, fit(learnt))(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def with_known_language(docs: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of `docs` that are in one of the languages of its `lang`, with all their columns.

    Texts without a letter go, and those that score below `least` for every language. Texts
    that mix languages stay. If no row names its language, nothing can be learned and only
    texts without a letter go.
    """
    model = fit(docs.select("lang", F.lower("text").alias("text")))
    if not model.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = identified(docs.sparkSession, model)(F.col("text"))
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least))
