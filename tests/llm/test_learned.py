"""Held-out accuracy of the learned operators, and exactness of the nearest-example search."""

import random

import numpy as np
import pytest
from cadenza.llm import language, quality, toxicity
from made_text import prose

LANGUAGES = {"aa": "kel tor min sau", "bb": "vio lenta crua mi", "cc": "schtz pfrau gnell dwom"}  # made up


@pytest.fixture(scope="module")
def sample(spark, documents):
    """Documents in three made-up languages; some stutter (quality 0), some hold made-up insults (toxic 1)."""
    rng = random.Random(1)
    texts, langs, labels = [], [], []
    for k in range(900):
        lang = rng.choice(sorted(LANGUAGES))
        parts = LANGUAGES[lang].split()
        words = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 80))]
        words = [w for w, before in zip(words[1:], words) if w != before]
        bad, toxic = rng.random() < 0.3, rng.random() < 0.3
        if toxic:
            for insult in rng.sample(["grobnik", "flurbast", "snarvel", "drumwit"], 2):
                words.insert(rng.randrange(len(words)), insult)
        if bad:
            words = [w for w in words for _ in range(4)]
        texts.append(" ".join(words))
        langs.append(lang)
        labels.append((k, int(not bad), int(toxic)))
    return documents(texts, langs=langs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


ODD = [None, "", " \n", "12345 !!", "grobnik " * 30_000]


def test_toxicity(spark, sample, documents):
    docs, labels = sample
    judge = toxicity.judged(spark, toxicity.fit(docs.where("doc_id < 600"), labels))
    rows = docs.where("doc_id >= 600").join(labels, "doc_id").select("toxic", judge(docs.text).alias("found")).collect()
    assert np.mean([(r.found.score >= 0.3) == r.toxic for r in rows]) > 0.97
    odd = documents(ODD)
    scores = [r[0].score for r in odd.select(judge(odd.text)).collect()]
    assert all(s < 0.3 for s in scores[:4]) and scores[4] > 0.3
    nothing = toxicity.fit(docs, labels.limit(0))
    assert docs.limit(3).select(toxicity.judged(spark, nothing)(docs.text)["score"]).distinct().collect()[0][0] == 0
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() < docs.count()


def test_block_search_equals_comparing_all():
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 700)
    # Terms 0 to 9 are common, 10 tells the label, and the others are rare.
    held = [np.unique(np.concatenate((rng.integers(0, 10, 6), rng.integers(11, 400, rng.integers(1, 9)), [10][: labels[k]]))) for k in range(700)]
    counts = [rng.integers(1, 5, len(t)) for t in held]
    index = toxicity.build_index(np.arange(700), labels, np.array([len(t) for t in held]), np.concatenate(held).astype(np.uint64), np.concatenate(counts))
    assert (index.rows >= 0).any() and (index.rows < 0).any() and sorted(index.ids) == list(range(700))

    def dense(terms, n):
        at, weights = index.vector(terms.astype(np.uint64), n)
        assert len(at) == len(terms)  # every term of every example is in the index
        return np.bincount(at, weights, len(index.terms))

    vectors = np.array([dense(t, n) for t, n in zip(held, counts)])
    for k in range(100):
        some = rng.random(len(held[k])) < 0.7
        some[0] = True
        at, weights = index.vector(held[k][some].astype(np.uint64), counts[k][some])
        (found, near), _ = index.nearest([(at, weights), (at[:1], weights[:1])], 10)
        every = vectors[:, at] @ weights
        assert np.allclose(near, np.sort(every)[::-1][:10], atol=1e-5)
        assert np.allclose(every[index.ids[found]], near, atol=1e-5)


def test_too_few_labels_keep_every_document(spark, documents):
    docs = documents([prose(k, 40) for k in range(40)])
    for marks in ([1] * 3, [0, 1] * 4, [1] * 40, [0] * 40, []):
        labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int")
        assert toxicity.without_toxic(docs, labels).count() == 40


def test_quality(spark, sample, documents):
    docs, labels = sample
    score = quality.scored(spark, quality.fit(docs.where("doc_id < 600"), labels))
    rows = docs.where("doc_id >= 600").join(labels, "doc_id").select("quality", score("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) > 0.95
    assert all(0 <= r[0] <= 1 for r in documents(ODD).select(score("text")).collect())
    blank = quality.scored(spark, quality.fit(docs, labels.limit(0)))
    assert {r[0] for r in docs.limit(5).select(blank("text")).collect()} == {0.5}


def test_language(spark, sample, documents):
    docs, _ = sample
    learnt = language.fit(docs.where("doc_id < 600"))
    find = language.identified(spark, learnt)
    rows = docs.where("doc_id >= 600").select("lang", find(docs.text).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in rows]) > 0.97
    odd = documents(ODD)
    found = [r[0] for r in odd.select(find(odd.text)).collect()]
    assert [r.lang for r in found[:4]] == ["und"] * 4 and found[4].lang in LANGUAGES
    mixed = documents([prose(1, 30), None, "?"], langs=[None] * 3)
    assert [r.doc_id for r in language.with_known_language(mixed).collect()] == [0]


def test_codewords_differ_in_half_of_their_bits():
    for n in (2, 4, 11, 100):
        codes = language.codewords(n)
        apart = [(a != b).sum() for k, a in enumerate(codes) for b in codes[:k]]
        assert min(apart) >= codes.shape[1] // 2 - 1
