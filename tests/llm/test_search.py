"""Ranked search against a plain version of the scoring rule."""

import math
import random
import re

import pytest

from cadenza.llm import search
from cadenza.llm.search import ranked_documents, shared_sums, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k=10):
    """`docs` are (id, text), `items` are id -> texts."""
    split = [(i, plain_terms(t)) for i, t in docs]
    split = [(i, t) for i, t in split if t]
    n, length = len(split), sum(len(t) for _, t in split)
    found = []
    for item, texts in items.items():
        scored = []
        for doc, words in split:
            m, score = 10 + 90 * len(words) * n // length, 0
            for term in {t for text in texts for t in plain_terms(text)}:
                tf, df = words.count(term), sum(term in w for _, w in split)
                if tf:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        found += [(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:k])]
    return sorted(found, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def texts_of(rng, n):
    words = ["The", "sea", "É", "élan", "x1", "ÄB", "night", "rain", "2024", "of", "stone", "moss", "İ"]
    return [" ,".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 30))) for _ in range(n)]


@pytest.mark.parametrize("block_terms", [1 << 17, 40])
def test_ranking_matches_plain_version(spark, documents, monkeypatch, block_terms):
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    rng = random.Random(3)
    texts = texts_of(rng, 300) + [None, "", "...", "sea " * 3000, "night sea", "night sea", "night-sea"]
    ids = list(range(len(texts)))
    ids[5], ids[6] = None, 7  # an id is missing, another one occurs twice
    items = [(k, t) for k, t in enumerate(texts_of(rng, 25))] + [(90, None), (91, "unknown words"), (92, "night"), (92, "SEA night"), (None, "moss")]
    rows = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in ranked_documents(documents(texts, ids=ids), rows).collect()]
    grouped = {}
    for item, text in items:
        grouped.setdefault(item, []).append(text)
    assert sorted(got, key=lambda r: (r[0] is not None, r[0] or 0, r[1])) == plain_ranking(list(zip(ids, texts)), grouped)


def test_no_documents_or_items(spark, documents):
    items = spark.createDataFrame([(1, "sea")], "item_id long, text string")
    assert ranked_documents(documents([]), items).count() == 0
    assert ranked_documents(documents(["sea"]), items.limit(0)).count() == 0


def test_long_text_is_cut_between_terms(monkeypatch):
    monkeypatch.setattr(search, "PIECE", 7)
    text = "Alpha beta " + "x" * 200 + " é-gamma" * 30 + " end"
    assert [t.decode() for part in terms(text.encode()) for t in part] == plain_terms(text)


def test_shared_parts_are_summed_once():
    items = [[0, 1, 2, 5], [0, 1, 2, 6], [0, 1, 7], [], [3]]
    rounds, left = shared_sums(items, 8)
    parts = [{k} for k in range(8)]
    for a, b in rounds:
        parts += [parts[x] | parts[y] for x, y in zip(a, b)]
    assert [sorted(set().union(*(parts[p] for p in item))) for item in left] == items
    assert sum(len(a) for a, _ in rounds) + sum(max(len(i) - 1, 0) for i in left) < sum(max(len(i) - 1, 0) for i in items)
