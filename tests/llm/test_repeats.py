"""Removing repeated passages against a search for every string of 100 bytes."""

import random

import numpy as np
import pytest

from cadenza.llm import repeats
from cadenza.llm.repeats import AnchorFinder, without_repeats
from made_text import prose


def plain_removal(rows):
    """`rows` are (id, text) in stored order: kept bytes, removed bytes and runs for each."""
    seen, results = set(), {}
    for k in sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0] or 0, k)):
        data = (rows[k][1] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        results[k] = (rows[k][0], kept, sum(gone), sum(g and not before for g, before in zip(gone, b"\0" + gone)))
    return sorted(results.values(), key=str)


def made_rows():
    rng = random.Random(4)
    passages = [prose(k, 40) for k in range(6)]
    texts = [" ".join(rng.choice([prose(rng.randrange(10**6), rng.randint(1, 60)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 50) :]]) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    texts += [texts[3], texts[3] + "!", None, "", "é" * 49, "é" * 50, "é" * 51, "x" * 99, "x" * 100, "x" * 5000, "ab" * 3000, texts[5] * 3]
    ids = list(range(100, 100 + len(texts)))
    rng.shuffle(ids)
    ids[7], ids[8], ids[9] = None, None, ids[10]  # ids are missing or occur twice
    return ids, texts


@pytest.mark.parametrize("hot, piece", [(50_000, 1 << 18), (3, 400)])
def test_removal_matches_plain_search(documents, monkeypatch, hot, piece):
    monkeypatch.setattr(repeats, "HOT", hot)  # 3: most passages count as very common
    monkeypatch.setattr(repeats, "PIECE", piece)
    monkeypatch.setattr(repeats, "BATCH", 100)
    ids, texts = made_rows()
    got = [(r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in without_repeats(documents(texts, ids=ids).coalesce(2)).collect()]
    assert sorted(got, key=str) == plain_removal(list(zip(ids, texts)))


def test_every_window_has_one_anchor():
    text = np.frombuffer(prose(9, 3000).encode(), np.uint8)
    _, place, first, last = AnchorFinder()(text)
    assert np.array_equal(np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)]), np.arange(len(text) - 99))
    assert (last <= place).all() and (place - first <= 60).all()


def test_no_documents(documents):
    assert without_repeats(documents([])).count() == 0
