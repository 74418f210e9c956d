"""Benchmark passages are found with words replaced, in short items and in any script."""

import random
import re
from itertools import combinations

import pytest

from cadenza.llm.decontamination import MASKS, benchmark_passages, short_masks, without_benchmark
from made_text import prose


@pytest.mark.parametrize("n", range(8, 16))
def test_some_seed_survives_wherever_words_are_replaced(n):
    replaced = n - -(-8 * n // 10)
    seeds = [{k + at for k in m} for m in MASKS for at in range(n - m[-1])] if n >= 13 else [set(m) for m, low, high in short_masks(8) if low <= n <= high]
    assert all(any(not seed & set(gone) for seed in seeds) for gone in combinations(range(n), replaced))


def plain_passages(texts, items):
    """Pairs of texts and items with an alignment in which 80% of 15 words (or of a shorter item) agree."""
    split = lambda t: re.findall(r"[一-鿿]|[a-z0-9]+", (t or "").lower())
    found = set()
    for d, text in enumerate(map(split, texts)):
        for i, item in enumerate(map(split, items)):
            size = min(15, len(item))
            if any(
                10 * sum(a == b for a, b in zip(text[s : s + size], item[t : t + size])) >= 8 * size
                for s in range(len(text) - size + 1) for t in range(len(item) - size + 1)
            ):
                found.add((d, i))
    return found


def test_passages_match_brute_force(spark, documents):
    rng = random.Random(3)
    letters = [chr(0x4E00 + k) for k in range(300)]
    items = [" ".join(rng.choice(prose(k, 60).split()) for _ in range(n)) for k, n in enumerate([8, 9, 10, 11, 12, 13, 14, 15, 22, 40])]
    items += ["".join(rng.choices(letters, k=n)) for n in (9, 12, 30)]  # made-up rows of characters without a space
    texts = []
    for _ in range(12):
        for item in items:
            chinese = item[0] in letters
            words = list(item) if chinese else item.split()
            for at in rng.sample(range(len(words)), rng.randint(0, max(len(words) // 4, 1))):
                words[at] = "替" if chinese else "other"
            around = "".join(rng.choices(letters, k=20)) if chinese else prose(rng.randint(100, 900), 20)
            texts.append(around + ("" if chinese else " ") + ("" if chinese else " ").join(words) + " " + around)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_passages(documents(texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == plain_passages(texts, items)


def test_text_that_many_items_share_is_one_weak_passage(spark, documents):
    rng = random.Random(4)
    unlike = lambda n: " ".join(f"w{rng.getrandbits(40)}" for _ in range(n))
    instruction = unlike(18)
    endings = [unlike(20) for _ in range(300)]
    items = [f"{instruction} {ending}" for ending in endings] + [unlike(5)]
    texts = [f"{unlike(30)} {instruction} {unlike(30)}" for _ in range(5)] + [f"so {items[7]} it", f"so {items[300]} it", endings[9]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_passages(documents(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.weak} == {*((k, 0) for k in range(6)), (6, 300)}
    assert {(r.doc_id, r.item_id) for r in found if not r.weak} == {(5, 7), (7, 9)}
    assert sorted(r.doc_id for r in without_benchmark(documents(texts), benchmark).collect()) == [0, 1, 2, 3, 4, 6]


def test_items_with_equal_texts_are_one(spark, documents):
    benchmark = spark.createDataFrame([(k, prose(5, 20)) for k in (9, 4, 6)] + [(None, prose(6, 20))], "item_id long, text string")
    found = benchmark_passages(documents([prose(5, 20), prose(6, 20)]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.weak) for r in found) == [(0, 4, False), (1, None, False)]
