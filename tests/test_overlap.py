"""Related artists and the most similar sets, against a comparison of all pairs."""

import random

import pytest

from cadenza.operators.overlap import most_similar_sets
from cadenza.operators.shared import shared_members
from cadenza.plans import baskets
from oracle import assert_same_rows, run_sql


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_related_artists_match_equivalent_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(baskets.related_artists_job(spark, base), run_sql(base, baskets.RELATED_ARTISTS_SQL))


def plain(sets, k, min_shared):
    found = []
    for a, x in sets.items():
        scored = sorted((-len(x & y) / len(x | y), b, len(x & y)) for b, y in sets.items() if b != a and len(x & y) >= min_shared)
        found += [(a, b, shared, -s, rank) for rank, (s, b, shared) in enumerate(scored[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("busy", [1, 5, 1000])
@pytest.mark.parametrize("min_shared", [1, 2])
def test_busy_members_change_nothing(spark, busy, min_shared):
    rng = random.Random(busy)
    sets = {a: {m for m in range(40) if rng.random() < 0.06} | {100} | ({101, 102} if a % 3 else set()) for a in range(70)}
    rows = [(a, m) for a, x in sets.items() for m in x] * 2 + [(None, 1), (3, None)]
    got = most_similar_sets(spark.createDataFrame(rows, "item long, member long"), 4, min_shared, busy)
    assert sorted((r.a, r.b, r.shared, r.similarity, r.rank) for r in got.collect()) == plain(sets, 4, min_shared)


def test_one_buyer_of_everything_pairs_nothing(spark):
    rows = spark.range(3000).selectExpr("id AS item", "-1L AS member").union(spark.range(3000).selectExpr("id", "id div 2"))
    got = most_similar_sets(rows, 10)
    assert got.count() == 3000 and got.where("shared = 2 AND similarity = 1").count() == 3000


def test_sets_with_many_busy_members_give_only_the_best_pairs(spark):
    # 400 sets of 60 members that half of the sets hold: nearly every two sets share some.
    rows = spark.range(400).selectExpr("id AS item", "explode(sequence(0, 119)) AS member").where("xxhash64(item, member) % 2 = 0")

    def first_column(shared, size_a, size_b):
        row = (shared[:, 0] > 0).nonzero()[0]
        yield row, row * 0

    found = shared_members(rows, first_column, 100).collect()
    assert 0 < len(found) <= 400 * 5
    members = {}
    for r in rows.collect():
        members.setdefault(r["item"], set()).add(r["member"])
    assert all(r.shared == len(members[r.a] & members[r.b]) and (r.size_a, r.size_b) == (len(members[r.a]), len(members[r.b])) for r in found)
