"""Operators on invented inputs: components, reporting chains, top-k pairs, top-k and ranks."""

from pyspark.sql import functions as F

from cadenza.operators.components import connected_components
from cadenza.operators import pairs
from cadenza.operators.pairs import pairs_within, top_cooccurring_pairs
from cadenza.operators.relational import top_k, top_per_group
from cadenza.plans import people
from cadenza.sources.store import stored


def test_components_of_a_long_chain_a_circle_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 400)]
    circle = [(1000 + k, 1000 + (k + 1) % 9) for k in range(9)]
    star = [(5000, 2000 + k) for k in range(500)]
    links = spark.createDataFrame(chain + circle + star + [(7, 7), (401, 100)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links, stored).collect()}
    expected = {k: 100 for k in range(100, 402)} | {1000 + k: 1000 for k in range(9)} | {k: 2000 for k in [5000, *range(2000, 2500)]}
    assert got == expected


def test_ancestors_of_a_deep_chain_and_a_circle(spark):
    # An invented tree: 300 levels below employee 0, and three employees who report to each other.
    rows = [(0, None), *((k, k - 1) for k in range(1, 301)), (901, 902), (902, 903), (903, 901)]
    got = {tuple(r) for r in people.ancestor_pairs(spark.createDataFrame(rows, "EmployeeId long, ReportsTo long")).collect()}
    circle = {(a, b) for a in (901, 902, 903) for b in (901, 902, 903) if a != b}
    assert got == {(k, a) for k in range(301) for a in range(k)} | circle


def test_top_pairs_match_brute_force(spark):
    # Invented baskets with a hot item in nearly every basket and a tie at the cut.
    rows = [(b, i) for b in range(60) for i in {0, b % 5 + 1, b % 7 + 10, b % 3 + 20}]
    df = spark.createDataFrame(rows, "basket int, item int")
    counts = {}
    baskets = {}
    for b, i in rows:
        baskets.setdefault(b, set()).add(i)
    for items in baskets.values():
        ordered = sorted(items)
        for x in range(len(ordered)):
            for y in range(x + 1, len(ordered)):
                counts[(ordered[x], ordered[y])] = counts.get((ordered[x], ordered[y]), 0) + 1
    for k in (1, 5, 17, 1000):  # the last asks for more pairs than there are
        expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        got = [((r["item_a"], r["item_b"]), r["pair_count"]) for r in top_cooccurring_pairs(df, "basket", "item", k).collect()]
        assert got == expected


def test_a_huge_group_is_paired_by_several_tasks(spark):
    rows = spark.range(3500).selectExpr("'hot' AS g", "id").union(spark.range(5).selectExpr("'small'", "id")).union(spark.range(2).selectExpr("NULL", "id"))
    found = pairs_within(rows, ["g"], "id", "a", "b")
    assert {r["g"]: r["count"] for r in found.distinct().groupBy("g").count().collect()} == {"hot": 3500 * 3499 // 2, "small": 10}
    assert found.count() == 3500 * 3499 // 2 + 10
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        busy = found.where("g = 'hot'").groupBy(F.spark_partition_id()).count().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert busy > 1


def test_top_pairs_do_not_depend_on_tiles(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE", 2)
    rows = spark.range(400).selectExpr("id % 40 AS basket", "(id * id + id DIV 7) % 23 AS item")
    tiled = [tuple(r) for r in top_cooccurring_pairs(rows, "basket", "item", 30).collect()]
    monkeypatch.setattr(pairs, "TILE", 1000)
    assert tiled == [tuple(r) for r in top_cooccurring_pairs(rows, "basket", "item", 30).collect()]


def test_pairs_counted_in_blocks_are_those_of_a_join(spark, monkeypatch):
    rows = spark.range(4000).selectExpr("id % 20 AS basket", "(id * id + id DIV 7) % 90 AS item")
    joined = [tuple(r) for r in top_cooccurring_pairs(rows, "basket", "item", 30).collect()]
    monkeypatch.setattr(pairs, "PAIRS_TO_JOIN", 0)
    monkeypatch.setattr(pairs, "pairs_within", None)  # many pairs must not become rows
    assert joined == [tuple(r) for r in top_cooccurring_pairs(rows, "basket", "item", 30).collect()]


def test_top_k_and_top_per_group_keep_ties_only_when_asked(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 4), ("b", 4, 1)], "g string, id int, v int")
    assert [r["id"] for r in top_k(df, [F.col("v").desc(), F.col("id").asc()], 2).collect()] == [1, 2]
    ties = sorted((r["g"], r["id"]) for r in top_per_group(df, ["g"], [F.col("v").desc()], keep_ties=True).collect())
    assert ties == [("a", 1), ("a", 2), ("b", 4)]
    one = sorted((r["g"], r["id"]) for r in top_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], keep_ties=False).collect())
    assert one == [("a", 1), ("b", 4)]
