"""Column expressions: exact money, keyed hashing, tiers, bins and text."""

import hashlib
import unicodedata

from pyspark.sql import functions as F

from cadenza.functions.binning import AGE_EDGES, AGE_LABELS, bin_intervals, spend_tier
from cadenza.functions.hashing import keyed_hash, keyed_int
from cadenza.functions.money import mean_half_up, report_money
from cadenza.functions.text import fold_text, full_name, title_case


def test_keyed_hash_is_first_eight_md5_hex_digits(spark):
    df = spark.range(1, 200).select(F.col("id"), keyed_hash("id", 42).alias("h"), keyed_int("id", 18, 70, 42).alias("age"))
    for row in df.collect():
        h = int(hashlib.md5(f"42:{row['id']}".encode()).hexdigest()[:8], 16)
        assert row["h"] == h
        assert row["age"] == 18 + h % 53


def test_mean_half_up_is_exact(spark):
    df = spark.createDataFrame([(9, 8), (1, 3), (2, 3), (5, 2), (1, 1)], "t long, n long")
    got = [r[0] for r in df.select(mean_half_up("t", "n")).collect()]
    assert got == [1.13, 0.33, 0.67, 2.5, 1.0]


def test_report_money_rounds_half_up(spark):
    df = spark.createDataFrame([("0.125",), ("1.005",), ("2.994",)], "v string").select(
        report_money(F.col("v").cast("decimal(10,3)"))
    )
    assert [r[0] for r in df.collect()] == [0.13, 1.01, 2.99]


def test_tiers_are_left_closed_and_null_is_high(spark):
    df = spark.createDataFrame([("19.99",), ("20.00",), ("39.99",), ("40.00",), (None,)], "v string")
    got = [r[0] for r in df.select(spend_tier(F.col("v").cast("decimal(18,2)"))).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "High"]


def test_age_bins_are_right_closed(spark):
    df = spark.createDataFrame([(17,), (18,), (25,), (26,), (55,), (56,), (70,), (71,)], "a int")
    got = [r[0] for r in df.select(bin_intervals("a", AGE_EDGES, AGE_LABELS)).collect()]
    assert got == [None, "18-25", "18-25", "26-35", "46-55", "56-70", "56-70", None]


def test_title_case_and_full_name(spark):
    df = spark.createDataFrame([("O'NEIL", "van der berg"), ("mcX", None)], "a string, b string")
    got = df.select(title_case("a"), title_case("b"), full_name("a", "b")).collect()
    assert tuple(got[0]) == ("O'neil", "Van Der Berg", "O'NEIL van der berg")
    assert tuple(got[1]) == ("Mcx", None, None)


def test_fold_text_merges_case_spaces_and_accent_forms(spark):
    composed = "Côte d’Ivoire"
    decomposed = unicodedata.normalize("NFD", composed)
    df = spark.createDataFrame([(composed,), ("  CÔTE D’IVOIRE ",), (decomposed,), (None,), ("a  b",)], "v string")
    got = [r[0] for r in df.select(fold_text("v")).collect()]
    assert got[0] == got[1] == got[2] == "côte d’ivoire"
    assert got[3] is None
    assert got[4] == "a  b"
