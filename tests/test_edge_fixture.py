"""Reports on the hand-sized store, with results worked out by hand."""

import pytest

from cadenza.plans import customers, sales
from fixture import frames


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_countries_counts_non_buyers_and_fills_unknown(t):
    assert rows(sales.top_countries_by_customers(t["store_customers"])) == [("Norway", 2), ("Peru", 2), ("Unknown", 1)]


def test_revenue_by_country_uses_billing_country(t):
    assert rows(sales.revenue_by_country(t["invoices"])) == [("Peru", 47.49), ("Chile", 40.0), ("Norway", 32.49)]


def test_top_tracks_per_id_drops_track_without_album(t):
    got = rows(sales.top_tracks(t["invoice_lines"], t["tracks"], t["albums"], t["artists"]))
    assert got == [('Say "Hi", Jo', "South", 47.5), ("Intro", "North", 19.99), ("Intro", "North", 12.5)]


def test_top_tracks_by_name_merges_namesakes(t):
    got = rows(sales.top_tracks_by_name(t["invoice_lines"], t["tracks"], t["albums"], t["artists"]))
    assert got == [('Say "Hi", Jo', "South", 47.5), ("Intro", "North", 32.49)]


def test_top_customers_null_name_and_no_cleaning(t):
    got = rows(sales.top_customers(t["invoices"], t["store_customers"]))
    assert got == [("cy ng", 40.0), (None, 39.99), ("BO van dam", 20.0), ("ada o'neil", 19.99)]


def test_top_genres_rolls_up(t):
    assert rows(sales.top_genres(t["invoice_lines"], t["tracks"], t["genres"])) == [
        ("Jazz", 47.5),
        ("Folk", 39.99),
        ("Rock", 32.49),
    ]


def test_segments_tier_boundaries(t):
    got = sorted(rows(customers.customer_segments(t["invoices"])))
    assert got == [(1, 19.99, 1, "Low"), (2, 20.0, 2, "Medium"), (3, 40.0, 1, "High"), (4, 39.99, 1, "Medium")]


def test_segment_summary_keeps_ties(t):
    got = rows(customers.segment_summary(t["invoices"], t["invoice_lines"], t["tracks"], t["genres"]))
    assert got == [
        ("High", 1.0, "Jazz"),
        ("Low", 1.0, "Rock"),
        ("Medium", 1.5, "Folk"),
        ("Medium", 1.5, "Jazz"),
        ("Medium", 1.5, "Rock"),
    ]


def test_segment_summary_single_picks_smallest_name(t):
    got = rows(customers.segment_summary_single(t["invoices"], t["invoice_lines"], t["tracks"], t["genres"]))
    assert got == [("High", 1.0, "Jazz"), ("Low", 1.0, "Rock"), ("Medium", 1.5, "Folk")]


def test_chart_data_keeps_track_without_album(t):
    got = rows(sales.top_tracks_chart_data(t["invoice_lines"], t["tracks"]))
    assert got == [(102, 47.5, 'Say "Hi", Jo'), (103, 39.99, "Loose"), (100, 19.99, "Intro"), (101, 12.5, "Intro")]


def test_country_summary_counts_buyers_by_home_country(t):
    got = rows(customers.country_summary(t["store_customers"], t["invoices"]))
    assert got == [("Norway", 2, 39.99), ("Peru", 1, 39.99), ("Unknown", 1, 40.0)]


def test_results_do_not_depend_on_partitioning(spark, t):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows(sales.top_tracks(t["invoice_lines"], t["tracks"], t["albums"], t["artists"])))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
