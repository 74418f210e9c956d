"""Reports stay exact when one invoice, customer or track holds a third of all rows.

The test builds its own skewed copy of the sf0.01 tables: an invented bulk
invoice carrying as many lines as all other invoices together, re-delivered
copies of it, and all of it billed to one customer.
"""

import os

import pytest
from pyspark.sql import functions as F

from cadenza.plans import approx, baskets, countries, customers, sales
from oracle import assert_same_rows, run_sql

BULK_INVOICE = 99_999_999
HOT_CUSTOMER = 1


@pytest.fixture(scope="module")
def skewed_dir(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    names = ["artists", "albums", "tracks", "genres", "media_types", "employees", "store_customers", "playlists", "playlist_tracks"]
    for name in names:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(os.path.join(out, f"{name}.parquet"))
    invoices = spark.read.parquet(f"{sf001}/invoices.parquet")
    lines = spark.read.parquet(f"{sf001}/invoice_lines.parquet")
    n = lines.count()
    tracks = [r[0] for r in spark.read.parquet(f"{sf001}/tracks.parquet").select("TrackId").orderBy("TrackId").collect()]
    bulk_lines = spark.range(n).select(
        (F.col("id") + F.lit(10_000_000_000)).alias("InvoiceLineId"),
        F.lit(BULK_INVOICE).cast("bigint").alias("InvoiceId"),
        F.element_at(F.array(*[F.lit(t) for t in tracks[:300]]), (F.col("id") % 300 + 1).cast("int")).alias("TrackId"),
        F.lit("0.99").cast("decimal(18,2)").alias("UnitPrice"),
        (F.col("id") % 3).cast("int").alias("Quantity"),
    )
    bulk_invoice = invoices.limit(1).select(
        F.lit(BULK_INVOICE).cast("bigint").alias("InvoiceId"),
        F.lit(HOT_CUSTOMER).cast("bigint").alias("CustomerId"),
        *[c for c in invoices.columns if c not in ("InvoiceId", "CustomerId")],
    )
    # The bulk invoice arrives three times (re-delivered copies).
    all_invoices = invoices.unionByName(bulk_invoice).unionByName(bulk_invoice).unionByName(bulk_invoice)
    all_lines = lines.unionByName(bulk_lines).unionByName(bulk_lines.limit(1000))
    all_invoices.write.parquet(os.path.join(out, "invoices.parquet"))
    all_lines.write.parquet(os.path.join(out, "invoice_lines.parquet"))
    return out


CASES = [
    ("genre_revenue_by_country", sales.genre_revenue_by_country_job, sales.GENRE_REVENUE_BY_COUNTRY_SQL, False),
    ("top_artists_per_country", sales.top_artists_per_country_job, sales.TOP_ARTISTS_PER_COUNTRY_SQL, False),
    ("top_tracks", sales.top_tracks_job, sales.TOP_TRACKS_SQL, True),
    ("segment_genre_counts", customers.segment_genre_counts_job, customers.SEGMENT_GENRE_COUNTS_SQL, False),
    ("country_summary", customers.country_summary_job, customers.COUNTRY_SUMMARY_SQL, True),
    ("track_reach", baskets.track_reach_job, baskets.TRACK_REACH_SQL, True),
    ("track_copurchase_pairs", baskets.track_copurchase_pairs_job, baskets.TRACK_COPURCHASE_PAIRS_SQL, True),
    ("approx_track_reach", approx.approx_track_reach_job, approx.APPROX_TRACK_REACH_SQL, False),
    ("late_invoice_report", countries.late_invoice_report_job, countries.LATE_INVOICE_REPORT_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_exact_under_skew(spark, skewed_dir, name, job, sql, ordered):
    assert_same_rows(job(spark, skewed_dir), run_sql(skewed_dir, sql), ordered=ordered)
