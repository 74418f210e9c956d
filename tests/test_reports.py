"""Customer, catalogue, quality, country, basket and people reports against their equivalent SQL."""

import pytest

from cadenza.plans import  people, quality, royalties


def test_shares_of_composers_add_up_to_the_cent(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, "1.00", 1), (2, 1, 2, "-0.50", 1), (3, 1, 3, "0.99", 2), (4, 1, 9, "0.10", 1), (5, 1, 4, None, 1), (6, 7, 1, "5.00", 1)],
        "InvoiceLineId int, InvoiceId int, TrackId int, UnitPrice string, Quantity int",
    )
    invoices = spark.createDataFrame([(1, "2024-05-06")], "InvoiceId int, InvoiceDate string").selectExpr("InvoiceId", "CAST(InvoiceDate AS TIMESTAMP) AS InvoiceDate")
    tracks = spark.createDataFrame([(1, "B, A / C & B"), (2, "A/B/C"), (3, " , & "), (4, "D")], "TrackId int, Composer string")
    rows = royalties.composer_royalties(lines, invoices, tracks).collect()
    # 100 cents are 34 + 33 + 33; -50 cents are -17 each and one cent back to the first.
    assert {r.composer: (r.track_count, str(r.amount)) for r in rows} == {
        "A": (2, "0.17"), "B": (2, "0.17"), "C": (2, "0.16"), None: (2, "2.08"), "D": (1, "0.00")
    }
    assert {str(r.quarter) for r in rows} == {"2024-04-01"}
