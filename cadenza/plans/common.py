"""Shared inputs of the reports: de-duplicated facts and per-key pre-aggregates.

Facts arrive with re-delivered exact copies, so every report de-duplicates them
first. The store promises that rows sharing a key column are copies, so each
helper de-duplicates a narrow projection that still contains the key.

Reports per track aggregate the lines before they meet any dimension, so a hot
track is combined map-side. Reports that need the invoice join the distinct lines
directly: few invoices repeat a track, so grouping first would only move all lines
once more. No step repartitions by a business key on its own; shuffles are
the planner's, which adaptive execution can split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import line_revenue, money


def unique_lines(lines: DataFrame, *extra: str) -> DataFrame:
    """Distinct invoice lines: id, track, exact revenue and quantity (+ extra columns)."""
    cols = ["InvoiceLineId", "TrackId", "UnitPrice", "Quantity", *extra]
    return lines.select(*dict.fromkeys(cols)).distinct()


def unique_invoices(invoices: DataFrame, *cols: str) -> DataFrame:
    """Distinct invoices projected on InvoiceId and `cols`."""
    keep = ["InvoiceId", *[c for c in cols if c != "InvoiceId"]]
    return invoices.select(*keep).distinct()


def unique_customers(customers: DataFrame, *cols: str) -> DataFrame:
    keep = ["CustomerId", *[c for c in cols if c != "CustomerId"]]
    return customers.select(*keep).distinct()


def track_sales(lines: DataFrame) -> DataFrame:
    """Per TrackId: exact revenue (NULL if every product is NULL), units and line count."""
    return (
        unique_lines(lines)
        .groupBy("TrackId")
        .agg(
            F.sum(line_revenue()).alias("revenue"),
            F.sum(F.col("Quantity").cast("long")).alias("units"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def customer_spend(invoices: DataFrame) -> DataFrame:
    """Per CustomerId of invoices: exact spend (NULL if all totals are NULL) and invoice count."""
    return (
        unique_invoices(invoices, "CustomerId", "Total")
        .groupBy("CustomerId")
        .agg(
            F.sum(money("Total")).alias("spend"),
            F.count(F.lit(1)).alias("invoice_count"),
        )
    )


def lines_with_invoice(lines: DataFrame, invoices: DataFrame, *invoice_cols: str) -> DataFrame:
    """Distinct lines (InvoiceId, TrackId, revenue, line_count = 1) with their invoice; lines of unknown invoices drop.

    The join shuffles on InvoiceId as the planner requires it, so adaptive
    execution can split a partition that one very large invoice makes skewed.
    """
    sold = unique_lines(lines, "InvoiceId").select(
        "InvoiceId", "TrackId", line_revenue().alias("revenue"), F.lit(1).cast("bigint").alias("line_count")
    )
    return sold.join(unique_invoices(invoices, *invoice_cols), "InvoiceId")
