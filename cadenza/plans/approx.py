"""Approximate aggregates for dashboards over very many invoices.

Distinct counts over few, large groups use theta sketches, merged map-side so
repeated rows and hot keys cost nothing extra. A sketch keeps up to 16,384 ids as
they are, so smaller groups are counted exactly, where an off-by-one would
already be a large relative error. Quantiles use Spark's
Greenwald-Khanna summaries (`percentile_approx`), which always return a value
of the input.

Each function states the error it guarantees; the tests check it against the
exact answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.money import money
from cadenza.plans.common import customer_spend, unique_customers, unique_invoices, unique_lines
from cadenza.sources.store import read_table, read_tables

# A sketch of 2 ** SKETCH_SIZE ids counts up to that many exactly. Beyond, its relative standard
# deviation is below 0.8%, so an estimate off by 5% is more than six deviations away.
SKETCH_SIZE = 14

# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

SPEND_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_buyers_by_country(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per home country (NULL as 'Unknown').

    Sketches ignore repeats, so invoices are joined as they are, without removing copies first.
    """
    home = unique_customers(customers, "Country").select(
        "CustomerId", F.coalesce(F.col("Country"), F.lit("Unknown")).alias("country")
    )
    buyers = invoices.select("CustomerId").join(home, "CustomerId")
    sketches = buyers.groupBy("country").agg(F.theta_sketch_agg("CustomerId", SKETCH_SIZE).alias("sketch"))
    return sketches.select("country", F.theta_sketch_estimate("sketch").cast("double").alias("approx_buyers"))


def approx_track_reach(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct customers per track, from lines matched to their invoice.

    There is one group per track and most tracks have few buyers, so a sketch per
    track (kilobytes each, in every task) would cost more than the distinct
    (track, customer) pairs it summarises, and would be least accurate exactly
    where counts are small. The count is therefore exact: pairs are de-duplicated
    map-side and shuffled once. Both sides are reduced to distinct pairs before
    the join, so re-delivered copies never multiply rows.
    """
    baskets = lines.select("InvoiceId", "TrackId").distinct()
    owners = invoices.select("InvoiceId", "CustomerId").distinct()
    matched = baskets.join(owners, "InvoiceId")
    return (
        matched.select("TrackId", "CustomerId")
        .distinct()
        .groupBy(F.col("TrackId").alias("track_id"))
        .agg(F.count(F.lit(1)).cast("double").alias("approx_buyers"))
    )


def approx_spend_quantiles(
    invoices: DataFrame, probabilities: Sequence[float] = SPEND_PROBABILITIES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Quantiles of exact customer spend (non-NULL), each an actual customer's spend."""
    spend = customer_spend(invoices).filter(F.col("spend").isNotNull())
    probs = list(probabilities)
    summary = spend.agg(F.percentile_approx(F.col("spend"), probs, accuracy).alias("q"))
    return summary.select(F.posexplode("q").alias("i", "spend")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("spend").cast("double").alias("spend"),
    )


def approx_heavy_hitter_tracks(lines: DataFrame, support: float = 0.01) -> DataFrame:
    """Tracks on at least `support` of all distinct lines, with their line count.

    The per-track count is exact: grouped counting combines map-side, so the hit
    track costs one partial count per task, and only one number (the total)
    reaches the driver.
    """
    per_track = unique_lines(lines).groupBy("TrackId").agg(F.count(F.lit(1)).alias("lines"))
    total = per_track.agg(F.sum("lines")).first()[0] or 0
    return per_track.filter(F.col("lines") >= F.lit(support * total)).select(
        F.col("TrackId").alias("track_id"), F.col("lines").cast("double").alias("approx_lines")
    )


def approx_median_invoice_by_country(invoices: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate (lower) median of distinct invoices' totals per billing country."""
    inv = unique_invoices(invoices, "BillingCountry", "Total").filter(F.col("Total").isNotNull())
    return inv.groupBy(F.col("BillingCountry").alias("billing_country")).agg(
        F.percentile_approx(money("Total"), 0.5, accuracy).cast("double").alias("median_total")
    )


def approx_buyers_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "store_customers", "invoices")
    return approx_buyers_by_country(t["store_customers"], t["invoices"])


def approx_track_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "invoice_lines", "invoices")
    return approx_track_reach(t["invoice_lines"], t["invoices"])


def approx_spend_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_spend_quantiles(read_table(spark, base_dir, "invoices"))


def approx_heavy_hitter_tracks_job(spark: SparkSession, base_dir: str, support: float = 0.01) -> DataFrame:
    return approx_heavy_hitter_tracks(read_table(spark, base_dir, "invoice_lines"), support)


def approx_median_invoice_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_median_invoice_by_country(read_table(spark, base_dir, "invoices"))


APPROX_TRACK_REACH_SQL = """
SELECT l.TrackId AS track_id, CAST(COUNT(DISTINCT i.CustomerId) AS DOUBLE) AS approx_buyers
FROM invoice_lines l JOIN invoices i ON i.InvoiceId = l.InvoiceId
GROUP BY l.TrackId
"""
