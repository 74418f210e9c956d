"""Revenue over billing countries and time: shares and ranks, merged spellings,
calendar months, and invoices that arrived late.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.money import money, report_money
from cadenza.functions.text import fold_text
from cadenza.plans.common import unique_invoices
from cadenza.sources.store import read_table, stored

# ---------------------------------------------------------------- country_revenue_share


def country_sums(invoices: DataFrame) -> DataFrame:
    """Per BillingCountry as stored (NULL its own group): exact revenue and distinct invoices."""
    return (
        unique_invoices(invoices, "BillingCountry", "Total")
        .groupBy("BillingCountry")
        .agg(F.sum(money("Total")).alias("revenue"), F.count(F.lit(1)).alias("invoice_count"))
    )


def country_revenue_share(invoices: DataFrame) -> DataFrame:
    """Each billing country's exact revenue, its share of all revenue and its rank (1, 1, 3).

    The share and rank windows run over the aggregated countries only: one row
    per distinct billing-country spelling, never over invoices.
    """
    sums = country_sums(invoices)
    everything = Window.partitionBy()
    ranking = Window.orderBy(F.col("revenue").desc_nulls_last())
    return sums.select(
        F.col("BillingCountry").alias("billing_country"),
        report_money("revenue").alias("total_revenue"),
        (F.col("revenue").cast("double") / F.sum("revenue").over(everything).cast("double")).alias("share"),
        F.rank().over(ranking).cast("int").alias("revenue_rank"),
    )


COUNTRY_REVENUE_SHARE_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoices),
s AS (SELECT BillingCountry, SUM(Total) AS rev FROM i GROUP BY BillingCountry)
SELECT BillingCountry AS billing_country, CAST(ROUND(rev, 2) AS DOUBLE) AS total_revenue,
       CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER () AS DOUBLE) AS share,
       CAST(RANK() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM s
"""


def country_revenue_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_revenue_share(read_table(spark, base_dir, "invoices"))


# ---------------------------------------------------------------- cleaned_revenue_by_country


def cleaned_revenue_by_country(invoices: DataFrame) -> DataFrame:
    """Revenue per normalised billing country (NFC, lower case, trimmed); NULL its own group.

    Invoices are first combined per stored spelling, so the normalisation helper
    runs once per distinct spelling rather than once per invoice.
    """
    per_spelling = country_sums(invoices).withColumn("country_key", fold_text("BillingCountry"))
    merged = per_spelling.groupBy("country_key").agg(
        F.sum("invoice_count").alias("invoice_count"),
        F.count("BillingCountry").alias("spellings"),
        F.sum("revenue").alias("revenue"),
    )
    return merged.select(
        "country_key",
        F.col("invoice_count").cast("bigint"),
        F.col("spellings").cast("bigint"),
        report_money("revenue").alias("total_revenue"),
    )


CLEANED_REVENUE_BY_COUNTRY_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoices)
SELECT trim(lower(nfc_normalize(BillingCountry))) AS country_key, COUNT(DISTINCT InvoiceId) AS invoice_count,
       COUNT(DISTINCT BillingCountry) AS spellings, CAST(ROUND(SUM(Total), 2) AS DOUBLE) AS total_revenue
FROM i GROUP BY 1
"""


def cleaned_revenue_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned_revenue_by_country(read_table(spark, base_dir, "invoices"))


# ---------------------------------------------------------------- monthly_revenue_by_country


def monthly_revenue_by_country(invoices: DataFrame) -> DataFrame:
    """Invoices and exact revenue per billing country and calendar month of InvoiceDate."""
    inv = unique_invoices(invoices, "BillingCountry", "InvoiceDate", "Total")
    month = F.trunc(F.col("InvoiceDate").cast("date"), "month").alias("month")
    return (
        inv.groupBy(F.col("BillingCountry").alias("billing_country"), month)
        .agg(F.count(F.lit(1)).alias("invoice_count"), F.sum(money("Total")).alias("revenue"))
        .select("billing_country", "month", "invoice_count", report_money("revenue").alias("total_revenue"))
    )


MONTHLY_REVENUE_BY_COUNTRY_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoices)
SELECT BillingCountry AS billing_country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month,
       COUNT(DISTINCT InvoiceId) AS invoice_count, CAST(ROUND(SUM(Total), 2) AS DOUBLE) AS total_revenue
FROM i GROUP BY 1, 2
"""


def monthly_revenue_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_revenue_by_country(read_table(spark, base_dir, "invoices"))


# ---------------------------------------------------------------- late_invoice_report


def late_invoices(invoices: DataFrame, threshold_seconds: int = 86400) -> DataFrame:
    """Invoices whose date is more than `threshold_seconds` before the latest date of an earlier id.

    The running maximum in id order is computed in blocks of consecutive ids: about as
    many blocks as a block has invoices, so neither a block nor the table of the blocks'
    own maxima outgrows one task. Inside a block a window computes the running maximum;
    that table gives the maximum over all earlier blocks.
    """
    from pyspark.ml.feature import Bucketizer

    # A missing id comes before all others, as it does in the window below.
    place = F.coalesce(F.col("InvoiceId").cast("double"), F.lit(-math.inf)).alias("place")
    inv = stored(unique_invoices(invoices, "InvoiceDate").select("*", place), "invoice-dates")
    blocks = math.isqrt(inv.count()) + 2
    cuts = inv.where("InvoiceId is not null").approxQuantile("place", [i / blocks for i in range(1, blocks)], 1 / (4 * blocks))
    splits = [-math.inf, *sorted(set(cuts or [0.0])), math.inf]
    blocked = Bucketizer(splits=splits, inputCol="place", outputCol="block").transform(inv)

    inside = Window.partitionBy("block").orderBy("InvoiceId").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = blocked.groupBy("block").agg(F.max("InvoiceDate").alias("block_max"))
    before_block = per_block.select("block", F.max("block_max").over(earlier).alias("before_block"))
    running = blocked.withColumn("before_row", F.max("InvoiceDate").over(inside)).join(before_block, "block")
    latest_before = F.greatest(F.col("before_row"), F.col("before_block"))
    micros = F.expr("timestampdiff(MICROSECOND, InvoiceDate, latest_before)")
    return (
        running.withColumn("latest_before", latest_before)
        .withColumn("lateness_us", micros)
        .filter(F.col("lateness_us") > F.lit(threshold_seconds * 1_000_000))
        .select(
            F.col("InvoiceId").alias("invoice_id"),
            F.col("InvoiceDate").alias("invoice_date"),
            F.floor(F.col("lateness_us") / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
        )
    )


LATE_INVOICE_REPORT_SQL = """
WITH i AS (SELECT DISTINCT InvoiceId, InvoiceDate FROM invoices),
m AS (SELECT InvoiceId, InvoiceDate,
             MAX(InvoiceDate) OVER (ORDER BY InvoiceId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM i)
SELECT InvoiceId AS invoice_id, InvoiceDate AS invoice_date,
       CAST(floor(date_diff('microsecond', InvoiceDate, prev) / 1000000) AS BIGINT) AS lateness_seconds
FROM m WHERE date_diff('microsecond', InvoiceDate, prev) > 86400000000
"""


def late_invoice_report_job(spark: SparkSession, base_dir: str, threshold_seconds: int = 86400) -> DataFrame:
    return late_invoices(read_table(spark, base_dir, "invoices"), threshold_seconds)
