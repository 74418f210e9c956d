"""Customer cohorts, revenue over calendar periods and artists' quarterly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.money import money, report_money
from cadenza.plans.common import lines_with_invoice, unique_invoices
from cadenza.sources.store import read_table, read_tables

# ---------------------------------------------------------------- customer_cohort_retention


def customer_cohort_retention(invoices: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first invoice, and how many buy in each later month.

    One row per (cohort_month, months_since) with a buying customer:
    active_customers = distinct customers of the cohort with an invoice in that
    month, cohort_size = customers whose first invoice fell in cohort_month.
    Invoices are reduced to distinct (customer, month) pairs before anything
    meets per customer, so the heaviest buyer is at most one row per month.
    """
    months = (
        unique_invoices(invoices, "CustomerId", "InvoiceDate")
        .select("CustomerId", F.trunc(F.col("InvoiceDate").cast("date"), "month").alias("month"))
        .distinct()
    )
    first = months.groupBy("CustomerId").agg(F.min("month").alias("cohort_month"))
    active = months.join(first, "CustomerId").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "CustomerId",
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "active_customers", "cohort_size")
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT CustomerId, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month
           FROM (SELECT DISTINCT * FROM invoices)),
f AS (SELECT CustomerId, MIN(month) AS cohort_month FROM m GROUP BY CustomerId),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, s.cohort_size
FROM m JOIN f ON f.CustomerId = m.CustomerId JOIN s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, months_since, s.cohort_size
"""


def customer_cohort_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cohort_retention(read_table(spark, base_dir, "invoices"))


# ---------------------------------------------------------------- revenue_rollup_by_period


def revenue_rollup_by_period(invoices: DataFrame) -> DataFrame:
    """Invoices and exact revenue per billing country by month, with subtotals per
    country and year, per country, and a grand total (a rollup).

    `level` names the grouping: 'month', 'year', 'country' or 'all'; columns that
    a level sums over are NULL, and a NULL billing country in a 'month', 'year'
    or 'country' row is the missing-country group itself.
    """
    inv = unique_invoices(invoices, "BillingCountry", "InvoiceDate", "Total").select(
        "BillingCountry", F.year("InvoiceDate").alias("year"), F.month("InvoiceDate").alias("month"), "Total"
    )
    rolled = inv.rollup("BillingCountry", "year", "month").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum(money("Total")).alias("exact"),
    )
    level = (
        F.when(F.col("gid") == 0, "month").when(F.col("gid") == 1, "year").when(F.col("gid") == 3, "country").otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        F.col("BillingCountry").alias("billing_country"),
        "year",
        "month",
        "invoice_count",
        report_money("exact").alias("total_revenue"),
    )


REVENUE_ROLLUP_BY_PERIOD_SQL = """
WITH i AS (SELECT BillingCountry, year(InvoiceDate) AS year, month(InvoiceDate) AS month, Total
           FROM (SELECT DISTINCT * FROM invoices))
SELECT CASE grouping(BillingCountry, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country'
            ELSE 'all' END AS level,
       BillingCountry AS billing_country, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       COUNT(*) AS invoice_count, CAST(ROUND(SUM(Total), 2) AS DOUBLE) AS total_revenue
FROM i GROUP BY ROLLUP (BillingCountry, year, month)
"""


def revenue_rollup_by_period_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_rollup_by_period(read_table(spark, base_dir, "invoices"))


# ---------------------------------------------------------------- artist_revenue_trend


def artist_revenue_trend(
    lines: DataFrame, invoices: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame
) -> DataFrame:
    """Each artist's exact line revenue per calendar quarter of the invoice date, with
    the change against the artist's previous quarter that had sales.

    Lines are combined per (invoice, track), then per (quarter, track), before the
    catalogue joins; the previous-quarter lookup is a window per artist.
    """
    per_track = (
        lines_with_invoice(lines, invoices, "InvoiceDate")
        .withColumn("quarter", F.trunc(F.col("InvoiceDate").cast("date"), "quarter"))
        .groupBy("quarter", "TrackId")
        .agg(F.sum("revenue").alias("revenue"))
    )
    per_artist = (
        per_track.join(tracks.select("TrackId", "AlbumId"), "TrackId")
        .join(albums.select("AlbumId", "ArtistId"), "AlbumId")
        .groupBy("ArtistId", "quarter")
        .agg(F.sum("revenue").alias("revenue"))
        .join(artists.select("ArtistId", F.col("Name").alias("artist_name")), "ArtistId")
    )
    previous = F.lag("revenue").over(Window.partitionBy("ArtistId").orderBy("quarter"))
    return per_artist.select(
        F.col("ArtistId").alias("artist_id"),
        "artist_name",
        "quarter",
        report_money("revenue").alias("total_revenue"),
        report_money(F.col("revenue") - previous).alias("change"),
    )


ARTIST_REVENUE_TREND_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines), i AS (SELECT DISTINCT InvoiceId, InvoiceDate FROM invoices),
s AS (SELECT ar.ArtistId, ar.Name AS artist_name, CAST(date_trunc('quarter', i.InvoiceDate) AS DATE) AS quarter,
             SUM(l.UnitPrice * l.Quantity) AS rev
      FROM l JOIN i ON i.InvoiceId = l.InvoiceId JOIN tracks t ON t.TrackId = l.TrackId
      JOIN albums al ON al.AlbumId = t.AlbumId JOIN artists ar ON ar.ArtistId = al.ArtistId
      GROUP BY 1, 2, 3)
SELECT ArtistId AS artist_id, artist_name, quarter, CAST(ROUND(rev, 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND(rev - LAG(rev) OVER (PARTITION BY ArtistId ORDER BY quarter), 2) AS DOUBLE) AS change
FROM s
"""


def artist_revenue_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "invoice_lines", "invoices", "tracks", "albums", "artists")
    return artist_revenue_trend(t["invoice_lines"], t["invoices"], t["tracks"], t["albums"], t["artists"])


# ---------------------------------------------------------------- customer_churn_risk


def customer_churn_risk(invoices: DataFrame, factor: float = 3.0) -> DataFrame:
    """Customers whose silence since their last invoice is far beyond their usual gap.

    A customer's usual gap is the mean time between its invoices,
    (last - first) / (invoices - 1), which needs only per-customer aggregates
    (no window over a customer's invoices, so a heavy buyer is one partial
    aggregate per task). Silence is measured up to the latest invoice date of
    the whole table. Customers with at least two invoices whose silence exceeds
    `factor` times their usual gap are returned, longest relative silence first.
    """
    inv = unique_invoices(invoices, "CustomerId", "InvoiceDate")
    per_customer = inv.groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.min("InvoiceDate").alias("first_invoice"),
        F.max("InvoiceDate").alias("last_invoice"),
    )
    as_of = inv.agg(F.max("InvoiceDate")).first()[0]
    if as_of is None:
        return empty_churn_result(invoices)
    span = F.expr("timestampdiff(SECOND, first_invoice, last_invoice)")
    silence = F.expr(f"timestampdiff(SECOND, last_invoice, TIMESTAMP_NTZ '{as_of.isoformat(sep=' ')}')")
    scored = per_customer.filter(F.col("invoice_count") >= 2).select(
        F.col("CustomerId").alias("customer_id"),
        "invoice_count",
        "last_invoice",
        (span / (F.col("invoice_count") - 1) / F.lit(86400.0)).alias("usual_gap_days"),
        (silence / F.lit(86400.0)).alias("silent_days"),
    )
    return scored.filter(
        (F.col("usual_gap_days") > 0) & (F.col("silent_days") > F.lit(factor) * F.col("usual_gap_days"))
    ).orderBy((F.col("silent_days") / F.col("usual_gap_days")).desc(), F.col("customer_id"))


def empty_churn_result(invoices: DataFrame) -> DataFrame:
    """The result shape of customer_churn_risk, with no rows (for an empty invoice table)."""
    return invoices.sparkSession.createDataFrame(
        [], "customer_id bigint, invoice_count bigint, last_invoice timestamp_ntz, usual_gap_days double, silent_days double"
    )


CUSTOMER_CHURN_RISK_SQL = """
WITH i AS (SELECT DISTINCT CustomerId, InvoiceId, InvoiceDate FROM invoices),
a AS (SELECT MAX(InvoiceDate) AS as_of FROM i),
c AS (SELECT CustomerId, COUNT(*) AS invoice_count, MIN(InvoiceDate) AS f, MAX(InvoiceDate) AS l FROM i GROUP BY CustomerId),
s AS (SELECT CustomerId AS customer_id, invoice_count, l AS last_invoice,
             date_diff('second', f, l) / (invoice_count - 1) / 86400.0 AS usual_gap_days,
             date_diff('second', l, (SELECT as_of FROM a)) / 86400.0 AS silent_days
      FROM c WHERE invoice_count >= 2)
SELECT * FROM s WHERE usual_gap_days > 0 AND silent_days > 3 * usual_gap_days
ORDER BY silent_days / usual_gap_days DESC, customer_id
"""


def customer_churn_risk_job(spark: SparkSession, base_dir: str, factor: float = 3.0) -> DataFrame:
    return customer_churn_risk(read_table(spark, base_dir, "invoices"), factor)
