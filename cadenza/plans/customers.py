"""Customer reports: spend segments, country summaries, age bands and lifetime value.

A customer's spend is the exact sum of its distinct invoices' totals. Invoices
are combined per customer before they meet the customer table, so the reseller
account that holds a few percent of all invoices is one pre-aggregated row in
every join, not a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.binning import AGE_EDGES, AGE_LABELS, DEFAULT_CUTS, bin_intervals, spend_tier
from cadenza.functions.hashing import keyed_int
from cadenza.functions.money import mean_half_up, money, report_money
from cadenza.operators.relational import top_k, top_per_group
from cadenza.plans.common import customer_spend, lines_with_invoice, unique_customers, unique_invoices
from cadenza.sources.store import read_table, read_tables

# ---------------------------------------------------------------- segments


def segments(invoices: DataFrame, cuts: Sequence = DEFAULT_CUTS) -> DataFrame:
    """Per CustomerId found in invoices: exact spend, invoice count and tier (tested on the exact sum)."""
    return customer_spend(invoices).withColumn("segment", spend_tier("spend", cuts))


def customer_segments(invoices: DataFrame, cuts: Sequence = DEFAULT_CUTS) -> DataFrame:
    """Spend, invoice count and tier of every customer with an invoice; 20.00 is Medium, 40.00 High."""
    return segments(invoices, cuts).select(
        F.col("CustomerId").alias("customer_id"),
        report_money("spend").alias("total_revenue"),
        F.col("invoice_count").alias("purchase_count"),
        "segment",
    )


CUSTOMER_SEGMENTS_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoices),
s AS (SELECT CustomerId, SUM(Total) AS spend, COUNT(DISTINCT InvoiceId) AS n FROM i GROUP BY CustomerId)
SELECT CustomerId AS customer_id, CAST(ROUND(spend, 2) AS DOUBLE) AS total_revenue, n AS purchase_count,
       CASE WHEN spend < 20 THEN 'Low' WHEN spend < 40 THEN 'Medium' ELSE 'High' END AS segment
FROM s
"""


def segment_avg_purchases(invoices: DataFrame, cuts: Sequence = DEFAULT_CUTS) -> DataFrame:
    """Mean invoice count per customer in each tier, exact and rounded half-up."""
    per_segment = segments(invoices, cuts).groupBy("segment").agg(
        F.sum("invoice_count").alias("invoices"), F.count(F.lit(1)).alias("customers")
    )
    return per_segment.select("segment", mean_half_up("invoices", "customers").alias("avg_purchases"))


SEGMENT_AVG_PURCHASES_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoices),
s AS (SELECT CustomerId, SUM(Total) AS spend, COUNT(DISTINCT InvoiceId) AS n FROM i GROUP BY CustomerId),
g AS (SELECT CASE WHEN spend < 20 THEN 'Low' WHEN spend < 40 THEN 'Medium' ELSE 'High' END AS segment, n FROM s)
SELECT segment, CAST((200 * SUM(n) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS avg_purchases
FROM g GROUP BY segment
"""


def segment_genre_lines(
    invoices: DataFrame, lines: DataFrame, tracks: DataFrame, genres: DataFrame, cuts: Sequence = DEFAULT_CUTS
) -> DataFrame:
    """Per (segment, genre name): number of matched distinct invoice lines."""
    per_customer_track = (
        lines_with_invoice(lines, invoices, "CustomerId")
        .groupBy("CustomerId", "TrackId")
        .agg(F.sum("line_count").alias("lines"))
    )
    names = genres.select("GenreId", F.col("Name").alias("genre_name"))
    return (
        per_customer_track.join(segments(invoices, cuts).select("CustomerId", "segment"), "CustomerId")
        .join(tracks.select("TrackId", "GenreId"), "TrackId")
        .join(names, "GenreId")
        .groupBy("segment", "genre_name")
        .agg(F.sum("lines").cast("bigint").alias("genre_count"))
    )


def genre_mix_by_segment_share(
    invoices: DataFrame, lines: DataFrame, tracks: DataFrame, genres: DataFrame, cuts: Sequence = DEFAULT_CUTS
) -> DataFrame:
    """Each spend tier's genres with their exact line revenue and share of the tier's revenue.

    Lines are combined per (customer, track) before meeting tiers and genres;
    the share divides by the tier total with a window over the handful of
    aggregated (tier, genre) rows of each tier. Genres with NULL revenue are left out.
    """
    per_customer_track = (
        lines_with_invoice(lines, invoices, "CustomerId")
        .groupBy("CustomerId", "TrackId")
        .agg(F.sum("revenue").alias("revenue"))
    )
    names = genres.select("GenreId", F.col("Name").alias("genre_name"))
    per_tier_genre = (
        per_customer_track.join(segments(invoices, cuts).select("CustomerId", "segment"), "CustomerId")
        .join(tracks.select("TrackId", "GenreId"), "TrackId")
        .join(names, "GenreId")
        .groupBy("segment", "genre_name")
        .agg(F.sum("revenue").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    tier_total = F.sum("revenue").over(Window.partitionBy("segment"))
    return per_tier_genre.select(
        "segment",
        "genre_name",
        report_money("revenue").alias("total_revenue"),
        (F.col("revenue").cast("double") / tier_total.cast("double")).alias("share"),
    )


GENRE_MIX_BY_SEGMENT_SHARE_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoices), l AS (SELECT DISTINCT * FROM invoice_lines),
s AS (SELECT CustomerId, SUM(Total) AS spend FROM i GROUP BY CustomerId),
seg AS (SELECT CustomerId, CASE WHEN spend < 20 THEN 'Low' WHEN spend < 40 THEN 'Medium' ELSE 'High' END AS segment FROM s),
g AS (SELECT seg.segment, gn.Name AS genre_name, SUM(l.UnitPrice * l.Quantity) AS rev
      FROM l JOIN i ON i.InvoiceId = l.InvoiceId JOIN seg ON seg.CustomerId = i.CustomerId
      JOIN tracks t ON t.TrackId = l.TrackId JOIN genres gn ON gn.GenreId = t.GenreId
      GROUP BY seg.segment, gn.Name)
SELECT segment, genre_name, CAST(ROUND(rev, 2) AS DOUBLE) AS total_revenue,
       CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY segment) AS DOUBLE) AS share
FROM g WHERE rev IS NOT NULL
"""


def genre_mix_by_segment_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _segment_tables(spark, base_dir)
    return genre_mix_by_segment_share(t["invoices"], t["invoice_lines"], t["tracks"], t["genres"])


def segment_genre_counts(
    invoices: DataFrame, lines: DataFrame, tracks: DataFrame, genres: DataFrame, cuts: Sequence = DEFAULT_CUTS
) -> DataFrame:
    return segment_genre_lines(invoices, lines, tracks, genres, cuts)


_SEGMENT_GENRE_CTE = """
WITH i AS (SELECT DISTINCT * FROM invoices), l AS (SELECT DISTINCT * FROM invoice_lines),
s AS (SELECT CustomerId, SUM(Total) AS spend, COUNT(DISTINCT InvoiceId) AS n FROM i GROUP BY CustomerId),
seg AS (SELECT CustomerId, n,
               CASE WHEN spend < 20 THEN 'Low' WHEN spend < 40 THEN 'Medium' ELSE 'High' END AS segment
        FROM s),
avgp AS (SELECT segment, CAST((200 * SUM(n) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS avg_purchases
         FROM seg GROUP BY segment),
gc AS (SELECT seg.segment, g.Name AS genre_name, COUNT(*) AS genre_count
       FROM l JOIN i ON i.InvoiceId = l.InvoiceId JOIN seg ON seg.CustomerId = i.CustomerId
       JOIN tracks t ON t.TrackId = l.TrackId JOIN genres g ON g.GenreId = t.GenreId
       GROUP BY seg.segment, g.Name)
"""

SEGMENT_GENRE_COUNTS_SQL = _SEGMENT_GENRE_CTE + "SELECT segment, genre_name, genre_count FROM gc"


def segment_summary(
    invoices: DataFrame, lines: DataFrame, tracks: DataFrame, genres: DataFrame, cuts: Sequence = DEFAULT_CUTS
) -> DataFrame:
    """Each tier's mean invoice count and its most bought genre; every tied genre kept."""
    counts = segment_genre_lines(invoices, lines, tracks, genres, cuts)
    best = top_per_group(counts, ["segment"], [F.col("genre_count").desc()], keep_ties=True)
    return (
        best.join(segment_avg_purchases(invoices, cuts), "segment")
        .select("segment", "avg_purchases", F.col("genre_name").alias("top_genre"))
        .orderBy("segment", "top_genre")
    )


SEGMENT_SUMMARY_SQL = (
    _SEGMENT_GENRE_CTE
    + """
, r AS (SELECT *, RANK() OVER (PARTITION BY segment ORDER BY genre_count DESC) AS rk FROM gc)
SELECT r.segment, a.avg_purchases, r.genre_name AS top_genre
FROM r JOIN avgp a ON a.segment = r.segment WHERE rk = 1
ORDER BY r.segment, top_genre
"""
)


def segment_summary_single(
    invoices: DataFrame, lines: DataFrame, tracks: DataFrame, genres: DataFrame, cuts: Sequence = DEFAULT_CUTS
) -> DataFrame:
    """As segment_summary, with one genre per tier: among ties, the smallest name."""
    counts = segment_genre_lines(invoices, lines, tracks, genres, cuts)
    best = top_per_group(
        counts, ["segment"], [F.col("genre_count").desc(), F.col("genre_name").asc()], keep_ties=False
    )
    return (
        best.join(segment_avg_purchases(invoices, cuts), "segment")
        .select("segment", "avg_purchases", F.col("genre_name").alias("top_genre"))
        .orderBy("segment")
    )


SEGMENT_SUMMARY_SINGLE_SQL = (
    _SEGMENT_GENRE_CTE
    + """
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY segment ORDER BY genre_count DESC, genre_name) AS rn FROM gc)
SELECT r.segment, a.avg_purchases, r.genre_name AS top_genre
FROM r JOIN avgp a ON a.segment = r.segment WHERE rn = 1
ORDER BY r.segment
"""
)


def segment_counts_by_country(
    invoices: DataFrame, customers: DataFrame, cuts: Sequence = DEFAULT_CUTS
) -> DataFrame:
    """Customers and their exact spend per home country and tier."""
    joined = segments(invoices, cuts).join(unique_customers(customers, "Country"), "CustomerId")
    return (
        joined.groupBy(F.coalesce(F.col("Country"), F.lit("Unknown")).alias("country"), "segment")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("spend").alias("spend"))
        .select("country", "segment", "customer_count", report_money("spend").alias("total_revenue"))
    )


SEGMENT_COUNTS_BY_COUNTRY_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoices),
s AS (SELECT CustomerId, SUM(Total) AS spend FROM i GROUP BY CustomerId),
c AS (SELECT DISTINCT CustomerId, Country FROM store_customers)
SELECT COALESCE(c.Country, 'Unknown') AS country,
       CASE WHEN s.spend < 20 THEN 'Low' WHEN s.spend < 40 THEN 'Medium' ELSE 'High' END AS segment,
       COUNT(*) AS customer_count, CAST(ROUND(SUM(s.spend), 2) AS DOUBLE) AS total_revenue
FROM s JOIN c ON c.CustomerId = s.CustomerId
GROUP BY 1, 2
"""


def _segment_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, base_dir, "invoices", "invoice_lines", "tracks", "genres")


def customer_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_segments(read_table(spark, base_dir, "invoices"))


def segment_avg_purchases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_avg_purchases(read_table(spark, base_dir, "invoices"))


def segment_genre_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _segment_tables(spark, base_dir)
    return segment_genre_counts(t["invoices"], t["invoice_lines"], t["tracks"], t["genres"])


def segment_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _segment_tables(spark, base_dir)
    return segment_summary(t["invoices"], t["invoice_lines"], t["tracks"], t["genres"])


def segment_summary_single_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _segment_tables(spark, base_dir)
    return segment_summary_single(t["invoices"], t["invoice_lines"], t["tracks"], t["genres"])


def segment_counts_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "invoices", "store_customers")
    return segment_counts_by_country(t["invoices"], t["store_customers"])


# ---------------------------------------------------------------- country_summary


def buyers_by_home_country(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per buying customer: home country (NULL as 'Unknown'), exact spend and invoice count."""
    home = unique_customers(customers, "Country").select(
        "CustomerId", F.coalesce(F.col("Country"), F.lit("Unknown")).alias("country")
    )
    return customer_spend(invoices).join(home, "CustomerId")


def country_summary(customers: DataFrame, invoices: DataFrame, k: int = 10) -> DataFrame:
    """Buying customers and revenue per home country, top k by customers."""
    per_country = buyers_by_home_country(customers, invoices).groupBy("country").agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("spend").alias("spend")
    )
    best = top_k(per_country, [F.col("customer_count").desc(), F.col("country").asc()], k)
    return best.select("country", "customer_count", report_money("spend").alias("total_revenue"))


COUNTRY_SUMMARY_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoices), c AS (SELECT DISTINCT CustomerId, Country FROM store_customers)
SELECT COALESCE(c.Country, 'Unknown') AS country, COUNT(DISTINCT c.CustomerId) AS customer_count,
       CAST(ROUND(SUM(i.Total), 2) AS DOUBLE) AS total_revenue
FROM i JOIN c ON c.CustomerId = i.CustomerId
GROUP BY 1
ORDER BY customer_count DESC, country
LIMIT 10
"""


def country_summary_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    t = read_tables(spark, base_dir, "store_customers", "invoices")
    return country_summary(t["store_customers"], t["invoices"], k)


# ---------------------------------------------------------------- purchases_by_age_group


def with_stand_in_age(customers: DataFrame, seed: int = 42) -> DataFrame:
    """A reproducible age 18..70 per customer id, from a keyed hash (the data has no ages)."""
    return customers.withColumn("age", keyed_int("CustomerId", 18, 70, seed))


def purchases_by_age_group(
    customers: DataFrame,
    invoices: DataFrame,
    seed: int = 42,
    edges: Sequence[int] = AGE_EDGES,
    labels: Sequence[str] = AGE_LABELS,
) -> DataFrame:
    """Invoice count and exact revenue per right-closed age band; empty bands absent.

    Customers with an `age` column keep their ages, missing ones included; without it every
    customer gets a reproducible stand-in. Ages outside all bands count under a NULL band.
    """
    if "age" in customers.columns:
        aged = unique_customers(customers, "age")
    else:
        aged = with_stand_in_age(unique_customers(customers), seed)
    ages = aged.select("CustomerId", bin_intervals("age", edges, labels).alias("age_group"))
    per_band = (
        customer_spend(invoices)
        .join(ages, "CustomerId")
        .groupBy("age_group")
        .agg(F.sum("invoice_count").alias("purchase_count"), F.sum("spend").alias("spend"))
    )
    return per_band.select(
        "age_group",
        F.col("purchase_count").cast("bigint").alias("purchase_count"),
        report_money("spend").alias("total_revenue"),
    ).orderBy("age_group")


PURCHASES_BY_AGE_GROUP_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoices),
c AS (SELECT DISTINCT CustomerId FROM store_customers),
a AS (SELECT CustomerId,
             18 + (CAST(('0x' || substr(md5('42:' || CAST(CustomerId AS VARCHAR)), 1, 8)) AS BIGINT) % 53) AS age
      FROM c),
b AS (SELECT CustomerId, CASE WHEN age > 17 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 35 THEN '26-35'
                              WHEN age > 35 AND age <= 45 THEN '36-45' WHEN age > 45 AND age <= 55 THEN '46-55'
                              WHEN age > 55 AND age <= 70 THEN '56-70' END AS age_group FROM a)
SELECT b.age_group, COUNT(DISTINCT i.InvoiceId) AS purchase_count, CAST(ROUND(SUM(i.Total), 2) AS DOUBLE) AS total_revenue
FROM i JOIN b ON b.CustomerId = i.CustomerId
GROUP BY b.age_group
ORDER BY b.age_group NULLS FIRST
"""


def purchases_by_age_group_job(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    t = read_tables(spark, base_dir, "store_customers", "invoices")
    return purchases_by_age_group(t["store_customers"], t["invoices"], seed)


# ---------------------------------------------------------------- lifetime value and non-buyers


def customer_lifetime_value(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every known customer with invoice count, spend and first and last invoice time."""
    per_customer = (
        unique_invoices(invoices, "CustomerId", "InvoiceDate", "Total")
        .groupBy("CustomerId")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            F.sum(money("Total")).alias("spend"),
            F.min("InvoiceDate").alias("first_invoice"),
            F.max("InvoiceDate").alias("last_invoice"),
        )
    )
    joined = unique_customers(customers).join(per_customer, "CustomerId", "left")
    has_invoice = F.col("invoice_count").isNotNull()
    return joined.select(
        F.col("CustomerId").alias("customer_id"),
        F.coalesce(F.col("invoice_count"), F.lit(0)).cast("bigint").alias("invoice_count"),
        F.when(has_invoice, report_money("spend")).otherwise(F.lit(0.0)).alias("total_revenue"),
        "first_invoice",
        "last_invoice",
    )


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoices), c AS (SELECT DISTINCT CustomerId FROM store_customers),
p AS (SELECT CustomerId, COUNT(*) AS n, SUM(Total) AS spend, MIN(InvoiceDate) AS f, MAX(InvoiceDate) AS l
      FROM i GROUP BY CustomerId)
SELECT c.CustomerId AS customer_id, COALESCE(p.n, 0) AS invoice_count,
       CASE WHEN p.n IS NULL THEN 0.0 ELSE CAST(ROUND(p.spend, 2) AS DOUBLE) END AS total_revenue,
       p.f AS first_invoice, p.l AS last_invoice
FROM c LEFT JOIN p ON p.CustomerId = c.CustomerId
"""


def customers_without_invoices(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Known customers whose id appears on no invoice, with their country as stored."""
    buyers = invoices.select("CustomerId").distinct()
    return (
        unique_customers(customers, "Country")
        .join(buyers, "CustomerId", "left_anti")
        .select(F.col("CustomerId").alias("customer_id"), F.col("Country").alias("country"))
    )


CUSTOMERS_WITHOUT_INVOICES_SQL = """
SELECT DISTINCT CustomerId AS customer_id, Country AS country
FROM store_customers c
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.CustomerId = c.CustomerId)
"""


def customer_lifetime_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "store_customers", "invoices")
    return customer_lifetime_value(t["store_customers"], t["invoices"])


def customers_without_invoices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "store_customers", "invoices")
    return customers_without_invoices(t["store_customers"], t["invoices"])
