"""What every credited composer earns per quarter, to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans.common import lines_with_invoice
from cadenza.sources.store import read_tables


def credited(composer: Column) -> Column:
    """The names in a credit such as `A, B / C & A`, once each, in their order."""
    names = F.transform(F.split(composer, "[,/&]"), lambda name: F.trim(name))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def composer_royalties(lines: DataFrame, invoices: DataFrame, tracks: DataFrame) -> DataFrame:
    """Revenue of each track and quarter, shared equally among its composers.

    Shares are whole cents; those left over go one each to the composers named first, so the
    amounts add up to the revenue of all lines. Tracks that are unknown or credit nobody count
    for a NULL composer. Lines are summed per quarter and track before they are shared, so a hit
    is one row per quarter.
    """
    quarter = F.trunc(F.col("InvoiceDate").cast("date"), "quarter").alias("quarter")
    sales = lines_with_invoice(lines, invoices, "InvoiceDate").groupBy(quarter, "TrackId").agg(
        (F.coalesce(F.sum("revenue"), F.lit(0)) * 100).cast("bigint").alias("cents")
    )
    names = tracks.select("TrackId", credited(F.col("Composer")).alias("names"))
    shared = sales.join(names, "TrackId", "left").withColumn(
        "names", F.when(F.size("names") > 0, F.col("names")).otherwise(F.array(F.lit(None).cast("string")))
    )
    n = F.size("names").cast("bigint")
    left_over = F.pmod("cents", n)
    shares = shared.select(
        "quarter", F.call_function("div", F.col("cents") - left_over, n).alias("share"), left_over.alias("left_over"), F.posexplode("names").alias("place", "composer")
    )
    cents = F.sum(F.col("share") + (F.col("place") < F.col("left_over")).cast("bigint"))
    return shares.groupBy("quarter", "composer").agg(
        F.count(F.lit(1)).alias("track_count"), (cents.cast("decimal(30,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,2)").alias("amount")
    )


COMPOSER_ROYALTIES_SQL = """
WITH sales AS (
  SELECT CAST(date_trunc('quarter', i.InvoiceDate) AS DATE) AS quarter, l.TrackId,
         CAST(COALESCE(SUM(CAST(l.UnitPrice AS DECIMAL(18,2)) * l.Quantity), 0) * 100 AS BIGINT) AS cents
  FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN (SELECT DISTINCT * FROM invoices) i ON i.InvoiceId = l.InvoiceId
  GROUP BY ALL),
parts AS (
  SELECT TrackId, trim(unnest(parts), ' ') AS composer, generate_subscripts(parts, 1) AS spot
  FROM (SELECT TrackId, string_split_regex(Composer, '[,/&]') AS parts FROM tracks WHERE Composer IS NOT NULL)),
names AS (SELECT TrackId, composer, MIN(spot) AS spot FROM parts WHERE composer <> '' GROUP BY TrackId, composer),
placed AS (
  SELECT TrackId, composer, row_number() OVER (PARTITION BY TrackId ORDER BY spot) AS place, COUNT(*) OVER (PARTITION BY TrackId) AS n
  FROM names)
SELECT quarter, composer, COUNT(*) AS track_count,
       CAST(SUM(CASE WHEN n IS NULL THEN cents
                     ELSE (cents - ((cents % n) + n) % n) // n + CASE WHEN place <= ((cents % n) + n) % n THEN 1 ELSE 0 END END) AS DECIMAL(36,0))
         * CAST(0.01 AS DECIMAL(2,2)) AS amount
FROM sales LEFT JOIN placed USING (TrackId)
GROUP BY quarter, composer
"""


def composer_royalties_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return composer_royalties(*read_tables(spark, base_dir, "invoice_lines", "invoices", "tracks").values())
