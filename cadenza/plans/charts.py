"""Weekly charts of the best-selling tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.money import report_money
from cadenza.plans.common import lines_with_invoice
from cadenza.sources.store import read_tables


def weekly_track_chart(lines: DataFrame, invoices: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The `k` tracks with the most revenue in each week from Monday on, with their history on the chart.

    Lines are summed per week and track before they meet the catalogue. Ranking keeps `k` rows of a
    week in every task before they are compared, and a track's history is read from the charts alone.
    Tracks whose album or artist is unknown, or that have no revenue in a week, do not compete.
    """
    week = F.trunc(F.col("InvoiceDate").cast("date"), "week").alias("week_start")
    sales = lines_with_invoice(lines, invoices, "InvoiceDate").groupBy(week, "TrackId").agg(F.sum("revenue").alias("revenue"))
    labels = (
        tracks.select("TrackId", "AlbumId", F.col("Name").alias("track_name"))
        .join(albums.select("AlbumId", "ArtistId"), "AlbumId")
        .join(artists.select("ArtistId", F.col("Name").alias("artist_name")), "ArtistId")
    )
    best_first = Window.partitionBy("week_start").orderBy(F.desc("revenue"), "TrackId")
    chart = (
        sales.where("revenue IS NOT NULL").join(labels, "TrackId")
        .withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k)
    )
    by_week = Window.partitionBy("TrackId").orderBy("week_start")
    so_far = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week_before = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "position", F.col("TrackId").cast("bigint").alias("track_id"), "track_name", "artist_name",
        report_money("revenue").alias("total_revenue"),
        F.when(week_before, F.lag("position").over(by_week)).alias("previous_position"),
        F.min("position").over(so_far).alias("best_position"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"),
    )


WEEKLY_TRACK_CHART_SQL = """
WITH sales AS (
  SELECT CAST(date_trunc('week', i.InvoiceDate) AS DATE) AS week_start, l.TrackId, t.Name AS track_name, ar.Name AS artist_name,
         SUM(CAST(l.UnitPrice AS DECIMAL(18,2)) * l.Quantity) AS revenue
  FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN (SELECT DISTINCT * FROM invoices) i ON i.InvoiceId = l.InvoiceId
  JOIN tracks t ON t.TrackId = l.TrackId JOIN albums al ON al.AlbumId = t.AlbumId JOIN artists ar ON ar.ArtistId = al.ArtistId
  GROUP BY ALL HAVING revenue IS NOT NULL),
chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, TrackId) AS INTEGER) AS position
  FROM sales QUALIFY position <= 10)
SELECT c.week_start, c.position, CAST(c.TrackId AS BIGINT) AS track_id, c.track_name, c.artist_name,
       CAST(ROUND(c.revenue, 2) AS DOUBLE) AS total_revenue,
       (SELECT p.position FROM chart p WHERE p.TrackId = c.TrackId AND p.week_start = c.week_start - 7) AS previous_position,
       MIN(h.position) AS best_position, COUNT(*) AS weeks_on_chart
FROM chart c JOIN chart h ON h.TrackId = c.TrackId AND h.week_start <= c.week_start
GROUP BY ALL
"""


def weekly_track_chart_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_track_chart(*read_tables(spark, base_dir, "invoice_lines", "invoices", "tracks", "albums", "artists").values())
