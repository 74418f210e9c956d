"""Sales reports: revenue by country, product, customer, genre, artist, album and more.

Each report is a pure function of DataFrames. Each `*_job(spark, base_dir)`
binds it to the store tables in `base_dir` (one Parquet table per name). Each
`*_SQL` constant states the same result in plain SQL over tables registered
under their store names; the tests run it in DuckDB and compare.

Money is summed exactly as decimal and rounded half-up to cents at the end.
Every limit and every "first row" has a total order, so results never depend
on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.money import money, report_money
from cadenza.functions.text import full_name
from cadenza.operators.relational import rank_within, top_k, top_per_group
from cadenza.plans.common import (
    customer_spend,
    lines_with_invoice,
    track_sales,
    unique_customers,
    unique_invoices,
)
from cadenza.session import unique_work_dir
from cadenza.sources.files import csv_sink, parquet_scan, parquet_sink
from cadenza.sources.store import read_table, read_tables

# ---------------------------------------------------------------- revenue_by_country


def revenue_by_country(invoices: DataFrame) -> DataFrame:
    """Sum of invoice totals per billing country as stored; NULL country is its own group."""
    sums = (
        unique_invoices(invoices, "BillingCountry", "Total")
        .groupBy("BillingCountry")
        .agg(F.sum(money("Total")).alias("exact"))
    )
    return sums.orderBy(F.col("exact").desc_nulls_last(), F.col("BillingCountry").asc()).select(
        F.col("BillingCountry").alias("billing_country"),
        report_money("exact").alias("total_revenue"),
    )


REVENUE_BY_COUNTRY_SQL = """
SELECT BillingCountry AS billing_country, CAST(ROUND(SUM(Total), 2) AS DOUBLE) AS total_revenue
FROM (SELECT DISTINCT * FROM invoices)
GROUP BY BillingCountry
ORDER BY SUM(Total) DESC NULLS LAST, billing_country ASC NULLS FIRST
"""


def store_report(spark: SparkSession, report: DataFrame, out_dir: str, csv: bool = True) -> DataFrame:
    """Write a report as Parquet (and CSV), replacing earlier output; return the stored copy.

    The report is computed once: the CSV copy is written from the stored Parquet.
    """
    parquet_sink(report, f"{out_dir}/parquet")
    stored = parquet_scan(spark, f"{out_dir}/parquet")
    if csv:
        csv_sink(stored, f"{out_dir}/csv")
    return stored


def revenue_by_country_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute revenue by country, store it as CSV and Parquet, and return the stored rows in order."""
    report = revenue_by_country(read_table(spark, base_dir, "invoices"))
    stored = store_report(spark, report, out_dir or unique_work_dir(spark, "revenue_by_country"))
    return stored.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("billing_country").asc())


# ---------------------------------------------------------------- top_countries_by_customers


def top_countries_by_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most distinct customers; missing country counts as 'Unknown'."""
    counts = (
        unique_customers(customers, "Country")
        .groupBy(F.coalesce(F.col("Country"), F.lit("Unknown")).alias("country"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    return top_k(counts, [F.col("customer_count").desc(), F.col("country").asc()], k)


TOP_COUNTRIES_BY_CUSTOMERS_SQL = """
SELECT COALESCE(Country, 'Unknown') AS country, COUNT(DISTINCT CustomerId) AS customer_count
FROM store_customers
GROUP BY 1
ORDER BY customer_count DESC, country
LIMIT 10
"""


def top_countries_by_customers_job(
    spark: SparkSession, base_dir: str, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    report = top_countries_by_customers(read_table(spark, base_dir, "store_customers"), k)
    out = out_dir or unique_work_dir(spark, "top_countries_by_customers")
    stored = store_report(spark, report, out, csv=False)
    return stored.orderBy(F.col("customer_count").desc(), F.col("country").asc())


# ---------------------------------------------------------------- top tracks


def track_artist_revenue(lines: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Per-track revenue labelled with track and artist; tracks without a known album or artist drop."""
    per_track = track_sales(lines)
    return (
        per_track.join(tracks.select("TrackId", F.col("Name").alias("track_name"), "AlbumId"), "TrackId")
        .join(albums.select("AlbumId", "ArtistId"), "AlbumId")
        .join(artists.select("ArtistId", F.col("Name").alias("artist_name")), "ArtistId")
    )


def top_tracks(lines: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k tracks with the most revenue, per track id, with track and artist name."""
    labelled = track_artist_revenue(lines, tracks, albums, artists)
    best = top_k(labelled, [F.col("revenue").desc_nulls_last(), F.col("TrackId").asc()], k)
    return best.select("track_name", "artist_name", report_money("revenue").alias("total_revenue"))


TOP_TRACKS_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
r AS (SELECT TrackId, SUM(UnitPrice * Quantity) AS rev FROM l GROUP BY TrackId)
SELECT t.Name AS track_name, ar.Name AS artist_name, CAST(ROUND(r.rev, 2) AS DOUBLE) AS total_revenue
FROM r
JOIN tracks t ON t.TrackId = r.TrackId
JOIN albums al ON al.AlbumId = t.AlbumId
JOIN artists ar ON ar.ArtistId = al.ArtistId
ORDER BY r.rev DESC NULLS LAST, r.TrackId
LIMIT 10
"""


def top_tracks_by_name(
    lines: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame, k: int = 10
) -> DataFrame:
    """The k (track name, artist name) pairs with the most revenue; same names add up."""
    labelled = track_artist_revenue(lines, tracks, albums, artists)
    per_name = labelled.groupBy("track_name", "artist_name").agg(F.sum("revenue").alias("revenue"))
    best = top_k(
        per_name,
        [F.col("revenue").desc_nulls_last(), F.col("track_name").asc(), F.col("artist_name").asc()],
        k,
    )
    return best.select("track_name", "artist_name", report_money("revenue").alias("total_revenue"))


TOP_TRACKS_BY_NAME_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines)
SELECT t.Name AS track_name, ar.Name AS artist_name,
       CAST(ROUND(SUM(l.UnitPrice * l.Quantity), 2) AS DOUBLE) AS total_revenue
FROM l
JOIN tracks t ON t.TrackId = l.TrackId
JOIN albums al ON al.AlbumId = t.AlbumId
JOIN artists ar ON ar.ArtistId = al.ArtistId
GROUP BY t.Name, ar.Name
ORDER BY SUM(l.UnitPrice * l.Quantity) DESC NULLS LAST, track_name NULLS FIRST, artist_name NULLS FIRST
LIMIT 10
"""


def top_tracks_chart_data(lines: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """Revenue per known track id with its name, unrounded; no album or artist needed."""
    per_track = track_sales(lines).join(tracks.select("TrackId", F.col("Name").alias("track_name")), "TrackId")
    best = top_k(per_track, [F.col("revenue").desc_nulls_last(), F.col("TrackId").asc()], k)
    return best.select(
        F.col("TrackId").alias("track_id"),
        F.col("revenue").cast("double").alias("total_revenue"),
        "track_name",
    )


TOP_TRACKS_CHART_DATA_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
r AS (SELECT TrackId, SUM(UnitPrice * Quantity) AS rev FROM l GROUP BY TrackId)
SELECT r.TrackId AS track_id, CAST(r.rev AS DOUBLE) AS total_revenue, t.Name AS track_name
FROM r JOIN tracks t ON t.TrackId = r.TrackId
ORDER BY r.rev DESC NULLS LAST, r.TrackId
LIMIT 10
"""


def _track_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, base_dir, "invoice_lines", "tracks", "albums", "artists")


def top_tracks_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    t = _track_tables(spark, base_dir)
    return top_tracks(t["invoice_lines"], t["tracks"], t["albums"], t["artists"], k)


def top_tracks_by_name_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    t = _track_tables(spark, base_dir)
    return top_tracks_by_name(t["invoice_lines"], t["tracks"], t["albums"], t["artists"], k)


def top_tracks_chart_data_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    t = read_tables(spark, base_dir, "invoice_lines", "tracks")
    return top_tracks_chart_data(t["invoice_lines"], t["tracks"], k)


# ---------------------------------------------------------------- top_customers


def top_customers(invoices: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k known customers with the largest invoice totals, by full name as stored."""
    spend = customer_spend(invoices).join(
        unique_customers(customers, "FirstName", "LastName"), "CustomerId"
    )
    best = top_k(spend, [F.col("spend").desc_nulls_last(), F.col("CustomerId").asc()], k)
    return best.select(
        full_name("FirstName", "LastName").alias("customer_name"),
        report_money("spend").alias("total_revenue"),
    )


TOP_CUSTOMERS_SQL = """
WITH i AS (SELECT DISTINCT * FROM invoices),
c AS (SELECT DISTINCT CustomerId, FirstName, LastName FROM store_customers),
s AS (SELECT CustomerId, SUM(Total) AS spend FROM i GROUP BY CustomerId)
SELECT c.FirstName || ' ' || c.LastName AS customer_name, CAST(ROUND(s.spend, 2) AS DOUBLE) AS total_revenue
FROM s JOIN c ON c.CustomerId = s.CustomerId
ORDER BY s.spend DESC NULLS LAST, s.CustomerId
LIMIT 10
"""


def top_customers_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    t = read_tables(spark, base_dir, "invoices", "store_customers")
    return top_customers(t["invoices"], t["store_customers"], k)


# ---------------------------------------------------------------- genres


def genre_sales(lines: DataFrame, tracks: DataFrame, genres: DataFrame) -> DataFrame:
    """Per GenreId: name, exact revenue and line count, rolled up from per-track sums."""
    per_track = track_sales(lines).join(tracks.select("TrackId", "GenreId"), "TrackId")
    per_genre = per_track.groupBy("GenreId").agg(
        F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count")
    )
    names = genres.select("GenreId", F.col("Name").alias("genre_name"))
    return per_genre.join(names, "GenreId")


def top_genres(lines: DataFrame, tracks: DataFrame, genres: DataFrame, k: int = 5) -> DataFrame:
    """The k genres with the largest line revenue, rounded once at the end."""
    best = top_k(genre_sales(lines, tracks, genres), [F.col("revenue").desc_nulls_last(), F.col("GenreId").asc()], k)
    return best.select("genre_name", report_money("revenue").alias("total_revenue"))


TOP_GENRES_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines)
SELECT g.Name AS genre_name, CAST(ROUND(SUM(l.UnitPrice * l.Quantity), 2) AS DOUBLE) AS total_revenue
FROM l JOIN tracks t ON t.TrackId = l.TrackId JOIN genres g ON g.GenreId = t.GenreId
GROUP BY g.GenreId, g.Name
ORDER BY SUM(l.UnitPrice * l.Quantity) DESC NULLS LAST, g.GenreId
LIMIT 5
"""


def top_genres_job(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    t = read_tables(spark, base_dir, "invoice_lines", "tracks", "genres")
    return top_genres(t["invoice_lines"], t["tracks"], t["genres"], k)


# ---------------------------------------------------------------- revenue by artist / album / media type


def revenue_by_artist(lines: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Revenue, units and lines per artist, through track and album."""
    per_track = track_sales(lines)
    per_artist = (
        per_track.join(tracks.select("TrackId", "AlbumId"), "TrackId")
        .join(albums.select("AlbumId", "ArtistId"), "AlbumId")
        .groupBy("ArtistId")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.sum("line_count").alias("line_count"),
        )
    )
    return per_artist.join(artists.select("ArtistId", "Name"), "ArtistId").select(
        F.col("ArtistId").alias("artist_id"),
        F.col("Name").alias("artist_name"),
        report_money("revenue").alias("total_revenue"),
        F.col("units").cast("bigint").alias("units"),
        F.col("line_count").cast("bigint").alias("line_count"),
    )


REVENUE_BY_ARTIST_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines)
SELECT ar.ArtistId AS artist_id, ar.Name AS artist_name,
       CAST(ROUND(SUM(l.UnitPrice * l.Quantity), 2) AS DOUBLE) AS total_revenue,
       CAST(SUM(l.Quantity) AS BIGINT) AS units, COUNT(*) AS line_count
FROM l JOIN tracks t ON t.TrackId = l.TrackId
JOIN albums al ON al.AlbumId = t.AlbumId
JOIN artists ar ON ar.ArtistId = al.ArtistId
GROUP BY ar.ArtistId, ar.Name
"""


def revenue_by_album(lines: DataFrame, tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Revenue and lines per album; the album's ArtistId as stored."""
    per_album = (
        track_sales(lines)
        .join(tracks.select("TrackId", "AlbumId"), "TrackId")
        .groupBy("AlbumId")
        .agg(F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count"))
    )
    return per_album.join(albums.select("AlbumId", "Title", "ArtistId"), "AlbumId").select(
        F.col("AlbumId").alias("album_id"),
        F.col("Title").alias("album_title"),
        F.col("ArtistId").alias("artist_id"),
        report_money("revenue").alias("total_revenue"),
        F.col("line_count").cast("bigint").alias("line_count"),
    )


REVENUE_BY_ALBUM_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines)
SELECT al.AlbumId AS album_id, al.Title AS album_title, al.ArtistId AS artist_id,
       CAST(ROUND(SUM(l.UnitPrice * l.Quantity), 2) AS DOUBLE) AS total_revenue, COUNT(*) AS line_count
FROM l JOIN tracks t ON t.TrackId = l.TrackId JOIN albums al ON al.AlbumId = t.AlbumId
GROUP BY al.AlbumId, al.Title, al.ArtistId
"""


def revenue_by_media_type(lines: DataFrame, tracks: DataFrame, media_types: DataFrame) -> DataFrame:
    per_type = (
        track_sales(lines)
        .join(tracks.select("TrackId", "MediaTypeId"), "TrackId")
        .groupBy("MediaTypeId")
        .agg(F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count"))
    )
    names = media_types.select("MediaTypeId", "Name")
    return per_type.join(names, "MediaTypeId").select(
        F.col("MediaTypeId").alias("media_type_id"),
        F.col("Name").alias("media_type_name"),
        report_money("revenue").alias("total_revenue"),
        F.col("line_count").cast("bigint").alias("line_count"),
    )


REVENUE_BY_MEDIA_TYPE_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines)
SELECT m.MediaTypeId AS media_type_id, m.Name AS media_type_name,
       CAST(ROUND(SUM(l.UnitPrice * l.Quantity), 2) AS DOUBLE) AS total_revenue, COUNT(*) AS line_count
FROM l JOIN tracks t ON t.TrackId = l.TrackId JOIN media_types m ON m.MediaTypeId = t.MediaTypeId
GROUP BY m.MediaTypeId, m.Name
"""


def revenue_by_artist_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _track_tables(spark, base_dir)
    return revenue_by_artist(t["invoice_lines"], t["tracks"], t["albums"], t["artists"])


def revenue_by_album_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "invoice_lines", "tracks", "albums")
    return revenue_by_album(t["invoice_lines"], t["tracks"], t["albums"])


def revenue_by_media_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "invoice_lines", "tracks", "media_types")
    return revenue_by_media_type(t["invoice_lines"], t["tracks"], t["media_types"])


# ---------------------------------------------------------------- revenue_by_support_rep


def revenue_by_support_rep(invoices: DataFrame, customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Revenue and buying customers per support employee, by direct assignment only."""
    per_customer = customer_spend(invoices).join(
        unique_customers(customers, "SupportRepId").filter(F.col("SupportRepId").isNotNull()), "CustomerId"
    )
    per_rep = per_customer.groupBy("SupportRepId").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("invoice_count").alias("invoice_count"),
        F.sum("spend").alias("revenue"),
    )
    staff = employees.select(F.col("EmployeeId").alias("SupportRepId"), "FirstName", "LastName")
    return per_rep.join(staff, "SupportRepId").select(
        F.col("SupportRepId").alias("employee_id"),
        full_name("FirstName", "LastName").alias("employee_name"),
        F.col("customer_count").cast("bigint").alias("customer_count"),
        F.col("invoice_count").cast("bigint").alias("invoice_count"),
        report_money("revenue").alias("total_revenue"),
    )


REVENUE_BY_SUPPORT_REP_SQL = """
WITH i AS (SELECT DISTINCT InvoiceId, CustomerId, Total FROM invoices),
c AS (SELECT DISTINCT CustomerId, SupportRepId FROM store_customers)
SELECT e.EmployeeId AS employee_id, e.FirstName || ' ' || e.LastName AS employee_name,
       COUNT(DISTINCT i.CustomerId) AS customer_count, COUNT(DISTINCT i.InvoiceId) AS invoice_count,
       CAST(ROUND(SUM(i.Total), 2) AS DOUBLE) AS total_revenue
FROM i JOIN c ON c.CustomerId = i.CustomerId JOIN employees e ON e.EmployeeId = c.SupportRepId
GROUP BY e.EmployeeId, e.FirstName, e.LastName
"""


def revenue_by_support_rep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "invoices", "store_customers", "employees")
    return revenue_by_support_rep(t["invoices"], t["store_customers"], t["employees"])


# ---------------------------------------------------------------- country x genre


def country_track_sales(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per (BillingCountry, TrackId): exact revenue and line count.

    Lines are combined per (invoice, track) before they meet invoices, and per
    (country, track) before any track dimension is joined.
    """
    return (
        lines_with_invoice(lines, invoices, "BillingCountry")
        .groupBy("BillingCountry", "TrackId")
        .agg(F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count"))
    )


def genre_country_sales(lines: DataFrame, invoices: DataFrame, tracks: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (BillingCountry, genre name): exact revenue and line count."""
    names = genres.select("GenreId", F.col("Name").alias("genre_name"))
    return (
        country_track_sales(lines, invoices)
        .join(tracks.select("TrackId", "GenreId"), "TrackId")
        .join(names, "GenreId")
        .groupBy(F.col("BillingCountry").alias("billing_country"), "genre_name")
        .agg(F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count"))
    )


def genre_revenue_by_country(lines: DataFrame, invoices: DataFrame, tracks: DataFrame, genres: DataFrame) -> DataFrame:
    return genre_country_sales(lines, invoices, tracks, genres).select(
        "billing_country",
        "genre_name",
        report_money("revenue").alias("total_revenue"),
        F.col("line_count").cast("bigint").alias("line_count"),
    )


GENRE_REVENUE_BY_COUNTRY_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines), i AS (SELECT DISTINCT * FROM invoices)
SELECT i.BillingCountry AS billing_country, g.Name AS genre_name,
       CAST(ROUND(SUM(l.UnitPrice * l.Quantity), 2) AS DOUBLE) AS total_revenue, COUNT(*) AS line_count
FROM l JOIN i ON i.InvoiceId = l.InvoiceId JOIN tracks t ON t.TrackId = l.TrackId
JOIN genres g ON g.GenreId = t.GenreId
GROUP BY i.BillingCountry, g.Name
"""


def top_genre_per_country(lines: DataFrame, invoices: DataFrame, tracks: DataFrame, genres: DataFrame) -> DataFrame:
    """Best-selling genre(s) of each billing country; ties kept, NULL revenue never wins."""
    sales = genre_country_sales(lines, invoices, tracks, genres).filter(F.col("revenue").isNotNull())
    best = top_per_group(sales, ["billing_country"], [F.col("revenue").desc()], keep_ties=True)
    return best.select("billing_country", "genre_name", report_money("revenue").alias("total_revenue"))


TOP_GENRE_PER_COUNTRY_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines), i AS (SELECT DISTINCT * FROM invoices),
s AS (
  SELECT i.BillingCountry AS billing_country, g.Name AS genre_name, SUM(l.UnitPrice * l.Quantity) AS rev
  FROM l JOIN i ON i.InvoiceId = l.InvoiceId JOIN tracks t ON t.TrackId = l.TrackId
  JOIN genres g ON g.GenreId = t.GenreId
  GROUP BY i.BillingCountry, g.Name),
r AS (SELECT *, RANK() OVER (PARTITION BY billing_country ORDER BY rev DESC) AS rk FROM s WHERE rev IS NOT NULL)
SELECT billing_country, genre_name, CAST(ROUND(rev, 2) AS DOUBLE) AS total_revenue FROM r WHERE rk = 1
"""


def _country_genre_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, base_dir, "invoice_lines", "invoices", "tracks", "genres")


def genre_revenue_by_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _country_genre_tables(spark, base_dir)
    return genre_revenue_by_country(t["invoice_lines"], t["invoices"], t["tracks"], t["genres"])


def top_genre_per_country_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _country_genre_tables(spark, base_dir)
    return top_genre_per_country(t["invoice_lines"], t["invoices"], t["tracks"], t["genres"])


# ---------------------------------------------------------------- top_track_per_genre


def top_track_per_genre(lines: DataFrame, tracks: DataFrame, genres: DataFrame) -> DataFrame:
    """Exactly one best-selling track per genre, ties to the smallest TrackId."""
    names = genres.select("GenreId", F.col("Name").alias("genre_name"))
    per_track = (
        track_sales(lines)
        .filter(F.col("revenue").isNotNull())
        .join(tracks.select("TrackId", F.col("Name").alias("track_name"), "GenreId"), "TrackId")
        .join(names, "GenreId")
    )
    best = top_per_group(
        per_track, ["GenreId"], [F.col("revenue").desc(), F.col("TrackId").asc()], keep_ties=False
    )
    return best.select(
        "genre_name",
        F.col("TrackId").alias("track_id"),
        "track_name",
        report_money("revenue").alias("total_revenue"),
    )


TOP_TRACK_PER_GENRE_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
r AS (SELECT TrackId, SUM(UnitPrice * Quantity) AS rev FROM l GROUP BY TrackId),
j AS (SELECT g.GenreId, g.Name AS genre_name, t.TrackId, t.Name AS track_name, r.rev,
             ROW_NUMBER() OVER (PARTITION BY g.GenreId ORDER BY r.rev DESC, t.TrackId) AS rn
      FROM r JOIN tracks t ON t.TrackId = r.TrackId JOIN genres g ON g.GenreId = t.GenreId
      WHERE r.rev IS NOT NULL)
SELECT genre_name, TrackId AS track_id, track_name, CAST(ROUND(rev, 2) AS DOUBLE) AS total_revenue
FROM j WHERE rn = 1
"""


def top_track_per_genre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "invoice_lines", "tracks", "genres")
    return top_track_per_genre(t["invoice_lines"], t["tracks"], t["genres"])


# ---------------------------------------------------------------- top_artists_per_country


def top_artists_per_country(
    lines: DataFrame, invoices: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame, k: int = 3
) -> DataFrame:
    """The k best-selling artists of each billing country, ranked with gaps (1, 1, 3)."""
    per_artist = (
        country_track_sales(lines, invoices)
        .join(tracks.select("TrackId", "AlbumId"), "TrackId")
        .join(albums.select("AlbumId", "ArtistId"), "AlbumId")
        .groupBy("BillingCountry", "ArtistId")
        .agg(F.sum("revenue").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
        .join(artists.select("ArtistId", F.col("Name").alias("artist_name")), "ArtistId")
    )
    ranked = rank_within(per_artist, ["BillingCountry"], [F.col("revenue").desc()], "revenue_rank")
    return ranked.filter(F.col("revenue_rank") <= k).select(
        F.col("BillingCountry").alias("billing_country"),
        F.col("revenue_rank").cast("int"),
        F.col("ArtistId").alias("artist_id"),
        "artist_name",
        report_money("revenue").alias("total_revenue"),
    )


TOP_ARTISTS_PER_COUNTRY_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines), i AS (SELECT DISTINCT * FROM invoices),
s AS (
  SELECT i.BillingCountry AS billing_country, ar.ArtistId AS artist_id, ar.Name AS artist_name,
         SUM(l.UnitPrice * l.Quantity) AS rev
  FROM l JOIN i ON i.InvoiceId = l.InvoiceId JOIN tracks t ON t.TrackId = l.TrackId
  JOIN albums al ON al.AlbumId = t.AlbumId JOIN artists ar ON ar.ArtistId = al.ArtistId
  GROUP BY i.BillingCountry, ar.ArtistId, ar.Name),
r AS (SELECT *, RANK() OVER (PARTITION BY billing_country ORDER BY rev DESC) AS rk FROM s WHERE rev IS NOT NULL)
SELECT billing_country, CAST(rk AS INTEGER) AS revenue_rank, artist_id, artist_name,
       CAST(ROUND(rev, 2) AS DOUBLE) AS total_revenue
FROM r WHERE rk <= 3
"""


def top_artists_per_country_job(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    t = read_tables(spark, base_dir, "invoice_lines", "invoices", "tracks", "albums", "artists")
    return top_artists_per_country(t["invoice_lines"], t["invoices"], t["tracks"], t["albums"], t["artists"], k)
