"""The store's tables in Spark's own catalogue: the sales fact table and the standard reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.money import line_revenue
from cadenza.plans import catalog, customers, sales
from cadenza.plans.common import unique_customers, unique_invoices
from cadenza.session import work_dir
from cadenza.sources.catalogue import create_database, new_table_folder, point_table, replace_table, table_counts
from cadenza.sources.files import parquet_scan, parquet_sink
from cadenza.sources.store import read_tables

SALES_FACT, QUARANTINED_LINES = "sales_fact", "quarantined_lines"
LINE_COLUMNS = ("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity")
FACT_COLUMNS = (
    "invoice_line_id", "invoice_id", "invoice_date", "customer_id", "billing_country", "home_country", "track_id", "track_name",
    "genre_name", "media_type_name", "album_id", "album_title", "artist_id", "artist_name", "unit_price", "quantity", "revenue",
)


def _catalogue(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row per track with its genre, media type, album and artist, as far as they are known."""

    def named(table: str, key: str, name: str) -> DataFrame:
        return t[table].select(key, F.col("Name").alias(name))

    albums = t["albums"].select("AlbumId", F.col("Title").alias("album_title"), "ArtistId").join(
        named("artists", "ArtistId", "artist_name"), "ArtistId", "left"
    )
    tracks = t["tracks"].select("TrackId", F.col("Name").alias("track_name"), "AlbumId", "GenreId", "MediaTypeId")
    return (
        tracks.join(named("genres", "GenreId", "genre_name"), "GenreId", "left")
        .join(named("media_types", "MediaTypeId", "media_type_name"), "MediaTypeId", "left")
        .join(albums, "AlbumId", "left")
    )


def sales_rows(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct invoice line with all that is known about it, and whether its invoice is `known`.

    Text stays as stored; what a missing or unknown customer, track, genre, media type, album or
    artist would have given is NULL.
    """
    lines = t["invoice_lines"].distinct()
    invoices = unique_invoices(t["invoices"], "InvoiceDate", "CustomerId", "BillingCountry").withColumn("known", F.lit(True))
    homes = unique_customers(t["store_customers"], "Country").withColumnRenamed("Country", "home_country")
    rows = lines.join(invoices.join(homes, "CustomerId", "left"), "InvoiceId", "left")
    rows = rows.withColumn("revenue", line_revenue()).join(_catalogue(t), "TrackId", "left")
    names = {
        "InvoiceLineId": "invoice_line_id", "InvoiceId": "invoice_id", "InvoiceDate": "invoice_date", "CustomerId": "customer_id",
        "BillingCountry": "billing_country", "TrackId": "track_id", "AlbumId": "album_id", "ArtistId": "artist_id",
        "UnitPrice": "unit_price", "Quantity": "quantity",
    }
    return rows.withColumnsRenamed(names).select(*FACT_COLUMNS, F.coalesce("known", F.lit(False)).alias("known"))


def build_sales_fact(t: Mapping[str, DataFrame], database: str) -> None:
    """Store the sales as the table `sales_fact`, and lines of unknown invoices as `quarantined_lines`.

    Both come from one pass, which writes every distinct line to exactly one of two folders. A
    rerun replaces both tables.
    """
    rows = sales_rows(t)
    spark = rows.sparkSession
    folder = new_table_folder(spark, database, SALES_FACT)
    parquet_sink(rows, folder, ["known"])
    schema = rows.drop("known").schema
    for name, known, columns in ((SALES_FACT, "true", FACT_COLUMNS), (QUARANTINED_LINES, "false", LINE_COLUMNS)):
        part = f"{folder}/known={known}"
        wanted = type(schema)([schema[c] for c in columns])
        # A folder without rows was not written; the empty table needs one all the same.
        spark.createDataFrame([], schema).write.mode("append").parquet(part)
        point_table(spark, database, name, part, wanted)


SALES_TABLES = ("invoice_lines", "invoices", "store_customers", "tracks", "albums", "artists", "genres", "media_types")


def build_sales_fact_job(spark: SparkSession, base_dir: str, database: str = "store_sales") -> DataFrame:
    create_database(spark, database, work_dir(spark, database))
    build_sales_fact(read_tables(spark, base_dir, *SALES_TABLES), database)
    return spark.table(f"{database}.{SALES_FACT}")


BUILD_SALES_FACT_SQL = """
SELECT l.InvoiceLineId AS invoice_line_id, l.InvoiceId AS invoice_id, i.InvoiceDate AS invoice_date, i.CustomerId AS customer_id,
       i.BillingCountry AS billing_country, c.Country AS home_country, l.TrackId AS track_id, t.Name AS track_name,
       g.Name AS genre_name, m.Name AS media_type_name, t.AlbumId AS album_id, al.Title AS album_title, al.ArtistId AS artist_id,
       ar.Name AS artist_name, l.UnitPrice AS unit_price, l.Quantity AS quantity, l.UnitPrice * l.Quantity AS revenue
FROM (SELECT DISTINCT * FROM invoice_lines) l
JOIN (SELECT DISTINCT * FROM invoices) i ON i.InvoiceId = l.InvoiceId
LEFT JOIN (SELECT DISTINCT CustomerId, Country FROM store_customers) c ON c.CustomerId = i.CustomerId
LEFT JOIN tracks t ON t.TrackId = l.TrackId
LEFT JOIN genres g ON g.GenreId = t.GenreId
LEFT JOIN media_types m ON m.MediaTypeId = t.MediaTypeId
LEFT JOIN albums al ON al.AlbumId = t.AlbumId
LEFT JOIN artists ar ON ar.ArtistId = al.ArtistId
"""


def standard_reports(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The store's nine standard reports by name."""
    clients, invoices, lines, tracks, genres = (t[n] for n in ("store_customers", "invoices", "invoice_lines", "tracks", "genres"))
    return {
        "top_countries_by_customers": sales.top_countries_by_customers(clients),
        "revenue_by_country": sales.revenue_by_country(invoices),
        "top_tracks": sales.top_tracks(lines, tracks, t["albums"], t["artists"]),
        "playlist_report": catalog.playlist_report(t["playlists"], t["playlist_tracks"], tracks, lines),
        "top_customers": sales.top_customers(invoices, clients),
        "top_genres": sales.top_genres(lines, tracks, genres),
        "segment_summary": customers.segment_summary(invoices, lines, tracks, genres),
        "country_summary": customers.country_summary(clients, invoices),
        "purchases_by_age_group": customers.purchases_by_age_group(clients, invoices),
    }


def refresh_report_catalogue(reports: Mapping[str, DataFrame], database: str) -> DataFrame:
    """Replace one table of `database` per report, then count the rows of every table found there.

    Each table changes at once, when its report is complete. Tables of other names stay.
    """
    for name, report in reports.items():
        replace_table(report, database, name)
    return table_counts(next(iter(reports.values())).sparkSession, database)
