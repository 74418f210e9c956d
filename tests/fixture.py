"""A hand-sized store, invented for the tests, with the odd rows the reports must handle:
missing values, a repeated link, an unsold track, a track without album, namesakes,
an empty playlist, tier boundaries and quotes and commas inside names."""

from __future__ import annotations

import datetime
from decimal import Decimal

from cadenza.schemas import STORE_SCHEMAS


def _rows(table: str, partial: list[dict]) -> list[tuple]:
    names = STORE_SCHEMAS[table].fieldNames()
    return [tuple(r.get(n) for n in names) for r in partial]


def _d(x: str) -> Decimal:
    return Decimal(x)


T0 = datetime.datetime(2024, 1, 1, 10, 0, 0)

CUSTOMERS = [
    {"CustomerId": 1, "FirstName": "ada", "LastName": "o'neil", "Country": "Norway", "Email": "ada@example.org"},
    {"CustomerId": 2, "FirstName": "BO", "LastName": "van dam", "Company": "Example Ltd", "Country": "Norway"},
    {"CustomerId": 3, "FirstName": "cy", "LastName": "ng", "Email": "cy@example.org"},
    {"CustomerId": 4, "FirstName": "di", "LastName": None, "Country": "Peru", "Email": "di@example.org"},
    {"CustomerId": 5, "FirstName": "ed", "LastName": "ruiz", "Country": "Peru", "Email": "ed@example.org"},
]

INVOICES = [
    {"InvoiceId": 10, "CustomerId": 1, "InvoiceDate": T0, "BillingCountry": "Norway", "Total": _d("19.99")},
    {"InvoiceId": 11, "CustomerId": 2, "InvoiceDate": T0, "BillingCountry": "Norway", "Total": _d("12.50")},
    {"InvoiceId": 12, "CustomerId": 2, "InvoiceDate": T0, "BillingCountry": "Peru", "Total": _d("7.50")},
    {"InvoiceId": 13, "CustomerId": 3, "InvoiceDate": T0, "BillingCountry": "Chile", "Total": _d("40.00")},
    {"InvoiceId": 14, "CustomerId": 4, "InvoiceDate": T0, "BillingCountry": "Peru", "Total": _d("39.99")},
]

LINES = [
    {"InvoiceLineId": 1, "InvoiceId": 10, "TrackId": 100, "UnitPrice": _d("19.99"), "Quantity": 1},
    {"InvoiceLineId": 2, "InvoiceId": 11, "TrackId": 101, "UnitPrice": _d("6.25"), "Quantity": 2},
    {"InvoiceLineId": 3, "InvoiceId": 12, "TrackId": 102, "UnitPrice": _d("7.50"), "Quantity": 1},
    {"InvoiceLineId": 4, "InvoiceId": 13, "TrackId": 102, "UnitPrice": _d("8.00"), "Quantity": 5},
    {"InvoiceLineId": 5, "InvoiceId": 14, "TrackId": 103, "UnitPrice": _d("13.33"), "Quantity": 3},
]

TRACKS = [
    {"TrackId": 100, "Name": "Intro", "AlbumId": 1, "MediaTypeId": 1, "GenreId": 1, "Composer": "A. Writer", "Milliseconds": 60000},
    {"TrackId": 101, "Name": "Intro", "AlbumId": 2, "MediaTypeId": 1, "GenreId": 1, "Milliseconds": 120000},
    {"TrackId": 102, "Name": 'Say "Hi", Jo', "AlbumId": 3, "MediaTypeId": 2, "GenreId": 2, "Composer": "B. Writer", "Milliseconds": 30000},
    {"TrackId": 103, "Name": "Loose", "AlbumId": None, "MediaTypeId": 2, "GenreId": 3, "Milliseconds": 0},
    {"TrackId": 104, "Name": "Unsold", "AlbumId": 3, "MediaTypeId": 1, "GenreId": 2, "Milliseconds": 90000},
]

ALBUMS = [
    {"AlbumId": 1, "Title": "One", "ArtistId": 1},
    {"AlbumId": 2, "Title": "Two", "ArtistId": 1},
    {"AlbumId": 3, "Title": "Three, with a comma", "ArtistId": 2},
]
ARTISTS = [{"ArtistId": 1, "Name": "North"}, {"ArtistId": 2, "Name": "South"}]
GENRES = [{"GenreId": 1, "Name": "Rock"}, {"GenreId": 2, "Name": "Jazz"}, {"GenreId": 3, "Name": "Folk"}]
MEDIA_TYPES = [{"MediaTypeId": 1, "Name": "Download"}, {"MediaTypeId": 2, "Name": "Stream"}]
PLAYLISTS = [{"PlaylistId": 1, "Name": "Mix"}, {"PlaylistId": 2, "Name": "Mix"}, {"PlaylistId": 3, "Name": "Empty"}]
PLAYLIST_TRACKS = [
    {"PlaylistId": 1, "TrackId": 100},
    {"PlaylistId": 1, "TrackId": 100},
    {"PlaylistId": 1, "TrackId": 104},
    {"PlaylistId": 2, "TrackId": 100},
    {"PlaylistId": 2, "TrackId": 102},
]
EMPLOYEES = [{"EmployeeId": 1, "FirstName": "Gm", "LastName": "Boss"}]

TABLES = {
    "store_customers": CUSTOMERS,
    "invoices": INVOICES,
    "invoice_lines": LINES,
    "tracks": TRACKS,
    "albums": ALBUMS,
    "artists": ARTISTS,
    "genres": GENRES,
    "media_types": MEDIA_TYPES,
    "playlists": PLAYLISTS,
    "playlist_tracks": PLAYLIST_TRACKS,
    "employees": EMPLOYEES,
}


def frames(spark) -> dict:
    return {name: spark.createDataFrame(_rows(name, rows), STORE_SCHEMAS[name]) for name, rows in TABLES.items()}


def write_tables(spark, folder: str) -> str:
    for name, df in frames(spark).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
