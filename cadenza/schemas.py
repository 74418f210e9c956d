"""Declared schemas of the store tables.

Ids are 64-bit integers, money is decimal(18,2), timestamps carry no time zone.
Every column is nullable: the exports are typed but not cleaned, and keys are
conventions that nothing enforces.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ID = T.LongType()
TEXT = T.StringType()
TS = T.TimestampNTZType()

GENRES = _schema(("GenreId", ID), ("Name", TEXT))
MEDIA_TYPES = _schema(("MediaTypeId", ID), ("Name", TEXT))
ARTISTS = _schema(("ArtistId", ID), ("Name", TEXT))
ALBUMS = _schema(("AlbumId", ID), ("Title", TEXT), ("ArtistId", ID))
TRACKS = _schema(
    ("TrackId", ID),
    ("Name", TEXT),
    ("AlbumId", ID),
    ("MediaTypeId", ID),
    ("GenreId", ID),
    ("Composer", TEXT),
    ("Milliseconds", ID),
    ("Bytes", ID),
    ("UnitPrice", MONEY),
)
EMPLOYEES = _schema(
    ("EmployeeId", ID),
    ("LastName", TEXT),
    ("FirstName", TEXT),
    ("Title", TEXT),
    ("ReportsTo", ID),
    ("BirthDate", TS),
    ("HireDate", TS),
    ("Address", TEXT),
    ("City", TEXT),
    ("State", TEXT),
    ("Country", TEXT),
    ("PostalCode", TEXT),
    ("Phone", TEXT),
    ("Fax", TEXT),
    ("Email", TEXT),
)
STORE_CUSTOMERS = _schema(
    ("CustomerId", ID),
    ("FirstName", TEXT),
    ("LastName", TEXT),
    ("Company", TEXT),
    ("Address", TEXT),
    ("City", TEXT),
    ("State", TEXT),
    ("Country", TEXT),
    ("PostalCode", TEXT),
    ("Phone", TEXT),
    ("Fax", TEXT),
    ("Email", TEXT),
    ("SupportRepId", ID),
)
INVOICES = _schema(
    ("InvoiceId", ID),
    ("CustomerId", ID),
    ("InvoiceDate", TS),
    ("BillingAddress", TEXT),
    ("BillingCity", TEXT),
    ("BillingState", TEXT),
    ("BillingCountry", TEXT),
    ("BillingPostalCode", TEXT),
    ("Total", MONEY),
)
INVOICE_LINES = _schema(
    ("InvoiceLineId", ID),
    ("InvoiceId", ID),
    ("TrackId", ID),
    ("UnitPrice", MONEY),
    ("Quantity", T.IntegerType()),
)
PLAYLISTS = _schema(("PlaylistId", ID), ("Name", TEXT))
PLAYLIST_TRACKS = _schema(("PlaylistId", ID), ("TrackId", ID))

# The eleven store tables, by table name.
STORE_SCHEMAS: dict[str, T.StructType] = {
    "artists": ARTISTS,
    "albums": ALBUMS,
    "tracks": TRACKS,
    "genres": GENRES,
    "media_types": MEDIA_TYPES,
    "employees": EMPLOYEES,
    "store_customers": STORE_CUSTOMERS,
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
    "playlists": PLAYLISTS,
    "playlist_tracks": PLAYLIST_TRACKS,
}

STORE_TABLES: tuple[str, ...] = tuple(STORE_SCHEMAS)

# Foreign keys of the store: (child table, child column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("albums", "ArtistId", "artists", "ArtistId"),
    ("tracks", "AlbumId", "albums", "AlbumId"),
    ("tracks", "GenreId", "genres", "GenreId"),
    ("tracks", "MediaTypeId", "media_types", "MediaTypeId"),
    ("employees", "ReportsTo", "employees", "EmployeeId"),
    ("store_customers", "SupportRepId", "employees", "EmployeeId"),
    ("invoices", "CustomerId", "store_customers", "CustomerId"),
    ("invoice_lines", "InvoiceId", "invoices", "InvoiceId"),
    ("invoice_lines", "TrackId", "tracks", "TrackId"),
    ("playlist_tracks", "PlaylistId", "playlists", "PlaylistId"),
    ("playlist_tracks", "TrackId", "tracks", "TrackId"),
)
