"""Building blocks of the reports, each applied once to the whole store tables.

Every function here runs one library operator (projection, join, aggregation,
window, sort or scalar function) over real tables, so each building block can be
run, timed and checked on its own. They are the steps the reports compose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.binning import AGE_EDGES, AGE_LABELS, bin_intervals, label_by_threshold
from cadenza.functions.hashing import keyed_index, keyed_int, pick_from_pool
from cadenza.functions.money import line_revenue, money, report_money
from cadenza.functions.text import full_name, title_case
from cadenza.operators.cleaning import PLACEHOLDER_COMPANIES, UNKNOWN, apply_if_present, fill_from_pool
from cadenza.operators.relational import dedup_keys, distinct_rows, rank_within, top_k, top_per_group
from cadenza.plans.common import customer_spend, track_sales, unique_invoices
from cadenza.session import unique_work_dir
from cadenza.sources.files import parquet_scan, parquet_sink
from cadenza.sources.store import read_table, read_tables

# ---------------------------------------------------------------- files


def parquet_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The invoice table as stored."""
    return parquet_scan(spark, f"{base_dir}/invoices.parquet")


PARQUET_SCAN_SQL = "SELECT * FROM invoices"


def parquet_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices written to Parquet (replacing earlier output) and read back."""
    out = unique_work_dir(spark, "parquet_sink", "invoices")
    parquet_sink(read_table(spark, base_dir, "invoices"), out)
    return parquet_scan(spark, out)


PARQUET_SINK_SQL = "SELECT * FROM invoices"

# ---------------------------------------------------------------- projections and cleaning steps


def project_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks narrowed and reordered to name, id and price."""
    return read_table(spark, base_dir, "tracks").select("Name", "TrackId", "UnitPrice")


PROJECT_SQL = "SELECT Name, TrackId, UnitPrice FROM tracks"


def rename_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists with names that no longer clash with other tables' Name columns."""
    return read_table(spark, base_dir, "artists").withColumnsRenamed({"ArtistId": "artist_id", "Name": "artist_name"})


RENAME_SQL = "SELECT ArtistId AS artist_id, Name AS artist_name FROM artists"


def derive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice lines with their exact revenue added (as decimal(38,2))."""
    return read_table(spark, base_dir, "invoice_lines").withColumn("revenue", line_revenue().cast("decimal(38,2)"))


DERIVE_SQL = "SELECT *, CAST(UnitPrice * Quantity AS DECIMAL(38,2)) AS revenue FROM invoice_lines"


def filter_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice lines that sold exactly one unit."""
    return read_table(spark, base_dir, "invoice_lines").filter(F.col("Quantity") == 1)


FILTER_ROWS_SQL = "SELECT * FROM invoice_lines WHERE Quantity = 1"


def apply_if_present_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees with Email, Country and (absent) Region filled with 'Unknown' where they exist."""

    def fill_unknown(c):
        return F.coalesce(c, F.lit(UNKNOWN))

    return apply_if_present(read_table(spark, base_dir, "employees"), ["Email", "Country", "Region"], fill_unknown)


APPLY_IF_PRESENT_SQL = """
SELECT EmployeeId, LastName, FirstName, Title, ReportsTo, BirthDate, HireDate, Address, City, State,
       COALESCE(Country, 'Unknown') AS Country, PostalCode, Phone, Fax, COALESCE(Email, 'Unknown') AS Email
FROM employees
"""


def fill_constant_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with missing Email and Country replaced by 'Unknown'."""
    return read_table(spark, base_dir, "store_customers").fillna(UNKNOWN, subset=["Email", "Country"])


FILL_CONSTANT_SQL = """
SELECT CustomerId, FirstName, LastName, Company, Address, City, State, COALESCE(Country, 'Unknown') AS Country,
       PostalCode, Phone, Fax, COALESCE(Email, 'Unknown') AS Email, SupportRepId
FROM store_customers
"""


def fill_zero_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogue track with its store-wide revenue, 0 for unsold tracks (outer join, then fill)."""
    t = read_tables(spark, base_dir, "tracks", "invoice_lines")
    joined = t["tracks"].select("TrackId").join(track_sales(t["invoice_lines"]), "TrackId", "left")
    return joined.select("TrackId", report_money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"))


FILL_ZERO_SQL = """
WITH r AS (SELECT TrackId, SUM(UnitPrice * Quantity) AS rev FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY TrackId)
SELECT t.TrackId, CAST(ROUND(COALESCE(r.rev, 0), 2) AS DOUBLE) AS revenue FROM tracks t LEFT JOIN r ON r.TrackId = t.TrackId
"""


def fill_from_pool_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose missing Company gets a placeholder chosen by a keyed hash of CustomerId."""
    customers = read_table(spark, base_dir, "store_customers").select("CustomerId", "Company")
    return fill_from_pool(customers, "Company", "CustomerId", PLACEHOLDER_COMPANIES, 42)


_POOL_SQL = "[" + ", ".join(f"'{p}'" for p in PLACEHOLDER_COMPANIES) + "]"
_HASH_SQL = "CAST(('0x' || substr(md5('42:' || CAST(CustomerId AS VARCHAR)), 1, 8)) AS BIGINT)"

FILL_FROM_POOL_SQL = f"""
SELECT CustomerId, COALESCE(Company, {_POOL_SQL}[1 + {_HASH_SQL} % 8]) AS Company FROM store_customers
"""


def assign_seeded_int_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible stand-in age 18..70 per customer id."""
    customers = read_table(spark, base_dir, "store_customers").select("CustomerId").distinct()
    return customers.withColumn("age", keyed_int("CustomerId", 18, 70, 42))


ASSIGN_SEEDED_INT_SQL = f"SELECT DISTINCT CustomerId, CAST(18 + {_HASH_SQL} % 53 AS INTEGER) AS age FROM store_customers"


def label_by_threshold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices labelled by total: under 5 small, under 10 medium, else large (NULL falls to large)."""
    inv = read_table(spark, base_dir, "invoices").select("InvoiceId", "Total")
    return inv.withColumn("size", label_by_threshold(money("Total"), (5, 10), ("small", "medium", "large")))


LABEL_BY_THRESHOLD_SQL = """
SELECT InvoiceId, Total, CASE WHEN Total < 5 THEN 'small' WHEN Total < 10 THEN 'medium' ELSE 'large' END AS size
FROM invoices
"""


def bin_intervals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers' stand-in ages put into right-closed age bands."""
    ages = assign_seeded_int_job(spark, base_dir)
    return ages.withColumn("age_group", bin_intervals("age", AGE_EDGES, AGE_LABELS))


BIN_INTERVALS_SQL = f"""
WITH a AS (SELECT DISTINCT CustomerId, CAST(18 + {_HASH_SQL} % 53 AS INTEGER) AS age FROM store_customers)
SELECT CustomerId, age, CASE WHEN age > 17 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 35 THEN '26-35'
  WHEN age > 35 AND age <= 45 THEN '36-45' WHEN age > 45 AND age <= 55 THEN '46-55'
  WHEN age > 55 AND age <= 70 THEN '56-70' END AS age_group
FROM a
"""

# ---------------------------------------------------------------- joins


def join_inner_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct invoices with their known customer's name; invoices of unknown customers drop."""
    t = read_tables(spark, base_dir, "invoices", "store_customers")
    names = t["store_customers"].select("CustomerId", "FirstName", "LastName").distinct()
    return unique_invoices(t["invoices"], "CustomerId", "Total").join(names, "CustomerId", "inner")


JOIN_INNER_SQL = """
SELECT i.CustomerId, i.InvoiceId, i.Total, c.FirstName, c.LastName
FROM (SELECT DISTINCT InvoiceId, CustomerId, Total FROM invoices) i
JOIN (SELECT DISTINCT CustomerId, FirstName, LastName FROM store_customers) c ON c.CustomerId = i.CustomerId
"""


def join_left_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every track with its line count, NULL when never sold."""
    t = read_tables(spark, base_dir, "tracks", "invoice_lines")
    sold = track_sales(t["invoice_lines"]).select("TrackId", "line_count")
    return t["tracks"].select("TrackId", "Name").join(sold, "TrackId", "left")


JOIN_LEFT_SQL = """
SELECT t.TrackId, t.Name, s.n AS line_count FROM tracks t
LEFT JOIN (SELECT TrackId, COUNT(*) AS n FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY TrackId) s
ON s.TrackId = t.TrackId
"""


def join_chain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-track sales walked up the snowflake to album and artist (reduce first, then label)."""
    t = read_tables(spark, base_dir, "invoice_lines", "tracks", "albums", "artists")
    return (
        track_sales(t["invoice_lines"])
        .select("TrackId", "line_count")
        .join(t["tracks"].select("TrackId", "AlbumId"), "TrackId")
        .join(t["albums"].select("AlbumId", "ArtistId"), "AlbumId")
        .join(t["artists"].select("ArtistId", F.col("Name").alias("artist_name")), "ArtistId")
    )


JOIN_CHAIN_SQL = """
SELECT ar.ArtistId, al.AlbumId, t.TrackId, s.n AS line_count, ar.Name AS artist_name
FROM (SELECT TrackId, COUNT(*) AS n FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY TrackId) s
JOIN tracks t ON t.TrackId = s.TrackId JOIN albums al ON al.AlbumId = t.AlbumId JOIN artists ar ON ar.ArtistId = al.ArtistId
"""


def join_bridge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Playlists and tracks joined through the de-duplicated link table."""
    t = read_tables(spark, base_dir, "playlists", "playlist_tracks", "tracks")
    links = dedup_keys(t["playlist_tracks"], ["PlaylistId", "TrackId"])
    return (
        links.join(t["playlists"].select("PlaylistId", F.col("Name").alias("playlist_name")), "PlaylistId")
        .join(t["tracks"].select("TrackId", F.col("Name").alias("track_name")), "TrackId")
    )


JOIN_BRIDGE_SQL = """
SELECT p.TrackId, p.PlaylistId, pl.Name AS playlist_name, t.Name AS track_name
FROM (SELECT DISTINCT PlaylistId, TrackId FROM playlist_tracks) p
JOIN playlists pl ON pl.PlaylistId = p.PlaylistId JOIN tracks t ON t.TrackId = p.TrackId
"""


def join_aggregate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct invoice next to its customer's exact total spend."""
    inv = unique_invoices(read_table(spark, base_dir, "invoices"), "CustomerId", "Total")
    spend = customer_spend(read_table(spark, base_dir, "invoices")).select("CustomerId", "spend")
    return inv.join(spend, "CustomerId").select("InvoiceId", "CustomerId", "Total", report_money("spend").alias("customer_spend"))


JOIN_AGGREGATE_SQL = """
WITH i AS (SELECT DISTINCT InvoiceId, CustomerId, Total FROM invoices)
SELECT i.InvoiceId, i.CustomerId, i.Total, CAST(ROUND(s.spend, 2) AS DOUBLE) AS customer_spend
FROM i JOIN (SELECT CustomerId, SUM(Total) AS spend FROM i GROUP BY CustomerId) s ON s.CustomerId = i.CustomerId
"""

# ---------------------------------------------------------------- aggregation and de-duplication


def count_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per billing country, repeats included."""
    return read_table(spark, base_dir, "invoices").groupBy("BillingCountry").agg(F.count(F.lit(1)).alias("row_count"))


COUNT_ROWS_SQL = "SELECT BillingCountry, COUNT(*) AS row_count FROM invoices GROUP BY BillingCountry"


def count_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-NULL emails per country as stored."""
    return read_table(spark, base_dir, "store_customers").groupBy("Country").agg(F.count("Email").alias("emails"))


COUNT_VALUES_SQL = "SELECT Country, COUNT(Email) AS emails FROM store_customers GROUP BY Country"


def sum_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact line revenue per invoice (repeated lines once)."""
    lines = distinct_rows(read_table(spark, base_dir, "invoice_lines"))
    return lines.groupBy("InvoiceId").agg(report_money(F.sum(line_revenue())).alias("revenue"))


SUM_BY_SQL = """
SELECT InvoiceId, CAST(ROUND(SUM(UnitPrice * Quantity), 2) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY InvoiceId
"""


def avg_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean invoice total per billing country, as a double."""
    inv = unique_invoices(read_table(spark, base_dir, "invoices"), "BillingCountry", "Total")
    return inv.groupBy("BillingCountry").agg(
        (F.sum(money("Total")).cast("double") / F.count("Total")).alias("avg_total")
    )


AVG_BY_SQL = """
SELECT BillingCountry, CAST(SUM(Total) AS DOUBLE) / COUNT(Total) AS avg_total
FROM (SELECT DISTINCT * FROM invoices) GROUP BY BillingCountry
"""


def count_distinct_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers and exact revenue per billing country.

    Spend is summed per (country, customer) first; counting those rows gives the
    distinct count without a second distinct aggregation.
    """
    inv = unique_invoices(read_table(spark, base_dir, "invoices"), "BillingCountry", "CustomerId", "Total")
    per = inv.groupBy("BillingCountry", "CustomerId").agg(F.sum(money("Total")).alias("s"))
    return per.groupBy("BillingCountry").agg(
        F.count(F.lit(1)).alias("customers"), report_money(F.sum("s")).alias("revenue")
    )


COUNT_DISTINCT_BY_SQL = """
SELECT BillingCountry, COUNT(DISTINCT CustomerId) AS customers, CAST(ROUND(SUM(Total), 2) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT * FROM invoices) GROUP BY BillingCountry
"""


def aggregate_many_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Several measures per (billing country, month) in one grouping."""
    inv = unique_invoices(read_table(spark, base_dir, "invoices"), "BillingCountry", "InvoiceDate", "Total")
    return inv.groupBy("BillingCountry", F.trunc(F.col("InvoiceDate").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        report_money(F.sum(money("Total"))).alias("revenue"),
        F.min("Total").cast("double").alias("smallest"),
        F.max("Total").cast("double").alias("largest"),
    )


AGGREGATE_MANY_SQL = """
SELECT BillingCountry, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, COUNT(*) AS invoices,
       CAST(ROUND(SUM(Total), 2) AS DOUBLE) AS revenue, CAST(MIN(Total) AS DOUBLE) AS smallest,
       CAST(MAX(Total) AS DOUBLE) AS largest
FROM (SELECT DISTINCT * FROM invoices) GROUP BY 1, 2
"""


def reaggregate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean number of lines per sold track within each genre: a mean of per-track counts."""
    t = read_tables(spark, base_dir, "invoice_lines", "tracks")
    per_track = track_sales(t["invoice_lines"]).join(t["tracks"].select("TrackId", "GenreId"), "TrackId")
    return per_track.groupBy("GenreId").agg(
        F.sum("line_count").alias("lines"), F.count(F.lit(1)).alias("tracks"),
        (F.sum("line_count") / F.count(F.lit(1))).alias("lines_per_track"),
    )


REAGGREGATE_SQL = """
WITH s AS (SELECT TrackId, COUNT(*) AS n FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY TrackId)
SELECT t.GenreId, CAST(SUM(s.n) AS BIGINT) AS lines, COUNT(*) AS tracks, CAST(SUM(s.n) AS DOUBLE) / COUNT(*) AS lines_per_track
FROM s JOIN tracks t ON t.TrackId = s.TrackId GROUP BY t.GenreId
"""


def dedup_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with rows repeated whole removed."""
    return distinct_rows(read_table(spark, base_dir, "store_customers"))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM store_customers"


def dedup_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One invoice row per InvoiceId."""
    return dedup_keys(read_table(spark, base_dir, "invoices"), ["InvoiceId"])


DEDUP_KEYS_SQL = "SELECT DISTINCT * FROM invoices"

# ---------------------------------------------------------------- windows, sorts and limits


def _genre_track_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "invoice_lines", "tracks")
    return track_sales(t["invoice_lines"]).filter(F.col("revenue").isNotNull()).join(
        t["tracks"].select("TrackId", "GenreId").filter(F.col("GenreId").isNotNull()), "TrackId"
    )


def rank_within_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks ranked by revenue inside their genre; ties share a rank."""
    ranked = rank_within(_genre_track_revenue(spark, base_dir), ["GenreId"], [F.col("revenue").desc()], "rank")
    return ranked.select("GenreId", "TrackId", report_money("revenue").alias("revenue"), "rank")


RANK_WITHIN_SQL = """
WITH s AS (SELECT TrackId, SUM(UnitPrice * Quantity) AS rev FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY TrackId)
SELECT t.GenreId, t.TrackId, CAST(ROUND(s.rev, 2) AS DOUBLE) AS revenue,
       CAST(RANK() OVER (PARTITION BY t.GenreId ORDER BY s.rev DESC) AS INTEGER) AS rank
FROM s JOIN tracks t ON t.TrackId = s.TrackId WHERE s.rev IS NOT NULL AND t.GenreId IS NOT NULL
"""


def row_number_within_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks numbered by revenue inside their genre, ties broken by TrackId."""
    w = Window.partitionBy("GenreId").orderBy(F.col("revenue").desc(), F.col("TrackId").asc())
    df = _genre_track_revenue(spark, base_dir).withColumn("position", F.row_number().over(w))
    return df.select("GenreId", "TrackId", report_money("revenue").alias("revenue"), "position")


ROW_NUMBER_WITHIN_SQL = """
WITH s AS (SELECT TrackId, SUM(UnitPrice * Quantity) AS rev FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY TrackId)
SELECT t.GenreId, t.TrackId, CAST(ROUND(s.rev, 2) AS DOUBLE) AS revenue,
       CAST(ROW_NUMBER() OVER (PARTITION BY t.GenreId ORDER BY s.rev DESC, t.TrackId) AS INTEGER) AS position
FROM s JOIN tracks t ON t.TrackId = s.TrackId WHERE s.rev IS NOT NULL AND t.GenreId IS NOT NULL
"""


def top_per_group_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-selling track(s) of each genre, ties kept."""
    best = top_per_group(_genre_track_revenue(spark, base_dir), ["GenreId"], [F.col("revenue").desc()], keep_ties=True)
    return best.select("GenreId", "TrackId", report_money("revenue").alias("revenue"))


TOP_PER_GROUP_SQL = """
WITH s AS (SELECT TrackId, SUM(UnitPrice * Quantity) AS rev FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY TrackId),
r AS (SELECT t.GenreId, t.TrackId, s.rev, RANK() OVER (PARTITION BY t.GenreId ORDER BY s.rev DESC) AS rk
      FROM s JOIN tracks t ON t.TrackId = s.TrackId WHERE s.rev IS NOT NULL AND t.GenreId IS NOT NULL)
SELECT GenreId, TrackId, CAST(ROUND(rev, 2) AS DOUBLE) AS revenue FROM r WHERE rk = 1
"""


def sort_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct invoices, largest total first (NULL last), ties by id: a total order."""
    inv = unique_invoices(read_table(spark, base_dir, "invoices"), "Total")
    return inv.orderBy(F.col("Total").desc_nulls_last(), F.col("InvoiceId").asc())


SORT_BY_SQL = "SELECT DISTINCT InvoiceId, Total FROM invoices ORDER BY Total DESC NULLS LAST, InvoiceId"


def sort_by_many_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Playlists sorted by name, then id."""
    return read_table(spark, base_dir, "playlists").orderBy("Name", "PlaylistId")


SORT_BY_MANY_SQL = "SELECT * FROM playlists ORDER BY Name NULLS FIRST, PlaylistId"


def top_k_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k largest distinct invoices by total, ties by id."""
    inv = unique_invoices(read_table(spark, base_dir, "invoices"), "Total")
    return top_k(inv, [F.col("Total").desc_nulls_last(), F.col("InvoiceId").asc()], k)


TOP_K_SQL = "SELECT DISTINCT InvoiceId, Total FROM invoices ORDER BY Total DESC NULLS LAST, InvoiceId LIMIT 10"


def preview_job(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first n tracks in id order: a preview of a sorted input."""
    return read_table(spark, base_dir, "tracks").orderBy("TrackId").limit(n)


PREVIEW_SQL = "SELECT * FROM tracks ORDER BY TrackId LIMIT 20"

# ---------------------------------------------------------------- scalar functions


def cast_numeric_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line price as double and quantity as long; a value that does not fit becomes NULL."""
    lines = read_table(spark, base_dir, "invoice_lines")
    return lines.select(
        "InvoiceLineId", F.col("UnitPrice").try_cast("double").alias("price"), F.col("Quantity").try_cast("bigint").alias("qty")
    )


CAST_NUMERIC_SQL = "SELECT InvoiceLineId, TRY_CAST(UnitPrice AS DOUBLE) AS price, TRY_CAST(Quantity AS BIGINT) AS qty FROM invoice_lines"


def cast_string_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids as text, so they can meet keys that arrive as text."""
    return read_table(spark, base_dir, "store_customers").select(F.col("CustomerId").cast("string").alias("customer_key")).distinct()


CAST_STRING_SQL = "SELECT DISTINCT CAST(CustomerId AS VARCHAR) AS customer_key FROM store_customers"


def line_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price times quantity per line, NULL if either is NULL."""
    lines = read_table(spark, base_dir, "invoice_lines")
    return lines.select("InvoiceLineId", line_revenue().cast("double").alias("revenue"))


LINE_REVENUE_SQL = "SELECT InvoiceLineId, CAST(UnitPrice * Quantity AS DOUBLE) AS revenue FROM invoice_lines"


def round_money_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean list price per genre, rounded half-up to cents."""
    tracks = read_table(spark, base_dir, "tracks")
    return tracks.groupBy("GenreId").agg(report_money(F.avg(money("UnitPrice"))).alias("avg_price"))


ROUND_MONEY_SQL = "SELECT GenreId, CAST(ROUND(AVG(UnitPrice), 2) AS DOUBLE) AS avg_price FROM tracks GROUP BY GenreId"


def random_index_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible uniform index 0..7 per customer id."""
    customers = read_table(spark, base_dir, "store_customers").select("CustomerId").distinct()
    return customers.withColumn("idx", keyed_index("CustomerId", 8, 42).cast("int"))


RANDOM_INDEX_SQL = f"SELECT DISTINCT CustomerId, CAST({_HASH_SQL} % 8 AS INTEGER) AS idx FROM store_customers"


def title_case_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer names title-cased word by word."""
    customers = read_table(spark, base_dir, "store_customers")
    return customers.select("CustomerId", title_case("FirstName").alias("first"), title_case("LastName").alias("last"))


def _tc(col: str) -> str:
    return f"array_to_string(list_transform(string_split(lower({col}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


TITLE_CASE_SQL = f"SELECT CustomerId, {_tc('FirstName')} AS first, {_tc('LastName')} AS last FROM store_customers"


def full_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee full names as stored; NULL if a part is NULL."""
    return read_table(spark, base_dir, "employees").select("EmployeeId", full_name("FirstName", "LastName").alias("name"))


FULL_NAME_SQL = "SELECT EmployeeId, FirstName || ' ' || LastName AS name FROM employees"


def array_pick_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A placeholder company per customer, picked from a literal list by keyed index."""
    customers = read_table(spark, base_dir, "store_customers").select("CustomerId").distinct()
    return customers.withColumn("company", pick_from_pool(list(PLACEHOLDER_COMPANIES), keyed_index("CustomerId", 8, 42)))


ARRAY_PICK_SQL = f"SELECT DISTINCT CustomerId, {_POOL_SQL}[1 + {_HASH_SQL} % 8] AS company FROM store_customers"


def case_when_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines classified by the first matching test: missing price, missing quantity, free, bulk, normal."""
    lines = read_table(spark, base_dir, "invoice_lines")
    kind = (
        F.when(F.col("UnitPrice").isNull(), "no price")
        .when(F.col("Quantity").isNull(), "no quantity")
        .when(F.col("Quantity") < 1, "free")
        .when(F.col("Quantity") >= 10, "bulk")
        .otherwise("normal")
    )
    return lines.select("InvoiceLineId", kind.alias("kind"))


CASE_WHEN_SQL = """
SELECT InvoiceLineId, CASE WHEN UnitPrice IS NULL THEN 'no price' WHEN Quantity IS NULL THEN 'no quantity'
  WHEN Quantity < 1 THEN 'free' WHEN Quantity >= 10 THEN 'bulk' ELSE 'normal' END AS kind
FROM invoice_lines
"""
