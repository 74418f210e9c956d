"""Extract, clean, load and publish: the store's batch pipelines.

Each pipeline moves whole tables with distributed readers and writers; only
metadata (table names, file names, row counts) reaches the driver, and manifests
are built from it. Every writer replaces earlier output, so a rerun leaves the
same state as one run.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.cleaning import PLACEHOLDER_COMPANIES, clean_table
from cadenza.schemas import STORE_SCHEMAS, STORE_TABLES
from cadenza.sources.files import (
    counted_write,
    csv_reader,
    csv_scan,
    csv_scan_inferred,
    csv_sink,
    in_header_order,
    list_csv_tables,
    parquet_scan,
    parquet_sink,
)
from cadenza.session import unique_work_dir
from cadenza.sources.jdbc import (
    db_list_tables,
    db_query_scan,
    db_row_counts,
    db_table_scan,
    db_table_sink,
    quote_identifier,
)
from cadenza.sources.store import read_table, read_tables, stored

MANIFEST = "table_name string, row_count bigint"


def _manifest(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small DataFrame of per-table metadata gathered by the driver."""
    return spark.createDataFrame(rows, schema)


def _all_strings(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


# ---------------------------------------------------------------- cleaning


def clean_customers(
    customers: DataFrame, pool: Sequence[str] = PLACEHOLDER_COMPANIES, seed: int = 42
) -> DataFrame:
    """The customer table cleaned by every rule, with its own columns and types."""
    return clean_table(customers, pool, seed)


def _title_case_sql(col: str) -> str:
    return f"array_to_string(list_transform(string_split(lower({col}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


def _pool_sql(pool: Sequence[str]) -> str:
    return "[" + ", ".join("'" + p.replace("'", "''") + "'" for p in pool) + "]"


CLEAN_CUSTOMERS_SQL = f"""
SELECT CustomerId, {_title_case_sql("FirstName")} AS FirstName, {_title_case_sql("LastName")} AS LastName,
       COALESCE(Company, {_pool_sql(PLACEHOLDER_COMPANIES)}[
           1 + CAST(('0x' || substr(md5('42:' || CAST(CustomerId AS VARCHAR)), 1, 8)) AS BIGINT) % 8]) AS Company,
       Address, City, State, COALESCE(Country, 'Unknown') AS Country, PostalCode, Phone, Fax,
       COALESCE(Email, 'Unknown') AS Email, SupportRepId
FROM (SELECT DISTINCT * FROM store_customers)
ORDER BY LastName NULLS FIRST
"""


def clean_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_customers(read_table(spark, base_dir, "store_customers"))


def clean_folder(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    pool: Sequence[str] = PLACEHOLDER_COMPANIES,
    seed: int = 42,
    line_breaks: bool = False,
) -> DataFrame:
    """Clean every *.csv table directly in `in_dir` (all columns text) into `out_dir/<name>`.

    Returns table_name, rows_in and rows_out per input file. Each file is parsed once, into a stored
    copy that both the cleaning and the count read. Set `line_breaks` if fields may hold line breaks.
    """
    rows = []
    for name, path in list_csv_tables(spark, in_dir):
        raw = stored(csv_scan(spark, path, line_breaks=line_breaks), "raw-export")
        written = csv_sink(clean_table(raw, pool, seed), os.path.join(out_dir, name))
        rows.append((name, raw.count(), written))
    return _manifest(spark, rows, "table_name string, rows_in bigint, rows_out bigint")


# ---------------------------------------------------------------- database snapshot


def snapshot_database(
    spark: SparkSession, url: str, out_dir: str, properties: dict | None = None
) -> DataFrame:
    """Export every table the database lists, whole, to `out_dir/<table>` as CSV with header.

    Tables are read in parallel ranges of their first column when it is an
    integer; the manifest counts the rows while they are written.
    """
    names = [r["table_name"] for r in db_list_tables(spark, url, properties).collect()]
    rows = []
    for name in sorted(names):
        probe = db_table_scan(spark, url, name, properties=properties)
        first = probe.schema.fields[0]
        split = first.name if isinstance(first.dataType, (T.IntegerType, T.LongType, T.ShortType)) else None
        table = db_table_scan(spark, url, name, split, properties=properties) if split else probe
        rows.append((name, csv_sink(table, os.path.join(out_dir, name))))
    return _manifest(spark, rows, MANIFEST)


def list_database_tables(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    return db_list_tables(spark, url, properties)


def db_partitioned_extract(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """SELECT * over a table, read in parallel ranges of `partition_column`."""
    query = f"SELECT * FROM {quote_identifier(url, table)}"
    return db_query_scan(
        spark, url, query, quote_identifier(url, partition_column), lower_bound, upper_bound, num_partitions, properties
    )


# ---------------------------------------------------------------- typed ingestion


def _typed(raw_col: str, dtype: T.DataType):
    """(typed value, ok) for one text field; an empty field is NULL and fits any type."""
    c = F.col(raw_col)
    if isinstance(dtype, T.StringType):
        return c, F.lit(True)
    # Casts round and fill in what is missing, so the text must have the type's form first.
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        value = F.when(c.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.regexp_replace(c, r"\..*", "").try_cast(dtype))
        return value, c.isNull() | value.isNotNull()
    if isinstance(dtype, T.DecimalType):
        value = F.when(c.rlike(rf"^[+-]?[0-9]+(\.[0-9]{{0,{dtype.scale}}}0*)?$"), c.try_cast(dtype))
        return value, c.isNull() | value.isNotNull()
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
        value = F.when(c.rlike(form), c.try_cast(dtype))
        return value, c.isNull() | value.isNotNull()
    value = c.try_cast(dtype)
    return value, c.isNull() | value.isNotNull()


def checked_rows(raw: DataFrame, schema: T.StructType, required: Sequence[str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Text rows with their declared types, and what is wrong with them.

    A row has a `_reason` if its field count was wrong (the CSV reader flags it as a corrupt
    record), if a column named in `required` is empty (by default the first one), or if a field
    does not read as its declared type. Then `_fields` keeps its text as JSON and `_raw_record` the
    record as read. Columns named in `carry` (e.g. the source file) stay.
    """
    values = {field.name: _typed(field.name, field.dataType) for field in schema.fields}
    needed = list(required) if required is not None else [schema.fields[0].name]
    reason = F.coalesce(
        F.when(F.col("_corrupt_record").isNotNull(), F.lit("wrong number of fields")),
        *[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in needed],
        *[F.when(~ok, F.lit(f"bad {name}")) for name, (_, ok) in values.items()],
    )
    text = F.to_json(F.struct(*schema.fieldNames()))
    marked = raw.withColumn("_reason", reason)
    return marked.select(
        *[value.alias(name) for name, (value, _) in values.items()],
        "_reason",
        F.when(F.col("_reason").isNotNull(), text).alias("_fields"),
        F.col("_corrupt_record").alias("_raw_record"),
        *carry,
    )


def rejected_rows(checked: DataFrame, table: str, carry: Sequence[str] = ()) -> DataFrame:
    return checked.filter(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("_reason").alias("reason"), F.col("_fields").alias("fields"), F.col("_raw_record").alias("raw_record"), *carry
    )


def validate_rows(
    raw: DataFrame,
    schema: T.StructType,
    table: str,
    carry: Sequence[str] = (),
    required: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split text rows into typed accepted rows and rejected rows with a reason (see `checked_rows`)."""
    checked = checked_rows(raw, schema, required, carry)
    return checked.filter(F.col("_reason").isNull()).select(*schema.fieldNames()), rejected_rows(checked, table, carry)


def read_text_export(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """A CSV export read with every declared column as text, plus the reader's corrupt-record flag."""
    text = in_header_order(spark, path, _all_strings(schema)).add(T.StructField("_corrupt_record", T.StringType(), True))
    return csv_reader(spark, line_breaks).option("columnNameOfCorruptRecord", "_corrupt_record").schema(text).csv(path)


def ingest_exports(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    schemas: Mapping[str, T.StructType] = STORE_SCHEMAS,
    line_breaks: bool = False,
) -> DataFrame:
    """Load `in_dir/<table>` CSV exports with declared types into Parquet, quarantining misfits.

    Each export is parsed once: one write sends its rows to `out_dir/<table>/accepted=true` or
    `accepted=false` and counts them. `ingested_table` and `quarantined_rows` read them. Returns
    rows_read, rows_loaded and rows_rejected per table. Set `line_breaks` if fields may hold line breaks.
    """
    rows = []
    for name, schema in schemas.items():
        checked = checked_rows(read_text_export(spark, os.path.join(in_dir, name), schema, line_breaks), schema)
        accepted = checked.withColumn("accepted", F.col("_reason").isNull())
        path = os.path.join(out_dir, name)
        seen = counted_write(accepted, lambda df: parquet_sink(df, path, ["accepted"]), loaded=F.count_if("accepted"))
        rows.append((name, seen["rows"], seen["loaded"], seen["rows"] - seen["loaded"]))
    return _manifest(spark, rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


REJECTED = T.StructType([T.StructField(n, T.StringType()) for n in ("_reason", "_fields", "_raw_record")])


def _ingested(spark: SparkSession, out_dir: str, table: str, schema: T.StructType) -> DataFrame:
    columns = T.StructType([*schema.fields, T.StructField("accepted", T.BooleanType())])
    return spark.read.schema(columns).parquet(os.path.join(out_dir, table))


def ingested_table(spark: SparkSession, out_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """The accepted rows of one ingested table."""
    return _ingested(spark, out_dir, table, schema).where("accepted").drop("accepted")


def quarantined_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The rejected rows of one ingested table: table_name, reason, fields and raw_record."""
    return rejected_rows(_ingested(spark, out_dir, table, REJECTED).where("NOT accepted"), table)


# ---------------------------------------------------------------- CSV round trips


def csv_export_roundtrip(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write `df` as CSV with header, then read it back with its declared schema."""
    csv_sink(df, path)
    return csv_scan(spark, path, schema, line_breaks=True)


CSV_EXPORT_ROUNDTRIP_SQL = "SELECT * FROM store_customers"


def csv_export_roundtrip_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    path = out_dir or unique_work_dir(spark, "csv_export_roundtrip", "store_customers")
    return csv_export_roundtrip(spark, read_table(spark, base_dir, "store_customers"), path, STORE_SCHEMAS["store_customers"])


def infer_csv_types(spark: SparkSession, path: str, sampling_ratio: float = 1.0, line_breaks: bool = False) -> DataFrame:
    """A CSV export read with column types inferred from its values."""
    return csv_scan_inferred(spark, path, sampling_ratio, line_breaks)


def inferred_schema_report(inferred: DataFrame, declared: T.StructType | None = None) -> DataFrame:
    """One row per column: inferred type and, when known, the declared type."""
    spark = inferred.sparkSession
    declared_types = {f.name: f.dataType.simpleString() for f in (declared.fields if declared else [])}
    rows = [(f.name, f.dataType.simpleString(), declared_types.get(f.name)) for f in inferred.schema.fields]
    return spark.createDataFrame(rows, "column_name string, inferred_type string, declared_type string")


# ---------------------------------------------------------------- playlist report stores and publishing


def store_playlist_report(
    spark: SparkSession, report: DataFrame, out_dir: str, url: str | None = None, table: str = "playlist_report"
) -> DataFrame:
    """Store the report as Parquet, CSV and a database table; return the Parquet copy read back.

    The report is computed once, into Parquet; the CSV and database copies are
    written from the stored Parquet.
    """
    parquet_path = os.path.join(out_dir, "parquet")
    parquet_sink(report, parquet_path)
    stored = parquet_scan(spark, parquet_path)
    csv_sink(stored, os.path.join(out_dir, "csv"))
    if url:
        db_table_sink(stored, url, table)
    return stored


def playlist_report_roundtrip(
    spark: SparkSession, report: DataFrame, out_dir: str, url: str | None = None
) -> DataFrame:
    """Store the playlist report three ways, then query the Parquet copy: names and revenue, sorted."""
    stored = store_playlist_report(spark, report, out_dir, url)
    stored.createOrReplaceTempView("stored_playlist_report")
    return spark.sql(
        "SELECT playlist_name, track_name, composer, track_revenue FROM stored_playlist_report "
        "ORDER BY playlist_name, track_name"
    )


def publish_results(
    spark: SparkSession, url: str, tables: Mapping[str, DataFrame], properties: dict | None = None
) -> DataFrame:
    """Replace each named table of the target database, then list all its tables with row counts."""
    for name, df in tables.items():
        db_table_sink(df, url, name, properties)
    names = [r["table_name"] for r in db_list_tables(spark, url, properties).collect()]
    return db_row_counts(spark, url, sorted(names), properties)


# ---------------------------------------------------------------- SQL over the store tables


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    views: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Register tables under their names, define named views in order, and run a SELECT.

    Views may refer to the tables and to earlier views, with aliases and FROM
    subqueries; Catalyst plans the whole chain as one query.
    """
    register_tables(tables)
    for name, body in views:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {body}")
    return spark.sql(query)


# A view chain: distinct lines with revenue, then revenue per genre and billing country,
# then each country's best genre. It exercises aliases, a FROM subquery and a window.
GENRE_LEADERS_VIEWS = (
    (
        "line_revenue",
        "SELECT l.InvoiceId, l.TrackId, CAST(l.UnitPrice AS DECIMAL(18,2)) * l.Quantity AS revenue "
        "FROM (SELECT DISTINCT * FROM invoice_lines) l",
    ),
    (
        "country_genre",
        "SELECT i.BillingCountry AS billing_country, g.Name AS genre_name, SUM(r.revenue) AS revenue "
        "FROM line_revenue r "
        "JOIN (SELECT DISTINCT InvoiceId, BillingCountry FROM invoices) i ON i.InvoiceId = r.InvoiceId "
        "JOIN tracks t ON t.TrackId = r.TrackId JOIN genres g ON g.GenreId = t.GenreId "
        "GROUP BY i.BillingCountry, g.Name",
    ),
)
GENRE_LEADERS_QUERY = (
    "SELECT billing_country, genre_name, CAST(ROUND(revenue, 2) AS DOUBLE) AS total_revenue FROM ("
    " SELECT *, RANK() OVER (PARTITION BY billing_country ORDER BY revenue DESC) AS rk"
    " FROM country_genre WHERE revenue IS NOT NULL) ranked WHERE rk = 1"
)


SQL_OVER_TABLES_SQL = """
WITH line_revenue AS (
  SELECT l.InvoiceId, l.TrackId, l.UnitPrice * l.Quantity AS revenue FROM (SELECT DISTINCT * FROM invoice_lines) l),
country_genre AS (
  SELECT i.BillingCountry AS billing_country, g.Name AS genre_name, SUM(r.revenue) AS revenue
  FROM line_revenue r JOIN (SELECT DISTINCT InvoiceId, BillingCountry FROM invoices) i ON i.InvoiceId = r.InvoiceId
  JOIN tracks t ON t.TrackId = r.TrackId JOIN genres g ON g.GenreId = t.GenreId
  GROUP BY i.BillingCountry, g.Name)
SELECT billing_country, genre_name, CAST(ROUND(revenue, 2) AS DOUBLE) AS total_revenue FROM (
  SELECT *, RANK() OVER (PARTITION BY billing_country ORDER BY revenue DESC) AS rk
  FROM country_genre WHERE revenue IS NOT NULL) ranked WHERE rk = 1
"""


def sql_over_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = read_tables(spark, base_dir, *STORE_TABLES)
    return sql_over_tables(spark, tables, GENRE_LEADERS_QUERY, GENRE_LEADERS_VIEWS)
