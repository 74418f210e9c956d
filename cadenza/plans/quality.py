"""Data-quality reports over the raw store tables: mismatched totals, dangling keys,
repeated rows and missing values.

Every report is one Spark job over whole tables. Per-table results are small
(one row per table, column or key) and are stacked with unionByName; no table
is ever collected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.money import line_revenue, money
from cadenza.plans.common import unique_invoices, unique_lines
from cadenza.schemas import FOREIGN_KEYS, STORE_SCHEMAS, STORE_TABLES
from cadenza.sources.store import read_tables

# ---------------------------------------------------------------- invoice_total_mismatch


def invoice_total_mismatch(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices whose Total is NULL or differs from the exact sum of their lines."""
    per_invoice = unique_lines(lines, "InvoiceId").groupBy("InvoiceId").agg(
        F.sum(line_revenue()).alias("lines_total"), F.count(F.lit(1)).alias("line_count")
    )
    joined = unique_invoices(invoices, "Total").join(per_invoice, "InvoiceId", "left").select(
        "InvoiceId",
        money("Total").alias("total"),
        F.coalesce(F.col("lines_total"), F.lit(0)).alias("lines_total"),
        F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
    )
    return joined.filter(F.col("total").isNull() | (F.col("total") != F.col("lines_total"))).select(
        F.col("InvoiceId").alias("invoice_id"),
        F.col("total").cast("double"),
        F.col("lines_total").cast("double"),
        F.col("line_count").cast("bigint"),
        (F.col("total") - F.col("lines_total")).cast("double").alias("difference"),
    )


INVOICE_TOTAL_MISMATCH_SQL = """
WITH i AS (SELECT DISTINCT InvoiceId, Total FROM invoices), l AS (SELECT DISTINCT * FROM invoice_lines),
s AS (SELECT InvoiceId, SUM(UnitPrice * Quantity) AS lt, COUNT(*) AS n FROM l GROUP BY InvoiceId),
j AS (SELECT i.InvoiceId, i.Total, COALESCE(s.lt, 0) AS lt, COALESCE(s.n, 0) AS n
      FROM i LEFT JOIN s ON s.InvoiceId = i.InvoiceId)
SELECT InvoiceId AS invoice_id, CAST(Total AS DOUBLE) AS total, CAST(lt AS DOUBLE) AS lines_total,
       n AS line_count, CAST(Total - lt AS DOUBLE) AS difference
FROM j WHERE Total IS NULL OR Total <> lt
"""


def invoice_total_mismatch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "invoices", "invoice_lines")
    return invoice_total_mismatch(t["invoices"], t["invoice_lines"])


# ---------------------------------------------------------------- referential_integrity_report


def foreign_key_check(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """checked, NULL, orphan rows and orphan keys of one foreign key, as one row.

    Child values are counted per distinct value first (a map-side combine), so a
    hot key is one row before it meets the parent keys; one aggregation then
    yields all four counts.
    """
    per_value = child.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    parent_keys = parent.select(F.col(key).alias("v")).filter(F.col("v").isNotNull()).distinct()
    marked = per_value.join(parent_keys.withColumn("found", F.lit(True)), "v", "left")
    orphan = F.col("v").isNotNull() & F.col("found").isNull()
    return marked.agg(
        F.sum(F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)).alias("checked_rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    ).select(F.lit(column).alias("child_column"), "*")


def referential_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for child, column, parent, key in FOREIGN_KEYS:
        check = foreign_key_check(tables[child], column, tables[parent], key)
        parts.append(
            check.select(
                F.lit(child).alias("child_table"),
                "child_column",
                F.lit(parent).alias("parent_table"),
                F.coalesce(F.col("checked_rows"), F.lit(0)).cast("bigint").alias("checked_rows"),
                F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint").alias("null_rows"),
                F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.coalesce(F.col("orphan_keys"), F.lit(0)).cast("bigint").alias("orphan_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _fk_sql(child: str, column: str, parent: str, key: str) -> str:
    return f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
       COUNT({column}) AS checked_rows, COUNT(*) - COUNT({column}) AS null_rows,
       COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT {column}) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_keys
FROM {child}"""


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_fk_sql(*fk) for fk in FOREIGN_KEYS)


def referential_integrity_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return referential_integrity_report(read_tables(spark, base_dir, *STORE_TABLES))


# ---------------------------------------------------------------- duplicate_rows_report


def duplicate_summary(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeats and distinct first-column values of one table, as one row.

    Rows are grouped on all columns (NULLs equal), which combines repeats
    map-side; one aggregation over the groups gives every count.
    """
    key = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("distinct_keys").cast("bigint"),
    )


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [duplicate_summary(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dup_sql(name: str, key: str) -> str:
    return f"""
SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       (SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
       (SELECT COUNT(DISTINCT {key}) FROM {name}) AS distinct_keys"""


def _first_columns() -> dict[str, str]:
    return {name: schema.fields[0].name for name, schema in STORE_SCHEMAS.items()}


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(_dup_sql(n, k) for n, k in _first_columns().items())


def duplicate_rows_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_rows_report(read_tables(spark, base_dir, *STORE_TABLES))


# ---------------------------------------------------------------- null_profile


def null_counts(name: str, df: DataFrame) -> DataFrame:
    """One row per column of `df`: table name, column name, rows and NULLs, from a single pass."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    long = wide.selectExpr("row_count", f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)")
    return long.select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [null_counts(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_sql() -> str:
    parts = []
    for name, schema in STORE_SCHEMAS.items():
        for field in schema.fields:
            parts.append(
                f"SELECT '{name}' AS table_name, '{field.name}' AS column_name, COUNT(*) AS row_count, "
                f"COUNT(*) - COUNT({field.name}) AS null_count FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_sql()


def null_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return null_profile(read_tables(spark, base_dir, *STORE_TABLES))
