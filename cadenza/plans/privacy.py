"""Copies of customers and sales without personal data, for analysts outside the store.

A customer's id becomes a keyed one-way token: the same in every table, so that the copies still
join, but without the secret nobody can tell whose it is or make one for a known id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.schemas import STORE_SCHEMAS
from cadenza.session import work_dir
from cadenza.sources.catalogue import create_database, replace_table
from cadenza.sources.store import read_tables


def customer_token(secret: str, customer_id: str = "CustomerId") -> Column:
    """SHA-256 of the secret, a colon and the id, as lower-case hex; NULL for a missing id."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), F.col(customer_id).cast("string")), 256)


def copies_without_personal_data(customers: DataFrame, invoices: DataFrame, lines: DataFrame, secret: str) -> dict[str, DataFrame]:
    """The three copies by name, each without repeated rows. They hold only the columns named here."""
    token = customer_token(secret).alias("customer_token")
    sales = invoices.select("InvoiceId", token, "InvoiceDate", "BillingCountry", "Total").distinct()
    return {
        "customers": customers.select(token, F.col("Country").alias("country")).distinct(),
        "invoices": sales.toDF("invoice_id", "customer_token", "invoice_date", "billing_country", "total"),
        "invoice_lines": lines.select(*STORE_SCHEMAS["invoice_lines"].fieldNames()).distinct(),
    }


def export_without_personal_data(customers: DataFrame, invoices: DataFrame, lines: DataFrame, database: str, secret: str) -> None:
    """Replace the tables `customers`, `invoices` and `invoice_lines` of `database` by copies without personal data."""
    for name, copy in copies_without_personal_data(customers, invoices, lines, secret).items():
        replace_table(copy, database, name)


def export_without_personal_data_job(spark: SparkSession, base_dir: str, secret: str = "store", database: str = "analysts") -> DataFrame:
    t = read_tables(spark, base_dir, "store_customers", "invoices", "invoice_lines")
    create_database(spark, database, work_dir(spark, database))
    export_without_personal_data(t["store_customers"], t["invoices"], t["invoice_lines"], database, secret)
    return spark.table(f"{database}.invoices")


EXPORT_WITHOUT_PERSONAL_DATA_SQL = """
SELECT DISTINCT InvoiceId AS invoice_id, sha256('store:' || CustomerId) AS customer_token, InvoiceDate AS invoice_date,
       BillingCountry AS billing_country, Total AS total
FROM invoices
"""
