"""Tables in Spark's own catalogue that are replaced in one step.

A table's new rows are written to a folder of their own first. Then the table is pointed to that
folder, a change of its entry alone: whoever reads it by name sees all of the old rows or all of
the new ones, and a stop while writing leaves the old ones in place. Earlier folders stay for
readers that began before; they may be removed when none is left.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.files import parquet_sink

# Tables with this property were made here, so their entry can simply be pointed elsewhere.
OWN = "cadenza.replaceable"


def _quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create `database` if it is missing, in the warehouse or at `location`."""
    at = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}{at}")


def new_table_folder(spark: SparkSession, database: str, name: str) -> str:
    """A folder of the database that no table uses yet."""
    return os.path.join(spark.catalog.getDatabase(database).locationUri, f"{name}-{uuid.uuid4().hex}")


def _fields(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema.fields]


def point_table(spark: SparkSession, database: str, name: str, path: str, schema: T.StructType) -> None:
    """Let the table `name` consist of the Parquet files at `path`, whatever it was before."""
    table = _quoted(database, name)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "VIEW":
            spark.sql(f"DROP VIEW {table}")
        else:
            own = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == OWN).count()
            if own and _fields(spark.table(table).schema) == _fields(schema):
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                spark.catalog.refreshTable(table)
                return
            spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{path}' TBLPROPERTIES ('{OWN}' = 'true')")


def replace_table(df: DataFrame, database: str, name: str) -> None:
    """Store `df` as the table `name`, replacing an earlier one. `df` may read that earlier one."""
    path = new_table_folder(df.sparkSession, database, name)
    parquet_sink(df, path)
    point_table(df.sparkSession, database, name, path, df.schema)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """The names of the database's tables; temporary views belong to no database."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    """`table_name` and `row_count` of every table of the database."""
    counts = spark.createDataFrame([], "table_name string, row_count bigint")
    for name in list_tables(spark, database):
        rows = spark.table(_quoted(database, name))
        counts = counts.union(rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return counts
