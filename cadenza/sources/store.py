"""Reading the store tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadenza.schemas import STORE_SCHEMAS
from cadenza.session import unique_work_dir


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one store table with its declared schema.

    Reading with the declared schema keeps types stable across exports while
    still letting Catalyst prune columns and push filters into the scan.
    """
    reader = spark.read
    schema = STORE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a new folder of the shared storage and return it as read from there.

    What follows neither repeats the work behind `df` nor depends on the executors that did it.
    """
    path = unique_work_dir(df.sparkSession, "stored", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
