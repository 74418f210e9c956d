"""Reading input tables; intermediate ones are kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.store import stored

__all__ = ["stored", "table", "with_row_keys"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_row_keys(rows: DataFrame) -> tuple[DataFrame, str]:
    """`rows`, stored with a number of its own for each row, whatever ids they have, and that column's name."""
    key = "_row"
    while key in map(str.lower, rows.columns):
        key += "_"
    return stored(rows.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key
