"""A table of versions with validity dates, kept by comparing full exports.

Each export adds one folder to the history, named by its date. It holds only what changed: rows
that begin to be valid, and the keys of those that end. Nothing stored is rewritten, so the cost
of an export is one comparison with the open versions. Applying an export again writes the same
folder again; a folder that a stop left unfinished is not read.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.files import folder_exists, list_subfolders

BEGINS = "_begins"


def _complete(spark: SparkSession, target: str) -> dict[str, str]:
    """The folders of all complete exports by date."""
    found = list_subfolders(spark, target) if folder_exists(spark, target) else []
    return {name: path for name, path in found if folder_exists(spark, os.path.join(path, "_SUCCESS"))}


def _versions(spark: SparkSession, folders: dict[str, str], key: str) -> DataFrame:
    parts = [spark.read.parquet(path).withColumn("_date", F.lit(date).cast("date")) for date, path in sorted(folders.items())]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    # An export ends the version that was open, so a version's end is the next end of its key.
    ends = changes.where(~F.col(BEGINS)).select(F.col(key).alias("_key"), F.col("valid_from").alias("_from"), F.col("_date").alias("valid_to"))
    begun = changes.where(BEGINS).drop(BEGINS, "_date")
    return begun.join(ends, begun[key].eqNullSafe(F.col("_key")) & (F.col("valid_from") == F.col("_from")), "left").drop("_key", "_from")


def read_history(spark: SparkSession, target: str, key: str) -> DataFrame:
    """Every version: the table's columns, `valid_from` and `valid_to` (NULL while open)."""
    return _versions(spark, _complete(spark, target), key)


def rows_at(history: DataFrame, date: datetime.date) -> DataFrame:
    """The table as exported last on or before `date`."""
    day = F.lit(date)
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).drop("valid_from", "valid_to")


def apply_export(spark: SparkSession, target: str, export: DataFrame, date: datetime.date, key: str) -> None:
    """Bring the history up to the full `export` of `date`.

    Rows that differ in any column get a new version, and rows that are missing end. Repeated rows
    count once; rows that share a key must be copies. Exports come in the order of their dates;
    only the latest one may be applied again, also with corrected rows.
    """
    folders = _complete(spark, target)
    if any(name > date.isoformat() for name in folders):
        raise ValueError(f"the history already holds an export later than {date}")
    folders.pop(date.isoformat(), None)
    columns = export.columns
    new = export.distinct().select(F.struct(*columns).alias("new"))
    if folders:
        history = _versions(spark, folders, key).where("valid_to IS NULL")
        old = history.select(F.struct(*columns).alias("old"), F.col("valid_from").alias("since"))
        both = new.join(old, F.col(f"new.{key}").eqNullSafe(F.col(f"old.{key}")), "full")
    else:
        both = new.withColumns({"old": F.lit(None).cast(new.schema["new"].dataType), "since": F.lit(None).cast("date")})
    changed = both.where(~F.col("new").eqNullSafe(F.col("old")))
    begins = F.struct(F.lit(True).alias(BEGINS), F.col("new").alias("row"), F.lit(date).alias("valid_from"))
    ends = F.struct(F.lit(False).alias(BEGINS), F.col("old").alias("row"), F.col("since").alias("valid_from"))
    changes = changed.select(F.explode(F.array(begins, ends)).alias("change")).where("change.row IS NOT NULL")
    rows = changes.select("change.row.*", "change.valid_from", f"change.{BEGINS}")
    rows.write.mode("overwrite").parquet(os.path.join(target, date.isoformat()))
