"""Keyed upserts into a stored Parquet table.

A target is a folder of versions. Each batch adds one, `changes-<number>`, with the new row of
every key it holds; nothing that is stored already is touched. After every `merge_after` of them
the table is written once more as a whole, `whole-<number>`, so a reader never has more than that
many versions to combine. The row of the latest version is a key's row.

A version counts once Spark has marked its folder as complete. A stop in the middle of a write
leaves a folder that no reader looks at, and applying the batch again adds the next version. So
replaying a batch changes nothing, a restart loses nothing, and the result does not depend on how
the input was split into batches. Earlier versions stay, for readers that began before; those
below the newest `whole-<number>` may be removed when no such reader is left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.sources.files import folder_exists, list_subfolders

VERSION = "_version"


def _versions(spark: SparkSession, target: str) -> tuple[list[str], int]:
    """The complete versions that make up the table now, and the number of the next one."""
    found = list_subfolders(spark, target) if folder_exists(spark, target) else []
    numbered = [(int(name.rpartition("-")[2]), name.startswith("whole-"), path) for name, path in found]
    complete = [v for v in numbered if folder_exists(spark, os.path.join(v[2], "_SUCCESS"))]
    start = max((number for number, whole, _ in complete if whole), default=-1)
    current = [path for number, whole, path in complete if number > start or whole and number == start]
    return current, max((number for number, _, _ in numbered), default=-1) + 1


def _last_rows(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The last row of each key by `order`; NULL is a key like any other."""
    last = Window.partitionBy(key).orderBy(F.col(order).desc())
    return rows.withColumn("_place", F.row_number().over(last)).where("_place = 1").drop("_place")


def _write(rows: DataFrame, key: str, number: int, path: str) -> None:
    """Store one version. The files say which column is the key, so readers need not."""
    rows.withColumn(VERSION, F.lit(number)).withMetadata(key, {"key": True}).write.parquet(path)


def upsert_batch(
    spark: SparkSession, target: str, batch: DataFrame, key: str, arrival: str | None = None, merge_after: int = 16
) -> None:
    """Insert new keys of `batch` into `target` and replace stored rows of existing keys.

    Of rows that repeat a key within the batch, the one with the largest `arrival` stays; that
    column is not stored. Without it they must be copies, and one is kept. One writer at a time.
    """
    rows = _last_rows(batch, key, arrival).drop(arrival) if arrival else batch.dropDuplicates([key])
    current, number = _versions(spark, target)
    _write(rows, key, number, os.path.join(target, f"changes-{number:09d}"))
    if len(current) >= merge_after:
        _write(read_upserted(spark, target), key, number, os.path.join(target, f"whole-{number:09d}"))


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The table as of now: one row per key ever upserted."""
    current, _ = _versions(spark, target)
    rows = spark.read.parquet(*current)
    key = next(f.name for f in rows.schema if f.metadata.get("key"))
    if len(current) > 1:
        rows = _last_rows(rows, key, VERSION)
    return rows.withMetadata(key, {}).drop(VERSION)
