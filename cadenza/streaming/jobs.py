"""Structured Streaming jobs over arriving invoices, invoice lines and customers.

Exactly-once rests on three pieces:

* the streaming source and its checkpoint record which files each micro-batch
  read, so a restart resumes where the last committed batch ended;
* re-delivered copies are dropped by comparing each batch with the rows of all
  earlier ones, which are kept as Parquet files in the checkpoint (`new_rows`),
  so what has been seen may be far larger than memory. Only
  `stream_dedup_invoices` uses Spark's own streaming de-duplication, whose state
  is in memory unless it is moved to RocksDB (`use_rocksdb_state`);
* results go to keyed tables through `foreachBatch`, and every write is
  idempotent: aggregates are emitted as absolute values and upserted by key, and per-batch outputs are written to a folder named by the
  batch id, so replaying a batch after a failure rewrites the same rows.

Every job returns its `StreamingQuery`; `run_to_end` drives a query started
with an available-now trigger to completion.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.binning import DEFAULT_CUTS, spend_tier
from cadenza.functions.money import line_revenue, money, report_money
from cadenza.plans.etl import _all_strings, checked_rows, rejected_rows
from cadenza.plans.merge import read_upserted, upsert_batch
from cadenza.schemas import INVOICE_LINES, INVOICES, STORE_CUSTOMERS
from cadenza.sources.files import CSV_READ_OPTIONS, folder_exists


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk, checkpointed incrementally."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


# ---------------------------------------------------------------- sources

ARRIVED = "_arrived"


def table_stream(
    spark: SparkSession, landing: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in `landing`, read with a declared schema, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def invoice_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, landing, INVOICES, max_files_per_trigger)


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, landing, INVOICE_LINES, max_files_per_trigger)


def customer_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving customer rows, with their place in the order of arrival as `_arrived`."""
    rows = table_stream(spark, landing, STORE_CUSTOMERS, max_files_per_trigger)
    place = F.struct("_metadata.file_modification_time", "_metadata.file_name", "_metadata.row_index")
    return rows.select("*", place.alias(ARRIVED))


# ---------------------------------------------------------------- running


def _start(df: DataFrame, checkpoint: str, output_mode: str, available_now: bool, processing_time: str | None, **sink):
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if "batch" in sink:
        return writer.foreachBatch(sink["batch"]).start()
    return writer.format(sink["format"]).option("path", sink["path"]).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def keyed_upsert_sink(target: str, key: str, shape: Callable[[DataFrame], DataFrame], arrival: str | None = None):
    """foreachBatch function: shape the batch's updated rows and upsert them by `key`."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, target, shape(batch), key, arrival)

    return sink


def read_result(spark: SparkSession, target: str) -> DataFrame:
    return read_upserted(spark, target)


# ---------------------------------------------------------------- what earlier batches left


def _batches(spark: SparkSession, folder: str, schema: T.StructType, first: int, last: int) -> DataFrame:
    """The rows that batches `first` to `last` stored in `folder`."""
    if not folder_exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(folder)
    return rows.where(F.col("batch").between(first, last)).drop("batch")


def _store_batch(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Store what one batch leaves in `folder`, replacing it if the batch is replayed; return it as read from there."""
    path = os.path.join(folder, f"batch={batch_id}")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_rows(batch: DataFrame, batch_id: int, folder: str, key: str) -> DataFrame:
    """The rows of `batch` whose `key` has not arrived before, each once. `folder` keeps them for later batches."""
    seen = _batches(batch.sparkSession, folder, batch.schema, 0, batch_id - 1).select(F.col(key).alias("_seen"))
    rows = batch.dropDuplicates([key]).join(seen, F.col(key).eqNullSafe(F.col("_seen")), "left_anti")
    return _store_batch(rows, folder, batch_id)


# ---------------------------------------------------------------- keyed running aggregates

# Every so many batches all sums are stored, so a batch has no more than that many to add up.
WHOLE_SUMS_EVERY = 16


def _changed_sums(added: DataFrame, batch_id: int, folder: str, group: str) -> DataFrame:
    """The new `line_count` and `exact` of each group that `added` holds, all earlier batches included."""
    since = max(0, batch_id - 1) // WHOLE_SUMS_EVERY * WHOLE_SUMS_EVERY
    added = added.select(group, "line_count", F.col("exact").cast("decimal(38,2)").alias("exact"))
    before = _batches(added.sparkSession, folder, added.schema, since, batch_id - 1)
    whole = batch_id % WHOLE_SUMS_EVERY == 0
    if not whole:
        added = _store_batch(added, folder, batch_id)
    sums = (
        added.withColumn("changed", F.lit(True))
        .unionByName(before.withColumn("changed", F.lit(False)))
        .groupBy(group)
        .agg(F.sum("line_count").alias("line_count"), F.sum("exact").alias("exact"), F.max("changed").alias("changed"))
    )
    if whole:
        sums = _store_batch(sums, folder, batch_id)
    return sums.where("changed").drop("changed")


def running_sums_sink(
    target: str,
    checkpoint: str,
    key: str,
    group: str,
    value: Column,
    shape: Callable[[DataFrame], DataFrame],
    enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows,
):
    """foreachBatch function: add rows with a new `key` to the count and the sum of `value` of their group.

    `enrich` may add columns to the new rows. The groups that changed are upserted by the first column of `shape`.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = enrich(new_rows(batch, batch_id, os.path.join(checkpoint, "seen"), key))
        added = rows.groupBy(group).agg(F.count(F.lit(1)).alias("line_count"), F.sum(value).alias("exact"))
        shaped = shape(_changed_sums(added, batch_id, os.path.join(checkpoint, "sums"), group))
        upsert_batch(batch.sparkSession, target, shaped, shaped.columns[0])

    return sink


def stream_revenue_by_country(
    invoices: DataFrame, target: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Revenue per billing country as stored (NULL its own group), kept current as invoices arrive."""

    def shape(sums: DataFrame) -> DataFrame:
        return sums.select(F.col("BillingCountry").alias("billing_country"), report_money("exact").alias("total_revenue"))

    sink = running_sums_sink(target, checkpoint, "InvoiceId", "BillingCountry", money("Total"), shape)
    arrived = invoices.select("InvoiceId", "BillingCountry", "Total")
    return _start(arrived, checkpoint, "append", available_now, processing_time, batch=sink)


def stream_track_revenue(
    lines: DataFrame, target: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Line count and exact revenue per TrackId, kept current as lines arrive."""

    def shape(sums: DataFrame) -> DataFrame:
        return sums.select(F.col("TrackId").alias("track_id"), "line_count", report_money("exact").alias("total_revenue"))

    sink = running_sums_sink(target, checkpoint, "InvoiceLineId", "TrackId", line_revenue(), shape)
    arrived = lines.select("InvoiceLineId", "TrackId", "UnitPrice", "Quantity")
    return _start(arrived, checkpoint, "append", available_now, processing_time, batch=sink)


def stream_customer_segments(
    invoices: DataFrame,
    target: str,
    checkpoint: str,
    cuts: Sequence = DEFAULT_CUTS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Each customer's exact spend, invoice count and tier, updated as invoices arrive."""

    def shape(sums: DataFrame) -> DataFrame:
        return sums.select(
            F.col("CustomerId").alias("customer_id"),
            report_money("exact").alias("total_revenue"),
            F.col("line_count").alias("purchase_count"),
            spend_tier("exact", cuts).alias("segment"),
        )

    sink = running_sums_sink(target, checkpoint, "InvoiceId", "CustomerId", money("Total"), shape)
    arrived = invoices.select("InvoiceId", "CustomerId", "Total")
    return _start(arrived, checkpoint, "append", available_now, processing_time, batch=sink)


def stream_genre_revenue(
    lines: DataFrame,
    tracks: DataFrame,
    genres: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Line count and exact revenue per genre name, from lines enriched with the catalogue."""
    catalogue = tracks.select("TrackId", "GenreId").join(
        genres.select("GenreId", F.col("Name").alias("genre_name")), "GenreId"
    )

    def shape(sums: DataFrame) -> DataFrame:
        return sums.select("genre_name", "line_count", report_money("exact").alias("total_revenue"))

    sink = running_sums_sink(
        target, checkpoint, "InvoiceLineId", "genre_name", line_revenue(), shape, lambda rows: rows.join(catalogue, "TrackId")
    )
    arrived = lines.select("InvoiceLineId", "TrackId", "UnitPrice", "Quantity")
    return _start(arrived, checkpoint, "append", available_now, processing_time, batch=sink)


# ---------------------------------------------------------------- pass-through and upsert


def stream_dedup_invoices(
    invoices: DataFrame, target: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append each invoice once, when its id first arrives, to a Parquet table.

    The file sink commits each batch's files in its own log, so a restart never
    writes an id twice.
    """
    first = invoices.dropDuplicates(["InvoiceId"])
    return _start(first, checkpoint, "append", available_now, processing_time, format="parquet", path=target)


def stream_customer_upsert(
    customers: DataFrame, target: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Upsert rows of `customer_stream` into a table keyed by CustomerId; the last to arrive wins."""
    sink = keyed_upsert_sink(target, "CustomerId", lambda b: b, ARRIVED)
    return _start(customers, checkpoint, "append", available_now, processing_time, batch=sink)


def stream_match_invoice_lines(
    lines: DataFrame,
    invoices: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Store each sold line once, as soon as both the line and its invoice have arrived.

    Either stream may run ahead: the checkpoint keeps the rows of both, so a new line meets every
    invoice so far, and a new invoice every earlier line. Re-delivered copies are dropped first.
    Nothing is ever too late. Each micro-batch writes `target/batch=<id>`, replacing it on replay.
    """
    sold = lines.select("InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity")
    billed = invoices.select("InvoiceId", "CustomerId", "InvoiceDate", "BillingCountry")
    arrived = sold.withColumn("is_line", F.lit(True)).unionByName(billed.withColumn("is_line", F.lit(False)), allowMissingColumns=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        line_dir, invoice_dir = (os.path.join(checkpoint, name) for name in ("lines", "invoices"))
        new_lines = new_rows(batch.where("is_line").select(*sold.columns), batch_id, line_dir, "InvoiceLineId")
        new_invoices = new_rows(batch.where("NOT is_line").select(*billed.columns), batch_id, invoice_dir, "InvoiceId")
        earlier_lines = _batches(spark, line_dir, new_lines.schema, 0, batch_id - 1)
        all_invoices = _batches(spark, invoice_dir, new_invoices.schema, 0, batch_id)
        matched = new_lines.join(all_invoices, "InvoiceId").unionByName(earlier_lines.join(new_invoices, "InvoiceId"))
        _store_batch(matched.select(*(F.col(c).alias(name) for c, name in MATCHED_COLUMNS.items())), target, batch_id)

    return _start(arrived, checkpoint, "append", available_now, processing_time, batch=sink)


MATCHED_COLUMNS = {
    "InvoiceLineId": "invoice_line_id", "InvoiceId": "invoice_id", "CustomerId": "customer_id", "InvoiceDate": "invoice_date",
    "BillingCountry": "billing_country", "TrackId": "track_id", "UnitPrice": "unit_price", "Quantity": "quantity",
}


def read_matched_lines(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*MATCHED_COLUMNS.values())


# ---------------------------------------------------------------- CSV ingestion with quarantine


def csv_line_stream(
    spark: SparkSession, watch_dir: str, max_files_per_trigger: int | None = None, line_breaks: bool = False
) -> DataFrame:
    """CSV files of invoice lines arriving in `watch_dir`, every field as text, with the file name.

    Set `line_breaks` if fields may hold line breaks; then each file is read by one task.
    """
    text = _all_strings(INVOICE_LINES).add(T.StructField("_corrupt_record", T.StringType(), True))
    reader = (
        spark.readStream.options(**CSV_READ_OPTIONS)
        .option("multiLine", str(line_breaks).lower())
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .schema(text)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(watch_dir).withColumn("source_file", F.input_file_name())


# Columns an arriving invoice line must carry to be accepted.
REQUIRED_LINE_COLUMNS = ("InvoiceLineId", "InvoiceId", "TrackId")


def stream_ingest_invoice_lines(
    lines_text: DataFrame,
    target: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Validate arriving CSV rows against the declared schema; append accepted rows, quarantine the rest.

    Each micro-batch writes `target/batch=<id>` and `quarantine/batch=<id>`,
    replacing them if the batch is replayed, so every file lands exactly once.
    The files are parsed once, and again only for a batch that has rows to reject.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        carry = ["source_file"]
        checked = checked_rows(batch, INVOICE_LINES, REQUIRED_LINE_COLUMNS, carry)
        rejected = rejected_rows(checked, "invoice_lines", carry)
        seen = Observation()
        accepted = checked.observe(seen, F.count("_reason").alias("rejected")).where("_reason IS NULL")
        accepted.select(*INVOICE_LINES.fieldNames()).write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))
        if not seen.get["rejected"]:
            rejected = batch.sparkSession.createDataFrame([], rejected.schema)
        rejected.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))

    return _start(lines_text, checkpoint, "append", available_now, processing_time, batch=sink)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*INVOICE_LINES.fieldNames())


# ---------------------------------------------------------------- daily revenue with a watermark


def _ts(value) -> "F.Column":
    """A timestamp without time zone literal, from a wall-clock datetime."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def stream_daily_revenue(
    invoices: DataFrame,
    out_dir: str,
    checkpoint: str,
    delay_seconds: int = 7 * 86400,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Revenue per billing country and invoice day; a day closes once the watermark passes it.

    The watermark of batch b is the latest InvoiceDate seen before b minus
    `delay_seconds`. Within a batch, an invoice whose day the watermark has closed is
    late: it is set aside in `out_dir/late`, never added to a closed day. Other
    invoices add to per-day partial sums (`out_dir/open`, one small folder per
    batch: partitioning them by day would write a folder per day and batch).
    When the watermark
    moves past the end of a day, the day's partials are summed once into
    `out_dir/closed`. Every output folder is named by batch id and replaced on
    replay, so restarts neither lose nor double-count an invoice.
    """
    arrived = invoices.select("InvoiceId", "BillingCountry", "InvoiceDate", "Total")
    clock_dir = os.path.join(out_dir, "clock")
    delay = F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")

    def earlier(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
        if not folder_exists(spark, folder):
            return None
        clock = spark.read.schema("latest timestamp_ntz, batch bigint").parquet(folder)
        return clock.filter(F.col("batch") < batch_id)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = earlier(spark, clock_dir, batch_id)
        before = seen.agg(F.max("latest")).first()[0] if seen is not None else None
        rows = new_rows(batch, batch_id, os.path.join(checkpoint, "seen"), "InvoiceId").withColumn("day", F.to_date("InvoiceDate"))
        if before is not None:
            watermark = _ts(before) - delay
            # Null dates belong to no day; they are neither late nor counted.
            day_end = F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
            late = rows.filter(day_end <= watermark)
            on_time = rows.filter(day_end > watermark)
        else:
            late = rows.limit(0)
            on_time = rows
        late.drop("day").write.mode("overwrite").parquet(os.path.join(out_dir, "late", f"batch={batch_id}"))
        partials = on_time.groupBy("day", F.col("BillingCountry").alias("billing_country")).agg(
            F.count(F.lit(1)).alias("invoice_count"), F.sum(money("Total")).alias("exact")
        )
        partials.write.mode("overwrite").parquet(os.path.join(out_dir, "open", f"batch={batch_id}"))
        latest = rows.agg(F.max("InvoiceDate").alias("latest")).first()[0]
        now = max([t for t in (before, latest) if t is not None], default=None)
        spark.createDataFrame([(now,)], "latest timestamp_ntz").write.mode("overwrite").parquet(
            os.path.join(clock_dir, f"batch={batch_id}")
        )
        if now is None:
            return
        old_mark = _ts(before) - delay if before is not None else None
        new_mark = _ts(now) - delay
        day_end = F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
        closing = day_end <= new_mark
        if old_mark is not None:
            closing = closing & (day_end > old_mark)
        open_parts = spark.read.parquet(os.path.join(out_dir, "open")).filter(F.col("batch") <= batch_id)
        closed = (
            open_parts.filter(closing)
            .groupBy("billing_country", "day")
            .agg(F.sum("invoice_count").alias("invoice_count"), F.sum("exact").alias("exact"))
            .select(
                "billing_country",
                "day",
                F.col("invoice_count").cast("bigint"),
                report_money("exact").alias("total_revenue"),
            )
        )
        closed.write.mode("overwrite").parquet(os.path.join(out_dir, "closed", f"batch={batch_id}"))

    return _start(arrived, checkpoint, "append", available_now, processing_time, batch=sink)


def read_closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "closed")).drop("batch")


def read_late_invoices(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "late")).drop("batch")
