"""Streaming jobs on small invented arrivals: restarts, replays and re-deliveries change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from cadenza.plans import customers, sales
from cadenza.sources.files import CSV_WRITE_OPTIONS
from cadenza.streaming import jobs as streaming
from fixture import frames


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(df, landing):
    df.write.mode("append").parquet(landing)


def test_revenue_stream_survives_restart_and_redelivery(spark, scratch_dir):
    invoices = frames(spark)["invoices"]
    landing, cp, out = (os.path.join(scratch_dir, d) for d in ("land", "cp", "out"))

    def run():
        streaming.run_to_end(streaming.stream_revenue_by_country(streaming.invoice_stream(spark, landing, 1), out, cp))

    _land(invoices.filter("InvoiceId <= 11"), landing)
    run()
    _land(invoices.filter("InvoiceId >= 11"), landing)  # invoice 11 is delivered twice
    run()
    run()  # nothing new arrived: the result stays
    expected = sales.revenue_by_country(invoices)
    assert _multiset(streaming.read_result(spark, out)) == _multiset(expected)


def test_customer_segments_stream_moves_customers_up(spark, scratch_dir):
    invoices = frames(spark)["invoices"]
    landing, cp, out = (os.path.join(scratch_dir, d) for d in ("land", "cp", "out"))
    for lo, hi in ((10, 11), (12, 14)):
        _land(invoices.filter(F.col("InvoiceId").between(lo, hi)), landing)
        streaming.run_to_end(
            streaming.stream_customer_segments(streaming.invoice_stream(spark, landing), out, cp)
        )
    expected = customers.customer_segments(invoices)
    assert _multiset(streaming.read_result(spark, out)) == _multiset(expected)


def test_dedup_stream_writes_each_id_once(spark, scratch_dir):
    invoices = frames(spark)["invoices"]
    landing, cp, out = (os.path.join(scratch_dir, d) for d in ("land", "cp", "out"))
    for part in (invoices.filter("InvoiceId < 13"), invoices.filter("InvoiceId > 11")):
        _land(part, landing)
        streaming.run_to_end(streaming.stream_dedup_invoices(streaming.invoice_stream(spark, landing), out, cp))
    got = spark.read.parquet(out)
    assert got.count() == 5 and _multiset(got) == _multiset(invoices)


def test_genre_stream_equals_batch(spark, scratch_dir):
    t = frames(spark)
    landing, cp, out = (os.path.join(scratch_dir, d) for d in ("land", "cp", "out"))
    _land(t["invoice_lines"].unionByName(t["invoice_lines"].filter("InvoiceLineId = 4")), landing)
    streaming.run_to_end(
        streaming.stream_genre_revenue(streaming.line_stream(spark, landing), t["tracks"], t["genres"], out, cp)
    )
    got = {r["genre_name"]: (r["line_count"], r["total_revenue"]) for r in streaming.read_result(spark, out).collect()}
    assert got == {"Jazz": (2, 47.5), "Folk": (1, 39.99), "Rock": (2, 32.49)}


def test_csv_ingest_stream_quarantines_with_file_name(spark, scratch_dir):
    watch, cp, out, bad = (os.path.join(scratch_dir, d) for d in ("watch", "cp", "out", "bad"))
    os.makedirs(watch)
    frames(spark)["invoice_lines"].write.mode("append").options(**CSV_WRITE_OPTIONS).csv(watch)
    with open(os.path.join(watch, "broken.csv"), "w") as f:
        f.write("InvoiceLineId,InvoiceId,TrackId,UnitPrice,Quantity\n9,10,,1.00,1\n10,10,100,abc,1\n")
    for _ in range(2):
        streaming.run_to_end(
            streaming.stream_ingest_invoice_lines(streaming.csv_line_stream(spark, watch), out, bad, cp)
        )
    assert _multiset(streaming.read_ingested(spark, out)) == _multiset(frames(spark)["invoice_lines"])
    rejected = spark.read.parquet(bad).collect()
    assert sorted(r["reason"] for r in rejected) == ["bad UnitPrice", "missing TrackId"]
    assert all(r["source_file"].endswith("broken.csv") for r in rejected)


def test_csv_ingest_stream_keeps_no_second_copy_of_its_input(spark, scratch_dir):
    watch, cp, out, bad = (os.path.join(scratch_dir, d) for d in ("watch", "cp", "out", "bad"))
    frames(spark)["invoice_lines"].write.options(**CSV_WRITE_OPTIONS).csv(watch)
    kept = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(kept))
    streaming.run_to_end(streaming.stream_ingest_invoice_lines(streaming.csv_line_stream(spark, watch), out, bad, cp))
    assert not {name for name in set(os.listdir(kept)) - before if name.startswith("rdd-")}
    assert _multiset(streaming.read_ingested(spark, out)) == _multiset(frames(spark)["invoice_lines"])
    assert spark.read.parquet(bad).count() == 0


def test_customer_upsert_stream(spark, scratch_dir):
    c = frames(spark)["store_customers"]
    landing, cp, out = (os.path.join(scratch_dir, d) for d in ("land", "cp", "out"))
    moved = c.withColumn("City", F.when(F.col("CustomerId") == 2, "Elsewhere").otherwise(F.col("City")))
    _land(c, landing)
    _land(moved.filter("CustomerId = 2").coalesce(1), landing)
    streaming.run_to_end(streaming.stream_customer_upsert(streaming.customer_stream(spark, landing), out, cp))
    assert _multiset(streaming.read_result(spark, out)) == _multiset(moved)


def test_daily_revenue_closes_days_and_sets_late_invoices_aside(spark, scratch_dir):
    import datetime

    from cadenza.schemas import INVOICES

    landing, cp, out = (os.path.join(scratch_dir, d) for d in ("land", "cp", "out"))
    day = datetime.datetime(2024, 1, 1, 12, 0, 0)

    def invoice(i, when):
        return (i, 1, when, None, None, None, "Norway", None, None)

    first = [invoice(i, day + datetime.timedelta(days=i - 1)) for i in range(1, 21)]  # Jan 1 .. Jan 20
    second = [invoice(20 + i, day + datetime.timedelta(days=30 + i)) for i in range(1, 11)]  # Feb 1 .. Feb 10
    second.append(invoice(99, day + datetime.timedelta(days=1)))  # dated Jan 2, arrives after Jan 20: late
    # Dated before the watermark of Jan 13 noon, but on a day that is still open: counted.
    second.append(invoice(98, datetime.datetime(2024, 1, 13, 9, 0, 0)))
    for rows in (first, second):
        df = spark.createDataFrame(rows, INVOICES).withColumn("Total", F.lit("1.00").cast("decimal(18,2)"))
        _land(df, landing)
        streaming.run_to_end(
            streaming.stream_daily_revenue(streaming.invoice_stream(spark, landing), out, cp, delay_seconds=7 * 86400)
        )
    late = [r["InvoiceId"] for r in streaming.read_late_invoices(spark, out).collect()]
    assert late == [99]
    closed = sorted(r["day"].isoformat() for r in streaming.read_closed_days(spark, out).collect())
    # The watermark ends at Feb 10 noon - 7 days: every day with an invoice up to Feb 2 is closed, once.
    assert closed == [f"2024-01-{d:02d}" for d in range(1, 21)] + ["2024-02-01", "2024-02-02"]
    totals = {r["day"].isoformat(): (r["invoice_count"], r["total_revenue"]) for r in streaming.read_closed_days(spark, out).collect()}
    assert totals["2024-01-02"] == (1, 1.0)
    assert totals["2024-01-13"] == (2, 2.0)
    assert not os.path.exists(os.path.join(cp, "state"))  # nothing is held in memory between batches


def test_lines_and_invoices_wait_for_each_other(spark, scratch_dir):
    t = frames(spark)
    lines, invoices = t["invoice_lines"], t["invoices"]
    unknown = lines.filter("InvoiceLineId = 1").withColumns({"InvoiceLineId": F.lit(77).cast("bigint"), "InvoiceId": F.lit(999).cast("bigint")})
    both = [os.path.join(scratch_dir, d) for d in ("lines", "invoices")]
    cp, out = (os.path.join(scratch_dir, d) for d in ("cp", "out"))

    def run(lines_now, invoices_now):
        for rows, landing in zip((lines_now, invoices_now), both):
            _land(rows, landing)
        sold, billed = streaming.line_stream(spark, both[0], 1), streaming.invoice_stream(spark, both[1], 1)
        streaming.run_to_end(streaming.stream_match_invoice_lines(sold, billed, out, cp))
        return {r["invoice_line_id"]: r["customer_id"] for r in spark.read.parquet(out).collect()}, spark.read.parquet(out).count()

    assert run(lines.filter("InvoiceLineId <= 3").union(unknown), invoices.filter("InvoiceId = 10")) == ({1: 1}, 1)
    assert run(lines.filter("InvoiceLineId <= 2"), invoices.filter("InvoiceId <> 14")) == ({1: 1, 2: 2, 3: 2}, 3)  # lines again
    assert run(lines.filter("InvoiceLineId > 3"), invoices) == ({1: 1, 2: 2, 3: 2, 4: 3, 5: 4}, 5)  # invoices again


def test_waiting_lines_and_invoices_are_not_held_in_memory(spark, scratch_dir):
    t = frames(spark)
    lines, invoices, cp, out = (os.path.join(scratch_dir, d) for d in ("lines", "invoices", "cp", "out"))

    def run():
        sold, billed = streaming.line_stream(spark, lines), streaming.invoice_stream(spark, invoices)
        streaming.run_to_end(streaming.stream_match_invoice_lines(sold, billed, out, cp))
        return _multiset(streaming.read_matched_lines(spark, out))

    _land(t["invoice_lines"].filter("InvoiceLineId <= 3"), lines)
    _land(t["invoices"], invoices)
    run()
    _land(t["invoice_lines"], lines)
    first = run()
    for name in ("1", ".1.crc"):  # as if stopped before the second batch was committed
        os.remove(os.path.join(cp, "commits", name))
    assert run() == first and len(first) == 5
    assert not os.path.exists(os.path.join(cp, "state"))


# Streams of running sums, and what arrives in them.
RUNNING_SUMS = {
    "stream_track_revenue": ("invoice_lines", "line_stream"),
    "stream_revenue_by_country": ("invoices", "invoice_stream"),
    "stream_customer_segments": ("invoices", "invoice_stream"),
    "stream_genre_revenue": ("invoice_lines", "line_stream", "tracks", "genres"),
}


@pytest.mark.parametrize("name", RUNNING_SUMS)
def test_running_sums_are_kept_in_files_and_do_not_depend_on_the_batches(spark, scratch_dir, monkeypatch, name):
    monkeypatch.setattr(streaming, "WHOLE_SUMS_EVERY", 2)
    t = frames(spark)
    table, source, *catalogue = RUNNING_SUMS[name]
    landing, key = os.path.join(scratch_dir, "land"), t[table].columns[0]
    ids = sorted(r[0] for r in t[table].select(key).distinct().collect())
    for some in (ids[:2], ids[1:3], ids[3:], ids):  # some rows arrive again and again
        _land(t[table].filter(F.col(key).isin(some)).coalesce(1), landing)
    results = []
    for files in (1, None):
        cp, out = (os.path.join(scratch_dir, f"{d}-{files}") for d in ("cp", "out"))
        arrived = getattr(streaming, source)(spark, landing, files)
        streaming.run_to_end(getattr(streaming, name)(arrived, *(t[c] for c in catalogue), out, cp))
        results.append(_multiset(streaming.read_result(spark, out)))
        assert not os.path.exists(os.path.join(cp, "state"))
    assert results[0] == results[1] != []
