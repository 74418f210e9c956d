"""Catalogue tables, the sales fact table and the customer history: laws on small invented tables."""

import datetime
import os
import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cadenza.plans import history, privacy, warehouse
from cadenza.sources.catalogue import create_database, list_tables, replace_table, table_counts
from cadenza.sources.files import OPEN_FOLDERS_CONF, parquet_sink
from fixture import frames
from oracle import assert_same_rows, run_sql


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def database(spark, scratch_dir):
    name = f"shop_{uuid.uuid4().hex}"
    create_database(spark, name, scratch_dir)
    return name


def test_a_replaced_table_holds_the_new_rows(spark, database):
    first, second = spark.range(5), spark.range(2)
    replace_table(first, database, "numbers")
    spark.range(3).write.saveAsTable(f"{database}.other")  # a table from elsewhere
    before = spark.table(f"{database}.numbers")
    old_folder = before.inputFiles()[0]
    replace_table(second, database, "numbers")
    assert _multiset(spark.table(f"{database}.numbers")) == _multiset(second)
    assert spark.read.parquet(os.path.dirname(old_folder)).count() == 5  # for readers that began before
    replace_table(spark.table(f"{database}.numbers").select(F.col("id").cast("string").alias("name")), database, "numbers")
    assert spark.table(f"{database}.numbers").columns == ["name"]
    replace_table(first, database, "other")
    spark.range(1).createOrReplaceTempView("not_a_table")
    assert list_tables(spark, database) == ["numbers", "other"]
    assert _multiset(table_counts(spark, database)) == [("numbers", 2), ("other", 5)]


def test_a_failed_report_leaves_the_old_table(spark, database):
    replace_table(spark.range(5), database, "numbers")
    broken = spark.range(3).select(F.raise_error(F.lit("made up for this test")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made up"):
        replace_table(broken, database, "numbers")
    assert spark.table(f"{database}.numbers").count() == 5


def test_reports_are_stored_whole_and_a_rerun_changes_nothing(spark, database):
    replace_table(spark.range(7), database, "kept")
    reports = warehouse.standard_reports(frames(spark))
    once = _multiset(warehouse.refresh_report_catalogue(reports, database))
    assert _multiset(warehouse.refresh_report_catalogue(reports, database)) == once
    assert {name for name, _ in once} == {*reports, "kept"}
    for name, report in reports.items():
        assert spark.table(f"{database}.{name}").columns == report.columns
        assert _multiset(spark.table(f"{database}.{name}")) == _multiset(report)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sales_fact_matches_equivalent_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(warehouse.build_sales_fact_job(spark, base), run_sql(base, warehouse.BUILD_SALES_FACT_SQL))


def test_every_line_is_sold_or_quarantined(spark, database):
    t = frames(spark)
    lines = t["invoice_lines"].withColumn("InvoiceId", F.when(F.col("InvoiceLineId") == 2, 999).otherwise(F.col("InvoiceId")))
    for rows in (lines, lines.union(lines), t["invoice_lines"]):
        warehouse.build_sales_fact({**t, "invoice_lines": rows}, database)
        fact, bad = (spark.table(f"{database}.{n}") for n in (warehouse.SALES_FACT, warehouse.QUARANTINED_LINES))
        stored = fact.select(*warehouse.LINE_COLUMNS).union(bad)
        expected = rows.select("InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity").distinct()
        assert _multiset(stored) == _multiset(expected)
        assert [r[0] for r in bad.select("invoice_id").collect()] == ([] if rows is t["invoice_lines"] else [999])


def test_rows_for_a_few_folders_are_not_sorted_first(spark, scratch_dir):
    # Spark leaves the sort out while a task may keep this many files open; each row notes the number.
    noted = F.udf(lambda _: TaskContext.get().getLocalProperty(OPEN_FOLDERS_CONF))
    before = spark.conf.get(OPEN_FOLDERS_CONF)
    rows = spark.range(10).select("id", noted("id").alias("files"), (F.col("id") % 2).alias("odd"))
    parquet_sink(rows, os.path.join(scratch_dir, "split"), ["odd"])
    stored = spark.read.parquet(os.path.join(scratch_dir, "split"))
    assert _multiset(stored.select("id", "odd")) == _multiset(rows.select("id", "odd"))
    assert all(int(r["files"] or 0) >= 2 for r in stored.collect())
    assert spark.conf.get(OPEN_FOLDERS_CONF) == before


def test_every_export_can_be_read_again(spark, scratch_dir):
    c = frames(spark)["store_customers"]
    target = os.path.join(scratch_dir, "history")
    moved = c.withColumn("City", F.when(F.col("CustomerId") == 2, "Elsewhere").otherwise(F.col("City")))
    exports = [c.where("CustomerId < 4"), moved.union(moved), moved.where("CustomerId <> 1"), c, c.limit(0)]
    days = [datetime.date(2025, 1, 1) + datetime.timedelta(days=7 * k) for k in range(len(exports))]
    for k, (day, export) in enumerate(zip(days, exports)):
        history.apply_export(spark, target, export, day, "CustomerId")
        once = _multiset(history.read_history(spark, target, "CustomerId"))
        history.apply_export(spark, target, export, day, "CustomerId")
        found = history.read_history(spark, target, "CustomerId")
        assert _multiset(found) == once
        for past, rows in zip(days[: k + 1], exports):
            assert _multiset(history.rows_at(found, past)) == _multiset(rows.distinct())
    versions = {(r.CustomerId, r.valid_from): r.valid_to for r in found.collect()}
    assert versions[1, days[0]] == days[2] and versions[1, days[3]] == days[4]
    assert versions[3, days[0]] == days[4]
    with pytest.raises(ValueError, match="later"):
        history.apply_export(spark, target, c, days[1], "CustomerId")


def test_an_unfinished_export_is_not_read(spark, scratch_dir):
    c = frames(spark)["store_customers"]
    target = os.path.join(scratch_dir, "history")
    history.apply_export(spark, target, c, datetime.date(2025, 1, 1), "CustomerId")
    c.write.parquet(os.path.join(target, "2025-02-01"))
    os.remove(os.path.join(target, "2025-02-01", "_SUCCESS"))  # as a stop would leave it
    assert history.read_history(spark, target, "CustomerId").count() == c.count()
    history.apply_export(spark, target, c.limit(1), datetime.date(2025, 2, 1), "CustomerId")
    assert history.read_history(spark, target, "CustomerId").where("valid_to IS NULL").count() == 1


def test_copies_join_like_the_originals_and_hold_no_personal_data(spark, sf001, database):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("store_customers", "invoices", "invoice_lines")}
    for _ in range(2):
        privacy.export_without_personal_data(t["store_customers"], t["invoices"], t["invoice_lines"], database, "made up")
    copies = {n: spark.table(f"{database}.{n}") for n in list_tables(spark, database)}
    assert {c for df in copies.values() for c in df.columns} == {
        "customer_token", "country", "invoice_id", "invoice_date", "billing_country", "total", "InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity"
    }
    joined = copies["customers"].join(copies["invoices"], "customer_token").join(copies["invoice_lines"], F.col("invoice_id") == F.col("InvoiceId"))
    original = t["store_customers"].distinct().join(t["invoices"].distinct(), "CustomerId").join(t["invoice_lines"].distinct(), "InvoiceId")
    assert _multiset(joined.select("InvoiceLineId", "country")) == _multiset(original.select("InvoiceLineId", "Country"))


def test_export_matches_equivalent_sql(spark, odd_dir):
    assert_same_rows(privacy.export_without_personal_data_job(spark, odd_dir), run_sql(odd_dir, privacy.EXPORT_WITHOUT_PERSONAL_DATA_SQL))
