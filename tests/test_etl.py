"""Pipelines on small invented inputs: cleaning, CSV round trips, typed ingestion, keyed upserts, JDBC."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.cleaning import PLACEHOLDER_COMPANIES, clean_table
from cadenza.plans import etl, merge
from cadenza.schemas import INVOICE_LINES, STORE_CUSTOMERS
from cadenza.sources.files import csv_scan, csv_sink
from fixture import frames


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_customers_rules_in_order(spark):
    customers = frames(spark)["store_customers"]
    doubled = customers.unionByName(customers.filter("CustomerId = 1"))
    cleaned = etl.clean_customers(doubled).collect()
    assert [r["CustomerId"] for r in cleaned] == [4, 3, 1, 5, 2]  # by last name, NULL first
    by_id = {r["CustomerId"]: r for r in cleaned}
    assert by_id[1]["LastName"] == "O'neil" and by_id[2]["FirstName"] == "Bo"
    assert by_id[2]["LastName"] == "Van Dam" and by_id[4]["LastName"] is None
    assert by_id[2]["Company"] == "Example Ltd"
    pick = int(hashlib.md5(b"42:1").hexdigest()[:8], 16) % 8
    assert by_id[1]["Company"] == PLACEHOLDER_COMPANIES[pick]
    assert by_id[2]["Email"] == "Unknown" and by_id[3]["Country"] == "Unknown"
    assert len(cleaned) == 5


def test_clean_table_without_rule_columns_only_dedups(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "X")], "id long, name string")
    assert _multiset(clean_table(df)) == [(1, "x"), (2, "X")]


def test_dedup_runs_before_title_case(spark):
    df = spark.createDataFrame([(1, "ANN", "lee"), (1, "ann", "lee")], "CustomerId long, FirstName string, LastName string")
    assert len(clean_table(df).collect()) == 2


def test_csv_round_trip_is_lossless(spark, scratch_dir):
    # Invented customers whose text carries every hazard of the exports.
    tricky = [
        (1, 'Say "Hi", Jo', " lead", "trail ", None, "Côte d’Ivoire", "0171", None),
        (2, "O'Brien", "Cotê", "a,b", "Acme, Inc.", "germany ", "A1B 2C3", "x@example.org"),
        (2, "O'Brien", "Cotê", "a,b", "Acme, Inc.", "germany ", "A1B 2C3", "x@example.org"),
        (3, "Two\nlines", "and\r\nmore", "\n", "x\ry", None, None, None),
    ]
    df = spark.createDataFrame(
        tricky, "CustomerId long, FirstName string, LastName string, Address string, Company string, Country string, PostalCode string, Email string"
    )
    full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in STORE_CUSTOMERS.fields])
    back = etl.csv_export_roundtrip(spark, full, os.path.join(scratch_dir, "c"), STORE_CUSTOMERS)
    assert _multiset(back) == _multiset(full)
    again = etl.csv_export_roundtrip(spark, full, os.path.join(scratch_dir, "c"), STORE_CUSTOMERS)
    assert again.count() == 4


def test_ingest_quarantines_misfits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "exports", "invoice_lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("InvoiceLineId,InvoiceId,TrackId,UnitPrice,Quantity\n")
        f.write("1,10,100,0.99,1\n2,10,100,0.99\n3,x,100,0.99,1\n,10,100,0.99,1\n7.0,10,100,0.99,\n8,10,100,1.234,2\n")
    out = os.path.join(scratch_dir, "loaded")
    manifest = etl.ingest_exports(spark, os.path.join(scratch_dir, "exports"), out, {"invoice_lines": INVOICE_LINES})
    assert [tuple(r) for r in manifest.collect()] == [("invoice_lines", 6, 2, 4)]
    loaded = etl.ingested_table(spark, out, "invoice_lines", INVOICE_LINES)
    assert loaded.schema == INVOICE_LINES
    assert sorted(r["InvoiceLineId"] for r in loaded.collect()) == [1, 7]
    reasons = sorted(r["reason"] for r in etl.quarantined_rows(spark, out, "invoice_lines").collect())
    assert reasons == ["bad InvoiceId", "bad UnitPrice", "missing InvoiceLineId", "wrong number of fields"]


def test_an_empty_export_is_counted_as_empty(spark, scratch_dir):
    t = frames(spark)
    csv_sink(t["invoice_lines"].limit(0), os.path.join(scratch_dir, "exports", "invoice_lines"))
    manifest = etl.ingest_exports(spark, os.path.join(scratch_dir, "exports"), os.path.join(scratch_dir, "out"), {"invoice_lines": INVOICE_LINES})
    assert [tuple(r) for r in manifest.collect()] == [("invoice_lines", 0, 0, 0)]


def test_a_large_file_is_split_unless_fields_may_hold_line_breaks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "large")
    assert csv_sink(spark.range(60_000).select("id", F.lit("x" * 40).alias("name")).coalesce(1), path) == 60_000
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512k")
    try:
        parts = [csv_scan(spark, path, line_breaks=b).select(F.spark_partition_id()).distinct().count() for b in (False, True)]
        rows = csv_scan(spark, path).agg(F.count("id"), F.count_distinct("id"), F.max("name")).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts[0] > 4 and parts[1] == 1
    assert tuple(rows) == (60_000, 60_000, "x" * 40)


def test_csv_keeps_fractions_and_matches_columns_by_name(spark, scratch_dir):
    times = [("2024-01-02 03:04:05",), ("2024-01-02 03:04:05.000007",), ("2024-01-02 03:04:05.5",), (None,)]
    df = spark.createDataFrame(times, "at string").select(F.lit(1).alias("n"), F.col("at").cast("timestamp_ntz"), F.lit("x").alias("name"))
    path = os.path.join(scratch_dir, "times")
    csv_sink(df.select("name", "at", "n"), path)
    assert _multiset(csv_scan(spark, path, df.schema)) == _multiset(df)
    with pytest.raises(ValueError, match="other"):
        csv_scan(spark, path, df.withColumnRenamed("name", "other").schema)


def test_only_text_in_the_form_of_its_type_is_accepted(spark):
    schema = T.StructType().add("id", "long").add("at", "timestamp_ntz").add("price", "decimal(18,2)")
    good = [("7.0", "2021-03-04 10:00:00", "1.50"), ("-8", "2021-03-04 10:00:00.5", "1.500"), ("9223372036854775807", None, "3")]
    # Made up: forms that a cast alone would take for valid.
    bad = [("4.0000000001", None, None), ("1", "2021", None), ("1", "2021-03-04", None), ("1", "2021-03-04 10:00:00+05:00", None),
           ("1", None, "1.501"), ("9223372036854775808", None, None), ("1e2", None, None)]
    raw = spark.createDataFrame([(*r, None) for r in good + bad], "id string, at string, price string, _corrupt_record string")
    accepted, rejected = etl.validate_rows(raw, schema, "t")
    assert sorted(r["id"] for r in accepted.collect()) == [-8, 7, 2**63 - 1]
    assert rejected.count() == len(bad)


def test_upsert_stopped_midway_loses_nothing(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    first = spark.createDataFrame([(i, "old") for i in range(10)], "k long, v string")
    second = spark.createDataFrame([(i, "new") for i in range(5, 15)], "k long, v string")
    merge.upsert_batch(spark, target, first, "k")
    before = merge.read_upserted(spark, target)
    # As a stop leaves it: some files of the next version, without the mark of a complete one.
    second.limit(3).withColumn("_version", F.lit(1)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        os.path.join(target, "changes-000000001")
    )
    assert _multiset(merge.read_upserted(spark, target)) == _multiset(first)
    merge.upsert_batch(spark, target, second, "k")
    expected = sorted([(i, "old") for i in range(5)] + [(i, "new") for i in range(5, 15)], key=repr)
    assert _multiset(merge.read_upserted(spark, target)) == expected
    assert _multiset(before) == _multiset(first)  # an earlier reader still can


def test_upserts_are_merged_now_and_then(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    for i in range(6):
        merge.upsert_batch(spark, target, spark.createDataFrame([(0, i), (i, i)], "k long, v long").distinct(), "k", merge_after=2)
    assert any(name.startswith("whole-") for name in os.listdir(target))
    assert _multiset(merge.read_upserted(spark, target)) == [(0, 5)] + [(i, i) for i in range(1, 6)]


def test_upsert_is_split_and_replay_independent(spark, scratch_dir):
    rows = [(i, f"v{i}") for i in range(1, 41)] + [(None, "null key")]
    df = spark.createDataFrame(rows, "k long, v string")
    one = os.path.join(scratch_dir, "one")
    merge.upsert_batch(spark, one, df, "k")
    many = os.path.join(scratch_dir, "many")
    for lo in range(0, 41, 10):
        batch = df.filter((F.col("k") > lo) & (F.col("k") <= lo + 10))
        merge.upsert_batch(spark, many, batch, "k")
        merge.upsert_batch(spark, many, batch, "k")
    merge.upsert_batch(spark, many, df.filter(F.col("k").isNull()), "k")
    merge.upsert_batch(spark, many, df.filter(F.col("k").isNull()), "k")
    assert _multiset(merge.read_upserted(spark, one)) == _multiset(merge.read_upserted(spark, many))
    update = spark.createDataFrame([(5, "new"), (None, "new null")], "k long, v string")
    merge.upsert_batch(spark, many, update, "k")
    got = dict((r["k"], r["v"]) for r in merge.read_upserted(spark, many).collect())
    assert got[5] == "new" and got[None] == "new null" and len(got) == 41


def test_clean_folder_applies_rules_where_columns_exist(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    t = frames(spark)
    csv_sink(t["store_customers"].unionByName(t["store_customers"]), os.path.join(src, "store_customers.csv"))
    csv_sink(t["playlist_tracks"], os.path.join(src, "playlist_tracks.csv"))
    out = os.path.join(scratch_dir, "out")
    manifest = sorted(tuple(r) for r in etl.clean_folder(spark, src, out).collect())
    assert manifest == [("playlist_tracks", 5, 4), ("store_customers", 10, 5)]
    cleaned = csv_scan(spark, os.path.join(out, "store_customers"))
    assert cleaned.filter(F.col("Email").isNull()).count() == 0


def test_sql_over_tables_with_view_chain(spark):
    t = frames(spark)
    got = etl.sql_over_tables(
        spark,
        t,
        "SELECT name, n FROM per_genre ORDER BY n DESC, name",
        [
            ("sold", "SELECT DISTINCT l.TrackId FROM invoice_lines l"),
            ("per_genre", "SELECT g.Name AS name, COUNT(*) AS n FROM (SELECT * FROM sold) s "
             "JOIN tracks t ON t.TrackId = s.TrackId JOIN genres g ON g.GenreId = t.GenreId GROUP BY g.Name"),
        ],
    )
    assert [tuple(r) for r in got.collect()] == [("Rock", 2), ("Folk", 1), ("Jazz", 1)]


def test_inferred_csv_types_and_what_inference_loses(spark, scratch_dir):
    path = os.path.join(scratch_dir, "inv.csv")
    with open(path, "w") as f:
        f.write("InvoiceId,Total,InvoiceDate,PostalCode,City\n")
        f.write("1,2.97,2021-01-01 00:45:28,0171,Oslo\n2,10.00,2021-01-02 10:00:00,2000,\"Rome, IT\"\n")
    df = etl.infer_csv_types(spark, path)
    types = dict(df.dtypes)
    assert types["InvoiceId"] == "int" and types["Total"] == "double"
    assert types["InvoiceDate"].startswith("timestamp")
    assert types["PostalCode"] == "int"  # the leading zero of 0171 is lost, which declared schemas avoid
    assert sorted(r["City"] for r in df.collect()) == ["Oslo", "Rome, IT"]
    report = {r["column_name"]: r["inferred_type"] for r in etl.inferred_schema_report(df).collect()}
    assert report["Total"] == "double"


def test_csv_folder_scan_takes_only_csv_entries(spark, scratch_dir):
    from cadenza.sources.files import csv_folder_scan

    folder = os.path.join(scratch_dir, "folder")
    os.makedirs(folder)
    for name, body in (("a.csv", "x,y\n1,2\n3,4\n"), ("b.csv", "z\nq\n"), ("notes.txt", "ignore me\n")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    tables = csv_folder_scan(spark, folder)
    assert sorted(tables) == ["a", "b"]
    assert tables["a"].count() == 2 and tables["a"].columns == ["x", "y"]
    assert dict(tables["b"].dtypes) == {"z": "string"}
