"""CSV and Parquet sources and sinks.

CSV is written and read with the double quote as both quote and escape
character, so a field holding quotes, commas or line breaks survives a round
trip, and with white-space trimming off, so leading and trailing spaces are kept.
A file that may hold quoted line breaks can only be read from its start, by one
task; other files are split. Tables are written as files of a bounded number of
rows. Columns are matched by the names in the header, whatever their order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
    # A file whose header does not name the expected columns in order is an error, not misread.
    "enforceSchema": "false",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}


def csv_reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    """A reader for CSV with a header.

    Spark splits a file among tasks only if no quoted field holds a line break. So the caller says
    with `line_breaks` whether some may; then each file is read by one task.
    """
    return spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(line_breaks).lower())


def in_header_order(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """The fields of `schema` in the order of the header at `path`; columns it does not know are text.

    All files of a folder must have the same header. A missing column is an error.
    """
    header = csv_reader(spark, False).csv(path).columns or schema.fieldNames()
    missing = sorted(set(schema.fieldNames()) - set(header))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    known = {f.name: f for f in schema.fields}
    return T.StructType([known.get(name, T.StructField(name, T.StringType())) for name in header])


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = False) -> DataFrame:
    """Read CSV with a header. Without a schema every column is a string; an empty field is NULL.

    Set `line_breaks` if fields may hold line breaks (see `csv_reader`).
    """
    reader = csv_reader(spark, line_breaks)
    if schema is None:
        return reader.csv(path)
    return reader.schema(in_header_order(spark, path, schema)).csv(path).select(*schema.fieldNames())


def csv_scan_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0, line_breaks: bool = False) -> DataFrame:
    """Read CSV and infer column types from the values.

    Inference takes an extra pass over the data (or over a sample) and can lose
    information, e.g. a postal code 0171 becomes the number 171; declared
    schemas are the default elsewhere in this package.
    """
    return (
        csv_reader(spark, line_breaks)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .option("preferDate", "false")
        .csv(path)
    )


def counted_write(df: DataFrame, write: Callable[[DataFrame], None], **counts: Column) -> dict[str, int]:
    """Write `df` by `write` and return how many `rows` it had, and other `counts`, seen on the way."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows"), *(c.alias(name) for name, c in counts.items())))
    return seen.get


def csv_sink(df: DataFrame, path: str) -> int:
    """Replace the CSV folder at `path` with `df`, header included, and return the number of rows.

    Timestamps read `yyyy-MM-dd HH:mm:ss`, with six more digits where they have a fraction.
    """
    times = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            text = F.col(f"`{field.name}`").cast("string")
            times[field.name] = F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)
    return counted_write(df.withColumns(times), lambda rows: rows.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path))["rows"]


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# A task that writes to more folders than this sorts the rest of its rows by folder.
OPEN_FOLDERS = 4
OPEN_FOLDERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet folder at `path` with `df`.

    With `partition_by` a task keeps a file open in each of a few folders, so it need not hold all of
    its rows to sort them by folder first.
    """
    writer = df.write.mode("overwrite")
    if not partition_by:
        writer.parquet(path)
        return
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FOLDERS_CONF)
    conf.set(OPEN_FOLDERS_CONF, str(max(int(before), OPEN_FOLDERS)))
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(OPEN_FOLDERS_CONF, before)


def folder_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_csv_tables(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(table name, path) of every *.csv entry directly inside `folder`.

    Listing goes through Spark's file index, so it works on any Hadoop file
    system; only names and paths reach the driver. A table may be a single
    CSV file or a folder of part files named <table>.csv.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.endswith(".csv"):
            found.append((name[: -len(".csv")], status.getPath().toString()))
    return sorted(found)


def list_subfolders(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(name, path) of every sub-folder directly inside `folder`, hidden ones excluded."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            found.append((name, status.getPath().toString()))
    return sorted(found)


def csv_folder_scan(spark: SparkSession, folder: str, line_breaks: bool = False) -> dict[str, DataFrame]:
    """Each *.csv entry directly in `folder` as its own table, every column text."""
    return {name: csv_scan(spark, path, line_breaks=line_breaks) for name, path in list_csv_tables(spark, folder)}
