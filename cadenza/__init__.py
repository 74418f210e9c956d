"""Cadenza: batch and streaming sales analytics for a digital music store, on Spark.

The package is a set of pure functions from DataFrames to DataFrames, plus thin
jobs that bind them to stored tables. Nothing runs at import time; the caller
owns the SparkSession.

Subpackages
-----------
sources     reading and writing tables: Parquet, CSV, JDBC databases
functions   column expressions: money, text, keyed hashing, binning
operators   reusable relational steps: de-duplication, top-k, ranking, joins
plans       the reports and pipelines, each with an equivalent SQL statement checked in DuckDB
streaming   Structured Streaming jobs over arriving invoices and lines
"""

__version__ = "0.1.0"
