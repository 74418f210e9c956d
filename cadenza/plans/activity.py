"""Distinct buyers in a moving period, from stored daily summaries.

The summary of a country and day is a sketch of the customers who bought then. Sketches of several
days, or of several deliveries of the same day, can be united, and nobody is counted twice. So new
invoices, however late, only add summaries of their own days, and adding some again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.plans.approx import SKETCH_SIZE
from cadenza.session import unique_work_dir
from cadenza.sources.store import read_table


def add_daily_buyers(invoices: DataFrame, target: str) -> None:
    """Add the daily summaries of newly delivered `invoices` to those stored in `target`."""
    day = F.to_date("InvoiceDate").alias("day")
    daily = invoices.groupBy(F.col("BillingCountry").alias("billing_country"), day).agg(F.theta_sketch_agg("CustomerId", SKETCH_SIZE).alias("buyers"))
    daily.where("day IS NOT NULL").write.mode("append").parquet(target)


def active_buyers_by_day(spark: SparkSession, target: str, days: int = 30) -> DataFrame:
    """Estimated distinct buyers per billing country in the `days` days up to each calendar day.

    Exact up to 16,384 buyers, within 5% beyond. Days are cut into blocks as long as the period.
    Every period is the end of one block and the start of the next, so it takes two running unions
    instead of one union per day of the period.
    """
    union = F.theta_union_agg("buyers", SKETCH_SIZE)
    summaries = spark.read.parquet(target)
    block = F.floor(F.unix_date("day") / days)
    first = F.date_from_unix_date((F.col("block") * days).cast("int"))
    blocks = summaries.select("billing_country", block.alias("block")).distinct()
    every_day = blocks.select("billing_country", F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("day"), F.lit(None).cast("binary").alias("buyers"))
    daily = summaries.unionByName(every_day).groupBy("billing_country", "day").agg(union.alias("buyers")).withColumn("block", block)
    group = Window.partitionBy("billing_country", "block")
    running = daily.select(
        "billing_country", "day", union.over(group.orderBy("day")).alias("so_far"), union.over(group.orderBy(F.desc("day"))).alias("from_here")
    )
    halves = running.select("billing_country", "day", F.col("so_far").alias("buyers")).union(
        running.select("billing_country", F.date_add("day", days - 1), "from_here")
    )
    latest = summaries.agg(F.max("day").alias("latest"))
    found = halves.groupBy("billing_country", "day").agg(F.theta_sketch_estimate(union).cast("double").alias("approx_buyers"))
    return found.where("approx_buyers > 0").join(F.broadcast(latest), F.col("day") <= F.col("latest")).drop("latest")


def active_buyers_by_day_job(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    target = unique_work_dir(spark, "active_buyers_by_day")
    add_daily_buyers(read_table(spark, base_dir, "invoices"), target)
    return active_buyers_by_day(spark, target, days)
