"""Streaming queries as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislekit.sources.files import fresh_run_dir
from aislekit.sources.tables import read_table
from aislekit.streaming import customer_visits, sales_stream


def sales_stream_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_run_dir(spark, "sales_stream")
    sales_stream.run_to_end(spark, read_table(spark, tables_dir, "sales_feed"), work)
    return sales_stream.read_ledger(spark, work)


def store_hourly_stream_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_run_dir(spark, "sales_stream")
    sales_stream.run_to_end(spark, read_table(spark, tables_dir, "sales_feed"), work)
    return sales_stream.read_hourly(spark, work)


def customer_visits_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_run_dir(spark, "customer_visits")
    sales_stream.run_to_end(spark, read_table(spark, tables_dir, "sales_feed"), work, customer_visits.take_delivery)
    return customer_visits.read_visits(spark, work)
