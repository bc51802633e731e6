"""Warehouse jobs as functions of (spark, tables_dir).

Each run writes below a fresh folder of the session's output root (see
:func:`aislekit.sources.files.output_root`).  Jobs whose gate fails on the
delivered data still return the report the gate wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.plans import contracts as c
from aislekit.plans import warehouse_jobs as jobs
from aislekit.plans import warehouse_queries as wq
from aislekit.sources import feeds as delivered
from aislekit.sources.files import fresh_run_dir
from aislekit.sources.tables import read_table


def _feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {e: read_table(spark, tables_dir, t) for e, t in c.FEED_TABLES.items()}


def raw_feed_ingest(spark: SparkSession, tables_dir: str, entity: str = "sales", load_type: str = "incremental") -> DataFrame:
    feed = read_table(spark, tables_dir, c.FEED_TABLES[entity])
    return delivered.raw_ingest(feed, entity, load_type, fresh_run_dir(spark, "raw_feed_ingest"))


def feed_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered.manifest_check(read_table(spark, tables_dir, "feed_manifest"))


def landing_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_run_dir(spark, "landing_audit_job")
    try:
        return jobs.landing_audit_job(read_table(spark, tables_dir, "feed_manifest"), _feeds(spark, tables_dir), root)
    except jobs.GateFailed as failure:
        print(f"landing audit gate: {failure}")
        return failure.report


def bronze_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.bronze_stage(spark, fresh_run_dir(spark, "bronze_append_job"), _feeds(spark, tables_dir))["sales"]


def silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_run_dir(spark, "silver_job")
    bronze = jobs.bronze_stage(spark, root, _feeds(spark, tables_dir))
    try:
        return jobs.silver_job(read_table(spark, tables_dir, "feed_manifest"), bronze, root)
    except jobs.GateFailed as failure:
        print(f"silver audit gate: {failure}")
        if failure.report is None:
            raise
        return failure.report


def gold_star_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_run_dir(spark, "gold_star_job")
    history = wq._history(spark, tables_dir)
    return jobs.gold_star_job(
        spark, history, wq._product_table(spark, tables_dir), wq._ledger(spark, tables_dir), root
    )


def warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_run_dir(spark, "warehouse_job")
    try:
        return jobs.warehouse_job(read_table(spark, tables_dir, "feed_manifest"), _feeds(spark, tables_dir), root)
    except jobs.GateFailed as failure:
        print(f"warehouse run stopped at a gate: {failure}")
        return spark.read.parquet(f"{root}/landing/_audit")


def copy_and_verify_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check which announced files were delivered, copy every delivered file
    as text to a target folder and verify each file's row count after the copy."""
    manifest = read_table(spark, tables_dir, "feed_manifest")
    feeds = _feeds(spark, tables_dir)
    target = fresh_run_dir(spark, "copy_and_verify_feed")
    for entity, feed in feeds.items():
        delivered.write_text_csv(feed.select(*c.SOURCE_COLUMNS[entity], *c.BATCH_COLUMNS), f"{target}/{entity}")
    copied = None
    for entity in feeds:
        part = delivered.read_text_csv(spark, f"{target}/{entity}").groupBy("source_file").agg(
            F.count(F.lit(1)).alias("copied_rows")
        )
        copied = part if copied is None else copied.unionByName(part)
    source = delivered.delivered_counts(feeds).withColumnRenamed("actual", "source_rows")
    announced = manifest.select("source_file").distinct().withColumn("announced", F.lit(True))
    files = announced.join(source, "source_file", "full").join(copied, "source_file", "left")
    return files.select(
        "source_file", F.coalesce("announced", F.lit(False)).alias("announced"),
        F.col("source_rows").isNotNull().alias("delivered"),
        F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce("copied_rows", F.lit(0)).cast("long").alias("copied_rows"),
    ).withColumn("verified", F.col("delivered") & (F.col("source_rows") == F.col("copied_rows")))
