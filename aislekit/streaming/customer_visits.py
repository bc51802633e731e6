"""Customer visits from the sales stream.

A visit is a run of one customer's purchases in one store with less than four
hours from each to the next.  Sales arrive late, by months even, so a visit is
never closed: a late sale starts a visit, extends one, or joins two.

Each delivery only writes the visits that it started or changed.  A changed
visit contains all its earlier versions, so the visits that are valid now are
those that no other one contains, and nothing stored is ever rewritten.

Sales are first summed up by blocks of four hours.  Two sales in a block belong
to one visit whatever lies between them, so even a customer with a large share
of all sales has at most six rows a day to be put in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislekit.streaming.sales_stream import REVENUE_TYPE, append_to_ledger, stored_before, write_epoch

GAP_HOURS = 4
PLACE = ["customer_id", "store_location"]
COLUMNS = [*PLACE, "visit_start", "visit_end", "purchases", "revenue_exact"]


def _gap():
    return F.expr(f"INTERVAL {GAP_HOURS} HOURS")


def visit_parts(sales: DataFrame) -> DataFrame:
    """Sales summed up by customer, store and block of four hours.  Sales without a
    customer or a time are left out."""
    known = sales.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
    block = F.window("transaction_date", f"{GAP_HOURS} hours")
    return known.groupBy(*PLACE, block.alias("block")).agg(
        F.min("transaction_date").alias("visit_start"), F.max("transaction_date").alias("visit_end"), F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("total_sales").try_cast("decimal(24,6)")).cast(REVENUE_TYPE).alias("revenue_exact")).select(*COLUMNS)


def joined_visits(parts: DataFrame) -> DataFrame:
    """Whole visits from parts of visits; ``is_new`` tells whether any part was new."""
    in_order = Window.partitionBy(*PLACE).orderBy("visit_start", "visit_end")
    end_before = F.max("visit_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("visit_start") >= end_before + _gap(), F.lit(True))
    numbered = parts.withColumn("starts", starts.cast("long")).withColumn("visit", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PLACE, "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("purchases").alias("purchases"),
        F.sum("revenue_exact").cast(REVENUE_TYPE).alias("revenue_exact"), F.max("is_new").alias("is_new")).drop("visit")


def valid_visits(stored: DataFrame) -> DataFrame:
    """The newest version of each visit: what no other stored visit contains."""
    widest_first = Window.partitionBy(*PLACE).orderBy("visit_start", F.desc("visit_end"), F.desc("epoch"))
    end_before = F.max("visit_end").over(widest_first.rowsBetween(Window.unboundedPreceding, -1))
    return stored.withColumn("end_before", end_before).where("end_before IS NULL OR visit_start > end_before").select(*COLUMNS)


def take_delivery(batch: DataFrame, epoch: int, work_dir: str) -> None:
    """Add a delivery to the ledger, and its new sales to the visits."""
    path = f"{work_dir}/visits"
    new = visit_parts(append_to_ledger(batch, epoch, work_dir)).withColumn("is_new", F.lit(True))
    stored = stored_before(batch.sparkSession, path, epoch)
    if stored is not None:
        # A NULL store is a place too.
        same_place = " AND ".join(f"s.{c} <=> n.{c}" for c in PLACE)
        concerned = stored.alias("s").join(new.select(*PLACE).distinct().alias("n"), F.expr(same_place), "left_semi")
        new = new.unionByName(valid_visits(concerned).withColumn("is_new", F.lit(False)))
    write_epoch(joined_visits(new).where("is_new").select(*COLUMNS), epoch, path)


def read_visits(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row for each visit, with its first and last sale, their number and revenue."""
    visits = valid_visits(spark.read.parquet(f"{work_dir}/visits"))
    return visits.select(*PLACE, "visit_start", "visit_end", "purchases", F.col("revenue_exact").cast("double").alias("revenue"))
