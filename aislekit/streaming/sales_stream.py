"""Streaming sales ledger and hourly store sales.

Sales rows arrive as files (one delivery batch after another).  Each
micro-batch is cleaned like a delivered batch, reduced to one row per
transaction (the earliest delivery batch wins), and only transactions not
yet in the ledger are appended.  Late rows, whose event time is long before
their arrival, are never dropped: deduplication is against the stored
ledger, not against a watermark.

Exactly once: micro-batch ``n`` writes only into partition ``epoch=n`` of
the ledger (dynamic partition overwrite) and reads the ledger of epochs
before ``n``.  If the query stops after writing but before committing the
epoch, the restarted query replays epoch ``n`` and overwrites the same
partition, so nothing is lost or duplicated.

The hourly table is kept the same way: each epoch writes a full snapshot
(one row per store and hour window) built from the previous epoch's
snapshot plus the new ledger rows; its size is bounded by stores x hours.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aislekit.plans import contracts as c
from aislekit.plans.feeds import clean_sales_feed
from aislekit.sources.storage import exists

# One row for each delivery whose files are complete.
ARRIVAL = "path string"
LEDGER_COLUMNS = [c.SALES_KEY, *c.SALES_OTHER_COLUMNS, "batch_label"]
# Fixed type of the stored hourly revenue, so every epoch's files agree.
REVENUE_TYPE = "decimal(38,6)"
HOURLY_COLUMNS = ["store_location", "window_start", "window_end", "transactions", "revenue"]


def stage_deliveries(feed: DataFrame, source_dir: str) -> list[str]:
    """Write a delivered feed table into ``source_dir``: each delivery batch into
    a folder of its own, and then its path into ``arrived``, in ascending batch
    order.  A stream over ``arrived`` sees whole deliveries, however many files
    they have.  The feed is read once for all batches.  Returns the labels written."""
    spark = feed.sparkSession
    dated = feed.where("batch_label is not null")
    labels = sorted(str(r[0]) for r in dated.select("batch_label").distinct().collect())
    if not labels:
        return labels
    folder = f"{source_dir}/deliveries/{uuid.uuid4().hex[:12]}"
    number = F.array_position(F.array(*map(F.lit, labels)), F.col("batch_label"))
    dated.withColumn("delivery", number).write.partitionBy("delivery").parquet(folder)
    for k in range(len(labels)):
        spark.createDataFrame([(f"{folder}/delivery={k + 1}",)], ARRIVAL).coalesce(1).write.mode("append").parquet(f"{source_dir}/arrived")
    return labels


def stored_before(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    """The rows that epochs before ``epoch`` wrote, or None if there are none yet."""
    if not exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("epoch") < epoch)


def write_epoch(rows: DataFrame, epoch: int, path: str) -> None:
    """Write what ``epoch`` adds to a table; a repeated epoch replaces its own rows only."""
    (rows.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def _hourly(rows: DataFrame) -> DataFrame:
    dated = rows.filter(F.col("transaction_date").isNotNull())
    start = F.date_trunc("hour", "transaction_date")
    return dated.groupBy("store_location", F.struct(start.alias("start"), (start + F.expr("INTERVAL 1 HOUR")).alias("end")).alias("w")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(F.col("total_sales").try_cast("decimal(24,6)")).alias("_rev")
    ).select("store_location", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "transactions", "_rev")


def append_to_ledger(batch: DataFrame, epoch: int, work_dir: str) -> DataFrame:
    """Append the batch's new transactions to the ledger and return them as stored."""
    spark = batch.sparkSession
    ledger_path = f"{work_dir}/ledger"
    cleaned = clean_sales_feed(batch)
    first = F.min_by(F.struct(*[F.col(x) for x in LEDGER_COLUMNS if x != c.SALES_KEY]), F.col("batch_label"))
    firsts = cleaned.groupBy(c.SALES_KEY).agg(first.alias("_r")).select(
        c.SALES_KEY, *[F.col(f"_r.{x}").alias(x) for x in LEDGER_COLUMNS if x != c.SALES_KEY]
    )
    stored = stored_before(spark, ledger_path, epoch)
    fresh = firsts if stored is None else firsts.join(stored.select(c.SALES_KEY), c.SALES_KEY, "left_anti")
    write_epoch(fresh, epoch, ledger_path)
    return spark.read.parquet(ledger_path).filter(F.col("epoch") == epoch)


def process_micro_batch(batch: DataFrame, epoch: int, work_dir: str) -> None:
    """Append the batch's new transactions to the ledger and refresh the hourly table."""
    hourly_path = f"{work_dir}/hourly"
    added = append_to_ledger(batch, epoch, work_dir)

    update = _hourly(added)
    previous = stored_before(batch.sparkSession, hourly_path, epoch)
    if previous is not None:
        last = previous.agg(F.max("epoch")).first()[0]
        prior = previous.filter(F.col("epoch") == last).select(
            "store_location", "window_start", "window_end", "transactions", F.col("revenue_exact").alias("_rev")
        )
        update = prior.unionByName(update).groupBy("store_location", "window_start", "window_end").agg(
            F.sum("transactions").alias("transactions"), F.sum("_rev").alias("_rev")
        )
    write_epoch(update.select("store_location", "window_start", "window_end", "transactions",
                              F.col("_rev").cast(REVENUE_TYPE).alias("revenue_exact")), epoch, hourly_path)


def start_sales_stream(
    spark: SparkSession, source_dir: str, schema: StructType, work_dir: str,
    take: Callable[[DataFrame, int, str], None] = process_micro_batch,
) -> StreamingQuery:
    """Process every delivery that arrived in ``source_dir``, one at a time in
    order of arrival, and stop.  ``take`` gets each delivery, its epoch and ``work_dir``; progress is checkpointed under ``work_dir/_checkpoint`` so a later
    start continues where the last one ended."""
    def process(arrived: DataFrame, epoch: int) -> None:
        paths = [r["path"] for r in arrived.collect()]
        if paths:
            take(arrived.sparkSession.read.schema(schema).parquet(*paths), epoch, work_dir)

    # The path of a delivery is a file of its own, so a micro-batch is one delivery.
    stream = spark.readStream.schema(ARRIVAL).option("maxFilesPerTrigger", 1).parquet(f"{source_dir}/arrived")
    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_ledger(spark: SparkSession, work_dir: str) -> DataFrame:
    """The streamed ledger: one row per transaction."""
    return spark.read.parquet(f"{work_dir}/ledger").select(*LEDGER_COLUMNS)


def read_hourly(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest hourly snapshot: one row per store and hour window."""
    hourly = spark.read.parquet(f"{work_dir}/hourly")
    latest = hourly.agg(F.max("epoch")).scalar()
    return hourly.filter(F.col("epoch") == latest).select(
        "store_location", "window_start", "window_end", "transactions",
        F.col("revenue_exact").cast("double").alias("revenue"),
    )


def run_to_end(spark: SparkSession, feed: DataFrame, work_dir: str, take: Callable[[DataFrame, int, str], None] = process_micro_batch) -> None:
    """Stage a delivered feed and stream it through to the end."""
    source = f"{work_dir}/arrivals"
    stage_deliveries(feed, source)
    query = start_sales_stream(spark, source, feed.schema, work_dir, take)
    query.awaitTermination()
