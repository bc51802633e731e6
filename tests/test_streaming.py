"""The streaming ledger survives a restart and equals the batch ledger."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aislekit.plans import feeds, silver
from aislekit.sources.tables import read_table
from aislekit.streaming import sales_stream


@pytest.mark.parametrize("files", [1, 4, 9])
def test_deliveries_of_any_number_of_files_are_taken_whole(spark, data_root, files):
    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "sales_feed").filter("batch_label <= '2024-02-05'").repartition(files)
    work = tempfile.mkdtemp(prefix="aislekit-stream-", dir="/tmp")
    sales_stream.run_to_end(spark, feed, work)
    streamed = sales_stream.read_ledger(spark, work)
    batch = silver.sales_ledger(feeds.clean_sales_feed(feed)).select(*streamed.columns)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_restart_neither_loses_nor_duplicates(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    feed = read_table(spark, tables, "sales_feed")
    work = tempfile.mkdtemp(prefix="aislekit-stream-", dir="/tmp")
    labels = sorted(r[0] for r in feed.select("batch_label").distinct().collect())
    half = labels[: len(labels) // 2]
    source = f"{work}/arrivals"
    sales_stream.stage_deliveries(feed.filter(F.col("batch_label").isin(half)), source)
    sales_stream.start_sales_stream(spark, source, feed.schema, work).awaitTermination()
    sales_stream.stage_deliveries(feed.filter(~F.col("batch_label").isin(half)), source)
    sales_stream.start_sales_stream(spark, source, feed.schema, work).awaitTermination()

    streamed = sales_stream.read_ledger(spark, work)
    batch = silver.sales_ledger(feeds.clean_sales_feed(feed)).drop("sales_sk")
    assert streamed.count() == streamed.select("transaction_id").distinct().count()
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.select(*streamed.columns).collect()), key=str)

    hourly = {(r[0], r[1]): (r[3], round(r[4], 6)) for r in sales_stream.read_hourly(spark, work).collect()}
    w = F.window("transaction_date", "1 hour")
    expect = batch.filter(F.col("transaction_date").isNotNull()).groupBy("store_location", w.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_sales").alias("s"))
    expected = {(r[0], r[1].start): (r[2], round(r[3], 6)) for r in expect.collect()}
    assert hourly == expected
