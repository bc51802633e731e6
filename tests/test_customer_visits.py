"""Streamed visits equal visits worked out sale by sale, whatever the order of arrival."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from aislekit.sources.tables import read_table
from aislekit.streaming import customer_visits, sales_stream


def expected_visits(sales) -> dict[tuple, tuple]:
    places, visits = defaultdict(list), {}
    for r in sales:
        if r.customer_id is not None and r.transaction_date is not None:
            places[r.customer_id, r.store_location].append((r.transaction_date, r.total_sales or 0.0))
    for place, own in places.items():
        begin = last = None
        for time, amount in sorted(own):
            if last is None or time - last >= dt.timedelta(hours=4):
                begin, count, total = time, 0, 0.0
            last, count, total = time, count + 1, total + amount
            visits[(*place, begin)] = (last, count, round(total, 4))
    return visits


def found_visits(spark, work) -> dict[tuple, tuple]:
    rows = customer_visits.read_visits(spark, work).collect()
    found = {(r.customer_id, r.store_location, r.visit_start): (r.visit_end, r.purchases, round(r.revenue or 0.0, 4)) for r in rows}
    assert len(found) == len(rows)
    return found


def test_stream_equals_the_finished_ledger_also_after_a_restart(spark, data_root, tmp_path):
    feed = read_table(spark, os.path.join(data_root, "sf0.01"), "sales_feed").filter("batch_label <= '2024-04-05'")
    work, source = str(tmp_path), str(tmp_path / "arrivals")
    for part in ("batch_label <= '2024-02-05'", "batch_label > '2024-02-05'"):
        sales_stream.stage_deliveries(feed.filter(part), source)
        sales_stream.start_sales_stream(spark, source, feed.schema, work, customer_visits.take_delivery).awaitTermination()
    expected = expected_visits(sales_stream.read_ledger(spark, work).collect())
    assert max(v[1] for v in expected.values()) > 1
    assert found_visits(spark, work) == expected


def test_late_sales_start_extend_and_join_visits(spark, tmp_path):
    # Made-up sales by delivery: hours after midnight.  The last ones join two visits, repeat a time, and add a visit before all others.
    deliveries = [[10, 13, 17], [24, 30], [20.5, 21, 10], [2, 17], [27]]
    work, number = str(tmp_path), 0
    template = {"customer_id": "7", "store_location": "Town", "total_sales": "1.25"}
    for epoch, hours in enumerate(deliveries):
        rows = []
        for h in hours:
            number += 1
            rows.append((f"T{number}", str(dt.datetime(2024, 1, 1) + dt.timedelta(hours=h))))
        batch = spark.createDataFrame(rows, "transaction_id string, transaction_date string")
        wanted = [c for c in [*sales_stream.LEDGER_COLUMNS, "load_type", "source_file"] if c not in batch.columns]
        batch = batch.select("*", *(F.lit(template.get(c, "1")).alias(c) for c in wanted)).withColumn("batch_label", F.lit(f"2024-01-0{epoch + 1}"))
        # A repeated epoch, as after a stop, changes nothing.
        for _ in range(2):
            customer_visits.take_delivery(batch, epoch, work)
        found = found_visits(spark, work)
        assert found == expected_visits(sales_stream.read_ledger(spark, work).collect())
        assert sum(v[1] for v in found.values()) == number
