"""Orders go to JSON documents and back unchanged; damaged documents are set aside."""

from __future__ import annotations

import os

from aislekit.plans.order_documents import ORDER_COLUMNS, order_documents, order_documents_job, write_documents
from aislekit.sources.tables import read_table

ORDERS = "order_id string, customer_id string, order_date string, status string, region_code string"
ITEMS = "item_id string, order_id string, product_id string, quantity int, unit_price double, discount_percent double"


def test_values_come_back_as_they_were(spark, tmp_path):
    # Made-up orders with odd text and numbers.
    orders = [("O1", None, "", '  "quoted" \\ text ', "line\r\nbreak \t"), ("O2", "", "Grüße 漢字 😀", "\x00\x1f", None)]
    items = [("I2", "O1", "P1", -3, 0.1 + 0.2, None), ("I10", "O1", None, 2147483647, 1e-300, 110.0), ("I10", "O1", None, 2147483647, 1e-300, 110.0),
             ("I3", "missing", "P1", 1, 1.0, 0.0)]
    write_documents(order_documents(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(items, ITEMS)), str(tmp_path / "documents"))
    found = {r.order_id: r for r in order_documents_job(spark, str(tmp_path / "documents"), str(tmp_path / "out")).collect()}
    assert sorted(tuple(r)[:5] for r in found.values()) == orders
    assert [tuple(x) for x in found["O1"].lines] == [(i, p, q, u, d) for i, _, p, q, u, d in (items[1], items[2], items[0])]
    assert found["O2"].lines == []
    assert spark.read.text(str(tmp_path / "out" / "set_aside")).count() == 0


def test_damaged_documents_are_set_aside_unchanged(spark, tmp_path):
    # Deliberately corrupted documents.
    sound = '{"order_id":"O1","lines":[]}'
    damaged = ['{"order_id":"O2","lines":[]', '{"order_id":"O3","lines":[{"item_id":"I1"}', "", "null", "[]", '{"order_id":"O4"} {"order_id":"O5"}', '{"order_id":"O6"}x',
               '{"order_id":"O7","lines":[{"quantity":"many"}]}']
    spark.createDataFrame([(t,) for t in [sound, *damaged]], "document string").write.text(str(tmp_path / "documents"))
    found = order_documents_job(spark, str(tmp_path / "documents"), str(tmp_path / "out"))
    assert [r.order_id for r in found.collect()] == ["O1"]
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "out" / "set_aside")).collect()) == sorted(damaged)


def test_all_shop_orders(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    orders, items = (read_table(spark, tables, n) for n in ("shop_orders", "shop_order_items"))
    write_documents(order_documents(orders, items), str(tmp_path / "documents"))
    found = order_documents_job(spark, str(tmp_path / "documents"), str(tmp_path / "out"))
    assert found.select(*ORDER_COLUMNS).exceptAll(orders.select(*ORDER_COLUMNS)).isEmpty() and found.count() == orders.count()
    lines = found.selectExpr("order_id", "inline(lines)").select(*items.columns)
    known = items.join(orders, "order_id", "left_semi").select(*items.columns)
    assert lines.exceptAll(known).isEmpty() and known.exceptAll(lines).isEmpty()
