"""Latin-1 extracts with declared types.  The rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from aislekit.plans.extract_import import EXTRACT_TYPES, extract_import_job, import_extract


def line(**values: str) -> str:
    row = dict.fromkeys(EXTRACT_TYPES, "") | {"row_id": "1", "order_ref": "o", "order_date": "1/2/2024", "quantity": "3"} | values
    return ",".join('"' + row[c].replace('"', '""') + '"' for c in EXTRACT_TYPES)


def deliver(*files: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="extract-", dir="/tmp")
    for k, lines in enumerate(files):
        with open(os.path.join(folder, f"part-{k}.csv"), "w", encoding="latin-1", newline="") as out:
            out.write("\n".join([",".join(EXTRACT_TYPES), *lines]) + "\n")
    return folder


def test_values_get_their_types_and_misfits_are_set_aside(spark):
    good = [
        line(row_id="1", customer_name=' José "Pepe"\nRuiz ', order_date=" 12/31/2023 ", ship_date="1/5/2024", sales="10.00005", discount="0.125", profit="-0.00005", quantity="4.0"),
        line(row_id="2", quantity=" ", sales="", order_date=""),
    ]
    bad = [line(row_id="3", quantity="n/a"), line(row_id="4", quantity="4.5"), line(row_id="5", order_date="31/12/2023"), line(row_id="6", order_date="2/30/2024"), line(row_id="7", sales="12345678.0"), line(row_id="x")]
    folder, out = deliver(good[:1] + bad[:3], good[1:] + bad[3:]), tempfile.mkdtemp(prefix="extract-out-", dir="/tmp")
    rows = {r.row_id: r for r in extract_import_job(spark, folder, out).collect()}
    assert rows.keys() == {1, 2}
    first = rows[1]
    assert (first.customer_name, first.order_date, first.ship_date) == (' José "Pepe"\nRuiz ', dt.date(2023, 12, 31), dt.date(2024, 1, 5))
    assert (first.sales, first.discount, first.profit, first.quantity) == (Decimal("10.0001"), Decimal("0.13"), Decimal("-0.0001"), 4)
    assert first.segment is None and (rows[2].quantity, rows[2].sales, rows[2].order_date) == (None, None, None)
    aside = {r.row_id: r for r in spark.read.parquet(f"{out}/set_aside").collect()}
    assert {k: r.misfits for k, r in aside.items()} == {"3": ["quantity"], "4": ["quantity"], "5": ["order_date"], "6": ["order_date"], "7": ["sales"], "x": ["row_id"]}
    assert aside["3"].quantity == "n/a"
    types = {r.column_name: (r.declared, r.inferred) for r in spark.read.parquet(f"{out}/column_types").collect()}
    assert types["quantity"] == ("int", "string") and types["order_ref"][0] == "string"


def test_number_and_order_of_files_do_not_matter(spark):
    lines = [line(row_id=str(k), quantity=str(k) if k % 5 else "none") for k in range(40)]
    one, several = deliver(lines), deliver(lines[25:], lines[:10], lines[10:25])
    for left, right in zip(import_extract(spark, one), import_extract(spark, several)):
        assert sorted(map(str, left.collect())) == sorted(map(str, right.collect()))
