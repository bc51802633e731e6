"""A whole warehouse run over small made-up feeds whose manifest agrees with
the deliveries: every gate passes, and a rerun changes no stored table."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from aislekit.plans import contracts as c
from aislekit.plans import warehouse_jobs as jobs

HIST, INC = "2023-12-31", "2024-01-05"


def _file(entity, load_type, label):
    folder = f"{load_type}/{label}" if load_type == "incremental" else load_type
    return f"landing/{entity}/{folder}/{entity}_{load_type}_000.csv"


def _customers():
    base = ["34", "Female", "High", "Yes", "3", "No", "Single", "0", "Master's", "Employed", "01234", "Ash", "Coraline"]
    rows = []
    for i in range(1, 6):
        rows.append((str(i), *base, None, None, "historical", HIST, _file("customer", "historical", HIST)))
    moved = list(base)
    moved[12] = "Bexford"
    rows.append(("2", *moved, "2", "2024-01-02", "incremental", INC, _file("customer", "incremental", INC)))
    rows.append(("6", *base, "1", None, "incremental", INC, _file("customer", "incremental", INC)))
    return rows


def _products():
    attrs = ["Lamp", "Halo", "Home", "4.5", "10", "5", "0.05", "M", "1.5", "White", "Steel", "2021-01-01",
             "2025-01-01", "365", "12.50"]
    rows = [(str(i), *attrs, "2023-06-01", "historical", HIST, _file("product", "historical", HIST)) for i in (1, 2)]
    rows.append(("3", *attrs, "2024-01-01", "incremental", INC, _file("product", "incremental", INC)))
    return rows


def _sales():
    rows = []
    for i in range(1, 9):
        label, load = (HIST, "historical") if i <= 5 else (INC, "incremental")
        day = f"2023-12-{10 + i}" if i <= 5 else f"2024-01-0{i - 5}"
        rows.append((str(i), f"{day} 10:00:00", str(1 + i % 6), str(1 + i % 3), "2", "5.00", "0.50", "Cash",
                     "Mall" if i % 2 else "Outlet", "10", "Monday", "50", "12", "9.50", "0" if i % 2 else "7",
                     "None" if i % 2 else "BOGO", "No", "Winter", "False", load, label, _file("sales", load, label)))
    return rows


def _frames(spark):
    def schema(cols):
        return ", ".join(f"{x} string" for x in cols)

    feeds = {
        "customer": spark.createDataFrame(_customers(), schema([*c.SOURCE_COLUMNS["customer"], *c.BATCH_COLUMNS])),
        "product": spark.createDataFrame(_products(), schema([*c.SOURCE_COLUMNS["product"], *c.BATCH_COLUMNS])),
        "sales": spark.createDataFrame(_sales(), schema([*c.SOURCE_COLUMNS["sales"], *c.BATCH_COLUMNS])),
    }
    counts = []
    for df in feeds.values():
        counts += [(r[0], r[0].split("/")[-1][:-8], str(r[1])) for r in df.groupBy("source_file").count().collect()]
    manifest = spark.createDataFrame(counts, "source_file string, table_name string, row_count string").withColumn(
        "announced_at", F.current_timestamp())
    return manifest, feeds


def _snapshot(spark, root):
    out = {}
    for name in ["dim_customer", "dim_product", "dim_promotion", "dim_date", "fact_sales", "kpi_net_margin_by_store",
                 "kpi_churn_heatmap"]:
        out[name] = sorted(map(tuple, spark.read.parquet(f"{root}/gold/{name}").collect()), key=str)
    out["ledger"] = sorted(map(tuple, spark.read.parquet(f"{root}/silver/sales_ledger").collect()), key=str)
    out["bronze"] = spark.read.parquet(f"{root}/bronze/sales").count()
    return out


def test_full_run_and_rerun(spark):
    manifest, feeds = _frames(spark)
    root = tempfile.mkdtemp(prefix="aislekit-wh-", dir="/tmp")
    audit = jobs.warehouse_job(manifest, feeds, root)
    assert {r["status"] for r in audit.collect()} == {"PASS"}
    first = _snapshot(spark, root)
    fact = spark.read.parquet(f"{root}/gold/fact_sales")
    assert fact.count() == 8 and fact.filter("customer_sk IS NULL OR product_sk IS NULL").count() == 0
    history = spark.read.parquet(f"{root}/gold/dim_customer").filter("customer_id = '2'")
    assert history.count() == 2 and history.filter("is_current").first()["customer_state"] == "Bexford"
    jobs.warehouse_job(manifest, feeds, root)
    assert _snapshot(spark, root) == first


def test_later_late_and_repeated_deliveries_equal_a_clean_run(spark):
    late, last = "2024-02-05", "2024-03-05"
    manifest, first = _frames(spark)
    # Made-up deliveries: new rows, a changed customer and product, and a transaction sent before.
    def delivery(label):
        file = lambda entity: _file(entity, "incremental", label)
        day = label[:8] + "01"
        customer = [*_customers()[0][1:12], f"Town{label[5:7]}"]
        rows = {
            "customer": [("3", *customer, "Coraline", "2", day, "incremental", label, file("customer")), (label[5:7], *customer, "Coraline", "1", None, "incremental", label, file("customer"))],
            "product": [("1", f"Lamp{label[5:7]}", *_products()[0][2:16], day, "incremental", label, file("product")), (label[5:7], *_products()[0][1:16], day, "incremental", label, file("product"))],
            "sales": [(i, f"{day} 09:00:00", *_sales()[0][2:19], "incremental", label, file("sales")) for i in (f"1{label[5:7]}", "900")],
        }
        return {e: spark.createDataFrame(r, first[e].schema) for e, r in rows.items()}

    def together(*parts):
        out = {e: parts[0][e] for e in parts[0]}
        for part in parts[1:]:
            out = {e: df.unionByName(part[e]) for e, df in out.items()}
        return out

    def run(feeds, root):
        counts = [(r[0], r[0].split("/")[-1][:-8], str(r[1])) for df in feeds.values() for r in df.groupBy("source_file").count().collect()]
        declared = spark.createDataFrame(counts, "source_file string, table_name string, row_count string").withColumn("announced_at", F.current_timestamp())
        jobs.warehouse_job(declared, feeds, root)
        return _snapshot(spark, root)

    grown, clean = (tempfile.mkdtemp(prefix="aislekit-wh-", dir="/tmp") for _ in range(2))
    run(first, grown)
    run(together(first, delivery(last)), grown)
    everything = together(first, delivery(last), delivery(late))
    result = run(everything, grown)
    assert run(everything, grown) == result
    assert len(result["ledger"]) == 11
    assert result == run(everything, clean)
