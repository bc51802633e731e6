"""CSV sources over small made-up files."""

from __future__ import annotations

import os
import tempfile

import pytest

from aislekit.sources import csv_files
from aislekit.sources.feeds import NoMatchingFiles


def _write(path: str, text: str, encoding: str = "utf-8") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)


@pytest.fixture(scope="module")
def root():
    base = tempfile.mkdtemp(prefix="aislekit-csv-", dir="/tmp")
    # Made-up feed files.
    _write(f"{base}/landing/sales/historical/a.csv", 'transaction_id,total_sales,note\n1,2.50,"say ""hi"""\n2,,x\n')
    _write(f"{base}/landing/sales/incremental/2024-01-05/b.csv", "total_sales,transaction_id\n3.00,3\n")
    _write(f"{base}/landing/sales/audit/sales_audit.csv", "table_name,row_count\nsales,3\n")
    _write(f"{base}/landing/customer/historical/c.csv", "customer_id,age\n7,34.0\n")
    _write(f"{base}/latin/names.csv", "name,city\nJosé,Málaga\n", encoding="iso-8859-1")
    return base


def test_contract_columns_bind_by_name(spark, root):
    df = csv_files.ingest_files(spark, f"{root}/landing", "sales", ["transaction_id", "total_sales", "promotion_id"])
    rows = sorted((r["transaction_id"], r["total_sales"], r["promotion_id"], r["source_file"].split("/")[-1]) for r in df.collect())
    assert rows == [("1", "2.50", None, "a.csv"), ("2", None, None, "a.csv"), ("3", "3.00", None, "b.csv")]
    assert {r["source_file"] for r in df.collect()} == {"sales/historical/a.csv", "sales/incremental/2024-01-05/b.csv"}


def test_load_type_and_missing_entity(spark, root):
    df = csv_files.ingest_files(spark, f"{root}/landing", "sales", ["transaction_id"], load_type="incremental")
    assert [r[0] for r in df.select("transaction_id").collect()] == ["3"]
    with pytest.raises(NoMatchingFiles):
        csv_files.ingest_files(spark, f"{root}/landing", "product", ["product_id"])


def test_inferred_typed_and_partial(spark, root):
    path = f"{root}/landing/sales/historical/a.csv"
    inferred = csv_files.csv_scan_inferred(spark, path)
    assert dict(inferred.dtypes)["total_sales"] == "double"
    assert inferred.filter("transaction_id = 1").first()["note"] == 'say "hi"'
    typed = csv_files.csv_scan_typed(spark, path, "transaction_id string, total_sales decimal(10,2), note string")
    assert dict(typed.dtypes)["total_sales"] == "decimal(10,2)"
    partial = csv_files.csv_scan_partial(spark, path, {"transaction_id": "string"})
    assert dict(partial.dtypes) == {"transaction_id": "string", "total_sales": "double", "note": "string"}


def test_latin1(spark, root):
    assert csv_files.csv_scan_encoded(spark, f"{root}/latin/names.csv").first()["city"] == "Málaga"


def test_file_metadata_and_manifest(spark, root):
    meta = csv_files.file_metadata(spark, f"{root}/landing")
    assert meta.count() == 4 and set(meta.columns) == {"path", "length", "modificationTime"}
    manifest = csv_files.read_manifest_csv(spark, f"{root}/landing/sales/audit/sales_audit.csv")
    assert manifest.first()["row_count"] == "3"
    with pytest.raises(ValueError):
        csv_files.read_manifest_csv(spark, f"{root}/landing/customer/historical/c.csv")


def test_several_tasks_read_a_large_file(spark, tmp_path):
    """Unless its values hold line breaks; either way, the text is unchanged."""
    # Made-up values.
    values = [f' {k}, ""quoted""' for k in range(4000)]
    texts = {"plain": values, "broken": [*values, "two\nlines", 'end""\n""'], "returns": [*values, "two\rlines"]}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        for name, own in texts.items():
            _write(f"{tmp_path}/{name}/sales/a.csv", "id,note\n" + "".join(f'{k},"{v}"\n' for k, v in enumerate(own)))
            df = csv_files.ingest_files(spark, f"{tmp_path}/{name}", "sales", ["id", "note"])
            assert {int(r["id"]): r["note"] for r in df.collect()} == {k: v.replace('""', '"') for k, v in enumerate(own)}
            assert (df.rdd.getNumPartitions() > 1) == (name == "plain")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
