"""Slowly changing dimensions and the ledger against plain-Python models.

All customers, cities and tiers below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from aislekit.functions import fingerprint
from aislekit.operators import scd
from aislekit.plans.star import scd2_invariants

ATTRS = ["city", "tier"]
D = dt.date


def _fp(city, tier):
    return hashlib.sha256(f"{city if city is not None else '<NULL>'}||{tier if tier is not None else '<NULL>'}".encode()).hexdigest()


def _id_order(cid: str):
    return (0, int(cid), cid) if cid.isdigit() else (1, 0, cid)


def model_merge(dim: list[dict], batch: list[dict], batch_date: dt.date) -> list[dict]:
    """The type-2 rules written as a sequential walk."""
    best: dict = {}
    for r in batch:
        start = r["effective_start_date"] or batch_date
        rank = (-1 if r["version"] is None else r["version"], _fp(r["city"], r["tier"]))
        k = (r["customer_id"], start)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (r["city"], r["tier"]))
    current = {r["customer_id"]: r for r in dim if r["is_current"]}
    out = [dict(r) for r in dim]
    fresh = []
    for cid in sorted({k[0] for k in best}, key=_id_order):
        rows = sorted((s, a) for (c, s), (_, a) in best.items() if c == cid)
        cur = current.get(cid)
        last = None
        if cur is not None:
            rows = [x for x in rows if x[0] > cur["effective_start_date"]]
            last = (cur["city"], cur["tier"])
        kept = []
        for s, a in rows:
            if a != last:
                kept.append((s, a))
                last = a
        if kept and cur is not None:
            for r in out:
                if r["customer_sk"] == cur["customer_sk"]:
                    r["effective_end_date"] = kept[0][0] - dt.timedelta(days=1)
                    r["is_current"] = False
        for i, (s, a) in enumerate(kept):
            nxt = kept[i + 1][0] if i + 1 < len(kept) else None
            fresh.append({"customer_id": cid, "city": a[0], "tier": a[1], "effective_start_date": s,
                          "effective_end_date": nxt - dt.timedelta(days=1) if nxt else None, "is_current": nxt is None})
    top = max([r["customer_sk"] for r in dim] or [0])
    for i, r in enumerate(fresh):
        r["customer_sk"] = top + i + 1
    return out + fresh


DIM_SCHEMA = ("customer_sk long, customer_id string, city string, tier string, effective_start_date date, "
              "effective_end_date date, is_current boolean")
BATCH_SCHEMA = "customer_id string, city string, tier string, version int, effective_start_date date"

STORED = [
    {"customer_sk": 1, "customer_id": "1", "city": "Ashby", "tier": "gold", "effective_start_date": D(1900, 1, 1),
     "effective_end_date": None, "is_current": True},
    {"customer_sk": 2, "customer_id": "2", "city": "Brill", "tier": "silver", "effective_start_date": D(1900, 1, 1),
     "effective_end_date": D(2023, 12, 31), "is_current": False},
    {"customer_sk": 3, "customer_id": "2", "city": "Brill", "tier": "gold", "effective_start_date": D(2024, 1, 1),
     "effective_end_date": None, "is_current": True},
    {"customer_sk": 4, "customer_id": "9", "city": "Cray", "tier": None, "effective_start_date": D(1900, 1, 1),
     "effective_end_date": None, "is_current": True},
    {"customer_sk": 5, "customer_id": "30", "city": "Dunmore", "tier": "bronze", "effective_start_date": D(1900, 1, 1),
     "effective_end_date": None, "is_current": True},
]

BATCH = [
    # unchanged: dropped
    {"customer_id": "1", "city": "Ashby", "tier": "gold", "version": None, "effective_start_date": None},
    # back-dated before the stored current start: dropped
    {"customer_id": "2", "city": "Elm", "tier": "gold", "version": 1, "effective_start_date": D(2023, 6, 1)},
    # A -> B -> A within the batch, plus two versions on one day (highest wins)
    {"customer_id": "9", "city": "Cray", "tier": "gold", "version": 1, "effective_start_date": D(2024, 2, 1)},
    {"customer_id": "9", "city": "Fenn", "tier": "gold", "version": 2, "effective_start_date": D(2024, 2, 1)},
    {"customer_id": "9", "city": "Fenn", "tier": "gold", "version": 3, "effective_start_date": D(2024, 2, 10)},
    {"customer_id": "9", "city": "Cray", "tier": None, "version": 4, "effective_start_date": D(2024, 3, 1)},
    # NULL version is the lowest; equal versions: greatest fingerprint wins
    {"customer_id": "30", "city": "Gale", "tier": "gold", "version": None, "effective_start_date": D(2024, 2, 5)},
    {"customer_id": "30", "city": "Hove", "tier": "gold", "version": 0, "effective_start_date": D(2024, 2, 5)},
    {"customer_id": "30", "city": "Iver", "tier": "gold", "version": 0, "effective_start_date": D(2024, 2, 5)},
    # new customers, numeric order before text ids; "10" after "9"
    {"customer_id": "10", "city": "Jarrow", "tier": "silver", "version": None, "effective_start_date": None},
    {"customer_id": "x7", "city": "Kew", "tier": None, "version": None, "effective_start_date": D(2024, 1, 20)},
    {"customer_id": "4", "city": "Lea", "tier": "gold", "version": 1, "effective_start_date": D(2024, 1, 2)},
    {"customer_id": "4", "city": "Lea", "tier": "gold", "version": 2, "effective_start_date": D(2024, 1, 3)},
]


def _batch_df(spark, rows):
    df = spark.createDataFrame([tuple(r[c] for c in ["customer_id", *ATTRS, "version", "effective_start_date"])
                                for r in rows], BATCH_SCHEMA)
    return df.withColumn("_fp", fingerprint(ATTRS))


def _dim_df(spark, rows):
    cols = ["customer_sk", "customer_id", *ATTRS, "effective_start_date", "effective_end_date", "is_current"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], DIM_SCHEMA)


def _rows(df):
    cols = ["customer_sk", "customer_id", *ATTRS, "effective_start_date", "effective_end_date", "is_current"]
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _model_rows(rows):
    cols = ["customer_sk", "customer_id", *ATTRS, "effective_start_date", "effective_end_date", "is_current"]
    return sorted(tuple(r[c] for c in cols) for r in rows)


def _merge(spark, dim_rows, batch_rows, day):
    return scd.scd2_merge(_dim_df(spark, dim_rows), _batch_df(spark, batch_rows), "customer_id", ATTRS,
                          "customer_sk", "_fp", day)


def test_merge_matches_model(spark):
    got = _merge(spark, STORED, BATCH, D(2024, 1, 5))
    assert _rows(got) == _model_rows(model_merge(STORED, BATCH, D(2024, 1, 5)))


def test_merge_twice_changes_nothing(spark):
    once = _merge(spark, STORED, BATCH, D(2024, 1, 5))
    twice = scd.scd2_merge(once, _batch_df(spark, BATCH), "customer_id", ATTRS, "customer_sk", "_fp", D(2024, 1, 5))
    assert _rows(twice) == _rows(once)


def test_merged_history_keeps_type2_rules(spark):
    merged = _merge(spark, STORED, BATCH, D(2024, 1, 5))
    assert scd2_invariants(merged).count() == 0
    keys = sorted(r[0] for r in merged.select("customer_sk").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_invariant_check_finds_breaks(spark):
    broken = STORED + [
        {"customer_sk": 6, "customer_id": "1", "city": "Mull", "tier": "gold", "effective_start_date": D(2024, 1, 1),
         "effective_end_date": None, "is_current": True},
        {"customer_sk": 7, "customer_id": "30", "city": "Dunmore", "tier": "x", "effective_start_date": D(2020, 1, 1),
         "effective_end_date": D(2020, 1, 1), "is_current": False},
        {"customer_sk": None, "customer_id": "9", "city": "Cray", "tier": None, "effective_start_date": D(1800, 1, 1),
         "effective_end_date": D(1850, 1, 1), "is_current": False},
        {"customer_sk": 8, "customer_id": "55", "city": "Nye", "tier": None, "effective_start_date": D(2020, 1, 1),
         "effective_end_date": D(2021, 1, 1), "is_current": False},
    ]
    found = {r["customer_id"]: (r["current_rows"], r["overlaps"], r["null_keys"])
             for r in scd2_invariants(_dim_df(spark, broken)).collect()}
    # customer 1: two open current versions overlap; 30: a version inside the open one;
    # 9: a version without a key; 55: no current version.
    assert found == {"1": (2, 1, 0), "30": (1, 1, 0), "9": (1, 0, 1), "55": (0, 0, 0)}


def test_scd1_table_equals_batch_by_batch_upserts(spark):
    rows = [
        ("2", "a", 1.0, "b1"), ("10", "b", 2.0, "b1"), ("x", "c", None, "b1"),
        ("2", "a2", None, "b2"), ("3", "d", 4.0, "b2"), ("10", "b", 2.0, "b3"), ("1", "e", 5.0, "b3"),
    ]
    df = spark.createDataFrame(rows, "pid string, name string, price double, batch_label string")
    one_pass = scd.scd1_table(df, "pid", ["name", "price"], "sk")
    table = None
    for label in ["b1", "b2", "b3"]:
        table = scd.scd1_upsert(table, df.filter(F.col("batch_label") == label), "pid", ["name", "price"], "sk")
        table = spark.createDataFrame(table.collect(), table.schema)
    assert sorted(one_pass.collect()) == sorted(table.collect())


def test_ledger_table_equals_batch_by_batch_appends(spark):
    rows = [
        ("5", 1, "b1"), ("12", 2, "b1"), ("5", 9, "b2"), ("7", 3, "b2"), ("x1", 4, "b2"), ("12", 8, "b3"), ("6", 5, "b3"),
    ]
    df = spark.createDataFrame(rows, "tid string, qty int, batch_label string")
    one_pass = scd.ledger_table(df, "tid", ["qty", "batch_label"], "sk")
    ledger = None
    for label in ["b1", "b2", "b3", "b2"]:
        added = scd.ledger_append(ledger, df.filter(F.col("batch_label") == label), "tid", ["qty", "batch_label"], "sk")
        ledger = added if ledger is None else ledger.unionByName(added)
        ledger = spark.createDataFrame(ledger.collect(), ledger.schema)
    assert sorted(one_pass.collect()) == sorted(ledger.collect())
    assert {r["tid"]: r["qty"] for r in one_pass.collect()} == {"5": 1, "12": 2, "7": 3, "x1": 4, "6": 5}


@pytest.mark.parametrize("first", [True, False])
def test_scd1_first_load_numbers_in_id_order(spark, first):
    df = spark.createDataFrame([("10", "b1"), ("9", "b1"), ("a", "b1"), ("100", "b1")], "pid string, batch_label string")
    out = scd.scd1_upsert(None, df, "pid", [], "sk") if first else scd.scd1_table(df, "pid", [], "sk")
    assert [r["pid"] for r in out.orderBy("sk").collect()] == ["9", "10", "100", "a"]
