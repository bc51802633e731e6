"""The replayed customer history over the delivered customer feed equals a
plain-Python sequential application of the type-2 rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from aislekit.plans import contracts as c
from aislekit.plans import feeds, silver
from aislekit.sources.tables import read_table

ATTRS = c.CUSTOMER_ATTRIBUTES


def _id_order(cid: str):
    return (0, int(cid), cid) if cid.isdigit() and int(cid) < 2 ** 63 else (1, 0, cid)


def _model(rows: list[dict]) -> list[tuple]:
    hist = [r for r in rows if r["load_type"] == "historical"]
    best = {}
    for r in hist:
        if r["customer_id"] not in best or r["_fingerprint"] > best[r["customer_id"]]["_fingerprint"]:
            best[r["customer_id"]] = r
    dim = []
    for i, cid in enumerate(sorted(best, key=_id_order)):
        dim.append({"customer_sk": i + 1, "customer_id": cid, **{a: best[cid][a] for a in ATTRS},
                    "effective_start_date": dt.date(1900, 1, 1), "effective_end_date": None, "is_current": True})
    labels = sorted({r["batch_label"] for r in rows if r["load_type"] == "incremental"})
    for label in labels:
        day = dt.date.fromisoformat(label)
        chosen = {}
        for r in rows:
            if r["batch_label"] != label or r["load_type"] != "incremental":
                continue
            start = r["effective_start_date"] or day
            rank = (-1 if r["version"] is None else r["version"], r["_fingerprint"])
            k = (r["customer_id"], start)
            if k not in chosen or rank > chosen[k][0]:
                chosen[k] = (rank, tuple(r[a] for a in ATTRS))
        current = {r["customer_id"]: r for r in dim if r["is_current"]}
        fresh = []
        for cid in sorted({k[0] for k in chosen}, key=_id_order):
            walk = sorted((s, a) for (cc, s), (_, a) in chosen.items() if cc == cid)
            cur = current.get(cid)
            last = None
            if cur is not None:
                walk = [x for x in walk if x[0] > cur["effective_start_date"]]
                last = tuple(cur[a] for a in ATTRS)
            kept = []
            for s, a in walk:
                if a != last:
                    kept.append((s, a))
                    last = a
            if kept and cur is not None:
                cur["effective_end_date"] = kept[0][0] - dt.timedelta(days=1)
                cur["is_current"] = False
            for i, (s, a) in enumerate(kept):
                nxt = kept[i + 1][0] if i + 1 < len(kept) else None
                fresh.append({"customer_id": cid, **dict(zip(ATTRS, a)), "effective_start_date": s,
                              "effective_end_date": nxt - dt.timedelta(days=1) if nxt else None, "is_current": nxt is None})
        top = max(r["customer_sk"] for r in dim)
        for i, r in enumerate(fresh):
            r["customer_sk"] = top + i + 1
        dim.extend(fresh)
    cols = ["customer_sk", "customer_id", *ATTRS, "effective_start_date", "effective_end_date", "is_current"]
    return sorted(tuple(r[x] for x in cols) for r in dim)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_sequential_model(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    clean = feeds.clean_customer_feed(read_table(spark, tables, "customer_feed"), keep_fingerprint=True)
    rows = [r.asDict() for r in clean.collect()]
    history = silver.customer_history_replay(spark, clean, tempfile.mkdtemp(prefix="aislekit-hist-", dir="/tmp"))
    cols = ["customer_sk", "customer_id", *ATTRS, "effective_start_date", "effective_end_date", "is_current"]
    got = sorted(tuple(r[x] for x in cols) for r in history.collect())
    assert got == _model(rows)


def test_resume_after_a_stop_equals_a_clean_run(spark, data_root):
    from pyspark.sql import functions as F

    tables = os.path.join(data_root, "sf0.001")
    clean = feeds.clean_customer_feed(read_table(spark, tables, "customer_feed"), keep_fingerprint=True)
    clean = spark.createDataFrame(clean.collect(), clean.schema)
    labels = silver.incremental_labels(clean)
    stopped = tempfile.mkdtemp(prefix="aislekit-hist-", dir="/tmp")
    # The first run stops after half of the batches have been applied.
    partial = clean.filter((F.col("load_type") == "historical") | F.col("batch_label").isin(labels[: len(labels) // 2]))
    silver.customer_history_replay(spark, partial, stopped + "/h")
    fresh = tempfile.mkdtemp(prefix="aislekit-hist-", dir="/tmp")
    resumed = silver.customer_history_replay(spark, clean, stopped + "/h")
    clean_run = silver.customer_history_replay(spark, clean, fresh + "/h")
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, clean_run.collect()), key=str)
