"""Table profile and preparation jobs against brute force over made-up rows."""

from __future__ import annotations

import math
import re

from aislekit.plans import prep_jobs


def test_table_profile_matches_brute_force(spark):
    # Made-up rows: NULLs, NaN, an empty string and repeated rows.
    rows = [("a", 1.0, 1), ("a", 1.0, 1), (None, float("nan"), None), ("", None, 3), ("a", 1.0, 1), ("b", 2.5, None)]
    df = spark.createDataFrame(rows, "s string, d double, i int")
    got = {r["column_name"]: r for r in prep_jobs.table_profile(df, "t").collect()}
    distinct = len({tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows})
    for pos, name, dtype in [(0, "s", "string"), (1, "d", "double"), (2, "i", "int")]:
        non_null = sum(1 for r in rows if r[pos] is not None and not (isinstance(r[pos], float) and math.isnan(r[pos])))
        r = got[name]
        assert (r["data_type"], r["rows"], r["non_null"], r["nulls"], r["duplicate_rows"]) == (
            dtype, len(rows), non_null, len(rows) - non_null, len(rows) - distinct)


def test_catalog_prep_rules(spark):
    # Made-up listings: missing title, missing price, a filled rating of 0, repeats.
    rows = [("L1", "Lamp", 10.0, 4.5, "Ann", None, None), ("L1", "Lamp", 10.0, 4.5, "Ann", None, None),
            ("L2", None, 5.0, 4.9, "Bo", "5% off", 1), ("L3", "Mug", None, 4.9, "Cy", None, 0),
            ("L4", "Pan", 3.0, None, None, None, 2), ("L5", "Cup", 2.0, 4.0, "Di", None, 0), ("L6", "Jar", 1.0, 4.01, None, "x", None)]
    df = spark.createDataFrame(rows, "listing_id string, title string, final_price double, rating double, "
                                     "seller_name string, discount string, videos int")
    out = {r["listing_id"]: r for r in prep_jobs.catalog_prep(df).collect()}
    assert set(out) == {"L1", "L6"}
    assert out["L1"]["product_summary"] == "Lamp (Sold by: Ann)" and out["L1"]["discount"] == "Unknown"
    assert out["L6"]["seller_name"] == "Unknown" and out["L6"]["videos"] == 0


def test_repeated_rows_are_found_by_digest(spark, capsys):
    rows = [("a", "bc"), ("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", "1:a"), ("1:a", "")]
    df = spark.createDataFrame(rows, "s string, t string")
    distinct = prep_jobs._distinct(df, "s")
    assert sorted(map(str, (r[0] for r in distinct.collect()))) == sorted(map(str, (s for s, _ in set(rows))))
    distinct.explain()
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", capsys.readouterr().out)
    assert keys and not any(re.search(r"\bt#", k) for k in keys)


def test_store_revenue_compares_rows_by_digest(spark, capsys):
    rows = [("s1", "1.50", "a"), ("s1", "1.50", "a"), ("s1", "1.50", "b"), ("s2", None, "a"), (None, "2", None)]
    revenue = prep_jobs.store_revenue(spark.createDataFrame(rows, "store_location string, total_sales string, note string"))
    assert {tuple(r) for r in revenue.collect()} == {("s1", 3.0), ("s2", 0.0), (None, 2.0)}
    revenue.explain()
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*\bnote#", capsys.readouterr().out)
