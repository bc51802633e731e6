"""SQL tables take default values, keep stated NULLs, and join without a shuffle."""

from __future__ import annotations

import uuid

from aislekit.sources.sql_tables import create_and_fill


def test_defaults_and_stated_nulls(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, "b")], "id long, name string")
    name = f"defaults_{uuid.uuid4().hex[:8]}"
    for run in ("first", "second"):
        create_and_fill(spark, name, rows.schema, {"name": "'it''s new'"}, [rows, rows.selectExpr("id + 2 AS id")], str(tmp_path / run))
        assert [tuple(r) for r in spark.table(name).orderBy("id").collect()] == [(1, None), (2, "b"), (3, "it's new"), (4, "it's new")]


def test_tables_bucketed_alike_join_without_a_shuffle(spark, tmp_path):
    names = [f"bucketed_{uuid.uuid4().hex[:8]}" for _ in range(2)]
    rows = spark.range(1000).selectExpr("id", "id * 2 AS twice")
    for name in names:
        create_and_fill(spark, name, rows.schema, {}, [rows.where("id < 500"), rows.where("id >= 500")], str(tmp_path / name), ("id", 8))
    joined = spark.table(names[0]).hint("merge").join(spark.table(names[1]), "id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == 1000
