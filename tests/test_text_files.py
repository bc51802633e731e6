"""The text layer of large tables can be read by many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from aislekit.sources import feeds


def test_text_tables_are_written_as_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "ROWS_PER_FILE", 10)
    df = spark.range(95).coalesce(1).select(F.col("id").cast("string").alias("id"), F.lit("two\nlines").alias("note"))
    feeds.write_text_csv(df, str(tmp_path / "rows"))
    stored = feeds.read_text_csv(spark, str(tmp_path / "rows"))
    sizes = stored.groupBy(F.input_file_name()).count().collect()
    assert len(sizes) == 10 and max(r["count"] for r in sizes) == 10
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))
