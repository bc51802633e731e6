"""Delivered feed files: the raw text layer, the delivery manifest and
reconciliation of delivered row counts against it.

A feed table holds the rows of every delivered CSV file, each row tagged
with its ``source_file`` (``landing/<entity>/<load_type>/<name>.csv``),
``load_type`` and ``batch_label``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.functions.text import strip_ws

from aislekit.plans.contracts import SOURCE_COLUMNS

MANIFEST_COLUMNS = ("source_file", "table_name", "row_count")

# CSV options that keep text exactly: no trimming, NULL written as \N so it
# stays apart from the empty string (written ""), quotes escaped by doubling,
# values with line breaks allowed.
TEXT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}
#: One task reads a whole file, since a line break may belong to a value; so
#: large tables are written as many files.
ROWS_PER_FILE = 100_000


class NoMatchingFiles(FileNotFoundError):
    """No delivered file matches the requested entity and load type."""


def feed_rows(feed: DataFrame, entity: str, load_type: str) -> DataFrame:
    """Rows of one entity and load type, as untyped text, in contract order."""
    prefix = f"landing/{entity}/{load_type}/"
    return feed.filter(F.col("source_file").startswith(prefix)).select(
        *SOURCE_COLUMNS[entity], "batch_label", "source_file"
    )


def write_text_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**TEXT_CSV_OPTIONS).option("emptyValue", '""').option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**TEXT_CSV_OPTIONS).option("inferSchema", "false").csv(path)


def raw_ingest(feed: DataFrame, entity: str, load_type: str, raw_root: str) -> DataFrame:
    """Copy one entity's delivered files of one load type, as text, to
    ``<raw_root>/<entity>/<load_type>``; no match is an error."""
    rows = feed_rows(feed, entity, load_type)
    if rows.isEmpty():
        raise NoMatchingFiles(f"no delivered {entity} file of load type {load_type}")
    path = f"{raw_root}/{entity}/{load_type}"
    write_text_csv(rows, path)
    return read_text_csv(feed.sparkSession, path)


def manifest_check(manifest: DataFrame) -> DataFrame:
    """One row per announced file: announcements, the declared integer count
    (digits only after trimming; several announcements must agree, the
    first one in time wins), the table name and a status."""
    missing = [c for c in MANIFEST_COLUMNS if c not in manifest.columns]
    if missing:
        raise ValueError(f"manifest lacks columns {missing}")
    text = strip_ws("row_count")
    parsed = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
    order = F.col("announced_at") if "announced_at" in manifest.columns else F.lit(0)
    m = manifest.select("source_file", "table_name", parsed.alias("_count"), order.alias("_at"))
    agg = m.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("announcements"),
        F.min_by(F.struct("_count", "table_name"), "_at").alias("_first"),
        F.count_distinct(F.coalesce(F.col("_count").cast("string"), F.lit("<NULL>"))).alias("_versions"),
    )
    declared = F.when(F.col("_versions") == 1, F.col("_first._count"))
    out = agg.select(
        "source_file", F.col("_first.table_name").alias("table_name"), "announcements",
        declared.alias("declared_count"),
    )
    status = F.when(F.col("announcements") > 1, "DUPLICATE").when(F.col("declared_count").isNull(), "BAD_COUNT").otherwise(
        "OK"
    )
    return out.withColumn("status", status)


def delivered_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows delivered per file, over all feeds (repeated rows counted)."""
    parts = [df.groupBy("source_file").agg(F.count(F.lit(1)).alias("actual")) for df in feeds.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_files(manifest: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """One audit row per file announced or delivered: expected (usable
    declared count), actual, difference and PASS/FAIL."""
    check = manifest_check(manifest).select(
        "source_file", F.when(F.col("status") == "OK", F.col("declared_count")).alias("expected")
    )
    actual = delivered_counts(feeds)
    both = check.join(actual, "source_file", "full")
    return both.select(
        F.col("source_file").alias("dataset"),
        F.split(F.col("source_file"), "/").getItem(1).alias("entity"),
        F.col("expected").cast("long").alias("expected"),
        F.coalesce(F.col("actual"), F.lit(0)).cast("long").alias("actual"),
    ).withColumn("difference", (F.col("actual") - F.col("expected")).cast("long")).withColumn(
        "status", F.when(F.col("difference") == 0, "PASS").otherwise("FAIL")
    ).select("dataset", "entity", "expected", "actual", "difference", "status")


