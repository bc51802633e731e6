"""Sinks and output folders.

Jobs write below an output root.  On a cluster that root must be shared
storage: it is the session setting ``aislekit.output.dir`` when present,
otherwise a folder under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aislekit.session import ensure_checkpoint_dir

OUTPUT_SETTING = "aislekit.output.dir"


def output_root(spark: SparkSession) -> str:
    """The shared folder jobs write under."""
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/aislekit-output"


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job (never reused, never cleared)."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the output root and return it as read back, so
    that several later steps don't each run its plan again."""
    path = fresh_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def expose_to_sql(spark: SparkSession, name: str, path: str) -> None:
    """Make the Parquet table at ``path`` readable as ``name`` in the session's
    catalog.  With a persistent catalog the name outlives the session; exposing
    it again points it to the newer path."""
    location = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`")


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headed CSV (quotes escaped by doubling)."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
