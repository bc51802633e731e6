"""Named Parquet tables under one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislekit.sources.storage import size_in_bytes

# Inputs smaller than this are not worth spreading over more tasks.
SPREAD_MIN_BYTES = 1 << 20


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, path: str) -> DataFrame:
    """Spread a scan over all cores when its files give fewer read tasks
    than the cluster has cores (a single large Parquet row group is read by
    one task).  A table stored as many files already yields enough tasks and
    is returned unchanged, so no shuffle is added at scale."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores or size_in_bytes(spark, path) < SPREAD_MIN_BYTES:
        return df
    return df.repartition(cores)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table; projections and filters applied later are pushed
    into the Parquet scan by Catalyst."""
    path = table_path(tables_dir, name)
    return spread(spark.read.parquet(path), path)
