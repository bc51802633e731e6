"""SQL tables with declared types and default values in the session's catalog."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _definition(columns: StructType, defaults: dict[str, str], buckets: tuple[str, int] | None, location: str) -> str:
    declared = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" + (f" DEFAULT {defaults[c.name]}" if c.name in defaults else "") for c in columns)
    clustered = f"CLUSTERED BY (`{buckets[0]}`) INTO {buckets[1]} BUCKETS" if buckets else ""
    path = location.replace("\\", "\\\\").replace("'", "\\'")
    return f"({declared}) USING parquet {clustered} LOCATION '{path}'"


def create_and_fill(spark: SparkSession, name: str, columns: StructType, defaults: dict[str, str], inserts: Iterable[DataFrame], location: str,
                    buckets: tuple[str, int] | None = None) -> None:
    """Create the SQL table ``name`` and insert rows into it.

    ``defaults`` gives the default value of a column as SQL.  Each of the
    ``inserts`` may leave columns out: these take their default, or NULL without
    one, while a NULL that the insert states stays NULL.  ``buckets`` names a key
    and a number; two tables bucketed alike are joined on that key without a
    shuffle.

    ``location`` is a new folder.  The table is filled under a name of its own
    first, and ``name`` is pointed to it when it is complete, so readers never
    see half a table and running again leaves the same rows.  The files of the
    copy before it stay."""
    definition = _definition(columns, defaults, buckets, location)
    loading = f"{name}_loading_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {loading} {definition}")
    for rows in inserts:
        if buckets:
            # One task writes each bucket, so a bucket is one file for each insert.
            rows = rows.repartition(buckets[1], buckets[0])
        listed = ", ".join(f"`{c}`" for c in rows.columns)
        spark.sql(f"INSERT INTO {loading} ({listed}) SELECT {listed} FROM {{rows}}", rows=rows)
    # The table is external: dropping a name leaves its files.
    spark.sql(f"DROP TABLE {loading}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
    path = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")
