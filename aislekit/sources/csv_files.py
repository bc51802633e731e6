"""Reading delivered CSV files.

Four schema regimes are supported: inferred types, declared types (for all
or some columns), contract columns read as text, and text in a legacy
encoding.  Feed files are found recursively below a root; the listing is
file metadata on the driver, the rows are read by one multi-path scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aislekit.sources.feeds import NoMatchingFiles

CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}
#: A line that is a whole record: values without any quotes, or in quotes with inner ones doubled.
WHOLE_RECORD = r'^(?=.*\S)(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)(?:,(?:"(?:[^"\r]++|"")*+"|[^",\r]*+))*+$'


def csv_scan_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headed CSV with types inferred from the data (an extra pass over the files)."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def csv_scan_typed(spark: SparkSession, path: str | Sequence[str], schema: StructType | str) -> DataFrame:
    """Headed CSV with declared types; malformed values become NULL."""
    return spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE").schema(schema).csv(path)


def csv_scan_partial(spark: SparkSession, path: str, overrides: dict[str, str]) -> DataFrame:
    """Infer the schema, replace the types of the named columns, read again."""
    inferred = csv_scan_inferred(spark, path).schema
    fields = [StructField(f.name, _parse_type(spark, overrides[f.name]) if f.name in overrides else f.dataType, True)
              for f in inferred.fields]
    return csv_scan_typed(spark, path, StructType(fields))


def _parse_type(spark: SparkSession, name: str):
    return spark.createDataFrame([], f"x {name}").schema.fields[0].dataType


def csv_scan_encoded(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Headed CSV in a legacy encoding (Latin-1 by default), types inferred."""
    return csv_scan_inferred_with(spark, path, {"encoding": encoding})


def csv_scan_inferred_with(spark: SparkSession, path: str, extra: dict[str, str]) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).options(**extra).option("inferSchema", "true").csv(path)


def csv_scan_contract(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str], line_breaks: bool = True) -> DataFrame:
    """Contract columns as nullable text, bound by header name; columns a file
    lacks are NULL, extra columns are dropped, malformed rows are kept.  Without
    ``line_breaks`` in values, several tasks can read a large file."""
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", line_breaks).option("mode", "PERMISSIVE").option("inferSchema", "false").csv(path)
    present = set(raw.columns)
    return raw.select(*[(F.col(c) if c in present else F.lit(None).cast(StringType())).alias(c) for c in columns])


def list_files(spark: SparkSession, root: str, suffix: str = ".csv") -> list[str]:
    """Paths of the files below ``root`` with the given suffix (file metadata only)."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    it = fs.listFiles(base, True)
    while it.hasNext():
        p = str(it.next().getPath().toString())
        if p.endswith(suffix):
            out.append(p)
    return sorted(out)


def ingest_files(spark: SparkSession, root: str, entity: str, columns: Sequence[str], load_type: str | None = None) -> DataFrame:
    """Contract columns of every CSV below ``root`` whose path below the root
    names the entity (and the load type, if given) and is not an audit file,
    with ``source_file``, the path below the root.  Empty text is NULL.  No
    matching file is an error."""
    base = _qualified(spark, root)
    chosen = []
    for path in list_files(spark, root):
        below = path.removeprefix(base).lower()
        if entity in below and "audit" not in below and (load_type is None or load_type in below):
            chosen.append(path)
    if not chosen:
        raise NoMatchingFiles(f"no {entity} file below {root}")
    # Spark binds the columns of every file in one read by the first file's
    # header positions, so files are grouped by header layout and each group
    # is read on its own, then matched by name.
    out = None
    for paths, line_breaks in _layouts(spark, chosen):
        part = csv_scan_contract(spark, paths, columns, line_breaks).select(
            *[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns], F.substring(_plain_path(), len(base) + 1, 1 << 30).alias("source_file"))
        out = part if out is None else out.unionByName(part)
    return out


def _plain_path() -> Column:
    """The path of a row's file as file listings write it."""
    return F.regexp_replace("_metadata.file_path", "^([a-z0-9]+:)///", "$1/")


def _qualified(spark: SparkSession, root: str) -> str:
    """``root`` with its file system and a final slash, as listed paths begin."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(files.makeQualified(path).toString()).rstrip("/") + "/"


def _layouts(spark: SparkSession, paths: list[str]) -> list[tuple[list[str], bool]]:
    """The files grouped by their first line, and by whether values may hold line
    breaks: in some line of these files, a record doesn't begin and end."""
    lines = spark.read.text(paths, lineSep="\n").select("value", _plain_path().alias("path"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"))
    first = F.min_by(F.when(F.col("start") == 0, F.col("value")), F.when(F.col("start") == 0, F.col("line")))
    files = lines.groupBy("path").agg(first.alias("header"), (~F.bool_and(F.col("value").rlike(WHOLE_RECORD))).alias("line_breaks"))
    groups = files.where("header is not null").groupBy("header", "line_breaks").agg(F.collect_list("path").alias("paths"))
    return [(sorted(r["paths"]), r["line_breaks"]) for r in groups.orderBy("header", "line_breaks").collect()]


def file_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Path, length and modification time of every file below ``root``; the
    file contents are not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(
        "path", "length", "modificationTime"
    )


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """A delivery manifest CSV read strictly: a malformed row fails the read,
    and ``table_name`` and ``row_count`` must be present."""
    manifest = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").option("inferSchema", "false").csv(path)
    missing = {"table_name", "row_count"} - set(manifest.columns)
    if missing:
        raise ValueError(f"manifest {path} lacks columns {sorted(missing)}")
    return manifest
