"""Import of order extracts that arrive as Latin-1 CSV with declared column types.

Every value is read as text first and then given its declared type, so a row
that doesn't fit can be set aside with its text as it was delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Declared types, in the order of the delivered columns.
EXTRACT_TYPES = {
    "row_id": "long", "order_ref": "string", "order_date": "date", "ship_date": "date", "ship_mode": "string", "customer_ref": "string",
    "customer_name": "string", "segment": "string", "product_ref": "string", "category": "string", "sub_category": "string", "product_name": "string",
    "sales": "decimal(10,4)", "quantity": "int", "discount": "decimal(4,2)", "profit": "decimal(10,4)",
}
DATE_LAYOUT = "M/d/yyyy"
CSV_OPTIONS = {"header": True, "encoding": "ISO-8859-1", "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _typed(name: str, kind: str) -> Column:
    """The value of a text column in its declared type; NULL if it doesn't fit."""
    value = F.btrim(F.col(name), F.lit(" \t\n\r\f\v"))
    if kind == "string":
        return F.nullif(F.col(name), F.lit(""))
    if kind == "date":
        fits = value.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
        return F.when(fits, F.to_date(F.try_to_timestamp(value, F.lit(DATE_LAYOUT))))
    number = F.when(value.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), value)
    if kind.startswith("decimal"):
        # Wide enough to round the delivered digits once, halves away from zero.
        return number.try_cast("decimal(38,18)").try_cast(kind)
    exact = number.try_cast("decimal(38,18)")
    return F.when(exact == F.floor(exact), exact.try_cast(kind))


def import_extract(spark: SparkSession, folder: str, types: dict[str, str] = EXTRACT_TYPES) -> tuple[DataFrame, DataFrame]:
    """The rows of all CSV files below ``folder`` in their declared types, and the
    rows set aside.

    White space around typed values is ignored and blank ones are NULL; text stays
    as it is, and empty text is NULL.  A row with any other value that doesn't fit
    its type is set aside whole, as text, with ``misfits``, the columns to blame."""
    schema = StructType([StructField(name, StringType()) for name in types])
    rows = spark.read.options(**CSV_OPTIONS).schema(schema).csv(folder)
    typed = [_typed(name, kind).alias(name) for name, kind in types.items()]
    misfits = F.array_compact(F.array(*(
        F.when(_typed(name, kind).isNull() & (F.btrim(F.col(name), F.lit(" \t\n\r\f\v")) != ""), F.lit(name)) for name, kind in types.items() if kind != "string")))
    judged = rows.select("*", misfits.alias("misfits"))
    return judged.where("size(misfits) = 0").select(*typed), judged.where("size(misfits) > 0")


def inferred_types(spark: SparkSession, folder: str, types: dict[str, str] = EXTRACT_TYPES) -> DataFrame:
    """The type that Spark infers for each delivered column, beside the declared one."""
    found = dict(spark.read.options(**CSV_OPTIONS).option("inferSchema", True).csv(folder).dtypes)
    return spark.createDataFrame([(name, kind, found.get(name)) for name, kind in types.items()], "column_name string, declared string, inferred string")


def extract_import_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Import the files below ``folder``; returns the typed rows.

    Written below ``out_dir``: ``lines``, ``set_aside`` (text as delivered) and
    ``column_types`` (inferred beside declared)."""
    lines, misfits = import_extract(spark, folder)
    lines.write.mode("overwrite").parquet(f"{out_dir}/lines")
    misfits.write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    inferred_types(spark, folder).write.mode("overwrite").parquet(f"{out_dir}/column_types")
    return spark.read.parquet(f"{out_dir}/lines")
