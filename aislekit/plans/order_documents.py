"""Shop orders as nested JSON documents, one for each line of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "struct<item_id:string,product_id:string,quantity:int,unit_price:double,discount_percent:double>"
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "region_code"]
DOCUMENTS = f"struct<orders:array<struct<{','.join(f'{c}:string' for c in ORDER_COLUMNS)},lines:array<{LINE}>>>,unreadable:string>"


def order_documents(orders: DataFrame, items: DataFrame) -> DataFrame:
    """A JSON ``document`` for each order: its columns, and ``lines``, its order
    lines by item id (an empty list if it has none).  Lines without an order are
    left out.  NULL values are written as null."""
    line = F.struct("item_id", "product_id", "quantity", "unit_price", "discount_percent").cast(LINE)
    lines = items.groupBy("order_id").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    nested = orders.select(*ORDER_COLUMNS).join(lines, "order_id", "left").withColumn("lines", F.coalesce("lines", F.array().cast(f"array<{LINE}>")))
    return nested.select(F.to_json(F.struct(*ORDER_COLUMNS, "lines"), {"ignoreNullFields": "false"}).alias("document"))


def write_documents(documents: DataFrame, folder: str) -> None:
    """One document for each line; line breaks inside of values are escaped in JSON."""
    documents.write.option("lineSep", "\n").text(folder)


def read_documents(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The orders of all documents below ``folder``, and the text of the documents set aside.

    A document that isn't one complete JSON object, or has a value that doesn't
    fit its column, is set aside whole, with its text unchanged."""
    text = spark.read.option("lineSep", "\n").text(folder).toDF("document")
    # The parser stops at the end of the first value; inside of a list, anything behind it is an error.
    listed = F.concat(F.lit('{"orders":['), "document", F.lit("]}"))
    parsed = text.select("document", F.from_json(listed, DOCUMENTS, {"columnNameOfCorruptRecord": "unreadable"}).alias("read"))
    order = F.get("read.orders", F.lit(0))
    sound = F.col("read.unreadable").isNull() & (F.size("read.orders") == 1) & order.isNotNull()
    judged = parsed.select("document", order.alias("order"), F.coalesce(sound, F.lit(False)).alias("sound"))
    return judged.where("sound").select("order.*"), judged.where("NOT sound").select("document")


def order_documents_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Read the documents below ``folder`` into ``orders`` below ``out_dir``, write
    the damaged ones to ``set_aside`` as they are, and return the orders."""
    orders, damaged = read_documents(spark, folder)
    orders.write.parquet(f"{out_dir}/orders")
    write_documents(damaged, f"{out_dir}/set_aside")
    return spark.read.parquet(f"{out_dir}/orders")
