"""Apply a batch of new shop orders and lines as one unit.

The batch is validated in bulk before anything changes: keys must be new
and unique, lines must reference an order of the shop or of the batch and a
stocked product, quantities must be positive, discounts within 0..100, and
stock must cover the batch.  Any violation rejects the whole batch and the
tables stay as they were; otherwise orders and lines are appended and stock
is reduced.  The checks are joins and aggregations, so they scale with the
batch and the tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislekit.sources.files import stored_copy


@dataclass
class BatchResult:
    status: str
    violations: DataFrame
    orders: DataFrame
    items: DataFrame
    stock: DataFrame
    stock_report: DataFrame


def batch_violations(orders: DataFrame, items: DataFrame, stock: DataFrame, new_orders: DataFrame,
                     new_items: DataFrame) -> DataFrame:
    """Every rule the batch breaks, as (table, record_id, rule_name)."""

    def rule(df: DataFrame, table: str, key: str, name: str) -> DataFrame:
        return df.select(F.lit(table).alias("table"), F.col(key).alias("record_id"), F.lit(name).alias("rule_name"))

    order_keys = new_orders.groupBy("order_id").count()
    item_keys = new_items.groupBy("item_id").count()
    all_orders = orders.select("order_id").unionByName(new_orders.select("order_id"))
    ordered = new_items.groupBy("product_id").agg(F.sum("quantity").alias("_ordered"))
    short = ordered.join(stock, "product_id").filter(F.col("stock") - F.col("_ordered") < 0)
    disc = F.col("discount_percent")
    parts = [
        rule(order_keys.filter("count > 1"), "orders", "order_id", "duplicate_key"),
        rule(new_orders.join(orders.select("order_id"), "order_id", "left_semi"), "orders", "order_id", "existing_key"),
        rule(item_keys.filter("count > 1"), "order_items", "item_id", "duplicate_key"),
        rule(new_items.join(items.select("item_id"), "item_id", "left_semi"), "order_items", "item_id", "existing_key"),
        rule(new_items.join(all_orders, "order_id", "left_anti"), "order_items", "item_id", "orphan_order"),
        rule(new_items.join(stock.select("product_id"), "product_id", "left_anti"), "order_items", "item_id",
             "unknown_product"),
        rule(new_items.filter(F.col("quantity").isNull() | (F.col("quantity") <= 0)), "order_items", "item_id",
             "bad_quantity"),
        rule(new_items.filter(disc.isNotNull() & ((disc < 0) | (disc > 100))), "order_items", "item_id",
             "discount_range"),
        rule(short, "stock", "product_id", "insufficient_stock"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def apply_order_batch(orders: DataFrame, items: DataFrame, stock: DataFrame, new_orders: DataFrame,
                      new_items: DataFrame) -> BatchResult:
    """Validate the batch, then either reject it whole or return the next tables."""
    violations = batch_violations(orders, items, stock, new_orders, new_items)
    violations = stored_copy(violations, "order_batch_violations")
    rejected = not violations.isEmpty()
    ordered = new_items.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("ordered_units"))
    report = stock.join(ordered, "product_id", "left").select(
        "product_id", F.col("stock").alias("stock_before"),
        F.coalesce("ordered_units", F.lit(0)).alias("ordered_units"),
    )
    if rejected:
        report = report.withColumn("stock_after", F.col("stock_before")).withColumn("batch_status", F.lit("REJECTED"))
        return BatchResult("REJECTED", violations, orders, items, stock, report)
    report = report.withColumn("stock_after", F.col("stock_before") - F.col("ordered_units")).withColumn(
        "batch_status", F.lit("APPLIED")
    )
    next_stock = report.select("product_id", F.col("stock_after").alias("stock"))
    return BatchResult(
        "APPLIED", violations, orders.unionByName(new_orders.select(*orders.columns)),
        items.unionByName(new_items.select(*items.columns)), next_stock, report,
    )


def apply_order_batches(orders: DataFrame, items: DataFrame, stock: DataFrame, new_orders: DataFrame,
                        new_items: DataFrame, out_dir: str) -> DataFrame:
    """Apply the waiting batches in the order of their ``batch_label``, each whole or not at all.

    A later batch sees the orders and the stock that earlier accepted ones
    left, so a rejected batch can be corrected and sent again under the same
    ids.  Writes the resulting ``orders``, ``order_items`` and ``stock`` below
    ``out_dir``, beside one stock report for each batch, and returns the
    reports: (batch_label, product_id, stock_before, ordered_units,
    stock_after, batch_status).  Only the labels reach the driver."""
    spark = orders.sparkSession
    labels = sorted(r[0] for r in new_orders.select("batch_label").union(new_items.select("batch_label"))
                    .where("batch_label IS NOT NULL").distinct().collect())
    reports = spark.createDataFrame([], "batch_label string, product_id string, stock_before long, ordered_units long, "
                                        "stock_after long, batch_status string")
    for number, label in enumerate(labels):
        in_batch = F.col("batch_label") == label
        result = apply_order_batch(orders, items, stock, new_orders.filter(in_batch), new_items.filter(in_batch))
        path = f"{out_dir}/stock_reports/batch_{number:05d}"
        result.stock_report.select(F.lit(label).alias("batch_label"), "*").write.parquet(path)
        report = spark.read.parquet(path)
        reports = reports.unionByName(report)
        orders, items = result.orders, result.items
        stock = report.select("product_id", F.col("stock_after").alias("stock"))
    for name, table in (("orders", orders), ("order_items", items), ("stock", stock)):
        table.write.parquet(f"{out_dir}/{name}")
    return reports


LINE_COLUMNS = ["item_id", "product_id", "quantity", "unit_price", "discount_percent"]


def order_batch_corrections(new_orders: DataFrame, new_items: DataFrame) -> DataFrame:
    """What a batch changed in the lines of orders that an earlier batch already carried.

    An order is compared with the latest earlier batch that has it.  Each
    distinct line that occurs more often in one of the two gives a row: 'added'
    if that is the later batch, else 'removed', with the difference in number as
    ``copies``.  So a line with a changed value gives one row of either kind.
    NULL equals NULL, and the order of lines doesn't matter.

    Lines are counted before they are joined, and only those of repeated orders
    are compared; the window holds the batches of one order."""
    sent = new_orders.where("order_id IS NOT NULL AND batch_label IS NOT NULL").select("order_id", "batch_label").distinct()
    before = F.lag("batch_label").over(Window.partitionBy("order_id").orderBy("batch_label"))
    repeated = sent.withColumn("previous_batch", before).where("previous_batch IS NOT NULL")
    lines = new_items.groupBy("order_id", F.col("batch_label").alias("carried_by"), *LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    sides = repeated.select("*", F.explode(F.array(
        F.struct(F.col("batch_label").alias("carried_by"), F.lit(1).alias("sign")),
        F.struct(F.col("previous_batch").alias("carried_by"), F.lit(-1).alias("sign")))).alias("side"))
    compared = sides.select("order_id", "batch_label", "previous_batch", "side.*").join(lines, ["order_id", "carried_by"])
    differences = compared.groupBy("batch_label", "previous_batch", "order_id", *LINE_COLUMNS).agg(F.sum(F.col("sign") * F.col("n")).alias("more"))
    return differences.where("more <> 0").select(
        "batch_label", "previous_batch", "order_id", *LINE_COLUMNS,
        F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"), F.abs("more").alias("copies"))
