"""Deliveries taken into the warehouse in turn, with a log of what each changed.

The historical load comes first, then each incremental batch by its label.  All
waiting files are audited and appended to bronze, every delivery is applied to
the silver tables on its own, and gold and KPI tables are rebuilt once the last
waiting delivery is in.  The new sales of all waiting batches are found in one
pass, so that the ledger isn't searched again for each of them.

Layout under the root, besides that of :mod:`aislekit.plans.warehouse_jobs`::

    deliveries/<delivery>/<entity>   one log row
    deliveries/<delivery>/finished   written last

A run that stops is resumed by the next one: what a delivery did is always
compared with the log of its predecessor, never with a half-written table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.plans import contracts as c
from aislekit.plans import feeds as cleaning
from aislekit.plans import silver
from aislekit.plans import warehouse_jobs as jobs
from aislekit.sources.files import stored_copy
from aislekit.sources.storage import committed

HISTORICAL = "historical"
LOG = "delivery string, entity string, delivered_rows long, new_rows long, changed_rows long, table_rows long"


class LateDelivery(ValueError):
    """A delivery is older than one that the warehouse already holds."""


def warehouse_deliveries_job(manifest: DataFrame, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Take all deliveries in ``feeds`` that the warehouse below ``root`` doesn't have.

    Returns the whole log, one row for each delivery and entity with rows:
    delivered_rows (repeated ones included), new_rows added to the entity's
    silver table, changed_rows (rows stored earlier of which any column
    changed), and table_rows afterwards.  A delivery sent again changes nothing.
    One that is older than a finished one raises :class:`LateDelivery` before
    anything is written, and failed audits raise ``GateFailed``."""
    spark = manifest.sparkSession
    delivery = F.when(F.col("load_type") == HISTORICAL, HISTORICAL).otherwise(F.col("batch_label"))
    counts = reduce(DataFrame.unionByName, [feed.groupBy(delivery.alias("delivery"), "batch_label").agg(F.count(F.lit(1)).alias("n")).withColumn("entity", F.lit(e)) for e, feed in feeds.items()])
    sent: dict[str, dict[str, int]] = {}
    labels: dict[str, set[str]] = {}
    for row in counts.collect():  # one row for each entity and delivery
        own = sent.setdefault(row["delivery"], {})
        own[row["entity"]] = own.get(row["entity"], 0) + row["n"]
        labels.setdefault(row["delivery"], set()).add(row["batch_label"])

    def place(name: str) -> tuple[bool, str]:
        return name != HISTORICAL, name

    finished = _finished(spark, root)
    waiting = sorted(set(sent) - set(finished), key=place)
    if waiting and finished and place(waiting[0]) < place(finished[-1]):
        raise LateDelivery(f"delivery {waiting[0]} is older than {finished[-1]}, which is already in the warehouse")
    if waiting:
        jobs.landing_audit_job(manifest, feeds, root)
        bronze = jobs.bronze_stage(spark, root)
        totals = {r["entity"]: r["rows"] for r in _log(spark, finished, root).groupBy("entity").agg(F.sum("new_rows").alias("rows")).collect()}
        found: dict[str, DataFrame] = {}

        def new_sales(name: str) -> DataFrame:
            """What a waiting delivery adds to the ledger."""
            if name not in found:
                together = [name] if name == HISTORICAL else waiting[waiting.index(name):]
                found.update(dict.fromkeys(together, _new_sales(spark, bronze, {x: labels[x] for x in together}, root)))
            return found[name].where(F.col("batch_label").isin(*labels[name]))

        for name in waiting:
            _apply(spark, bronze, name, sorted(labels[name]), sent[name], totals, new_sales, root)
            finished.append(name)
            _write_row(spark, (name, "all", None, None, None, None), f"{root}/deliveries/{name}/finished")
    if waiting or not committed(spark, f"{root}/gold/kpi_store_traffic"):
        steps, table = f"{root}/silver/customer_history", f"{root}/silver/customer_history_table"
        silver.customer_history_replay(spark, spark.read.parquet(f"{steps}/clean_customers"), steps).write.mode("overwrite").parquet(table)
        jobs.gold_star_job(spark, spark.read.parquet(table), spark.read.parquet(f"{root}/silver/products"), spark.read.parquet(f"{root}/silver/sales_ledger"), root)
        jobs.kpi_stage(spark, root)
    return _log(spark, finished, root)


def _delivered(bronze: dict[str, DataFrame], entity: str, labels: dict[str, Iterable[str]]) -> DataFrame:
    """Bronze rows of some deliveries, given with their batch labels."""
    # Bronze tables are stored by batch id, so only the files of these deliveries are read.
    ids = [hashlib.sha256(f"{entity}|{HISTORICAL if name == HISTORICAL else 'incremental'}|{label}".encode()).hexdigest() for name, own in labels.items() for label in own]
    return bronze[entity].where(F.col("batch_id").isin(ids))


def _new_sales(spark: SparkSession, bronze: dict[str, DataFrame], labels: dict[str, set[str]], root: str) -> DataFrame:
    """The rows that some deliveries, taken in turn, add to the sales ledger."""
    path = f"{root}/silver/sales_ledger"
    clean = cleaning.clean_sales_feed(_delivered(bronze, "sales", labels))
    if HISTORICAL in labels and not committed(spark, path):
        return silver.sales_ledger(clean)  # read once, so it needs no copy
    return silver.sales_ledger_growth(spark.read.parquet(path) if committed(spark, path) else None, clean)


def _apply(spark: SparkSession, bronze: dict[str, DataFrame], name: str, labels: list[str], sent: dict[str, int], totals: dict[str, int], new_sales: Callable[[str], DataFrame], root: str) -> None:
    """Bring one delivery into the silver tables and log what it did.

    ``totals`` has the rows of each silver table before, and is brought up to date."""
    before = dict(totals)

    def rows(entity: str) -> DataFrame:
        return _delivered(bronze, entity, {name: labels})

    def log(entity: str, changed: int, total: int) -> None:
        totals[entity], new = total, total - before.get(entity, 0)
        _write_row(spark, (name, entity, sent[entity], new, changed, total), f"{root}/deliveries/{name}/{entity}")

    if "product" in sent:
        path, own = f"{root}/silver/products", f"{root}/deliveries/{name}/product"
        table = spark.read.parquet(path) if before.get("product") else None
        clean = cleaning.clean_product_feed(rows("product"))
        for label in labels:
            after = stored_copy(silver.product_upsert(table, clean, label), "product-delivery")
        # Logged before the table is replaced: afterwards, the changes can't be seen any more.
        totals["product"] = after.count()
        if not committed(spark, own):
            log("product", changed_rows(table, after, c.PRODUCT_KEY) if table else 0, totals["product"])
        after.write.mode("overwrite").parquet(path)
    if "sales" in sent:
        path = f"{root}/silver/sales_ledger"
        new_sales(name).write.mode("append").parquet(path)
        log("sales", 0, spark.read.parquet(path).count())
    if "customer" in sent:
        steps = f"{root}/silver/customer_history"
        history = silver.customer_history_replay(spark, cleaning.clean_customer_feed(rows("customer"), keep_fingerprint=True), steps)
        closed = silver.closed_by(spark, steps, name)
        # Keys are numbered without gaps, so higher ones are new.
        changed = closed.where(F.col(silver.CUSTOMER_SK) <= before.get("customer", 0)).count() if closed else 0
        log("customer", changed, history.count())


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> int:
    """Rows of ``before`` of which any column has another value in ``after``; null equals null."""
    columns = [x for x in before.columns if x != key]
    old, new = (df.select(key, F.struct(*columns).alias(side)) for df, side in ((before, "old"), (after, "new")))
    return old.join(new, key).where(~F.col("old").eqNullSafe(F.col("new"))).count()


def _write_row(spark: SparkSession, row: tuple, path: str) -> None:
    fields = [field.split() for field in LOG.split(", ")]
    spark.range(1, numPartitions=1).select(*(F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(row, fields))).write.mode("overwrite").parquet(path)


def _finished(spark: SparkSession, root: str) -> list[str]:
    """Names of the deliveries that were taken in, in order."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    found = hadoop.Path(f"{root}/deliveries/*/finished/_SUCCESS")
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    names = [str(f.getPath().getParent().getParent().getName()) for f in files or []]
    return sorted(names, key=lambda name: (name != HISTORICAL, name))


def _log(spark: SparkSession, deliveries: list[str], root: str) -> DataFrame:
    paths = [f"{root}/deliveries/{name}/*" for name in deliveries]
    return spark.read.schema(LOG).parquet(*paths).where("entity <> 'all'") if paths else spark.createDataFrame([], LOG)
