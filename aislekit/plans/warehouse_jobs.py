"""End-to-end warehouse jobs over stable folders, safe to rerun or resume.

Layout under a caller-supplied root::

    raw/<entity>/<load_type>      text CSV as delivered
    landing/_audit                reconciliation of files against the manifest
    landing/<entity>              rows of files that passed, text unchanged
    bronze/<entity>               rows stamped with batch metadata, by batch_id
    bronze/<entity>_batches       log of batches whose write finished
    silver/customer_history/...   history snapshots, one per applied batch
    silver/products, silver/sales_ledger
    gold/<table>, gold/kpi_<name>

Every stage reads what the previous stage wrote, so a rerun after a stop
starts from stored tables.  Gates (audits, integrity checks) raise
:class:`GateFailed` after writing their own report; later stages do not run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.plans import contracts as c
from aislekit.plans import feeds as feed_cleaning
from aislekit.plans import silver, star
from aislekit.sources import csv_files
from aislekit.sources import feeds as delivered
from aislekit.sources.files import expose_to_sql
from aislekit.sources.storage import exists


class GateFailed(RuntimeError):
    """A quality gate failed; its report was written before raising."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def batch_id(entity: str) -> F.Column:
    """Lower-case hex SHA-256 of 'entity|load_type|batch_label'."""
    return F.sha2(F.concat_ws("|", F.lit(entity), F.col("load_type"), F.col("batch_label")), 256)


# ---------------------------------------------------------------- raw and landing


def raw_stage(feeds: dict[str, DataFrame], root: str) -> None:
    """Copy every entity and load type to the raw text layer."""
    for entity in c.ENTITIES:
        for load_type in c.LOAD_TYPES:
            delivered.raw_ingest(feeds[entity], entity, load_type, f"{root}/raw")


def read_raw(spark: SparkSession, root: str, entity: str) -> DataFrame:
    parts = [delivered.read_text_csv(spark, f"{root}/raw/{entity}/{lt}") for lt in c.LOAD_TYPES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_ingest_job(spark: SparkSession, delivery: str, root: str) -> dict[str, DataFrame]:
    """Write the raw text layer from the CSV files below ``delivery``, by entity
    and load type, whatever the order of their columns.  Returns the raw table
    of each entity; one without files of a load type is an error."""
    out = {}
    for entity in c.ENTITIES:
        for load_type in c.LOAD_TYPES:
            rows = csv_files.ingest_files(spark, delivery, entity, c.SOURCE_COLUMNS[entity], load_type)
            delivered.write_text_csv(rows, f"{root}/raw/{entity}/{load_type}")
        out[entity] = read_raw(spark, root, entity)
    return out


def landing_audit_job(manifest: DataFrame, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Reconcile delivered files with the manifest, write the audit table,
    write rows of passing files to landing, then fail if any file failed."""
    spark = manifest.sparkSession
    audit = delivered.reconcile_files(manifest, feeds)
    audit.write.mode("overwrite").parquet(f"{root}/landing/_audit")
    audit = spark.read.parquet(f"{root}/landing/_audit")
    passing = audit.filter(F.col("status") == "PASS").select(F.col("dataset").alias("source_file"))
    for entity, feed in feeds.items():
        rows = feed.join(passing, "source_file", "left_semi").select(*feed.columns)
        rows.write.mode("overwrite").parquet(f"{root}/landing/{entity}")
    failed = audit.filter(F.col("status") != "PASS").count()
    if failed:
        raise GateFailed(f"{failed} delivered files failed reconciliation", audit)
    return audit


# ---------------------------------------------------------------- bronze


def bronze_append(landed: DataFrame, entity: str, root: str) -> DataFrame:
    """Append every batch of ``landed`` not yet stored to ``bronze/<entity>``.

    A batch is (entity, load_type, batch_label).  Its rows are written into
    their own ``batch_id`` partition with dynamic partition overwrite, then
    the batch id is added to the batch log.  A batch in the log is skipped
    whole; a batch whose write was interrupted is not in the log and is
    rewritten in place, so reruns and resumes store every batch exactly once.
    """
    spark = landed.sparkSession
    table = f"{root}/bronze/{entity}"
    log = f"{root}/bronze/{entity}_batches"
    if "load_type" not in landed.columns:
        # Rows read back from delivered files: the load type is the folder
        # below the entity in landing/<entity>/<load_type>/...
        landed = landed.withColumn("load_type", F.split(F.col("source_file"), "/").getItem(2))
    stamped = landed.select(
        *c.SOURCE_COLUMNS[entity], batch_id(entity).alias("batch_id"), "load_type", "batch_label", "source_file",
        F.current_timestamp().alias("ingested_at"),
    )
    done = spark.read.parquet(log) if exists(spark, log) else None
    fresh = stamped if done is None else stamped.join(done.select("batch_id"), "batch_id", "left_anti")
    new_ids = fresh.select("batch_id").distinct().collect()
    if new_ids:
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table))
        ids = spark.createDataFrame([(r[0],) for r in new_ids], "batch_id string")
        ids.write.mode("append").parquet(log)
    stored = spark.read.parquet(table)
    finished = spark.read.parquet(log)
    return stored.join(finished, "batch_id", "left_semi").select(*stamped.columns)


def bronze_stage(spark: SparkSession, root: str, feeds: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Bronze tables of the three entities, from landing (or the given feeds)."""
    out = {}
    for entity in c.ENTITIES:
        landed = feeds[entity] if feeds else spark.read.parquet(f"{root}/landing/{entity}")
        out[entity] = bronze_append(landed, entity, root)
    return out


# ---------------------------------------------------------------- silver


def batch_audit(manifest: DataFrame, bronze: dict[str, DataFrame]) -> DataFrame:
    """One row per (entity, load_type, batch_label): expected = declared
    counts of the batch's files (NULL if any file lacks a usable count);
    actual = rows as delivered, repeated ones included, as senders declare them."""
    check = delivered.manifest_check(manifest).select(
        "source_file", F.when(F.col("status") == "OK", F.col("declared_count")).alias("_declared")
    )
    parts = []
    for entity, rows in bronze.items():
        files = rows.select("load_type", "batch_label", "source_file").distinct().join(check, "source_file", "left")
        expected = files.groupBy("load_type", "batch_label").agg(
            F.sum("_declared").alias("expected"), F.count_if(F.col("_declared").isNull()).alias("_missing")
        ).select("load_type", "batch_label", F.when(F.col("_missing") == 0, F.col("expected")).alias("expected"))
        actual = rows.groupBy("load_type", "batch_label").agg(F.count(F.lit(1)).alias("actual"))
        parts.append(expected.join(actual, ["load_type", "batch_label"], "full").select(
            F.lit(entity).alias("entity"), "load_type", "batch_label", F.col("expected").cast("long").alias("expected"),
            F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("difference", (F.col("actual") - F.col("expected")).cast("long"))
    return out.withColumn("status", F.when(F.col("difference") == 0, "PASS").otherwise("FAIL"))


def silver_job(manifest: DataFrame, bronze: dict[str, DataFrame], root: str) -> DataFrame:
    """Audit every batch, stop on any failure before writing, then write the
    customer history (replayed batch by batch), product table and ledger and
    check them: one current row per customer, no repeated ledger id."""
    spark = manifest.sparkSession
    audit = batch_audit(manifest, bronze)
    audit.write.mode("overwrite").parquet(f"{root}/silver/_audit")
    audit = spark.read.parquet(f"{root}/silver/_audit")
    failed = audit.filter(F.col("status") != "PASS").count()
    if failed:
        raise GateFailed(f"{failed} batches failed their count audit", audit)
    customers = feed_cleaning.clean_customer_feed(bronze["customer"], keep_fingerprint=True)
    history = silver.customer_history_replay(spark, customers, f"{root}/silver/customer_history")
    history.write.mode("overwrite").parquet(_latest_history(spark, root))
    history = spark.read.parquet(_latest_history(spark, root))
    products_path, ledger_path = f"{root}/silver/products", f"{root}/silver/sales_ledger"
    silver.grow_products(feed_cleaning.clean_product_feed(bronze["product"]), products_path)
    silver.grow_ledger(feed_cleaning.clean_sales_feed(bronze["sales"]), ledger_path)
    broken = star.scd2_invariants(history).count()
    repeated = spark.read.parquet(ledger_path).groupBy(c.SALES_KEY).count().filter("count > 1").count()
    if broken or repeated:
        raise GateFailed(f"silver checks failed: {broken} customers with broken history, {repeated} repeated ledger ids")
    return audit


# ---------------------------------------------------------------- gold


def gold_star_job(spark: SparkSession, history: DataFrame, products: DataFrame, ledger: DataFrame, root: str) -> DataFrame:
    """Rebuild the four dimensions and the fact, replacing each table whole,
    expose them to SQL under their names and fail on NULL fact keys."""
    tables = {
        "dim_customer": star.dim_customer(history),
        "dim_product": star.dim_product(products),
        "dim_promotion": star.dim_promotion(ledger),
        "dim_date": star.dim_date(ledger),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{root}/gold/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    stored = {name: spark.read.parquet(p) for name, p in paths.items()}
    fact = star.fact_sales(ledger, stored["dim_customer"], stored["dim_product"], stored["dim_promotion"])
    paths["fact_sales"] = f"{root}/gold/fact_sales"
    fact.write.mode("overwrite").parquet(paths["fact_sales"])
    stored["fact_sales"] = spark.read.parquet(paths["fact_sales"])
    for name, path in paths.items():
        expose_to_sql(spark, name, path)
    counts = None
    for name, df in stored.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    integrity = star.fact_key_integrity(
        stored["fact_sales"], stored["dim_customer"], stored["dim_product"], stored["dim_promotion"], stored["dim_date"]
    ).first()
    if integrity["null_keys"]:
        raise GateFailed(f"{integrity['null_keys']} fact rows have NULL keys", counts)
    return counts


KPIS = {
    "kpi_net_margin_by_store": lambda t: star.kpi_net_margin_by_store(t["fact_sales"]),
    "kpi_aov_by_promotion": lambda t: star.kpi_aov_by_promotion(t["fact_sales"]),
    "kpi_churn_heatmap": lambda t: star.kpi_churn_heatmap(t["dim_customer"]),
    "kpi_product_quality": lambda t: star.kpi_product_quality(t["dim_product"]),
    "kpi_store_traffic": lambda t: star.kpi_store_traffic(t["fact_sales"]),
}


def kpi_stage(spark: SparkSession, root: str) -> None:
    tables = {n: spark.read.parquet(f"{root}/gold/{n}") for n in ("fact_sales", "dim_customer", "dim_product")}
    for name, build in KPIS.items():
        build(tables).write.mode("overwrite").parquet(f"{root}/gold/{name}")


def warehouse_job(manifest: DataFrame, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Raw, landing, bronze, silver, gold and KPI tables in order.  A failed
    gate ends the run (raising :class:`GateFailed`); rerunning resumes from
    the stored tables without duplicating batches, versions or ledger rows.
    Returns the landing audit table."""
    spark = manifest.sparkSession
    raw_stage(feeds, root)
    raw = {e: read_raw(spark, root, e) for e in c.ENTITIES}
    audit = landing_audit_job(manifest, raw, root)
    bronze = bronze_stage(spark, root)
    silver_job(manifest, bronze, root)
    gold_star_job(
        spark, spark.read.parquet(_latest_history(spark, root)), spark.read.parquet(f"{root}/silver/products"),
        spark.read.parquet(f"{root}/silver/sales_ledger"), root,
    )
    kpi_stage(spark, root)
    return audit


def _latest_history(spark: SparkSession, root: str) -> str:
    """The published customer history written by :func:`silver_job`."""
    del spark
    return f"{root}/silver/customer_history_table"
