"""Silver warehouse tables: customer history (type 2), product table
(type 1) and the insert-only sales ledger, built from cleaned feed batches."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators import scd
from aislekit.plans import contracts as c
from aislekit.plans import feeds
from aislekit.session import ensure_checkpoint_dir
from aislekit.sources.files import fresh_run_dir, stored_copy
from aislekit.sources.storage import committed, exists, publish, remove_own

CUSTOMER_SK = "customer_sk"
PRODUCT_SK = "product_sk"
SALES_SK = "sales_sk"
PRODUCT_COLUMNS = [*c.PRODUCT_ATTRIBUTES, "last_updated"]
LEDGER_COLUMNS = [*c.SALES_OTHER_COLUMNS, "batch_label"]


def _label_date(label: str) -> dt.date:
    return dt.date.fromisoformat(label)


def customer_history_init(clean_customers: DataFrame) -> DataFrame:
    """History dimension from the historical load of the cleaned customer feed
    (``clean_customer_feed(..., keep_fingerprint=True)``)."""
    hist = clean_customers.filter(F.col("load_type") == "historical")
    return scd.scd2_initialize(hist, c.CUSTOMER_KEY, c.CUSTOMER_ATTRIBUTES, CUSTOMER_SK, feeds.FINGERPRINT)


def customer_history_merge(dim: DataFrame, clean_customers: DataFrame, batch_label: str, key_offset=None) -> DataFrame:
    """Apply one incremental batch of the cleaned customer feed to the dimension."""
    batch = clean_customers.filter(
        (F.col("batch_label") == batch_label) & (F.col("load_type") == "incremental")
    )
    return scd.scd2_merge(
        dim, batch, c.CUSTOMER_KEY, c.CUSTOMER_ATTRIBUTES, CUSTOMER_SK, feeds.FINGERPRINT, _label_date(batch_label),
        key_offset,
    )


def incremental_labels(clean: DataFrame) -> list[str]:
    """Delivery labels of the incremental batches, ascending (one row per
    delivery reaches the driver)."""
    rows = clean.filter(F.col("load_type") == "incremental").select("batch_label").distinct().collect()
    return sorted(str(r[0]) for r in rows)


def customer_history_replay(spark: SparkSession, clean_customers: DataFrame, snapshot_dir: str) -> DataFrame:
    """Initialise the history, then apply every incremental batch in label
    order, each to the previous result; returns the whole history.

    Storage under ``snapshot_dir``, one folder per finished step:

    * ``clean_customers``: the cleaned feed, one partition per batch label,
      so each merge reads only its own batch (partition pruning) instead of
      re-cleaning the feed; labels delivered since the last run are added;
    * ``step_init/current`` and ``step_<label>_<history>/is_current=true``: the
      current versions after each step, the only part rewritten per batch;
    * ``step_<label>_<history>/is_current=false``: versions closed by that step.
      Closed versions never change, so they are written once.

    ``<history>`` stands for the labels up to this one.  A batch that arrives
    late changes it for all later steps, so these are replayed on top of it.

    The snapshot after a batch is its current versions plus every closed
    part up to it.  Each step is written to a private temporary
    folder and published by one rename, so a step is either absent or whole;
    a rerun skips finished steps and resumes after the last one.
    """
    ensure_checkpoint_dir(spark)
    clean = _stage_by_label(spark, clean_customers, f"{snapshot_dir}/clean_customers")
    init = f"{snapshot_dir}/step_init"
    _once(spark, init, lambda tmp: customer_history_init(clean).write.parquet(f"{tmp}/current"))
    previous, closed_parts = init, []
    for label, step in _steps(incremental_labels(clean), snapshot_dir).items():
        current = _read_current(spark, previous)

        def build(tmp: str, current=current, label=label) -> None:
            # The version with the highest key is always a current one.
            offset = current.agg(F.coalesce(F.max(CUSTOMER_SK), F.lit(0))).first()[0]
            merged = customer_history_merge(current, clean, label, F.lit(offset))
            # One write: current versions land in is_current=true, closed ones in is_current=false.
            merged.write.partitionBy("is_current").parquet(tmp)

        _once(spark, step, build)
        if exists(spark, f"{step}/is_current=false"):
            closed_parts.append(f"{step}/is_current=false")
        previous = step
    history = _read_current(spark, previous)
    for part in closed_parts:
        history = history.unionByName(_read_part(spark, part))
    return history


def _steps(labels: list[str], snapshot_dir: str) -> dict[str, str]:
    """The folder of each batch's step, by label in ascending order."""
    applied = [hashlib.sha256("|".join(labels[: k + 1]).encode()).hexdigest()[:12] for k in range(len(labels))]
    return {label: f"{snapshot_dir}/step_{label}_{key}" for label, key in zip(labels, applied)}


def closed_by(spark: SparkSession, snapshot_dir: str, label: str) -> DataFrame | None:
    """The versions that a batch closed in the history stored below ``snapshot_dir``."""
    steps = _steps(incremental_labels(spark.read.parquet(f"{snapshot_dir}/clean_customers").withColumn("batch_label", F.col("batch_label").cast("string"))), snapshot_dir)
    path = f"{steps.get(label)}/is_current=false"
    return _read_part(spark, path) if label in steps and exists(spark, path) else None


def customer_history_changes(spark: SparkSession, feed: DataFrame, clean_customers: DataFrame, snapshot_dir: str) -> DataFrame:
    """What each incremental batch did to the customer history: customers that
    are new or changed, versions opened and closed, and incoming rows dropped,
    each under the first rule that drops it.

    Surrogate keys ascend from batch to batch, so the highest key after each
    step tells which batch opened a version, and all batches are counted in one
    pass over the finished history.  ``feed`` is the feed as delivered: its
    batches without any usable row are listed too."""
    history = customer_history_replay(spark, clean_customers, snapshot_dir)
    clean = spark.read.parquet(f"{snapshot_dir}/clean_customers").withColumn("batch_label", F.col("batch_label").cast("string"))
    steps = _steps(incremental_labels(clean), snapshot_dir)
    # The version with the highest key is a current one after every step.
    tops = [_read_current(spark, step).agg(F.coalesce(F.max(CUSTOMER_SK), F.lit(0)).alias("top")).select(F.lit(k).alias("step"), "top")
            for k, step in enumerate([f"{snapshot_dir}/step_init", *steps.values()])]
    highest = [r["top"] for r in reduce(DataFrame.unionByName, tops).orderBy("step").collect()]
    keys = F.array(*[F.lit(int(x)).cast("long") for x in highest])
    versions = history.select(c.CUSTOMER_KEY, "effective_start_date", F.size(F.filter(keys, lambda top: top < F.col(CUSTOMER_SK))).alias("step"))

    labels = F.array(*[F.lit(x) for x in steps]) if steps else F.array().cast("array<string>")
    first = versions.groupBy(c.CUSTOMER_KEY).agg(F.min("step").alias("first_step"))
    opened = (versions.groupBy(c.CUSTOMER_KEY, "step").agg(F.count(F.lit(1)).alias("versions")).join(first, c.CUSTOMER_KEY).where("step > 0")
              .groupBy("step").agg(F.count_if(F.col("step") == F.col("first_step")).alias("new_customers"), F.count_if(F.col("step") > F.col("first_step")).alias("changed_customers"),
                                   F.sum("versions").alias("new_versions")))
    start = F.coalesce("effective_start_date", F.col("batch_label").cast("date"))
    incoming = (clean.where("load_type = 'incremental'").groupBy(c.CUSTOMER_KEY, "batch_label", start.alias("start")).agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("step", F.array_position(labels, F.col("batch_label")).cast("int")))
    stored = versions.select(c.CUSTOMER_KEY, F.col("step").alias("stored_step"), "effective_start_date")
    before = F.max(F.when(F.col("stored_step") < F.col("step"), F.col("effective_start_date")))
    dropped = (incoming.join(stored, c.CUSTOMER_KEY, "left").groupBy(c.CUSTOMER_KEY, "step", "start").agg(F.first("rows").alias("rows"), before.alias("current_start"))
               .groupBy("step").agg(F.sum("rows").alias("incoming_rows"), F.sum(F.col("rows") - 1).alias("superseded_rows"), F.count_if(F.col("start") <= F.col("current_start")).alias("backdated_rows")))
    announced = feed.where("load_type = 'incremental'").select("batch_label").distinct().withColumn("step", F.array_position(labels, F.col("batch_label")).cast("int"))
    counts = ["incoming_rows", "new_customers", "changed_customers", "new_versions", "superseded_rows", "backdated_rows"]
    every = announced.join(dropped, "step", "left").join(opened, "step", "left").fillna(0, counts)
    return every.select("batch_label", *counts[:4], (F.col("new_versions") - F.col("new_customers")).alias("closed_versions"), *counts[4:],
                        (F.col("incoming_rows") - F.col("new_versions") - F.col("superseded_rows") - F.col("backdated_rows")).alias("unchanged_rows"))


def _read_part(spark: SparkSession, path: str) -> DataFrame:
    """One ``is_current=...`` folder of a step, with ``is_current`` as a boolean
    (partition values are read back as text)."""
    df = spark.read.option("basePath", path.rsplit("/", 1)[0]).parquet(path)
    return df.withColumn("is_current", F.col("is_current").cast("boolean"))


def _read_current(spark: SparkSession, step: str) -> DataFrame:
    """The current versions stored by a step (init or merge)."""
    if step.endswith("step_init"):
        return spark.read.parquet(f"{step}/current")
    path = f"{step}/is_current=true"
    if not exists(spark, path):
        return spark.read.parquet(f"{step.rsplit('/', 1)[0]}/step_init/current").limit(0)
    return _read_part(spark, path)


def _stage_by_label(spark: SparkSession, clean: DataFrame, root: str) -> DataFrame:
    """Stage the batches of ``clean`` not yet staged under ``root`` (one
    write for all of them, each label's folder published by rename) and
    return every staged batch."""
    labels = sorted(str(r[0]) for r in clean.select("batch_label").distinct().collect())
    missing = [x for x in labels if not exists(spark, f"{root}/batch_label={x}")]
    if missing:
        tmp = f"{root}.tmp-{uuid.uuid4().hex[:12]}"
        clean.filter(F.col("batch_label").isin(missing)).write.partitionBy("batch_label").parquet(tmp)
        for label in missing:
            publish(spark, f"{tmp}/batch_label={label}", f"{root}/batch_label={label}")
        remove_own(spark, tmp)
    return spark.read.parquet(root)


def _once(spark: SparkSession, final: str, build) -> None:
    """Run ``build`` into a temporary folder and publish it as ``final``,
    unless ``final`` already exists."""
    if exists(spark, final):
        return
    tmp = f"{final}.tmp-{uuid.uuid4().hex[:12]}"
    build(tmp)
    publish(spark, tmp, final)


def product_table(clean_products: DataFrame) -> DataFrame:
    """Type-1 product table after every batch, historical first."""
    return scd.scd1_table(clean_products, c.PRODUCT_KEY, PRODUCT_COLUMNS, PRODUCT_SK)


def product_upsert(table: DataFrame | None, clean_products: DataFrame, batch_label: str) -> DataFrame:
    """Apply one product batch to the stored table (None before the first load)."""
    batch = clean_products.filter(F.col("batch_label") == batch_label)
    return scd.scd1_upsert(table, batch, c.PRODUCT_KEY, PRODUCT_COLUMNS, PRODUCT_SK)


def sales_ledger(clean_sales: DataFrame) -> DataFrame:
    """Insert-only ledger after every batch, historical first."""
    return scd.ledger_table(clean_sales, c.SALES_KEY, LEDGER_COLUMNS, SALES_SK)


def sales_ledger_additions(ledger: DataFrame | None, clean_sales: DataFrame, batch_label: str) -> DataFrame:
    """Rows one sales batch adds to the stored ledger."""
    batch = clean_sales.filter(F.col("batch_label") == batch_label)
    return scd.ledger_append(ledger, batch, c.SALES_KEY, LEDGER_COLUMNS, SALES_SK)


def sales_ledger_growth(ledger: DataFrame | None, clean_sales: DataFrame) -> DataFrame:
    """The rows that all batches of ``clean_sales`` add to the stored ledger (None
    before the first load), in one pass: equal to :func:`sales_ledger_additions` batch after batch.  They are
    stored by batch label, so that those of one batch can be read alone."""
    spark, top = clean_sales.sparkSession, 0
    if ledger is not None:
        clean_sales = stored_copy(clean_sales.join(ledger.select(c.SALES_KEY), c.SALES_KEY, "left_anti"), "new-sales")
        top = ledger.agg(F.coalesce(F.max(SALES_SK), F.lit(0))).first()[0]
    added = sales_ledger(clean_sales).withColumn(SALES_SK, F.col(SALES_SK) + F.lit(top))
    path = fresh_run_dir(spark, "new-sales")
    added.write.partitionBy("batch_label").parquet(path)
    return spark.read.schema(added.schema).parquet(path)


def grow_ledger(clean_sales: DataFrame, path: str) -> None:
    """Apply every batch that the stored ledger doesn't have yet.

    Batches later than all stored ones are appended one by one, each in its own
    numbering after the highest stored key.  The first load, and a batch that
    arrives after a later one, give the whole ledger anew, since they decide
    which row of a repeated transaction came first.  The labels of applied
    batches are kept beside the ledger and written last; a run that stops
    before that appends only what is missing."""
    spark = clean_sales.sparkSession
    labels = sorted(str(r[0]) for r in clean_sales.select("batch_label").distinct().collect())
    known = _applied(spark, path)
    fresh = [label for label in labels if label not in known]
    if not fresh:
        return
    if known and min(fresh) > max(known):
        for label in fresh:
            sales_ledger_additions(spark.read.parquet(path), clean_sales, label).write.mode("append").parquet(path)
    else:
        sales_ledger(clean_sales).write.mode("overwrite").parquet(path)
    _log_applied(spark, path, labels)


def grow_products(clean_products: DataFrame, path: str) -> None:
    """Bring the stored product table up to date with all batches delivered so
    far; nothing is written when each of them was applied before.  Batches later
    than all stored ones are applied on their own; the first load, and a batch
    that arrives after a later one, give the whole table anew."""
    spark = clean_products.sparkSession
    labels = sorted(str(r[0]) for r in clean_products.select("batch_label").distinct().collect())
    known = _applied(spark, path)
    fresh = [label for label in labels if label not in known]
    if not fresh:
        return
    if known and min(fresh) > max(known):
        table = spark.read.parquet(path)
        for label in fresh:
            table = stored_copy(product_upsert(table, clean_products, label), "product-upsert")
    else:
        table = product_table(clean_products)
    table.write.mode("overwrite").parquet(path)
    _log_applied(spark, path, labels)


def _applied(spark: SparkSession, path: str) -> set[str]:
    """Labels of the batches in a stored table; none if its last write didn't finish."""
    log = f"{path}_batches"
    if not (committed(spark, path) and committed(spark, log)):
        return set()
    return {r[0] for r in spark.read.parquet(log).collect()}


def _log_applied(spark: SparkSession, path: str, labels: list[str]) -> None:
    spark.createDataFrame([(x,) for x in labels], "batch_label string").write.mode("overwrite").parquet(f"{path}_batches")
