"""Mixing sources to target sizes by weighted random order.

Every document draws an exponential key, divided by its quality weight; taking
documents in ascending key order is sampling without replacement in which good
documents come early.  A source whose target exceeds its size is taken whole
as often as it fits, and only the remainder is selected in key order, up to
the word budget.

A source is never sorted as a whole.  Keys fall into buckets; bucket totals,
summed in order, show the one bucket in which a source's budget ends, and only
that bucket is sorted.  What the mix takes then follows from one cut-off for
each source, so documents are not moved.  Everything runs in Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.llm.stored import stored

#: Buckets for each unit of a key's logarithm.
KEY_BUCKETS = 1024
#: Characters that are rare in prose.
SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    """Runs of characters other than space and U+0009..U+000D; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """A quality weight from 0.1 to 1 that falls with the share of symbols."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    share = F.coalesce(symbols / F.greatest(F.length(text), F.lit(1)), F.lit(0.0))
    return F.greatest(F.lit(0.1), 1 - 10 * share)


def key_bucket(key: Column) -> Column:
    """The bucket of a key.

    The logarithm of an exponential key has a density of at most 1/e, whatever
    the document's weight, so no bucket can expect more than one in 2,700 documents
    of a source."""
    return F.floor(F.log(key) * KEY_BUCKETS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_epochs: int) -> DataFrame:
    """Add ``target`` to a table with one row for each source (source, source_size).

    The sources, by code point and null last, have the weights in turn.  They
    divide ``share`` of all sizes by weight; a target stops at ``most_epochs``
    times its source's size, and the others divide the rest."""
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
              .withColumn("most", F.col("source_size") * float(most_epochs)).withColumn("budget", F.sum("source_size").over(everything) * share))
    # Sources reach their limits in the order of limit to weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    onward = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    limited = ranked.withColumn("limited", F.col("most") <= left / onward * F.col("weight"))
    level = ((F.col("budget") - F.coalesce(F.sum(F.when(F.col("limited"), F.col("most"))).over(everything), F.lit(0.0)))
             / F.sum(F.when(~F.col("limited"), F.col("weight"))).over(everything))
    return limited.select("source", "source_size", F.when(F.col("limited"), F.col("most")).otherwise(level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most_epochs: int = 2, seed: int = 7,
                id_column: str = "doc_id", source_column: str = "source", size_column: str = "size", quality_column: str = "quality") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with a size in
    words and a quality weight above 0.

    ``copies`` is how often the mix takes the document: the whole epochs of its
    source, and one more if it is selected.  Sources are as described for
    ``source_targets``; null is a source of its own.  A null or negative size
    counts as 0, a null or non-positive weight as the smallest.  The draw
    depends on the seed, id and size only, so reruns agree and repeated rows
    are taken together; so are rows of equal size without an id.  Columns of
    the input that have a new column's name are replaced."""
    docs = docs.drop("source_size", "target", "copies")
    size = F.greatest(F.coalesce(docs[size_column], F.lit(0)), F.lit(0)).cast("long")
    quality = F.greatest(F.coalesce(docs[quality_column].cast("double"), F.lit(0.0)), F.lit(1e-3))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), docs[id_column], size), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = F.struct((-F.log(uniform) / quality).alias("key"), docs[id_column].alias("id"), size.alias("size"))

    keyed = stored(docs.select(docs[source_column].alias("source"), drawn.alias("drawn")).withColumn("bucket", key_bucket(F.col("drawn.key"))), "draws")
    buckets = keyed.groupBy("source", "bucket").agg(F.sum("drawn.size").alias("words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))

    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    started = buckets.withColumn("begin", upto - F.col("words"))
    last = (started.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source and b.begin < t.budget"))
            .groupBy("b.source").agg(F.max(F.struct("bucket", "begin", "budget")).alias("last")).select("source", "last.*"))
    inside = keyed.alias("k").join(last.alias("l"), F.expr("k.source <=> l.source and k.bucket = l.bucket"))
    upto = F.sum("drawn.size").over(Window.partitionBy("k.source").orderBy("drawn"))
    middle = F.col("begin") + upto - F.col("drawn.size") / 2
    cut = (inside.select("k.source", "drawn", "k.bucket", (middle <= F.col("budget")).alias("fits"))
           .groupBy("source").agg(F.max("bucket").alias("last_bucket"), F.max(F.when(F.col("fits"), F.col("drawn"))).alias("cut")))
    limits = stored(targets.alias("t").join(cut.alias("c"), F.expr("t.source <=> c.source"), "left")
                    .select(F.col("t.source").alias("limit_source"), "source_size", "target", "epochs", "last_bucket", "cut"), "limits")

    joined = docs.withColumn("drawn_key", drawn).join(limits, docs[source_column].eqNullSafe(F.col("limit_source")))
    selected = F.coalesce((key_bucket(F.col("drawn_key.key")) < F.col("last_bucket")) | (F.col("drawn_key") <= F.col("cut")), F.lit(False)).cast("long")
    return joined.withColumn("copies", F.col("epochs") + selected).drop("drawn_key", "limit_source", "epochs", "last_bucket", "cut")
