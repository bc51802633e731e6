"""From raw documents to encoded training text.

Each stage takes the session, the documents that its predecessor kept, and the
folder of the tables, and returns a DataFrame; ``run`` writes every stage's
result to the shared folder and reads it back, so a lost executor never costs
more than one stage.  All stages but the last return the columns of the
documents table.

Whole texts are never sorted or joined to find out what to do with them.  What
a stage decides is a small table with a key for each document (ids may be
missing or repeated), and only documents that it may concern are joined with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.llm.bpe_codec import encode_texts
from aislekit.llm.marks import divided
from aislekit.llm.near_duplicates import near_duplicates
from aislekit.llm.personal_data import without_personal_data
from aislekit.llm.quality_rules import quality_verdicts
from aislekit.llm.queries import documents, tokenizer_file
from aislekit.llm.source_mixing import mix_sources, prose_weight, word_count
from aislekit.llm.stored import lasting, stored, working_tables


def keyed(docs: DataFrame) -> DataFrame:
    """Each document as one column ``doc``, with a ``key`` that only equal documents share."""
    key = F.xxhash64("doc_id", "text", "lang", F.col("lang").isNull(), "source")
    return docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that fail the fixed limits or are outliers of their language and source."""
    rows = keyed(docs)
    verdicts = quality_verdicts(rows.select("key", "doc.text", "doc.lang", "doc.source"), id_column="key")
    rejected = verdicts.where("not kept").select("key").distinct()
    concerned, others = divided(rows, rejected)
    return others.union(concerned.join(rejected, "key", "left_anti").select("doc", "key")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    rows = keyed(docs)
    with working_tables(spark):
        groups = near_duplicates(rows.select("key", "doc.text"), id_column="key").where("n_shingles > 0").groupBy("component_id", "key").agg(F.count("*").alias("times"))
        places = stored(groups.join(rows.select("key", "doc.doc_id").distinct(), "key").withColumn("place", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")), "places")
        first = places.groupBy("component_id").agg(F.min("place").alias("first"))
        is_first = F.col("key") == F.col("first.key")
        copies = lasting(places.join(first, "component_id").where(~is_first | (F.col("times") > 1)).select("key", is_first.alias("stays")), "copies")
    concerned, others = divided(rows, copies)
    unique = concerned.join(copies, "key", "left_anti").select("doc", "key")
    repeated = concerned.join(copies.where("stays"), "key", "left_semi").dropDuplicates(["key"]).select("doc", "key")
    return others.union(unique).union(repeated).select("doc.*")


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, by their kind."""
    cleaned = without_personal_data(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target size."""
    text = F.col("text")
    measured = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", word_count(text).alias("size"), prose_weight(text).alias("quality"))
    mixed = mix_sources(measured).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the tokens of each text."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mixing", mix_to_targets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; only the last stage's result is left behind."""
    docs = documents(spark, sf_dir)
    with working_tables(spark):
        for name, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        name, stage = STAGES[-1]
        return lasting(stage(spark, docs, sf_dir), name)
