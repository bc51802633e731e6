"""The corpus operators over stored tables.

Each function takes the session and the folder of the tables
(``<folder>/<name>.parquet``) and returns one row for each document, page or
result.  Tokenizer files are looked up in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.llm.bpe_codec import decode_texts, encode_texts
from aislekit.llm.centroid_clusters import cluster_vectors
from aislekit.llm.exact_search import highest_products
from aislekit.llm.hard_negatives import hard_negatives
from aislekit.llm.html_text import page_texts
from aislekit.llm.near_duplicates import near_duplicates
from aislekit.llm.personal_data import KINDS, personal_data
from aislekit.llm.quality_classifier import fit_quality, quality_scores
from aislekit.llm.quality_classifier import held_out as quality_held_out
from aislekit.llm.quality_rules import quality_verdicts
from aislekit.llm.source_mixing import mix_sources, prose_weight, word_count
from aislekit.llm.stored import stored
from aislekit.llm.token_counts import token_counts
from aislekit.llm.toxicity import fit_toxicity, held_out, toxicity_scores
from aislekit.llm.web_archives import read_archives, write_archives
from aislekit.sources.tables import table_path

#: Context length against which documents are measured.
TOKEN_LIMIT = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document and whether they exceed the context length."""
    return token_counts(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), TOKEN_LIMIT)


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    encoded = encode_texts(documents(spark, tables_dir).select("doc_id", "text"), tokenizer)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"), "ids")
    return decode_texts(digests, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near duplicates of each document."""
    return near_duplicates(documents(spark, tables_dir))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    text = F.col("text")
    measured = stored(documents(spark, tables_dir).select("doc_id", "source", word_count(text).alias("size"), prose_weight(text).alias("quality")), "sizes")
    return mix_sources(measured).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return read_archives(write_archives(pages), payloads=False).drop("url", "payload")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of each document and whether it is kept."""
    return quality_verdicts(documents(spark, tables_dir))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that never sees the labels of held-out documents."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scores = toxicity_scores(docs, fit_toxicity(docs, labels.where(~held_out(F.col("doc_id")))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), F.size("offending").alias("n_offending"))


def page_visible_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of each web page."""
    return page_texts(spark.read.parquet(table_path(tables_dir, "pages")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    whole = whole_vectors(spark, tables_dir, 64)
    return highest_products(whole, whole.where("vec_id % 20 = 0"))


def whole_vectors(spark: SparkSession, tables_dir: str, scale: int, *others: Column) -> DataFrame:
    """The vectors without null or infinite components, times ``scale`` and rounded down."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return vectors.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"), *others)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth vector.

    Every seventh vector gets the next label, as a stand-in for wrong labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(whole_vectors(spark, tables_dir, 256, label.alias("label")), "vec_id % 50 = 0")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each vector of 64 components, with digests of the final centroids."""
    clustered, centroids = cluster_vectors(whole_vectors(spark, tables_dir, 64), width=64)
    clustered = stored(clustered, "clusters")
    # One row for each of the 16 clusters.
    sums = dict(clustered.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    rows = [(cluster, total, sum(sums.values()), digests[cluster]) for cluster, total in sums.items()]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clustered.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, by a model that never sees the labels of held-out documents."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scores = quality_scores(docs, fit_quality(docs, labels.where(~quality_held_out(F.col("doc_id")))))
    return scores.select("doc_id", quality_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data(documents(spark, tables_dir))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*KINDS)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
