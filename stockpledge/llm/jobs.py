"""One function per job, each over the whole tables ``<tables_dir>/<name>.parquet``.

They read ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``,
``embedding``). Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpledge.sources.tables import table_path

from . import language_id, mixing, neighbours, packing, quality_rules, secret_scan, sharding, simhash, site_quality, tokens
from .words import word_count


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of at most 64 MiB of text that each document belongs to."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good and not toxic, its source taken as the host and its language as the path."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return site_quality.classify(docs, labels)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of 4096."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokens.tokenizer_file("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return tokens.count_tokens(_table(spark, tables_dir, "documents"), tokens.tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language by its text; a quarter of the documents is held out from learning, for measuring."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return language_id.identify_languages(docs, ~F.col("held_out"), ["doc_id", "held_out"])


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = mixing.stored(docs.withColumn("importance", mixing.context_importance(F.col("size"))))
    return mixing.mixed(docs, mixing.mixing_plan(docs)).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    return quality_rules.judged(docs.select("doc_id", "text"), keep=["doc_id"])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts, a digest of the three basic kinds, and all spans."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, basic),
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
