"""From raw documents to packed training sequences.

``run`` applies the ``STAGES`` in order to ``<tables_dir>/documents.parquet``.
Each stage gets all that the one before kept, as a table read back from disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpledge.llm import mixing, packing, quality_rules, secret_scan, simhash, tokens
from stockpledge.llm.storage import stored
from stockpledge.llm.words import word_count


def whole_row() -> Column:
    """All columns as one, so that none can clash with a stage's own."""
    return F.struct("*").alias("row")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents that the quality rules find good."""
    return quality_rules.judged(docs.select("text", whole_row()), keep=["row"]).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates, whatever the documents' ids."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), whole_row()))
    groups = simhash.near_duplicates(rows.select("key", "row.text"), id_col="key")
    return rows.join(groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")), "key").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces every secret in the texts by a mark."""
    return secret_scan.redacted(docs, secret_scan.blob_findings(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and drops documents so that each source has its target share of the words."""
    size = word_count(F.col("text"))
    sized = docs.select("doc_id", "source", size.alias("size"), mixing.context_importance(size).alias("importance"), whole_row())
    plan = mixing.mixing_plan(stored(sized.drop("row")))
    taken = mixing.mixed(sized, plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts the documents into token pieces and packs them into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokens.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
