"""Dealing documents into shards of limited size by extendible hashing."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

FINER_BITS = 3
MOST_BITS = 24


def assign_shards(docs: DataFrame, limit_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``bytes``, ``shard`` and ``shard_bytes`` of every row.

    A shard holds the documents whose hashed id starts with certain bits, which
    are its name. Only shards over ``limit_bytes`` split on another bit, so a
    growing table moves few documents. ``bytes`` counts a text's UTF-8, null as
    none. Rows that repeat an id hash alike; where they alone are over the
    limit, further bits come from a number that each row got when it was
    stored. A single row over the limit is a shard of its own.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64(id_col).alias("address"), F.xxhash64(F.monotonically_increasing_id()).alias("row_hash"), F.lit("").alias("parent")))
    placed = []
    while (largest := rows.groupBy("parent").agg(F.sum("bytes").alias("bytes")).agg(F.max("bytes")).first()[0]) is not None:
        bits = min(MOST_BITS, ceil(log2(largest / limit_bytes)) + FINER_BITS) if largest > limit_bytes else 0
        dealt = stored(_dealt(rows, _directory(rows, limit_bytes, bits), bits))
        placed.append(dealt.where("shard IS NOT NULL").select("doc_id", "bytes", "shard", "shard_bytes"))
        rows = dealt.where("shard IS NULL").select("doc_id", "bytes", F.col("next_address").alias("address"), "row_hash", F.col("next_parent").alias("parent"))
    out = placed[0] if placed else rows.select("doc_id", "bytes", F.col("parent").alias("shard"), F.col("bytes").alias("shard_bytes"))
    for more in placed[1:]:
        out = out.union(more)
    return out


def _cell(bits: int):
    """The first ``bits`` bits of the address."""
    return F.shiftrightunsigned("address", 64 - bits) if bits else F.lit(0).cast("long")


def _directory(rows: DataFrame, limit_bytes: int, bits: int) -> DataFrame:
    """For each cell of ``bits`` address bits, the shortest prefix that fits into a shard; null if even the cell is too large.

    Rows are summed once, per cell; prefixes add up the sums of their cells.
    """
    cells = rows.groupBy("parent", _cell(bits).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"), (F.min("address") == F.max("address")).alias("one_key"))
    prefixes = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    fitting = prefixes.groupBy("parent", "depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")).where(
        (F.col("shard_bytes") <= limit_bytes) | (F.col("shard_rows") == 1))
    least = prefixes.join(fitting, ["parent", "depth", "prefix"]).groupBy("parent", "cell").agg(
        F.min(F.struct("depth", "prefix", "shard_bytes")).alias("found"))
    name = lambda number, depth: F.concat("parent", F.when(F.lit(depth) > 0 if isinstance(depth, int) else depth > 0, F.lpad(F.conv(number.cast("string"), 10, 2), depth, "0")).otherwise(""))
    return cells.join(least, ["parent", "cell"], "left").select(
        F.col("parent").alias("of_parent"), F.col("cell").alias("of_cell"), "one_key",
        F.when(F.col("found").isNotNull(), name(F.col("found.prefix"), F.col("found.depth"))).alias("shard"),
        F.col("found.shard_bytes").alias("shard_bytes"), name(F.col("cell"), F.lit(bits)).alias("next_parent"))


def _dealt(rows: DataFrame, directory: DataFrame, bits: int) -> DataFrame:
    return rows.join(directory, (F.col("parent") == F.col("of_parent")) & (_cell(bits) == F.col("of_cell"))).withColumn(
        "next_address", F.when(F.col("one_key"), F.col("row_hash")).otherwise(F.xxhash64("address")))
