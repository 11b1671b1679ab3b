"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .components import connected_components
from .storage import stored

BITS = 64
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
FILTER_WORDS = 1 << 17


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    left = total = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    while left:
        some = np.fromiter(islice(hashes, HASHES_AT_ONCE), ">u8", min(left, HASHES_AT_ONCE))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        left -= len(some)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long, its bits as they are) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _segment_masks(max_bits: int) -> list[int]:
    """Per bit, the mask that keeps the rest of its segment.

    Fingerprints that differ in ``max_bits`` bits at most differ in one bit at
    most within one of ``max_bits // 2 + 1`` segments.
    """
    n = max_bits // 2 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    masks = []
    for lo, hi in zip(edges, edges[1:], strict=False):
        segment = (1 << hi) - (1 << lo)
        masks += [segment & ~(1 << bit) for bit in range(lo, hi)]
    return masks


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def linked_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect just those fingerprints that ``max_bits`` steps connect.

    ``distinct`` has one row per fingerprint. Each one is indexed under 64 keys:
    a segment with one of its bits left out. Two fingerprints close enough
    share a key, so an equality match on keys and a count of the differing bits
    find all links. A key shared by two fingerprints gives its pair at once.
    Those in more crowded keys are linked without forming pairs: two
    fingerprints are two bits apart at most if and only if both are within one
    bit of some value, and no value has over 65 fingerprints that near.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = F.array(*[F.struct(F.lit(i).alias("bit"), F.lit(_signed(m)).alias("mask")) for i, m in enumerate(_segment_masks(max_bits))])
    index = distinct.select("fingerprint", F.explode(masks).alias("m")).select(
        "fingerprint", F.xxhash64("m.bit", F.col("fingerprint").bitwiseAND(F.col("m.mask"))).alias("key"))
    keys = stored(index.groupBy("key").agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    pairs = keys.where("n = 2").select("a", "b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    if max_bits < 2:
        return pairs.distinct()
    crowded = _with_keys(index, keys.where("n > 2").select("key")).select("fingerprint").distinct()
    near = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    near = crowded.select("fingerprint", F.explode(near).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    stars = near.select("fingerprint", F.min("fingerprint").over(Window.partitionBy("value")).alias("b"))
    return pairs.union(stars.where("fingerprint != b")).distinct()


def _with_keys(index: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``index`` whose key is in ``keys``.

    A table of ``FILTER_WORDS`` words at most, with a bit set for each key, goes
    to all tasks first, so that most other rows aren't shuffled for the join.
    """
    word = F.pmod("key", F.lit(FILTER_WORDS)).alias("word")
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(key, 40) & 63 AS int))").alias("bit")
    marks = keys.select(word, bit).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    likely = index.select("*", word, bit).join(F.broadcast(marks), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
    return likely.select(index.columns).join(keys, "key")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's fingerprint and the component of near duplicates that it belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id among all documents reachable through
    links of ``max_bits`` differing bits or fewer. Only A-Z are lower-cased;
    words end at ASCII white space. Texts that are null or without words have
    fingerprint zero and link like any other. A repeated row keeps its rows. A
    null id stays null and names no component, unless all its members are null.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    member = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    first = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(first, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id")
