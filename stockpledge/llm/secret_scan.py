"""Finding secrets in every version of every document, scanning each text once."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored

#: A private key from its first line to its last. Headers and text in between may have dashes, but no other key starts there.
KEY_BLOCK = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) (?:[A-Z]+ )*PRIVATE KEY-----)[^-]*+)*+-----END (?:[A-Z]+ )*PRIVATE KEY-----)?")
#: Kind, pattern, and the least length of the match or of its last group. Kinds sort in this order.
RULES = (
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", r"AKIA[A-Z0-9]+", 16),
    ("hex", r"[0-9a-f]{32,}", 32),
    ("key_block", KEY_BLOCK, 0),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0),
    ("url_login", r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)", 0),
)
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
SPANS = "array<struct<kind: string, start: int, end: int>>"
LEDGER = f"blob binary, rules_version string, spans {SPANS}"


def text_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of every secret, by start and then kind.

    Matches of a kind are leftmost and don't overlap; those too short are left out.
    """
    found = []
    for order, (kind, pattern, least) in enumerate(RULES):
        for m in re.finditer(pattern, text):
            start, end = m.span(m.lastindex or 0)
            if end - start >= least:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def blob_id(text: Column) -> Column:
    """A text's address: the SHA-256 of its content, null counting as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _scan(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in text_spans(x.as_py() or "")] for x in batch.column(1)]
            version = pa.array([RULES_VERSION] * len(spans), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), version, pa.array(spans, kind)], ["blob", "rules_version", "spans"])

    return texts.select("blob", "text").mapInArrow(run, LEDGER)


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def blob_findings(versions: DataFrame, ledger: str | None = None) -> DataFrame:
    """``blob`` and ``spans`` of every text in ``versions`` (``doc_id``, ``text``), each scanned once.

    ``ledger`` is the path of a table with the result for each text (``blob``)
    and version of the rules. Only pairs missing there are scanned, and their
    results are added, so a daily run costs what is new that day. Without a
    path, the ledger starts empty and serves this call alone.
    """
    spark = versions.sparkSession
    rows = versions.select("doc_id", "text", blob_id(F.col("text")).alias("blob"))
    known = _ledger(spark, ledger) if ledger else None
    if known is not None:
        # Runs at the same time may both have entered a text.
        known = known.where(F.col("rules_version") == RULES_VERSION).select("blob", "spans").dropDuplicates(["blob"])
    holders = rows.groupBy("blob").agg(F.min("doc_id").alias("holder"))
    if known is not None:
        holders = holders.join(known, "blob", "left_anti")
    texts = rows.join(holders.withColumnRenamed("blob", "of_blob").hint("shuffle_hash"),
                      (F.col("blob") == F.col("of_blob")) & F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    new = _scan(texts).dropDuplicates(["blob"])
    if ledger is None:
        return stored(new).select("blob", "spans")
    new = stored(new)
    new.write.mode("append").parquet(ledger)
    new = new.select("blob", "spans")
    return new if known is None else known.union(new)


def scan_secrets(docs: DataFrame, ledger: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every row, empty where a text has no secret.

    Rows that repeat an id are versions of it: each gets the findings of its own
    text. A null text counts as empty.
    """
    versions = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = blob_findings(versions, ledger)
    return versions.select("doc_id", blob_id(F.col("text")).alias("blob")).join(found, "blob").select("doc_id", "spans")


def redacted(docs: DataFrame, found: DataFrame, text_col: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with each secret in ``text_col`` replaced by ``mark``; overlapping ones become one.

    ``found`` comes from ``blob_findings`` over the same texts.
    """
    marked = found.where(F.size("spans") > 0).select(F.col("blob").alias("__blob"), F.col("spans").alias("__spans"))
    rows = docs.join(marked, blob_id(F.col(text_col)) == F.col("__blob"), "left")
    text = f"`{text_col}`"
    cut = F.expr(f"""
        aggregate(__spans, named_struct('at', 0, 'text', ''),
                  (done, x) -> named_struct(
                      'at', greatest(done.at, x.end),
                      'text', if(x.start < done.at, done.text, concat(done.text, substring({text}, done.at + 1, x.start - done.at), '{mark}'))),
                  done -> concat(done.text, substring({text}, done.at + 1)))""")
    return rows.select(*[F.when(F.col("__blob").isNull(), F.col(text)).otherwise(cut).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
