"""Telling the language of texts by the rank order of their most frequent n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType
from pyspark.sql.window import Window

from .storage import stored

PROFILE_GRAMS = 1000
SAMPLE_DOCUMENTS = 2000
UNKNOWN = "und"
SPACE = 32
BITS = 21
CHARS_AT_ONCE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else SPACE for i in range(0x110000)], np.int64)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of one to three characters within the words of ``text``, as numbers, and how often each occurs.

    Letters are lower-cased; all else counts as one space, which begins and ends
    words and is part of their first and last runs.
    """
    codes = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for at in range(0, len(codes) - 2, CHARS_AT_ONCE):
        x = _letters()[codes[at : at + CHARS_AT_ONCE + 2]]
        a, b, c = x[:-2], x[1:-1], x[2:]
        middle = b != SPACE
        pairs = a << BITS | b
        found, n = np.unique(np.concatenate([b[middle], pairs[middle | (a != SPACE)], (pairs << BITS | c)[middle]]), return_counts=True)
        grams, counts = (found, n) if not at else _added([grams, found], [counts, n])
    return grams, counts


def _added(grams: Sequence[np.ndarray], counts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(grams), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def _sample(docs: DataFrame, most: int) -> DataFrame:
    """About ``most`` documents of each language, drawn by hash; all of a language with fewer.

    The shares are stored first, so that Spark knows their size and needn't
    shuffle the texts to meet them.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    share = stored(docs.groupBy("lang").agg((F.lit(float(most)) / F.count(F.lit(1))).alias("share")))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    return docs.join(share, "lang").where(draw < F.col("share")).select("lang", "text")


def language_profiles(docs: DataFrame, size: int = PROFILE_GRAMS, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The ``size`` most frequent n-grams of each language: ``lang``, ``gram``, ``place`` (from 0).

    ``docs`` has ``doc_id``, ``text`` and ``lang``. Counts cover the whole texts
    of about ``sample`` documents per language. Rows without language or text
    teach nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1)
            for lang in sorted(set(langs)):
                own = [gram_counts(texts[i].as_py()) for i, x in enumerate(langs) if x == lang]
                grams, counts = _added(*zip(*own, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "seen"])

    counts = _sample(docs, sample).mapInArrow(run, "lang string, gram long, seen long").groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("seen"), "gram")) - 1
    return counts.withColumn("place", place).where(F.col("place") < size).select("lang", "gram", "place")


class Profiles(NamedTuple):
    """All profiles in one list sorted by n-gram: which language has it, at which place."""

    langs: list[str]
    size: int
    grams: np.ndarray
    lang: np.ndarray
    place: np.ndarray

    def nearest(self, text: str) -> tuple[str, float]:
        """The language whose profile is least out of place with the text's own, and how near it is, from 0 to 1.

        Each of the text's most frequent n-grams is as far off as its two places
        differ, and ``size`` places if the language's profile lacks it. Equally
        frequent ones share their mean place.
        """
        grams, counts = gram_counts(text)
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        top = np.lexsort((grams, -counts))[: self.size]
        _, tied, many = np.unique(-counts[top], return_inverse=True, return_counts=True)
        own = (np.cumsum(many) - (many + 1) / 2)[tied]
        first, last = np.searchsorted(self.grams, grams[top], "left"), np.searchsorted(self.grams, grams[top], "right")
        n = last - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        near = self.size - np.abs(self.place[at] - np.repeat(own, n))
        score = np.bincount(self.lang[at], near, len(self.langs)) / (self.size * len(top))
        best = int(score.argmax())
        return self.langs[best], float(min(score[best], 1.0))


def collected(profiles: DataFrame, size: int = PROFILE_GRAMS) -> Profiles:
    """``language_profiles`` for use in tasks: ``size`` rows for each language at most, whatever the number of documents."""
    rows = profiles.toPandas().sort_values(["gram", "lang"])
    langs = sorted(set(rows["lang"]))
    return Profiles(langs, size, rows["gram"].to_numpy("i8"), np.searchsorted(np.array(langs, object), rows["lang"].to_numpy(object)) if langs else np.empty(0, "i8"), rows["place"].to_numpy("f8"))


def identify_languages(docs: DataFrame, learn_from: Column, keep: Sequence[str] = ("doc_id",), size: int = PROFILE_GRAMS, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred`` and ``score``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; the profiles are learned from
    the rows for which ``learn_from`` holds. Only the text decides on a row's
    language. Texts that are null or without letters get ``und`` and score 0, as
    all do if nothing could be learned. Equally near languages: the first in
    code-point order.
    """
    profiles = collected(language_profiles(docs.where(learn_from), size, sample), size)
    rows = docs.select(*keep, F.coalesce(F.col("text"), F.lit("")).alias("text"))
    schema = StructType(rows.schema.fields[:-1]).add("lang_pred", StringType()).add("score", DoubleType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(x.as_py()) for x in batch.column(batch.num_columns - 1)]
            made = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], schema.names)

    return rows.mapInArrow(run, schema)
