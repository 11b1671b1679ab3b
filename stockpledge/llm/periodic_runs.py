"""Finding stretches of text that repeat themselves word for word, such as looping generated text."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12
RUNS = "array<struct<start: int, length: int, period: int>>"


def _with_equal_start(words: np.ndarray, width: int) -> bool:
    """Whether two places may share their next ``width`` words; never false if they do."""
    n = len(words) - width + 1
    if n < 2:
        return False
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    key = np.zeros(n, np.uint64)
    for i in range(width):
        key = key * np.uint64(0xD1342543DE82EF95) + mixed[i : i + n]
    key.sort()
    return bool((key[1:] == key[:-1]).any())


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of the next 1, 2, 4, ... words of each place, until no two places share a rank. Past the end is rank 0."""
    n, width = len(words), 1
    levels = [np.unique(words, return_inverse=True)[1].astype(np.int64) + 1]
    while levels[-1].max() < n:
        rank = levels[-1]
        pair = rank * (n + 1)
        pair[: n - width] += rank[width:]
        levels.append(np.unique(pair, return_inverse=True)[1].astype(np.int64) + 1)
        width *= 2
    return levels


def _suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of the text from there on, and the number of words that each shares with the next one."""
    levels = _ranks(words)
    order = np.argsort(levels[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        rank = np.append(levels[k], 0)
        same = rank[a] == rank[b]
        for x in (shared, a, b):
            x[same] += 1 << k
    return order, np.append(shared, 0)


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and then period.

    ``words`` has a number for each word. A run is a stretch of ``shortest``
    words or more that holds its period at least twice and that no neighbouring
    word continues.

    The stretch from ``x`` and the one from ``y`` are a maximal pair if they
    share their next ``depth`` words but neither the word after nor the one
    before. If they are ``depth`` words apart at most, all words from ``x`` to
    the end of the second stretch have period ``y - x``: a run, already at full
    length. Maximal pairs come from the tree of common beginnings (LCP
    intervals), built from its leaves: an interval's children differ in the word
    after, and the classes of starts by the word before tell where that differs
    too. Starts are kept in the order of the text with their class beside them.
    Only neighbours there can be the closest pair of a run, so an interval is
    merged by placing the starts of its smaller child among the others.
    Intervals of fewer than half of ``shortest`` words hold no run.
    """
    least = -(-shortest // 2)
    if not _with_equal_start(words, least):
        return []
    order, shared = (x.tolist() for x in _suffixes(words))
    before = [-1, *words.tolist()]
    periods: dict[tuple[int, int], int] = {}

    def pair(x: int, y: int, depth: int) -> None:
        period = y - x
        if period <= depth and period + depth >= shortest and before[x] != before[y]:
            place = (x, period + depth)
            if period < periods.get(place, period + 1):
                periods[place] = period

    def merged(starts: list[int], others: list[int], depth: int) -> list[int]:
        if len(starts) < len(others):
            starts, others = others, starts
        last = None
        for x in others:
            at = bisect_left(starts, x)
            if at and starts[at - 1] != last:
                pair(starts[at - 1], x, depth)
            if at < len(starts):
                pair(x, starts[at], depth)
            starts.insert(at, x)
            last = x
        return starts

    intervals: list[tuple[int, list[int]]] = []
    for place, depth in zip(order, shared, strict=True):
        starts = [place]
        while intervals and intervals[-1][0] > depth:
            inner, others = intervals.pop()
            starts = merged(others, starts, inner)
        if intervals and intervals[-1][0] == depth:
            starts = merged(intervals.pop()[1], starts, depth)
        if depth >= least:
            intervals.append((depth, starts))
    return sorted(((start, length, period) for (start, length), period in periods.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    kept, at = [], 0
    for first, last in sorted((start + period, start + length) for start, length, period in runs):
        if first > at:
            kept += words[at:first]
        at = max(at, last)
    return b" ".join(kept + words[at:])


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every row's text and the text without what they repeat.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` and ``length`` in
    words, ``period``; by start, then period) and ``collapsed``, the words joined
    by one space where each run keeps its first period. Words end at ASCII white
    space and compare as they are. A null text has no words. Repeated rows and
    ids each get a row. Each text is worked on by itself, in memory in
    proportion to its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())]))
        for batch in batches:
            counts, found, texts = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), shortest)
                counts.append(len(words))
                found.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs])
                texts.append(without_repeats(words, runs))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind), pa.array(texts, pa.binary())], ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    found = rows.mapInArrow(run, f"doc_id long, n_words long, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def digests(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``, the number of runs, the longest run and SHA-256 digests of runs and text.

    The longest run is the first of equally long ones, then that of the smallest
    period; its columns are null if there is none. ``exponent_milli`` is how
    often it holds its period, in thousandths. ``runs_sha256`` covers a line
    ``start,length,period`` for each run.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    length = -F.col("longest.less").cast("long")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").cast("long").alias("start"), length.alias("length"),
        F.col("longest.period").cast("long").alias("period"), F.expr("1000L * -longest.less div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
