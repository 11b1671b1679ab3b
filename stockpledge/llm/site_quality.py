"""Document quality from a trained classifier, the site and the section of the site."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

MARKS = b"#*$%&|<>!"
TELLING_WORDS = 5_000
FEWEST_DOCUMENTS = 5
FEATURES = ("one", "length", "short", "word_length", "marks", "many_marks", "capitals", "variety", "monotony", "repeated_lines", "worst_word", "bad_words")


def text_features(text: bytes | None, badness: Mapping[bytes, float]) -> list[float]:
    """What the classifier sees of a text; ``badness`` has the log odds of telling words."""
    text = text or b""
    words = text.split()
    if not words:
        return [1.0] + [0.0] * (len(FEATURES) - 1)
    n, chars = len(words), sum(map(len, words))
    head = text.lower().split()
    distinct = set(head)
    marks = (len(text) - len(text.translate(None, MARKS))) / n
    capitals = (len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / chars
    lines = [x for x in text.split(b"\n") if x.strip()]
    odds = [badness[w] for w in {w.strip(b".,") for w in distinct} if w in badness]
    variety = len(distinct) / n ** 0.8
    return [
        1.0, np.log(n) / 5, max(0.0, 3 - np.log(n)), abs(chars / n - 6) / 4, min(marks, 1.0), float(marks > 0.15), min(2 * capitals, 1.0),
        min(variety, 2.0), max(0.0, 0.5 - variety) * 2, 1 - len(set(lines)) / len(lines), max(odds, default=0.0) / 3, min(sum(x for x in odds if x > 2), 12.0) / 6]


def word_badness(texts: DataFrame) -> dict[bytes, float]:
    """Log odds of bad against good documents that have a word, for the ``TELLING_WORDS`` most telling words of a labelled sample.

    A word counts if ``FEWEST_DOCUMENTS`` of the sample have it.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D.,]+"))
    seen = texts.select("good", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum((~F.col("good")).cast("int")).alias("bad"), F.sum(F.col("good").cast("int")).alias("fine"))
    of = texts.agg(F.sum((~F.col("good")).cast("int")).alias("bad"), F.sum(F.col("good").cast("int")).alias("fine")).first()
    if not of["bad"] or not of["fine"]:
        return {}
    odds = F.log((F.col("bad") + 0.5) / (of["bad"] + 1)) - F.log((F.col("fine") + 0.5) / (of["fine"] + 1))
    telling = seen.where((F.col("word") != "") & (F.col("bad") + F.col("fine") >= FEWEST_DOCUMENTS)).withColumn("odds", odds)
    top = telling.orderBy((F.abs("odds") * F.sqrt(F.col("bad") + F.col("fine"))).desc(), "word").limit(TELLING_WORDS)
    return {row["word"].encode(): row["odds"] for row in top.select("word", "odds").collect()}


def with_features(docs: DataFrame, badness: Mapping[bytes, float]) -> DataFrame:
    """``docs`` (``text`` last) with ``features`` in place of the text."""
    kept = docs.drop("text").schema
    names = kept.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([text_features(x.as_py(), badness) for x in batch.column(batch.num_columns - 1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*names, "features"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", features array<double>"
    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, schema)


def logistic_weights(x: np.ndarray, good: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (good - p) - penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _shrunk(total: Column, rows: Column, prior: Column, strength: float) -> Column:
    return (total + strength * prior) / (rows + strength)


def prior_strength(groups: DataFrame) -> float:
    """How many documents the prior of a group counts for, by the method of moments.

    ``groups`` has per group the ``rows``, ``total`` and ``squares`` of its
    documents' probabilities, and the ``prior``. The less groups differ beyond
    what chance explains, the more the prior counts.
    """
    gap = F.col("total") / F.col("rows") - F.col("prior")
    within = F.col("squares") - F.col("total") * F.col("total") / F.col("rows")
    found = groups.agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("groups"), F.sum(within).alias("within"), F.sum(F.col("rows") * gap * gap).alias("between")).first()
    if not found["rows"] or found["rows"] <= found["groups"]:
        return 10.0
    noise = found["within"] / (found["rows"] - found["groups"])
    spread = (found["between"] - found["groups"] * noise) / found["rows"]
    return min(max(noise / spread, 1.0), 1000.0) if spread > 0 else 1000.0


def classify(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """The probability that each document is good, given its text, host and path.

    ``docs`` has ``doc_id``, ``host``, ``path`` and ``text``; ``labels`` has
    ``doc_id`` and ``good``. A classifier is fitted on ``most_labelled``
    documents at most, drawn by hash. Its probabilities, summed per host and per
    path over all documents, give each site a rate of good documents: a path's
    rate is drawn towards its host's, a host's towards the overall rate, and the
    more so the fewer documents there are. The document's own evidence, less
    its share in those sums, then updates the rate of its path.

    Returns ``doc_id``, ``text_quality``, ``host_quality``, ``path_quality``,
    ``quality`` and ``kept`` (``quality`` is at least one half). Null hosts and
    paths are groups of their own; a null text counts as empty. Without labels
    of both kinds, every quality is one half.
    """
    sample = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").select("doc_id", "good").orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most_labelled)
    sample = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(stored(sample)), "doc_id").select("good", "text"))
    badness = word_badness(sample)
    fitted = with_features(sample, badness).toPandas()
    both = fitted["good"].nunique() == 2
    weights = logistic_weights(np.array(fitted["features"].tolist()), fitted["good"].to_numpy(float)) if both else np.zeros(len(FEATURES))
    score = sum((F.get("features", F.lit(i)) * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    rows = stored(with_features(docs.select("doc_id", "host", "path", "text"), badness).select(
        "doc_id", "host", "path", (1 / (1 + F.exp(-F.greatest(F.lit(-8.0), F.least(F.lit(8.0), score))))).alias("text_quality")))

    sums = [F.sum("text_quality").alias("total"), F.sum(F.col("text_quality") ** 2).alias("squares"), F.count(F.lit(1)).alias("rows")]
    paths = rows.groupBy("host", "path").agg(*sums)
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("total", "squares", "rows")])
    whole = hosts.agg(F.sum("total") / F.sum("rows")).first()[0] or 0.5
    hosts = hosts.withColumn("prior", F.lit(whole))
    host_strength = prior_strength(hosts)
    hosts = hosts.select(F.col("host").alias("of_host"), _shrunk(F.col("total"), F.col("rows"), F.col("prior"), host_strength).alias("host_quality"))
    paths = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host").withColumn("prior", F.col("host_quality")))
    path_strength = prior_strength(paths)
    paths = paths.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "host_quality", "total", "rows")

    found = rows.join(paths, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
    others = _shrunk(F.col("total") - F.col("text_quality"), F.col("rows") - 1, F.col("host_quality"), path_strength)
    found = found.withColumn("path_quality", F.greatest(F.lit(0.01), F.least(F.lit(0.99), others)))
    odds = lambda p: F.log(p / (1 - p))
    posterior = odds(F.col("text_quality")) + odds(F.col("path_quality")) - odds(F.lit(min(max(whole, 0.01), 0.99)))
    return found.withColumn("quality", 1 / (1 + F.exp(-posterior))).select(
        "doc_id", "text_quality", "host_quality", "path_quality", "quality", (F.col("quality") >= 0.5).alias("kept"))
