import random

from pyspark.sql import functions as F

from stockpledge.llm.site_quality import classify

from .rows import SCHEMA, odd_documents, prose


def made_up(n):
    """Documents of good and bad sites; bad texts have a telling word or marks."""
    draw = random.Random(3)
    for i in range(n):
        host = f"h{i % 10}"
        bad = draw.random() < (0.7 if i % 10 == 0 else 0.1)
        text = prose(60, i)
        yield i, host, f"p{i % 3}", f"{text} rubbish nonsense" if bad and i % 2 else text.replace(" ", "## ") if bad else text, not bad


def test_held_out_accuracy_and_site_rates(spark):
    rows = [*made_up(1500)]
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, host string, path string, text string")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] % 3], "doc_id long, good boolean")
    found = {r.doc_id: r for r in classify(docs, labels).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert sum(found[r[0]].kept == r[4] for r in held_out) >= 0.95 * len(held_out)
    assert found[0].host_quality < 0.5 < found[1].host_quality


def test_odd_documents(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), "text")
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(10)] + [(None, True), (3, None)], "doc_id long, good boolean")
    assert classify(docs, labels).count() == docs.count()
    assert {r.quality for r in classify(docs, labels.limit(0)).collect()} == {0.5}
    assert classify(docs.limit(0), labels).count() == 0


def test_few_labels_of_both_kinds_teach_something(spark):
    rows = [(i, None, None, prose(50, i) if i % 2 else "x# $$ " * 30) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, host string, path string, text string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(6)], "doc_id long, good boolean")
    found = {r.doc_id: r.text_quality for r in classify(docs, labels).collect()}
    assert min(found[i] for i in (1, 3, 5)) > 0.5 > max(found[i] for i in (0, 2, 4))
