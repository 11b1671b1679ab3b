import corpus_pipeline
from pyspark.sql import functions as F

from .rows import prose

#: Columns with names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, row string, key string, part double, n_words string, spans string"


def documents(spark):
    """Documents made up for this test: two texts with one id, copies with and without ids, null and short texts, an invented password."""
    texts = [(1, prose(200, 1)), (1, prose(200, 2)), (2, prose(200, 3)), (3, prose(200, 3)), (None, prose(200, 4)), (None, prose(200, 4)), (4, None), (5, "short"),
             (6, prose(200, 5) + " password=hunter2hunter2 " + prose(20, 6))]
    texts += [(100 + i, prose(150, 100 + i)) for i in range(40)]
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", None, "x", "x", "x", 1.0, "x", "x") for i, t in texts], SCHEMA)


def test_stages_keep_columns_and_texts(spark, monkeypatch):
    docs = documents(spark)
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality_rules"](spark, docs, "")
    assert good.columns == docs.columns
    assert {r.text for r in docs.collect()} - {r.text for r in good.collect()} == {None, "short"}

    alone = stages["near_duplicates"](spark, docs, "")
    assert alone.columns == docs.columns
    assert sorted(r.text or "" for r in alone.collect() if r.text) == sorted({r.text for r in docs.collect() if r.text})

    clean = stages["secrets"](spark, docs, "").collect()
    assert len(clean) == docs.count() and not any("hunter2" in (r.text or "") for r in clean)

    mixed = stages["mixing"](spark, docs, "")
    assert mixed.columns == docs.columns
    words = mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()
    share = {r.source: r.n / sum(w.n for w in words) for r in words}
    assert share["s0"] > 2 * share["s1"] > 2 * share["s2"]

    packed = stages["packing"](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents(spark):
    docs = documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
