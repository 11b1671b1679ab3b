from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockpledge.llm import mixing
from stockpledge.llm.words import word_count

from .rows import SCHEMA, odd_documents


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        share = (total - sum(full.values())) / max(sum(weight[s] for s in rest), 1)
        over = {s: most * sizes[s] for s in rest if share * weight[s] > most * sizes[s]}
        if not over:
            return full | {s: share * weight[s] for s in rest}
        full |= over


def mix(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("importance", F.lit(1.0))
    return mixing.mixed(docs, mixing.mixing_plan(docs)).collect()


@pytest.mark.parametrize("cells", [1024, 16])
def test_sources_come_near_their_targets(spark, monkeypatch, cells):
    monkeypatch.setattr(mixing, "CELLS", cells)
    monkeypatch.setattr(mixing, "CELL_ROWS", min(cells, 100))
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 7}", 1 + i * i % 301) for i in range(6000)]
    rows += [(10_000 + i, None, 5) for i in range(20)] + [(20_000, "empty", 0), (20_001, "one", 70), (None, "hot", 9)]
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, size in rows:
        sizes[source] += size
    found = mix(spark, rows)
    assert len(found) == len(rows)
    targets = plain_targets(sizes)
    for r in found:
        assert r.target == pytest.approx(targets[r.source], rel=1e-9)
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    for source, target in targets.items():
        assert abs(taken[source] - target) <= (301 if sizes[source] > 1000 else max(sizes[source] / 2, 5)), source
    assert sorted(map(str, mix(spark, rows[::-1]))) == sorted(map(str, found))


def test_likelier_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"), F.lit(10).alias("size"), F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0).alias("importance"))
    found = mixing.mixed(docs, mixing.mixing_plan(docs)).groupBy("source", "importance").agg(F.sum("copies").alias("n")).collect()
    n = {(r.source, r.importance): r.n for r in found}
    assert n["b", 4.0] > 1.5 * n["b", 1.0] and n["a", 4.0] > n["a", 1.0]


def test_odd_documents(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).select("doc_id", "source", word_count(F.col("text")).alias("size"), F.lit(1.0).alias("importance"))
    assert mixing.mixed(docs, mixing.mixing_plan(docs)).count() == docs.count()
    assert mixing.mixed(docs.limit(0), mixing.mixing_plan(docs.limit(0))).count() == 0
    repeated = docs.where("doc_id = 7").crossJoin(docs.select("source").limit(1).select(F.explode(F.sequence(F.lit(1), F.lit(3000))).alias("n"))).drop("n")
    assert {r.copies for r in mixing.mixed(repeated, mixing.mixing_plan(repeated)).collect()} == {1}


def test_inclusion_follows_importance(spark):
    """Of equally long documents, those of nine times the importance have about nine times the odds of being taken."""
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 12_000, "a").otherwise("b").alias("source"), F.lit(10).cast("long").alias("size"),
        F.when(F.col("id") % 2 == 0, 9.0).otherwise(1.0).alias("importance"))
    plan = mixing.mixing_plan(docs, weights=(3, 7))
    taken = mixing.mixed(docs, plan).where("source = 'a'").groupBy("importance").agg(F.avg("copies").alias("share")).collect()
    share = {r.importance: r.share for r in taken}
    assert share[1.0] + share[9.0] == pytest.approx(1.0, abs=0.01)
    assert share[9.0] / (1 - share[9.0]) / (share[1.0] / (1 - share[1.0])) == pytest.approx(9, rel=0.15)
