import numpy as np
from pyspark.sql import functions as F

from stockpledge.llm.neighbours import DEGREE, nearest_neighbours, search

SCHEMA = "vec_id long, embedding array<float>, id string, distance int"


def test_recall_and_exact_scores(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(4000, 24)).astype("f4")
    x[3000:3300] = x[3000] + draw.normal(size=(300, 24)).astype("f4") * 1e-3
    x[3500:3700] = x[3500]
    rows = [(i, v.tolist(), "clash", None) for i, v in enumerate(x)]
    rows += [(9000, None, "", 1), (9020, [0.0] * 24, "", 1), (9040, [float("nan")] * 24, "", 1), (9060, [None] * 24, "", 1)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    answers = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        answers.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(answers) == set(range(0, 4000, 20))
    hits = 0
    for q, got in answers.items():
        far = np.linalg.norm(x.astype("f8") - x[q].astype("f8"), axis=1)
        best = sorted((d, i) for i, d in enumerate(far) if i != q)[:10]
        assert got == sorted(got) and len(got) == 10
        assert all(abs(d - far[i]) < 1e-12 for d, i in got)
        hits += len({i for _, i in got} & {i for _, i in best})
    assert hits >= 0.9 * 10 * len(answers)


def test_recall_in_a_large_group_of_nearly_equal_vectors(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(4000, 8)) * 0.08
    x[:3500] = x[0] + draw.normal(size=(3500, 8)) * 1e-6
    x[3999] = 1e5  # must not blur the distances between the others
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for q in range(0, 3500, 50):
        best = np.argsort(np.linalg.norm(x - x[q], axis=1), kind="stable")
        hits += len({r.vec_id for r in found if r.query_id == q} & {i for i in best[:11].tolist() if i != q})
    assert hits >= 0.97 * 10 * 70


def test_a_node_that_many_link_to_keeps_its_own_links(spark):
    near = range(1, DEGREE + 1)
    links = [(0, i) for i in near] + [(i, 0) for i in range(1000, 2000)]
    nodes = [(i, np.array([float(i)]).tobytes()) for i in [0, *near, *range(1000, 2000)]]
    vectors = spark.createDataFrame(nodes, "id long, vector binary")
    found = search(vectors, vectors.where("id = 0").withColumnRenamed("id", "query_id"), spark.createDataFrame(links, "id long, other long"), entries=1)
    assert {*near} <= {r.id for r in found.collect()}


def test_few_rows(spark):
    rows = [(0, [1.0, 2.0], "", 1), (1, [1.0, 2.0], "", 1), (20, [3.0, 2.0], "", 1)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(0, 1, 1, 0.0), (0, 2, 20, 2.0), (20, 1, 0, 2.0), (20, 2, 1, 2.0)]
    for n in (0, 1):
        assert nearest_neighbours(spark.createDataFrame(rows[:n], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
