"""Approximate nearest neighbours through a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

DEGREE = 24
FIRST_BLOCK = 256
FIRST_TURNS = 4
FOUND_IN_A_PLACE = 8
QUERIES_AT_ONCE = 8192
LINKS = "id long, other long, distance double"


def _gaps(vectors: pa.Array) -> np.ndarray:
    """Squared distances between all vectors, infinite from one to itself.

    The median is taken off first: where most vectors are nearly equal, what is
    left of them is small, and so are the rounding errors of their distances.
    """
    x = np.stack([np.frombuffer(v, "<f8") for v in vectors.to_pylist()])
    x = x - np.median(x, axis=0)
    squares = (x * x).sum(axis=1)
    gaps = np.maximum(squares[:, None] + squares[None] - 2 * (x @ x.T), 0)
    np.fill_diagonal(gaps, np.inf)
    return gaps


def _links(ids: np.ndarray, gaps: np.ndarray, most: int, reach: np.ndarray | None = None) -> list[np.ndarray]:
    """Each row's nearest ``most`` others, if nearer than its ``reach``."""
    most = min(most, len(ids) - 1)
    near = np.argpartition(gaps, most - 1, axis=1)[:, :most]
    far = np.take_along_axis(gaps, near, axis=1)
    good = far < (np.inf if reach is None else reach[:, None])
    own = np.broadcast_to(ids[:, None], near.shape)
    good &= own != ids[near]
    return [own[good], ids[near][good], far[good]]


def _batch(found: list[list[np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "other", "distance"])


def _first_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within blocks of rows that follow each other."""
    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), batch.column(1)
        starts = [i for i in range(0, len(ids), FIRST_BLOCK) if len(ids) - i > 1]
        yield _batch([_links(ids[i : i + FIRST_BLOCK], _gaps(vectors[i : i + FIRST_BLOCK]), DEGREE // FIRST_TURNS) for i in starts])


def _local_joins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """New links among the neighbours of each node: those that beat what a neighbour has."""
    for batch in batches:
        found = []
        for ids, reach, vectors in zip(*(batch.column(i) for i in range(3)), strict=True):
            if len(ids) > 1:
                found.append(_links(ids.values.to_numpy(), _gaps(vectors.values), FOUND_IN_A_PLACE, reach.values.to_numpy()))
        yield _batch(found)


def _nearest(links: DataFrame, most: int) -> DataFrame:
    best = Window.partitionBy("id").orderBy("distance", "other")
    return links.groupBy("id", "other").agg(F.min("distance").alias("distance")).withColumn(
        "nth", F.row_number().over(best)).where(F.col("nth") <= most).drop("nth")


def neighbour_graph(vectors: DataFrame, rounds: int = 8, degree: int = DEGREE) -> DataFrame:
    """Links from each node to about its ``degree`` nearest (``id``, ``other``, squared ``distance``), by NN-descent.

    ``vectors`` has ``id`` and ``vector`` (little-endian doubles), unrounded, so
    that nearly equal vectors keep their order. Nodes start with the nearest in
    a few random blocks. Each round joins links with the vectors at their ends and compares every node's neighbours, in both directions, with
    each other: neighbours of neighbours are likely neighbours. No node is
    compared in more than three times ``degree`` places a round, however many
    nodes it is near to. It ends early once under one link in thirty is new.
    """
    first = [vectors.orderBy(F.xxhash64("id", F.lit(turn))).mapInArrow(_first_links, LINKS) for turn in range(FIRST_TURNS)]
    links = stored(_nearest(reduce(DataFrame.union, first), degree))
    for turn in range(rounds):
        some = Window.partitionBy("other").orderBy(F.xxhash64("id", F.lit(turn)), "id")
        used = links.withColumn("nth", F.row_number().over(some)).where(F.col("nth") <= 2 * degree)
        places = used.select(F.col("id").alias("place"), F.col("other").alias("id")).union(
            used.where(F.col("nth") <= degree).select(F.col("other").alias("place"), "id")).distinct()
        reach = links.groupBy("id").agg(F.max("distance").alias("reach"))
        members = places.join(vectors.join(reach, "id"), "id")
        meeting = members.groupBy("place").agg(*[F.collect_list(c).alias(c) for c in ("id", "reach", "vector")])
        found = meeting.select("id", "reach", "vector").mapInArrow(_local_joins, LINKS)
        before = links
        links = stored(_nearest(links.union(found), degree))
        new = links.join(before, ["id", "other"], "left_anti").count()
        if new * 30 < links.count():
            break
    return links


def _measured(pairs: DataFrame, vectors: DataFrame, asked: dict[int, int], wanted: np.ndarray) -> DataFrame:
    """``query_id``, ``id`` and exact ``distance`` of each pair; ``wanted`` has the queries' vectors at the places given by ``asked``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for node, queries, vector in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                gaps = wanted[[asked[q] for q in queries]] - np.frombuffer(vector, "<f8")
                found.append([np.array(queries), np.full(len(queries), node), np.sqrt((gaps * gaps).sum(axis=1))])
            yield _batch(found).rename_columns(["query_id", "id", "distance"])

    return pairs.groupBy("id").agg(F.collect_list("query_id").alias("queries")).join(vectors, "id").select(
        "id", "queries", "vector").mapInArrow(run, "query_id long, id long, distance double")


def _ways(graph: DataFrame) -> DataFrame:
    """All links of each node (``id``, ``other``), and up to four times ``DEGREE`` of those that point to it, turned round."""
    few = Window.partitionBy("other").orderBy(F.xxhash64("id"), "id")
    back = graph.withColumn("nth", F.row_number().over(few)).where(F.col("nth") <= 4 * DEGREE)
    return graph.select("id", "other").union(back.select("other", "id")).distinct()


def search(vectors: DataFrame, queries: DataFrame, graph: DataFrame, beam: int = 128, rounds: int = 8, entries: int = 64) -> DataFrame:
    """``query_id``, ``id`` and ``distance`` of the ``beam`` nearest nodes found for each query, by greedy search.

    ``vectors`` (``id``, ``vector``) and ``queries`` (``query_id``, ``vector``)
    hold little-endian doubles. A search starts at the node of its own id, if
    there is one, and at ``entries`` nodes drawn by hash. Each round follows the
    links of the nearest nodes not yet followed, in both directions, and keeps
    the ``beam`` nearest. Queries go in blocks of about ``QUERIES_AT_ONCE``,
    whose vectors every task gets.
    """
    ways = stored(_ways(graph))
    gates = [row["id"] for row in vectors.select("id").orderBy(F.xxhash64("id"), "id").limit(entries).collect()]
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect()
        if rows:
            asked = {row["query_id"]: i for i, row in enumerate(rows)}
            wanted = np.stack([np.frombuffer(row["vector"], "<f8") for row in rows])
            found.append(_searched(vectors, ways, asked, wanted, gates, beam, rounds))
    return reduce(DataFrame.union, found) if found else queries.select("query_id", F.col("query_id").alias("id"), F.lit(0.0).alias("distance"))


def _searched(vectors: DataFrame, ways: DataFrame, asked: dict[int, int], wanted: np.ndarray, gates: list[int], beam: int, rounds: int) -> DataFrame:
    starts = vectors.sparkSession.createDataFrame([(q,) for q in asked], "query_id long").select(
        "query_id", F.explode(F.array_distinct(F.concat(F.array("query_id"), F.array(*map(F.lit, gates))))).alias("id"))
    found = stored(_measured(starts, vectors, asked, wanted).withColumn("followed", F.lit(False)))
    nearest = Window.partitionBy("query_id").orderBy("distance", "id")
    for _ in range(rounds):
        front = found.where("NOT followed").select("query_id", "id")
        steps = front.join(ways, "id").select("query_id", F.col("other").alias("id")).distinct().join(found, ["query_id", "id"], "left_anti")
        both = found.withColumn("followed", F.lit(True)).union(_measured(steps, vectors, asked, wanted).withColumn("followed", F.lit(False)))
        found = stored(both.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= beam).drop("nth"))
        if found.where("NOT followed").isEmpty():
            break
    return found.drop("followed")


def nearest_neighbours(embeddings: DataFrame, is_query, nearest: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``nearest`` other rows of each row for which the column ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    Euclidean distance; ties go to the smaller id. Equal vectors are one node of
    the graph and stand for up to ``nearest`` + 1 rows each in an answer. Rows
    whose vector is null, zero or has null or non-finite components take no
    part; all others must have as many components as each other.
    """
    values = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    whole = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(values, lambda x: x != 0)
    rows = embeddings.where(whole).select(F.col(id_col).cast("long").alias("vec_id"), is_query.alias("is_query"), values.alias("values"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = [(v.values.to_numpy() + 0.0).astype("<f8") for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([v.tobytes() for v in exact], pa.binary())], ["vec_id", "is_query", "vector"])

    rows = stored(rows.mapInArrow(run, "vec_id long, is_query boolean, vector binary"))
    nodes = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("id")).select("id", "vector"))
    graph = neighbour_graph(nodes)
    member = rows.join(nodes, "vector").select("id", "vec_id", "is_query")
    asked = stored(member.where("is_query").select("id", F.col("vec_id").alias("asking")).distinct())
    queries = nodes.join(asked.select("id").distinct(), "id").select(F.col("id").alias("query_id"), "vector")
    found = search(nodes, queries, graph)
    first = Window.partitionBy("id").orderBy("vec_id")
    answers = member.select("id", "vec_id").withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= nearest + 1).drop("nth")
    ranked = asked.withColumnRenamed("id", "query_id").join(found, "query_id").join(answers, "id").where("vec_id != asking")
    order = Window.partitionBy("asking").orderBy("distance", "vec_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        F.col("asking").alias("query_id"), "rank", "vec_id", F.col("distance").alias("score"))
