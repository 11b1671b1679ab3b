from collections import defaultdict

from stockpledge.llm.sharding import assign_shards

from .rows import SCHEMA, odd_documents


def check(rows, limit):
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    for name, members in shards.items():
        size = sum(r.bytes for r in members)
        assert {r.shard_bytes for r in members} == {size}
        assert size <= limit or len(members) == 1
        assert not any(other != name and other.startswith(name) for other in shards)
    for name in shards:
        if name:
            parent = sum(r.bytes for r in rows if r.shard.startswith(name[:-1]))
            assert parent > limit
    return shards


def test_only_oversized_shards_split(spark):
    docs = spark.createDataFrame([(i, "x" * (1 + i * i % 97)) for i in range(3000)], "doc_id long, text string")
    assert len(check(assign_shards(docs, 2000).collect(), 2000)) > 70


def test_a_key_over_the_limit_is_spread(spark):
    rows = [(7, "y" * 50)] * 2000 + [(i, "z" * 50) for i in range(100, 400)] + [(8, "w" * 9000)]
    check(assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5000).collect(), 5000)


def test_odd_documents(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    found = assign_shards(docs, 1000).collect()
    assert len(found) == docs.count()
    check(found, 1000)
    assert {r.shard for r in assign_shards(docs).collect()} == {""}
    assert assign_shards(docs.limit(0)).count() == 0
