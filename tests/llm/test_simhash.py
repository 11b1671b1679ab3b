import random

import pytest
import xxhash

from stockpledge.llm.components import connected_components
from stockpledge.llm.simhash import fingerprint, linked_fingerprints, near_duplicates

from .rows import SCHEMA, odd_documents, prose


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest node reachable from each, by visiting all pairs."""
    root = {}
    for start in sorted(nodes):
        todo = [start] if start not in root else []
        while todo:
            x = todo.pop()
            if x not in root:
                root[x] = start
                todo += [y for y in nodes if y not in root and linked(x, y)]
    return root


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for _, text, *_ in odd_documents()[:15]:
        assert fingerprint(text.encode() if text is not None else None) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_what_all_pairs_connect(spark, max_bits):
    draw = random.Random(max_bits)
    values = {draw.getrandbits(64) - (1 << 63) for _ in range(60)} | {0, -1, 1, 3, -(1 << 63), (1 << 63) - 1}
    for centre in list(values)[:6]:
        values |= {centre ^ (1 << draw.randrange(62)) ^ (1 << draw.randrange(62)) ^ (draw.random() < 0.5) for _ in range(40)}
    near = components(values, lambda x, y: ((x ^ y) % (1 << 64)).bit_count() <= max_bits)
    links = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == near


def test_long_chains_and_stars_become_one_component(spark):
    edges = [(i, i + 1) for i in range(100, 300)] + [(1000, i) for i in range(1001, 1400)] + [(7, 7), (None, 3), (5, 4), (5, 4)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {i: 100 for i in range(101, 301)} | {i: 1000 for i in range(1001, 1400)} | {5: 4}


def test_documents_get_the_smallest_id_of_their_group(spark):
    near = prose(400, 9)
    rows = [*odd_documents(), *[(100 + i, near + " " * i, None, None, None, None, None, None, None) for i in range(30)]]
    docs = spark.createDataFrame(rows, SCHEMA)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows if r[0] is not None}
    wanted = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id is not None} == {i: (f"{prints[i]:016x}", wanted[i]) for i in prints}
    assert near_duplicates(docs.limit(0)).count() == 0
