import hashlib
import random

import numpy as np

from stockpledge.llm.periodic_runs import digests, find_runs, periodic_runs, without_repeats

from .rows import SCHEMA, odd_documents


def plain_runs(words, shortest):
    """Every run by trying all periods at all places."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(draw):
    """Words of a small alphabet with repeated stretches, made up for this test."""
    words = []
    for _ in range(draw.randint(0, 6)):
        part = draw.choices(range(draw.choice((1, 2, 3, 30))), k=draw.randint(1, 15))
        words += (part * draw.randint(1, 5))[: draw.randint(1, 60)]
    return words


def test_runs_match_trying_all_periods():
    draw = random.Random(5)
    for _ in range(3000):
        words, shortest = made_up(draw), draw.choice((2, 5, 12))
        assert find_runs(np.array(words, np.int64), shortest) == plain_runs(words, shortest), (words, shortest)
    assert find_runs(np.zeros(30_000, np.int64)) == [(0, 30_000, 1)]


def test_texts_and_digests(spark):
    loop = "so it goes on " * 4 + "and ends"
    docs = spark.createDataFrame([*odd_documents(), (100, loop, *[None] * 7)], SCHEMA)
    found = periodic_runs(docs)
    rows = {(r.doc_id, r.n_words): r for r in found.collect()}
    assert found.count() == docs.count()
    assert [tuple(x) for x in rows[100, 18].runs] == [(0, 16, 4)]
    assert rows[100, 18].collapsed == "so it goes on and ends"
    assert rows[10, 500].collapsed == "word"
    sums = {r.doc_id: r for r in digests(found).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(sums[100])[1:6] == (1, 0, 16, 4, 4000)
    assert (sums[100].runs_sha256, sums[100].collapsed_sha256) == (sha("0,16,4\n"), sha("so it goes on and ends"))
    assert tuple(sums[0])[1:] == (0, None, None, None, None, sha(""), sha(""))


def test_overlapping_runs_are_cut_once():
    words = b"a b a b a b a b a b a b b b b b b b b b b b b b b".split()
    numbers = np.array([0 if w == b"a" else 1 for w in words])
    runs = find_runs(numbers)
    dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
    assert without_repeats(words, runs) == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_no_rows(spark):
    assert digests(periodic_runs(spark.createDataFrame([], SCHEMA))).count() == 0
