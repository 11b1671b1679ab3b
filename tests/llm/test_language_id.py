import random
from collections import Counter

from pyspark.sql import functions as F

from stockpledge.llm import language_id
from stockpledge.llm.jobs import document_languages
from stockpledge.llm.language_id import collected, gram_counts, identify_languages, language_profiles

from ..conftest import data_dir
from .rows import SCHEMA, odd_documents


def plain_grams(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = [f" {w} " for w in words]
    return Counter(w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1) if w[i : i + n] != " ")


def named(grams, counts):
    text = lambda g: "".join(chr(g >> s & 0x1FFFFF) for s in (42, 21, 0) if g >> s)
    return {text(int(g)): int(n) for g, n in zip(grams, counts, strict=True)}


def test_grams_match_counting_by_word(monkeypatch):
    draw = random.Random(2)
    for chars in (1 << 20, 7):
        monkeypatch.setattr(language_id, "CHARS_AT_ONCE", chars)
        for _ in range(200):
            text = "".join(draw.choices("abÉß .,1\n\U0001F600語", k=draw.randint(0, 40)))
            assert named(*gram_counts(text)) == plain_grams(text)


def test_distance_matches_its_definition(spark):
    # Texts made up for this test, in two invented languages.
    docs = spark.createDataFrame([(1, "aba abba ab ba", "x"), (2, "cdc dcc abc", "y"), (3, None, "x"), (4, "zz", None)], "doc_id long, text string, lang string")
    size = 12
    profiles = collected(language_profiles(docs, size), size)
    ranked = lambda text: sorted(plain_grams(text).items(), key=lambda x: (-x[1], [0] * (3 - len(x[0])) + [*map(ord, x[0])]))[:size]
    known = {"x": "aba abba ab ba", "y": "cdc dcc abc"}
    for text in ("ab ab cd", "abc", "c", "zzz"):
        own = ranked(text)
        mean = {n: sum(i for i, (_, m) in enumerate(own) if m == n) / sum(m == n for _, m in own) for _, n in own}
        near = {}
        for lang, learned in known.items():
            place = {g: i for i, (g, _) in enumerate(ranked(learned))}
            near[lang] = 1 - sum(abs(place[g] - mean[n]) if g in place else size for g, n in own) / size / len(own)
        best = max(sorted(near), key=near.get)
        lang, score = profiles.nearest(text)
        assert lang == best and abs(score - near[best]) < 1e-9


def test_held_out_accuracy(spark):
    found = document_languages(spark, data_dir("sf0.01"))
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    rows = found.join(docs, "doc_id").where("held_out").select("lang_pred", "lang").collect()
    assert len(rows) > 200
    assert sum(a == b for a, b in rows) / len(rows) > 0.98


def test_odd_documents(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    found = identify_languages(docs, F.lit(True), ["doc_id", "size"])
    assert found.columns == ["doc_id", "size", "lang_pred", "score"]
    rows = found.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.lang_pred, r.score) == ("und", 0.0) if r.doc_id in (0, 1, 2) else (r.lang_pred == "en" and 0 <= r.score <= 1)
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0
