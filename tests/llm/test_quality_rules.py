import random
import re
import unicodedata
from collections import Counter

from stockpledge.llm.quality_rules import judged, measured

from .rows import SCHEMA, odd_documents, prose


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    capitals = sum(unicodedata.category(c) == "Lu" for c in text or "")
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), capitals, len(lines) - len(set(lines)), len(covered)


def test_measures(spark):
    draw = random.Random(1)
    rows = [r for r in odd_documents() if r[0] is not None]
    rows += [(100 + i, "".join(draw.choice(["a ", "b ", "é", "# ", "\n", "\t", "cc "]) for _ in range(draw.randint(1, 300))), *rows[0][2:]) for i in range(60)]
    lines = ["a\tb", "a b", "a b\r", "a b ", "a\x0bb", "a b", "\r", " ", "ПРИВЕТ ΚΑΛΗΜΕΡΑ Élan"]
    rows += [(200 + i, "\n".join(draw.choices(lines, k=12)), *rows[0][2:]) for i in range(20)]
    found = measured(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_capitals, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r.doc_id]), texts[r.doc_id]


def test_rules_keep_prose_and_reject_junk(spark):
    good = [(i, prose(80 + i, i)) for i in range(80)]
    bad = [(100 + i, " ".join(f"{w.upper()}###" for w in prose(60, i).split())) for i in range(15)]
    short = [(200, "too short"), (201, None), (202, "again and again " * 60)]
    rows = judged(spark.createDataFrame(good + bad + short, "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if r.kept} == {i for i, _ in good}
    assert {r.doc_id for r in rows if r.base_failed} == {200, 201, 202}
    assert judged(spark.createDataFrame([], SCHEMA)).count() == 0
