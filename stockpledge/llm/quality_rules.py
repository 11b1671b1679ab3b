"""Quality rules whose votes are weighed by how far each rule can be trusted."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import WORD

#: Measure, bounds of a good vote and of a bad one (inclusive); between them, the rule abstains.
RULES = {
    "length": ("n_words", (50, None), (None, 19)),
    "word_length": ("1.0 * word_chars / n_words", (2.5, 9.5), (12.0, None)),
    "symbols": ("1.0 * n_symbols / n_words", (None, 0.02), (0.1, None)),
    "capitals": ("1.0 * n_capitals / word_chars", (None, 0.15), (0.4, None)),
    "repeated_lines": ("1.0 * n_dup_lines / n_lines", (None, 0.2), (0.5, None)),
    "repeated_words": ("1.0 * n_repeat_words / n_words", (None, 0.1), (0.3, None)),
    "variety": ("1.0 * n_distinct_words / least(n_words, 200)", (0.3, None), (None, 0.15)),
}
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
ROUNDS = 25
MOST_WRONG = 0.002
CAUGHT = (0.15, 0.35)


def measured(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with counts that describe the text; null counts as empty.

    ``n_words`` and ``word_chars``: words and their characters; ``n_symbols``
    and ``n_capitals``: such characters; ``n_lines``: lines with a word, and
    ``n_dup_lines`` those equal to an earlier one; ``n_distinct_words``;
    ``n_repeat_words``: words within windows of eight words that occur at least
    twice. Windows are known by hashes, doubled in width from one word to eight.
    Each step is a projection of its own, so nothing is computed twice.
    """
    own = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(*own, text.alias("__text"))
    rows = rows.select(*own, "__text", F.split("__text", "\n").alias("__lines"), F.split("__text", r"[\x20\x09-\x0D]").alias("__parts"))
    rows = rows.select(
        *own,
        (F.length("__text") - F.size("__parts") + 1).cast("long").alias("word_chars"),
        F.regexp_count("__text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("__text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.filter("__lines", lambda line: line.rlike(WORD)).alias("__lines"),
        F.transform(F.array_remove("__parts", ""), lambda word: F.xxhash64(word)).alias("__words"))
    done = ["word_chars", "n_symbols", "n_capitals"]
    rows = rows.select(
        *own, *done, F.size("__words").cast("long").alias("n_words"),
        F.size(F.array_distinct("__words")).cast("long").alias("n_distinct_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.col("__words").alias("__windows"))
    done += ["n_words", "n_distinct_words", "n_lines", "n_dup_lines"]
    for width in (1, 2, 4):
        behind = F.slice("__windows", width + 1, F.greatest(F.size("__windows") - width, F.lit(0)))
        rows = rows.select(*own, *done, F.zip_with("__windows", behind, lambda a, b: F.xxhash64(a, b)).alias("__windows"))
    rows = rows.select(*own, *done, F.slice("__windows", 1, F.greatest(F.size("__windows") - 7, F.lit(0))).alias("__windows"))
    rows = rows.select(*own, *done, F.expr("""
        if(size(array_distinct(__windows)) = size(__windows), NULL,
           array_sort(transform(__windows, (h, i) -> named_struct('h', h, 'i', i))))""").alias("__sorted"))
    rows = rows.select(*own, *done, F.expr("""
        array_sort(transform(filter(__sorted, (x, i) -> x.h <=> get(__sorted, i - 1).h OR x.h <=> get(__sorted, i + 1).h), x -> x.i))""").alias("__starts"))
    return rows.select(*own, *done, F.expr("""
        coalesce(aggregate(__starts, named_struct('n', 0L, 'end', 0),
                           (done, i) -> named_struct('n', done.n + i + 8 - greatest(i, done.end), 'end', i + 8),
                           done -> done.n), 0L)""").alias("n_repeat_words"))


def _vote(measure: str, good: tuple, bad: tuple) -> Column:
    """1 for good, -1 for bad, 0 to abstain, as for a null measure."""

    def within(bounds: tuple) -> Column:
        low, high = bounds
        x = F.expr(f"CASE WHEN n_words > 0 THEN {measure} END")
        test = F.lit(True)
        test = test if low is None else test & (x >= low)
        return test if high is None else test & (x <= high)

    return F.when(within(bad), -1).when(within(good), 1).otherwise(0).cast("byte")


def fitted_rules(votes: DataFrame, names: list[str], rounds: int = ROUNDS) -> tuple[float, dict[str, dict[str, float]]]:
    """The share of good documents, and how often good and bad ones get each vote of each rule, by expectation-maximisation.

    ``votes`` has one row per document. Documents with equal votes count as one
    pattern, so a round is one aggregate over a few thousand rows at most that
    returns a single row. Each round weighs every pattern by how probably it is
    good and counts votes with these weights. Each rule looks for a defect of its
    own, and most bad documents have one. So no rule is taken to reject over
    ``MOST_WRONG`` of the good documents, nor less than the first or more than
    the second of ``CAUGHT`` of the bad ones; else the most common defect would
    come to stand for all, and the others pass for errors of their rules.
    """
    patterns = stored(votes.groupBy(*names).agg(F.count(F.lit(1)).alias("rows")).coalesce(1))
    prior = 0.8
    rates = {n: {"good+": 0.9, "good-": MOST_WRONG, "bad+": 0.75, "bad-": 0.2} for n in names}
    for _ in range(rounds):
        weighed = patterns.withColumn("good", good_probability(prior, rates) * F.col("rows")).withColumn("bad", F.col("rows") - F.col("good"))
        counts = [F.sum(F.when(F.col(n) == sign, F.col(of)).otherwise(0.0)).alias(f"{n} {of}{mark}")
                  for n in names for of in ("good", "bad") for sign, mark in ((1, "+"), (-1, "-"))]
        found = weighed.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), *counts).first().asDict()
        if found["good"] is None:
            break
        before, prior = prior, min(max(found["good"] / (found["good"] + found["bad"]), 0.5), 0.99)
        for n in names:
            rate = {k: (found[f"{n} {k}"] + 1) / (found[k[:-1]] + 4) for k in rates[n]}
            rate["good-"] = min(rate["good-"], MOST_WRONG)
            rate["bad-"] = min(max(rate["bad-"], CAUGHT[0]), CAUGHT[1])
            rate["bad+"] = max(min(rate["bad+"], rate["good+"], 0.98 - rate["bad-"]), 0.98 - CAUGHT[1])
            rates[n] = rate
        if abs(prior - before) < 1e-4:
            break
    return prior, rates


def good_probability(prior: float, rates: dict[str, dict[str, float]]) -> Column:
    """Probability that a document with the given votes is good."""
    evidence = F.lit(log(prior / (1 - prior)))
    for name, r in rates.items():
        silent = (1 - r["good+"] - r["good-"]) / (1 - r["bad+"] - r["bad-"])
        evidence = evidence + F.when(F.col(name) > 0, log(r["good+"] / r["bad+"])).when(F.col(name) < 0, log(r["good-"] / r["bad-"])).otherwise(log(silent))
    return 1 / (1 + F.exp(-evidence))


def judged(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with its measures, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated
    windows. ``quality``: the probability that the text is good, given the votes
    of all rules. ``kept``: it is at least one half, and the base test passed.
    They are stored once with the measures, so keep only what is needed later;
    no column kept may be named like a measure.
    """
    names = [f"vote_{name}" for name in RULES]
    rows = stored(measured(docs, text_col, keep).withColumns({f"vote_{name}": _vote(*rule) for name, rule in RULES.items()}))
    prior, rates = fitted_rules(rows.select(*names), names)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("quality", good_probability(prior, rates))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop(*names)
