"""Formatting conversations for training, reversibly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` with no marker in it: backslashes are doubled and ``<|`` becomes ``<\\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation: ``conv_id``, ``formatted``, ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by
    number, null first, equal numbers by role and text; repeated rows count.
    Neighbouring turns of a role share one block
    ``<|turn|>role<|text|>first<|next|>second<|end|>``. Null texts and roles
    count as empty. ``segments`` cuts ``formatted`` into parts (``text``,
    ``trained``); the loss covers the trained ones, which are the assistant's
    words alone. Memory holds one conversation at a time.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def parts(x: Column, i: Column) -> Column:
        same = lambda j: F.get(F.col("turns"), j)["role"].eqNullSafe(x["role"])
        opening = F.when((i > 0) & same(i - 1), NEXT).otherwise(F.concat(F.lit(TURN), escaped(x["role"]), F.lit(TEXT)))
        closing = F.when(same(i + 1), "").otherwise(END)
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("trained")),
            F.struct(escaped(x["text"]).alias("text"), (x["role"] == TRAINED_ROLE).alias("trained")),
            F.struct(closing.alias("text"), F.lit(False).alias("trained")))

    segments = whole.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: DataFrame) -> DataFrame:
    """``formatted`` (its columns ``conv_id``, ``formatted`` and others) with ``turns`` (role, text), read from the text alone."""
    block = F.lit(r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>")
    blocks = formatted.select(
        "*", F.regexp_extract_all("formatted", block, F.lit(1)).alias("roles"), F.regexp_extract_all("formatted", block, F.lit(2)).alias("texts"))
    turns = F.transform(F.arrays_zip("roles", "texts"), lambda b: F.transform(
        F.split(b["texts"], r"<\|next\|>", -1), lambda t: F.struct(unescaped(b["roles"]).alias("role"), unescaped(t).alias("text"))))
    return blocks.select(*formatted.columns, F.flatten(turns).alias("turns"))


def digests(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what each formatted conversation says, read back from it.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_sha256`` the unescaped text under the loss.
    """
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescaped(s["text"]))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_turns(formatted).withColumn("loss", F.array_join(trained, "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
