"""Repairing the structure of conversations at the least cost."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Faults of a turn, the first that holds.
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
FAULTS = (SOUND, TRUNCATED, DUPLICATE, BLANK)
ROLES = "xsua"
SPACE = " \t\n\v\f\r"
#: A sound conversation: nothing, or maybe a system turn and then pairs of a user's and an assistant's turn.
BEGIN, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT_STATE = {(BEGIN, "s"): AFTER_SYSTEM, (BEGIN, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER, (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
#: The only new or changed role that may follow in each state, and the state after it.
FITTING = {BEGIN: ("user", AFTER_USER), AFTER_SYSTEM: ("user", AFTER_USER), AFTER_USER: ("assistant", AFTER_ASSISTANT), AFTER_ASSISTANT: ("user", AFTER_USER)}
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 60
TURNS = "array<struct<turn: long, role: string, text: string>>"
SIGNED = f"conv_id long, turns {TURNS}, signature string, gaps long, blank long, duplicate long, truncated long, illegal long"


class Best(NamedTuple):
    """The cheapest way on from a place and a grammar state: its cost, its first edit and the state after that."""

    cost: int
    edit: str
    state: int


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The fault of each turn (role, text)."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].strip(SPACE)
        found.append(BLANK if not text else DUPLICATE if turn in seen else SOUND if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return found


def _letter(role: str, fault: str) -> str:
    """One letter for a turn's role and fault."""
    return chr(ord("a") + 4 * FAULTS.index(fault) + max(ROLES.find(role[:1] or "x"), 0))


def _cheapest(ways: list[Best]) -> list[Best]:
    """``ways`` on from each state, where a turn may be inserted first. Equal costs go to the edit that sorts first."""

    def inserting(state: int, after: list[Best]) -> Best:
        to = FITTING[state][1]
        return min(ways[state], Best(INSERT + after[to].cost, "I", to))

    pair = [*ways[:AFTER_USER], inserting(AFTER_USER, ways), inserting(AFTER_ASSISTANT, ways)]
    return [inserting(BEGIN, pair), inserting(AFTER_SYSTEM, pair), *pair[AFTER_USER:]]


END = _cheapest([Best(0, "", BEGIN), Best(NEVER, "", AFTER_SYSTEM), Best(NEVER, "", AFTER_USER), Best(0, "", AFTER_ASSISTANT)])


def _before(letter: str, after: list[Best]) -> list[Best]:
    """The cheapest ways on from each state at a turn, given those behind it."""
    fault, role = divmod(ord(letter) - ord("a"), 4)
    ways = []
    for state in range(4):
        options = [Best(DELETE + after[state].cost, "D", state)]
        if FAULTS[fault] in (SOUND, TRUNCATED):
            extra = KEEP_TRUNCATED * (FAULTS[fault] == TRUNCATED)
            to = FITTING[state][1]
            options.append(Best(REROLE + extra + after[to].cost, "R", to))
            if (to := NEXT_STATE.get((state, ROLES[role]))) is not None:
                options.append(Best(extra + after[to].cost, "K", to))
        ways.append(min(options))
    return _cheapest(ways)


def cheapest_audits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and audit of each signature's cheapest repair.

    An audit has the initial of each edit in order: Keep, Rerole, Delete,
    Insert. The signatures are one automaton whose nodes are their distinct
    endings: a node's ways on are worked out once for each grammar state and
    shared by all that end alike. When signatures come sorted by their reversed
    text, nodes not on the path of the last one never return, so only that path
    is kept.
    """
    path, nodes = "", [END]
    for signature in signatures:
        backward = signature[::-1]
        shared = 0
        for a, b in zip(path, backward, strict=False):
            if a != b:
                break
            shared += 1
        del nodes[shared + 1 :]
        for letter in backward[shared:]:
            nodes.append(_before(letter, nodes[-1]))
        path = backward
        state, left, audit = BEGIN, len(nodes) - 1, []
        while edit := nodes[left][state].edit:
            audit.append(edit)
            state = nodes[left][state].state
            left -= edit != "I"
        yield nodes[-1][BEGIN].cost, "".join(audit)


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) after the edits of ``audit``."""
    state, rest, made = BEGIN, iter(turns), []
    for edit in audit:
        if edit == "D":
            next(rest)
            continue
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "K":
            state = NEXT_STATE[state, role[:1]]
        else:
            role, state = FITTING[state]
        made.append((role, text))
    return made


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in ("signature", "gaps", "blank", "duplicate", "truncated", "illegal")]
    for batch in batches:
        rows = []
        for turns in batch.column(1).to_pylist():
            said = [(t["role"], t["text"]) for t in turns]
            found = faults(said)
            numbers = {t["turn"] for t in turns} - {None}
            initials = [role[:1] for role, _ in said]
            rows.append((
                "".join(map(_letter, (role for role, _ in said), found)), max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                *map(found.count, (BLANK, DUPLICATE, TRUNCATED)), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))))
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        made = [pa.array(c, pa.string() if n == "signature" else pa.int64()) for n, c in zip(names, columns, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *made], ["conv_id", "turns", *names])


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: list[pa.Array] = []

    def signatures() -> Iterator[str]:
        for batch in batches:
            seen.append(batch.column(0))
            yield from batch.column(0).to_pylist()

    rows: list[tuple[int, str]] = []
    for row in cheapest_audits(signatures()):
        rows.append(row)
        if len(rows) == len(seen[-1]):
            costs, audits = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([seen.pop(), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["signature", "cost", "audit"])
            rows = []


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        made = [
            [dict(zip(("role", "text"), t, strict=True)) for t in apply_audit([(t["role"], t["text"]) for t in turns], audit)]
            for turns, audit in zip(batch.column("turns").to_pylist(), batch.column("audit").to_pylist(), strict=True)]
        kept = [n for n in batch.schema.names if n != "turns"]
        yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], pa.array(made, kind)], [*kept, "repaired"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults, its cheapest repair and the turns after it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as one space. Turns go by number, null first, equal numbers by
    role and text; repeated rows count. ``conversations`` has the ``conv_id`` of
    conversations that get a row even without a turn.

    A repaired conversation is empty, or has a system turn at most and then pairs
    of a user's and an assistant's turn; a role counts by its first letter.
    Keeping a turn is free, changing its role costs 1, deleting it 2, inserting
    one without text 5, and each truncated turn left 5. Blank and repeated turns
    must go. Among equally cheap repairs, the one whose ``audit`` sorts first is
    taken.

    Returns ``conv_id``, ``gaps`` (turn numbers missing in between), the number
    of ``blank``, ``duplicate``, ``truncated`` turns and of ``illegal``
    neighbours, ``cost``, ``audit`` and ``repaired`` (role, text). Audits are
    worked out on the distinct sequences of roles and faults of all
    conversations. Memory holds one conversation at a time.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("said"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None)).distinct())
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).cast(TURNS).alias("turns"))
    signed = stored(whole.mapInArrow(_signed, SIGNED))
    distinct = signed.select("signature").distinct().orderBy(F.reverse("signature"))
    audits = distinct.mapInArrow(_audited, "signature string, cost long, audit string")
    kept = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    numbers = ", ".join(f"{c} {'string' if c == 'audit' else 'long'}" for c in kept)
    return signed.join(audits, "signature").select(*kept, "turns").mapInArrow(_repaired, f"{numbers}, repaired array<struct<role: string, text: string>>")


def digests(repaired: DataFrame) -> DataFrame:
    """``repaired`` with ``repaired_sha256`` in place of the turns: the SHA-256 of a line ``role:text`` for each, no line feed at the end."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
