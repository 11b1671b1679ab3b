"""Repairing references that miss their target only by case, outer spaces or leading zeros."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import note_field
from ..policy import DEFAULT_POLICY, Policy
from .commitments import well_formed_note

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Reference(NamedTuple):
    """A column of one table whose values should be keys of another."""

    table: str
    column: str
    target: str
    key: str


REFERENCES = (
    Reference("commitments", "material", "material_catalog", "material"),
    Reference("order_lines", "material", "material_catalog", "material"),
    Reference("commitments", "plant", "plants", "plant"),
    Reference("order_lines", "plant", "plants", "plant"),
    Reference("commitments", "account", "customer_master", "account"),
    Reference("order_lines", "account", "customer_master", "account"),
    Reference("commitments", "analyst_id", "employees", "user_id"),
    Reference("commitments", "note", "employees", "user_id"),
)


def likeness(value: Column) -> Column:
    """What alike values share: no outer spaces, a-z as A-Z, no leading zeros."""
    return F.regexp_replace(F.translate(F.trim(value), LOWER, UPPER), "^0+", "")


def _value(column: str, p: Policy) -> Column:
    """The reference itself; a note refers to its requestor, its last field."""
    if column != "note":
        return F.col(column)
    return F.when(well_formed_note(p), note_field(F.col("note"), 1, p.note_separator))


def reference_repairs(tables, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every reference value that equals no key of its target, with its repair.

    ``tables`` has the source tables as attributes. ``rows`` counts the rows with
    the value and ``candidates`` the distinct keys alike to it; a single one is
    the repair, ``repaired_to``. Values are counted before they meet any key, and
    keys are counted by likeness, so no value meets more than one row.
    """
    parts = []
    for r in REFERENCES:
        keys = getattr(tables, r.target).select(F.col(r.key).alias("value")).where("value IS NOT NULL").distinct()
        alike = keys.groupBy(likeness(F.col("value")).alias("_like")).agg(F.count(F.lit(1)).alias("_n"), F.min("value").alias("_only"))
        failing = getattr(tables, r.table).groupBy(_value(r.column, p).alias("value")).agg(F.count(F.lit(1)).alias("rows")).where(
            "value IS NOT NULL").join(keys, "value", "left_anti")
        like = likeness(F.col("value"))
        found = failing.withColumn("_like", F.when(like != "", like)).join(alike, "_like", "left")
        parts.append(found.select(
            F.lit(f"{r.table}.{r.column}").alias("source"), "value", "rows", F.coalesce("_n", F.lit(0)).cast("bigint").alias("candidates"),
            F.when(F.col("_n") == 1, F.col("_only")).alias("repaired_to")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def repaired(rows: DataFrame, table: str, repairs: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """``rows`` of ``table`` with each value that has a repair replaced; in a note, only its last field.

    ``repairs`` should be a stored table, so that Spark knows its size and can
    spare ``rows`` a shuffle if it is small.
    """
    for column in [r.column for r in REFERENCES if r.table == table]:
        fixes = repairs.where((F.col("source") == f"{table}.{column}") & F.col("repaired_to").isNotNull()).select(
            F.col("value").alias("_value"), F.col("repaired_to").alias("_fix"))
        value, fixed = _value(column, p), F.col("_fix")
        if column == "note":
            fixed = F.concat(F.expr("left(note, length(note) - length(_value))"), fixed)
        joined = rows.join(fixes, value == F.col("_value"), "left")
        rows = joined.withColumn(column, F.when(F.col("_fix").isNotNull(), fixed).otherwise(F.col(column))).select(rows.columns)
    return rows
