"""Commitments that receive the same sales: overlapping windows on one key.

Sales are not allocated between commitments, so two commitments on the same
material and key with overlapping dates both count the same orders. This job
lists those pairs.

Pairs are found without comparing every two windows of a key. Of two
overlapping windows, the one that starts later (ties broken by id) starts
inside the other. Each window is therefore placed once as a *starter* in the
month of its start, and once per month it covers as a *cover* (its end is
clamped to the last start on its key, since no window starts after that);
starters are joined to covers of the same key and month only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .attribution import KEY3, match_key


def commitment_windows(routed: DataFrame) -> DataFrame:
    """Distinct (commitment, level, material, key, start, end) with dates in order."""
    return (
        routed.withColumn("match_key", match_key())
        .where(
            F.col("match_key").isNotNull()
            & F.col("material").isNotNull()
            & (F.col("start_date") <= F.col("end_date"))
        )
        .select("commitment_id", *KEY3, "start_date", "end_date")
        .distinct()
    )


def overlapping_commitments(routed: DataFrame) -> DataFrame:
    windows = commitment_windows(routed)
    # Last start per key as a (map-side combined) aggregate joined back, not a
    # window over the key, so a hot key is never gathered into one task.
    last_start = windows.groupBy(*KEY3).agg(F.max("start_date").alias("_last_start"))
    windows = windows.join(last_start, KEY3, "inner")
    starters = windows.select(
        *[F.col(k).alias("s_" + k) for k in KEY3],
        F.col("commitment_id").alias("s_id"), F.col("start_date").alias("s_start"),
        F.col("end_date").alias("s_end"),
        F.trunc("start_date", "month").alias("s_month"),
    )
    cover_to = F.least(F.col("end_date"), F.col("_last_start"))
    covers = windows.select(
        *KEY3, "commitment_id", "start_date", "end_date",
        F.explode(
            F.sequence(F.trunc("start_date", "month"), F.trunc(cover_to, "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("c_month"),
    )
    later = (F.col("s_start") > F.col("start_date")) | (
        (F.col("s_start") == F.col("start_date")) & (F.col("s_id") > F.col("commitment_id"))
    )
    pairs = starters.join(
        covers,
        [F.col("s_" + k) == F.col(k) for k in KEY3]
        + [
            F.col("s_month") == F.col("c_month"),
            F.col("s_start") <= F.col("end_date"),
            F.col("s_id") != F.col("commitment_id"),
            later,
        ],
        "inner",
    )
    a_is_starter = F.col("s_id") < F.col("commitment_id")

    def pick(starter_col, cover_col, first):
        cond = a_is_starter if first else ~a_is_starter
        return F.when(cond, F.col(starter_col)).otherwise(F.col(cover_col))

    overlap = F.datediff(
        F.least(F.col("s_end"), F.col("end_date")), F.greatest(F.col("s_start"), F.col("start_date"))
    ) + 1
    return pairs.select(
        pick("s_id", "commitment_id", True).alias("commitment_id_a"),
        pick("s_id", "commitment_id", False).alias("commitment_id_b"),
        "sale_level", "material", "match_key",
        pick("s_start", "start_date", True).alias("start_a"),
        pick("s_end", "end_date", True).alias("end_a"),
        pick("s_start", "start_date", False).alias("start_b"),
        pick("s_end", "end_date", False).alias("end_b"),
        overlap.cast("int").alias("overlap_days"),
    )
