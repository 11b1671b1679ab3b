"""Histories from versioned and weekly tables: material status periods, price
changes, snapshot coverage, commitment versions.

Sequence logic uses window functions partitioned by the entity (a material,
a commitment); each partition holds one row per week or version of that
entity, so partitions stay small however many entities there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rounded_ratio
from ..policy import DEFAULT_POLICY, Policy
from .commitments import COMMITMENT_COLUMNS, parse_validity_dates, scope_commitments
from .dimensions import unit_price


def _same(a, b):
    return a.eqNullSafe(b)


def material_status_history(snapshots: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Periods of unchanged (sales_status, status_from) per material in the domestic org.

    A period starts at a material's first present week and wherever the pair
    differs from the previous present week; absent weeks do not break a period.
    """
    rows = (
        snapshots.where(F.col("sales_org") == p.sales_org)
        .select("material", "snapshot_week", "sales_status", "status_from")
        .distinct()
    )
    w = Window.partitionBy("material").orderBy("snapshot_week")
    prev_status = F.lag("sales_status").over(w)
    prev_from = F.lag("status_from").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~(_same(F.col("sales_status"), prev_status) & _same(F.col("status_from"), prev_from))
    flagged = rows.withColumn("_new", changed.cast("int"))
    periods = flagged.withColumn(
        "_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return periods.groupBy("material", "_period").agg(
        F.first("sales_status").alias("sales_status"),
        F.first("status_from").alias("status_from"),
        F.min("snapshot_week").alias("first_week"),
        F.max("snapshot_week").alias("last_week"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
    ).drop("_period")


def price_change_history(snapshots: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Weeks whose unit price differs from the material's previous present week (NULL-aware)."""
    rows = unit_price(
        snapshots.where(F.col("sales_org") == p.sales_org).distinct()
    ).select("material", "snapshot_week", "unit_price").distinct()
    w = Window.partitionBy("material").orderBy("snapshot_week")
    with_prev = rows.select(
        "material", "snapshot_week",
        F.lag("unit_price").over(w).alias("old_unit_price"),
        F.col("unit_price").alias("new_unit_price"),
        F.row_number().over(w).alias("_n"),
    )
    return with_prev.where(
        (F.col("_n") > 1) & ~_same(F.col("old_unit_price"), F.col("new_unit_price"))
    ).drop("_n")


def snapshot_coverage_gaps(snapshots: DataFrame) -> DataFrame:
    """(material, org) present in the second-newest week and absent from the newest one."""
    newest = snapshots.agg(F.max("snapshot_week")).scalar()
    previous = snapshots.where(F.col("snapshot_week") < newest).agg(F.max("snapshot_week")).scalar()
    before = snapshots.where(F.col("snapshot_week") == previous).select("material", "sales_org").distinct()
    now = snapshots.where(F.col("snapshot_week") == newest).select("material", "sales_org")
    return before.join(now, ["material", "sales_org"], "left_anti").select(
        "material", "sales_org", F.lit(newest).alias("missing_week")
    ).withColumn("missing_week", F.col("missing_week").cast("date"))


def commitment_version_changes(commitments: DataFrame) -> DataFrame:
    """What changed between consecutive recorded versions of each commitment.

    Exact repeats count once. Commitments with two different rows at one
    ``changed_at`` are ambiguous and left out.
    """
    rows = commitments.select(*COMMITMENT_COLUMNS).distinct()
    per_ts = Window.partitionBy("commitment_id", "changed_at")
    per_id = Window.partitionBy("commitment_id")
    rows = rows.withColumn("_dup", F.count(F.lit(1)).over(per_ts))
    rows = rows.withColumn("_ambiguous", F.max("_dup").over(per_id) > 1).where(~F.col("_ambiguous"))
    w = Window.partitionBy("commitment_id").orderBy("changed_at")

    def changed(c):
        return ~_same(F.col(c), F.lag(c).over(w))

    out = rows.select(
        "commitment_id",
        F.lag("changed_at").over(w).alias("changed_from"),
        F.col("changed_at").alias("changed_to"),
        changed("status").alias("status_changed"),
        changed("qty").alias("qty_changed"),
        changed("date_to").alias("date_to_changed"),
    )
    return out.where(F.col("changed_from").isNotNull())


def merge_commitment_versions(
    current: DataFrame | None, batch: DataFrame, by: tuple[str, ...] | list[str] = ("commitment_id",)
) -> DataFrame:
    """Current state per commitment id (or other key ``by``) after applying ``batch`` to ``current``.

    The version recorded last wins; ties on ``changed_at`` go to the greatest
    row comparing the 13 columns in order (NULL lowest). This is a ``max`` of a
    struct per id, a commutative and idempotent merge: batches can come in any
    order, be re-applied, or arrive late without changing the result. It runs
    as a partial (map-side) aggregate, so a commitment id never gathers more
    than one row per partition before the shuffle.
    """
    rows = batch.select(*COMMITMENT_COLUMNS)
    if current is not None:
        rows = current.select(*COMMITMENT_COLUMNS).unionByName(rows)
    order = [F.col("changed_at").alias("_recorded")] + [F.col(c) for c in COMMITMENT_COLUMNS]
    latest = rows.groupBy(*by).agg(F.max(F.struct(*order)).alias("_v"))
    return latest.select(*[F.col("_v." + c).alias(c) for c in COMMITMENT_COLUMNS])


def committed_value_by_week(commitments: DataFrame, snapshots: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per snapshot week and plant: commitments in force as recorded then, their quantity and their cost at that week's price.

    A version counts from the first week after it was recorded (weeks begin at
    00:00 UTC) until the week in which a newer one counts. ``unpriced`` counts
    commitments without a cost. The weeks, few in any table, go to each version
    as one array, so only the weeks in which it is in force become rows.
    """
    versions = merge_commitment_versions(None, commitments.where("changed_at IS NOT NULL"), by=["commitment_id", "changed_at"])
    newer = F.lead("changed_at").over(Window.partitionBy("commitment_id").orderBy("changed_at"))
    versions = parse_validity_dates(versions.withColumn("_until", newer))
    weeks = snapshots.agg(F.collect_set("snapshot_week")).scalar()

    def counts(week):
        begins = F.unix_date(week).cast("bigint") * 86_400_000_000
        return (
            (F.unix_micros("changed_at") < begins)
            & (F.col("_until").isNull() | (F.unix_micros("_until") >= begins))
            & F.col("start_date").isNotNull() & (F.col("start_date") <= week) & (F.col("end_date") >= week)
        )

    weekly = versions.withColumn("_weeks", weeks).withColumn("snapshot_week", F.explode(F.filter("_weeks", counts)))
    in_force = scope_commitments(weekly, F.col("snapshot_week"), p).select("snapshot_week", "plant", "material", "qty")
    prices = snapshots.where(F.col("sales_org") == p.sales_org).select("snapshot_week", "material", "price", "price_unit").distinct()
    cost = rounded_ratio(F.try_multiply("qty", "price"), F.col("price_unit").cast("decimal(10,0)")).cast("decimal(38,2)")
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    return in_force.join(prices, ["snapshot_week", "material"], "left").withColumn("commitment_cost", cost).groupBy(
        "snapshot_week", "plant"
    ).agg(
        F.count(F.lit(1)).alias("commitments"), total("qty", "decimal(38,3)"), total("commitment_cost", "decimal(38,2)"),
        F.count_if(F.col("commitment_cost").isNull()).alias("unpriced"),
    )
