"""Valuation and classification of attributed commitments.

All of these are row-wise expressions (plus one join to the newest material
snapshot), so they fuse into the surrounding codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import month_diff_31sts, rounded_ratio
from ..policy import DEFAULT_POLICY, Policy

M2 = "decimal(38,2)"


def early_discontinued(gap_days: Column, sales_status: Column, p: Policy = DEFAULT_POLICY) -> Column:
    """Three-valued: discontinued status and a gap of at most ``early_days`` (no lower bound)."""
    return (gap_days <= p.early_days) & sales_status.isin(list(p.discontinued_statuses))


def drop_early_discontinued(df: DataFrame, latest: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keep rows whose material is known in the newest snapshot and was not discontinued early.

    A row stays only when ``NOT early_discontinued`` is TRUE: an unknown material,
    a NULL status with a short or unknown gap, or a discontinued status with no
    date all drop the row. Carries ``sales_status``, ``status_from``,
    ``price``, ``price_unit`` and ``unit_price``.
    """
    snap = latest.select(
        F.col("material").alias("_snap_material"), "sales_status", "status_from",
        "price", "price_unit", "unit_price",
    )
    out = df.join(snap, df["material"] == snap["_snap_material"], "left")
    gap = F.datediff(F.col("status_from"), F.col("start_date"))
    keep = F.coalesce(~early_discontinued(gap, F.col("sales_status"), p), F.lit(False))
    return out.where(keep).drop("_snap_material")


def value_columns(qty: Column, sold: Column, price: Column, price_unit: Column) -> dict[str, Column]:
    """commitment_cost, cogs and committed_cogs at ``price`` per ``price_unit``, rounded half up to cents.

    Quantity times price is divided by the unit last, and only the quotient is
    rounded. A zero unit gives 0.
    """
    capped = F.when(sold > qty, qty).otherwise(sold)

    def value(quantity: Column) -> Column:
        return rounded_ratio(F.try_multiply(quantity, price), price_unit.cast("decimal(10,0)")).cast(M2)

    return {"commitment_cost": value(qty), "cogs": value(sold), "committed_cogs": value(capped)}


def value_commitments(attributed: DataFrame, latest: DataFrame) -> DataFrame:
    """Value each attributed row at the newest price of its material."""
    price = latest.select(F.col("material").alias("_p_material"), "price", "price_unit")
    out = attributed.join(price, attributed["material"] == price["_p_material"], "left")
    return out.withColumns(
        value_columns(F.col("qty"), F.col("sold_qty"), F.col("price"), F.col("price_unit"))
    ).drop("_p_material", "price", "price_unit")


def attainment_expr(sold: Column, missed: Column, expected_total: Column) -> Column:
    """(sold + missed) / expected_total to 2 places; 0 when nothing is expected."""
    return F.coalesce(rounded_ratio(sold + missed, expected_total), F.lit(0)).cast(M2)


def stocking_status_expr(chain: Column, category: Column, distribution: Column) -> Column:
    """Stocking label from chain status, category and distribution code, first match wins."""
    special = (category == "C11") | (chain == "CS")
    # Distribution code -> (label when special, label otherwise).
    labels = [
        ("ED", "CSI ED", "CENTRAL ED"),
        ("RH", "CSI RH", "CENTRAL RH"),
        ("CR", "CSI REGIONAL STOCKED", "REGIONAL STOCKED"),
        ("SI", "CSI THIRD PARTY", "THIRD PARTY"),
        ("C4", "CSI PROCURE TO ORDER", "PROCURE TO ORDER"),
    ]
    expr = F.when(chain.startswith("D"), F.lit("DISCONTINUED")).when(
        chain.startswith("W"), F.lit("WHILE STOCK LAST")
    )
    for code, if_special, otherwise in labels:
        expr = expr.when(special & (distribution == code), F.lit(if_special))
    for code, _, otherwise in labels:
        expr = expr.when(distribution == code, F.lit(otherwise))
    return expr.otherwise(chain)


def stocking_status(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "material", "chain_status", "category_code", "distribution_code",
        stocking_status_expr(F.col("chain_status"), F.col("category_code"), F.col("distribution_code"))
        .alias("stocking_status"),
    )


def block_status_expr(purchase_group: Column, p: Policy = DEFAULT_POLICY) -> Column:
    return F.when(purchase_group.isin(list(p.blocked_groups)), F.lit("BLOCKED"))


def block_status(catalog: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    return catalog.select(
        "material", "purchase_group", block_status_expr(F.col("purchase_group"), p).alias("block_status")
    )


def performance_rank_expr(months_active: Column, attainment: Column, sold: Column, missed: Column,
                          start_date: Column, end_date: Column, p: Policy = DEFAULT_POLICY) -> Column:
    """Rank against the pro-rata bar ``least(months_active / life, target)``, compared exactly.

    ``life`` is the unrounded month difference, a whole number ``n`` of 31sts of
    a month, so ``attainment >= months_active / life`` is tested in integers as
    ``100 * attainment * n >= 3100 * months_active`` (sign-aware). A life of 0
    gives a bar of 0; a NULL life gives a NULL bar.
    """
    target = F.lit(p.target).cast(M2)
    over = F.lit(p.over_target).cast(M2)
    n = month_diff_31sts(end_date, start_date)
    a100 = (attainment * 100).cast("decimal(38,0)")
    ma = months_active.cast("decimal(38,0)")
    lhs = a100 * n
    rhs = ma * 3100
    ge_quot = (
        F.when(n > 0, lhs >= rhs).when(n < 0, lhs <= rhs).otherwise(attainment >= 0)
    )
    lt_quot = F.when(n > 0, lhs < rhs).when(n < 0, lhs > rhs).otherwise(attainment < 0)
    bar_known = n.isNotNull() & months_active.isNotNull()
    ge_bar = F.when(bar_known, (attainment >= target) | ge_quot)
    lt_bar = F.when(bar_known, (attainment < target) & lt_quot)
    ranked = months_active > p.grace_months
    return (
        F.when(ranked & ((sold + missed) == 0), F.lit("ZERO SALES"))
        .when(ranked & (attainment > over), F.lit("OVERPERFORMING"))
        .when(ranked & ge_bar & (attainment <= over), F.lit("PERFORMING"))
        .when(ranked & (attainment >= 0) & lt_bar, F.lit("UNDERPERFORMING"))
        .when(months_active <= p.grace_months, F.lit("GRACE PERIOD"))
    )
