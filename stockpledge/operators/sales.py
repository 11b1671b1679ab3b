"""Order-line jobs: eligibility, roll-ups, monthly history, missed sales and sketches.

``order_lines`` is the large table. Every job here filters and projects it
first (the filters on document type, org, shipping condition and fiscal year
are pushed into the Parquet scan), then aggregates with a map-side partial
aggregate before its single shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..policy import DEFAULT_POLICY, Policy

Q38 = "decimal(38,3)"
ROLLUP_KEYS = ["material", "plant", "account_group", "account", "order_date", "order_id", "reject_reason"]
#: Order lines that one task groups at a time, in some 200 MB.
LINES_A_TASK = 500_000


def as_of_year(as_of):
    from .commitments import as_date

    return F.year(as_date(as_of))


def eligible_sales(order_lines: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Order lines that count as sales: standard document types, the sales org, allowed shipping."""
    return order_lines.where(
        F.col("doc_type").isin(list(p.doc_types))
        & (F.col("sales_org") == p.sales_org)
        & F.col("ship_cond").isin(list(p.ship_conds))
    )


def dealt_lines(lines: DataFrame, order_lines: DataFrame, *by: str) -> DataFrame:
    """``lines`` of ``order_lines`` dealt by ``by`` to more tasks the larger the table is.

    For groups of few lines each: there a task gains nothing by grouping the
    lines that it reads, and would hold nearly all of them in memory.
    """
    least = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(max(least, math.ceil(order_lines.count() / LINES_A_TASK)), *by)


def order_rollup_lines(order_lines: DataFrame, as_of, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Eligible lines of the recent fiscal years that are unrejected or rejected for a missed-sale reason."""
    return eligible_sales(order_lines, p).where(
        (F.col("fiscal_year") >= as_of_year(as_of) - p.lookback_years)
        & (F.col("reject_reason").isNull() | F.col("reject_reason").isin(list(p.missed_reasons)))
    )


def order_rollup(order_lines: DataFrame, as_of, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Quantity of the ``order_rollup_lines`` per material, plant, group, account, date, order and reject reason."""
    return order_rollup_lines(order_lines, as_of, p).groupBy(*ROLLUP_KEYS).agg(F.sum("qty").cast(Q38).alias("qty"))


def report_sales(order_lines: DataFrame, as_of, p: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """(trailing demand per material, order roll-up) from a single scan of the order lines.

    Eligible lines that either count towards trailing demand or belong in the
    roll-up are reduced once to the roll-up grain plus two membership flags;
    both results are aggregates of that one shuffled intermediate, which Spark
    computes once and reuses, so the largest table is read once per report.
    """
    from .commitments import as_date

    since = F.add_months(as_date(as_of), -p.trailing_months)
    trailing = F.col("reject_reason").isNull() & (F.col("order_date") >= since)
    rolled = (F.col("fiscal_year") >= as_of_year(as_of) - p.lookback_years) & (
        F.col("reject_reason").isNull() | F.col("reject_reason").isin(list(p.missed_reasons))
    )
    base = (
        eligible_sales(order_lines, p)
        .where(trailing | rolled)
        .groupBy(*ROLLUP_KEYS, F.coalesce(trailing, F.lit(False)).alias("_in_trailing"),
                 F.coalesce(rolled, F.lit(False)).alias("_in_rollup"))
        .agg(F.sum("qty").alias("qty"))
    )
    demand = base.where(F.col("_in_trailing")).groupBy("material").agg(
        F.sum("qty").cast(Q38).alias("trailing_qty"),
        F.count_distinct("order_id").alias("trailing_orders"),
    )
    rollup = base.where(F.col("_in_rollup")).groupBy(*ROLLUP_KEYS).agg(F.sum("qty").cast(Q38).alias("qty"))
    return demand, rollup


def unrejected_sales(order_lines: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    return eligible_sales(order_lines, p).where(F.col("reject_reason").isNull())


def monthly_material_sales(order_lines: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Unrejected quantity, lines and distinct orders per material and calendar month."""
    lines = unrejected_sales(order_lines, p).select("material", F.trunc("order_date", "month").alias("month"), "order_id", "qty")
    orders = dealt_lines(lines, order_lines, "material", "month", "order_id").groupBy("material", "month", "order_id").agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("lines"))
    return orders.groupBy("material", "month").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).cast(Q38).alias("sold_qty"),
        F.sum("lines").alias("lines"),
        F.count("order_id").alias("orders"),
    )


def rolling_trailing_demand(monthly: DataFrame) -> DataFrame:
    """For each material-month row, the quantity of that month and the eleven before it.

    A range frame over a month index counts calendar months, so months without
    sales add nothing. The window is partitioned by material; a material has at
    most one row per month, so even the hottest material is a small partition.
    """
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("material").orderBy(idx).rangeBetween(-11, 0)
    return monthly.select(
        "material", "month", "sold_qty",
        F.sum("sold_qty").over(w).cast(Q38).alias("trailing_12m_qty"),
    )


def missed_sales_by_reason(rollup: DataFrame) -> DataFrame:
    """Missed (rejected) quantity and distinct orders per material and reject reason."""
    return (
        rollup.where(F.col("reject_reason").isNotNull())
        .groupBy("material", "reject_reason")
        .agg(
            F.coalesce(F.sum("qty"), F.lit(0)).cast(Q38).alias("missed_qty"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def top_missed_materials(missed_by_reason: DataFrame, top: int = 20) -> DataFrame:
    """Materials ranked by missed quantity (rank = 1 + number strictly greater), ties kept.

    The global rank is computed without moving every material to one task:
    per-material totals are counted per distinct value, and the number of
    strictly greater materials is a running sum over the (far fewer) distinct
    totals, which Spark sorts with a range-partitioned exchange.
    """
    per_material = missed_by_reason.groupBy("material").agg(
        F.coalesce(F.sum("missed_qty"), F.lit(0)).cast(Q38).alias("missed_qty")
    )
    per_value = per_material.groupBy("missed_qty").agg(F.count(F.lit(1)).alias("_n"))
    # Only values that can still reach the top matter: at most `top` distinct values.
    best = per_value.orderBy(F.col("missed_qty").desc()).limit(top)
    w = Window.orderBy(F.col("missed_qty").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = best.withColumn("rank", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int"))
    ranked = ranked.where(F.col("rank") <= top).select(
        F.col("missed_qty").alias("_v"), "rank"
    )
    return per_material.join(
        F.broadcast(ranked), per_material["missed_qty"] == ranked["_v"], "inner"
    ).select("material", "missed_qty", "rank")


def approx_distinct_orders_by_material(order_lines: DataFrame, p: Policy = DEFAULT_POLICY, lg_size: int = 14) -> DataFrame:
    """Estimated distinct orders per material, from one sketch per material.

    Sketches are merged map-side, so order ids aren't shuffled. They have a
    sparse form for few orders, which keeps small counts as close as large ones.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("order_id", F.lit(lg_size)))
    return unrejected_sales(order_lines, p).groupBy("material").agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias("approx_orders"))


def approx_order_qty_quantiles(order_lines: DataFrame, p: Policy = DEFAULT_POLICY,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line quantity per material, exact line count.

    ``percentile_approx`` keeps a mergeable quantile summary per material with
    rank error about 1/``accuracy``.
    """
    lines = unrejected_sales(order_lines, p).where(F.col("qty").isNotNull())
    return lines.groupBy("material").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("qty", 0.5, accuracy).cast("decimal(18,3)").alias("p50"),
        F.percentile_approx("qty", 0.9, accuracy).cast("decimal(18,3)").alias("p90"),
    )


def heavy_hitter_accounts(order_lines: DataFrame, p: Policy = DEFAULT_POLICY,
                          share: float = 0.01) -> DataFrame:
    """Accounts with at least ``share`` of all unrejected lines that name an account.

    Counts per account are exact (a partial aggregate per partition, then one
    shuffle of one row per account and partition); the threshold is a scalar
    subquery over the same counts, so nothing is collected to the driver.
    """
    lines = unrejected_sales(order_lines, p).where(F.col("account").isNotNull())
    per_account = lines.groupBy("account").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = per_account.agg(F.sum("approx_lines")).scalar()
    return per_account.where(F.col("approx_lines") >= total * F.lit(share)).select(
        "account", F.col("approx_lines").cast("bigint").alias("approx_lines")
    )
