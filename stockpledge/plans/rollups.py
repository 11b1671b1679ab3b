"""Roll-ups of the commitment report for analysts, sellers, requestors, plants
and account groups, and the rank trend over month ends.

Each is one grouped aggregate over the report (partial aggregation before the
shuffle). Sums are 0 when every value is NULL; distinct counts ignore NULL.
Fan-out rows of the report count as they are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.commitments import SOLD_TO, TRACK_CODE, commitment_age
from ..operators.scoring import performance_rank_expr
from ..policy import DEFAULT_POLICY, Policy
from ..sources import Sources
from .commitment_report import commitment_report


def _sum(c: str, t: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c)


def _rows() -> Column:
    return F.count(F.lit(1)).alias("report_rows")


def _commitments() -> Column:
    return F.count_distinct("commitment_id").alias("commitments")


def report_rollup_by_analyst(report: DataFrame) -> DataFrame:
    return report.groupBy("analyst_id", "performance_rank").agg(
        _rows(), _commitments(),
        _sum("sold_qty", "decimal(38,3)"), _sum("missed_qty", "decimal(38,3)"),
        _sum("commitment_cost", "decimal(38,2)"),
    )


def seller_scorecard(report: DataFrame) -> DataFrame:
    rows = report.where(F.col("sale_level").isin(TRACK_CODE, SOLD_TO))
    rank = F.col("performance_rank")
    return rows.groupBy("seller_id").agg(
        _commitments(),
        _sum("commitment_cost", "decimal(38,2)"), _sum("cogs", "decimal(38,2)"),
        _sum("committed_cogs", "decimal(38,2)"),
        F.count(F.when(rank == "ZERO SALES", 1)).alias("zero_sales_rows"),
        F.count(F.when(rank == "UNDERPERFORMING", 1)).alias("underperforming_rows"),
    )


def requestor_scorecard(report: DataFrame) -> DataFrame:
    return report.groupBy("requestor_id").agg(
        _rows(), _commitments(),
        _sum("expected_to_date", "decimal(38,0)"),
        _sum("sold_qty", "decimal(38,3)"), _sum("missed_qty", "decimal(38,3)"),
        F.coalesce(F.max(F.col("requestor_name") == "EX-EMPLOYEE"), F.lit(False)).alias("ex_employee"),
    )


def plant_commitment_summary(report: DataFrame) -> DataFrame:
    return report.groupBy("province", "plant").agg(
        _commitments(),
        _sum("qty", "decimal(38,3)"), _sum("commitment_cost", "decimal(38,2)"),
        _sum("committed_cogs", "decimal(38,2)"),
    )


def commitment_exposure_by_group(report: DataFrame) -> DataFrame:
    rows = report.where(F.col("sale_level") == TRACK_CODE)
    out = rows.groupBy("account_group").agg(
        _commitments(),
        _sum("commitment_cost", "decimal(38,2)"), _sum("committed_cogs", "decimal(38,2)"),
    )
    return out.withColumn(
        "uncovered_cost", (F.col("commitment_cost") - F.col("committed_cogs")).cast("decimal(38,2)")
    )


def month_ends(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """Last days of the months from ``first`` to ``last``, both months included."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(_dt.date(ny, nm, 1) - _dt.timedelta(days=1))
        y, m = ny, nm
    return out


def rank_trend_by_month(src: Sources, dates: list[_dt.date], p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Report rows and distinct commitments per performance rank, the report evaluated at each date.

    Within one calendar year the report's rows, attributed sales and
    attainment do not depend on the evaluation date (scope and the sales
    look-back move by year), only ages and ranks do. So the report is built
    once per year, each row is repeated for that year's dates, and age and
    rank are recomputed per date before counting.
    """
    by_year: dict[int, list[_dt.date]] = {}
    for d in dates:
        by_year.setdefault(d.year, []).append(d)
    out = None
    for year, days in sorted(by_year.items()):
        base = commitment_report(src, max(days), p).select(
            "commitment_id", "status", "start_date", "end_date", "attainment", "sold_qty", "missed_qty"
        )
        per_day = base.withColumn(
            "as_of", F.explode(F.array(*[F.lit(d).cast("date") for d in sorted(days)]))
        )
        aged = commitment_age(per_day, F.col("as_of"), p)
        ranked = aged.withColumn(
            "performance_rank",
            performance_rank_expr(
                F.col("months_active"), F.col("attainment"), F.col("sold_qty"), F.col("missed_qty"),
                F.col("start_date"), F.col("end_date"), p,
            ),
        )
        counts = ranked.groupBy("as_of", "performance_rank").agg(
            F.count(F.lit(1)).alias("report_rows"), F.count_distinct("commitment_id").alias("commitments")
        )
        out = counts if out is None else out.unionByName(counts)
    return out
