"""Load and reference checks: duplicate and late order lines, orphan
references, and the split of commitments into readable rows and a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..policy import DEFAULT_POLICY, Policy
from .commitments import COMMITMENT_COLUMNS, parse_forecast_notes, parse_validity_dates, well_formed_note
from .sales import dealt_lines

ORDER_LINE_COLUMNS = [
    "order_id", "material", "plant", "account", "account_group", "order_date", "fiscal_year",
    "qty", "reject_reason", "doc_type", "sales_org", "ship_cond", "loaded_at",
]


def duplicate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Sets of order lines equal in all columns (NULLs equal) with two or more copies."""
    return (
        dealt_lines(order_lines, order_lines, *ORDER_LINE_COLUMNS)
        .groupBy(*ORDER_LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def lag_days(order_date: Column, loaded_at: Column) -> Column:
    """Whole days (rounded down) from ``order_date`` at 00:00 UTC to ``loaded_at``.

    Computed on epoch seconds, so the session time zone plays no part.
    """
    seconds = F.unix_seconds(loaded_at) - F.unix_date(order_date).cast("bigint") * 86400
    return F.floor(seconds / F.lit(86400)).cast("int")


def late_order_lines(order_lines: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Order lines that reached the warehouse more than ``max_lag_days`` after their order date."""
    lag = lag_days(F.col("order_date"), F.col("loaded_at"))
    return order_lines.select(
        "order_id", "material", "order_date", "loaded_at", lag.alias("lag_days")
    ).where(F.col("lag_days") > max_lag_days)


def orphan_references(checks: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Values of a reference column that match no key of the referenced table.

    ``checks`` lists (source name, source frame, column, target frame, key
    column). Rows are counted per value first, so only distinct values meet the
    target's keys; NULL references are not orphans.
    """
    parts = []
    for name, source, column, target, key in checks:
        refs = source.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        keys = target.select(F.col(key).alias("value"))
        orphans = refs.where(F.col("value").isNotNull()).join(keys, "value", "left_anti")
        parts.append(orphans.select(F.lit(f"{name}.{column}").alias("source"), "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NOTE_SHAPE = "NOTE_SHAPE"
BAD_START_DATE = "BAD_START_DATE"
BAD_END_DATE = "BAD_END_DATE"
BAD_FORECAST = "BAD_FORECAST"


def commitment_issues(commitments: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every commitment with ``issue``: the first failed check, or NULL when it is readable."""
    parsed = parse_forecast_notes(parse_validity_dates(commitments), p)
    issue = (
        F.when(~F.coalesce(well_formed_note(p), F.lit(False)), F.lit(NOTE_SHAPE))
        .when(F.col("start_date").isNull(), F.lit(BAD_START_DATE))
        .when(F.col("end_date").isNull(), F.lit(BAD_END_DATE))
        .when(F.col("forecast_qty").isNull() | F.col("forecast_frequency").isNull(), F.lit(BAD_FORECAST))
    )
    return parsed.select(*COMMITMENT_COLUMNS, issue.alias("issue"))


def quarantine_malformed_commitments(commitments: DataFrame, p: Policy = DEFAULT_POLICY
                                     ) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with their issue); each input row lands in one."""
    tagged = commitment_issues(commitments, p)
    clean = tagged.where(F.col("issue").isNull()).select(*COMMITMENT_COLUMNS)
    quarantine = tagged.where(F.col("issue").isNotNull())
    return clean, quarantine
