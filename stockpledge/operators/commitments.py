"""Commitment preparation: dates, scope, forecast notes, ages, routing.

Each function adds columns to (or filters) a commitments DataFrame; they are
narrow transformations, so a whole chain runs in one codegen stage after the
scan with no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    magnitude,
    month_diff,
    month_diff_31sts,
    negated,
    note_field,
    parse_yyyymmdd,
    rounded_division,
    separator_count,
    to_whole_number,
    whole_division,
)
from ..policy import DEFAULT_POLICY, Policy

COMMITMENT_COLUMNS = [
    "commitment_id", "status", "material", "plant", "qty", "reason_code", "reason_text",
    "date_from", "date_to", "analyst_id", "account", "note", "changed_at",
]

# Sale levels: which order-line key a commitment's sales are matched on.
MAT_PLANT = "MAT_PLANT"
TRACK_CODE = "TRACK_CODE"
SOLD_TO = "SOLD_TO"
SALE_LEVEL_KEY = {MAT_PLANT: "plant", TRACK_CODE: "account_group", SOLD_TO: "account"}


def as_date(value) -> Column:
    """A date literal from a ``date``, ISO text or an existing Column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def parse_validity_dates(commitments: DataFrame) -> DataFrame:
    """Add ``start_date``, ``end_date`` (strict yyyyMMdd, else NULL) and ``start_year``."""
    return commitments.withColumns(
        {
            "start_date": parse_yyyymmdd(F.col("date_from")),
            "end_date": parse_yyyymmdd(F.col("date_to")),
        }
    ).withColumn("start_year", F.year("start_date"))


def well_formed_note(p: Policy = DEFAULT_POLICY) -> Column:
    return separator_count(F.col("note"), p.note_separator) == (p.note_fields - 1)


def base_scope(as_of, p: Policy = DEFAULT_POLICY) -> Column:
    """Domestic plant, recent start year and a well-formed note (NULL fails)."""
    return (
        F.col("plant").startswith(p.plant_prefix)
        & (F.col("start_year") >= F.year(as_date(as_of)) - p.lookback_years)
        & well_formed_note(p)
    )


def scope_commitments(dated: DataFrame, as_of, p: Policy = DEFAULT_POLICY,
                      reasons: tuple[int, ...] | None = None) -> DataFrame:
    """Keep the commitments a report judges.

    ``dated`` carries the columns of ``parse_validity_dates``. Rows keep a
    reason in ``reasons`` (default: the report's reasons), a domestic plant, a
    start year within the lookback and a note with exactly three separators.
    A bad end date does not drop a row.
    """
    reasons = p.report_reasons if reasons is None else reasons
    return dated.where(F.col("reason_code").isin(list(reasons)) & base_scope(as_of, p))


def parse_forecast_notes(df: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``forecast_qty``, ``forecast_frequency`` and ``requestor_id`` from the note.

    Fields are counted from the end; the first field (a free-text reference)
    is never read.
    """
    sep = p.note_separator
    return df.withColumns(
        {
            "forecast_qty": to_whole_number(note_field(F.col("note"), 3, sep)),
            "forecast_frequency": to_whole_number(note_field(F.col("note"), 2, sep)),
            "requestor_id": note_field(F.col("note"), 1, sep),
        }
    )


def horizon_months(frequency: Column, p: Policy = DEFAULT_POLICY) -> Column:
    expr = None
    for freq, months in p.horizons:
        cond = frequency == freq
        expr = F.when(cond, F.lit(months)) if expr is None else expr.when(cond, F.lit(months))
    return expr.otherwise(F.lit(0)).cast("int")


def monthly_forecast(df: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``horizon_months`` and ``monthly_forecast`` = round(qty / horizon), 0 for no horizon."""
    out = df.withColumn("horizon_months", horizon_months(F.col("forecast_frequency"), p))
    qty, horizon = F.col("forecast_qty"), F.col("horizon_months")
    per_month = rounded_division(qty, F.when(horizon > 0, horizon.cast("decimal(10,0)")))
    value = F.when(qty.isNotNull() & (horizon == 0), F.lit(0)).otherwise(per_month)
    return out.withColumn("monthly_forecast", value.cast("decimal(38,0)"))


def commitment_age(df: DataFrame, as_of, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``months_active`` and ``months_remaining`` (whole months, not clamped).

    An active commitment is aged from its start to ``as_of`` and has the time
    to its end remaining; any other status counts its whole life as active.
    """
    as_of_d = as_date(as_of)
    active = F.col("status") == p.active_status
    is_active = F.coalesce(active, F.lit(False))
    m_active = F.when(is_active, month_diff(as_of_d, F.col("start_date"))).otherwise(
        month_diff(F.col("end_date"), F.col("start_date"))
    )
    m_remain = F.when(is_active, month_diff(F.col("end_date"), as_of_d)).otherwise(F.lit(0.0))
    return df.withColumns(
        {
            "months_active": F.round(m_active, 0).cast("double"),
            "months_remaining": F.round(m_remain, 0).cast("double"),
        }
    )


def expected_sales(df: DataFrame) -> DataFrame:
    """Add ``expected_total`` over the whole life and ``expected_to_date``.

    Uses the unrounded month difference for the whole life, so a life of
    1 month and 1 day at 100 a month expects 103. The difference is a whole
    number of 31sts of a month, so all is computed in integers: the forecast's
    whole 31sts times the life, and what is left of it. A result of over 38
    digits is NULL.
    """
    life = month_diff_31sts(F.col("end_date"), F.col("start_date"))
    months = F.col("months_active").cast("decimal(10,0)")
    monthly = F.col("monthly_forecast")
    part, left = whole_division(magnitude(monthly), F.lit(31).cast("decimal(10,0)"))
    over = left.cast("bigint") * F.abs(life)
    total = F.try_add(F.try_multiply(part, F.abs(life).cast("decimal(10,0)")), F.floor((over * 2 + 31) / 62).cast("decimal(20,0)"))
    total = F.when((monthly < 0) != (life < 0), negated(total)).otherwise(total)
    return df.withColumns(
        {
            "expected_total": total.try_cast("decimal(38,0)"),
            "expected_to_date": F.try_multiply(monthly, months).cast("decimal(38,0)"),
        }
    )


def mask_account(df: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Blank ``account`` for plant-level reasons so they get no customer or seller."""
    return df.withColumn(
        "account",
        F.when(F.col("reason_code").isin(list(p.plant_reasons)), F.lit(None).cast("string"))
        .otherwise(F.col("account")),
    )


def sale_level(reason: Column, account_group: Column, account: Column,
               p: Policy = DEFAULT_POLICY) -> Column:
    """First match: plant reason, account reason with a group, account reason with an account."""
    acct_reason = reason.isin(list(p.account_reasons))
    return (
        F.when(reason.isin(list(p.plant_reasons)), F.lit(MAT_PLANT))
        .when(acct_reason & account_group.isNotNull(), F.lit(TRACK_CODE))
        .when(acct_reason & account.isNotNull(), F.lit(SOLD_TO))
    )


def route_commitments(scoped: DataFrame, customer_dim: DataFrame,
                      p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Route each in-scope commitment to the sales it is judged by.

    The account is masked, then left-joined to the customer lookup (an account
    listed twice gives two rows). Rows with no level (an account reason with
    no account) are dropped.
    """
    masked = mask_account(scoped, p)
    groups = customer_dim.select(
        F.col("account").alias("_cust_account"), F.col("account_group").alias("_cust_group")
    )
    joined = masked.join(groups, masked["account"] == groups["_cust_account"], "left")
    plant_level = F.col("reason_code").isin(list(p.plant_reasons))
    group = F.when(plant_level, F.lit(None).cast("string")).otherwise(F.col("_cust_group"))
    level = sale_level(F.col("reason_code"), group, F.col("account"), p)
    return (
        joined.withColumns({"account_group": group, "sale_level": level})
        .where(F.col("sale_level").isNotNull())
        .drop("_cust_account", "_cust_group")
    )


def prepared_commitments(commitments: DataFrame, as_of, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Scope, parse and derive every per-commitment measure of the report."""
    scoped = scope_commitments(parse_validity_dates(commitments), as_of, p)
    notes = parse_forecast_notes(scoped, p)
    return expected_sales(commitment_age(monthly_forecast(notes, p), as_of, p))
