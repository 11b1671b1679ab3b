"""Date expressions: strict text dates and calendar month differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(text: Column) -> Column:
    """Date from exactly eight digits ``yyyyMMdd`` naming a real day, else NULL.

    ``20240229`` and ``99991231`` parse; ``20230229``, ``00000000``, ``2024011``,
    ``2025-03-01``, padded text, empty text and NULL give NULL.
    """
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def month_diff(later: Column, earlier: Column) -> Column:
    """Calendar months from ``earlier`` to ``later`` as a double.

    Whole months plus the day difference over 31; the day term is 0 when both
    dates are the same day of month or both are month ends. NULL if either is NULL.
    """
    return F.months_between(later, earlier, False)


def month_diff_31sts(later: Column, earlier: Column) -> Column:
    """``31 * month_diff(later, earlier)`` as an exact integer (bigint)."""
    return F.round(month_diff(later, earlier) * F.lit(31)).cast("bigint")
