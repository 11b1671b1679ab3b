"""Business rules of the commitment reports, gathered in one immutable object.

Every operator takes a ``Policy`` (default ``DEFAULT_POLICY``) instead of
hard-coding codes, so a team can evaluate a what-if (another sales org, a
longer grace period) without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # Domestic plants start with this prefix.
    plant_prefix: str = "A"
    # Sales org whose orders and material prices count.
    sales_org: str = "2900"
    # Customer org whose account names and groups are used.
    customer_org: str = "CAN"
    # Seller alignments in account-management segments start with this.
    seller_segment_prefix: str = "AM"
    # Sales document types that count as sales.
    doc_types: tuple[str, ...] = ("ZOR", "ZFOR", "ZFIL", "ZISU")
    # Shipping conditions that count as sales.
    ship_conds: tuple[str, ...] = ("WC", "CO", "SH")
    # Reject reasons that count as a missed sale.
    missed_reasons: tuple[str, ...] = ("30", "32", "35", "65")
    # Trailing demand window, in calendar months.
    trailing_months: int = 12
    # Commitments and sales look back this many years.
    lookback_years: int = 2
    # Reasons judged against one customer account (or its group).
    account_reasons: tuple[int, ...] = (90003, 90005, 90012, 90013)
    # Reasons judged at material and plant level.
    plant_reasons: tuple[int, ...] = (90014, 90019)
    # Plant-level reasons the commitment report covers (90014 is audited only).
    report_plant_reasons: tuple[int, ...] = (90019,)
    # Forecast frequency in the note mapped to a horizon in months; others give 0.
    horizons: tuple[tuple[int, int], ...] = ((52, 12), (26, 6), (12, 12), (6, 6), (255, 9))
    # Status text of a live commitment.
    active_status: str = "Active"
    # Months of supply shown when there is stock and no trailing demand.
    no_demand_sentinel: int = 999999
    # Purchase groups blocked for sale.
    blocked_groups: tuple[str, ...] = ("C81", "C82", "C83", "C84", "C99", "C97", "C44")
    # Months a commitment is left alone before it is ranked.
    grace_months: int = 2
    # Pro-rata attainment bar and the over-performance threshold.
    target: str = "0.7"
    over_target: str = "1.4"
    # Material sales statuses meaning discontinued, and how soon after the start counts as early.
    discontinued_statuses: tuple[str, ...] = ("DV", "DG")
    early_days: int = 28
    # Separator and field count of a forecast note ``<ref>_<qty>_<frequency>_<requestor>``.
    note_separator: str = "_"
    note_fields: int = 4

    @property
    def report_reasons(self) -> tuple[int, ...]:
        return self.account_reasons + self.report_plant_reasons

    @property
    def audited_reasons(self) -> tuple[int, ...]:
        return self.account_reasons + self.plant_reasons


DEFAULT_POLICY = Policy()
