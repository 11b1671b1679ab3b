"""The hand-worked data set: nine commitments judged at 2024-07-01.

Every commitment is active at A001 for 50 units from 2024-01-01 to 2025-01-01
with a forecast of 120 a year: 10 a month, 120 over its life, 60 to date and a
pro-rata bar of 0.5.
"""

from decimal import Decimal

import pytest
from stockpledge.operators.dimensions import latest_snapshot
from stockpledge.plans.commitment_report import REPORT_COLUMNS, commitment_report

from .builders import D, commitment, order_line, sources

AS_OF = D(2024, 7, 1)


@pytest.fixture(scope="module")
def golden(spark):
    ks = [
        commitment(commitment_id="k1", material="M1", reason_code=90003, account="C1"),
        commitment(commitment_id="k2", material="M1", reason_code=90005, account="C3"),
        commitment(commitment_id="k3", material="M1", reason_code=90019, account="C1"),
        commitment(commitment_id="k4", material="M1", reason_code=90012, account=None),
        commitment(commitment_id="k5", material="M2", reason_code=90013, account="C9"),
        commitment(commitment_id="k6", material="M3", reason_code=90003, account="C1"),
        commitment(commitment_id="k7", material="M4", reason_code=90003, account="C1"),
        commitment(commitment_id="k8", material="M3", reason_code=90014, account="C1"),
        commitment(commitment_id="k9", material="M1", reason_code=90003, account="C1", note="r_120_12"),
    ]
    customers = [
        {"account": "C1", "account_name": "One", "account_group": "G1", "account_group_name": "Group",
         "sales_org": "CAN"},
        {"account": "C2", "account_name": "Two", "account_group": "G1", "account_group_name": "Group",
         "sales_org": "CAN"},
        {"account": "C3", "account_name": "Three", "account_group": None, "account_group_name": None,
         "sales_org": "CAN"},
    ]
    master = [{"account": a, "account_name": n} for a, n in [("C1", "One"), ("C2", "Two"), ("C3", "Three")]]
    stock = [
        {"material": "M1", "plant": "A001", "on_hand": 100, "open_orders": 20, "open_deliveries": 5},
        {"material": "M1", "plant": "A002", "on_hand": 10, "open_orders": 30, "open_deliveries": 0},
        {"material": "M1", "plant": "B005", "on_hand": 500, "open_orders": 0, "open_deliveries": 0},
        {"material": "M2", "plant": "A001", "on_hand": 8, "open_orders": 0, "open_deliveries": 0},
    ]
    week = D(2024, 6, 24)
    snaps = [
        {"material": "M1", "snapshot_week": week, "sales_org": "2900", "price": "25.00", "price_unit": 10,
         "sales_status": "AC", "status_from": D(2020, 1, 1)},
        {"material": "M2", "snapshot_week": week, "sales_org": "2900", "price": "4.00", "price_unit": 0,
         "sales_status": "AC", "status_from": D(2020, 1, 1)},
        {"material": "M3", "snapshot_week": week, "sales_org": "2900", "price": "1.00", "price_unit": 1,
         "sales_status": "DV", "status_from": D(2024, 1, 29)},
        {"material": "M4", "snapshot_week": D(2024, 6, 17), "sales_org": "2900", "price": "1.00",
         "price_unit": 1, "sales_status": "AC", "status_from": D(2020, 1, 1)},
    ]
    lines = [
        order_line(order_id="o1", plant="A001", account="C1", account_group="G1", order_date=D(2024, 1, 1), qty=40),
        order_line(order_id="o2", plant="A002", account="C2", account_group="G1", order_date=D(2024, 3, 15), qty=14),
        order_line(order_id="o3", plant="A001", account="C3", account_group=None, order_date=D(2024, 4, 1), qty=6,
                   reject_reason="30"),
        order_line(order_id="o4", plant="B005", account="C2", account_group="G1", order_date=D(2024, 5, 1), qty=6,
                   reject_reason="32"),
        order_line(order_id="o5", plant="A001", account="C1", account_group="G1", order_date=D(2024, 5, 2), qty=99,
                   reject_reason="99"),
        order_line(order_id="o6", plant="A001", account="C1", account_group="G1", order_date=D(2023, 12, 31), qty=6,
                   fiscal_year=2023),
    ]
    return sources(
        spark, commitments=ks, customer_accounts=customers, customer_master=master,
        stock_positions=stock, material_snapshots=snaps, order_lines=lines,
    )


def test_commitment_report(golden):
    report = commitment_report(golden, AS_OF)
    assert report.columns == REPORT_COLUMNS and len(REPORT_COLUMNS) == 62
    rows = {r.commitment_id: r for r in report.collect()}
    assert sorted(rows) == ["k1", "k2", "k3", "k5"]
    expect = {
        "k1": ("TRACK_CODE", 54, 6, 3, "0.50", "125.00", "135.00", "125.00", "PERFORMING"),
        "k2": ("SOLD_TO", 0, 6, 1, "0.05", "125.00", "0.00", "0.00", "UNDERPERFORMING"),
        "k3": ("MAT_PLANT", 40, 6, 2, "0.38", "125.00", "100.00", "100.00", "UNDERPERFORMING"),
        "k5": ("SOLD_TO", 0, 0, 0, "0.00", "0.00", "0.00", "0.00", "ZERO SALES"),
    }
    for k, (level, sold, missed, orders, att, cost, cogs, committed, rank) in expect.items():
        r = rows[k]
        assert r.sale_level == level, k
        assert (r.sold_qty, r.missed_qty, r.order_count) == (Decimal(sold), Decimal(missed), orders), k
        assert r.attainment == Decimal(att), k
        assert (r.commitment_cost, r.cogs, r.committed_cogs) == (Decimal(cost), Decimal(cogs), Decimal(committed)), k
        assert r.performance_rank == rank, k
        assert r.requestor_name == "EX-EMPLOYEE"
        assert (r.months_active, r.months_remaining) == (6.0, 6.0)
        assert (r.monthly_forecast, r.expected_total, r.expected_to_date) == (10, 120, 60)
    m1 = rows["k1"]
    assert (m1.network_available, m1.trailing_qty, m1.trailing_orders) == (75, 60, 3)
    assert m1.months_of_supply == Decimal("15.0") and m1.excess_flag == "HEALTHY"
    assert rows["k5"].months_of_supply == 999999 and rows["k5"].excess_flag == "EXCESS"
    assert rows["k5"].account_name is None
    assert rows["k3"].account is None and rows["k3"].account_group is None
    assert rows["k1"].account_group == "G1" and rows["k2"].account_group is None
