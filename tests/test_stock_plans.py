"""Stock transfers, weekly committed value and exact amounts, on hand-worked rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockpledge.functions import rounded_product
from stockpledge.operators import history, supply
from stockpledge.operators.commitments import expected_sales

from .builders import D, commitment, frame


def test_transfers_serve_the_largest_shortage_from_the_largest_surplus(spark):
    def row(plant, on_hand, material="M"):
        return {"material": material, "plant": plant, "on_hand": on_hand, "open_orders": 0, "open_deliveries": 0}

    stock = frame(spark, "stock_positions", [
        row("A001", 10), row("A001", 10), row("A002", 7), row("A003", 2), row("B001", 99), row("A009", None), row("A001", 5, "N"),
    ])
    needs = spark.createDataFrame(
        [("M", "A003", Decimal(10)), ("M", "A004", Decimal(4)), ("M", "A005", Decimal(4)), ("M", "A006", Decimal(9)), ("M", "A002", None)],
        "material string, plant string, qty decimal(18,3)")
    got = {(r.material, r.from_plant, r.to_plant): float(r.transfer_qty) for r in supply.stock_transfers(needs, stock).collect()}
    assert got == {("M", "A001", "A006"): 9.0, ("M", "A001", "A003"): 1.0, ("M", "A002", "A003"): 7.0}


def test_weekly_value_uses_the_version_and_price_of_the_week(spark):
    weeks = [D(2026, 10, 5), D(2026, 10, 12), D(2026, 10, 19)]
    prices = [{"material": "M1", "snapshot_week": w, "sales_org": "2900", "price": p, "price_unit": u}
              for w, p, u in zip(weeks, ["2.00", "3.00", None], [1, 100, 1], strict=True)]
    common = {"date_from": "20260101", "date_to": "20261018"}
    at = lambda day, hour=0: dt.datetime(2026, 10, day, hour, tzinfo=dt.timezone.utc)
    rows = [
        commitment(commitment_id="k", qty=50, changed_at=at(1), **common),
        commitment(commitment_id="k", qty=50, changed_at=at(1), **common),
        commitment(commitment_id="k", qty=51, changed_at=at(5), **common),
        commitment(commitment_id="open", qty=None, changed_at=at(11, 23), date_from="20260101", date_to="99991231"),
        commitment(commitment_id="unread", qty=9, changed_at=at(1), date_from="20260101", date_to="00000000"),
    ]
    got = history.committed_value_by_week(frame(spark, "commitments", rows), frame(spark, "material_snapshots", prices + prices))
    assert sorted(tuple(r) for r in got.collect()) == [
        (weeks[0], "A001", 1, Decimal("50.000"), Decimal("100.00"), 0),
        (weeks[1], "A001", 2, Decimal("51.000"), Decimal("1.53"), 1),
        (weeks[2], "A001", 1, Decimal("0.000"), Decimal("0.00"), 1),
    ]


def test_products_are_rounded_once(spark):
    rows = [(Decimal("15"), 23.756999999999998, "356.35"), (Decimal("0.001"), 4.9996, "0.00"), (Decimal("0.001"), 5.0, "0.01"),
            (Decimal("-0.001"), 5.0, "-0.01"), (Decimal("100000000"), 123456789.12, "12345678912000000.00"), (None, 1.0, None)]
    df = spark.createDataFrame(rows, "q decimal(38,3), price double, expected string")
    for r in df.select("expected", rounded_product(F.col("q"), F.col("price")).alias("got")).collect():
        assert r.got == (None if r.expected is None else Decimal(r.expected))


def test_expected_sales_keep_all_digits(spark):
    rows = [(D(2025, 1, 1), D(2026, 12, 31), Decimal("10288065751028806"), 23.0), (D(2024, 3, 29), D(2024, 2, 20), Decimal(100), -1.0)]
    df = expected_sales(spark.createDataFrame(rows, "start_date date, end_date date, monthly_forecast decimal(38,0), months_active double"))
    assert [(int(r.expected_total), int(r.expected_to_date)) for r in df.collect()] == [
        (246581704935948479, 236625512273662538), (-129, -100)]
