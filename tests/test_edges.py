"""Edge cases of the individual operators, on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockpledge.operators import attribution, commitments as cm, dimensions, sales, scoring, supply
from stockpledge.operators.dimensions import latest_snapshot

from .builders import D, commitment, frame, order_line, sources


def col(df, name):
    return [r[name] for r in df.collect()]


def test_parse_validity_dates(spark):
    texts = ["20240229", "99991231", "20230229", "00000000", "2024011", "", None, "2025-03-01",
             " 20240101", "20240101 "]
    df = frame(spark, "commitments", [commitment(commitment_id=str(i), date_from=t) for i, t in enumerate(texts)])
    got = {int(r.commitment_id): r.start_date for r in cm.parse_validity_dates(df).collect()}
    assert got[0] == D(2024, 2, 29) and got[1] == D(9999, 12, 31)
    assert all(got[i] is None for i in range(2, len(texts)))


def test_parse_forecast_notes(spark):
    notes = ["r_12.5_52_U1", "r_tbd_52_U1", "___", "r_ 7 _12_u1 ", "x_12_twelve_E1"]
    df = frame(spark, "commitments", [commitment(commitment_id=str(i), note=n) for i, n in enumerate(notes)])
    rows = {int(r.commitment_id): r for r in cm.parse_forecast_notes(df).collect()}
    assert rows[0].forecast_qty == 13 and rows[0].forecast_frequency == 52
    assert rows[1].forecast_qty is None
    assert rows[2].forecast_qty is None and rows[2].requestor_id == ""
    assert rows[3].forecast_qty == 7 and rows[3].requestor_id == "u1 "
    assert rows[4].forecast_frequency is None


def test_monthly_forecast(spark):
    cases = [(5, 52, 0), (6, 52, 1), (90, 255, 10), (90, 4, 0), (None, 4, None), (18, 12, 2)]
    df = spark.createDataFrame(
        [(Decimal(q) if q is not None else None, Decimal(f)) for q, f, _ in cases],
        "forecast_qty decimal(38,0), forecast_frequency decimal(38,0)",
    )
    got = col(cm.monthly_forecast(df), "monthly_forecast")
    assert got == [e for _, _, e in cases]


@pytest.mark.parametrize("as_of,expected", [(D(2024, 3, 16), 2.0), (D(2024, 3, 17), 3.0), (D(2023, 11, 1), -2.0)])
def test_commitment_age(spark, as_of, expected):
    df = cm.parse_validity_dates(frame(spark, "commitments", [commitment(date_from="20240101")]))
    r = cm.commitment_age(df, as_of).collect()[0]
    assert r.months_active == expected


def test_commitment_age_inactive_counts_whole_life(spark):
    df = cm.parse_validity_dates(frame(spark, "commitments", [
        commitment(status="ACTIVE", date_from="20240101", date_to="20240701"),
        commitment(status=None, date_from="20240101", date_to="20240701"),
    ]))
    rows = cm.commitment_age(df, D(2026, 1, 1)).collect()
    assert [(r.months_active, r.months_remaining) for r in rows] == [(6.0, 0.0), (6.0, 0.0)]


@pytest.mark.parametrize("end,expected", [("20240331", 100), ("20240330", 103)])
def test_expected_sales_uses_unrounded_life(spark, end, expected):
    df = frame(spark, "commitments", [commitment(date_from="20240229", date_to=end, note="r_1200_12_U1")])
    df = cm.parse_validity_dates(cm.monthly_forecast(cm.parse_forecast_notes(df)))
    df = cm.expected_sales(cm.commitment_age(df, D(2024, 3, 1)))
    assert col(df, "expected_total") == [expected]


def test_scope_drops_bad_notes_and_start_keeps_bad_end(spark):
    rows = [
        commitment(commitment_id="ok"),
        commitment(commitment_id="two", note="r_1_12"),
        commitment(commitment_id="four", note="r_1_12_U1_x"),
        commitment(commitment_id="null", note=None),
        commitment(commitment_id="badstart", date_from="00000000"),
        commitment(commitment_id="badend", date_to="20250231"),
        commitment(commitment_id="old", date_from="20221231"),
        commitment(commitment_id="plant", plant="a001"),
        commitment(commitment_id="reason", reason_code=90014),
    ]
    df = cm.scope_commitments(cm.parse_validity_dates(frame(spark, "commitments", rows)), D(2025, 6, 1))
    assert sorted(col(df, "commitment_id")) == ["badend", "ok"]


def test_route_commitments(spark):
    ks = [
        commitment(commitment_id="group", account="C1", reason_code=90003),
        commitment(commitment_id="sold", account="C3", reason_code=90005),
        commitment(commitment_id="unknown", account="C9", reason_code=90012),
        commitment(commitment_id="plant", account="C1", reason_code=90019),
        commitment(commitment_id="none", account=None, reason_code=90013),
    ]
    cust = frame(spark, "customer_accounts", [
        {"account": "C1", "account_group": "G1", "sales_org": "CAN"},
        {"account": "C3", "account_group": None, "sales_org": "CAN"},
        {"account": "C3", "account_group": "G9", "sales_org": "USA"},
    ])
    scoped = cm.parse_validity_dates(frame(spark, "commitments", ks))
    routed = cm.route_commitments(scoped, dimensions.customer_dimension(cust))
    got = {r.commitment_id: (r.sale_level, r.account, r.account_group) for r in routed.collect()}
    assert got == {
        "group": ("TRACK_CODE", "C1", "G1"),
        "sold": ("SOLD_TO", "C3", None),
        "unknown": ("SOLD_TO", "C9", None),
        "plant": ("MAT_PLANT", None, None),
    }


def _snap(material, status, status_from, week=D(2024, 6, 24), org="2900", price="1.00", unit=1):
    return {"material": material, "snapshot_week": week, "sales_org": org, "price": price,
            "price_unit": unit, "sales_status": status, "status_from": status_from}


def test_drop_early_discontinued(spark):
    start = D(2024, 1, 1)
    cases = {
        "g28": ("DV", start + dt.timedelta(days=28), False),
        "g29": ("DG", start + dt.timedelta(days=29), True),
        "gneg": ("DV", start - dt.timedelta(days=400), False),
        "gnull": ("DV", None, False),
        "n28": (None, start + dt.timedelta(days=28), False),
        "n29": (None, start + dt.timedelta(days=29), True),
        "ac": ("AC", start, True),
    }
    snaps = frame(spark, "material_snapshots", [_snap(k, s, f) for k, (s, f, _) in cases.items()])
    ks = [commitment(commitment_id=k, material=k) for k in cases] + [commitment(commitment_id="gone", material="X")]
    df = cm.parse_validity_dates(frame(spark, "commitments", ks))
    kept = set(col(scoring.drop_early_discontinued(df, latest_snapshot(snaps)), "commitment_id"))
    assert kept == {k for k, (_, _, keep) in cases.items() if keep}


def test_latest_snapshot_week_is_global(spark):
    snaps = frame(spark, "material_snapshots", [
        _snap("M1", "AC", None, week=D(2024, 6, 17)),
        _snap("M1", "AC", None, week=D(2024, 6, 24), org="1000"),
    ])
    assert latest_snapshot(snaps).count() == 0


def test_unit_price_guards_zero_unit(spark):
    snaps = frame(spark, "material_snapshots", [
        _snap("a", "AC", None, price="4.00", unit=0), _snap("b", "AC", None, price=None, unit=0),
        _snap("c", "AC", None, price="25.00", unit=10), _snap("d", "AC", None, price="3.00", unit=-3),
        _snap("e", "AC", None, price="3.00", unit=None),
    ])
    got = {r.material: r.unit_price for r in dimensions.unit_price(snaps).collect()}
    assert got == {"a": 0.0, "b": None, "c": 2.5, "d": -1.0, "e": None}


def test_requestor_match_is_exact(spark):
    df = cm.parse_forecast_notes(frame(spark, "commitments", [commitment(note="r_1_12_u1")]))
    emp = frame(spark, "employees", [{"user_id": "U1", "full_name": "Made Up"}])
    assert col(dimensions.enrich_people(df, emp), "requestor_name") == ["EX-EMPLOYEE"]


def test_network_availability_floors_each_row(spark):
    stock = frame(spark, "stock_positions", [
        {"material": "M", "plant": "A1", "on_hand": 100, "open_orders": 20, "open_deliveries": 5},
        {"material": "M", "plant": "A2", "on_hand": 0, "open_orders": 20, "open_deliveries": 0},
        {"material": "M", "plant": "A3", "on_hand": 5, "open_orders": None, "open_deliveries": 0},
        {"material": "M", "plant": "B1", "on_hand": 999, "open_orders": 0, "open_deliveries": 0},
        {"material": "Z", "plant": "A1", "on_hand": 1, "open_orders": 5, "open_deliveries": 0},
    ])
    got = {r.material: r.network_available for r in supply.network_availability(stock).collect()}
    assert got == {"M": 75, "Z": 0}


def test_trailing_demand_window(spark):
    as_of = D(2024, 3, 1)
    lines = frame(spark, "order_lines", [
        order_line(order_id="in", order_date=D(2023, 3, 1), qty=1),
        order_line(order_id="out", order_date=D(2023, 2, 28), qty=10),
        order_line(order_id="future", order_date=D(2024, 5, 1), qty=100),
        order_line(order_id="rej", order_date=D(2024, 1, 1), qty=1000, reject_reason="30"),
        order_line(order_id="zor", order_date=D(2024, 1, 1), qty=1000, doc_type="zor"),
        order_line(order_id="org", order_date=D(2024, 1, 1), qty=1000, sales_org="2900 "),
        order_line(order_id="ship", order_date=D(2024, 1, 1), qty=1000, ship_cond=None),
    ])
    r = supply.trailing_demand(lines, as_of).collect()[0]
    assert (r.trailing_qty, r.trailing_orders) == (101, 2)


def test_months_of_supply_and_excess(spark):
    df = spark.createDataFrame(
        [("a", Decimal(8), Decimal(0)), ("b", Decimal(0), Decimal(0)), ("c", Decimal(500), Decimal(12)),
         ("d", Decimal(10), Decimal(-24))],
        "material string, n decimal(38,3), d decimal(38,3)",
    )
    mos = supply.months_of_supply_expr(F.col("n"), F.col("d"))
    rows = df.select("material", mos.alias("m")).withColumn("f", supply.excess_flag_expr(F.col("m"))).collect()
    got = {r.material: (r.m, r.f) for r in rows}
    assert got == {"a": (999999, "EXCESS"), "b": (0, "HEALTHY"), "c": (Decimal("500.0"), "HEALTHY"),
                   "d": (Decimal("-5.0"), "HEALTHY")}


def test_attainment_rounding(spark):
    df = spark.createDataFrame(
        [(Decimal(57), Decimal(0), Decimal(200)), (Decimal(10), Decimal(0), Decimal(0)),
         (Decimal(10), Decimal(0), None), (Decimal("0.005"), Decimal(0), Decimal(1))],
        "s decimal(38,3), m decimal(38,3), e decimal(38,0)",
    )
    got = col(df.select(scoring.attainment_expr(F.col("s"), F.col("m"), F.col("e")).alias("a")), "a")
    assert got == [Decimal("0.29"), Decimal("0.00"), Decimal("0.00"), Decimal("0.01")]


def test_stocking_and_block_status(spark):
    cat = frame(spark, "material_catalog", [
        {"material": "1", "chain_status": "A1", "category_code": "C20", "distribution_code": "ED"},
        {"material": "2", "chain_status": "A1", "category_code": "C20", "distribution_code": "SI"},
        {"material": "3", "chain_status": "CS", "category_code": "C20", "distribution_code": "SI"},
        {"material": "4", "chain_status": "D1", "category_code": "C11", "distribution_code": "ED"},
        {"material": "5", "chain_status": "A1", "category_code": "C11", "distribution_code": "C4"},
        {"material": "6", "chain_status": None, "category_code": None, "distribution_code": "ed"},
        {"material": "7", "chain_status": "W1", "purchase_group": "C81"},
    ])
    got = {r.material: r.stocking_status for r in scoring.stocking_status(cat).collect()}
    assert got == {"1": "CENTRAL ED", "2": "THIRD PARTY", "3": "CSI THIRD PARTY", "4": "DISCONTINUED",
                   "5": "CSI PROCURE TO ORDER", "6": None, "7": "WHILE STOCK LAST"}
    blocked = {r.material: r.block_status for r in scoring.block_status(cat).collect()}
    assert blocked["7"] == "BLOCKED" and blocked["1"] is None


@pytest.mark.parametrize(
    "att,start,end,ma,expected",
    [
        ("0.69", D(2024, 1, 1), D(2025, 1, 1), 12, "UNDERPERFORMING"),
        ("0.70", D(2024, 1, 1), D(2025, 1, 1), 12, "PERFORMING"),
        ("1.40", D(2024, 1, 1), D(2025, 1, 1), 12, "PERFORMING"),
        ("1.41", D(2024, 1, 1), D(2025, 1, 1), 12, "OVERPERFORMING"),
        ("-0.10", D(2024, 1, 1), D(2025, 1, 1), 12, None),
        ("0.80", D(2024, 1, 1), None, 6, None),
        ("0.50", D(2024, 1, 1), D(2025, 1, 1), 6, "PERFORMING"),
        ("0.49", D(2024, 1, 1), D(2025, 1, 1), 6, "UNDERPERFORMING"),
        ("0.10", D(2024, 1, 1), D(2025, 1, 1), 2, "GRACE PERIOD"),
    ],
)
def test_performance_rank(spark, att, start, end, ma, expected):
    df = spark.createDataFrame(
        [(Decimal(att), Decimal(1), Decimal(0), start, end, float(ma))],
        "a decimal(38,2), s decimal(38,3), m decimal(38,3), sd date, ed date, ma double",
    )
    rank = scoring.performance_rank_expr(F.col("ma"), F.col("a"), F.col("s"), F.col("m"), F.col("sd"), F.col("ed"))
    assert col(df.select(rank.alias("r")), "r") == [expected]


def test_performance_rank_zero_sales_first(spark):
    df = spark.createDataFrame(
        [(Decimal("0.00"), Decimal(0), Decimal(0), D(2024, 1, 1), None, 6.0)],
        "a decimal(38,2), s decimal(38,3), m decimal(38,3), sd date, ed date, ma double",
    )
    rank = scoring.performance_rank_expr(F.col("ma"), F.col("a"), F.col("s"), F.col("m"), F.col("sd"), F.col("ed"))
    assert col(df.select(rank.alias("r")), "r") == ["ZERO SALES"]


def test_value_commitments_caps_at_qty(spark):
    df = spark.createDataFrame(
        [(Decimal(50), Decimal(54), Decimal(25), 10), (Decimal(50), Decimal(10), Decimal(25), 10),
         (None, Decimal(10), Decimal(25), 10), (Decimal(3), Decimal(1), None, 1), (Decimal(1), Decimal(1), Decimal(1235), 1000)],
        "qty decimal(18,3), sold decimal(38,3), price decimal(18,2), price_unit int",
    )
    cols = scoring.value_columns(F.col("qty"), F.col("sold"), F.col("price"), F.col("price_unit"))
    rows = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert [tuple(r) for r in rows] == [
        (Decimal("125.00"), Decimal("135.00"), Decimal("125.00")),
        (Decimal("125.00"), Decimal("25.00"), Decimal("25.00")),
        (None, Decimal("25.00"), Decimal("25.00")),
        (None, None, None),
        (Decimal("1.24"), Decimal("1.24"), Decimal("1.24")),
    ]


def test_attribution_date_bounds_and_identical_rows(spark):
    ks = [commitment(commitment_id="k", reason_code=90019, account=None)] * 2
    lines = [
        order_line(order_id="s", order_date=D(2024, 1, 1), qty=1),
        order_line(order_id="e", order_date=D(2025, 1, 1), qty=2),
        order_line(order_id="after", order_date=D(2025, 1, 2), qty=4),
        order_line(order_id="e", order_date=D(2025, 1, 1), qty=8, reject_reason="35"),
    ]
    src = sources(spark, commitments=ks, order_lines=lines)
    scoped = cm.scope_commitments(cm.parse_validity_dates(src.commitments), D(2024, 7, 1))
    routed = cm.route_commitments(scoped, dimensions.customer_dimension(src.customer_accounts))
    out = attribution.attribute(routed, sales.order_rollup(src.order_lines, D(2024, 7, 1))).collect()
    assert len(out) == 1
    r = out[0]
    # Two identical rows collapse: both quantities double, the order count does not.
    assert (r.sold_qty, r.missed_qty, r.order_count) == (Decimal(6), Decimal(16), 2)


def test_order_rollup_filters(spark):
    lines = frame(spark, "order_lines", [
        order_line(order_id="a", qty=1), order_line(order_id="a", qty=2),
        order_line(order_id="b", reject_reason=" 30"), order_line(order_id="c", fiscal_year=None),
        order_line(order_id="d", fiscal_year=2021), order_line(order_id="e", reject_reason="65", qty=None),
    ])
    rows = {r.order_id: r.qty for r in sales.order_rollup(lines, D(2024, 7, 1)).collect()}
    assert rows == {"a": Decimal(3), "e": None}


def test_values_are_rounded_once_from_the_exact_quotient(spark):
    rows = [
        ("15", "2375.70", 100, "356.36"), ("-15", "2375.70", 100, "-356.36"), ("0.001", "499.96", 100, "0.00"),
        ("0.001", "5.00", 1, "0.01"), ("10", "1.00", 3, "3.33"), ("5", "9.99", 0, "0.00"), ("5", "9.99", None, None), (None, "1.00", 1, None),
    ]
    data = [(i, q and Decimal(q), Decimal(p), u) for i, (q, p, u, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "i int, qty decimal(18,3), price decimal(18,2), unit int")
    sold = F.col("qty").cast("decimal(38,3)")
    out = df.withColumns(scoring.value_columns(F.col("qty"), sold, F.col("price"), F.col("unit"))).orderBy("i").collect()
    want = [w and Decimal(w) for *_, w in rows]
    assert [r.commitment_cost for r in out] == want
    assert [r.cogs for r in out] == want
    assert [r.committed_cogs for r in out] == want
