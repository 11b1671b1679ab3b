"""Sales shared among commitments: against pairing every sale with every commitment, and against plain SQL."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from stockpledge import jobs, sqltext
from stockpledge.operators.allocation import allocate_sales

from .conftest import data_dir, duck_connection
from .test_bruteforce import ROLLUP_SCHEMA, _random_sales

AS_OF = dt.date(2026, 12, 1)
ROUTED = (
    "commitment_id string, material string, plant string, account_group string, account string, "
    "sale_level string, start_date date, end_date date"
)


def _random_routed(rng):
    """Made-up commitments, some claiming by several groups or by group and account."""
    rows = []
    for i in range(60):
        start = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(-10, 130))
        end = rng.choice([start + dt.timedelta(days=rng.randrange(-3, 90)), dt.date(9999, 12, 31), None])
        material, account = rng.choice(["M1", "M1", "M2", "M4"]), rng.choice(["C1", "C2", "C3"])
        ways = [("MAT_PLANT", None)] if i % 3 == 0 else rng.sample([("TRACK_CODE", "G1"), ("TRACK_CODE", "G2"), ("SOLD_TO", None)], rng.randint(1, 3))
        for level, group in ways:
            rows += [(f"k{i}", material, rng.choice(["A1"]), group, None if level == "MAT_PLANT" else account, level, start, end)] * rng.choice([1, 1, 2])
    return rows


def _direct(routed, sales):
    total = defaultdict(lambda: [Decimal(0), Decimal(0)])
    claimed = [Decimal(0), Decimal(0)]
    for material, plant, group, account, day, _, reason, qty in sales:
        if qty is None:
            continue
        ids = {
            r[0] for r in routed
            if r[1] == material and r[7] and r[6] <= day <= r[7]
            and {"MAT_PLANT": r[2] == plant, "TRACK_CODE": r[3] == group, "SOLD_TO": r[4] == account}[r[5]]}
        for i in ids:
            total[i][reason is not None] += qty / len(ids)
        claimed[reason is not None] += qty if ids else 0
    return total, claimed


def test_shares_match_pairing_and_add_up(spark):
    for seed in range(3):
        rng = random.Random(seed)
        sales, routed = _random_sales(rng), _random_routed(rng)
        rows = allocate_sales(spark.createDataFrame(routed, ROUTED), spark.createDataFrame(sales, ROLLUP_SCHEMA)).collect()
        want, claimed = _direct(routed, sales)
        assert {r.commitment_id for r in rows} == {r[0] for r in routed} and len(rows) == len({r[0] for r in routed})
        for r in rows:
            assert (r.sold_qty, r.missed_qty) == pytest.approx([float(x) for x in want[r.commitment_id]], abs=1.1e-6)
        assert [sum(r.sold_qty for r in rows), sum(r.missed_qty for r in rows)] == pytest.approx([float(x) for x in claimed], abs=1e-4)


def test_nothing_to_share(spark):
    routed, sales = spark.createDataFrame(_random_routed(random.Random(1)), ROUTED), spark.createDataFrame([], ROLLUP_SCHEMA)
    assert {(r.sold_qty, r.missed_qty) for r in allocate_sales(routed, sales).collect()} == {(0.0, 0.0)}
    assert allocate_sales(routed.limit(0), sales).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale):
    tables = data_dir(scale)
    want = {r[0]: r[1:] for r in duck_connection(tables).execute(sqltext.load("allocate_sales", AS_OF)).fetchall()}
    got = jobs.allocate_sales_job(spark, tables, AS_OF).collect()
    assert {r.commitment_id for r in got} == set(want) and len(got) == len(want)
    assert sum(r.sold_qty for r in got) > 0
    for r in got:
        assert (r.sold_qty, r.missed_qty) == pytest.approx(want[r.commitment_id], abs=1.1e-6)
