"""Randomised checks of the exact, skew-safe algorithms against direct computation.

The rows are made up: a few hot keys, orders spread over several days,
NULL order ids and quantities, and windows with odd bounds.
"""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from stockpledge.operators import attribution, overlaps, people

from .builders import D

ROLLUP_SCHEMA = (
    "material string, plant string, account_group string, account string, order_date date, "
    "order_id string, reject_reason string, qty decimal(38,3)"
)


def _random_sales(rng, n=400):
    rows = []
    base = D(2024, 1, 1)
    for _ in range(n):
        mat = rng.choice(["M1", "M1", "M1", "M2", "M3"])
        rows.append((
            mat, rng.choice(["A1", "A2"]), rng.choice(["G1", "G2", None]), rng.choice(["C1", "C2", None]),
            base + dt.timedelta(days=rng.randrange(0, 120)),
            rng.choice([f"o{rng.randrange(40)}", None]) if rng.random() < 0.1 else f"o{rng.randrange(40)}",
            rng.choice([None, None, "30"]),
            None if rng.random() < 0.05 else Decimal(rng.randrange(-5, 50)),
        ))
    return rows


def _random_windows(rng, n=60):
    base = D(2024, 1, 1)
    out = set()
    for _ in range(n):
        level, key = rng.choice([("MAT_PLANT", rng.choice(["A1", "A2"])),
                                 ("TRACK_CODE", rng.choice(["G1", "G2"])),
                                 ("SOLD_TO", rng.choice(["C1", "C2", "C3"]))])
        s = base + dt.timedelta(days=rng.randrange(-10, 130))
        e = s + dt.timedelta(days=rng.randrange(0, 90))
        out.add((level, rng.choice(["M1", "M2", "M4"]), key, s, e))
    return sorted(out)


KEYCOL = {"MAT_PLANT": 1, "TRACK_CODE": 2, "SOLD_TO": 3}


def _direct(windows, sales):
    out = {}
    for w in windows:
        level, mat, key, s, e = w
        sold = missed = Decimal(0)
        orders = set()
        for r in sales:
            if r[0] == mat and r[KEYCOL[level]] == key and s <= r[4] <= e:
                if r[7] is not None:
                    if r[6] is None:
                        sold += r[7]
                    else:
                        missed += r[7]
                if r[5] is not None:
                    orders.add(r[5])
        out[w] = (sold, missed, len(orders))
    return out


def test_window_measures_match_direct(spark):
    rng = random.Random(7)
    for _ in range(3):
        sales, windows = _random_sales(rng), _random_windows(rng)
        rollup = spark.createDataFrame(sales, ROLLUP_SCHEMA)
        wdf = spark.createDataFrame(
            windows, "sale_level string, material string, match_key string, start_date date, end_date date"
        )
        got = {
            (r.sale_level, r.material, r.match_key, r.start_date, r.end_date): (r.w_sold, r.w_missed, r.w_orders)
            for r in attribution.window_measures(wdf, rollup).collect()
        }
        assert got == _direct(windows, sales)


def test_monthly_window_measures_match_direct(spark):
    rng = random.Random(11)
    sales, windows = _random_sales(rng), _random_windows(rng, 30)
    rollup = spark.createDataFrame(sales, ROLLUP_SCHEMA)
    wdf = spark.createDataFrame(
        windows, "sale_level string, material string, match_key string, start_date date, end_date date"
    )
    got = {
        (r.sale_level, r.material, r.match_key, r.start_date, r.end_date, r.month): (r.w_sold, r.w_missed)
        for r in attribution.each_month(attribution.monthly_window_measures(wdf, rollup)).collect()
    }
    want = {}
    for level, mat, key, s, e in windows:
        m = D(s.year, s.month, 1)
        while m <= e:
            nm = D(m.year + (m.month == 12), m.month % 12 + 1, 1)
            lo, hi = max(s, m), min(e, nm - dt.timedelta(days=1))
            sub = _direct([(level, mat, key, lo, hi)], sales)[(level, mat, key, lo, hi)]
            want[(level, mat, key, s, e, m)] = sub[:2]
            m = nm
    assert got == want


def test_overlapping_commitments_match_all_pairs(spark):
    rng = random.Random(3)
    base = D(2024, 1, 1)
    rows = []
    for i in range(80):
        s = base + dt.timedelta(days=rng.randrange(0, 400))
        e = s + dt.timedelta(days=rng.randrange(0, 200))
        level = rng.choice(["MAT_PLANT", "SOLD_TO"])
        rows.append((f"k{rng.randrange(60):02d}", level, rng.choice(["M1", "M2"]),
                     rng.choice(["A1", "A2"]), None, rng.choice(["C1", "C2"]), s, e))
    routed = spark.createDataFrame(
        rows, "commitment_id string, sale_level string, material string, plant string, "
              "account_group string, account string, start_date date, end_date date",
    )
    got = sorted(tuple(r) for r in overlaps.overlapping_commitments(routed).collect())
    win = sorted({(r[0], r[1], r[2], r[3] if r[1] == "MAT_PLANT" else r[5], r[6], r[7]) for r in rows})
    want = []
    for a in win:
        for b in win:
            if a[0] < b[0] and a[1:4] == b[1:4] and a[4] <= b[5] and b[4] <= a[5]:
                days = (min(a[5], b[5]) - max(a[4], b[4])).days + 1
                want.append((a[0], b[0], a[1], a[2], a[3], a[4], a[5], b[4], b[5], days))
    assert got == sorted(want)


def _chains(records):
    mgr = defaultdict(list)
    for uid, m in records:
        mgr[uid].append(m)
    parent = {u: min((m for m in ms if m is not None), default=None) for u, ms in mgr.items()}
    out = {}
    for u in parent:
        seen, cur, steps = {u}, u, 0
        while True:
            p = parent[cur]
            if p is None or p not in parent:
                out[u] = (cur, steps)
                break
            if p in seen:
                out[u] = (None, None)
                break
            seen.add(p)
            cur, steps = p, steps + 1
    return out


def test_management_chain_matches_walk(spark):
    rng = random.Random(5)
    records = [(f"E{i}", None if i < 3 else f"E{rng.randrange(0, i)}") for i in range(60)]
    records += [("E10", "E50"), ("E61", "E62"), ("E62", "E61"), ("E63", "GONE"), ("E64", "E64")]
    emp = spark.createDataFrame(records, "user_id string, manager_id string").withColumn(
        "full_name", F.lit(None).cast("string")
    )
    got = {r.user_id: (r.top_id, r.depth) for r in people.management_chain(emp).collect()}
    assert got == _chains(records)
