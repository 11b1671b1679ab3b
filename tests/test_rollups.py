"""Report roll-ups against direct computation over the report rows."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stockpledge import jobs
from stockpledge.plans import rollups
from stockpledge.plans.commitment_report import commitment_report
from stockpledge.sources import load_sources

from .conftest import data_dir


def test_rank_trend_equals_full_report_per_date(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    dates = [dt.date(2026, 1, 31), dt.date(2026, 6, 30), dt.date(2025, 12, 31)]
    got = {(r.as_of, r.performance_rank): (r.report_rows, r.commitments)
           for r in rollups.rank_trend_by_month(src, dates).collect()}
    want = {}
    for d in dates:
        rep = commitment_report(src, d).groupBy("performance_rank").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("commitment_id").alias("c")
        )
        for r in rep.collect():
            want[(d, r.performance_rank)] = (r.n, r.c)
    assert got == want


def test_month_ends():
    assert rollups.month_ends(dt.date(2026, 1, 31), dt.date(2026, 3, 31)) == [
        dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)
    ]


def test_scorecards_match_report_rows(spark):
    tables = data_dir("sf0.01")
    rep = jobs.commitment_report_job(spark, tables).collect()
    sellers = {r.seller_id: r for r in jobs.seller_scorecard_job(spark, tables).collect()}
    ids, zero = defaultdict(set), Counter()
    for r in rep:
        if r.sale_level in ("TRACK_CODE", "SOLD_TO"):
            ids[r.seller_id].add(r.commitment_id)
            zero[r.seller_id] += r.performance_rank == "ZERO SALES"
    assert set(sellers) == set(ids)
    for k, r in sellers.items():
        assert r.commitments == len(ids[k]) and r.zero_sales_rows == zero[k]
    req = {r.requestor_id: r for r in jobs.requestor_scorecard_job(spark, tables).collect()}
    assert sum(r.report_rows for r in req.values()) == len(rep)
    assert all(r.ex_employee == any(x.requestor_name == "EX-EMPLOYEE" for x in rep if x.requestor_id == k)
               for k, r in req.items())
