"""Restated ranks against ranking twice, from tables cut to what was recorded by then and from all rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpledge.operators import commitments, dimensions, history, restatements, sales, scoring
from stockpledge.operators.attribution import attribute
from stockpledge.sources import load_sources

from .builders import commitment, order_line, sources
from .compare import assert_same_bag
from .conftest import data_dir


def _ranks(src, day, recorded_by):
    """Rank and quantity by commitment and group, from rows recorded before ``recorded_by``."""
    current = history.merge_commitment_versions(None, src.commitments.where(F.col("changed_at") < recorded_by))
    routed = commitments.route_commitments(
        commitments.prepared_commitments(current, day), dimensions.customer_dimension(src.customer_accounts))
    lines = src.order_lines.where((F.col("loaded_at") < recorded_by) & (F.col("order_date") <= F.lit(day)))
    rows = attribute(routed, sales.order_rollup(lines, day))
    sold, missed = F.col("sold_qty"), F.col("missed_qty")
    rank = scoring.performance_rank_expr(
        F.col("months_active"), scoring.attainment_expr(sold, missed, F.col("expected_total")), sold, missed, F.col("start_date"), F.col("end_date"))
    return {(r[0], r[1]): (r[2], r[3]) for r in rows.select("commitment_id", "account_group", rank, sold + missed).collect()}


def _customers(src):
    return dimensions.customer_dimension(src.customer_accounts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_ranking_twice(spark, scale):
    src = load_sources(spark, data_dir(scale))
    days = [dt.date(2026, 3, 31), dt.date(2026, 9, 30)]
    want = []
    for day in days:
        then = _ranks(src, day, F.lit(f"{day + dt.timedelta(days=1)} 00:00:00").cast("timestamp"))
        now = _ranks(src, day, F.lit("9999-01-01 00:00:00").cast("timestamp"))
        want += [(day, *k, then[k][0], now[k][0], then[k][1], now[k][1]) for k in then.keys() & now.keys() if then[k][0] != now[k][0]]
    got = restatements.rank_restatements(src.commitments, src.order_lines, _customers(src), days)
    assert want
    assert_same_bag(got.collect(), want, got.columns)


def _one_late(spark):
    """Made-up rows: one commitment's sales were loaded in time, the other's a month late."""
    held = {"reason_code": 90019, "date_from": "20260101", "date_to": "20261231", "changed_at": dt.datetime(2026, 1, 1)}
    line = {"order_date": dt.date(2026, 4, 2), "fiscal_year": 2026, "qty": 60}
    return sources(
        spark, commitments=[commitment(commitment_id="k1", **held), commitment(commitment_id="k2", material="M2", **held)],
        order_lines=[order_line(loaded_at=dt.datetime(2026, 4, 3), **line), order_line(material="M2", loaded_at=dt.datetime(2026, 6, 1), **line)])


def test_only_late_records_restate(spark):
    src = _one_late(spark)
    days = [dt.date(2026, 4, 30), dt.date(2026, 5, 31), dt.date(2026, 6, 30)]
    rows = restatements.rank_restatements(src.commitments, src.order_lines, _customers(src), days).collect()
    assert {(r.as_of, r.commitment_id, r.rank_then, r.qty_then, r.qty_now) for r in rows} == {(d, "k2", "ZERO SALES", 0, 60) for d in days[:2]}


def test_adds_up_sales_only_where_a_record_came_late(spark, monkeypatch):
    src, asked, totals = _one_late(spark), [], restatements.totals_to_date
    monkeypatch.setattr(restatements, "totals_to_date", lambda facts, days, measures: (asked.append(days), totals(facts, days, measures))[1])
    restatements.rank_restatements(src.commitments, src.order_lines, _customers(src), [dt.date(2026, 4, 30), dt.date(2026, 6, 30)])
    assert {(r.material, r.as_of) for r in asked[0].collect()} == {("M2", dt.date(2026, 4, 30))}


def test_days_of_two_years_are_refused(spark):
    src = sources(spark)
    with pytest.raises(ValueError):
        restatements.rank_restatements(src.commitments, src.order_lines, _customers(src), [dt.date(2025, 12, 31), dt.date(2026, 1, 31)])
