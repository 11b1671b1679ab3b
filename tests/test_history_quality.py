"""History, quality, sketch and publishing jobs against direct pandas computation."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockpledge import jobs
from stockpledge.operators import history
from stockpledge.sources import load_sources

from .conftest import data_dir

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def tables():
    return data_dir(SCALE)


def pdf(spark, tables, name):
    return load_sources(spark, tables).table(name).toPandas()


def _eq(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return a == b


def test_material_status_history(spark, tables):
    snaps = pdf(spark, tables, "material_snapshots")
    snaps = snaps[snaps.sales_org == "2900"][["material", "snapshot_week", "sales_status", "status_from"]]
    snaps = snaps.drop_duplicates().sort_values(["material", "snapshot_week"])
    want = []
    for mat, g in snaps.groupby("material"):
        cur = None
        for r in g.itertuples():
            key = (r.sales_status, r.status_from)
            if cur is None or not (_eq(cur[0], key[0]) and _eq(cur[1], key[1])):
                if cur is not None:
                    want.append((mat, *cur))
                cur = [key[0], key[1], r.snapshot_week, r.snapshot_week, 0]
            cur[3] = r.snapshot_week
            cur[4] += 1
        want.append((mat, *cur))
    got = jobs.material_status_history_job(spark, tables).collect()
    norm = lambda rows: Counter(tuple(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT else x
                                      for x in r) for r in rows)
    assert norm(tuple(r) for r in got) == norm(want)


def test_price_change_history(spark, tables):
    snaps = pdf(spark, tables, "material_snapshots")
    snaps = snaps[snaps.sales_org == "2900"].drop_duplicates()

    def unit(r):
        if r.price is None or pd.isna(r.price_unit):
            return None
        return 0.0 if r.price_unit == 0 else float(r.price) / float(r.price_unit)

    units = [unit(r) for r in snaps.itertuples()]
    snaps = snaps.assign(u=pd.Series(units, index=snaps.index, dtype=object))
    want = set()
    for mat, g in snaps.sort_values("snapshot_week").groupby("material"):
        prev = None
        for i, r in enumerate(g.itertuples()):
            if i > 0 and not _eq(prev, r.u):
                want.add((mat, r.snapshot_week, prev, r.u))
            prev = r.u
    got = {tuple(r) for r in jobs.price_change_history_job(spark, tables).collect()}
    assert got == want


def test_snapshot_coverage_gaps(spark, tables):
    snaps = pdf(spark, tables, "material_snapshots")
    weeks = sorted(snaps.snapshot_week.unique())
    w1, w0 = weeks[-1], weeks[-2]
    before = set(map(tuple, snaps[snaps.snapshot_week == w0][["material", "sales_org"]].values))
    now = set(map(tuple, snaps[snaps.snapshot_week == w1][["material", "sales_org"]].values))
    got = {(r.material, r.sales_org) for r in jobs.snapshot_coverage_gaps_job(spark, tables).collect()}
    assert got == before - now
    assert {r.missing_week for r in jobs.snapshot_coverage_gaps_job(spark, tables).collect()} == {w1}


def test_merge_commitment_versions_is_order_free_and_idempotent(spark, tables):
    src = load_sources(spark, tables)
    c = src.commitments
    full = history.merge_commitment_versions(None, c)
    first, second = c.randomSplit([0.5, 0.5], seed=3)
    step = history.merge_commitment_versions(history.merge_commitment_versions(None, second), first)
    again = history.merge_commitment_versions(step, c)
    as_bag = lambda df: Counter(tuple(r) for r in df.collect())
    assert as_bag(full) == as_bag(step) == as_bag(again)
    ids = c.select("commitment_id").distinct().count()
    assert full.count() == ids
    latest = c.groupBy("commitment_id").agg(F.max("changed_at").alias("m"))
    assert full.join(latest, "commitment_id").where(F.col("changed_at") != F.col("m")).count() == 0


def test_commitment_version_changes(spark, tables):
    c = pdf(spark, tables, "commitments").drop_duplicates()
    want = set()
    for cid, g in c.groupby("commitment_id"):
        if g.changed_at.duplicated().any():
            continue
        g = g.sort_values("changed_at")
        rows = list(g.itertuples())
        for a, b in zip(rows, rows[1:]):
            want.add((cid, a.changed_at.to_pydatetime().replace(tzinfo=None),
                      b.changed_at.to_pydatetime().replace(tzinfo=None),
                      not _eq(a.status, b.status), not _eq(a.qty, b.qty), not _eq(a.date_to, b.date_to)))
    got = {tuple(r) for r in jobs.commitment_version_changes_job(spark, tables).collect()}
    assert got == want


def test_account_seller_conflicts(spark, tables):
    s = pdf(spark, tables, "seller_alignment")
    s = s[s.segment.str.startswith("AM", na=False) & s.seller_id.notna()]
    want = {}
    for acct, g in s.groupby("account"):
        ids = sorted(set(g.seller_id))
        if len(ids) > 1:
            want[acct] = (len(ids), ids)
    got = {r.account: (r.seller_count, list(r.seller_ids)) for r in jobs.account_seller_conflicts_job(spark, tables).collect()}
    assert got == want


def test_top_missed_materials_keeps_ties(spark, tables):
    missed = jobs.missed_sales_by_reason_job(spark, tables).groupBy("material").agg(F.sum("missed_qty").alias("q"))
    vals = [r.q for r in missed.collect()]
    got = {r.material: r.rank for r in jobs.top_missed_materials_job(spark, tables).collect()}
    for r in missed.collect():
        rank = 1 + sum(v > r.q for v in vals)
        assert (rank <= 20) == (r.material in got)
        if rank <= 20:
            assert got[r.material] == rank


def test_sketches_within_bounds(spark, tables):
    lines = pdf(spark, tables, "order_lines")
    elig = lines[lines.doc_type.isin(["ZOR", "ZFOR", "ZFIL", "ZISU"]) & (lines.sales_org == "2900")
                 & lines.ship_cond.isin(["WC", "CO", "SH"]) & lines.reject_reason.isna()]
    exact = elig.groupby("material").order_id.nunique()
    approx = {r.material: r.approx_orders for r in jobs.approx_distinct_orders_by_material_job(spark, tables).collect()}
    assert set(approx) == set(elig.material)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n
    q = elig[elig.qty.notna()]
    rows = {r.material: r for r in jobs.approx_order_qty_quantiles_job(spark, tables).collect()}
    for m, g in q.groupby("material"):
        vals = sorted(g.qty)
        r = rows[m]
        assert r.lines == len(vals)
        for p, v in [(0.5, r.p50), (0.9, r.p90)]:
            assert sum(x < v for x in vals) <= (p + 0.01) * len(vals)
            assert sum(x <= v for x in vals) >= (p - 0.01) * len(vals)
    acct = elig[elig.account.notna()]
    n = len(acct)
    counts = acct.groupby("account").size()
    hh = {r.account: r.approx_lines for r in jobs.heavy_hitter_accounts_job(spark, tables).collect()}
    for a, c in counts.items():
        if c >= 0.01 * n:
            assert a in hh and abs(hh[a] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert a not in hh


def test_quarantine_splits_every_row_once(spark, tables, scratch):
    out = scratch + "/intake"
    q = jobs.quarantine_malformed_commitments_job(spark, tables, out)
    clean = spark.read.parquet(out + "/clean")
    src = load_sources(spark, tables).commitments
    assert q.count() + clean.count() == src.count()
    both = clean.unionByName(q.drop("issue"))
    assert Counter(tuple(r) for r in both.collect()) == Counter(tuple(r) for r in src.collect())
    assert set(r.issue for r in q.select("issue").distinct().collect()) <= {
        "NOTE_SHAPE", "BAD_START_DATE", "BAD_END_DATE", "BAD_FORECAST"}


def test_orphan_references(spark, tables):
    c = pdf(spark, tables, "commitments")
    cat = set(pdf(spark, tables, "material_catalog").material)
    want = Counter(m for m in c.material if m is not None and m not in cat)
    got = {r.value: r.rows for r in jobs.orphan_references_job(spark, tables).collect()
           if r.source == "commitments.material"}
    assert got == dict(want)


def test_write_report_replaces_only_its_date(spark, tables, scratch):
    path = scratch + "/report_table"
    a = jobs.write_commitment_report_job(spark, tables, "2026-12-01", path).collect()[0]
    b = jobs.write_commitment_report_job(spark, tables, "2026-06-30", path).collect()[0]
    a2 = jobs.write_commitment_report_job(spark, tables, "2026-12-01", path).collect()[0]
    assert (a.rows_written, a.distinct_commitments) == (a2.rows_written, a2.distinct_commitments)
    stored = spark.read.parquet(path).groupBy("report_date").count().collect()
    assert {str(r.report_date): r["count"] for r in stored} == {
        "2026-12-01": a.rows_written, "2026-06-30": b.rows_written}
    assert a.rows_written == jobs.commitment_report_job(spark, tables, "2026-12-01").count()


def test_publish_views(spark, tables):
    summary = {r.view_name: (r.column_count, r.row_count)
               for r in jobs.publish_report_views_job(spark, tables, "2026-12-01").collect()}
    assert summary["commitment_report"][0] == 62 and summary["exception_report"][0] == 16
    assert summary["exception_report"][1] == jobs.exception_report_job(spark, tables, "2026-12-01").count()
    view = spark.table("exception_report")
    assert view.columns == jobs.exception_report_job(spark, tables).columns
    assert {r.d for r in view.select(F.col("report_date").alias("d")).distinct().collect()} <= {
        r.d for r in spark.range(1).select(F.current_date().alias("d")).collect()}
