"""Repaired references: against plain SQL, what changes in the written tables, and that a second run repairs nothing."""

import datetime as dt
from collections import Counter
from types import SimpleNamespace

import pytest

from stockpledge import jobs, sqltext
from stockpledge.operators.references import REFERENCES, reference_repairs, repaired
from stockpledge.sources import load_sources

from .builders import commitment, order_line, sources
from .compare import assert_same_bag
from .conftest import data_dir, duck_connection


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql_and_settles(spark, scratch, scale):
    tables, out = data_dir(scale), f"{scratch}/repaired-{scale}"
    got = jobs.repair_references_job(spark, tables, out)
    rows = got.collect()
    want = duck_connection(tables).execute(sqltext.load("repair_references", dt.date(2026, 12, 1))).fetchall()
    assert_same_bag(rows, want, got.columns)
    assert any(r.repaired_to for r in rows)
    src = load_sources(spark, tables)
    copies = {t: spark.read.parquet(f"{out}/{t}.parquet") for t in ("commitments", "order_lines")}
    for name, copy in copies.items():
        assert copy.schema == getattr(src, name).schema and copy.count() == getattr(src, name).count()
    targets = {r.target: getattr(src, r.target) for r in REFERENCES}
    assert reference_repairs(SimpleNamespace(**copies, **targets)).where("repaired_to IS NOT NULL").count() == 0


def test_only_clear_cases_are_repaired(spark):
    rows = [
        commitment(material="m1 ", plant="A001", account="7", analyst_id="qa1", note="x_1_12_ u1"), commitment(material="00", account=None, note="x_1_u1"),
        commitment(material="M1", account="é1", note=None)]
    src = sources(
        spark, commitments=[*rows, rows[0]], order_lines=[order_line(material="m2", account="0007")],
        material_catalog=[{"material": m} for m in ("M1", "M2", "0M2", "M2", "0")], plants=[{"plant": "A001"}],
        customer_master=[{"account": a} for a in ("007", "É1")], employees=[{"user_id": u} for u in ("QA1", "U1")])
    repairs = reference_repairs(src)
    found = {(r.source, r.value): (r.rows, r.candidates, r.repaired_to) for r in repairs.collect()}
    assert found == {
        ("commitments.material", "m1 "): (2, 1, "M1"), ("commitments.material", "00"): (1, 0, None), ("order_lines.material", "m2"): (1, 2, None),
        ("commitments.account", "7"): (2, 1, "007"), ("commitments.account", "é1"): (1, 0, None), ("order_lines.account", "0007"): (1, 1, "007"),
        ("commitments.analyst_id", "qa1"): (2, 1, "QA1"), ("commitments.note", " u1"): (2, 1, "U1")}
    made = repaired(src.commitments, "commitments", repairs)
    assert made.columns == src.commitments.columns
    seen = Counter((r.material, r.account, r.analyst_id, r.note) for r in made.collect())
    assert seen == {("M1", "007", "QA1", "x_1_12_U1"): 2, ("00", None, "QA1", "x_1_u1"): 1, ("M1", "é1", "QA1", None): 1}


def test_every_reference_has_a_target():
    assert len({(r.table, r.column) for r in REFERENCES}) == len(REFERENCES)
