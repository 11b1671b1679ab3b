"""Unsold value along the management chain, against walking up from every requestor."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from stockpledge import jobs
from stockpledge.operators import unsold

from .conftest import data_dir


def _walk(records, own):
    """Totals per user: each requestor's value goes to everyone on the way up, once."""
    managers = defaultdict(list)
    for user, manager in records:
        managers[user].append(manager)
    boss = {u: min((m for m in ms if m is not None), default=None) for u, ms in managers.items()}
    total = defaultdict(lambda: [0, 0.0])
    for requestor, value in own:
        seen, at = set(), requestor if requestor in boss else None
        while at not in seen and (at in boss or not seen):
            seen.add(at)
            total[at][0] += 1
            total[at][1] += value
            at = boss.get(at)
    return total


@pytest.mark.parametrize("seed", range(3))
def test_totals_match_walking_up(spark, seed):
    rng = random.Random(seed)
    # Made-up staff: a tree, a long chain, users with two records, loops with people beneath them, a manager who is gone.
    records = [(f"E{i:02}", None if i < 2 else f"E{rng.randrange(i):02}") for i in range(40)]
    records += [(f"C{i:02}", f"C{i + 1:02}") for i in range(20)] + [("C20", "E05"), ("E10", "E03"), ("S", "S"), ("T", "S"), ("G", "gone")]
    records += [("L1", "L2"), ("L2", "L3"), ("L3", "L1"), ("L4", "L2"), ("L5", "L4")]
    users = sorted({u for u, _ in records})
    own = [(rng.choice([*users, "gone", "e01", None]), float(rng.randrange(100))) for _ in range(150)]
    staff = spark.createDataFrame(records, "user_id string, manager_id string")
    rows = unsold.unsold_value_by_manager(spark.createDataFrame(own, "requestor_id string, value double"), staff).collect()
    want = _walk(records, own)
    assert {r.user_id: (r.commitments, r.total_value) for r in rows} == {u: tuple(t) for u, t in want.items()} and len(rows) == len(want)
    assert sum(r.own_value for r in rows) == sum(v for _, v in own)


def test_nobody_requested_anything(spark):
    staff = spark.createDataFrame([("a", "b"), ("b", "a")], "user_id string, manager_id string")
    assert unsold.unsold_value_by_manager(spark.createDataFrame([], "requestor_id string, value double"), staff).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_values_each_ended_commitment_once(spark, scale):
    tables, as_of = data_dir(scale), dt.date(2026, 12, 1)
    left = {r.commitment_id: r.sold_qty for r in jobs.allocate_sales_job(spark, tables, as_of).collect()}
    price = {r.material: r.unit_price or 0 for r in jobs.latest_snapshot_job(spark, tables).collect()}
    current = {r.commitment_id: r for r in jobs.route_commitments_job(spark, tables, as_of).orderBy("changed_at").collect()}
    newest = {r.commitment_id: r.changed_at for r in spark.read.parquet(f"{tables}/commitments.parquet").orderBy("changed_at").collect()}
    want = sum(
        min(max(float(r.qty) - left[k], 0), float(r.qty)) * price.get(r.material, 0)
        for k, r in current.items() if k in left and r.changed_at == newest[k] and r.end_date and r.end_date < as_of and r.qty and r.qty > 0)
    assert sum(r.own_value for r in jobs.unsold_value_by_manager_job(spark, tables, as_of).collect()) == pytest.approx(want)
