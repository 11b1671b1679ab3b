"""Sold-out days against pairing each commitment with its sales, and against plain SQL."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockpledge import jobs, sqltext
from stockpledge.operators.sell_out import commitment_sell_out

from .compare import assert_same_bag
from .conftest import data_dir, duck_connection
from .test_allocation import AS_OF, ROUTED, _random_routed
from .test_bruteforce import ROLLUP_SCHEMA, _random_sales


def _direct(row, sales):
    matched = defaultdict(lambda: [0, 0])
    for material, plant, group, account, day, _, reason, qty in sales:
        key = {"MAT_PLANT": (plant, row.plant), "TRACK_CODE": (group, row.account_group), "SOLD_TO": (account, row.account)}[row.sale_level]
        if material == row.material and key[0] == key[1] and row.end_date and row.start_date <= day <= row.end_date:
            matched[day][reason is not None] += qty or 0
    total = 0
    for day in sorted(matched):
        total += matched[day][0]
        if total >= row.qty:
            return day, (day - row.start_date).days, sum(m[1] for d, m in matched.items() if d > day)
    return None, None, None


def test_matches_pairing(spark):
    for seed in range(2):
        rng = random.Random(seed)
        sales = _random_sales(rng)
        routed = spark.createDataFrame(_random_routed(rng), ROUTED).withColumn("qty", (F.pmod(F.xxhash64("commitment_id"), F.lit(12)) * 3).cast("decimal(18,3)"))
        got = commitment_sell_out(routed, spark.createDataFrame(sales, ROLLUP_SCHEMA)).collect()
        want = [(r.commitment_id, r.account_group, r.sale_level, r.qty, *_direct(r, sales)) for r in routed.distinct().collect() if r.qty > 0]
        assert sum(r.sold_out_on is not None for r in got) > 5
        assert_same_bag(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale):
    tables = data_dir(scale)
    got = jobs.commitment_sell_out_job(spark, tables, AS_OF)
    assert_same_bag(got.collect(), duck_connection(tables).execute(sqltext.load("commitment_sell_out", AS_OF)).fetchall(), got.columns)


def test_last_day_counts_whole_and_returns_do_not_undo_it(spark):
    day = lambda n: dt.date(2024, 3, n)
    routed = spark.createDataFrame([("k", "M", "A", None, None, "MAT_PLANT", day(2), day(9))], ROUTED).withColumn("qty", F.lit(10).cast("decimal(18,3)"))
    # Made-up lines: 50 before the start, then 6, 8 less a return of 4 on one day, a later return, and missed sales.
    lines = [(1, 50, None), (2, 6, None), (4, 8, None), (4, -4, None), (5, -9, None), (4, 3, "30"), (6, 2, "30"), (10, 7, "30")]
    sales = spark.createDataFrame([("M", "A", None, None, day(n), "o", why, qty) for n, qty, why in lines],
                                  ROLLUP_SCHEMA.replace("decimal(38,3)", "int")).withColumn("qty", F.col("qty").cast("decimal(38,3)"))
    row = commitment_sell_out(routed, sales).first()
    assert (row.sold_out_on, row.days_to_sell_out, row.missed_after) == (day(4), 2, 2)
