"""The daily sales table: any split into runs gives the same table, and jobs on it equal those on the order lines."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from stockpledge import jobs, sqltext
from stockpledge.operators.daily_sales import merged_days, outside, refresh_daily_sales, stored_loads
from stockpledge.sources import load_sources

from .builders import frame, order_line
from .compare import assert_same_bag
from .conftest import data_dir, duck_connection

AS_OF = dt.date(2026, 12, 1)


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_in_two_runs_matches_sql_and_feeds_jobs(spark, scratch, scale):
    tables, path = data_dir(scale), f"{scratch}/daily-{scale}"
    lines = load_sources(spark, tables).order_lines
    refresh_daily_sales(lines.where("day(loaded_at) % 3 = 1"), path)
    got = jobs.refresh_daily_sales_job(spark, tables, path)
    want = duck_connection(tables).execute(sqltext.load("refresh_daily_sales", AS_OF)).fetchall()
    assert_same_bag(got.collect(), want, got.columns)
    before = _files(path)
    assert jobs.refresh_daily_sales_job(spark, tables, path).count() == len(want)
    assert _files(path) == before
    for job in (jobs.trailing_demand_job, jobs.attribute_sales_job):
        assert_same_bag(job(spark, tables, AS_OF, daily_table=path).collect(), job(spark, tables, AS_OF).collect())


def test_late_and_split_orders(spark, scratch):
    """One order's lines come in two loads, the second one late; a held load is not read again."""
    path = f"{scratch}/daily-late"
    day = lambda d, **kw: order_line(loaded_at=dt.datetime(2024, 5, d, 23, 59, 59), order_date=dt.date(2024, 5, 1), **kw)
    rows = [day(1, order_id="b", qty=2), day(1, order_id="a", qty=None), day(7, order_id="a", qty=3), day(7, order_id="a", qty=3)]
    refresh_daily_sales(frame(spark, "order_lines", rows[:2]), path)
    (row,) = merged_days(refresh_daily_sales(frame(spark, "order_lines", rows[2:]), path)).collect()
    assert (float(row.qty), row.lines, row.order_ids) == (8.0, 4, ["a", "b"])
    (again,) = merged_days(refresh_daily_sales(frame(spark, "order_lines", [*rows, *rows]), path)).collect()
    assert again == row


def test_loads_in_any_order(spark, scratch):
    path = f"{scratch}/daily-order"
    lines = [order_line(order_id=f"o{i}", loaded_at=dt.datetime(2024, 5, 1 + i % 4, 3)) for i in range(20)]
    for days in ({3}, {2, 3}, {2}, {1, 2, 3, 4}):
        table = refresh_daily_sales(frame(spark, "order_lines", [x for x in lines if x["loaded_at"].day in days]), path)
    (row,) = merged_days(table).collect()
    assert row.lines == 20 and len(row.order_ids) == 20


def test_stopped_run_adds_nothing(spark, scratch):
    """A run that fails after some lines were read leaves the table as it was; repeating it counts each line once."""
    path = f"{scratch}/daily-stopped"
    first, rest = order_line(), [order_line(loaded_at=dt.datetime(2024, 6, d)) for d in (1, 2, 3)]
    refresh_daily_sales(frame(spark, "order_lines", [first]), path)
    lines = frame(spark, "order_lines", [first, *rest])
    broken = lines.withColumn("qty", F.when(F.dayofmonth("loaded_at") == 3, F.raise_error(F.lit("stopped")).cast("decimal(18,3)")).otherwise(F.col("qty")))
    with pytest.raises(Exception, match="stopped"):
        refresh_daily_sales(broken, path)
    assert merged_days(stored_loads(spark, path)).first().lines == 1
    assert merged_days(refresh_daily_sales(lines, path)).first().lines == 4


def test_held_days_are_left_out(spark):
    draw = random.Random(1)
    moments = spark.range(-40, 400).select(F.timestamp_seconds(F.col("id") * 21_600).alias("loaded_at"), F.floor(F.col("id") / 4).alias("day"))
    for n in (0, 1, 5, 60):
        held = draw.sample(range(100), n)
        found = moments.where(outside([dt.date(1970, 1, 1) + dt.timedelta(days=d) for d in held]))
        assert {r.day for r in found.collect()} == set(range(-10, 100)) - set(held)


def test_no_lines(spark, scratch):
    path = f"{scratch}/daily-none"
    assert stored_loads(spark, path) is None
    assert merged_days(refresh_daily_sales(frame(spark, "order_lines", []), path)).count() == 0
    assert merged_days(refresh_daily_sales(frame(spark, "order_lines", [order_line()]), path)).count() == 1
