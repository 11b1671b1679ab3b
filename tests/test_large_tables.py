"""Plans whose tasks must stay small, or whose rows must be written fast, on large tables."""

import datetime as dt
from collections import Counter

import pytest

from stockpledge.operators import quality, sales
from stockpledge.operators.attribution import Q38, each_month

from .builders import frame, order_line


@pytest.mark.parametrize("job", [quality.duplicate_order_lines, sales.monthly_material_sales])
def test_more_lines_are_grouped_by_more_tasks(spark, monkeypatch, job):
    lines = frame(spark, "order_lines", [order_line(order_id=f"o{i % 150}", material=f"M{i % 3}") for i in range(300)])
    want = Counter(job(lines).collect())
    assert want
    monkeypatch.setattr(sales, "LINES_A_TASK", 3, raising=False)
    got = job(lines)
    assert Counter(got.collect()) == want
    assert ", 100), REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()


def test_rows_of_months_are_written_by_compiled_code(spark):
    rows = spark.createDataFrame(
        [("a", dt.date(2024, 1, 15), dt.date(2024, 3, 1), [])],
        f"id string, start_date date, end_date date, by_month array<struct<month date, w_sold {Q38}, w_missed {Q38}>>")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = each_month(rows)
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert [r.month.month for r in out.orderBy("month").collect()] == [1, 2, 3]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    last = next(line for line in plan.splitlines() if "Generate inline" in line)
    assert "*(" in last, plan
