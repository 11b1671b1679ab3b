"""The Spark reports against their plain-SQL statements run by DuckDB."""

import datetime as dt

import pytest

from stockpledge import jobs

from .compare import assert_same_bag
from .conftest import data_dir

AS_OF = dt.date(2026, 12, 1)


def test_reports_do_not_depend_on_session_time_zone(spark):
    tables = data_dir("sf0.001")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = [jobs.commitment_report_job(spark, tables, AS_OF).collect(),
                jobs.late_order_lines_job(spark, tables).select("order_id", "lag_days").collect()]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        east = [jobs.commitment_report_job(spark, tables, AS_OF).collect(),
                jobs.late_order_lines_job(spark, tables).select("order_id", "lag_days").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for a, b in zip(west, east):
        assert_same_bag(a, b)
