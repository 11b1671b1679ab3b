"""Aggregate jobs against their plain-SQL statements run by DuckDB."""

import datetime as dt

import pytest

from stockpledge import jobs, sqltext

from .compare import assert_same_bag
from .conftest import data_dir, duck_connection

AS_OF = dt.date(2026, 12, 1)

JOBS = {
    "network_availability": lambda s, t: jobs.network_availability_job(s, t),
    "trailing_demand": lambda s, t: jobs.trailing_demand_job(s, t, AS_OF),
    "order_rollup": lambda s, t: jobs.order_rollup_job(s, t, AS_OF),
    "monthly_material_sales": lambda s, t: jobs.monthly_material_sales_job(s, t),
    "missed_sales_by_reason": lambda s, t: jobs.missed_sales_by_reason_job(s, t, AS_OF),
    "duplicate_order_lines": lambda s, t: jobs.duplicate_order_lines_job(s, t),
    "seller_dimension": lambda s, t: jobs.seller_dimension_job(s, t),
    "customer_dimension": lambda s, t: jobs.customer_dimension_job(s, t),
    "late_order_lines": lambda s, t: jobs.late_order_lines_job(s, t, 7),
    "parse_validity_dates": lambda s, t: jobs.parse_validity_dates_job(s, t),
    "scope_commitments": lambda s, t: jobs.scope_commitments_job(s, t, AS_OF),
    "route_commitments": lambda s, t: jobs.route_commitments_job(s, t, AS_OF),
    "attribute_sales": lambda s, t: jobs.attribute_sales_job(s, t, AS_OF),
    "latest_snapshot": lambda s, t: jobs.latest_snapshot_job(s, t),
    "material_supply_position": lambda s, t: jobs.material_supply_position_job(s, t, AS_OF),
    "forecast_vs_actual_by_month": lambda s, t: jobs.forecast_vs_actual_by_month_job(s, t, AS_OF),
}


# The monthly job's output has a row per month up to year 9999 for open-ended
# commitments; it is checked on the smallest scale and the odd-rows tables.
SCALES = {"forecast_vs_actual_by_month": ["sf0.001", "odd"]}
CASES = [(name, scale) for name in sorted(JOBS) for scale in SCALES.get(name, ["sf0.01", "odd"])]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_program_attribution_matches_sql(spark, scale):
    """The program's tables have one hot key, and orders with lines on several dates."""
    tables = data_dir(scale)
    con = duck_connection(tables)
    for name in ("commitments", "order_lines"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{tables}/program_{name}.parquet')")
    got = jobs.attribute_program_sales_job(spark, tables, AS_OF)
    assert_same_bag(got.collect(), con.execute(sqltext.load("attribute_sales", AS_OF)).fetchall(), got.columns)
