"""Physical plans of the main jobs: no cartesian products, nested-loop joins or Python UDFs,
and filters reach the order-line scan."""

import re

import pytest

from stockpledge import jobs

from .conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.commitment_report_job, jobs.exception_report_job, jobs.attribute_sales_job,
    jobs.overlapping_commitments_job, jobs.forecast_vs_actual_by_month_job, jobs.material_supply_position_job,
])
def test_no_pairwise_or_python_operators(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, op


def formatted(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_order_line_filters_are_pushed_down(spark):
    text = formatted(spark, jobs.order_rollup_job(spark, data_dir("sf0.001")))
    for f in ["In(doc_type", "EqualTo(sales_org,2900)", "GreaterThanOrEqual(fiscal_year,2024)"]:
        assert f in text, f
    schema = text.split("ReadSchema:")[1].splitlines()[0]
    assert "material" in schema and "loaded_at" not in schema


def test_report_reads_order_lines_once(spark):
    report = jobs.commitment_report_job(spark, data_dir("sf0.001"))
    counted = report.groupBy().count()
    counted.collect()
    text = formatted(spark, counted)
    assert text.count("order_lines.parquet") == 1


def test_lines_of_a_key_are_never_gathered(spark):
    """Without broadcast joins, as for large tables, only rows without an order number are dealt out by key alone."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        text = formatted(spark, jobs.attribute_sales_job(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set(setting, before)
    by_key = re.findall(r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(sale_level#\d+, material#\d+, match_key#\d+(?:, _bit#\d+, _block#\d+)?, \d+\)", text)
    assert by_key
    assert not [columns for columns in by_key if "order_id" in columns]
