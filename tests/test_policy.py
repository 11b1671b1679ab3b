"""Business rules come from the Policy, not from constants inside operators."""

import dataclasses

from pyspark.sql import functions as F

from stockpledge import DEFAULT_POLICY
from stockpledge.operators import commitments as cm
from stockpledge.operators import sales, scoring

from .builders import D, commitment, frame, order_line


def test_sales_org_and_doc_types_follow_policy(spark):
    lines = frame(spark, "order_lines", [order_line(order_id="a", sales_org="1000"),
                                         order_line(order_id="b", doc_type="ZXX")])
    assert sales.eligible_sales(lines).count() == 0
    other = dataclasses.replace(DEFAULT_POLICY, sales_org="1000", doc_types=("ZOR", "ZXX"))
    assert sorted(r.order_id for r in sales.eligible_sales(lines, other).collect()) == ["a"]


def test_lookback_and_grace_follow_policy(spark):
    df = cm.parse_validity_dates(frame(spark, "commitments", [commitment(date_from="20210101")]))
    assert cm.scope_commitments(df, D(2024, 7, 1)).count() == 0
    longer = dataclasses.replace(DEFAULT_POLICY, lookback_years=3)
    assert cm.scope_commitments(df, D(2024, 7, 1), longer).count() == 1
    ranks = spark.createDataFrame([(3.0,)], "ma double").select(
        scoring.performance_rank_expr(F.col("ma"), F.lit(0).cast("decimal(38,2)"), F.lit(1), F.lit(0),
                                      F.lit(D(2024, 1, 1)), F.lit(D(2025, 1, 1)),
                                      dataclasses.replace(DEFAULT_POLICY, grace_months=3)).alias("r")
    )
    assert ranks.first().r == "GRACE PERIOD"
