"""Learned jobs: exactness on made-up series, held-out accuracy on the shared tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from stockpledge import jobs
from stockpledge.operators import forecasting, risk, sales

from .builders import D, frame, order_line
from .conftest import data_dir


def test_forecast_of_constant_demand_is_the_constant(spark):
    months = [(f"M{m}", D(2024 + (i // 12), i % 12 + 1, 1), Decimal(30)) for m in range(2) for i in range(24)]
    monthly = spark.createDataFrame(months, "material string, month date, sold_qty decimal(38,3)")
    rows = forecasting.demand_forecast(monthly, D(2026, 1, 15), horizon=2).collect()
    assert sorted((r.material, r.forecast_month) for r in rows) == [
        ("M0", D(2026, 1, 1)), ("M0", D(2026, 2, 1)), ("M1", D(2026, 1, 1)), ("M1", D(2026, 2, 1))
    ]
    assert all(r.forecast_qty == Decimal("30.000") and r.months_with_sales == 24 for r in rows)


def test_forecast_beats_zero_and_recent_mean_on_held_out_months(spark):
    src_lines = spark.read.parquet(f"{data_dir('sf0.01')}/order_lines.parquet")
    monthly = sales.monthly_material_sales(src_lines).cache()
    cut = D(2026, 6, 1)
    fc = forecasting.demand_forecast(monthly, cut)

    def rmse(forecast):
        err = forecasting.held_out_forecast_error(monthly, forecast)
        return err.agg(F.sqrt(F.avg(F.col("abs_error") ** 2))).first()[0]

    zero = fc.withColumn("forecast_qty", F.lit(0).cast("decimal(38,3)"))
    last3 = monthly.where((F.col("month") >= F.add_months(F.lit(cut), -3)) & (F.col("month") < F.lit(cut)))
    mean3 = last3.groupBy("material").agg((F.sum("sold_qty") / 3).alias("m3"))
    recent = fc.select("material", "forecast_month").join(mean3, "material", "left").select(
        "material", "forecast_month", F.coalesce("m3", F.lit(0)).cast("decimal(38,3)").alias("forecast_qty")
    )
    assert rmse(fc) < rmse(zero)
    assert rmse(fc) < rmse(recent)


def test_order_qty_anomalies_flags_made_up_outliers(spark):
    lines = [order_line(order_id=f"o{i}", account="C1", qty=10 + i % 3) for i in range(20)]
    lines += [
        order_line(order_id="big", account="C1", qty=500),
        order_line(order_id="neg", account="C1", qty=-4),
        order_line(order_id="few", account="C2", qty=11),
        order_line(order_id="fewbig", account="C2", qty=300),
    ]
    out = forecasting.order_qty_anomalies(frame(spark, "order_lines", lines)).collect()
    got = {r.order_id: (r.reason, r.account_share) for r in out}
    assert got == {"big": ("HIGH", 22 / 30), "neg": ("NON_POSITIVE", 22 / 30), "fewbig": ("HIGH", 2 / 10)}


def test_zero_sales_risk_held_out_auc(spark):
    report = jobs.commitment_report_job(spark, data_dir("sf0.01"))
    monthly = sales.monthly_material_sales(spark.read.parquet(f"{data_dir('sf0.01')}/order_lines.parquet"))
    auc, n_train, n_test = risk.held_out_auc(report, monthly, jobs.DEFAULT_AS_OF)
    assert n_train > 100 and n_test > 50
    assert auc > 0.55
    scored = risk.zero_sales_risk(report, monthly, jobs.DEFAULT_AS_OF).collect()
    assert scored and all(0.0 <= r.zero_sales_probability <= 1.0 for r in scored)
    assert len(scored) == report.where("status = 'Active'").count()


def test_prior_sales_are_those_of_the_year_before_the_start(spark):
    months = [("M", D(2024, 1, 1), Decimal(1)), ("M", D(2024, 2, 1), Decimal(2)), ("M", D(2025, 1, 1), Decimal(4)),
              ("M", D(2025, 2, 1), Decimal(8)), ("N", D(2025, 1, 1), Decimal(16))]
    monthly = spark.createDataFrame(months, "material string, month date, sold_qty decimal(38,3)")
    starts = spark.createDataFrame([("M", D(2025, 2, 20)), ("M", None), ("O", D(2025, 2, 20))], "material string, start_date date")
    rows = risk.prior_sales(starts, monthly).collect()
    assert [(r.material, r.prior_qty, r.prior_months) for r in rows] == [("M", Decimal(6), 2.0)]
