"""Exact division against Python's decimals, up to the full 38 digits."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

from pyspark.sql import functions as F

from stockpledge.functions import rounded_division, rounded_ratio
from stockpledge.operators.commitments import commitment_age, expected_sales, monthly_forecast
from stockpledge.operators.scoring import attainment_expr
from stockpledge.operators.supply import months_of_supply_expr

getcontext().prec = 120
FITS = Decimal(10) ** 38


def _number(draw, digits, scale=0):
    return Decimal(draw.randrange(10 ** draw.randint(1, digits))) * draw.choice([1, 1, -1]) / 10**scale


def _rounded(x, places=0):
    return x.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def test_whole_numbers_of_any_length(spark):
    draw = random.Random(1)
    pairs = [(_number(draw, 38), Decimal(draw.randrange(1, 10 ** draw.randint(1, 18)))) for _ in range(2000)] + [(Decimal(5), Decimal(10)), (FITS - 1, Decimal(1))]
    rows = spark.createDataFrame(pairs, "a decimal(38,0), b decimal(18,0)")
    for a, b, found in rows.select("a", "b", rounded_division(F.col("a"), F.col("b"))).collect():
        assert found == _rounded(a / b)


def test_ratios_round_once(spark):
    draw = random.Random(2)
    pairs = [(_number(draw, 30, 3), _number(draw, 38)) for _ in range(2000)] + [(Decimal("1500000.004"), Decimal(300000001)), (Decimal(57), Decimal(200)), (Decimal(1), Decimal(0))]
    rows = spark.createDataFrame(pairs, "a decimal(38,3), b decimal(38,0)")
    none = F.lit(0).cast("decimal(38,3)")
    for a, b, ratio, attained in rows.select("a", "b", rounded_ratio(F.col("a"), F.col("b")), attainment_expr(F.col("a"), none, F.col("b"))).collect():
        assert ratio == attained == (_rounded(a / b, 2) if b else 0), (a, b)


def test_supply_rounds_once(spark):
    rows = spark.createDataFrame([(Decimal("49999999.999"), Decimal(12000000000)), (Decimal(5), Decimal(1200))], "a decimal(38,3), b decimal(38,3)")
    assert [float(r[0]) for r in rows.select(months_of_supply_expr(F.col("a"), F.col("b"))).collect()] == [0.0, 0.1]


def test_forecasts_of_any_length(spark):
    draw = random.Random(3)
    start = dt.date(2025, 1, 1)
    rows = [(_number(draw, 38), Decimal(draw.choice([52, 26, 12, 6, 255, 7])), "Active", start, start + dt.timedelta(days=draw.randrange(-100, 4000))) for _ in range(1000)]
    rows = spark.createDataFrame(rows, "forecast_qty decimal(38,0), forecast_frequency decimal(38,0), status string, start_date date, end_date date")
    months = F.round(F.months_between("end_date", "start_date", False) * 31).cast("int").alias("life")
    found = expected_sales(commitment_age(monthly_forecast(rows), dt.date(2026, 1, 1))).select("*", months).collect()
    for r in found:
        assert r.monthly_forecast == (_rounded(r.forecast_qty / r.horizon_months) if r.horizon_months else 0)
        total = _rounded(r.monthly_forecast * r.life / 31)
        assert r.expected_total == (total if abs(total) < FITS else None), r
