"""Learned views of order history: a monthly demand forecast per material and
unusual order-line quantities per material and account.

Both are plain aggregates over order lines (sums and mergeable quantile
sketches per key), so they scale like the other sales roll-ups and never
gather a key's history into one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..policy import DEFAULT_POLICY, Policy
from .sales import unrejected_sales


def _month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month) - 1


def demand_forecast(monthly: DataFrame, as_of, horizon: int = 3,
                    half_life_months: float = 12.0) -> DataFrame:
    """Forecast of monthly unrejected demand per material for the ``horizon`` months from ``as_of``.

    The forecast is the exponentially weighted mean of all complete months from
    the first with any sales to the last before ``as_of`` (months without sales
    of the material count as 0), weights halving every ``half_life_months`` into the past; it
    is flat over the horizon. On held-out months this beat a fitted trend line,
    a three-month mean and a zero forecast in squared error, the error that
    matters for stock levels. The weight of the month grid is the same for
    every material and is computed once; per material only one weighted sum
    of its own sales is needed, a single partial aggregate.

    ``monthly`` has ``material``, ``month`` (first day) and ``sold_qty``.
    """
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    first_ahead = _dt.date(as_of.year, as_of.month, 1)
    last_idx = first_ahead.year * 12 + first_ahead.month - 1 - 1
    decay = 0.5 ** (1.0 / half_life_months)
    first = monthly.agg(F.min("month")).first()[0] or first_ahead
    months = max(1, last_idx - (first.year * 12 + first.month - 1) + 1)
    grid_weight = (1 - decay ** months) / (1 - decay)

    age = (F.lit(last_idx) - _month_index(F.col("month"))).cast("double")
    recent = monthly.where(age >= 0)
    fitted = recent.groupBy("material").agg(
        (F.sum(F.pow(F.lit(decay), age) * F.col("sold_qty").cast("double")) / F.lit(grid_weight)).alias("level"),
        F.count(F.lit(1)).cast("int").alias("months_with_sales"),
    )
    ahead = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_step")
    return fitted.select("*", ahead).select(
        "material",
        F.add_months(F.lit(first_ahead), F.col("_step")).alias("forecast_month"),
        F.greatest(F.col("level"), F.lit(0.0)).cast("decimal(38,3)").alias("forecast_qty"),
        "months_with_sales",
    )


def order_qty_anomalies(order_lines: DataFrame, p: Policy = DEFAULT_POLICY, prior_lines: float = 8.0,
                        fence: float = 3.0, accuracy: int = 1000) -> DataFrame:
    """Unrejected order lines whose quantity is unusual for their material and account.

    The baseline blends the quartiles of the (material, account) pair with the
    material's. The pair's share, ``account_share``, is ``n / (n + prior_lines)``
    for ``n`` lines, so it grows with what is known of the account. A line is
    flagged when its quantity is not positive, or lies more than ``fence`` times
    the interquartile range (at least one unit) beyond the quartiles. Quartiles
    come from mergeable approximate-percentile sketches per key.
    """
    lines = unrejected_sales(order_lines, p).where(F.col("qty").isNotNull())
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))

    def quartiles(keys, name):
        found = F.percentile_approx(F.col("qty").cast("double"), probs, accuracy)
        return lines.groupBy(*keys).agg(found.alias(name), F.count(F.lit(1)).alias("_n"))

    material = quartiles(["material"], "_of_material").drop("_n")
    joined = lines.join(material, "material", "left").join(
        quartiles(["material", "account"], "_of_account"), ["material", "account"], "left"
    ).withColumn("account_share", F.coalesce(F.col("_n") / (F.col("_n") + F.lit(prior_lines)), F.lit(0.0)))

    def blended(i):
        general = F.col("_of_material")[i]
        return general + F.col("account_share") * (F.coalesce(F.col("_of_account")[i], general) - general)

    out = joined.select(
        "order_id", "material", "account", "plant", "order_date", "qty", "account_share",
        blended(0).alias("q1"), blended(1).alias("median"), blended(2).alias("q3"),
    )
    scale = F.greatest(F.col("q3") - F.col("q1"), F.lit(1.0))
    qty = F.col("qty").cast("double")
    reason = (
        F.when(F.col("qty") <= 0, F.lit("NON_POSITIVE"))
        .when(qty > F.col("q3") + F.lit(fence) * scale, F.lit("HIGH"))
        .when(qty < F.col("q1") - F.lit(fence) * scale, F.lit("LOW"))
    )
    return out.select(
        "*", ((qty - F.col("median")) / scale).alias("score"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def held_out_forecast_error(monthly: DataFrame, forecast: DataFrame) -> DataFrame:
    """Error of a forecast against the months that actually followed (0 for no sales)."""
    actual = monthly.select(
        "material", F.col("month").alias("forecast_month"), F.col("sold_qty").alias("actual_qty")
    )
    joined = forecast.join(actual, ["material", "forecast_month"], "left")
    actual_qty = F.coalesce(F.col("actual_qty"), F.lit(0)).cast("double")
    return joined.select(
        "material", "forecast_month", "forecast_qty", actual_qty.alias("actual_qty"),
        F.abs(F.col("forecast_qty").cast("double") - actual_qty).alias("abs_error"),
    )
