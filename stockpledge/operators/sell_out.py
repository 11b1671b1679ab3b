"""The day on which sales used up a commitment's quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .attribution import KEY3, Q38, match_key, on_likely_keys, sales_by_level


def sales_to_date(sales: DataFrame) -> DataFrame:
    """Per key, its days with sales in order: ``days`` of (``day``, ``sold`` that day, ``sold_so_far``, ``missed_so_far``).

    A key has one entry per calendar day at most, however many order lines it has.
    """
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(Q38).alias(c)
    daily = sales.groupBy(*KEY3, F.col("order_date").alias("day")).agg(total("sold"), total("missed"))
    so_far = Window.partitionBy(*KEY3).orderBy("day")
    running = daily.select(*KEY3, F.struct(
        "day", "sold", F.sum("sold").over(so_far).alias("sold_so_far"), F.sum("missed").over(so_far).alias("missed_so_far")
    ).alias("entry"))
    return running.groupBy(*KEY3).agg(F.array_sort(F.collect_list("entry")).alias("days"))


def commitment_sell_out(routed: DataFrame, rollup: DataFrame) -> DataFrame:
    """When each distinct ``routed`` commitment with a quantity sold out, and what was missed from then on.

    ``sold_out_on`` is the first day within the commitment's dates by whose end
    its unrejected sales reach its quantity; later returns don't undo it.
    ``missed_after`` adds up the rejected sales after that day. Both are NULL for
    commitments that never sold out. Each commitment meets the list of its key's
    days, not the order lines.
    """
    rows = routed.where("qty > 0").distinct().withColumn("match_key", match_key())
    days = sales_to_date(on_likely_keys(sales_by_level(rollup), rows))
    within = F.filter("days", lambda d: (d["day"] >= F.col("start_date")) & (d["day"] <= F.col("end_date")))
    found = rows.join(days, KEY3, "left").withColumn("days", within)
    first, last = F.get("days", F.lit(0)), F.get("days", F.size("days") - 1)
    goal = F.col("qty") + first["sold_so_far"] - first["sold"]
    reached = found.withColumn("_goal", goal).withColumn(
        "_out", F.get(F.filter("days", lambda d: d["sold_so_far"] >= F.col("_goal")), F.lit(0))
    )
    return reached.select(
        "commitment_id", "account_group", "sale_level", "qty",
        F.col("_out.day").alias("sold_out_on"),
        F.datediff("_out.day", "start_date").alias("days_to_sell_out"),
        (last["missed_so_far"] - F.col("_out.missed_so_far")).cast(Q38).alias("missed_after"),
    )
