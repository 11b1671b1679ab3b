"""Sharing each sale among the commitments that claim it.

Attribution gives every commitment the whole of each sale it matches, so
overlapping commitments count a sale several times. Here a sale is split
equally among the commitments that claim it, by plant, account group or
account, and commitment totals add up to real sales.

Sales never meet commitments one by one. How many commitments claim a sale
depends only on its keys and its day: per key, commitments begin on some days
and end on others, and the running total says how many cover a day. A
commitment that claims by group and by account would count twice for a sale
that has both; those are counted by the pair and taken off. The sales' shares
are then summed per key and day, and a commitment's total is the running total
at its end less that before its start, again less what its pairs count twice.
Every running total has one row per key and day at most, however many sales or
commitments a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .attribution import KEY3, WINDOW_KEY, match_key, on_likely_keys
from .commitments import MAT_PLANT, SOLD_TO, TRACK_CODE

#: Sales claimed by group and by account at once; they count double, so this level is subtracted.
BOTH = "BOTH"
SALE = ["material", "plant", "account_group", "account", "order_date"]


def _pair() -> Column:
    """Group and account as one key; the length in front keeps different pairs apart."""
    return F.concat(F.length("account_group").cast("string"), F.lit(":"), "account_group", "account")


def sale_claims(routed: DataFrame) -> DataFrame:
    """The keys and dates by which each commitment claims sales: ``commitment_id``, the key, ``start_date``, ``end_date``.

    ``routed`` has one version of each commitment. A commitment whose account is
    listed twice can claim by several groups, or by group and account.
    """
    by_account = F.max(F.col("sale_level") == SOLD_TO).over(Window.partitionBy("commitment_id"))
    levels = F.array(
        F.struct(F.col("sale_level"), match_key().alias("match_key")),
        F.struct(F.lit(BOTH).alias("sale_level"), F.when((F.col("sale_level") == TRACK_CODE) & F.col("_by_account"), _pair()).alias("match_key")),
    )
    rows = routed.where("start_date <= end_date").withColumn("_by_account", by_account)
    return rows.select("commitment_id", "material", "start_date", "end_date", F.inline(levels)).where(
        "material IS NOT NULL AND match_key IS NOT NULL"
    ).select("commitment_id", *WINDOW_KEY).distinct()


def sales_by_key(sales: DataFrame, *measures: str) -> DataFrame:
    """``sales`` once per key by which a commitment can claim them."""
    keys = F.array(
        F.struct(F.lit(MAT_PLANT).alias("sale_level"), F.col("plant").alias("match_key")),
        F.struct(F.lit(TRACK_CODE).alias("sale_level"), F.col("account_group").alias("match_key")),
        F.struct(F.lit(SOLD_TO).alias("sale_level"), F.col("account").alias("match_key")),
        F.struct(F.lit(BOTH).alias("sale_level"), _pair().alias("match_key")),
    )
    return sales.select(*SALE, *measures, F.inline(keys)).where("match_key IS NOT NULL")


def _sign() -> Column:
    return F.when(F.col("sale_level") == BOTH, -1).otherwise(1)


def totals_to_date(facts: DataFrame, asked: DataFrame, measures: list[str]) -> DataFrame:
    """For each distinct key and ``day`` of ``asked``, the sums of ``facts`` of that key up to and including that day."""
    daily = facts.groupBy(*KEY3, "day").agg(*[F.sum(m).alias(m) for m in measures], F.lit(False).alias("_asked"))
    rows = daily.unionByName(asked.select(*KEY3, "day").distinct().withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*KEY3).orderBy("day", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(*KEY3, "day", "_asked", *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).alias(m) for m in measures]).where("_asked").drop("_asked")


def claimed_shares(rollup: DataFrame, claims: DataFrame) -> DataFrame:
    """Claimed sales per ``SALE`` columns: how many commitments claim them, ``claims``, and each one's share ``sold`` and ``missed``."""
    rejected = F.col("reject_reason").isNotNull()
    sales = rollup.where("material IS NOT NULL AND order_date IS NOT NULL AND qty IS NOT NULL").groupBy(*SALE).agg(
        F.sum(F.when(~rejected, F.col("qty"))).alias("sold"), F.sum(F.when(rejected, F.col("qty"))).alias("missed")
    )
    listed = on_likely_keys(sales_by_key(sales, "sold", "missed"), claims).withColumn("day", F.col("order_date"))
    turns = claims.select(*KEY3, F.inline(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("claims")),
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("claims")),
    )))
    covering = totals_to_date(turns, listed, ["claims"]).where("claims > 0")
    counted = listed.join(covering, [*KEY3, "day"]).groupBy(*SALE).agg(
        F.sum(F.col("claims") * _sign()).alias("claims"), F.max("sold").alias("sold"), F.max("missed").alias("missed")
    )
    share = lambda c: (F.col(c).cast("decimal(25,3)") / F.col("claims").cast("decimal(10,0)")).alias(c)
    return counted.select(*SALE, "claims", share("sold"), share("missed"))


def allocate_sales(routed: DataFrame, rollup: DataFrame) -> DataFrame:
    """``sold_qty`` and ``missed_qty`` of each commitment id in ``routed``, where every sale is split among those that claim it.

    ``rollup`` has the rolled-up order lines; those with a reject reason count as
    missed. Both sums are rounded to 6 places, and 0 without claimed sales.
    """
    claims = sale_claims(routed)
    shares = sales_by_key(claimed_shares(rollup, claims), "sold", "missed").withColumnRenamed("order_date", "day")
    ends = claims.select("commitment_id", *KEY3, F.inline(F.array(
        F.struct(F.date_sub("start_date", 1).alias("day"), (-_sign()).alias("sign")),
        F.struct(F.col("end_date").alias("day"), _sign().alias("sign")),
    )))
    # A product with the sign would cost decimal places.
    signed = lambda c: F.when(F.col("sign") < 0, -F.col(c)).otherwise(F.col(c)).alias(c)
    parts = ends.join(totals_to_date(shares, ends, ["sold", "missed"]), [*KEY3, "day"]).select("commitment_id", signed("sold"), signed("missed"))
    every = routed.select("commitment_id").distinct()
    total = lambda c: F.round(F.coalesce(F.sum(c), F.lit(0)), 6).cast("double").alias(f"{c}_qty")
    return parts.unionByName(every, allowMissingColumns=True).groupBy("commitment_id").agg(total("sold"), total("missed"))
