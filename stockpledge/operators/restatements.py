"""Performance ranks of past dates that later records have overturned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..checkpoints import cut_lineage
from .allocation import sales_by_key, totals_to_date
from .attribution import KEY3, Q38, match_key, on_likely_keys
from .commitments import as_date, commitment_age, prepared_commitments, route_commitments
from .history import merge_commitment_versions
from .sales import order_rollup_lines
from .scoring import attainment_expr, performance_rank_expr
from ..policy import DEFAULT_POLICY, Policy


def _after(recorded: str, day: Column) -> Column:
    """Whether something was recorded after ``day`` had ended, in UTC."""
    return F.unix_micros(recorded) >= (F.unix_date(day).cast("bigint") + 1) * 86_400_000_000


def known_versions(commitments: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each commitment's versions with their ``views``: the ``as_of`` in ``days`` for which one was the newest.

    It was so as recorded by then (``now`` false) or as recorded today (true);
    ``same`` tells whether it is in both. Days before a commitment's first record have no view.
    """
    versions = merge_commitment_versions(None, commitments, by=["commitment_id", "changed_at"])
    own = Window.partitionBy("commitment_id")
    versions = versions.withColumns({"_newer": F.lead("changed_at").over(own.orderBy("changed_at")), "_first": F.min("changed_at").over(own)})
    dates, last = F.array(*map(F.lit, days)), F.col("_newer").isNull()
    then = F.filter(dates, lambda d: ~_after("changed_at", d) & (last | _after("_newer", d)))
    now = F.filter(dates, lambda d: last & ~_after("_first", d))
    view = lambda is_now, same: lambda d: F.struct(d.alias("as_of"), F.lit(is_now).alias("now"), same(d).alias("same"))
    views = F.concat(F.transform(then, view(False, lambda d: last)), F.transform(now, view(True, lambda d: ~_after("changed_at", d))))
    return versions.withColumn("views", views).where(F.size("views") > 0).drop("_newer", "_first")


def _late_level(day: Column) -> Column:
    """The sale level under which sales are listed that were not yet recorded on ``day``."""
    return F.concat("sale_level", F.lit(" after "), day.cast("string"))


def rank_restatements(commitments: DataFrame, order_lines: DataFrame, customer_dim: DataFrame, days: list[dt.date],
                      p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Commitments whose performance rank on one of ``days`` differs between what was recorded by then and what is now.

    ``days`` lie in one calendar year, so that one choice of fiscal years serves
    them all. An order line counts for today's view and, apart, for those
    ``days`` on which it was still missing; the earlier view is the difference.
    Rows known in only one of the views are left out. So are, before any sales
    are added up, those that had today's version already and no late sales on
    their key: both views of them are equal.
    """
    if len({d.year for d in days}) != 1:
        raise ValueError("all days must lie in one calendar year")
    rejected = F.col("reject_reason").isNotNull()
    missing_on = F.filter(F.array(*map(F.lit, days)), lambda d: (F.col("order_date") <= d) & _after("loaded_at", d))
    lines = order_rollup_lines(order_lines, as_date(days[0]), p).where("order_date IS NOT NULL").withColumn("_missing_on", missing_on)
    late_keys = sales_by_key(lines.withColumn("late_on", F.explode("_missing_on")), "late_on").groupBy(*KEY3).agg(F.collect_set("late_on").alias("_late"))

    as_of = F.col("as_of")
    routed = route_commitments(prepared_commitments(known_versions(commitments, days), days[0], p), customer_dim, p)
    routed = routed.withColumn("match_key", match_key()).groupBy(
        "commitment_id", "changed_at", "account_group", *KEY3, "status", "start_date", "end_date", "expected_total", "views").agg(F.count(F.lit(1)).alias("_k"))
    open_views = F.filter("views", lambda v: ~v["same"] | F.coalesce(F.array_contains("_late", v["as_of"]), F.lit(False)))
    rows = routed.join(late_keys, KEY3, "left").select(*[c for c in routed.columns if c != "views"], F.inline(open_views))
    rows = cut_lineage(commitment_age(rows, as_of, p).withColumn("_until", F.when(F.col("end_date") > as_of, as_of).otherwise(F.col("end_date"))))

    # What a view of a commitment looks up: sales to its end less those before its start; for the view of then, late ones the other way round.
    probe = lambda level, day, sign: F.struct(level.alias("_level"), day.alias("day"), F.lit(sign).alias("_sign"))
    before, level, late = F.date_sub("start_date", 1), F.col("sale_level"), _late_level(as_of)
    seen = [probe(level, F.col("_until"), 1), probe(level, before, -1)]
    unseen = [probe(late, F.col("_until"), -1), probe(late, before, 1)]
    row_key = ["as_of", "now", "commitment_id", "account_group"]
    asked = rows.where("start_date <= _until AND match_key IS NOT NULL").select(
        *row_key, "material", "match_key", F.inline(F.when(F.col("now"), F.array(*seen)).otherwise(F.array(*seen, *unseen)))
    ).withColumnRenamed("_level", "sale_level")

    listed = lines.withColumn("late_on", F.explode(F.concat(F.array(F.lit(None).cast("date")), "_missing_on")))
    daily = listed.groupBy("material", "plant", "account_group", "account", "order_date", "late_on").agg(
        F.sum(F.when(~rejected, F.col("qty"))).alias("sold"), F.sum(F.when(rejected, F.col("qty"))).alias("missed"))
    facts = sales_by_key(daily, "late_on", "sold", "missed").withColumn(
        "sale_level", F.coalesce(_late_level(F.col("late_on")), "sale_level")).withColumnRenamed("order_date", "day")
    totals = totals_to_date(on_likely_keys(facts, asked), asked, ["sold", "missed"])

    signed = lambda c: F.sum(F.when(F.col("_sign") < 0, -F.col(c)).otherwise(F.col(c))).alias(f"_{c}")
    sums = asked.join(totals, [*KEY3, "day"]).groupBy(*row_key).agg(signed("sold"), signed("missed"))
    sums = sums.withColumnRenamed("account_group", "_group").withColumnsRenamed({c: f"_{c}" for c in row_key[:3]})
    same = [F.col(c) == F.col(f"_{c}") for c in row_key[:3]] + [F.col("account_group").eqNullSafe(F.col("_group"))]
    total = lambda c: (F.col("_k").cast("decimal(20,0)") * F.coalesce(f"_{c}", F.lit(0))).cast(Q38)
    measured = rows.join(sums, same, "left").withColumns({"sold_qty": total("sold"), "missed_qty": total("missed")})
    sold, missed = F.col("sold_qty"), F.col("missed_qty")
    rank = performance_rank_expr(
        F.col("months_active"), attainment_expr(sold, missed, F.col("expected_total")), sold, missed, F.col("start_date"), F.col("end_date"), p)
    ranked = measured.select("as_of", "commitment_id", "account_group", "now", rank.alias("rank"), (sold + missed).cast(Q38).alias("qty"))
    view = lambda c, known: F.max(F.when(known, F.col(c)))
    both = ranked.groupBy("as_of", "commitment_id", "account_group").agg(
        F.count(F.lit(1)).alias("_views"),
        view("rank", ~F.col("now")).alias("rank_then"), view("rank", F.col("now")).alias("rank_now"),
        view("qty", ~F.col("now")).alias("qty_then"), view("qty", F.col("now")).alias("qty_now"))
    return both.where((F.col("_views") == 2) & ~F.col("rank_then").eqNullSafe(F.col("rank_now"))).drop("_views")
