"""Unsold commitments added up along the management chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..checkpoints import cut_lineage
from ..policy import DEFAULT_POLICY, Policy
from .commitments import as_date, parse_forecast_notes


def reporting_lines(employees: DataFrame) -> DataFrame:
    """``user_id`` and ``manager_id`` of every user whose manager is a user: the smallest one recorded, if several."""
    users = employees.groupBy("user_id").agg(F.min("manager_id").alias("manager_id"))
    return users.join(users.select(F.col("user_id").alias("manager_id")), "manager_id", "left_semi").select("user_id", "manager_id")


def _leaps(steps: DataFrame) -> DataFrame:
    """Steps of twice the length. ``low`` is the smallest user passed; users whose chain is shorter drop out."""
    onward = steps.select(F.col("user_id").alias("manager_id"), F.col("manager_id").alias("_next"), F.col("low").alias("_low"))
    return steps.join(onward, "manager_id").select("user_id", F.col("_next").alias("manager_id"), F.least("low", "_low").alias("low"))


def management_loops(lines: DataFrame) -> DataFrame:
    """``user_id`` and ``loop``, the smallest user of the loop, for all users who are their own manager at some distance.

    Steps double in length each time. Once they are longer than there are users,
    only chains that lead into a loop are left, and each ends inside it.
    """
    steps, length, users = cut_lineage(lines.withColumn("low", F.col("user_id"))), 1, lines.count()
    while length < users and not steps.isEmpty():
        steps, length = cut_lineage(_leaps(steps)), 2 * length
    inside = steps.select(F.col("manager_id").alias("user_id")).distinct()
    return steps.join(inside, "user_id", "left_semi").select("user_id", F.col("low").alias("loop"))


def totals_beneath(lines: DataFrame, own: DataFrame, measures: list[str]) -> DataFrame:
    """The ``measures`` of ``own`` (one row per ``user_id``), summed over each user and all users beneath, each once.

    Everyone in a loop of managers is beneath everyone else in it, so a loop is
    summed as one user. Each round adds to every user the sums that lie one step
    away and doubles the steps: a chain of any length takes its logarithm in
    rounds, and no list of a manager's people is ever made.
    """
    loops = cut_lineage(management_loops(lines))
    node = F.coalesce("loop", "user_id").alias("user_id")
    total = [F.sum(m).alias(m) for m in measures]
    sums = cut_lineage(own.join(loops, "user_id", "left").select(node, *measures).groupBy("user_id").agg(*total))
    above = loops.select(F.col("user_id").alias("manager_id"), "loop")
    steps = cut_lineage(lines.join(loops, "user_id", "left_anti").join(above, "manager_id", "left").select(
        "user_id", F.coalesce("loop", "manager_id").alias("manager_id"), F.col("user_id").alias("low")))
    while not steps.isEmpty():
        passed_on = sums.join(steps, "user_id").select(F.col("manager_id").alias("user_id"), *measures)
        sums = cut_lineage(sums.unionByName(passed_on).groupBy("user_id").agg(*total))
        steps = cut_lineage(_leaps(steps))
    members = loops.select(F.col("loop").alias("user_id"), F.col("user_id").alias("_member"))
    return sums.join(members, "user_id", "left").select(F.coalesce("_member", "user_id").alias("user_id"), *measures)


def unsold_commitments(routed: DataFrame, allocated: DataFrame, latest: DataFrame, as_of, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """``commitment_id``, ``requestor_id`` and unsold ``value`` of each commitment that ended before ``as_of``.

    ``allocated`` has each commitment's own share of the sales. Unsold is what they
    leave of its quantity, between none and all of it, at the price in ``latest``.
    """
    ended = routed.where((F.col("end_date") < as_date(as_of)) & (F.col("qty") > 0)).select("commitment_id", "material", "qty", "note").distinct()
    prices = latest.select("material", "unit_price").distinct()
    rows = parse_forecast_notes(ended, p).join(allocated, "commitment_id").join(prices, "material", "left")
    qty = F.col("qty").cast("double")
    unsold = F.least(F.greatest(qty - F.col("sold_qty"), F.lit(0.0)), qty)
    return rows.select("commitment_id", "requestor_id", (unsold * F.coalesce("unit_price", F.lit(0.0))).alias("value"))


def unsold_value_by_manager(unsold: DataFrame, employees: DataFrame) -> DataFrame:
    """Per user: the ``commitments`` requested by the user or anyone beneath, their ``total_value``, and the user's ``own_value``.

    Requestors who are no users are one row with a NULL ``user_id``.
    """
    users = employees.select(F.col("user_id").alias("requestor_id")).distinct().withColumn("user_id", F.col("requestor_id"))
    own = cut_lineage(unsold.join(users, "requestor_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("commitments"), F.sum("value").alias("own_value")))
    known = own.where("user_id IS NOT NULL")
    totals = totals_beneath(reporting_lines(employees), known.withColumnRenamed("own_value", "total_value"), ["commitments", "total_value"])
    rows = totals.join(known.select("user_id", "own_value"), "user_id", "left").select(
        "user_id", "commitments", F.coalesce("own_value", F.lit(0.0)).alias("own_value"), "total_value")
    return rows.unionByName(own.where("user_id IS NULL").withColumn("total_value", F.col("own_value")))
