"""Organisation lookups: management chains and seller alignment conflicts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..checkpoints import cut_lineage
from ..policy import DEFAULT_POLICY, Policy
from .dimensions import seller_dimension


def management_chain(employees: DataFrame) -> DataFrame:
    """For each distinct user, the top of the management chain and the steps to it.

    A user's manager is the smallest non-NULL ``manager_id`` among its records;
    the chain stops at a user with no manager or whose manager is not a user.
    Users on or leading into a cycle get NULL top and depth.

    Pointer doubling: each round replaces every user's pointer with its
    pointer's pointer (adding the distances), so a chain of length L resolves
    in about log2(L) rounds of one join each. The number of rounds is bounded
    by log2 of the user count; lineage is cut every round with a checkpoint.
    """
    users = employees.groupBy("user_id").agg(F.min("manager_id").alias("manager_id"))
    ids = users.select(F.col("user_id").alias("_uid"))
    # A manager that is not a user ends the chain at the current user.
    linked = users.join(ids, users["manager_id"] == ids["_uid"], "left").select(
        "user_id",
        F.when(F.col("_uid").isNotNull(), F.col("manager_id")).alias("parent"),
    )
    state = linked.select(
        "user_id",
        F.coalesce(F.col("parent"), F.col("user_id")).alias("ptr"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("parent").isNull().alias("done"),
    )
    state = cut_lineage(state)
    n_users = state.count()
    rounds = max(1, math.ceil(math.log2(max(n_users, 2)))) + 1
    for _ in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        nxt = state.select(
            F.col("user_id").alias("_n_id"), F.col("ptr").alias("_n_ptr"),
            F.col("dist").alias("_n_dist"), F.col("done").alias("_n_done"),
        )
        joined = state.join(nxt, state["ptr"] == nxt["_n_id"], "left")
        state = cut_lineage(
            joined.select(
                "user_id",
                F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_n_ptr")).alias("ptr"),
                F.when(F.col("done"), F.col("dist"))
                .otherwise(F.col("dist") + F.col("_n_dist")).alias("dist"),
                F.when(F.col("done"), F.lit(True)).otherwise(F.col("_n_done")).alias("done"),
            )
        )
    return state.select(
        "user_id",
        F.when(F.col("done"), F.col("ptr")).alias("top_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )


def account_seller_conflicts(seller_alignment: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Accounts aligned to more than one distinct seller in account-management segments."""
    sellers = seller_dimension(seller_alignment, p).where(F.col("seller_id").isNotNull())
    per_account = sellers.select("account", "seller_id").distinct().groupBy("account").agg(
        F.count(F.lit(1)).cast("int").alias("seller_count"),
        F.array_sort(F.collect_list("seller_id")).alias("seller_ids"),
    )
    return per_account.where(F.col("seller_count") > 1)
