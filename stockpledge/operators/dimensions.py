"""Lookups (customers, sellers, materials, people, plants) and the joins that attach them.

All joins are left joins on exact keys and keep fan-out: a key listed twice
gives two rows. No broadcast is forced except for the plant list, which has a
fixed size; Spark (with adaptive execution) broadcasts the other sides only
when their measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import div0
from ..policy import DEFAULT_POLICY, Policy

SELLER_FIELDS = [
    "seller_name", "seller_id", "seller_email",
    "seller_manager_name", "seller_manager_id", "seller_manager_email",
]
ITEM_FIELDS = [
    "description", "description_fr", "purchase_group", "chain_status", "category_code",
    "distribution_code",
]


def customer_dimension(customer_accounts: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Account, name, group and group name for the domestic customer org (not deduplicated)."""
    return customer_accounts.where(F.col("sales_org") == p.customer_org).select(
        "account", "account_name", "account_group", "account_group_name"
    )


def seller_dimension(seller_alignment: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct account-to-seller alignments in account-management segments."""
    return (
        seller_alignment.where(F.col("segment").startswith(p.seller_segment_prefix))
        .select("account", *SELLER_FIELDS)
        .distinct()
    )


def unit_price(snapshots: DataFrame) -> DataFrame:
    """Add ``unit_price`` = price per single unit (0 for a zero unit, NULL if either is NULL)."""
    return snapshots.withColumn(
        "unit_price", div0(F.col("price").cast("double"), F.col("price_unit").cast("double"))
        .cast("double"),
    )


def latest_snapshot(snapshots: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows of the newest snapshot week (over all orgs) for the domestic sales org.

    The newest week is a scalar subquery planned once with the scan, so no value
    travels through the Python driver. If only another org has loaded the
    newest week, the result is empty.
    """
    newest = snapshots.agg(F.max("snapshot_week")).scalar()
    rows = snapshots.where((F.col("snapshot_week") == newest) & (F.col("sales_org") == p.sales_org))
    return unit_price(rows).select(
        "material", "snapshot_week", "price", "price_unit", "unit_price", "sales_status",
        "status_from",
    )


def enrich_people(df: DataFrame, employees: DataFrame) -> DataFrame:
    """Attach requestor (with two management levels) and analyst names and emails.

    Requestors missing from ``employees`` or without a name are ``EX-EMPLOYEE``.
    """
    req = employees.select(
        F.col("user_id").alias("_req_id"),
        F.col("full_name").alias("_req_name"),
        F.col("email").alias("requestor_email"),
        F.col("manager_id").alias("requestor_manager_id"),
        F.col("manager_name").alias("requestor_manager_name"),
        F.col("senior_manager_id").alias("requestor_senior_manager_id"),
        F.col("senior_manager_name").alias("requestor_senior_manager_name"),
    )
    ana = employees.select(
        F.col("user_id").alias("_ana_id"),
        F.col("full_name").alias("analyst_name"),
        F.col("email").alias("analyst_email"),
    )
    out = df.join(req, df["requestor_id"] == req["_req_id"], "left")
    out = out.join(ana, out["analyst_id"] == ana["_ana_id"], "left")
    return out.withColumn(
        "requestor_name", F.coalesce(F.col("_req_name"), F.lit("EX-EMPLOYEE"))
    ).drop("_req_id", "_req_name", "_ana_id")


def enrich_plant(df: DataFrame, plants: DataFrame) -> DataFrame:
    """Attach ``plant_type`` and ``province``; the plant list is small and fixed, so broadcast."""
    pl = plants.select(
        F.col("plant").alias("_plant"), "plant_type", "province"
    )
    return df.join(F.broadcast(pl), df["plant"] == pl["_plant"], "left").drop("_plant")


def enrich_customer(df: DataFrame, customer_dim: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Attach account name, group and group name on the (masked) account."""
    cust = customer_dim.select(
        F.col("account").alias("_cust_account"), "account_name",
        F.col("account_group").alias("_group"), F.col("account_group_name").alias("_group_name"),
    )
    out = df.join(cust, df["account"] == cust["_cust_account"], "left")
    plant_level = F.col("reason_code").isin(list(p.plant_reasons))
    none = F.lit(None).cast("string")
    return out.withColumns(
        {
            "account_name": F.when(plant_level, none).otherwise(F.col("account_name")),
            "account_group": F.when(plant_level, none).otherwise(F.col("_group")),
            "account_group_name": F.when(plant_level, none).otherwise(F.col("_group_name")),
        }
    ).drop("_cust_account", "_group", "_group_name")


def enrich_seller(df: DataFrame, seller_dim: DataFrame) -> DataFrame:
    """Attach the aligned seller and seller manager on the (masked) account."""
    sel = seller_dim.withColumnRenamed("account", "_sel_account")
    return df.join(sel, df["account"] == sel["_sel_account"], "left").drop("_sel_account")


def enrich_item(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach item descriptions, purchase group and stocking codes on the material."""
    items = catalog.select(F.col("material").alias("_item_material"), *ITEM_FIELDS)
    return df.join(items, df["material"] == items["_item_material"], "left").drop("_item_material")
