"""Declared schemas of the ten source tables.

Column names are matched case-insensitively on read; types must match or be a
lossless widening of the declared type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QTY = DecimalType(18, 3)
MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()

ORDER_LINES = _schema(
    ("order_id", S), ("material", S), ("plant", S), ("account", S), ("account_group", S),
    ("order_date", DateType()), ("fiscal_year", IntegerType()), ("qty", QTY),
    ("reject_reason", S), ("doc_type", S), ("sales_org", S), ("ship_cond", S),
    ("loaded_at", TimestampType()),
)

COMMITMENTS = _schema(
    ("commitment_id", S), ("status", S), ("material", S), ("plant", S), ("qty", QTY),
    ("reason_code", IntegerType()), ("reason_text", S), ("date_from", S), ("date_to", S),
    ("analyst_id", S), ("account", S), ("note", S), ("changed_at", TimestampType()),
)

STOCK_POSITIONS = _schema(
    ("material", S), ("plant", S), ("on_hand", QTY), ("open_orders", QTY), ("open_deliveries", QTY),
)

MATERIAL_SNAPSHOTS = _schema(
    ("material", S), ("snapshot_week", DateType()), ("sales_org", S), ("price", MONEY),
    ("price_unit", IntegerType()), ("sales_status", S), ("status_from", DateType()),
)

MATERIAL_CATALOG = _schema(
    ("material", S), ("description", S), ("description_fr", S), ("purchase_group", S),
    ("chain_status", S), ("category_code", S), ("distribution_code", S),
)

CUSTOMER_ACCOUNTS = _schema(
    ("account", S), ("account_name", S), ("account_group", S), ("account_group_name", S),
    ("sales_org", S),
)

CUSTOMER_MASTER = _schema(("account", S), ("account_name", S))

SELLER_ALIGNMENT = _schema(
    ("account", S), ("segment", S), ("seller_name", S), ("seller_id", S), ("seller_email", S),
    ("seller_manager_name", S), ("seller_manager_id", S), ("seller_manager_email", S),
)

EMPLOYEES = _schema(
    ("user_id", S), ("full_name", S), ("email", S), ("manager_id", S), ("manager_name", S),
    ("senior_manager_id", S), ("senior_manager_name", S),
)

PLANTS = _schema(("plant", S), ("plant_type", S), ("province", S))

SOURCE_SCHEMAS: dict[str, StructType] = {
    "commitments": COMMITMENTS,
    "order_lines": ORDER_LINES,
    "stock_positions": STOCK_POSITIONS,
    "material_snapshots": MATERIAL_SNAPSHOTS,
    "material_catalog": MATERIAL_CATALOG,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "customer_master": CUSTOMER_MASTER,
    "seller_alignment": SELLER_ALIGNMENT,
    "employees": EMPLOYEES,
    "plants": PLANTS,
}
