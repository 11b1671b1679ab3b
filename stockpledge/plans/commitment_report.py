"""The commitment report: did the forecast sales happen, what is the stock worth,
is it excess, and who is responsible.

Stages, each a DataFrame function:

1. Per-material supply and demand aggregates (network availability, trailing
   twelve-month demand) and the order roll-up, each reduced before any join.
2. In-scope commitments with parsed notes, forecasts and ages.
3. Enrichment with people, plant, customer, seller and stock, then routing
   to a sale level.
4. Attribution of sold and missed quantities by level (exact, skew-safe; see
   ``operators.attribution``), identical enriched rows collapsed.
5. Valuation at the newest unit price, classification, and removal of
   commitments whose material is unknown or was discontinued early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.attribution import attribute, attribution_windows, match_key
from ..operators.commitments import (
    as_date,
    mask_account,
    parse_validity_dates,
    prepared_commitments,
    route_commitments,
    sale_level,
    scope_commitments,
)
from ..operators.dimensions import (
    customer_dimension,
    enrich_customer,
    enrich_item,
    enrich_people,
    enrich_plant,
    enrich_seller,
    latest_snapshot,
    seller_dimension,
)
from ..operators.sales import report_sales
from ..operators.scoring import (
    attainment_expr,
    block_status_expr,
    drop_early_discontinued,
    performance_rank_expr,
    stocking_status_expr,
    value_columns,
)
from ..operators.supply import (
    excess_flag_expr,
    months_of_supply_expr,
    network_availability,
    plant_availability,
    supply_position,
    trailing_demand,
)
from ..policy import DEFAULT_POLICY, Policy
from ..sources import Sources

# Columns of a commitment after scoping, parsing and ageing.
PREPARED_COLUMNS = [
    "note", "commitment_id", "status", "material", "plant", "qty", "reason_code", "reason_text",
    "start_date", "end_date", "start_year", "analyst_id",
    "forecast_frequency", "horizon_months", "months_active", "months_remaining", "account",
    "forecast_qty", "monthly_forecast", "expected_total", "expected_to_date", "requestor_id",
]

# Columns added by enrichment and routing; with the above, the grain of attribution.
ENRICHED_COLUMNS = PREPARED_COLUMNS + [
    "account_name", "plant_type", "province", "analyst_name", "analyst_email",
    "requestor_name", "requestor_email", "requestor_manager_id", "requestor_manager_name",
    "requestor_senior_manager_id", "requestor_senior_manager_name",
    "seller_name", "seller_id", "seller_email", "seller_manager_name", "seller_manager_id",
    "seller_manager_email",
    "account_group", "account_group_name", "sale_level",
    "plant_available", "trailing_qty", "trailing_orders", "network_available", "months_of_supply",
]

REPORT_COLUMNS = (
    ["report_date"]
    + ENRICHED_COLUMNS
    + ["sold_qty", "order_count", "missed_qty"]
    + ["description", "description_fr", "commitment_cost", "cogs", "committed_cogs", "attainment",
       "purchase_group", "excess_flag", "stocking_status", "block_status", "performance_rank"]
)


def enriched_commitments(src: Sources, as_of, p: Policy = DEFAULT_POLICY,
                         trailing: DataFrame | None = None) -> DataFrame:
    """In-scope commitments with every attribute the report shows, routed to a sale level."""
    if trailing is None:
        trailing = trailing_demand(src.order_lines, as_of, p)
    prepared = mask_account(prepared_commitments(src.commitments, as_of, p), p).select(
        *PREPARED_COLUMNS
    )
    df = enrich_people(prepared, src.employees)
    df = enrich_plant(df, src.plants)
    df = enrich_customer(df, customer_dimension(src.customer_accounts, p), p)
    df = supply_position(df, network_availability(src.stock_positions, p), trailing)
    df = plant_availability(df, src.stock_positions)
    df = enrich_seller(df, seller_dimension(src.seller_alignment, p))
    df = df.withColumns(
        {
            "sale_level": sale_level(F.col("reason_code"), F.col("account_group"), F.col("account"), p),
            "months_of_supply": months_of_supply_expr(
                F.col("network_available"), F.col("trailing_qty"), p
            ),
        }
    )
    return df.where(F.col("sale_level").isNotNull()).select(*ENRICHED_COLUMNS)


def commitment_report(src: Sources, as_of, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """The 62-column commitment report for ``as_of`` (a date, ISO text or date Column)."""
    trailing, rollup = report_sales(src.order_lines, as_of, p)
    enriched = enriched_commitments(src, as_of, p, trailing)
    # Windows come from the routing alone (scope, masked account, customer
    # group), a much smaller plan than the enriched rows, which are then
    # referenced once.
    routed = route_commitments(
        scope_commitments(parse_validity_dates(src.commitments), as_of, p),
        customer_dimension(src.customer_accounts, p), p,
    )
    windows = attribution_windows(routed.withColumn("match_key", match_key()))
    attributed = attribute(enriched, rollup, windows)
    latest = latest_snapshot(src.material_snapshots, p)
    kept = drop_early_discontinued(attributed, latest, p)
    df = enrich_item(kept, src.material_catalog)
    df = df.withColumns(value_columns(F.col("qty"), F.col("sold_qty"), F.col("price"), F.col("price_unit")))
    df = df.withColumn(
        "attainment", attainment_expr(F.col("sold_qty"), F.col("missed_qty"), F.col("expected_total"))
    )
    df = df.withColumns(
        {
            "report_date": as_date(as_of),
            "excess_flag": excess_flag_expr(F.col("months_of_supply"), p),
            "stocking_status": stocking_status_expr(
                F.col("chain_status"), F.col("category_code"), F.col("distribution_code")
            ),
            "block_status": block_status_expr(F.col("purchase_group"), p),
            "performance_rank": performance_rank_expr(
                F.col("months_active"), F.col("attainment"), F.col("sold_qty"), F.col("missed_qty"),
                F.col("start_date"), F.col("end_date"), p,
            ),
        }
    )
    return df.select(*REPORT_COLUMNS)
