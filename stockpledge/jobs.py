"""Runnable jobs: each takes a Spark session and the folder holding the source
tables (``<tables_dir>/<table>.parquet``) and returns the job's DataFrame.

Jobs that evaluate commitments take ``as_of``, the evaluation date. When it is
not given, the session setting ``stockpledge.as_of`` is used, and otherwise
``DEFAULT_AS_OF``, the close date of the current data release. The published
views (``publish_report_views``) instead evaluate at the date of each read.
"""

from __future__ import annotations

import hashlib
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .checkpoints import output_path
from .operators import (
    allocation, audit, commitments, daily_sales, dimensions, forecasting, history, overlaps, people, quality, references, restatements, risk, sales, scoring, sell_out,
    supply, unsold,
)
from .operators.attribution import attribute
from .plans import commitment_report as report_plan
from .plans import publish, rollups
from .policy import DEFAULT_POLICY, Policy
from .sources import SOURCE_SCHEMAS, Sources, ingest_source_tables, load_program_sources, load_sources
from .sources.tables import table_path
from .streaming.common import RunningTable

DEFAULT_AS_OF = _dt.date(2026, 12, 1)
AS_OF_SETTING = "stockpledge.as_of"


def resolve_as_of(spark: SparkSession, as_of=None) -> _dt.date:
    if as_of is None:
        as_of = spark.conf.get(AS_OF_SETTING, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    return as_of


def _ctx(spark: SparkSession, tables_dir: str, as_of) -> tuple[Sources, _dt.date]:
    return load_sources(spark, tables_dir), resolve_as_of(spark, as_of)


# ---------------------------------------------------------------- sources


def ingest_source_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read per source table, with every declared schema enforced."""
    return ingest_source_tables(load_sources(spark, tables_dir))


# ---------------------------------------------------------------- commitments


def parse_validity_dates_job(spark, tables_dir):
    """Start and end dates of every commitment read strictly from yyyyMMdd text, with the start year."""
    src = load_sources(spark, tables_dir)
    return commitments.parse_validity_dates(src.commitments).select(
        "commitment_id", "date_from", "date_to", "start_date", "end_date", "start_year"
    )


def scope_commitments_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Commitments the report judges: report reasons, domestic plants, recent start years, well-formed notes."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return commitments.scope_commitments(commitments.parse_validity_dates(src.commitments), as_of, p)


def _notes(src: Sources, p: Policy) -> DataFrame:
    rows = src.commitments.where(commitments.well_formed_note(p))
    return commitments.parse_forecast_notes(rows, p)


def parse_forecast_notes_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Forecast quantity, frequency and requestor split from every well-formed note."""
    src = load_sources(spark, tables_dir)
    return _notes(src, p).select(
        "commitment_id", "note", "forecast_qty", "forecast_frequency", "requestor_id"
    )


def monthly_forecast_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Each note's forecast turned into a monthly quantity through its frequency's horizon."""
    src = load_sources(spark, tables_dir)
    return commitments.monthly_forecast(_notes(src, p), p).select(
        "commitment_id", "forecast_qty", "forecast_frequency", "horizon_months", "monthly_forecast"
    )


def commitment_age_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Months each commitment has been active and has remaining at the evaluation date."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    dated = commitments.parse_validity_dates(src.commitments)
    return commitments.commitment_age(dated, as_of, p).select(
        "commitment_id", "status", "start_date", "end_date", "months_active", "months_remaining"
    )


def expected_sales_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Sales each commitment's forecast expects over its whole life and up to the evaluation date."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    rows = commitments.parse_validity_dates(_notes(src, p))
    rows = commitments.commitment_age(commitments.monthly_forecast(rows, p), as_of, p)
    return commitments.expected_sales(rows).select(
        "commitment_id", "monthly_forecast", "months_active", "expected_total", "expected_to_date"
    )


def mask_account_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Commitment accounts with plant-level reasons blanked."""
    src = load_sources(spark, tables_dir)
    return commitments.mask_account(src.commitments, p).select("commitment_id", "reason_code", "account")


def _scoped(src: Sources, as_of, p: Policy) -> DataFrame:
    return commitments.scope_commitments(commitments.parse_validity_dates(src.commitments), as_of, p)


def _routed(src: Sources, as_of, p: Policy) -> DataFrame:
    return commitments.route_commitments(
        _scoped(src, as_of, p), dimensions.customer_dimension(src.customer_accounts, p), p
    )


def route_commitments_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """In-scope commitments routed to the sales they are judged by: plant, account group or account."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return _routed(src, as_of, p)


def drop_early_discontinued_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """In-scope commitments left after removing unknown or early-discontinued materials."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    latest = dimensions.latest_snapshot(src.material_snapshots, p)
    return scoring.drop_early_discontinued(_scoped(src, as_of, p), latest, p).drop("price", "price_unit")


# ---------------------------------------------------------------- lookups and enrichment


def customer_dimension_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Customer lookup of the domestic customer org."""
    return dimensions.customer_dimension(load_sources(spark, tables_dir).customer_accounts, p)


def seller_dimension_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Distinct sellers aligned to accounts in account-management segments."""
    return dimensions.seller_dimension(load_sources(spark, tables_dir).seller_alignment, p)


def latest_snapshot_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Material attributes of the newest snapshot week for the domestic sales org, with unit price."""
    return dimensions.latest_snapshot(load_sources(spark, tables_dir).material_snapshots, p)


def unit_price_job(spark, tables_dir):
    """Price per single unit of every material snapshot row."""
    snaps = load_sources(spark, tables_dir).material_snapshots
    return dimensions.unit_price(snaps).select(
        "material", "snapshot_week", "sales_org", "price", "price_unit", "unit_price"
    )


def enrich_people_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Requestor, its management and analyst attached to in-scope commitments."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    rows = commitments.parse_forecast_notes(_scoped(src, as_of, p), p)
    return dimensions.enrich_people(rows, src.employees).select(
        "commitment_id", "requestor_id", "analyst_id", "requestor_name", "requestor_email",
        "requestor_manager_id", "requestor_manager_name", "requestor_senior_manager_id",
        "requestor_senior_manager_name", "analyst_name", "analyst_email",
    )


def enrich_plant_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Plant type and province attached to in-scope commitments."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return dimensions.enrich_plant(_scoped(src, as_of, p), src.plants).select(
        "commitment_id", "plant", "plant_type", "province"
    )


def enrich_customer_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Customer name and account group attached through the masked account."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    rows = commitments.mask_account(_scoped(src, as_of, p), p)
    cust = dimensions.customer_dimension(src.customer_accounts, p)
    return dimensions.enrich_customer(rows, cust, p).select(
        "commitment_id", "reason_code", "account", "account_name", "account_group", "account_group_name"
    )


def enrich_seller_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Aligned seller and manager attached through the masked account."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    rows = commitments.mask_account(_scoped(src, as_of, p), p)
    sellers = dimensions.seller_dimension(src.seller_alignment, p)
    return dimensions.enrich_seller(rows, sellers).select(
        "commitment_id", "account", *dimensions.SELLER_FIELDS
    )


def enrich_item_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Item descriptions, purchase group and stocking codes attached to in-scope commitments."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return dimensions.enrich_item(_scoped(src, as_of, p), src.material_catalog).select(
        "commitment_id", "material", *dimensions.ITEM_FIELDS
    )


# ---------------------------------------------------------------- supply and demand


def plant_availability_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Stock available to promise at each in-scope commitment's own plant."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return supply.plant_availability(_scoped(src, as_of, p), src.stock_positions).select(
        "commitment_id", "material", "plant", "plant_available"
    )


def network_availability_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Stock available to promise per material over domestic plants."""
    return supply.network_availability(load_sources(spark, tables_dir).stock_positions, p)


def trailing_demand_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY, daily_table: str | None = None):
    """Unrejected quantity and distinct orders per material over the trailing twelve months.

    ``daily_table``, the path of the daily sales table, saves reading the order lines.
    """
    src, as_of = _ctx(spark, tables_dir, as_of)
    if daily_table:
        return daily_sales.trailing_demand(daily_sales.stored_loads(spark, daily_table), as_of, p)
    return supply.trailing_demand(src.order_lines, as_of, p)


def supply_position_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Network stock and trailing demand of each in-scope commitment's material."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    rows = supply.supply_position(
        _scoped(src, as_of, p),
        supply.network_availability(src.stock_positions, p),
        supply.trailing_demand(src.order_lines, as_of, p),
    )
    return rows.select("commitment_id", "material", "network_available", "trailing_qty", "trailing_orders")


def months_of_supply_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Months the network stock of each material lasts at its trailing demand."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return supply.months_of_supply(src.stock_positions, src.order_lines, as_of, p)


def excess_flag_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Materials flagged excess (stock and no trailing demand) or healthy."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return supply.excess_flag(src.stock_positions, src.order_lines, as_of, p)


def material_supply_position_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Per material: stock, trailing demand, months of supply and excess flag."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return supply.material_supply_position(src.stock_positions, src.order_lines, as_of, p)


def excess_stock_value_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Value of network stock of excess materials at the newest unit price."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    position = supply.material_supply_position(src.stock_positions, src.order_lines, as_of, p)
    return supply.excess_stock_value(position, dimensions.latest_snapshot(src.material_snapshots, p))


# ---------------------------------------------------------------- sales


def eligible_sales_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Order lines that count as sales."""
    return sales.eligible_sales(load_sources(spark, tables_dir).order_lines, p)


def order_rollup_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Sales quantities rolled up per material, plant, group, account, date, order and reject reason."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return sales.order_rollup(src.order_lines, as_of, p)


ATTRIBUTED_COLUMNS = commitments.COMMITMENT_COLUMNS + [
    "start_date", "end_date", "start_year", "account_group", "sale_level",
    "sold_qty", "order_count", "missed_qty",
]


def _attributed(src: Sources, as_of, p: Policy, level: str | None = None) -> DataFrame:
    routed = _routed(src, as_of, p)
    if level is not None:
        routed = routed.where(F.col("sale_level") == level)
    levels = None if level is None else [level]
    rollup = sales.order_rollup(src.order_lines, as_of, p)
    return attribute(routed, rollup, levels=levels).select(*ATTRIBUTED_COLUMNS)


def attribute_sales_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY, daily_table: str | None = None):
    """Sold, missed and order counts attributed to every routed commitment by its sale level.

    ``daily_table``, the path of the daily sales table, saves reading the order lines.
    """
    src, as_of = _ctx(spark, tables_dir, as_of)
    if daily_table:
        rollup = daily_sales.order_rollup(daily_sales.stored_loads(spark, daily_table), as_of, p)
        return attribute(_routed(src, as_of, p), rollup).select(*ATTRIBUTED_COLUMNS)
    return _attributed(src, as_of, p)


def _own_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Where a table that is kept between runs lies by default: one for each source folder."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return output_path(spark, f"{name}/{source}")


def refresh_daily_sales_job(spark, tables_dir, path: str | None = None, p: Policy = DEFAULT_POLICY):
    """Add new loads of order lines to the table of sales per day and key at ``path``, and return it merged over loads."""
    path = path or _own_path(spark, "daily_sales", tables_dir)
    return daily_sales.merged_days(daily_sales.refresh_daily_sales(load_sources(spark, tables_dir).order_lines, path, p))


def _current_routed(src: Sources, as_of, p: Policy) -> DataFrame:
    """The newest version of each commitment, if in scope, routed to its sales."""
    current = history.merge_commitment_versions(None, src.commitments)
    scoped = commitments.scope_commitments(commitments.parse_validity_dates(current), as_of, p)
    return commitments.route_commitments(scoped, dimensions.customer_dimension(src.customer_accounts, p), p)


def allocate_sales_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Each sale shared among all commitments that claim it, so that their totals add up to real sales."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return allocation.allocate_sales(_current_routed(src, as_of, p), sales.order_rollup(src.order_lines, as_of, p))


def commitment_sell_out_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """The day on which sales used up each commitment's quantity, and the demand missed after it."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return sell_out.commitment_sell_out(_current_routed(src, as_of, p), sales.order_rollup(src.order_lines, as_of, p))


def unsold_value_by_manager_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Value of stock left unsold by ended commitments, per requestor and everyone above."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    routed = _current_routed(src, as_of, p)
    allocated = allocation.allocate_sales(routed, sales.order_rollup(src.order_lines, as_of, p))
    latest = dimensions.latest_snapshot(src.material_snapshots, p)
    return unsold.unsold_value_by_manager(unsold.unsold_commitments(routed, allocated, latest, as_of, p), src.employees)


def rank_restatements_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Performance ranks at this year's past month ends that late order lines or later commitment versions have overturned."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    month_ends = [_dt.date(as_of.year, month, 1) - _dt.timedelta(days=1) for month in range(2, as_of.month + 1)]
    customers = dimensions.customer_dimension(src.customer_accounts, p)
    return restatements.rank_restatements(src.commitments, src.order_lines, customers, month_ends, p)


def attribute_program_sales_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Sales attributed to the national stocking program's commitments, most of which share one material and key."""
    return _attributed(load_program_sources(spark, tables_dir), resolve_as_of(spark, as_of), p)


def attribute_by_plant_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Attributed sales of plant-level commitments."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return _attributed(src, as_of, p, commitments.MAT_PLANT)


def attribute_by_group_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Attributed sales of account-group commitments."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return _attributed(src, as_of, p, commitments.TRACK_CODE)


def attribute_by_account_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Attributed sales of sold-to account commitments."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return _attributed(src, as_of, p, commitments.SOLD_TO)


def _with_note_measures(df: DataFrame, as_of, p: Policy) -> DataFrame:
    rows = commitments.monthly_forecast(commitments.parse_forecast_notes(df, p), p)
    return commitments.expected_sales(commitments.commitment_age(rows, as_of, p))


def value_commitments_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Committed stock, cost of goods sold and covered cost of each attributed commitment."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    latest = dimensions.latest_snapshot(src.material_snapshots, p)
    return scoring.value_commitments(_attributed(src, as_of, p), latest).select(
        "commitment_id", "material", "qty", "sold_qty", "commitment_cost", "cogs", "committed_cogs"
    )


def attainment_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Share of each attributed commitment's whole-life forecast sold or missed."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    rows = _with_note_measures(_attributed(src, as_of, p), as_of, p)
    return rows.select(
        "commitment_id", "sold_qty", "missed_qty", "expected_total",
        scoring.attainment_expr(F.col("sold_qty"), F.col("missed_qty"), F.col("expected_total"))
        .alias("attainment"),
    )


def performance_rank_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Performance rank of each attributed commitment against its pro-rata bar."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    rows = _with_note_measures(_attributed(src, as_of, p), as_of, p).withColumn(
        "attainment",
        scoring.attainment_expr(F.col("sold_qty"), F.col("missed_qty"), F.col("expected_total")),
    )
    rank = scoring.performance_rank_expr(
        F.col("months_active"), F.col("attainment"), F.col("sold_qty"), F.col("missed_qty"),
        F.col("start_date"), F.col("end_date"), p,
    )
    return rows.select(
        "commitment_id", "months_active", "attainment", "sold_qty", "missed_qty",
        rank.alias("performance_rank"),
    )


def stocking_status_job(spark, tables_dir):
    """Stocking status label of every catalog item."""
    return scoring.stocking_status(load_sources(spark, tables_dir).material_catalog)


def block_status_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Catalog items blocked for sale by purchase group."""
    return scoring.block_status(load_sources(spark, tables_dir).material_catalog, p)


# ---------------------------------------------------------------- reports


def commitment_report_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """The 62-column commitment report at the evaluation date."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return report_plan.commitment_report(src, as_of, p)


def _exception_report(src: Sources, as_of, p: Policy) -> DataFrame:
    latest = dimensions.latest_snapshot(src.material_snapshots, p)
    return audit.exception_report(src.commitments, src.customer_master, latest, as_of, p)


def exception_report_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Commitments that cannot be judged fairly, one row per error."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return _exception_report(src, as_of, p)


def audit_missing_account_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Account-level commitments without an account."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return audit.audit_missing_account(src.commitments, as_of, p)


def audit_invalid_account_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Account-level commitments whose account is unknown or nameless in the customer master."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return audit.audit_invalid_account(src.commitments, src.customer_master, as_of, p)


def audit_early_discontinued_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Commitments whose material was discontinued within 28 days of their start."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    latest = dimensions.latest_snapshot(src.material_snapshots, p)
    return audit.audit_early_discontinued(src.commitments, latest, as_of, p)


# ---------------------------------------------------------------- report roll-ups


def _report(src: Sources, as_of, p: Policy) -> DataFrame:
    return report_plan.commitment_report(src, as_of, p)


def report_rollup_by_analyst_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Commitment report rolled up by analyst and performance rank."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return rollups.report_rollup_by_analyst(_report(src, as_of, p))


def seller_scorecard_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Per seller: account-level commitments, their value and how many sell poorly."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return rollups.seller_scorecard(_report(src, as_of, p))


def requestor_scorecard_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Per requestor: commitments, forecast to date, sold and missed, and whether they left."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return rollups.requestor_scorecard(_report(src, as_of, p))


def plant_commitment_summary_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Committed stock value and covered cost per province and plant."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return rollups.plant_commitment_summary(_report(src, as_of, p))


def commitment_exposure_by_group_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Committed, covered and uncovered value per national account group."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return rollups.commitment_exposure_by_group(_report(src, as_of, p))


def rank_trend_by_month_job(spark, tables_dir, first=None, last=None, p: Policy = DEFAULT_POLICY):
    """Report re-run at each month end from ``first`` to ``last`` (default: January to November of the as-of year)."""
    src = load_sources(spark, tables_dir)
    as_of = resolve_as_of(spark)
    first = first or _dt.date(as_of.year if as_of.month > 1 else as_of.year - 1, 1, 31)
    last = last or (as_of.replace(day=1) - _dt.timedelta(days=1))
    return rollups.rank_trend_by_month(src, rollups.month_ends(first, last), p)


# ---------------------------------------------------------------- sales history


def monthly_material_sales_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Unrejected sales per material and month over all history."""
    return sales.monthly_material_sales(load_sources(spark, tables_dir).order_lines, p)


def rolling_trailing_demand_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Per material and month with sales, the quantity of that month and the eleven before."""
    src = load_sources(spark, tables_dir)
    return sales.rolling_trailing_demand(sales.monthly_material_sales(src.order_lines, p))


def missed_sales_by_reason_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Missed quantity and orders per material and reject reason."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return sales.missed_sales_by_reason(sales.order_rollup(src.order_lines, as_of, p))


def top_missed_materials_job(spark, tables_dir, as_of=None, top: int = 20, p: Policy = DEFAULT_POLICY):
    """The materials with the most missed quantity, ties kept."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    missed = sales.missed_sales_by_reason(sales.order_rollup(src.order_lines, as_of, p))
    return sales.top_missed_materials(missed, top)


def approx_distinct_orders_by_material_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Estimated distinct orders per material for dashboards."""
    return sales.approx_distinct_orders_by_material(load_sources(spark, tables_dir).order_lines, p)


def approx_order_qty_quantiles_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Approximate median and 90th percentile of line quantity per material."""
    return sales.approx_order_qty_quantiles(load_sources(spark, tables_dir).order_lines, p)


def heavy_hitter_accounts_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Accounts placing at least one percent of unrejected sales lines."""
    return sales.heavy_hitter_accounts(load_sources(spark, tables_dir).order_lines, p)


def overlapping_commitments_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Pairs of commitments on the same material and key whose date ranges overlap."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return overlaps.overlapping_commitments(_routed(src, as_of, p))


def forecast_vs_actual_by_month_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Monthly forecast against sold and missed quantities for every month of each commitment."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return forecast_vs_actual(_routed(src, as_of, p), sales.order_rollup(src.order_lines, as_of, p), p)


def forecast_vs_actual(routed: DataFrame, rollup: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly forecast against sold and missed quantities for each calendar month of each
    attributed commitment's range (identical rows collapsed, quantities multiplied by their count)."""
    from .operators.attribution import WINDOW_KEY, attribution_windows, each_month, match_key, monthly_window_measures

    cols = ATTRIBUTED_COLUMNS[:-3]
    collapsed = routed.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    collapsed = collapsed.withColumn("match_key", match_key())
    keyed = collapsed.where(F.col("start_date") <= F.col("end_date"))
    measures = monthly_window_measures(attribution_windows(keyed), rollup)
    # The note is read once per commitment row, before the rows fan out to months.
    keyed = commitments.monthly_forecast(commitments.parse_forecast_notes(keyed, p), p)
    # So are quantities multiplied, for the months that have any.
    times = lambda m, c: (F.col("_k").cast("decimal(20,0)") * m[c]).cast("decimal(38,3)").alias(c)
    each = F.transform("by_month", lambda m: F.struct(m["month"].alias("month"), times(m, "w_sold"), times(m, "w_missed")))
    rows = keyed.join(measures, WINDOW_KEY, "inner").select(*cols, "monthly_forecast", each.alias("by_month"))
    return each_month(rows).select(
        *cols, "month", "monthly_forecast", F.col("w_sold").alias("sold_qty"), F.col("w_missed").alias("missed_qty"))


# ---------------------------------------------------------------- snapshots and versions


def material_status_history_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Periods of unchanged sales status per material from the weekly snapshots."""
    return history.material_status_history(load_sources(spark, tables_dir).material_snapshots, p)


def price_change_history_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Week-to-week unit price changes per material."""
    return history.price_change_history(load_sources(spark, tables_dir).material_snapshots, p)


def snapshot_coverage_gaps_job(spark, tables_dir):
    """Materials present in the previous snapshot week but missing from the newest."""
    return history.snapshot_coverage_gaps(load_sources(spark, tables_dir).material_snapshots)


def commitment_version_changes_job(spark, tables_dir):
    """What changed between consecutive recorded versions of each commitment."""
    return history.commitment_version_changes(load_sources(spark, tables_dir).commitments)


def committed_value_by_week_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Per snapshot week and plant: stock committed as recorded then, valued at that week's prices."""
    src = load_sources(spark, tables_dir)
    return history.committed_value_by_week(src.commitments, src.material_snapshots, p)


def stock_transfer_plan_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Transfers of surplus stock to plants whose active commitments lack it."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    current = history.merge_commitment_versions(None, src.commitments)
    scoped = commitments.scope_commitments(commitments.parse_validity_dates(current), as_of, p)
    return supply.stock_transfers(scoped.where(F.col("status") == p.active_status), src.stock_positions, p)


def merge_commitment_versions_job(spark, tables_dir, path: str | None = None):
    """Fold every commitments row into the current-state table at ``path`` and return the table.

    By default, each source folder has a table of its own.
    """
    src = load_sources(spark, tables_dir)
    path = path or _own_path(spark, "commitment_current", tables_dir)
    return upsert_commitment_versions(spark, path, src.commitments)


def upsert_commitment_versions(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the current-state table at ``path``.

    Only the commitments that ``batch`` changes are written, as a partition of
    their own, so a stopped run leaves the table as it was. Only a missing path
    counts as a new table; any other failure to read stops the job.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOURCE_SCHEMAS["commitments"])
    table = RunningTable(path, columns, lambda rows: history.merge_commitment_versions(None, rows))
    current = table.read(spark)
    table.add(history.merge_commitment_versions(current, batch).subtract(current), table.batches(spark))
    return table.read(spark)


# ---------------------------------------------------------------- data quality


def duplicate_order_lines_job(spark, tables_dir):
    """Order lines loaded more than once as exact copies."""
    return quality.duplicate_order_lines(load_sources(spark, tables_dir).order_lines)


def late_order_lines_job(spark, tables_dir, max_lag_days: int = 7):
    """Order lines loaded more than ``max_lag_days`` after their order date."""
    return quality.late_order_lines(load_sources(spark, tables_dir).order_lines, max_lag_days)


def orphan_references_job(spark, tables_dir):
    """Reference values (material, plant, account, analyst) that match no row of their lookup."""
    src = load_sources(spark, tables_dir)
    c, o = src.commitments, src.order_lines
    cat, pl, cm, emp = src.material_catalog, src.plants, src.customer_master, src.employees
    return quality.orphan_references(
        [
            ("commitments", c, "material", cat, "material"),
            ("order_lines", o, "material", cat, "material"),
            ("commitments", c, "plant", pl, "plant"),
            ("order_lines", o, "plant", pl, "plant"),
            ("commitments", c, "account", cm, "account"),
            ("order_lines", o, "account", cm, "account"),
            ("commitments", c, "analyst_id", emp, "user_id"),
        ]
    )


def repair_references_job(spark, tables_dir, out_dir: str | None = None, p: Policy = DEFAULT_POLICY):
    """Write ``commitments`` and ``order_lines`` with repaired references to ``out_dir``; return every failing value and its repair.

    The repairs are stored beside them as ``reference_repairs``. The source
    tables stay as they are.
    """
    src = load_sources(spark, tables_dir)
    out_dir = out_dir or _own_path(spark, "repaired", tables_dir)
    report = table_path(out_dir, "reference_repairs")
    references.reference_repairs(src, p).write.mode("overwrite").parquet(report)
    repairs = spark.read.parquet(report)
    for table in ("commitments", "order_lines"):
        references.repaired(getattr(src, table), table, repairs, p).write.mode("overwrite").parquet(table_path(out_dir, table))
    return repairs


def quarantine_malformed_commitments_job(spark, tables_dir, out_dir: str | None = None,
                                         p: Policy = DEFAULT_POLICY):
    """Write the clean and quarantined commitments and return the quarantine table."""
    from .checkpoints import cut_lineage

    src = load_sources(spark, tables_dir)
    out_dir = out_dir or output_path(spark, "commitment_intake")
    tagged = cut_lineage(quality.commitment_issues(src.commitments, p))
    tagged.where(F.col("issue").isNull()).drop("issue").write.mode("overwrite").parquet(out_dir + "/clean")
    tagged.where(F.col("issue").isNotNull()).write.mode("overwrite").parquet(out_dir + "/quarantine")
    return spark.read.parquet(out_dir + "/quarantine")


# ---------------------------------------------------------------- organisation


def management_chain_job(spark, tables_dir):
    """Top of each employee's management chain and the steps to it."""
    return people.management_chain(load_sources(spark, tables_dir).employees)


def account_seller_conflicts_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Accounts aligned to more than one seller."""
    return people.account_seller_conflicts(load_sources(spark, tables_dir).seller_alignment, p)


# ---------------------------------------------------------------- publishing


def publish_report_views_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Register both report views (evaluated on each read) and summarise them at ``as_of``."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    publish.publish_report_views(src, p)
    return publish.report_view_summary(src, as_of, p)


def write_commitment_report_job(spark, tables_dir, as_of=None, path: str | None = None,
                                p: Policy = DEFAULT_POLICY):
    """Materialise the report for one date into a date-partitioned table; returns the partition's counts."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return publish.write_commitment_report(src, path or output_path(spark, "commitment_report"), as_of, p)


def write_exception_report_job(spark, tables_dir, as_of=None, path: str | None = None,
                               p: Policy = DEFAULT_POLICY):
    """Materialise the exception report for one date; returns the partition's counts per error."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return publish.write_exception_report(src, path or output_path(spark, "exception_report"), as_of, p)


# ---------------------------------------------------------------- learned views


def demand_forecast_job(spark, tables_dir, as_of=None, horizon: int = 3, p: Policy = DEFAULT_POLICY):
    """Monthly unrejected demand per material forecast for the ``horizon`` months from ``as_of``."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return forecasting.demand_forecast(sales.monthly_material_sales(src.order_lines, p), as_of, horizon=horizon)


def order_qty_anomalies_job(spark, tables_dir, p: Policy = DEFAULT_POLICY):
    """Order lines whose quantity is unusual for their material and account."""
    return forecasting.order_qty_anomalies(load_sources(spark, tables_dir).order_lines, p)


def zero_sales_risk_job(spark, tables_dir, as_of=None, p: Policy = DEFAULT_POLICY):
    """Active commitments of the report scored by their learned chance of ending with zero sales."""
    src, as_of = _ctx(spark, tables_dir, as_of)
    return risk.zero_sales_risk(_report(src, as_of, p), sales.monthly_material_sales(src.order_lines, p), as_of)
