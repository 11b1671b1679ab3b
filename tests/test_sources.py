"""Reading source tables with their declared schemas."""

import datetime as dt
from decimal import Decimal

import pytest

from stockpledge import jobs
from stockpledge.sources import SOURCE_SCHEMAS, SchemaMismatch, conform, read_table

from .conftest import data_dir


def test_ingest_counts_every_row(spark):
    tables = data_dir("odd")
    got = {r.table_name: r.row_count for r in jobs.ingest_source_tables_job(spark, tables).collect()}
    assert set(got) == set(SOURCE_SCHEMAS)
    for name, n in got.items():
        assert n == spark.read.parquet(f"{tables}/{name}.parquet").count()


def test_names_match_case_insensitively_and_widen(spark):
    # Made-up plant rows stored with upper-case names.
    df = spark.createDataFrame([("A001", "DC", "ON")], "PLANT string, Plant_Type string, PROVINCE string")
    out = conform(df, SOURCE_SCHEMAS["plants"], "plants")
    assert out.columns == ["plant", "plant_type", "province"]
    stock = spark.createDataFrame(
        [("M", "A1", Decimal("1.5"), Decimal("0"), Decimal("0"))],
        "material string, plant string, on_hand decimal(10,1), open_orders decimal(10,1), "
        "open_deliveries decimal(10,1)",
    )
    assert str(conform(stock, SOURCE_SCHEMAS["stock_positions"]).schema["on_hand"].dataType) == "DecimalType(18,3)"


def test_missing_or_mistyped_column_fails(spark):
    missing = spark.createDataFrame([("A001", "DC")], "plant string, plant_type string")
    with pytest.raises(SchemaMismatch, match="province"):
        conform(missing, SOURCE_SCHEMAS["plants"], "plants")
    mistyped = spark.createDataFrame(
        [("M", dt.date(2024, 1, 1))], "material string, snapshot_week date"
    ).selectExpr("material", "cast(snapshot_week as string) as snapshot_week", "'2900' as sales_org",
                 "cast(1 as decimal(18,2)) as price", "1 as price_unit", "'AC' as sales_status",
                 "current_date() as status_from")
    with pytest.raises(SchemaMismatch, match="snapshot_week"):
        conform(mistyped, SOURCE_SCHEMAS["material_snapshots"], "material_snapshots")


def test_text_is_read_as_is(spark):
    c = read_table(spark, data_dir("odd"), "commitments")
    raw = spark.read.parquet(f"{data_dir('odd')}/commitments.parquet")
    assert sorted(r.date_from or "" for r in c.select("date_from").collect()) == sorted(
        r.date_from or "" for r in raw.select("date_from").collect())
