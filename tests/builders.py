"""Small typed tables for tests, in the declared source schemas.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stockpledge.sources import SOURCE_SCHEMAS, Sources

D = dt.date


def q(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[table]
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    tuples = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal":
                v = q(v)
            vals.append(v)
        tuples.append(tuple(vals))
    return spark.createDataFrame(tuples, schema)


def sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    """A ``Sources`` whose tables are the given rows (absent tables are empty)."""
    src = Sources(spark, "in-memory")
    for name in SOURCE_SCHEMAS:
        src._cache[name] = frame(spark, name, tables.get(name, []))
    return src


def commitment(**kw) -> dict:
    row = {
        "commitment_id": "k", "status": "Active", "material": "M1", "plant": "A001", "qty": 50,
        "reason_code": 90003, "reason_text": "test", "date_from": "20240101", "date_to": "20250101",
        "analyst_id": "QA1", "account": "C1", "note": "r_120_12_U1",
        "changed_at": dt.datetime(2024, 1, 1, 12, 0, 0),
    }
    row.update(kw)
    return row


def order_line(**kw) -> dict:
    row = {
        "order_id": "o", "material": "M1", "plant": "A001", "account": "C1", "account_group": "G1",
        "order_date": D(2024, 1, 1), "fiscal_year": 2024, "qty": 1, "reject_reason": None,
        "doc_type": "ZOR", "sales_org": "2900", "ship_cond": "WC",
        "loaded_at": dt.datetime(2024, 1, 2, 0, 0, 0),
    }
    row.update(kw)
    return row
