"""Reading the source tables with their declared schemas.

A table is a Parquet dataset at ``<tables_dir>/<name>.parquet`` (a file or a
directory of files, possibly partitioned). Reading only touches file footers;
the returned DataFrame is lazy, so Catalyst still prunes columns and pushes
filters down to the scan of whatever the query uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, ShortType, StructType

from .schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with an incompatible type."""


def _widens(actual: DataType, declared: DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(actual, DecimalType) and isinstance(declared, DecimalType):
        int_ok = (actual.precision - actual.scale) <= (declared.precision - declared.scale)
        return int_ok and actual.scale <= declared.scale
    if isinstance(declared, (IntegerType, LongType)) and isinstance(actual, (ShortType, IntegerType)):
        return True
    return False


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select, rename and cast ``df``'s columns to ``schema``.

    Names compare case-insensitively. A missing column or a type that is not
    the declared one (or a lossless widening of it) raises ``SchemaMismatch``.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for want in schema.fields:
        have = by_lower.get(want.name.lower())
        if have is None:
            raise SchemaMismatch(f"{table}: missing column {want.name!r}")
        if not _widens(have.dataType, want.dataType):
            raise SchemaMismatch(
                f"{table}.{want.name}: stored as {have.dataType.simpleString()}, "
                f"declared {want.dataType.simpleString()}"
            )
        cols.append(F.col(f"`{have.name}`").cast(want.dataType).alias(want.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table and conform it to its declared schema."""
    raw = spark.read.parquet(table_path(tables_dir, name))
    return conform(raw, SOURCE_SCHEMAS[name], name)


@dataclass
class Sources:
    """The ten inputs of the reports, each read on first use."""

    spark: SparkSession
    tables_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    @cached_property
    def commitments(self) -> DataFrame:
        return self.table("commitments")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def stock_positions(self) -> DataFrame:
        return self.table("stock_positions")

    @cached_property
    def material_snapshots(self) -> DataFrame:
        return self.table("material_snapshots")

    @cached_property
    def material_catalog(self) -> DataFrame:
        return self.table("material_catalog")

    @cached_property
    def customer_accounts(self) -> DataFrame:
        return self.table("customer_accounts")

    @cached_property
    def customer_master(self) -> DataFrame:
        return self.table("customer_master")

    @cached_property
    def seller_alignment(self) -> DataFrame:
        return self.table("seller_alignment")

    @cached_property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @cached_property
    def plants(self) -> DataFrame:
        return self.table("plants")


def load_sources(spark: SparkSession, tables_dir: str) -> Sources:
    return Sources(spark, tables_dir)


def load_program_sources(spark: SparkSession, tables_dir: str) -> Sources:
    """The sources of the national stocking program, which keeps commitments and order lines in tables of its own."""
    sources = load_sources(spark, tables_dir)
    for name in ("commitments", "order_lines"):
        own = f"program_{name}"
        sources._cache[name] = conform(spark.read.parquet(table_path(tables_dir, own)), SOURCE_SCHEMAS[name], own)
    return sources


def ingest_source_tables(sources: Sources) -> DataFrame:
    """Rows read per source table, every declared schema applied.

    Each table is conformed (a bad schema fails here) and counted; the counts
    are one aggregate per table, unioned into one small result.
    """
    parts = [
        sources.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in SOURCE_SCHEMAS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
