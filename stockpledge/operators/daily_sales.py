"""A table of sales per day and key, kept up to date load by load.

Order lines arrive in loads, a load being all lines of one UTC day of
``loaded_at``. The table holds the lines of each load summed per key and order
day. A refresh reads only the lines of loads that the table lacks, and adds them
as one partition, which Spark moves into place whole. So a stopped refresh adds
nothing, and can be repeated. Partitions are never rewritten: late lines change
old days by adding rows for them, and readers sum over loads, which is an
aggregation that they do anyway.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..policy import DEFAULT_POLICY, Policy
from .commitments import as_date
from .sales import ROLLUP_KEYS, as_of_year, eligible_sales

LOAD = "load_day"
RUN = "run"
DAILY_KEYS = ["material", "plant", "account_group", "account", "order_date", "fiscal_year", "reject_reason"]
STORED = (
    "material string, plant string, account_group string, account string, order_date date, fiscal_year int, "
    f"reject_reason string, qty decimal(38,3), lines bigint, order_ids array<string>, {LOAD} date, {RUN} int"
)
#: Ranges of held loads that a scan can skip at once.
RANGES = 32
EPOCH = dt.date(1970, 1, 1)


def _daily(lines: DataFrame, *by: str) -> DataFrame:
    return lines.groupBy(*by, *DAILY_KEYS).agg(
        F.sum("qty").cast("decimal(38,3)").alias("qty"), F.count(F.lit(1)).alias("lines"), F.collect_set("order_id").alias("order_ids")
    )


def stored_loads(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, one row per load, day and key; ``None`` if there is none yet."""
    try:
        return spark.read.schema(STORED).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_day() -> Column:
    """The UTC day of ``loaded_at``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))


def outside(days: list[dt.date]) -> Column:
    """Whether ``loaded_at`` lies on none of ``days`` (UTC).

    The longest stretches of days are also ruled out as ranges of time, so that
    Parquet skips the parts of the order lines that hold only these.
    """
    stretches: list[list[dt.date]] = []
    for day in sorted(days):
        if stretches and stretches[-1][-1] == day - dt.timedelta(days=1):
            stretches[-1].append(day)
        else:
            stretches.append([day])
    moment = lambda day: F.timestamp_seconds(F.lit((day - EPOCH).days * 86400))
    condition = F.col("loaded_at").isNotNull()
    for stretch in sorted(stretches, key=len, reverse=True)[:RANGES]:
        condition &= (F.col("loaded_at") < moment(stretch[0])) | (F.col("loaded_at") >= moment(stretch[-1] + dt.timedelta(days=1)))
    return condition & ~load_day().isin(days) if days else condition


def refresh_daily_sales(order_lines: DataFrame, path: str, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the loads that the table at ``path`` lacks, and return the table.

    Run it when a day's load is complete. Lines without a load time belong to no
    load. Loads without eligible lines leave no rows and are read again.
    """
    spark = order_lines.sparkSession
    table = stored_loads(spark, path)
    held = [] if table is None else [row[LOAD] for row in table.select(LOAD).distinct().collect()]
    new = _daily(eligible_sales(order_lines, p).where(outside(held)).withColumn(LOAD, load_day()), LOAD)
    # Every run that adds something raises the number of loads, so no two such runs share a partition.
    new.withColumn(RUN, F.lit(len(held))).hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(path)
    return spark.read.schema(STORED).parquet(path)


def merged_days(table: DataFrame) -> DataFrame:
    """One row per key and order day over all loads; ``order_ids`` has each order once, in code-point order."""
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("order_ids"))))
    return table.groupBy(*DAILY_KEYS).agg(
        F.sum("qty").cast("decimal(38,3)").alias("qty"), F.sum("lines").alias("lines"), ids.alias("order_ids")
    )


def trailing_demand(table: DataFrame, as_of, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Trailing demand per material, as from the order lines."""
    since = F.add_months(as_date(as_of), -p.trailing_months)
    days = table.where(F.col("reject_reason").isNull() & (F.col("order_date") >= since))
    return _orders(days).groupBy("material").agg(
        F.sum("qty").cast("decimal(38,3)").alias("trailing_qty"), F.count_distinct("order_id").alias("trailing_orders")
    )


def order_rollup(table: DataFrame, as_of, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows that attribution takes for rolled-up order lines.

    The quantity of a key and day stands with one of its orders, which leaves
    quantities and distinct orders of any range of days as they are.
    """
    days = table.where(
        (F.col("fiscal_year") >= as_of_year(as_of) - p.lookback_years)
        & (F.col("reject_reason").isNull() | F.col("reject_reason").isin(list(p.missed_reasons)))
    )
    return _orders(days).select(*ROLLUP_KEYS, "qty")


def _orders(days: DataFrame) -> DataFrame:
    """A row for each order of a day, the first with the day's quantity."""
    rows = days.select("*", F.posexplode_outer("order_ids").alias("_nth", "order_id"))
    return rows.withColumn("qty", F.when(F.coalesce("_nth", F.lit(0)) == 0, F.col("qty")))
