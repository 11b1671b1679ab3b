"""Stock and demand: availability to promise, trailing demand, months of supply.

Per-material aggregates are computed before they are joined to commitments,
so the large order-line table is reduced map-side (partial aggregation) and
only one row per material crosses the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rounded_product, rounded_ratio
from ..policy import DEFAULT_POLICY, Policy
from .commitments import as_date
from .sales import eligible_sales

Q38 = "decimal(38,3)"


def _available(on_hand: Column, orders: Column, deliveries: Column) -> Column:
    """on hand minus open orders and deliveries, floored at 0; NULL if any term is NULL."""
    net = on_hand - orders - deliveries
    return F.when(net < 0, F.lit(0)).otherwise(net)


def network_availability(stock: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per material, availability summed over domestic plants, each row floored at 0."""
    avail = _available(F.col("on_hand"), F.col("open_orders"), F.col("open_deliveries"))
    return (
        stock.where(F.col("plant").startswith(p.plant_prefix))
        .groupBy("material")
        .agg(F.coalesce(F.sum(avail), F.lit(0)).cast(Q38).alias("network_available"))
    )


def plant_availability(df: DataFrame, stock: DataFrame) -> DataFrame:
    """Attach ``plant_available`` at the row's own material and plant (0 if negative, NULL or absent).

    Repeated stock rows multiply rows, as a plain left join does.
    """
    st = stock.select(
        F.col("material").alias("_st_material"), F.col("plant").alias("_st_plant"),
        "on_hand", "open_orders", "open_deliveries",
    )
    out = df.join(
        st, (df["material"] == st["_st_material"]) & (df["plant"] == st["_st_plant"]), "left"
    )
    avail = _available(F.col("on_hand"), F.col("open_orders"), F.col("open_deliveries"))
    return out.withColumn("plant_available", F.coalesce(avail, F.lit(0)).cast(Q38)).drop(
        "_st_material", "_st_plant", "on_hand", "open_orders", "open_deliveries"
    )


def trailing_demand(order_lines: DataFrame, as_of, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per material, unrejected quantity and distinct orders dated on or after ``as_of`` minus 12 months.

    There is no upper date limit: future-dated lines count.
    """
    since = F.add_months(as_date(as_of), -p.trailing_months)
    lines = eligible_sales(order_lines, p).where(
        F.col("reject_reason").isNull() & (F.col("order_date") >= since)
    )
    return lines.groupBy("material").agg(
        F.sum("qty").cast(Q38).alias("trailing_qty"),
        F.count_distinct("order_id").alias("trailing_orders"),
    )


def months_of_supply_expr(network: Column, demand: Column, p: Policy = DEFAULT_POLICY) -> Column:
    """Sentinel when there is stock and no demand; else 12 * stock / demand to 1 place, 0 if no demand."""
    return (
        F.when((network > 0) & (demand == 0), F.lit(p.no_demand_sentinel))
        .when(demand == 0, F.lit(0))
        .otherwise(rounded_ratio(network * F.lit(12), demand, places=1))
        .cast("decimal(38,1)")
    )


def excess_flag_expr(months_of_supply: Column, p: Policy = DEFAULT_POLICY) -> Column:
    return F.when(months_of_supply == p.no_demand_sentinel, F.lit("EXCESS")).otherwise(F.lit("HEALTHY"))


def material_supply_position(stock: DataFrame, order_lines: DataFrame, as_of,
                             p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per material with stock or trailing demand: both, months of supply and the excess flag."""
    net = network_availability(stock, p)
    dem = trailing_demand(order_lines, as_of, p)
    both = net.join(dem, "material", "full")
    n = F.coalesce(F.col("network_available"), F.lit(0)).cast(Q38)
    d = F.coalesce(F.col("trailing_qty"), F.lit(0)).cast(Q38)
    out = both.select(
        "material",
        n.alias("network_available"),
        d.alias("trailing_qty"),
        F.coalesce(F.col("trailing_orders"), F.lit(0)).cast("bigint").alias("trailing_orders"),
    )
    mos = months_of_supply_expr(F.col("network_available"), F.col("trailing_qty"), p)
    out = out.withColumn("months_of_supply", mos)
    return out.withColumn("excess_flag", excess_flag_expr(F.col("months_of_supply"), p))


def months_of_supply(stock: DataFrame, order_lines: DataFrame, as_of,
                     p: Policy = DEFAULT_POLICY) -> DataFrame:
    return material_supply_position(stock, order_lines, as_of, p).select(
        "material", "network_available", "trailing_qty", "months_of_supply"
    )


def excess_flag(stock: DataFrame, order_lines: DataFrame, as_of,
                p: Policy = DEFAULT_POLICY) -> DataFrame:
    return material_supply_position(stock, order_lines, as_of, p).select(
        "material", "months_of_supply", "excess_flag"
    )


def excess_stock_value(position: DataFrame, latest: DataFrame) -> DataFrame:
    """Network stock value of excess materials at the newest unit price (2 places, exact)."""
    excess = position.where(F.col("excess_flag") == "EXCESS").select("material", "network_available")
    price = latest.select(F.col("material").alias("_p_material"), "unit_price")
    out = excess.join(price, excess["material"] == price["_p_material"], "left")
    return out.select(
        "material", "network_available", "unit_price",
        rounded_product(F.col("network_available"), F.col("unit_price")).alias("excess_value"),
    )


def supply_position(df: DataFrame, network: DataFrame, trailing: DataFrame) -> DataFrame:
    """Attach network availability and trailing demand of each row's material (0 when absent)."""
    net = network.select(F.col("material").alias("_n_material"), F.col("network_available").alias("_net"))
    dem = trailing.select(
        F.col("material").alias("_d_material"),
        F.col("trailing_qty").alias("_tq"), F.col("trailing_orders").alias("_to"),
    )
    out = df.join(net, df["material"] == net["_n_material"], "left")
    out = out.join(dem, out["material"] == dem["_d_material"], "left")
    return out.withColumns(
        {
            "network_available": F.coalesce(F.col("_net"), F.lit(0)).cast(Q38),
            "trailing_qty": F.coalesce(F.col("_tq"), F.lit(0)).cast(Q38),
            "trailing_orders": F.coalesce(F.col("_to"), F.lit(0)).cast("bigint"),
        }
    ).drop("_n_material", "_d_material", "_net", "_tq", "_to")


def stock_transfers(needs: DataFrame, stock: DataFrame, p: Policy = DEFAULT_POLICY) -> DataFrame:
    """Which domestic plants send surplus stock of a material to which plants that lack it.

    ``needs`` has ``material``, ``plant`` and the committed ``qty``. A plant's
    balance is its available stock (repeated rows once, 0 if a term is NULL)
    less its need. Plants with a surplus stand in line, largest first, and so do
    those with a shortage; the first giver supplies the first receiver until one
    of them is done. On a running total of each line, a transfer is the overlap
    of a giver's stretch with a receiver's. Both lines hold one row per plant.
    """
    avail = F.coalesce(_available(F.col("on_hand"), F.col("open_orders"), F.col("open_deliveries")), F.lit(0))
    have = stock.where(F.col("plant").startswith(p.plant_prefix)).distinct().select("material", "plant", avail.alias("change"))
    lack = needs.select("material", "plant", (-F.coalesce("qty", F.lit(0))).alias("change"))
    balance = have.union(lack).groupBy("material", "plant").agg(F.sum("change").cast(Q38).alias("balance"))

    def line(sign: int, side: str) -> DataFrame:
        rows = balance.select("material", "plant", (F.col("balance") * sign).cast(Q38).alias("amount")).where("amount > 0")
        end = F.sum("amount").over(Window.partitionBy("material").orderBy(F.col("amount").desc(), "plant"))
        return rows.select(
            F.col("material").alias(f"{side}_material"), F.col("plant").alias(f"{side}_plant"),
            (end - F.col("amount")).alias(f"{side}_start"), end.alias(f"{side}_end"),
        )

    pairs = line(1, "from").join(line(-1, "to"), F.col("from_material").eqNullSafe(F.col("to_material")))
    moved = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    return pairs.select(
        F.col("from_material").alias("material"), "from_plant", "to_plant", moved.cast(Q38).alias("transfer_qty")
    ).where("transfer_qty > 0")
