"""Attributing sales to commitments by key and date range.

A commitment is judged by the sales of its material on one key (the plant,
the account group or the sold-to account, by its sale level) dated within its
start and end dates, both inclusive. Three measures result: the unrejected
quantity sold, the rejected quantity missed and the number of distinct orders.

A direct interval join would pair every commitment with every order line of
its key, which on a hot material is commitments x lines in one task. Instead:

1. Commitments are reduced to distinct *windows* (level, material, key, start, end).
2. Sales are reduced to days per key, with running totals from the newest day
   back. A window's sums are then two look-ups: the total from its start on
   minus the total after its end. The look-up is a window function over the
   day rows plus two probe rows per window, partitioned by key, however many
   order lines the key has.
3. Distinct orders: each (order, day) occurrence counts once; an order seen on
   several days within a window is corrected by subtracting occurrences whose
   previous day for the same order also lies within the window. These pairs of
   days are counted per key first. The days up to a window's end are a few
   blocks, each of a power of two days, and a pair is listed in the blocks that
   hold its later day. So a window adds up, for its own blocks, the pairs that
   begin at its start or later: again a running total, now per block.

Lines are only gathered by order and day, never by key: rows of one key meet
after they have been reduced to days or pairs of days.

The result is exact, with no fan-out of windows against order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .commitments import MAT_PLANT, SALE_LEVEL_KEY, SOLD_TO, TRACK_CODE

Q38 = "decimal(38,3)"
KEY3 = ["sale_level", "material", "match_key"]
WINDOW_KEY = KEY3 + ["start_date", "end_date"]
MEASURES = ["sold", "missed", "occ"]
#: Days since the year 1 fit into so many bits up to the year 9999.
DAY_BITS = 22
#: Rows of the table that marks which keys are in use (see ``on_likely_keys``).
MARK_WORDS = 1 << 17
#: Months that one row stands for while it is dealt out.
MONTHS_AT_ONCE = 240


def match_key() -> Column:
    """The commitment's matching key: plant, account group or account by sale level."""
    level = F.col("sale_level")
    return (
        F.when(level == MAT_PLANT, F.col("plant"))
        .when(level == TRACK_CODE, F.col("account_group"))
        .when(level == SOLD_TO, F.col("account"))
    )


def sales_by_level(rollup: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Rolled-up order lines, once per sale level with that level's key as ``match_key``."""
    levels = levels or [MAT_PLANT, TRACK_CODE, SOLD_TO]
    pairs = F.array(
        *[
            F.struct(F.lit(lvl).alias("sale_level"), F.col(SALE_LEVEL_KEY[lvl]).alias("match_key"))
            for lvl in levels
        ]
    )
    rejected = F.col("reject_reason").isNotNull()
    return rollup.select(
        "material", "order_date", "order_id",
        F.when(~rejected, F.col("qty")).alias("sold"),
        F.when(rejected, F.col("qty")).alias("missed"),
        F.inline(pairs),
    ).where(F.col("match_key").isNotNull() & F.col("order_date").isNotNull())


def attribution_windows(keyed: DataFrame) -> DataFrame:
    """Distinct windows of rows carrying ``sale_level``, ``material``, ``match_key`` and dates.

    Windows without a key or dates, or ending before they start, match nothing
    and are left out.
    """
    return (
        keyed.where(
            F.col("match_key").isNotNull()
            & F.col("material").isNotNull()
            & (F.col("start_date") <= F.col("end_date"))
        )
        .select(*WINDOW_KEY)
        .distinct()
    )


def on_likely_keys(sales: DataFrame, windows: DataFrame, by: list[str] = KEY3) -> DataFrame:
    """``sales`` without most of the rows whose key (the columns ``by``) has no window; none of the others is lost.

    Each key sets one bit in a table of at most ``MARK_WORDS`` rows, whatever
    the number of keys, which all tasks get. So lines that no commitment asks
    for are left out before the first shuffle, and no key gathers its lines.
    """
    key = F.xxhash64(*by)
    word = F.pmod(key, F.lit(MARK_WORDS)).alias("_word")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(key, 58).cast("int")).alias("_mark")
    marks = windows.select(word, bit).groupBy("_word").agg(F.bit_or("_mark").alias("_marks"))
    likely = sales.select("*", word, bit).join(F.broadcast(marks), "_word")
    return likely.where(F.col("_marks").bitwiseAND(F.col("_mark")) != 0).select(*sales.columns)


def days_of_orders(sales: DataFrame) -> DataFrame:
    """Sales per key, day and previous day on which the same orders had lines (NULL for their first day).

    ``occ`` counts the orders. NULL order ids count for the quantities only.
    """
    by_order = Window.partitionBy(*KEY3, "order_id").orderBy("order_date")
    occurrences = sales.groupBy(*KEY3, "order_date", "order_id").agg(
        F.sum("sold").alias("sold"), F.sum("missed").alias("missed")
    )
    previous = F.when(F.col("order_id").isNotNull(), F.lag("order_date").over(by_order))
    return occurrences.withColumn("prev_date", previous).groupBy(*KEY3, "order_date", "prev_date").agg(
        F.sum("sold").alias("sold"), F.sum("missed").alias("missed"), F.count("order_id").alias("occ")
    )


def added_days_of_orders(new: DataFrame, known: DataFrame) -> DataFrame:
    """What ``new`` sales add to the ``days_of_orders`` of all sales.

    ``known`` has the earlier sales of at least the orders in ``new``, without
    quantities. A day that falls between two known days of an order replaces
    their pair, which then counts -1.
    """
    before = days_of_orders(known).withColumn("occ", -F.col("occ"))
    return days_of_orders(known.unionByName(new)).unionByName(before)


def _day_number(day: str) -> Column:
    return F.datediff(day, F.lit("0001-01-01").cast("date"))


def _listed_sales(days: DataFrame) -> DataFrame:
    """Rows to add up: each day's sales in list -1, each pair of days in the lists of the blocks that hold its later day."""
    measures = "sold, missed, occ"
    return days.withColumn("_day", _day_number("order_date")).selectExpr(
        *KEY3,
        f"""inline(concat(
            array(struct(-1 AS _bit, 0 AS _block, order_date AS _from, {measures})),
            if(prev_date IS NULL, array(), transform(
                filter(sequence(0, {DAY_BITS - 1}), b -> shiftright(_day, b) % 2 = 0),
                b -> struct(b AS _bit, shiftright(_day, b) AS _block, prev_date AS _from,
                            CAST(NULL AS decimal(38,3)) AS sold, CAST(NULL AS decimal(38,3)) AS missed, occ)))))""",
    )


def _probes(windows: DataFrame) -> DataFrame:
    """What each window looks up: all sales from its start on (+1), those after its end (-1), and the pairs of days inside it (-1)."""
    return windows.withColumn("_days", _day_number("end_date") + 1).selectExpr(
        *WINDOW_KEY,
        f"""inline(concat(
            array(struct(-1 AS _bit, 0 AS _block, start_date AS _from, 1 AS _sign),
                  struct(-1 AS _bit, 0 AS _block, date_add(end_date, 1) AS _from, -1 AS _sign)),
            transform(filter(sequence(0, {DAY_BITS - 1}), b -> shiftright(_days, b) % 2 = 1),
                b -> struct(b AS _bit, shiftright(_days, b) - 1 AS _block, start_date AS _from, -1 AS _sign))))""",
    )


def window_measures(windows: DataFrame, rollup: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Exact sold, missed and distinct-order measures per window (see the module docstring).

    ``levels`` names the sale levels of the windows, if not all.
    """
    return measures_of_days(windows, days_of_orders(on_likely_keys(sales_by_level(rollup, levels), windows)))


def measures_of_days(windows: DataFrame, days: DataFrame) -> DataFrame:
    """The measures per window from ``days_of_orders``, or what ``added_days_of_orders`` adds to them.

    Sales and look-ups are dealt to lists, and a running total from the newest
    day back answers all look-ups of a list in one pass. One aggregation over
    the signed answers gives the measures.
    """
    rows = _listed_sales(days).unionByName(_probes(windows), allowMissingColumns=True)
    so_far = (
        Window.partitionBy(*KEY3, "_bit", "_block")
        .orderBy(F.col("_from").desc(), F.col("_sign").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    answers = rows.select(*WINDOW_KEY, "_bit", "_sign", *[F.sum(m).over(so_far).alias(m) for m in MEASURES]).where(
        F.col("_sign").isNotNull() & ((F.col("_bit") < 0) | (F.col("occ") != 0))
    )
    total = lambda m: F.coalesce(F.sum(F.col(m) * F.col("_sign")), F.lit(0))
    return answers.groupBy(*WINDOW_KEY).agg(
        total("sold").cast(Q38).alias("w_sold"),
        total("missed").cast(Q38).alias("w_missed"),
        total("occ").cast("bigint").alias("w_orders"),
    )


def attribute(
    rows: DataFrame, rollup: DataFrame, windows: DataFrame | None = None, levels: list[str] | None = None
) -> DataFrame:
    """Collapse identical ``rows`` and attach their attributed sales.

    ``rows`` carries ``sale_level``, ``material``, ``plant``, ``account_group``,
    ``account`` (already masked), ``start_date`` and ``end_date``. Identical rows
    collapse into one; with ``k`` their count, both quantities are multiplied
    by ``k`` (each copy received the sales) while the order count is not.
    Output: the columns of ``rows`` plus ``sold_qty``, ``order_count`` and ``missed_qty``.

    ``windows`` may give the attribution windows from a lighter plan than
    ``rows`` (any superset of the rows' windows works); by default they are
    derived from ``rows``. ``levels`` names the sale levels that occur, if not all.
    """
    once = collapsed(rows)
    if windows is None:
        windows = attribution_windows(once)
    return with_measures(once, window_measures(windows, rollup, levels))


def collapsed(rows: DataFrame) -> DataFrame:
    """Identical ``rows`` once, with their number ``_k`` and their ``match_key``."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_k")).withColumn("match_key", match_key())


def with_measures(once: DataFrame, measures: DataFrame) -> DataFrame:
    """``collapsed`` rows with the measures of their windows, 0 where there are none."""
    out = once.join(measures, WINDOW_KEY, "left")
    k = F.col("_k").cast("decimal(20,0)")
    return out.select(
        *[c for c in once.columns if c not in ("_k", "match_key")],
        (k * F.coalesce(F.col("w_sold"), F.lit(0))).cast(Q38).alias("sold_qty"),
        F.coalesce(F.col("w_orders"), F.lit(0)).cast("bigint").alias("order_count"),
        (k * F.coalesce(F.col("w_missed"), F.lit(0))).cast(Q38).alias("missed_qty"),
    )


def _running_sums(daily: DataFrame, probes: DataFrame, extra: list[str]) -> DataFrame:
    """Signed running totals at probe rows.

    ``probes`` has KEY3, ``_d``, ``_sign`` and the ``extra`` columns. Each probe
    gets ``_sign`` times the key's totals of all days up to and including ``_d``.
    """
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in probes.schema.fields if f.name in extra]
    data = daily.select(
        *KEY3, F.col("order_date").alias("_d"), F.lit(0).alias("_kind"), "sold", "missed",
        F.lit(None).cast("int").alias("_sign"), *nulls,
    )
    marked = probes.select(
        *KEY3, "_d", F.lit(1).alias("_kind"),
        F.lit(None).cast("decimal(28,3)").alias("sold"), F.lit(None).cast("decimal(28,3)").alias("missed"),
        "_sign", *extra,
    )
    w = (
        Window.partitionBy(*KEY3)
        .orderBy("_d", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return data.unionByName(marked).select(
        *KEY3, *extra, "_kind", "_sign",
        *[F.coalesce(F.sum(m).over(w), F.lit(0)).alias("c_" + m) for m in ["sold", "missed"]],
    ).where(F.col("_kind") == 1).select(
        *KEY3, *extra, *[(F.col("c_" + m) * F.col("_sign")).alias(m) for m in ["sold", "missed"]]
    )


def monthly_window_measures(windows: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per window, ``by_month``: month, ``w_sold`` and ``w_missed`` of the months that can have sales.

    Inner months of a window take the month's total for the key; the first and
    last (partial) months come from signed running-total probes at their
    sub-range ends, aggregated per window and month. ``each_month`` adds the
    months without sales.
    """
    keys = windows.select(*KEY3).distinct()
    daily = on_likely_keys(sales_by_level(rollup), windows).groupBy(*KEY3, "order_date").agg(
        F.sum("sold").alias("sold"), F.sum("missed").alias("missed")
    ).join(keys, KEY3, "left_semi")
    monthly = daily.groupBy(*KEY3, F.trunc("order_date", "month").alias("month")).agg(
        F.sum("sold").alias("m_sold"), F.sum("missed").alias("m_missed")
    )

    first_m = F.trunc("start_date", "month")
    last_m = F.trunc("end_date", "month")
    single = first_m == last_m
    first_hi = F.least(F.col("end_date"), F.last_day(F.col("start_date")))
    probe_specs = [
        (F.date_sub(F.col("start_date"), 1), -1, first_m, F.lit(True)),
        (first_hi, 1, first_m, F.lit(True)),
        (F.date_sub(last_m, 1), -1, last_m, ~single),
        (F.col("end_date"), 1, last_m, ~single),
    ]
    probes = None
    for d, sign, month, keep in probe_specs:
        part = windows.where(keep).select(
            *KEY3, d.alias("_d"), F.lit(sign).alias("_sign"), "start_date", "end_date", month.alias("month")
        )
        probes = part if probes is None else probes.unionByName(part)
    edges = _running_sums(daily, probes, ["start_date", "end_date", "month"]).groupBy(
        *WINDOW_KEY, "month"
    ).agg(F.sum("sold").alias("w_sold"), F.sum("missed").alias("w_missed"))

    inner = windows.where(F.months_between(last_m, first_m) >= 2).join(monthly, KEY3).where(
        (F.col("month") > first_m) & (F.col("month") < last_m)
    ).select(
        *WINDOW_KEY, "month",
        F.coalesce(F.col("m_sold"), F.lit(0)).alias("w_sold"),
        F.coalesce(F.col("m_missed"), F.lit(0)).alias("w_missed"),
    )
    month = F.struct("month", F.col("w_sold").cast(Q38).alias("w_sold"), F.col("w_missed").cast(Q38).alias("w_missed"))
    return edges.unionByName(inner).groupBy(*WINDOW_KEY).agg(F.collect_list(month).alias("by_month"))


def each_month(rows: DataFrame) -> DataFrame:
    """``rows`` once per calendar month from ``start_date`` to ``end_date``, with the month's ``w_sold`` and ``w_missed``.

    Months that ``by_month`` lacks have no sales. An open-ended range has about
    96,000 months, so ranges are first cut into parts of ``MONTHS_AT_ONCE`` and
    the parts dealt evenly to all shuffle partitions, which then write the rows.
    """
    cols = [F.col(c) for c in rows.columns if c != "by_month"]
    first = F.trunc("start_date", "month")
    last = F.months_between(F.trunc("end_date", "month"), first).cast("int")
    parts = F.transform(F.sequence(F.lit(0), last, F.lit(MONTHS_AT_ONCE)), lambda i: F.struct(
        F.add_months(first, i).alias("_first"), F.add_months(first, F.least(i + MONTHS_AT_ONCE - 1, last)).alias("_last")))
    own = F.filter("by_month", lambda m: (m["month"] >= F.col("_first")) & (m["month"] <= F.col("_last")))
    dealt = rows.select("*", F.inline(parts)).select(*cols, "_first", "_last", own.alias("by_month")).repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    none = F.lit(0).cast(Q38)
    empty = F.transform(
        F.array_except(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH")), F.col("by_month.month")),
        lambda m: F.struct(m.alias("month"), none.alias("w_sold"), none.alias("w_missed")),
    )
    # As a column of its own: Spark compiles the writing of rows only if the list needs no lambda there.
    return dealt.select(*cols, F.concat("by_month", empty).alias("by_month")).select(*cols, F.inline("by_month"))
