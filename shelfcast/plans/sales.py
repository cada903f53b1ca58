"""Sales facts: daily sales, and weekly sales beside stock on hand.

Eligible lines (sold date, quantity and price known) of all channels are
summed per warehouse, item and day, or per warehouse, item and week.  The
weekly fact also carries the week's stock count and derives daily demand,
weeks of supply and a low-stock flag from it.

Plans: sales lines are combined map-side before the shuffle on the group
keys, so a hot item (one item may carry a large share of all lines) reaches
each reducer as one partial row per map task.  The calendar is joined by
broadcast after a size check.  Stock is shuffled once on
(warehouse, item, week) and both of its aggregations and the join with
sales reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.measures import line_amount, money, ratio6, zero_if_null
from shelfcast.operators import calendar
from shelfcast.operators.channels import channel_frames, eligible, sales_lines
from shelfcast.sources.store import written
from shelfcast.sources.tables import Tables

WEEK_KEYS = ["warehouse_sk", "item_sk", "week_sk"]

# Stock rows that one task sums at most; their sums take some 600 bytes each.
STOCK_ROWS_PER_TASK = 1_000_000

DAILY_COLUMNS = ["warehouse_sk", "item_sk", "sold_date_sk", "sold_wk_num", "sold_yr_num",
                 "daily_qty", "daily_sales_amt", "daily_net_profit"]

# Stored daily sales are sorted by these, so one item's days are read alone.
DAILY_ORDER = ("item_sk", "warehouse_sk", "sold_date_sk")

WEEKLY_COLUMNS = ["warehouse_sk", "item_sk", "sold_wk_sk", "sold_wk_num", "sold_yr_num",
                  "sum_qty_wk", "sum_amt_wk", "sum_profit_wk", "avg_qty_dy", "inv_qty_wk",
                  "wks_sply", "low_stock_flg_wk"]

SALES_MEASURE_COLUMNS = ["warehouse_sk", "item_sk", "sold_date_sk", "quantity",
                         "sales_price", "net_profit"]


def eligible_lines(lines: DataFrame) -> DataFrame:
    """Eligible lines with the columns the sales facts need."""
    return (lines.where(eligible())
            .select("warehouse_sk", "item_sk", "sold_date_sk", "quantity",
                    line_amount("sales_price", "quantity").alias("amount"), "net_profit"))


def daily_sales(lines: DataFrame, date_dim: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Quantity, amount and profit per (warehouse, item, sold day).

    A NULL warehouse is its own group; unknown items and warehouses stay.
    Week and year come from the calendar and are NULL for unknown dates.
    ``keep_exact`` leaves amount and profit exact decimals instead of doubles.
    """
    daily = (eligible_lines(lines)
             .groupBy("warehouse_sk", "item_sk", "sold_date_sk")
             .agg(F.sum("quantity").alias("daily_qty"),
                  F.sum("amount").alias("_amount"),
                  F.sum("net_profit").alias("_profit")))
    daily = calendar.with_week_names(daily, "sold_date_sk", date_dim, "sold_wk_num", "sold_yr_num")
    return daily.select(
        "warehouse_sk", "item_sk", "sold_date_sk", "sold_wk_num", "sold_yr_num",
        "daily_qty", *[(F.col(c) if keep_exact else money(F.col(c))).alias(name)
                       for c, name in (("_amount", "daily_sales_amt"), ("_profit", "daily_net_profit"))])


def weekly_sales(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Exact weekly sums per (warehouse, item, week key) with positive quantity."""
    return sales_per_week(calendar.with_week(eligible_lines(lines), "sold_date_sk", date_dim))


def sales_per_week(lines: DataFrame) -> DataFrame:
    """Exact sums per (warehouse, item, week key) of lines that know their week."""
    return (lines.groupBy(*WEEK_KEYS)
            .agg(F.max("wk_num").alias("sold_wk_num"), F.max("yr_num").alias("sold_yr_num"),
                 F.sum("quantity").alias("qty"), F.sum("amount").alias("amount"),
                 F.sum("net_profit").alias("profit")))


def inventory_columns(inventory: DataFrame) -> DataFrame:
    """Stock rows with the ``_sk`` key names; older files name two keys
    ``inv_date`` and ``inv_item``, which are accepted too."""
    renames = {"inv_date": "inv_date_sk", "inv_item": "inv_item_sk"}
    for old, new in renames.items():
        if old in inventory.columns and new not in inventory.columns:
            inventory = inventory.withColumnRenamed(old, new)
    return inventory


def stock_counts(inventory: DataFrame) -> DataFrame:
    return inventory_columns(inventory).select(
        F.col("inv_warehouse_sk").alias("warehouse_sk"), F.col("inv_item_sk").alias("item_sk"),
        F.col("inv_date_sk").alias("date_sk"), F.col("inv_quantity_on_hand").alias("q"))


def weekly_stock(inventory: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Stock per (warehouse, item, week key).

    ``latest_qty`` sums the rows on the week's latest count date,
    ``total_qty`` all the week's rows (NULL counts as 0), ``counts`` is the
    number of rows, repeats included, and ``dates`` the distinct count dates.
    """
    inv = stock_counts(inventory)
    return stock_per_week(_by_week(calendar.with_week(inv, "date_sk", date_dim), inv.count()))


def _by_week(counts: DataFrame, rows: int) -> DataFrame:
    """``counts`` dealt by week keys, in more parts the more ``rows`` there are.

    Stock rows shrink so well in a shuffle that adaptive execution, which goes
    by bytes, would merge many millions of them into one task.  A given number
    of parts is kept; the session's own number spares the sales another shuffle.
    """
    if rows <= STOCK_ROWS_PER_TASK:
        return counts.repartition(*WEEK_KEYS)
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.repartition(max(parts, -(-rows // STOCK_ROWS_PER_TASK)), *WEEK_KEYS)


def stock_per_week(counts: DataFrame) -> DataFrame:
    """Stock per (warehouse, item, week key) of counts that know their week."""
    per_day = (counts.groupBy(*WEEK_KEYS, "date_sk")
               .agg(F.sum(zero_if_null(F.col("q"))).alias("q"), F.count(F.lit(1)).alias("n")))
    return (per_day.groupBy(*WEEK_KEYS)
            .agg(F.max_by("q", "date_sk").alias("latest_qty"),
                 F.max("date_sk").alias("latest_date_sk"),
                 F.sum("q").alias("total_qty"), F.sum("n").alias("counts"),
                 F.count(F.lit(1)).alias("dates")))


def stock_cover(df: DataFrame) -> DataFrame:
    """Daily demand, weeks of supply and the low-stock flag.

    Expects ``sum_qty_wk > 0`` and ``inv_qty_wk``.  The flag is true when the
    stock covers less than one day of demand: ``sum_qty_wk > 7 * inv_qty_wk``,
    compared exactly in integers.
    """
    return (df.withColumn("avg_qty_dy", ratio6(F.col("sum_qty_wk"), F.lit(7)))
            .withColumn("wks_sply", ratio6(F.col("inv_qty_wk"), F.col("sum_qty_wk")))
            .withColumn("low_stock_flg_wk", F.col("sum_qty_wk") > F.col("inv_qty_wk") * 7))


def weekly_sales_inventory(lines: DataFrame, inventory: DataFrame, date_dim: DataFrame,
                           compat: bool = False, keep_exact: bool = False) -> DataFrame:
    """Weekly sales per warehouse and item beside the week's stock on hand.

    Default: the week's stock is its latest count (summed over that date's
    rows).  ``compat=True`` reproduces the legacy formula, where each of
    the week's k stock rows repeats the week's sales: sums are multiplied by
    k and stock is the sum of all k counts.  Both agree when k <= 1.
    Rows are kept when the (multiplied) weekly quantity is positive; a
    multiplier k >= 1 keeps the sign, so the filter runs before the join.
    ``keep_exact`` adds the exact decimal amount as ``_amount`` for jobs that
    sum it further.
    """
    return sales_beside_stock(weekly_sales(lines, date_dim), weekly_stock(inventory, date_dim), compat, keep_exact)


def sales_beside_stock(sales: DataFrame, stock: DataFrame, compat: bool = False, keep_exact: bool = False) -> DataFrame:
    """The weekly fact from weekly sales and weekly stock, see :func:`weekly_sales_inventory`."""
    j = sales.where(F.col("qty") > 0).join(stock, WEEK_KEYS, "left")
    if compat:
        k = F.when(F.col("counts") >= 1, F.col("counts")).otherwise(F.lit(1))
        j = j.select(*WEEK_KEYS, "sold_wk_num", "sold_yr_num",
                     (F.col("qty") * k).alias("sum_qty_wk"),
                     (F.col("amount") * k).alias("_amount"),
                     (F.col("profit") * k).alias("_profit"),
                     zero_if_null(F.col("total_qty")).alias("inv_qty_wk"))
    else:
        j = j.select(*WEEK_KEYS, "sold_wk_num", "sold_yr_num",
                     F.col("qty").alias("sum_qty_wk"), F.col("amount").alias("_amount"),
                     F.col("profit").alias("_profit"),
                     zero_if_null(F.col("latest_qty")).alias("inv_qty_wk"))
    j = stock_cover(j.withColumn("sum_amt_wk", money(F.col("_amount")))
                    .withColumn("sum_profit_wk", money(F.col("_profit"))))
    extra = ["_amount"] if keep_exact else []
    return j.withColumnRenamed("week_sk", "sold_wk_sk").select(*WEEKLY_COLUMNS, *extra)


def lines_of(t: Tables, columns=None) -> DataFrame:
    return sales_lines(channel_frames(t), columns or SALES_MEASURE_COLUMNS)


def build_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return written(daily_sales(lines_of(t), t.date_dim), "daily_aggregated_sales", DAILY_ORDER)


def build_weekly_sales_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return written(weekly_sales_inventory(lines_of(t), t.inventory, t.date_dim), "weekly_sales_inventory")


def build_weekly_sales_inventory_compat(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return weekly_sales_inventory(lines_of(t), t.inventory, t.date_dim, compat=True)
